"""L2-regularized linear classifiers and a binary classification evaluator for Spark ML.

They can be used like Spark's built-in stages: in a ``Pipeline``, a ``CrossValidator`` or ``fitloom.models.selection``.
Spark's classifiers take a hundred passes or more for each param map in a grid. Here all param maps and folds share
the same passes. Newton's method needs about ten on a large table, and more for the hinge loss on a very small one. The
size of the Hessian limits it to a few hundred features; use ``fitloom.models.sparse_logistic`` for wider input.

Both losses have the form ``t * log(1 + exp((k - margin) / t))``. Logistic loss has k = 0 and t = 1. Hinge loss has
k = 1 and is the limit as t approaches 0, so the temperature t is annealed until the duality gap is within tolerance.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml import Estimator, Model
from pyspark.ml.evaluation import Evaluator
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import (
    HasFeaturesCol,
    HasLabelCol,
    HasMaxIter,
    HasPredictionCol,
    HasTol,
)
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitloom.functions.linalg import as_array_column, sum_over_partitions, to_matrix
from fitloom.functions.rules import finite_or_null
from fitloom.operators.evaluation import confusion_counts, with_rates

# Backtracking line search: each pass also evaluates these fractions of the last step, in case the full step overshot.
LINE_SEARCH_STEP_SIZES = np.array([1, *0.4 ** np.arange(1, 6), 0])
TEMPERATURE_DECAY = 0.4
METRICS = ["tss", "accuracy", "pos_precision", "tpr", "fpr"]


class LinearParams(HasFeaturesCol, HasLabelCol, HasPredictionCol, HasTol, HasMaxIter):
    """Params shared by ``LinearClassifier`` and its model. All can be passed to the constructor as keywords."""

    loss = Param(Params._dummy(), "loss", "logistic or hinge", TypeConverters.toString)
    cValue = Param(
        Params._dummy(),
        "cValue",
        "the weight of the summed losses",
        TypeConverters.toFloat,
    )
    balanced = Param(
        Params._dummy(),
        "balanced",
        "whether both classes weigh the same",
        TypeConverters.toBoolean,
    )

    def __init__(self, **kwargs: object):
        super().__init__()
        self._setDefault(
            loss="logistic", cValue=1.0, balanced=False, tol=1e-3, maxIter=300
        )
        self._set(**kwargs)


class LinearClassifierModel(
    Model, LinearParams, DefaultParamsReadable, DefaultParamsWritable
):
    """Fitted classifier with built-in feature scaling. Adds a ``decision`` column and predicts 1 where it is positive.

    The decision value and the prediction are null for rows with a non-finite feature.
    """

    means = Param(
        Params._dummy(),
        "means",
        "each feature's training mean",
        TypeConverters.toListFloat,
    )
    scales = Param(
        Params._dummy(),
        "scales",
        "1 over each deviation, or 0 for a constant",
        TypeConverters.toListFloat,
    )
    weights = Param(
        Params._dummy(),
        "weights",
        "those of the z-scores, then the bias",
        TypeConverters.toListFloat,
    )
    objective = Param(
        Params._dummy(),
        "objective",
        "the training objective of the weights",
        TypeConverters.toFloat,
    )
    converged = Param(
        Params._dummy(),
        "converged",
        "whether the tolerance was met",
        TypeConverters.toBoolean,
    )

    def decision(self, dataset: DataFrame) -> Column:
        """Return the decision function: the weighted sum of each row's z-scores, plus the bias."""
        *weights, bias = self.getOrDefault(self.weights)
        coefs = np.multiply(weights, self.getOrDefault(self.scales))
        intercept = F.lit(bias - float(coefs @ self.getOrDefault(self.means)))
        terms = F.zip_with(
            as_array_column(dataset, self.getFeaturesCol()),
            F.lit(coefs),
            lambda x, coef: x * coef,
        )
        return finite_or_null(F.aggregate(terms, intercept, lambda acc, x: acc + x))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        prediction = (F.col("decision") > 0).cast("double")
        return dataset.withColumn("decision", self.decision(dataset)).withColumn(
            self.getPredictionCol(), prediction
        )


class LinearClassifier(
    Estimator, LinearParams, DefaultParamsReadable, DefaultParamsWritable
):
    """Estimator that minimizes ``||w||^2 / 2 + cValue * sum(losses)`` to a relative tolerance of ``tol``.

    Features (a vector or array column) are standardized with training set statistics, and the bias is not regularized.
    Features must be finite and labels must be 0 and 1. Every pass scans the input, so it should be cached.
    """

    def _fit(self, dataset: DataFrame) -> LinearClassifierModel:
        return next(self.fitMultiple(dataset, [{}]))[1]

    def fitMultiple(
        self, dataset: DataFrame, paramMaps: Sequence[dict]
    ) -> Iterator[tuple[int, LinearClassifierModel]]:
        """Fit one model per param map, sharing the passes over the data."""
        (models,) = self.fitFolds(dataset, paramMaps, F.lit(0), held_out=[-1])
        return enumerate(models)

    def fitFolds(
        self,
        dataset: DataFrame,
        paramMaps: Sequence[dict],
        fold: Column,
        held_out: Sequence[int],
    ) -> list[list[LinearClassifierModel]]:
        """For each ``held_out`` value of ``fold``, fit one model per param map on the remaining folds."""
        if any(
            self.featuresCol in param_map or self.labelCol in param_map
            for param_map in paramMaps
        ):
            # Param maps that override the input columns cannot share a pass.
            by_param_map = (
                self.copy(param_map).fitFolds(dataset, [{}], fold, held_out)
                for param_map in paramMaps
            )
            return [list(chain(*fold_models)) for fold_models in zip(*by_param_map)]
        features = (
            as_array_column(dataset, self.getFeaturesCol())
            .cast("array<double>")
            .alias("values")
        )
        df = dataset.select(
            fold.alias("fold"),
            F.col(self.getLabelCol()).cast("double").alias("label"),
            features,
        )
        estimators = [self.copy(param_map) for param_map in paramMaps]
        solvers = [
            [_NewtonSolver(estimator, stats) for estimator in estimators]
            for stats in _compute_training_set_stats(df, held_out)
        ]

        while active_solvers := [
            solver for solver in chain(*solvers) if solver.is_running
        ]:
            states = [solver.probe for solver in active_solvers]
            totals = sum_over_partitions(
                df,
                partial(_aggregate_partition, probes=states),
                _aggregate_partition([], states),
            )
            for solver, solver_totals in zip(active_solvers, totals):
                solver.advance(solver_totals)
        return [
            [solver.to_model() for solver in fold_solvers] for fold_solvers in solvers
        ]


class BinaryEvaluator(
    Evaluator,
    HasLabelCol,
    HasPredictionCol,
    DefaultParamsReadable,
    DefaultParamsWritable,
):
    """Evaluator for 0/1 predictions using one of ``METRICS``. Defaults to the true skill statistic (TSS)."""

    metricName = Param(
        Params._dummy(),
        "metricName",
        f"one of {', '.join(METRICS)}",
        TypeConverters.toString,
    )

    def __init__(self, **kwargs: object):
        super().__init__()
        self._setDefault(metricName="tss")
        self._set(**kwargs)

    def isLargerBetter(self) -> bool:
        return self.getOrDefault(self.metricName) != "fpr"

    def _evaluate(self, dataset: DataFrame) -> float:
        return self._score_together(dataset, [F.col(self.getPredictionCol()) == 1])[0]

    def evaluateModels(
        self, dataset: DataFrame, models: Sequence[LinearClassifierModel]
    ) -> list[float]:
        """Compute the metric for each model in a single scan of the dataset."""
        return self._score_together(
            dataset, [model.decision(dataset) > 0 for model in models]
        )

    def _score_together(
        self, dataset: DataFrame, predictions: Sequence[Column]
    ) -> list[float]:
        actual = F.col(self.getLabelCol()) == 1
        outcomes = dataset.select(
            actual.alias("actual"), F.array(*predictions).alias("predicted")
        )
        counts = (
            F.struct(
                *confusion_counts(
                    actual=F.col("actual"), predicted=F.col("predicted")[i]
                )
            )
            for i in range(len(predictions))
        )
        rates = with_rates(
            outcomes.agg(F.array(*counts).alias("counts")).select(F.inline("counts"))
        )
        return [
            score
            for (score,) in rates.select(self.getOrDefault(self.metricName)).collect()
        ]


class _TrainingSetStats(NamedTuple):
    """Class counts and standardization statistics for the rows outside one held-out fold."""

    held_out: int
    class_sizes: np.ndarray
    means: np.ndarray
    scales: np.ndarray


def _compute_training_set_stats(
    df: DataFrame, held_out: Sequence[int]
) -> Iterator[_TrainingSetStats]:
    """Compute per-fold statistics in one scan, then merge them for each training set."""
    value = finite_or_null(F.col("value"))
    valid_counts = (
        F.count_if((F.col("label") == label) & value.isNotNull()) for label in (0, 1)
    )
    fold_stats = (
        df.select("fold", "label", F.posexplode_outer("values").alias("place", "value"))
        .groupBy("fold", "place")
        .agg(
            F.count("*"),
            *valid_counts,
            F.avg(value),
            F.var_pop(value),
            F.min(value),
            F.max(value),
        )
        .toArrow()
        .sort_by([("fold", "ascending"), ("place", "ascending")])
    )
    shape = len(fold_stats["fold"].unique()), len(fold_stats["place"].unique())
    error_message = "Every training row needs a label of 0 or 1, and equally many features that are all finite."
    if len(fold_stats) != shape[0] * shape[1]:
        raise ValueError(error_message)
    by_fold = (column.to_numpy().reshape(shape) for column in fold_stats.columns)
    folds, _, n_rows, n_negative, n_positive, means, variances, mins, maxs = by_fold
    if (n_negative + n_positive != n_rows[:, :1]).any():
        raise ValueError(error_message)

    for fold in held_out:
        is_train = (folds != fold).any(axis=1)
        class_sizes = np.array(
            [n_negative[is_train, :1].sum(), n_positive[is_train, :1].sum()]
        )
        if not class_sizes.all():
            raise ValueError("The training rows must have both labels.")
        mean = np.average(means[is_train], axis=0, weights=n_rows[is_train])
        variance = np.average(
            variances[is_train] + (means[is_train] - mean) ** 2,
            axis=0,
            weights=n_rows[is_train],
        )
        has_variance = mins[is_train].min(axis=0) < maxs[is_train].max(axis=0)
        yield _TrainingSetStats(
            fold, class_sizes, mean, np.where(has_variance, variance, np.inf) ** -0.5
        )


class _SearchState(NamedTuple):
    """Solver state for one pass: training set stats, the current ``point``, the last ``step`` and loss parameters."""

    rows: _TrainingSetStats
    point: np.ndarray
    step: np.ndarray
    class_costs: np.ndarray
    knee: float
    temperature: float


def _aggregate_sizes(width: int) -> list[int]:
    """Return the length of each aggregate: line search losses, hinge loss, per-class negative gradients, Hessian."""
    return [len(LINE_SEARCH_STEP_SIZES), 1, 2 * width, width**2]


def _aggregate_partition(
    batches: Iterable[pa.RecordBatch], probes: list[_SearchState]
) -> np.ndarray:
    totals = np.zeros((len(probes), sum(_aggregate_sizes(len(probes[0].point)))))
    for batch in batches:
        features = to_matrix(batch["values"])
        folds = batch["fold"].to_numpy()
        stats = None
        for solver_totals, state in zip(totals, probes):
            if state.rows is not stats:
                stats = state.rows
                is_train = folds != state.rows.held_out
                labels = batch["label"].to_numpy()[is_train].astype(int)
                z_scores = (features[is_train] - stats.means) * stats.scales
                signed = (
                    np.column_stack([z_scores, np.ones(len(labels))])
                    * (2 * labels - 1)[:, None]
                )
            solver_totals += _compute_loss_aggregates(signed, labels, state)
    return totals


def _compute_loss_aggregates(
    signed: np.ndarray, labels: np.ndarray, state: _SearchState
) -> np.ndarray:
    costs = state.class_costs[labels]
    residuals = state.knee - signed @ state.point
    exponents = (
        residuals + np.outer(1 - LINE_SEARCH_STEP_SIZES, signed @ state.step)
    ) / state.temperature
    # Clip at 40: larger magnitudes do not affect the sums, and can produce subnormal floats that slow down arithmetic.
    exp_terms = np.exp(-np.abs(exponents).clip(max=40))
    dual_vars = costs * np.where(exponents[0] > 0, 1, exp_terms[0]) / (1 + exp_terms[0])
    curvatures = costs * exp_terms[0] / (1 + exp_terms[0]) ** 2 / state.temperature
    return np.r_[
        state.temperature * (exponents.clip(0) + np.log1p(exp_terms)) @ costs,
        residuals.clip(0) @ costs,
        (dual_vars * (1 - labels)) @ signed,
        (dual_vars * labels) @ signed,
        ((curvatures * signed.T) @ signed).ravel(),
    ]


class _NewtonSolver:
    """Newton solver for one param map and training set. ``best`` holds the weights with the lowest ``objective``."""

    def __init__(self, setting: LinearClassifier, stats: _TrainingSetStats):
        loss, c_value, balanced = map(
            setting.getOrDefault, ("loss", "cValue", "balanced")
        )
        if loss not in ("logistic", "hinge") or c_value <= 0:
            raise ValueError(
                "The loss must be logistic or hinge, and cValue must be positive."
            )
        costs = c_value * (
            stats.class_sizes.mean() / stats.class_sizes if balanced else np.ones(2)
        )
        self.setting = setting
        self.is_hinge = loss == "hinge"
        self.n_passes = 0
        self.best = np.zeros(len(stats.means) + 1)
        self.objective = np.inf
        self.converged = False
        self.probe = _SearchState(
            stats,
            self.best,
            self.best,
            costs,
            knee=float(self.is_hinge),
            temperature=1.0,
        )

    @property
    def is_running(self) -> bool:
        return self.n_passes < self.setting.getMaxIter() and not self.converged

    def advance(self, totals: np.ndarray) -> None:
        """Use the aggregates at the current point to either backtrack or take the next Newton step."""
        point = self.probe.point
        step = self.probe.step
        temperature = self.probe.temperature
        losses, (hinge_loss,), neg_gradients, hessian = np.split(
            totals, np.cumsum(_aggregate_sizes(len(point)))[:-1]
        )
        neg_gradients = neg_gradients.reshape(2, -1)
        penalty_mask = np.r_[np.ones(len(point) - 1), 0]
        candidates = point - np.outer(1 - LINE_SEARCH_STEP_SIZES, step)
        smoothed_objectives = candidates**2 @ penalty_mask / 2 + losses
        objective = (
            point**2 @ penalty_mask / 2 + hinge_loss
            if self.is_hinge
            else smoothed_objectives[0]
        )
        if objective < self.objective:
            self.best, self.objective = point, float(objective)
        self.n_passes += 1

        if smoothed_objectives[0] > smoothed_objectives[-1] * (1 + 1e-12):
            best_idx = 1 + smoothed_objectives[1:-1].argmin()
            self.probe = self.probe._replace(
                point=candidates[best_idx], step=step * LINE_SEARCH_STEP_SIZES[best_idx]
            )
            return
        gradient = penalty_mask * point - neg_gradients.sum(axis=0)
        # The bias has no curvature when all rows are far from the margin, so add damping to keep the Hessian invertible.
        step = -np.linalg.solve(
            hessian.reshape(len(point), -1) + np.diag(penalty_mask + 1e-9), gradient
        )
        predicted_decrease = -gradient @ step / 2
        allowed_gap = self.objective * (1 - 1 / (1 + self.setting.getTol()))
        if self.is_hinge:
            self.converged = bool(
                self.objective - _hinge_lower_bound(neg_gradients) <= allowed_gap
            )
            # The part of the duality gap caused by smoothing. The rest goes to zero with the gradient.
            smoothing_gap = (
                hinge_loss
                - np.abs(neg_gradients[:, -1]).sum()
                + neg_gradients.sum(axis=0) @ point
            )
            if smoothing_gap > max(0.8 * allowed_gap, predicted_decrease):
                temperature *= TEMPERATURE_DECAY
        else:
            self.converged = bool(4 * predicted_decrease <= allowed_gap)
        self.probe = self.probe._replace(
            point=point + step, step=step, temperature=temperature
        )

    def to_model(self) -> LinearClassifierModel:
        """Build a model from the best weights so far, the scaling statistics and the estimator's params."""
        scaling = {"means": self.probe.rows.means, "scales": self.probe.rows.scales}
        model = LinearClassifierModel(
            weights=self.best,
            objective=self.objective,
            converged=self.converged,
            **scaling,
        )
        return self.setting._copyValues(model)


def _hinge_lower_bound(neg_gradients: np.ndarray) -> float:
    """Return a dual objective value, which is a lower bound on the hinge objective.

    The per-row dual variables become feasible once the class with the larger sum is scaled down to match the other.
    """
    dual_sums = np.abs(neg_gradients[:, -1])
    weights = dual_sums.min() / dual_sums @ neg_gradients[:, :-1]
    return 2 * dual_sums.min() - weights @ weights / 2
