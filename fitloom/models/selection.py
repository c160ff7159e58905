"""Model selection and hyperparameter tuning for Spark ML classifiers, by cross-validation on shared stratified folds.

Spark's ``CrossValidator`` tunes a single estimator and keeps only the mean scores. This module compares several
estimators and keeps the model and score for every fold. ``assign_folds`` can also supply ``CrossValidator.foldCol``.
"""

import math
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from itertools import product, repeat
from statistics import fmean
from typing import NamedTuple

from pyspark import inheritable_thread_target
from pyspark.ml import Estimator, PipelineModel, Transformer
from pyspark.ml.evaluation import Evaluator
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import Param
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.functions.partitioning import contiguous_fold_id, add_sorted_positions
from fitloom.functions.rules import is_finite_array
from fitloom.models.estimators import (
    BinaryEvaluator,
    LinearClassifier,
    LinearClassifierModel,
)
from fitloom.operators.evaluation import confusion_counts, with_rates
from fitloom.storage import new_run_dir
from fitloom.tables import TUMOUR_FEATURES

TEST_FOLD = -1
# Maps report columns to LinearClassifierModel parameters. These columns are null for other model types.
MODEL_DETAIL_PARAMS = {
    "c_value": "cValue",
    "balanced": "balanced",
    "weights": "weights",
    "objective": "objective",
    "converged": "converged",
}


class SearchSpace(NamedTuple):
    """An estimator and its parameter grid. Grid keys are parameter names or, for a pipeline, ``Param`` objects."""

    name: str
    estimator: Estimator
    grid: Mapping[str | Param, Sequence]

    def settings(self) -> list[dict[Param, object]]:
        """Return a param map for every combination in the grid, with the last parameter varying fastest."""
        params = [
            self.estimator.getParam(key) if isinstance(key, str) else key
            for key in self.grid
        ]
        return [dict(zip(params, values)) for values in product(*self.grid.values())]


class Candidate(NamedTuple):
    """One param map from a search space, with the fitted model and validation score for each fold."""

    search: SearchSpace
    setting: dict[Param, object]
    models: Sequence[Transformer]
    scores: Sequence[float]

    @property
    def mean_score(self) -> float:
        return fmean(self.scores)


def assign_folds(
    df: DataFrame, key: str, label: str, n_folds: int = 5, test_percent: int = 20
) -> DataFrame:
    """Add a zero-based ``fold`` column, using ``TEST_FOLD`` for the last ``test_percent`` of each label by ``key``.

    The remaining rows of each label are split into contiguous folds, with any remainder going to the first folds. The
    key must be unique and the label non-null.
    """
    n_train = F.col("n_rows") - F.ceil(F.col("n_rows") * test_percent / 100)
    fold = F.when(
        F.col("pos") < F.col("n_rows"), contiguous_fold_id(n_folds)
    ).otherwise(TEST_FOLD)
    nested_df = df.select(
        F.col(key).alias("key"), F.col(label).alias("label"), F.struct("*").alias("row")
    )
    indexed_df = add_sorted_positions(nested_df, ["key"], by=["label"]).withColumn(
        "n_rows", n_train
    )
    return indexed_df.select(F.col("row").withField("fold", fold).alias("row")).select(
        "row.*"
    )


def cross_validate(
    df: DataFrame,
    searches: Sequence[SearchSpace],
    evaluator: Evaluator,
    n_folds: int = 5,
    parallelism: int = 5,
) -> list[Candidate]:
    """Cross-validate every param map in every search space, holding out each ``fold`` in turn.

    Estimators with ``fitFolds``, such as ``LinearClassifier``, fit all param maps and folds in one call; others are fit
    fold by fold. Similarly, a ``BinaryEvaluator`` scores a search space's linear models in one scan per fold. Up to
    ``parallelism`` fits or evaluations run concurrently. They all read ``df``, which should be cached.
    """
    fold_col = F.col("fold")
    folds = range(n_folds)
    in_session = inheritable_thread_target(df.sparkSession)

    def fit_fold(search: SearchSpace, validation_fold: int) -> list[Transformer]:
        models = dict(
            search.estimator.fitMultiple(
                df.filter(fold_col != validation_fold), search.settings()
            )
        )
        return [models[index] for index in sorted(models)]

    def evaluate_fold(
        models: Sequence[Transformer], validation_fold: int
    ) -> list[float]:
        validation_df = df.filter(fold_col == validation_fold)
        if isinstance(evaluator, BinaryEvaluator) and {
            type(model) for model in models
        } == {LinearClassifierModel}:
            return evaluator.evaluateModels(validation_df, models)
        return [evaluator.evaluate(model.transform(validation_df)) for model in models]

    pending = []
    with ThreadPoolExecutor(parallelism) as pool:
        for search in searches:
            if hasattr(search.estimator, "fitFolds"):
                fold_models = search.estimator.fitFolds(
                    df, search.settings(), fold_col, folds
                )
            else:
                fold_models = list(
                    pool.map(in_session(fit_fold), repeat(search), folds)
                )
            pending.append(
                (
                    search,
                    fold_models,
                    pool.map(in_session(evaluate_fold), fold_models, folds),
                )
            )
        return [
            Candidate(search, param_map, list(models), list(scores))
            for search, fold_models, fold_scores in pending
            for param_map, models, scores in zip(
                search.settings(), zip(*fold_models), zip(*fold_scores)
            )
        ]


def select_best_candidate(
    candidates: Sequence[Candidate], evaluator: Evaluator
) -> Candidate:
    """Return the candidate with the best mean score, rounded to nine decimals. Ties go to the first; NaN ranks last."""
    sign = 1 if evaluator.isLargerBetter() else -1
    means = [round(sign * candidate.mean_score, 9) for candidate in candidates]
    return candidates[
        max(
            range(len(means)),
            key=lambda i: -math.inf if math.isnan(means[i]) else means[i],
        )
    ]


def tumour_model_selection_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    table: DataFrame | None = None,
    key: str = "case_id",
    label: str = "diagnosis",
    classes: Sequence[str] = ("B", "M"),
    features: Sequence[str] = tuple(TUMOUR_FEATURES),
    losses: Sequence[str] = ("logistic", "hinge"),
    c_values: Sequence[float] = (0.1, 1.0, 9.9),
    tolerance: float = 1e-3,
    searches: list[SearchSpace] | None = None,
    score: Evaluator | str = "tss",
    n_folds: int = 5,
) -> DataFrame:
    """Tune classifiers by cross-validation on shared folds, then refit the best one and evaluate it on the test set.

    Trains on the tumour diagnoses, or on the ``label`` of any ``table``. Only rows with finite ``features`` and one of
    the two ``classes`` (negative first) are used. The last 20% of each class by ``key`` is held out for testing. Unless
    ``searches`` is given, the candidates are linear classifiers for each combination of ``losses`` and ``c_values``,
    with and without class balancing. ``score`` is a ``BinaryEvaluator`` metric name or any evaluator.

    Returns ``fold_scores``, which is empty if a class has too few rows to appear in every fold. Otherwise the job also
    writes all ``candidates``, the best model's ``test_result``, and the model as ``winner`` for ``PipelineModel.load``.
    """
    output_dir = output_dir or new_run_dir(spark, "tumour_model_selection_job")
    table = (
        spark.read.parquet(f"{data_dir}/tumour_cases.parquet")
        if table is None
        else table
    )
    grid = {"cValue": c_values, "balanced": [True, False]}
    searches = searches or [
        SearchSpace(loss, LinearClassifier(loss=loss, tol=tolerance), grid)
        for loss in losses
    ]
    evaluator, metric = (
        (BinaryEvaluator(metricName=score), score)
        if isinstance(score, str)
        else (score, "score")
    )

    negative, positive = classes
    examples = table.select(
        F.col(key).alias("key"),
        F.when(F.col(label) == positive, 1.0)
        .when(F.col(label) == negative, 0.0)
        .alias("label"),
        F.array(*(F.col(name).cast("double") for name in features)).alias("features"),
    ).filter(F.col("label").isNotNull() & is_finite_array("features"))
    examples = assign_folds(examples, "key", "label", n_folds).withColumn(
        "features", array_to_vector("features")
    )
    train_df = examples.filter(F.col("fold") != TEST_FOLD).persist()
    test_df = examples.filter(F.col("fold") == TEST_FOLD)
    sizes = {
        (fold, value): size
        for fold, value, size in train_df.groupBy("fold", "label").count().collect()
    }

    fold_rows = []
    if len(sizes) == 2 * n_folds:
        candidates = cross_validate(train_df, searches, evaluator, n_folds)
        best = select_best_candidate(candidates, evaluator)
        PipelineModel([best.search.estimator.fit(train_df, best.setting)]).save(
            f"{output_dir}/winner"
        )
        predictions = PipelineModel.load(f"{output_dir}/winner").transform(test_df)
        counts = predictions.agg(
            *confusion_counts(
                actual=F.col("label") == 1, predicted=F.col("prediction") == 1
            )
        )
        with_rates(counts).write.parquet(f"{output_dir}/test_result")

        candidate_rows = []
        for candidate_id, candidate in enumerate(candidates, start=1):
            base_fields = {
                "candidate": candidate_id,
                "estimator": candidate.search.name,
                "is_best": candidate is best,
            }
            base_fields[f"mean_{metric}"] = candidate.mean_score
            for fold, (model, value) in enumerate(
                zip(candidate.models, candidate.scores)
            ):
                fold_fields = {
                    "fold": fold,
                    "n_valid": sizes[fold, 0] + sizes[fold, 1],
                    metric: value,
                }
                fold_rows.append(base_fields | fold_fields | _get_model_details(model))
            params = {
                param.name: str(value) for param, value in candidate.setting.items()
            }
            converged = (
                all(row["converged"] for row in fold_rows[-n_folds:])
                if "converged" in fold_rows[-1]
                else None
            )
            candidate_rows.append(
                base_fields | {"setting": params, "converged": converged}
            )
        schema = f"""
            candidate int, estimator string, setting map<string, string>, converged boolean, mean_{metric} double,
            is_best boolean
        """
        spark.createDataFrame(candidate_rows, schema).repartition(1).write.parquet(
            f"{output_dir}/candidates"
        )
    train_df.unpersist()

    schema = f"""
        candidate int, fold int, estimator string, c_value double, balanced boolean, n_valid bigint,
        weights array<double>, objective double, {metric} double, mean_{metric} double, is_best boolean
    """
    spark.createDataFrame(fold_rows, schema).repartition(1).write.parquet(
        f"{output_dir}/fold_scores"
    )
    return spark.read.parquet(f"{output_dir}/fold_scores")


def _get_model_details(model: Transformer) -> dict[str, object]:
    if not isinstance(model, LinearClassifierModel):
        return {}
    return {
        column: model.getOrDefault(param)
        for column, param in MODEL_DETAIL_PARAMS.items()
    }
