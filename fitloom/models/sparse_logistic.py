"""L2-regularized logistic regression on high-dimensional sparse input, and a model that one-hot encodes categories.

Each row is stored as the indices and values of its non-zero features, so its size is independent of the feature count.
The solver is L-BFGS, which stores a few vectors of that dimension and never materializes the full Hessian.

MLlib's L-BFGS scales each feature by its standard deviation even with standardization disabled. That inflates the
penalty's curvature for rare indicators, so larger datasets need more passes. This solver instead preconditions each
step with a cheap Hessian approximation: a dense block for the most frequent features, and the diagonal for the rest.
"""

from collections import deque
from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitloom.functions.linalg import sum_over_partitions
from fitloom.functions.rules import finite_or_null
from fitloom.operators.features import apply_codes, fit_vocabulary
from fitloom.storage import ensure_checkpoint_dir

# The coefficients are broadcast on every pass and take 64 MB at this limit.
MAX_WIDTH = 2**23
# Number of features in the dense Hessian block, and number of recent L-BFGS correction pairs to keep.
DENSE_FEATURES = 48
LBFGS_HISTORY_SIZE = 10


class SparseFit(NamedTuple):
    """Result of a fit. ``converged`` is true if the gradient's infinity norm is within the tolerance."""

    weights: np.ndarray
    intercept: float
    objective: float
    converged: bool
    n_passes: int


class _ObjectiveState(NamedTuple):
    """Objective value and derivatives at ``point``, a coefficient vector whose last element is the intercept."""

    point: np.ndarray
    objective: float
    gradient: np.ndarray
    diagonal: np.ndarray
    dense_hessian: np.ndarray


def sparse_columns(vector_col: str) -> dict[str, Column]:
    """Extract ``indices`` and ``values`` from a column of sparse or dense Spark ML vectors."""
    vector_struct = F.unwrap_udt(vector_col)
    dense_indices = F.transform(vector_struct["values"], lambda _, index: index)
    return {
        "indices": F.coalesce(vector_struct["indices"], dense_indices),
        "values": vector_struct["values"],
    }


def fit_sparse_logistic(
    train_df: DataFrame,
    width: int,
    penalty: float = 0.005,
    tolerance: float = 1e-10,
    max_passes: int = 200,
) -> SparseFit:
    """Minimize the mean log loss plus ``penalty`` times the sum of squared weights. The intercept is not penalized.

    ``train_df`` has a ``label`` of 0 or 1, feature ``indices`` below ``width``, and finite feature ``values``.
    It must contain both classes, and should be cached or checkpointed because every pass scans it.
    """
    if width > MAX_WIDTH:
        raise ValueError(
            f"{width} features are more than the {MAX_WIDTH} whose weights can be broadcast."
        )
    train_df = train_df.select(
        F.col("label").cast("double"),
        F.array_append(F.col("indices").cast("array<int>"), width).alias("indices"),
        F.array_append(F.col("values").cast("array<double>"), 1.0).alias("values"),
    )
    entries = train_df.select(
        F.inline(F.arrays_zip("indices", "values")).alias("index", "value")
    )
    counts = entries.filter(F.col("value") != 0).groupBy("index").count()
    most_frequent = (
        counts.orderBy(F.desc("count"), F.desc("index")).limit(DENSE_FEATURES).collect()
    )
    dense = np.array([index for index, _ in most_frequent], int)
    l2_diagonal = np.r_[np.full(width, 2 * penalty), 0]

    def evaluate(point: np.ndarray) -> _ObjectiveState:
        point_bc = train_df.sparkSession.sparkContext.broadcast(point)
        zero = np.zeros(2 + 2 * len(point) + len(dense) ** 2)
        totals = sum_over_partitions(
            train_df, partial(_aggregate_partition, point=point_bc, dense=dense), zero
        )
        point_bc.destroy()
        (_, loss), gradient, diagonal, hessian = np.split(
            totals / totals[0], 2 + len(point) * np.arange(3)
        )
        hessian = hessian.reshape(len(dense), -1) + np.diag(l2_diagonal[dense])
        objective = float(loss + l2_diagonal @ point**2 / 2)
        return _ObjectiveState(
            point,
            objective,
            gradient + l2_diagonal * point,
            diagonal + l2_diagonal,
            hessian,
        )

    current = evaluate(np.zeros(width + 1))
    history = deque(maxlen=LBFGS_HISTORY_SIZE)
    step_size = 1.0
    n_passes = 1
    while (
        not (converged := np.abs(current.gradient).max() <= tolerance)
        and n_passes < max_passes
    ):
        step = -step_size * _inverse_hessian_times_gradient(current, dense, history)
        trial = evaluate(current.point + step)
        n_passes = n_passes + 1
        # Armijo backtracking, with slack because the final steps improve the objective by less than its rounding error.
        if (
            not trial.objective
            <= current.objective + 1e-4 * step @ current.gradient + 1e-13
        ):
            step_size /= 2
            continue
        grad_delta = trial.gradient - current.gradient
        # Exclude large steps from the history, since they give a poor estimate of the curvature at the new point.
        if (
            step @ grad_delta > 0
            and current.objective - trial.objective < 1e-4 * trial.objective
        ):
            history.append((step, grad_delta))
        current, step_size = trial, 1.0
    return SparseFit(
        current.point[:-1],
        float(current.point[-1]),
        current.objective,
        bool(converged),
        n_passes,
    )


def _aggregate_partition(
    batches: Iterator[pa.RecordBatch], point: Broadcast, dense: np.ndarray
) -> np.ndarray:
    """Sum the row count, loss, gradient, Hessian diagonal and ``dense`` Hessian block over one partition."""
    n_terms, n_rows, loss = len(point.value), 0, 0.0
    gradient = np.zeros(n_terms)
    diagonal = np.zeros(n_terms)
    hessian = np.zeros((len(dense), len(dense)))
    # Map all features outside the dense block to an extra last column, which is discarded.
    block_columns = np.full(n_terms, len(dense))
    block_columns[dense] = np.arange(len(dense))
    for batch in batches:
        indices, values = (
            batch[name].flatten().to_numpy() for name in ("indices", "values")
        )
        row_indices = np.repeat(
            np.arange(len(batch)), pc.list_value_length(batch["indices"])
        )
        signs = 2 * batch["label"].to_numpy() - 1
        margins = signs * np.bincount(row_indices, values * point.value[indices])
        losses = np.logaddexp(0, -margins)
        p_correct = np.exp(-losses)
        p_incorrect = np.exp(-margins - losses)
        n_rows = n_rows + len(batch)
        loss = loss + losses.sum()
        np.add.at(gradient, indices, -(signs * p_incorrect)[row_indices] * values)
        np.add.at(diagonal, indices, (p_correct * p_incorrect)[row_indices] * values**2)
        matrix = np.zeros((len(batch), len(dense) + 1))
        matrix[row_indices, block_columns[indices]] = values
        hessian += ((p_correct * p_incorrect * matrix.T) @ matrix)[:-1, :-1]
    return np.r_[n_rows, loss, gradient, diagonal, hessian.ravel()]


def _inverse_hessian_times_gradient(
    state: _ObjectiveState, dense: np.ndarray, history: Sequence[tuple]
) -> np.ndarray:
    """Apply the L-BFGS two-loop recursion (Nocedal, 1980) to the (step, gradient delta) pairs in ``history``."""
    residual, alphas = state.gradient.copy(), []
    for step, grad_delta in reversed(history):
        alphas.append(step @ residual / (step @ grad_delta))
        residual -= alphas[-1] * grad_delta
    direction = residual / np.where(state.diagonal > 0, state.diagonal, np.inf)
    direction[dense] = np.linalg.lstsq(
        state.dense_hessian, residual[dense], rcond=1e-13
    )[0]
    for (step, grad_delta), alpha in zip(history, reversed(alphas)):
        direction += (alpha - grad_delta @ direction / (step @ grad_delta)) * step
    return direction


def fit_indicator_model(
    train_df: DataFrame,
    key: str,
    label: str,
    numbers: Sequence[str],
    categories: Sequence[str],
    penalty: float = 0.005,
) -> DataFrame:
    """Fit a logistic regression on min-max scaled ``numbers`` and one-hot encoded ``categories``.

    Only rows with a 0/1 ``label`` and finite numeric features are used. A null category sets no indicator. Returns
    one row per term, whose ``kind`` is ``intercept``, ``number`` or ``indicator``. Each term has its ``feature``,
    its ``category`` or ``low`` and ``high`` bounds, and its ``coef``, which is null if either class is absent.
    The intercept row also holds ``categories``, ``objective``, ``n_passes`` and ``converged``.
    """
    spark = train_df.sparkSession
    ensure_checkpoint_dir(spark)
    inputs, cat_cols = _select_model_inputs(
        train_df, key, numbers, categories, F.col(label).cast("double").alias("label")
    )
    inputs = inputs.filter(F.col("label").isin(0, 1) & ~F.exists("numbers", F.isnull))
    values = [F.col("numbers")[i] for i in range(len(numbers))]
    has_both_labels, lows, highs = inputs.agg(
        F.min("label") < F.max("label"),
        F.array(*map(F.min, values)),
        F.array(*map(F.max, values)),
    ).first()
    vocabulary = fit_vocabulary(inputs, cat_cols).checkpoint()
    width = len(numbers) + vocabulary.count()

    fit = SparseFit(np.full(width, np.nan), np.nan, np.nan, converged=False, n_passes=0)
    if has_both_labels:
        scaled = F.array(*map(_minmax_scale, values, lows, highs)).cast("array<double>")
        codes = F.array_compact(
            F.array(*(len(numbers) + F.col(f"{c}_code") for c in cat_cols)).cast(
                "array<int>"
            )
        )
        examples = apply_codes(inputs, vocabulary, cat_cols, "key").select(
            "label",
            F.concat(F.lit(np.arange(len(numbers), dtype=np.int32)), codes).alias(
                "indices"
            ),
            F.concat(scaled, F.array_repeat(F.lit(1.0), F.size(codes))).alias("values"),
        )
        fit = fit_sparse_logistic(examples.persist(), width, penalty)
        examples.unpersist()

    fit_summary = {
        "objective": fit.objective,
        "n_passes": fit.n_passes,
        "converged": fit.converged,
    }
    terms = [
        {"kind": "intercept", "coef": fit.intercept, "categories": list(categories)}
        | fit_summary
    ]
    for name, low, high, coef in zip(numbers, lows, highs, fit.weights):
        terms.append(
            {
                "kind": "number",
                "feature": name,
                "low": low,
                "high": high,
                "coef": float(coef),
            }
        )
    schema = """
        kind string, feature string, category string, low double, high double, coef double, categories array<string>,
        objective double, n_passes int, converged boolean
    """
    # Join the coefficients to the vocabulary to avoid collecting the category strings to the driver.
    coefs = pa.table(
        {"code": np.arange(width - len(numbers)), "coef": fit.weights[len(numbers) :]}
    )
    feature = F.get(
        F.lit(list(categories)), F.substring_index("feature", "_", -1).cast("int")
    )
    indicators = vocabulary.join(spark.createDataFrame(coefs), "code").select(
        F.lit("indicator").alias("kind"), feature.alias("feature"), "category", "coef"
    )
    model = (
        spark.createDataFrame(terms, schema)
        .repartition(1)
        .unionByName(indicators, allowMissingColumns=True)
    )
    return model.withColumns(
        {name: finite_or_null(F.col(name)) for name in ("coef", "objective")}
    )


def apply_indicator_model(df: DataFrame, model: DataFrame, key: str) -> DataFrame:
    """Add the predicted ``probability`` of label 1, using the feature columns recorded in ``model``.

    The probability is null if any numeric feature is not finite. Values are not clipped to the training bounds.
    ``n_unseen`` counts the row's out-of-vocabulary categories, which do not contribute to the score.
    """
    terms = model.filter(F.col("kind") != "indicator").collect()
    (intercept,) = (term for term in terms if term.kind == "intercept")
    numeric_terms = sorted(
        (term for term in terms if term.kind == "number"), key=lambda term: term.feature
    )
    numeric_cols = [term.feature for term in numeric_terms]
    inputs, cat_cols = _select_model_inputs(
        df, key, numeric_cols, intercept.categories, F.struct("*").alias("row")
    )

    feature_index = (
        F.array_position(
            F.lit(intercept.categories).cast("array<string>"), F.col("feature")
        )
        - 1
    )
    coefs = model.filter(F.col("kind") == "indicator").select(
        F.format_string("text_%d", feature_index).alias("feature"),
        "category",
        F.struct("coef").alias("code"),
    )
    log_odds = F.lit(intercept.coef).cast("double")
    n_unseen = F.lit(0)
    for i, term in enumerate(numeric_terms):
        log_odds += F.lit(term.coef) * _minmax_scale(
            F.col("numbers")[i], term.low, term.high
        )
    for name in cat_cols:
        log_odds += F.zeroifnull(F.col(f"{name}_code.coef"))
        n_unseen += (F.isnotnull(name) & F.isnull(f"{name}_code")).cast("int")
    scored = (
        F.col("row")
        .withField("n_unseen", n_unseen)
        .withField("probability", 1 / (1 + F.exp(-log_odds)))
    )
    return (
        apply_codes(inputs, coefs, cat_cols, "key")
        .select(scored.alias("row"))
        .select("row.*")
    )


def _select_model_inputs(
    df: DataFrame,
    key: str,
    numbers: Sequence[str],
    categories: Sequence[str],
    extra_col: Column,
) -> tuple[DataFrame, list[str]]:
    """Return the model inputs, aliased to avoid name collisions, and the aliases of the categorical columns."""
    cat_cols = [f"text_{i}" for i in range(len(categories))]
    values = F.array(
        *(finite_or_null(F.col(name).cast("double")) for name in numbers)
    ).cast("array<double>")
    renamed = (
        F.col(name).cast("string").alias(alias)
        for name, alias in zip(categories, cat_cols)
    )
    return (
        df.select(
            extra_col, F.col(key).alias("key"), values.alias("numbers"), *renamed
        ),
        cat_cols,
    )


def _minmax_scale(value: Column, low: float | None, high: float | None) -> Column:
    return value * 0.0 if low == high else (value - low) / (high - low)
