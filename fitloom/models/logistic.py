"""Unregularized logistic regression for the High risk band.

Newton's method needs fewer than ten passes over the data, whereas first-order solvers need dozens. It also detects when
no optimum exists, instead of returning arbitrarily large coefficients at the iteration limit.

The solvers operate on ``signed`` vectors: an intercept term of 1 followed by the features, negated for rows with label
0. The dot product of a signed vector and the coefficients is the predicted log-odds of the row's true label.
"""

from collections.abc import Iterator, Sequence
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.functions.linalg import sum_over_partitions, to_matrix
from fitloom.functions.rules import high_risk_label
from fitloom.models.linear_svm import shard_randomly, dot, run_sgd_epoch
from fitloom.operators.splits import assign_stratified_splits
from fitloom.storage import ensure_checkpoint_dir

RECORD_FEATURES = ["age", "juv_fel_count", "priors_count", "days_b_screening_arrest"]
# Only a safeguard against an infinite loop. A fit that reaches this limit is reported as not converged.
MAX_NEWTON_STEPS = 500


class LogisticFit(NamedTuple):
    """Final coefficients, convergence status, and training history as (step number, mean loss, accuracy) tuples.

    ``converged`` means the loss has stopped decreasing, which can also happen when the coefficients diverge.
    ``is_optimum`` means the coefficients have converged too, and ``is_unique_optimum`` means the solution is unique.
    """

    coefficients: np.ndarray
    converged: bool
    is_optimum: bool
    is_unique_optimum: bool
    n_rows: int
    history: list[tuple[int, float, float]]


def minmax_scale_columns(fit_on: DataFrame, names: Sequence[str]) -> list[Column]:
    """Min-max scale each named column to [0, 1] using its range in ``fit_on``. Constant columns map to 0."""
    mins, maxs = fit_on.agg(
        F.struct(*map(F.min, names)), F.struct(*map(F.max, names))
    ).first()
    return [
        (
            F.lit(0.0)
            if col_min == col_max
            else (F.col(name) - float(col_min)) / float(col_max - col_min)
        )
        for name, col_min, col_max in zip(names, mins, maxs)
    ]


def compute_likelihood_aggregates(
    examples: DataFrame, coefficients: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compute the totals (rows, correct predictions, loss), gradient and Hessian for a Newton step in one pass."""
    width = len(coefficients)
    zero = np.zeros(3 + width + width**2)

    def aggregate_partition(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        totals = zero.copy()
        for batch in batches:
            signed = to_matrix(batch["signed"])
            counts = batch["count"].to_numpy().astype(float)
            log_odds = signed @ coefficients
            losses = np.logaddexp(0, -log_odds)
            p_correct = np.exp(-losses)
            p_incorrect = np.exp(-log_odds - losses)
            gradient = (counts * p_incorrect) @ signed
            hessian = (counts * p_correct * p_incorrect * signed.T) @ signed
            totals += np.r_[
                counts.sum(),
                counts @ (log_odds > 0),
                counts @ losses,
                gradient,
                hessian.ravel(),
            ]
        return totals

    scalars, gradient, hessian = np.split(
        sum_over_partitions(examples, aggregate_partition, zero), [3, 3 + width]
    )
    return scalars, gradient, hessian.reshape(width, width)


def fit_by_newton(
    examples: DataFrame, width: int, loss_tolerance: float = 0.0
) -> LogisticFit:
    """Maximize the likelihood of ``signed`` vectors of length ``width``, weighted by ``count``, with Newton's method.

    Steps that increase the loss are halved. Unidentifiable directions, such as that of a constant feature, stay at 0.
    Iteration stops when the coefficients converge or, if only the predictions matter, when the next step is expected
    to reduce the mean loss by less than ``loss_tolerance``.
    """
    examples.persist()
    coefficients = np.zeros(width)
    step = np.zeros(width)
    history = []
    ranks = []
    converged = is_optimum = False
    for _ in range(MAX_NEWTON_STEPS):
        (n_rows, n_correct, loss), gradient, hessian = compute_likelihood_aggregates(
            examples, coefficients + step
        )
        if not n_rows:
            break
        if history and loss / n_rows > history[-1][1] + 1e-12:
            step /= 2
            continue
        coefficients = coefficients + step
        history.append((len(history), float(loss / n_rows), float(n_correct / n_rows)))
        if n_correct == n_rows:
            converged = True
            break  # Perfect separation: scaling up the coefficients always lowers the loss.

        # Scale to a unit diagonal so the rank reflects collinearity rather than feature magnitudes.
        scale = np.sqrt(np.where(np.diag(hessian) > 0, np.diag(hessian), 1))
        solution, _, rank, _ = np.linalg.lstsq(
            hessian / scale / scale[:, None], gradient / scale, rcond=1e-13
        )
        step = solution / scale
        ranks.append(rank)
        if np.abs(step).max() <= 1e-7 * max(np.abs(coefficients).max(), 1):
            # A drop in Hessian rank means the coefficients diverged along a direction whose curvature vanished.
            coefficients = coefficients + step
            converged = True
            is_optimum = bool(rank == ranks[0])
            break
        # A step that still changes the coefficients but barely reduces the loss indicates they are diverging.
        if gradient @ step / 2 < max(loss_tolerance * n_rows, 1e-22):
            converged = True
            break
    examples.unpersist()
    is_unique_optimum = is_optimum and bool(ranks[0] == width)
    return LogisticFit(
        coefficients, converged, is_optimum, is_unique_optimum, int(n_rows), history
    )


def logistic_fit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Regress the High risk label on age and criminal record. Estimates are null without a unique finite optimum."""
    screenings = spark.read.parquet(f"{data_dir}/risk_screenings.parquet")

    ensure_checkpoint_dir(spark)
    # The features are small integers, so pre-aggregate to distinct combinations to avoid a full scan on each pass.
    grouped_df = (
        screenings.select(
            high_risk_label(F.col("score_text")).alias("label"), *RECORD_FEATURES
        )
        .dropna()
        .groupBy("label", *RECORD_FEATURES)
        .count()
        .checkpoint()
    )
    sign = 2.0 * F.col("label") - 1
    signed = F.array(
        sign,
        *(sign * value for value in minmax_scale_columns(grouped_df, RECORD_FEATURES)),
    )
    terms = ["intercept", *RECORD_FEATURES]
    fit = fit_by_newton(grouped_df.select(signed.alias("signed"), "count"), len(terms))

    if fit.is_unique_optimum:
        _, log_loss, _ = fit.history[-1]
        rows = [
            (term, value, fit.n_rows, log_loss)
            for term, value in zip(terms, fit.coefficients.tolist())
        ]
    else:
        rows = [(term, None, fit.n_rows, None) for term in terms]
    model = spark.createDataFrame(
        rows, "term string, coef double, n_rows bigint, log_loss double"
    )

    if output_dir:
        model.write.parquet(f"{output_dir}/logistic_model")
    return model


def cross_entropy_curve(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rate: float = 0.01,
    epochs: int = 3,
    seed: int = 21,
) -> DataFrame:
    """Train the ``logistic_fit`` model with SGD (batch size 1) and report loss and accuracy per epoch and split.

    A stratified 20% is held out for testing. Epoch 0 is the untrained model, which predicts neither label. Test loss
    that rises while training loss keeps falling indicates overfitting from too many epochs.
    """
    screenings = spark.read.parquet(f"{data_dir}/risk_screenings.parquet")

    labeled = screenings.select(
        "screening_id",
        high_risk_label(F.col("score_text")).alias("label"),
        *RECORD_FEATURES,
    )
    labeled = labeled.dropna()
    split_df = assign_stratified_splits(
        labeled, "screening_id", "label", [0, 1], {"test": Fraction(1, 5)}, seed
    )
    shards, _ = shard_randomly(split_df, "screening_id", labeled.count(), seed)
    ensure_checkpoint_dir(spark)
    shards = shards.checkpoint()
    is_train = F.col("split_name") == "train"
    sign = 2.0 * F.col("label") - 1
    signed = F.array(
        sign,
        *(
            sign * value
            for value in minmax_scale_columns(shards.filter(is_train), RECORD_FEATURES)
        ),
    )
    examples = shards.withColumn("signed", signed)

    def sgd_step(coefficients: np.ndarray, batch: np.ndarray) -> np.ndarray:
        p_incorrect = 0.5 - 0.5 * np.tanh(batch @ coefficients / 2)
        return coefficients + rate / len(batch) * (p_incorrect @ batch)

    models = [np.zeros(1 + len(RECORD_FEATURES))]
    for epoch in range(epochs):
        salt = f"epoch {epoch}:{seed}"
        models.extend(
            run_sgd_epoch(
                examples.filter(is_train),
                "screening_id",
                models[-1],
                sgd_step,
                1,
                [None],
                salt,
            )
        )

    log_odds = F.col("log_odds")
    learning_curve = (
        examples.select(
            "split_name",
            "signed",
            F.posexplode(F.array(*map(F.lit, models))).alias("epoch", "model"),
        )
        .withColumn("log_odds", dot("signed", "model"))
        .groupBy("epoch", "split_name")
        .agg(
            F.count("*").alias("n_rows"),
            # Numerically stable log(1 + exp(-x)): the exponent is never positive.
            F.avg(
                F.log1p(F.exp(-F.abs(log_odds))) + F.greatest(-log_odds, F.lit(0.0))
            ).alias("mean_loss"),
            F.avg((log_odds > 0).cast("double")).alias("accuracy"),
        )
    )

    if output_dir:
        learning_curve.write.parquet(f"{output_dir}/cross_entropy_curve")
    return learning_curve
