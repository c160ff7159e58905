"""Linear support vector machines for tumour classification: scoring, training, early stopping and active learning.

Each case has a feature vector x of 30 z-scores and a bias term of 1, and a label y of -1 or 1. Training uses the
``signed`` vector y * x, whose dot product with the weights is the margin; the hinge loss is max(0, 1 - margin).

Full-batch training takes one Spark pass per step. A job per mini-batch would be too expensive for SGD, so each
task trains on its own random shard, and the weights are averaged across shards (Zinkevich et al., 2010).
"""

import math
from collections.abc import Callable, Iterator, Sequence
from fractions import Fraction
from functools import reduce
from itertools import count, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.functions.linalg import iter_minibatches, sum_over_partitions, to_matrix
from fitloom.functions.partitioning import (
    is_in_last_percent,
    join_lookup,
    add_sorted_positions,
)
from fitloom.functions.rules import all_finite, malignancy_sign
from fitloom.models.regression import read_coefficients
from fitloom.operators.evaluation import with_rates
from fitloom.operators.splits import assign_stratified_splits
from fitloom.storage import ensure_checkpoint_dir, new_run_dir
from fitloom.tables import TUMOUR_FEATURES

TERMS = [*TUMOUR_FEATURES, "bias"]
PENALTY = 0.01
# By default, training stops early after PATIENCE consecutive steps that improve validation loss by at most MIN_GAIN.
PATIENCE, MIN_GAIN = 5, 0.01
TARGET_ACCURACY = 0.9
# Maps each active learning strategy to the sign applied to the loss so that the next case to label sorts first.
STRATEGIES = {"smallest": 1, "largest": -1}
# Number of models that each task holds in memory at a time.
MODELS_PER_PASS = 1000
# A top-k query sends k rows from every partition to a single task. Above this total, rank the rows in parallel instead.
MAX_TOP_K_ROWS = 30_000


def prepare_labeled_cases(cases: DataFrame) -> DataFrame:
    """Return ``case_id``, ``label`` and ``features`` for cases with a valid diagnosis and 30 finite features."""
    return (
        cases.withColumn("label", malignancy_sign(F.col("diagnosis")))
        .filter(F.col("label").isNotNull() & all_finite(TUMOUR_FEATURES))
        .select("case_id", "label", F.array(*TUMOUR_FEATURES).alias("features"))
    )


def standardize_features(fit_on: DataFrame, sign: Column | float = 1.0) -> Column:
    """Standardize ``features``, append the bias term and multiply by ``sign``. Constant features map to 0.

    The means and population standard deviations are computed from ``fit_on``.
    """
    stats = (
        fit_on.select(F.posexplode("features").alias("place", "value"))
        .groupBy("place")
        .agg(F.avg("value"), F.stddev_pop("value"), F.min("value") < F.max("value"))
    )
    means = np.zeros(len(TUMOUR_FEATURES))
    stddevs = np.full(len(TUMOUR_FEATURES), np.inf)
    for i, mean, stddev, has_variance in stats.collect():
        if has_variance:
            means[i], stddevs[i] = mean, stddev
    centre, scale = F.lit(means), F.lit(stddevs)
    z_scores = F.transform("features", lambda x, i: sign * (x - centre[i]) / scale[i])
    return F.concat(z_scores, F.array(F.lit(sign).cast("double")))


def dot(vector: Column | str, weights: Column | str) -> Column:
    """Return the dot product of two array columns."""
    return F.aggregate(
        F.zip_with(vector, weights, lambda x, w: x * w),
        F.lit(0.0),
        lambda acc, x: acc + x,
    )


# Scoring with existing models


def linear_svm_predict(
    spark: SparkSession, data_dir: str, model: DataFrame, output_dir: str | None = None
) -> DataFrame:
    """Classify each case using a ``model`` table of ``term`` and ``weight``, as returned by ``linear_svm_fit``.

    The prediction is the sign of the decision value. Cases with a missing or non-finite feature get null outputs.
    """
    cases = spark.read.parquet(f"{data_dir}/tumour_cases.parquet")

    weights = F.lit(read_coefficients(model.select("term", "weight"), TERMS))
    vectors = cases.withColumn("features", F.array(*TUMOUR_FEATURES))
    is_complete = all_finite(TUMOUR_FEATURES)
    margin = F.when(
        is_complete, dot(standardize_features(vectors.filter(is_complete)), weights)
    )
    predictions = vectors.select("case_id", margin.alias("margin"))
    predictions = predictions.withColumn(
        "predicted", F.signum("margin").try_cast("int")
    )

    if output_dir:
        predictions.write.parquet(f"{output_dir}/case_predictions")
    return predictions


def hinge_loss(
    spark: SparkSession, data_dir: str, models: DataFrame, output_dir: str | None = None
) -> DataFrame:
    """Compute each model's margin violation count and mean hinge loss, with and without the L2 penalty.

    ``models`` has one ``weight`` per ``model_no`` and ``term``; missing terms default to 0. Models are scored in
    blocks of about ``MODELS_PER_PASS``, with one pass over the cases per block.
    """
    cases = prepare_labeled_cases(
        spark.read.parquet(f"{data_dir}/tumour_cases.parquet")
    )

    weights_by_term = F.map_from_entries(
        F.collect_list(F.struct("term", F.col("weight").cast("double")))
    )
    weight_vectors = (
        models.filter(F.col("term").isin(TERMS))
        .groupBy("model_no")
        .agg(weights_by_term.alias("by_term"))
        .select(
            "model_no",
            F.transform(
                F.lit(TERMS), lambda term: F.nvl(F.col("by_term")[term], F.lit(0.0))
            ),
        )
        .toDF("model_no", "weights")
    )
    n_blocks = max(math.ceil(weight_vectors.count() / MODELS_PER_PASS), 1)
    signed = cases.select(standardize_features(cases, F.col("label")).alias("signed"))

    margins = []
    for block_no in range(n_blocks):
        block = weight_vectors.filter(
            F.pmod(F.xxhash64("model_no"), F.lit(n_blocks)) == block_no
        )
        pairs = signed.select(
            "signed",
            F.inline(
                block.agg(F.collect_list(F.struct("model_no", "weights"))).scalar()
            ),
        )
        margins.append(
            pairs.select("model_no", dot("signed", "weights").alias("margin"))
        )
    losses = (
        reduce(DataFrame.union, margins)
        .groupBy("model_no")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(F.col("margin") < 1).alias("n_violations"),
            F.avg(F.greatest(1 - F.col("margin"), F.lit(0.0))).alias("mean_loss"),
        )
    )
    report = (
        weight_vectors.join(losses, "model_no", "left")
        .fillna(0, ["n_rows", "n_violations"])
        .withColumn(
            "penalized_loss",
            F.col("mean_loss") + PENALTY / 2 * dot("weights", "weights"),
        )
        .drop("weights")
    )

    if output_dir:
        report.write.parquet(f"{output_dir}/hinge_losses")
    return report


# Full-batch training


class EvaluationResult(NamedTuple):
    """Evaluation metrics for multiple models and sets of cases. Every field is indexed by set, then by model."""

    n_rows: np.ndarray
    n_right: np.ndarray
    n_wrong: np.ndarray
    loss: np.ndarray
    pull: (
        np.ndarray
    )  # negative subgradient of the loss: the mean signed vector, counting cases with margin >= 1 as 0


def evaluate(cases: DataFrame, n_sets: int, models: np.ndarray) -> EvaluationResult:
    """Evaluate each row of ``models`` on each set in one pass. ``cases`` needs ``signed`` and the ``in_set`` flags."""
    shape = (n_sets, len(models), 4 + models.shape[1])

    def aggregate_partition(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        totals = np.zeros(shape)
        for batch in batches:
            vectors = to_matrix(batch["signed"])
            for set_totals, set_mask in zip(totals, to_matrix(batch["in_set"]).T):
                signed = vectors[set_mask]
                margins = models @ signed.T
                set_totals[:, 0] += len(signed)
                set_totals[:, 1] += (margins > 0).sum(axis=1)
                set_totals[:, 2] += (margins < 0).sum(axis=1)
                set_totals[:, 3] += np.maximum(1 - margins, 0).sum(axis=1)
                set_totals[:, 4:] += (margins < 1).astype(float) @ signed
        return totals

    totals = sum_over_partitions(cases, aggregate_partition, np.zeros(shape))
    n_rows, n_correct, n_incorrect = np.moveaxis(
        totals[:, :, :3].astype(np.int64), 2, 0
    )
    means = totals[:, :, 3:] / np.maximum(n_rows, 1)[:, :, None]
    return EvaluationResult(
        n_rows, n_correct, n_incorrect, loss=means[:, :, 0], pull=means[:, :, 1:]
    )


def svm_fit_early_stop(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    c_value: float = 5.0,
    rate: float = 0.002,
    max_steps: int = 200,
    penalty: float = PENALTY,
    patience: int = PATIENCE,
    min_gain: float = MIN_GAIN,
    window: int = 1,
) -> DataFrame:
    """Train with full-batch subgradient descent and early stopping, and return the per-step training history.

    A step counts as a stall if validation loss has improved by at most ``min_gain`` over the last ``window`` steps.
    Training stops after ``patience`` consecutive stalls. The last 20% of each diagnosis by id is held out for
    validation and is not used to fit the scaling or the weights.
    """
    cases = prepare_labeled_cases(
        spark.read.parquet(f"{data_dir}/tumour_cases.parquet")
    )

    cases = add_sorted_positions(cases, ["case_id"], by=["label"])
    is_train = ~is_in_last_percent(20)
    signed = standardize_features(cases.filter(is_train), F.col("label"))
    vectors = cases.select(
        signed.alias("signed"), F.array(is_train, ~is_train).alias("in_set")
    ).persist()

    # A single pass computes both the losses after a step and the subgradient for the next one.
    weights = np.zeros(len(TERMS))
    steps = []
    n_stalls = 0
    result = evaluate(vectors, 2, weights[None])
    while result.n_rows[0, 0] and len(steps) < max_steps and n_stalls < patience:
        weights = weights + rate * (c_value * result.pull[0, 0] - penalty * weights)
        result = evaluate(vectors, 2, weights[None])
        train_loss, valid_loss = result.loss[:, 0].tolist()
        n_stalls = (
            n_stalls + 1
            if len(steps) >= window and valid_loss >= steps[-window][3] - min_gain
            else 0
        )
        steps.append(
            (len(steps) + 1, weights.tolist(), train_loss, valid_loss, n_stalls)
        )
    vectors.unpersist()
    history = spark.createDataFrame(
        steps,
        "step_no int, weights array<double>, train_loss double, valid_loss double, n_stalls int",
    )

    if output_dir:
        history.write.parquet(f"{output_dir}/training_history")
    return history


# Stochastic training

UpdateRule = Callable[[np.ndarray, np.ndarray], np.ndarray]


class TrainingResult(NamedTuple):
    """Final weights, number of steps per shard, and a history of (step number, training loss, validation loss)."""

    weights: np.ndarray
    n_steps: int
    losses: list[tuple[int, float, float]]


def make_hinge_update(
    c_value: float, rate: float, penalty: float = PENALTY
) -> UpdateRule:
    """Return a subgradient update function that maps weights and a batch of signed vectors to new weights."""

    def update_weights(weights: np.ndarray, batch: np.ndarray) -> np.ndarray:
        neg_gradient = (batch @ weights < 1) @ batch / len(batch)
        return weights + rate * (c_value * neg_gradient - penalty * weights)

    return update_weights


def shard_randomly(
    df: DataFrame, key: str, n_rows: int, seed: int, n_shards: int = 0
) -> tuple[DataFrame, int]:
    """Randomly repartition rows into one partition per shard, and return the result with the shard count.

    More shards add parallelism and larger shards converge better, so unless ``n_shards`` is given, both count and size
    scale with the square root of the row count. Neither depends on the cluster, so results are reproducible.
    """
    n_shards = n_shards or max(math.ceil(math.sqrt(n_rows) / 20), 1)
    shard_id = F.pmod(F.xxhash64(F.lit(f"shards:{seed}"), key), F.lit(n_shards)).cast(
        "int"
    )
    return df.repartitionById(n_shards, shard_id), n_shards


def run_sgd_epoch(
    shards: DataFrame,
    key: str,
    start: np.ndarray,
    step: UpdateRule,
    batch_size: int,
    snapshot_steps: Sequence[int | None],
    seed: str,
) -> np.ndarray:
    """Shuffle the rows within each shard and run one SGD epoch over its ``signed`` vectors from the ``start`` weights.

    Returns the weights averaged across shards at each of the ascending ``snapshot_steps``; None means end of epoch.
    """

    def train_partition(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        minibatches = iter_minibatches(
            (to_matrix(batch["signed"]) for batch in batches), batch_size
        )
        weights, n_steps, snapshots = start, 0, []
        for snapshot_step in snapshot_steps:
            for batch in islice(
                minibatches, None if snapshot_step is None else snapshot_step - n_steps
            ):
                weights = step(weights, batch)
                n_steps = n_steps + 1
            # Append a 1 so that the sum also counts the non-empty shards.
            snapshots.append(np.append(weights, 1) * (n_steps > 0))
        return np.array(snapshots)

    shuffled = shards.sortWithinPartitions(F.xxhash64(F.lit(seed), key), key).select(
        "signed"
    )
    sums = sum_over_partitions(
        shuffled, train_partition, np.zeros((len(snapshot_steps), len(start) + 1))
    )
    return (
        sums[:, :-1] / sums[:, -1:]
        if sums[0, -1]
        else np.tile(start, (len(snapshot_steps), 1))
    )


def iter_sgd_chunks(
    shards: DataFrame,
    key: str,
    start: np.ndarray,
    step: UpdateRule,
    batch_size: int,
    seed: str,
    n_steps: int = 100,
) -> Iterator[np.ndarray]:
    """Lazily run the same epoch as ``run_sgd_epoch`` in chunks of ``n_steps``.

    For each chunk, yields the weights averaged across shards after every step. Shards are shuffled once and each
    resumes from its own weights, so a chunk only processes its own rows.
    """
    shuffled = (
        shards.sortWithinPartitions(F.xxhash64(F.lit(seed), key), key)
        .select("signed", F.spark_partition_id().alias("shard"))
        # The lower 33 bits of this id are the row index within the partition.
        .withColumn("place", F.monotonically_increasing_id() % 2**33)
        .persist()
    )
    shard_weights: dict[int, np.ndarray] = {}

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if batches := list(batches):
            shard_id = batches[0]["shard"][0].as_py()
            iterates = [shard_weights.get(shard_id, start)]
            for batch in iter_minibatches(
                (to_matrix(batch["signed"]) for batch in batches), batch_size
            ):
                iterates.append(step(iterates[-1], batch))
            yield pa.record_batch(
                {
                    "shard": [shard_id],
                    "end": [iterates[-1]],
                    "moves": [np.diff(iterates, axis=0).ravel()],
                }
            )

    ensure_checkpoint_dir(shards.sparkSession)
    avg_weights = start
    try:
        for offset in count(0, n_steps * batch_size):
            chunk = shuffled.filter(
                F.col("place").between(offset, offset + n_steps * batch_size - 1)
            )
            updates = chunk.mapInArrow(
                train_partition, "shard long, end array<double>, moves array<double>"
            ).checkpoint()
            deltas = (
                updates.select(F.posexplode("moves"))
                .groupBy("pos")
                .agg(F.sum("col"))
                .toArrow()
                .sort_by("pos")
            )
            if not len(deltas):
                return
            shard_weights.update(
                (shard_id, np.array(weights))
                for shard_id, weights in updates.select("shard", "end").collect()
            )
            avg_iterates = avg_weights + deltas[1].to_numpy().reshape(
                -1, len(start)
            ).cumsum(axis=0) / len(shard_weights)
            yield avg_iterates
            avg_weights = avg_iterates[-1]
    finally:
        shuffled.unpersist()


def train_stochastic(
    cases: DataFrame,
    step: UpdateRule,
    batch_size: int,
    epochs: int,
    stop_early: bool = False,
    seed: int = 0,
    n_shards: int = 0,
) -> TrainingResult:
    """Train with SGD on the ``cases`` where ``trains`` is true; the rest are only used for validation loss.

    Losses are recorded ten times per epoch. With ``stop_early`` they are checked after every step instead, at
    100 steps per pass, and the returned weights are from the step that triggered early stopping.
    """
    n_train = cases.filter(F.col("trains")).count()
    shards, n_shards = shard_randomly(
        cases.select("case_id", "signed", "trains"), "case_id", n_train, seed, n_shards
    )
    shards.persist()
    train_df = shards.filter(F.col("trains"))
    eval_df = shards.select(
        "signed", F.array("trains", ~F.col("trains")).alias("in_set")
    )

    steps_per_epoch = math.ceil(n_train / n_shards / batch_size)
    eval_steps = sorted({math.ceil(steps_per_epoch * i / 10) for i in range(1, 11)})

    def iter_snapshots(
        start: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, int, float, float]]:
        """Lazily yield the weights, step number, training loss and validation loss for each recorded step."""
        for epoch in range(epochs if n_train else 0):
            epoch_seed = f"epoch {epoch}:{seed}"
            if stop_early:
                chunks, steps = iter_sgd_chunks(
                    train_df, "case_id", start, step, batch_size, epoch_seed
                ), count(1)
            else:
                # Shard sizes vary slightly, so take the last snapshot once each shard has finished.
                snapshot_steps = [*eval_steps[:-1], None]
                chunks, steps = [
                    run_sgd_epoch(
                        train_df,
                        "case_id",
                        start,
                        step,
                        batch_size,
                        snapshot_steps,
                        epoch_seed,
                    )
                ], iter(eval_steps)
            for iterates in chunks:
                train_losses, valid_losses = evaluate(
                    eval_df, 2, iterates
                ).loss.tolist()
                yield from zip(
                    iterates,
                    (epoch * steps_per_epoch + i for i in steps),
                    train_losses,
                    valid_losses,
                )
            start = iterates[-1]

    start = np.random.default_rng(seed).uniform(-0.1, 0.1, len(TERMS))
    weights = start
    n_steps = 0
    losses = []
    n_stalls = 0
    for weights, n_steps, train_loss, valid_loss in iter_snapshots(start):
        n_stalls = (
            n_stalls + 1 if losses and valid_loss >= losses[-1][2] - MIN_GAIN else 0
        )
        losses.append((n_steps, train_loss, valid_loss))
        if stop_early and n_stalls == PATIENCE:
            break
    shards.unpersist()
    return TrainingResult(weights, n_steps, losses)


def linear_svm_fit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    c_value: float = 1.0,
    rate: float = 0.03,
    batch_size: int = 16,
    epochs: int = 2,
    seed: int = 0,
    penalty: float = PENALTY,
    n_shards: int = 0,
) -> DataFrame:
    """Train on all valid cases with mini-batch subgradient descent. ``n_shards=0`` sets the shard count automatically.

    Writes ``training_losses`` and returns ``svm_model``: the weights, with their loss and accuracy on all cases.
    """
    output_dir = output_dir or new_run_dir(spark, "linear_svm_fit")
    cases = prepare_labeled_cases(
        spark.read.parquet(f"{data_dir}/tumour_cases.parquet")
    )

    signed = standardize_features(cases, F.col("label"))
    vectors = cases.select(
        "case_id", signed.alias("signed"), F.lit(True).alias("trains")
    ).persist()
    update_rule = make_hinge_update(c_value, rate, penalty)
    trained = train_stochastic(
        vectors, update_rule, batch_size, epochs, seed=seed, n_shards=n_shards
    )
    result = evaluate(
        vectors.select("signed", F.array("trains").alias("in_set")),
        1,
        trained.weights[None],
    )
    vectors.unpersist()

    n_rows = result.n_rows.item()
    metrics = (
        (result.loss.item(), result.n_right.item() / n_rows) if n_rows else (None, None)
    )
    model = spark.createDataFrame(
        [
            (term, weight, n_rows, *metrics)
            for term, weight in zip(TERMS, trained.weights.tolist())
        ],
        "term string, weight double, n_rows bigint, hinge_loss double, accuracy double",
    )
    losses = spark.createDataFrame(
        [row[:2] for row in trained.losses], "step_no bigint, hinge_loss double"
    )

    model.write.parquet(f"{output_dir}/svm_model")
    losses.write.parquet(f"{output_dir}/training_losses")
    return model


# Active learning


def labeling_priority(weights: Sequence[float], strategy: str) -> Column:
    """Return a strategy's sort key for ``signed`` vectors, rounded so that floating-point noise cannot break ties."""
    loss = F.greatest(1 - dot("signed", F.lit(np.asarray(weights))), F.lit(0.0))
    return STRATEGIES[strategy] * F.round(loss, 9)


def top_k_predicate(pool: DataFrame, priority: Column, size: int) -> Column:
    """Return a predicate matching the first ``size`` pool cases, ordered by ``priority`` and then ``case_id``.

    Only the cutoff key is collected to the driver, so wide rows can be filtered without a join.
    """
    keys = pool.select(priority.alias("priority"), "case_id")
    if size * keys.rdd.getNumPartitions() <= MAX_TOP_K_ROWS:
        top_k = keys.orderBy("priority", "case_id").limit(size)
    else:
        top_k = add_sorted_positions(keys, ["priority", "case_id"]).filter(
            F.col("pos") < size
        )
    cutoff = top_k.agg(F.max(F.struct("priority", "case_id"))).first()[0]
    if cutoff is None:
        return F.lit(False)
    return F.struct(priority, "case_id") <= F.struct(
        F.lit(cutoff.priority), F.lit(cutoff.case_id).cast("bigint")
    )


def select_by_loss(
    spark: SparkSession,
    data_dir: str,
    model: DataFrame,
    output_dir: str | None = None,
    size: int = 100,
) -> DataFrame:
    """Select the next cases to label for each strategy: smallest hinge loss and largest hinge loss."""
    cases = prepare_labeled_cases(
        spark.read.parquet(f"{data_dir}/tumour_cases.parquet")
    )

    weights = F.lit(read_coefficients(model.select("term", "weight"), TERMS))
    margin = dot(standardize_features(cases, F.col("label")), weights)
    ensure_checkpoint_dir(spark)
    scored = cases.select(
        "case_id", F.greatest(1 - margin, F.lit(0.0)).alias("loss")
    ).checkpoint()

    selections = []
    for strategy, direction in STRATEGIES.items():
        top_k = (
            scored.withColumn("priority", direction * F.round("loss", 9))
            .orderBy("priority", "case_id")
            .limit(size)
        )
        sorted_cases = F.sort_array(
            F.collect_list(F.struct("priority", "case_id", "loss"))
        )
        selections.append(
            top_k.agg(F.lit(strategy).alias("strategy"), sorted_cases.alias("picks"))
        )
    selected = (
        reduce(DataFrame.union, selections)
        .select("strategy", F.posexplode("picks").alias("place", "pick"))
        .select(
            "strategy",
            (F.col("place") + 1).alias("pick_no"),
            "pick.case_id",
            "pick.loss",
        )
    )

    if output_dir:
        selected.write.parquet(f"{output_dir}/cases_to_label")
    return selected


def apply_selection(
    labeled: DataFrame, pool: DataFrame, selected: DataFrame
) -> DataFrame:
    """Move the ``selected`` ids from the pool to the labeled set, and union both with ``set_name`` and ``moved``.

    Only cases still in the pool can move, so applying a selection is idempotent.
    """
    selected_ids = (
        selected.select("case_id").distinct().withColumn("moved", F.lit(True))
    )
    pool = pool.join(selected_ids, "case_id", "left")
    pool = pool.withColumn(
        "set_name", F.when(F.col("moved"), "labeled").otherwise("pool")
    )
    labeled = labeled.withColumn("set_name", F.lit("labeled"))
    return labeled.unionByName(pool, allowMissingColumns=True).fillna(False, ["moved"])


def move_to_labeled(
    spark: SparkSession,
    labeled: DataFrame,
    pool: DataFrame,
    model: DataFrame,
    output_dir: str | None = None,
    percent: int = 10,
) -> DataFrame:
    """Run one active learning round: move the ``percent`` of the pool with the smallest loss to the labeled set.

    Both inputs use the schema of ``prepare_labeled_cases``. Writes ``selection`` and then the new ``case_sets``,
    partitioned by ``set_name``; the inputs are not modified. Returns each case's label and set.
    """
    output_dir = output_dir or new_run_dir(spark, "move_to_labeled")
    labeled, pool = (
        cases.select("case_id", "label", "features") for cases in (labeled, pool)
    )

    priority = labeling_priority(
        read_coefficients(model.select("term", "weight"), TERMS), "smallest"
    )
    scaled_pool = pool.withColumn(
        "signed", standardize_features(labeled.union(pool), F.col("label"))
    )
    is_selected = top_k_predicate(
        scaled_pool, priority, math.ceil(Fraction(percent, 100) * pool.count())
    )
    scaled_pool.filter(is_selected).select("case_id").write.parquet(
        f"{output_dir}/selection"
    )

    case_sets = apply_selection(
        labeled, pool, spark.read.parquet(f"{output_dir}/selection")
    )
    case_sets.write.partitionBy("set_name").parquet(f"{output_dir}/case_sets")
    stored = spark.read.schema(case_sets.schema).parquet(f"{output_dir}/case_sets")
    return stored.select("case_id", "label", "set_name", "moved")


def _fit_each_strategy(
    state: DataFrame, n_steps: int, rate: float
) -> tuple[np.ndarray, EvaluationResult]:
    """Fit one model per strategy from zero weights, sharing one pass over the data per full-batch step.

    In the evaluation result, set k holds the cases labeled by strategy k, and the last set is the validation set.
    """
    n_sets = len(STRATEGIES) + 1
    cases = state.select(
        "signed", F.array(*map(F.isnotnull, STRATEGIES), "validates").alias("in_set")
    )
    cases = cases.filter(F.array_contains("in_set", True)).persist()
    models = np.zeros((len(STRATEGIES), len(TERMS)))
    result = evaluate(cases, n_sets, models)
    for _ in range(n_steps):
        neg_gradients = np.array([result.pull[i, i] for i in range(len(STRATEGIES))])
        models = models + rate * (neg_gradients - PENALTY * models)
        result = evaluate(cases, n_sets, models)
    cases.unpersist()
    return models, result


def active_learning_curve(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_additions: int = 4,
    n_steps: int = 10,
    rate: float = 0.03,
) -> DataFrame:
    """Compute validation metrics as the pool is labeled in equal batches, by smallest or by largest loss.

    Within each diagnosis, ordered by id, the last 20% is the validation set and the first 20% of the rest is the
    initial labeled set. Each round refits from zero weights. Writes ``labeling_rounds``, the first round in which
    each case was used for training, and returns ``learning_curve``.
    """
    output_dir = output_dir or new_run_dir(spark, "active_learning_curve")
    cases = prepare_labeled_cases(
        spark.read.parquet(f"{data_dir}/tumour_cases.parquet")
    )

    cases = add_sorted_positions(cases, ["case_id"], by=["label"])
    n_candidates = F.col("n_rows") - F.ceil(F.col("n_rows") / 5)
    cases = cases.withColumn("validates", F.col("pos") >= n_candidates)
    # One column per strategy holds the first round in which the case is labeled, or null while it is unlabeled.
    first_round = F.when(F.col("pos") < F.ceil(n_candidates / 5), 0)
    state = cases.select(
        "case_id",
        "validates",
        standardize_features(cases.filter(~F.col("validates")), F.col("label")).alias(
            "signed"
        ),
        *(first_round.alias(strategy) for strategy in STRATEGIES),
    ).checkpoint()
    in_pool = {
        strategy: ~F.col("validates") & F.col(strategy).isNull()
        for strategy in STRATEGIES
    }
    labels_per_round = math.ceil(
        state.filter(in_pool["smallest"]).count() / n_additions
    )

    rows = []
    for round_no in range(n_additions + 1):
        models, result = _fit_each_strategy(state, n_steps, rate)
        if not result.n_rows[0, 0]:
            break  # Too few cases to form an initial labeled set.

        column_updates = {}
        for i, strategy in enumerate(STRATEGIES):
            accuracy = float(result.n_right[-1, i] / result.n_rows[-1, i])
            metrics = (float(result.loss[-1, i]), accuracy, accuracy >= TARGET_ACCURACY)
            rows.append((strategy, round_no, int(result.n_rows[i, i]), *metrics))
            if round_no < n_additions:
                priority = labeling_priority(models[i], strategy)
                is_selected = top_k_predicate(
                    state.filter(in_pool[strategy]), priority, labels_per_round
                )
                column_updates[strategy] = F.when(
                    in_pool[strategy] & is_selected, round_no + 1
                ).otherwise(F.col(strategy))
        if column_updates:
            state = state.withColumns(column_updates).checkpoint()

    curve = spark.createDataFrame(
        rows,
        "strategy string, round_no int, n_labeled bigint, valid_loss double, valid_accuracy double, reached boolean",
    )
    rounds = state.filter(~F.col("validates")).unpivot(
        "case_id", list(STRATEGIES), "strategy", "round_no"
    )

    curve.write.parquet(f"{output_dir}/learning_curve")
    rounds.write.parquet(f"{output_dir}/labeling_rounds")
    return curve


def train_with_active_learning(
    cases: DataFrame,
    strategy: str = "smallest",
    target: float = TARGET_ACCURACY,
    growth: int = 1,
    initial_fraction: Fraction = Fraction(1, 5),
    seed: int = 0,
    n_shards: int = 0,
) -> tuple[TrainingResult, DataFrame]:
    """Label a stratified sample of the ``trains`` cases, then add more until validation accuracy reaches ``target``.

    Each round adds one case and retrains from scratch. If the target may be unreachable on a large pool, set ``growth``
    to 2 to double the number added each round, which exhausts any pool in a few dozen rounds. Returns the last training
    result and, per round, the labeled count, the validation metrics and the first selected case with its loss.
    """
    spark = cases.sparkSession
    is_train = F.col("trains")
    ensure_checkpoint_dir(spark)
    splits = assign_stratified_splits(
        cases.filter(is_train),
        "case_id",
        "label",
        [-1, 1],
        {"seed": initial_fraction},
        seed,
    )
    candidates = splits.select(
        "case_id", "signed", "trains", (F.col("split_name") == "seed").alias("is_seed")
    )
    candidates = candidates.checkpoint()
    n_labeled, n_candidates = candidates.agg(
        F.count_if("is_seed"), F.count("*")
    ).first()
    validation_df = cases.filter(~is_train)
    eval_df = validation_df.select(
        "signed", F.array(F.col("label") > 0, F.col("label") < 0).alias("in_set")
    )

    # The vectors are checkpointed once. Only the table of added ids changes between rounds.
    added_ids = candidates.select("case_id", F.lit(True).alias("is_added")).limit(0)
    flagged_cases = candidates.withColumn("is_added", F.lit(False))
    rounds = []
    is_labeled = F.col("is_seed") | F.col("is_added").eqNullSafe(True)
    for round_no in count():
        round_cases = flagged_cases.filter(is_labeled).unionByName(
            validation_df, allowMissingColumns=True
        )
        trained = train_stochastic(
            round_cases,
            make_hinge_update(1.0, 0.001),
            batch_size=1,
            epochs=1,
            seed=seed,
            n_shards=n_shards,
        )

        result = evaluate(eval_df, 2, trained.weights[None])
        n_pos, n_neg = result.n_rows[:, 0].tolist()
        tp = int(result.n_right[0, 0])
        fp = int(result.n_wrong[1, 0])
        round_stats = (round_no, n_labeled, tp, fp, n_pos - tp, n_neg - fp)
        target_reached = result.n_right.sum() / max(n_pos + n_neg, 1) >= target
        if n_labeled == n_candidates or target_reached:
            rounds.append((*round_stats, None, None))
            break

        pool = flagged_cases.filter(~is_labeled)
        priority = labeling_priority(trained.weights, strategy)
        n_selected = min(growth**round_no, n_candidates - n_labeled)
        selected = pool.filter(top_k_predicate(pool, priority, n_selected)).select(
            priority.alias("priority"), "case_id"
        )
        selected = selected.checkpoint()
        top_case = selected.orderBy("priority", "case_id").first()
        rounds.append((*round_stats, top_case.case_id, abs(top_case.priority)))
        added_ids = (
            added_ids.union(selected.select("case_id", F.lit(True)))
            .hint("rebalance")
            .checkpoint()
        )
        flagged_cases = join_lookup(
            candidates, added_ids, ["case_id"], "case_id", "left"
        )
        n_labeled = n_labeled + n_selected

    counts = spark.createDataFrame(
        rounds,
        """round_no int, n_labeled bigint, tp bigint, fp bigint, fn bigint, tn bigint, picked_case_id bigint,
        picked_loss double""",
    )
    metric_cols = ["n_valid", "accuracy", "pos_precision", "pos_recall"]
    metrics = (
        with_rates(counts.filter(F.col("n_labeled") > 0))
        .withColumnsRenamed({"n_rows": "n_valid", "tpr": "pos_recall"})
        .select("round_no", "n_labeled", *metric_cols, "picked_case_id", "picked_loss")
    )
    return trained, metrics


def active_learning(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strategy: str = "smallest",
    target: float = TARGET_ACCURACY,
    growth: int = 1,
    start_percent: int = 20,
    seed: int = 0,
    n_shards: int = 0,
) -> DataFrame:
    """Find how many labels are needed to reach a target validation accuracy, labeling one more case per round.

    Writes the final ``svm_model`` and returns ``active_rounds``, one row per round. Stops at the first round that
    reaches ``target``. If the initially labeled ``start_percent`` of the cases is enough, no more are selected.
    """
    output_dir = output_dir or new_run_dir(spark, "active_learning")
    cases = prepare_labeled_cases(
        spark.read.parquet(f"{data_dir}/tumour_cases.parquet")
    )

    ensure_checkpoint_dir(spark)
    cases = assign_stratified_splits(
        cases, "case_id", "label", [-1, 1], {"valid": Fraction(1, 5)}, seed
    )
    cases = cases.withColumn("trains", F.col("split_name") == "train").checkpoint()
    signed = standardize_features(cases.filter(F.col("trains")), F.col("label"))
    vectors = cases.select("case_id", "label", "trains", signed.alias("signed"))
    trained, rounds = train_with_active_learning(
        vectors, strategy, target, growth, Fraction(start_percent, 100), seed, n_shards
    )
    model = spark.createDataFrame(
        zip(TERMS, trained.weights.tolist()), "term string, weight double"
    )

    model.write.parquet(f"{output_dir}/svm_model")
    rounds.write.parquet(f"{output_dir}/active_rounds")
    return rounds
