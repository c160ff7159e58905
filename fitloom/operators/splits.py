"""Reproducible shuffles, holdouts, folds and class balancing.

Split sizes are exact, which ``randomSplit`` and ``sampleBy`` do not guarantee. Randomness comes from hashing row keys,
so results are deterministic regardless of input order or partitioning.
"""

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.functions.partitioning import (
    contiguous_fold_id,
    is_in_last_percent,
    join_lookup,
    add_random_positions,
    salted_join,
    add_sorted_positions,
)
from fitloom.functions.rules import all_finite, high_risk_label
from fitloom.storage import ensure_checkpoint_dir, new_run_dir
from fitloom.tables import SPECIMEN_MEASURES, TUMOUR_FEATURES

# Hold out 20% for testing, then 20% of the remainder for validation: 20% test, 16% validation, 64% train.
TEST_AND_VALIDATION = {"test": Fraction(1, 5), "valid": Fraction(1, 5)}


def seeded_shuffle(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, seed: int = 21
) -> DataFrame:
    """Assign consecutive zero-based positions to screenings in a reproducible random order."""
    screenings = spark.read.parquet(f"{data_dir}/risk_screenings.parquet")

    shuffled = add_random_positions(
        screenings.select("screening_id"), "screening_id", f"shuffle:{seed}"
    )
    shuffled = shuffled.select("screening_id", "pos", "n_rows")

    if output_dir:
        shuffled.write.parquet(f"{output_dir}/shuffled_screenings")
    return shuffled


def assign_minibatches(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_size: int = 16,
    epochs: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Shuffle valid tumour cases for each epoch and assign them to minibatches. The last batch may be smaller."""
    cases = spark.read.parquet(f"{data_dir}/tumour_cases.parquet")

    valid_cases = cases.filter(
        F.col("diagnosis").isin("B", "M") & all_finite(TUMOUR_FEATURES)
    )
    case_epochs = valid_cases.select(
        "case_id", F.explode(F.sequence(F.lit(1), F.lit(epochs))).alias("epoch")
    )
    batch_no = F.floor(F.col("pos") / batch_size)
    batches = add_random_positions(
        case_epochs, "case_id", f"minibatches:{seed}", by=["epoch"]
    ).select(
        "epoch",
        "pos",
        batch_no.alias("batch_no"),
        F.least(F.col("n_rows") - batch_no * batch_size, F.lit(batch_size))
        .cast("int")
        .alias("batch_size"),
        "case_id",
    )

    if output_dir:
        batches.write.parquet(f"{output_dir}/minibatches")
    return batches


def kfold_assign(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_folds: int = 5,
    seed: int = 42,
) -> DataFrame:
    """Randomly assign specimens with complete measurements to folds whose sizes differ by at most one."""
    specimens = spark.read.parquet(f"{data_dir}/abalones.parquet")

    complete_specimens = specimens.filter(
        all_finite([*SPECIMEN_MEASURES, "rings"])
    ).select("specimen_id")
    folds = add_random_positions(
        complete_specimens, "specimen_id", f"folds:{seed}"
    ).select("specimen_id", "n_rows", contiguous_fold_id(n_folds).alias("fold"))

    if output_dir:
        folds.write.parquet(f"{output_dir}/specimen_folds")
    return folds


def gather_by_order(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign positions to each dataset's samples according to the order table, which may omit or repeat samples."""
    samples = spark.read.parquet(f"{data_dir}/flare_samples.parquet")
    sample_order = spark.read.parquet(f"{data_dir}/flare_order.parquet")

    joined = salted_join(sample_order, samples, ["sample_id"], "seq")
    ordered_samples = add_sorted_positions(joined, ["seq"], by=["dataset"]).select(
        "pos", *samples.columns
    )

    if output_dir:
        ordered_samples.write.parquet(f"{output_dir}/ordered_samples")
    return ordered_samples


def ordered_holdout_split(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    test_percent: int = 20,
) -> DataFrame:
    """Hold out the last ``test_percent`` of each dataset's ordered samples, so training rows precede test rows."""
    samples = spark.read.parquet(f"{data_dir}/flare_samples.parquet")
    sample_order = spark.read.parquet(f"{data_dir}/flare_order.parquet")

    joined = salted_join(
        sample_order, samples.select("sample_id", "dataset"), ["sample_id"], "seq"
    )
    split = add_sorted_positions(joined, ["seq"], by=["dataset"]).select(
        "seq",
        "sample_id",
        "dataset",
        "pos",
        F.when(is_in_last_percent(test_percent), "test")
        .otherwise("train")
        .alias("split_name"),
    )

    if output_dir:
        split.write.parquet(f"{output_dir}/sample_holdout")
    return split


def stratified_kfold_assign(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, n_folds: int = 5
) -> DataFrame:
    """Split each dataset's ordered samples into contiguous folds per class, preserving class proportions."""
    samples = spark.read.parquet(f"{data_dir}/flare_samples.parquet")
    sample_order = spark.read.parquet(f"{data_dir}/flare_order.parquet")

    labels = samples.select(
        "sample_id",
        "dataset",
        (F.col("sample_class") == "pos").cast("int").alias("label"),
    )
    joined = salted_join(sample_order, labels, ["sample_id"], "seq")
    folds = add_sorted_positions(joined, ["seq"], by=["dataset", "label"]).select(
        "seq",
        "sample_id",
        "dataset",
        "label",
        contiguous_fold_id(n_folds).alias("fold"),
    )

    if output_dir:
        folds.write.parquet(f"{output_dir}/sample_folds")
    return folds


def allocate_proportional_quotas(total: int, sizes: Sequence[int]) -> list[int]:
    """Allocate ``total`` in proportion to ``sizes`` by the largest remainder method. Ties go to the lowest index."""
    divisions = [divmod(total * size, sum(sizes) or 1) for size in sizes]
    n_unallocated = total - sum(base_quota for base_quota, _ in divisions)
    round_up_indices = sorted(range(len(sizes)), key=lambda i: -divisions[i][1])[
        :n_unallocated
    ]
    return [
        base_quota + (i in round_up_indices)
        for i, (base_quota, _) in enumerate(divisions)
    ]


def assign_stratified_splits(
    df: DataFrame,
    key: str,
    label: str,
    classes: Sequence,
    holdouts: dict[str, Fraction],
    seed: int,
) -> DataFrame:
    """Randomly split rows of the given ``classes``, preserving class proportions in each split.

    Each holdout in turn takes its fraction of the remaining rows, rounded up; the rest are assigned to ``train``.
    Adds ``split_name`` and, for each holdout NAME, ``class_NAME_rows``: the holdout's row count for this row's class.
    """
    df = df.filter(F.col(label).isin(*classes))
    class_counts = dict(df.groupBy(label).count().collect())
    remaining_counts = [class_counts.get(value, 0) for value in classes]

    class_index = F.array_position(F.lit(list(classes)), F.col(label)).cast("int")
    quotas = {}
    for name, fraction in holdouts.items():
        holdout_counts = allocate_proportional_quotas(
            math.ceil(fraction * sum(remaining_counts)), remaining_counts
        )
        remaining_counts = [
            count - quota for count, quota in zip(remaining_counts, holdout_counts)
        ]
        quotas[name] = F.element_at(F.lit(holdout_counts), class_index).cast("bigint")

    end_pos, split_exprs = F.lit(0), []
    for name, quota in quotas.items():
        end_pos += quota
        split_exprs.append(F.when(F.col("pos") < end_pos, name))
    return (
        add_random_positions(df, key, f"{' and '.join(holdouts)}:{seed}", by=[label])
        .withColumns({f"class_{name}_rows": quota for name, quota in quotas.items()})
        .withColumn("split_name", F.coalesce(*split_exprs, F.lit("train")))
        .drop("pos", "n_rows")
    )


def stratified_split(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, seed: int = 42
) -> DataFrame:
    """Split diagnosed tumour cases into 64% training, 16% validation and 20% test, stratified by diagnosis."""
    cases = spark.read.parquet(f"{data_dir}/tumour_cases.parquet").select(
        "case_id", "diagnosis"
    )

    split = assign_stratified_splits(
        cases, "case_id", "diagnosis", ["B", "M"], TEST_AND_VALIDATION, seed
    )
    split = split.select(
        "case_id", "diagnosis", "class_test_rows", "class_valid_rows", "split_name"
    )

    if output_dir:
        split.write.parquet(f"{output_dir}/case_split")
    return split


def mark_balanced_sample(df: DataFrame, key: str, group: str, seed: int) -> DataFrame:
    """Flag rows to keep when downsampling each group to the smallest group's size, stratified by binary ``label``.

    Adds ``quota``, the number of rows to keep for this row's group and label, and the boolean flag ``kept``.
    """
    ensure_checkpoint_dir(df.sparkSession)
    group_counts = (
        df.groupBy(group)
        .agg(F.count("*").alias("size"), F.sum("label").alias("positives"))
        .checkpoint()
    )
    min_group_size = group_counts.agg(F.min("size")).first()[0] or 0

    # Compute min_group_size * positives / size, rounding half down. Use decimal as the product can exceed 64 bits.
    numerator = (
        F.col("positives").cast("decimal(19, 0)") * (2 * min_group_size)
        + F.col("size")
        - 1
    )
    positive_quota = F.call_function("div", numerator, 2 * F.col("size"))
    quotas = group_counts.select(
        group,
        F.posexplode(F.array(min_group_size - positive_quota, positive_quota)).alias(
            "label", "quota"
        ),
    )

    shuffled = add_random_positions(df, key, f"balance:{seed}", by=[group, "label"])
    flagged = join_lookup(shuffled, quotas, [group, "label"], key).withColumn(
        "kept", F.col("pos") < F.col("quota")
    )
    return flagged.drop("pos", "n_rows")


def balance_groups(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, seed: int = 21
) -> DataFrame:
    """Downsample each ``race`` group to the size of the smallest, so that no group dominates training.

    Writes ``balanced_screenings`` with all source columns. Also writes and returns ``balance_choices``.
    """
    output_dir = output_dir or new_run_dir(spark, "balance_groups")
    screenings = spark.read.parquet(f"{data_dir}/risk_screenings.parquet")

    labeled = screenings.select(
        "screening_id", "race", high_risk_label(F.col("score_text")).alias("label")
    ).dropna()
    flagged = mark_balanced_sample(labeled, "screening_id", "race", seed)
    flagged.select("screening_id", "race", "label", "quota", "kept").write.parquet(
        f"{output_dir}/balance_choices"
    )

    flagged = spark.read.parquet(f"{output_dir}/balance_choices")
    balanced = screenings.join(
        flagged.filter(F.col("kept")), "screening_id", "left_semi"
    )
    balanced.write.parquet(f"{output_dir}/balanced_screenings")
    return flagged


def balanced_class_weights(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute flare sample weights that balance the classes within each dataset and sum to its row count."""
    samples = spark.read.parquet(f"{data_dir}/flare_samples.parquet")

    labels = samples.select(
        "sample_id",
        "dataset",
        (F.col("sample_class") == "pos").cast("int").alias("label"),
    )
    ensure_checkpoint_dir(spark)
    counts = (
        labels.groupBy("dataset")
        .agg(F.count("*").alias("n_rows"), F.sum("label").alias("n_pos"))
        .checkpoint()
    )

    n_rows = F.col("n_rows")
    class_size = F.when(F.col("label") == 1, F.col("n_pos")).otherwise(
        n_rows - F.col("n_pos")
    )
    n_classes = F.when(class_size == n_rows, 1).otherwise(2)
    weights = join_lookup(labels, counts, ["dataset"], "sample_id").select(
        "sample_id",
        "dataset",
        "label",
        (n_rows / (n_classes * class_size)).alias("weight"),
    )

    if output_dir:
        weights.write.parquet(f"{output_dir}/sample_weights")
    return weights
