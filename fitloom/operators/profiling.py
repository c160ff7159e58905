"""Data profiling operators for exploring tables before model training."""

import math
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.functions.linalg import pairwise_moments
from fitloom.functions.partitioning import add_bucketed_positions
from fitloom.functions.rules import all_finite, finite_or_null
from fitloom.storage import ensure_checkpoint_dir
from fitloom.tables import READING_MEASURES, SPECIMEN_MEASURES, TUMOUR_FEATURES

QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}
# A KLL quantile sketch of this size has a typical rank error of 0.01% and is several times faster to build than
# percentile_approx.
SKETCH_SIZE = 8192
# Initial half-width of the bracket around each quartile, as a fraction of the row count.
BRACKET_MARGIN = 0.002


def column_profile(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Profile each reading measure: missing and infinite counts, plus mean, stddev, min and max of finite values."""
    readings = spark.read.parquet(f"{data_dir}/region_readings.parquet")

    values = readings.select(
        F.posexplode(F.array(*READING_MEASURES)).alias("column_no", "value")
    )
    statistics = (
        values.withColumn("finite", finite_or_null(F.col("value")))
        .groupBy("column_no")
        .agg(
            F.count("finite").alias("n_finite"),
            F.count_if(F.isnull("value") | F.isnan("value")).alias("n_missing"),
            F.count_if(F.abs("value") == math.inf).alias("n_infinite"),
            F.avg("finite").alias("mean_value"),
            F.when(F.min("finite") == F.max("finite"), 0.0)
            .otherwise(F.stddev_pop("finite"))
            .alias("deviation"),
            F.min("finite").alias("min_value"),
            F.max("finite").alias("max_value"),
        )
    )
    measures = spark.tvf.posexplode(F.lit(READING_MEASURES)).toDF(
        "column_no", "measure"
    )
    profile = (
        measures.join(statistics, "column_no", "left")
        .fillna(0, ["n_finite", "n_missing", "n_infinite"])
        .drop("column_no")
    )

    if output_dir:
        profile.write.parquet(f"{output_dir}/column_profile")
    return profile


def exact_quartiles(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute linearly interpolated quartiles of each column's finite values: ``measure, n_finite, q25, q50, q75``.

    Spark's exact ``percentile`` holds all of a column's distinct values in one task. To avoid that, a sketch first
    estimates a narrow bracket around each quartile. The 99% of values outside the brackets are reduced to counts
    before the shuffle, and the rest are ranked in parallel buckets. If a quartile falls outside its bracket, the
    computation is retried with wider brackets, ranking all values in the worst case.
    """
    spark = df.sparkSession
    values = df.select(
        F.posexplode(F.array(*columns).cast("array<double>")).alias(
            "column_no", "value"
        )
    )
    values = values.filter(F.abs("value") < math.inf)

    margin = BRACKET_MARGIN
    quartiles = _bracketed_quartiles(values, len(columns), margin)
    while any(column.null_count for column in quartiles.columns):
        margin *= 10
        quartiles = _bracketed_quartiles(values, len(columns), margin)

    measures = spark.tvf.posexplode(F.lit(list(columns))).toDF("column_no", "measure")
    return measures.join(spark.createDataFrame(quartiles), "column_no", "left").select(
        "measure", F.coalesce("n_rows", F.lit(0)).alias("n_finite"), *QUARTILES
    )


def _bracketed_quartiles(values: DataFrame, n_columns: int, margin: float) -> pa.Table:
    """Return the value count and quartiles per ``column_no``. A quartile outside its bracket is null."""
    spark = values.sparkSession
    capped_margin = min(margin, 0.1)
    edge_ranks = F.lit(
        [
            q + offset
            for q in QUARTILES.values()
            for offset in (-capped_margin, capped_margin)
        ]
    )
    brackets = values.groupBy("column_no").agg(
        F.kll_sketch_get_quantile_double(
            F.kll_sketch_agg_double("value", SKETCH_SIZE), edge_ranks
        ).alias("edges"),
        # With few values the margin covers only a few ranks, so rank the whole column.
        ((F.count("*") < 4000) | F.lit(margin > capped_margin)).alias("ranks_all"),
    )

    value, edges = F.col("value"), F.col("edges")
    bracket = (value >= edges[2]).cast("int") + (value >= edges[4]).cast("int")
    low = edges[2 * bracket]
    high = edges[2 * bracket + 1]
    n_buckets = math.ceil(
        int(spark.conf.get("spark.sql.shuffle.partitions")) / n_columns
    )
    sub_bucket = F.coalesce(F.width_bucket(value, low, high, n_buckets), F.lit(1))
    bucket = bracket * (n_buckets + 3) + F.when(value < low, 0).when(
        value > high, n_buckets + 2
    ).otherwise(sub_bucket)
    candidate = F.when(value.between(low, high) | F.col("ranks_all"), value)
    ensure_checkpoint_dir(spark)
    counts = (
        values.join(
            F.broadcast(brackets), "column_no"
        )  # Safe to broadcast: one row per column
        .groupBy("column_no", bucket.alias("bucket"), candidate.alias("value"))
        .count()
        .checkpoint()
    )
    ranked = add_bucketed_positions(
        counts, F.col("bucket"), ["value"], by=["column_no"], weight="count"
    )

    def get_value_at_rank(rank: Column) -> Column:
        return F.max(
            F.when(rank.between(F.col("pos"), F.col("pos") + F.col("count") - 1), value)
        )

    quartile_exprs = []
    for name, q in QUARTILES.items():
        rank = q * (F.col("n_rows") - 1)
        lower_value = get_value_at_rank(F.floor(rank))
        upper_value = get_value_at_rank(F.ceil(rank))
        quartile_exprs.append(
            (lower_value + (rank - F.floor(rank)) * (upper_value - lower_value)).alias(
                name
            )
        )
    return ranked.groupBy("column_no", "n_rows").agg(*quartile_exprs).toArrow()


def column_quantiles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute exact quartiles of each reading measure."""
    readings = spark.read.parquet(f"{data_dir}/region_readings.parquet")

    quartiles = exact_quartiles(readings, READING_MEASURES)

    if output_dir:
        quartiles.write.parquet(f"{output_dir}/column_quantiles")
    return quartiles


def approx_column_quantiles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate quartiles of each reading measure in a single scan, with a rank error within 0.1%."""
    readings = spark.read.parquet(f"{data_dir}/region_readings.parquet")

    sketch = F.kll_sketch_agg_double("value", SKETCH_SIZE)
    sketches = (
        readings.select(
            F.posexplode(F.array(*READING_MEASURES)).alias("column_no", "value")
        )
        .filter(F.abs("value") < math.inf)
        .groupBy("column_no")
        .agg(
            F.count("*").alias("n_finite"),
            F.kll_sketch_get_quantile_double(
                sketch, F.lit(list(QUARTILES.values()))
            ).alias("estimates"),
        )
    )
    measures = spark.tvf.posexplode(F.lit(READING_MEASURES)).toDF(
        "column_no", "measure"
    )
    estimates = (
        measures.join(sketches, "column_no", "left")
        .select("*", F.posexplode(F.lit([25, 50, 75])).alias("place", "percent_no"))
        .select(
            "measure",
            "percent_no",
            F.coalesce("n_finite", F.lit(0)).alias("n_finite"),
            F.get("estimates", "place").alias("estimate"),
        )
    )

    if output_dir:
        estimates.write.parquet(f"{output_dir}/approx_column_quantiles")
    return estimates


def class_distribution(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the count and share of each class or sensitive group in the labeled tables, flagging the smallest.

    Misspelled labels count as separate classes, so the report also exposes label quality issues.
    """
    samples = spark.read.parquet(f"{data_dir}/flare_samples.parquet")
    cases = spark.read.parquet(f"{data_dir}/tumour_cases.parquet")
    labels = spark.read.parquet(f"{data_dir}/garment_labels.parquet")
    screenings = spark.read.parquet(f"{data_dir}/risk_screenings.parquet")

    class_counts = (
        samples.select(F.concat(F.lit("flare_samples/"), "dataset"), "sample_class")
        .union(cases.select(F.lit("tumour_cases"), "diagnosis"))
        .union(labels.select(F.lit("garment_labels"), F.col("class_id").cast("string")))
        .union(screenings.select(F.lit("risk_screenings"), "race"))
        .toDF("population", "class_value")
        .filter(F.col("population").isNotNull() & F.col("class_value").isNotNull())
        .groupBy("population", "class_value")
        .agg(F.count("*").alias("n_rows"))
    )
    # Dirty labels have unbounded cardinality, so compute totals with an aggregation rather than a window.
    population_stats = class_counts.groupBy("population").agg(
        F.sum("n_rows").alias("total"),
        F.min(F.struct("n_rows", "class_value")).alias("smallest"),
    )
    distribution = class_counts.join(population_stats, "population").select(
        "population",
        "class_value",
        "n_rows",
        (F.col("n_rows") / F.col("total")).alias("share"),
        (F.col("class_value") == F.col("smallest.class_value")).alias("is_smallest"),
    )

    if output_dir:
        distribution.write.parquet(f"{output_dir}/class_distribution")
    return distribution


def pairwise_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation of each ordered pair of columns, using rows where both are finite.

    The correlation is null if either column is constant over those rows.
    """
    column_names = F.lit(list(columns))
    pairs = df.sparkSession.tvf.posexplode(column_names).toDF("a", "feature_a")
    pairs = pairs.select("*", F.posexplode(column_names).alias("b", "feature_b"))
    # Use the same join key for (a, b) and (b, a) so the matrix is exactly symmetric.
    pairs = pairs.withColumns({"a": F.least("a", "b"), "b": F.greatest("a", "b")})
    corr = F.try_divide("covariance", F.sqrt("variance_a") * F.sqrt("variance_b"))
    return pairs.join(pairwise_moments(df, columns), ["a", "b"], "left").select(
        "feature_a",
        "feature_b",
        F.coalesce("n_rows", F.lit(0)).alias("n_rows"),
        F.when((F.col("a") == F.col("b")) | (F.abs(corr) > 1), F.signum(corr))
        .otherwise(corr)
        .alias("correlation"),
    )


def correlation_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute correlations between the 30 tumour features, using pairwise deletion for missing values."""
    cases = spark.read.parquet(f"{data_dir}/tumour_cases.parquet")

    correlations = pairwise_correlations(cases, TUMOUR_FEATURES)

    if output_dir:
        correlations.write.parquet(f"{output_dir}/correlation_matrix")
    return correlations


def equal_width_bins(
    df: DataFrame, columns: Sequence[str], n_bins: int = 30
) -> DataFrame:
    """Count each column's values in equal-width bins, including empty bins. Values must be finite.

    A value on an inner edge goes to the upper bin, and the last bin includes the maximum.
    """
    values = df.select(
        F.posexplode(F.array(*columns).cast("array<double>")).alias(
            "column_no", "value"
        )
    )
    padding = F.when(F.min("value") == F.max("value"), 0.5).otherwise(0.0)
    ranges = values.groupBy("column_no").agg(
        (F.min("value") - padding).alias("low"),
        (F.max("value") + padding).alias("high"),
    )

    low = F.col("low")
    span = F.col("high") - F.col("low")
    bin_position = F.try_divide(n_bins * (F.col("value") - low), span)
    bin_no = F.least(F.floor(bin_position + 1e-9), F.lit(n_bins - 1)).cast("int")
    counts = (
        values.join(
            F.broadcast(ranges), "column_no"
        )  # Safe to broadcast: one row per column
        .groupBy("column_no", bin_no.alias("bin_no"))
        .count()
    )
    bins = ranges.withColumn(
        "bin_no", F.explode(F.sequence(F.lit(0), F.lit(n_bins - 1)))
    )
    return bins.join(counts, ["column_no", "bin_no"], "left").select(
        F.get(F.lit(list(columns)), "column_no").alias("column_name"),
        "bin_no",
        (low + F.col("bin_no") * span / n_bins).alias("lower_edge"),
        (low + (F.col("bin_no") + 1) * span / n_bins).alias("upper_edge"),
        F.coalesce("count", F.lit(0)).alias("n_rows"),
    )


def histogram(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, n_bins: int = 30
) -> DataFrame:
    """Compute histograms of each measure and of age (``rings``) for specimens with complete measurements."""
    specimens = spark.read.parquet(f"{data_dir}/abalones.parquet")

    columns = [*SPECIMEN_MEASURES, "rings"]
    bins = equal_width_bins(specimens.filter(all_finite(columns)), columns, n_bins)

    if output_dir:
        bins.write.parquet(f"{output_dir}/histogram")
    return bins
