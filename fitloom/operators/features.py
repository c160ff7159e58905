"""Feature engineering jobs: vector assembly, scaling and categorical encoding.

Fitted scalers and encoders are plain DataFrames that are applied with a join, so they can be fitted on training
data, saved and reused on other datasets.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.functions.partitioning import (
    fits_broadcast,
    join_lookup,
    add_sorted_positions,
)
from fitloom.functions.rules import (
    all_finite,
    finite_or_null,
    high_risk_label,
    is_complete_sample,
    is_date_string,
    is_finite_array,
    malignancy_sign,
)
from fitloom.storage import ensure_checkpoint_dir, new_run_dir
from fitloom.tables import (
    AGE_PREDICTORS,
    BLOCK_SUBSETS,
    FEATURE_BLOCKS,
    GARMENT_NAMES,
    READING_MEASURES,
    SAMPLE_ARRAYS,
    SCREENING_CATEGORICAL_COLUMNS,
    SPECIMEN_MEASURES,
    TUMOUR_FEATURES,
)

# Labels and feature vectors


def map_labels(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Map the raw labels of all three classification tables to numeric labels and display names.

    Rows with unmapped values are kept with null labels, so invalid labels can be traced to their source.
    """
    cases = spark.read.parquet(f"{data_dir}/tumour_cases.parquet")
    screenings = spark.read.parquet(f"{data_dir}/risk_screenings.parquet")
    garments = spark.read.parquet(f"{data_dir}/garment_labels.parquet")

    sign = malignancy_sign(F.col("diagnosis"))
    is_high = high_risk_label(F.col("score_text"))
    class_id = F.when(
        F.col("class_id").between(0, len(GARMENT_NAMES) - 1), F.col("class_id")
    )
    diagnosis_labels = cases.select(
        F.lit("tumour_cases").alias("source"),
        F.col("case_id").alias("row_id"),
        F.col("diagnosis").alias("stored_value"),
        sign.alias("label"),
        F.when(sign == 1, "malignant").when(sign == -1, "benign").alias("label_name"),
    )
    risk_labels = screenings.select(
        F.lit("risk_screenings"),
        "screening_id",
        "score_text",
        is_high,
        F.get(F.lit(["not high", "high"]), is_high),
    )
    garment_labels = garments.select(
        F.lit("garment_labels"),
        "image_id",
        F.col("class_id").cast("string"),
        class_id,
        F.get(F.lit(GARMENT_NAMES), class_id),
    )
    labels = diagnosis_labels.union(risk_labels).union(garment_labels)

    if output_dir:
        labels.write.parquet(f"{output_dir}/labels")
    return labels


def assemble_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build a label (-1 or 1) and a feature vector with a trailing bias term for each tumour case.

    No rows are dropped: invalid values become null elements, and ``is_complete`` flags the cases usable for training.
    """
    cases = spark.read.parquet(f"{data_dir}/tumour_cases.parquet")

    vectors = cases.select(
        "case_id",
        malignancy_sign(F.col("diagnosis")).alias("label"),
        F.array(
            *(finite_or_null(F.col(name)) for name in TUMOUR_FEATURES), F.lit(1.0)
        ).alias("features"),
    ).withColumn(
        "is_complete", F.col("label").isNotNull() & is_finite_array("features")
    )

    if output_dir:
        vectors.write.parquet(f"{output_dir}/case_vectors")
    return vectors


def power_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, degree: int = 2
) -> DataFrame:
    """Build polynomial features for age regression: an intercept and powers of the six predictors, no interactions."""
    specimens = spark.read.parquet(f"{data_dir}/abalones.parquet")

    powers = [
        F.pow(name, power) for power in range(1, degree + 1) for name in AGE_PREDICTORS
    ]
    design_matrix = specimens.filter(all_finite([*SPECIMEN_MEASURES, "rings"])).select(
        "specimen_id", "rings", F.array(F.lit(1.0), *powers).alias("features")
    )

    if output_dir:
        design_matrix.write.parquet(f"{output_dir}/polynomial_design")
    return design_matrix


def slice_feature_blocks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build a feature vector for each complete flare sample and each of the 15 feature block subsets."""
    samples = spark.read.parquet(f"{data_dir}/flare_samples.parquet")

    vectors = samples.filter(is_complete_sample()).select(
        "sample_id", F.concat(*SAMPLE_ARRAYS).alias("vector")
    )
    blocks = vectors.withColumns(
        {
            name: F.slice("vector", indices.start + 1, len(indices))
            for name, indices in FEATURE_BLOCKS.items()
        }
    )
    inputs = blocks.select(
        "sample_id",
        F.posexplode(F.array(*(F.concat(*subset) for subset in BLOCK_SUBSETS))).alias(
            "place", "features"
        ),
    ).select(
        "sample_id",
        (F.col("place") + 1).alias("subset_no"),
        F.get(F.lit([", ".join(subset) for subset in BLOCK_SUBSETS]), "place").alias(
            "feature_set"
        ),
        "features",
    )

    if output_dir:
        inputs.write.partitionBy("subset_no").parquet(f"{output_dir}/subset_inputs")
    return inputs


# Scalers


def fit_z_scaler(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``means`` and population standard ``deviations`` of the finite values in ``columns`` per ``by`` group."""
    statistics = (
        df.select(
            *by,
            F.posexplode(F.array(*columns).cast("array<double>")).alias(
                "place", "value"
            ),
        )
        .withColumn("value", finite_or_null(F.col("value")))
        .groupBy(*by, "place")
        .agg(
            F.avg("value").alias("mean"),
            # Floating-point error can give a constant feature a standard deviation just above 0.
            F.when(F.min("value") < F.max("value"), F.stddev_pop("value"))
            .otherwise(0.0)
            .alias("deviation"),
        )
    )
    return (
        statistics.groupBy(*by)
        .agg(
            F.sort_array(F.collect_list(F.struct("place", "mean", "deviation"))).alias(
                "measures"
            )
        )
        .select(
            *by,
            F.col("measures.mean").alias("means"),
            F.col("measures.deviation").alias("deviations"),
        )
    )


def apply_z_scaler(
    df: DataFrame,
    scaler: DataFrame,
    key: str,
    columns: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Return ``key``, ``by`` and ``z_scores`` (null for invalid values or unseen groups, 0 for constant features)."""

    def compute_z_score(value: Column, index: Column) -> Column:
        centered = finite_or_null(value) - F.col("means")[index]
        stddev = F.col("deviations")[index]
        return F.when(stddev > 0, centered / stddev).when(centered.isNotNull(), 0.0)

    z_scores = F.transform(F.array(*columns).cast("array<double>"), compute_z_score)
    # Zero out the floating-point error left when a value equals its mean.
    z_scores = F.transform(
        z_scores, lambda z: F.when(F.abs(z) < 1e-6, 0.0).otherwise(z)
    )
    df = df.select(*dict.fromkeys([key, *by, *columns]))
    if by:
        df = join_lookup(df, scaler, by, key, "left")
    else:
        df = df.withColumns(
            {name: scaler.select(name).scalar() for name in ("means", "deviations")}
        )
    return df.select(key, *by, z_scores.alias("z_scores"))


def standardize(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Z-score readings within each region, so that regions with different magnitudes are comparable.

    Writes the fitted ``region_scaler`` and returns ``standardized_readings``.
    """
    output_dir = output_dir or new_run_dir(spark, "standardize")
    readings = spark.read.parquet(f"{data_dir}/region_readings.parquet")

    # Checkpoint because both passes need the deduplicated readings, and deduplication is the only large shuffle.
    ensure_checkpoint_dir(spark)
    readings = (
        readings.select("reading_id", "region_id", *READING_MEASURES)
        .dropDuplicates(["reading_id"])
        .checkpoint()
    )
    fit_z_scaler(readings, READING_MEASURES, ["region_id"]).write.parquet(
        f"{output_dir}/region_scaler"
    )
    scaler = spark.read.parquet(f"{output_dir}/region_scaler")

    standardized = apply_z_scaler(
        readings, scaler, "reading_id", READING_MEASURES, ["region_id"]
    )
    standardized.write.parquet(f"{output_dir}/standardized_readings")
    return spark.read.parquet(f"{output_dir}/standardized_readings")


def fit_minmax(df: DataFrame, vector: str, by: str) -> DataFrame:
    """Compute element-wise ``lows`` and ``highs`` of the finite values in a fixed-length array per ``by`` group."""
    bounds = (
        df.select(by, F.posexplode_outer(vector).alias("place", "value"))
        .withColumn("value", finite_or_null(F.col("value")))
        .groupBy(by, "place")
        .agg(F.min("value").alias("low"), F.max("value").alias("high"))
    )
    return (
        bounds.groupBy(by)
        .agg(
            F.sort_array(F.collect_list(F.struct("place", "low", "high"))).alias(
                "places"
            )
        )
        .select(
            by, F.col("places.low").alias("lows"), F.col("places.high").alias("highs")
        )
    )


def apply_minmax(
    df: DataFrame, bounds: DataFrame, vector: str, by: str, row_key: str
) -> DataFrame:
    """Min-max scale a finite ``vector`` with its group's fitted bounds, without clipping. Constant features map to 0.

    Rows whose group has no bounds are dropped.
    """
    # Constant features get an infinite range so that the division yields 0.
    spans = F.zip_with(
        "lows",
        "highs",
        lambda low, high: F.when(low == high, math.inf).otherwise(high - low),
    )
    joined = join_lookup(
        df, bounds.select(by, "lows", spans.alias("spans")), [by], row_key
    )
    offsets = F.zip_with(vector, "lows", lambda value, low: value - low)
    return joined.withColumn(
        vector, F.zip_with(offsets, "spans", lambda x, span: x / span)
    ).select(*df.columns)


def minmax_scale(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    fit_on: str = "2010-15",
) -> DataFrame:
    """Fit min-max bounds on one period's flare samples and apply them to all periods.

    ``n_outside`` counts each sample's out-of-range values, which indicates data drift in later periods.
    Writes the fitted ``feature_bounds`` and returns ``scaled_samples``.
    """
    output_dir = output_dir or new_run_dir(spark, "minmax_scale")
    samples = spark.read.parquet(f"{data_dir}/flare_samples.parquet")

    lengths = F.array(*map(F.array_size, SAMPLE_ARRAYS))
    vectors = samples.filter(lengths == F.lit(list(SAMPLE_ARRAYS.values()))).select(
        "sample_id", "dataset", F.concat(*SAMPLE_ARRAYS).alias("values")
    )
    fitted_bounds = fit_minmax(
        vectors.filter(F.col("dataset") == fit_on), "values", "dataset"
    )
    fitted_bounds.write.parquet(f"{output_dir}/feature_bounds")

    # The bounds table has a single row, or is empty if the period has no samples.
    bounds = spark.read.parquet(f"{output_dir}/feature_bounds")
    lows, highs = F.col("lows"), F.col("highs")

    def scale(value: Column, index: Column) -> Column:
        offset = finite_or_null(value) - lows[index]
        span = highs[index] - lows[index]
        return F.when(span > 0, offset / span).when(offset.isNotNull(), 0.0)

    def is_out_of_range(value: Column, index: Column) -> Column:
        return ((value < lows[index]) | (value > highs[index])) & (
            F.abs(value) < math.inf
        )

    scaled = vectors.withColumns(
        {name: bounds.select(name).scalar() for name in ("lows", "highs")}
    ).select(
        "sample_id",
        "dataset",
        F.transform("values", scale).alias("features"),
        F.size(F.filter("values", is_out_of_range)).alias("n_outside"),
    )
    scaled.write.parquet(f"{output_dir}/scaled_samples")
    return spark.read.parquet(f"{output_dir}/scaled_samples")


# Dates


def find_date_columns(df: DataFrame) -> list[str]:
    """Return the string columns that contain at least one date and no non-date values."""
    string_columns = [name for name, data_type in df.dtypes if data_type == "string"]
    date_checks = (
        df.select(
            F.posexplode(F.array(*string_columns).cast("array<string>")).alias(
                "column_no", "text"
            )
        )
        .groupBy("column_no")
        .agg(F.bool_and(is_date_string(F.col("text"))).alias("only_dates"))
    )
    return [
        string_columns[index]
        for index, only_dates in sorted(date_checks.collect())
        if only_dates
    ]


def replace_dates(df: DataFrame, date_columns: Sequence[str]) -> DataFrame:
    """Replace each date column NAME with ``NAME_month`` and ``NAME_day``."""
    date_parts = {}
    for name in date_columns:
        date = F.col(name).substr(1, 10).try_cast("date")
        date_parts |= {
            f"{name}_month": F.month(date),
            f"{name}_day": F.dayofmonth(date),
        }
    return df.withColumns(date_parts).drop(*date_columns)


def expand_date_columns(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Detect screening columns that hold date strings and replace them with month and day features.

    Writes ``expanded_screenings`` and returns the new features in long format, one row per screening and date column.
    """
    output_dir = output_dir or new_run_dir(spark, "expand_date_columns")
    screenings = spark.read.parquet(f"{data_dir}/risk_screenings.parquet")

    date_columns = find_date_columns(screenings)
    replace_dates(screenings, date_columns).write.parquet(
        f"{output_dir}/expanded_screenings"
    )

    date_parts = F.arrays_zip(
        F.lit(date_columns).cast("array<string>"),
        F.array(*(f"{name}_month" for name in date_columns)).cast("array<int>"),
        F.array(*(f"{name}_day" for name in date_columns)).cast("array<int>"),
    )
    expanded = spark.read.parquet(f"{output_dir}/expanded_screenings")
    return expanded.select(
        "screening_id", F.inline(date_parts).alias("column_name", "month_no", "day_no")
    )


# Categorical encoders


def fit_vocabulary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Assign a zero-based code to each (``feature``, ``category``) pair, ordered by column and then by value.

    The vocabulary stays distributed, so high-cardinality free-text columns are never collected to the driver.
    """
    categories = (
        df.select(F.posexplode(F.array(*columns)).alias("column_no", "category"))
        .dropna()
        .distinct()
    )
    return add_sorted_positions(categories, ["column_no", "category"]).select(
        F.get(F.lit(list(columns)), "column_no").alias("feature"),
        "category",
        F.col("pos").cast("int").alias("code"),
    )


def fit_rank_codes(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rank each feature's categories by mean ``label``, starting at 1. Ties share the lowest rank."""
    category_stats = (
        df.select(
            "label", F.posexplode(F.array(*columns)).alias("column_no", "category")
        )
        .dropna()
        .groupBy("column_no", "category")
        .agg(F.count("*").alias("n_rows"), F.sum("label").alias("n_positive"))
        # Doubles lack the precision to distinguish close ratios of very large counts; 25 decimal places are enough.
        .withColumn(
            "exact_mean",
            F.col("n_positive").cast("decimal(38, 25)")
            / F.col("n_rows").cast("decimal(13, 0)"),
        )
        .withColumnRenamed("n_rows", "size")
    )
    ranked = add_sorted_positions(
        category_stats, ["exact_mean", "category"], by=["column_no"]
    )
    ranks = ranked.groupBy("column_no", "exact_mean").agg(
        (F.min("pos") + 1).alias("code")
    )
    return join_lookup(ranked, ranks, ["column_no", "exact_mean"], "category").select(
        F.get(F.lit(list(columns)), "column_no").alias("feature"),
        "category",
        F.col("size").alias("n_rows"),
        (F.col("n_positive") / F.col("size")).alias("mean_label"),
        "code",
    )


def apply_codes(
    df: DataFrame, codes: DataFrame, columns: Sequence[str], row_key: str
) -> DataFrame:
    """Add ``NAME_code`` for each column from a saved lookup table. Null and unseen categories map to null."""
    can_broadcast = fits_broadcast(codes)
    for name in columns:
        lookup = (
            codes.filter(F.col("feature") == name)
            .select("category", "code")
            .toDF(name, f"{name}_code")
        )
        if can_broadcast:
            df = df.join(F.broadcast(lookup), name, "left")
        else:
            df = join_lookup(
                df, lookup, [name], row_key, "left"
            )  # Only large vocabularies require a shuffle.
    return df


def apply_vocabulary(
    df: DataFrame, vocabulary: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Return each row's ``key`` and sparse one-hot encoding: ``n_indicators``, ``hot_indexes`` and ``hot_names``."""
    codes = [F.col(f"{name}_code") for name in columns]
    names = (
        F.when(code.isNotNull(), F.concat(F.lit(f"{name}_"), name))
        for name, code in zip(columns, codes)
    )
    return apply_codes(df, vocabulary, columns, key).select(
        key,
        F.lit(vocabulary.count()).alias("n_indicators"),
        F.array_compact(F.array(*codes)).alias("hot_indexes"),
        F.array_compact(F.array(*names)).alias("hot_names"),
    )


def one_hot_encode(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """One-hot encode the categorical screening columns as named indicators, without dropping a reference category.

    The output is sparse, so row size does not grow with the number of categories. Writes the fitted ``vocabulary``
    and returns ``indicators``.
    """
    output_dir = output_dir or new_run_dir(spark, "one_hot_encode")
    screenings = spark.read.parquet(f"{data_dir}/risk_screenings.parquet")

    fit_vocabulary(screenings, SCREENING_CATEGORICAL_COLUMNS).write.parquet(
        f"{output_dir}/vocabulary"
    )
    vocabulary = spark.read.parquet(f"{output_dir}/vocabulary")

    indicators = apply_vocabulary(
        screenings, vocabulary, "screening_id", SCREENING_CATEGORICAL_COLUMNS
    )
    indicators.write.parquet(f"{output_dir}/indicators")
    return spark.read.parquet(f"{output_dir}/indicators")


def target_rank_encode(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ordinal-encode each categorical screening column, ranking its categories by their rate of High ratings.

    Writes ``encoded_screenings`` and returns the fitted ``rank_codes``.
    """
    output_dir = output_dir or new_run_dir(spark, "target_rank_encode")
    screenings = spark.read.parquet(f"{data_dir}/risk_screenings.parquet")

    labeled = screenings.withColumn("label", high_risk_label(F.col("score_text")))
    fit_rank_codes(labeled, SCREENING_CATEGORICAL_COLUMNS).write.parquet(
        f"{output_dir}/rank_codes"
    )
    codes = spark.read.parquet(f"{output_dir}/rank_codes")

    encoded = (
        apply_codes(screenings, codes, SCREENING_CATEGORICAL_COLUMNS, "screening_id")
        .withColumns(
            {name: F.col(f"{name}_code") for name in SCREENING_CATEGORICAL_COLUMNS}
        )
        .select(*screenings.columns)
    )
    encoded.write.parquet(f"{output_dir}/encoded_screenings")
    return codes
