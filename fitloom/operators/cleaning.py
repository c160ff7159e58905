"""Jobs that remove the rows and columns a model cannot use.

Most of them write the cleaned table and return a report of what was removed and why.
"""

import math
from collections.abc import Sequence
from fractions import Fraction
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from fitloom.functions.linalg import collect_moments
from fitloom.functions.rules import (
    all_finite,
    finite_or_null,
    is_complete_sample,
    malignancy_sign,
)
from fitloom.operators.profiling import SKETCH_SIZE, exact_quartiles
from fitloom.storage import new_run_dir
from fitloom.tables import (
    AGE_PREDICTORS,
    READING_MEASURES,
    SAMPLE_ARRAYS,
    SPECIMEN_MEASURES,
    TUMOUR_FEATURES,
)

MAX_MISSING_SHARE = Fraction(1, 10)
MAX_DISTINCT_SHARE = Fraction(9, 10)


def select_columns(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    without: Sequence[str] = ("year", "month", "day", "hour"),
) -> DataFrame:
    """Select the numeric screening columns, excluding those whose name contains any substring in ``without``.

    The selection is based on the schema, so new columns are picked up automatically.
    """
    screenings = spark.read.parquet(f"{data_dir}/risk_screenings.parquet")

    numeric_cols = [
        field.name
        for field in screenings.schema
        if isinstance(field.dataType, NumericType)
    ]
    selected = screenings.select(
        *(
            name
            for name in numeric_cols
            if not any(substr in name for substr in without)
        )
    )

    if output_dir:
        selected.write.parquet(f"{output_dir}/numeric_screenings")
    return selected


def filter_rows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    year: int = 2018,
    min_score: float = 4.5,
) -> DataFrame:
    """Return the territories whose happiness score in ``year`` is strictly above ``min_score``."""
    country_years = spark.read.parquet(f"{data_dir}/country_years.parquet")

    # The upper bound excludes NaN, which Spark orders above every number.
    score = F.col("ladder_score")
    filtered = country_years.filter(
        (F.col("survey_year") == year) & (score > min_score) & (score < math.inf)
    )
    filtered = filtered.select(
        "entity", "survey_year", "ladder_score", "gdp_per_capita"
    )

    if output_dir:
        filtered.write.parquet(f"{output_dir}/happy_territories")
    return filtered


def drop_null_rows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    required: Sequence[str] = ("ladder_score", "gdp_per_capita"),
) -> DataFrame:
    """Drop country-year rows with a null or NaN in any ``required`` column."""
    country_years = spark.read.parquet(f"{data_dir}/country_years.parquet")

    complete = country_years.dropna(how="any", subset=list(required))

    if output_dir:
        complete.write.parquet(f"{output_dir}/complete_country_years")
    return complete


def drop_nonfinite_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Drop flare samples whose feature arrays are missing, contain non-finite values or have the wrong length.

    Writes ``kept_samples`` and returns ``sample_verdicts``, the validation result for each sample.
    """
    output_dir = output_dir or new_run_dir(spark, "drop_nonfinite_rows")
    samples = spark.read.parquet(f"{data_dir}/flare_samples.parquet")

    values = F.flatten(F.array_compact(F.array(*SAMPLE_ARRAYS)))
    has_valid_shape = reduce(
        and_,
        (
            F.array_size(name).eqNullSafe(length)
            for name, length in SAMPLE_ARRAYS.items()
        ),
    )
    report = samples.withColumn("kept", is_complete_sample()).select(
        "sample_id",
        "dataset",
        F.when(F.col("kept"), 0)
        .otherwise(
            F.size(F.filter(values, lambda value: finite_or_null(value).isNull()))
        )
        .alias("n_bad"),
        (~has_valid_shape).alias("wrong_shape"),
        "kept",
    )

    samples.filter(is_complete_sample()).write.parquet(f"{output_dir}/kept_samples")
    report.write.parquet(f"{output_dir}/sample_verdicts")
    return spark.read.parquet(f"{output_dir}/sample_verdicts")


def drop_sparse_columns(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Drop screening columns that are more than 10% null, then drop rows that still have missing values.

    Columns are dropped first so that a mostly null column does not eliminate most rows. Writes
    ``complete_screenings`` and returns ``sparse_columns``, with one row per column.
    """
    output_dir = output_dir or new_run_dir(spark, "drop_sparse_columns")
    screenings = spark.read.parquet(f"{data_dir}/risk_screenings.parquet")

    n_rows, *non_null_counts = screenings.agg(
        F.count("*"), *map(F.count, screenings.columns)
    ).first()
    null_counts = {
        name: n_rows - n_present
        for name, n_present in zip(screenings.columns, non_null_counts)
    }
    sparse_cols = [
        name
        for name, n_missing in null_counts.items()
        if n_missing > MAX_MISSING_SHARE * n_rows
    ]

    screenings.drop(*sparse_cols).dropna().write.parquet(
        f"{output_dir}/complete_screenings"
    )
    n_complete = spark.read.parquet(f"{output_dir}/complete_screenings").count()
    report = spark.createDataFrame(
        [
            (name, n_rows, n_missing, name in sparse_cols, n_complete)
            for name, n_missing in null_counts.items()
        ],
        "column_name string, n_rows bigint, n_missing bigint, dropped boolean, n_complete bigint",
    )
    report.write.parquet(f"{output_dir}/sparse_columns")
    return report


def drop_uninformative_columns(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Drop constant and identifier-like screening columns, using exact distinct counts.

    Writes ``informative_screenings``, which retains ``screening_id``, and returns ``column_verdicts``.
    """
    output_dir = output_dir or new_run_dir(spark, "drop_uninformative_columns")
    screenings = spark.read.parquet(f"{data_dir}/risk_screenings.parquet")

    string_values = F.array(
        *(F.col(name).cast("string") for name in screenings.columns)
    )
    counts = (
        screenings.select(F.posexplode(string_values).alias("column_no", "value"))
        .filter(F.col("value").isNotNull())
        .groupBy("column_no")
        .agg(
            F.count("*").alias("n_present"),
            F.count_distinct("value").alias("n_distinct"),
        )
    )
    counts_by_column = {
        row.column_no: (row.n_present, row.n_distinct) for row in counts.collect()
    }

    report_rows = []
    for column_index, name in enumerate(screenings.columns):
        n_present, n_distinct = counts_by_column.get(column_index, (0, 0))
        if n_distinct <= 1:
            verdict = "constant"
        elif n_distinct > MAX_DISTINCT_SHARE * n_present:
            verdict = "identifier"
        else:
            verdict = "keep"
        report_rows.append((name, n_present, n_distinct, verdict))
    selected_cols = [
        name
        for name, *_, verdict in report_rows
        if verdict == "keep" or name == "screening_id"
    ]
    report = spark.createDataFrame(
        report_rows,
        "column_name string, n_present bigint, n_distinct bigint, verdict string",
    )

    screenings.select(*selected_cols).write.parquet(
        f"{output_dir}/informative_screenings"
    )
    report.write.parquet(f"{output_dir}/column_verdicts")
    return report


def approx_identifier_columns(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flag constant and identifier-like screening columns, using HyperLogLog distinct counts accurate to within 5%.

    Only one sketch per column and task is shuffled, whereas exact counts would shuffle every distinct value.
    """
    screenings = spark.read.parquet(f"{data_dir}/risk_screenings.parquet")

    string_values = F.array(
        *(F.col(name).cast("string") for name in screenings.columns)
    )
    column_stats = (
        screenings.select(F.posexplode(string_values).alias("column_no", "value"))
        .filter(F.col("value").isNotNull())
        .groupBy("column_no")
        .agg(
            F.count("*").alias("n_present"),
            (F.min("value") == F.max("value")).alias("is_constant"),
            # Hash first because the sketch ignores empty strings. 2^14 registers give a standard error of 0.8%.
            F.hll_sketch_estimate(F.hll_sketch_agg(F.xxhash64("value"), 14)).alias(
                "distinct_estimate"
            ),
        )
    )
    is_high_cardinality = F.try_divide("distinct_estimate", "n_present") > float(
        MAX_DISTINCT_SHARE
    )
    report = (
        spark.tvf.posexplode(F.lit(screenings.columns))
        .toDF("column_no", "column_name")
        .join(column_stats, "column_no", "left")
        .fillna({"n_present": 0, "is_constant": True, "distinct_estimate": 0})
        .withColumn("is_identifier", ~F.col("is_constant") & is_high_cardinality)
        .drop("column_no")
    )

    if output_dir:
        report.write.parquet(f"{output_dir}/identifier_columns")
    return report


def drop_correlated_columns(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_correlation: float = 0.95,
) -> DataFrame:
    """Drop highly correlated tumour features, keeping those most correlated with the diagnosis.

    Features are ranked by descending absolute correlation with the diagnosis. One is dropped if its absolute correlation
    with an already selected one exceeds ``max_correlation``. Writes ``reduced_cases`` and returns ``feature_verdicts``.
    """
    output_dir = output_dir or new_run_dir(spark, "drop_correlated_columns")
    cases = spark.read.parquet(f"{data_dir}/tumour_cases.parquet")

    labeled = cases.withColumn("label", malignancy_sign(F.col("diagnosis")))
    columns = [*TUMOUR_FEATURES, "label"]
    (moments,) = collect_moments(labeled.filter(all_finite(columns)), columns)
    correlation = moments.correlation
    target_corr = correlation[-1, :-1].tolist()

    selected_indices, report_rows = [], []
    ranked_indices = sorted(
        range(len(TUMOUR_FEATURES)), key=lambda i: -round(abs(target_corr[i]), 9)
    )
    for rank, i in enumerate(ranked_indices, start=1):
        correlated_cols = (
            TUMOUR_FEATURES[j]
            for j in selected_indices
            if abs(correlation[i, j]) > max_correlation
        )
        blocked_by = next(correlated_cols, None)
        if blocked_by is None:
            selected_indices.append(i)
        report_rows.append(
            (TUMOUR_FEATURES[i], target_corr[i], rank, blocked_by is None, blocked_by)
        )
    dropped_cols = [
        name for i, name in enumerate(TUMOUR_FEATURES) if i not in selected_indices
    ]
    report = spark.createDataFrame(
        report_rows,
        "feature string, target_corr double, visit_no int, kept boolean, blocked_by string",
    )

    cases.drop(*dropped_cols).write.parquet(f"{output_dir}/reduced_cases")
    report.write.parquet(f"{output_dir}/feature_verdicts")
    return report


def is_within_iqr_fences(
    column: Column, q25: float | None, q75: float | None
) -> Column:
    """Check whether values are within Tukey's fences, i.e. at most 1.5 * IQR outside the quartiles.

    Low-precision measurements often fall exactly on a fence, so a tolerance stops rounding errors from excluding them.
    """
    if q25 is None:
        return F.lit(False)  # Quartiles are null only when the column has no values.
    margin = 1.5 * (q75 - q25) + 1e-9
    return column.between(q25 - margin, q75 + margin)


def remove_outliers(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep rows within the IQR fences of all ``columns``, using exact quartiles of the unfiltered input."""
    quartiles = exact_quartiles(df, columns).collect()
    return df.filter(
        reduce(
            and_,
            (
                is_within_iqr_fences(F.col(row.measure), row.q25, row.q75)
                for row in quartiles
            ),
        )
    )


def iqr_outlier_filter(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the specimens with complete measurements whose predictors and age are all within their IQR fences."""
    specimens = spark.read.parquet(f"{data_dir}/abalones.parquet")

    complete = specimens.filter(all_finite([*SPECIMEN_MEASURES, "rings"]))
    columns = [*AGE_PREDICTORS, "rings"]
    inliers = remove_outliers(complete, columns).select("specimen_id", *columns)

    if output_dir:
        inliers.write.parquet(f"{output_dir}/typical_specimens")
    return inliers


def approx_iqr_outlier_filter(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Remove outlier readings using IQR fences from approximate quartiles, which avoids sorting the largest table.

    Writes ``kept_readings`` and returns ``fences``: each measure's quartiles and the exact number of complete
    readings outside its fences.
    """
    output_dir = output_dir or new_run_dir(spark, "approx_iqr_outlier_filter")
    readings = spark.read.parquet(f"{data_dir}/region_readings.parquet")

    complete = readings.filter(all_finite(READING_MEASURES))
    sketch = F.kll_sketch_agg_double("value", SKETCH_SIZE)
    estimates = dict(
        complete.select(
            F.posexplode(F.array(*READING_MEASURES)).alias("column_no", "value")
        )
        .groupBy("column_no")
        .agg(F.kll_sketch_get_quantile_double(sketch, F.lit([0.25, 0.75])))
        .collect()
    )
    quartiles = {
        name: estimates.get(i, [None, None]) for i, name in enumerate(READING_MEASURES)
    }
    checks = [
        is_within_iqr_fences(F.col(name), q25, q75)
        for name, (q25, q75) in quartiles.items()
    ]
    is_inlier = reduce(and_, checks)

    n_rows, n_kept, *inlier_counts = complete.agg(
        F.count("*"), F.count_if(is_inlier), *map(F.count_if, checks)
    ).first()
    report = spark.createDataFrame(
        [
            (name, n_rows, *quartiles[name], n_rows - count, n_kept)
            for name, count in zip(quartiles, inlier_counts)
        ],
        "measure string, n_rows bigint, q25 double, q75 double, n_outside bigint, n_kept bigint",
    )

    complete.filter(is_inlier).write.parquet(f"{output_dir}/kept_readings")
    report.write.parquet(f"{output_dir}/fences")
    return report
