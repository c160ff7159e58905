"""Streaming jobs that update statistics, a fairness audit, a model and predictions as new files arrive.

Each job processes any new input files and returns. Run it on a schedule with the same ``output_dir``, which also
holds the streaming checkpoint, or pass a trigger interval as ``every``, such as ``"1 minute"``, to keep it running.
There are no watermarks: late data is never dropped, so results do not depend on arrival order or batch boundaries.

Upserted tables have one row per key, and each micro-batch rewrites only the day, month or year partitions it
affects. Read them with ``fitloom.streaming.upserts.read_current``.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fitloom.functions.rules import (
    all_finite,
    finite_or_null,
    high_risk_label,
    is_date_string,
    is_finite_array,
)
from fitloom.models.regression import line_fit_aggregates, read_coefficients
from fitloom.operators.evaluation import (
    OUTCOMES,
    confusion_counts,
    with_equalized_odds_gaps,
)
from fitloom.sources.csv_files import DECIMAL_PATTERN, extract_fields
from fitloom.storage import ensure_checkpoint_dir, new_run_dir
from fitloom.streaming.upserts import append, read_current, upsert
from fitloom.tables import (
    COUNTRY_YEARS_SCHEMA,
    CSV_FILES_SCHEMA,
    SOURCE_HEADERS,
    READING_MEASURES,
    REGION_READINGS_SCHEMA,
    RISK_SCREENINGS_SCHEMA,
    SPECIMEN_MEASURES,
)

FILES_PER_BATCH = 1000
SPECIMEN_HEADERS = [SOURCE_HEADERS[name] for name in SPECIMEN_MEASURES]


def stream_scaler_statistics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain ``daily_statistics`` for every measure, so scalers can be refreshed without rescanning history.

    A duplicate reading can arrive arbitrarily late but has the same observation day. Each batch deduplicates against
    the affected day partitions of ``counted_readings`` and appends the new IDs, so no streaming state is needed.
    """
    output_dir = output_dir or new_run_dir(spark, "stream_scaler_statistics")
    ids_path = f"{output_dir}/counted_readings"
    statistics_path = f"{output_dir}/daily_statistics"
    ensure_checkpoint_dir(spark)
    # The braces make the path a glob pattern, so the stream can read either a single file or a directory.
    readings = (
        spark.readStream.schema(REGION_READINGS_SCHEMA)
        .option("maxFilesPerTrigger", FILES_PER_BATCH)
        .parquet(f"{data_dir}/{{region_readings.parquet}}")
        .select("reading_id", F.to_date("observed_at").alias("day"), *READING_MEASURES)
    )

    def upsert_statistics(batch_df: DataFrame, batch_id: int) -> None:
        days = {
            day
            for (day,) in batch_df.select("day")
            .distinct()
            .select(F.col("day").cast("string"))
            .collect()
        }
        partition_filter = F.col("partition").isin(days)
        seen_ids = read_current(
            batch_df.sparkSession, ids_path, batch_id, partition_filter, appended=True
        )
        deduped = batch_df.dropDuplicates(["reading_id"])
        deduped = (
            deduped
            if seen_ids is None
            else deduped.join(seen_ids, "reading_id", "left_anti")
        ).checkpoint()
        append(
            deduped.select("reading_id", "day"),
            ids_path,
            ["reading_id"],
            F.col("day"),
            batch_id,
        )

        partial_stats = (
            deduped.select(
                "day", F.posexplode(F.array(*READING_MEASURES)).alias("place", "value")
            )
            .withColumn("value", finite_or_null(F.col("value")))
            .groupBy("day", "place")
            .agg(
                F.col("day").cast("string").alias("observed_day"),
                F.get(F.lit(READING_MEASURES), "place").alias("measure"),
                F.count("value").alias("n_finite"),
                F.count_if(F.isnull("value")).alias("n_unusable"),
                F.avg("value").alias("mean_value"),
                F.stddev_pop("value").alias("deviation"),
                F.min("value").alias("min_value"),
                F.max("value").alias("max_value"),
            )
            .drop("day", "place")
        )
        stored = read_current(
            batch_df.sparkSession, statistics_path, batch_id, partition_filter
        )
        if stored is not None:
            partial_stats = partial_stats.unionByName(stored)

        # The combined variance of stored and new readings includes a between-group term for the difference in means.
        key_cols = ["observed_day", "measure"]
        n_finite = F.col("n_finite")
        window = Window.partitionBy(*key_cols)
        mean = F.try_divide(
            F.sum(n_finite * F.col("mean_value")).over(window),
            F.sum(n_finite).over(window),
        )
        variance = F.try_divide(
            F.sum(n_finite * (F.pow("deviation", 2) + F.pow("shift", 2))),
            F.sum(n_finite),
        )
        statistics = (
            partial_stats.withColumns(
                {"shift": F.col("mean_value") - mean, "mean_value": mean}
            )
            .groupBy(*key_cols)
            .agg(
                F.sum("n_finite").alias("n_finite"),
                F.sum("n_unusable").alias("n_unusable"),
                F.first("mean_value").alias("mean_value"),
                F.when(F.min("min_value") == F.max("max_value"), 0.0)
                .otherwise(F.sqrt(variance))
                .alias("deviation"),
                F.min("min_value").alias("min_value"),
                F.max("max_value").alias("max_value"),
            )
        )
        upsert(
            statistics.checkpoint(),
            statistics_path,
            key_cols,
            F.col("observed_day"),
            batch_id,
        )

    (
        readings.writeStream.foreachBatch(upsert_statistics)
        .option("checkpointLocation", f"{output_dir}/checkpoints/daily_statistics")
        .trigger(**({"processingTime": every} if every else {"availableNow": True}))
        .start()
        .awaitTermination()
    )
    return read_current(spark, statistics_path)


def stream_ols_refit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
    min_score: float = 4.5,
) -> DataFrame:
    """Maintain ``yearly_lines``: a per-year OLS fit of GDP on happiness for territories scoring above ``min_score``.

    The streaming state holds only a few running moments per year, so a refit processes just the new rows.
    """
    output_dir = output_dir or new_run_dir(spark, "stream_ols_refit")
    ensure_checkpoint_dir(spark)
    country_years = (
        spark.readStream.schema(COUNTRY_YEARS_SCHEMA)
        .option("maxFilesPerTrigger", FILES_PER_BATCH)
        .parquet(f"{data_dir}/{{country_years.parquet}}")
    )

    yearly_fits = (
        country_years.filter(
            all_finite(["ladder_score", "gdp_per_capita"])
            & (F.col("ladder_score") > min_score)
        )
        .groupBy("survey_year")
        .agg(*line_fit_aggregates("ladder_score", "gdp_per_capita"))
    )

    def upsert_fits(updates: DataFrame, batch_id: int) -> None:
        upsert(
            updates.checkpoint(),
            f"{output_dir}/yearly_lines",
            ["survey_year"],
            F.col("survey_year"),
            batch_id,
        )

    (
        yearly_fits.writeStream.outputMode("update")
        .foreachBatch(upsert_fits)
        .option("checkpointLocation", f"{output_dir}/checkpoints/yearly_lines")
        .trigger(**({"processingTime": every} if every else {"availableNow": True}))
        .start()
        .awaitTermination()
    )
    return read_current(spark, f"{output_dir}/yearly_lines")


def stream_equalized_odds(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain ``monthly_audit``: TPR and FPR of the High risk label by race, with gaps from the monthly average."""
    output_dir = output_dir or new_run_dir(spark, "stream_equalized_odds")
    ensure_checkpoint_dir(spark)
    audit_path = f"{output_dir}/monthly_audit"
    key_cols = ["screening_month", "race"]
    screenings = (
        spark.readStream.schema(RISK_SCREENINGS_SCHEMA)
        .option("maxFilesPerTrigger", FILES_PER_BATCH)
        .parquet(f"{data_dir}/{{risk_screenings.parquet}}")
    )

    counts = (
        screenings.withColumn("predicted", high_risk_label(F.col("score_text")))
        .filter(
            F.col("race").isNotNull()
            & F.col("is_recid").isin(0, 1)
            & F.col("predicted").isNotNull()
        )
        .filter(is_date_string(F.col("screening_date"), allow_time=False))
        .groupBy(F.col("screening_date").substr(1, 7).alias("screening_month"), "race")
        .agg(
            *confusion_counts(
                actual=F.col("is_recid") == 1, predicted=F.col("predicted") == 1
            )
        )
    )

    def upsert_audit(updates: DataFrame, batch_id: int) -> None:
        updates = updates.checkpoint()
        months = {
            month for (month,) in updates.select("screening_month").distinct().collect()
        }
        stored = read_current(
            updates.sparkSession, audit_path, batch_id, F.col("partition").isin(months)
        )
        if stored is not None:
            # New counts for one race change the monthly average, so recompute the gaps for every race in that month.
            updates = updates.union(
                stored.join(updates, key_cols, "left_anti").select(*key_cols, *OUTCOMES)
            )
        audit = with_equalized_odds_gaps(updates, audit="screening_month", group="race")
        upsert(
            audit.checkpoint(), audit_path, key_cols, F.col("screening_month"), batch_id
        )

    (
        counts.writeStream.outputMode("update")
        .foreachBatch(upsert_audit)
        .option("checkpointLocation", f"{output_dir}/checkpoints/monthly_audit")
        .trigger(**({"processingTime": every} if every else {"availableNow": True}))
        .start()
        .awaitTermination()
    )
    return read_current(spark, audit_path).select(
        *key_cols, "n_rows", "tpr", "fpr", "tpr_gap", "fpr_gap"
    )


def stream_csv_scoring(
    spark: SparkSession,
    data_dir: str,
    model: DataFrame,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Score each incoming specimen record and append its predicted age or rejection reason to ``scored_records``.

    ``model`` has the columns ``term`` and ``coef_raw``, as returned by ``ols_fit``. Spark's file sink logs the files
    of each committed batch, so readers see every record exactly once, even after a crash.
    """
    output_dir = output_dir or new_run_dir(spark, "stream_csv_scoring")
    files = (
        spark.readStream.schema(CSV_FILES_SCHEMA)
        .option("maxFilesPerTrigger", FILES_PER_BATCH)
        .parquet(f"{data_dir}/{{csv_files.parquet}}")
    )

    records = extract_fields(
        files.filter(F.col("file_name") == "abalones.csv"),
        dict(zip(SPECIMEN_MEASURES, SPECIMEN_HEADERS)),
    )
    parsed = [
        F.when(F.col(name).rlike(DECIMAL_PATTERN), F.col(name).try_cast("double"))
        for name in SPECIMEN_MEASURES
    ]
    intercept, *slopes = read_coefficients(
        model.select("term", "coef_raw"), ["intercept", *SPECIMEN_MEASURES]
    )
    age = sum(
        (slope * F.col("measures")[i] for i, slope in enumerate(slopes)),
        F.lit(intercept),
    )
    status = (
        F.when(F.col("too_long"), "too_long")
        .when(is_finite_array("measures"), "scored")
        .otherwise("unusable")
    )
    scored = (
        records.withColumn("measures", F.array(*parsed))
        .withColumn("status", status)
        .select(
            "file_id",
            "record_no",
            "status",
            F.when(F.col("status") == "scored", age).alias("predicted_rings"),
        )
    )

    (
        scored.writeStream.format("parquet")
        .option("checkpointLocation", f"{output_dir}/checkpoints/scored_records")
        .trigger(**({"processingTime": every} if every else {"availableNow": True}))
        .start(f"{output_dir}/scored_records")
        .awaitTermination()
    )
    return spark.read.schema(scored.schema).parquet(f"{output_dir}/scored_records")
