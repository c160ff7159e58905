"""Streaming jobs that incrementally update flare features and forecasts from the live feeds.

See ``fitloom.streaming.monitors`` for scheduling and restarts. Neither job uses Spark's state store: all state is
persisted in tables partitioned by day, and each micro-batch reads only the partitions it affects.
"""

import logging
import math
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fitloom.functions.partitioning import salted_join
from fitloom.functions.rules import finite_or_null
from fitloom.models import kernel_svm
from fitloom.operators.features import apply_minmax
from fitloom.operators.time_windows import (
    PEAK_KEY,
    time_slices_for_skewed_regions,
    clean_readings,
    build_forecast_features,
    next_issue_time,
    summarize_slots,
    compute_trailing_min_max,
)
from fitloom.storage import ensure_checkpoint_dir, has_committed_files, new_run_dir
from fitloom.streaming.monitors import FILES_PER_BATCH
from fitloom.streaming.upserts import append, read_current, upsert
from fitloom.tables import FLARE_EVENTS_SCHEMA, READING_MEASURES, REGION_READINGS_SCHEMA

logger = logging.getLogger(__name__)

# Approximate row limit per task, since feature generation sorts several wide rows for every reading.
ROWS_PER_TASK = 100_000


def stream_trailing_range(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain ``flare_ranges``: the range of each measure from 48 to 24 hours before each flare's peak.

    The table stores the running min and max for each range, and each batch updates them. These updates are
    idempotent, so readings need no deduplication.
    """
    output_dir = output_dir or new_run_dir(spark, "stream_trailing_range")
    ranges_path = f"{output_dir}/flare_ranges"
    ensure_checkpoint_dir(spark)
    readings = (
        spark.readStream.schema(REGION_READINGS_SCHEMA)
        .option("maxFilesPerTrigger", FILES_PER_BATCH)
        .parquet(f"{data_dir}/{{region_readings.parquet}}")
    )

    def upsert_ranges(batch_df: DataFrame, batch_id: int) -> None:
        # A reading can only fall into the windows of flares that peak one or two calendar days later.
        candidate_days = F.array(
            F.date_add(F.to_date("time"), 1), F.date_add(F.to_date("time"), 2)
        )
        affected = (
            batch_df.select("region_id", F.explode(candidate_days).alias("peak_day"))
            .distinct()
            .checkpoint()
        )
        days = {
            day
            for (day,) in affected.select(F.col("peak_day").cast("string"))
            .distinct()
            .collect()
        }
        first_day, last_day = (
            F.lit(agg_fn(days, default=None)).cast("timestamp_ntz")
            for agg_fn in (min, max)
        )
        flares = (
            batch_df.sparkSession.read.parquet(f"{data_dir}/flare_events.parquet")
            .filter(F.col("peak_time").between(first_day, last_day + timedelta(days=1)))
            .select(
                "flare_id",
                "region_id",
                "peak_time",
                F.to_date("peak_time").alias("peak_day"),
            )
            .distinct()
            .join(affected, ["region_id", "peak_day"], "left_semi")
            .checkpoint()
        )
        slices = time_slices_for_skewed_regions(
            batch_df, flares.withColumnRenamed("peak_time", "time")
        )
        peak_bounds = compute_trailing_min_max(
            flares.select(*PEAK_KEY).distinct(), batch_df, slices
        )
        bounds = salted_join(
            flares, peak_bounds.filter(F.col("n_readings") > 0), PEAK_KEY, "flare_id"
        )

        stored = read_current(
            batch_df.sparkSession, ranges_path, batch_id, F.col("partition").isin(days)
        )
        if stored is not None:
            stored = stored.select(
                "flare_id", F.struct("lows", "highs").alias("stored")
            )
            lows = F.zip_with(
                "lows",
                F.coalesce("stored.lows", "lows"),
                lambda new, old: F.least(new, old),
            )
            highs = F.zip_with(
                "highs",
                F.coalesce("stored.highs", "highs"),
                lambda new, old: F.greatest(new, old),
            )
            bounds = bounds.join(stored, "flare_id", "left").withColumns(
                {"lows": lows, "highs": highs}
            )

        maxmin = F.zip_with("highs", "lows", lambda high, low: high - low)
        updates = bounds.select(
            "flare_id", "region_id", "peak_day", "lows", "highs", maxmin.alias("maxmin")
        )
        upsert(
            updates.checkpoint(), ranges_path, ["flare_id"], F.col("peak_day"), batch_id
        )

    (
        clean_readings(readings)
        .writeStream.foreachBatch(upsert_ranges)
        .option("checkpointLocation", f"{output_dir}/checkpoints/flare_ranges")
        .trigger(**({"processingTime": every} if every else {"availableNow": True}))
        .start()
        .awaitTermination()
    )
    return read_current(spark, ranges_path).select("flare_id", "region_id", "maxmin")


def merge_slots(
    new_slots: DataFrame, stored_slots: DataFrame | None, regions: DataFrame
) -> DataFrame:
    """Merge ``new_slots`` with the ``stored_slots`` of the affected ``regions``, from each region's ``first_day`` on.

    The ``before`` column forward-fills the latest prior value of each measure, so older slots never need to be read.
    An empty sentinel slot at ``date.max`` preserves these values for regions that stop reporting.
    """
    sentinel_slots = regions.select(
        "region_id", F.lit(date.max).cast("timestamp_ntz").alias("time")
    )
    slots = new_slots.withColumn(
        "before", F.lit(None).cast("array<double>")
    ).unionByName(sentinel_slots, True)
    if stored_slots is not None:
        recent_slots = stored_slots.join(regions, "region_id").filter(
            F.to_date("time") >= F.col("first_day")
        )
        slots = slots.unionByName(recent_slots.select(*stored_slots.columns))

    indices = range(len(READING_MEASURES))
    # A region has at most eight slots per day, so window partitions stay small even for skewed regions.
    by_region = Window.partitionBy("region_id").orderBy("time")
    preceding = by_region.rowsBetween(Window.unboundedPreceding, -1)
    unbounded = by_region.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    before = [
        F.coalesce(
            F.last(F.col("latest")[i]["value"], True).over(preceding), F.col("start")[i]
        )
        for i in indices
    ]
    return (
        slots.groupBy("region_id", "time")
        .agg(
            F.array(*(F.min(F.col("lows")[i]) for i in indices)).alias("lows"),
            F.array(*(F.max(F.col("highs")[i]) for i in indices)).alias("highs"),
            F.array(*(F.max(F.col("latest")[i]) for i in indices)).alias("latest"),
            F.max("before").alias("before"),
        )
        # Seed the forward fill from the earliest stored slot, whose ``before`` covers all older, unread slots.
        .withColumn("start", F.first("before", True).over(unbounded))
        .withColumn("before", F.array(*before))
        .drop("start")
    )


def set_shuffle_partitions(
    batch_session: SparkSession, spark: SparkSession, n_rows: int
) -> None:
    """Scale the shuffle partitions of ``batch_session`` to ``n_rows``, with the setting in ``spark`` as the minimum."""
    partitions_key = "spark.sql.shuffle.partitions"
    coalesce_key = "spark.sql.adaptive.coalescePartitions.enabled"
    configured = int(spark.conf.get(partitions_key))
    required = math.ceil(n_rows / ROWS_PER_TASK)
    batch_session.conf.set(partitions_key, max(configured, required))
    # AQE coalesces partitions by compressed size, which underestimates the memory footprint of sparse rows.
    batch_session.conf.set(
        coalesce_key, "false" if required > configured else spark.conf.get(coalesce_key)
    )


def stream_flare_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
    c_value: float = kernel_svm.DEFAULT_C,
    gamma: str = "scale",
    balanced: bool = True,
    n_landmarks: int = kernel_svm.LANDMARKS,
    shard_rows: int = kernel_svm.SHARD_ROWS,
    tolerance: float = kernel_svm.SOLVER_TOLERANCE,
    n_buckets: int = 2,
) -> DataFrame:
    """Maintain ``forecasts``: every six hours, whether each active region will have a major flare within 24 hours.

    A region is active at an issue time if it has reported since the previous one and has enough history for all
    features. The first run trains a kernel classifier on the full archive and saves it for later runs. If the archive
    is missing either class, no model is trained and the feeds are left unprocessed until a later run.

    The feeds are reduced to ``region_slots`` and ``flare_activity``. Each batch rescores the affected regions from
    their earliest change onward, so new readings refine the upcoming forecast and late data corrects earlier ones.
    Tables are partitioned by day and hashed by region into ``n_buckets``, so a late row only causes partitions in its
    own bucket to be read and rewritten. Use many buckets for large feeds, and never change the count once tables exist.
    """
    output_dir = output_dir or new_run_dir(spark, "stream_flare_forecast")
    slots_path = f"{output_dir}/region_slots"
    activity_path = f"{output_dir}/flare_activity"
    ensure_checkpoint_dir(spark)
    if not has_committed_files(spark, f"{output_dir}/model"):
        samples = spark.read.parquet(f"{data_dir}/flare_samples.parquet")
        # Checkpoint to prevent constant folding of ``dataset``, which would leave downstream joins without a join key.
        scaled, bounds = kernel_svm.scale_samples(
            samples.withColumn("dataset", F.lit("archive")).checkpoint()
        )
        fitted = kernel_svm.fit_on_all_rows(
            scaled, c_value, gamma, balanced, n_landmarks, shard_rows, tolerance
        )
        if fitted.isEmpty():
            logger.warning(
                "The archive lacks one of the two classes, so no forecasts are made yet."
            )
            return spark.createDataFrame(
                [],
                "region_id long, issued_at timestamp_ntz, decision double, predicted int",
            )
        # Store the model and its scaling bounds in a single row so an interrupted write cannot leave a partial model.
        fitted.join(bounds, "dataset").coalesce(1).write.mode("append").parquet(
            f"{output_dir}/model"
        )

    readings = (
        spark.readStream.schema(REGION_READINGS_SCHEMA)
        .option("maxFilesPerTrigger", FILES_PER_BATCH)
        .parquet(f"{data_dir}/{{region_readings.parquet}}")
    )
    flares = (
        spark.readStream.schema(FLARE_EVENTS_SCHEMA)
        .option("maxFilesPerTrigger", FILES_PER_BATCH)
        .parquet(f"{data_dir}/{{flare_events.parquet}}")
    )
    flares = flares.filter(F.col("region_id").isNotNull()).select(
        "flare_id",
        "region_id",
        F.col("peak_time").alias("time"),
        finite_or_null(F.col("activity_score")).alias("score"),
    )

    bucket = F.pmod(F.xxhash64("region_id"), F.lit(n_buckets))

    def partition_key(time_col: str) -> Column:
        return F.concat_ws("_", F.to_date(time_col), bucket)

    def upsert_forecasts(batch_df: DataFrame, batch_id: int) -> None:
        batch_session = batch_df.sparkSession
        is_flare = F.col("flare_id").isNotNull()
        # Feature lookback is at most one day, except for the latest values, which are forward-filled into every slot.
        first_day = F.date_sub(F.to_date(F.min("time")), 1).alias("first_day")
        region_aggs = (
            F.min("time").alias("changed_from"),
            first_day,
            F.count("*").alias("n_rows"),
        )
        regions = batch_df.groupBy("region_id").agg(*region_aggs).checkpoint()
        bucket_stats = (
            regions.groupBy(bucket)
            .agg(F.min("first_day").cast("string"), F.sum("n_rows"))
            .collect()
        )
        first_day_by_bucket = {bucket_id: day for bucket_id, day, _ in bucket_stats}
        start_days = F.lit(
            [first_day_by_bucket.get(bucket_id) for bucket_id in range(n_buckets)]
        ).cast("array<string>")
        is_recent = F.col("partition") >= F.get(
            start_days, F.substring_index("partition", "_", -1).try_cast("int")
        )

        seen = read_current(
            batch_session, activity_path, batch_id, is_recent, appended=True
        )
        stored_slots = read_current(batch_session, slots_path, batch_id, is_recent)
        n_stored = sum(df.count() for df in (seen, stored_slots) if df is not None)
        set_shuffle_partitions(
            batch_session,
            spark,
            n_stored + sum(n_rows for _, _, n_rows in bucket_stats),
        )

        new_flares = batch_df.filter(is_flare).select(*flares.columns).distinct()
        new_flares = (
            new_flares
            if seen is None
            else new_flares.join(seen, "flare_id", "left_anti")
        ).checkpoint()
        append(new_flares, activity_path, ["flare_id"], partition_key("time"), batch_id)
        activity = new_flares if seen is None else new_flares.unionByName(seen)
        slots = merge_slots(
            summarize_slots(batch_df.filter(~is_flare)), stored_slots, regions
        ).checkpoint()
        upsert(
            slots, slots_path, ["region_id", "time"], partition_key("time"), batch_id
        )

        seed_slots = slots.groupBy("region_id").agg(
            (F.min("time") - timedelta(days=2)).alias("time"),
            F.transform(
                F.min_by("before", "time"), lambda value: F.struct(value.alias("value"))
            ).alias("latest"),
        )
        slots = slots.filter(F.to_date("time") < date.max)
        spine = (
            slots.join(regions, "region_id")
            .withColumn("issued_at", next_issue_time(F.col("time")))
            .filter(F.col("issued_at") >= F.col("changed_from"))
            .select("region_id", "issued_at")
            .distinct()
            .checkpoint()
        )
        features = build_forecast_features(
            spine, slots.unionByName(seed_slots, allowMissingColumns=True), activity
        )
        features = features.withColumn("dataset", F.lit("archive")).checkpoint()

        model = batch_session.read.parquet(f"{output_dir}/model").limit(1)
        scaled = apply_minmax(features, model, "features", "dataset", "region_id")
        forecasts = (
            kernel_svm.with_decisions(scaled, kernel_svm.to_support_vectors(model))
            .drop("dataset")
            .checkpoint()
        )
        upsert(
            forecasts,
            f"{output_dir}/forecasts",
            ["region_id", "issued_at"],
            partition_key("issued_at"),
            batch_id,
        )

    (
        clean_readings(readings)
        .unionByName(flares, allowMissingColumns=True)
        .writeStream.foreachBatch(upsert_forecasts)
        .option("checkpointLocation", f"{output_dir}/checkpoints/forecasts")
        .trigger(**({"processingTime": every} if every else {"availableNow": True}))
        .start()
        .awaitTermination()
    )
    return read_current(spark, f"{output_dir}/forecasts")
