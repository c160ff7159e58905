"""Time-window features for each flare, computed from its region's data 48 to 24 hours before the peak.

A range join of flares to readings would produce flares x readings rows in a high-volume region. Instead, lookup
timestamps are unioned with the readings and resolved with running aggregates, so the cost is that of a sort regardless
of how many rows each window contains.

Skewed regions are partitioned into time slices that are processed in parallel, with shorter slices for larger regions.
Each slice gets a carry-over row that summarizes the preceding slices and seeds its running aggregate.

Features depend only on a flare's region and peak time. They are computed once per peak and joined back to the flares
at the end. A ``peaks`` DataFrame holds the distinct, non-null pairs of these two columns.
"""

from collections.abc import Callable
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fitloom.functions.partitioning import estimate_salt_buckets, salted_join
from fitloom.functions.rules import (
    finite_or_null,
    is_complete_sample,
    is_finite_array,
    is_major_flare,
)
from fitloom.storage import ensure_checkpoint_dir, new_run_dir
from fitloom.tables import READING_MEASURES, SAMPLE_ARRAYS

# Features capture a region's state LEAD_HOURS before the peak, and its change since each of the LAG_HOURS offsets.
LEAD_HOURS = 24
LAG_HOURS = [48, 42, 36, 30]
PEAK_KEY = ["region_id", "peak_time"]
# Hours between forecast issue times. Every feature lookback offset is a multiple of this interval.
ISSUE_INTERVAL_HOURS = 6
SLICES_PER_PIECE = 16
# Timeline row roles. The values define the sort order of rows with the same timestamp.
START, FACT, END = -1, 0, 1


def clean_readings(readings: DataFrame) -> DataFrame:
    """Select ``region_id``, ``time``, ``reading_id`` and the measures, replacing non-finite values with null."""
    return readings.select(
        "region_id",
        F.col("observed_at").alias("time"),
        "reading_id",
        *(finite_or_null(F.col(name)).alias(name) for name in READING_MEASURES),
    )


def time_slices_for_skewed_regions(*dfs: DataFrame) -> Column | None:
    """Build an expression that maps ``time`` to a slice ID for skewed regions, and to null for all others.

    A region is skewed if it has too many rows across ``dfs`` for one task. Returns None if no region is skewed.
    The skewed regions' time range is split into many more slices than the tasks required, to also distribute bursts.
    """
    events = reduce(
        DataFrame.union, (df.select("region_id", "time") for df in dfs)
    ).dropna()
    n_buckets = estimate_salt_buckets(events, ["region_id"])
    if n_buckets is None:
        return None
    micros = F.timestamp_diff(
        "microsecond", F.lit("1970-01-01").cast("timestamp_ntz"), "time"
    )
    # Derive the slice width from the interquartile range of distinct rows, so outliers and duplicates don't distort it.
    q25, q75 = (
        events.filter(n_buckets > 1)
        .distinct()
        .agg(F.percentile_approx(micros, [0.25, 0.75], 100))
        .first()[0]
    )
    slice_width = F.ceil((q75 - q25 + 1) / (SLICES_PER_PIECE * n_buckets))
    return F.when(
        F.col("region_id").isNotNull() & (n_buckets > 1),
        F.call_function("div", micros, slice_width),
    )


def get_lagged_values(
    peaks: DataFrame, readings: DataFrame, slices: Column | None
) -> DataFrame:
    """Return arrays ``at_24h`` to ``at_48h``: each measure's latest finite value as of that many hours before a peak.

    ``readings`` comes from ``clean_readings``. Timestamp ties are broken by the highest ``reading_id``.
    """
    offset_hours = sorted([LEAD_HOURS, *LAG_HOURS])
    lookups = peaks.withColumn("hours", F.explode(F.lit(offset_hours)))
    lookups = lookups.withColumn(
        "time", F.col("peak_time") - F.make_dt_interval(hours="hours")
    )

    def latest_by(order_col: str) -> list[Column]:
        return [
            F.max_by(name, F.when(F.isnotnull(name), F.col(order_col))).alias(name)
            for name in READING_MEASURES
        ]

    if slices is not None:
        per_timestamp = (
            readings.filter(slices.isNotNull())
            .groupBy("region_id", "time")
            .agg(*latest_by("reading_id"))
        )
        readings = readings.filter(slices.isNull()).unionByName(
            per_timestamp, allowMissingColumns=True
        )
    timeline = readings.unionByName(lookups, allowMissingColumns=True)
    timeline = timeline.withColumn("slice", F.lit(0) if slices is None else slices)
    if slices is not None:
        slice_groups = timeline.filter(slices.isNotNull()).groupBy("region_id", "slice")
        prior_slices = (
            Window.partitionBy("region_id")
            .orderBy("slice")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        carry_over = slice_groups.agg(*latest_by("time")).select(
            "region_id",
            "slice",
            *(
                F.last(name, True).over(prior_slices).alias(name)
                for name in READING_MEASURES
            ),
        )
        timeline = timeline.unionByName(carry_over, allowMissingColumns=True)

    # Nulls sort first, so the carry-over row (null time) comes first and readings precede lookups at the same time.
    running_window = (
        Window.partitionBy("region_id", "slice")
        .orderBy("time", "hours", "reading_id")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        timeline.withColumn(
            "values",
            F.array(
                *(F.last(name, True).over(running_window) for name in READING_MEASURES)
            ),
        )
        .filter(F.col("hours").isNotNull())
        .groupBy(*PEAK_KEY)
        .agg(
            F.sort_array(F.collect_list(F.struct("hours", "values")))
            .getField("values")
            .alias("by_hour")
        )
        .select(
            *PEAK_KEY,
            *(
                F.col("by_hour")[i].alias(f"at_{hours}h")
                for i, hours in enumerate(offset_hours)
            ),
        )
    )


def build_window_boundaries(peaks: DataFrame) -> DataFrame:
    """Return two timeline rows per peak with its window's start and end ``time``, distinguished by ``role``."""
    offset_hours = F.when(F.col("role") == START, LEAD_HOURS + 24).otherwise(LEAD_HOURS)
    boundaries = peaks.withColumn("role", F.explode(F.lit([START, END])))
    return boundaries.withColumn(
        "time", F.col("peak_time") - F.make_dt_interval(hours=offset_hours)
    )


def trailing_totals(
    peaks: DataFrame,
    facts: DataFrame,
    merges: dict[str, Callable[[str], Column]],
    slices: Column | None,
) -> DataFrame:
    """Aggregate the region's ``facts`` from 48 to 24 hours before each peak, inclusive.

    ``facts`` contains ``region_id``, ``time`` and the columns named in ``merges``, which maps each to ``F.min``,
    ``F.max`` or ``F.sum``. Empty windows produce nulls.

    A 24-hour window is a suffix of one calendar day plus a prefix of the next (van Herk, 1992). The start row takes
    a backward running aggregate over its day, the end row takes a forward one, and the two results are merged.
    """
    facts = facts.filter(F.col("region_id").isNotNull()).select(
        "region_id", "time", *merges
    )
    aggs = {name: agg_fn(name) for name, agg_fn in merges.items()}
    agg_cols = [agg.alias(name) for name, agg in aggs.items()]

    if slices is not None:
        per_timestamp = (
            facts.filter(slices.isNotNull()).groupBy("region_id", "time").agg(*agg_cols)
        )
        facts = facts.filter(slices.isNull()).unionByName(per_timestamp)
    timeline = (
        facts.withColumn("role", F.lit(FACT))
        .unionByName(build_window_boundaries(peaks), allowMissingColumns=True)
        .withColumns({"day": F.to_date("time"), "carried_side": F.lit(0)})
        .withColumn("slice", F.lit(0) if slices is None else slices)
    )
    if slices is not None:
        slice_totals = (
            timeline.filter(slices.isNotNull())
            .groupBy("region_id", "day", "slice")
            .agg(*agg_cols)
        )
        # Carry-over rows from the day's earlier slices sort before a slice's own rows; those from later slices, after.
        for side, order in ((-1, F.asc("slice")), (1, F.desc("slice"))):
            window = (
                Window.partitionBy("region_id", "day")
                .orderBy(order)
                .rowsBetween(Window.unboundedPreceding, -1)
            )
            carry_over = slice_totals.withColumns(
                {name: agg.over(window) for name, agg in aggs.items()}
            )
            timeline = timeline.unionByName(
                carry_over.withColumn("carried_side", F.lit(side)),
                allowMissingColumns=True,
            )

    order = ["carried_side", "time", "role"]
    running = Window.partitionBy("region_id", "day", "slice").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    forward = running.orderBy(*order)
    backward = running.orderBy(*map(F.desc, order))
    is_end = F.col("role") == END
    partial_aggs = timeline.withColumns(
        {
            name: F.when(is_end, agg.over(forward)).otherwise(agg.over(backward))
            for name, agg in aggs.items()
        }
    )
    return partial_aggs.filter(F.col("role") != FACT).groupBy(*PEAK_KEY).agg(*agg_cols)


def build_deduplicated_reading_facts(
    peaks: DataFrame,
    readings: DataFrame,
    values: dict[str, Column],
    merges: dict[str, Callable[[str], Column]],
    slices: Column | None,
) -> DataFrame:
    """Deduplicate ``clean_readings`` output and pre-aggregate its ``values`` into facts for ``trailing_totals``.

    Duplicates share a region and time, so they are adjacent in the sorted timeline. Consecutive readings with no
    window boundary between them belong to the same windows and are aggregated into one fact. A single shuffle
    therefore both deduplicates the readings and reduces them to about one fact per window boundary.
    """
    slice_exprs = {
        "day": F.to_date("time"),
        "slice": F.lit(0) if slices is None else slices,
    }
    partition_cols = ["region_id", *slice_exprs]
    readings = readings.withColumns(slice_exprs)

    # Duplicates with a null ID can be in any partition, and time slicing cannot fix skew on a single timestamp.
    # Shuffle these readings by ID instead and skip pre-aggregation.
    n_buckets = (
        None if slices is None else estimate_salt_buckets(readings, partition_cols)
    )
    needs_fallback = F.col("reading_id").isNull() | (
        F.lit(False) if n_buckets is None else n_buckets > 1
    )
    fallback_facts = (
        readings.filter(needs_fallback)
        .dropDuplicates(["reading_id"])
        .withColumns(values)
    )

    is_fact = F.col("role") == FACT
    window = Window.partitionBy(*partition_cols).orderBy("time", "role", "reading_id")
    running = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    aggregated_facts = (
        readings.filter(F.col("region_id").isNotNull() & ~needs_fallback)
        .withColumn("role", F.lit(FACT))
        .unionByName(
            build_window_boundaries(peaks).withColumns(slice_exprs),
            allowMissingColumns=True,
        )
        .withColumns(
            {
                "stretch": F.count_if(~is_fact).over(running),
                "previous": F.lag("reading_id").over(window),
            }
        )
        .filter(is_fact & ~F.col("reading_id").eqNullSafe(F.col("previous")))
        .groupBy(*partition_cols, "stretch")
        .agg(
            F.min("time").alias("time"),
            *(agg_fn(values[name]).alias(name) for name, agg_fn in merges.items()),
        )
        .select("region_id", "time", *merges)
    )
    if slices is not None:
        # Checkpoint because ``trailing_totals`` reads its facts three times when slicing is enabled.
        ensure_checkpoint_dir(readings.sparkSession)
        aggregated_facts = aggregated_facts.checkpoint()
    return aggregated_facts.unionByName(
        fallback_facts.select(*aggregated_facts.columns)
    )


def compute_trailing_min_max(
    peaks: DataFrame,
    readings: DataFrame,
    slices: Column | None,
    count_values: bool = False,
    drop_copies: bool = False,
) -> DataFrame:
    """Return ``n_readings`` and arrays of each measure's min (``lows``) and max (``highs``) for each peak's window.

    ``readings`` comes from ``clean_readings``. ``count_values`` adds ``counts``, the number of finite values per
    measure. ``drop_copies`` deduplicates readings by ``reading_id``.
    """
    values = {"n_readings": F.lit(1)}
    merges = {"n_readings": F.sum}
    for name in READING_MEASURES:
        value = F.col(name)
        values |= {f"lows_{name}": value, f"highs_{name}": value}
        merges |= {f"lows_{name}": F.min, f"highs_{name}": F.max}
        if count_values:
            values[f"counts_{name}"], merges[f"counts_{name}"] = (
                value.isNotNull().cast("int"),
                F.sum,
            )
    array_cols = ["lows", "highs", "counts"] if count_values else ["lows", "highs"]
    if drop_copies:
        facts = build_deduplicated_reading_facts(
            peaks, readings, values, merges, slices
        )
    else:
        facts = readings.withColumns(values)
    return trailing_totals(peaks, facts, merges, slices).select(
        *PEAK_KEY,
        "n_readings",
        *(
            F.array(*(f"{array_col}_{name}" for name in READING_MEASURES)).alias(
                array_col
            )
            for array_col in array_cols
        ),
    )


def build_feature_blocks(
    peaks: DataFrame, readings: DataFrame, activity: DataFrame
) -> DataFrame:
    """Build the three feature arrays of a flare sample for each peak. Missing values are null.

    ``readings`` comes from ``clean_readings``, and ``activity`` contains ``region_id``, ``time`` and ``score``.
    Training samples and live forecasts share this function to prevent training-serving skew.
    """
    slices = time_slices_for_skewed_regions(readings, activity)

    def compute_changes(value: Column, measure_index: Column) -> Column:
        return F.array(
            *(value - F.col(f"at_{hours}h")[measure_index] for hours in LAG_HOURS)
        )

    latest_col = f"at_{LEAD_HOURS}h"
    lag_features = get_lagged_values(peaks, readings, slices).select(
        *PEAK_KEY,
        F.concat(latest_col, F.flatten(F.transform(latest_col, compute_changes))).alias(
            "main_timechange"
        ),
    )
    activity_features = trailing_totals(
        peaks, activity, {"score": F.sum}, slices
    ).select(*PEAK_KEY, F.array(F.coalesce("score", F.lit(0.0))).alias("historical"))
    range_features = compute_trailing_min_max(peaks, readings, slices).select(
        *PEAK_KEY,
        F.zip_with("highs", "lows", lambda high, low: high - low).alias("maxmin"),
    )
    return lag_features.join(activity_features, PEAK_KEY).join(range_features, PEAK_KEY)


def next_issue_time(time: Column) -> Column:
    """Return the first forecast issue time at or after ``time``."""
    issue_hour = F.hour(time) - F.hour(time) % ISSUE_INTERVAL_HOURS
    prev_issue = F.to_date(time).cast("timestamp_ntz") + F.make_dt_interval(
        hours=issue_hour
    )
    return F.when(time == prev_issue, prev_issue).otherwise(
        prev_issue + timedelta(hours=ISSUE_INTERVAL_HOURS)
    )


def summarize_slots(readings: DataFrame) -> DataFrame:
    """Aggregate ``clean_readings`` output to one row per region and time slot between forecast issue times.

    Each slot retains everything the features need: the arrays ``lows``, ``highs`` and ``latest`` (each measure's last
    ``value`` with its ``time`` and ``reading_id``). The slot's ``time`` is its midpoint. Readings exactly at an issue
    time get their own slot, because feature windows are inclusive at both ends.
    """
    issue_at = next_issue_time(F.col("time"))
    slot = F.when(F.col("time") == issue_at, issue_at).otherwise(
        issue_at - timedelta(hours=ISSUE_INTERVAL_HOURS / 2)
    )
    timestamped_values = [
        F.when(
            F.isnotnull(name),
            F.struct("time", "reading_id", F.col(name).alias("value")),
        )
        for name in READING_MEASURES
    ]
    return (
        readings.groupBy("region_id", slot.alias("slot"))
        .agg(
            F.array(*map(F.min, READING_MEASURES)).alias("lows"),
            F.array(*map(F.max, READING_MEASURES)).alias("highs"),
            F.array(*map(F.max, timestamped_values)).alias("latest"),
        )
        .withColumnRenamed("slot", "time")
    )


def build_forecast_features(
    forecast_keys: DataFrame, slots: DataFrame, activity: DataFrame
) -> DataFrame:
    """Build the 109 ``features`` for each distinct ``region_id`` and ``issued_at`` in ``forecast_keys``.

    Keys with incomplete features are dropped. The features match the training sample of a flare peaking 24 hours
    later. ``slots`` comes from ``summarize_slots``; see ``build_feature_blocks`` for the ``activity`` schema.
    """
    lead_time = timedelta(hours=LEAD_HOURS)
    peaks = forecast_keys.select(
        "region_id", (F.col("issued_at") + lead_time).alias("peak_time")
    )
    # Explode each slot into three synthetic readings. The latest values get the highest ID, so as-of lookups use them.
    readings = slots.select(
        "region_id",
        "time",
        F.posexplode(F.array("lows", "highs", "latest.value")).alias(
            "reading_id", "values"
        ),
    )
    readings = readings.withColumns(
        {name: F.get("values", i) for i, name in enumerate(READING_MEASURES)}
    )
    return (
        build_feature_blocks(peaks, readings.drop("values"), activity)
        .filter(is_complete_sample())
        .withColumn("issued_at", F.col("peak_time") - lead_time)
        .select("region_id", "issued_at", F.concat(*SAMPLE_ARRAYS).alias("features"))
    )


def lagged_change_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute each measure's value 24 hours before each flare's peak and its change from the 48/42/36/30-hour lags."""
    flares = spark.read.parquet(f"{data_dir}/flare_events.parquet").dropDuplicates(
        ["flare_id"]
    )
    readings = spark.read.parquet(f"{data_dir}/region_readings.parquet")

    peaks = flares.select(*PEAK_KEY).dropna().distinct()
    readings = clean_readings(readings)
    slices = time_slices_for_skewed_regions(
        readings, flares.withColumnRenamed("peak_time", "time")
    )
    lagged_values = get_lagged_values(peaks, readings, slices)
    measure_index = F.col("place")
    latest_value = F.col(f"at_{LEAD_HOURS}h")[measure_index]
    changes = (
        salted_join(flares, lagged_values, PEAK_KEY, "flare_id", "left")
        .select("*", F.posexplode(F.lit(READING_MEASURES)).alias("place", "measure"))
        .select(
            "flare_id",
            "measure",
            latest_value.alias(f"value_{LEAD_HOURS}h"),
            *(
                (latest_value - F.col(f"at_{hours}h")[measure_index]).alias(
                    f"change_{hours}h"
                )
                for hours in LAG_HOURS
            ),
        )
    )

    if output_dir:
        changes.write.parquet(f"{output_dir}/lagged_changes")
    return changes


def trailing_activity_sum(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """For each flare, count the flares in its region 48 to 24 hours earlier and sum their activity scores."""
    flares = spark.read.parquet(f"{data_dir}/flare_events.parquet").dropDuplicates(
        ["flare_id"]
    )

    activity = flares.select(
        "region_id",
        F.col("peak_time").alias("time"),
        F.lit(1).alias("n_earlier"),
        finite_or_null(F.col("activity_score")).alias("activity_sum"),
    )
    peaks = flares.select(*PEAK_KEY).dropna().distinct()
    merges = {"n_earlier": F.sum, "activity_sum": F.sum}
    totals = trailing_totals(
        peaks, activity, merges, time_slices_for_skewed_regions(activity)
    )
    activity_sums = (
        salted_join(flares, totals, PEAK_KEY, "flare_id", "left")
        .fillna(0, ["n_earlier", "activity_sum"])
        .select("flare_id", "region_id", "n_earlier", "activity_sum")
    )

    if output_dir:
        activity_sums.write.parquet(f"{output_dir}/trailing_activity")
    return activity_sums


def trailing_range(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """For each flare and measure, compute the count and range of its region's finite values 48 to 24 hours earlier."""
    flares = spark.read.parquet(f"{data_dir}/flare_events.parquet").dropDuplicates(
        ["flare_id"]
    )
    readings = spark.read.parquet(f"{data_dir}/region_readings.parquet")

    peaks = flares.select(*PEAK_KEY).dropna().distinct()
    slices = time_slices_for_skewed_regions(
        clean_readings(readings), flares.withColumnRenamed("peak_time", "time")
    )
    min_max = compute_trailing_min_max(
        peaks, clean_readings(readings), slices, count_values=True, drop_copies=True
    )
    ranges = (
        salted_join(flares, min_max, PEAK_KEY, "flare_id", "left")
        .select("*", F.posexplode(F.lit(READING_MEASURES)).alias("place", "measure"))
        .select(
            "flare_id",
            "measure",
            F.coalesce(F.get("counts", "place"), F.lit(0)).alias("n_values"),
            (F.get("highs", "place") - F.get("lows", "place")).alias("value_range"),
        )
    )

    if output_dir:
        ranges.write.parquet(f"{output_dir}/trailing_ranges")
    return ranges


def flare_sample_build(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build training samples from the raw tables: 109 features per flare, labeled 1 above magnitude M1.0.

    Writes excluded flares and their rejection reasons to ``left_out_flares``. Writes and returns ``flare_samples``.
    """
    output_dir = output_dir or new_run_dir(spark, "flare_sample_build")
    flares = spark.read.parquet(f"{data_dir}/flare_events.parquet").dropDuplicates(
        ["flare_id"]
    )
    readings = spark.read.parquet(f"{data_dir}/region_readings.parquet")

    # All flares count toward historical activity, including those with an unparseable magnitude.
    activity = flares.select(
        "region_id",
        F.col("peak_time").alias("time"),
        finite_or_null(F.col("activity_score")).alias("score"),
    )
    features = build_feature_blocks(
        flares.select(*PEAK_KEY).dropna().distinct(), clean_readings(readings), activity
    )

    rejection_reason = (
        F.when(F.col("region_id").isNull(), "no_region")
        .when(F.col("label").isNull(), "bad_magnitude")
        .when(~is_finite_array("main_timechange"), "no_earlier_reading")
        .when(~is_finite_array("maxmin"), "no_reading_in_window")
    )
    ensure_checkpoint_dir(spark)
    candidates = (
        salted_join(flares, features, PEAK_KEY, "flare_id", "left")
        .withColumn("label", is_major_flare(F.col("magnitude")).cast("int"))
        .select(
            "flare_id",
            "region_id",
            "label",
            *SAMPLE_ARRAYS,
            rejection_reason.alias("reason"),
        )
        .checkpoint()
    )

    is_valid = F.col("reason").isNull()
    candidates.filter(is_valid).drop("reason").write.parquet(
        f"{output_dir}/flare_samples"
    )
    candidates.filter(~is_valid).select("flare_id", "reason").write.parquet(
        f"{output_dir}/left_out_flares"
    )
    return spark.read.parquet(f"{output_dir}/flare_samples")
