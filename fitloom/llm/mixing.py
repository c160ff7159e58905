"""Mix sources to target weights by entropy balancing (Hainmueller, 2012), using only DataFrame operations.

Every document starts with the same sampling rate, its expected number of copies in the mix. The balanced rates are
the closest to these in relative entropy that meet each source's target word count and lie between 0 and
``max_copies``. They are an exponential tilt: a document's odds ``rate / (max_copies - rate)`` are multiplied by
``exp(tilt * size)``, with one tilt per source. The tilts minimize a convex dual, solved by Newton's method with one
aggregation per step. The rates are then rounded to integer copy counts in a way that preserves each source's total.

A document's copy count is derived from its size and id and from its source's tilt and rounding cutoff, so texts can
be replicated within their partitions. Source cardinality can be high (e.g. web domains), so the source table is never
collected to the driver.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from fitloom.functions.partitioning import fits_broadcast, join_lookup, salted_join
from fitloom.llm.running_totals import add_exclusive_running_total
from fitloom.llm.text import WORD_PATTERN
from fitloom.storage import ensure_checkpoint_dir

# Newton's method stops when each source's expected word count is within 0.5 + TOLERANCE * target of its target.
TOLERANCE = 1e-5
MAX_NEWTON_STEPS = 200


def plan_mix(
    docs: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    total_share: float = 1.5,
    max_copies: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each document to include in the mix.

    Sources are sorted by code point, nulls last, and assigned ``weights`` round-robin. A budget of ``total_share``
    times the corpus word count is split by weight. Each target is capped at ``max_copies`` times the source's size,
    and the excess is redistributed to the other sources. Each source's sampled word count then differs from its target
    by at most half of one document.

    Returns one row per input row: ``doc_id``, ``source``, ``text_hash``, ``size`` in words, ``source_size``,
    ``target``, ``tilt``, ``rate`` and ``copies``. A null or blank text has size 0 and gets no copies. Duplicate rows
    and rows with a null id are treated as ordinary documents. The result depends on the rows and the seed, not on
    partitioning. Texts are never truncated, other columns are ignored, and empty input gives empty output.
    """
    if not 0 < total_share < max_copies or min(weights) <= 0:
        raise ValueError(
            "weights must be positive, and total_share must lie between 0 and max_copies"
        )
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    doc_stats = docs.select(
        "doc_id", "source", _source_key(), *_text_stats_columns()
    ).checkpoint()

    size_counts = doc_stats.groupBy("source_key", "size").count().checkpoint()
    targets = _compute_source_targets(size_counts, weights, total_share, max_copies)
    rate = _tilted_sampling_rate(total_share, max_copies)
    tilts = _solve_tilts(size_counts, targets, rate, max_copies)

    # Each document gets floor(rate) copies. The source's shortfall is filled with one extra copy per document in
    # Pareto sampling order, so the probability of an extra copy is roughly the fractional part of the rate.
    base_totals = (
        join_lookup(size_counts, tilts, ["source_key"], "size")
        .groupBy(*tilts.columns)
        .agg(F.sum(F.floor(rate) * F.col("size") * F.col("count")).alias("whole_words"))
        .checkpoint()
    )
    with_rates = join_lookup(
        doc_stats, base_totals, ["source_key"], "doc_id"
    ).withColumn("rate", rate)
    base_copies = F.floor("rate")
    priority = _pareto_priority(seed)
    buckets_per_unit = min(int(spark.conf.get("spark.sql.shuffle.partitions")), 4096)
    extra_words = F.when(base_copies < max_copies, F.col("size")).otherwise(0)
    with_totals = add_exclusive_running_total(
        with_rates,
        "source_key",
        F.floor(priority * buckets_per_unit),
        [priority],
        extra_words,
        "ahead",
    )
    fits_target = F.col("whole_words") + F.col("ahead") + extra_words / 2 <= F.col(
        "target"
    )
    copies = (
        (base_copies + ((extra_words > 0) & fits_target).cast("long"))
        .cast("int")
        .alias("copies")
    )
    return with_totals.select(
        "doc_id",
        "source",
        "text_hash",
        "size",
        "source_size",
        "target",
        "tilt",
        "rate",
        copies,
    )


def mix_documents(
    docs: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    total_share: float = 1.5,
    max_copies: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Replicate each row, with all its columns, according to the copy counts from ``plan_mix``.

    Copies planned for rows with the same ``doc_id``, ``source`` and ``text`` are distributed among those rows. Empty
    input gives empty output.
    """
    # A source's cutoff is the largest priority value at which a rate is rounded up. Only duplicate rows can tie on it.
    cutoff = F.max(
        F.when(
            F.col("n_rounded_up") > 0, F.struct("priority", "n_rounded_up", "n_tied")
        )
    )
    cutoffs = (
        plan_mix(docs, weights, total_share, max_copies, seed)
        .groupBy(_source_key(), "tilt", _pareto_priority(seed).alias("priority"))
        .agg(
            F.count_if(F.col("copies") > F.floor("rate")).alias("n_rounded_up"),
            F.count("*").alias("n_tied"),
        )
        .groupBy("source_key", "tilt")
        .agg(cutoff.alias("cutoff"))
        .checkpoint()
    )
    with_stats = docs.select(
        F.struct("*").alias("doc"), "doc_id", _source_key(), *_text_stats_columns()
    )
    with_rates = (
        join_lookup(with_stats, cutoffs, ["source_key"], "doc_id")
        .withColumn("rate", _tilted_sampling_rate(total_share, max_copies))
        .withColumns({"priority": _pareto_priority(seed), "tie_no": F.lit(0)})
    )

    # If a cutoff falls within a group of duplicate rows, break the tie by numbering them and rounding up the first ones.
    needs_tiebreak = F.col("cutoff.n_rounded_up") < F.col("cutoff.n_tied")
    if not cutoffs.filter(needs_tiebreak).isEmpty():
        is_tied = (
            needs_tiebreak & (F.col("priority") == F.col("cutoff.priority"))
        ).eqNullSafe(True)
        tied = (
            with_rates.filter(is_tied)
            .withColumn("part", F.spark_partition_id())
            .checkpoint()
        )
        bucket = F.struct(F.xxhash64(F.to_json("doc")), "part")
        numbered = add_exclusive_running_total(
            tied, "source_key", bucket, [F.col("part")], F.lit(1), "tie_no"
        ).drop("part")
        with_rates = with_rates.filter(~is_tied).unionByName(numbered)

    within_cutoff = (F.col("priority") <= F.col("cutoff.priority")) & (
        F.col("tie_no") < F.col("cutoff.n_rounded_up")
    )
    copies = F.least(
        F.floor("rate") + F.when(within_cutoff & (F.col("size") > 0), 1).otherwise(0),
        F.lit(max_copies),
    )
    return with_rates.select(
        F.explode(F.array_repeat("doc", copies.cast("int"))).alias("doc")
    ).select("doc.*")


def _source_key() -> Column:
    """Return a non-null join key for ``source`` that sorts null sources last."""
    return F.coalesce(F.concat(F.lit("0"), "source"), F.lit("1")).alias("source_key")


def _text_stats_columns() -> list[Column]:
    """Return the ``text_hash`` and ``size`` (word count) columns used for mixing."""
    word_count = F.zeroifnull(F.regexp_count("text", F.lit(WORD_PATTERN))).cast("long")
    return [F.xxhash64("text").alias("text_hash"), word_count.alias("size")]


def _tilted_sampling_rate(total_share: float, max_copies: int) -> Column:
    """Return a document's expected number of copies, given its ``size`` and its source's ``tilt``."""
    log_odds = math.log(total_share / (max_copies - total_share)) + F.col(
        "tilt"
    ) * F.col("size")
    return F.when(F.col("size") > 0, max_copies / (1 + F.exp(-log_odds))).otherwise(0.0)


def _pareto_priority(seed: int) -> Column:
    """Return the sort key for rounding rates up: logit(uniform draw) - logit(fractional part of the rate)."""
    fraction = F.greatest(F.col("rate") - F.floor("rate"), F.lit(1e-12))
    draw = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text_hash"), 12) + 0.5
    ) / 2**52
    return F.log(draw / (1 - draw)) - F.log(fraction / (1 - fraction))


def _compute_source_targets(
    size_counts: DataFrame,
    weights: Sequence[float],
    total_share: float,
    max_copies: int,
) -> DataFrame:
    """Compute each source's target word count. Returns ``source_key``, ``source_size`` and ``target``."""
    # Checkpoint to pin the sort's range partitions, so each source's index can be derived from the partition sizes.
    sorted_sources = (
        size_counts.groupBy("source_key")
        .agg(F.sum(F.col("size") * F.col("count")).alias("source_size"))
        .orderBy("source_key")
        .withColumns({"everything": F.lit(0), "range_no": F.spark_partition_id()})
        .checkpoint()
    )
    sources = (
        add_exclusive_running_total(
            sorted_sources,
            "everything",
            F.col("range_no"),
            [F.col("source_key")],
            F.lit(1),
            "source_no",
        )
        .withColumn(
            "weight",
            F.lit(list(map(float, weights)))[
                (F.col("source_no") % len(weights)).cast("int")
            ],
        )
        .checkpoint()
    )

    # Water-filling: raise the words per unit of weight until the unsaturated sources absorb the remaining budget.
    capacity = max_copies * F.col("source_size")
    weight = F.col("weight")
    level = 0.0
    while True:
        is_saturated = capacity <= level * weight
        remaining_words = total_share * F.sum("source_size") - F.zeroifnull(
            F.sum(F.when(is_saturated, capacity))
        )
        next_level = sources.agg(
            remaining_words / F.sum(F.when(~is_saturated, weight))
        ).first()[0]
        if next_level is None or next_level <= level:
            return sources.select(
                "source_key",
                "source_size",
                F.least(capacity, level * weight).alias("target"),
            )
        level = next_level


def _solve_tilts(
    size_counts: DataFrame, targets: DataFrame, rate: Column, max_copies: int
) -> DataFrame:
    """Add the ``tilt`` at which each source's expected word count equals its target (infinite if it is saturated).

    The dual's gradient is the expected word count minus the target, and its Hessian is diagonal. Each step also
    narrows a bracket around the solution, and falls back to bisection if the Newton step lands outside it.
    """
    is_saturated = F.col("target") >= max_copies * F.col("source_size")
    # The initial bracket is wide enough that even a one-word document has a rate of 0 or max_copies at its bounds.
    tilts = targets.withColumns(
        {
            "tilt": F.when(is_saturated, math.inf).otherwise(0.0),
            "low": F.lit(-100.0),
            "high": F.lit(100.0),
        }
    )
    can_broadcast = fits_broadcast(tilts)
    words = F.col("size") * F.col("count")
    tilt = F.col("tilt")
    excess = F.col("excess")
    is_unconverged = F.abs(excess) > 0.5 + TOLERANCE * F.col("target")
    newton_tilt = tilt - F.try_divide(excess, "curvature")
    next_tilt = F.when(
        (newton_tilt > F.col("low")) & (newton_tilt < F.col("high")), newton_tilt
    )

    for _ in range(MAX_NEWTON_STEPS):
        if can_broadcast:
            joined = size_counts.join(F.broadcast(tilts), "source_key")
        else:
            joined = salted_join(size_counts, tilts, ["source_key"], "size")
        observation = Observation()
        tilts = (
            joined.groupBy(*tilts.columns)
            .agg(
                (F.sum(words * rate) - F.col("target")).alias("excess"),
                F.sum(words * rate * F.col("size") * (1 - rate / max_copies)).alias(
                    "curvature"
                ),
            )
            .observe(observation, F.count_if(is_unconverged).alias("n_open"))
            .withColumn("low", F.when(excess < 0, tilt).otherwise(F.col("low")))
            .withColumn("high", F.when(excess > 0, tilt).otherwise(F.col("high")))
            # Floating-point sums vary in their low bits between runs. Cast to float to keep the tilts deterministic.
            .withColumn(
                "step",
                F.coalesce(next_tilt, (F.col("low") + F.col("high")) / 2).cast("float"),
            )
            .withColumn("tilt", F.when(is_unconverged, F.col("step")).otherwise(tilt))
            .select(*tilts.columns)
            .checkpoint()
        )
        if not observation.get["n_open"]:
            return tilts.drop("low", "high")
    raise RuntimeError(f"The mixing rates did not converge in {MAX_NEWTON_STEPS} steps")


def source_mix(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    weights: Sequence[float] = (5, 2, 1),
    total_share: float = 1.5,
    max_copies: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Plan a training mix across sources and report the number of words sampled from each document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    sampled_words = F.col("size") * F.col("copies")
    plan = plan_mix(docs, weights, total_share, max_copies, seed).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words.alias("taken"),
        "source",
        "rate",
        "copies",
    )
    if output_dir:
        plan.write.parquet(f"{output_dir}/source_mix")
    return plan
