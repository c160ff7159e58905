"""Assign documents to shards balanced by byte size with Karmarkar-Karp differencing, co-locating duplicate texts.

A *partial partition* assigns a subset of the groups to as many bins as there are shards. Each group starts as its own
partial partition, with one non-empty bin. The two with the largest spread (maximum minus minimum bin load) are merged,
pairing the largest bin of one with the smallest of the other, until a single partition remains.

Groups are assigned in *bands* of similar size, largest first, so that smaller groups correct the remaining imbalance.
A band with too many groups for one task is split into chunks. Each chunk is differenced against its proportional share
of the current shard loads, which yields a partial partition that offsets their imbalance. These partitions are then
differenced recursively, so the per-chunk errors cancel. Only the final level maps bins to shards.
"""

import heapq
import math
from collections import defaultdict
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from fitloom.functions.partitioning import salted_join
from fitloom.llm.running_totals import add_exclusive_running_total
from fitloom.storage import new_run_dir

CHUNK_GROUPS = 20_000
# Maximum size ratio between groups in a multi-chunk band, so that no single group exceeds a chunk's per-bin load.
BAND_RATIO = 16.0


def largest_differencing(
    sizes: Sequence[int], loads: Sequence[float], parts: Sequence | None = None
) -> np.ndarray:
    """Return the shard assignment for each of ``sizes``, given the existing shard ``loads``.

    Sizes with the same value in ``parts`` are the bins of one partial partition and are assigned to different shards.
    """
    n_shards = len(loads)
    # A bin is (load, representative member id), where ids below n_shards denote the shards themselves. A partition
    # lists its non-empty bins by descending load. The heap is keyed on negated spread.
    partitions = defaultdict(list)
    for i, size in enumerate(sizes):
        partitions[i if parts is None else parts[i]].append((size, n_shards + i))

    def to_heap_entry(partition_id: int, bins: list) -> tuple:
        bins.sort(reverse=True)
        min_load = bins[-1][0] if len(bins) == n_shards else 0
        return min_load - bins[0][0], partition_id, bins

    heap = [
        to_heap_entry(i, bins)
        for i, bins in enumerate(
            [list(zip(loads, range(n_shards))), *partitions.values()]
        )
    ]
    heapq.heapify(heap)
    parents = list(range(n_shards + len(sizes)))

    while len(heap) > 1:
        _, partition_id, bins = heapq.heappop(heap)
        _, _, other_bins = heapq.heappop(heap)
        # The spread is unchanged while any bin is empty, so this partition would be popped again immediately.
        while heap and len(bins) + len(other_bins) < n_shards:
            bins += other_bins
            _, _, other_bins = heapq.heappop(heap)
        bins.sort(reverse=True)
        n_empty = n_shards - len(bins)
        for bin_idx, (other_load, other_member) in zip(
            reversed(range(len(bins))), other_bins[n_empty:]
        ):
            load, member = bins[bin_idx]
            root, child = (
                (member, other_member)
                if member < other_member
                else (other_member, member)
            )
            parents[child] = root
            bins[bin_idx] = (load + other_load, root)
        heapq.heappush(heap, to_heap_entry(partition_id, bins + other_bins[:n_empty]))

    parents = np.array(parents)
    while parents.max() >= n_shards:
        parents = parents[parents]
    return parents[n_shards:].astype(np.int32)


def _multilevel_differencing(
    bins: DataFrame, n_bins: int, chunk_size: int, loads_per_byte: np.ndarray
) -> DataFrame:
    """Add a ``shard`` column to ``bins``, which has at most ``n_bins`` rows of ``part``, ``bin`` and ``load``.

    Each ``part`` is a partial partition. ``loads_per_byte`` is the existing shard loads divided by the total bytes in
    ``bins``.
    """

    def difference_chunk(chunk: pa.Table) -> pa.Table:
        # Sort so that task retries are deterministic.
        chunk = chunk.sort_by([("part", "ascending"), ("bin", "ascending")])
        sizes, parts = (chunk[name].to_numpy().tolist() for name in ("load", "part"))
        assignments = largest_differencing(
            sizes, (loads_per_byte * sum(sizes)).tolist(), parts
        )
        return chunk.append_column("place", pa.array(assignments))

    n_chunks = max(1, math.ceil(n_bins / chunk_size))
    chunks = bins.withColumn("chunk", F.pmod(F.xxhash64("part"), F.lit(n_chunks)))
    schema = StructType([*chunks.schema, StructField("place", IntegerType())])
    binned = chunks.groupBy("chunk").applyInArrow(difference_chunk, schema)
    if n_chunks == 1:
        return binned.select("part", "bin", "load", F.col("place").alias("shard"))

    binned = binned.checkpoint()
    merged = binned.groupBy(
        F.col("chunk").alias("part"), F.col("place").alias("bin")
    ).agg(F.sum("load").alias("load"))
    shards = _multilevel_differencing(
        merged, n_chunks * len(loads_per_byte), chunk_size, loads_per_byte
    )
    shards = shards.select(
        F.col("part").alias("chunk"), F.col("bin").alias("place"), "shard"
    )
    return binned.join(shards, ["chunk", "place"]).select(
        "part", "bin", "load", "shard"
    )


def _shard_groups(groups: DataFrame, n_shards: int) -> DataFrame:
    """Assign a ``shard`` to each ``group`` by ``group_size``. Only per-band aggregates are collected to the driver."""
    chunk_size = max(CHUNK_GROUPS, 64 * n_shards)
    bins = groups.select(
        F.col("group").alias("part"),
        F.lit(0).alias("bin"),
        F.col("group_size").alias("load"),
        F.floor(F.log(BAND_RATIO, F.greatest("group_size", F.lit(1)))).alias(
            "magnitude"
        ),
    ).checkpoint()

    # Merge adjacent magnitudes into one band as long as it fits in a single chunk.
    bands = []
    for magnitude, n_groups in sorted(
        bins.groupBy("magnitude").count().collect(), reverse=True
    ):
        magnitudes, n_larger = (
            bands.pop() if bands and bands[-1][1] + n_groups <= chunk_size else ([], 0)
        )
        bands.append(([*magnitudes, magnitude], n_larger + n_groups))

    # For a multi-chunk band, defer about half a chunk to a final batch that corrects the per-chunk rounding errors.
    predicates = []
    for magnitudes, n_groups in bands:
        in_band = F.col("magnitude").isin(magnitudes)
        is_deferred = (
            F.pmod(F.hash("part"), F.lit(math.ceil(2 * n_groups / chunk_size))) == 0
        )
        predicates += (
            [in_band]
            if n_groups <= chunk_size
            else [in_band & ~is_deferred, in_band & is_deferred]
        )
    agg_exprs = [
        F.struct(F.count_if(pred), F.zeroifnull(F.sum(F.when(pred, F.col("load")))))
        for pred in predicates
    ]
    totals = bins.agg(*agg_exprs).first() if predicates else []

    loads = np.zeros(n_shards)
    shards = groups.select("group", F.lit(0).alias("shard")).limit(0)
    for pred, (n_groups, n_bytes) in zip(predicates, totals):
        batch = bins.filter(pred).drop("magnitude")
        assigned = _multilevel_differencing(
            batch, n_groups, chunk_size, loads / max(1, n_bytes)
        ).checkpoint()
        for shard, load in assigned.groupBy("shard").agg(F.sum("load")).collect():
            loads[shard] += load
        shards = shards.unionByName(
            assigned.select(F.col("part").alias("group"), "shard")
        )
    return shards


def assign_shards(
    df: DataFrame, group: str, size: str, key: str, n_shards: int = 16
) -> DataFrame:
    """Add ``shard`` and ``slot`` columns, replacing any existing columns with those names.

    Rows with the same ``group`` value share a shard, and shards are balanced by total ``size``. A group that exceeds
    the mean shard size produces an oversized shard, and the remaining shards are balanced among themselves. ``slot``
    is the zero-based row index within a shard, in a pseudorandom order that depends only on ``key`` and ``group``.

    Null group values form one group, and a null size counts as 0. Duplicate rows and null keys get slots as usual.
    Group values are hashed without truncation. Other columns pass through, and empty input gives empty output.
    """
    spark = df.sparkSession
    staging_dir = new_run_dir(spark, "assign_shards")
    added_cols = ["shard", "slot"]
    output_cols = df.withColumns(dict.fromkeys(added_cols, F.lit(0))).columns
    # Keys and hashes are high-cardinality, so Parquet would build dictionaries only to fall back to plain encoding.
    df.select(
        F.struct("*").alias("row"),
        F.coalesce(F.unhex(F.md5(F.col(group).cast("string"))), F.lit(b"")).alias(
            "group"
        ),
        F.zeroifnull(size).cast("long").alias("size"),
        F.xxhash64(key, group).alias("draw"),
    ).write.option("parquet.enable.dictionary", False).parquet(staging_dir)
    df = spark.read.parquet(staging_dir)
    groups = df.groupBy("group").agg(F.sum("size").alias("group_size"))
    sharded = salted_join(df, _shard_groups(groups, n_shards), ["group"], "draw")
    bucket_bits = int(spark.conf.get("spark.sql.shuffle.partitions")).bit_length()
    sharded = add_exclusive_running_total(
        sharded,
        "shard",
        F.shiftright("draw", 64 - bucket_bits),
        [F.col("draw")],
        F.lit(1),
        "slot",
    )
    # Select fields individually so that Spark can prune unused columns from the scan and the shuffles.
    return sharded.select(
        *(
            name if name in added_cols else F.col("row")[name].alias(name)
            for name in output_cols
        )
    )


def balanced_shards(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_shards: int = 16,
) -> DataFrame:
    """Assign documents to shards balanced by byte size, and return the shard manifest.

    A document's size is the UTF-8 length of its text plus a separator, and null text is treated as empty. ``law``
    records the balancing metric. Changing the shard count requires a full reassignment, so ``grown_shard`` (a row's
    shard after adding one more) is null. If ``output_dir`` is set, the documents are written to ``shards``,
    partitioned by shard and sorted by slot.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    text = F.coalesce("text", F.lit(""))
    # Include the text and its metadata only if they will be written.
    sized_docs = docs.select(
        "doc_id",
        *(["text", "lang", "source"] if output_dir else []),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.unhex(F.md5(text)).alias("text_md5"),
        (F.octet_length(text).cast("long") + 1).alias("size"),
    )
    sharded = assign_shards(sized_docs, "text_md5", "size", "doc_id", n_shards)
    if output_dir:
        (
            sharded.repartitionByRange("shard", "slot")
            .sortWithinPartitions("shard", "slot")
            .write.partitionBy("shard")
            .parquet(f"{output_dir}/shards")
        )
    balance_metric = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return sharded.select(
        "doc_id", "size", "text_crc32", balance_metric, "shard", "slot", grown_shard
    )
