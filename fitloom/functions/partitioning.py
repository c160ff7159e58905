"""Exact row numbering and lookup joins that stay parallel on skewed data.

``row_number`` partitioned by class or period would sort each group in a single task. The numbering functions instead
split the rows into order-preserving buckets, number each bucket independently, and offset it by the sizes of the
preceding buckets. They add ``pos``, the zero-based row position, and ``n_rows``, the group size. Grouping columns
must not be null.
"""

import math
from collections import Counter
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
    VariantType,
)

from fitloom.storage import ensure_checkpoint_dir

MAX_BUCKETS = 2**14
MAX_BROADCAST_OFFSETS = 200_000
MAX_BROADCAST_BYTES = 64 * 2**20
WORD_BYTES = 8
# A key with fewer rows than this is not worth salting, regardless of its share of the table.
MIN_HOT_ROWS = 20_000


def add_sorted_positions(
    df: DataFrame, order_by: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Number each group's rows by the ``order_by`` columns, which together must be unique within the group."""
    ensure_checkpoint_dir(df.sparkSession)
    # Range partitioning resamples its boundaries on every run. Checkpointing fixes them, so the bucket sizes
    # computed below remain valid if an executor is lost.
    sorted_df = (
        df.orderBy(*by, *order_by)
        .withColumns(
            {
                "_bucket": F.spark_partition_id(),
                "_index": F.monotonically_increasing_id(),
            }
        )
        .checkpoint()
    )
    sizes_df = sorted_df.groupBy(*by, "_bucket").agg(
        F.count("*").alias("_size"), F.min("_index").alias("_first")
    )
    return _add_bucket_offsets(sorted_df, sizes_df, by)


def add_random_positions(
    df: DataFrame, key: str, seed: str, by: Sequence[str] = ()
) -> DataFrame:
    """Number each group's rows in a random order that depends only on the seed, the group and the unique ``key``.

    Use a distinct seed string per purpose, such as ``"folds:42"``, so that orderings of the same rows are independent.
    """
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucket_bits = math.ceil(math.log2(min(4 * n_partitions, MAX_BUCKETS)))
    row_hash = F.xxhash64(F.lit(seed), *by, key)
    return add_bucketed_positions(
        df, F.shiftright(row_hash, 64 - bucket_bits), [row_hash, key], by
    )


def add_bucketed_positions(
    df: DataFrame,
    bucket: Column,
    order_by: Sequence[Column | str],
    by: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Number rows using a ``bucket`` non-decreasing in ``order_by``. Each row counts ``weight`` times (default 1)."""
    row_weight = F.col(weight) if weight else F.lit(1)
    df = df.withColumn("_bucket", bucket)
    sizes_df = df.groupBy(*by, "_bucket").agg(
        F.sum(row_weight).alias("_size"), F.lit(0).alias("_first")
    )
    window = (
        Window.partitionBy(*by, "_bucket")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return _add_bucket_offsets(
        df.withColumn("_index", F.sum(row_weight).over(window) - row_weight),
        sizes_df,
        by,
    )


def _add_bucket_offsets(
    df: DataFrame, sizes_df: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Convert ``_index``, which starts at ``_first`` within each bucket, to a position within the group."""
    sizes = sizes_df.limit(MAX_BROADCAST_OFFSETS + 1).toArrow().sort_by("_bucket")
    if len(sizes) <= MAX_BROADCAST_OFFSETS:
        # The size table is small unless there are many groups: compute offsets on the driver, as zipWithIndex does.
        groups, offsets, totals = [], [], Counter()
        for bucket in sizes.to_pylist():
            group = tuple(bucket[name] for name in by)
            groups.append(group)
            offsets.append(totals[group] - bucket["_first"])
            totals[group] += bucket["_size"]
        sizes = sizes.append_column("_offset", pa.array(offsets, pa.int64()))
        sizes = sizes.append_column(
            "n_rows", pa.array([totals[group] for group in groups], pa.int64())
        )
        offsets_df = F.broadcast(df.sparkSession.createDataFrame(sizes))
    else:
        group = Window.partitionBy(*by)
        start = F.sum("_size").over(group.orderBy("_bucket")) - F.col("_size")
        offsets_df = sizes_df.withColumns(
            {"_offset": start - F.col("_first"), "n_rows": F.sum("_size").over(group)}
        )
    return (
        df.drop("n_rows")
        .join(offsets_df, [*by, "_bucket"])
        .withColumn("pos", F.col("_index") + F.col("_offset"))
        .drop("_bucket", "_index", "_size", "_first", "_offset")
    )


def contiguous_fold_id(n_folds: int) -> Column:
    """Return a numbered row's zero-based contiguous fold within its group; the first folds take the remainder."""
    pos, n_rows = F.col("pos"), F.col("n_rows")
    size = F.floor(n_rows / n_folds)
    extra = n_rows % n_folds
    return F.floor(
        F.when(pos < extra * (size + 1), pos / (size + 1)).otherwise(
            (pos - extra) / size
        )
    ).cast("int")


def is_in_last_percent(percent: int) -> Column:
    """Check whether a numbered row is in the last ``percent`` of its group, rounded up to whole rows."""
    return F.col("pos") >= F.col("n_rows") - F.ceil(F.col("n_rows") * percent / 100)


def estimate_salt_buckets(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return the number of salt buckets each row's key needs to avoid skewed tasks, or None if no key is hot.

    Keys are counted in a fixed number of hash bins, so counting needs almost no shuffle. A rare key that collides
    with a hot key is also salted, which adds a little overhead but does not affect the result.
    """
    n_buckets = min(
        4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), MAX_BUCKETS
    )
    hash_bin = F.pmod(F.hash(*keys), F.lit(16 * n_buckets))
    bin_sizes = dict(df.groupBy(hash_bin).count().collect())
    target_rows = max(sum(bin_sizes.values()) / n_buckets, MIN_HOT_ROWS)
    n_salts = {
        bin_id: math.ceil(size / target_rows)
        for bin_id, size in bin_sizes.items()
        if size > target_rows
    }
    if not n_salts:
        return None
    return F.coalesce(
        F.map_from_arrays(F.lit(list(n_salts)), F.lit(list(n_salts.values())))[
            hash_bin
        ],
        F.lit(1),
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    row_key: str,
    how: str = "inner",
) -> DataFrame:
    """Perform an inner or left join, salting the join keys that are skewed in ``left``.

    Rows with a hot key are salted by hashing ``row_key``, and only their matching rows in ``right`` are replicated.
    """
    n_salts = estimate_salt_buckets(left, on)
    if n_salts is None:
        return left.join(right, list(on), how)
    salted = left.withColumn("_salt", F.pmod(F.xxhash64(row_key), n_salts))
    # Equal keys of different types hash differently, and both sides must agree on which keys are hot.
    right = right.withColumns(
        {key: F.col(key).try_cast(left.schema[key].dataType) for key in on}
    )
    replicated = right.withColumn("_salt", F.explode(F.sequence(F.lit(0), n_salts - 1)))
    return salted.join(replicated.hint("merge"), [*on, "_salt"], how).drop("_salt")


def fits_broadcast(table: DataFrame) -> bool:
    """Check whether a table is small enough to broadcast by estimating its size on the executors.

    Only variable-length columns are read, so checking a table of ids or numbers costs no more than a row count.
    """
    table = table.toDF(*(f"_{i}" for i in range(len(table.columns))))
    row_bytes = sum(
        (
            _estimate_value_bytes(F.col(field.name), field.dataType)
            for field in table.schema
        ),
        F.lit(WORD_BYTES),
    )
    return (table.agg(F.sum(row_bytes)).first()[0] or 0) <= MAX_BROADCAST_BYTES


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column:
    """Estimate a value's size in bytes in a Spark row: one word plus any variable-length payload."""
    match data_type:
        case StringType() | BinaryType():
            n_bytes = F.octet_length(value)
        case ArrayType(elementType=element_type):
            n_bytes = F.aggregate(
                value,
                F.lit(0).cast("long"),
                lambda acc, x: acc + _estimate_value_bytes(x, element_type),
            )
        case MapType(keyType=key_type, valueType=value_type):
            return _estimate_value_bytes(
                F.map_entries(value),
                ArrayType(StructType().add("key", key_type).add("value", value_type)),
            )
        case StructType(fields=fields):
            n_bytes = sum(
                (
                    _estimate_value_bytes(value[field.name], field.dataType)
                    for field in fields
                ),
                F.lit(0),
            )
        case AtomicType() if not isinstance(data_type, VariantType):
            n_bytes = F.lit(0)
        case _:
            n_bytes = F.octet_length(value.cast("string"))
    return F.zeroifnull(n_bytes).cast("long") + WORD_BYTES


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    row_key: str,
    how: str = "inner",
) -> DataFrame:
    """Join a per-group lookup table, such as fitted statistics, onto a DataFrame with skewed groups.

    The lookup is usually tiny, but the number of groups is unbounded, so its size is checked: a small lookup is
    broadcast, and a large one uses ``salted_join``. The lookup is evaluated twice and should be cheap to recompute.
    """
    if fits_broadcast(lookup):
        return df.join(F.broadcast(lookup), list(on), how)
    return salted_join(df, lookup.hint("merge"), on, row_key, how)
