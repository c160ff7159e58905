"""Streaming appends and upserts for Parquet tables laid out as ``batch_no=N/partition=P``.

Each micro-batch is a single regular Spark write, marked as committed by its ``_SUCCESS`` file. A batch replayed after
a crash builds only on earlier batches, so nothing is double-counted.

Immutable rows are appended. For mutable rows, a batch writes a new version of each affected partition (copy-on-write).
``spark.read.parquet`` returns all versions with their ``batch_no``, while ``read_current`` returns only the latest.
Nothing is deleted, so cleanup of old versions is left to the storage system's retention policy.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.storage import write_or_resume_table, is_committed

# Holds a zero-row Parquet file so the table has a schema before any batch has written data.
EMPTY_PARTITION_DIR = "batch_no=-1/partition=none"


def read_current(
    spark: SparkSession,
    table_path: str,
    before_batch: int | None = None,
    predicate: Column | None = None,
    appended: bool = False,
) -> DataFrame | None:
    """Return the current snapshot of a table, one row per key, or None if the table has not been initialized.

    Set ``appended`` for append-only tables. ``before_batch`` reads the table as of the start of that batch.
    ``predicate`` filters on the string column ``partition``.
    """
    if before_batch == 0 or not is_committed(
        spark, f"{table_path}/{EMPTY_PARTITION_DIR}"
    ):
        return None
    # The binaryFile source discovers partition values without opening any files.
    versions = (
        spark.read.format("binaryFile").load(table_path).select("partition", "batch_no")
    )
    if before_batch is None:
        # Batches run sequentially, so only the last one can be uncommitted.
        last_batch = versions.agg(F.max("batch_no")).first()[0]
        before_batch = last_batch + is_committed(
            spark, f"{table_path}/batch_no={last_batch}"
        )
    versions = versions.filter(
        (F.col("batch_no") < before_batch)
        & (F.lit(True) if predicate is None else predicate)
    )
    versions = (
        versions.distinct()
        if appended
        else versions.groupBy("partition").max("batch_no")
    )
    paths = {
        EMPTY_PARTITION_DIR,
        *(
            f"batch_no={batch_id}/partition={value}"
            for value, batch_id in versions.collect()
        ),
    }
    return spark.read.parquet(*(f"{table_path}/{path}" for path in sorted(paths)))


def append(
    df: DataFrame,
    table_path: str,
    key_cols: Sequence[str],
    partition_col: Column,
    batch_id: int,
) -> None:
    """Write ``df`` as batch ``batch_id``, using ``key_cols`` to skip rows written by a previous attempt.

    ``partition_col`` must be a day, month, number or simple name that is never null and never changes for a key.
    """
    write_or_resume_table(df.limit(0), f"{table_path}/{EMPTY_PARTITION_DIR}", key_cols)
    df = df.withColumn("partition", partition_col.cast("string")).hint(
        "rebalance", "partition"
    )
    write_or_resume_table(
        df, f"{table_path}/batch_no={batch_id}", key_cols, partition_by=["partition"]
    )


def upsert(
    updates: DataFrame,
    table_path: str,
    key_cols: Sequence[str],
    partition_col: Column,
    batch_id: int,
) -> None:
    """Upsert ``updates`` on ``key_cols`` by writing a new version of each affected partition.

    Other partitions are neither read nor written. ``updates`` is evaluated several times, so checkpoint it first.
    """
    if batch_id:
        affected = [
            value
            for (value,) in updates.select(partition_col.cast("string"))
            .distinct()
            .collect()
        ]
        stored = read_current(
            updates.sparkSession,
            table_path,
            batch_id,
            F.col("partition").isin(affected),
        )
        updates = (
            updates
            if stored is None
            else updates.unionByName(stored.join(updates, list(key_cols), "left_anti"))
        )
    append(updates, table_path, key_cols, partition_col, batch_id)
