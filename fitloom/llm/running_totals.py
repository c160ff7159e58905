"""Running totals that stay parallel under data skew, using only DataFrame operations."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def add_exclusive_running_total(
    df: DataFrame,
    group_col: str,
    bucket: Column,
    order_by: Sequence[Column],
    amount: Column,
    output_col: str,
) -> DataFrame:
    """Add ``output_col``, the sum of ``amount`` over preceding rows with the same non-null ``group_col``.

    The total is never null. Rows are ordered by ``bucket``, then ``order_by``. A single window would sort an entire
    group in one task, so each bucket is summed independently and offset by the totals of the preceding buckets.
    ``df`` is scanned twice.
    """
    df = df.withColumn("_bucket", bucket)
    bucket_window = (
        Window.partitionBy(group_col)
        .orderBy("_bucket")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    bucket_offsets = (
        df.groupBy(group_col, "_bucket")
        .agg(F.sum(amount).alias("_total"))
        .select(
            group_col,
            "_bucket",
            F.zeroifnull(F.sum("_total").over(bucket_window)).alias("_start"),
        )
    )
    row_window = (
        Window.partitionBy(group_col, "_bucket")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        df.withColumn("_within", F.zeroifnull(F.sum(amount).over(row_window)))
        .join(bucket_offsets, [group_col, "_bucket"])
        .withColumn(output_col, F.col("_start") + F.col("_within"))
        .drop("_bucket", "_start", "_within")
    )
