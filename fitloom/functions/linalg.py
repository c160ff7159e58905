"""Dense aggregations over large tables: gradients and second moments.

Hundreds of products per row are far cheaper as one matrix product per Arrow batch than as hundreds of separate
aggregates. Each task reduces its partition to a fixed-size partial result, and Spark merges the partials.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Maximum number of partial sums merged per task, and maximum total size of the partials collected to the driver.
FAN_IN = 32
MAX_DRIVER_BYTES = 2**20


def as_array_column(df: DataFrame, name: str) -> Column:
    """Return the named column as an array column, converting Spark ML vectors if needed."""
    return (
        vector_to_array(F.col(name))
        if isinstance(df.schema[name].dataType, VectorUDT)
        else F.col(name)
    )


def to_matrix(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow column of equal-length arrays to a matrix with one row per array."""
    if isinstance(list_array, pa.ChunkedArray):
        list_array = list_array.combine_chunks()
    return (
        list_array.flatten().to_numpy(zero_copy_only=False).reshape(len(list_array), -1)
    )


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow column with one array per row. NaN becomes null."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, pa.array(matrix.ravel(), from_pandas=True))


def iter_minibatches(
    matrices: Iterable[np.ndarray], batch_size: int
) -> Iterator[np.ndarray]:
    """Rebatch a stream of matrices into batches of exactly ``batch_size`` rows; only the last may be smaller."""
    remainder = ()
    for matrix in matrices:
        if len(remainder):
            matrix = np.concatenate([remainder, matrix])
        full_batches_end = len(matrix) - len(matrix) % batch_size
        for start in range(0, full_batches_end, batch_size):
            yield matrix[start : start + batch_size]
        remainder = matrix[full_batches_end:]
    if len(remainder):
        yield remainder


def sum_over_partitions(
    df: DataFrame,
    aggregate_fn: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
    zero: np.ndarray,
) -> np.ndarray:
    """Sum ``aggregate_fn(batches)``, an array with the shape and dtype of ``zero``, over all partitions of ``df``.

    Executors tree-reduce the partial sums until one remains or they are small enough to collect. Partials are added
    in partition order, so the result is bitwise reproducible.
    """
    # Serializing to bytes lets a long vector pass through the JVM without being copied element by element.
    schema = "part bigint, total binary"
    shape, dtype = zero.shape, zero.dtype

    def sum_partials(partials: pa.Table) -> np.ndarray:
        totals = (
            np.frombuffer(total.as_buffer(), dtype)
            for total in partials.sort_by("part")["total"]
        )
        return sum((total.reshape(shape) for total in totals), np.zeros(shape, dtype))

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.asarray(aggregate_fn(batches), dtype)
        yield pa.record_batch(
            {"part": [TaskContext.get().partitionId()], "total": [total.tobytes()]}
        )

    def merge_partials(group: pa.Table) -> pa.Table:
        return pa.table(
            {"part": group["parent"][:1], "total": [sum_partials(group).tobytes()]}
        )

    partials = df.mapInArrow(aggregate_partition, schema)
    n_partials = df.rdd.getNumPartitions()
    while n_partials > 1 and n_partials * zero.nbytes > MAX_DRIVER_BYTES:
        by_parent = partials.withColumn(
            "parent", F.floor(F.col("part") / FAN_IN)
        ).groupBy("parent")
        partials, n_partials = by_parent.applyInArrow(
            merge_partials, schema
        ), math.ceil(n_partials / FAN_IN)
    return sum_partials(partials.toArrow())


def pairwise_moments(
    df: DataFrame, columns: Sequence[str], part: Column | None = None
) -> DataFrame:
    """Compute the means, variances and covariance of every pair of columns in a single scan.

    Each pair uses the rows where both values are finite. ``part`` is a small integer grouping key, such as a fold id.
    The result has one row per ``part`` and pair of column indices ``a`` and ``b`` with ``n_rows`` > 0. Each row
    contains ``mean_a``, ``variance_a``, ``variance_b`` and ``covariance``; a constant column's variance is exactly 0.
    """
    values_df = df.select(
        (F.lit(0) if part is None else part).cast("int").alias("part"),
        F.array(*columns).cast("array<double>").alias("values"),
    )
    fields = ", ".join(
        f"{name}_{side} double"
        for side in "ab"
        for name in ("mean", "scatter", "low", "high")
    )
    partials = values_df.mapInArrow(
        _compute_partition_moments,
        f"part int, a int, b int, n double, comoment double, {fields}",
    )

    # Partial sums are centred on per-partition means, so add back the between-partition term (Chan et al., 1979).
    pair_window = Window.partitionBy("part", "a", "b")
    n = F.col("n")
    means = {
        side: F.sum(n * F.col(f"mean_{side}")).over(pair_window)
        / F.sum(n).over(pair_window)
        for side in "ab"
    }
    partials = partials.withColumns(
        {f"gap_{side}": F.col(f"mean_{side}") - means[side] for side in "ab"}
    )
    diff_a, diff_b = F.col("gap_a"), F.col("gap_b")
    a_varies = F.min("low_a") < F.max("high_a")
    b_varies = F.min("low_b") < F.max("high_b")
    return partials.groupBy("part", "a", "b").agg(
        F.sum(n).cast("bigint").alias("n_rows"),
        F.when(a_varies, F.sum(n * F.col("mean_a")) / F.sum(n))
        .otherwise(F.min("low_a"))
        .alias("mean_a"),
        F.when(a_varies, F.sum(F.col("scatter_a") + n * diff_a * diff_a) / F.sum(n))
        .otherwise(0.0)
        .alias("variance_a"),
        F.when(b_varies, F.sum(F.col("scatter_b") + n * diff_b * diff_b) / F.sum(n))
        .otherwise(0.0)
        .alias("variance_b"),
        F.when(
            a_varies & b_varies,
            F.sum(F.col("comoment") + n * diff_a * diff_b) / F.sum(n),
        )
        .otherwise(0.0)
        .alias("covariance"),
    )


def _compute_partition_moments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Compute one partition's moments. Entry [a, b] of each matrix describes column a where b is also finite."""
    shifts, sums, extrema = {}, {}, {}
    for batch in batches:
        matrix = to_matrix(batch["values"])
        parts = batch["part"].to_numpy()
        n_cols = matrix.shape[1]
        for part in np.unique(parts):
            values = matrix[parts == part]
            finite = np.isfinite(values)
            values[~finite] = np.nan
            if part not in shifts:
                # Shift the values close to zero to avoid precision loss in the sums of squares.
                shifts[part] = np.ma.median(
                    np.ma.masked_invalid(values), axis=0
                ).filled(0)
                sums[part], extrema[part] = np.zeros((4, n_cols, n_cols)), np.full(
                    (2, n_cols, n_cols), np.nan
                )
            mask = finite.astype(float)
            shifted = np.where(finite, values - shifts[part], 0)
            sums[part] += [
                mask.T @ mask,
                shifted.T @ mask,
                (shifted**2).T @ mask,
                shifted.T @ shifted,
            ]

            # Fully finite rows contribute to every pair, so they can be reduced to their min and max up front.
            complete = finite.all(axis=1)
            if complete.any():
                values = np.vstack(
                    [
                        values[complete].min(axis=0),
                        values[complete].max(axis=0),
                        values[~complete],
                    ]
                )
            for b in range(n_cols):
                candidates = np.vstack(
                    [extrema[part][:, :, b], values[np.isfinite(values[:, b])]]
                )
                extrema[part][:, :, b] = np.fmin.reduce(candidates), np.fmax.reduce(
                    candidates
                )

    for part, (n, total, sum_sq, cross_products) in sums.items():
        a, b = (indices.astype(np.int32) for indices in np.nonzero(n))
        offset = total / np.maximum(n, 1)
        low, high = extrema[part]
        stats = {
            "mean": offset + shifts[part][:, None],
            "scatter": sum_sq - offset * total,
            "low": low,
            "high": high,
        }
        yield pa.record_batch(
            {"part": np.full(len(a), part), "a": a, "b": b, "n": n[a, b]}
            | {"comoment": (cross_products - offset * total.T)[a, b]}
            | {f"{name}_a": stat[a, b] for name, stat in stats.items()}
            | {f"{name}_b": stat[b, a] for name, stat in stats.items()}
        )


@dataclass(frozen=True)
class Moments:
    """Sufficient statistics for a least-squares model. Their size is independent of the row count."""

    n_rows: int
    means: np.ndarray
    covariance: np.ndarray

    @property
    def deviations(self) -> np.ndarray:
        """Population standard deviations."""
        return np.sqrt(np.diag(self.covariance))

    @property
    def correlation(self) -> np.ndarray:
        """Pearson correlation matrix; entries for a constant column are 0."""
        scale = np.where(self.deviations > 0, self.deviations, np.inf)
        return self.covariance / scale / scale[:, None]

    def select(self, indices: Sequence[int]) -> "Moments":
        """Return the moments of the columns at ``indices``."""
        return Moments(
            self.n_rows,
            self.means[list(indices)],
            self.covariance[np.ix_(indices, indices)],
        )

    def __add__(self, other: "Moments") -> "Moments":
        """Merge the moments of two disjoint sets of rows."""
        n_rows = self.n_rows + other.n_rows
        weight = other.n_rows / max(n_rows, 1)
        diff = other.means - self.means
        within_cov = (1 - weight) * self.covariance + weight * other.covariance
        return Moments(
            n_rows,
            self.means + weight * diff,
            within_cov + weight * (1 - weight) * np.outer(diff, diff),
        )


def collect_moments(
    df: DataFrame, columns: Sequence[str], part: Column | None = None, n_parts: int = 1
) -> list[Moments]:
    """Collect the moments of finite ``columns`` for parts 0 to ``n_parts`` - 1 to the driver, one matrix per part."""
    moments_df = pairwise_moments(df, columns, part).select(
        "part", "a", "b", "n_rows", "mean_a", "covariance"
    )
    row_counts = [0] * n_parts
    means = np.zeros((n_parts, len(columns)))
    covariances = np.zeros((n_parts, len(columns), len(columns)))
    for row in moments_df.collect():
        row_counts[row.part] = row.n_rows
        means[row.part, row.a] = row.mean_a
        covariances[row.part, row.a, row.b] = row.covariance
    return [Moments(*stats) for stats in zip(row_counts, means, covariances)]
