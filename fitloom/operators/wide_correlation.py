"""Pearson correlations for thousands of columns with missing values, using pairwise-complete observations.

The upper triangle of the matrix is divided into square blocks. Each scan computes one *stripe* (a row of blocks) and
reads only the columns from the stripe's offset onward, so a task holds one stripe in memory rather than the full
matrix. Input rows are not shuffled: each task emits partial moments per block, which are merged by tree aggregation.

Moments are centred and merged using the formulas of Chan et al. (1979), so large means cause no loss of precision. A
column that is constant over a pair's rows has a scatter (sum of squared deviations) of exactly 0.
"""

import math
from collections.abc import Iterator, Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.functions import linalg
from fitloom.tables import IMAGE_SIDE_LENGTH

BLOCK_COLUMNS = 256
# Approximate number of values per panel, the chunk of rows that a task processes at once.
PANEL_VALUES = 2**21
# Moments per pair: row count, two means, two scatters, the co-moment, and the two shifts the means are relative to.
N_MOMENTS = 8
MEANS = slice(1, 3)
SCATTERS = slice(3, 5)
COMOMENT = 5
SHIFTS = slice(6, 8)
PARTIAL_SCHEMA = "first_a int, first_b int, part long, n_a int, moments binary"
PAIR_SCHEMA = "position_a int, position_b int, n_rows bigint, correlation double"


def vector_correlations(
    df: DataFrame,
    vector: str,
    width: int | None = None,
    lowest: float = -math.inf,
    highest: float = math.inf,
) -> DataFrame:
    """Return ``position_a``, ``position_b``, ``n_rows`` and ``correlation`` for all position pairs with a <= b.

    ``vector`` names an array or Spark ML vector column. Only its first ``width`` positions are used, defaulting to the
    maximum vector length. Values that are absent, non-finite, or outside ``[lowest, highest]`` are treated as missing.
    A correlation is null if either position is constant over the pair's rows, and 0 if its magnitude is below 1e-9.
    """
    spark = df.sparkSession
    values = df.select(linalg.as_array_column(df, vector).alias("values"))
    width = (
        values.agg(F.max(F.array_size("values"))).first()[0] if width is None else width
    )
    if not width:
        return spark.createDataFrame([], PAIR_SCHEMA)
    # Add a null row so that a task emits every block even for empty input. It does not affect the statistics.
    values = values.union(spark.range(1, numPartitions=1).select(F.lit(None)))
    n_parts = min(
        values.rdd.getNumPartitions(),
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )

    stripes = []
    for offset in range(0, width, BLOCK_COLUMNS):
        scan = partial(
            _scan_stripe,
            blocks=range(offset, width, BLOCK_COLUMNS),
            lowest=lowest,
            highest=highest,
        )
        sliced = values.select(
            F.slice("values", offset + 1, width - offset).alias("values")
        )
        stripes.append(sliced.coalesce(n_parts).mapInArrow(scan, PARTIAL_SCHEMA))
    partials = reduce(DataFrame.union, stripes)
    # Each partial is one large row, so adaptive query execution would underestimate the work and use too few tasks.
    n_tasks = len(stripes) * (len(stripes) + 1) // 2
    block_key = ["first_a", "first_b"]
    while n_parts > linalg.FAN_IN:
        grouped = partials.withColumn(
            "part", F.floor(F.col("part") / linalg.FAN_IN)
        ).groupBy(*block_key, "part")
        partials = grouped.applyInArrow(_merge_partials, PARTIAL_SCHEMA)
        n_parts = math.ceil(n_parts / linalg.FAN_IN)
    return (
        partials.repartition(n_tasks, *block_key)
        .groupBy(*block_key)
        .applyInArrow(_correlate_block, PAIR_SCHEMA)
    )


def column_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Run ``vector_correlations`` on numeric ``columns`` and add their names as ``feature_a`` and ``feature_b``."""
    vectors = df.select(F.array(*columns).cast("array<double>").alias("values"))
    names = F.lit(np.array(columns))
    pairs = vector_correlations(vectors, "values", len(columns))
    return pairs.withColumns(
        {f"feature_{side}": F.get(names, f"position_{side}") for side in "ab"}
    )


def _scan_stripe(
    batches: Iterator[pa.RecordBatch], blocks: range, lowest: float, highest: float
) -> Iterator[pa.RecordBatch]:
    """Yield one partition's partial moments between the first column block and each block in ``blocks``."""
    width = blocks.stop - blocks.start
    block_size = blocks.step
    shapes = {
        start: (N_MOMENTS, min(block_size, width), min(block_size, width - start))
        for start in range(0, width, block_size)
    }
    totals = {start: np.zeros(shape) for start, shape in shapes.items()}
    panel_rows = max(PANEL_VALUES // width, block_size)
    for batch in batches:
        for chunk in (
            batch["values"].slice(start, panel_rows)
            for start in range(0, len(batch), panel_rows)
        ):
            panel = np.full((len(chunk), width), np.nan)
            lengths = pc.list_value_length(chunk).fill_null(0).to_numpy()
            panel[np.arange(width) < lengths[:, None]] = chunk.flatten().cast(
                pa.float64(), safe=False
            )
            panel[np.isinf(panel) | (panel < lowest) | (panel > highest)] = np.nan
            block_a = _ColumnBlock(panel[:, :block_size])
            for start, acc in totals.items():
                block_b = (
                    _ColumnBlock(panel[:, start : start + block_size])
                    if start
                    else block_a
                )
                totals[start] = _merge(acc, _block_moments(block_a, block_b))
    for start, moments in totals.items():
        offsets = np.int32([[blocks.start], [blocks.start + start]])
        columns = [
            *offsets,
            [TaskContext.get().partitionId()],
            np.int32([moments.shape[1]]),
            [moments.tobytes()],
        ]
        yield pa.record_batch(columns, ["first_a", "first_b", "part", "n_a", "moments"])


class _ColumnBlock:
    """A block of panel columns, with NaN for missing values. Each is ``shifted`` by its value nearest the mean."""

    def __init__(self, values: np.ndarray):
        self.values = values
        self.present = ~np.isnan(values)
        means = np.sum(values, axis=0, where=self.present) / np.maximum(
            self.present.sum(axis=0), 1
        )
        nearest = np.where(self.present, np.abs(values - means), np.inf).argmin(axis=0)
        self.shifts = np.nan_to_num(values[nearest, np.arange(values.shape[1])])
        self.shifted = np.where(self.present, values - self.shifts, 0)
        self.is_complete = self.present.all(axis=1)

    def sum_where_present(self, terms: np.ndarray) -> np.ndarray:
        """Return a matrix whose entry [a, b] sums column a of ``terms`` over the rows where column b is present.

        Only rows with missing values need a full matrix multiplication.
        """
        incomplete_sums = terms[~self.is_complete].T @ self.present[
            ~self.is_complete
        ].astype(float)
        return (self.is_complete.astype(float) @ terms)[:, None] + incomplete_sums


def _block_moments(a: _ColumnBlock, b: _ColumnBlock) -> np.ndarray:
    """Return one matrix per moment, with an entry for each pair of columns from ``a`` and ``b``."""
    n_rows = b.sum_where_present(a.present)
    sum_a = b.sum_where_present(a.shifted)
    sum_b = a.sum_where_present(b.shifted).T
    sum_sq_a = b.sum_where_present(a.shifted**2)
    sum_sq_b = a.sum_where_present(b.shifted**2).T
    sums = np.array([n_rows, sum_a, sum_b, sum_sq_a, sum_sq_b, a.shifted.T @ b.shifted])
    moments = _sums_to_moments(sums, a.shifts[:, None], b.shifts)

    # Values far from the shifts cause catastrophic cancellation. Recompute such pairs shifted by their first shared row.
    is_unstable = (moments[SCATTERS] < 1e-6 * sums[SCATTERS]).any(axis=0)
    for col_a in np.flatnonzero(is_unstable.any(axis=1)):
        cols_b = np.flatnonzero(is_unstable[col_a])
        rows = np.flatnonzero(a.present[:, col_a])
        x = a.values[rows, col_a]
        y = b.values[np.ix_(rows, cols_b)]
        both_present = ~np.isnan(y)
        first_row = both_present.argmax(axis=0)
        shift_x = x[first_row]
        shift_y = y[first_row, np.arange(len(cols_b))]
        x = np.where(both_present, x[:, None] - shift_x, 0)
        y = np.where(both_present, y - shift_y, 0)
        moments[:, col_a, cols_b] = _sums_to_moments(
            np.sum([both_present, x, y, x * x, y * y, x * y], axis=1), shift_x, shift_y
        )
    return moments


def _sums_to_moments(
    sums: np.ndarray, shift_a: np.ndarray, shift_b: np.ndarray
) -> np.ndarray:
    """Convert the row count and the sums of shifted values, squares and cross products to centred moments."""
    n_rows, sum_a, sum_b, sum_sq_a, sum_sq_b, sum_ab = sums
    mean_a, mean_b = sums[MEANS] / np.maximum(n_rows, 1)
    scatters = (
        sum_sq_a - mean_a * sum_a,
        sum_sq_b - mean_b * sum_b,
        sum_ab - mean_a * sum_b,
    )
    return np.array(
        np.broadcast_arrays(n_rows, mean_a, mean_b, *scatters, shift_a, shift_b)
    )


def _merge(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Merge the moments of two disjoint sets of rows, keeping the shifts of the first non-empty set."""
    merged = first + second
    first_has_rows = first[0] > 0
    weight = second[0] / np.maximum(merged[0], 1)
    deltas = (second[SHIFTS] - first[SHIFTS]) + (second[MEANS] - first[MEANS])
    merged[SHIFTS] = np.where(first_has_rows, first[SHIFTS], second[SHIFTS])
    merged[MEANS] = np.where(
        first_has_rows, first[MEANS] + weight * deltas, second[MEANS]
    )
    merged[SCATTERS] += first[0] * weight * deltas**2
    merged[COMOMENT] += first[0] * weight * deltas[0] * deltas[1]
    return merged


def _reduce_moments(partials: pa.Table) -> np.ndarray:
    shape = N_MOMENTS, partials["n_a"][0].as_py(), -1
    # Shuffle order is nondeterministic, so sort the partials to make the result bitwise reproducible.
    return reduce(
        _merge,
        (
            np.frombuffer(buffer).reshape(shape)
            for buffer in sorted(partials["moments"].to_pylist())
        ),
    )


def _merge_partials(partials: pa.Table) -> pa.Table:
    return (
        partials[:1]
        .drop_columns("moments")
        .append_column("moments", [[_reduce_moments(partials).tobytes()]])
    )


def _correlate_block(partials: pa.Table) -> pa.Table:
    n_rows, _, _, scatter_a, scatter_b, comoment, _, _ = _reduce_moments(partials)
    a, b = np.indices(n_rows.shape, np.int32)
    a = a + partials["first_a"][0].as_py()
    b = b + partials["first_b"][0].as_py()
    denom = np.sqrt(scatter_a) * np.sqrt(scatter_b)
    corr = np.where(a == b, 1, comoment / np.where(denom > 0, denom, 1)).clip(-1, 1)
    corr[np.abs(corr) < 1e-9] = 0
    upper = a <= b
    columns = [
        a[upper],
        b[upper],
        n_rows[upper].astype(np.int64),
        pa.array(corr[upper], mask=denom[upper] == 0),
    ]
    return pa.table(columns, ["position_a", "position_b", "n_rows", "correlation"])


def wide_correlation_matrix(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    table: DataFrame | None = None,
    columns: Sequence[str] = (),
    vector: str = "features",
) -> DataFrame:
    """Correlate every pair of pixel positions across all images. An invalid pixel affects only pairs that include it.

    If ``table`` is given, correlate its numeric ``columns`` instead, or its ``vector`` positions if none are listed.
    """
    if table is None:
        images = spark.read.parquet(f"{data_dir}/garment_images.parquet")
        correlations = vector_correlations(
            images, "pixels", IMAGE_SIDE_LENGTH**2, lowest=0, highest=255
        )
    else:
        correlations = (
            column_correlations(table, columns)
            if columns
            else vector_correlations(table, vector)
        )

    if output_dir:
        correlations.write.parquet(f"{output_dir}/wide_correlations")
    return correlations
