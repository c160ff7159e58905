"""Exact k-means on quantized embeddings, with distances computed from scalar lookup tables.

After quantization, each dimension has few distinct values. The vectors are stored once in dictionary-encoded blocks,
each holding its distinct values and a short code per component. In each iteration, a task precomputes the squared
difference for every dimension, distinct value and centroid. A distance is then a sum of lookups, with no multiplication.

Dictionaries are per block, so lookup table size is bounded regardless of the corpus's value range. Vectors are never
shuffled: a task emits one partial sum per centroid and dimension, even when cluster sizes are skewed. All arithmetic
uses integers, so the result does not depend on the partitioning.
"""

from collections.abc import Iterator
from decimal import Decimal
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.functions.linalg import to_list_array, to_matrix
from fitloom.functions.rules import is_finite_array
from fitloom.storage import ensure_checkpoint_dir

# Maximum vectors per block, so that each dimension's dictionary codes fit in 16 bits.
BLOCK_VECTORS = 4096
# Number of centroids compared with a block at a time, which bounds the lookup tables and the distance matrix.
TABLE_CENTROIDS = 256
BLOCK_SCHEMA = (
    "vec_ids array<long>, n_values array<long>, values array<long>, codes binary"
)


class ClusteringResult(NamedTuple):
    """The result of ``cluster_vectors``.

    ``members`` has ``vec_id``, ``cluster`` and the squared ``distance`` to its centroid. ``centroids`` has ``cluster``,
    ``centroid``, ``n_vectors`` and ``cluster_inertia``, the sum of the members' squared distances.
    """

    members: DataFrame
    centroids: DataFrame


class EncodedBlock(NamedTuple):
    """A block of dictionary-encoded vectors.

    Component ``d`` of vector ``v`` is ``values[d][codes[d, v]]``. Each ``values[d]`` is sorted in ascending order.
    """

    vec_ids: pa.Array
    values: list[np.ndarray]
    codes: np.ndarray


def cluster_vectors(
    embeddings: DataFrame,
    n_clusters: int = 40,
    n_rounds: int = 5,
    width: int = 64,
    scale: int = 256,
    seed: int = 2,
) -> ClusteringResult:
    """Run k-means on the ``embedding`` column after quantizing each component x to ``floor(scale * x)``.

    Centroids are initialized to the vectors with the smallest SHA-256 of ``seed:vec_id``, in that order. Each iteration
    assigns every vector to its nearest centroid, breaking ties by lowest index, and updates each centroid to the floor
    of its cluster's mean. Empty clusters keep their centroid. A final assignment follows the last iteration.

    Only rows with a non-null id and exactly ``width`` finite components are used. Duplicate rows are each counted and
    assigned, and other columns are ignored. With fewer than ``n_clusters`` rows, each initializes a centroid, so empty
    input returns two empty tables. Raises an error if a component, final distance or inertia overflows 64 bits.
    """
    spark = embeddings.sparkSession
    ensure_checkpoint_dir(spark)
    is_valid = (
        F.col("vec_id").isNotNull()
        & (F.size("embedding") == width)
        & is_finite_array("embedding")
    )
    vectors = embeddings.filter(is_valid).select(
        F.col("vec_id").cast("long"), "embedding"
    )

    row_hash = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    initial_rows = vectors.orderBy(row_hash, "embedding").limit(n_clusters).collect()
    centroids = _quantize(
        np.array([row.embedding for row in initial_rows]).reshape(-1, width), scale
    )
    blocks = vectors.mapInArrow(
        partial(_encode_blocks, scale=scale), BLOCK_SCHEMA
    ).checkpoint()
    for _ in range(n_rounds):
        prev_centroids = centroids
        centroids = _update_centroids(blocks, centroids)
        if np.array_equal(prev_centroids, centroids):
            break  # Converged: further iterations would give the same centroids.

    assign = partial(_assign_clusters, centroids=centroids)
    members = blocks.mapInArrow(
        assign, "vec_id long, cluster int, distance long"
    ).checkpoint()
    totals = np.zeros((2, len(centroids)), np.int64)
    for cluster, *sums in (
        members.groupBy("cluster").agg(F.count("*"), F.try_sum("distance")).collect()
    ):
        if None in sums:
            raise OverflowError(
                f"The inertia of cluster {cluster} does not fit 64 bits. Use a smaller scale."
            )
        totals[:, cluster] = sums
    summary = pa.table(
        [np.arange(len(centroids), dtype=np.int32), to_list_array(centroids), *totals],
        ["cluster", "centroid", "n_vectors", "cluster_inertia"],
    )
    return ClusteringResult(members, spark.createDataFrame(summary))


def _quantize(components: np.ndarray, scale: int) -> np.ndarray:
    scaled = np.floor(components.astype(np.float64) * scale)
    if np.abs(scaled).max(initial=0) >= 2.0**63:
        raise OverflowError(
            "A scaled component does not fit 64 bits. Use a smaller scale."
        )
    return scaled.astype(np.int64)


def _encode_blocks(
    batches: Iterator[pa.RecordBatch], scale: int
) -> Iterator[pa.RecordBatch]:
    """Split a partition's vectors into blocks, then quantize and dictionary-encode each dimension."""
    for batch in batches:
        for start in range(0, len(batch), BLOCK_VECTORS):
            chunk = batch.slice(start, BLOCK_VECTORS)
            dimensions = _quantize(to_matrix(chunk["embedding"]), scale).T
            values, codes = zip(
                *(np.unique(dimension, return_inverse=True) for dimension in dimensions)
            )
            yield pa.record_batch(
                {
                    "vec_ids": [chunk["vec_id"].to_numpy()],
                    "n_values": [[len(distinct_values) for distinct_values in values]],
                    "values": [np.concatenate(values)],
                    "codes": [np.array(codes, np.uint16).tobytes()],
                }
            )


def _read_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[EncodedBlock]:
    for batch in batches:
        for vec_ids, n_values, values, codes in zip(*batch.columns):
            by_dimension = np.split(
                values.values.to_numpy(), np.cumsum(n_values.values)[:-1]
            )
            yield EncodedBlock(
                vec_ids.values,
                by_dimension,
                np.frombuffer(codes.as_py(), np.uint16).reshape(-1, len(vec_ids)),
            )


def _narrowest_int_type(largest: int) -> type:
    """Return the narrowest dtype for magnitudes up to ``largest``: int32, int64 or arbitrary-precision Python ints."""
    return np.int32 if largest < 2**31 else np.int64 if largest < 2**63 else object


def _max_abs_value(block: EncodedBlock) -> int:
    return max(max(-int(values[0]), int(values[-1])) for values in block.values)


def find_nearest_centroids(
    block: EncodedBlock, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each vector's nearest centroid and the squared distance to it, using lookup tables."""
    dtype = _narrowest_int_type(
        len(block.values) * (_max_abs_value(block) + int(np.abs(centroids).max())) ** 2
    )
    nearest_indices, min_distances = [], []
    for start in range(0, len(centroids), TABLE_CENTROIDS):
        centroid_chunk = centroids[start : start + TABLE_CENTROIDS].astype(dtype)
        distances = np.zeros((len(block.vec_ids), len(centroid_chunk)), dtype)
        for values, codes, components in zip(
            block.values, block.codes, centroid_chunk.T
        ):
            lookup_table = (values.astype(dtype)[:, None] - components) ** 2
            distances += lookup_table.take(codes, axis=0)
        nearest_indices.append(start + distances.argmin(axis=1))
        min_distances.append(distances.min(axis=1))
    best_index = np.argmin(min_distances, axis=0), np.arange(len(block.vec_ids))
    return np.array(nearest_indices)[best_index], np.array(min_distances)[best_index]


def _sum_clusters(
    batches: Iterator[pa.RecordBatch], centroids: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Assign a partition's vectors to clusters and emit partial counts and sums for each cluster."""
    counts = np.zeros(len(centroids), np.int64)
    totals = np.zeros(centroids.shape, object)
    for block in _read_blocks(batches):
        clusters, _ = find_nearest_centroids(block, centroids)
        sums = np.zeros(
            centroids.shape, _narrowest_int_type(len(clusters) * _max_abs_value(block))
        )
        for column, values, codes in zip(sums.T, block.values, block.codes):
            np.add.at(column, clusters, values.astype(sums.dtype)[codes])
        counts += np.bincount(clusters, minlength=len(centroids))
        totals += sums.astype(object)
    cluster, dimension = np.broadcast_to(counts[:, None], centroids.shape).nonzero()
    total = pa.array(map(Decimal, totals[cluster, dimension]), pa.decimal128(38))
    yield pa.record_batch(
        {
            "cluster": cluster,
            "dimension": dimension,
            "n_vectors": counts[cluster],
            "total": total,
        }
    )


def _update_centroids(blocks: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Run one k-means iteration, collecting one row per centroid and dimension to the driver."""
    schema = "cluster long, dimension long, n_vectors long, total decimal(38, 0)"
    sums = blocks.mapInArrow(partial(_sum_clusters, centroids=centroids), schema)
    new_centroids = centroids.copy()
    for cluster, dimension, count, total in (
        sums.groupBy("cluster", "dimension").sum("n_vectors", "total").collect()
    ):
        new_centroids[cluster, dimension] = int(total) // count
    return new_centroids


def _assign_clusters(
    batches: Iterator[pa.RecordBatch], centroids: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for block in _read_blocks(batches):
        clusters, distances = find_nearest_centroids(block, centroids)
        if int(distances.max()) >= 2**63:
            raise OverflowError(
                "A squared distance does not fit 64 bits. Use a smaller scale."
            )
        columns = [block.vec_ids, clusters.astype(np.int32), distances.astype(np.int64)]
        yield pa.record_batch(columns, ["vec_id", "cluster", "distance"])


def embedding_clusters(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_clusters: int = 40,
    n_rounds: int = 5,
    width: int = 64,
) -> DataFrame:
    """Cluster all embeddings and return each one's cluster, distance, cluster and total inertia, and centroid checksum.

    If ``output_dir`` is set, write these rows to ``embedding_clusters`` and the centroids to ``centroids``.
    """
    embeddings = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    members, centroids = cluster_vectors(embeddings, n_clusters, n_rounds, width)
    summaries = centroids.select(
        "cluster",
        "cluster_inertia",
        centroids.agg(F.sum("cluster_inertia")).scalar().alias("inertia"),
        F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256).alias(
            "centroid_sha256"
        ),
    )
    report = members.join(F.broadcast(summaries), "cluster").select(
        *members.columns, *summaries.columns[1:]
    )
    if output_dir:
        centroids.write.parquet(f"{output_dir}/centroids")
        report.write.parquet(f"{output_dir}/embedding_clusters")
    return report
