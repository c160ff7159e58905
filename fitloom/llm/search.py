"""Exact top-k inner product search using the three-phase uniform threshold (TPUT) algorithm (Cao and Wang, 2004).

The dimensions are split into ``n_lists`` ranges. Each range yields a list of partial scores, one per vector, and a
vector's partial scores sum to its full score.

1. Each task takes a strided sample of its vectors, computes full scores for the top entries of each local list, and
   emits the best few (just one per query on a large table). The k-th best score across tasks is a safe cutoff,
   since k vectors are known to reach it.
2. The cutoffs are broadcast and all vectors are scanned. A vector can reach a cutoff only if its norm is large enough
   and some partial score reaches the uniform threshold, ``cutoff / n_lists``. Tasks select those candidates and
   prune the ones whose upper bound is below the cutoff.
3. The remaining candidates are scored exactly, as integers, within their partitions. Only matches that reach the
   cutoff are shuffled and ranked.

The vector table is never shuffled. Queries are processed in bounded-size blocks, with two table scans per block.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fitloom.functions.rules import is_finite_array
from fitloom.storage import new_run_dir

# Tile size: the number of vectors and queries that a task scores at a time.
TILE_VECTORS = 2048
TILE_QUERIES = 256
# Sampling stride for phase 1. That phase only sets the cutoffs, so the stride does not affect the result.
HEAD_STRIDE = 8
MAX_SCORE = 2**63 - 1
MATCH_SCHEMA = "query_id long, vec_id long, score long"


def quantize(embeddings: DataFrame, scale: int = 1024) -> DataFrame:
    """Return ``vec_id`` and ``vector``, quantizing each component x of ``embedding`` to ``floor(scale * x)``.

    Drops rows with a null id, a null embedding, or a null or non-finite component. Other columns are ignored.
    Raises an error if a scaled component overflows 64 bits.
    """

    def quantize_component(component: Column) -> Column:
        scaled = component.cast("double") * scale
        overflow_error = F.raise_error(
            "A scaled component does not fit 64 bits. Use a smaller scale."
        )
        return F.when(F.abs(scaled) < float(MAX_SCORE), F.floor(scaled)).otherwise(
            overflow_error
        )

    is_valid = F.col("vec_id").isNotNull() & (
        (F.size("embedding") == 0) | is_finite_array("embedding")
    )
    vector = F.transform("embedding", quantize_component)
    return embeddings.filter(is_valid).select(
        F.col("vec_id").cast("long"), vector.alias("vector")
    )


def top_k_inner_product(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    n_lists: int = 2,
    block_bytes: int = 32 * 2**20,
) -> DataFrame:
    """Return the top ``k`` vectors per query as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    Both inputs must match the output of ``quantize``. A query never matches its own id, ties go to the smaller
    ``vec_id``, and a query with fewer than ``k`` candidates returns them all. Shorter vectors are zero-padded. Vectors
    with duplicate ids are separate candidates, while queries are deduplicated by id, keeping the greatest vector.
    Other columns are ignored, and the result is empty if either input is. Vectors may have any dimension and
    magnitude, but a query-candidate score that overflows 64 bits raises an error.
    """
    spark = vectors.sparkSession
    staging_dir = new_run_dir(spark, "top_k_inner_product")
    vectors = vectors.select("vec_id", "vector")
    heads_per_vector = 4 * k / max(vectors.count(), 1)
    queries = queries.groupBy("vec_id").agg(F.max("vector").alias("vector"))
    n_queries, width = queries.agg(F.count("*"), F.max(F.size("vector"))).first()
    n_blocks = max(1, math.ceil(n_queries * 8 * ((width or 0) + 3 * k) / block_bytes))
    queries = queries.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(n_blocks)))
    queries.write.partitionBy("block").parquet(f"{staging_dir}/queries")
    queries = spark.read.schema(queries.schema).parquet(f"{staging_dir}/queries")

    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    for block_idx in range(n_blocks):
        block = queries.filter(F.col("block") == block_idx).toArrow().sort_by("vec_id")
        query_ids = block["vec_id"].to_numpy()
        broadcast_queries = spark.sparkContext.broadcast(
            (query_ids, _as_matrix(block["vector"], width or 0))
        )
        scan = partial(_scan_lists, queries=broadcast_queries, k=k, n_lists=n_lists)

        initial_matches = vectors.mapInArrow(
            partial(scan, heads_per_vector=heads_per_vector), MATCH_SCHEMA
        )
        kth_best = (
            initial_matches.withColumn("rank", rank)
            .filter(F.col("rank") == k)
            .toArrow()
        )
        cutoffs = np.full(len(query_ids), -MAX_SCORE)
        cutoffs[query_ids.searchsorted(kth_best["query_id"].to_numpy())] = kth_best[
            "score"
        ].to_numpy()
        broadcast_cutoffs = spark.sparkContext.broadcast(cutoffs)

        (
            vectors.mapInArrow(partial(scan, cutoffs=broadcast_cutoffs), MATCH_SCHEMA)
            .select("query_id", rank.alias("rank"), "vec_id", "score")
            .filter(F.col("rank") <= k)
            .write.parquet(f"{staging_dir}/matches/block={block_idx}")
        )
        broadcast_queries.destroy()
        broadcast_cutoffs.destroy()
    return spark.read.parquet(f"{staging_dir}/matches").drop("block")


def _as_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Zero-pad or truncate vectors to rows of ``width`` integers. Truncated components would only multiply zeros."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), width), np.int64)
    values = pc.list_flatten(vectors).to_numpy()
    col_idx = np.arange(len(values)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    matrix[np.arange(width) < lengths[:, None]] = values[col_idx < width]
    return matrix


def _l2_norms(matrix: np.ndarray) -> np.ndarray:
    """Return the L2 norm of each row, slightly inflated to cover floating-point error."""
    return np.linalg.norm(matrix, axis=1) * (1 + 1e-6)


def _count_candidates_by_norm(
    vector_norms: np.ndarray, query_norms: np.ndarray, cutoffs: np.ndarray
) -> int:
    """Count the vectors whose norm is large enough to reach some cutoff, using the Cauchy-Schwarz bound."""
    min_norm = (cutoffs / np.maximum(query_norms, 1)).min()
    return np.count_nonzero(vector_norms >= min_norm)


def _partial_scores(
    queries: np.ndarray, vectors: np.ndarray, n_lists: int
) -> np.ndarray:
    """Compute exact partial scores, indexed by list, query and vector.

    Uses float64 where possible, since it is much faster and exact below 2 ** 53. Falls back to arbitrary-precision
    Python integers if a score or bound could overflow 64 bits.
    """
    score_bound = (
        int(np.abs(queries).max(initial=0))
        * int(np.abs(vectors).max(initial=0))
        * queries.shape[1]
    )
    result_dtype = np.int64 if score_bound * n_lists <= MAX_SCORE else object
    compute_dtype = np.float64 if score_bound * n_lists < 2**53 else result_dtype
    splits = zip(
        *(
            np.array_split(matrix.astype(compute_dtype), n_lists, axis=1)
            for matrix in (queries, vectors)
        )
    )
    return np.array([left @ right.T for left, right in splits], result_dtype)


def _check_score_overflow(
    partials: np.ndarray, query_ids: np.ndarray, vector_ids: np.ndarray
) -> None:
    """Raise if the score of a query and one of its candidates does not fit 64 bits."""
    is_overflow = (np.abs(partials.sum(axis=0)) > MAX_SCORE) & (
        query_ids[:, None] != vector_ids
    )
    if is_overflow.any():
        query_idx, vector_idx = np.argwhere(is_overflow)[0]
        raise OverflowError(
            f"The score of {query_ids[query_idx]} and {vector_ids[vector_idx]} does not fit 64 bits."
        )


def _top_entries_per_list(
    partials: np.ndarray, top_n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the query and vector indices of the ``top_n`` highest-scoring entries in each list."""
    top_n = min(top_n, partials.shape[2])
    is_top = np.zeros(partials.shape, bool)
    np.put_along_axis(
        is_top, np.argpartition(partials, -top_n, axis=2)[:, :, -top_n:], True, axis=2
    )
    return is_top.any(axis=0).nonzero()


def _entries_over_threshold(
    partials: np.ndarray, cutoffs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return query and vector indices where a partial score meets the threshold and the upper bound the cutoff."""
    thresholds = -(-cutoffs // len(partials))
    query_idx, vector_idx = (partials >= thresholds[:, None]).any(axis=0).nonzero()
    upper_bounds = np.maximum(
        partials[:, query_idx, vector_idx], thresholds[query_idx] - 1
    ).sum(axis=0)
    is_candidate = upper_bounds >= cutoffs[query_idx]
    return query_idx[is_candidate], vector_idx[is_candidate]


def _top_k_per_query(matches: np.ndarray, count: int) -> np.ndarray:
    """Return the top ``count`` matches per query. ``matches`` has three rows: query id, vector id and score."""
    matches = matches[:, np.lexsort((matches[1], -matches[2], matches[0]))]
    return matches[
        :, np.arange(matches.shape[1]) - matches[0].searchsorted(matches[0]) < count
    ]


def _scan_lists(
    batches: Iterator[pa.RecordBatch],
    queries: Broadcast,
    k: int,
    n_lists: int,
    heads_per_vector: float = 1.0,
    cutoffs: Broadcast | None = None,
) -> Iterator[pa.RecordBatch]:
    """Score the top entries of a partition's lists or, if ``cutoffs`` is given, the entries that reach them.

    Yields the top ``k`` matches per query, capped at ``heads_per_vector`` times the partition's row count, rounded up.
    """
    query_ids, query_matrix = queries.value
    top_matches = {
        query_start: np.empty((3, 0), np.int64)
        for query_start in range(0, len(query_ids), TILE_QUERIES)
    }
    tiles = (
        batch.slice(start, TILE_VECTORS)
        for batch in batches
        for start in range(0, len(batch), TILE_VECTORS)
    )
    query_norms = _l2_norms(query_matrix)
    n_vectors = 0
    for tile in tiles:
        matrix = _as_matrix(tile["vector"], query_matrix.shape[1])
        norms = _l2_norms(matrix)
        norm_order = np.argsort(-norms, kind="stable")
        vector_ids = tile["vec_id"].to_numpy()[norm_order]
        matrix = matrix[norm_order]
        n_vectors += len(tile)
        for query_start, prev_matches in top_matches.items():
            query_slice = slice(query_start, query_start + TILE_QUERIES)
            if cutoffs is None:
                vector_slice = slice(0, len(tile), HEAD_STRIDE)
            else:
                vector_slice = slice(
                    0,
                    _count_candidates_by_norm(
                        norms, query_norms[query_slice], cutoffs.value[query_slice]
                    ),
                )
            partials = _partial_scores(
                query_matrix[query_slice], matrix[vector_slice], n_lists
            )
            if partials.dtype == object:
                _check_score_overflow(
                    partials, query_ids[query_slice], vector_ids[vector_slice]
                )
            if cutoffs is None:
                query_idx, vector_idx = _top_entries_per_list(partials, k + 1)
                min_scores = -MAX_SCORE
            else:
                query_idx, vector_idx = _entries_over_threshold(
                    partials, cutoffs.value[query_slice]
                )
                min_scores = cutoffs.value[query_start + query_idx]
            scores = partials[:, query_idx, vector_idx].sum(axis=0)
            matches = np.array(
                [
                    query_ids[query_start + query_idx],
                    vector_ids[vector_slice][vector_idx],
                    scores,
                ]
            )
            matches = matches[
                :, (matches[0] != matches[1]) & (scores >= min_scores)
            ].astype(np.int64)
            top_matches[query_start] = _top_k_per_query(
                np.hstack([prev_matches, matches]), k
            )
    for matches in top_matches.values():
        matches = _top_k_per_query(matches, math.ceil(heads_per_vector * n_vectors))
        yield pa.record_batch(
            list(np.ascontiguousarray(matches)), ["query_id", "vec_id", "score"]
        )


def nearest_embeddings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    k: int = 10,
    query_every: int = 100,
) -> DataFrame:
    """Find the ``k`` nearest neighbors of each embedding whose id is a multiple of ``query_every``."""
    embeddings = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    queries = embeddings.filter(F.col("vec_id") % query_every == 0)
    matches = top_k_inner_product(quantize(embeddings), quantize(queries), k)
    if output_dir:
        matches.write.parquet(f"{output_dir}/nearest_embeddings")
    return matches
