"""Test threshold-pruned top-k search against brute-force pairwise scoring using Python integers."""

import math
import random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from fitloom.llm.search import TILE_QUERIES, TILE_VECTORS, quantize, top_k_inner_product

SCHEMA = "vec_id long, embedding array<double>"


def brute_force_top_k(rows, k):
    vectors = [
        (vec_id, [math.floor(1024 * x) for x in vector])
        for vec_id, vector in rows
        if vec_id is not None
        and vector is not None
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    for query_id, query in dict(vectors).items():
        if query_id % 10 == 0:
            scores = [
                (-sum(a * b for a, b in zip(query, vector)), vec_id)
                for vec_id, vector in vectors
                if vec_id != query_id
            ]
            yield from (
                (query_id, rank, vec_id, -score)
                for rank, (score, vec_id) in enumerate(sorted(scores)[:k], start=1)
            )


def search(spark, rows, **options):
    vectors_df = quantize(
        spark.createDataFrame(rows, SCHEMA).withColumns(
            {"vector": F.lit("x"), "score": F.lit("x")}
        )
    )
    return sorted(
        top_k_inner_product(
            vectors_df, vectors_df.filter(F.col("vec_id") % 10 == 0), **options
        ).collect()
    )


@pytest.mark.parametrize("options", [{}, {"n_lists": 5, "block_bytes": 8000}])
def test_handles_ties_edge_case_vectors_and_multiple_blocks(spark, options):
    rng = random.Random(0)
    rows = [
        (i, [0.5] * 8 if i % 3 == 0 else [rng.gauss(0, 0.4) for _ in range(8)])
        for i in range(-50, 600)
    ]
    edge_cases = [
        None,
        [],
        [None, 1.0],
        [math.nan],
        [math.inf],
        [0.0] * 8,
        [-2.0],
        [1.0] * 11,
        [1e6 + 0.001] * 2,
    ]
    rows += [(1000 + 10 * i, vector) for i, vector in enumerate(edge_cases)]
    rows += [(2001, [1e6 + 0.003] * 2), (None, [9.0] * 8), rows[60], rows[61]]
    assert search(spark, rows, **options) == sorted(brute_force_top_k(rows, 10))


def test_negative_scores_and_fewer_than_k_candidates(spark):
    rows = [
        (0, [1.0, 1.0]),
        (1, [-1.0, -0.25]),
        (2, [-0.5, -3.0]),
        (3, [-0.0001, -2.0]),
    ]
    assert search(spark, rows) == sorted(brute_force_top_k(rows, 10))
    assert search(spark, rows, k=2) == sorted(brute_force_top_k(rows, 2))
    assert search(spark, rows[:1]) == []


def test_multiple_vector_and_query_tiles_in_one_partition(spark):
    rng = random.Random(1)
    rows = [
        (i, [rng.gauss(0, 0.01) for _ in range(3)])
        for i in range(max(TILE_VECTORS, 10 * TILE_QUERIES) + 99)
    ]
    vectors_df = quantize(spark.createDataFrame(rows, SCHEMA).coalesce(1))
    result_df = top_k_inner_product(
        vectors_df, vectors_df.filter(F.col("vec_id") % 10 == 0)
    )
    assert sorted(result_df.collect()) == sorted(brute_force_top_k(rows, 10))


def test_low_norm_vectors_outrank_misaligned_high_norm_vectors(spark):
    rng = random.Random(2)
    high_norm_rows = [(i, [-50 * rng.random(), 900.0]) for i in range(1, 1200, 2)]
    low_norm_rows = [
        (i, [rng.random(), -rng.random() / 1000]) for i in range(0, 1200, 2)
    ]
    assert search(spark, high_norm_rows + low_norm_rows) == sorted(
        brute_force_top_k(high_norm_rows + low_norm_rows, 10)
    )


def test_norm_pruning_preserves_ties_at_threshold(spark):
    # All vectors have the same direction, so each score is exactly the product of the two norms.
    rows = [
        (i, [3.0 * scale, 4.0 * scale])
        for i in range(1, 900)
        for scale in [40 if i % 7 == 0 else 1 + i % 5]
    ]
    assert search(spark, rows) == sorted(brute_force_top_k(rows, 10))


def test_large_vectors_are_included_when_scores_fit_int64(spark):
    rows = [
        (0, [1.0, 0.0]),
        (10, [3e6, 0.0]),
        (2, [-2.9e6, 0.5]),
        (3, [2.9e6, -8e15]),
        (4, [0.5, 0.5]),
    ]
    actual = search(spark, rows)
    assert actual[0] == (0, 1, 10, 3_145_728_000_000) and actual == sorted(
        brute_force_top_k(rows, 10)
    )
    assert search(spark, rows, k=1) == sorted(brute_force_top_k(rows, 1))


@pytest.mark.parametrize("component", [4e6, -4e6, 1e38])
def test_raises_when_score_overflows_int64(spark, component):
    with pytest.raises(PySparkException, match="does not fit 64 bits"):
        search(spark, [(0, [3e6]), (1, [component]), (2, [1.0])], k=1)
