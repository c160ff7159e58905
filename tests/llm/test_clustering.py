"""Test lookup-table k-means against a reference implementation of Lloyd's algorithm using Python integers."""

import hashlib
import math
import random

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from fitloom.llm.clustering import (
    BLOCK_VECTORS,
    TABLE_CENTROIDS,
    cluster_vectors,
    embedding_clusters,
)
from tests.support import read_table

SCHEMA = "vec_id long, embedding array<double>"


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def brute_force_clusters(rows, n_clusters, width):
    vectors = [
        (vec_id, [math.floor(256 * float(x)) for x in vector])
        for vec_id, vector in rows
        if vec_id is not None and vector is not None and len(vector) == width
        if all(x is not None and math.isfinite(x) for x in vector)
    ]
    centroids = [
        vector
        for _, vector in sorted(
            (sha256(f"2:{vec_id}"), vector) for vec_id, vector in vectors
        )[:n_clusters]
    ]

    def find_nearest_centroid(vector):
        return min(
            (sum((a - b) ** 2 for a, b in zip(vector, centroid)), i)
            for i, centroid in enumerate(centroids)
        )

    for _ in range(5):
        clusters = {}
        for _, vector in vectors:
            clusters.setdefault(find_nearest_centroid(vector)[1], []).append(vector)
        for cluster_id, members in clusters.items():
            centroids[cluster_id] = [
                sum(values) // len(members) for values in zip(*members)
            ]
    return (
        sorted(
            (vec_id, *find_nearest_centroid(vector)[::-1]) for vec_id, vector in vectors
        ),
        centroids,
    )


def assert_matches_brute_force(spark, rows, n_clusters, width, n_partitions=3):
    conflicting_columns = dict.fromkeys(
        ["cluster", "distance", "values", "codes"], F.lit("x")
    )
    df = (
        spark.createDataFrame(rows, SCHEMA)
        .repartition(n_partitions)
        .withColumns(conflicting_columns)
    )
    result = cluster_vectors(df, n_clusters, width=width)
    members, centroids = brute_force_clusters(rows, n_clusters, width)
    assert sorted(result.members.collect()) == members
    distances = [
        [distance for _, cluster_id, distance in members if cluster_id == i]
        for i in range(len(centroids))
    ]
    assert sorted(result.centroids.collect()) == [
        (i, centroid, len(dists), sum(dists))
        for i, (centroid, dists) in enumerate(zip(centroids, distances))
    ]


def test_handles_ties_empty_clusters_invalid_vectors_and_duplicates(spark):
    rng = random.Random(0)
    rows = [
        (i, [-0.3] * 3 if i % 3 == 0 else [rng.randint(-4, 4) / 300 for _ in range(3)])
        for i in range(-9, 300)
    ]
    edge_cases = [
        None,
        [],
        [1.0],
        [1.0] * 4,
        [None, 1.0, 1.0],
        [math.nan, 0.0, 0.0],
        [0.0, -math.inf, 0.0],
        [-0.0] * 3,
    ]
    rows += [
        *enumerate(edge_cases, start=1000),
        (None, [0.5] * 3),
        rows[4],
        rows[4],
        (7, [2.0] * 3),
    ]
    assert_matches_brute_force(spark, rows, 12, 3)


def test_multiple_blocks_in_one_partition(spark):
    rng = random.Random(1)
    assert_matches_brute_force(
        spark,
        [(i, [rng.gauss(0, 9), rng.random()]) for i in range(2 * BLOCK_VECTORS + 5)],
        4,
        2,
        1,
    )


def test_centroids_span_multiple_lookup_tables(spark):
    rng = random.Random(2)
    assert_matches_brute_force(
        spark, [(i, [rng.gauss(0, 0.5)]) for i in range(500)], TABLE_CENTROIDS + 30, 1
    )


def test_large_components_do_not_lose_precision(spark):
    rng = random.Random(3)
    assert_matches_brute_force(
        spark, [(i, [rng.gauss(0, 1e5), rng.random()]) for i in range(60)], 5, 2
    )
    # Distances to the far centroids exceed 64 bits, but those in the result do not.
    assert_matches_brute_force(
        spark, [(i, [(-1) ** i * 2e16, rng.random()]) for i in range(60)], 9, 2
    )


@pytest.mark.parametrize("component", [1e12, 1e38])
def test_raises_when_result_overflows_int64(spark, component):
    df = spark.createDataFrame([(1, [0.0]), (2, [component])], SCHEMA)
    with pytest.raises((OverflowError, PythonException), match="does not fit 64 bits"):
        cluster_vectors(df, 1, width=1)


@pytest.mark.parametrize(
    "rows", [[], [(1, None)], [(1, [0.1, 0.2]), (2, [0.1, 0.2]), (3, [-1.0, 0.0])]]
)
def test_fewer_vectors_than_clusters(spark, rows):
    assert_matches_brute_force(spark, rows, 40, 2)


def test_job_reports_inertias_and_checksums(spark, small_dir):
    members, centroids = brute_force_clusters(
        read_table(small_dir, "embeddings")[["vec_id", "embedding"]].values, 40, 64
    )
    inertias = [
        sum(distance for _, cluster_id, distance in members if cluster_id == i)
        for i in range(40)
    ]
    assert sorted(embedding_clusters(spark, small_dir).collect()) == [
        (
            vec_id,
            cluster_id,
            distance,
            inertias[cluster_id],
            sum(inertias),
            sha256(",".join(map(str, centroids[cluster_id]))),
        )
        for vec_id, cluster_id, distance in members
    ]
