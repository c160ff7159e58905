"""Tests for row numbering, skew handling and distributed aggregation against Python and NumPy references."""

import math
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fitloom.functions import partitioning
from fitloom.functions.linalg import Moments, collect_moments, iter_minibatches
from fitloom.functions.partitioning import (
    contiguous_fold_id,
    fits_broadcast,
    estimate_salt_buckets,
    add_sorted_positions,
)
from fitloom.functions.rules import is_date_string, is_finite_array
from fitloom.storage import (
    ensure_checkpoint_dir,
    write_or_resume_table,
    has_committed_files,
    new_run_dir,
    read_or_build_table,
)
from tests.support import to_sorted_pandas


@pytest.fixture
def skewed(spark):
    """Return 3,000 rows with keys too large for double precision. Half of the rows are in group 0."""
    group = F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id") % 50)
    return spark.range(3000, numPartitions=5).select(
        (2**62 - F.col("id")).alias("key"), group.alias("group")
    )


def test_sorted_positions_are_contiguous_across_range_partitions(spark, skewed):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        result = to_sorted_pandas(
            add_sorted_positions(skewed, ["key"], ["group"]), "key"
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert result.pos.tolist() == result.groupby("group").cumcount().tolist()


def test_contiguous_fold_id_assigns_remainder_to_first_folds(spark):
    df = spark.createDataFrame(
        [(pos, n) for n in range(1, 18) for pos in range(n)], "pos long, n_rows long"
    )
    for n_rows, rows in to_sorted_pandas(
        df.withColumn("fold", contiguous_fold_id(5)), "pos"
    ).groupby("n_rows"):
        assert rows.fold.tolist() == [
            fold
            for fold, idx in enumerate(np.array_split(range(n_rows), 5))
            for _ in idx
        ]


def test_only_hot_keys_are_salted(skewed, monkeypatch):
    assert estimate_salt_buckets(skewed, ["group"]) is None
    monkeypatch.setattr(partitioning, "MIN_HOT_ROWS", 200)
    bucket_counts = dict(
        skewed.select("group", estimate_salt_buckets(skewed, ["group"]))
        .distinct()
        .collect()
    )
    assert bucket_counts.pop(0) == 8
    assert set(bucket_counts.values()) == {1}


@pytest.mark.parametrize(
    ("value", "n_bytes"),
    [
        ("id", 8),
        ("cast(null as array<string>)", 8),
        ("repeat('é', 50)", 108),
        ("array(1.5d, null, id)", 32),
        ("named_struct('a.b', id, 'tags', array('abc', null))", 43),
        ("map('key', array(id))", 43),
        ("parse_json('[1,2]')", 13),
    ],
)
def test_broadcast_size_estimate_covers_all_data_types(
    spark, monkeypatch, value, n_bytes
):
    df = spark.range(10).select(F.expr(value).alias("a.b"))
    monkeypatch.setattr(partitioning, "MAX_BROADCAST_BYTES", 10 * (8 + n_bytes))
    assert fits_broadcast(df) and fits_broadcast(df.limit(0))
    monkeypatch.setattr(partitioning, "MAX_BROADCAST_BYTES", 10 * (8 + n_bytes) - 1)
    assert not fits_broadcast(df)


def test_is_finite_array(spark):
    arrays = [
        [1.0, -2.0],
        [1.0, None],
        [math.nan],
        [math.inf],
        [-math.inf, 0.0],
        [None],
        None,
    ]
    results = (
        spark.createDataFrame([(a,) for a in arrays], "a array<double>")
        .select(is_finite_array("a"))
        .collect()
    )
    assert [is_finite for (is_finite,) in results] == [True] + [False] * 6


def test_is_date_string(spark):
    good = ["2020-02-29", "2021-03-14 02:30:00", "0001-01-01", "1582-10-10"]
    bad = [
        "2021-02-29",
        "2021-1-01",
        " 2021-01-01",
        "2021-01-01\n",
        "2021",
        "",
        "2021-01-01 24:00:00",
        "0000-01-01",
    ]
    df = spark.createDataFrame([(text,) for text in [*good, *bad, None]], "text string")
    results = [
        is_date for (is_date,) in df.select(is_date_string(F.col("text"))).collect()
    ]
    assert results == [True] * len(good) + [False] * len(bad) + [None]


@given(st.lists(st.integers(0, 9), max_size=6), st.integers(1, 5))
def test_minibatches_are_independent_of_input_chunking(chunk_sizes, size):
    rows = np.arange(sum(chunk_sizes))
    batches = iter_minibatches(np.split(rows, np.cumsum(chunk_sizes, dtype=int)), size)
    assert [batch.tolist() for batch in batches] == [
        rows[i : i + size].tolist() for i in range(0, len(rows), size)
    ]


def test_moments_are_numerically_stable_for_large_values(spark):
    noise = np.random.default_rng(0).normal(size=(500, 2))
    pdf = pd.DataFrame(
        {
            "a": 1e9 + noise[:, 0],
            "b": 1e22 * (5 + noise.sum(1)),
            "c": 0.1,
            "part": np.arange(500) % 2,
        }
    )
    df = spark.createDataFrame(pa.Table.from_pandas(pdf)).repartition(6)
    even, odd, empty = collect_moments(df, ["a", "b", "c"], F.col("part"), n_parts=3)
    merged = empty + even + odd
    assert (even.n_rows, empty.n_rows, merged.n_rows) == (250, 0, 500)
    np.testing.assert_allclose(
        merged.covariance[:2, :2], np.cov(pdf[["a", "b"]].T, bias=True), rtol=1e-6
    )
    assert merged.means[2] == 0.1
    assert not merged.covariance[2].any()


def test_moments_select_column_subset():
    moments = Moments(
        4, np.array([1.0, 2.0, 3.0]), np.array([[4.0, 0, -2], [0, 0, 0], [-2, 0, 1]])
    )
    assert moments.select([0, 2]).correlation.tolist() == [[1, -1], [-1, 1]]
    assert moments.correlation[1].tolist() == [0, 0, 0]


def test_run_dirs_are_unique_and_under_checkpoint_dir(spark):
    first = new_run_dir(spark, "job")
    second = new_run_dir(spark, "job")
    assert first != second
    assert first.startswith(spark.conf.get("spark.checkpoint.dir"))


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        ensure_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_has_committed_files_ignores_temporary_files(spark, tmp_path):
    table_path = tmp_path / "table"
    assert not has_committed_files(spark, str(table_path))
    spark.range(3).write.parquet(f"{table_path}/_temporary/0/_temporary/attempt")
    assert not has_committed_files(spark, str(table_path))
    spark.range(0).write.mode("append").parquet(str(table_path))
    assert has_committed_files(spark, str(table_path))


def test_resuming_interrupted_write_is_idempotent(spark, tmp_path):
    table_path = tmp_path / "table"
    spark.range(2).write.parquet(str(table_path))
    (table_path / "_SUCCESS").unlink()
    spark.range(2, 4).write.parquet(f"{table_path}/_temporary/0/task_0_m_0")
    write_or_resume_table(spark.range(5), str(table_path), ["id"])
    write_or_resume_table(spark.range(9), str(table_path), ["id"])
    assert (
        sorted(spark.read.parquet(str(table_path)).collect())
        == spark.range(5).collect()
    )


def test_keyless_table_is_rebuilt_at_new_path_after_interrupted_write(spark, tmp_path):
    df = spark.createDataFrame([(1,), (1,), (2,)], "id long")
    df.limit(1).write.parquet(str(tmp_path / "table"))
    (tmp_path / "table" / "_SUCCESS").unlink()
    assert (
        sorted(
            read_or_build_table(spark, str(tmp_path / "table"), lambda: df).collect()
        )
        == df.collect()
    )
    assert (
        sorted(
            read_or_build_table(spark, str(tmp_path / "table"), pytest.fail).collect()
        )
        == df.collect()
    )
    assert sorted(path.name for path in tmp_path.iterdir()) == ["table", "table.2"]
