"""Tests for the largest differencing method (Karmarkar-Karp) and shard manifest invariants."""

import heapq
import random
import zlib
from collections import Counter
from unittest import mock

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from fitloom.llm import sharding
from fitloom.llm.sharding import assign_shards, balanced_shards, largest_differencing
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text
from tests.support import to_sorted_pandas


def has_contiguous_slots(assignments):
    return all(
        sorted(slots) == list(range(len(slots)))
        for _, slots in assignments.groupby("shard").slot
    )


def test_largest_differencing_on_textbook_cases():
    # Greedy longest-processing-time (LPT) assignment would give loads of 17 and 13.
    sizes = [8, 7, 6, 5, 4]
    assert sorted(np.bincount(largest_differencing(sizes, [0, 0]), sizes)) == [14, 16]
    assert sorted(np.bincount(largest_differencing(sizes, [0, 0, 0]), sizes)) == [
        8,
        11,
        11,
    ]
    assert largest_differencing([3, 3], [10, 0, 10]).tolist() == [1, 1]


def test_assignment_is_stable_for_ties_and_empty_groups():
    sizes = [3, 3, 0, 5, 5, 1, 3, 0, 2, 2, 7, 3, 3]
    loads = [0, 4, 0, 4, 1]
    assert largest_differencing(sizes, loads).tolist() == [
        2,
        3,
        1,
        4,
        2,
        2,
        1,
        1,
        1,
        3,
        0,
        0,
        4,
    ]
    assert largest_differencing(sizes, loads, "aabcccdeffghh").tolist() == [
        2,
        1,
        2,
        4,
        2,
        1,
        3,
        2,
        1,
        3,
        0,
        0,
        4,
    ]
    assert largest_differencing(sizes, [0]).tolist() == [0] * len(sizes)
    assert largest_differencing([], loads).tolist() == []


def test_partition_is_filled_before_heap_push():
    with mock.patch.object(heapq, "heappush", wraps=heapq.heappush) as heappush_spy:
        largest_differencing(range(10_000, 11_600), [0] * 16)
    # One push for each of the 100 full partitions, plus one per merge.
    assert heappush_spy.call_count == 200


def reference_karmarkar_karp(sizes, n_shards):
    partitions = [[0] * (n_shards - 1) + [size] for size in sizes]
    while len(partitions) > 1:
        partitions.sort(key=lambda loads: loads[-1] - loads[0])
        partitions.append(
            sorted(map(sum, zip(partitions.pop(), reversed(partitions.pop()))))
        )
    return partitions[0]


@pytest.mark.parametrize("n_shards, n_groups", [(2, 25), (16, 300)])
def test_shard_sizes_match_reference_karmarkar_karp(spark, n_shards, n_groups):
    sizes = random.Random(n_shards).sample(range(10**12), n_groups)
    df = spark.createDataFrame(enumerate(sizes), "id long, n long")
    assignments = to_sorted_pandas(assign_shards(df, "id", "n", "id", n_shards))
    assert sorted(assignments.groupby("shard").n.sum()) == reference_karmarkar_karp(
        sizes, n_shards
    )


def test_oversized_document_gets_dedicated_shard(spark, make_tables):
    texts = [generate_text(0, 400_000), *(generate_text(i, 50) for i in range(1, 100))]
    data_dir = make_tables(
        documents=[{"doc_id": i, "text": text} for i, text in enumerate(texts)]
    )
    longest, *others = sorted(balanced_shards(spark, data_dir).collect())
    assert (longest.size, longest.text_crc32) == (
        len(texts[0].encode()) + 1,
        zlib.crc32(texts[0].encode()),
    )
    assert {row.shard for row in others} == set(range(16)) - {longest.shard}


def test_partial_partitions_are_merged_in_opposite_load_order():
    sizes = [9, 5, 1, 8, 4]
    assert np.bincount(
        largest_differencing(sizes, [0, 0, 0], parts="aaabb"), sizes
    ).tolist() == [9, 9, 9]


@pytest.mark.parametrize(
    "n_shards, n_small, n_big", [(16, 40_000, 200), (16, 40_000, 1100), (2, 20_000, 41)]
)
def test_many_large_groups_stay_balanced_across_chunks(
    spark, monkeypatch, n_shards, n_small, n_big
):
    # Each large group exceeds a chunk's bin of small groups. With two shards, the chunks need two merge levels.
    monkeypatch.setattr(sharding, "CHUNK_GROUPS", 128)
    size = F.when(F.col("id") < n_big, 1_000_000).otherwise(2500)
    df = spark.range(n_small + n_big).withColumn("n", size)
    assignments = to_sorted_pandas(assign_shards(df, "id", "n", "id", n_shards), "id")

    assert assignments.id.tolist() == list(
        range(n_small + n_big)
    ) and has_contiguous_slots(assignments)
    loads = assignments.groupby("shard").n.sum()
    assert len(loads) == n_shards and loads.max() - loads.min() <= 2500


def test_unused_columns_are_pruned(spark, capsys):
    df = spark.range(50).withColumn("payload", F.lit("x"))
    assign_shards(df, "id", "id", "id").select("id", "shard", "slot").explain()
    assert "payload" not in capsys.readouterr().out


def test_preserves_duplicates_nulls_and_special_column_names(spark):
    data = [
        (1, "old", "a", 5, None),
        (1, "old", "a", 5, None),
        (None, "old", None, 7, "x"),
        (3, "old", None, None, ""),
    ]
    data = spark.createDataFrame(
        data, "id long, Slot string, name string, n long, `a.b` string"
    )
    result = assign_shards(data, "name", "n", "id", 2)
    assert result.columns == ["id", "slot", "name", "n", "a.b", "shard"]
    result = result.collect()
    assert Counter((row.id, row.name, row.n, row["a.b"]) for row in result) == Counter(
        data.drop("Slot").collect()
    )
    assert sorted((row.shard, row.slot) for row in result) == [
        (0, 0),
        (0, 1),
        (1, 0),
        (1, 1),
    ]
    assert len({(row.name, row.shard) for row in result}) == 2
    assert assign_shards(data.limit(0), "name", "n", "id", 2).collect() == []


def test_job_writes_each_document_to_its_assigned_shard(spark, make_tables, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(i % 900, i % 900 // 3) for i in range(1000)),
    ]
    data_dir = make_tables(
        documents=[{"doc_id": i, "text": text} for i, text in enumerate(texts)]
    )
    manifest = to_sorted_pandas(
        balanced_shards(spark, data_dir, str(tmp_path)), "doc_id"
    )

    encoded = [(text or "").encode() for text in texts]
    assert manifest["size"].tolist() == [len(text) + 1 for text in encoded]
    assert manifest.text_crc32.tolist() == [zlib.crc32(text) for text in encoded]
    assert manifest.groupby(
        "text_crc32"
    ).shard.nunique().max() == 1 and has_contiguous_slots(manifest)
    loads = manifest.groupby("shard")["size"].sum()
    assert loads.index.tolist() == list(range(16)) and loads.max() / loads.min() < 1.002
    written = to_sorted_pandas(spark.read.parquet(f"{tmp_path}/shards"), "doc_id")
    assert (
        written.text.tolist() == texts
        and written.shard.tolist() == manifest.shard.tolist()
    )
