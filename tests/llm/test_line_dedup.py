"""Test line deduplication against a reference that maps each line to the first document containing it."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from fitloom.llm import line_dedup
from fitloom.llm.line_dedup import dedup_lines, dedup_new_batch, get_active_runs
from tests.llm.corpus import ASCII_LOWER, DOCS_SCHEMA, EDGE_CASE_TEXTS, generate_text


def brute_force_line_dedup(rows):
    def normalize(line):
        return line.strip(" \t\n\x0b\x0c\r").translate(ASCII_LOWER)

    first_doc_ids = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: row[0]
    ):
        for line in (text or "").split("\n"):
            first_doc_ids.setdefault(normalize(line), doc_id)
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained = [
            line
            for line in lines
            if doc_id is None
            or len(normalize(line)) < 10
            or first_doc_ids[normalize(line)] == doc_id
        ]
        yield doc_id, text and "\n".join(retained), len(lines), len(lines) - len(
            retained
        )


ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    *(
        (
            100 - i,
            f"All rights reserved\n{generate_text(i % 17, 30)}\nshort one\n{generate_text(i, 5)}\n",
        )
        for i in range(60)
    ),
    (-5, "  ALL RIGHTS RESERVED\r\nall rights reserved"),
    (200, "ÉÉÉÉÉÉÉÉÉÉ\néééééééééé\n123456789\nAé MIXED line"),
    (201, "éééééééééé\x0b\n123456789\naé mixed LINE\n\u00a0éééééééééé"),
    (202, "a line of a repeated row\nAll rights reserved"),
    (202, "a line of a repeated row\nAll rights reserved"),
    (202, "All rights reserved\nanother text under one id"),
    (None, "All rights reserved\nonly here and in a later one"),
    (2**62, "only here and in a later one\n" + "All rights reserved\n" * 50_000),
]


@pytest.mark.parametrize("n_batches, fanout", [(1, 3), (6, 2)])
def test_batching_and_compaction_do_not_change_result(spark, n_batches, fanout):
    deduped_df = dedup_lines(
        spark.createDataFrame(ROWS, DOCS_SCHEMA), n_batches=n_batches, fanout=fanout
    )
    assert Counter(map(tuple, deduped_df.collect())) == Counter(
        brute_force_line_dedup(ROWS)
    )
    assert not spark.catalog.listTables(pattern="line_run_*")


def test_active_runs_cover_all_batches_and_stay_below_fanout_per_level():
    for n_batches in range(100):
        runs = get_active_runs(n_batches, 3)
        assert sorted(batch_id for run in runs for batch_id in run) == list(
            range(n_batches)
        )
        assert all(
            span in (1, 3, 9, 27, 81) and count < 3
            for span, count in Counter(map(len, runs)).items()
        )


def test_persistent_index_supports_incremental_batches_and_replays(spark, tmp_path):
    def ingest_batch(batch_id):
        text = f"the shared footer\nfirst seen in {batch_id}\nfirst seen in {max(batch_id - 2, 0)}"
        docs_df = spark.createDataFrame([(9 - batch_id, text)], DOCS_SCHEMA)
        return dedup_new_batch(docs_df, str(tmp_path), batch_id, 2, fanout=2)

    assert [
        ingest_batch(batch_id).first().n_dropped for batch_id in (0, 1, 2, 1, 0)
    ] == [0, 2, 2, 2, 0]
    assert {run.name for run in (tmp_path / "buckets-2").iterdir()} == {
        f"batches-{span}" for span in ("0-0", "1-1", "0-1", "2-2")
    }
    with pytest.raises(ValueError, match="no batch 3"):
        ingest_batch(4)


def test_job_writes_deduplicated_documents(spark, small_dir, tmp_path):
    report_df = line_dedup.line_dedup_report(
        spark, small_dir, str(tmp_path), n_batches=1
    )
    output_df = spark.read.parquet(f"{tmp_path}/line_deduped_documents")
    assert (
        output_df.filter(F.col("n_chars") == F.length("text")).count()
        == report_df.count()
        > 0
    )
