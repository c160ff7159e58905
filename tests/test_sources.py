"""Tests for source file ingestion, validated against Python's csv module and NumPy round trips.

All file contents written here, including the deliberately malformed ones, are synthetic.
"""

import contextlib
import csv
import io
import re
import struct
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fitloom.sources import csv_files
from fitloom.sources.file_access import find_line_start, list_files, read_range
from fitloom.tables import MISSING_TOKENS, SAMPLE_ARRAYS
from tests.support import mounted, read_table


def parse_csv(content):
    return [
        record
        for record in csv.reader(
            io.StringIO(content.removeprefix("\ufeff"), newline="")
        )
        if record
    ]


def to_npy_bytes(matrix, version=None):
    buffer = io.BytesIO()
    np.lib.format.write_array(buffer, np.asanyarray(matrix), version)
    return buffer.getvalue()


def to_idx_bytes(magic, values):
    return (
        struct.pack(f">{1 + values.ndim}i", magic, *values.shape)
        + values.astype(np.uint8).tobytes()
    )


def make_flare_files(negatives, positives, order):
    files = {"data_order.npy": to_npy_bytes(order)}
    for sample_class, matrix in (("neg", negatives), ("pos", positives)):
        for name, block in zip(SAMPLE_ARRAYS, np.split(matrix, [90, 91], axis=1)):
            files[f"{sample_class}_features_{name}.npy"] = to_npy_bytes(block)
    return files


@settings(max_examples=10, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from(["\u00e9", ",", '"', '""', "\n", "\r\n", " "]), max_size=14
        ),
        min_size=60,
    )
)
def test_record_and_field_splitting_matches_csv_module(spark, token_lists):
    contents = ["header\n" + "".join(tokens) for tokens in token_lists]
    files = spark.createDataFrame(enumerate(contents), "file_id int, content string")
    parsed = csv_files.split_records(files).select(
        F.transform("records", csv_files.split_fields)
    )
    assert [records for (records,) in parsed.collect()] == [
        parse_csv(content)[1:] for content in contents
    ]


def test_screenings_load_and_bad_records_are_quarantined(spark, make_tables, tmp_path):
    long_text = 'a "long" line,\n' * 20_000
    content = (
        "\ufeff\r\nname,id,decile_score,age,decile_score\r\n"
        '"Zed, ""Z""",1,2,30,3\r\n\r\n'
        '"NA",-2\n'
        "too,3,many,fields,in,here\n"
        "padded,4,1, 30,1\n"
        "overflow,5,1,1,2147483648\n"
        f'"{long_text.replace('"', '""')}",0007,null,,N/A\n'
        '"never closed,8\n9'
    )
    expected = [
        (1, 1, 'Zed, "Z"', 30, None, None, 2, 3, None),
        (2, -2, *[None] * 7),
        (6, 7, long_text, *[None] * 6),
        (7, None, "never closed,8\n9", *[None] * 6),
    ]
    files = [
        {"file_id": n, "file_name": "screenings.csv", "content": c}
        for n, c in enumerate([content, "", "id\n"])
    ]
    loaded = csv_files.csv_scan(
        spark, make_tables(csv_files=files), str(tmp_path / "output")
    )
    assert sorted(row[1:] for row in loaded.collect()) == expected
    assert sorted(
        pd.read_parquet(tmp_path / "output" / "rejected_records").values.tolist()
    ) == [
        [0, 3, "too_many_fields"],
        [0, 4, "bad_age"],
        [0, 5, "bad_decile_score_1"],
    ]

    (tmp_path / "delivery" / "monday").mkdir(parents=True)
    (tmp_path / "delivery" / "monday" / "screenings.csv").write_bytes(content.encode())
    for format_path in (str, mounted):
        output_dir = tmp_path / format_path.__name__
        loaded = csv_files.csv_scan(
            spark, "unused", str(output_dir), folder=format_path(tmp_path / "delivery")
        )
        assert sorted(row[1:] for row in loaded.collect()) == expected
        assert sorted(pd.read_parquet(output_dir / "rejected_records").record_no) == [
            3,
            4,
            5,
        ]


@pytest.mark.parametrize("chunk_bytes", [1, 7])
def test_chunked_read_preserves_records_and_numbering(
    spark, tmp_path, monkeypatch, chunk_bytes
):
    monkeypatch.setattr(csv_files, "CHUNK_BYTES", chunk_bytes)
    rng = np.random.default_rng(chunk_bytes)
    tokens = ["\u00e9", ",", '"', '""', "\n", "\n", "\r\n", " "]
    contents = [
        '\ufeff\na,"b\n"\r\n' + "".join(rng.choice(tokens, file_no % 40))
        for file_no in range(120)
    ]
    for file_no, content in enumerate(contents):
        (tmp_path / str(file_no)).write_bytes(content.encode())
    chunks = csv_files.read_in_chunks(list_files(spark, str(tmp_path)))
    actual = csv_files.extract_fields(chunks, {"a": "a", "b": "b\n"}).collect()

    assert sorted(
        (int(row.file_id.rpartition("/")[2]), *row[1:]) for row in actual
    ) == [
        (file_no, record_no, len(record) > 2, *[*record, None][:2])
        for file_no, content in enumerate(contents)
        for record_no, record in enumerate(parse_csv(content)[1:], start=1)
    ]
    task_counts = (
        chunks.withColumn("task", F.spark_partition_id())
        .groupBy("file_id")
        .agg(F.count_distinct("task"))
    )
    assert max(n_tasks for _, n_tasks in task_counts.collect()) > 3


def test_loaded_screenings_match_csv_module(spark, large_dir):
    files = read_table(large_dir, "csv_files")
    expected = []
    for file in files[files.file_name == "screenings.csv"].itertuples():
        header, *records = parse_csv(file.content)
        header = [
            f"{name}.1" if name in header[:i] else name for i, name in enumerate(header)
        ]
        for record_no, record in enumerate(records, start=1):
            fields = {
                name: text
                for name, text in zip(header, record)
                if text not in MISSING_TOKENS
            }
            numeric = {
                name: fields[name]
                for name in ("id", "age", "decile_score", "decile_score.1")
                if name in fields
            }
            if len(record) <= len(header) and all(
                re.fullmatch("-?[0-9]+", text) for text in numeric.values()
            ):
                fields |= {name: int(text) for name, text in numeric.items()}
                values = (
                    fields.get(name) for name, _ in csv_files.SCREENING_FIELDS.values()
                )
                expected.append((file.file_id, record_no, *values))
    assert sorted(csv_files.csv_scan(spark, large_dir).collect()) == sorted(expected)


def test_schema_inference_counts_match_csv_module(spark, large_dir):
    null_masks = defaultdict(list)
    for file in read_table(large_dir, "csv_files").itertuples():
        header, *records = parse_csv(file.content)
        records = [
            record + [""] * len(header)
            for record in records
            if len(record) <= len(header)
        ]
        for i, name in enumerate(
            pd.read_csv(io.StringIO(file.content), nrows=0, index_col=False).columns
        ):
            null_masks[file.file_name, name] += [
                record[i] in MISSING_TOKENS for record in records
            ]
    actual = {
        row[:2]: row[2:4]
        for row in csv_files.csv_schema_inference(spark, large_dir).collect()
    }
    assert actual == {
        column: (mask.count(False), mask.count(True))
        for column, mask in null_masks.items()
    }


@pytest.mark.parametrize("name_of", [str, mounted])
def test_infers_column_names_and_types(spark, tmp_path, name_of):
    (tmp_path / "a.csv").write_text(
        f'x,,x,x, x,e\n1,{"9" * 19},+1,1f,NA\n-2,1,.5e-3,1,""\n1,2,3,4,5,6,skipped\n'
    )
    (tmp_path / "b.csv").write_text("only a header")
    assert sorted(
        csv_files.csv_schema_inference(
            spark, "unused", folder=name_of(tmp_path)
        ).collect()
    ) == [
        ("a.csv", " x", 0, 2, "double"),
        ("a.csv", "Unnamed: 1", 2, 0, "double"),
        ("a.csv", "e", 0, 2, "double"),
        ("a.csv", "x", 2, 0, "bigint"),
        ("a.csv", "x.1", 2, 0, "double"),
        ("a.csv", "x.2", 2, 0, "string"),
        ("b.csv", "only a header", 0, 0, "double"),
    ]


def test_list_files_is_recursive_and_supports_globs(spark, tmp_path):
    sizes = {"a/1/x/_deep": 3, "a/2/empty": 0, "b/.hidden": 1, "top": 2}
    for name, size in sizes.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(bytes(size))
    (tmp_path / "nothing").mkdir()

    def get_file_sizes(pattern):
        files = list_files(spark, mounted(tmp_path / pattern)).collect()
        assert all(file.path == f"{file.folder_id}/{file.file_name}" for file in files)
        return {
            file.path.removeprefix(f"{mounted(tmp_path)}/"): file.n_bytes
            for file in files
        }

    assert (
        get_file_sizes("") == sizes
        and get_file_sizes("top") == {"top": 2}
        and get_file_sizes("nothing") == {}
    )
    assert get_file_sizes("*/[12]") == {"a/1/x/_deep": 3, "a/2/empty": 0}
    for missing_path in ("absent", "absent*"):
        with pytest.raises(FileNotFoundError):
            get_file_sizes(missing_path)


def test_byte_range_reads_use_config_set_after_session_start(spark, tmp_path):
    (tmp_path / "file").write_bytes(b"ab\n\xff\x00\r\nz")
    spark.conf.set("fs.viewfs.mounttable.later.link./inbox", tmp_path.as_uri())
    line_starts = F.array(
        *(find_line_start(spark, F.lit(offset)) for offset in range(9))
    )
    files = list_files(spark, "viewfs://later/inbox")
    actual = files.select(
        read_range(spark, 3, 5), read_range(spark, 0, 2, count=3, stride=3), line_starts
    ).collect()
    assert actual == [(b"\xff\x00\r\nz", b"ab\xff\x00\nz", [0, 3, 3, 3, 7, 7, 7, 7, 8])]
