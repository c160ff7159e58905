"""Test the backtracking encoder and the decoder against the sentencepiece library."""

import hashlib
import os
import random
import struct
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from fitloom.llm.sentence_pieces import (
    PieceDecoder,
    PieceEncoder,
    decode_ids,
    encode_texts,
    piece_round_trip,
    read_model,
)
from tests.llm.corpus import DOCS_SCHEMA, EDGE_CASE_TEXTS, generate_text
from tests.support import read_table

FRAGMENTS = [
    " ",
    "  ",
    "▁",
    "\n",
    "\r",
    "\t",
    "a",
    "e",
    "in",
    "the",
    "s",
    "=",
    "-",
    "*",
    ".",
    "0",
    "é",
    "中",
    "𒀀",
]


@pytest.fixture(scope="module")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library(model_file):
    return SentencePieceProcessor(model_file=model_file)


@pytest.fixture(scope="module")
def encoder(model_file):
    return PieceEncoder(read_model(model_file))


def encode(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()), False, False)
    return [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])]


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(FRAGMENTS), max_size=60).map("".join),
        min_size=1,
    )
)
def test_encoding_matches_sentencepiece(encoder, library, texts):
    assert encode(encoder, texts) == library.encode(texts)


def test_encodes_single_and_concatenated_pieces(encoder, library):
    rng = random.Random(0)
    pieces = library.id_to_piece(list(range(library.vocab_size())))
    texts = pieces + [
        "".join(rng.choices(pieces, k=6)).replace("▁", "") for _ in range(5000)
    ]
    texts += [f"x{char * length}y" for char in " =-*.a" for length in range(70)]
    assert encode(encoder, texts) == library.encode(texts)


def test_memoizing_failed_positions_keeps_backtracking_linear(model_file):
    encoder = PieceEncoder(read_model(model_file))
    for word in (
        " " * 20_001,
        "=" * 20_001,
        "ab" * 10_000,
        generate_text(0, 5000).replace(" ", "").replace("\n", ""),
    ):
        encoder.is_compatible.cache_clear()
        assert "".join(encoder.split(word)) == word
        assert sum(encoder.is_compatible.cache_info()[:2]) < 16 * len(word)


def test_model_with_random_tied_scores_and_no_dummy_prefix(model_file, tmp_path):
    model = ModelProto.FromString(Path(model_file).read_bytes())
    rng = random.Random(1)
    model.normalizer_spec.add_dummy_prefix = False
    for piece in model.pieces:
        piece.score = rng.randrange(-20, 0)
    processor = SentencePieceProcessor(model_proto=model.SerializeToString())
    (tmp_path / "other.model").write_bytes(model.SerializeToString())
    model = read_model(str(tmp_path / "other.model"))
    texts = [
        generate_text(1, 3000),
        " internationalization   reconsidered",
        *filter(None, EDGE_CASE_TEXTS),
    ]
    assert encode(PieceEncoder(model), texts) == processor.encode(texts)
    assert (
        PieceDecoder(model)
        .decode(*PieceEncoder(model).encode(pa.array(texts), True, True))
        .to_pylist()
        == texts
    )


def test_decoding_matches_sentencepiece(spark, model_file, library):
    rng = random.Random(2)
    byte_ids = [
        3 + byte for byte in b" a\xc3\xa9\xe2\x96\x81\xf0\x9f\x98\x80\xed\xa0\xff"
    ]
    candidate_ids = [0, 1, 2, *byte_ids, *library.piece_to_id(["▁", "▁▁", "▁a", "e"])]
    rows = [(i, rng.choices(candidate_ids, k=i % 9)) for i in range(4000)]
    df = spark.createDataFrame(
        [*rows, (-1, None), (-2, [None, 264, None])], "no long, ids array<long>"
    )
    actual = dict(decode_ids(df, model_file).select("no", "decoded").collect())
    assert actual == {i: library.decode(ids) if ids else "" for i, ids in rows} | {
        -1: "",
        -2: "a",
    }


@pytest.mark.parametrize("packed", [False, True])
def test_handles_edge_cases_long_texts_and_conflicting_columns(
    spark, model_file, library, packed
):
    texts = [
        *EDGE_CASE_TEXTS,
        "<s> ▁x <0x41>",
        generate_text(3, 500_000),
        "z" * 100_000,
        "one",
    ]
    docs_df = spark.createDataFrame(
        [(i % 4 or None, text) for i, text in enumerate(texts)], DOCS_SCHEMA
    ).coalesce(2)
    docs_df = docs_df.withColumns(
        dict.fromkeys(["ids", "decoded", "other"], F.lit("x"))
    )
    rows = decode_ids(
        encode_texts(docs_df, model_file, packed=packed), model_file
    ).collect()
    assert [(row.text, row.other) for row in rows] == [(text, "x") for text in texts]
    for row in rows:
        expected = library.encode(row.text or "", add_bos=True, add_eos=True)
        assert (
            np.frombuffer(row.ids, "<u4").tolist() if packed else row.ids
        ) == expected
        assert row.decoded == library.decode(expected)


def test_raises_on_unknown_ids_and_unsupported_models(spark, model_file, tmp_path):
    with pytest.raises(PythonException, match="no id 32000"):
        decode_ids(
            spark.createDataFrame([([32_000],)], "ids array<int>"), model_file
        ).collect()
    model = ModelProto.FromString(Path(model_file).read_bytes())
    model.normalizer_spec.remove_extra_whitespaces = True
    (tmp_path / "other.model").write_bytes(model.SerializeToString())
    with pytest.raises(ValueError, match="rewritten white space"):
        encode_texts(
            spark.createDataFrame([], DOCS_SCHEMA), str(tmp_path / "other.model")
        )


def test_job_encodes_once_and_checksums_match_sentencepiece(
    spark, medium_dir, library, capsys
):
    expected = []
    for doc_id, text in read_table(medium_dir, "documents")[["doc_id", "text"]].values:
        ids = library.encode(text or "", add_bos=True, add_eos=True)
        payloads = struct.pack(f"<{len(ids)}I", *ids), library.decode(ids).encode()
        expected.append(
            (
                doc_id,
                len(ids),
                *(hashlib.sha256(payload).hexdigest() for payload in payloads),
            )
        )
    report_df = piece_round_trip(spark, medium_dir)
    report_df.explain()
    query_plan = capsys.readouterr().out
    assert query_plan.count("encode(") == 1 and "Exchange" not in query_plan
    assert sorted(report_df.collect()) == sorted(expected)
