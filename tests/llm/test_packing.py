"""Test bulk tokenization against the reference tokenizer, least-squares optimality, and the packing round trip."""

import os
import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fitloom.llm import packing
from fitloom.llm.packing import (
    BulkTokenizer,
    enumerate_packing_patterns,
    fit_pattern_counts,
    pack_pieces,
    plan_sequences,
)
from tests.llm.corpus import DOCS_SCHEMA, EDGE_CASE_TEXTS, generate_text
from tests.support import to_sorted_pandas

FRAGMENTS = [
    "a",
    "é",
    "'s",
    "'",
    "1",
    "!",
    " ",
    " b",
    "\n",
    "\t",
    "\x1c",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.sampled_from(FRAGMENTS) | st.sampled_from(packing.UNICODE_SPACES).map(chr),
    max_size=20,
).map("".join)


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def plain_and_bulk(request):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], request.param)
    )
    return tokenizer, BulkTokenizer(tokenizer.to_str())


def assert_contiguous_offsets(placements, max_tokens):
    placements = placements.sort_values(["sequence_id", "offset"])
    end_offsets = placements.groupby("sequence_id").length.cumsum()
    assert (
        placements.offset + placements.length == end_offsets
    ).all() and end_offsets.max() <= max_tokens


def bin_count_lower_bound(lengths, max_tokens):
    """Return the Martello-Toth lower bound on the bin count, which accounts for gaps too small to hold a piece."""
    min_length = np.arange(max_tokens // 2)[:, None]
    volumes = np.where(lengths > max_tokens - min_length, max_tokens, lengths) * (
        lengths >= min_length
    )
    return -(-volumes.sum(axis=1).max() // max_tokens)


@settings(max_examples=300, deadline=None)
@given(texts=st.lists(TEXTS, min_size=1, max_size=4))
@example(texts=["a" * 1_200_000, "x" + " " * 1_200_000 + "y", "\n" * 50_000])
def test_cached_word_encoding_matches_full_text_encoding(plain_and_bulk, texts):
    tokenizer, bulk_tokenizer = plain_and_bulk
    ids, offsets = bulk_tokenizer.encode(pa.array(texts))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])] == expected


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 60) | st.just(0), min_size=1, max_size=24),
    st.sampled_from([1, 10**9]),
)
def test_pattern_counts_are_optimal_and_plan_covers_all_pieces(counts, scale):
    histogram = np.array([0, *counts]) * scale
    patterns = enumerate_packing_patterns(histogram)
    pattern_counts = fit_pattern_counts(patterns, histogram)
    matrix = (patterns == np.arange(1, len(histogram))[:, None, None]).sum(axis=2)
    gradient = matrix.T @ (histogram[1:] - matrix @ pattern_counts) / scale
    assert (
        (pattern_counts >= 0).all()
        and (gradient < 1e-4).all()
        and (abs(gradient[pattern_counts > 0]) < 1e-4).all()
    )

    packed_counts = np.zeros_like(histogram)
    for n_sequences, pieces in plan_sequences(histogram):
        assert n_sequences > 0 and 0 < sum(pieces.elements()) <= len(counts)
        packed_counts += n_sequences * np.bincount(
            list(pieces.elements()), minlength=len(histogram)
        )
    assert packed_counts.tolist() == histogram.tolist()


@cache
def fewest_by_search(lengths, max_tokens, rooms=()):
    """Return the minimum sequence count by trying each piece in every open sequence and in a new one."""
    if not lengths:
        return len(rooms)
    feasible_bins = (i for i, capacity in enumerate(rooms) if capacity >= lengths[0])
    next_states = [
        (*rooms[:i], rooms[i] - lengths[0], *rooms[i + 1 :]) for i in feasible_bins
    ]
    next_states.append((*rooms, max_tokens - lengths[0]))
    return min(
        fewest_by_search(lengths[1:], max_tokens, tuple(sorted(state)))
        for state in next_states
    )


@settings(deadline=None, derandomize=True, database=None)
@given(st.lists(st.integers(1, 16), min_size=1, max_size=10))
def test_small_plans_are_within_one_sequence_of_optimum(lengths):
    n_sequences = sum(n for n, _ in plan_sequences(np.bincount(lengths, minlength=17)))
    assert (
        0
        <= n_sequences - fewest_by_search(tuple(sorted(lengths, reverse=True)), 16)
        <= 1
    )


def test_pattern_packing_uses_fewer_sequences_than_best_fit():
    histogram = np.bincount([4, 3, 3], minlength=11) * 600
    assert sum(n for n, _ in packing.best_fit_decreasing(histogram)) == 700
    assert sum(n for n, _ in plan_sequences(histogram)) == 600


def test_documents_round_trip_through_packed_sequences(
    spark, make_tables, tokenizer_file, tmp_path
):
    texts = [
        *EDGE_CASE_TEXTS,
        " a" * 1023,
        " a" * 1024,
        " a" * 2047,
        generate_text(0, 50_000),
        *(generate_text(i, i) for i in range(400)),
    ]
    input_dir = make_tables(
        documents=[{"doc_id": i, "text": text} for i, text in enumerate(texts)]
    )
    placements = to_sorted_pandas(
        packing.packed_sequences(spark, input_dir, str(tmp_path)), "doc_id", "piece"
    )
    tokenizer = Tokenizer.from_file(tokenizer_file)
    expected = [
        np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        for text in texts
    ]

    assert_contiguous_offsets(placements, 1024)
    assert (
        placements.sequence_id.nunique()
        <= bin_count_lower_bound(placements.length.to_numpy(), 1024) + 1
    )
    assert (placements.length[placements.piece > 0] == 1024).all()
    for row in placements.itertuples():
        assert row.ids_crc32 == zlib.crc32(
            expected[row.doc_id][row.start : row.start + row.length].tobytes()
        )
    pieces_by_doc = defaultdict(dict)
    for sequence in spark.read.parquet(f"{tmp_path}/packed_sequences").collect():
        for offset, length, doc_id, piece in sequence.pieces:
            pieces_by_doc[doc_id][piece] = sequence.ids[
                4 * offset : 4 * (offset + length)
            ]
    for doc_id, ids in enumerate(expected):
        assert (
            b"".join(
                pieces_by_doc[doc_id][piece]
                for piece in range(len(pieces_by_doc[doc_id]))
            )
            == ids.tobytes()
        )


def test_handles_duplicate_rows_and_conflicting_columns(spark, tokenizer_file):
    conflicting_columns = dict.fromkeys(["rank", "row", "draw", "offset"], F.lit("x"))
    docs_df = spark.createDataFrame(
        [(1, " a" * 20)] * 9 + [(None, None)] * 40, DOCS_SCHEMA
    ).withColumn("length", F.lit("x"))
    placements = to_sorted_pandas(
        pack_pieces(
            packing.tokenize_pieces(docs_df, tokenizer_file, 16).withColumns(
                conflicting_columns
            ),
            16,
        )
    )
    assert Counter(placements.length) == {16: 9, 5: 9, 1: 40} and set(
        placements.row
    ) == {"x"}
    assert placements.sequence_id.nunique() == 15
    assert_contiguous_offsets(placements, 16)
