"""Test context-tree weighting against its definition: a ratio of weighted probabilities, using exact fractions."""

import math
from collections import Counter, defaultdict
from fractions import Fraction
from functools import cache

import pytest
from pyspark.sql import functions as F

from fitloom.llm import language_model
from fitloom.llm.language_model import compute_ngram_log_probabilities, score_texts
from tests.llm.corpus import (
    ASCII_LOWER,
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    generate_text,
    split_words,
)
from tests.support import to_sorted_pandas


def get_bit_contexts(text, depth):
    """Yield (bit prefix within the byte, preceding bytes in reverse, bit) for each bit of the text and end marker."""
    data = b"\xff" * depth + (text or "").translate(ASCII_LOWER).encode() + b"\xff"
    for pos in range(depth, len(data)):
        bits = f"{data[pos]:08b}"
        yield from (
            (bits[:i], data[pos - depth : pos][::-1], int(bits[i])) for i in range(8)
        )


@cache
def weighted_probability(observations):
    estimate, counts = Fraction(1), [0, 0]
    for _, bit in observations:
        estimate *= Fraction(2 * counts[bit] + 1, 2 * sum(counts) + 2)
        counts[bit] += 1
    if not observations or not observations[0][0]:
        return estimate
    children = defaultdict(tuple)
    for context, bit in observations:
        children[context[0]] += ((context[1:], bit),)
    return (estimate + math.prod(map(weighted_probability, children.values()))) / 2


@pytest.mark.parametrize("depth", [2, 4, 6])
def test_scores_match_reference(spark, monkeypatch, depth):
    monkeypatch.setattr(language_model, "GROUP_GRAMS", 40)
    texts = [
        *EDGE_CASE_TEXTS,
        "abcab abdab " * 6,
        "ABCAB one",
        *(generate_text(i, 5) for i in range(4)),
    ]
    rows = [*enumerate(texts), (4, "one"), (None, "no id")]
    docs_df = spark.createDataFrame(rows, DOCS_SCHEMA).withColumns(
        dict.fromkeys(["block", "held_out", "score"], F.lit("x"))
    )
    actual = {
        row.doc_id: row
        for row in score_texts(docs_df, F.col("doc_id") % 3 == 0, depth).collect()
    }

    def tokenize(text):
        return [*split_words((text or "").translate(ASCII_LOWER)), None]

    train_texts = [text for doc_id, text in rows if doc_id is None or doc_id % 3]
    counts = Counter(token for text in train_texts for token in tokenize(text))
    observations = defaultdict(tuple)
    for text in train_texts:
        for prefix, context, bit in get_bit_contexts(text, depth):
            observations[prefix] += ((context, bit),)
    for doc_id, text in rows:
        score = sum(
            math.log10(
                weighted_probability((*observations[prefix], (context, bit)))
                / weighted_probability(observations[prefix])
            )
            for prefix, context, bit in get_bit_contexts(text, depth)
        )
        freqs = [counts[token] for token in tokenize(text)]
        base_score = sum(
            math.log10((count + 0.5) / (counts.total() + 0.5 * (len(counts) + 1)))
            for count in freqs
        )
        assert actual[doc_id][2:7] == pytest.approx(
            (len(freqs), len(freqs) - freqs.count(0), counts.total(), base_score, score)
        )


def test_conditional_probabilities_sum_to_one(spark):
    counts = {
        context << 8 | 7 | symbol << 24: 0
        for context in (1, 258)
        for symbol in range(256)
    }
    counts |= {263 | 65 << 24: 10**9, 263 | 66 << 24: 3, 264 | 66 << 24: 500}
    result = to_sorted_pandas(
        compute_ngram_log_probabilities(
            spark.createDataFrame(counts.items(), "gram long, count long"), 3
        )
    )
    totals = (10**result.log_probability).groupby(result.gram % 2**24).sum()
    assert totals[[263, 258 << 8 | 7]].tolist() == pytest.approx([1, 1])


def test_held_out_text_has_fewer_bits_per_byte_than_reversed_text(spark):
    rows = [
        (1, generate_text(1, 500_000)),
        (2, generate_text(2, 300)),
        (3, generate_text(2, 300)[::-1]),
    ]
    scores = to_sorted_pandas(
        score_texts(spark.createDataFrame(rows, DOCS_SCHEMA), F.col("doc_id") > 1),
        "doc_id",
    )
    assert scores.bits_per_byte[1] == pytest.approx(scores.bits_per_byte[0], abs=0.1)
    assert scores.bits_per_byte[1] < 2 < 6 < scores.bits_per_byte[2]


def test_untrained_model_scores_eight_bits_per_byte(spark):
    row = score_texts(
        spark.createDataFrame([(1, "two words")], DOCS_SCHEMA), F.lit(True)
    ).first()
    assert (row.n_tokens, row.n_known, row.train_tokens) == (3, 0, 0)
    assert (row.base_score, row.bits_per_byte) == pytest.approx((0, 8))
