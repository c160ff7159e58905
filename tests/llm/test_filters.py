"""Test URL filtering on fixed examples, and quality filtering against reference statistics and held-out labels."""

import random
import re
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fitloom.llm.quality import (
    COUNT_COLUMNS,
    fit_quality_model,
    fit_isolation_forest,
    apply_quality_model,
    compute_rule_statistics,
)
from fitloom.llm.url_filter import ALLOW_RULES, BLOCK_RULES, filter_urls
from tests.llm.corpus import DOCS_SCHEMA, EDGE_CASE_TEXTS, generate_text, split_words
from tests.support import to_sorted_pandas

FRAGMENTS = ["a b a b ", "a ", "A", "é|", "\n", "\r\n", "\x0b"]
PAGES_SCHEMA = "page_id long, url string"
# All URLs are synthetic.
BLOCKLIST_URLS = [
    "http://bad.test/a?x=1&y=2",
    "http://bad.test/a?x=1&y=2",
    "https://shop.com/x",
    "",
    None,
    "no scheme",
]
EXPECTED_URL_RESULTS = {
    "https://WWW.Example.com/en/a?q#f": (
        "www.example.com",
        "/en/a",
        "www.example.com/en/",
        "allow",
    ),
    "http://m.www.example.com/en/": (
        "m.www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    "http://example.com/en/": ("example.com", "/en/", "example.com/en/", "block"),
    "http://myexample.com/en/": ("myexample.com", "/en/", "com/", "allow"),
    "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
    "http://example.com?u=http://a.net/es/": ("example.com", "", None, "allow"),
    "://É.NET/fr/\n1": ("É.net", "/fr/\n1", "net/fr/", "block"),
    "http://a.net:80/es/": ("a.net:80", "/es/", None, "allow"),
    "https://shop.com/x": ("shop.com", "/x", "com/", "allow"),
    "https://u@www.BAD.test:443/a/?y=2&utm_source=z&x=1#top": (
        "u@www.bad.test:443",
        "/a/",
        None,
        "block",
    ),
    "http://bad.test/a?x=1": ("bad.test", "/a", None, "allow"),
    "http://bad.test/A?x=1&y=2": ("bad.test", "/A", None, "allow"),
    "http://a.test/" + "x" * 100_000: ("a.test", "/" + "x" * 100_000, None, "allow"),
    **dict.fromkeys(["a.net/es/", "no scheme", "", None], ("", "", None, "allow")),
}


def test_rules_take_precedence_over_blocklist(spark):
    pages_df = spark.createDataFrame(
        [(None, url) for url in EXPECTED_URL_RESULTS] * 2, PAGES_SCHEMA
    )
    pages_df = pages_df.withColumns(
        dict.fromkeys(["canonical", "page", "host"], F.lit("x"))
    )
    result_df = filter_urls(
        pages_df,
        spark.createDataFrame(enumerate(BLOCKLIST_URLS), PAGES_SCHEMA),
        ALLOW_RULES,
        BLOCK_RULES,
    )
    expected = {
        (None, url, "x", "x", *verdict): 2
        for url, verdict in EXPECTED_URL_RESULTS.items()
    }
    assert Counter(result_df.drop("is_listed").collect()) == expected


def test_longest_matching_rule_takes_precedence(spark):
    hosts = [
        ".".join(labels)
        for depth in (1, 2, 3)
        for labels in product(["a", "ba", "c"], repeat=depth)
    ]
    paths = ["", "/", "/x", "/x/", "/x/y", "/xy", "/X/"]
    rules = random.Random(0).sample(list(product(hosts[:12], paths[1:])), 30)
    verdicts = {
        host + path: ["allow", "block"][i % 2] for i, (host, path) in enumerate(rules)
    }

    expected = {}
    for host, path in product(hosts, paths):
        domains = {host.split(".", depth)[-1] for depth in range(3)}
        matches = [
            (domain, prefix)
            for domain, prefix in rules
            if domain in domains and path.startswith(prefix)
        ]
        rule = (
            "".join(
                max(
                    matches,
                    key=lambda rule: (len("".join(rule)), len(rule[0])),
                    default="",
                )
            )
            or None
        )
        expected[f"http://{host.upper()}{path}?to=/x/y"] = (
            rule,
            verdicts.get(rule, "allow"),
        )
    pages_df = spark.createDataFrame(enumerate(expected), PAGES_SCHEMA)
    result_df = filter_urls(
        pages_df, pages_df.limit(0), list(verdicts)[::2], list(verdicts)[1::2]
    )
    assert {row.url: (row.rule, row.verdict) for row in result_df.collect()} == expected


def reference_text_statistics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(8)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
        failed,
    )


@given(st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1))
def test_statistics_match_reference(texts):
    statistics, _ = compute_rule_statistics(pa.array(texts))
    assert list(zip(*statistics.values())) == [
        reference_text_statistics(text) for text in texts
    ]


def test_anomaly_scores_match_per_row_tree_traversal():
    examples = np.round(np.random.default_rng(0).exponential(size=(30, 3)))
    forest = fit_isolation_forest(examples, n_trees=20, tree_rows=30, seed=0)

    def average_path_length(n_rows):
        return 2 * sum(1 / n for n in range(1, n_rows)) - 2 * (n_rows - 1) / n_rows

    def path_length(row, features, thresholds):
        node, depth, node_samples = 1, 0, examples
        while depth < 5 and len(np.unique(node_samples, axis=0)) > 1:
            is_above = row[features[node]] > thresholds[node]
            node_samples = node_samples[
                (node_samples[:, features[node]] > thresholds[node]) == is_above
            ]
            node, depth = 2 * node + is_above, depth + 1
        return depth + average_path_length(len(node_samples))

    rows = np.vstack([examples, [50, 50, 50]])
    lengths = [
        [
            path_length(row, *tree)
            for tree in zip(forest.split_features, forest.split_values)
        ]
        for row in rows
    ]
    np.testing.assert_allclose(
        forest.anomaly_scores(rows),
        2 ** (-np.mean(lengths, axis=1) / average_path_length(30)),
    )
    assert forest.anomaly_scores(rows).argmax() == 30


def test_duplicate_line_feature_is_fraction_of_nonblank_lines():
    # Synthetic spam with a one-word line after each paragraph. Four of its ten nonblank lines are duplicates.
    spam_text = "".join(
        f"{generate_text(i, 40, 40)}\n\nsubscribe\n\n" for i in range(5)
    )
    statistics, features = compute_rule_statistics(
        pa.array([spam_text, generate_text(0, 200), ""])
    )
    assert statistics["base_failed"].tolist() == [False, False, True]
    assert features[:, -1].tolist() == [0.4, 0.0, 0.0]


@pytest.mark.parametrize(
    "labels", [[], [(8, 1), (9, 1), (9, None), (None, 0), (0, 0), (777, 0)]]
)
def test_only_base_rules_apply_without_low_quality_examples(spark, labels):
    boundary_texts = [
        f"{generate_text(1, 9)} {generate_text(2, n_filler)} {generate_text(1, 9)}"
        for n_filler in (42, 41)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 20),
        generate_text(3, 400_000),
        generate_text(0, 19),
        *boundary_texts,
    ]
    docs_df = spark.createDataFrame(
        [*enumerate(texts), (8, texts[8]), (None, texts[8])], DOCS_SCHEMA
    )
    docs_df = docs_df.withColumns(
        dict.fromkeys(["quality", "measured", "doc", "kept"], F.lit("x"))
    )
    model = fit_quality_model(
        docs_df, spark.createDataFrame(labels, "doc_id long, quality int")
    )
    results = apply_quality_model(docs_df, *model).collect()
    assert [row.kept for row in results[8:]] == [
        True,
        True,
        False,
        True,
        False,
        True,
        True,
    ]
    for row in results:
        assert tuple(
            row[name] for name in (*COUNT_COLUMNS, "base_failed")
        ) == reference_text_statistics(row.text)
        assert row.kept is not row.base_failed and row.measured == "x"


def test_isolation_forest_rejects_low_quality_held_out_documents(spark, large_dir):
    docs_df, labels_df = (
        spark.read.parquet(f"{large_dir}/{name}.parquet")
        for name in ("documents", "labels")
    )
    model = fit_quality_model(docs_df, labels_df.where(F.col("doc_id") % 2 == 0))
    held_out = to_sorted_pandas(
        apply_quality_model(docs_df, *model).join(
            labels_df.where(F.col("doc_id") % 2 == 1), "doc_id"
        )
    )
    pass_rate = held_out[~held_out.base_failed].groupby("quality").kept.mean()
    assert pass_rate[1] > 0.99 and pass_rate[0] < 0.1
