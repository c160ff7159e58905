"""Test the bitmask-based audit against applying every permutation of the filters sequentially in Python."""

import random
import re
from collections import Counter
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from fitloom.llm.filter_audit import audit_filter_orders, failure_masks, standard_rules
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, split_words

DOCS_SCHEMA = "doc_id long, text string, source string"
LABELS_SCHEMA = "doc_id long, quality int, toxic int"


def get_failed_filters(doc_id, text, docs):
    words = split_words(text)
    conditions = [
        len(words) < 50,
        100 * len(set(words)) < 65 * len(words),
        100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
        re.search("[#$%&*|]", text),
        any(
            None not in (other_id, doc_id)
            and other_id < doc_id
            and (other or "") == text
            for other_id, other, _ in docs
        ),
    ]
    return {name for name, fails in zip("ABCDE", conditions) if fails}


def brute_force_audit(docs, labels):
    good_ids, toxic_ids = (
        {label[0] for label in labels if label[col_idx] == 1} - {None}
        for col_idx in (1, 2)
    )
    for group in {source or "" for *_, source in docs}:
        group_docs = [
            (doc_id, get_failed_filters(doc_id, text or "", docs))
            for doc_id, text, source in docs
            if (source or "") == group
        ]
        rows, shapley = [], Counter()
        for order in permutations("ABCDE"):
            remaining = group_docs
            for step, name in enumerate(order, start=1):
                removed = [doc_id for doc_id, failed in remaining if name in failed]
                remaining = [
                    (doc_id, failed)
                    for doc_id, failed in remaining
                    if name not in failed
                ]
                n_redundant = sum(name in failed for _, failed in group_docs) - len(
                    removed
                )
                n_unique = sum(failed == {name} for _, failed in group_docs)
                removed_by_label = [
                    sum(doc_id in labeled_ids for doc_id in removed)
                    for labeled_ids in (good_ids, toxic_ids)
                ]
                rows.append(
                    (
                        name,
                        group,
                        "".join(order),
                        step,
                        len(remaining),
                        len(removed),
                        n_redundant,
                        n_unique,
                        *removed_by_label,
                    )
                )
                shapley[name] += len(removed)
        yield from ((*row, shapley[name], name) for name, *row in rows)


def test_all_filter_orders_with_edge_cases_and_conflicting_columns(spark):
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 60_000),
        "A" + "\U0001f600" * 19,
        "A" + "é" * 18,
    ]
    texts += [
        " ".join(f"w{i % n_distinct}" for i in range(n))
        for n in (49, 50, 100)
        for n_distinct in (64, 65)
    ]
    # Deliberately corrupt the texts to cover every combination of rule failures.
    for i in range(80):
        text = (
            generate_text(i, rng.choice([8, 70]))
            + " again" * rng.choice([0, 38])
            + rng.choice(["", " |"])
        )
        texts.append(rng.choice([text, text.upper()]))
    docs = [
        (i, text, rng.choice([None, "", "a", "b"]))
        for i, text in enumerate(texts + rng.choices(texts, k=70))
    ]
    docs += [
        docs[20],
        docs[-1],
        (None, texts[21], "a"),
        (None, None, None),
        (-1, texts[22], "alone"),
    ]
    labels = [
        (rng.choice([None, *range(200)]), *rng.choices([0, 1, None], k=2))
        for _ in range(200)
    ]

    conflicting_columns = dict.fromkeys(
        ["words", "mask", "part", "digest", "quality", "is_first"], F.lit("x")
    )
    masks_df = failure_masks(
        spark.createDataFrame(docs, DOCS_SCHEMA).withColumns(conflicting_columns),
        list(standard_rules().values()),
    )
    audit_df = audit_filter_orders(
        masks_df,
        "ABCDE",
        spark.createDataFrame(labels, LABELS_SCHEMA).withColumn("mask", F.lit("x")),
    )
    assert masks_df.select("mask").distinct().count() > 24
    assert sorted(audit_df.collect()) == sorted(brute_force_audit(docs, labels))


def test_custom_rules_and_grouping_column(spark):
    rows = [
        (1, "a b", 7, 0.1),
        (2, "a b", 7, 0.2),
        (3, "a b", 7, 0.9),
        (4, "c", 7, None),
    ]
    docs_df = spark.createDataFrame(
        rows, "doc_id long, text string, crawl int, score double"
    )
    masks_df = failure_masks(docs_df, [F.col("score") < 0.5], part="crawl")
    assert sorted(masks_df.collect()) == [
        (1, "7", 1),
        (2, "7", 3),
        (3, "7", 2),
        (4, "7", 0),
    ]
    audit_df = audit_filter_orders(
        masks_df,
        ["low", "copy"],
        spark.createDataFrame([(2, 1, 0)], LABELS_SCHEMA),
        separator=">",
    )
    assert sorted(row[1:] for row in audit_df.collect()) == [
        ("copy>low", 1, 2, 2, 0, 1, 1, 0, 3, "copy"),
        ("copy>low", 2, 1, 1, 1, 1, 0, 0, 3, "low"),
        ("low>copy", 1, 2, 2, 0, 1, 1, 0, 3, "low"),
        ("low>copy", 2, 1, 1, 1, 1, 0, 0, 3, "copy"),
    ]


def test_raises_on_too_many_filters(spark):
    with pytest.raises(ValueError, match="from 1 to 7"):
        audit_filter_orders(spark.range(0), "ABCDEFGH", spark.range(0))
