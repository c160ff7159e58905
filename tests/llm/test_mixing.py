"""Test source mixing against targets computed by hand or by iteratively redistributing the excess of capped sources."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from fitloom.llm.mixing import mix_documents, plan_mix, source_mix
from tests.llm.corpus import EDGE_CASE_TEXTS, split_words
from tests.support import read_table, to_sorted_pandas

SCHEMA = "doc_id long, text string, source string"


def expected_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)}
    targets, remaining_budget = {}, 1.5 * sum(sizes.values())
    while True:
        allocations = {
            source: remaining_budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        capped_sources = [
            source for source in allocations if allocations[source] > 2 * sizes[source]
        ]
        if not capped_sources:
            return targets | allocations
        for source in capped_sources:
            targets[source] = 2 * sizes[source]
            remaining_budget -= targets[source]
            del weights[source]


def make_edge_case_rows():
    rng = random.Random(0)
    sources = ["hot"] * 12 + ["", "B", "a", "\uffee", "\U0001f600", None]
    rows = [
        (i, "w " * int(rng.lognormvariate(3, 1.2)), rng.choice(sources))
        for i in range(1500)
    ]
    rows += [(2000 + i, text, "a") for i, text in enumerate(EDGE_CASE_TEXTS)]
    return [
        *rows,
        (3000, None, "wordless"),
        (3001, "w " * 30_000, "hot"),
        (None, "no id", None),
        *rows[:40],
    ]


def check_plan(plan, rows):
    assert Counter((row.doc_id, row.size) for row in plan) == Counter(
        (doc_id, len(split_words(text))) for doc_id, text, _ in rows
    )
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(split_words(text))
    for source, target in expected_targets(sizes).items():
        source_rows = [row for row in plan if row.source == source]
        assert all(
            row.source_size == sizes[source] and row.target == pytest.approx(target)
            for row in source_rows
        )
        assert sum(row.rate * row.size for row in source_rows) == pytest.approx(
            target, abs=0.5 + 1e-5 * target
        )
        assert (
            abs(sum(row.copies * row.size for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )
        assert all(
            0 <= row.copies <= 2 and abs(row.copies - row.rate) <= 1
            for row in source_rows
        )


def test_job_scales_sampling_odds_exponentially_with_size(spark, medium_dir):
    plan = source_mix(spark, medium_dir)
    check_plan(
        plan.collect(),
        read_table(medium_dir, "documents")[
            ["doc_id", "text", "source"]
        ].values.tolist(),
    )
    plan = to_sorted_pandas(plan)
    assert (plan.taken == plan["size"] * plan.copies).all()
    plan = plan[plan.rate.between(1e-6, 2 - 1e-6)]
    log_odds_slopes = (np.log(plan.rate / (2 - plan.rate) / 3) / plan["size"]).groupby(
        plan.source
    )
    assert len(log_odds_slopes) > 3
    np.testing.assert_allclose(log_odds_slopes.min(), log_odds_slopes.max(), rtol=1e-6)


def test_mix_matches_planned_copies_and_preserves_columns(spark):
    docs_df = spark.createDataFrame(make_edge_case_rows(), SCHEMA).withColumns(
        dict.fromkeys(["size", "copies", "key"], F.lit("x"))
    )
    planned_copies = Counter(
        row.doc_id for row in plan_mix(docs_df).collect() for _ in range(row.copies)
    )
    mixed_rows = mix_documents(docs_df).collect()
    assert Counter(row.doc_id for row in mixed_rows) == planned_copies
    assert set(mixed_rows) < set(docs_df.collect())


def test_documents_are_replicated_without_shuffle(spark, medium_dir, capsys):
    docs_df = spark.read.parquet(f"{medium_dir}/documents.parquet")
    mixed_df = mix_documents(docs_df)
    mixed_df.explain()
    query_plan = capsys.readouterr().out
    assert (
        " Exchange " not in query_plan and query_plan.count("regexp_extract_all") == 1
    )
    planned_copies = {
        row.doc_id: row.copies for row in plan_mix(docs_df).collect() if row.copies
    }
    assert dict(mixed_df.groupBy("doc_id").count().collect()) == planned_copies
