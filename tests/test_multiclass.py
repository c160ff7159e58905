"""Test multiclass metrics against hand-computed counts."""

import pandas as pd
import pytest
from fitloom.operators.multiclass import evaluate_multiclass, multiclass_report
from tests.support import read_table

SCHEMA = "count string, group int, actual string, truth string"
ROWS = [
    *[("zoo", 1, "cat", "cat")] * 3,
    ("zoo", 1, "cat", "dog"),
    ("zoo", 1, "dog", "dog"),
    ("zoo", 1, "dog", None),
    (None, None, "dog", "eel"),
    (None, None, "yak", "cat"),
    ("farm", 2, None, None),
]


def test_report_handles_null_group_keys_missing_classes_and_excluded_rows(spark):
    predictions = spark.createDataFrame(ROWS, SCHEMA)
    metrics, coverage = multiclass_report(
        predictions, "actual", "truth", ["eel", "cat", "dog"], ["count", "group"]
    )
    assert {row[:4]: row[4:] for row in metrics.collect()} == {
        (False, "zoo", 1, "eel"): (0, [0, 0, 0], 0, 0, 0, 0, None),
        (False, "zoo", 1, "cat"): (4, [0, 3, 1], 3, 3, 1, 0.75, None),
        (False, "zoo", 1, "dog"): (1, [0, 0, 1], 1, 2, 0.5, 1, None),
        (False, "zoo", 1, None): (5, [0, 3, 2], 4, 5, 0.75, 0.875, 0.8),
        (False, None, None, "eel"): (0, [0, 0, 0], 0, 1, 0, 0, None),
        (False, None, None, "cat"): (0, [0, 0, 0], 0, 0, 0, 0, None),
        (False, None, None, "dog"): (1, [1, 0, 0], 0, 0, 0, 0, None),
        (False, None, None, None): (1, [1, 0, 0], 0, 1, 0, 0, 0),
        (True, None, None, "eel"): (0, [0, 0, 0], 0, 1, 0, 0, None),
        (True, None, None, "cat"): (4, [0, 3, 1], 3, 3, 1, 0.75, None),
        (True, None, None, "dog"): (2, [1, 0, 1], 1, 2, 0.5, 0.5, None),
        (True, None, None, None): (6, [1, 3, 2], 4, 6, 0.5, 1.25 / 3, 4 / 6),
    }
    assert set(coverage.collect()) == {
        (False, "zoo", 1, 6, 5, 0, 1, 0),
        (False, None, None, 2, 1, 0, 0, 1),
        (False, "farm", 2, 1, 0, 1, 1, 0),
        (True, None, None, 9, 6, 1, 2, 1),
    }


def test_classes_are_inferred_and_grouping_is_optional(spark):
    metrics, _ = multiclass_report(
        spark.createDataFrame(ROWS, SCHEMA), "actual", "truth"
    )
    assert dict(metrics.select("class_value", "predicted_counts").collect()) == {
        "cat": [3, 1, 0, 0],
        "dog": [0, 1, 1, 0],
        "eel": [0, 0, 0, 0],
        "yak": [1, 0, 0, 0],
        None: [4, 2, 1, 0],
    }
    assert multiclass_report(
        spark.createDataFrame([], SCHEMA), "actual", "truth"
    ).metrics.isEmpty()
    with pytest.raises(ValueError, match="over 5000 classes"):
        multiclass_report(spark.range(6000), "id", "id")


def test_evaluate_multiclass_accepts_string_labels(spark):
    actual = evaluate_multiclass(
        spark,
        spark.createDataFrame(ROWS, SCHEMA),
        truth="actual",
        predicted="truth",
        by=[],
    )
    assert dict(actual.select("class_id", "n_images").collect()) == {
        "-1": 7,
        "cat": 4,
        "dog": 2,
        "eel": 0,
        "yak": 1,
    }
