"""Tests for behavior shared by all jobs: CLI execution and handling of empty tables and executor loss."""

import inspect

import pandas as pd
import pytest

from fitloom.__main__ import build_parser, find_jobs, main
from tests.support import assert_same_rows

JOBS = find_jobs()


def needs_only_tables(job):
    parameters = inspect.signature(job).parameters.values()
    return [
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    ] == ["spark", "data_dir"]


@pytest.mark.parametrize(
    "name, options",
    [
        ("stratified_kfold_assign", {}),
        ("column_quantiles", {}),
        ("balance_groups", {}),
        ("linear_svm_fit", {}),
        ("garment_cnn_job", {"epochs": 2}),
    ],
)
def test_result_is_unchanged_by_executor_loss_after_each_action(
    spark, medium_dir, request, name, options
):
    expected = JOBS[name](spark, medium_dir, **options).toArrow()
    request.getfixturevalue("losing_executors")
    assert_same_rows(JOBS[name](spark, medium_dir, **options), expected)


def test_help_lists_every_job():
    help_text = build_parser(JOBS).format_help()
    assert all(name in help_text for name in JOBS)


def test_fit_and_predict_from_cli(spark, small_dir, tmp_path):
    dir_args = ["--data-dir", small_dir, "--output-dir", str(tmp_path)]
    main(["ols_fit", *dir_args])
    main(["linear_predict", *dir_args, "--model", f"{tmp_path}/age_model"])
    predictions = pd.read_parquet(tmp_path / "age_predictions").dropna()
    assert predictions.rings.corr(predictions.predicted_rings) > 0.5


def test_options_are_parsed_by_type(spark, small_dir, capsys):
    main(
        [
            "gd_linear_fit",
            "--data-dir",
            small_dir,
            "--rate",
            "0.01",
            "--report-steps",
            "77",
        ]
    )
    assert capsys.readouterr().out.count("|     77|") == 13
