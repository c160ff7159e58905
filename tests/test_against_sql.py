"""Check that every job with a reference SQL query matches that query's result in DuckDB."""

from pathlib import Path

import pytest

import fitloom
from fitloom.__main__ import find_jobs
from tests.support import assert_same_rows, run_sql

SQL_FILES = sorted(Path(fitloom.__file__).parent.glob("*/sql/*.sql"))
STATEMENTS = {
    path.stem: path.read_text() for path in SQL_FILES if path.stem in find_jobs()
}
# Jobs with a separate code path for hot keys or large lookup tables.
SIZE_DEPENDENT_JOBS = [
    "balanced_class_weights",
    "column_quantiles",
    "equalized_odds",
    "flare_model_input_job",
    "flare_sample_build",
    "lagged_change_features",
    "normalize_pixel_positions",
    "one_hot_encode",
    "standardize",
    "stratified_kfold_assign",
    "stream_trailing_range",
    "target_rank_encode",
    "trailing_activity_sum",
    "trailing_range",
]


@pytest.mark.parametrize("tables", ["messy_dir", "empty_dir"])
@pytest.mark.parametrize("job", STATEMENTS)
def test_job_matches_reference_sql(spark, request, job, tables):
    data_dir = request.getfixturevalue(tables)
    expected = run_sql(STATEMENTS[job], data_dir)
    assert_same_rows(find_jobs()[job](spark, data_dir), expected)
