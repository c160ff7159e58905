"""Tests comparing block-wise correlations with pandas, which also uses pairwise-complete observations."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.ml.linalg import Vectors

from fitloom.functions.linalg import to_list_array
from fitloom.operators.wide_correlation import (
    vector_correlations,
    wide_correlation_matrix,
)
from tests.support import to_sorted_pandas


def assert_matches_pandas(actual, matrix):
    is_finite = np.isfinite(matrix)
    values = pd.DataFrame(np.where(is_finite, matrix, np.nan))
    expected = (values - values.median()).corr().to_numpy()
    upper_indices = np.triu_indices(matrix.shape[1])
    actual = to_sorted_pandas(actual, "position_a", "position_b")
    np.testing.assert_array_equal(actual[["position_a", "position_b"]].T, upper_indices)
    np.testing.assert_array_equal(
        actual.n_rows, (is_finite.T.astype(float) @ is_finite)[upper_indices]
    )
    np.testing.assert_allclose(actual.correlation, expected[upper_indices], atol=2e-9)


def test_2000_columns_with_missing_values(spark, tmp_path):
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(60, 5)) @ rng.normal(size=(5, 2000)) + rng.normal(
        size=(60, 2000)
    )
    matrix[20:][rng.random((40, 2000)) < 0.3] = np.nan
    for i, chunk in enumerate(np.array_split(matrix, 2)):
        pq.write_table(
            pa.table({"features": to_list_array(chunk)}), tmp_path / f"{i}.parquet"
        )
    assert_matches_pandas(
        wide_correlation_matrix(
            spark, "unused", table=spark.read.parquet(str(tmp_path))
        ),
        matrix,
    )


def test_handles_ragged_arrays_nulls_and_out_of_range_values(spark):
    arrays = [[1, 2, 3, 4], [2, 1], None, [], [3, None, 0], [9, 300, 1], [4, 7, -1]]
    actual = vector_correlations(
        spark.createDataFrame(zip(arrays), "v array<int>"),
        "v",
        3,
        lowest=0,
        highest=255,
    )
    nan = np.nan
    assert_matches_pandas(
        actual,
        np.array([[1, 2, 3], [2, 1, nan], [3, nan, 0], [9, nan, 1], [4, 7, nan]]),
    )


def test_sparse_vector_zeros_are_not_treated_as_missing(spark):
    vectors = [
        Vectors.sparse(2, [0], [1.0]),
        Vectors.sparse(2, [1], [4.0]),
        Vectors.dense([2.0, 1.0]),
    ]
    actual = vector_correlations(spark.createDataFrame(zip(vectors), ["v"]), "v")
    assert_matches_pandas(actual, np.array([vector.toArray() for vector in vectors]))
