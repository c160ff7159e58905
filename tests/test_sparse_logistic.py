"""Tests comparing the sparse solver with a dense Newton solver and the indicator model with pandas one-hot encoding."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from fitloom.functions.linalg import to_list_array
from fitloom.models.logistic import fit_by_newton
from fitloom.models.sparse_logistic import (
    apply_indicator_model,
    fit_indicator_model,
    fit_sparse_logistic,
    sparse_columns,
)
from fitloom.plans.fairness_study import (
    MODEL_CATEGORICAL_FEATURES,
    MODEL_NUMERIC_FEATURES,
    prepare_model_inputs,
    risk_onehot_model_job,
)
from tests.support import to_sorted_pandas


def sigmoid(log_odds):
    return 1 / (1 + np.exp(-log_odds))


def dense_probabilities(design_matrix, labels, is_train):
    design_matrix = np.column_stack([design_matrix, np.ones(len(design_matrix))])
    x = design_matrix[is_train]
    y = labels[is_train]
    weights = np.zeros(design_matrix.shape[1])
    ridge = np.diag([0.01] * (len(weights) - 1) + [0])
    for _ in range(15):
        p = sigmoid(x @ weights)
        weights -= np.linalg.solve(
            p * (1 - p) * x.T @ x / len(x) + ridge,
            (p - y) @ x / len(x) + ridge @ weights,
        )
    return sigmoid(design_matrix @ weights)


def test_low_dimensional_fit_matches_newton_coefficients(spark):
    rng = np.random.default_rng(0)
    values = rng.normal(size=(400, 3)) * [1, 30, 0.01] * (rng.random((400, 3)) < 0.7)
    labels = (
        (rng.random(400) < sigmoid(values @ [1, -0.05, 80] + 0.4)).astype(int).tolist()
    )
    vectors = [
        (
            Vectors.dense(row)
            if row.all()
            else Vectors.sparse(3, *row.nonzero(), row[row != 0])
        )
        for row in values
    ]
    signed_features = (
        np.column_stack([np.ones(400), values]) * (2 * np.array(labels) - 1)[:, None]
    ).tolist()
    df = (
        spark.createDataFrame(
            zip(labels, vectors, signed_features), ["label", "vector", "signed"]
        )
        .coalesce(2)
        .cache()
    )

    fit = fit_sparse_logistic(df.withColumns(sparse_columns("vector")), 4, penalty=0)
    expected = fit_by_newton(
        df.select("signed", F.lit(1).alias("count")), 4
    ).coefficients
    assert fit.converged
    np.testing.assert_allclose([fit.intercept, *fit.weights], [*expected, 0], rtol=1e-6)
    assert not fit_sparse_logistic(
        df.withColumns(sparse_columns("vector")), 4, max_passes=2
    ).converged


def test_high_dimensional_fit_converges_in_few_passes(spark):
    rng, n_features = np.random.default_rng(1), 50_000
    indices = rng.zipf(1.2, (40_000, 5)) % 10_000 + np.arange(0, n_features, 10_000)
    labels = rng.random(len(indices)) < sigmoid(
        rng.normal(size=n_features)[indices].sum(axis=1)
    )
    table = pa.table(
        {
            "label": labels,
            "indices": to_list_array(indices),
            "values": to_list_array(np.ones(indices.shape)),
        }
    )
    fit = fit_sparse_logistic(
        spark.createDataFrame(table).repartition(3).cache(), n_features, penalty=5e-4
    )

    residuals = (
        sigmoid(fit.weights[indices].sum(axis=1) + fit.intercept) - labels
    ) / len(labels)
    gradient = (
        np.bincount(indices.ravel(), residuals.repeat(5), n_features)
        + 1e-3 * fit.weights
    )
    assert (
        fit.converged
        and fit.n_passes < 30
        and max(abs(residuals.sum()), np.abs(gradient).max()) < 1e-9
    )
    assert np.count_nonzero(fit.weights) == len(np.unique(indices)) > 20_000


def test_job_matches_dense_reference_and_saved_model_reproduces_scores(
    spark, messy_dir, tmp_path, losing_executors
):
    actual = to_sorted_pandas(
        risk_onehot_model_job(spark, messy_dir, str(tmp_path)), "screening_id"
    )
    inputs = to_sorted_pandas(
        prepare_model_inputs(
            spark.read.parquet(f"{messy_dir}/risk_screenings.parquet")
        ),
        "screening_id",
    )
    splits = pd.Series("unused", inputs.index)
    for _, group in inputs.dropna(subset=MODEL_NUMERIC_FEATURES).groupby("label"):
        splits[group.index] = np.where(
            np.arange(len(group)) < len(group) * 4 // 5, "train", "test"
        )
    is_train = splits == "train"
    numeric = inputs[MODEL_NUMERIC_FEATURES]
    scaled = (numeric - numeric[is_train].min()) / (
        numeric[is_train].max() - numeric[is_train].min()
    ).replace(0, np.inf)
    indicators = pd.get_dummies(inputs[MODEL_CATEGORICAL_FEATURES])
    is_seen = indicators[is_train].any()
    expected = dense_probabilities(
        np.hstack([scaled, indicators.loc[:, is_seen]]),
        inputs.label.to_numpy(),
        is_train,
    )

    assert actual.split_name.tolist() == splits.tolist() and set(
        actual.n_indicators
    ) == {is_seen.sum()}
    assert (
        actual.n_unseen.tolist() == indicators.loc[:, ~is_seen].sum(axis=1).tolist()
        and actual.n_unseen.any()
    )
    np.testing.assert_allclose(actual.probability, expected, atol=1e-8)
    audit = pd.read_parquet(tmp_path / "test_audit")
    assert audit.test_accuracy[0] == pytest.approx(
        ((expected > 0.5) == inputs.label)[splits == "test"].mean()
    )
    assert set(audit.group_value) == set(inputs.race[splits == "test"])

    model = spark.read.parquet(f"{tmp_path}/indicator_model")
    assert model.where("converged").count() == 1
    rescored = to_sorted_pandas(
        risk_onehot_model_job(spark, messy_dir, model=model), "screening_id"
    )
    np.testing.assert_array_equal(rescored.probability, actual.probability)


@pytest.mark.parametrize("numbers, categories", [(["x"], []), ([], ["x"])])
def test_handles_single_feature_type_and_single_class_training_data(
    spark, numbers, categories
):
    df = spark.range(20, numPartitions=1).select(
        "id", (F.col("id") % 2).alias("x"), (F.col("id") % 2).alias("y")
    )
    options = {"key": "id", "label": "y", "numbers": numbers, "categories": categories}
    actual = to_sorted_pandas(
        risk_onehot_model_job(spark, "unused", table=df, **options)
    )
    assert ((actual.probability > 0.5) == actual.y).all()
    single_class_predictions = apply_indicator_model(
        df, fit_indicator_model(df.where("y = 1"), **options), "id"
    )
    assert [row.probability for row in single_class_predictions.collect()] == [
        None
    ] * 20
