"""Test the Spark ML stages against MLlib and an exact SVM solver, and model selection against reference loops."""

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier, LogisticRegression
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import PolynomialExpansion
from pyspark.ml.functions import array_to_vector
from pyspark.ml.tuning import CrossValidator
from pyspark.sql import functions as F

from fitloom.models.estimators import METRICS, BinaryEvaluator, LinearClassifier
from fitloom.models.selection import (
    Candidate,
    SearchSpace,
    assign_folds,
    select_best_candidate,
    cross_validate,
    tumour_model_selection_job,
)
from fitloom.tables import TUMOUR_FEATURES
from tests.support import read_table, to_sorted_pandas


@pytest.fixture(scope="module")
def points():
    rng = np.random.default_rng(0)
    values = rng.normal(size=(120, 3))
    return (values - values.mean(axis=0)) / values.std(axis=0), values @ [
        2,
        -1,
        0,
    ] + rng.normal(size=120) > 1.5


def make_features_df(spark, values, labels):
    df = spark.createDataFrame(
        pd.DataFrame(
            {"label": labels.astype(float), "values": values.tolist()}
        ).reset_index()
    )
    return df.withColumn("features", array_to_vector("values")).coalesce(2).cache()


def true_skill_statistic(y_true, y_pred):
    return y_pred[y_true].mean() - y_pred[~y_true].mean()


def min_hinge_objective(values, signs, costs):
    """Return the optimal SVM objective by solving the dual with SMO, updating the maximal violating pair."""
    kernel = values @ values.T
    dual_coefs = np.zeros(len(signs))
    lower = np.minimum(signs * costs, 0)
    upper = np.maximum(signs * costs, 0)
    while True:
        gradient = signs - kernel @ dual_coefs
        i = np.where(dual_coefs < upper, gradient, -np.inf).argmax()
        j = np.where(dual_coefs > lower, gradient, np.inf).argmin()
        if gradient[i] - gradient[j] < 1e-7:
            return dual_coefs @ signs - dual_coefs @ kernel @ dual_coefs / 2
        step = (gradient[i] - gradient[j]) / np.sum((values[i] - values[j]) ** 2)
        dual_coefs[[i, j]] += min(
            step, upper[i] - dual_coefs[i], dual_coefs[j] - lower[j]
        ) * np.array([1, -1])


def test_logistic_fit_matches_mllib(spark, points):
    df = make_features_df(spark, *points)
    model = LinearClassifier(cValue=0.5, tol=1e-12).fit(df)
    expected = LogisticRegression(
        regParam=1 / (0.5 * 120), standardization=False, tol=1e-12
    ).fit(df)
    np.testing.assert_allclose(
        model.getOrDefault("weights"),
        [*expected.coefficients, expected.intercept],
        atol=1e-5,
    )


def test_hinge_objective_is_within_tolerance_of_minimum(spark, points):
    values, labels = points
    search = SearchSpace(
        "hinge",
        LinearClassifier(loss="hinge", tol=0.004),
        {"cValue": [0.1, 5], "balanced": [False, True]},
    )
    for _, model in search.estimator.fitMultiple(
        make_features_df(spark, 7 * values + 100, labels), search.settings()
    ):
        c_value, balanced, objective = map(
            model.getOrDefault, ("cValue", "balanced", "objective")
        )
        costs = c_value * (
            60 / np.bincount(labels)[labels.astype(int)] if balanced else 1
        )
        min_objective = min_hinge_objective(values, 2 * labels - 1, costs)
        assert (
            model.getOrDefault("converged")
            and min_objective <= objective <= 1.004 * min_objective
        )


def test_classifier_handles_arrays_constant_features_invalid_input_and_max_iter(
    spark, points
):
    values, labels = points
    df = make_features_df(spark, np.column_stack([values, np.full(120, 0.1)]), labels)
    model = LinearClassifier(featuresCol="values", maxIter=2).fit(df)
    assert model.getOrDefault("weights")[3] == 0 and not model.getOrDefault("converged")
    invalid_df = spark.createDataFrame(
        [(1, [0.0, None, 0.0, 0.0]), (0, [0.0, 0.0, 0.0, np.inf])], ["label", "values"]
    )
    assert (
        model.transform(invalid_df).select("decision", "prediction").collect()
        == [(None, None)] * 2
    )
    for train_df, error_pattern in (
        (invalid_df, "finite"),
        (df.where("label = 1"), "both"),
        (df.limit(0), "both"),
    ):
        with pytest.raises(ValueError, match=error_pattern):
            LinearClassifier(featuresCol="values").fit(train_df)


def test_param_grid_can_vary_features_column(spark, points):
    df = make_features_df(spark, *points).withColumn("first", F.slice("values", 1, 1))
    search = SearchSpace(
        "columns", LinearClassifier(maxIter=2), {"featuresCol": ["first", "features"]}
    )
    assert [
        len(model.getOrDefault("weights"))
        for model in search.estimator.fit(df, search.settings())
    ] == [2, 4]


def test_batch_evaluation_matches_per_model_evaluation(spark, points):
    df = make_features_df(spark, *points)
    search = SearchSpace(
        "linear",
        LinearClassifier(maxIter=3),
        {"cValue": [0.001, 3], "balanced": [True, False]},
    )
    models = search.estimator.fit(df, search.settings())
    for evaluator in (BinaryEvaluator(metricName=metric) for metric in METRICS[:2]):
        expected = [evaluator.evaluate(model.transform(df)) for model in models]
        assert (
            evaluator.evaluateModels(df, models) == expected and len(set(expected)) > 1
        )
    assert BinaryEvaluator().evaluateModels(df.limit(0), models) == [0] * 4


def test_folds_are_consecutive_within_each_label(spark):
    df = spark.createDataFrame(
        [(i, "ab"[i < 17], "x") for i in range(20)], "id int, y string, pos string"
    )
    actual = to_sorted_pandas(assign_folds(df, "id", "y"), "id")
    assert actual.fold.tolist() == [
        0,
        0,
        0,
        1,
        1,
        1,
        2,
        2,
        2,
        3,
        3,
        4,
        4,
        -1,
        -1,
        -1,
        -1,
        0,
        1,
        -1,
    ]
    assert set(actual.pos) == {"x"}


def test_cross_validate_matches_per_fold_fits_and_mllib_cross_validator(spark, points):
    df = assign_folds(
        make_features_df(spark, *points), "index", "label", n_folds=3, test_percent=0
    )
    search = SearchSpace("logistic", LinearClassifier(), {"cValue": [0.01, 3]})
    evaluator = BinaryEvaluator()
    candidates = cross_validate(df, [search], evaluator, n_folds=3)

    for fold, (model, score) in enumerate(
        zip(candidates[1].models, candidates[1].scores)
    ):
        reference_model = LinearClassifier(cValue=3).fit(
            df.where(F.col("fold") != fold)
        )
        np.testing.assert_allclose(
            model.getOrDefault("weights"),
            reference_model.getOrDefault("weights"),
            rtol=1e-8,
        )
        held_out = (
            reference_model.transform(df.where(F.col("fold") == fold))
            .select("label", "prediction")
            .toPandas()
        )
        assert score == pytest.approx(
            true_skill_statistic(held_out.label == 1, held_out.prediction)
        )

    validator = (
        CrossValidator(numFolds=3, foldCol="fold")
        .setEstimator(search.estimator)
        .setEvaluator(evaluator)
    )
    means = validator.setEstimatorParamMaps(search.settings()).fit(df).avgMetrics
    assert (
        means == pytest.approx([candidate.mean_score for candidate in candidates])
        and means[0] < means[1]
    )


def test_select_best_candidate_keeps_first_on_ties_and_ignores_nan():
    candidates = [
        Candidate(None, {}, [], [score])
        for score in (np.nan, 0.2, 0.7, 0.7 + 1e-12, 0.2)
    ]
    assert select_best_candidate(candidates, BinaryEvaluator()) is candidates[2]
    assert (
        select_best_candidate(candidates, BinaryEvaluator(metricName="fpr"))
        is candidates[1]
    )


def test_reported_metrics_are_consistent_with_reported_weights(
    spark, medium_dir, tmp_path
):
    report = to_sorted_pandas(
        tumour_model_selection_job(spark, medium_dir, str(tmp_path)),
        "candidate",
        "fold",
    )
    cases = read_table(medium_dir, "tumour_cases").sort_values("case_id")
    cases = cases[
        cases.diagnosis.isin(["B", "M"])
        & np.isfinite(cases[TUMOUR_FEATURES]).all(axis=1)
    ].assign(fold=-1)
    for _, group in cases.groupby("diagnosis"):
        for fold, index in enumerate(
            np.array_split(group.index[: len(group) * 4 // 5], 5)
        ):
            cases.loc[index, "fold"] = fold
    values = cases[TUMOUR_FEATURES].to_numpy()
    y_true = (cases.diagnosis == "M").to_numpy()
    folds = cases.fold.to_numpy()

    assert report[["estimator", "c_value", "balanced"]][::5].values.tolist() == [
        [loss, c_value, balanced]
        for loss in ("logistic", "hinge")
        for c_value in (0.1, 1, 9.9)
        for balanced in (1, 0)
    ]
    for row in report.itertuples():
        train_mask = (folds >= 0) & (folds != row.fold)
        val_mask = folds == row.fold
        z_scores = (values - values[train_mask].mean(axis=0)) / values[train_mask].std(
            axis=0
        )
        scores = z_scores @ row.weights[:-1] + row.weights[-1]
        margins = np.where(y_true, scores, -scores)[train_mask]
        losses = (
            np.logaddexp(0, -margins)
            if row.estimator == "logistic"
            else np.maximum(0, 1 - margins)
        )
        if row.balanced:
            losses /= 2 * np.where(
                y_true[train_mask],
                y_true[train_mask].mean(),
                1 - y_true[train_mask].mean(),
            )
        assert row.objective == pytest.approx(
            row.weights[:-1] @ row.weights[:-1] / 2 + row.c_value * losses.sum()
        )
        assert (row.n_valid, row.tss) == (
            val_mask.sum(),
            pytest.approx(true_skill_statistic(y_true[val_mask], scores[val_mask] > 0)),
        )
    means = report.groupby("candidate").tss.mean()
    np.testing.assert_allclose(report.mean_tss[::5], means)
    assert report.candidate[report.is_best].tolist() == [means.round(9).idxmax()] * 5
    assert pd.read_parquet(tmp_path / "candidates").converged.all()

    test_df = make_features_df(spark, values[folds < 0], y_true[folds < 0])
    predictions = (
        PipelineModel.load(str(tmp_path / "winner"))
        .transform(test_df)
        .select("label", "prediction")
        .toPandas()
    )
    saved_tss = pd.read_parquet(tmp_path / "test_result").tss[0]
    assert (
        saved_tss
        == pytest.approx(
            true_skill_statistic(predictions.label == 1, predictions.prediction)
        )
        and saved_tss > 0.8
    )


def test_model_selection_accepts_custom_estimators_evaluator_and_table(spark, tmp_path):
    x, y = np.random.default_rng(1).uniform(-1, 1, (2, 300))
    labels = np.where(x * y > 0, "same", "other")
    df = spark.createDataFrame(
        pd.DataFrame({"x": x, "y": y, "side": labels}).reset_index()
    )
    quadratic_pipeline = Pipeline(
        stages=[
            PolynomialExpansion(inputCol="features", outputCol="terms"),
            LinearClassifier(featuresCol="terms"),
        ]
    )
    searches = [
        SearchSpace("stump", DecisionTreeClassifier(), {"maxDepth": [0, 1]}),
        SearchSpace(
            "quadratic",
            quadratic_pipeline,
            {quadratic_pipeline.getStages()[1].cValue: [1.0]},
        ),
    ]
    options = {
        "table": df,
        "key": "index",
        "label": "side",
        "classes": ["other", "same"],
        "features": ["x", "y"],
    }
    options |= {
        "searches": searches,
        "score": MulticlassClassificationEvaluator(),
        "n_folds": 2,
    }
    report = tumour_model_selection_job(spark, "unused", str(tmp_path), **options)
    best = report.where("is_best").collect()
    assert (
        report.count() == 6
        and {row.estimator for row in best} == {"quadratic"}
        and best[0].mean_score > 0.9
    )
    assert pd.read_parquet(tmp_path / "test_result").accuracy[0] > 0.9


def test_report_is_empty_when_class_is_too_small_for_folds(spark, make_tables):
    values = dict.fromkeys(TUMOUR_FEATURES, 1.0)
    cases = [
        values | {"case_id": i, "diagnosis": "M" if i < 6 else "B"} for i in range(40)
    ]
    assert tumour_model_selection_job(spark, make_tables(tumour_cases=cases)).isEmpty()
