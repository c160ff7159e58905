"""Test the linear SVM and logistic regression jobs and studies against NumPy references and held-out data."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from fitloom.models import linear_svm, logistic
from fitloom.plans.classifier_studies import tumour_trainer_comparison_job
from fitloom.plans.fairness_study import (
    MODEL_CATEGORICAL_FEATURES,
    MODEL_DATE_COLUMNS,
    MODEL_NUMERIC_COLUMNS,
    risk_fairness_audit_job,
    risk_feature_table_job,
    risk_model_scoring_job,
)
from fitloom.tables import TUMOUR_FEATURES
from tests.support import (
    assert_same_rows,
    read_table,
    write_shuffled_table,
    to_sorted_pandas,
)


def load_valid_cases(data_dir):
    cases = read_table(data_dir, "tumour_cases").sort_values("case_id")
    cases = cases[
        cases.diagnosis.isin(["B", "M"])
        & np.isfinite(cases[TUMOUR_FEATURES]).all(axis=1)
    ]
    by_class = cases.groupby("diagnosis")
    return cases.assign(
        pos=by_class.cumcount(), n_train=by_class.case_id.transform("size") * 4 // 5
    )


def build_signed_vectors(cases, fit_rows=slice(None)):
    values = cases[TUMOUR_FEATURES].to_numpy()
    stddevs = values[fit_rows].std(axis=0)
    z_scores = (values - values[fit_rows].mean(axis=0)) / np.where(
        stddevs > 0, stddevs, np.inf
    )
    return (
        np.column_stack([z_scores, np.ones(len(cases))])
        * np.where(cases.diagnosis == "M", 1, -1)[:, None]
    )


def hinge_loss(signed_vectors, weights):
    return np.maximum(1 - signed_vectors @ weights, 0)


@pytest.fixture
def weights():
    return np.random.default_rng(0).uniform(-0.05, 0.3, 31)


@pytest.fixture
def model(spark, weights):
    return spark.createDataFrame(
        zip(linear_svm.TERMS, weights.tolist()), "term string, weight double"
    )


def test_predicted_margins_match_reference(spark, messy_dir, model, weights):
    values = read_table(messy_dir, "tumour_cases").set_index("case_id")[TUMOUR_FEATURES]
    complete = values[np.isfinite(values).all(axis=1)]
    margins = ((complete - complete.mean()) / complete.std(ddof=0)).fillna(0) @ weights[
        :-1
    ] + weights[-1]
    actual = to_sorted_pandas(
        linear_svm.linear_svm_predict(spark, messy_dir, model), "case_id"
    )
    np.testing.assert_allclose(actual.margin, margins.reindex(sorted(values.index)))
    np.testing.assert_array_equal(actual.predicted, np.sign(actual.margin))


def test_hinge_loss_matches_reference_for_multiple_models(
    spark, messy_dir, model, weights
):
    bias_only = spark.createDataFrame(
        [("bias", 2.0, 2)], "term string, weight double, model_no int"
    )
    actual = linear_svm.hinge_loss(
        spark, messy_dir, model.withColumn("model_no", F.lit(1)).union(bias_only)
    )
    for row, vector in zip(
        sorted(actual.collect()), [weights, 2 * np.eye(31)[-1]], strict=True
    ):
        losses = hinge_loss(build_signed_vectors(load_valid_cases(messy_dir)), vector)
        regularized_loss = losses.mean() + 0.005 * vector @ vector
        assert row[1:] == pytest.approx(
            (len(losses), (losses > 0).sum(), losses.mean(), regularized_loss)
        )


def test_hinge_loss_handles_model_count_above_single_pass_limit(spark, small_dir):
    models = spark.range(1001).select(
        F.col("id").alias("model_no"), F.lit("bias").alias("term"), F.col("id") / 1000
    )
    actual = to_sorted_pandas(
        linear_svm.hinge_loss(
            spark, small_dir, models.toDF("model_no", "term", "weight")
        ),
        "model_no",
    )
    mean_label = build_signed_vectors(load_valid_cases(small_dir))[:, -1].mean()
    np.testing.assert_allclose(
        actual.mean_loss, 1 - mean_label * np.arange(1001) / 1000
    )


def test_selection_breaks_ties_by_id(spark, messy_dir, model, weights):
    cases = load_valid_cases(messy_dir)
    losses = hinge_loss(build_signed_vectors(cases), weights).round(9)
    selected = to_sorted_pandas(
        linear_svm.select_by_loss(spark, messy_dir, model), "pick_no"
    )
    for strategy, direction in linear_svm.STRATEGIES.items():
        expected = cases.case_id.iloc[
            np.argsort(direction * losses, kind="stable")[:100]
        ]
        assert (
            selected.case_id[selected.strategy == strategy].tolist()
            == expected.tolist()
        )


def test_applying_selection_is_idempotent(spark, messy_dir, model, weights, tmp_path):
    cases = linear_svm.prepare_labeled_cases(
        spark.read.parquet(f"{messy_dir}/tumour_cases.parquet")
    )
    labeled = cases.where(F.col("case_id") % 4 == 0)
    pool = cases.where(F.col("case_id") % 4 != 0)
    sets = to_sorted_pandas(
        linear_svm.move_to_labeled(spark, labeled, pool, model, str(tmp_path)),
        "case_id",
    )
    unlabeled = sets.assign(
        loss=hinge_loss(build_signed_vectors(load_valid_cases(messy_dir)), weights)
    )[sets.case_id % 4 != 0]
    assert set(sets.case_id[sets.moved]) == set(
        unlabeled.nsmallest(math.ceil(len(unlabeled) / 10), "loss").case_id
    )
    assert (sets.set_name == "labeled").equals(sets.moved | (sets.case_id % 4 == 0))

    stored = spark.read.parquet(f"{tmp_path}/case_sets")
    labeled, pool = (
        stored.where(F.col("set_name") == name).select("case_id")
        for name in ("labeled", "pool")
    )
    reapplied = to_sorted_pandas(
        linear_svm.apply_selection(
            labeled, pool, spark.read.parquet(f"{tmp_path}/selection")
        ),
        "case_id",
    )
    assert reapplied.set_name.equals(sets.set_name)
    assert not reapplied.moved.any()


def test_early_stopping_history(spark, messy_dir):
    cases = load_valid_cases(messy_dir)
    train_mask = (cases.pos < cases.n_train).to_numpy()
    signed_vectors = build_signed_vectors(cases, train_mask)
    weights = np.zeros(31)
    prev_loss = math.inf
    n_stalls = 0
    for step in sorted(linear_svm.svm_fit_early_stop(spark, messy_dir).collect()):
        assert n_stalls < 5
        neg_gradient = (
            (hinge_loss(signed_vectors[train_mask], weights) > 0)
            @ signed_vectors[train_mask]
            / train_mask.sum()
        )
        weights = weights + 0.002 * (5 * neg_gradient - 0.01 * weights)
        losses = hinge_loss(signed_vectors, weights)
        n_stalls = n_stalls + 1 if losses[~train_mask].mean() >= prev_loss - 0.01 else 0
        prev_loss = losses[~train_mask].mean()
        np.testing.assert_allclose(step.weights, weights, atol=1e-12)
        assert step[2:] == pytest.approx(
            (losses[train_mask].mean(), prev_loss, n_stalls)
        )
    assert n_stalls == 5


def test_sgd_epoch_averages_per_shard_weights(spark):
    vectors = np.random.default_rng(0).normal(0.2, 1, (900, 3))
    df = spark.createDataFrame(
        enumerate(vectors.tolist()), "id bigint, signed array<double>"
    )
    shards, n_shards = linear_svm.shard_randomly(df, "id", len(vectors), seed=0)
    actual = linear_svm.run_sgd_epoch(
        shards,
        "id",
        np.zeros(3),
        linear_svm.make_hinge_update(2, 0.1),
        16,
        [3, None],
        "order",
    )

    assignments = to_sorted_pandas(
        shards.select(
            "id",
            F.spark_partition_id().alias("shard"),
            F.xxhash64(F.lit("order"), "id"),
        )
    )
    shard_weights = []
    for _, shard_rows in assignments.sort_values(assignments.columns[-1]).groupby(
        "shard"
    ):
        history = [np.zeros(3)]
        for start in range(0, len(shard_rows), 16):
            batch = vectors[shard_rows.id[start : start + 16]]
            neg_gradient = sum(
                (vector for vector in batch if vector @ history[-1] < 1), np.zeros(3)
            ) / len(batch)
            history.append(history[-1] + 0.1 * (2 * neg_gradient - 0.01 * history[-1]))
        shard_weights.append([history[3], history[-1]])
    assert len(shard_weights) == n_shards > 1
    np.testing.assert_allclose(actual, np.mean(shard_weights, axis=0))


def test_sgd_chunks_resume_from_per_shard_state(spark):
    vectors = np.random.default_rng(0).normal(0.2, 1, (100, 3))
    df = spark.createDataFrame(
        enumerate(vectors.tolist()), "id bigint, signed array<double>"
    )
    shards, _ = linear_svm.shard_randomly(df, "id", len(vectors), seed=0, n_shards=4)
    sgd_args = shards, "id", np.ones(3), linear_svm.make_hinge_update(2, 0.1), 2
    chunked_history = np.vstack(
        list(linear_svm.iter_sgd_chunks(*sgd_args, "order", n_steps=6))
    )
    epoch_history = linear_svm.run_sgd_epoch(
        *sgd_args, [*range(1, len(chunked_history)), None], "order"
    )
    np.testing.assert_allclose(chunked_history, epoch_history)


def test_mini_batch_training_is_accurate_and_reproducible(spark, medium_dir, tmp_path):
    model = to_sorted_pandas(
        linear_svm.linear_svm_fit(spark, medium_dir, str(tmp_path / "output"))
    )
    signed_vectors = build_signed_vectors(load_valid_cases(medium_dir))
    assert (
        model.hinge_loss[0]
        == pytest.approx(hinge_loss(signed_vectors, model.weight).mean())
        and model.hinge_loss[0] < 0.25
    )
    assert model.accuracy[0] == np.mean(signed_vectors @ model.weight > 0) > 0.91
    losses = (
        pd.read_parquet(tmp_path / "output" / "training_losses")
        .sort_values("step_no")
        .hinge_loss
    )
    assert losses.iloc[0] > losses.iloc[-1] == pytest.approx(model.hinge_loss[0])
    retrained = to_sorted_pandas(
        linear_svm.linear_svm_fit(
            spark, write_shuffled_table(medium_dir, "tumour_cases", tmp_path)
        )
    )
    np.testing.assert_allclose(retrained.weight, model.weight, rtol=1e-9)


def test_active_learning_stops_at_target_accuracy_or_empty_pool(
    spark, medium_dir, make_tables
):
    (first_round,) = linear_svm.active_learning(spark, medium_dir).collect()
    assert first_round.accuracy >= 0.9 and first_round.picked_case_id is None

    rounds = to_sorted_pandas(
        linear_svm.active_learning(spark, medium_dir, start_percent=3), "round_no"
    )
    assert len(rounds) > 2 and (rounds.accuracy >= 0.9).tolist() == [False] * (
        len(rounds) - 1
    ) + [True]
    assert (
        set(rounds.n_labeled.diff()[1:]) == {1}
        and rounds.picked_case_id.nunique() == len(rounds) - 1
    )

    data_dir = make_tables(
        tumour_cases=load_valid_cases(medium_dir).head(20).to_dict("records")
    )
    rounds = to_sorted_pandas(
        linear_svm.active_learning(
            spark, data_dir, strategy="largest", target=2.0, growth=2
        ),
        "round_no",
    )
    assert rounds.n_labeled.tolist() == [4, 5, 7, 11, 16]


def test_active_learning_adds_lowest_loss_case_each_round(spark, monkeypatch):
    signed_vectors = np.random.default_rng(0).normal(size=(9, 31))
    cases = spark.createDataFrame(
        [
            (i, 1 if i % 2 else -1, i < 6, vector)
            for i, vector in enumerate(signed_vectors.tolist())
        ],
        "case_id bigint, label int, trains boolean, signed array<double>",
    )
    original_train = linear_svm.train_stochastic
    calls = []

    def train_spy(df, *args, **kwargs):
        labeled = {row.case_id for row in df.collect() if row.trains}
        calls.append((labeled, original_train(df, *args, **kwargs)))
        return calls[-1][1]

    monkeypatch.setattr(linear_svm, "train_stochastic", train_spy)
    rounds = to_sorted_pandas(
        linear_svm.train_with_active_learning(cases, target=2.0)[1], "round_no"
    )
    assert rounds.n_labeled.tolist() == [2, 3, 4, 5, 6]
    for (labeled, fit_result), (next_labeled, _), selected_id in zip(
        calls, calls[1:], rounds.picked_case_id
    ):
        min_loss_id = min(
            sorted(set(range(6)) - labeled),
            key=hinge_loss(signed_vectors, fit_result.weights).item,
        )
        assert selected_id == min_loss_id and next_labeled == labeled | {min_loss_id}


def test_all_trainers_meet_metric_thresholds(spark, medium_dir, tmp_path):
    comparison = tumour_trainer_comparison_job(spark, medium_dir, str(tmp_path))
    n_cases = len(load_valid_cases(medium_dir))
    n_test = math.ceil(n_cases / 5)
    n_valid = math.ceil((n_cases - n_test) / 5)
    assert {row.trainer for row in comparison.collect()} == {
        "early_stop",
        "mini_batch",
        "active",
    }
    for row in comparison.collect():
        assert row[1:4] == (n_cases - n_test - n_valid, n_valid, n_test)
        assert min(row.accuracy, row.pos_precision, row.pos_recall) > 0.8

    losses = pd.read_parquet(tmp_path / "losses").sort_values("step_no")
    should_stop = (
        losses.valid_loss[losses.trainer == "early_stop"].diff() >= -0.01
    ).rolling(5).sum() == 5
    assert should_stop.sum() == 1 and should_stop.iloc[-1]
    assert len(pd.read_parquet(tmp_path / "weights")) == 3 * 31
    assert pd.read_parquet(tmp_path / "active_rounds").accuracy.max() >= 0.9


def test_logistic_gradient_is_zero_at_fitted_coefficients(spark, medium_dir):
    screenings = read_table(medium_dir, "risk_screenings")
    pdf = screenings[logistic.RECORD_FEATURES].assign(
        y=screenings.score_text.map({"Low": 0, "Medium": 0, "High": 1})
    )
    values = pdf.dropna().drop(columns="y")
    y = pdf.dropna().y.to_numpy()
    x = np.column_stack(
        [np.ones(len(y)), (values - values.min()) / (values.max() - values.min())]
    )
    model = to_sorted_pandas(logistic.logistic_fit(spark, medium_dir))
    probabilities = 1 / (1 + np.exp(-x @ model.coef))
    np.testing.assert_allclose((probabilities - y) @ x / len(y), 0, atol=1e-12)
    np.testing.assert_allclose(
        model.log_loss, -np.log(np.where(y, probabilities, 1 - probabilities)).mean()
    )
    assert set(model.n_rows) == {len(y)}


@pytest.mark.parametrize(
    "damage",
    [
        lambda pdf: pdf.assign(is_high=False),
        lambda pdf: pdf.assign(age=30),
        lambda pdf: pdf.assign(age=pdf.priors_count + 2 * pdf.juv_fel_count),
        lambda pdf: pdf.assign(is_high=pdf.age > 2),
        lambda pdf: pdf.assign(is_high=pdf.is_high | (pdf.juv_fel_count > 0)),
        lambda pdf: pdf.assign(is_high=pdf.age + pdf.is_high > pdf.priors_count),
    ],
    ids=[
        "one label",
        "constant",
        "collinear",
        "separable",
        "partly separable",
        "partly separable at an angle",
    ],
)
def test_logistic_fit_returns_null_coefficients_without_unique_optimum(
    spark, make_tables, damage
):
    rng = np.random.default_rng(0)
    pdf = pd.DataFrame(rng.integers(0, 5, (300, 4)), columns=logistic.RECORD_FEATURES)
    pdf = damage(pdf.assign(screening_id=pdf.index, is_high=rng.random(300) < 0.5))
    pdf["score_text"] = np.where(pdf.is_high, "High", "Low")
    model = logistic.logistic_fit(
        spark, make_tables(risk_screenings=pdf.to_dict("records"))
    ).collect()
    assert {row[1:] for row in model} == {(None, 300, None)}


def test_cross_entropy_decreases_every_epoch(spark, medium_dir):
    curve = to_sorted_pandas(logistic.cross_entropy_curve(spark, medium_dir), "epoch")
    assert len(curve) == 8
    for _, split in curve.groupby("split_name"):
        assert split.mean_loss.iloc[0] == pytest.approx(math.log(2))
        assert (split.mean_loss.diff().dropna() < 0).all()


@pytest.mark.parametrize("tables", ["large_dir", "messy_dir"])
def test_fairness_audit_is_consistent(spark, request, tmp_path, tables):
    data_dir = request.getfixturevalue(tables)
    screenings = read_table(data_dir, "risk_screenings")
    complete = screenings.loc[
        :, (screenings.isna().mean() <= 0.1) | (screenings.columns == "race")
    ].dropna()
    sizes = complete.race[
        complete.score_text.isin(["Low", "Medium", "High"])
    ].value_counts()
    audit = to_sorted_pandas(
        risk_fairness_audit_job(spark, data_dir, str(tmp_path))
    ).set_index("race")
    largest_gaps = pd.read_parquet(tmp_path / "largest_gaps").set_index("variant")
    absent_races = pd.read_parquet(tmp_path / "absent_races")

    for variant, expected_sizes in (
        ("full", sizes),
        ("balanced", sizes.clip(upper=sizes.min())),
    ):
        races = audit[audit.variant == variant]
        n_test = races.tp + races.fp + races.fn + races.tn
        assert races.n_rows.to_dict() == expected_sizes.to_dict()
        assert n_test.sum() == math.ceil(races.n_rows.sum() / 5)
        assert set(absent_races.race[absent_races.variant == variant]) == set(
            races.index[n_test == 0]
        )
        np.testing.assert_allclose(
            races.accuracy, (races.tp + races.tn).sum() / n_test.sum()
        )
        assert races.accuracy.min() > 0.85 or tables == "messy_dir"
        for name, rates in (
            ("tpr", races.tp / (races.tp + races.fn)),
            ("fpr", races.fp / (races.fp + races.tn)),
        ):
            test_rates = rates.fillna(0).where(n_test > 0)
            np.testing.assert_allclose(races[name], rates.fillna(0))
            np.testing.assert_allclose(
                races[f"{name}_gap"], (test_rates - test_rates.mean()).abs(), atol=1e-9
            )
            assert largest_gaps[f"max_{name}_gap"][variant] == pytest.approx(
                races[f"{name}_gap"].max()
            )
    history = pd.read_parquet(tmp_path / "training_history")
    assert set(history.variant) == {"full", "balanced"} and history.converged.all()


def test_saved_risk_model_is_optimal_and_reproduces_scores(spark, large_dir, tmp_path):
    pdf = read_table(large_dir, "risk_screenings").sort_values(
        "screening_id", ignore_index=True
    )
    label = pdf.score_text.map({"Low": 0, "Medium": 0, "High": 1})
    x = pdf[MODEL_NUMERIC_COLUMNS + MODEL_CATEGORICAL_FEATURES].copy()
    for name in MODEL_DATE_COLUMNS:
        dates = pd.to_datetime(pdf[name].str[:10], format="%Y-%m-%d", errors="coerce")
        x[f"{name}_month"], x[f"{name}_day"] = dates.dt.month, dates.dt.day
    valid_by_class = label[x.notna().all(axis=1)].dropna().groupby(label)
    is_train = (
        valid_by_class.cumcount() < valid_by_class.transform("size") * 4 // 5
    ).reindex(pdf.index)
    split_name = is_train.map({True: "train", False: "test"}).fillna("unused")
    train_mask = split_name == "train"
    for name in MODEL_CATEGORICAL_FEATURES:
        x[name] = x[name].map(
            label[train_mask].groupby(x[name]).mean().rank(method="min")
        )
    x = (
        (x - x[train_mask].min()) / (x[train_mask].max() - x[train_mask].min())
    ).assign(intercept=1)

    actual = to_sorted_pandas(
        risk_model_scoring_job(spark, large_dir, str(tmp_path)), "screening_id"
    )
    terms = (
        pd.read_parquet(tmp_path / "risk_model")
        .dropna(subset="coef")
        .set_index("feature")
    )
    assert actual.split_name.equals(split_name) and terms.converged.all()
    np.testing.assert_allclose(actual.probability, 1 / (1 + np.exp(-x @ terms.coef)))
    np.testing.assert_allclose(
        (actual.probability - label)[train_mask] @ x[train_mask], 0, atol=1e-6
    )
    assert (
        len(pd.read_parquet(tmp_path / "unscored_screenings"))
        == actual.predicted.isna().sum()
        > 0
    )
    test_pdf = actual[actual.split_name == "test"].dropna()
    assert set(pd.read_parquet(tmp_path / "test_audit").test_accuracy) == {
        (test_pdf.predicted == test_pdf.label).mean()
    }

    rescored = risk_model_scoring_job(
        spark, large_dir, model=spark.read.parquet(f"{tmp_path}/risk_model")
    )
    assert to_sorted_pandas(rescored, "screening_id").probability.equals(
        actual.probability
    )


@pytest.mark.parametrize("separable", [False, True])
def test_scoring_allows_constant_features_but_not_quasi_separation(
    spark, make_tables, tmp_path, separable
):
    base_row = dict.fromkeys(MODEL_NUMERIC_COLUMNS, 1) | dict.fromkeys(
        MODEL_DATE_COLUMNS, "2021-02-03"
    )
    base_row |= dict.fromkeys(MODEL_CATEGORICAL_FEATURES, "a")
    is_high = [i % 3 == 0 or (separable and i % 2 == 1) for i in range(60)]
    rows = [
        base_row
        | {"screening_id": i, "age": i % 2, "score_text": ["Low", "High"][is_high[i]]}
        for i in range(60)
    ]
    rows += [
        base_row | {"screening_id": 60, "race": "new"},
        base_row | {"screening_id": 61, "dob": "2021-02-30"},
    ]
    actual = to_sorted_pandas(
        risk_model_scoring_job(spark, make_tables(risk_screenings=rows), str(tmp_path)),
        "screening_id",
    )
    reasons = (
        pd.read_parquet(tmp_path / "unscored_screenings")
        .sort_values("screening_id")
        .reason.tolist()
    )
    assert reasons == ["no finite optimum"] * 60 * separable + [
        "unseen race",
        "missing dob_month",
    ]
    np.testing.assert_allclose(actual.probability.dropna(), 1 / 3)


def test_correlation_report_includes_redundant_columns_and_excludes_dates(
    spark, medium_dir, tmp_path
):
    risk_feature_table_job(spark, medium_dir, str(tmp_path))
    correlations = (
        pd.read_parquet(tmp_path / "correlations")
        .set_index(["feature_a", "feature_b"])
        .correlation
    )
    assert correlations["decile_score", "decile_score_1"] == pytest.approx(1)
    assert not any(
        name.endswith(("_month", "_day")) for name in correlations["label"].index
    )


@pytest.mark.parametrize(
    "job, table",
    [
        (tumour_trainer_comparison_job, "tumour_cases"),
        (risk_feature_table_job, "risk_screenings"),
        (risk_fairness_audit_job, "risk_screenings"),
    ],
)
def test_studies_accept_csv_files(spark, medium_dir, tmp_path, job, table):
    read_table(medium_dir, table).convert_dtypes().to_csv(
        tmp_path / "input.csv", index=False, na_rep="NA"
    )
    assert_same_rows(
        job(spark, "unused", csv_path=str(tmp_path)), job(spark, medium_dir).toArrow()
    )
