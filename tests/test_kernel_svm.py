"""Tests for the approximate kernel SVM and its jobs against an exact solver on the full kernel matrix."""

import numpy as np
import pandas as pd
import pytest
from fitloom.plans.classifier_studies import (
    flare_backtest_job,
    flare_forecast_job,
    flare_model_input_job,
)
from fitloom.tables import READING_MEASURES, SAMPLE_ARRAYS
from tests.support import read_table, to_sorted_pandas
from tests.test_sources import make_flare_files


def load_ordered_datasets(data_dir):
    """Return the min-max scaled features, labels and order entries for each dataset."""
    samples = read_table(data_dir, "flare_samples").dropna(subset=list(SAMPLE_ARRAYS))
    samples["x"] = [
        np.concatenate(arrays) for arrays in samples[list(SAMPLE_ARRAYS)].values
    ]
    samples = samples[[len(x) == 109 and np.isfinite(x).all() for x in samples.x]]
    datasets = {}
    for dataset, group in samples.groupby("dataset"):
        entries = read_table(data_dir, "flare_order").merge(group).sort_values("seq")
        x = (np.stack(entries.x) - np.stack(group.x).min(axis=0)) / np.ptp(
            np.stack(group.x), axis=0
        )
        datasets[dataset] = x, (entries.sample_class == "pos").to_numpy(), entries
    return datasets


def exact_predictions(x, y, held_out, c_value=6.0, gamma="scale", balanced=True):
    """Solve the SVM dual to convergence with sequential minimal optimization (SMO) and predict the held-out rows."""
    x_train = x[~held_out]
    signs = np.where(y[~held_out], 1.0, -1.0)
    gamma = float(
        {"scale": 1 / (x.shape[1] * x_train.var()), "auto": 1 / x.shape[1]}.get(
            gamma, gamma
        )
    )
    kernel = np.exp(
        -gamma
        * ((x**2).sum(axis=1)[:, None] + (x_train**2).sum(axis=1) - 2 * x @ x_train.T)
    )
    class_counts = np.where(signs > 0, (signs > 0).sum(), (signs < 0).sum())
    bound = signs * c_value * (len(x_train) / (2 * class_counts) if balanced else 1)
    lower = np.minimum(bound, 0)
    upper = np.maximum(bound, 0)
    gram = kernel[~held_out]
    duals = np.zeros(len(x_train))
    gradient = signs.copy()
    while True:
        i = np.where(duals < upper, gradient, -np.inf).argmax()
        j = np.where(duals > lower, gradient, np.inf).argmin()
        if gradient[i] - gradient[j] < 1e-3:
            return kernel[held_out] @ duals + (gradient[i] + gradient[j]) / 2 > 0
        unclipped_step = (gradient[i] - gradient[j]) / max(2 - 2 * gram[i, j], 1e-12)
        step = min(unclipped_step, upper[i] - duals[i], duals[j] - lower[j])
        duals[[i, j]] += step, -step
        gradient -= step * (gram[i] - gram[j])


def true_skill_statistic(y_true, y_pred):
    return y_pred[y_true].mean() - y_pred[~y_true].mean()


def assign_stratified_folds(y):
    folds = np.zeros(len(y), int)
    for class_mask in (y, ~y):
        for fold, indices in enumerate(np.array_split(np.flatnonzero(class_mask), 5)):
            folds[indices] = fold
    return folds


def exact_cv_tss(x, y, **svm_params):
    fold_masks = [assign_stratified_folds(y) == fold for fold in range(5)]
    return np.mean(
        [
            true_skill_statistic(y[mask], exact_predictions(x, y, mask, **svm_params))
            for mask in fold_masks
        ]
    )


def rings(n_rows, dataset="rings", first_id=0):
    """Generate samples on two concentric circles (not linearly separable), with one order entry per sample."""
    rng, samples = np.random.default_rng(0), []
    for i, angle in enumerate(rng.uniform(0, 2 * np.pi, n_rows)):
        point = (1 if i % 3 == 0 else 3) * np.array(
            [np.cos(angle), np.sin(angle)]
        ) + rng.normal(0, 0.1, 2)
        features = {
            "main_timechange": [0.0] * 90,
            "historical": [0.0],
            "maxmin": [*point, *[0.0] * 16],
        }
        metadata = {
            "sample_id": first_id + i,
            "dataset": dataset,
            "sample_class": "neg" if i % 3 else "pos",
        }
        samples.append(metadata | features)
    return samples, [
        {"seq": row["sample_id"], "sample_id": row["sample_id"]} for row in samples
    ]


def build_forecast_samples(data_dir):
    """Return the region, issue time, label and features of each complete sample, using direct window lookups."""
    readings = read_table(data_dir, "region_readings").sort_values(
        ["observed_at", "reading_id"]
    )
    flares = (
        read_table(data_dir, "flare_events")
        .drop_duplicates("flare_id")
        .replace([np.inf, -np.inf], np.nan)
    )
    flare_class, level = (
        flares.magnitude.str.strip(" ")
        .str.upper()
        .str.extract(r"^([MX])(\d+(?:\.\d+)?)$")
        .T.values
    )
    flares["is_major"] = (flare_class == "X") | (pd.to_numeric(level) > 1)
    day, samples = pd.Timedelta(days=1), []
    for region_id, region_readings in readings.groupby("region_id"):
        values = region_readings.set_index("observed_at")[READING_MEASURES].replace(
            [np.inf, -np.inf], np.nan
        )
        filled, region_flares = values.ffill(), flares[flares.region_id == region_id]
        last_issue_time = min(values.index[-1] + day, readings.observed_at.max() - day)
        for time in pd.date_range(
            values.index[0].ceil("6h") + day, last_issue_time, freq="6h"
        ):
            *lagged, current = (
                filled[: time - day * lag / 4].to_numpy()[-1]
                for lag in range(4, -1, -1)
            )
            activity = region_flares.activity_score[
                region_flares.peak_time.between(time - day, time)
            ].sum()
            window = values[time - day : time]
            x = np.hstack(
                [
                    current,
                    (current - lagged).T.ravel(),
                    activity,
                    window.max() - window.min(),
                ]
            )
            label = region_flares.is_major[
                region_flares.peak_time.between(time, time + day, "right")
            ].any()
            samples += (
                [(region_id, time, int(label), x)] if np.isfinite(x).all() else []
            )
    return pd.DataFrame(samples, columns=["region_id", "issued_at", "label", "x"])


@pytest.mark.parametrize("tables", ["messy_dir", "medium_dir"])
def test_backtest_job_uses_chronological_train_test_split(
    spark, request, tmp_path, tables
):
    data_dir = request.getfixturevalue(tables)
    samples = build_forecast_samples(data_dir)
    test_start = samples.issued_at.sort_values().iloc[len(samples) * 4 // 5]
    train = samples[samples.issued_at <= test_start - pd.Timedelta(days=1)]
    test = samples[samples.issued_at >= test_start]

    result = to_sorted_pandas(
        flare_backtest_job(spark, data_dir, str(tmp_path)), "region_id", "issued_at"
    )
    assert result.iloc[:, :3].values.tolist() == test.iloc[:, :3].values.tolist()
    assert set(result.n_train) == {len(train)}
    x_min = np.stack(train.x).min(axis=0)
    x_max = np.stack(train.x).max(axis=0)
    np.testing.assert_allclose(
        pd.read_parquet(tmp_path / "feature_bounds").iloc[0, 1:].tolist(),
        [x_min, x_max],
    )
    combined = pd.concat([train, test])
    x = (np.stack(combined.x) - x_min) / np.where(x_max > x_min, x_max - x_min, np.inf)
    expected = exact_predictions(
        x, combined.label.to_numpy() == 1, np.arange(len(combined)) >= len(train)
    )
    assert np.mean(result.predicted == expected) > 0.8
    assert (
        pd.read_parquet(tmp_path / "test_skill").tp[0]
        == (result.label & result.predicted).sum()
    )


def test_forecast_job_end_to_end(spark, medium_dir, tmp_path):
    summary = flare_forecast_job(spark, medium_dir, str(tmp_path)).collect()
    datasets = load_ordered_datasets(medium_dir)
    subsets, tuned = (
        pd.read_parquet(tmp_path / name) for name in ("subset_scores", "tuned_scores")
    )
    assert len(summary) == len(datasets)
    for row in summary:
        _, y, _ = datasets[row.dataset]
        y_test = y[len(y) * 4 // 5 :]
        assert (row.n_neg, row.n_pos, row.n_test) == ((~y).sum(), y.sum(), len(y_test))
        assert (row.tp + row.fn, row.fp + row.tn) == (y_test.sum(), (~y_test).sum())
        assert (
            row.cv_tss == pytest.approx(tuned.tss[tuned.dataset == row.dataset].mean())
            and row.cv_tss > 0.5
        )
        assert row.tp / y_test.sum() - row.fp / (~y_test).sum() > 0.3
        assert set(
            subsets.feature_set[subsets.is_best & (subsets.dataset == row.dataset)]
        ) == {row.feature_set}
    assert (
        len(subsets),
        len(tuned),
        len(pd.read_parquet(tmp_path / "subset_confusion")),
    ) == (150, 10, 30)


def test_forecast_job_accepts_npy_directories(spark, tmp_path):
    samples, _ = rings(90)
    x = np.array(
        [[value for name in SAMPLE_ARRAYS for value in row[name]] for row in samples]
    )
    shuffled = np.random.default_rng(0).permutation(91)
    # The last dataset has all of its positives at the end, so its final model is trained on a single class.
    datasets = {
        "early": (x, shuffled),
        "late": (np.roll(x, 18, axis=1), shuffled),
        "sorted": (x, np.arange(70)),
    }
    for dataset, (matrix, order) in datasets.items():
        (tmp_path / dataset).mkdir()
        for name, content in make_flare_files(
            np.delete(matrix, np.s_[::3], 0), matrix[::3], order
        ).items():
            (tmp_path / dataset / name).write_bytes(content)
    early, late, by_class = sorted(
        flare_forecast_job(spark, "unused", npy_folder=str(tmp_path)).collect()
    )
    assert (early.feature_set, late.feature_set) == ("FS-IV", "FS-I")
    assert {
        (row.n_neg, row.n_pos, row.n_test, row.cv_tss) for row in (early, late)
    } == {(60, 30, 18, 1.0)}
    assert (by_class.n_test, by_class.tp, by_class.fp, by_class.fn, by_class.tn) == (
        14,
        0,
        0,
        10,
        4,
    )


def test_model_input_job_reports_dropped_samples_and_unmatched_entries(
    spark, make_tables, tmp_path
):
    samples, order = rings(4)
    samples[0]["historical"] = None
    data_dir = make_tables(
        flare_samples=samples, flare_order=[*order, {"seq": 50, "sample_id": 77}]
    )
    assert flare_model_input_job(spark, data_dir, str(tmp_path)).count() == 3
    assert pd.read_parquet(tmp_path / "unknown_entries").to_dict("records") == [
        {"seq": 50, "sample_id": 77}
    ]
    assert pd.read_parquet(tmp_path / "removed_samples").values.tolist() == [
        ["rings", 4, 1]
    ]
