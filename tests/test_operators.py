"""Tests for operators whose results cannot be verified with SQL, and for the tables written alongside their reports."""

import math
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import AnalysisException

from fitloom.operators import (
    cleaning,
    evaluation,
    features,
    images,
    profiling,
    splits,
    time_windows,
)
from fitloom.tables import GARMENT_NAMES, READING_MEASURES, TUMOUR_FEATURES
from tests.support import read_table, write_shuffled_table, to_sorted_pandas


def assert_within_rank_error(values, estimate, quantile):
    assert estimate in set(values)
    assert (values < estimate).sum() <= (quantile + 0.001) * len(values) + 1
    assert (values <= estimate).sum() >= (quantile - 0.001) * len(values) - 1


def assert_uncorrelated(x, y):
    assert abs(np.corrcoef(x, y)[0, 1]) < 5 / math.sqrt(len(x))


class TestProfiling:
    @pytest.mark.parametrize("n_rows", [1, 4, 3999, 4002, 60_001])
    def test_exact_quartiles_match_numpy(self, spark, n_rows):
        rng = np.random.default_rng(n_rows)
        columns = {
            "heavy_tails": rng.standard_cauchy(n_rows),
            "mostly_zero": np.where(
                rng.random(n_rows) < 0.6, 0, rng.normal(size=n_rows)
            ),
            "two_values": (np.arange(n_rows) >= n_rows // 4).astype(float),
            "ascending": np.arange(n_rows) ** 2.0,
            "sparse": np.where(np.arange(n_rows) % 50, np.nan, rng.random(n_rows)),
        }
        df = spark.createDataFrame(pa.table(columns)).repartition(5)
        for row in profiling.exact_quartiles(df, list(columns)).collect():
            expected = np.nanquantile(columns[row.measure], [0.25, 0.5, 0.75])
            np.testing.assert_allclose(
                [row.q25, row.q50, row.q75], expected, rtol=1e-14
            )

    def test_quartiles_are_exact_when_outside_initial_bounds(self, spark, monkeypatch):
        monkeypatch.setattr(profiling, "SKETCH_SIZE", 8)
        values = np.random.default_rng(0).normal(size=20_000)
        (actual,) = profiling.exact_quartiles(
            spark.createDataFrame(pa.table({"x": values})), ["x"]
        ).collect()
        np.testing.assert_allclose(
            actual[2:], np.quantile(values, [0.25, 0.5, 0.75]), rtol=1e-14
        )

    def test_approx_quartiles_are_within_rank_error(self, spark, large_dir):
        readings = read_table(large_dir, "region_readings")
        estimates = profiling.approx_column_quantiles(spark, large_dir).collect()
        assert len(estimates) == 54
        for row in estimates:
            values = readings[row.measure][np.isfinite(readings[row.measure])]
            assert row.n_finite == len(values)
            assert_within_rank_error(values, row.estimate, row.percent_no / 100)

    def test_correlation_is_null_when_column_is_constant_within_pair(self, spark):
        df = spark.createDataFrame(
            [(0.1, 1.0), (0.1, 2.0), (0.1, 4.0), (9.0, None)], "a double, b double"
        )
        actual = {
            (r.feature_a, r.feature_b): r[2:]
            for r in profiling.pairwise_correlations(df, ["a", "b"]).collect()
        }
        assert actual == {
            ("a", "a"): (4, 1),
            ("a", "b"): (3, None),
            ("b", "a"): (3, None),
            ("b", "b"): (3, 1),
        }


class TestCleaning:
    def test_drops_columns_over_ten_percent_null(self, spark, make_tables, tmp_path):
        rows = [
            {"screening_id": n, "age": n or None, "race": "A" if n > 1 else None}
            for n in range(10)
        ]
        cleaning.drop_sparse_columns(
            spark, make_tables(risk_screenings=rows), str(tmp_path)
        )
        stored = pd.read_parquet(tmp_path / "complete_screenings")
        assert list(stored.columns) == ["screening_id", "age"]
        assert len(stored) == 9

    def test_row_id_is_the_only_identifier_retained(self, spark, small_dir, tmp_path):
        report = cleaning.drop_uninformative_columns(
            spark, small_dir, str(tmp_path)
        ).collect()
        retained_cols = [row.column_name for row in report if row.verdict == "keep"]
        assert list(pd.read_parquet(tmp_path / "informative_screenings").columns) == [
            "screening_id",
            *retained_cols,
        ]

    def test_valid_samples_are_written_and_never_overwritten(
        self, spark, messy_dir, tmp_path
    ):
        report = to_sorted_pandas(
            cleaning.drop_nonfinite_rows(spark, messy_dir, str(tmp_path)), "sample_id"
        )
        with pytest.raises(AnalysisException, match="already exists"):
            cleaning.drop_nonfinite_rows(spark, messy_dir, str(tmp_path))
        stored = pd.read_parquet(tmp_path / "kept_samples")
        assert sorted(stored.sample_id) == report.sample_id[report.kept].tolist()

    @pytest.mark.parametrize("last, n_kept", [(7.0, 5), (8.0, 4)])
    def test_outlier_bound_is_inclusive(self, spark, last, n_kept):
        df = spark.createDataFrame(
            [(x,) for x in (1.0, 2.0, 3.0, 4.0, last)], "x double"
        )
        assert cleaning.remove_outliers(df, ["x"]).count() == n_kept

    def test_counts_are_exact_for_approx_iqr_bounds(self, spark, medium_dir, tmp_path):
        values = read_table(medium_dir, "region_readings")[READING_MEASURES]
        values = values[np.isfinite(values).all(axis=1)]
        report = to_sorted_pandas(
            cleaning.approx_iqr_outlier_filter(spark, medium_dir, str(tmp_path))
        )
        report = report.set_index("measure").loc[READING_MEASURES]
        margin = 1.5 * (report.q75 - report.q25) + 1e-9
        is_outlier = (values < report.q25 - margin) | (values > report.q75 + margin)
        assert report.n_outside.tolist() == is_outlier.sum().tolist()
        assert set(report.n_kept) == {(~is_outlier.any(axis=1)).sum()}
        assert set(report.n_kept) == {len(pd.read_parquet(tmp_path / "kept_readings"))}
        for name in READING_MEASURES:
            assert_within_rank_error(values[name], report.q25[name], 0.25)
            assert_within_rank_error(values[name], report.q75[name], 0.75)

    @pytest.mark.parametrize("tables", ["messy_dir", "large_dir"])
    def test_approx_distinct_counts_are_within_tolerance(self, spark, request, tables):
        data_dir = request.getfixturevalue(tables)
        screenings = read_table(data_dir, "risk_screenings")
        for row in cleaning.approx_identifier_columns(spark, data_dir).collect():
            n_distinct = screenings[row.column_name].nunique()
            assert abs(row.distinct_estimate - n_distinct) <= max(0.05 * n_distinct, 2)
            assert (row.n_present, row.is_constant) == (
                screenings[row.column_name].count(),
                n_distinct <= 1,
            )
            assert row.is_identifier == (
                n_distinct > 1 and 10 * row.distinct_estimate > 9 * row.n_present
            )

    def test_drops_correlated_features_with_weaker_target_correlation(
        self, spark, messy_dir, tmp_path
    ):
        cases = read_table(messy_dir, "tumour_cases")
        values = cases[TUMOUR_FEATURES].assign(y=cases.diagnosis.map({"B": -1, "M": 1}))
        correlation = values[np.isfinite(values).all(axis=1)].corr().fillna(0)
        report = to_sorted_pandas(
            cleaning.drop_correlated_columns(spark, messy_dir, str(tmp_path)),
            "visit_no",
        )
        np.testing.assert_allclose(
            report.target_corr, correlation.y[report.feature], atol=1e-12
        )
        assert report.target_corr.abs().is_monotonic_decreasing
        selected = []
        for row in report.itertuples():
            correlated = [
                name for name in selected if abs(correlation[name][row.feature]) > 0.95
            ]
            assert (row.kept, row.blocked_by) == (
                not correlated,
                correlated[0] if correlated else None,
            )
            selected += [] if correlated else [row.feature]
        assert len(selected) < 30
        assert set(pd.read_parquet(tmp_path / "reduced_cases").columns) & set(
            TUMOUR_FEATURES
        ) == set(selected)


class TestEncoders:
    def test_tied_means_share_a_rank_and_unseen_categories_get_null(self, spark):
        train_rows = [
            ("a", 0),
            ("b", 0),
            ("b", 1),
            *[("c", 0), ("c", 1)] * 3,
            ("d", 1),
            (None, 1),
            ("e", None),
        ]
        codes = features.fit_rank_codes(
            spark.createDataFrame(train_rows, "kind string, label int"), ["kind"]
        )
        test_df = spark.createDataFrame(
            enumerate(["a", "b", "c", "d", "e", None]), "id int, kind string"
        )
        encoded = (
            features.apply_codes(test_df, codes, ["kind"], "id").orderBy("id").collect()
        )
        assert [row.kind_code for row in encoded] == [1, 2, 2, 4, None, None]

    def test_encodes_and_writes_all_screenings(self, spark, messy_dir, tmp_path):
        codes = to_sorted_pandas(
            features.target_rank_encode(spark, messy_dir, str(tmp_path))
        )
        races = read_table(messy_dir, "risk_screenings").set_index("screening_id").race
        stored = (
            pd.read_parquet(tmp_path / "encoded_screenings")
            .set_index("screening_id")
            .race
        )
        assert stored[races.index].equals(
            races.map(codes[codes.feature == "race"].set_index("category").code)
        )

    def test_saved_scaler_applies_to_new_readings(self, spark, make_tables, tmp_path):
        train_rows = [
            {"reading_id": n, "region_id": 1, "usflux": float(n), "meangam": 0.1}
            for n in (1, 2, 3)
        ]
        new_rows = [
            {
                "reading_id": n,
                "region_id": n,
                "usflux": 4.0,
                "meangam": 7.0,
                "meangbt": 1.0,
            }
            for n in (1, 2)
        ]
        features.standardize(
            spark, make_tables(region_readings=train_rows), str(tmp_path)
        )
        readings = spark.read.parquet(
            f"{make_tables(region_readings=new_rows)}/region_readings.parquet"
        )
        scaler = spark.read.parquet(f"{tmp_path}/region_scaler")
        scaled = features.apply_z_scaler(
            readings, scaler, "reading_id", READING_MEASURES, ["region_id"]
        )
        seen_region, unseen_region = scaled.orderBy("reading_id").collect()
        assert seen_region.z_scores[:3] == [pytest.approx(math.sqrt(6)), 0, None]
        assert set(unseen_region.z_scores) == {None}

    def test_date_columns_are_replaced_in_output_table(
        self, spark, messy_dir, tmp_path
    ):
        features.expand_date_columns(spark, messy_dir, str(tmp_path))
        columns = set(pd.read_parquet(tmp_path / "expanded_screenings").columns)
        assert {"screening_date_month", "screening_date_day", "dob"} <= columns
        assert not {"screening_date", "dob_month"} & columns

    def test_scaling_without_bounds_returns_nulls(self, spark, small_dir):
        scaled = features.minmax_scale(
            spark, small_dir, fit_on="no such period"
        ).collect()
        assert {(frozenset(row.features), row.n_outside) for row in scaled} == {
            (frozenset([None]), 0)
        }


class TestSplits:
    @pytest.mark.parametrize(
        "job, table",
        [
            (splits.seeded_shuffle, "risk_screenings"),
            (splits.assign_minibatches, "tumour_cases"),
            (splits.kfold_assign, "abalones"),
            (splits.stratified_split, "tumour_cases"),
            (splits.balance_groups, "risk_screenings"),
            (images.random_hflip, "garment_images"),
        ],
    )
    def test_output_depends_on_seed_but_not_row_order(
        self, spark, messy_dir, tmp_path, job, table
    ):
        baseline = sorted(job(spark, messy_dir).collect())
        assert (
            sorted(
                job(spark, write_shuffled_table(messy_dir, table, tmp_path)).collect()
            )
            == baseline
        )
        assert sorted(job(spark, messy_dir, seed=99).collect()) != baseline

    def test_shuffle_is_a_permutation(self, spark, medium_dir):
        shuffled = to_sorted_pandas(
            splits.seeded_shuffle(spark, medium_dir), "screening_id"
        )
        assert sorted(shuffled.pos) == list(range(shuffled.n_rows[0]))
        assert_uncorrelated(shuffled.pos, shuffled.index)

    def test_minibatches_are_reshuffled_each_epoch(self, spark, medium_dir):
        batches = to_sorted_pandas(
            splits.assign_minibatches(spark, medium_dir), "case_id"
        )
        (_, first_epoch), (_, second_epoch) = batches.groupby("epoch")
        assert (
            first_epoch.case_id.is_unique
            and first_epoch.case_id.tolist() == second_epoch.case_id.tolist()
        )
        assert sorted(second_epoch.pos) == list(range(len(second_epoch)))
        assert (batches.batch_no == batches.pos // 16).all()
        assert (
            batches.batch_size
            == batches.groupby(["epoch", "batch_no"]).pos.transform("size")
        ).all()
        assert_uncorrelated(first_epoch.pos, second_epoch.pos)

    def test_random_folds_have_exact_sizes(self, spark, medium_dir):
        folds = to_sorted_pandas(splits.kfold_assign(spark, medium_dir), "specimen_id")
        assert folds.groupby("fold").size().tolist() == [
            len(chunk) for chunk in np.array_split(folds.index, 5)
        ]
        assert_uncorrelated(folds.fold, folds.index)

    @given(
        st.lists(st.integers(0, 10**12), min_size=1, max_size=10), st.fractions(0, 1)
    )
    def test_quotas_are_exact_and_proportional(self, sizes, fraction):
        total = math.ceil(fraction * sum(sizes))
        quotas = splits.allocate_proportional_quotas(total, sizes)
        assert sum(quotas) == total
        assert all(
            abs(quota * sum(sizes) - total * size) < max(sum(sizes), 1)
            for quota, size in zip(quotas, sizes)
        )

    def test_stratified_split_meets_quotas(self, spark, make_tables):
        cases = [
            {"case_id": n, "diagnosis": label}
            for n, label in enumerate(["B"] * 357 + ["M"] * 212 + ["m", None])
        ]
        split = splits.stratified_split(
            spark, make_tables(tumour_cases=cases)
        ).collect()
        assert Counter(row[1:] for row in split) == {
            ("B", 72, 57, "test"): 72,
            ("B", 72, 57, "valid"): 57,
            ("B", 72, 57, "train"): 228,
            ("M", 42, 34, "test"): 42,
            ("M", 42, 34, "valid"): 34,
            ("M", 42, 34, "train"): 136,
        }


class TestImages:
    def test_random_hflip_is_unbiased_and_reverses_each_pixel_row(
        self, spark, medium_dir
    ):
        source_pixels = (
            read_table(medium_dir, "garment_images").set_index("image_id").pixels
        )
        augmented = to_sorted_pandas(images.random_hflip(spark, medium_dir), "image_id")
        for row in augmented.itertuples():
            original = source_pixels[row.image_id].reshape(28, 28)
            assert np.array_equal(
                row.pixels.reshape(28, 28),
                original[:, ::-1] if row.flipped else original,
            )
            assert row.pixel_sum == original.sum()
        flips = augmented.pivot(index="image_id", columns="epoch", values="flipped")
        for outcomes in (flips[1], flips[2], flips[1] != flips[2]):
            assert abs(outcomes.sum() - len(outcomes) / 2) <= 3 * math.sqrt(
                len(outcomes)
            )

    @pytest.mark.parametrize("tables", ["messy_dir", "medium_dir"])
    def test_review_sample_has_true_and_predicted_class_names(
        self, spark, request, tables
    ):
        data_dir = request.getfixturevalue(tables)
        scored = to_sorted_pandas(images.argmax_predict(spark, data_dir)).merge(
            read_table(data_dir, "garment_labels")
        )
        scored = scored[
            (scored.image_set == "test") & scored.class_id.between(0, 9)
        ].set_index("image_id")
        sample = to_sorted_pandas(images.sample_for_review(spark, data_dir), "slot")
        assert sample.slot.tolist() == list(range(1, min(len(scored), 16) + 1))
        assert sample.image_id.is_unique and set(sample.n_candidates) == {len(scored)}
        assert sample.true_name.tolist() == [
            GARMENT_NAMES[i] for i in scored.class_id[sample.image_id]
        ]
        assert sample.predicted_name.tolist() == [
            GARMENT_NAMES[i] for i in scored.predicted_class[sample.image_id]
        ]

    def test_argmax_breaks_ties_by_lowest_class_id(self, spark, make_tables):
        pixels = [n % 251 for n in range(784)]
        data_dir = make_tables(
            garment_images=[
                {"image_id": n, "image_set": "train", "pixels": pixels}
                for n in (3, 7, 9)
            ],
            garment_labels=[{"image_id": n, "class_id": n} for n in (3, 7, 9)],
        )
        assert {
            row.predicted_class
            for row in images.argmax_predict(spark, data_dir).collect()
        } == {3}

    def test_writes_only_valid_image_label_pairs(self, spark, messy_dir, tmp_path):
        report = to_sorted_pandas(
            images.align_by_row_id(spark, messy_dir, str(tmp_path)), "image_id"
        )
        stored = pd.read_parquet(tmp_path / "labeled_pictures")
        assert (
            sorted(stored.image_id) == report.image_id[report.status == "ok"].tolist()
        )
        assert set(stored.pixels.map(len)) == {784}


def test_races_with_same_code_remain_distinct(spark, make_tables, tmp_path):
    data_dir = make_tables(
        risk_screenings=[
            {"screening_id": n, "race": race} for n, race in enumerate("ABCC")
        ]
    )
    encoded = spark.createDataFrame(
        [(0, 1), (1, 1), (9, 1)], "screening_id bigint, race_code bigint"
    )
    enriched = evaluation.attach_group_attribute(
        spark, data_dir, encoded, str(tmp_path)
    )
    assert sorted(enriched.collect()) == [(0, 1, "A"), (1, 1, "B"), (9, 1, None)]
    assert pd.read_parquet(tmp_path / "absent_races").values.tolist() == [["C", 2]]


def test_every_flare_yields_a_sample_or_an_exclusion_reason(
    spark, medium_dir, tmp_path
):
    samples = to_sorted_pandas(
        time_windows.flare_sample_build(spark, medium_dir, str(tmp_path))
    )
    excluded = pd.read_parquet(tmp_path / "left_out_flares")
    flare_ids = set(read_table(medium_dir, "flare_events").flare_id)
    assert sorted([*samples.flare_id, *excluded.flare_id]) == sorted(flare_ids)
    assert set(excluded.reason) == {
        "no_region",
        "bad_magnitude",
        "no_earlier_reading",
        "no_reading_in_window",
    }


def test_fitted_scaler_and_vocabulary_apply_to_new_data(spark):
    schema = "id int, size int, weight double, colour string"
    train_df = spark.createDataFrame([(1, 1, 5.0, "red"), (2, 3, 5.0, "blue")], schema)
    test_df = spark.createDataFrame(
        [(3, 6, 9.0, "red"), (4, None, 5.0, "green")], schema
    )
    scaler = features.fit_z_scaler(train_df, ["size", "weight"])
    scaled = features.apply_z_scaler(test_df, scaler, "id", ["size", "weight"])
    assert sorted(scaled.collect()) == [(3, [4, 0]), (4, [None, 0])]
    encoded = features.apply_vocabulary(
        test_df, features.fit_vocabulary(train_df, ["colour"]), "id", ["colour"]
    )
    assert sorted(encoded.collect()) == [(3, 2, [1], ["colour_red"]), (4, 2, [], [])]
