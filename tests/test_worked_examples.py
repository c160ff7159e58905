"""Tests on small synthetic tables, with expected results calculated by hand from each job's specification."""

from datetime import datetime
from math import exp, inf, log, nan

import pytest

from fitloom.models import regression
from fitloom.operators import cleaning, evaluation, features, images, profiling, splits
from fitloom.tables import SPECIMEN_MEASURES, TUMOUR_FEATURES


def table(columns, *rows):
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def collect_by_key(df, n_keys=1):
    rows = df.collect()
    rows_by_key = {
        row[0] if n_keys == 1 else row[:n_keys]: row[n_keys:] for row in rows
    }
    assert len(rows_by_key) == len(rows)
    return rows_by_key


class TestCountryYears:
    @pytest.fixture
    def folder(self, make_tables):
        return make_tables(
            country_years=table(
                "entity survey_year ladder_score gdp_per_capita",
                ("line", 2017, 3.0, 10.0),
                ("line", 2018, 5.0, 20.0),
                ("line", 2018, 5.0, 20.0),
                ("flat", 2018, 4.5, 1.0),
                ("flat", 2019, 4.5, 2.0),
                ("Line", 2018, 6.0, None),
                ("Line", 2019, 6.0, 7.0),
                ("unknown", 2018, nan, 1.0),
            )
        )

    def test_filter_excludes_threshold_value_and_nan(self, spark, folder):
        assert sorted(
            row.entity for row in cleaning.filter_rows(spark, folder).collect()
        ) == ["Line", "line", "line"]

    def test_drops_only_rows_missing_required_values(self, spark, folder):
        valid_rows = cleaning.drop_null_rows(spark, folder).collect()
        assert sorted(row.gdp_per_capita for row in valid_rows) == [1, 2, 7, 10, 20, 20]

    def test_fits_ols_per_entity(self, spark, folder):
        assert collect_by_key(regression.ols_fit_by_group(spark, folder)) == {
            "line": pytest.approx((3, 0.2, 1)),
            "flat": (2, 0, 4.5),
            "Line": (1, None, None),
        }


class TestScreenings:
    @pytest.fixture
    def folder(self, make_tables):
        return make_tables(
            risk_screenings=table(
                "screening_id race sex is_recid score_text v_score_text decile_score",
                (1, "a", "f", 1, "High", "Low", 9),
                (2, "b", "f", 1, "High", "High", 8),
                (3, "b", None, 1, "Medium", None, 5),
                (4, "b", None, 0, "High", "high", 8),
                (5, "c", None, 1, "Low", "Medium", 1),
                (6, "c", None, -1, "High", "High", 10),
                (7, None, None, 0, "Low ", "Low", -1),
            ),
            tumour_cases=table(
                "case_id diagnosis", (1, "M"), (2, "B"), (3, "m"), (4, "B"), (5, None)
            ),
            garment_labels=table("image_id class_id", (1, 9), (2, 255)),
            flare_samples=[],
        )

    def test_numeric_columns_are_selected_by_name(self, spark, folder):
        selected = cleaning.select_columns(
            spark, folder, without=["score", "count", "day"]
        )
        assert (
            selected.columns == ["screening_id", "age", "is_recid", "num_r_cases"]
            and selected.count() == 7
        )

    def test_maps_labels_and_retains_unmapped_rows(self, spark, folder):
        actual = collect_by_key(features.map_labels(spark, folder), 2)
        assert [actual["tumour_cases", i][1:] for i in (1, 2, 3)] == [
            (1, "malignant"),
            (-1, "benign"),
            (None, None),
        ]
        assert [actual["risk_screenings", i][1] for i in (1, 3, 5, 7)] == [
            1,
            0,
            0,
            None,
        ]
        assert [actual["garment_labels", i] for i in (1, 2)] == [
            ("9", 9, "Ankle Boot"),
            ("255", None, None),
        ]

    def test_one_hot_indices_are_ordered_by_column_and_value(self, spark, folder):
        actual = collect_by_key(features.one_hot_encode(spark, folder))
        assert [actual[i] for i in (2, 5, 7)] == [
            (4, [0, 2], ["sex_f", "race_b"]),
            (4, [3], ["race_c"]),
            (4, [], []),
        ]

    def test_flags_first_minority_class_on_tie(self, spark, folder):
        actual = collect_by_key(profiling.class_distribution(spark, folder), 2)
        assert [actual["tumour_cases", name] for name in "BMm"] == [
            (2, 0.5, False),
            (1, 0.25, True),
            (1, 0.25, False),
        ]
        assert actual["garment_labels", "255"] == (1, 0.5, True) and len(actual) == 8

    def test_confusion_matrix_includes_zero_count_cells(self, spark, folder):
        cells = sorted(evaluation.confusion_matrix(spark, folder).collect())
        assert [cell.n_rows for cell in cells] == [0, 1, 2, 2, 1, 0, 2, 1]

    def test_decile_threshold_is_inclusive(self, spark, folder):
        actual = collect_by_key(evaluation.classification_metrics(spark, folder))
        assert actual[1] == (5, 5, 0.8, 0.8, 1) and actual[8] == (5, 3, 0.4, 2 / 3, 0.5)
        assert actual[9] == (5, 1, 0.4, 1, 0.25) and actual[11] == (5, 0, 0.2, 0, 0)

    def test_error_rates_by_group(self, spark, folder):
        assert collect_by_key(evaluation.group_error_rates(spark, folder), 2) == {
            ("race", "a"): (1, 0, 0, 0, 1, 0),
            ("race", "b"): (1, 1, 1, 0, 0.5, 1),
            ("race", "c"): (0, 0, 1, 0, 0, 0),
            ("sex", "f"): (2, 0, 0, 0, 1, 0),
        }

    def test_equalized_odds_gaps_use_unweighted_mean(self, spark, folder):
        assert collect_by_key(evaluation.equalized_odds(spark, folder)) == {
            "a": pytest.approx((1, 1, 0, 0.5, 1 / 3, 0.5, 2 / 3)),
            "b": pytest.approx((3, 0.5, 1, 0, 2 / 3, 0.5, 2 / 3)),
            "c": pytest.approx((1, 0, 0, 0.5, 1 / 3, 0.5, 2 / 3)),
        }


def test_evaluate_predictions_accepts_zero_or_minus_one_as_negative_label(spark):
    rows = [
        (1, 1, "x"),
        (2, -1, "x"),
        (3, 1, "x"),
        (4, 0, "y"),
        (5, None, "y"),
        (6, 1, "y"),
        (7, 1, "z"),
    ]
    predictions = spark.createDataFrame(rows, "id int, guess int, site string")
    labels = spark.createDataFrame(
        [(1, 1), (2, 1), (3, 0), (4, -1), (5, 1), (6, 1)], "id int, outcome int"
    )
    report = evaluation.evaluate_predictions(
        spark, predictions, None, "outcome", "guess", "site", labels, "id"
    )
    assert collect_by_key(report.drop("model")) == {
        "x": pytest.approx((0, 1, 1, 1, 0, 1 / 3, 0.5, 0.5, 1, -0.5, 0, 2 / 3)),
        "y": pytest.approx((1, 1, 0, 0, 1, 1, 1, 1, 0, 1, 0.5, 1 / 3)),
        "z": pytest.approx((1, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0.5, 1 / 3)),
    }


class TestFlareSamples:
    @pytest.fixture
    def folder(self, make_tables):
        defaults = {
            "dataset": "a",
            "sample_class": "neg",
            "peak_time": datetime(2012, 12, 31, 23, 59),
        }
        samples = [
            defaults | {"sample_id": i, "historical": [float(i == 0)]}
            for i in range(10)
        ]
        arrays = {
            "main_timechange": list(range(90)),
            "historical": [90],
            "maxmin": list(range(91, 109)),
        }
        samples += [
            defaults | {"sample_id": 10 + i, "dataset": "b", "historical": [nan]}
            for i in range(3)
        ]
        samples.append(
            defaults | arrays | {"sample_id": 13, "dataset": "b", "sample_class": "pos"}
        )
        order = table(
            "seq sample_id",
            (90, 1),
            (-4, 5),
            (7, 13),
            (8, 99),
            (10, 5),
            (11, 2),
            (12, 3),
            (13, 4),
        )
        return make_tables(flare_samples=samples, flare_order=order)

    def test_true_skill_statistic_subtracts_false_positive_rate(self, spark, folder):
        actual = collect_by_key(evaluation.true_skill_statistic(spark, folder), 2)
        assert actual == {("a", 2012): (0, 1, 0, 9, -0.1), ("b", 2012): (1, 0, 0, 0, 1)}

    def test_classes_have_equal_total_weight(self, spark, folder):
        weights = [
            row.weight
            for row in sorted(splits.balanced_class_weights(spark, folder).collect())
        ]
        assert weights == pytest.approx([1] * 10 + [2 / 3] * 3 + [2])

    def test_feature_subsets_are_ordered_by_size_then_blocks(self, spark, folder):
        actual = collect_by_key(features.slice_feature_blocks(spark, folder), 2)
        assert (
            len(actual) == 15
            and actual[13, 3] == ("FS-III", [90])
            and actual[13, 15][1] == list(range(109))
        )
        assert actual[13, 7] == ("FS-I, FS-IV", [*range(18), *range(91, 109)])

    def test_gather_by_order_allows_repeated_and_skipped_samples(self, spark, folder):
        gathered = sorted(
            splits.gather_by_order(spark, folder)
            .select("dataset", "pos", "sample_id")
            .collect()
        )
        assert [row[1:] for row in gathered] == [
            *enumerate([5, 5, 2, 3, 4, 1]),
            (0, 13),
        ]

    def test_holdout_size_is_rounded_up(self, spark, folder):
        actual = collect_by_key(splits.ordered_holdout_split(spark, folder))
        assert {seq for seq, row in actual.items() if row[-1] == "test"} == {
            13,
            90,
            7,
        } and len(actual) == 7


class TestMeasurements:
    @pytest.fixture
    def folder(self, make_tables):
        measures = dict(zip(SPECIMEN_MEASURES, range(2, 9)))
        base_case = dict(zip(TUMOUR_FEATURES, range(30))) | {"diagnosis": "B"}
        overrides = table(
            "case_id radius_mean texture_mean",
            (1, 1, 1),
            (2, 2, 3),
            (3, 3, 2),
            (4, inf, 9),
        )
        return make_tables(
            abalones=[
                measures | {"specimen_id": i, "rings": n}
                for i, n in enumerate([0, 2, 3, 60, None])
            ],
            tumour_cases=[base_case | override for override in overrides],
            region_readings=[
                {"usflux": value} for value in (1, 1, 5, 5, None, nan, -inf)
            ],
        )

    def test_appends_squared_features_except_diameter(self, spark, folder):
        actual = collect_by_key(features.power_features(spark, folder))
        assert len(actual) == 4 and actual[3] == (
            60,
            [1, 2, 4, 5, 6, 7, 8, 4, 16, 25, 36, 49, 64],
        )

    def test_histogram_bins_are_right_open_except_last(self, spark, folder):
        actual = collect_by_key(profiling.histogram(spark, folder), 2)
        assert [actual["rings", i] for i in (0, 1, 2, 29)] == [
            (0, 2, 1),
            (2, 4, 2),
            (4, 6, 0),
            (58, 60, 1),
        ]
        assert len(actual) == 240 and actual["height", 15] == pytest.approx(
            (4, 4 + 1 / 30, 4)
        )

    def test_nonfinite_feature_becomes_null_element(self, spark, folder):
        actual = collect_by_key(features.assemble_features(spark, folder))
        assert actual[2] == (-1, [2, 3, *range(2, 30), 1], True) and actual[4] == (
            -1,
            [None, 9, *range(2, 30), 1],
            False,
        )

    def test_correlation_uses_pairwise_complete_observations(self, spark, folder):
        actual = collect_by_key(profiling.correlation_matrix(spark, folder), 2)
        assert (
            actual["radius_mean", "texture_mean"]
            == actual["texture_mean", "radius_mean"]
            == pytest.approx((3, 0.5))
        )
        assert actual["texture_mean", "texture_mean"] == (4, 1) and actual[
            "texture_mean", "area_se"
        ] == (4, None)

    def test_missing_and_infinite_values_are_counted_separately(self, spark, folder):
        actual = collect_by_key(profiling.column_profile(spark, folder))
        assert actual["usflux"] == (4, 2, 1, 3, 2, 1, 5) and actual["totpot"] == (
            0,
            7,
            0,
            None,
            None,
            None,
            None,
        )


class TestPictures:
    @pytest.fixture
    def folder(self, make_tables):
        image_specs = [
            (1, "train", [255, 0]),
            (2, "train", [0, 255]),
            (3, "train", [51, 102]),
            (4, "test", [255, 0]),
        ]
        image_rows = [
            (image_id, image_set, prefix + [0] * 782)
            for image_id, image_set, prefix in image_specs
        ]
        return make_tables(
            garment_images=table(
                "image_id image_set pixels",
                *image_rows,
                (5, "other", [9] * 784),
                (6, "test", [1])
            ),
            garment_labels=table("image_id class_id", (1, 0), (2, 1), (4, 1), (5, 7)),
        )

    def test_minmax_scales_each_image_independently(self, spark, folder):
        actual = collect_by_key(images.normalize_images(spark, folder))
        assert (
            actual[3] == (0, 102, [0.5, 1] + [0] * 782)
            and actual[5] == (9, 9, [0] * 784)
            and 6 not in actual
        )

    def test_minmax_scales_each_pixel_position_per_image_set(self, spark, folder):
        actual = collect_by_key(images.normalize_pixel_positions(spark, folder))
        assert actual[3][1] == pytest.approx([0.2, 0.4] + [0] * 782) and actual[4] == (
            "test",
            [0] * 784,
        )

    def test_cross_entropy_with_unit_logit_margin(self, spark, folder):
        correct = pytest.approx((1, log(1 + exp(-1)), 1))
        incorrect = pytest.approx((1, log(1 + exp(1)), 0))
        actual = collect_by_key(images.cross_entropy_loss(spark, folder), 2)
        assert actual == {
            ("train", 0): correct,
            ("train", 1): correct,
            ("test", 1): incorrect,
        }
