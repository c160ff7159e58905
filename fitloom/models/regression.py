"""Least-squares and gradient-descent regression.

The row count, means and covariances are sufficient statistics for squared error. Spark computes them in one scan,
per fold where applicable. Every fit, gradient step and validation error is then derived from matrices sized by the
number of columns, so ten thousand steps or seventy cross-validated models need no additional scans.

Throughout this module, the target is the last column of the moments and the intercept is the first coefficient.
"""

import math
from collections.abc import Sequence
from functools import reduce
from operator import add

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fitloom.functions.linalg import Moments, collect_moments
from fitloom.functions.partitioning import (
    contiguous_fold_id,
    is_in_last_percent,
    add_sorted_positions,
)
from fitloom.functions.rules import all_finite
from fitloom.tables import AGE_PREDICTORS, SPECIMEN_MEASURES

N_FOLDS = 5
CURVE_POINTS = 50
# Features are treated as collinear if their correlation matrix has an eigenvalue below this threshold.
MIN_EIGENVALUE = 1e-10
# Hyperparameter settings to evaluate, as (learning rate, step count) pairs. Reports number them from 1.
AGE_SETTINGS = [
    (0.1, 10),
    (0.01, 5),
    (0.01, 10),
    (0.01, 100),
    (0.0001, 10),
    (0.0001, 1000),
    (0.001, 10_000),
]
HAPPINESS_SETTINGS = [
    (0.1, 10),
    (0.01, 5),
    (0.01, 10),
    (0.01, 100),
    (0.0001, 10),
    (0.0001, 100_000),
    (1.0, 100),
]
QUADRATIC_TERMS = [*AGE_PREDICTORS, *(f"{name}_sq" for name in AGE_PREDICTORS)]
# Column indices into [*QUADRATIC_TERMS, "rings"] for each polynomial degree of the age model.
DEGREE_COLUMNS = {
    degree: [*range(degree * len(AGE_PREDICTORS)), len(QUADRATIC_TERMS)]
    for degree in (0, 1, 2)
}


def least_squares(moments: Moments) -> np.ndarray | None:
    """Return the standardized least-squares coefficients, or None if they are not unique or the moments overflow."""
    feature_corr = moments.correlation[:-1, :-1]
    target_corr = moments.correlation[:-1, -1]
    if moments.n_rows <= len(target_corr) or not np.isfinite(moments.covariance).all():
        return None
    if np.any(np.linalg.eigvalsh(feature_corr) < MIN_EIGENVALUE):
        return None
    return np.append(0.0, np.linalg.solve(feature_corr, target_corr))


def gradient_descent(
    moments: Moments, start: np.ndarray, rate: float, n_steps: int
) -> np.ndarray:
    """Return the standardized coefficients after ``n_steps`` of full-batch gradient descent on the MSE.

    The gradient is 2 * (R w - r), where R is the feature correlation matrix and r the feature-target correlations.
    Every step therefore applies the same affine map, so all steps can be computed as one matrix power.
    """
    size = len(start)
    half_gradient = np.zeros((size + 1, size + 1))
    half_gradient[0, 0] = 1
    half_gradient[1:size, 1:size] = moments.correlation[:-1, :-1]
    half_gradient[1:size, size] = -moments.correlation[:-1, -1]
    update_matrix = np.eye(size + 1) - 2 * rate * half_gradient
    return (np.linalg.matrix_power(update_matrix, n_steps) @ np.append(start, 1))[:size]


def to_raw_units(coefficients: np.ndarray, moments: Moments) -> np.ndarray:
    """Convert standardized coefficients to the raw feature and target units. Constant features get a slope of 0."""
    *feature_stds, target_std = moments.deviations
    scales = [target_std / std if std else 0.0 for std in feature_stds]
    slopes = coefficients[1:] * scales
    intercept = (
        moments.means[-1] + target_std * coefficients[0] - slopes @ moments.means[:-1]
    )
    return np.append(intercept, slopes)


def mean_squared_error(coefficients: np.ndarray, moments: Moments) -> float:
    """Compute the MSE of a raw-unit model from ``moments``, as the squared mean plus the variance of its residuals."""
    residual_weights = np.append(coefficients[1:], -1)
    variance = max(residual_weights @ moments.covariance @ residual_weights, 0)
    return float((coefficients[0] + residual_weights @ moments.means) ** 2 + variance)


def cross_validate(
    folds: list[Moments], initial_coefs: np.ndarray, rate: float, n_steps: int
) -> tuple[list[np.ndarray], list[float]]:
    """Cross-validate gradient descent and return the raw-unit model and validation RMSE for each fold.

    Each model is initialized from its row of ``initial_coefs`` and standardized using only its training folds.
    """
    models, rmses = [], []
    for fold, validation in enumerate(folds):
        train = reduce(add, folds[:fold] + folds[fold + 1 :])
        models.append(
            to_raw_units(
                gradient_descent(train, initial_coefs[fold], rate, n_steps), train
            )
        )
        rmses.append(math.sqrt(mean_squared_error(models[fold], validation)))
    return models, rmses


def line_fit_aggregates(x: str, y: str) -> list[Column]:
    """Build the ``n_rows``, ``slope`` and ``intercept`` aggregates of an OLS line. The fit is null if x is constant.

    Constant columns are detected by comparing min and max, because rounding can leave their variance just above 0.
    """
    slope = (
        F.when(F.min(x) == F.max(x), None)
        .when(F.min(y) == F.max(y), 0.0)
        .otherwise(F.regr_slope(y, x))
    )
    return [
        F.count("*").alias("n_rows"),
        slope.alias("slope"),
        (F.avg(y) - slope * F.avg(x)).alias("intercept"),
    ]


def read_coefficients(model: DataFrame, terms: Sequence[str]) -> list[float]:
    """Collect the coefficients from a two-column (term, coefficient) table, in the order of ``terms``.

    Omitted terms default to 0. Unknown or duplicate terms and null or non-finite values raise ``ValueError``, since
    they would silently produce incorrect predictions.
    """
    rows = model.limit(len(terms) + 1).collect()
    coef_by_term = dict(rows)
    if len(coef_by_term) < len(rows) or not set(coef_by_term) <= set(terms):
        raise ValueError(
            f"A model needs at most one row for each of these terms, and no others: {', '.join(terms)}"
        )
    if not all(
        value is not None and math.isfinite(value) for value in coef_by_term.values()
    ):
        raise ValueError("Every coefficient of a model must be a finite number.")
    return [float(coef_by_term.get(term, 0)) for term in terms]


def fit_least_squares(df: DataFrame, features: Sequence[str], target: str) -> DataFrame:
    """Regress ``target`` on ``features``, using the rows where all are finite. Return one row per ``term``.

    ``coef_raw`` and the standardized ``coef_z`` are null if the design matrix is ``singular`` or the target constant.
    """
    columns = [*features, target]
    (moments,) = collect_moments(df.filter(all_finite(columns)), columns)
    coef_z = least_squares(moments)
    terms = ["intercept", *features]
    if coef_z is None or moments.deviations[-1] == 0:
        rows = [(term, None, None, moments.n_rows, True) for term in terms]
    else:
        estimates = zip(terms, to_raw_units(coef_z, moments).tolist(), coef_z.tolist())
        rows = [(*estimate, moments.n_rows, False) for estimate in estimates]
    schema = (
        "term string, coef_raw double, coef_z double, n_rows bigint, singular boolean"
    )
    return df.sparkSession.createDataFrame(rows, schema)


def linear_prediction(model: DataFrame, features: Sequence[str]) -> Column:
    """Build a prediction column from a table of ``term`` and ``coef_raw``; null if any feature is not finite."""
    intercept, *slopes = read_coefficients(
        model.select("term", "coef_raw"), ["intercept", *features]
    )
    terms = (slope * F.col(name) for name, slope in zip(features, slopes))
    return F.when(all_finite(features), sum(terms, F.lit(intercept)))


def compute_regression_metrics(
    df: DataFrame, truth: str, predicted: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``n_rows``, ``mse`` and ``rmse`` per ``by`` group, using rows with a finite target and prediction."""
    squared_error = F.when(
        all_finite([truth, predicted]),
        F.pow(F.col(predicted).cast("double") - F.col(truth), 2),
    )
    metrics = df.groupBy(*by).agg(
        F.count(squared_error).alias("n_rows"), F.avg(squared_error).alias("mse")
    )
    return metrics.withColumn("rmse", F.sqrt("mse"))


def ols_fit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Regress age on all seven measures, in raw and standardized units. A singular design gives null coefficients."""
    specimens = spark.read.parquet(f"{data_dir}/abalones.parquet")

    model = fit_least_squares(specimens, SPECIMEN_MEASURES, "rings")

    if output_dir:
        model.write.parquet(f"{output_dir}/age_model")
    return model


def ols_fit_by_group(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Regress happiness on GDP for each territory in a single aggregation."""
    country_years = spark.read.parquet(f"{data_dir}/country_years.parquet")

    territory_fits = (
        country_years.filter(all_finite(["gdp_per_capita", "ladder_score"]))
        .groupBy("entity")
        .agg(*line_fit_aggregates("gdp_per_capita", "ladder_score"))
    )

    if output_dir:
        territory_fits.write.parquet(f"{output_dir}/territory_lines")
    return territory_fits


def gd_sweep(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare each gradient-descent setting with the OLS fit of happiness on GDP, per year.

    This shows whether a single setting is safe for all years. With one standardized feature and zero initialization,
    the slope after t steps is r * (1 - (1 - 2 * rate)^t), where r is the correlation, so no iteration is needed.
    """
    country_years = spark.read.parquet(f"{data_dir}/country_years.parquet")

    x, y = "gdp_per_capita", "ladder_score"
    yearly_stats = (
        country_years.filter(all_finite([x, y]))
        .groupBy("survey_year")
        .agg(
            F.count("*").alias("n_rows"),
            ((F.min(x) < F.max(x)) & (F.min(y) < F.max(y))).alias("varies"),
            F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y)).alias(
                "ols_slope"
            ),
        )
        .filter(F.col("varies"))
    )
    rates, step_counts = map(list, zip(*HAPPINESS_SETTINGS))
    settings = F.arrays_zip(
        F.sequence(F.lit(1), F.lit(len(rates))), F.lit(rates), F.lit(step_counts)
    )
    ols_slope = F.col("ols_slope")
    slope = F.col("slope")
    rank_window = Window.partitionBy("survey_year").orderBy(
        F.round("mse", 12), "setting"
    )
    sweep = (
        yearly_stats.select(
            "*", F.inline(settings).alias("setting", "learning_rate", "n_steps")
        )
        .withColumn(
            "slope", ols_slope * (1 - F.pow(1 - 2 * F.col("learning_rate"), "n_steps"))
        )
        .withColumn("mse", 1 - ols_slope**2 + (slope - ols_slope) ** 2)
        .withColumn("is_best", F.row_number().over(rank_window) == 1)
        .select(
            "survey_year",
            "setting",
            "learning_rate",
            "n_steps",
            "n_rows",
            "slope",
            "ols_slope",
            "mse",
            "is_best",
        )
    )

    if output_dir:
        sweep.write.parquet(f"{output_dir}/yearly_sweep")
    return sweep


def gd_linear_fit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rate: float = 0.001,
    report_steps: Sequence[int] = (10, 100, 1000, 10_000),
) -> DataFrame:
    """Fit the quadratic age model by gradient descent from zero; report coefficients and RMSE at ``report_steps``."""
    specimens = spark.read.parquet(f"{data_dir}/abalones.parquet")

    design_df = specimens.filter(all_finite([*SPECIMEN_MEASURES, "rings"]))
    design_df = design_df.withColumns(
        {f"{name}_sq": F.pow(name, 2) for name in AGE_PREDICTORS}
    )
    (moments,) = collect_moments(design_df, [*QUADRATIC_TERMS, "rings"])

    terms = ["intercept", *QUADRATIC_TERMS]
    rows = []
    if moments.n_rows > 0:
        for n_steps in report_steps:
            model = to_raw_units(
                gradient_descent(moments, np.zeros(len(terms)), rate, n_steps), moments
            )
            rmse = math.sqrt(mean_squared_error(model, moments))
            rows += [
                (n_steps, term, coefficient, rmse)
                for term, coefficient in zip(terms, model.tolist())
            ]
    history = spark.createDataFrame(
        rows, "step_no int, term string, coef_raw double, rmse double"
    )

    if output_dir:
        history.write.parquet(f"{output_dir}/descent_path")
    return history


def linear_predict(
    spark: SparkSession, data_dir: str, model: DataFrame, output_dir: str | None = None
) -> DataFrame:
    """Predict each specimen's age using a ``model`` table of ``term`` and ``coef_raw``, as returned by ``ols_fit``.

    Specimens with a null or non-finite measure are retained with a null prediction.
    """
    specimens = spark.read.parquet(f"{data_dir}/abalones.parquet")

    predicted_age = linear_prediction(model, SPECIMEN_MEASURES)
    predictions = specimens.select(
        "specimen_id", "rings", predicted_age.alias("predicted_rings")
    )

    if output_dir:
        predictions.write.parquet(f"{output_dir}/age_predictions")
    return predictions


def regression_error(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute train and test error for the constant, linear and quadratic age models; hold out the last 20% by id."""
    specimens = spark.read.parquet(f"{data_dir}/abalones.parquet")

    design_df = add_sorted_positions(
        specimens.filter(all_finite([*SPECIMEN_MEASURES, "rings"])), ["specimen_id"]
    )
    design_df = design_df.withColumns(
        {f"{name}_sq": F.pow(name, 2) for name in AGE_PREDICTORS}
    )
    train, test = collect_moments(
        design_df, [*QUADRATIC_TERMS, "rings"], part=is_in_last_percent(20), n_parts=2
    )

    rows = []
    for degree, columns in DEGREE_COLUMNS.items():
        coef_z = least_squares(train.select(columns))
        for split_name, split in (("train", train), ("test", test)):
            if coef_z is None or not split.n_rows:
                rows.append((degree, split_name, split.n_rows, None, None))
            else:
                mse = mean_squared_error(
                    to_raw_units(coef_z, train.select(columns)), split.select(columns)
                )
                rows.append((degree, split_name, split.n_rows, mse, math.sqrt(mse)))
    metrics = spark.createDataFrame(
        rows, "degree int, split_name string, n_rows bigint, mse double, rmse double"
    )

    if output_dir:
        metrics.write.parquet(f"{output_dir}/regression_errors")
    return metrics


def cross_validate_regression(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cross-validate linear and quadratic age models with each gradient-descent setting, and flag the best.

    Folds are contiguous by id. Selection uses the lowest mean RMSE, so that no single fold determines the result.
    """
    specimens = spark.read.parquet(f"{data_dir}/abalones.parquet")

    design_df = add_sorted_positions(
        specimens.filter(all_finite([*SPECIMEN_MEASURES, "rings"])), ["specimen_id"]
    )
    design_df = design_df.withColumns(
        {f"{name}_sq": F.pow(name, 2) for name in AGE_PREDICTORS}
    )
    folds = collect_moments(
        design_df,
        [*QUADRATIC_TERMS, "rings"],
        part=contiguous_fold_id(N_FOLDS),
        n_parts=N_FOLDS,
    )

    fold_rmses = {}
    if all(fold.n_rows > 0 for fold in folds):
        for degree in (1, 2):
            degree_folds = [fold.select(DEGREE_COLUMNS[degree]) for fold in folds]
            initial_coefs = np.zeros((N_FOLDS, len(DEGREE_COLUMNS[degree])))
            for setting, (rate, n_steps) in enumerate(AGE_SETTINGS, start=1):
                _, fold_rmses[degree, setting] = cross_validate(
                    degree_folds, initial_coefs, rate, n_steps
                )

    means = {candidate: sum(rmses) / N_FOLDS for candidate, rmses in fold_rmses.items()}
    best = min(
        (candidate for candidate in means if math.isfinite(means[candidate])),
        key=means.get,
        default=None,
    )
    scores = spark.createDataFrame(
        [
            (
                *candidate,
                fold,
                folds[fold].n_rows,
                rmse,
                means[candidate],
                candidate == best,
            )
            for candidate, rmses in fold_rmses.items()
            for fold, rmse in enumerate(rmses)
        ],
        "degree int, setting int, fold int, n_valid bigint, rmse double, mean_rmse double, is_best boolean",
    )

    if output_dir:
        scores.write.parquet(f"{output_dir}/regression_scores")
    return scores


def feature_response_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute observed mean age and the fitted quadratic curve at 50 points from 0 to each predictor's maximum.

    The result feeds a scatter plot with a fitted curve, and stays small enough to plot regardless of the number of
    specimens. The curve holds the other predictors at 0, and is null if the fit is not unique.
    """
    specimens = spark.read.parquet(f"{data_dir}/abalones.parquet")

    valid_df = specimens.filter(all_finite([*SPECIMEN_MEASURES, "rings"]))
    design_df = valid_df.withColumns(
        {f"{name}_sq": F.pow(name, 2) for name in AGE_PREDICTORS}
    )
    (moments,) = collect_moments(design_df, [*QUADRATIC_TERMS, "rings"])
    coef_z = least_squares(moments)
    coef_raw = F.lit(None if coef_z is None else to_raw_units(coef_z, moments)).cast(
        "array<double>"
    )

    last_idx = CURVE_POINTS - 1
    feature_idx = F.col("place")
    feature_max = F.lit(list(valid_df.agg(*map(F.max, AGE_PREDICTORS)).first())).cast(
        "array<double>"
    )[feature_idx]
    nearest_point = F.floor(
        F.greatest(
            F.try_divide(last_idx * F.col("value"), feature_max) + 0.5 + 1e-9, F.lit(0)
        )
    )
    observed_means = (
        valid_df.select(
            "rings", F.posexplode(F.array(*AGE_PREDICTORS)).alias("place", "value")
        )
        .groupBy("place", nearest_point.alias("point_no"))
        .agg(F.count("*").alias("n_rows"), F.avg("rings").alias("mean_rings"))
    )
    grid_points = (
        spark.tvf.posexplode(F.lit(AGE_PREDICTORS))
        .toDF("place", "measure")
        .filter(feature_max > 0)
        .withColumn("point_no", F.explode(F.sequence(F.lit(0), F.lit(last_idx))))
    )
    x = F.col("point_no") * feature_max / last_idx
    curve = (
        coef_raw[0]
        + coef_raw[1 + feature_idx] * x
        + coef_raw[1 + len(AGE_PREDICTORS) + feature_idx] * x**2
    )
    responses = grid_points.join(observed_means, ["place", "point_no"], "left").select(
        "measure",
        "point_no",
        x.alias("x_value"),
        F.coalesce("n_rows", F.lit(0)).alias("n_rows"),
        "mean_rings",
        curve.alias("fitted_rings"),
    )

    if output_dir:
        responses.write.parquet(f"{output_dir}/feature_responses")
    return responses
