"""End-to-end regression jobs for GDP versus happiness and for abalone age.

Each job reads its Parquet table or, given ``csv_path``, CSV files whose header names the table's columns.
Numbers that cannot be parsed are read as null.
"""

import math
from functools import reduce
from operator import add

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.functions.linalg import Moments, collect_moments
from fitloom.functions.partitioning import contiguous_fold_id, add_random_positions
from fitloom.functions.rules import all_finite
from fitloom.models.regression import (
    AGE_SETTINGS,
    CURVE_POINTS,
    HAPPINESS_SETTINGS,
    N_FOLDS,
    QUADRATIC_TERMS,
    cross_validate,
    gradient_descent,
    mean_squared_error,
    to_raw_units,
)
from fitloom.operators.cleaning import remove_outliers
from fitloom.operators.profiling import equal_width_bins, pairwise_correlations
from fitloom.sources.csv_files import read_csv_table
from fitloom.storage import new_run_dir
from fitloom.tables import (
    ABALONES_SCHEMA,
    AGE_PREDICTORS,
    COUNTRY_YEARS_SCHEMA,
    SPECIMEN_MEASURES,
)


def country_gdp_ols_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    csv_path: str | None = None,
    year: int = 2018,
    min_score: float = 4.5,
) -> DataFrame:
    """Regress GDP per capita on happiness for countries above ``min_score`` in ``year``, and return their predictions.

    Both columns are z-scored, so the line passes through the origin and its slope is their correlation.
    """
    if csv_path:
        country_years_df = read_csv_table(spark, csv_path, COUNTRY_YEARS_SCHEMA)
    else:
        country_years_df = spark.read.parquet(f"{data_dir}/country_years.parquet")

    x, y = "ladder_score", "gdp_per_capita"
    filtered_df = country_years_df.filter(
        (F.col("survey_year") == year) & (F.col(x) > min_score) & all_finite([x, y])
    )
    stddev_exprs = [
        F.when(F.min(name) < F.max(name), F.stddev_pop(name)) for name in (x, y)
    ]
    x_mean, y_mean, x_stddev, y_stddev, covariance = filtered_df.agg(
        F.avg(x), F.avg(y), *stddev_exprs, F.covar_pop(x, y)
    ).first()

    ladder_z = (F.col(x) - x_mean) / x_stddev if x_stddev else F.lit(0.0)
    gdp_z = (F.col(y) - y_mean) / y_stddev if y_stddev else F.lit(0.0)
    slope = covariance / x_stddev / y_stddev if x_stddev and y_stddev else 0.0
    predictions_df = filtered_df.select(
        "entity",
        ladder_z.alias("ladder_z"),
        gdp_z.alias("gdp_z"),
        F.lit(slope).alias("slope"),
        (slope * ladder_z).alias("predicted_z"),
    )

    if output_dir:
        predictions_df.write.parquet(f"{output_dir}/gdp_predictions")
    return predictions_df


def happiness_gd_sweep_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    csv_path: str | None = None,
    seed: int = 42,
) -> DataFrame:
    """Regress happiness on GDP by gradient descent with seven hyperparameter settings, and compare each with OLS.

    Writes ``fitted_lines``, each line evaluated at 50 points for plotting, and returns ``sweep``. Fitted coefficients
    are in raw units; initial coefficients and errors are in z-scored units.
    """
    output_dir = output_dir or new_run_dir(spark, "happiness_gd_sweep_job")
    if csv_path:
        country_years_df = read_csv_table(spark, csv_path, COUNTRY_YEARS_SCHEMA)
    else:
        country_years_df = spark.read.parquet(f"{data_dir}/country_years.parquet")

    x, y = "gdp_per_capita", "ladder_score"
    stats = (
        country_years_df.filter(all_finite([x, y]))
        .agg(
            F.count("*").alias("n_rows"),
            ((F.min(x) < F.max(x)) & (F.min(y) < F.max(y))).alias("both_vary"),
            F.max(x).alias("largest_gdp"),
            F.array(F.avg(x), F.avg(y)).alias("means"),
            F.array(
                F.var_pop(x), F.covar_pop(x, y), F.covar_pop(x, y), F.var_pop(y)
            ).alias("covariance"),
        )
        .first()
    )

    rows, lines = [], []
    if stats.both_vary:
        moments = Moments(
            stats.n_rows, np.array(stats.means), np.reshape(stats.covariance, (2, 2))
        )
        ols_coef = np.array([0.0, moments.correlation[0, 1]])
        ols_line = to_raw_units(ols_coef, moments).tolist()
        ols_mse = max(1 - float(ols_coef[1]) ** 2, 0.0)
        init_coefs = np.random.default_rng(seed).standard_normal(
            (len(HAPPINESS_SETTINGS), 2)
        )
        coefs = [
            gradient_descent(moments, init, *setting)
            for init, setting in zip(init_coefs, HAPPINESS_SETTINGS)
        ]
        # In z-scored units, a fit's MSE is the OLS MSE plus its squared distance from the OLS coefficients.
        errors = [ols_mse + float(np.sum((coef - ols_coef) ** 2)) for coef in coefs]
        _, best_index = min(
            ((mse, i) for i, mse in enumerate(errors) if math.isfinite(mse)),
            default=(None, None),
        )
        lines.append(("least squares", *ols_line))
        for i, (setting, init, coef, mse) in enumerate(
            zip(HAPPINESS_SETTINGS, init_coefs.tolist(), coefs, errors)
        ):
            line = to_raw_units(coef, moments).tolist()
            lines.append((f"setting {i + 1}", *line))
            rows.append(
                (
                    i + 1,
                    *setting,
                    stats.n_rows,
                    *init,
                    *line,
                    mse,
                    i == best_index,
                    *ols_line,
                    ols_mse,
                )
            )

    sweep_df = spark.createDataFrame(
        rows,
        """setting int, learning_rate double, n_steps int, n_rows bigint, start_intercept double, start_slope double,
        intercept double, slope double, mse double, is_best boolean, ols_intercept double, ols_slope double,
        ols_mse double""",
    )
    fitted_lines_df = (
        spark.createDataFrame(lines, "line string, intercept double, slope double")
        .withColumn(
            "point_no", F.explode(F.sequence(F.lit(0), F.lit(CURVE_POINTS - 1)))
        )
        .withColumn(
            x, F.col("point_no") * F.lit(stats.largest_gdp) / (CURVE_POINTS - 1)
        )
        .select(
            "line",
            "point_no",
            x,
            (F.col("intercept") + F.col("slope") * F.col(x)).alias(y),
        )
    )

    sweep_df.write.parquet(f"{output_dir}/sweep")
    fitted_lines_df.write.parquet(f"{output_dir}/fitted_lines")
    return sweep_df


def abalone_age_cv_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    csv_path: str | None = None,
    seed: int = 42,
) -> DataFrame:
    """Profile and clean the specimens, then cross-validate gradient descent on the quadratic age model.

    The best model is the single fit with the lowest validation RMSE. Writes ``correlations``, ``histogram``,
    ``best_model`` in raw units and its ``curves`` for plotting, and returns ``fold_scores``.
    """
    output_dir = output_dir or new_run_dir(spark, "abalone_age_cv_job")
    if csv_path:
        specimens_df = read_csv_table(spark, csv_path, ABALONES_SCHEMA)
    else:
        specimens_df = spark.read.parquet(f"{data_dir}/abalones.parquet")

    # Profiling, outlier removal and fold assignment run in sequence, so persist to scan the source only once.
    valid_df = specimens_df.filter(all_finite([*SPECIMEN_MEASURES, "rings"])).persist()
    pairwise_correlations(valid_df, SPECIMEN_MEASURES).write.parquet(
        f"{output_dir}/correlations"
    )
    equal_width_bins(valid_df, [*SPECIMEN_MEASURES, "rings"]).write.parquet(
        f"{output_dir}/histogram"
    )

    inliers_df = remove_outliers(valid_df, [*AGE_PREDICTORS, "rings"])
    design_df = add_random_positions(inliers_df, "specimen_id", f"folds:{seed}")
    design_df = design_df.withColumns(
        {f"{name}_sq": F.pow(name, 2) for name in AGE_PREDICTORS}
    )
    folds = collect_moments(
        design_df,
        [*QUADRATIC_TERMS, "rings"],
        part=contiguous_fold_id(N_FOLDS),
        n_parts=N_FOLDS,
    )
    total_moments = reduce(add, folds)

    terms = ["intercept", *QUADRATIC_TERMS]
    rng = np.random.default_rng(seed)
    models, errors = {}, {}
    if total_moments.n_rows >= N_FOLDS:
        for setting, (learning_rate, n_steps) in enumerate(AGE_SETTINGS, start=1):
            init_coefs = rng.standard_normal((N_FOLDS, len(terms)))
            models[setting], errors[setting] = cross_validate(
                folds, init_coefs, learning_rate, n_steps
            )
    rmse_by_fit = {
        (setting, fold): rmse
        for setting in errors
        for fold, rmse in enumerate(errors[setting])
    }
    best_fit = min(
        (fit for fit in rmse_by_fit if math.isfinite(rmse_by_fit[fit])),
        key=rmse_by_fit.get,
        default=None,
    )

    # The least-squares error is well defined even where the coefficients are not unique.
    slopes = np.linalg.lstsq(
        total_moments.correlation[:-1, :-1],
        total_moments.correlation[:-1, -1],
        rcond=1e-12,
    )[0]
    ols_rmse = math.sqrt(
        mean_squared_error(
            to_raw_units(np.append(0.0, slopes), total_moments), total_moments
        )
    )
    rows = []
    for (setting, fold), rmse in rmse_by_fit.items():
        n_valid = folds[fold].n_rows
        mean_rmse = sum(errors[setting]) / N_FOLDS
        is_best = (setting, fold) == best_fit
        rows.append(
            (
                setting,
                fold,
                total_moments.n_rows - n_valid,
                n_valid,
                rmse,
                mean_rmse,
                is_best,
                ols_rmse,
            )
        )
    fold_scores_df = spark.createDataFrame(
        rows,
        """setting int, fold int, n_train bigint, n_valid bigint, rmse double, mean_rmse double, is_best boolean,
        ols_rmse double""",
    )

    coefs, points = {}, []
    if best_fit is not None:
        best_setting, best_fold = best_fit
        coefs = dict(zip(terms, models[best_setting][best_fold].tolist()))
        max_values = inliers_df.agg(*map(F.max, AGE_PREDICTORS)).first()
        for name, max_value in zip(AGE_PREDICTORS, max_values):
            for point_no, x in enumerate(
                np.linspace(0, max_value, CURVE_POINTS).tolist()
            ):
                points.append(
                    (
                        name,
                        point_no,
                        x,
                        coefs["intercept"]
                        + coefs[name] * x
                        + coefs[f"{name}_sq"] * x**2,
                    )
                )
    valid_df.unpersist()
    best_model_df = spark.createDataFrame(
        list(coefs.items()), "term string, coef_raw double"
    )
    curves_df = spark.createDataFrame(
        points, "measure string, point_no int, x_value double, fitted_rings double"
    )

    fold_scores_df.write.parquet(f"{output_dir}/fold_scores")
    best_model_df.write.parquet(f"{output_dir}/best_model")
    curves_df.write.parquet(f"{output_dir}/curves")
    return fold_scores_df
