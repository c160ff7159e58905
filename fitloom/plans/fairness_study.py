"""Fairness study pipelines that model a risk tool's High band and audit the predictions for racial disparities.

The jobs read the screenings table or, if ``csv_path`` is given, CSV files with a matching header.
"""

from collections.abc import Sequence
from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.functions.partitioning import (
    is_in_last_percent,
    join_lookup,
    add_sorted_positions,
)
from fitloom.functions.rules import all_finite, high_risk_label, is_date_string
from fitloom.models.linear_svm import dot
from fitloom.models.logistic import fit_by_newton, minmax_scale_columns
from fitloom.models.sparse_logistic import apply_indicator_model, fit_indicator_model
from fitloom.operators.cleaning import MAX_MISSING_SHARE
from fitloom.operators.evaluation import (
    OUTCOMES,
    confusion_counts,
    evaluate_predictions,
    with_equalized_odds_gaps,
)
from fitloom.operators.features import (
    apply_codes,
    find_date_columns,
    fit_rank_codes,
    replace_dates,
)
from fitloom.operators.profiling import pairwise_correlations
from fitloom.operators.splits import mark_balanced_sample, assign_stratified_splits
from fitloom.sources.csv_files import read_csv_table
from fitloom.storage import ensure_checkpoint_dir, new_run_dir
from fitloom.tables import MISSING_TOKENS, RISK_SCREENINGS_SCHEMA

# Columns that identify a person, are constant, or leak the label.
UNINFORMATIVE_COLUMNS = [
    "full_name",
    "first_name",
    "last_name",
    "c_case_number",
    "type_of_assessment",
    "v_type_of_assessment",
    "score_text",
    "v_score_text",
]
# Near-duplicates of other columns. They are encoded for the correlation report but not used as features.
REDUNDANT_COLUMNS = ["age_cat", "is_recid", "decile_score_1", "v_decile_score"]

# A saved model must also score future screenings, so its features are fixed rather than selected from the data.
MODEL_NUMERIC_COLUMNS = [
    "age",
    "juv_fel_count",
    "priors_count",
    "days_b_screening_arrest",
    "decile_score",
]
MODEL_DATE_COLUMNS = ["screening_date", "dob", "c_jail_in"]
MODEL_CATEGORICAL_FEATURES = [
    "sex",
    "race",
    "c_charge_degree",
    "c_charge_desc",
    "r_charge_degree",
]
MODEL_NUMERIC_FEATURES = [
    *MODEL_NUMERIC_COLUMNS,
    *(f"{name}_{part}" for name in MODEL_DATE_COLUMNS for part in ("month", "day")),
]
MODEL_FEATURES = MODEL_NUMERIC_FEATURES + MODEL_CATEGORICAL_FEATURES
# Feature column names after categorical encoding.
MODEL_ENCODED_FEATURES = [
    f"{name}_code" if name in MODEL_CATEGORICAL_FEATURES else name
    for name in MODEL_FEATURES
]


def encode_screenings(
    screenings: DataFrame, required: Sequence[str] = ()
) -> tuple[DataFrame, list[str], list[str]]:
    """Drop sparse columns and incomplete rows, and encode the remaining columns numerically.

    Dates are split into month and day, and other strings are encoded by the rank of their mean label. ``required``
    columns are never dropped as sparse, and keep their original values in ``NAME_text``. Returns the checkpointed
    DataFrame with ``screening_id`` and ``label``, the date-part column names, and the other encoded column names.
    """
    n_rows, *non_null_counts = screenings.agg(
        F.count("*"), *map(F.count, screenings.columns)
    ).first()
    sparse_columns = [
        name
        for name, n_non_null in zip(screenings.columns, non_null_counts)
        if n_rows - n_non_null > MAX_MISSING_SHARE * n_rows
        and name not in ("screening_id", *required)
    ]
    labeled = screenings.withColumn("label", high_risk_label(F.col("score_text")))
    complete = labeled.drop(*sparse_columns).dropna().drop(*UNINFORMATIVE_COLUMNS)

    date_columns = find_date_columns(complete)
    non_date_columns = [
        name
        for name in complete.columns
        if name not in ("screening_id", "label", *date_columns)
    ]
    string_columns = [
        name
        for name, data_type in complete.dtypes
        if data_type == "string" and name in non_date_columns
    ]
    ensure_checkpoint_dir(screenings.sparkSession)
    codes = fit_rank_codes(complete, string_columns).checkpoint()

    date_parts = [
        f"{name}_{part}" for name in date_columns for part in ("month", "day")
    ]
    encoded = apply_codes(
        replace_dates(complete, date_columns), codes, string_columns, "screening_id"
    ).select(
        "screening_id",
        "label",
        *(F.col(name).alias(f"{name}_text") for name in required),
        *date_parts,
        *(
            F.col(f"{name}_code").alias(name) if name in string_columns else name
            for name in non_date_columns
        ),
    )
    return encoded.checkpoint(), date_parts, non_date_columns


def risk_feature_table_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    csv_path: str | None = None,
) -> DataFrame:
    """Build a feature table from the screenings, with every feature encoded and min-max scaled to [0, 1].

    Writes pairwise ``correlations`` of the label and the encoded non-date columns, and returns
    ``feature_table`` with one row per screening and feature.
    """
    output_dir = output_dir or new_run_dir(spark, "risk_feature_table_job")
    if csv_path:
        screenings = read_csv_table(spark, csv_path, RISK_SCREENINGS_SCHEMA).replace(
            MISSING_TOKENS, None
        )
    else:
        screenings = spark.read.parquet(f"{data_dir}/risk_screenings.parquet")

    encoded, date_parts, non_date_columns = encode_screenings(screenings)
    features = [
        name for name in date_parts + non_date_columns if name not in REDUNDANT_COLUMNS
    ]
    values = F.array(*minmax_scale_columns(encoded, features)).cast("array<double>")
    feature_table = encoded.select(
        "screening_id",
        F.inline(F.arrays_zip(F.lit(features).cast("array<string>"), values)).alias(
            "feature", "scaled_value"
        ),
        "label",
    )

    feature_table.write.parquet(f"{output_dir}/feature_table")
    pairwise_correlations(encoded, ["label", *non_date_columns]).write.parquet(
        f"{output_dir}/correlations"
    )
    return spark.read.parquet(f"{output_dir}/feature_table")


def risk_fairness_audit_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    csv_path: str | None = None,
    seed: int = 21,
) -> DataFrame:
    """Train a High-band classifier and audit equalized odds by race, on the full data and on a race-balanced sample.

    Comparing the two variants shows how much of a gap is due to group sizes. Returns ``audit`` and writes
    ``absent_races`` (races with no test rows) and each variant's ``largest_gaps`` and ``training_history``, which also
    records whether the fit ``converged``.
    """
    output_dir = output_dir or new_run_dir(spark, "risk_fairness_audit_job")
    if csv_path:
        screenings = read_csv_table(spark, csv_path, RISK_SCREENINGS_SCHEMA).replace(
            MISSING_TOKENS, None
        )
    else:
        screenings = spark.read.parquet(f"{data_dir}/risk_screenings.parquet")

    encoded, date_parts, non_date_columns = encode_screenings(
        screenings, required=["race"]
    )
    features = [
        name for name in date_parts + non_date_columns if name not in REDUNDANT_COLUMNS
    ]
    sign = 2.0 * F.col("label") - 1
    signed = F.array(
        sign, *(sign * value for value in minmax_scale_columns(encoded, features))
    )
    examples = encoded.select(
        "screening_id",
        F.col("race_text").alias("race"),
        "label",
        signed.alias("signed"),
    )
    balanced = (
        mark_balanced_sample(examples, "screening_id", "race", seed)
        .filter(F.col("kept"))
        .checkpoint()
    )

    counts, history = [], []
    for variant, df in (("full", examples), ("balanced", balanced)):
        splits = assign_stratified_splits(
            df, "screening_id", "label", [0, 1], {"test": Fraction(1, 5)}, seed
        ).checkpoint()
        is_test = F.col("split_name") == "test"
        train_df = splits.filter(~is_test).select("signed", F.lit(1).alias("count"))
        # Only the predictions matter here. They stabilize long before the coefficients if there is no finite optimum.
        fit = fit_by_newton(train_df, 1 + len(features), loss_tolerance=1e-10)
        history += [(variant, *step, fit.converged) for step in fit.history]

        predicted = F.when(is_test, sign * dot("signed", F.lit(fit.coefficients)) > 0)
        counts.append(
            splits.select(
                F.lit(variant).alias("variant"),
                "race",
                "label",
                predicted.alias("predicted"),
            )
            .groupBy("variant", "race")
            .agg(
                F.count("*").alias("n_screenings"),
                *confusion_counts(
                    actual=F.col("label") == 1, predicted=F.col("predicted")
                ),
            )
        )

    gaps = with_equalized_odds_gaps(
        reduce(DataFrame.union, counts), audit="variant", group="race"
    )
    variant_metrics = (
        gaps.groupBy("variant", "max_tpr_gap", "max_fpr_gap")
        .agg(
            F.try_divide(F.sum(F.col("tp") + F.col("tn")), F.sum("n_rows")).alias(
                "accuracy"
            )
        )
        .checkpoint()
    )
    audit = join_lookup(
        gaps.drop("accuracy"),
        variant_metrics.select("variant", "accuracy"),
        ["variant"],
        "race",
    ).select(
        *("variant", "race", F.col("n_screenings").alias("n_rows"), *OUTCOMES),
        *("tpr", "fpr", "tpr_gap", "fpr_gap", "accuracy"),
    )
    absent_races = gaps.filter(F.col("n_rows") == 0).select(
        "variant", "race", "n_screenings"
    )
    training_history = spark.createDataFrame(
        history,
        "variant string, step_no int, train_loss double, train_accuracy double, converged boolean",
    )

    audit.write.parquet(f"{output_dir}/audit")
    absent_races.write.parquet(f"{output_dir}/absent_races")
    variant_metrics.write.parquet(f"{output_dir}/largest_gaps")
    training_history.write.parquet(f"{output_dir}/training_history")
    return spark.read.parquet(f"{output_dir}/audit")


def prepare_model_inputs(screenings: DataFrame) -> DataFrame:
    """Return ``screening_id``, ``label`` and the saved model's features. Invalid dates are treated as missing."""
    dates = {
        name: F.when(is_date_string(F.col(name)), F.col(name))
        for name in MODEL_DATE_COLUMNS
    }
    label = high_risk_label(F.col("score_text")).alias("label")
    return replace_dates(screenings.withColumns(dates), MODEL_DATE_COLUMNS).select(
        "screening_id", label, *MODEL_FEATURES
    )


def fit_risk_model(train_df: DataFrame) -> DataFrame:
    """Fit category codes, scaling bounds and coefficients on complete rows from ``prepare_model_inputs``.

    Returns a single table. Rows with a ``category`` hold its ``code``. The others hold ``low``, ``high`` and ``coef``
    for a feature or the intercept, and whether the fit ``converged`` to a finite optimum. If not, ``coef`` is null.
    """
    codes = (
        fit_rank_codes(train_df, MODEL_CATEGORICAL_FEATURES)
        .select("feature", "category", "code")
        .checkpoint()
    )
    encoded = apply_codes(train_df, codes, MODEL_CATEGORICAL_FEATURES, "screening_id")
    encoded = encoded.select(
        "label", *(F.col(name).cast("double") for name in MODEL_ENCODED_FEATURES)
    ).checkpoint()
    lows, highs = encoded.agg(
        F.struct(*map(F.min, MODEL_ENCODED_FEATURES)),
        F.struct(*map(F.max, MODEL_ENCODED_FEATURES)),
    ).first()

    sign = 2.0 * F.col("label") - 1
    scaled = [
        F.lit(0.0) if low == high else (F.col(name) - low) / (high - low)
        for name, low, high in zip(MODEL_ENCODED_FEATURES, lows, highs)
    ]
    signed = F.array(sign, *(sign * value for value in scaled))
    fit = fit_by_newton(
        encoded.select(signed.alias("signed"), F.lit(1).alias("count")), 1 + len(scaled)
    )

    terms = zip(
        ["intercept", *MODEL_FEATURES],
        [None, *lows],
        [None, *highs],
        fit.coefficients.tolist(),
    )
    coefficients = train_df.sparkSession.createDataFrame(
        [
            (name, low, high, coef if fit.is_optimum else None, fit.is_optimum)
            for name, low, high, coef in terms
        ],
        "feature string, low double, high double, coef double, converged boolean",
    )
    return coefficients.unionByName(codes, allowMissingColumns=True)


def score_screenings(inputs: DataFrame, model: DataFrame) -> DataFrame:
    """Score the output of ``prepare_model_inputs`` with a saved model.

    Adds ``probability`` and ``predicted``. For rows that cannot be scored, both are null and ``reason`` explains why.
    """
    terms = {
        row.feature: row for row in model.filter(F.col("category").isNull()).collect()
    }
    log_odds = F.lit(terms["intercept"].coef).cast("double")
    for name, term in zip(MODEL_ENCODED_FEATURES, map(terms.get, MODEL_FEATURES)):
        if term.converged and term.low < term.high:
            log_odds += term.coef * (F.col(name) - term.low) / (term.high - term.low)
    reason = F.coalesce(
        *(F.when(F.isnull(name), f"missing {name}") for name in MODEL_FEATURES),
        *(
            F.when(F.isnull(f"{name}_code"), f"unseen {name}")
            for name in MODEL_CATEGORICAL_FEATURES
        ),
        F.lit(None if terms["intercept"].converged else "no finite optimum"),
    )
    return (
        apply_codes(
            inputs,
            model.filter(F.col("category").isNotNull()),
            MODEL_CATEGORICAL_FEATURES,
            "screening_id",
        )
        .withColumn("reason", reason)
        .withColumn(
            "probability", F.when(F.col("reason").isNull(), 1 / (1 + F.exp(-log_odds)))
        )
        .withColumn("predicted", (F.col("probability") > 0.5).cast("int"))
    )


def risk_model_scoring_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    csv_path: str | None = None,
    model: DataFrame | None = None,
) -> DataFrame:
    """Fit and save a logistic regression for the High band, score every screening with the saved model, and audit it.

    Among complete, labeled screenings, the last 20% of each class by id form the test set and the rest are used for
    training. If a ``model`` from an earlier run is given, training is skipped and all of them form the test set.
    Returns ``predictions`` and writes ``risk_model``, ``unscored_screenings`` with reasons, and ``test_audit`` by race.
    """
    output_dir = output_dir or new_run_dir(spark, "risk_model_scoring_job")
    if csv_path:
        screenings = read_csv_table(spark, csv_path, RISK_SCREENINGS_SCHEMA).replace(
            MISSING_TOKENS, None
        )
    else:
        screenings = spark.read.parquet(f"{data_dir}/risk_screenings.parquet")

    inputs = prepare_model_inputs(screenings)
    complete = add_sorted_positions(
        inputs.dropna().select("screening_id", "label"), ["screening_id"], by=["label"]
    )
    split_name = F.when(
        is_in_last_percent(20 if model is None else 100), "test"
    ).otherwise("train")
    inputs = (
        inputs.join(
            complete.select("screening_id", split_name.alias("split_name")),
            "screening_id",
            "left",
        )
        .fillna("unused", ["split_name"])
        .checkpoint()
    )
    if model is None:
        fit_risk_model(inputs.filter(F.col("split_name") == "train")).write.parquet(
            f"{output_dir}/risk_model"
        )
        model = spark.read.parquet(f"{output_dir}/risk_model")

    scored = score_screenings(inputs, model)
    columns = ["screening_id", "split_name", "label", "probability", "predicted"]
    scored.select(*columns, "race", "reason").write.parquet(f"{output_dir}/predictions")
    predictions = spark.read.parquet(f"{output_dir}/predictions")

    test_predictions = predictions.filter(F.col("split_name") == "test")
    test_accuracy = test_predictions.agg(
        F.avg((F.col("predicted") == F.col("label")).cast("double"))
    ).scalar()
    audit = (
        evaluate_predictions(spark, test_predictions, group="race")
        .drop("model")
        .withColumnRenamed("group_value", "race")
    )
    unscored = predictions.filter(F.col("reason").isNotNull()).select(
        "screening_id", "reason"
    )

    audit.withColumn("test_accuracy", test_accuracy).write.parquet(
        f"{output_dir}/test_audit"
    )
    unscored.write.parquet(f"{output_dir}/unscored_screenings")
    return predictions.select(*columns)


def risk_onehot_model_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    table: DataFrame | None = None,
    key: str = "screening_id",
    label: str = "label",
    numbers: Sequence[str] = tuple(MODEL_NUMERIC_FEATURES),
    categories: Sequence[str] = tuple(MODEL_CATEGORICAL_FEATURES),
    group: str | None = "race",
    penalty: float = 0.005,
    model: DataFrame | None = None,
) -> DataFrame:
    """Fit and save a logistic regression with one-hot encoded categories, score all rows with it, and audit it.

    The target is the High band from ``prepare_model_inputs``, or the 0/1 ``label`` of ``table`` if given. Among labeled
    rows whose ``numbers`` are all finite, the last 20% of each class by ``key`` form the test set and the rest are used
    for training. If a ``model`` from an earlier run is given, training is skipped and all of them form the test set.

    Returns ``predictions``. Writes ``indicator_model``, whose intercept row records whether the fit ``converged``, and
    ``test_audit`` with the accuracy and the equalized-odds gaps for each ``group``, if the table has that column.
    """
    output_dir = output_dir or new_run_dir(spark, "risk_onehot_model_job")
    if table is None:
        table = prepare_model_inputs(
            spark.read.parquet(f"{data_dir}/risk_screenings.parquet")
        )
    if model is not None:
        numbers = [
            name
            for (name,) in model.filter(F.col("kind") == "number")
            .select("feature")
            .collect()
        ]

    complete = table.filter(
        F.col(label).isin(0, 1) & all_finite([label, *numbers])
    ).select(key, label)
    split_name = (
        F.when(is_in_last_percent(20 if model is None else 100), "test")
        .otherwise("train")
        .alias("split_name")
    )
    splits = add_sorted_positions(complete, [key], by=[label]).select(key, split_name)
    inputs = (
        table.drop("split_name")
        .join(splits, key, "left")
        .fillna("unused", ["split_name"])
        .checkpoint()
    )
    if model is None:
        train_df = inputs.filter(F.col("split_name") == "train")
        model_path = f"{output_dir}/indicator_model"
        fit_indicator_model(
            train_df, key, label, numbers, categories, penalty
        ).write.parquet(model_path)
        model = spark.read.parquet(model_path)

    n_indicators = F.lit(model.filter(F.col("kind") == "indicator").count()).alias(
        "n_indicators"
    )
    group_value = (F.col(group) if group in table.columns else F.lit("all")).alias(
        "group_value"
    )
    scored = apply_indicator_model(inputs, model, key)
    scored = scored.select(
        key, "split_name", label, n_indicators, "n_unseen", "probability", group_value
    )
    scored.write.parquet(f"{output_dir}/predictions")
    predictions = spark.read.parquet(f"{output_dir}/predictions")

    test_predictions = predictions.filter(F.col("split_name") == "test")
    test_predictions = test_predictions.withColumn(
        "predicted", (F.col("probability") > 0.5).cast("int")
    )
    test_accuracy = test_predictions.agg(
        F.avg((F.col("predicted") == F.col(label)).cast("double"))
    ).scalar()
    audit = evaluate_predictions(
        spark, test_predictions, truth=label, group="group_value"
    ).drop("model")

    audit.withColumn("test_accuracy", test_accuracy).write.parquet(
        f"{output_dir}/test_audit"
    )
    return predictions.drop("group_value")
