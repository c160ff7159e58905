"""Classification metrics and fairness audits.

All metrics are derived from confusion counts, which Spark partially aggregates before the shuffle, so skewed group
sizes add no cost. A rate with a zero denominator is reported as 0.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.functions.partitioning import join_lookup
from fitloom.functions.rules import high_risk_label, is_finite_array
from fitloom.storage import ensure_checkpoint_dir, new_run_dir

OUTCOMES = ["tp", "fp", "fn", "tn"]
SENSITIVE_ATTRIBUTES = ["race", "sex", "age_cat"]
# Maps each of the risk tool's ratings to its risk band column.
RATINGS = {"general": "score_text", "violent": "v_score_text"}


def confusion_counts(*, actual: Column, predicted: Column) -> list[Column]:
    """Build the ``tp``, ``fp``, ``fn`` and ``tn`` aggregates for two boolean columns, ignoring rows with a null.

    The arguments are keyword-only because swapping them gives plausible but incorrect rates.
    """
    return [
        F.count_if(actual & predicted).alias("tp"),
        F.count_if(~actual & predicted).alias("fp"),
        F.count_if(actual & ~predicted).alias("fn"),
        F.count_if(~actual & ~predicted).alias("tn"),
    ]


def with_rates(counts: DataFrame) -> DataFrame:
    """Add ``n_rows``, ``accuracy``, ``pos_precision``, ``tpr``, ``fpr`` and the true skill statistic ``tss``."""
    tp, fp, fn, tn = map(F.col, OUTCOMES)
    n_rows = tp + fp + fn + tn
    fractions = {
        "accuracy": (tp + tn, n_rows),
        "pos_precision": (tp, tp + fp),
        "tpr": (tp, tp + fn),
        "fpr": (fp, fp + tn),
    }
    rates = {
        name: F.coalesce(F.try_divide(*operands), F.lit(0.0))
        for name, operands in fractions.items()
    }
    return counts.withColumns(
        {"n_rows": n_rows, **rates, "tss": rates["tpr"] - rates["fpr"]}
    )


def with_equalized_odds_gaps(
    counts: DataFrame, audit: str, group: str, skip_empty: bool = True
) -> DataFrame:
    """Add the rates and equalized-odds gaps to confusion counts with one row per ``audit`` and ``group``.

    ``tpr_gap`` and ``fpr_gap`` are a group's absolute deviations from its audit's macro average, which weights all
    groups equally. ``max_tpr_gap`` and ``max_fpr_gap`` are the largest gaps in the audit. With ``skip_empty``,
    empty groups are excluded from the average and have null gaps.
    """
    ensure_checkpoint_dir(counts.sparkSession)
    rates = with_rates(counts).checkpoint()

    is_included = (F.col("n_rows") > 0) | F.lit(not skip_empty)
    agg_exprs, gaps = [], {}
    for rate in ("tpr", "fpr"):
        max_gap = F.greatest(F.max(rate) - F.avg(rate), F.avg(rate) - F.min(rate))
        agg_exprs.append(F.avg(rate).alias(f"mean_{rate}"))
        agg_exprs.append(
            F.when(max_gap < 1e-9, 0.0).otherwise(max_gap).alias(f"max_{rate}_gap")
        )
        gap = F.when(is_included, F.abs(F.col(rate) - F.col(f"mean_{rate}")))
        gaps[f"{rate}_gap"] = F.when(gap < 1e-9, 0.0).otherwise(gap)
    audit_stats = rates.filter(is_included).groupBy(audit).agg(*agg_exprs)
    return (
        join_lookup(rates, audit_stats, [audit], group, "left")
        .withColumns(gaps)
        .drop("mean_tpr", "mean_fpr")
    )


def evaluate_predictions(
    spark: SparkSession,
    predictions: DataFrame,
    output_dir: str | None = None,
    truth: str = "label",
    predicted: str = "predicted",
    group: str | None = None,
    truths: DataFrame | None = None,
    key: str | None = None,
    model: str = "model",
) -> DataFrame:
    """Compute per-group confusion counts, rates, TSS and equalized-odds gaps from a binary classifier's predictions.

    ``truth``, ``predicted`` and ``group`` are column names. Without a ``group``, all rows form the group ``all``. If
    ``truths`` is given, ground-truth labels are joined from it on ``key``. The positive class is 1 and the negative
    class is 0 or -1. Rows with any other label or prediction are counted in ``n_skipped``.
    """
    if truths is not None:
        predictions = predictions.join(truths.select(key, truth), key, "left")

    y_true, y_pred = (
        F.when(F.col(name).isin(-1, 0, 1), F.col(name) == 1)
        for name in (truth, predicted)
    )
    group_value = F.col(group).cast("string") if group else F.lit("all")
    counts = (
        predictions.groupBy(group_value.alias("group_value"))
        .agg(
            F.count_if(y_true.isNull() | y_pred.isNull()).alias("n_skipped"),
            *confusion_counts(actual=y_true, predicted=y_pred),
        )
        .withColumn("model", F.lit(model))
    )
    report = with_equalized_odds_gaps(
        counts, audit="model", group="group_value", skip_empty=False
    ).select(
        *("model", "group_value", "n_skipped", *OUTCOMES),
        *("accuracy", "pos_precision", "tpr", "fpr", "tss", "tpr_gap", "fpr_gap"),
    )

    if output_dir:
        report.write.parquet(f"{output_dir}/prediction_metrics")
    return report


def confusion_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the confusion matrix of recidivism vs. the High band for both risk ratings, including zero-count cells."""
    screenings = spark.read.parquet(f"{data_dir}/risk_screenings.parquet")

    predictions = screenings.select(
        F.col("is_recid").alias("actual"),
        *(
            high_risk_label(F.col(band_col)).alias(rating)
            for rating, band_col in RATINGS.items()
        ),
    )
    counts = (
        predictions.filter(F.col("actual").isin(0, 1))
        .unpivot("actual", list(RATINGS), "rating", "predicted")
        .groupBy("rating", "actual", "predicted")
        .agg(F.count("*").alias("n_rows"))
    )
    all_cells = (
        spark.tvf.explode(F.lit(list(RATINGS)))
        .toDF("rating")
        .withColumn("actual", F.explode(F.lit([0, 1])))
        .withColumn("predicted", F.explode(F.lit([0, 1])))
    )
    matrix = all_cells.join(counts, ["rating", "actual", "predicted"], "left").fillna(
        0, ["n_rows"]
    )

    if output_dir:
        matrix.write.parquet(f"{output_dir}/confusion_matrix")
    return matrix


def classification_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute accuracy, precision and recall of the risk decile as a predictor of recidivism at every threshold.

    The table is first aggregated to 20 counts, from which all eleven thresholds are evaluated.
    """
    screenings = spark.read.parquet(f"{data_dir}/risk_screenings.parquet")

    thresholds = F.sequence(F.lit(1), F.lit(11))
    actual = F.col("is_recid") == 1
    predicted = F.col("decile_score") >= F.col("cut_off")
    outcome = (
        F.when(predicted & actual, "tp")
        .when(predicted, "fp")
        .when(actual, "fn")
        .otherwise("tn")
    )
    counts = (
        screenings.filter(
            F.col("is_recid").isin(0, 1) & F.col("decile_score").between(1, 10)
        )
        .groupBy("decile_score", "is_recid")
        .count()
        .withColumn("cut_off", F.explode(thresholds))
        .groupBy("cut_off")
        .agg(
            *(
                F.sum(F.when(outcome == name, F.col("count"))).alias(name)
                for name in OUTCOMES
            )
        )
    )
    all_counts = (
        spark.tvf.explode(thresholds)
        .toDF("cut_off")
        .join(counts, "cut_off", "left")
        .fillna(0)
    )
    metrics = with_rates(all_counts).select(
        "cut_off",
        "n_rows",
        (F.col("tp") + F.col("fp")).alias("n_predicted"),
        "accuracy",
        "pos_precision",
        F.col("tpr").alias("pos_recall"),
    )

    if output_dir:
        metrics.write.parquet(f"{output_dir}/classification_metrics")
    return metrics


def true_skill_statistic(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the true skill statistic (TSS) of a persistence baseline for each dataset and year.

    The baseline predicts a major flare whenever the region was active the day before. TSS (recall minus false-positive
    rate) does not reward predicting the majority class, so this is the score a trained flare model must beat.
    """
    samples = spark.read.parquet(f"{data_dir}/flare_samples.parquet")

    counts = (
        samples.filter((F.size("historical") == 1) & is_finite_array("historical"))
        .groupBy("dataset", F.year("peak_time").alias("peak_year"))
        .agg(
            *confusion_counts(
                actual=F.col("sample_class") == "pos",
                predicted=F.get("historical", 0) > 0,
            )
        )
    )
    metrics = with_rates(counts).select("dataset", "peak_year", *OUTCOMES, "tss")

    if output_dir:
        metrics.write.parquet(f"{output_dir}/baseline_skill")
    return metrics


def group_error_rates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute true- and false-positive rates of the High band for every race, sex and age group in a single scan."""
    screenings = spark.read.parquet(f"{data_dir}/risk_screenings.parquet")

    counts = (
        screenings.withColumn("predicted", high_risk_label(F.col("score_text")))
        .filter(F.col("is_recid").isin(0, 1) & F.col("predicted").isNotNull())
        .unpivot(
            ["is_recid", "predicted"], SENSITIVE_ATTRIBUTES, "attribute", "group_value"
        )
        .filter(F.col("group_value").isNotNull())
        .groupBy("attribute", "group_value")
        .agg(
            *confusion_counts(
                actual=F.col("is_recid") == 1, predicted=F.col("predicted") == 1
            )
        )
    )
    rates = with_rates(counts).select(
        "attribute", "group_value", *OUTCOMES, "tpr", "fpr"
    )

    if output_dir:
        rates.write.parquet(f"{output_dir}/group_error_rates")
    return rates


def equalized_odds(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rating: str = "general",
) -> DataFrame:
    """Compute a risk rating's TPR and FPR by race, their gaps from the macro average, and the maximum gaps."""
    screenings = spark.read.parquet(f"{data_dir}/risk_screenings.parquet")

    counts = (
        screenings.withColumn("predicted", high_risk_label(F.col(RATINGS[rating])))
        .filter(
            F.col("race").isNotNull()
            & F.col("is_recid").isin(0, 1)
            & F.col("predicted").isNotNull()
        )
        .groupBy("race")
        .agg(
            *confusion_counts(
                actual=F.col("is_recid") == 1, predicted=F.col("predicted") == 1
            )
        )
        .withColumn("rating", F.lit(rating))
    )
    report = with_equalized_odds_gaps(counts, audit="rating", group="race").select(
        "race",
        "n_rows",
        "tpr",
        "fpr",
        "tpr_gap",
        "fpr_gap",
        "max_tpr_gap",
        "max_fpr_gap",
    )

    if output_dir:
        report.write.parquet(f"{output_dir}/equalized_odds")
    return report


def attach_group_attribute(
    spark: SparkSession,
    data_dir: str,
    encoded_test: DataFrame,
    output_dir: str | None = None,
) -> DataFrame:
    """Join the original ``race`` column onto the encoded test set so that its predictions can be audited.

    Two races can share a code, so rows are joined on ``screening_id`` instead of being decoded. Writes
    ``absent_races``, the races not represented in the test set, and returns ``test_groups``.
    """
    output_dir = output_dir or new_run_dir(spark, "attach_group_attribute")
    races = spark.read.parquet(f"{data_dir}/risk_screenings.parquet").select(
        "screening_id", "race"
    )

    encoded_test.join(races, "screening_id", "left").write.parquet(
        f"{output_dir}/test_groups"
    )
    test_groups = spark.read.parquet(f"{output_dir}/test_groups")

    race_counts = races.dropna().groupBy("race").agg(F.count("*").alias("n_screenings"))
    absent_races = race_counts.join(
        test_groups.select("race").distinct(), "race", "left_anti"
    )
    absent_races.write.parquet(f"{output_dir}/absent_races")
    return test_groups
