"""Multiclass confusion matrices, precision, recall and accuracy, per group and overall.

Predictions are scanned once and aggregated map-side, so skewed groups add no extra cost. All later steps operate on
one confusion matrix cell per group, true class and predicted class.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fitloom.storage import ensure_checkpoint_dir, new_run_dir

# Limit on inferred classes. Exceeding it usually indicates a mistake, such as passing a score column.
MAX_FOUND_CLASSES = 5000


class MulticlassReport(NamedTuple):
    """Metrics and coverage tables. Both start with ``is_overall`` and the group columns (null in overall rows).

    ``metrics`` has one row per ``class_value``, including absent classes, with ``n_rows`` (support),
    ``predicted_counts`` (its confusion matrix row), ``n_correct``, ``n_predicted``, ``precision_value`` and
    ``recall_value``. A summary row with a null class totals the counts, macro-averages precision and recall over the
    classes that occur or are predicted, and is the only row with an ``accuracy``. A zero denominator yields 0.

    ``coverage`` counts total rows (``n_rows``), evaluated rows (``n_judged``) and excluded rows by reason:
    ``n_no_truth``, ``n_no_prediction``, and ``n_unknown_class`` for values outside the class list.
    """

    metrics: DataFrame
    coverage: DataFrame


def multiclass_report(
    predictions: DataFrame,
    truth: str,
    predicted: str,
    classes: Sequence = (),
    by: Sequence[str] = (),
) -> MulticlassReport:
    """Evaluate the ``predicted`` column against ``truth``, per ``by`` group and overall.

    ``classes`` can be of any single type and defaults to all observed values in ascending order. Null group keys form
    their own group. Groups with no valid rows have no metrics.
    """
    ensure_checkpoint_dir(predictions.sparkSession)
    label_type = predictions.schema[truth].dataType
    # Wrapping the group columns in a struct avoids name collisions and distinguishes null keys from total rows.
    group = F.struct(F.lit(False).alias("is_overall"), *by).alias("group")
    counts = predictions.groupBy(
        group, F.col(truth).alias("truth"), F.col(predicted).alias("guess")
    ).count()
    counts = counts.checkpoint()
    classes = list(classes) or _collect_distinct_classes(counts)
    labels = F.lit(classes).cast(f"array<{label_type.simpleString()}>")
    scopes = [["group"], []] if by else [[]]
    group_columns = [
        F.col("group").isNull().alias("is_overall"),
        *(F.col("group")[name].alias(name) for name in by),
    ]

    class_indices = {
        name: F.array_position(labels, F.col(name).try_cast(label_type))
        for name in ("truth", "guess")
    }
    counts = counts.withColumns(class_indices)
    is_valid = F.least(*map(F.zeroifnull, class_indices)) > 0
    is_unknown = F.least(*class_indices) == 0
    conditions = {
        "n_rows": F.lit(True),
        "n_judged": is_valid,
        "n_no_truth": F.isnull("truth"),
        "n_no_prediction": F.isnull("guess"),
        "n_unknown_class": is_unknown,
    }
    sums = (
        F.sum(F.when(condition, F.col("count")).otherwise(0)).alias(name)
        for name, condition in conditions.items()
    )
    coverage = (
        counts.groupingSets(scopes, "group")
        .agg(*sums)
        .select(*group_columns, *conditions)
    )

    valid_counts = counts.filter(is_valid)
    zero_counts = valid_counts.select("group").distinct().withColumn("count", F.lit(0))
    for name in class_indices:
        zero_counts = zero_counts.withColumn(
            name, F.explode(F.sequence(F.lit(1), F.lit(len(classes))))
        )
    # Grouping sets without "truth" give the confusion matrix column totals, which also form the summary row.
    grouping_sets = [
        [*scope, *keys] for scope in scopes for keys in (["truth", "guess"], ["guess"])
    ]
    on_diagonal = F.col("truth") == F.col("guess")
    class_counts = (
        valid_counts.unionByName(zero_counts)
        .withColumn("hits", F.when(on_diagonal, F.col("count")).otherwise(0))
        .groupingSets(grouping_sets, "group", "truth", "guess")
        .agg(F.sum("count").alias("count"), F.sum("hits").alias("hits"))
        .withColumn(
            "column_total", F.max("count").over(Window.partitionBy("group", "guess"))
        )
        .groupBy("group", "truth")
        .agg(
            F.sum("count").alias("n_rows"),
            F.sort_array(F.collect_list(F.struct("guess", "count")))["count"].alias(
                "predicted_counts"
            ),
            F.sum("hits").alias("n_correct"),
            F.sum(F.when(on_diagonal | F.isnull("truth"), F.col("column_total"))).alias(
                "n_predicted"
            ),
        )
    )

    is_class_row = F.col("truth").isNotNull()
    is_observed = is_class_row & (F.col("n_rows") + F.col("n_predicted") > 0)

    def compute_rate(denominator: str) -> Column:
        rate = F.zeroifnull(F.try_divide("n_correct", denominator))
        return F.when(is_class_row, rate).otherwise(
            F.avg(F.when(is_observed, rate)).over(Window.partitionBy("group"))
        )

    metrics = class_counts.select(
        *group_columns,
        F.get(labels, F.col("truth").cast("int") - 1).alias("class_value"),
        *("n_rows", "predicted_counts", "n_correct", "n_predicted"),
        compute_rate("n_predicted").alias("precision_value"),
        compute_rate("n_rows").alias("recall_value"),
        F.when(~is_class_row, F.col("n_correct") / F.col("n_rows")).alias("accuracy"),
    )
    return MulticlassReport(metrics, coverage)


def _collect_distinct_classes(counts: DataFrame) -> list:
    distinct_values = (
        counts.select(F.explode(F.array("truth", "guess"))).dropna().distinct()
    )
    classes = [
        value for (value,) in distinct_values.limit(MAX_FOUND_CLASSES + 1).collect()
    ]
    if len(classes) > MAX_FOUND_CLASSES:
        raise ValueError(
            f"There are over {MAX_FOUND_CLASSES} classes. List them if that is intended."
        )
    return sorted(classes)


def evaluate_multiclass(
    spark: SparkSession,
    predictions: DataFrame,
    output_dir: str | None = None,
    truth: str = "class_id",
    predicted: str = "predicted_class",
    classes: Sequence[int] = (),
    by: Sequence[str] = ("image_set",),
    key: str = "image_id",
    truths: DataFrame | None = None,
    groups: DataFrame | None = None,
) -> DataFrame:
    """Evaluate multiclass predictions per class, both within each group (such as an image set) and overall.

    If ``truth`` or any ``by`` columns are missing from the predictions, they are joined on ``key`` from ``truths`` and
    ``groups``. Returns ``class_metrics`` (see ``MulticlassReport``), where summary rows have class -1 and overall
    rows have ``all`` as their group. Also writes ``coverage``.
    """
    output_dir = output_dir or new_run_dir(spark, "evaluate_multiclass")
    for lookup, columns in ((truths, [truth]), (groups, by)):
        if lookup is not None and (
            missing_columns := [
                name for name in columns if name not in predictions.columns
            ]
        ):
            predictions = predictions.join(
                lookup.select(key, *missing_columns), key, "left"
            )
    metrics, coverage = multiclass_report(predictions, truth, predicted, classes, by)

    is_overall = F.col("is_overall")
    metrics = metrics.select(
        F.when(is_overall, "overall").otherwise("set").alias("scope"),
        *(
            F.when(is_overall, "all").otherwise(F.col(name).cast("string")).alias(name)
            for name in by
        ),
        F.coalesce(
            "class_value", F.lit(-1).cast(metrics.schema["class_value"].dataType)
        ).alias("class_id"),
        F.col("n_rows").alias("n_images"),
        *(
            "predicted_counts",
            "n_correct",
            "n_predicted",
            "precision_value",
            "recall_value",
            "accuracy",
        ),
    )

    metrics.write.parquet(f"{output_dir}/class_metrics")
    coverage.write.parquet(f"{output_dir}/coverage")
    return spark.read.parquet(f"{output_dir}/class_metrics")
