"""Audit overlap between document filters by counting what each removes at every step of every possible order.

The texts are scanned once to give each document a bitmask with one bit set per failed filter. Documents are then
counted by part and mask, so a part has at most ``2 ** n`` mask groups (``cells``) regardless of its size. The rest uses
higher-order SQL functions on those groups. Each group is evaluated against a literal array of all filter orders,
producing one struct of weighted counts per order and step. These arrays are then summed element-wise within each part.
"""

import json
from collections.abc import Sequence
from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.llm.text import WORD_PATTERN
from fitloom.storage import ensure_checkpoint_dir

# Seven filters have 5,040 permutations, which produce 35,280 structs per part.
MAX_FILTERS = 7
COUNT_COLUMNS = [
    "kept",
    "removed",
    "redundant",
    "unique_fails",
    "good_lost",
    "toxic_lost",
]


def standard_rules() -> dict[str, Column]:
    """Return the failure conditions: A (too short), B (repetitive), C (too much uppercase) and D (contains markup)."""
    n_words = F.size("words").cast("long")
    n_uppercase = F.regexp_count("text", F.lit("[A-Z]")).cast("long")
    return {
        "A": n_words < 50,
        "B": 100 * F.size(F.array_distinct("words")).cast("long") < 65 * n_words,
        "C": 100 * n_uppercase > 5 * F.length("text").cast("long"),
        "D": F.col("text").rlike("[#$%&*|]"),
    }


def failure_masks(
    docs: DataFrame, rules: Sequence[Column], part: str = "source"
) -> DataFrame:
    """Return ``doc_id``, ``part`` and ``mask`` for every row. Bit ``n`` of the mask is set if the row fails rule ``n``.

    The bit after the rule bits flags duplicates: it is set if any row with a smaller ``doc_id`` has the same text,
    compared by SHA-256. Rules can reference the row's columns, including the full ``text`` and its ``words``, which
    overwrites any existing column of that name. A null text or part is treated as an empty string, and a rule that
    evaluates to null passes. Rows that share an id are not duplicates of each other, and rows with a null id are
    excluded from duplicate detection. Empty input produces empty output.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    rule_bits = (F.when(fails, 1 << i).otherwise(0) for i, fails in enumerate(rules))
    evaluated_docs = (
        docs.withColumn("text", F.coalesce("text", F.lit("")))
        .withColumn("words", F.regexp_extract_all("text", F.lit(WORD_PATTERN), 0))
        .select(
            "doc_id",
            F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"),
            sum(rule_bits, F.lit(0)).alias("mask"),
            F.unhex(F.sha2("text", 256)).alias("digest"),
        )
        .checkpoint()
    )
    # Include the id in the join key to avoid skew from large groups of duplicates.
    canonical_docs = evaluated_docs.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"), F.lit(True).alias("is_first")
    )
    duplicate_bit = F.when(
        F.col("doc_id").isNotNull() & F.col("is_first").isNull(), 1 << len(rules)
    ).otherwise(0)
    flagged_docs = evaluated_docs.join(canonical_docs, ["digest", "doc_id"], "left")
    return flagged_docs.select(
        "doc_id", "part", (F.col("mask") + duplicate_bit).alias("mask")
    )


def audit_filter_orders(
    masks: DataFrame, names: Sequence[str], labels: DataFrame, separator: str = ""
) -> DataFrame:
    """Compute metrics for the ``filter`` applied at each ``part``, ``filter_order`` and one-based ``step``.

    ``names`` correspond to the bits from ``failure_masks``. Each order is labeled by its names joined by ``separator``.

    - ``kept``: documents remaining after the step, and ``removed``: documents dropped by it;
    - ``redundant``: documents that fail this filter but were already dropped, and ``unique_fails``: fail only this one;
    - ``good_lost`` and ``toxic_lost``: removed documents with ``quality`` or ``toxic`` set to 1 in any ``labels`` row;
    - ``shapley``: the filter's removals summed over all orders. Divide by the number of orders for its Shapley value.

    Zero counts are included, but only for parts with documents, so empty input produces no rows. Duplicate documents
    are counted separately, missing and null labels count as neither good nor toxic, and other columns are ignored.
    """
    if not 0 < len(names) <= MAX_FILTERS:
        raise ValueError(f"An audit takes from 1 to {MAX_FILTERS} filters.")
    doc_labels = labels.groupBy("doc_id").agg(
        F.bool_or(F.col("quality") == 1).alias("is_good"),
        F.bool_or(F.col("toxic") == 1).alias("is_toxic"),
    )
    mask_groups = (
        masks.select("doc_id", "part", "mask")
        .join(doc_labels, "doc_id", "left")
        .groupBy("part", "mask")
        .agg(
            F.count("*").alias("size"),
            F.count_if("is_good").alias("good"),
            F.count_if("is_toxic").alias("toxic"),
        )
        .groupBy("part")
        .agg(F.collect_list(F.struct("mask", "size", "good", "toxic")).alias("cells"))
    )

    orders = list(permutations(range(len(names))))
    bit_orders = _nested_literal(
        [[1 << i for i in order] for order in orders], "array<array<int>>"
    )
    steps = [
        {
            "filter_order": separator.join(names[i] for i in order),
            "step": step,
            "filter": names[filter_index],
        }
        for order in orders
        for step, filter_index in enumerate(order, start=1)
    ]
    zero_counts = F.array_repeat(
        F.struct(*(F.lit(0).cast("long").alias(name) for name in COUNT_COLUMNS)),
        len(steps),
    )

    def add_group_counts(acc: Column, mask_group: Column) -> Column:
        group_counts = F.flatten(
            F.transform(
                bit_orders, lambda order: _step_counts_for_order(mask_group, order)
            )
        )
        return F.zip_with(
            acc,
            group_counts,
            lambda a, b: F.struct(
                *((a[name] + b[name]).alias(name) for name in COUNT_COLUMNS)
            ),
        )

    def sum_removals(filter_name: Column) -> Column:
        removals = F.filter(
            "totals", lambda total: total["place"]["filter"] == filter_name
        )["counts"]["removed"]
        return F.aggregate(
            removals, F.lit(0).cast("long"), lambda acc, count: acc + count
        )

    step_metadata = _nested_literal(
        steps, "array<struct<filter_order: string, step: int, filter: string>>"
    )
    totals = F.arrays_zip(
        step_metadata.alias("place"),
        F.aggregate("cells", zero_counts, add_group_counts).alias("counts"),
    )
    filter_names = F.lit(list(names))
    return (
        mask_groups.select("part", totals.alias("totals"))
        .withColumn(
            "shapley",
            F.map_from_arrays(filter_names, F.transform(filter_names, sum_removals)),
        )
        # Use inline_outer because inline would make Spark re-evaluate the aggregates to check for an empty array.
        .select("part", "shapley", F.inline_outer("totals"))
        .withColumn("shapley", F.col("shapley")[F.col("place.filter")])
        .select(
            "part",
            "place.filter_order",
            "place.step",
            "counts.*",
            "shapley",
            "place.filter",
        )
    )


def _nested_literal(value: list, data_type: str) -> Column:
    """Build a nested literal. Spark parses it once during planning, much faster than one ``lit`` per element."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def _step_counts_for_order(mask_group: Column, order: Column) -> Column:
    """Return a mask group's contribution to ``COUNT_COLUMNS`` at each step of ``order``, an array of filter bits."""

    def apply_filter(state: Column, bit: Column) -> Column:
        fails = mask_group["mask"].bitwiseAND(bit) != 0
        is_retained = state["is_left"]
        metric_specs = {
            "kept": (is_retained & ~fails, "size"),
            "removed": (is_retained & fails, "size"),
            "redundant": (~is_retained & fails, "size"),
            "unique_fails": (mask_group["mask"] == bit, "size"),
            "good_lost": (is_retained & fails, "good"),
            "toxic_lost": (is_retained & fails, "toxic"),
        }
        counts = (
            (condition.cast("long") * mask_group[weight_field]).alias(name)
            for name, (condition, weight_field) in metric_specs.items()
        )
        steps = F.array_append(state["steps"], F.struct(*counts))
        return F.struct((is_retained & ~fails).alias("is_left"), steps.alias("steps"))

    empty_steps = F.array().cast(
        f"array<struct<{', '.join(f'{name}: long' for name in COUNT_COLUMNS)}>>"
    )
    initial_state = F.struct(F.lit(True).alias("is_left"), empty_steps.alias("steps"))
    return F.aggregate(order, initial_state, apply_filter, lambda state: state["steps"])


def filter_interactions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    part: str = "source",
) -> DataFrame:
    """Audit the standard rules A to D and the exact-duplicate filter E in all 120 orders, for each source.

    If ``output_dir`` is set, write the audit to ``filter_interactions`` and the document masks to ``failure_masks``.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    rules = standard_rules()
    masks = failure_masks(docs, list(rules.values()), part)
    audit = audit_filter_orders(masks, [*rules, "E"], labels)
    if output_dir:
        masks.write.parquet(f"{output_dir}/failure_masks")
        audit.write.parquet(f"{output_dir}/filter_interactions")
    return audit
