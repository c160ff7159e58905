"""Filter low-quality documents with two heuristic rules and an isolation forest over text statistics.

The heuristic rules reject very short and highly repetitive texts. Other low-quality documents are outliers in some
feature, such as the symbol or uppercase ratio. An isolation tree (Liu, Ting and Zhou, 2008) splits a small sample on
random features at random values. Outliers are isolated after few splits, so a short mean path length indicates an
anomaly. The anomaly threshold is chosen to minimize misclassifications across all labelled documents.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.functions.partitioning import join_lookup
from fitloom.llm.text import (
    WHITESPACE,
    split_words,
    is_run_start,
    iter_text_slices,
    hash_word_windows,
)
from fitloom.storage import ensure_checkpoint_dir

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8
SYMBOL_PATTERN = r"[#*$%&|<>]"
COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
STATISTICS_SCHEMA = f"{' long, '.join(COUNT_COLUMNS)} long, base_failed boolean"
# Number of grid search steps for the anomaly score threshold, which ranges from 0 to 1.
THRESHOLD_STEPS = 1000


def compute_rule_statistics(
    texts: pa.Array,
) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """Compute the counts, ``base_failed`` flag and isolation forest features for each text.

    The features are per-word rates and the fraction of non-blank lines that are duplicates.
    """
    words = split_words(texts)
    n_words = words.per_text()
    word_chars = words.per_text(pc.utf8_length(words.vocabulary).to_numpy())
    n_symbols = words.per_text(
        pc.count_substring_regex(words.vocabulary, SYMBOL_PATTERN).to_numpy()
    )
    n_punctuation = words.per_text(
        pc.count_substring_regex(words.vocabulary, r"[[:punct:]]").to_numpy()
    )
    n_upper_words = words.per_text(
        pc.utf8_is_upper(words.vocabulary).to_numpy(zero_copy_only=False)
    )

    lines = pc.split_pattern(texts, "\n")
    encoded = lines.flatten().dictionary_encode()
    has_word = (
        pc.binary_length(pc.ascii_ltrim(encoded.dictionary, WHITESPACE)).to_numpy() > 0
    )
    line_codes = encoded.indices.to_numpy()
    line_text_idx = np.repeat(
        np.arange(len(texts)), pc.list_value_length(lines).to_numpy()
    )
    line_keys = np.sort((line_text_idx << 32 | line_codes)[has_word[line_codes]])
    n_lines = np.bincount(line_keys >> 32, minlength=len(texts))
    n_dup_lines = np.bincount(
        line_keys[~is_run_start(line_keys)] >> 32, minlength=len(texts)
    )

    hashes, is_complete = hash_word_windows(words, REPEAT_WINDOW)
    ngrams = (
        pa.array((hashes + words.text_no.view(np.uint64))[is_complete])
        .dictionary_encode()
        .indices.to_numpy()
    )
    repeat_starts = np.flatnonzero(is_complete)[np.bincount(ngrams)[ngrams] > 1]
    is_repeated = np.zeros(len(hashes), bool)
    for offset in range(REPEAT_WINDOW):
        is_repeated[repeat_starts + offset] = True
    n_repeat_words = np.bincount(words.text_no[is_repeated], minlength=len(texts))
    is_consecutive_dup = ~is_run_start(words.codes) & ~is_run_start(words.text_no)
    n_consecutive_dups = np.bincount(
        words.text_no[is_consecutive_dup], minlength=len(texts)
    )

    counts = [n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words]
    statistics = {
        name: count.astype(np.int64) for name, count in zip(COUNT_COLUMNS, counts)
    }
    statistics["base_failed"] = (n_words < MIN_WORDS) | (
        100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words
    )
    totals = np.column_stack(
        [word_chars, n_symbols, n_punctuation, n_upper_words, n_consecutive_dups]
    )
    rates = np.column_stack(
        [totals / np.maximum(n_words, 1)[:, None], n_dup_lines / np.maximum(n_lines, 1)]
    )
    # The trees are scale-invariant. Without rounding, one uppercase word would look as anomalous as an all-caps text.
    return statistics, np.round(rates, 1)


class IsolationForest(NamedTuple):
    """Isolation forest stored as one complete binary tree per row; node ``n`` has children ``2n`` and ``2n + 1``.

    An unsplit node has an infinite threshold, and its path length is stored at its leftmost leaf.
    """

    split_features: np.ndarray
    split_values: np.ndarray
    path_lengths: np.ndarray
    typical_length: float

    def anomaly_scores(self, features: np.ndarray) -> np.ndarray:
        """Return a score between 0 and 1 for each row. Higher scores are more anomalous."""
        row_idx = np.arange(len(features))
        total_length = np.zeros(len(features))
        for split_features, split_values, path_lengths in zip(*self[:3]):
            nodes = np.ones(len(features), np.intp)
            for _ in range(len(path_lengths).bit_length() - 2):
                nodes = 2 * nodes + (
                    features[row_idx, split_features[nodes]] > split_values[nodes]
                )
            total_length += path_lengths[nodes]
        return 2 ** (-total_length / len(self.path_lengths) / self.typical_length)


def _average_path_length(n_rows: int) -> float:
    """Return the expected path length in a fully grown random tree with ``n_rows`` samples."""
    return 2 * sum(1 / n for n in range(2, n_rows + 1))


def fit_isolation_forest(
    features: np.ndarray, n_trees: int, tree_rows: int, seed: int
) -> IsolationForest:
    """Fit each tree on a random sample of ``tree_rows`` rows, limited to the depth of a balanced tree."""
    rng = np.random.default_rng(seed)
    tree_rows = min(tree_rows, len(features))
    max_depth = math.ceil(math.log2(max(tree_rows, 2)))
    shape = (n_trees, 2 ** (max_depth + 1))
    forest = IsolationForest(
        np.zeros(shape, np.int8),
        np.full(shape, np.inf),
        np.zeros(shape),
        max(_average_path_length(tree_rows), 1),
    )
    for tree_idx in range(n_trees):
        stack = [(1, 0, features[rng.choice(len(features), tree_rows, replace=False)])]
        while stack:
            node, depth, rows = stack.pop()
            mins = rows.min(axis=0, initial=np.inf)
            maxs = rows.max(axis=0, initial=-np.inf)
            splittable_features = np.flatnonzero(mins < maxs)
            if depth == max_depth or not splittable_features.size:
                forest.path_lengths[tree_idx, node << (max_depth - depth)] = (
                    depth + _average_path_length(len(rows))
                )
                continue
            feature = splittable_features[rng.integers(len(splittable_features))]
            split_value = rng.uniform(mins[feature], maxs[feature])
            (
                forest.split_features[tree_idx, node],
                forest.split_values[tree_idx, node],
            ) = (feature, split_value)
            is_above = rows[:, feature] > split_value
            stack += [
                (2 * node, depth + 1, rows[~is_above]),
                (2 * node + 1, depth + 1, rows[is_above]),
            ]
    return forest


def _compute_text_statistics(
    forest: IsolationForest | None, texts: pa.Array
) -> pa.Array:
    """Return per-text statistics, with an ``anomaly`` score if a forest is given and ``features`` otherwise."""
    chunks = []
    for batch in iter_text_slices([pa.record_batch({"text": texts.fill_null("")})]):
        statistics, features = compute_rule_statistics(batch["text"])
        if forest is None:
            statistics["features"] = pa.array(features.tolist())
        else:
            statistics["anomaly"] = forest.anomaly_scores(features)
        chunks.append(pa.record_batch(statistics).to_struct_array())
    return pa.concat_arrays(chunks)


def _score_features(forest: IsolationForest, features: pa.Array) -> pa.Array:
    return pa.array(
        forest.anomaly_scores(features.flatten().to_numpy().reshape(len(features), -1))
    )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    n_trees: int = 200,
    tree_rows: int = 64,
    seed: int = 0,
) -> tuple[IsolationForest, float]:
    """Return a fitted isolation forest and the anomaly threshold above which documents are rejected.

    Trains on documents that pass the heuristic rules and have a ``quality`` label of 0 or 1. Conflicting labels resolve
    to 0. The trees use a sample of at most ``n_trees * tree_rows`` examples, while the threshold uses all of them.
    Trees are kept small because low-quality documents of one type cluster and would look normal in a large sample.

    Ties between thresholds resolve to the midpoint of the highest contiguous range. The threshold is 1 if rejecting
    nothing is optimal, such as when there are no low-quality examples or the inputs are empty.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    labels = (
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
    )
    stats_udf = F.arrow_udf(
        lambda texts: _compute_text_statistics(None, texts),
        f"{STATISTICS_SCHEMA}, features array<double>",
    )
    examples = (
        join_lookup(docs.select("doc_id", "text"), labels, ["doc_id"], "text")
        .select("doc_id", "quality", stats_udf("text").alias("measured"))
        .checkpoint()
        .filter(~F.col("measured.base_failed"))
        .select("doc_id", "quality", "measured.features")
    )
    # Sample the examples with the smallest hashes. The prefilter limits the sort to about twice the sample size.
    hash_key = F.xxhash64(F.lit(seed), "doc_id") / 2.0**64 + 0.5
    n_samples = n_trees * tree_rows
    sample = (
        examples.filter(hash_key * examples.count() <= 2 * n_samples)
        .orderBy(hash_key, "features")
        .limit(n_samples)
        .toArrow()
    )
    forest = fit_isolation_forest(
        np.array(sample["features"].to_pylist() or [[0.0]]), n_trees, tree_rows, seed
    )

    score_udf = F.arrow_udf(
        lambda features: _score_features(forest, features), "double"
    )
    counts = np.zeros((2, THRESHOLD_STEPS + 1), np.int64)
    binned_scores = examples.select(
        "quality", F.ceil(score_udf("features") * THRESHOLD_STEPS).alias("step")
    )
    for quality, step, count in (
        binned_scores.groupBy("quality", "step").count().collect()
    ):
        counts[quality, step] = count
    bad_accepted, good_accepted = counts.cumsum(axis=1)
    errors = bad_accepted + good_accepted[-1] - good_accepted
    best_steps = np.flatnonzero(errors == errors.min())
    best_range = best_steps[
        best_steps - np.arange(len(best_steps)) == best_steps[-1] - len(best_steps) + 1
    ]
    return forest, (
        1.0
        if best_range[-1] == THRESHOLD_STEPS
        else float(best_range.mean()) / THRESHOLD_STEPS
    )


def apply_quality_model(
    docs: DataFrame, forest: IsolationForest, threshold: float
) -> DataFrame:
    """Add the following quality columns, replacing any input columns with the same names.

    ``n_words``         number of words, split on ASCII whitespace
    ``word_chars``      number of code points in words
    ``n_symbols``       number of characters in the set ``#*$%&|<>``
    ``n_dup_lines``     number of non-blank lines that duplicate an earlier line
    ``n_repeat_words``  number of words covered by an 8-gram that occurs more than once in the text
    ``base_failed``     whether the text has fewer than 20 words or more than 30% repeated words
    ``anomaly``         isolation forest anomaly score
    ``kept``            whether the text passes both the heuristic rules and the anomaly threshold

    Null text is treated as empty and fails the rules. Results depend only on the text, so duplicate rows get identical
    results. Texts are never truncated. Empty input returns an empty DataFrame.
    """
    stats_udf = F.arrow_udf(
        lambda texts: _compute_text_statistics(forest, texts),
        f"{STATISTICS_SCHEMA}, anomaly double",
    )
    # Prevent Spark from pushing down a filter on the result, which would evaluate the UDF twice per text.
    stats_udf = stats_udf.asNondeterministic()
    scored_docs = docs.select(
        F.struct("*").alias("doc"), stats_udf("text").alias("measured")
    )
    doc = F.col("doc")
    for name in (*COUNT_COLUMNS, "base_failed", "anomaly"):
        doc = doc.withField(name, F.col("measured")[name])
    is_accepted = ~F.col("measured.base_failed") & (
        F.col("measured.anomaly") <= threshold
    )
    return scored_docs.select(doc.withField("kept", is_accepted).alias("doc")).select(
        "doc.*"
    )


def quality_verdicts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_trees: int = 200,
    tree_rows: int = 64,
    seed: int = 0,
) -> DataFrame:
    """Fit the quality model on labelled documents, and return statistics and a ``kept`` flag for every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    forest, threshold = fit_quality_model(docs, labels, n_trees, tree_rows, seed)
    results = apply_quality_model(docs, forest, threshold).select(
        "doc_id", *COUNT_COLUMNS, "base_failed", "kept", "anomaly"
    )
    if output_dir:
        results.write.parquet(f"{output_dir}/quality_verdicts")
    return results
