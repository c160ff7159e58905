"""Score texts with a byte-level language model using context-tree weighting (Willems, Shtarkov and Tjalkens, 1995).

Each byte is modeled as eight binary decisions, each identified by the preceding bits. Every decision has a context
tree: the empty context, the last byte, the last two bytes and so on. A node counts the zeros and ones that follow its
context in the training data and predicts with the Krichevsky-Trofimov estimator ``(count + 1/2) / (total + 1)``. This
is mixed with its child's prediction, weighted by the likelihood of the counts under the node versus its children. The
result is the Bayesian mixture over all prunings of the tree. It depends only on counts, which are additive across tasks.

The model grows with the corpus, so it is never collected to a single machine:

1. Documents are hash-partitioned into blocks. Each block counts its distinct n-grams (a byte plus its context).
2. The counts are summed, and tasks compute the weights of the subtrees rooted at each two-byte context.
3. The driver computes the weights of the top two levels, which have at most 256 x 257 nodes.
4. Each block is joined to the log probabilities of its n-grams, which are summed per document.

A baseline word unigram model uses the same pipeline.
"""

import math
from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from fitloom.llm.text import (
    split_words,
    is_run_start,
    get_text_buffers,
    iter_text_slices,
)
from fitloom.storage import new_run_dir

# This byte never occurs in UTF-8, so it serves as both start-of-text padding and the end-of-text marker.
BOUNDARY_BYTE = b"\xff"
# Words are never empty, so the empty string is safe to use as the end-of-text token.
END_TOKEN = ""
# Target number of n-grams per group when computing subtree weights.
GROUP_GRAMS = 200_000

USAGE_SCHEMA = pa.schema(
    {"block": pa.int32(), "gram": pa.int64(), "word": pa.string(), "count": pa.int64()}
)
SCORES_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "held_out": pa.bool_(),
        "n_tokens": pa.int64(),
        "n_known": pa.int64(),
    }
    | {"word_log_counts": pa.float64(), "score": pa.float64(), "n_bytes": pa.int64()}
)


def score_texts(
    docs: DataFrame, held_out: Column, depth: int = 4, block_bytes: int = 20 * 2**20
) -> DataFrame:
    """Train on the rows where ``held_out`` is not true and score all rows, after lowercasing ASCII letters.

    Returns ``doc_id``, ``held_out`` and:

    ``n_tokens``       number of words, split on ASCII whitespace, plus one end token
    ``n_known``        number of those tokens seen in training
    ``train_tokens``   total number of tokens in the training data
    ``base_score``     log10 unigram probability with add-1/2 smoothing and one shared out-of-vocabulary entry
    ``score``          log10 probability of the bytes and end marker, using contexts of up to ``depth`` bytes (2 to 6)
    ``bits_per_byte``  code length derived from ``score``

    Null text is treated as empty and still has an end marker. Every row is counted and scored, including duplicates and
    rows with a null id. With no training rows, every byte costs 8 bits. Other columns are ignored. Text is never
    truncated, and empty input produces empty output.
    """
    if not 2 <= depth <= 6:
        raise ValueError("depth must be from 2 to 6")
    spark = docs.sparkSession
    run_dir = new_run_dir(spark, "score_texts")
    texts = docs.select(
        F.col("doc_id").cast("long"),
        held_out.eqNullSafe(True).alias("held_out"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    n_bytes = texts.agg(F.sum(F.octet_length("text") + 16)).first()[0] or 0
    n_blocks = max(
        math.ceil(n_bytes / block_bytes), spark.sparkContext.defaultParallelism
    )
    block = F.pmod(F.xxhash64("doc_id", "text"), F.lit(n_blocks)).cast("int")
    blocks = (
        texts.withColumn("block", block)
        .repartitionById(n_blocks, "block")
        .groupBy("block")
    )

    blocks.applyInArrow(
        lambda rows: _count_block_usage(rows, depth), from_arrow_schema(USAGE_SCHEMA)
    ).write.parquet(run_dir)
    usage = spark.read.parquet(run_dir)
    ngram_usage = usage.where(F.col("gram").isNotNull()).drop("word")
    word_usage = usage.where(F.col("word").isNotNull()).drop("gram")

    ngram_scores = compute_ngram_log_probabilities(
        ngram_usage.groupBy("gram").agg(F.sum("count").alias("count")), depth
    )
    word_counts = (
        word_usage.where(F.col("count") > 0)
        .groupBy("word")
        .agg(F.sum("count").alias("count"))
        .checkpoint()
    )
    train_tokens, vocab_size = word_counts.agg(
        F.zeroifnull(F.sum("count")), F.count("*")
    ).first()

    # N-grams and words are distinct within a block, which bounds join skew to one row per key per block.
    model_entries = (
        ngram_usage.drop("count")
        .join(ngram_scores, "gram")
        .unionByName(
            word_usage.drop("count").join(word_counts, "word"), allowMissingColumns=True
        )
        .repartitionById(n_blocks, "block")
    )
    scores = blocks.cogroup(model_entries.groupBy("block")).applyInArrow(
        lambda rows, block_entries: _score_block(rows, block_entries, depth),
        from_arrow_schema(SCORES_SCHEMA),
    )
    base_score = F.col("word_log_counts") - F.col("n_tokens") * math.log10(
        train_tokens + 0.5 * (vocab_size + 1)
    )
    return scores.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        base_score.alias("base_score"),
        "score",
        (-F.col("score") * math.log2(10) / F.col("n_bytes")).alias("bits_per_byte"),
    )


def extract_byte_ngrams(texts: pa.Array, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram for every byte and end marker, and the number of n-grams per text.

    An n-gram is ``depth + 1`` bytes packed into a little-endian integer. The predicted byte is the most significant and
    the oldest is the least significant, so a right shift shortens the context.
    """
    prefix, suffix, separator = (
        pa.scalar(part, pa.large_binary())
        for part in (BOUNDARY_BYTE * depth, BOUNDARY_BYTE, b"")
    )
    data, offsets = get_text_buffers(
        pc.binary_join_element_wise(
            prefix, texts.cast(pa.large_binary()), suffix, separator
        )
    )
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    windows = np.ndarray(len(data), "<i8", padded, strides=(1,))
    within_text = np.ones(len(data), bool)
    within_text[offsets[1:, None] - np.arange(1, depth + 1)] = False
    ngrams = windows[within_text]
    ngrams &= 256 ** (depth + 1) - 1
    return ngrams, np.diff(offsets) - depth


def _count_ngrams(texts: pa.Array, depth: int) -> tuple[pa.Array, np.ndarray]:
    ngrams, _ = extract_byte_ngrams(texts, depth)
    ngrams.sort()
    run_starts = np.flatnonzero(is_run_start(ngrams))
    return pa.array(ngrams[run_starts]), np.diff(run_starts, append=len(ngrams))


def _count_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    words = split_words(texts)
    tokens = pa.concat_arrays(
        [words.vocabulary, pa.array([END_TOKEN], words.vocabulary.type)]
    )
    return tokens, np.append(
        np.bincount(words.codes, minlength=len(words.vocabulary)), len(texts)
    )


def _count_block_usage(block: pa.Table, depth: int) -> pa.Table:
    """Return a block's distinct n-grams and words, with their counts in its training texts."""
    count_tables = []
    for key_column in ("gram", "word"):
        partial_counts = []
        for batch, is_training in product(
            iter_text_slices(block.to_batches()), (True, False)
        ):
            texts = pc.ascii_lower(
                batch["text"].filter(pc.not_equal(batch["held_out"], is_training))
            )
            keys, counts = (
                _count_ngrams(texts, depth)
                if key_column == "gram"
                else _count_words(texts)
            )
            partial_counts.append(
                pa.table({key_column: keys, "count": counts * is_training})
            )
        # Sort by key for much better compression in the output table.
        count_tables.append(
            pa.concat_tables(partial_counts)
            .group_by(key_column, use_threads=False)
            .aggregate([("count", "sum")])
            .sort_by(key_column)
        )
        pa.default_memory_pool().release_unused()
    usage = pa.concat_tables(count_tables, promote_options="default")
    return pa.table(
        [
            pa.repeat(block["block"][0], len(usage)),
            usage["gram"],
            usage["word"],
            usage["count_sum"],
        ],
        USAGE_SCHEMA,
    )


def _compute_node_weights(
    counts: np.ndarray, children_log_evidence: np.ndarray | None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the weight of each node's own estimate and the log probability of its counts under the mixture.

    The first axis of ``counts`` holds the counts of zeros and ones. ``children_log_evidence`` is None for leaf nodes.
    """
    gamma_args = np.stack([*(counts + 0.5), counts.sum(axis=0) + 1])
    unique_args, inverse_indices = np.unique(gamma_args, return_inverse=True)
    log_gamma = np.array([math.lgamma(value) for value in unique_args.tolist()])[
        inverse_indices
    ]
    node_log_evidence = log_gamma[0] + log_gamma[1] - log_gamma[2] - math.log(math.pi)
    if children_log_evidence is None:
        return np.ones_like(node_log_evidence), node_log_evidence
    log_normalizer = np.logaddexp(node_log_evidence, children_log_evidence)
    return np.exp(node_log_evidence - log_normalizer), log_normalizer - math.log(2)


def _compute_subtree_weights(
    ngrams: pa.Table, depth: int
) -> Iterator[tuple[np.ndarray, pa.Table]]:
    """Compute weights bottom-up for contexts of two or more bytes, one bit of the predicted byte at a time.

    For each bit, yields its probability for every n-gram under these subtrees, and a table of the subtree roots.
    """
    ngram_ids = ngrams["gram"].to_numpy()
    ngram_counts = ngrams["count"].to_numpy()
    symbols = 256 | ngram_ids >> 8 * depth
    contexts = ngram_ids & (256**depth - 1)
    for bit_index in range(7, -1, -1):
        bits = symbols >> bit_index & 1
        nodes, node_indices = np.unique(
            (symbols >> bit_index + 1) << 8 * depth | contexts, return_inverse=True
        )
        probabilities = np.zeros(len(ngram_ids))
        log_evidence = None
        for level in range(depth, 1, -1):
            if level < depth:
                is_first_child = is_run_start(nodes >> 8)
                parent_indices = np.cumsum(is_first_child) - 1
                nodes = nodes[is_first_child] >> 8
                node_indices = parent_indices[node_indices]
                log_evidence = np.bincount(parent_indices, log_evidence)
            counts = np.bincount(
                bits * len(nodes) + node_indices, ngram_counts, 2 * len(nodes)
            ).reshape(2, -1)
            node_weights, log_evidence = _compute_node_weights(counts, log_evidence)
            estimates = ((counts + 0.5) / (counts.sum(axis=0) + 1))[bits, node_indices]
            probabilities += node_weights[node_indices] * (estimates - probabilities)
        subtree_roots = pa.table(
            {
                "parent": nodes >> 8,
                "zeros": counts[0],
                "ones": counts[1],
                "evidence": log_evidence,
            }
        )
        yield probabilities, subtree_roots


def _predict_ngrams(ngrams: pa.Table, top_levels: Broadcast, depth: int) -> pa.Table:
    """Mix each bit's subtree prediction with the top two tree levels, and sum the eight log10 probabilities."""
    top_contributions, subtree_weights = top_levels.value
    ngram_ids = ngrams["gram"].to_numpy()
    symbols = 256 | ngram_ids >> 8 * depth
    last_bytes = ngram_ids >> 8 * (depth - 1) & 255
    log_probabilities = np.zeros(len(ngram_ids))
    for bit_index, (probabilities, _) in zip(
        range(7, -1, -1), _compute_subtree_weights(ngrams, depth)
    ):
        bits = symbols >> bit_index & 1
        bit_prefixes = symbols >> bit_index + 1
        log_probabilities += np.log10(
            top_contributions[bits, bit_prefixes, last_bytes]
            + subtree_weights[bit_prefixes, last_bytes] * probabilities
        )
    return pa.table({"gram": ngram_ids, "log_probability": log_probabilities})


def compute_ngram_log_probabilities(ngram_counts: DataFrame, depth: int) -> DataFrame:
    """Compute the log10 ``log_probability`` of each distinct ``gram`` from its training ``count``, which may be 0."""
    ngram_counts = ngram_counts.checkpoint()
    n_groups = max(1, math.ceil(ngram_counts.count() / GROUP_GRAMS))
    last_two_bytes = F.shiftright("gram", 8 * (depth - 2)).bitwiseAND(0xFFFF)
    subtrees = ngram_counts.withColumn(
        "group", F.pmod(F.hash(last_two_bytes), F.lit(n_groups))
    ).groupBy("group")

    level_one_stats = (
        subtrees.applyInArrow(
            lambda ngrams: pa.concat_tables(
                roots for _, roots in _compute_subtree_weights(ngrams, depth)
            ),
            "parent long, zeros double, ones double, evidence double",
        )
        .groupBy("parent")
        # Sum as decimals so the result does not depend on aggregation order.
        .agg(
            F.sum("zeros"),
            F.sum("ones"),
            F.sum(F.col("evidence").cast("decimal(28, 10)")).cast("double"),
        )
        .toArrow()
    )
    # The arrays for the top two levels are indexed by bit prefix and last context byte.
    sums = np.zeros((3, 256 * 256))
    sums[:, level_one_stats["parent"].to_numpy()] = [
        column.to_numpy() for column in level_one_stats.columns[1:]
    ]
    counts = sums[:2].reshape(2, 256, 256)
    children_log_evidence = sums[2].reshape(256, 256)
    root_counts = counts.sum(axis=2, keepdims=True)
    weights, log_evidence = _compute_node_weights(counts, children_log_evidence)
    root_weights, _ = _compute_node_weights(
        root_counts, log_evidence.sum(axis=1, keepdims=True)
    )
    estimates, root_estimates = (
        (n + 0.5) / (n.sum(axis=0) + 1) for n in (counts, root_counts)
    )
    top_contributions = (
        root_weights * root_estimates + (1 - root_weights) * weights * estimates
    )
    top_levels = ngram_counts.sparkSession.sparkContext.broadcast(
        (top_contributions, (1 - root_weights) * (1 - weights))
    )
    return subtrees.applyInArrow(
        lambda ngrams: _predict_ngrams(ngrams, top_levels, depth),
        "gram long, log_probability double",
    )


def _score_block(block: pa.Table, model_entries: pa.Table, depth: int) -> pa.Table:
    """Score each text in a block using the n-gram and unigram model entries for that block."""
    ngrams, log_probabilities = (
        model_entries.select(["gram", "log_probability"])
        .drop_null()
        .combine_chunks()
        .columns
    )
    known_words, word_counts = (
        model_entries.select(["word", "count"]).drop_null().combine_chunks().columns
    )
    end_token_count = pc.sum(
        word_counts.filter(pc.equal(known_words, END_TOKEN)), min_count=0
    ).as_py()

    def sum_ngram_scores(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        text_ngrams, n_bytes = extract_byte_ngrams(texts, depth)
        ngram_scores = log_probabilities.take(
            pc.index_in(text_ngrams, ngrams)
        ).to_numpy()
        return np.add.reduceat(ngram_scores, np.cumsum(n_bytes) - n_bytes), n_bytes

    scored_batches = []
    for batch in iter_text_slices(block.to_batches()):
        texts = pc.ascii_lower(batch["text"])
        score, n_bytes = sum_ngram_scores(texts)
        words = split_words(texts)
        # Build the hash table from the slice's vocabulary, which is much smaller than the block's.
        vocab_indices = pc.index_in(known_words, words.vocabulary)
        counts = np.zeros(len(words.vocabulary))
        counts[vocab_indices.drop_null().to_numpy()] = word_counts.filter(
            vocab_indices.is_valid()
        ).to_numpy()
        columns = [
            batch["doc_id"],
            batch["held_out"],
            words.per_text().astype(np.int64) + 1,
            words.per_text(counts > 0).astype(np.int64) + (end_token_count > 0),
            words.per_text(np.log10(counts + 0.5)) + math.log10(end_token_count + 0.5),
            score,
            n_bytes,
        ]
        scored_batches.append(pa.record_batch(columns, SCORES_SCHEMA))
        pa.default_memory_pool().release_unused()
    return pa.Table.from_batches(scored_batches, SCORES_SCHEMA)


def language_model_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, depth: int = 4
) -> DataFrame:
    """Score all documents with models trained on an 80% split, selected by a checksum of the document id."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    scores = score_texts(docs, F.crc32(F.col("doc_id").cast("string")) % 5 == 1, depth)
    if output_dir:
        scores.write.parquet(f"{output_dir}/language_model_scores")
    return scores
