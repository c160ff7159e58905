"""Tokenize documents and pack them into fixed-length training sequences with almost no padding.

Packing needs only the histogram of piece lengths, whose size is independent of the corpus (Krell et al., 2021). A
*pattern* is a combination of up to three piece lengths that fills a sequence exactly. Non-negative least squares
(NNLS) finds the pattern counts that best reproduce the histogram. The counts are rounded down, and best-fit
decreasing packs the remaining pieces. The resulting plan is a small lookup table: Spark ranks the pieces within each
length and joins them to it. Planning takes seconds for 1,024 tokens and scales cubically with the sequence length.
"""

import json
import os
from collections import Counter
from collections.abc import Iterator
from functools import partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fitloom.llm.running_totals import add_exclusive_running_total
from fitloom.llm.text import get_text_buffers, iter_text_slices
from fitloom.storage import new_run_dir

# Non-ASCII whitespace code points, and the last two bytes of each in UTF-8.
UNICODE_SPACES = [
    0x85,
    0xA0,
    0x1680,
    0x180E,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
]
UNICODE_SPACE_SUFFIXES = [
    int.from_bytes(chr(space).encode()[-2:]) for space in UNICODE_SPACES
]
# Pre-tokenization regex that a byte-level BPE applies before merging bytes.
BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Maximum number of words with cached token ids per task. The first words seen include nearly all the common ones.
WORD_CACHE_SIZE = 200_000
FIRST_FULL_SEQUENCE = 2**62
# Metadata stored for each piece in a sequence.
PIECE_FIELDS = ["offset", "length", "doc_id", "piece"]

# (number of sequences with this layout, piece count by length)
SequenceLayout = tuple[int, Counter]


def tokenize_pieces(
    docs: DataFrame, tokenizer_file: str, max_tokens: int = 1024, end_id: int = 2
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split the ids into pieces of at most ``max_tokens``.

    Returns ``doc_id``, ``piece`` (0-based), ``start``, ``length`` and ``ids`` (little-endian uint32). Only the first
    piece of a document can be shorter than ``max_tokens``. Null or empty text yields only ``end_id``. Duplicate rows
    produce duplicate pieces, a null ``doc_id`` is preserved, and other columns are ignored. ``tokenizer_file`` is read
    only on the driver. Empty input returns an empty DataFrame.
    """
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    definition = docs.sparkSession.sparkContext.broadcast(tokenizer.to_str())
    text = F.make_valid_utf8(F.coalesce("text", F.lit("")))
    return docs.select(F.col("doc_id").cast("long"), text.alias("text")).mapInArrow(
        partial(
            _tokenize_and_split,
            definition=definition,
            max_tokens=max_tokens,
            end_id=end_id,
        ),
        "doc_id long, piece int, start long, length long, ids binary",
    )


def _build_tiktoken_encoding(config: dict) -> tiktoken.Encoding | None:
    """Build an equivalent, much faster tiktoken encoding for a plain byte-level BPE. Return None otherwise."""
    model = config["model"]
    added_tokens = config["added_tokens"]
    expected_pre_tokenizer = {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "use_regex": True,
    }
    if (
        model["type"] != "BPE"
        or config["normalizer"]
        or not expected_pre_tokenizer.items() <= (config["pre_tokenizer"] or {}).items()
        or any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        )
        or any(token["content"].split() != [token["content"]] for token in added_tokens)
    ):
        return None
    # tiktoken uses token ids as merge ranks, so the ids must follow the merge order.
    if [model["vocab"].get("".join(pair)) for pair in model["merges"]] != list(
        range(256, 256 + len(model["merges"]))
    ):
        return None
    # The vocabulary encodes visible bytes as Latin-1 characters and remaps the rest to code points starting at 256.
    remapped_bytes = [
        byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
    ]
    to_latin_1 = dict(enumerate(remapped_bytes, start=256))
    special = {token["content"]: token["id"] for token in added_tokens}
    ranks = {
        token.translate(to_latin_1).encode("latin-1"): token_id
        for token, token_id in model["vocab"].items()
        if token_id < 256 + len(model["merges"])
    }
    return tiktoken.Encoding(
        "byte_level",
        pat_str=BYTE_LEVEL_PATTERN,
        mergeable_ranks=ranks,
        special_tokens=special,
    )


def _find_token_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask marking each space or newline that follows non-whitespace, plus the end of the data."""
    candidates = (
        np.flatnonzero(((data[2:] == 0x20) | (data[2:] == 0x0A)) & (data[1:-1] > 0x20))
        + 2
    )
    preceding_bytes = data[candidates - 2].astype(np.uint16) << 8 | data[candidates - 1]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[candidates] = ~np.isin(
        preceding_bytes, UNICODE_SPACE_SUFFIXES, kind="table"
    )
    is_boundary[-1] = True
    return is_boundary


class BulkTokenizer:
    """Batch tokenizer that encodes each distinct word once and matches the JSON-defined tokenizer's ids exactly.

    A byte-level BPE never merges across the boundaries from ``_find_token_boundaries``, so texts can be split into
    words there. Other tokenizer types fall back to encoding whole texts.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.engine = _build_tiktoken_encoding(json.loads(definition))
        if self.engine is not None:
            tokens = self.engine.decode_tokens_bytes(range(self.engine.n_vocab))
            self.token_lengths = np.array([len(token) for token in tokens])
            self.words = pa.array([], pa.large_binary())
            self.word_ids = pa.array([], pa.large_list(pa.uint32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and their offsets: the start of each text, then the total length."""
        if self.engine is None:
            encodings = self.tokenizer.encode_batch_fast(
                texts.to_pylist(), add_special_tokens=False
            )
            ids = pa.array(
                [encoding.ids for encoding in encodings], pa.large_list(pa.uint32())
            )
            return ids.flatten().to_numpy(), ids.offsets.to_numpy()

        data, text_offsets = get_text_buffers(texts)
        is_boundary = _find_token_boundaries(data)
        is_boundary[text_offsets] = True
        offsets = np.flatnonzero(is_boundary)
        words = pa.Array.from_buffers(
            pa.large_binary(),
            len(offsets) - 1,
            [None, pa.py_buffer(offsets), pa.py_buffer(data)],
        )
        # Put cached words first so their dictionary indices stay stable.
        encoded = pa.concat_arrays([self.words, words]).dictionary_encode()
        codes = encoded.indices[len(self.words) :]
        word_ids = pa.concat_arrays(
            [self.word_ids, self._merge_words(encoded.dictionary[len(self.words) :])]
        )
        self.words, self.word_ids = (
            encoded.dictionary[:WORD_CACHE_SIZE],
            word_ids[:WORD_CACHE_SIZE],
        )
        ids = word_ids.take(codes)
        return (
            ids.flatten().to_numpy(),
            ids.offsets.to_numpy()[offsets.searchsorted(text_offsets)],
        )

    def _merge_words(self, words: pa.Array) -> pa.Array:
        """Return the token ids of each word. Adjacent words separated by a token boundary are encoded in one call."""
        data, offsets = get_text_buffers(words)
        spans = pairwise(
            [0, *offsets[~_find_token_boundaries(data)[offsets]], len(data)]
        )
        ids = np.concatenate(
            [self._merge(data[start:end].tobytes().decode()) for start, end in spans]
        )
        token_offsets = np.concatenate([[0], np.cumsum(self.token_lengths[ids])])
        return pa.LargeListArray.from_arrays(token_offsets.searchsorted(offsets), ids)

    def _merge(self, text: str) -> np.ndarray:
        try:
            return self.engine.encode_to_numpy(text, allowed_special="all")
        except ValueError:
            # tiktoken's regex engine overflows its stack on about a million consecutive spaces.
            return np.array(
                self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32
            )


def _tokenize_and_split(
    batches: Iterator[pa.RecordBatch],
    definition: Broadcast,
    max_tokens: int,
    end_id: int,
) -> Iterator[pa.RecordBatch]:
    tokenizer = BulkTokenizer(definition.value)
    for batch in iter_text_slices(batches):
        ids, offsets = tokenizer.encode(batch["text"])
        ids = np.insert(ids, offsets[1:], end_id).astype("<u4", copy=False)
        n_full_pieces, first_length = np.divmod(np.diff(offsets), max_tokens)
        n_pieces = n_full_pieces + 1
        first_length = first_length + 1

        row_idx = np.repeat(np.arange(len(batch)), n_pieces)
        piece_idx = np.arange(len(row_idx)) - (np.cumsum(n_pieces) - n_pieces)[row_idx]
        length = np.where(piece_idx == 0, first_length[row_idx], max_tokens)
        start = first_length[row_idx] + piece_idx * max_tokens - length
        byte_offsets = np.concatenate([[0], 4 * np.cumsum(length)]).astype(np.int32)
        blobs = pa.Array.from_buffers(
            pa.binary(),
            len(row_idx),
            [None, pa.py_buffer(byte_offsets), pa.py_buffer(ids)],
        )
        yield pa.record_batch(
            [
                batch["doc_id"].take(row_idx),
                piece_idx.astype(np.int32),
                start,
                length,
                blobs,
            ],
            ["doc_id", "piece", "start", "length", "ids"],
        )


def enumerate_packing_patterns(histogram: np.ndarray) -> np.ndarray:
    """Return all descending triples of observed lengths that fill a sequence exactly. Length 0 means no piece."""
    max_tokens = len(histogram) - 1
    present = histogram > 0
    present[0] = True
    lengths = np.flatnonzero(present)
    middle, shortest = (
        grid.ravel()
        for grid in np.meshgrid(*(lengths[lengths <= max_tokens // n] for n in (2, 3)))
    )
    longest = max_tokens - middle - shortest
    return np.column_stack([longest, middle, shortest])[
        (longest >= middle) & (middle >= shortest) & present[longest]
    ]


def fit_pattern_counts(patterns: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Solve for the non-negative pattern counts that minimize the squared error against the length histogram.

    Uses the Lawson-Hanson active set method. The selected patterns, at most as many as there are lengths, occupy
    indexed slots. The inverse of their Gram matrix gets a rank-one update whenever a pattern is added or removed.
    """
    n_lengths = len(histogram)
    columns = np.ascontiguousarray(patterns.T)
    selected = np.zeros(n_lengths, np.intp)
    is_used = np.zeros(n_lengths, bool)
    weights = np.zeros(n_lengths)
    # The inverse is ``base_inv + left.T @ right``. Batching rank-one updates is much faster than applying each one.
    base_inv = np.zeros((n_lengths, n_lengths))
    left = np.empty((0, n_lengths))
    right = np.empty((0, n_lengths))
    tolerance = 1e-7 * histogram[:-1].max(initial=1)

    # The iteration limit only guards against cycling caused by rounding errors. Any weights yield a valid packing.
    for _ in range(8 * n_lengths if len(patterns) else 0):
        residual = histogram - np.bincount(
            columns[:, selected].ravel(), np.tile(weights, 3), n_lengths
        )
        residual[0] = 0
        gains = residual[columns[0]] + residual[columns[1]] + residual[columns[2]]
        gains[selected[is_used]] = 0
        entering, slot = gains.argmax(), is_used.argmin()

        length_counts = np.bincount(patterns[entering], minlength=n_lengths)
        length_counts[0] = 0
        gram_row = length_counts[columns[:, selected]].sum(axis=0) * is_used
        nonzero_slots = np.flatnonzero(gram_row)
        direction = (
            -(
                gram_row[nonzero_slots] @ base_inv[nonzero_slots]
                + left @ gram_row @ right
            )
            * is_used
        )
        schur_complement = length_counts @ length_counts + gram_row @ direction
        if gains[entering] <= tolerance or schur_complement < 1e-9:
            break
        selected[slot], is_used[slot], direction[slot] = entering, True, 1
        left = np.vstack([left, direction])
        right = np.vstack([right, direction / schur_complement])
        optimum = weights + direction * gains[entering] / schur_complement

        # Step toward the least-squares optimum, removing each pattern whose weight reaches zero.
        while (negative_slots := np.flatnonzero(optimum < 0)).size:
            step_sizes = weights[negative_slots] / (
                weights[negative_slots] - optimum[negative_slots]
            )
            leaving = negative_slots[step_sizes.argmin()]
            weights += step_sizes.min() * (optimum - weights)
            inv_row = (base_inv[leaving] + left[:, leaving] @ right) * is_used
            left = np.vstack([left, inv_row])
            right = np.vstack([right, -inv_row / inv_row[leaving]])
            is_used[leaving] = False
            optimum = (
                optimum - inv_row * optimum[leaving] / inv_row[leaving]
            ) * is_used
        weights = optimum
        if len(left) >= 32:
            base_inv += left.T @ right
            left, right = left[:0], right[:0]
    return np.bincount(selected[is_used], weights[is_used], len(patterns))


def best_fit_decreasing(histogram: np.ndarray) -> list[SequenceLayout]:
    """Pack pieces, longest first, into the tightest-fitting sequence. Identical layouts are processed as a group."""
    max_tokens = len(histogram) - 1
    by_capacity: list[list[SequenceLayout]] = [[] for _ in range(max_tokens + 1)]
    for length in np.flatnonzero(histogram)[::-1].tolist():
        n_remaining = int(histogram[length])
        while n_remaining:
            capacity = next(
                (
                    capacity
                    for capacity in range(length, max_tokens)
                    if by_capacity[capacity]
                ),
                max_tokens,
            )
            n_per_seq = min(capacity // length, n_remaining)
            n_open, pieces = (
                by_capacity[capacity].pop()
                if by_capacity[capacity]
                else (n_remaining // n_per_seq, Counter())
            )
            n_filled = min(n_open, n_remaining // n_per_seq)
            by_capacity[capacity - n_per_seq * length].append(
                (n_filled, pieces + Counter({length: n_per_seq}))
            )
            if n_filled < n_open:
                by_capacity[capacity].append((n_open - n_filled, pieces))
            n_remaining -= n_filled * n_per_seq
    return list(chain.from_iterable(by_capacity))


def plan_sequences(histogram: np.ndarray) -> list[SequenceLayout]:
    """Return sequence layouts that together hold exactly ``histogram[n]`` pieces of each length ``n``."""
    patterns = enumerate_packing_patterns(histogram)
    pattern_counts = fit_pattern_counts(patterns, histogram)
    remaining, layouts = histogram.copy(), []
    for idx in sorted(
        np.flatnonzero(pattern_counts), key=lambda idx: -patterns[idx, 0]
    ):
        pieces = Counter(length for length in patterns[idx].tolist() if length)
        # The least-squares solution may require more pieces of a length than are available.
        n_sequences = min(
            int(pattern_counts[idx] + 1e-6),
            *(int(remaining[length]) // n for length, n in pieces.items()),
        )
        if n_sequences:
            layouts.append((n_sequences, pieces))
            for length, n in pieces.items():
                remaining[length] -= n * n_sequences
    return layouts + best_fit_decreasing(remaining)


def pack_pieces(pieces: DataFrame, max_tokens: int = 1024) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with ``doc_id``, ``piece`` and a ``length`` from 1 to ``max_tokens``.

    Sequence ids start at 0, and pieces are contiguous from offset 0. Duplicate rows are packed separately. Other
    columns are preserved unless they share a name with a new column. Empty input returns an empty DataFrame.
    """
    staging_dir = new_run_dir(pieces.sparkSession, "pack_pieces")
    pieces.write.parquet(staging_dir)
    return _assign_pieces_to_sequences(
        pieces.sparkSession.read.parquet(staging_dir), max_tokens
    )


def _assign_pieces_to_sequences(pieces: DataFrame, max_tokens: int) -> DataFrame:
    """Implement ``pack_pieces`` for a materialized DataFrame, which is cheap to scan multiple times."""
    spark = pieces.sparkSession
    histogram = np.zeros(max_tokens + 1, np.int64)
    valid_length = F.when(F.col("length").between(1, max_tokens), F.col("length"))
    for length, count in pieces.groupBy(valid_length).count().collect():
        if length is None:
            raise ValueError(f"{count} pieces have no length from 1 to {max_tokens}")
        histogram[length] = count

    # Assign each layout a rank range for each of its lengths. Every layout exhausts a length or an earlier layout, or
    # is a selected pattern, so the layout count is at most a small multiple of max_tokens.
    rank_ranges = []
    next_rank = Counter()
    first_sequence = 0
    for n_sequences, layout in plan_sequences(histogram):
        offset = 0
        for length, n_per_seq in layout.items():
            end_rank = next_rank[length] + n_sequences * n_per_seq
            rank_ranges.append(
                (length, next_rank[length], end_rank, n_per_seq, first_sequence, offset)
            )
            next_rank[length], offset = end_rank, offset + n_per_seq * length
        first_sequence += n_sequences
    plan = spark.createDataFrame(
        rank_ranges,
        "length long, first_rank long, end_rank long, n_each long, first_sequence long, first_offset long",
    )

    hashed = pieces.select(
        F.struct("*").alias("row"),
        "length",
        F.xxhash64("doc_id", "piece").alias("draw"),
    )
    bucket_bits = int(spark.conf.get("spark.sql.shuffle.partitions")).bit_length() + 1
    ranked = add_exclusive_running_total(
        hashed,
        "length",
        F.shiftright("draw", 64 - bucket_bits),
        [F.col("draw")],
        F.lit(1),
        "rank",
    )
    relative_rank = F.col("rank") - F.col("first_rank")
    n_per_seq = F.col("n_each")
    assigned_row = (
        F.col("row")
        .withField(
            "sequence_id", F.col("first_sequence") + F.floor(relative_rank / n_per_seq)
        )
        .withField(
            "offset",
            F.col("first_offset") + relative_rank % n_per_seq * F.col("length"),
        )
    )
    return (
        ranked.join(F.broadcast(plan), "length")
        .filter((relative_rank >= 0) & (F.col("rank") < F.col("end_rank")))
        .select(assigned_row.alias("row"))
        .select("row.*")
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Aggregate packed pieces into one row per sequence, with ``ids`` and ``pieces`` metadata for attention masks.

    Rows are not deduplicated. Null ``ids`` are treated as empty, a null ``doc_id`` is preserved, and other columns are
    ignored. Empty input returns an empty DataFrame.
    """
    sorted_pieces = F.sort_array(
        F.collect_list(
            F.struct(*PIECE_FIELDS, F.coalesce("ids", F.lit(b"")).alias("ids"))
        )
    )
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.transform("pieces", lambda piece: piece.dropFields("ids")).alias(
                "pieces"
            ),
        )
    )


def build_sequences(pieces: DataFrame, max_tokens: int = 1024) -> DataFrame:
    """Pack the output of ``tokenize_pieces`` and return sequences in the ``assemble_sequences`` schema.

    A piece of length ``max_tokens`` forms its own sequence, so only the token ids of shorter pieces are shuffled.
    Packed sequence ids start at 0, and full-length pieces get non-consecutive ids from ``FIRST_FULL_SEQUENCE``.
    Duplicate rows are packed separately and other columns are ignored. Empty input returns an empty DataFrame.
    """
    staging_dir = new_run_dir(pieces.sparkSession, "build_sequences")
    sequence_id = (FIRST_FULL_SEQUENCE + F.monotonically_increasing_id()).alias(
        "sequence_id"
    )
    pieces.select(sequence_id, "doc_id", "piece", "length", "ids").write.parquet(
        staging_dir, compression="zstd"
    )
    pieces = pieces.sparkSession.read.parquet(staging_dir)
    is_full = F.col("length").eqNullSafe(max_tokens)

    packed_pieces = _assign_pieces_to_sequences(
        pieces.filter(~is_full).drop("sequence_id"), max_tokens
    )
    full_pieces = pieces.filter(is_full).withColumn("offset", F.lit(0).cast("long"))
    # A sequence's pieces are rarely colocated before the shuffle, so partial aggregation would only sort the ids twice.
    return assemble_sequences(packed_pieces.repartition("sequence_id")).unionByName(
        full_pieces.select(
            "sequence_id", "ids", F.array(F.struct(*PIECE_FIELDS)).alias("pieces")
        )
    )


def packed_sequences(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_file: str | None = None,
    max_tokens: int = 1024,
    end_id: int = 2,
) -> DataFrame:
    """Tokenize and pack the documents, and return each piece's sequence assignment and checksum.

    The tokenizer defaults to ``$TOKENIZER_DIR/byte_bpe_50k.json``. If ``output_dir`` is set, the assembled sequences
    are written to its ``packed_sequences`` subdirectory.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    tokenizer_file = tokenizer_file or os.path.join(
        os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"
    )
    pieces = tokenize_pieces(docs, tokenizer_file, max_tokens, end_id).withColumn(
        "ids_crc32", F.crc32("ids")
    )
    packed_pieces = pack_pieces(
        pieces if output_dir else pieces.drop("ids"), max_tokens
    )
    if output_dir:
        assemble_sequences(packed_pieces).write.parquet(
            f"{output_dir}/packed_sequences"
        )
    return packed_pieces.drop("ids")
