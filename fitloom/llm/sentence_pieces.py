"""SentencePiece BPE encoding and decoding, with output identical to the SentencePiece library.

BPE repeatedly merges the highest-scoring adjacent pair until no merge applies. The result is the unique segmentation
in which all adjacent pieces are *compatible*: running BPE on their concatenation returns the same two pieces (Berglund
and van der Merwe, 2023). Instead of applying merges, the encoder searches for that segmentation from left to right:

1. An Aho-Corasick automaton finds the longest piece that starts at each position.
2. A piece is accepted if it is compatible with the previous one. Otherwise its longest prefix is tried next.
3. If no piece is accepted, the position is marked in a bitset and the search backtracks by one piece. No piece may end
   at a marked position again, which keeps the search linear.

Encoding and decoding are both projections, so neither shuffles. Tasks pre-tokenize texts in batches and encode each
distinct word once. The library is only used for the protobuf schema of the model file, which is read on the driver.
"""

import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise
from pathlib import Path
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from fitloom.llm.text import get_text_buffers, iter_text_slices

# SentencePiece's escape character for a space. In input text, it is treated as a space.
SPACE_MARKER = "▁"
ID_TYPE = np.dtype("<u4")
# Per-task LRU cache limits: entries in each of the word and piece-pair caches, and the longest word to cache.
CACHE_ENTRIES = 2**18
MAX_CACHED_WORD_BYTES = 48


class PieceModel(NamedTuple):
    """A parsed BPE model. ``pieces`` maps each piece to its id and score, and ``prefix`` is prepended to each text."""

    pieces: dict[str, tuple[int, float]]
    byte_ids: list[int]
    begin_id: int
    end_id: int
    unknown_id: int
    unknown_text: str
    n_ids: int
    prefix: str


def read_model(model_file: str) -> PieceModel:
    """Load a SentencePiece model. Raise ``ValueError`` on unsupported features rather than risk incorrect output."""
    model = ModelProto.FromString(Path(model_file).read_bytes())
    types = ModelProto.SentencePiece
    trainer = model.trainer_spec
    normalizer = model.normalizer_spec
    unsupported = {
        "another model type than BPE": trainer.model_type != TrainerSpec.BPE,
        "no byte fallback": not trainer.byte_fallback,
        "character normalization": normalizer.precompiled_charsmap
        or model.denormalizer_spec.precompiled_charsmap,
        "rewritten white space": normalizer.remove_extra_whitespaces
        or not normalizer.escape_whitespaces,
        "blanks as suffixes": trainer.treat_whitespace_as_suffix,
        "user-defined or unused pieces": {types.USER_DEFINED, types.UNUSED}
        & {entry.type for entry in model.pieces},
    }
    if found := [feature for feature, is_used in unsupported.items() if is_used]:
        raise ValueError(
            f"{model_file} is not supported, since it has {', '.join(found)}."
        )

    ids = {entry.piece: piece_id for piece_id, entry in enumerate(model.pieces)}
    normal_pieces = (entry for entry in model.pieces if entry.type == types.NORMAL)
    return PieceModel(
        pieces={
            entry.piece.replace(SPACE_MARKER, " "): (ids[entry.piece], entry.score)
            for entry in normal_pieces
        },
        byte_ids=[ids[f"<0x{byte:02X}>"] for byte in range(256)],
        begin_id=ids[trainer.bos_piece],
        end_id=ids[trainer.eos_piece],
        unknown_id=ids[trainer.unk_piece],
        unknown_text=trainer.unk_surface,
        n_ids=len(ids),
        prefix=" " * normalizer.add_dummy_prefix,
    )


def encode_texts(
    docs: DataFrame,
    model_file: str,
    add_bos: bool = True,
    add_eos: bool = True,
    packed: bool = False,
) -> DataFrame:
    """Tokenize ``text`` into an ``ids`` column: an array or, if ``packed``, binary little-endian uint32 values.

    Null or empty text yields only the BOS and EOS ids. Long texts are encoded in linear time without truncation.
    Invalid UTF-8 is treated as U+FFFD. All rows are preserved, including duplicates, and empty input gives empty
    output. An existing ``ids`` column is replaced, and other columns pass through.
    """
    model = docs.sparkSession.sparkContext.broadcast(read_model(model_file)._asdict())

    @F.arrow_udf("binary" if packed else "array<int>")
    def encode(text_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = PieceEncoder(PieceModel(**model.value))
        for batch in iter_text_slices(
            pa.record_batch({"text": texts}) for texts in text_batches
        ):
            ids, offsets = encoder.encode(batch["text"], add_bos, add_eos)
            if packed:
                yield _as_binary(ids, offsets * ID_TYPE.itemsize).cast(pa.binary())
            else:
                yield pa.ListArray.from_arrays(offsets, ids.astype(np.int32))

    return docs.withColumn(
        "ids", encode(F.make_valid_utf8(F.coalesce("text", F.lit(""))))
    )


def decode_ids(df: DataFrame, model_file: str) -> DataFrame:
    """Detokenize ``ids`` into a ``decoded`` column. Ids may be an array or packed, and need not come from the encoder.

    BOS and EOS ids produce no text, and each byte id outside a valid UTF-8 sequence decodes to U+FFFD. Null or empty
    ids give an empty string, null elements are skipped, and out-of-vocabulary ids raise an error. All rows are
    preserved regardless of length. An existing ``decoded`` column is replaced, and other columns pass through.
    """
    model = df.sparkSession.sparkContext.broadcast(read_model(model_file)._asdict())

    @F.arrow_udf("string")
    def decode(id_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = PieceDecoder(PieceModel(**model.value))
        for batch in iter_text_slices(
            pa.record_batch({"text": _as_packed(ids)}) for ids in id_batches
        ):
            data, offsets = get_text_buffers(batch["text"])
            if (offsets % ID_TYPE.itemsize).any():
                raise ValueError("Packed ids take four bytes each.")
            yield decoder.decode(data.view(ID_TYPE), offsets // ID_TYPE.itemsize)

    # Marked nondeterministic so that Spark does not fuse it with an upstream encode UDF, which would then run twice.
    return df.withColumn("decoded", decode.asNondeterministic()("ids"))


def _as_binary(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from a data buffer and byte offsets, without copying the data."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def _as_packed(ids: pa.Array) -> pa.Array:
    """Normalize array or packed ids to packed binary with no nulls."""
    if not pa.types.is_nested(ids.type):
        return ids.fill_null(b"")
    values = ids.flatten()
    cumulative_valid = np.r_[
        0, np.cumsum(values.is_valid().to_numpy(zero_copy_only=False))
    ]
    offsets = cumulative_valid[
        np.r_[0, np.cumsum(pc.list_value_length(ids).fill_null(0))]
    ]
    return _as_binary(
        values.drop_null().cast(pa.uint32()).to_numpy().astype(ID_TYPE),
        offsets * ID_TYPE.itemsize,
    )


class PieceEncoder:
    """Per-task BPE encoder with LRU caches for encoded words and piece-pair compatibility."""

    def __init__(self, model: PieceModel):
        self.model = model
        self.byte_ids = np.array(model.byte_ids, ID_TYPE)
        self.scores = {piece: score for piece, (_, score) in model.pieces.items()}
        self.packed_ids = {
            piece: id_.to_bytes(ID_TYPE.itemsize, "little")
            for piece, (id_, _) in model.pieces.items()
        }

        # Every single character also counts as a piece. Out-of-vocabulary characters use byte fallback afterwards.
        self.automaton = ahocorasick.Automaton()
        self.shorter = {}
        for piece in (piece for piece in model.pieces if len(piece) > 1):
            self.automaton.add_word(piece, (len(piece) - 1, piece))
            prefixes = (piece[:end] for end in range(len(piece) - 1, 1, -1))
            self.shorter[piece] = next(
                (prefix for prefix in prefixes if prefix in model.pieces), piece[0]
            )
        self.automaton.make_automaton()

        # No merge can cross a character boundary whose byte pair occurs in no piece, so it is safe to split there.
        data, offsets = get_text_buffers(pa.array(list(model.pieces)))
        self.is_seam = np.tile(np.arange(256) >> 6 != 0b10, 256)
        self.is_seam[np.delete(_byte_pairs(data), offsets[1:-1] - 1)] = False

        self.is_compatible = lru_cache(CACHE_ENTRIES)(self._is_compatible)
        self.remembered_ids = lru_cache(CACHE_ENTRIES)(self._word_ids)

    def _is_compatible(self, left: str, right: str) -> bool:
        """Check whether BPE segments ``left + right`` into the same two pieces. ``left`` is empty at a word's start."""
        get_score, no_merge = self.scores.get, -np.inf
        parts = list(left + right)
        scores = [
            get_score(first + second, no_merge) for first, second in pairwise(parts)
        ]
        while scores and (best_score := max(scores)) > no_merge:
            idx = scores.index(best_score)
            parts[idx] += parts.pop(idx + 1)
            del scores[idx]
            if idx:
                scores[idx - 1] = get_score(parts[idx - 1] + parts[idx], no_merge)
            if idx < len(scores):
                scores[idx] = get_score(parts[idx] + parts[idx + 1], no_merge)
        return parts == ([left, right] if left else [right])

    def split(self, word: str) -> list[str]:
        """Segment a non-empty word into pieces by backtracking."""
        longest_match = [*word, None]
        for last_idx, (last_offset, piece) in self.automaton.iter(word):
            longest_match[last_idx - last_offset] = piece

        failed_bitset = bytearray(len(word) // 8 + 1)
        pieces, start, piece = [""], 0, longest_match[0]
        while piece is not None:
            end = start + len(piece)
            if not piece:
                failed_bitset[start >> 3] |= 1 << (start & 7)
                piece = pieces.pop()
                start -= len(piece)
            elif not failed_bitset[end >> 3] >> (end & 7) & 1 and self.is_compatible(
                pieces[-1], piece
            ):
                pieces.append(piece)
                start, piece = end, longest_match[end]
                continue
            piece = self.shorter.get(piece, "")
        return pieces[1:]

    def _word_ids(self, word: bytes) -> bytes:
        pieces = self.split(word.decode())
        return b"".join(
            [
                self.packed_ids.get(piece) or self.byte_ids[[*piece.encode()]].tobytes()
                for piece in pieces
            ]
        )

    def encode(
        self, texts: pa.Array, add_bos: bool, add_eos: bool
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated ids of all texts and their offsets: each text's start, then the total length."""
        prefixed = pc.if_else(
            pc.equal(texts, ""),
            texts,
            pc.binary_replace_slice(texts, 0, 0, self.model.prefix),
        )
        data, text_offsets = get_text_buffers(
            pc.replace_substring(prefixed, SPACE_MARKER, " ")
        )
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self.is_seam[_byte_pairs(data)]
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)

        words = _as_binary(data, boundaries).dictionary_encode()
        word_ids = [
            (
                self.remembered_ids(word)
                if len(word) <= MAX_CACHED_WORD_BYTES
                else self._word_ids(word)
            )
            for word in words.dictionary.to_numpy(zero_copy_only=False)
        ]
        packed, word_offsets = get_text_buffers(
            pa.array(word_ids, pa.large_binary()).take(words.indices)
        )
        ids = packed.view(ID_TYPE)
        offsets = (
            word_offsets[boundaries.searchsorted(text_offsets)] // ID_TYPE.itemsize
        )
        if add_bos:
            ids = np.insert(ids, offsets[:-1], self.model.begin_id)
            offsets = offsets + np.arange(len(offsets))
        if add_eos:
            ids = np.insert(ids, offsets[1:], self.model.end_id)
            offsets = offsets + np.arange(len(offsets))
        return ids, offsets


def _byte_pairs(data: np.ndarray) -> np.ndarray:
    return data[:-1].astype(np.uint16) << 8 | data[1:]


class PieceDecoder:
    """Decodes ids with a lookup table that holds each id's default and start-of-text surface forms, plus U+FFFD."""

    def __init__(self, model: PieceModel):
        surfaces = [b""] * model.n_ids
        surfaces[model.unknown_id] = model.unknown_text.encode()
        for byte, piece_id in enumerate(model.byte_ids):
            surfaces[piece_id] = bytes([byte])
        start_surfaces = surfaces.copy()
        for piece, (piece_id, _) in model.pieces.items():
            surfaces[piece_id], start_surfaces[piece_id] = (
                piece.encode(),
                piece.removeprefix(model.prefix).encode(),
            )
        self.n_ids = model.n_ids
        self.surfaces = pa.array(
            [*surfaces, *start_surfaces, "\ufffd".encode()], pa.large_binary()
        )
        self.is_visible = np.array([bool(surface) for surface in surfaces])
        self.lone_bytes = np.array(
            [surface[0] if len(surface) == 1 else 0 for surface in surfaces], np.uint8
        )

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode each id sequence delimited by ``offsets`` into a string."""
        if ids.max(initial=0) >= self.n_ids:
            raise ValueError(f"The model has no id {ids.max()}.")
        surface_indices = ids.astype(np.int32)
        visible_positions = np.append(np.flatnonzero(self.is_visible[ids]), len(ids))
        first_visible = visible_positions[visible_positions.searchsorted(offsets[:-1])]
        surface_indices[first_visible[first_visible < offsets[1:]]] += self.n_ids
        surface_indices[self._broken_bytes(ids, offsets)] = 2 * self.n_ids
        data, byte_offsets = get_text_buffers(self.surfaces.take(surface_indices))
        return _as_binary(data, byte_offsets[offsets]).cast(pa.string())

    def _broken_bytes(self, ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the positions of byte ids that do not form a valid UTF-8 sequence with adjacent byte ids."""
        positions = np.flatnonzero(self.lone_bytes[ids] >= 0x80)
        run_starts = np.flatnonzero(
            (np.diff(positions, prepend=0) > 1) | np.isin(positions, offsets)
        )
        runs = np.insert(self.lone_bytes[ids[positions]], run_starts, 0)
        # This round trip replaces each invalid UTF-8 byte with exactly one question mark.
        sanitized = (
            runs.tobytes().decode(errors="surrogateescape").encode(errors="replace")
        )
        return positions[np.frombuffer(sanitized, np.uint8)[runs > 0] == ord("?")]


def piece_round_trip(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_file: str | None = None,
) -> DataFrame:
    """Encode and decode every document, and return its token count and checksums of the ids and decoded text.

    The model defaults to ``piece_bpe_32k.model`` in ``$TOKENIZER_DIR``. If ``output_dir`` is set, the ids are written
    to ``piece_ids`` and read back for decoding.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    model_file = model_file or os.path.join(
        os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"
    )
    encoded = encode_texts(docs, model_file, packed=True).select("doc_id", "ids")
    if output_dir:
        encoded.write.parquet(f"{output_dir}/piece_ids")
        encoded = spark.read.parquet(f"{output_dir}/piece_ids")
    return decode_ids(encoded, model_file).select(
        "doc_id",
        (F.length("ids") / ID_TYPE.itemsize).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
