"""Vectorized utilities for whitespace tokenization and n-gram hashing."""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

WHITESPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Intermediate arrays use tens of bytes per byte of text, so tasks process this much text at a time to bound memory.
SLICE_BYTES = 2 * 2**20


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words of a batch of texts, in order: each word's ``vocabulary`` index and text index."""

    vocabulary: pa.Array
    codes: np.ndarray
    text_no: np.ndarray
    n_texts: int

    def per_text(self, weights: np.ndarray | None = None) -> np.ndarray:
        """Count the words in each text, or sum their ``weights``, which are given per vocabulary entry."""
        return np.bincount(
            self.text_no, None if weights is None else weights[self.codes], self.n_texts
        )


def iter_text_slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices with about ``SLICE_BYTES`` of ``text``, which must be non-null."""
    for batch in batches:
        slice_ids = (
            np.cumsum(pc.binary_length(batch["text"]).to_numpy(), dtype=np.int64)
            // SLICE_BYTES
        )
        for start, end in pairwise(
            [*np.flatnonzero(np.diff(slice_ids, prepend=-1)), len(batch)]
        ):
            yield batch.slice(start, end - start)
        # Arrow's memory pool would otherwise retain freed pages, even while this worker is idle between tasks.
        pa.default_memory_pool().release_unused()


def get_text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets: each text's start, then the total length."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts on ASCII whitespace."""
    tokens = pc.ascii_split_whitespace(texts)
    encoded = tokens.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    text_indices = np.repeat(
        np.arange(len(texts)), pc.list_value_length(tokens).to_numpy()
    )
    # Drop the empty tokens produced by leading or trailing whitespace.
    is_word = codes != pc.index(encoded.dictionary, "").as_py()
    return TokenizedTexts(
        encoded.dictionary, codes[is_word], text_indices[is_word], len(texts)
    )


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on uint64 in which each output bit depends on every input bit."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def hash_word_windows(
    words: TokenizedTexts, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of the ``width``-word window starting at each word, and a mask of the full-length windows.

    Windows are truncated at the end of their text, so the trailing ones are shorter.
    """
    vocab_bytes = words.vocabulary.cast(pa.large_binary()).to_numpy(
        zero_copy_only=False
    )
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
    )
    # Zero-pad between texts so that no window crosses a text boundary.
    positions = np.arange(len(words.codes)) + words.text_no * width
    n_positions = len(words.codes) + words.n_texts * width
    padded = np.zeros(n_positions + width, np.uint64)
    padded[positions] = word_hashes[words.codes] | 1
    hashes = np.zeros(n_positions, np.uint64)
    for offset in range(width):
        hashes *= np.uint64(0xD1B54A32D192ED03)
        hashes += padded[offset : offset + n_positions]
    return splitmix64_mix(hashes[positions]), padded[positions + width - 1] != 0


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask of the first value in each run of equal values. On sorted input, it selects the distinct values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask
