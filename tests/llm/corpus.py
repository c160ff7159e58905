"""Synthetic test documents and reference implementations to check the operators against."""

import random
import re
import string

DOCS_SCHEMA = "doc_id long, text string"
ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
# Synthetic edge cases: null, empty and blank strings, unusual whitespace and non-ASCII characters.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "\n\n",
    "one",
    "ONE",
    "Éa éa\x0bÉA\x0cß  \U0001f600\u00a0x \u2003 y\x1c z\x85 it's 12 \n  'll",
    "nul\x00 inside <|endoftext|> the text ",
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed: int, n_words: int, words_per_line: int = 12) -> str:
    """Generate text from random synthetic words, with no repeated passages."""
    rng = random.Random(seed)
    syllables = [
        "ka",
        "lo",
        "mi",
        "ren",
        "sto",
        "va",
        "ule",
        "dé",
        "nor",
        "a",
        "pi",
        "the",
    ]
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    return "\n".join(
        " ".join(words[start : start + words_per_line])
        for start in range(0, n_words, words_per_line)
    )


def make_near_duplicate(text: str, n_edits: int, seed: int) -> str:
    """Return a near-duplicate of ``text`` with ``n_edits`` randomly chosen words replaced."""
    words = split_words(text)
    for i in random.Random(seed).sample(range(len(words)), n_edits):
        words[i] = f"edit{seed}x{i}"
    return " ".join(words)
