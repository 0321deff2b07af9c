"""Statistics for a batch of texts: counts of character classes, duplicate lines and repeated passages."""

from __future__ import annotations

import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from kerbstone.llm.arrays import offsets_to_row_indices, rank_hashes, sorted_distinct
from kerbstone.llm.words import EncodedWords, code_points, extend_hashes

CHARACTER_CLASSES = (
    "space",
    "letter",
    "capital",
    "digit",
    "stop",
    "exclamation",
    "punctuation",
    "symbol",
    "other",
)
SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 5

_LISTED_CLASSES = {
    " \t\n\v\f\r": "space",
    ".,": "stop",
    "!?": "exclamation",
    SYMBOLS: "symbol",
}
_CLASS_OF_CATEGORY = {"L": "letter", "M": "letter", "N": "digit", "P": "punctuation"}


def character_class(character: str) -> str:
    category = unicodedata.category(character)
    default_class = (
        "capital"
        if category in ("Lu", "Lt")
        else _CLASS_OF_CATEGORY.get(category[0], "other")
    )
    return next(
        (name for members, name in _LISTED_CLASSES.items() if character in members),
        default_class,
    )


def row_histograms(
    row_indices: np.ndarray, bins: np.ndarray, n_rows: int, n_bins: int
) -> np.ndarray:
    return np.bincount(row_indices * n_bins + bins, minlength=n_rows * n_bins).reshape(
        n_rows, n_bins
    )


def character_class_histograms(texts: pa.Array) -> np.ndarray:
    """Count the characters in each of ``CHARACTER_CLASSES`` for every text."""
    codepoints, offsets = code_points(texts)
    occurrences = np.bincount(codepoints)
    classes = np.zeros(len(occurrences), np.uint8)
    for codepoint in np.flatnonzero(occurrences):
        classes[codepoint] = CHARACTER_CLASSES.index(character_class(chr(codepoint)))
    return row_histograms(
        offsets_to_row_indices(offsets),
        classes.take(codepoints),
        len(texts),
        len(CHARACTER_CLASSES),
    )


def count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    """Count the non-blank lines in each text that duplicate an earlier line."""
    lines = pc.split_pattern(texts, "\n")
    has_word = (
        pc.binary_length(pc.ascii_trim_whitespace(lines.flatten())).to_numpy() > 0
    )
    row_indices = offsets_to_row_indices(lines.offsets.to_numpy())[has_word]
    distinct_keys = sorted_distinct(
        row_indices << 32
        | lines.flatten().dictionary_encode().indices.to_numpy()[has_word]
    )
    return np.bincount(row_indices, minlength=len(texts)) - np.bincount(
        distinct_keys >> 32, minlength=len(texts)
    )


def count_repeated_words(words: EncodedWords) -> np.ndarray:
    """Count the words in each text covered by an n-gram of ``REPEAT_WINDOW`` words that repeats within that text."""
    row_indices = offsets_to_row_indices(words.offsets)
    codes = words.codes.astype(np.uint64)
    hashes = row_indices.astype(np.uint64) + 1
    for step in range(REPEAT_WINDOW):
        hashes = extend_hashes(hashes, np.roll(codes, -step))
    starts = np.flatnonzero(
        np.arange(len(codes)) + REPEAT_WINDOW <= words.offsets[1:].take(row_indices)
    )
    _, ngram_ids = rank_hashes(hashes.take(starts))
    repeat_starts = starts[np.bincount(ngram_ids).take(ngram_ids) > 1]
    is_covered = np.zeros(len(codes), bool)
    for step in range(REPEAT_WINDOW):
        is_covered[repeat_starts + step] = True
    return np.bincount(row_indices[is_covered], minlength=len(words.offsets) - 1)
