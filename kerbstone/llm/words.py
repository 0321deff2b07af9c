"""Word tokenisation, code point extraction and n-gram hashing for batches of text."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from kerbstone.llm.arrays import get_bytes_and_offsets, lengths_to_offsets

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# The multipliers of the SplitMix64 finaliser.
_HASH_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


class EncodedWords(NamedTuple):
    """Dictionary-encoded words. Text ``i`` consists of ``vocabulary[codes[offsets[i]:offsets[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray


def split_words(texts: pa.Array) -> EncodedWords:
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    is_word = pc.binary_length(tokens).to_numpy() > 0
    encoded = tokens.filter(is_word).dictionary_encode()
    return EncodedWords(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        lengths_to_offsets(is_word)[token_lists.offsets.to_numpy()],
    )


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated Unicode code points of all texts, and the offset at which each text starts."""
    points = np.frombuffer(
        str(get_bytes_and_offsets(texts)[0], "utf-8").encode("utf-32-le"), "<u4"
    )
    return points, lengths_to_offsets(pc.utf8_length(texts).to_numpy())


def string_hashes(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string that is stable across processes."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def extend_hashes(hashes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the updated 64-bit hashes after appending one value to each sequence."""
    mixed = hashes * _HASH_MULTIPLIERS[0]
    mixed ^= mixed >> np.uint64(29)
    mixed += values
    mixed *= _HASH_MULTIPLIERS[1]
    mixed ^= mixed >> np.uint64(32)
    return mixed
