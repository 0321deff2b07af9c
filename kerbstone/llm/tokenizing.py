"""Tokenize text with a ``tokenizers`` vocabulary file, caching token ids to avoid re-encoding repeated words."""

from __future__ import annotations

import itertools
import os
import string
import unicodedata
from collections.abc import Callable, Iterable
from pathlib import Path

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from kerbstone.llm.arrays import (
    to_binary_column,
    get_bytes_and_offsets,
    lengths_to_offsets,
    spans,
)

# Token ids are stored in binary columns using this dtype.
TOKEN_TYPE = np.dtype("<u4")
# The concatenated token ids of several texts or words, and the start offset of each.
RaggedArray = tuple[np.ndarray, np.ndarray]

MAX_VOCABULARY_BYTES = 64 << 20
CACHE_SLOTS = 1 << 22
CACHE_BYTES = 48 << 20

# Covers every kind of split that the encoder makes, and the whitespace that it must not split.
_PROBE = "one of the  Rules, it's said:\n\n in 2024 (été) Été 中文 \t x y  z!! end.\nNext\n\nline "


def _byte_mask(members: Iterable[int]) -> np.ndarray:
    return np.isin(np.arange(256), list(members))


# In UTF-8, whitespace starts with an ASCII control character, a space, or one of these four lead bytes.
_OPENS_WORD = ~_byte_mask([*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])
_PRINTABLE = _byte_mask(range(0x21, 0x7F))
_LETTER = _byte_mask(string.ascii_letters.encode())
_ACCENTED_LEAD = 0xC3
_ACCENTED_TAIL = _byte_mask(
    chr(codepoint).encode()[1]
    for codepoint in range(0xC0, 0x100)
    if chr(codepoint).isalpha()
)
_PUNCTUATION = _byte_mask(b'!"#$%&()*+,.')


class _WordCache:
    """A fixed-size, direct-mapped cache of token ids. A word's 128-bit hash determines its slot and tag."""

    def __init__(self) -> None:
        self._slots = np.zeros(
            CACHE_SLOTS, [("tag", "u8"), ("start", "i4"), ("length", "i4")]
        )
        self._ids = bytearray()

    def ids_of(
        self, words: pa.DictionaryArray, encode: Callable[[list[str]], RaggedArray]
    ) -> RaggedArray:
        """Return the token ids of every word, calling ``encode`` on the distinct words that miss the cache."""
        if len(self._ids) > CACHE_BYTES:
            self._slots.fill(0)
            self._ids.clear()
        distinct_words = words.dictionary.to_numpy(zero_copy_only=False)
        hashes, tags = (
            np.frombuffer(
                b"".join(map(xxhash.xxh3_128_digest, distinct_words)), np.uint64
            )
            .reshape(-1, 2)
            .T
        )
        slots = (hashes % len(self._slots)).astype(np.int64)
        entries = self._slots.take(slots)
        misses = np.flatnonzero(entries["tag"] != tags)
        new_ids, offsets = encode(list(map(bytes.decode, distinct_words[misses])))
        starts = len(self._ids) // TOKEN_TYPE.itemsize + offsets[:-1]
        new_entries = np.rec.fromarrays(
            [tags[misses], starts, np.diff(offsets)], dtype=entries.dtype
        )
        self._slots[slots[misses]] = entries[misses] = new_entries
        self._ids += new_ids.tobytes()

        entries = entries.take(words.indices.to_numpy())
        ids = np.frombuffer(self._ids, TOKEN_TYPE).take(
            spans(entries["start"], entries["length"])
        )
        return ids, lengths_to_offsets(entries["length"])


class _CharTranslationTable(dict):
    """A ``str.translate`` table that maps each letter to its normalized, pre-tokenized form for the BPE model.

    A letter that would split a word maps to the ``SPLITS`` sentinel.
    """

    SPLITS = "\0"

    def __init__(self, tokenizer: Tokenizer):
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        self[ord(" ")] = self._pieces(" a")[-1].removesuffix("a")

    def __missing__(self, codepoint: int) -> str:
        first, *rest = self._pieces(f"a{chr(codepoint)}a")
        self[codepoint] = self.SPLITS if rest else first[1:-1]
        return self[codepoint]

    def _pieces(self, text: str) -> list[str]:
        text = self._normalizer.normalize_str(text) if self._normalizer else text
        return (
            [piece for piece, _ in self._splitter.pre_tokenize_str(text)]
            if self._splitter
            else [text]
        )


class WordEncoder:
    """Produces the same token ids as tokenizing whole texts, several times faster.

    BPE tokenizers pre-tokenize a text into words and punctuation before merging. This encoder splits texts at
    guaranteed pre-tokenization boundaries and tokenizes only the words missing from a bounded cache. If that
    changes the encoding of a probe sentence, it falls back to tokenizing whole texts. Special token
    strings are treated as ordinary text.
    """

    def __init__(self, definition: str, end_id: int):
        self._end_id = end_id
        self._cache = _WordCache()
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._spelling = _CharTranslationTable(self._tokenizer)
        probe = pa.array([_PROBE])
        self.goes_by_word = np.array_equal(
            self._encode_words(probe)[0], self._encode_whole(probe)[0]
        )

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Return the concatenated token ids, with the end id after each text, and the start offset of each text."""
        ids, offsets = (
            self._encode_words(texts)
            if self.goes_by_word
            else self._encode_whole(texts)
        )
        return np.insert(ids, offsets[1:], self._end_id), offsets + np.arange(
            len(offsets)
        )

    def _encode_whole(self, texts: pa.Array) -> RaggedArray:
        return _to_ragged_array(
            [
                self._tokenizer.encode(text, add_special_tokens=False).ids
                for text in texts.to_pylist()
            ]
        )

    def _encode_words(self, texts: pa.Array) -> RaggedArray:
        data, text_offsets = get_bytes_and_offsets(texts)
        split_offsets = _find_split_offsets(data, text_offsets)
        ids, offsets = self._cache.ids_of(
            to_binary_column(data, split_offsets).dictionary_encode(), self._encode_new
        )
        return ids, offsets[np.searchsorted(split_offsets, text_offsets)]

    def _encode_new(self, words: list[str]) -> RaggedArray:
        """Encode uncached words.

        Alphabetic words go directly to the BPE model, as normalization and pre-tokenization cost far more than merging.
        """
        bpe_tokenize = self._tokenizer.model.tokenize
        encoded = []
        for word in words:
            is_normalized_alpha = word.removeprefix(
                " "
            ).isalpha() and unicodedata.is_normalized("NFKC", word)
            if is_normalized_alpha and _CharTranslationTable.SPLITS not in (
                translated := word.translate(self._spelling)
            ):
                encoded.append([token.id for token in bpe_tokenize(translated)])
            else:
                encoded.append(
                    self._tokenizer.encode(word, add_special_tokens=False).ids
                )
        return _to_ragged_array(encoded)


def _find_split_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets at which to split texts into words.

    Splits occur at text boundaries, before a word's leading space, between a letter and following
    punctuation, and after an isolated newline.
    """
    is_split = np.zeros(len(data) + 1, bool)
    positions = np.flatnonzero(data[1:-1] <= ord(".")) + 1
    previous = data.take(positions - 1)
    current = data.take(positions)
    precedes_word = _OPENS_WORD.take(data.take(positions + 1))
    follows_letter = _LETTER.take(previous) | (
        (data.take(positions - 2) == _ACCENTED_LEAD) & _ACCENTED_TAIL.take(previous)
    )
    is_split[positions] = ((current == ord(" ")) & precedes_word) | (
        _PUNCTUATION.take(current) & follows_letter
    )
    is_split[
        positions[(current == ord("\n")) & precedes_word & _PRINTABLE.take(previous)]
        + 1
    ] = True
    is_split[text_offsets] = True
    return np.flatnonzero(is_split)


def _to_ragged_array(ids: list[list[int]]) -> RaggedArray:
    return np.fromiter(
        itertools.chain.from_iterable(ids), TOKEN_TYPE
    ), lengths_to_offsets(np.fromiter(map(len, ids), np.int64))


def make_encoder_factory(
    spark: SparkSession, tokenizer_file: str, end_id: int
) -> Callable[[], WordEncoder]:
    """Broadcast a local vocabulary file and return a function that tasks call to get their worker's encoder."""
    if os.path.getsize(tokenizer_file) > MAX_VOCABULARY_BYTES:
        raise ValueError(
            f"{tokenizer_file} is larger than {MAX_VOCABULARY_BYTES} bytes."
        )
    broadcast = spark.sparkContext.broadcast(
        {"definition": Path(tokenizer_file).read_text(encoding="utf-8")}
    )

    def get_encoder() -> WordEncoder:
        # Workers retain broadcast values, so the word cache is reused across tasks.
        if "encoder" not in broadcast.value:
            broadcast.value["encoder"] = WordEncoder(
                broadcast.value["definition"], end_id
            )
        return broadcast.value["encoder"]

    return get_encoder
