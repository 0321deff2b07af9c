"""Quality filtering based on the distance between a text's histograms and per-language reference profiles.

Each language profile has two histograms: one of character classes and one of word frequency ranks. Ranks are
binned into log2 bands, which hold roughly equal proportions of a text and so keep sampling noise low.
A text is kept if it passes the base rules and both histograms are close to one profile by Jensen-Shannon distance.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kerbstone.functions.sql import quoted
from kerbstone.llm.arrays import offsets_to_row_indices
from kerbstone.llm.batches import (
    add_text_columns,
    limit_arrow_batch_size,
    to_record_batch,
    sanitize_text,
    slice_text_batches,
)
from kerbstone.llm.text_statistics import (
    CHARACTER_CLASSES,
    character_class_histograms,
    count_duplicate_lines,
    count_repeated_words,
    row_histograms,
)
from kerbstone.llm.words import EncodedWords, split_words
from kerbstone.runtime import collect_bounded, spread

MAX_LANGUAGES = 4096
# Bands cover ranks 1, 2-3, 4-7 and so on. An overflow bin holds all other words.
RANK_BANDS = 6
COMMON_WORDS = 2**RANK_BANDS - 1
SENTENCE_PUNCTUATION = ".,;:!?\"'()«»“”‘’¿¡"

METRICS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, "
    "kept boolean, nearest_lang string, char_distance double, word_distance double"
)


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for the base rules and the two histogram distances.

    The distances require at least ``min_chars`` characters and ``min_histogram_words`` words, respectively.
    Short texts still have sampling noise, so the effective limit is ``sqrt(limit ** 2 + noise / words)``.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    min_chars: int = 100
    min_histogram_words: int = 50
    max_char_distance: float = 0.22
    max_word_distance: float = 0.2
    noise: float = 4.0

    def fails_base(self, n_words: np.ndarray, n_repeated: np.ndarray) -> np.ndarray:
        return (n_words < self.min_words) | (
            100 * n_repeated > self.max_repeat_percent * n_words
        )


class LanguageProfile(NamedTuple):
    """A language's top words by descending frequency, with its character class and word rank histograms."""

    language: str | None
    common_words: list[str]
    characters: np.ndarray
    bands: np.ndarray


@dataclass(frozen=True)
class QualityFilter:
    references: list[LanguageProfile]
    rules: QualityThresholds

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        rules: QualityThresholds = QualityThresholds(),
        min_reference_words: int = 500,
        text: str = "text",
        language: str = "lang",
    ) -> QualityFilter:
        """Build language profiles from all documents that pass the base rules.

        Null is treated as a separate language. Languages with fewer than ``min_reference_words`` get no profile.
        """
        limit_arrow_batch_size(docs.sparkSession)
        schema = StructType.fromDDL("language string, kind string, item string, n long")
        texts = docs.select(
            F.col(quoted(language)).cast("string").alias("language"),
            sanitize_text(text).alias("text"),
        )
        counts = spread(texts).mapInArrow(
            partial(_profile_counts, rules, schema), schema
        )
        frequency_window = Window.partitionBy("language", "kind").orderBy(
            F.desc("n"), "item"
        )
        per_language = (
            counts.groupBy("language", "kind", "item")
            .agg(F.sum("n").alias("n"))
            .withColumn("rank", F.row_number().over(frequency_window))
            .where(F.col("rank") <= COMMON_WORDS)
            .groupBy("language")
            .agg(
                F.expr("sum(n) FILTER (WHERE kind = 'total') AS total"),
                F.expr(
                    "array_sort(collect_list(struct(rank, item, n)) FILTER (WHERE kind = 'word')) AS words"
                ),
                F.expr(
                    "map_from_entries(collect_list(struct(item, n)) FILTER (WHERE kind = 'class')) AS classes"
                ),
            )
            .where(F.col("total") >= max(min_reference_words, 1))
        )
        profiles = itertools.starmap(
            _build_language_profile,
            collect_bounded(per_language, MAX_LANGUAGES, "languages"),
        )
        return cls(
            sorted(
                profiles,
                key=lambda profile: (profile.language is None, profile.language),
            ),
            rules,
        )

    def transform(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Add the ``METRICS_SCHEMA`` columns, computed over each full text, replacing columns of the same names.

        A null text is treated as empty and fails the base rules. Distances are to the nearest language, with
        ties broken in code-point order, and are null for texts below the minimum lengths. With no profiles,
        only the base rules apply. Rows are evaluated independently, and empty input produces empty output.
        """
        return add_text_columns(spread(docs), text, self._measure, METRICS_SCHEMA)

    def keep(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Return the rows that pass the filter, unchanged."""
        metrics = self.transform(
            docs.select(F.struct("*").alias("row"), F.col(quoted(text)).alias("text"))
        )
        return metrics.where("kept").select("row.*")

    def _measure(self, texts: pa.Array) -> dict[str, np.ndarray | pa.Array]:
        words = split_words(texts)
        char_counts = character_class_histograms(texts)
        n_words = np.diff(words.offsets)
        n_repeated = count_repeated_words(words)
        base_failed = self.rules.fails_base(n_words, n_repeated)
        language, distances, within_limits = self._nearest(words, char_counts)
        return {
            "n_words": n_words,
            "word_chars": char_counts.sum(axis=1)
            - char_counts[:, CHARACTER_CLASSES.index("space")],
            "n_symbols": char_counts[:, CHARACTER_CLASSES.index("symbol")],
            "n_dup_lines": count_duplicate_lines(texts),
            "n_repeat_words": n_repeated,
            "base_failed": base_failed,
            "kept": within_limits & ~base_failed,
            "nearest_lang": language,
            "char_distance": pa.array(distances[0], from_pandas=True),
            "word_distance": pa.array(distances[1], from_pandas=True),
        }

    def _nearest(
        self, words: EncodedWords, char_counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's nearest language, both distances to it, and whether they are within the limits.

        The nearest language minimizes the larger of the two distance-to-limit ratios.
        """
        rules, n_rows = self.rules, len(char_counts)
        lengths = np.stack([char_counts.sum(axis=1), np.diff(words.offsets)])
        has_min_length = lengths >= np.maximum(
            [[rules.min_chars], [rules.min_histogram_words]], 1
        )
        squared_limits = np.square(
            [[rules.max_char_distance], [rules.max_word_distance]]
        )
        limits = np.sqrt(squared_limits + rules.noise / np.maximum(lengths[1], 1))
        language = np.full(n_rows, None)
        distances = np.full((2, n_rows), np.nan)
        min_ratio = np.full(n_rows, np.inf)
        for profile, band_counts in zip(
            self.references, self._word_histograms(words), strict=True
        ):
            current = np.stack(
                [
                    js_distance(char_counts, profile.characters),
                    js_distance(band_counts, profile.bands),
                ]
            )
            ratio = (has_min_length * current / limits).max(axis=0)
            mask = (ratio < min_ratio) & has_min_length.any(axis=0)
            language[mask], distances[:, mask], min_ratio[mask] = (
                profile.language,
                current[:, mask],
                ratio[mask],
            )
        return (
            language,
            np.where(has_min_length, distances, np.nan),
            (min_ratio <= 1) | np.isinf(min_ratio),
        )

    def _word_histograms(self, words: EncodedWords) -> Iterator[np.ndarray]:
        """Yield each text's word counts per rank band, for each language profile."""
        vocab = _normalize_vocabulary(words)
        lengths = np.diff(words.offsets)
        known = pa.array(
            {word for profile in self.references for word in profile.common_words},
            vocab.type,
        )
        word_idx = pc.index_in(vocab, known).fill_null(-1).to_numpy().take(words.codes)
        doc_idx = offsets_to_row_indices(words.offsets)[word_idx >= 0]
        word_idx = word_idx[word_idx >= 0]
        for profile in self.references:
            ranks = (
                pc.index_in(known, pa.array(profile.common_words, vocab.type))
                .fill_null(COMMON_WORDS)
                .to_numpy()
            )
            counts = row_histograms(
                doc_idx, _rank_band(ranks).take(word_idx), len(lengths), RANK_BANDS + 1
            )[:, :-1]
            yield np.column_stack([counts, lengths - counts.sum(axis=1)])


def js_distance(histograms: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Return the Jensen-Shannon distance, from 0 to 1, between each row of counts and the reference counts."""

    def entropy(probs: np.ndarray) -> np.ndarray:
        return -(probs * np.log2(np.where(probs > 0, probs, 1))).sum(axis=-1)

    p = histograms / np.maximum(histograms.sum(axis=1, keepdims=True), 1)
    q = reference / reference.sum()
    return np.sqrt(np.clip(entropy((p + q) / 2) - (entropy(p) + entropy(q)) / 2, 0, 1))


def _rank_band(ranks: np.ndarray) -> np.ndarray:
    return np.log2(ranks + 1).astype(np.int64)


def _normalize_vocabulary(words: EncodedWords) -> pa.Array:
    return pc.utf8_trim(pc.utf8_lower(words.vocabulary), SENTENCE_PUNCTUATION)


def _build_language_profile(
    language: str | None, total: int, words: list, classes: dict[str, int]
) -> LanguageProfile:
    bands = np.bincount(
        _rank_band(np.arange(len(words))), [word.n for word in words], RANK_BANDS
    )
    char_counts = np.array([classes[name] for name in CHARACTER_CLASSES])
    return LanguageProfile(
        language,
        [word.item for word in words],
        char_counts,
        np.append(bands, total - bands.sum()),
    )


def _profile_counts(
    rules: QualityThresholds, schema: StructType, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count each character ``class``, each alphabetic ``word`` and the word ``total``, per batch and language."""
    for batch in batches:
        parts = [
            to_record_batch(part, schema)
            for rows in slice_text_batches([batch])
            for part in _slice_counts(rules, rows)
        ]
        if parts:
            sums = (
                pa.Table.from_batches(parts)
                .group_by(schema.names[:-1], use_threads=False)
                .aggregate([("n", "sum")])
            )
            yield from sums.rename_columns(schema.names).to_batches()


def _slice_counts(
    rules: QualityThresholds, batch: pa.RecordBatch
) -> Iterator[dict[str, object]]:
    words = split_words(batch["text"])
    char_counts = character_class_histograms(batch["text"])
    lengths = np.diff(words.offsets)
    vocab = _normalize_vocabulary(words)
    passes_base = ~rules.fails_base(lengths, count_repeated_words(words))
    is_alphabetic = pc.match_substring_regex(vocab, r"^[\p{L}\p{M}]+$").to_numpy(
        zero_copy_only=False
    )
    languages = batch["language"].dictionary_encode(null_encoding="encode")
    for language_idx, language in enumerate(languages.dictionary):
        doc_mask = passes_base & (languages.indices.to_numpy() == language_idx)
        word_counts = np.bincount(
            words.codes[np.repeat(doc_mask, lengths)], minlength=len(vocab)
        )
        word_idx = np.flatnonzero(word_counts * is_alphabetic)
        for kind, items, counts in (
            ("class", CHARACTER_CLASSES, char_counts[doc_mask].sum(axis=0)),
            ("word", vocab.take(word_idx), word_counts[word_idx]),
            ("total", [""], [lengths[doc_mask].sum()]),
        ):
            keys = {
                "language": pa.repeat(language, len(items)),
                "kind": pa.repeat(kind, len(items)),
            }
            yield {**keys, "item": items, "n": counts}
