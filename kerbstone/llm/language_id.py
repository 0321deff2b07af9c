"""Language identification using kernel ridge regression with a string kernel (Popescu and Ionescu, 2013).

The blended-spectrum presence kernel counts the distinct character n-grams of lengths 1 to ``max_length`` shared by
two texts, normalized by the geometric mean of their distinct n-gram counts. The Nyström method restricts the
regression to a few landmark texts, so fitting solves one small one-vs-rest system per language.
N-grams are hashed into ``2 ** BUCKET_BITS`` buckets, which bounds the model size regardless of the scripts used.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbstone.functions.draws import DEFAULT_SEED
from kerbstone.functions.sql import quoted
from kerbstone.functions.vectors import from_matrix, to_matrix
from kerbstone.llm.arrays import (
    to_binary_column,
    offsets_to_row_indices,
    sorted_distinct,
)
from kerbstone.llm.batches import add_text_columns, sanitize_text
from kerbstone.llm.sampling import balanced_sample
from kerbstone.llm.words import code_points
from kerbstone.runtime import spread

UNDETERMINED = "und"
LETTER_PATTERN = r"\p{L}"
BUCKET_BITS = 18
SLICE_BYTES = 256 << 10
PRODUCT_CELLS = 1 << 20
# Softmax inverse temperature. Regression outputs are near 1 for the true language and near 0 for the others.
SHARPNESS = 10.0

# 2 ** 32 divided by the golden ratio, for multiplicative hashing.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class LanguageIdentifier:
    """A fitted language identification model.

    ``weights`` has one row per landmark bucket in ``buckets`` and one column per language in ``languages``.
    It is the product of the landmark presence matrix and the regression coefficients, so a single matrix
    multiplication applies both the kernel and the regression to a batch of texts.
    """

    languages: list[str]
    buckets: np.ndarray
    weights: np.ndarray
    max_length: int

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        text: str = "text",
        language: str = "lang",
        sample_size: int = 8192,
        landmarks: int = 512,
        max_length: int = 4,
        ridge: float = 0.1,
        seed: int = DEFAULT_SEED,
    ) -> LanguageIdentifier:
        """Fit the model on at most ``sample_size`` distinct, untruncated texts, sampled equally per language.

        Rows with no language label or no letters are ignored.
        """
        labelled = docs.select(
            F.col(quoted(language)).cast("string").alias("label"),
            sanitize_text(text).alias("text"),
        )
        sample = balanced_sample(
            labelled.filter(F.col("text").rlike(LETTER_PATTERN)),
            "text",
            sample_size,
            seed,
        )
        landmark_docs = sample.orderBy("rank", "label").limit(landmarks)
        landmark_rows = (
            add_text_columns(
                landmark_docs,
                "text",
                partial(_extract_bucket_column, max_length),
                "buckets binary",
            )
            .select("buckets")
            .collect()
        )
        if not landmark_rows:
            return cls(
                [], np.empty(0, np.int64), np.empty((0, 0), np.float32), max_length
            )

        spectra = [np.frombuffer(buckets, np.uint32) for (buckets,) in landmark_rows]
        basis = _Landmarks(spectra, max_length)
        training_data = add_text_columns(
            spread(sample),
            "text",
            basis.kernel_rows,
            "kernel array<float>",
            SLICE_BYTES,
        ).drop("text")
        training_data = training_data.toArrow().sort_by(
            [("rank", "ascending"), ("label", "ascending")]
        )
        languages, label_indices = np.unique(
            training_data["label"].to_numpy(), return_inverse=True
        )
        coefficients = _fit_nystrom_ridge(
            to_matrix(training_data["kernel"]),
            np.eye(len(languages))[label_indices],
            ridge,
        )
        return cls(
            languages.tolist(),
            basis.buckets,
            _compute_bucket_weights(spectra, basis.buckets, coefficients),
            max_length,
        )

    def transform(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Add the predicted language ``lang_pred`` and its ``score``, a softmax over the regression outputs.

        Texts that are null or contain no letters get ``und`` with score 0, as do all texts if the model has
        no languages. Ties go to the first language in code point order. Each row is scored independently on
        its full text. Existing columns with the same names are replaced, and empty input produces empty output.
        """
        return add_text_columns(
            spread(docs),
            text,
            self._predict,
            "lang_pred string, score double",
            SLICE_BYTES,
        )

    def keep_identified(
        self, docs: DataFrame, min_score: float = 0.4, text: str = "text"
    ) -> DataFrame:
        """Filter to rows that contain a letter and, if the model has any languages, score at least ``min_score``."""
        docs_with_letters = docs.filter(sanitize_text(text).rlike(LETTER_PATTERN))
        if not self.languages:
            return docs_with_letters
        scored = self.transform(
            docs_with_letters.select(
                F.struct("*").alias("row"), F.col(quoted(text)).alias("text")
            )
        )
        return scored.filter(F.col("score") >= min_score).select("row.*")

    def outputs(self, texts: pa.Array) -> np.ndarray:
        """Return the raw regression output for each text and language."""
        buckets, offsets = ngram_buckets(texts, self.max_length)
        column_indices = _bucket_indices(buckets, self.buckets)
        n_columns = len(self.buckets) + 1
        batch_size = max(PRODUCT_CELLS // n_columns, 1)
        batch_outputs = []
        for start in range(0, len(texts), batch_size):
            batch_offsets = offsets[start : start + batch_size + 1]
            presence = np.zeros((len(batch_offsets) - 1, n_columns), np.float32)
            presence.put(
                offsets_to_row_indices(batch_offsets) * n_columns
                + column_indices[batch_offsets[0] : batch_offsets[-1]],
                1,
            )
            batch_outputs.append(presence[:, :-1] @ self.weights)
        return np.concatenate(batch_outputs) / np.sqrt(np.diff(offsets))[:, None]

    def _predict(self, texts: pa.Array) -> dict[str, np.ndarray]:
        predictions = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        has_letter = pc.match_substring_regex(texts, LETTER_PATTERN).to_numpy(
            zero_copy_only=False
        )
        if self.languages and has_letter.any():
            outputs = self.outputs(texts.filter(has_letter))
            predictions[has_letter] = np.array(self.languages, object)[
                outputs.argmax(axis=1)
            ]
            scores[has_letter] = 1 / np.exp(
                SHARPNESS * (outputs - outputs.max(axis=1, keepdims=True))
            ).sum(axis=1)
        return {"lang_pred": predictions, "score": scores}


def ngram_buckets(texts: pa.Array, max_length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a ragged array of each text's distinct n-gram buckets, after lowercasing and space-padding both ends."""
    space = pa.scalar(" ", texts.type)
    separator = pa.scalar("", texts.type)
    chars, offsets = code_points(
        pc.binary_join_element_wise(space, pc.utf8_lower(texts), space, separator)
    )
    row_prefixes = np.arange(len(texts) + 1, dtype=np.uint32) << BUCKET_BITS
    key_prefixes = np.repeat(row_prefixes[:-1], np.diff(offsets))
    keys = np.empty((max_length, len(chars)), np.uint32)
    hashes = np.zeros(len(chars), np.uint32)
    for shift in range(max_length):
        hashes = ((hashes ^ (hashes >> 15)) + np.roll(chars, -shift)) * _HASH_MULTIPLIER
        keys[shift] = key_prefixes | hashes >> (32 - BUCKET_BITS)
        # Replace n-grams that cross a text boundary with duplicate unigrams, which are deduplicated below.
        boundary_indices = np.maximum(offsets[1:, None] - 1 - np.arange(shift), 0)
        keys[shift, boundary_indices] = keys[0, boundary_indices]
    distinct_keys = sorted_distinct(keys.ravel())
    return distinct_keys & ((1 << BUCKET_BITS) - 1), np.searchsorted(
        distinct_keys, row_prefixes
    )


class _Landmarks:
    """Bitmap index of the landmark texts.

    Row ``i`` marks the landmarks that contain ``buckets[i]``. A final all-zero row handles unknown buckets.
    """

    def __init__(self, spectra: list[np.ndarray], max_length: int):
        self.buckets = sorted_distinct(np.concatenate(spectra))
        self._max_length = max_length
        self._norms = np.sqrt([len(spectrum) for spectrum in spectra])
        self._bits = np.zeros((len(self.buckets) + 1, -(-len(spectra) // 8)), np.uint8)
        for landmark_idx, spectrum in enumerate(spectra):
            self._bits[np.searchsorted(self.buckets, spectrum), landmark_idx // 8] |= (
                0x80 >> landmark_idx % 8
            )

    def kernel_rows(self, texts: pa.Array) -> dict[str, pa.Array]:
        buckets, offsets = ngram_buckets(texts, self._max_length)
        overlaps = [
            np.unpackbits(
                self._bits.take(indices, axis=0), axis=1, count=len(self._norms)
            ).sum(axis=0, dtype=np.uint32)
            for indices in np.split(
                _bucket_indices(buckets, self.buckets), offsets[1:-1]
            )
        ]
        return {
            "kernel": from_matrix(
                (overlaps / np.outer(np.sqrt(np.diff(offsets)), self._norms)).astype(
                    np.float32
                )
            )
        }


def _extract_bucket_column(max_length: int, texts: pa.Array) -> dict[str, pa.Array]:
    return {"buckets": to_binary_column(*ngram_buckets(texts, max_length))}


def _bucket_indices(buckets: np.ndarray, known_buckets: np.ndarray) -> np.ndarray:
    """Return each bucket's index in ``known_buckets``, or ``len(known_buckets)`` if it is unknown."""
    lookup = np.full(1 << BUCKET_BITS, len(known_buckets), np.int32)
    lookup[known_buckets] = np.arange(len(known_buckets))
    return lookup.take(buckets)


def _fit_nystrom_ridge(
    kernel: np.ndarray, targets: np.ndarray, ridge: float
) -> np.ndarray:
    """Fit ridge regression on Nyström features. The first rows of ``kernel`` must correspond to the landmarks."""
    n_landmarks = kernel.shape[1]
    eigenvalues, eigenvectors = np.linalg.eigh(kernel[:n_landmarks].astype(np.float64))
    is_stable = eigenvalues > 1e-6 * eigenvalues.max()
    whitening = eigenvectors[:, is_stable] / np.sqrt(eigenvalues[is_stable])
    gram, moments = ridge * np.eye(is_stable.sum()), 0
    for start in range(0, len(kernel), n_landmarks):
        features = kernel[start : start + n_landmarks] @ whitening
        gram = gram + features.T @ features
        moments = moments + features.T @ targets[start : start + n_landmarks]
    return whitening @ np.linalg.solve(gram, moments)


def _compute_bucket_weights(
    spectra: list[np.ndarray], buckets: np.ndarray, coefficients: np.ndarray
) -> np.ndarray:
    """Compute each landmark bucket's contribution to the regression output for each language."""
    weights = np.zeros((len(buckets), coefficients.shape[1]))
    for spectrum, landmark_coefficients in zip(spectra, coefficients, strict=True):
        weights[np.searchsorted(buckets, spectrum)] += landmark_coefficients / np.sqrt(
            len(spectrum)
        )
    # Quantize the weights so that all sums are exact in float32 and scores do not depend on batching.
    quantization_step = 2.0 ** (np.frexp(np.abs(weights).sum(axis=0).max())[1] - 23)
    return (np.rint(weights / quantization_step) * quantization_step).astype(np.float32)
