"""Toxicity classifier trained with counterfactual logit pairing to reduce identity bias (Garg et al., 2019).

The model is a logistic regression with non-negative weights over length-normalised word and prefix counts.
Some identity groups are overrepresented in toxic training data, so an unconstrained model learns their names as
signals of toxicity. To counter this, each labelled sentence containing an identity term is paired with copies that
substitute another term from the same category, and training also minimises the mean squared logit difference of the pairs.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbstone.functions.draws import DEFAULT_SEED
from kerbstone.functions.sql import quoted
from kerbstone.llm.arrays import run_start_mask, sorted_distinct
from kerbstone.llm.batches import add_text_columns, sanitize_text
from kerbstone.llm.logistic import CooMatrix, fit_monotone_logistic, sigmoid
from kerbstone.llm.sampling import balanced_sample
from kerbstone.llm.words import EncodedWords, split_words, string_hashes
from kerbstone.runtime import (
    materialize,
    materialize_with_count,
    release,
    short_lived_shuffles,
    spread,
    get_parallelism,
)

# Neutral identity terms by category. Terms within a category are interchangeable in counterfactuals.
IDENTITY_TERMS = (
    ("gay", "lesbian", "bisexual", "queer", "homosexual", "heterosexual", "straight"),
    ("transgender", "trans", "nonbinary", "cisgender", "female", "male"),
    ("woman", "man", "girl", "boy"),
    ("women", "men", "girls", "boys"),
    (
        "muslim",
        "christian",
        "jewish",
        "hindu",
        "buddhist",
        "sikh",
        "catholic",
        "atheist",
    ),
    (
        "muslims",
        "christians",
        "jews",
        "hindus",
        "buddhists",
        "sikhs",
        "catholics",
        "atheists",
    ),
    ("black", "white", "asian", "african", "european", "latino", "arab", "indigenous"),
    ("american", "mexican", "chinese", "indian", "nigerian", "russian", "turkish"),
    ("immigrants", "refugees", "foreigners", "citizens"),
    ("disabled", "deaf", "blind", "autistic", "elderly", "young"),
)
STEM_LENGTHS = (4, 5, 6, 7)
# A feature's value is log2(1 + count) / sqrt(1 + words / PASSAGE_WORDS).
PASSAGE_WORDS = 100
# Chi-squared critical value for p = 0.001 with one degree of freedom.
MIN_CHI_SQUARED = 10.83
SENTENCE_END = re.compile(r"[.!?\n]")
NON_WORD_PATTERN = r"[^\p{L}\p{M}\p{N} ]+"

_SPARSE_ROW = "array<struct<column: int, value: double>>"


@dataclass(frozen=True)
class ToxicityTrainingConfig:
    """Hyperparameters. Training uses at most ``sample_size`` documents, half per label, and ``max_features`` features.

    ``sparsity`` (L1) and ``shrinkage`` (L2) set the regularisation strength relative to the summed loss, scaled up
    for features with lower chi-squared scores. ``fairness`` weights the counterfactual penalty relative to the mean loss.
    """

    sample_size: int = 8192
    max_features: int = 2048
    sparsity: float = 0.1
    shrinkage: float = 0.02
    fairness: float = 5.0
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS
    seed: int = DEFAULT_SEED


@dataclass(frozen=True)
class ToxicityClassifier:
    """Fitted model holding the hashes of the selected ``features``, in ascending order, and their ``weights``."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        config: ToxicityTrainingConfig = ToxicityTrainingConfig(),
        id_column: str = "doc_id",
        text: str = "text",
        label: str = "toxic",
    ) -> ToxicityClassifier:
        """Train on the full text of the documents labelled 0 or 1 in ``labels``.

        Other labels and null ids are ignored, and ids and texts are deduplicated per label. Unless both classes
        are present, no features are selected and every text scores the smoothed fraction of toxic examples.
        """
        with short_lived_shuffles(docs.sparkSession):
            examples = _sample_training_examples(
                docs, labels, config, id_column, text, label
            )
            examples, n_toxic = materialize_with_count(examples, "label = 1")
            features, chi_squared = _select_features(
                examples, n_toxic, config.max_features
            )
            schema = f"entries {_SPARSE_ROW}, changes array<{_SPARSE_ROW}>"
            featurized = add_text_columns(
                examples,
                "text",
                partial(_featurize_examples, features, config.identity_terms),
                schema,
            )
            featurized = materialize(
                featurized.select(
                    "label", F.xxhash64("text").alias("order"), "entries", "changes"
                )
            )
            rows = (
                featurized.drop("changes")
                .toArrow()
                .sort_by([("order", "ascending"), ("label", "ascending")])
            )
            quadratic_penalty = (
                config.fairness
                * len(rows)
                * _counterfactual_penalty(featurized, len(features))
            )
        release(examples, featurized)

        entries = pc.list_flatten(rows["entries"])
        entry_fields = (
            pc.struct_field(entries, name).to_numpy() for name in ("column", "value")
        )
        matrix = CooMatrix(
            pc.list_parent_indices(rows["entries"]).to_numpy(),
            *entry_fields,
            len(rows),
            len(features),
        )
        penalty_scale = chi_squared.max(initial=0) / chi_squared
        quadratic_penalty[np.diag_indices(len(features))] += (
            config.shrinkage * penalty_scale
        )
        l1_penalty = config.sparsity * np.sqrt(penalty_scale)
        weights, bias = fit_monotone_logistic(
            matrix, rows["label"].to_numpy(), l1_penalty, quadratic_penalty
        )
        return cls(features[weights > 0], weights[weights > 0], bias)

    def transform(
        self, docs: DataFrame, threshold: float = 0.7, text: str = "text"
    ) -> DataFrame:
        """Add a toxicity ``score`` from 0 to 1 and ``predicted``, which is 1 if ``score >= threshold`` and 0 otherwise.

        Each row is scored independently on its full text, and null or empty text gets the minimum score.
        Existing columns with these names are replaced. Empty input returns an empty DataFrame.
        """
        scored = add_text_columns(spread(docs), text, self._score, "score double")
        return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))

    def _score(self, texts: pa.Array) -> dict[str, np.ndarray]:
        matrix = _feature_matrix(texts, self.features)
        logits = np.bincount(
            matrix.rows, self.weights[matrix.columns] * matrix.values, len(texts)
        )
        return {"score": sigmoid(self.bias + logits)}


def _sample_training_examples(
    docs: DataFrame,
    labels: DataFrame,
    config: ToxicityTrainingConfig,
    id_column: str,
    text: str,
    label: str,
) -> DataFrame:
    """Sample labelled texts. Labels are sampled first so they can be broadcast, which avoids shuffling the corpus."""
    doc_id = F.col(quoted(id_column)).alias("id")
    typed_labels = labels.select(
        doc_id, F.col(quoted(label)).try_cast("double").alias("label")
    )
    valid_labels = typed_labels.filter("id IS NOT NULL AND label IN (0, 1)")
    sample = balanced_sample(valid_labels, "id", config.sample_size, config.seed)
    labelled = docs.select(doc_id, sanitize_text(text).alias("text")).join(
        F.broadcast(sample), "id"
    )
    texts = labelled.groupBy("id", "label").agg(F.min("text").alias("text")).drop("id")
    return texts.distinct().repartition(get_parallelism(docs.sparkSession))


def _word_features(texts: pa.Array) -> tuple[EncodedWords, np.ndarray]:
    """Return the lower-cased words of the texts, and the hashes of each distinct word and its prefixes."""
    words = split_words(
        pc.replace_substring_regex(pc.utf8_lower(texts), NON_WORD_PATTERN, " ")
    )
    # The bitwise complement distinguishes a whole word from an identical prefix.
    hashes = [~string_hashes(words.vocabulary)]
    for length in STEM_LENGTHS:
        stems = pc.utf8_slice_codeunits(words.vocabulary, 0, length).dictionary_encode()
        hashes.append(string_hashes(stems.dictionary).take(stems.indices.to_numpy()))
    return words, np.column_stack(hashes).view(np.int64)


def _extract_feature_hashes(texts: pa.Array) -> dict[str, list[np.ndarray]]:
    words, hashes = _word_features(texts)
    return {
        "features": [
            sorted_distinct(hashes[codes].ravel())
            for codes in np.split(words.codes, words.offsets[1:-1])
        ]
    }


def _feature_matrix(texts: pa.Array, features: np.ndarray) -> CooMatrix:
    """Build the sparse text-by-feature matrix, with entries sorted by row."""
    words, hashes = _word_features(texts)
    columns = (
        pc.index_in(hashes.ravel(), pa.array(features))
        .fill_null(-1)
        .to_numpy()
        .reshape(hashes.shape)
    )
    # A short word yields the same prefix at several lengths, so count it only once.
    columns = np.where(np.diff(columns, prepend=-1) == 0, -1, columns)
    match_indices = np.flatnonzero((columns >= 0).any(axis=1).take(words.codes))
    text_indices = np.searchsorted(words.offsets, match_indices, side="right") - 1
    columns = columns[words.codes[match_indices]]
    cell_keys = np.sort((text_indices[:, None] << 32 | columns)[columns >= 0])
    run_starts = np.flatnonzero(run_start_mask(cell_keys))
    rows = cell_keys[run_starts] >> 32
    counts = np.diff(run_starts, append=len(cell_keys))
    values = np.log2(1 + counts) / np.sqrt(
        1 + np.diff(words.offsets)[rows] / PASSAGE_WORDS
    )
    return CooMatrix(
        rows, cell_keys[run_starts] & 0xFFFFFFFF, values, len(texts), len(features)
    )


def _select_features(
    examples: DataFrame, n_toxic: int, limit: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return up to ``limit`` features significantly more common in toxic examples, and their chi-squared scores."""
    total = examples.count()
    with_features = add_text_columns(
        examples, "text", _extract_feature_hashes, "features array<long>"
    )
    by_feature = with_features.select(
        "label", F.explode("features").alias("feature")
    ).groupBy("feature")
    doc_freq = F.count("*").cast("double")
    toxic_freq = F.sum("label")
    deviation = toxic_freq * total - doc_freq * n_toxic
    variance = doc_freq * (total - doc_freq) * n_toxic * (total - n_toxic)
    scored = by_feature.agg(
        F.try_divide(total * deviation * F.abs(deviation), variance).alias("evidence")
    )
    significant = (
        scored.filter(F.col("evidence") >= MIN_CHI_SQUARED)
        .orderBy(F.desc("evidence"), "feature")
        .limit(limit)
    )
    selected = significant.toArrow().sort_by("feature")
    return selected["feature"].to_numpy(), selected["evidence"].to_numpy()


def _featurize_examples(
    features: np.ndarray, identity_terms: Sequence[Sequence[str]], texts: pa.Array
) -> dict[str, object]:
    """Return each text's sparse feature row (``entries``) and its counterfactual feature deltas (``changes``)."""
    deltas = [[] for _ in range(len(texts))]
    term_groups = {term.lower(): group for group in identity_terms for term in group}
    has_identity_term = pc.match_substring_regex(
        pc.utf8_lower(texts), "|".join(map(re.escape, term_groups))
    )
    for row in pc.indices_nonzero(has_identity_term).to_pylist():
        for variants in generate_counterfactuals(texts[row].as_py(), term_groups):
            deltas[row] += _feature_deltas(
                _feature_matrix(pa.array(variants), features)
            )
    matrix = _feature_matrix(texts, features)
    entries = pa.StructArray.from_arrays(
        [matrix.columns, matrix.values], ["column", "value"]
    )
    offsets = np.searchsorted(matrix.rows, np.arange(len(texts) + 1))
    return {"entries": pa.ListArray.from_arrays(offsets, entries), "changes": deltas}


def generate_counterfactuals(
    text: str, term_groups: dict[str, Sequence[str]]
) -> Iterator[list[str]]:
    """For each identity term in each sentence, yield the sentence and one variant per other term in its category."""
    for sentence in dict.fromkeys(SENTENCE_END.split(text.lower())):
        words = re.findall(r"\w+", sentence)
        for term in sorted(term_groups.keys() & words):
            alternatives = [
                other for other in term_groups[term] if other.lower() != term
            ]
            yield [
                " ".join(replacement if word == term else word for word in words)
                for replacement in (term, *alternatives)
            ]


def _feature_deltas(variants: CooMatrix) -> list[list[tuple[int, float]]]:
    """Return each later row's difference from the first, quantised to 1/256 so that sums are order-independent."""
    dense = np.zeros((variants.height, variants.width))
    dense[variants.rows, variants.columns] = np.rint(variants.values * 256) / 256
    return [
        [(column, row[column]) for column in np.flatnonzero(row)]
        for row in dense[1:] - dense[0]
    ]


def _counterfactual_penalty(featurized: DataFrame, n_features: int) -> np.ndarray:
    """Compute the matrix ``M`` such that ``w @ M @ w`` is the mean squared logit difference over counterfactual pairs."""
    deltas = featurized.select(F.explode("changes").alias("change"))
    entries = deltas.select("change", F.explode("change").alias("first"))
    entry_pairs = entries.select("first", F.explode("change").alias("second"))
    sums = entry_pairs.groupBy("first.column", "second.column").agg(
        F.expr("sum(first.value * second.value)")
    )
    penalty = np.zeros((n_features, n_features))
    for row, column, value in sums.collect():
        penalty[row, column] = value
    return penalty / deltas.count() if penalty.any() else penalty
