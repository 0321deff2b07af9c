"""Score texts with a corpus-wide n-gram language model, compiled into a weighted backoff automaton.

Each n-gram seen in training is an arc and each context is a state. A state's failure arc leads to the same
context without its oldest word (Allauzen, Mohri and Roark, 2003). The model is not pruned, so it grows with
the corpus and is never collected to one machine: each block of documents fetches the counts of its n-grams
(see ``corpus_counts``), then builds and traverses the part of the automaton reachable from its texts.

Smoothing uses a Dirichlet prior on each context (MacKay and Peto, 1995):

    P(w | h) = (c(h w) + m P(w | h without its oldest word)) / (c(h) + m),   m = prior * sqrt(c(h))

The prior mass scales like the number of distinct words that follow a context. The backoff weight is
``m / (c(h) + m)``, and unigrams use additive smoothing of 0.5. Probabilities therefore sum to 1 for every
context, and the only statistics needed are n-gram counts, which partition without skew from frequent contexts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbstone.functions.sql import quoted
from kerbstone.llm.arrays import rank_hashes
from kerbstone.llm.automaton import ROOT_STATE, Arcs, BackoffAutomaton
from kerbstone.llm.corpus_counts import CorpusBlock, EncodedCorpus
from kerbstone.llm.words import extend_hashes

END_HASH = np.uint64(1)


class SmoothingParams(NamedTuple):
    """Total and distinct training token counts, and the strength of the Dirichlet prior."""

    tokens: int
    distinct: int
    prior: float

    def word_probability(self, counts: np.ndarray) -> np.ndarray:
        return (counts + 0.5) / (self.tokens + 0.5 * (self.distinct + 1))

    def mass(self, context_counts: np.ndarray) -> np.ndarray:
        return self.prior * np.sqrt(np.maximum(context_counts, 1))


def score_documents(
    docs: DataFrame,
    is_training: Column,
    order: int = 3,
    prior: float = 16,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Train on the rows where ``is_training`` is true, and score every row.

    Tokens are ASCII-lowercased words followed by an end token. A null or empty text has only the end token.
    Returns the id, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, and
    the text's log10 probability under the unigram baseline (``base_score``) and the full model (``score``).

    Duplicate rows are counted and scored once per occurrence, and null ids are preserved. With no training
    rows, every word maps to the same unknown token, so both scores are 0. Other columns are ignored,
    and empty input produces empty output.
    """
    if order < 1 or prior <= 0:
        raise ValueError("The order must be at least 1 and the prior above 0.")
    row = F.struct(
        F.col(quoted(id_column)).alias("id"),
        F.coalesce(is_training, F.lit(False)).alias("is_training"),
    )
    corpus = EncodedCorpus(docs, text, row)
    ngram_counts = [
        corpus.count(partial(_count_training_ngrams, length))
        for length in range(1, order + 1)
    ]
    n_tokens, n_distinct = (
        ngram_counts[0].agg(F.sum("total"), F.sum("distinct")).first()
    )
    smoothing = SmoothingParams(n_tokens or 0, n_distinct or 0, prior)
    score_schema = "n_tokens long, n_known long, base_score double, score double"
    return corpus.finish(
        ngram_counts, partial(_score_block, smoothing), score_schema
    ).select(
        F.col("row.id").alias(id_column),
        (~F.col("row.is_training")).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(smoothing.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


class _TokenStream:
    """A block's concatenated documents, where each document's end token is the initial context of the next."""

    def __init__(self, block: CorpusBlock):
        self.end = len(block.vocabulary)
        self.vocabulary = np.append(block.vocabulary, END_HASH)
        self.labels = np.insert(block.codes, block.offsets[1:], self.end)
        self.lengths = np.diff(block.offsets) + 1

    def ngrams(self, order: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield a mask of valid n-gram end positions and their hash keys, for each length from 2 to ``order``."""
        keys = token_hashes = self.vocabulary.take(self.labels)
        is_valid = np.ones(len(keys), bool)
        for _ in range(1, order):
            keys = extend_hashes(np.roll(keys, 1), token_hashes)
            yield is_valid, keys[is_valid]
            is_valid = np.roll(is_valid & (self.labels != self.end), 1)

    def per_document(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, np.cumsum(self.lengths) - self.lengths)


def _count_training_ngrams(
    length: int, block: CorpusBlock
) -> tuple[np.ndarray, np.ndarray]:
    """Return the keys of a block's distinct n-grams of one length, and their counts in its training documents."""
    tokens = _TokenStream(block)
    is_training = np.repeat(
        block.rows.field("is_training").to_numpy(zero_copy_only=False), tokens.lengths
    )
    if length == 1:
        order = np.argsort(tokens.vocabulary)
        return (
            tokens.vocabulary[order],
            np.bincount(tokens.labels[is_training], minlength=len(order))[order],
        )
    *_, (is_valid, keys) = tokens.ngrams(length)
    first_indices, ranks = rank_hashes(keys)
    return keys.take(first_indices), np.bincount(
        ranks[is_training[is_valid]], minlength=len(first_indices)
    )


def _score_block(
    smoothing: SmoothingParams, block: CorpusBlock, counts: list[np.ndarray]
) -> dict[str, np.ndarray]:
    tokens = _TokenStream(block)
    word_counts = counts[0].take(rank_hashes(tokens.vocabulary)[1])
    automaton = _build_automaton(tokens, [word_counts, *counts[1:]], smoothing)
    return {
        "n_tokens": tokens.lengths,
        "n_known": tokens.per_document(np.minimum(word_counts, 1).take(tokens.labels)),
        "base_score": tokens.per_document(
            np.log10(smoothing.word_probability(word_counts)).take(tokens.labels)
        ),
        "score": tokens.per_document(automaton.traverse(tokens.labels, tokens.end)),
    }


def _build_automaton(
    tokens: _TokenStream, counts: list[np.ndarray], smoothing: SmoothingParams
) -> BackoffAutomaton:
    """Build an automaton with an arc per n-gram, labeled with its last word, and a state per lower-order n-gram.

    States are numbered by n-gram length and then by text position, which improves memory locality during
    traversal. ``states`` holds the state of the longest n-gram so far that ends at each position.
    """
    word_ids = np.arange(len(tokens.vocabulary), dtype=np.int32)
    state_counts = np.append(0, counts[0])
    state_probs = np.append(1, smoothing.word_probability(counts[0]))
    backoffs = np.full(len(state_counts), ROOT_STATE, np.int32)
    states = tokens.labels + 1
    arcs = [
        Arcs(
            backoffs[1:],
            word_ids,
            word_ids + 1 if counts[1:] else backoffs[1:],
            np.log10(state_probs[1:]),
        )
    ]
    for length, (is_valid, keys) in enumerate(tokens.ngrams(len(counts)), 2):
        first_indices, ranks = rank_hashes(keys)
        seen_indices = np.sort(first_indices[counts[length - 1] > 0].astype(np.int32))
        positions = np.flatnonzero(is_valid).take(seen_indices)
        ngram_ranks = ranks.take(seen_indices)
        labels = tokens.labels.take(positions)
        contexts = states.take(positions - 1)
        suffixes = states.take(positions)
        ngram_counts = counts[length - 1].take(ngram_ranks)
        context_counts = state_counts.take(contexts)
        mass = smoothing.mass(context_counts)
        ngram_probs = (ngram_counts + mass * state_probs.take(suffixes)) / (
            context_counts + mass
        )
        targets = suffixes
        if length < len(counts):
            state_by_rank = np.full(len(first_indices), ROOT_STATE, np.int32)
            state_by_rank[ngram_ranks] = targets = len(state_counts) + np.arange(
                len(positions), dtype=np.int32
            )
            states[is_valid] = state_by_rank.take(ranks)
            state_counts = np.append(state_counts, ngram_counts)
            state_probs = np.append(state_probs, ngram_probs)
            backoffs = np.append(backoffs, suffixes)
        # At a document boundary, reset the context to just the end token.
        targets = np.where(labels == tokens.end, tokens.end + 1, targets)
        arcs.append(Arcs(contexts, labels, targets, np.log10(ngram_probs)))

    mass = smoothing.mass(state_counts)
    all_arcs = Arcs(*map(np.concatenate, zip(*arcs, strict=True)))
    return BackoffAutomaton(
        all_arcs,
        backoffs,
        np.log10(mass / (state_counts + mass)),
        memory=len(counts) - 1,
    )
