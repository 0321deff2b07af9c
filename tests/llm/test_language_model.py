from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from kerbstone.llm import corpus_counts, key_exchange, queries, queries_sql
from kerbstone.llm.automaton import Arcs, BackoffAutomaton
from kerbstone.llm.language_model import score_documents
from tests.comparing import assert_matches_sql, assert_rows_equal
from tests.llm.corpora import documents, make_edge_case_rows, split_words

END_TOKEN = " "


class ReferenceLanguageModel:
    """Reference n-gram model that evaluates the smoothing formula from dictionary counts, without an automaton."""

    def __init__(self, texts: list[str | None], order: int, prior: float):
        self.order, self.prior = order, prior
        self.counts = Counter(
            ngram[start:]
            for text in texts
            for ngram in self.ngrams(text)
            for start in range(len(ngram))
        )
        self.contexts = Counter()
        for ngram, count in self.counts.items():
            self.contexts[ngram[:-1]] += count
        self.vocabulary = [ngram[0] for ngram in self.counts if len(ngram) == 1]

    def ngrams(self, text: str | None) -> list[tuple]:
        tokens = (END_TOKEN, *split_words(text, lower=True), END_TOKEN)
        return [
            tokens[max(end - self.order, 0) : end] for end in range(2, len(tokens) + 1)
        ]

    def probability(self, ngram: tuple) -> float:
        context_count = self.contexts[ngram[:-1]]
        if len(ngram) == 1:
            return (self.counts[ngram] + 0.5) / (
                context_count + 0.5 * (len(self.vocabulary) + 1)
            )
        prior_mass = self.prior * math.sqrt(max(context_count, 1))
        return (self.counts[ngram] + prior_mass * self.probability(ngram[1:])) / (
            context_count + prior_mass
        )

    def scores(self, text: str | None) -> tuple:
        ngrams = self.ngrams(text)
        n_known = sum(ngram[-1:] in self.counts for ngram in ngrams)
        unigram_score = sum(
            math.log10(self.probability(ngram[-1:])) for ngram in ngrams
        )
        return (
            len(ngrams),
            n_known,
            self.contexts[()],
            unigram_score,
            sum(math.log10(self.probability(ngram)) for ngram in ngrams),
        )


def test_failure_arcs_are_followed_until_a_label_matches():
    arcs = Arcs(
        *np.array([[0, 0, 1], [0, 1, 0], [1, 0, 2], [2, 0, 2]]).T,
        weights=np.array([1.0, 2, 4, 8]),
    )
    automaton = BackoffAutomaton(
        arcs, np.array([0, 0, 1]), np.array([0.0, 16, 32]), memory=2
    )
    assert (
        automaton.traverse(np.array([0, 0, 0, 1] * 100), opening=1).tolist()
        == [1, 4, 8, 32 + 16 + 2] * 100
    )


def test_conditional_probabilities_sum_to_one():
    model = ReferenceLanguageModel(["a b a c", "", "b b a"], 3, 2.0)
    for context in [
        (END_TOKEN,),
        (END_TOKEN, "a"),
        ("b", "a"),
        ("c", "c"),
        ("new", "b"),
    ]:
        assert sum(
            model.probability((*context, word)) for word in [*model.vocabulary, "new"]
        ) == pytest.approx(1)


@pytest.mark.parametrize(("order", "fan_out"), [(1, 2), (3, 3), (4, 512)])
def test_automaton_matches_reference_model_across_blocks_and_fan_outs(
    spark, monkeypatch, order, fan_out
):
    monkeypatch.setattr(corpus_counts, "BLOCK_BYTES", 1500)
    monkeypatch.setattr(key_exchange, "NODE_KEYS", 5000)
    monkeypatch.setattr(key_exchange, "MAX_FAN_OUT", fan_out)
    rng = random.Random(order)
    texts = [
        " ".join(rng.choices("aAbcdeÉé", k=rng.choice([0, 1, 2, 3, 9, 300])))
        for _ in range(60)
    ]
    rows = [*enumerate(texts), *make_edge_case_rows()]
    training_mask = [row[0] is not None and row[0] % 3 != 0 for row in rows]
    model = ReferenceLanguageModel(
        [
            row[1]
            for row, is_training in zip(rows, training_mask, strict=True)
            if is_training
        ],
        order,
        2.0,
    )
    assert_rows_equal(
        score_documents(documents(spark, rows), F.col("doc_id") % 3 != 0, order, 2.0),
        [
            (row[0], not is_training, *model.scores(row[1]))
            for row, is_training in zip(rows, training_mask, strict=True)
        ],
    )


def test_all_words_are_out_of_vocabulary_without_training_rows(spark):
    scored = score_documents(
        documents(spark, [(1, "a b"), (2, None)]), F.lit(False), order=2
    )
    assert_rows_equal(
        scored, [(1, True, 3, 0, 0, 0.0, 0.0), (2, True, 1, 0, 0, 0.0, 0.0)]
    )
    assert score_documents(documents(spark, []), F.lit(True), order=2).isEmpty()


def test_job_matches_sql_and_beats_unigram_baseline_on_held_out_texts(
    spark, medium_dir
):
    result = queries.language_model_scores(spark, medium_dir).toArrow()
    assert_matches_sql(
        result.drop_columns("score"), queries_sql.UNIGRAM_SCORES_SQL, medium_dir
    )
    held_out = result.filter(result["held_out"]).to_pandas()
    assert (held_out["score"] > held_out["base_score"]).mean() > 0.8
