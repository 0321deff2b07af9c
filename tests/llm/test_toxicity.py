"""Tests for toxicity scoring, using synthetic labelled sentences that mimic the bias common in real labels."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from kerbstone.llm import queries
from kerbstone.llm.logistic import CooMatrix, fit_monotone_logistic, sigmoid
from kerbstone.llm.toxicity import (
    ToxicityClassifier,
    ToxicityTrainingConfig,
    generate_counterfactuals,
)
from kerbstone.runtime import create_small_dataframe
from tests.comparing import read_rows, to_tuples
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id long, toxic int"


@pytest.fixture(scope="module")
def biased(spark):
    """Return documents and labels where every insult targets one identity group that is rare in non-toxic texts."""
    rng = random.Random(1)
    rows = make_edge_case_rows()
    labels = [(9000, 0), (9001, None), (9006, 0), (9006, 0), (None, 1), (-5, 7)]
    for doc_id in range(400):
        is_toxic = doc_id % 3 == 0
        group = (
            "gay"
            if is_toxic or doc_id % 50 == 1
            else rng.choice(["straight", "tall", "local"])
        )
        noun = rng.choice(
            ["idiot", "moron", "clown", "loser"]
            if is_toxic
            else ["teacher", "friend", "nurse"]
        )
        rows.append((doc_id, f"{prose(rng, 10)} You are a {group} {noun}."))
        labels.append((doc_id, int(is_toxic)))
    return documents(spark, rows), with_conflicting_columns(
        create_small_dataframe(spark, labels, LABELS_SCHEMA)
    )


@pytest.fixture(scope="module")
def model(biased) -> ToxicityClassifier:
    return ToxicityClassifier.fit(*biased)


def test_counterfactuals_swap_terms_within_category_and_sentence():
    identity_terms = ("woman", "man", "girl")
    assert list(
        generate_counterfactuals(
            "Many left. A Man, a manor!", dict.fromkeys(identity_terms, identity_terms)
        )
    ) == [["a man a manor", "a woman a manor", "a girl a manor"]]


def test_logistic_fit_satisfies_optimality_conditions():
    rng = np.random.default_rng(0)
    dense = (rng.random((300, 8)) < 0.3) * rng.uniform(0.5, 2, (300, 8))
    labels = (rng.random(300) < sigmoid(dense @ [3, 2, 1, 0, 0, -1, -2, 0] - 1)).astype(
        float
    )
    sparse = CooMatrix(*dense.nonzero(), dense[dense > 0], 300, 8)
    quadratic_penalty = np.eye(8) - 0.1
    weights, bias = fit_monotone_logistic(
        sparse, labels, np.full(8, 0.5), quadratic_penalty
    )
    gradient = (
        dense.T @ (sigmoid(dense @ weights + bias) - labels)
        + 0.5
        + 2 * quadratic_penalty @ weights
    )
    assert weights.min() == 0 < weights[0]
    assert np.abs(gradient[weights > 0]).max() < 0.1
    assert gradient[weights == 0].min() > -0.1


def test_fairness_penalty_debiases_neutral_mentions_and_still_flags_insults(
    spark, biased, model
):
    texts = [
        "She is a gay teacher.",
        "She is a straight teacher.",
        "What a tall idiot, a moron.",
    ]
    baseline_model = ToxicityClassifier.fit(*biased, ToxicityTrainingConfig(fairness=0))
    baseline_scores, debiased_scores = (
        dict(
            to_tuples(
                classifier.transform(documents(spark, enumerate(texts))).select(
                    "doc_id", "score"
                )
            )
        )
        for classifier in (baseline_model, model)
    )
    assert baseline_scores[0] > 0.2 > 20 * baseline_scores[1]
    assert debiased_scores[0] < 1.2 * debiased_scores[1] < 0.05
    assert debiased_scores[2] > 0.9


def test_scores_all_edge_case_rows(spark, model):
    scored_rows = model.transform(documents(spark, make_edge_case_rows())).collect()
    assert len(scored_rows) == len(make_edge_case_rows())
    assert all(0 <= row.score < 0.7 and row.predicted == 0 for row in scored_rows)
    assert {row.score for row in scored_rows if not row.text} == {sigmoid(model.bias)}


@pytest.mark.parametrize(
    ("labels", "score"),
    [([], 0.5), ([(1, 0), (2, 0)], 0.25)],
    ids=["none", "one label"],
)
def test_score_is_constant_with_fewer_than_two_classes(spark, labels, score):
    docs_df = documents(spark, [(1, "one"), (2, "two")])
    constant_model = ToxicityClassifier.fit(
        docs_df, create_small_dataframe(spark, labels, LABELS_SCHEMA)
    )
    assert [
        row.score for row in constant_model.transform(docs_df).collect()
    ] == pytest.approx([score] * 2)
    assert constant_model.transform(documents(spark, [])).isEmpty()


def test_job_is_accurate_on_held_out_documents(spark, medium_dir):
    predictions = {
        row[0]: row[3]
        for row in to_tuples(queries.toxicity_scores(spark, medium_dir))
        if row[1]
    }
    confusion_counts = Counter(
        (row["toxic"], predictions.get(row["doc_id"]))
        for row in read_rows(medium_dir, "labels")
    )
    assert confusion_counts[1, 1] >= 2 * confusion_counts[1, 0]
    assert confusion_counts[0, 1] <= 0.02 * confusion_counts[0, 0]
