from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from kerbstone.llm import queries
from kerbstone.llm.language_id import LanguageIdentifier, ngram_buckets
from kerbstone.llm.sampling import balanced_sample
from tests.comparing import assert_rows_equal, read_rows, to_tuples
from tests.llm.corpora import LANGUAGES, documents, make_edge_case_rows, prose


def make_labelled_rows(seed: int, rows_per_language: int, n_words: int) -> list[tuple]:
    rng = random.Random(seed)
    return [
        (doc_id, prose(rng, n_words, language), language)
        for doc_id, language in enumerate([*LANGUAGES] * rows_per_language)
    ]


def kernel(left: str, right: str) -> float:
    padded = [f" {text.lower()} " for text in (left, right)]
    left_ngrams, right_ngrams = (
        {
            text[start : start + size]
            for size in range(1, 5)
            for start in range(len(text))
        }
        for text in padded
    )
    return len(left_ngrams & right_ngrams) / math.sqrt(
        len(left_ngrams) * len(right_ngrams)
    )


@pytest.fixture(scope="module")
def model(spark) -> LanguageIdentifier:
    return LanguageIdentifier.fit(
        documents(spark, [*make_labelled_rows(1, 60, 50), *make_edge_case_rows()]),
        landmarks=30,
    )


def test_samples_are_bounded_balanced_and_deterministic(spark):
    label_expr = "CASE WHEN id < 7 THEN 'rare' WHEN id > 9 THEN 'common' END AS label"
    df = spark.range(3000).selectExpr("least(id, 1500) AS key", label_expr)
    sample = to_tuples(balanced_sample(df, "key", 100, seed=1))
    assert Counter(row[0] for row in sample) == {"rare": 7, "common": 50}
    assert len({row[1] for row in sample}) == 57
    assert_rows_equal(balanced_sample(df.repartition(5), "key", 100, seed=1), sample)


def test_ngrams_do_not_cross_text_boundaries():
    texts = ["ab", "", "a", "Été été"]
    buckets, offsets = ngram_buckets(pa.array(texts), 4)
    expected = [ngram_buckets(pa.array([text]), 4)[0].tolist() for text in texts]
    assert [
        text_buckets.tolist() for text_buckets in np.split(buckets, offsets[1:-1])
    ] == expected
    assert [len(text_buckets) for text_buckets in expected[:3]] == [9, 2, 5]


def test_matches_exact_kernel_ridge_regression_when_all_texts_are_landmarks(spark):
    train_rows = make_labelled_rows(2, 5, 12)
    test_texts = [row[1] for row in make_labelled_rows(3, 3, 12)]
    targets = [[row[2] == language for language in LANGUAGES] for row in train_rows]
    gram_matrix = np.array(
        [[kernel(a[1], b[1]) for b in train_rows] for a in train_rows]
    )
    coefficients = np.linalg.solve(gram_matrix + 0.1 * np.eye(len(train_rows)), targets)
    expected = (
        np.array([[kernel(text, row[1]) for row in train_rows] for text in test_texts])
        @ coefficients
    )
    fitted = LanguageIdentifier.fit(documents(spark, train_rows), ridge=0.1)
    assert fitted.outputs(pa.array(test_texts)) == pytest.approx(expected, abs=0.02)


def test_predictions_for_unseen_documents_depend_only_on_their_text(spark, model):
    rows = make_labelled_rows(4, 30, 8)
    mislabelled = documents(spark, [(doc_id, text, "bb") for doc_id, text, _ in rows])
    assert_rows_equal(
        model.transform(mislabelled).select("doc_id", "lang_pred"),
        [(row[0], row[2]) for row in rows],
    )
    texts = [row[1] for row in rows]
    assert (
        model.outputs(pa.array(texts))[7].tolist()
        == model.outputs(pa.array(texts[7:8]))[0].tolist()
    )


def test_handles_edge_case_rows(spark, model):
    docs = documents(
        spark, [*make_edge_case_rows(), (1, "これは学習していない文字です")]
    )
    predictions = model.transform(docs).collect()
    assert len(predictions) == docs.count()
    assert all(0 <= row.score <= 1 for row in predictions)
    undetermined = {
        row.doc_id: row.score for row in predictions if row.lang_pred == "und"
    }
    assert undetermined == dict.fromkeys([9000, 9001, 9002, -5], 0)
    identified_docs = model.keep_identified(docs)
    assert identified_docs.schema.simpleString() == docs.schema.simpleString()
    assert {row.doc_id for row in identified_docs.collect()} - {9004, 9005} == {
        9003,
        9006,
        9007,
        None,
    }


def test_untrained_model_predicts_undetermined_and_keeps_texts_with_letters(spark):
    empty_docs = documents(spark, [])
    docs = documents(spark, [(1, "words"), (2, "42")])
    untrained = LanguageIdentifier.fit(empty_docs)
    assert untrained.transform(empty_docs).isEmpty()
    assert_rows_equal(
        untrained.transform(docs).select("lang_pred", "score"), [("und", 0.0)] * 2
    )
    assert_rows_equal(untrained.keep_identified(docs).select("doc_id"), [(1,)])


def test_job_is_accurate_on_held_out_documents(spark, medium_dir):
    languages = {
        row["doc_id"]: row["lang"] for row in read_rows(medium_dir, "documents")
    }
    predictions = to_tuples(queries.document_languages(spark, medium_dir))
    assert sorted(row[0] for row in predictions) == sorted(languages)
    assert (
        np.mean(
            [
                languages[doc_id] == predicted
                for doc_id, held_out, predicted, _ in predictions
                if held_out
            ]
        )
        > 0.98
    )
