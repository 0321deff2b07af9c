from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest

from kerbstone.llm import queries, queries_sql
from kerbstone.llm.quality import COMMON_WORDS, QualityFilter, js_distance
from tests.comparing import assert_matches_sql, assert_rows_equal, read_rows
from tests.llm.corpora import (
    LANGUAGES,
    documents,
    make_edge_case_rows,
    prose,
    split_words,
)

BASE_METRIC_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def compute_base_metrics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(5)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 10 or 100 * n_repeat_words > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


@pytest.fixture(scope="module")
def clean_rows() -> list[tuple]:
    rng = random.Random(1)
    return [
        (doc_id, prose(rng, 200, language), language)
        for doc_id, language in enumerate([*LANGUAGES] * 20)
    ]


@pytest.fixture(scope="module")
def model(spark, clean_rows) -> QualityFilter:
    return QualityFilter.fit(
        documents(
            spark,
            [*clean_rows, (100, "spam " * 5000, "aa"), (101, "a b c " * 3, "rare")],
        )
    )


def test_js_distance_matches_definition():
    doc_counts = [3, 0, 1]
    reference_counts = [1, 1, 2]
    pairs = [(a / 4, b / 4) for a, b in zip(doc_counts, reference_counts, strict=True)]
    divergence = (
        sum(
            prob * math.log2(2 * prob / sum(pair))
            for pair in pairs
            for prob in pair
            if prob
        )
        / 2
    )
    assert js_distance(
        np.array([doc_counts, reference_counts]), np.array(reference_counts)
    ) == pytest.approx([math.sqrt(divergence), 0])
    assert js_distance(np.array([[5, 0]]), np.array([0, 2])) == pytest.approx([1])


def test_references_include_all_documents_passing_base_rules(model, clean_rows):
    assert [reference.language for reference in model.references] == list(LANGUAGES)
    for reference in model.references:
        texts = [
            text for _, text, language in clean_rows if language == reference.language
        ]
        counts = Counter(
            word.lower().strip(".") for text in texts for word in split_words(text)
        )
        assert (
            reference.common_words
            == sorted(counts, key=lambda word: (-counts[word], word))[:COMMON_WORDS]
        )
        assert (reference.bands.sum(), reference.characters.sum()) == (
            counts.total(),
            sum(map(len, texts)),
        )


def test_divergence_filter_drops_low_quality_text_and_keeps_prose(spark, model):
    rng = random.Random(2)
    words = split_words(prose(rng, 300))
    cases = {
        "prose": (prose(rng, 300, "cc"), True),
        "short prose": (prose(rng, 12), True),
        "shouting": (" ".join(f"{word.upper()}!!" for word in words), False),
        "symbols": (" ".join(f"{word}$$$" for word in words), False),
        "keywords": (" ".join(word for word in words if len(word) > 4), False),
        "too few keywords to tell": (
            " ".join([word for word in words if len(word) > 4][:30]),
            True,
        ),
        "numbers": (" ".join(map(str, range(1000, 1300))), False),
    }
    docs_df = documents(
        spark, [(0, text, "aa", name) for name, (text, _) in cases.items()]
    )
    actual = {row.source: row for row in model.transform(docs_df).collect()}
    assert {name: row.kept for name, row in actual.items()} == {
        name: should_keep for name, (_, should_keep) in cases.items()
    }
    assert not any(row.base_failed for row in actual.values())
    assert actual["prose"].nearest_lang == "cc"
    assert actual["short prose"].word_distance is None
    assert_rows_equal(
        model.keep(docs_df), [row for row in docs_df.collect() if cases[row.source][1]]
    )


def test_base_metrics_on_edge_case_rows(spark):
    rng = random.Random(3)
    fragments = ["a", "b", "a b ", " ", "\n", "\r\n", "é|", " ", "a a a a a "]
    rows = [
        *make_edge_case_rows(),
        *enumerate(
            "".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(200)
        ),
    ]
    text_at_threshold = " ".join([*"abcde", *map(str, range(40)), *"abcde"])
    rows += [(201, text_at_threshold), (202, text_at_threshold.replace(" 7 ", " "))]
    docs_df = documents(spark, rows)
    metrics = (
        QualityFilter.fit(docs_df)
        .transform(docs_df)
        .select(*BASE_METRIC_COLUMNS, "kept")
        .toArrow()
    )
    assert_rows_equal(
        metrics.select(BASE_METRIC_COLUMNS),
        [(row[0], *compute_base_metrics(row[1])) for row in rows],
    )
    assert not any(row["kept"] and row["base_failed"] for row in metrics.to_pylist())


def test_only_base_rules_apply_without_references(spark):
    empty_df = documents(spark, [])
    model = QualityFilter.fit(empty_df)
    assert model.transform(empty_df).isEmpty()
    docs_df = documents(spark, [(1, " ".join(map(str, range(300)))), (2, "short")])
    assert_rows_equal(
        model.transform(docs_df).select("doc_id", "kept", "char_distance"),
        [(1, True, None), (2, False, None)],
    )


def test_job_matches_reference_sql_and_labels(spark, medium_dir):
    result = queries.document_quality(spark, medium_dir).toArrow()
    assert_matches_sql(
        result.select(BASE_METRIC_COLUMNS), queries_sql.BASE_QUALITY_SQL, medium_dir
    )
    predictions = {
        row["doc_id"]: row["kept"]
        for row in result.to_pylist()
        if not row["base_failed"]
    }
    confusion_counts = Counter(
        (row["quality"], predictions.get(row["doc_id"]))
        for row in read_rows(medium_dir, "labels")
    )
    assert confusion_counts[1, False] <= 0.01 * confusion_counts[1, True]
    assert confusion_counts[0, True] <= 0.15 * confusion_counts[0, False]
