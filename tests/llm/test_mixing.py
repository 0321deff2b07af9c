from __future__ import annotations

import random
from collections import Counter

import pytest

from kerbstone.llm import mixing, queries, queries_sql
from kerbstone.llm.mixing import MixConfig, mix_documents, mix_report
from tests.comparing import assert_matches_sql, assert_rows_equal, to_tuples
from tests.llm.corpora import documents, make_edge_case_rows


def make_rows_by_source(counts: dict[str | None, int]) -> list[tuple]:
    rng = random.Random(1)
    sources = [source for source, count in counts.items() for _ in range(count)]
    return [
        (doc_id, "w " * rng.randrange(20), None, source)
        for doc_id, source in enumerate(sources)
    ]


def assert_near_targets(report: list[dict]) -> None:
    for source in {row["source"] for row in report}:
        source_rows = [row for row in report if row["source"] == source]
        size_by_doc_id = Counter()
        for row in source_rows:
            size_by_doc_id[row["doc_id"]] += row["size"]
        assert (
            abs(sum(row["taken"] for row in source_rows) - source_rows[0]["target"])
            <= max(size_by_doc_id.values()) / 2 + 1e-6
        )
    assert all(
        row["taken"] == row["copies"] * row["size"] and row["copies"] <= 3
        for row in report
    )


def test_edge_case_rows_and_capped_sources_match_sql(spark, tmp_path):
    rows = [
        *make_rows_by_source(
            {"hot": 30_000, "Z": 300, "a": 2, "é": 4000, "😀": 900, None: 1500}
        ),
        *make_edge_case_rows(),
    ]
    documents(spark, [*rows, (-1, "", None, "wordless")]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    report = queries.source_mix(spark, str(tmp_path)).toArrow()
    assert_matches_sql(
        report.select(range(4)), queries_sql.SOURCE_TARGETS_SQL, str(tmp_path)
    )
    assert_near_targets(report.to_pylist())
    assert set(report["copies"].to_pylist()) == {0, 1, 2, 3}


def test_mixes_are_nested_deterministic_and_preserve_columns(spark):
    docs = documents(
        spark, make_rows_by_source({"a": 200, "b": 50, None: 50, "unlisted": 9})
    )
    weights = {"a": 1, "b": 1, None: 2}
    small_mix, large_mix = (
        dict(
            to_tuples(
                mix_report(docs, MixConfig(weights, budget)).select("doc_id", "copies")
            )
        )
        for budget in (0.3, 1.1)
    )
    assert all(small_mix[doc_id] <= large_mix[doc_id] for doc_id in small_mix)
    assert 0 < sum(small_mix.values()) < sum(large_mix.values())
    expected = [row for row in docs.collect() for _ in range(large_mix[row.doc_id])]
    assert_rows_equal(
        mix_documents(docs.repartition(4), MixConfig(weights, 1.1)), expected
    )
    assert {row.source for row in expected} == set(weights)


def test_empty_input_returns_empty_mix(spark):
    assert mix_report(documents(spark, []), MixConfig([1])).isEmpty()


def test_too_many_sources_raises_before_broadcast(spark, monkeypatch):
    monkeypatch.setattr(mixing, "MAX_SOURCES", 2)
    with pytest.raises(ValueError, match="sources"):
        mix_report(
            documents(spark, make_rows_by_source(dict.fromkeys("abc", 1))),
            MixConfig([1]),
        )


def test_job_matches_sql_on_sample_data(spark, medium_dir):
    report = queries.source_mix(spark, medium_dir).toArrow()
    assert_matches_sql(
        report.select(range(4)), queries_sql.SOURCE_TARGETS_SQL, medium_dir
    )
    assert_near_targets(report.to_pylist())


def test_source_without_partial_epoch_adds_no_extra_copies_of_empty_texts(spark):
    texts_by_source = {"wordless": [None], "unwanted": ["a b c"], "exhausted": ["a b"]}
    rows = [
        (doc_id, text, None, source)
        for source, texts in texts_by_source.items()
        for doc_id, text in enumerate([*texts, *[""] * 40])
    ]
    report = mix_report(
        documents(spark, rows), MixConfig({"wordless": 1, "exhausted": 1}, budget=9)
    )
    assert_rows_equal(
        report.select("source", "copies").distinct(),
        [("wordless", 0), ("unwanted", 0), ("exhausted", 3)],
    )
