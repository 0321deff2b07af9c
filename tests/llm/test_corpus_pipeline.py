from __future__ import annotations

import random
from collections import Counter

import corpus_pipeline
from kerbstone.runtime import materialize
from tests.comparing import assert_rows_equal
from tests.llm.corpora import (
    LANGUAGES,
    documents,
    make_edge_case_rows,
    prose,
    split_words,
)
from tests.llm.test_packing import expected_pieces, assert_contiguous_sequences


def test_each_stage_processes_previous_stage_output(spark, byte_vocabulary):
    rng = random.Random(1)
    valid_rows = [
        (doc_id, prose(rng, 400, language), language, f"source {doc_id % 4}")
        for doc_id, language in enumerate([*LANGUAGES] * 30)
    ]
    rejects_by_stage = {
        "language_id": [(200, " ".join(map(str, range(300))), "aa")],
        "quality_rules": [
            (201, " ".join(f"{word}###" for word in split_words(prose(rng, 200))), "aa")
        ],
        "near_duplicates": [
            (202, *valid_rows[0][1:]),
            (203, f"{valid_rows[1][1]} one more line", "bb"),
        ],
    }
    docs = documents(
        spark,
        [
            *valid_rows,
            *make_edge_case_rows(),
            *(row for rows in rejects_by_stage.values() for row in rows),
        ],
    )
    schema = docs.schema.simpleString()
    expected_ids = {*range(len(valid_rows)), 200, 201, 202, 203}

    for name, stage in corpus_pipeline.PIPELINE_STAGES[:3]:
        docs = materialize(stage(spark, docs, ""))
        expected_ids -= {row[0] for row in rejects_by_stage[name]}
        assert docs.schema.simpleString() == schema
        assert_rows_equal(
            docs.filter("doc_id BETWEEN 0 AND 999").select("doc_id"), zip(expected_ids)
        )

    (_, mix), (_, pack) = corpus_pipeline.PIPELINE_STAGES[3:]
    mixed = materialize(mix(spark, docs, ""))
    copy_counts = Counter(mixed.collect())
    assert set(copy_counts) <= set(docs.collect())
    assert 1 < max(copy_counts.values()) <= 3
    packed = pack(spark, mixed, "").toArrow()
    assert_rows_equal(
        packed.select(range(5)),
        expected_pieces(list(copy_counts.elements()), byte_vocabulary, 1024),
    )
    assert assert_contiguous_sequences(packed.to_pylist(), 1024)


def test_empty_corpus_returns_no_sequences(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
