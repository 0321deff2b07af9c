from __future__ import annotations

import itertools
import math
import random
import zlib
from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kerbstone.llm import packing, queries
from kerbstone.llm.bins import best_fit_decreasing, improve_packing
from kerbstone.llm.packing import assemble_sequences, chunk_documents, pack_chunks
from kerbstone.runtime import materialize, create_small_dataframe, get_parallelism
from tests.comparing import assert_rows_equal, read_rows
from tests.llm.corpora import (
    documents,
    id_bytes,
    make_edge_case_rows,
    reference_token_ids,
    prose,
    with_conflicting_columns,
)


def expected_pieces(
    rows: list[tuple], tokenizer_path: str, capacity: int
) -> list[tuple]:
    chunks = []
    for row, ids in zip(
        rows, reference_token_ids(tokenizer_path, [row[1] for row in rows]), strict=True
    ):
        bounds = itertools.pairwise([0, *reversed(range(len(ids), 0, -capacity))])
        chunks += [
            (row[0], chunk_index, start, end - start, id_bytes(ids[start:end]))
            for chunk_index, (start, end) in enumerate(bounds)
        ]
    return chunks


def assert_contiguous_sequences(
    chunks: list[dict], capacity: int
) -> dict[int, list[dict]]:
    sequences = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: chunk["offset"]):
        assert chunk["offset"] == sum(
            previous["length"] for previous in sequences[chunk["sequence_id"]]
        )
        assert chunk["offset"] + chunk["length"] <= capacity
        sequences[chunk["sequence_id"]].append(chunk)
    return sequences


@settings(deadline=None)
@given(st.lists(st.integers(1, 40), max_size=80))
def test_local_search_preserves_items_and_never_reduces_sum_of_squared_loads(lengths):
    initial_bins = best_fit_decreasing(lengths, 40)
    bins = improve_packing(initial_bins, 40)
    assert sorted(itertools.chain(*bins)) == sorted(lengths)
    assert all(0 < sum(items) <= 40 for items in bins)
    assert len(bins) <= len(initial_bins)
    assert sum(sum(items) ** 2 for items in bins) >= sum(
        sum(items) ** 2 for items in initial_bins
    )


@pytest.mark.parametrize(
    ("bins", "fewest"),
    [([[6], [4]], 1), ([[4, 4], [3, 3, 3], [3]], 2), ([[2, 2, 5], [5, 3], [3]], 2)],
    ids=["move", "one for one", "two for one"],
)
def test_local_search_eliminates_a_bin(bins, fewest):
    assert len(improve_packing(bins, 10)) == fewest


def test_local_search_reduces_best_fit_waste():
    rng = random.Random(1)
    lengths = [rng.randint(200, 500) for _ in range(1500)]
    initial_bins = best_fit_decreasing(lengths, 1024)
    lower_bound = sum(lengths) / 1024
    assert len(improve_packing(initial_bins, 1024)) - lower_bound < 0.6 * (
        len(initial_bins) - lower_bound
    )


def test_edge_case_rows_are_packed_in_pools_and_assembled(spark, byte_vocabulary):
    rng = random.Random(2)
    rows = [
        *make_edge_case_rows(),
        *[(doc_id, prose(rng, doc_id % 90)) for doc_id in range(300)],
        *[(7, "hot row")] * 150,
    ]
    rows += [(1000 + count, "a" + " a" * count) for count in (125, 126, 127, 254)]
    chunks = chunk_documents(documents(spark, rows), byte_vocabulary, 2, 128)
    packed = materialize(pack_chunks(chunks, 128, pool_pieces=100))
    table = packed.toArrow()
    expected = expected_pieces(rows, byte_vocabulary, 128)
    assert_rows_equal(table.select(range(5)), expected)
    sequences = assert_contiguous_sequences(table.to_pylist(), 128)
    assert len(sequences) <= 1.03 * sum(chunk[3] for chunk in expected) / 128
    assert_rows_equal(
        assemble_sequences(packed),
        [
            (
                sequence_id,
                b"".join(chunk["token_ids"] for chunk in chunks),
                [chunk["offset"] for chunk in chunks],
            )
            for sequence_id, chunks in sequences.items()
        ],
    )


def test_task_count_is_bounded_with_many_pools(spark, monkeypatch):
    monkeypatch.setattr(packing, "MAX_WAVES", 1)
    packed = pack_chunks(
        spark.range(2000).selectExpr("id", "1 + id % 9 AS length"), 10, pool_pieces=50
    )
    chunks = (
        packed.selectExpr("*", "spark_partition_id() AS task").toArrow().to_pylist()
    )
    assert sorted(chunk["id"] for chunk in chunks) == list(range(2000))
    assert len({chunk["task"] for chunk in chunks}) == get_parallelism(spark)
    assert assert_contiguous_sequences(chunks, 10)


def test_chunks_with_invalid_length_get_null_sequence_id_and_offset(spark):
    chunks = with_conflicting_columns(
        create_small_dataframe(
            spark, [(None,), (0,), (11,), (10,), (3,)], "length long"
        )
    )
    result = pack_chunks(chunks, 10).selectExpr(
        "length", "sequence_id IS NULL", "offset", "size", "`odd.name`"
    )
    expected = [
        (None, True, None),
        (0, True, None),
        (11, True, None),
        (10, False, 0),
        (3, False, 0),
    ]
    assert_rows_equal(result, [(*row, "extra", "extra") for row in expected])


def test_empty_input_returns_no_chunks(spark, byte_vocabulary):
    assert pack_chunks(
        chunk_documents(documents(spark, []), byte_vocabulary, 2, 8), 8
    ).isEmpty()


def test_job_sequence_count_is_near_optimal(spark, small_dir, byte_vocabulary):
    rows = [(row["doc_id"], row["text"]) for row in read_rows(small_dir, "documents")]
    expected = [
        (*chunk[:4], zlib.crc32(chunk[4]))
        for chunk in expected_pieces(rows, byte_vocabulary, 1024)
    ]
    packed = queries.packed_sequences(spark, small_dir).toArrow()
    assert_rows_equal(packed.select(range(5)), expected)
    assert (
        len(assert_contiguous_sequences(packed.to_pylist(), 1024))
        <= math.ceil(sum(row[3] for row in expected) / 1024) + 2
    )
