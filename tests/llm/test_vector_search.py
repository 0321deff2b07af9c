from __future__ import annotations

import math

import numpy as np
import pytest

from kerbstone.llm import queries, vector_search
from kerbstone.llm.router import Router, partition_graph, build_knn_graph
from kerbstone.llm.vector_search import PartitionIndex, filter_valid_vectors
from kerbstone.runtime import create_small_dataframe
from tests.comparing import assert_rows_equal, read_rows, to_tuples
from tests.llm.corpora import with_conflicting_columns


def make_clustered_vectors(count: int, clusters: int = 16) -> np.ndarray:
    rng = np.random.default_rng(0)
    return rng.normal(size=(clusters, 24))[
        np.arange(count) % clusters
    ] + 0.3 * rng.normal(size=(count, 24))


def make_vectors_df(spark, rows):
    return filter_valid_vectors(
        with_conflicting_columns(
            create_small_dataframe(spark, rows, "vec_id long, embedding array<double>")
        )
    )


def brute_force_knn(
    vectors: dict[int, list[float]], query_ids: list[int], k: int
) -> list[tuple]:
    neighbors = []
    for query_id in query_ids:
        candidates = sorted(
            (-math.sumprod(vectors[query_id], vector), vec_id)
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        )
        neighbors += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(candidates[:k], 1)
        ]
    return neighbors


def test_graph_partitioning_and_router_are_balanced_with_low_edge_cut():
    points = make_clustered_vectors(1001)
    neighbors = build_knn_graph(points)
    partition_ids = partition_graph(neighbors, 3, np.random.default_rng(1))
    assert set(np.bincount(partition_ids)) == {125, 126}
    assert (partition_ids[neighbors] == partition_ids[:, None]).mean() > 0.9
    routed_partition_ids = Router.fit(points, 8, seed=1).route(points, 1)[:, 0]
    assert (
        routed_partition_ids[neighbors] == routed_partition_ids[:, None]
    ).mean() > 0.9
    assert np.bincount(routed_partition_ids).max() < 1.5 * 125


def test_clustered_vectors_need_few_probes(spark):
    vectors = dict(enumerate(make_clustered_vectors(1200).tolist()))
    index = PartitionIndex.build(
        make_vectors_df(spark, vectors.items()), partitions=16, sample_size=600
    )
    queries_df = index.rows.filter("id % 7 = 0")
    probes, recall = index.calibrate(queries_df, 10, sample_size=100)
    actual = {
        (row[0], row[2]) for row in to_tuples(index.search(queries_df, 10, probes))
    }
    expected = {
        (row[0], row[2])
        for row in brute_force_knn(vectors, list(range(0, 1200, 7)), 10)
    }
    assert index.rows.count() == 1200
    assert probes <= 4
    assert recall >= 0.95
    assert len(actual & expected) >= 0.9 * len(expected)


def test_large_partitions_are_split_to_reduce_rows_scanned(spark):
    vectors = dict(enumerate(make_clustered_vectors(4000, clusters=64).tolist()))
    index = PartitionIndex.build(
        make_vectors_df(spark, vectors.items()),
        partitions=8,
        sample_size=900,
        partition_rows=50,
    )
    queries_df = index.rows.filter("id % 41 = 0")
    probes, _ = index.calibrate(queries_df, 10)
    actual = {
        (row[0], row[2]) for row in to_tuples(index.search(queries_df, 10, probes))
    }
    expected = {
        (row[0], row[2])
        for row in brute_force_knn(vectors, list(range(0, 4000, 41)), 10)
    }
    assert 32 < index.router.partitions <= 64
    assert index.sizes.sum() == 4000
    assert (
        index.sizes[index.router.route(np.array(list(vectors.values())), probes)]
        .sum(axis=1)
        .mean()
        < 4000 / 8
    )
    assert len(actual & expected) >= 0.9 * len(expected)


@pytest.mark.parametrize("partition_rows", [2048, 10], ids=["one level", "two levels"])
def test_search_handles_invalid_rows_ties_and_heavily_duplicated_vector(
    spark, monkeypatch, partition_rows
):
    monkeypatch.setattr(vector_search, "BLOCK_ROWS", 8)
    points = np.random.default_rng(2).integers(1, 4, (150, 5)) * [1, -1, 0.5, 2, -0.25]
    vectors = dict(enumerate(points.tolist(), -30)) | dict.fromkeys(
        range(200, 275), [3.0, -3.0, 1.5, 6.0, -0.75]
    )
    invalid_vectors = [
        None,
        [],
        [0.0] * 5,
        [1.0, None, 1, 1, 1],
        [math.nan] * 5,
        [9, 9, 9, 9, math.inf],
        [9.0, 9.0],
    ]
    rows = [
        *vectors.items(),
        (0, vectors[0]),
        (None, [9.0] * 5),
        *zip(range(300, 999, 5), invalid_vectors),
    ]
    valid_df = make_vectors_df(spark, rows)
    index = PartitionIndex.build(valid_df, partition_rows=partition_rows)
    queries_df = valid_df.filter("id % 5 = 0")
    query_ids = [vec_id for vec_id in vectors if vec_id % 5 == 0]
    assert index.router.partitions > 1
    assert_rows_equal(
        index.search(queries_df, 80, index.router.partitions),
        brute_force_knn(vectors, query_ids, 80),
    )
    assert_rows_equal(
        index.search(queries_df, 1000, probes=1),
        brute_force_knn(vectors, query_ids, 1000),
    )


@pytest.mark.parametrize("rows", [[], [(0, [1.0, 2.0])]], ids=["empty", "single"])
def test_job_returns_no_rows_without_candidates(spark, tmp_path, rows):
    create_small_dataframe(
        spark, rows, "vec_id long, embedding array<float>"
    ).write.parquet(f"{tmp_path}/embeddings.parquet")
    assert queries.embedding_neighbors(spark, str(tmp_path)).isEmpty()


def test_job_meets_recall_target_with_exact_scores(spark, small_dir):
    vectors = {
        row["vec_id"]: row["embedding"] for row in read_rows(small_dir, "embeddings")
    }
    expected = brute_force_knn(
        vectors, [vec_id for vec_id in vectors if vec_id % 20 == 0], 20
    )
    actual = sorted(to_tuples(queries.embedding_neighbors(spark, small_dir)))
    assert [row[:2] for row in actual] == sorted(row[:2] for row in expected)
    assert actual == sorted(actual, key=lambda row: (row[0], -row[3], row[2]))
    assert [row[3] for row in actual] == pytest.approx(
        [math.sumprod(vectors[row[0]], vectors[row[2]]) for row in actual]
    )
    assert len(
        {(row[0], row[2]) for row in actual} & {(row[0], row[2]) for row in expected}
    ) >= 0.9 * len(expected)
