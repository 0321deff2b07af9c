"""Tests for nearest-neighbour search against brute force, and for SMOTE and class weight properties."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from kerbstone.operators.balancing import balanced_weights, smote
from kerbstone.runtime import materialize
from tests.brute_force import nearest_neighbors
from tests.comparing import assert_rows_equal, to_tuples

POINTS_SCHEMA = "id bigint, kind string, features array<double>"


def make_tied_and_duplicate_points() -> list[tuple]:
    rng = np.random.default_rng(1)
    tied_points = [
        ("tied", point) for point in rng.integers(0, 7, (500, 3)).astype(float).tolist()
    ]
    gaussian_points = [
        ("smooth", point) for point in rng.standard_normal((300, 3)).tolist()
    ]
    duplicate_points = [("tied", [1.0, 2.0, 3.0])] * 300
    rare_class_points = [("three", [0.0, 0.0, float(i)]) for i in range(3)] + [
        ("", [5.0, 5.0, 5.0])
    ]
    points = tied_points + gaussian_points + duplicate_points + rare_class_points
    return [
        (row_id, *point)
        for row_id, point in zip(
            rng.permutation(len(points)).tolist(), points, strict=True
        )
    ]


def assert_knn_accuracy(
    actual: list[tuple], rows: list[tuple], min_recall: float, max_distance_ratio: float
) -> None:
    """Check k-NN recall and mean distance for a sample of each class against a brute-force search of that class."""
    neighbors_by_key = defaultdict(list)
    for key, _, _, neighbor, distance in sorted(actual):
        neighbors_by_key[key].append((neighbor, distance))
    for label in {row[1] for row in rows}:
        index_by_key = {
            key: index
            for index, key in enumerate(row[0] for row in rows if row[1] == label)
        }
        points, k = np.array([row[2] for row in rows if row[1] == label]), min(
            len(index_by_key) - 1, 5
        )
        assert all(
            len(dict(neighbors_by_key[key]).keys() - {key})
            == len(neighbors_by_key[key])
            == k
            for key in index_by_key
        )
        actual_distances, expected_distances = [], []
        for key in list(index_by_key)[:: len(index_by_key) // 400 + 1] if k else []:
            distances = np.linalg.norm(points - points[index_by_key[key]], axis=1)
            actual_distances.append([distance for _, distance in neighbors_by_key[key]])
            expected_distances.append(np.sort(distances)[1 : k + 1])
            assert actual_distances[-1] == pytest.approx(
                sorted(
                    distances[index_by_key[neighbor]]
                    for neighbor, _ in neighbors_by_key[key]
                )
            )
        if actual_distances:
            assert (
                np.mean(actual_distances <= np.array(expected_distances)[:, -1:] + 1e-9)
                >= min_recall
            )
            assert np.mean(actual_distances) <= max_distance_ratio * np.mean(
                expected_distances
            )


def assert_balanced_by_interpolation(
    balanced_rows: list[tuple], rows: list[tuple]
) -> None:
    vectors = {key: np.array(vector) for key, _, vector in rows}
    labels = {key: label for key, label, _ in rows}
    neighbors_by_key = defaultdict(set)
    for key, _, _, neighbor, _ in nearest_neighbors(rows):
        neighbors_by_key[key].add(neighbor)
    class_sizes = Counter(labels.values())
    synthetic_rows = [row for row in balanced_rows if row[1]]

    assert Counter(row[0] for row in balanced_rows) == dict.fromkeys(
        class_sizes, max(class_sizes.values())
    )
    assert sorted(row[3] for row in balanced_rows if not row[1]) == sorted(vectors)
    for label, _, _, base, neighbor, gap, features in synthetic_rows:
        assert (
            labels[base] == label
            and neighbor in (neighbors_by_key[base] or {base})
            and 0 <= gap < 1
        )
        assert features == pytest.approx(
            vectors[base] + gap * (vectors[neighbor] - vectors[base]), abs=1e-8
        )
    for label, size in class_sizes.items():
        synthetic_in_class = [row for row in synthetic_rows if row[0] == label]
        assert sorted(row[2] for row in synthetic_in_class) == list(
            range(1, len(synthetic_in_class) + 1)
        )
        assert max(
            Counter(row[3] for row in synthetic_in_class).values(), default=0
        ) <= -(-len(synthetic_in_class) // size)


def test_smote_handles_tiny_classes_and_ignores_row_order(spark):
    rng = np.random.default_rng(2)
    labels = ["big"] * 400 + ["near"] * 380 + ["mid"] * 30 + ["pair"] * 2 + ["lone"]
    rows = [
        (f"key {i}", label, rng.standard_normal(3).tolist())
        for i, label in enumerate(labels)
    ]
    schema = "id string, kind string, features array<double>"
    balanced_rows = to_tuples(smote(spark.createDataFrame(rows, schema), "id", "kind"))

    assert_balanced_by_interpolation(balanced_rows, rows)
    assert 0.45 < np.mean([row[5] for row in balanced_rows if row[1]]) < 0.55
    assert len({row[3:5] for row in balanced_rows if row[0] == "mid" and row[1]}) > 120
    assert_rows_equal(
        smote(spark.createDataFrame(rows[::-1], schema).repartition(3), "id", "kind"),
        balanced_rows,
    )


def test_smote_leaves_balanced_classes_unchanged(spark):
    rows = [(1, "a", [1.0]), (2, "b", [2.0])]
    assert_rows_equal(
        smote(spark.createDataFrame(rows, POINTS_SCHEMA), "id", "kind").select(
            "base_id", "kind", "features"
        ),
        rows,
    )


def test_balanced_weights():
    assert balanced_weights({"a": 6, "b": 3, "c": 1}) == pytest.approx(
        {"a": 10 / 18, "b": 10 / 9, "c": 10 / 3}
    )


def make_random_points(spark, num_rows: int):
    features_expr = (
        "transform(sequence(1, 8), axis -> xxhash64(id, axis) / 1e19) AS features"
    )
    return materialize(
        spark.range(num_rows).selectExpr(
            "id", "'a' AS class", features_expr, "true AS asks"
        )
    )


def test_smote_materializes_one_row_per_base_neighbor_pair(spark, monkeypatch):
    materialized_dfs = []

    def spy_materialize(df):
        materialized_dfs.append(materialize(df))
        return materialized_dfs[-1]

    monkeypatch.setattr("kerbstone.operators.balancing.materialize", spy_materialize)
    rows = [(i, "pair" if i < 2 else "big", [float(i)]) for i in range(204)]
    assert_balanced_by_interpolation(
        to_tuples(smote(spark.createDataFrame(rows, POINTS_SCHEMA), "id", "kind")), rows
    )
    assert sum(df.count() for df in materialized_dfs) == 4
