"""Brute-force reference implementations used to verify the distributed searches and metrics."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping, Sequence

import numpy as np

AdjacencyMap = Mapping[str, Mapping[str, float]]


def build_adjacency(edges: Iterable[Sequence]) -> AdjacencyMap:
    adjacency = defaultdict(dict)
    for src, dst, weight, *_ in edges:
        adjacency[src][dst] = weight
    return adjacency


def search(
    adjacency: AdjacencyMap,
    start: str,
    goal: str,
    heuristic: Mapping[str, float | None] | None = None,
):
    """Run a sequential best-first search. Without a heuristic, this returns the shortest path and its cost."""

    def priority(entry):
        route, cost = entry
        estimate = 0.0 if heuristic is None else heuristic.get(route[-1])
        return (
            cost + (math.inf if estimate is None or math.isnan(estimate) else estimate),
            cost,
            route[-1],
            route,
        )

    frontier, visited = [([start], 0.0)], set()
    while frontier:
        route, cost = min(frontier, key=priority)
        if route[-1] == goal:
            return route, cost
        visited.add(route[-1])
        frontier += [
            ([*route, neighbor], cost + weight)
            for neighbor, weight in adjacency.get(route[-1], {}).items()
        ]
        frontier = [entry for entry in frontier if entry[0][-1] not in visited]
    return None, math.inf


def nearest_neighbors(rows: Sequence[tuple], k: int = 5) -> list[tuple]:
    """Find each row's ``k`` nearest neighbors within its class by comparing all pairs.

    Takes ``(id, class, features)`` rows and returns ``(id, rank, class, neighbor, distance)`` rows.
    """
    results = []
    for label in {row[1] for row in rows}:
        members = sorted(row for row in rows if row[1] == label)
        points = np.array([row[2] for row in members])
        for index, point in enumerate(points):
            distances = np.sqrt(np.square(points - point).sum(axis=1))
            neighbors = [
                neighbor
                for neighbor in np.argsort(distances, kind="stable")[: k + 1]
                if neighbor != index
            ][:k]
            results += [
                (
                    members[index][0],
                    rank,
                    label,
                    members[neighbor][0],
                    float(distances[neighbor]),
                )
                for rank, neighbor in enumerate(neighbors, 1)
            ]
    return results


def macro_f1(actual: Sequence[str], predicted: Sequence[str]) -> float:
    true_positives = Counter(
        label
        for label, prediction in zip(actual, predicted, strict=True)
        if label == prediction
    )
    label_counts = Counter(actual) + Counter(predicted)
    return sum(
        2 * true_positives[label] / count for label, count in label_counts.items()
    ) / len(label_counts)
