"""Learned space partitions (Dong, Indyk, Razenshteyn and Wagner, 2020), fitted on a bounded sample of vectors.

The sample's k-NN graph is split into balanced parts with a small edge cut, and a softmax classifier trained on
those parts extends them to the whole space. A part can be subdivided by a child classifier, in which case a
partition's probability is the product of the probabilities along its path from the root.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

import numpy as np

from kerbstone.llm.arrays import lengths_to_offsets

GRAPH_DEGREE = 12
MIN_PART_ROWS = 16
SMOOTHING_STEPS = 60
TRAINING_STEPS = 200
MOMENTUM = 0.9
WEIGHT_DECAY = 1e-5
PRODUCT_ROWS = 512


@dataclass(frozen=True)
class Router:
    """A classifier with one column of ``weights`` per part, and optional ``children`` that subdivide parts.

    The partitions are the leaves of the tree, numbered from left to right.
    """

    weights: np.ndarray
    biases: np.ndarray
    children: Mapping[int, Router] = field(default_factory=dict)

    @classmethod
    def fit(cls, sample: np.ndarray, max_partitions: int, seed: int) -> Router:
        """Fit a router with the largest power-of-two part count that ``max_partitions`` and the sample size allow."""
        levels = (
            max(min(max_partitions, len(sample) // MIN_PART_ROWS), 1).bit_length() - 1
        )
        if not levels:
            return cls(np.zeros((sample.shape[1], 1)), np.zeros(1))
        points = _normalize_vectors(sample)
        neighbors = build_knn_graph(points)
        memberships = np.eye(1 << levels)[
            partition_graph(neighbors, levels, np.random.default_rng(seed))
        ]
        # Use soft labels averaged over each point and its neighbours, since a query needs the parts of its neighbours.
        targets = (memberships + sum(memberships[column] for column in neighbors.T)) / (
            1 + neighbors.shape[1]
        )
        return cls(*_fit_softmax_regression(points, targets))

    @property
    def partitions(self) -> int:
        return int(self._first_partitions()[-1])

    def place(self, vectors: np.ndarray) -> np.ndarray:
        """Assign each vector to a partition by choosing the most probable part at every level."""
        parts = self._logits(vectors).argmax(axis=1)
        partition_ids = self._first_partitions()[parts]
        for part, child in self.children.items():
            partition_ids[parts == part] += child.place(vectors[parts == part])
        return partition_ids.astype(np.int32)

    def route(self, vectors: np.ndarray, n_probes: int) -> np.ndarray:
        """Return the top ``n_probes`` partitions for each vector, in descending order of probability."""
        return np.argsort(-self._log_probabilities(vectors), axis=1, kind="stable")[
            :, :n_probes
        ].astype(np.int32)

    def _first_partitions(self) -> np.ndarray:
        parts = range(len(self.biases))
        return lengths_to_offsets(
            np.array(
                [
                    self.children[part].partitions if part in self.children else 1
                    for part in parts
                ]
            )
        )

    def _logits(self, vectors: np.ndarray) -> np.ndarray:
        return _normalize_vectors(vectors) @ self.weights + self.biases

    def _log_probabilities(self, vectors: np.ndarray) -> np.ndarray:
        logits = self._logits(vectors)
        offsets = self._first_partitions()
        log_probs = np.repeat(
            logits - np.logaddexp.reduce(logits, axis=1, keepdims=True),
            np.diff(offsets),
            axis=1,
        )
        for part, child in self.children.items():
            log_probs[:, offsets[part] : offsets[part + 1]] += child._log_probabilities(
                vectors
            )
        return log_probs


def build_knn_graph(points: np.ndarray) -> np.ndarray:
    """Return the indices of each point's ``GRAPH_DEGREE`` nearest neighbours, excluding the point itself."""
    neighbor_chunks = []
    for start in range(0, len(points), PRODUCT_ROWS):
        scores = points[start : start + PRODUCT_ROWS] @ points.T
        np.fill_diagonal(scores[:, start:], -np.inf)
        neighbor_chunks.append(
            np.argpartition(scores, -GRAPH_DEGREE, axis=1)[:, -GRAPH_DEGREE:].copy()
        )
    return np.concatenate(neighbor_chunks)


def partition_graph(
    neighbors: np.ndarray, levels: int, rng: np.random.Generator
) -> np.ndarray:
    """Split the graph by recursive spectral bisection into ``2 ** levels`` parts whose sizes differ by at most one.

    Repeatedly averaging random values over a part's internal edges approximates its Fiedler vector
    (power iteration). The part is then bisected at that vector's median.
    """
    n_nodes = len(neighbors)
    node_ids = np.repeat(np.arange(n_nodes), neighbors.shape[1])
    src = np.append(node_ids, neighbors)
    dst = np.append(neighbors, node_ids)
    parts = np.zeros(n_nodes, np.int64)
    for _ in range(levels):
        is_internal = parts[src] == parts[dst]
        src, dst = src[is_internal], dst[is_internal]
        sizes = np.bincount(parts)
        degrees = np.bincount(src, minlength=n_nodes)
        values = rng.standard_normal(n_nodes)
        for _ in range(SMOOTHING_STEPS):
            values += np.bincount(src, values[dst], n_nodes) / np.maximum(degrees, 1)
            values -= (np.bincount(parts, values) / sizes)[parts]
        ranks = np.empty(n_nodes, np.int64)
        ranks[np.lexsort((values, parts))] = np.arange(n_nodes)
        parts = 2 * parts + (ranks >= (np.cumsum(sizes) - sizes // 2)[parts])
    return parts


def _normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _fit_softmax_regression(
    points: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit by gradient descent with momentum, preconditioned by the inputs' inverse second-moment matrix."""
    inputs = np.column_stack([points, np.ones(len(points))])
    preconditioner = np.linalg.inv(
        inputs.T @ inputs / len(inputs) + WEIGHT_DECAY * np.eye(inputs.shape[1])
    )
    weights = np.zeros((inputs.shape[1], targets.shape[1]))
    velocity = np.zeros_like(weights)
    for _ in range(TRAINING_STEPS):
        logits = inputs @ weights
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        errors = exp_logits / exp_logits.sum(axis=1, keepdims=True) - targets
        velocity = MOMENTUM * velocity - preconditioner @ (
            inputs.T @ errors / len(inputs) + WEIGHT_DECAY * weights
        )
        weights += velocity
    return weights[:-1], weights[-1]
