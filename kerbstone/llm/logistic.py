"""Logistic regression with non-negative weights on a bounded sample of sparse rows."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

MAX_SWEEPS = 200
TOLERANCE = 1e-3
MAX_STEP = 1.0


class CooMatrix(NamedTuple):
    """A sparse matrix in coordinate (COO) format, with ``values[i]`` at ``(rows[i], columns[i])``."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    height: int
    width: int


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def fit_monotone_logistic(
    matrix: CooMatrix, labels: np.ndarray, l1_penalty: np.ndarray, l2_matrix: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit weights ``w >= 0`` and a bias that minimize the total log loss plus ``l1_penalty @ w + w @ l2_matrix @ w``.

    Uses coordinate descent with one Newton step per weight, restricted to the active set: weights that are
    nonzero or would reduce the loss. One all-zero pseudo-example per class keeps the bias finite.
    """
    order = np.argsort(matrix.columns, kind="stable")
    splits = np.searchsorted(matrix.columns[order], np.arange(1, matrix.width))
    entries = list(
        zip(
            np.split(matrix.rows[order], splits),
            np.split(matrix.values[order], splits),
            strict=True,
        )
    )
    labels = np.append(labels, [0.0, 1.0])
    weights = np.zeros(matrix.width)
    bias = float(np.log(labels.sum() / (1 - labels).sum()))
    logits = np.full(len(labels), bias)

    def newton_step(
        rows: np.ndarray,
        values: np.ndarray,
        gradient: float,
        hessian: float,
        min_step: float,
    ) -> float:
        probs = sigmoid(logits[rows])
        gradient += values @ (probs - labels[rows])
        hessian += np.square(values) @ (probs * (1 - probs))
        step = max(
            float(-gradient / max(hessian, abs(gradient) / MAX_STEP, 1e-12)), min_step
        )
        logits[rows] += step * values
        return step

    for _ in range(MAX_SWEEPS):
        gradient_terms = (sigmoid(logits) - labels)[matrix.rows] * matrix.values
        gradients = (
            np.bincount(matrix.columns, gradient_terms, matrix.width)
            + l1_penalty
            + 2 * (l2_matrix @ weights)
        )
        active = np.flatnonzero((weights > 0) | (gradients < 0))
        previous_weights = weights.copy()
        for column in active[np.argsort(gradients[active], kind="stable")]:
            penalty_derivatives = (
                l1_penalty[column] + 2 * (l2_matrix[column] @ weights),
                2 * l2_matrix[column, column],
            )
            weights[column] += newton_step(
                *entries[column], *penalty_derivatives, -weights[column]
            )
        bias_step = newton_step(
            np.arange(len(labels)), np.ones(len(labels)), 0.0, 0.0, -np.inf
        )
        bias += bias_step
        if np.abs(weights - previous_weights).max(initial=abs(bias_step)) < TOLERANCE:
            break
    return weights, bias
