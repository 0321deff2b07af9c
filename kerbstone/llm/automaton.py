"""A deterministic weighted automaton with failure arcs."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from kerbstone.llm.arrays import lengths_to_offsets

ROOT_STATE = 0
TOKENS_PER_SEGMENT = 100


class Arcs(NamedTuple):
    sources: np.ndarray
    labels: np.ndarray
    targets: np.ndarray
    weights: np.ndarray


class BackoffAutomaton:
    """Automaton with 0-based integer states and labels, whose weights are summed along a path.

    If a state has no arc for a label, it backs off along its failure arc, adds that arc's weight, and retries.
    Failure arcs end at ``ROOT_STATE``, which must have an arc for every label. A state depends on
    at most the last ``memory`` labels.
    """

    def __init__(
        self,
        arcs: Arcs,
        failure_targets: np.ndarray,
        failure_weights: np.ndarray,
        memory: int,
    ):
        keys = arcs.sources.astype(np.int64) << 32 | arcs.labels
        order = np.argsort(keys)
        self._keys = keys.take(order)
        self._targets = arcs.targets.take(order)
        self._weights = arcs.weights.take(order)
        self._first_arcs = lengths_to_offsets(
            np.bincount(arcs.sources, minlength=len(failure_targets))
        )
        self._failure_targets = failure_targets
        self._failure_weights = failure_weights
        self._memory = memory

    def step(
        self, states: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Advance each state by one label and return the next states and transition weights."""
        lookup_keys = states.astype(np.int64) << 32 | labels
        arc_indices = self._first_arcs.take(states)
        # Most states have a single arc and the root has one per label, so neither needs a binary search.
        branching = np.flatnonzero(
            (self._first_arcs.take(states + 1) - arc_indices > 1)
            & (states != ROOT_STATE)
        )
        branching = branching.take(np.argsort(lookup_keys.take(branching)))
        arc_indices = np.where(states == ROOT_STATE, labels, arc_indices)
        arc_indices[branching] = np.searchsorted(
            self._keys, lookup_keys.take(branching)
        )
        targets = self._targets.take(arc_indices, mode="clip")
        weights = self._weights.take(arc_indices, mode="clip")
        if len(
            unmatched := np.flatnonzero(
                self._keys.take(arc_indices, mode="clip") != lookup_keys
            )
        ):
            unmatched_states = states.take(unmatched)
            if (unmatched_states == ROOT_STATE).any():
                raise ValueError("The root has no arc for a label.")
            targets[unmatched], retry_weights = self.step(
                self._failure_targets.take(unmatched_states), labels.take(unmatched)
            )
            weights[unmatched] = (
                self._failure_weights.take(unmatched_states) + retry_weights
            )
        return targets, weights

    def traverse(self, labels: np.ndarray, opening: int) -> np.ndarray:
        """Return each label's weight in a left-to-right pass, with the initial context padded with ``opening``.

        The input is split into segments that are processed in lockstep. Each segment first reads the preceding
        ``memory`` labels, so it starts in exactly the state where the previous segment ends.
        """
        padded = np.pad(
            labels,
            (self._memory, -len(labels) % TOKENS_PER_SEGMENT),
            constant_values=opening,
        )
        segments = np.lib.stride_tricks.sliding_window_view(
            padded, self._memory + TOKENS_PER_SEGMENT
        )[::TOKENS_PER_SEGMENT]
        states = np.full(len(segments), ROOT_STATE)
        weights = np.empty(segments.shape[::-1])
        for position, step_labels in enumerate(segments.T):
            states, weights[position] = self.step(states, step_labels)
        return weights[self._memory :].T.ravel()[: len(labels)]
