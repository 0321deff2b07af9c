"""Bounded groups of similar shingle sets, and an exact Jaccard similarity join between two groups' members."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from fractions import Fraction
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa

from kerbstone.llm.arrays import compress, decompress, sorted_distinct
from kerbstone.operators.components import local_component_labels

MAX_MEMBERS = 1024
MAX_CELLS = 1 << 22
COHESION = 2 / 3

GROUP_SCHEMA = (
    "probes array<long>, classes array<binary>, copies array<long>, sizes array<long>, union binary, members binary, "
    "is_full boolean"
)


class ShingleClass(NamedTuple):
    """A class of ``copies`` documents with ``size`` shingles each. Only ``shared`` shingles occur in other documents."""

    name: bytes
    copies: int
    size: int
    shared: np.ndarray
    probes: np.ndarray


def build_groups(classes: Iterable[ShingleClass]) -> Iterator[dict[str, Any]]:
    """Group a stream in which similar sets are adjacent into rows of ``GROUP_SCHEMA``.

    A set is added to the current group if it overlaps enough with the first member and the member-by-shingle
    matrix stays within its size limits. ``is_full`` marks a group that rejected a similar set because of those
    limits. The grouping affects only the cost of the join.
    """
    members: list[ShingleClass] = []
    n_columns = 0
    for candidate in classes:
        n_new = len(candidate.shared)
        if members:
            overlap = len(
                np.intersect1d(members[0].shared, candidate.shared, assume_unique=True)
            )
            is_similar = overlap >= COHESION * max(len(members[0].shared), n_new)
            has_capacity = (
                len(members) < MAX_MEMBERS
                and (len(members) + 1) * (n_columns + n_new - overlap) <= MAX_CELLS
            )
            if is_similar and has_capacity:
                n_new -= overlap
            else:
                yield _serialize_group(members, is_full=is_similar)
                members, n_columns = [], 0
        members.append(candidate)
        n_columns += n_new
    if members:
        yield _serialize_group(members, is_full=False)


def _serialize_group(members: list[ShingleClass], is_full: bool) -> dict[str, Any]:
    names, copies, sizes, shared, probes = zip(*members, strict=True)
    union = sorted_distinct(np.concatenate(shared))
    membership = np.zeros((len(members), len(union)), bool)
    for row, shingles in zip(membership, shared, strict=True):
        row[np.searchsorted(union, shingles)] = True
    return {
        "probes": sorted_distinct(np.concatenate(probes)).view(np.int64),
        "classes": names,
        "copies": copies,
        "sizes": sizes,
        "union": union.tobytes(),
        "members": compress(np.packbits(membership)),
        "is_full": is_full,
    }


class ShingleGroup:
    """A stored group whose membership matrix stays compressed until ``open`` is called."""

    def __init__(self, row: Mapping[str, pa.Scalar]):
        self.classes = row["classes"].values
        self.copies = row["copies"].values.to_numpy()
        self.sizes = row["sizes"].values.to_numpy()
        self.union = np.frombuffer(row["union"].as_py(), np.uint64)
        self._members = row["members"]

    def open(self) -> np.ndarray:
        """Decompress the membership matrix, which has one row per member and one column per shingle in the union."""
        bits = np.unpackbits(
            decompress(self._members.as_py(), np.uint8),
            count=len(self.sizes) * len(self.union),
        )
        return bits.reshape(len(self.sizes), -1)


def link_groups(
    queries: ShingleGroup, target: ShingleGroup, threshold: Fraction
) -> dict[str, Any] | None:
    """Return each matched ``class`` in either group, its matching document count (``links``) and its ``root``.

    The root identifies a connected component, so the result is linear in the number of members, not edges.
    A query's overlap with the target's union is an upper bound on its overlap with any member, so the target
    is decompressed only if that bound reaches the threshold for some query. Otherwise, return ``None``.
    """
    numerator, denominator = threshold.as_integer_ratio()
    _, query_columns, target_columns = np.intersect1d(
        queries.union, target.union, assume_unique=True, return_indices=True
    )
    in_union = queries.open()[:, query_columns]
    candidates = np.flatnonzero(
        in_union.sum(axis=1, dtype=np.int64) * denominator >= queries.sizes * numerator
    )
    if not len(candidates):
        return None

    overlaps = (
        in_union[candidates].astype(np.float64)
        @ target.open()[:, target_columns].T.astype(np.float64)
    ).astype(np.int64)
    rows, right = np.nonzero(
        overlaps * denominator
        >= (queries.sizes[candidates, None] + target.sizes - overlaps) * numerator
    )
    left = candidates[rows]
    if queries is target:
        classes, copies, (left, right) = (
            target.classes,
            target.copies,
            (left[left < right], right[left < right]),
        )
    else:
        classes = pa.concat_arrays([queries.classes, target.classes])
        copies = np.append(queries.copies, target.copies)
        right += len(queries.sizes)
    link_counts = np.bincount(left, copies[right], len(copies)) + np.bincount(
        right, copies[left], len(copies)
    )
    linked = np.flatnonzero(link_counts)
    roots = local_component_labels(len(copies), left, right)
    return {
        "class": classes.take(linked),
        "root": classes.take(roots[linked]),
        "links": link_counts[linked].astype(np.int64),
    }
