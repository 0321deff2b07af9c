"""Bin packing for a bounded list of lengths, using best-fit decreasing followed by exchange-based local search."""

from __future__ import annotations

import bisect
import itertools
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

Bin = list[int]
Items = tuple[int, ...]


def best_fit_decreasing(lengths: Iterable[int], capacity: int) -> list[Bin]:
    """Pack items in descending order of length, placing each in the fullest bin that can hold it."""
    bins: list[Bin] = []
    bins_by_free_space: dict[int, list[Bin]] = defaultdict(list)
    free_spaces: list[int] = []
    for length in sorted(lengths, reverse=True):
        idx = bisect.bisect_left(free_spaces, length)
        if idx == len(free_spaces):
            free_space, best_bin = capacity, []
            bins.append(best_bin)
        else:
            free_space = free_spaces[idx]
            best_bin = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                del free_spaces[idx]
        best_bin.append(length)
        if not bins_by_free_space[free_space - length]:
            bisect.insort(free_spaces, free_space - length)
        bins_by_free_space[free_space - length].append(best_bin)
    return bins


def improve_packing(bins: Iterable[Bin], capacity: int) -> list[Bin]:
    """Improve a packing with moves, one-for-one swaps and two-for-one swaps between underfull bins.

    The objective is the sum of squared bin loads, which increases whenever an exchange leaves one bin fuller
    than either was before. This concentrates free space in fewer bins until they are empty. The search stops
    when no exchange improves the objective, or when the total free space is less than one bin's capacity.
    """
    bins = [list(items) for items in bins]
    underfull = bins
    while True:
        underfull = sorted(
            (items for items in underfull if 0 < sum(items) < capacity),
            key=sum,
            reverse=True,
        )
        if sum(
            capacity - sum(items) for items in underfull
        ) < capacity or not _run_exchange_pass(underfull, capacity):
            return [items for items in bins if items]


def _run_exchange_pass(bins: list[Bin], capacity: int) -> bool:
    """Apply at most one exchange per bin, fullest bin first, and return whether any was applied."""
    candidates = _ExchangeCandidates(bins)
    for receiver_idx, receiver in enumerate(bins):
        if receiver_idx not in candidates.withdrawn and (
            best := max(candidates.exchanges(receiver_idx, capacity), default=None)
        ):
            _, donor_idx, outgoing, incoming = best
            for source, target, items in (
                (receiver, bins[donor_idx], outgoing),
                (bins[donor_idx], receiver, incoming),
            ):
                for item in items:
                    source.remove(item)
                    target.append(item)
            candidates.withdrawn.update((receiver_idx, donor_idx))
    return bool(candidates.withdrawn)


class _ExchangeCandidates:
    """Index of exchangeable items and item pairs, keyed by total length and item count, with the emptiest bin last."""

    def __init__(self, bins: list[Bin]):
        self.withdrawn: set[int] = set()
        self._fills = [sum(items) for items in bins]
        self._choices = [_singles_and_pairs(items) for items in bins]
        self._stacks: dict[tuple[int, int], list[tuple[int, Items]]] = defaultdict(list)
        for bin_idx, choices in enumerate(self._choices):
            for items in choices:
                self._stacks[sum(items), len(items)].append((bin_idx, items))
        self._kinds = sorted(self._stacks)

    def exchanges(
        self, receiver_idx: int, capacity: int
    ) -> Iterator[tuple[int, int, Items, Items]]:
        """For each set of outgoing items, yield the improving exchange that fills the receiver most.

        Each exchange is a tuple of (gain, donor index, outgoing items, incoming items).
        """
        load = self._fills[receiver_idx]
        for outgoing in [(), *self._choices[receiver_idx]]:
            outgoing_length = sum(outgoing)
            low = bisect.bisect_left(self._kinds, (outgoing_length + 1,))
            high = bisect.bisect_left(
                self._kinds, (outgoing_length + capacity - load + 1,)
            )
            for incoming_length, count in reversed(self._kinds[low:high]):
                if count + len(outgoing) <= 3 and (
                    candidate := self._emptiest((incoming_length, count), receiver_idx)
                ):
                    donor_idx, incoming = candidate
                    delta = incoming_length - outgoing_length
                    if (gain := delta * (load + delta - self._fills[donor_idx])) > 0:
                        yield gain, donor_idx, outgoing, incoming
                        break

    def _emptiest(
        self, key: tuple[int, int], receiver_idx: int
    ) -> tuple[int, Items] | None:
        stack = self._stacks[key]
        while stack and stack[-1][0] in self.withdrawn:
            stack.pop()
        for candidate in reversed(stack):
            if candidate[0] != receiver_idx and candidate[0] not in self.withdrawn:
                return candidate
        return None


def _singles_and_pairs(items: Bin) -> list[Items]:
    counts = Counter(items)
    duplicate_pairs = [(item, item) for item, count in counts.items() if count > 1]
    return [*zip(counts), *itertools.combinations(counts, 2), *duplicate_pairs]
