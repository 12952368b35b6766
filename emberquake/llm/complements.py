"""Plan sequence packing from a histogram of chunk lengths.

The plan is a list of packing patterns, each repeated as often as the counts allow. Its size and
cost depend on the sequence capacity, not on the size of the corpus.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Mapping
from operator import attrgetter
from typing import NamedTuple

import numpy as np

_GAP = attrgetter("gap")


class PackingPattern(NamedTuple):
    """Chunk ``lengths`` shared by ``times`` sequences, each with ``gap`` unused capacity."""

    lengths: Counter[int]
    times: int
    gap: int


def plan_sequences(counts: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Build a packing plan from the chunk count for each length from 1 to ``capacity``.

    Longest first, each chunk starts a sequence that is filled exactly if the inventory allows.
    The remaining chunks are packed by best fit. Chunks over half the capacity always need their
    own sequence, so both strategies are applied to those sequences before any others are started.
    """
    inventory = _PieceInventory(counts, capacity)
    full_long, unmatched_long = _fill_exactly(
        inventory, range(capacity, capacity // 2, -1)
    )
    partial = [
        PackingPattern(Counter([size]), count, capacity - size)
        for size, count in unmatched_long.items()
    ]
    for length in np.flatnonzero(inventory.counts)[::-1].tolist():
        inventory.take(
            length, _best_fit(partial, length, int(inventory.counts[length]))
        )

    full_short, unmatched_short = _fill_exactly(inventory, range(capacity // 2, 0, -1))
    partial.append(PackingPattern(Counter(), sum(unmatched_short.values()), capacity))
    for length, num_chunks in unmatched_short.items():
        _best_fit(partial, length, num_chunks)
    return full_long + full_short + [pattern for pattern in partial if pattern.lengths]


class _PieceInventory:
    """Counts of unpacked chunks, with an index of the sums of one, two or three lengths.

    ``sums[k][s]`` counts the ordered choices of ``k`` available lengths that add up to ``s``.
    """

    def __init__(self, counts: Mapping[int, int], capacity: int) -> None:
        self.capacity = capacity
        self.counts = np.array(
            [counts.get(length, 0) for length in range(capacity + 1)], np.int64
        )
        self.sums = np.zeros((4, capacity + 1), np.int64)
        self.sums[0, 0] = 1
        for k in (1, 2, 3):
            self.sums[k] = np.convolve(self.sums[k - 1], self.counts > 0)[
                : capacity + 1
            ]

    def take(self, length: int, num_chunks: int) -> None:
        """Remove chunks, dropping an exhausted length from the index via the binomial theorem."""
        self.counts[length] -= num_chunks
        if not num_chunks or self.counts[length]:
            return
        for k, coefficients in ((1, [1]), (2, [2, 1]), (3, [3, 3, 1])):
            for multiplicity, coefficient in enumerate(coefficients, 1):
                shifted = self.sums[k, multiplicity * length :]
                shifted -= coefficient * self.sums[k - multiplicity, : len(shifted)]

    def exact_fill(self, length: int) -> Counter[int] | None:
        """Find available lengths, including ``length``, that sum to the capacity, or return None.

        Greedily adds the longest chunk that fits until at most three more can fill the gap.
        """
        available = self.counts.copy()
        selected = []
        gap = self.capacity
        while length:
            selected.append(length)
            available[length] -= 1
            gap -= length
            for k in range(4):
                if (complement := self._complement(gap, k, available)) is not None:
                    return Counter(selected + complement)
            length = int(np.flatnonzero(available[:gap]).max(initial=0))
        return None

    def _complement(self, gap: int, k: int, available: np.ndarray) -> list[int] | None:
        """Find ``k`` available chunks whose lengths sum to ``gap``, or return None.

        Prefers chunks of similar length, to save short chunks for later.
        """
        if not self.sums[k, gap]:
            return None
        if k == 0:
            return []
        candidates = np.flatnonzero(
            (available[: gap + 1] > 0) & (self.sums[k - 1, gap::-1] > 0)
        )
        for longest in candidates[candidates * k >= gap].tolist():
            available[longest] -= 1
            complement = self._complement(gap - longest, k - 1, available)
            available[longest] += 1
            if complement is not None:
                return [longest, *complement]
        return None


def _fill_exactly(
    inventory: _PieceInventory, seed_lengths: range
) -> tuple[list[PackingPattern], dict[int, int]]:
    """Consume all chunks of ``seed_lengths``; return exact-fit patterns and unmatched counts."""
    full_patterns, unmatched = [], {}
    for seed_length in seed_lengths:
        while inventory.counts[seed_length] and (
            lengths := inventory.exact_fill(seed_length)
        ):
            repeats = min(
                int(inventory.counts[length]) // count
                for length, count in lengths.items()
            )
            for length, count in lengths.items():
                inventory.take(length, repeats * count)
            full_patterns.append(PackingPattern(lengths, repeats, 0))
        if inventory.counts[seed_length]:
            unmatched[seed_length] = int(inventory.counts[seed_length])
            inventory.take(seed_length, unmatched[seed_length])
    return full_patterns, unmatched


def _best_fit(patterns: list[PackingPattern], length: int, num_chunks: int) -> int:
    """Pack chunks into the smallest gaps that fit and return the number packed.

    ``patterns`` must be sorted by gap and is updated in place.
    """
    remaining = num_chunks
    while remaining and (index := bisect_left(patterns, length, key=_GAP)) < len(
        patterns
    ):
        best = patterns.pop(index)
        per_sequence = min(best.gap // length, remaining)
        repeats = min(best.times, remaining // per_sequence)
        lengths = best.lengths + Counter({length: per_sequence})
        insort(
            patterns,
            PackingPattern(lengths, repeats, best.gap - per_sequence * length),
            key=_GAP,
        )
        if repeats < best.times:
            insort(patterns, best._replace(times=best.times - repeats), key=_GAP)
        remaining -= repeats * per_sequence
    return num_chunks - remaining
