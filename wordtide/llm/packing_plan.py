"""Plan sequence packing from a histogram of piece lengths: exact fits first, then best-fit decreasing.

Planning operates on per-length counts rather than individual pieces, so the plan's size and cost depend on the
sequence capacity and not on the corpus size.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np


class Pattern(NamedTuple):
    """A layout shared by ``n_sequences`` sequences, each holding ``pieces[length]`` pieces of every length."""

    pieces: Counter
    n_sequences: int


class ComplementIndex:
    """Index for finding up to three available lengths that sum to a target.

    Single lengths are looked up in ``counts``. For pairs and triples, a hash table maps each target sum to the
    shortest length of each candidate combination. Entries are built lazily, and combinations are permanently
    pruned as their lengths are exhausted. Balanced combinations are tried first, which reserves short pieces
    for gaps that nothing else can fill.
    """

    def __init__(self, counts: np.ndarray):
        self.counts = counts
        self._pairs: dict[int, np.ndarray] = {}
        self._triples: dict[int, np.ndarray] = {}
        self._may_have_pair = np.ones(len(counts), bool)

    def complement(self, gap: int, reserved: Counter) -> Counter | None:
        """Return the fewest available lengths that sum to ``gap``, excluding ``reserved`` pieces, or ``None``."""
        for lengths in self._combinations(gap):
            if all(
                self.counts[length] >= reserved[length] + lengths.count(length)
                for length in lengths
            ):
                return Counter(lengths)
        return None

    def _combinations(self, total: int) -> Iterator[tuple[int, ...]]:
        yield (total,) if total else ()
        yield from self._pairs_of(total)
        candidates = self._triples.get(total, np.arange(total // 3, 0, -1))
        candidates = self._triples[total] = candidates[
            (self.counts[candidates] > 0) & self._may_have_pair[total - candidates]
        ]
        for length in map(int, candidates):
            for pair in self._pairs_of(total - length):
                yield length, *pair

    def _pairs_of(self, total: int) -> Iterator[tuple[int, int]]:
        candidates = self._pairs.get(total, np.arange(total // 2, 0, -1))
        candidates = self._pairs[total] = candidates[
            (self.counts[candidates] > 0) & (self.counts[total - candidates] > 0)
        ]
        self._may_have_pair[total] = len(candidates) > 0
        return ((length, total - length) for length in map(int, candidates))


def plan_sequences(histogram: np.ndarray) -> list[Pattern]:
    """Return patterns covering exactly ``histogram[length]`` pieces per length, from 1 to capacity (the last index)."""
    exact_patterns, unpacked_counts = pack_exact_fit(histogram)
    return exact_patterns + pack_best_fit_decreasing(unpacked_counts)


def pack_exact_fit(histogram: np.ndarray) -> tuple[list[Pattern], np.ndarray]:
    """Return exact-fit patterns, each seeded with the longest remaining piece, and a histogram of unpacked pieces."""
    capacity = len(histogram) - 1
    counts = histogram.copy()
    unpacked_counts = np.zeros_like(histogram)
    index, patterns = ComplementIndex(counts), []
    for max_length in range(capacity, 0, -1):
        while counts[max_length] and (
            pieces := _find_exact_fit(index, max_length, capacity)
        ):
            n_sequences = min(
                int(counts[length]) // copies for length, copies in pieces.items()
            )
            for length, copies in pieces.items():
                counts[length] -= copies * n_sequences
            patterns.append(Pattern(pieces, n_sequences))
        unpacked_counts[max_length], counts[max_length] = counts[max_length], 0
    return patterns, unpacked_counts


def _find_exact_fit(
    index: ComplementIndex, max_length: int, capacity: int
) -> Counter | None:
    """Greedily add the longest pieces that fit until a complement fills the remaining gap exactly.

    The greedy step is needed because a complement has at most three pieces, too few when the pieces are short.
    """
    pieces, gap = Counter(), capacity
    for length in map(int, np.flatnonzero(index.counts[: max_length + 1])[::-1]):
        while length <= gap and pieces[length] < index.counts[length]:
            pieces[length] += 1
            gap -= length
            if (
                gap <= 3 * length
                and (complement := index.complement(gap, pieces)) is not None
            ):
                return pieces + complement
    return None


def pack_best_fit_decreasing(histogram: np.ndarray) -> list[Pattern]:
    """Pack each piece, longest first, into the sequence with the smallest sufficient gap, or start a new sequence."""
    capacity = len(histogram) - 1
    patterns_by_gap = [(capacity, Pattern(Counter(), int(histogram.sum())))]
    for length in map(int, np.flatnonzero(histogram)[::-1]):
        n_remaining = int(histogram[length])
        while n_remaining:
            gap, (pieces, n_sequences) = patterns_by_gap.pop(
                bisect_left(patterns_by_gap, length, key=_remaining_capacity)
            )
            copies = min(gap // length, n_remaining)
            n_filled = min(n_sequences, n_remaining // copies)
            n_remaining -= n_filled * copies
            insort(
                patterns_by_gap,
                (
                    gap - copies * length,
                    Pattern(pieces + Counter({length: copies}), n_filled),
                ),
                key=_remaining_capacity,
            )
            if n_filled < n_sequences:
                insort(
                    patterns_by_gap,
                    (gap, Pattern(pieces, n_sequences - n_filled)),
                    key=_remaining_capacity,
                )
    return [pattern for _, pattern in patterns_by_gap if pattern.pieces]


def _remaining_capacity(entry: tuple[int, Pattern]) -> int:
    return entry[0]
