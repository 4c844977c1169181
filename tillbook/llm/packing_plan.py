"""Plan the bin packing of pieces into sequences using only a histogram of piece lengths.

The histogram has at most ``capacity`` entries, so planning time is independent of the number of
pieces, and the plan covers the whole corpus rather than a single partition.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Mapping
from math import comb
from typing import NamedTuple

import numpy as np

MAX_COMPLEMENT = 3


class Pattern(NamedTuple):
    """A combination of piece lengths and the number of sequences that use it."""

    lengths: tuple[int, ...]
    sequences: int


class _LengthInventory:
    """Remaining piece counts by length, with an index of their reachable sums.

    ``ways[n, total]`` counts the ordered choices of n available lengths that sum to ``total``, so
    a single lookup tells whether n pieces could fill a gap exactly.
    """

    def __init__(self, histogram: Mapping[int, int], capacity: int):
        self.counts = np.zeros(capacity + 1, np.int64)
        self.counts[list(histogram)] = list(histogram.values())
        self.ways = np.zeros((MAX_COMPLEMENT + 1, capacity + 1), np.int64)
        self.ways[0, 0] = 1
        for length in np.flatnonzero(self.counts):
            self._reindex(length, +1)

    def longest(self, limit: int) -> int:
        """Return the largest available length up to ``limit``, or 0 if there is none."""
        return int(np.flatnonzero(self.counts[: limit + 1]).max(initial=0))

    def complement(self, gap: int, reserved: tuple[int, ...]) -> tuple[int, ...] | None:
        """Return the fewest lengths that sum to ``gap`` without ``reserved`` pieces, or None."""
        candidates = (
            self._fill(gap, num_pieces, reserved)
            for num_pieces in range(MAX_COMPLEMENT + 1)
        )
        return next((lengths for lengths in candidates if lengths is not None), None)

    def consume(self, lengths: tuple[int, ...]) -> int:
        """Remove as many copies of the combination as are available, and return that count."""
        required_counts = Counter(lengths)
        num_copies = min(
            self.counts[length] // required
            for length, required in required_counts.items()
        )
        for length, required in required_counts.items():
            self.counts[length] -= num_copies * required
            if not self.counts[length]:
                self._reindex(length, -1)
        return int(num_copies)

    def _fill(
        self, gap: int, num_pieces: int, reserved: tuple[int, ...]
    ) -> tuple[int, ...] | None:
        if not self.ways[num_pieces, gap]:
            return None
        if not num_pieces:
            return ()
        candidates = np.flatnonzero(
            self.ways[1, : gap + 1] * self.ways[num_pieces - 1, gap::-1]
        )
        # Try longer pieces first to save the short ones for gaps that nothing else can fill.
        for length in candidates[::-1].tolist():
            if self.counts[length] > reserved.count(length):
                rest = self._fill(gap - length, num_pieces - 1, (*reserved, length))
                if rest is not None:
                    return (length, *rest)
        return None

    def _reindex(self, length: int, sign: int) -> None:
        """Add (+1) or remove (-1) a length in the index using the binomial theorem."""
        for num_pieces in range(MAX_COMPLEMENT, 0, -1):
            for k in range(1, num_pieces + 1):
                shifted = self.ways[num_pieces, k * length :]
                shifted += (
                    sign**k
                    * comb(num_pieces, k)
                    * self.ways[num_pieces - k, : len(shifted)]
                )


def plan_sequences(histogram: Mapping[int, int], capacity: int) -> list[Pattern]:
    """Return patterns that use every piece once: exact fits first, then a best fit of the rest.

    Each sequence starts with the longest available piece. If the gap cannot be filled exactly with
    up to three pieces, the longest piece that fits is added and the search repeats on the smaller
    gap. A starting length that produces no exact fit falls back to best-fit packing.
    """
    inventory = _LengthInventory(histogram, capacity)
    exact_patterns, residual_counts = [], Counter()
    while first_length := inventory.longest(capacity):
        lengths = (first_length,)
        while (
            complement := inventory.complement(gap := capacity - sum(lengths), lengths)
        ) is None:
            length = inventory.longest(gap)
            while length and inventory.counts[length] <= lengths.count(length):
                length = inventory.longest(length - 1)
            if not length:
                break
            lengths += (length,)
        if complement is None:
            residual_counts[first_length] += inventory.consume((first_length,))
        else:
            exact_patterns.append(
                Pattern(lengths + complement, inventory.consume(lengths + complement))
            )
    return exact_patterns + best_fit(residual_counts, capacity)


def best_fit(histogram: Mapping[int, int], capacity: int) -> list[Pattern]:
    """Pack with best-fit decreasing, processing all sequences with the same pattern in one step."""

    def remaining_capacity(pattern: Pattern) -> int:
        return capacity - sum(pattern.lengths)

    patterns = [Pattern((), sum(histogram.values()))]
    for length, num_remaining in sorted(histogram.items(), reverse=True):
        while num_remaining:
            best_pattern = patterns.pop(
                bisect_left(patterns, length, key=remaining_capacity)
            )
            per_sequence = min(
                remaining_capacity(best_pattern) // length, num_remaining
            )
            num_filled = min(best_pattern.sequences, num_remaining // per_sequence)
            num_remaining -= num_filled * per_sequence
            insort(
                patterns,
                Pattern(best_pattern.lengths + (length,) * per_sequence, num_filled),
                key=remaining_capacity,
            )
            if num_filled < best_pattern.sequences:
                insort(
                    patterns,
                    Pattern(best_pattern.lengths, best_pattern.sequences - num_filled),
                    key=remaining_capacity,
                )
    return [pattern for pattern in patterns if pattern.lengths]
