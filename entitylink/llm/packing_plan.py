"""Plan sequence packing from a histogram of chunk lengths.

A plan lists patterns and their repeat counts, so its size and cost depend on the capacity, not on the corpus size.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np

MAX_COMBINATION_SIZE = 3


class PackingPattern(NamedTuple):
    """A layout shared by `repeats` sequences, each containing `pieces[length]` chunks of each length."""

    pieces: Counter
    repeats: int


def plan_sequences(
    length_counts: Mapping[int, int], capacity: int
) -> list[PackingPattern]:
    """Return patterns that pack all of `length_counts`, the number of chunks of each length from 1 to `capacity`.

    Each sequence starts with the longest remaining chunk, then looks for up to three chunks that fill the remaining
    space exactly. If there are none, it adds the longest chunk that fits and tries again. Chunks from sequences that
    cannot be filled exactly are repacked with best-fit decreasing.
    """
    index = _SubsetSumIndex(length_counts, capacity)
    patterns, residuals = [], Counter()
    while index.longest_within(capacity):
        chunks = _fill_sequence(index, capacity)
        extra_repeats = min(
            index.counts[length] // count for length, count in chunks.items()
        )
        for length, count in chunks.items():
            index.change(length, -count * extra_repeats)
        if _total_length(chunks) == capacity:
            patterns.append(PackingPattern(chunks, extra_repeats + 1))
        else:
            residuals.update(
                {
                    length: count * (extra_repeats + 1)
                    for length, count in chunks.items()
                }
            )
    return patterns + best_fit_decreasing(residuals, capacity)


def best_fit_decreasing(
    length_counts: Mapping[int, int], capacity: int
) -> list[PackingPattern]:
    """Pack each chunk, longest first, into the fullest sequence it fits. Identical sequences are filled in bulk."""

    def free_space(pattern: PackingPattern) -> int:
        return capacity - _total_length(pattern.pieces)

    patterns = [PackingPattern(Counter(), sum(length_counts.values()))]
    for length, remaining in sorted(length_counts.items(), reverse=True):
        while remaining:
            best_fit = patterns.pop(bisect_left(patterns, length, key=free_space))
            per_sequence = min(free_space(best_fit) // length, remaining)
            n_used = min(remaining // per_sequence, best_fit.repeats)
            insort(
                patterns,
                PackingPattern(
                    best_fit.pieces + Counter({length: per_sequence}), n_used
                ),
                key=free_space,
            )
            if n_used < best_fit.repeats:
                insort(
                    patterns,
                    PackingPattern(best_fit.pieces, best_fit.repeats - n_used),
                    key=free_space,
                )
            remaining -= per_sequence * n_used
    return [pattern for pattern in patterns if pattern.pieces]


class _SubsetSumIndex:
    """Subset-sum index over the unpacked chunks: `ways[k, s]` is positive if some k of their lengths sum to s."""

    def __init__(self, length_counts: Mapping[int, int], capacity: int):
        self.counts = Counter()
        self.ways = np.zeros((MAX_COMBINATION_SIZE + 1, capacity + 1), dtype=np.int64)
        self.ways[0, 0] = 1
        for length, count in length_counts.items():
            self.change(length, count)

    def change(self, length: int, delta: int) -> None:
        """Add or remove chunks of one length. At most `MAX_COMBINATION_SIZE` chunks per length affect the index."""
        old_count = min(self.counts[length], MAX_COMBINATION_SIZE)
        self.counts[length] += delta
        new_count = min(self.counts[length], MAX_COMBINATION_SIZE)
        for _ in range(old_count, new_count):
            for size in range(MAX_COMBINATION_SIZE, 0, -1):
                self.ways[size, length:] += self.ways[size - 1, :-length]
        for _ in range(new_count, old_count):
            for size in range(1, MAX_COMBINATION_SIZE + 1):
                self.ways[size, length:] -= self.ways[size - 1, :-length]

    def longest_within(self, max_length: int) -> int:
        """Return the longest available chunk length up to `max_length`, or 0 if there is none."""
        return int(np.flatnonzero(self.ways[1, : max_length + 1]).max(initial=0))

    def take_exactly(self, target_sum: int, size: int) -> list[int] | None:
        """Remove and return `size` chunk lengths that sum to `target_sum`, or return None if there are none.

        Prefers the most balanced combination, which saves short chunks for filling later sequences.
        """
        if not self.ways[size, target_sum]:
            return None
        if size == 0:
            return []
        candidates = np.flatnonzero(self.ways[1, : target_sum // size + 1])[::-1]
        for length in candidates[
            self.ways[size - 1, target_sum - candidates] > 0
        ].tolist():
            self.change(length, -1)
            if (rest := self.take_exactly(target_sum - length, size - 1)) is not None:
                return [*rest, length]
            self.change(length, 1)
        return None


def _fill_sequence(index: _SubsetSumIndex, capacity: int) -> Counter:
    """Remove the chunks for one sequence from `index` and return their counts by length."""
    chunks, free_space = Counter(), capacity
    while length := index.longest_within(free_space):
        index.change(length, -1)
        chunks[length] += 1
        free_space -= length
        for size in range(MAX_COMBINATION_SIZE + 1):
            if (complement := index.take_exactly(free_space, size)) is not None:
                return chunks + Counter(complement)
    return chunks


def _total_length(length_counts: Counter) -> int:
    return sum(length * count for length, count in length_counts.items())
