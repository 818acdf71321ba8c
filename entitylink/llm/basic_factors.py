"""Find all maximal repetitions (runs) using a dictionary of basic factors (Karp, Miller and Rosenberg 1972).

A basic factor is a substring whose length k is a power of two, and the dictionary assigns equal factors the same
integer name. A run of period q, with k <= q < 2k, starts with a factor of length k that recurs q positions later. The
occurrences within such a narrow window form one arithmetic progression, and regardless of its length, only three of
its terms can be the period of a run. Each candidate is extended by comparing names, and the search checks O(n log n)
candidates for n symbols.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from entitylink.llm.batches import run_start_mask

# Sentinel name for a factor that is not repeated in its sequence. It never matches and is not used in longer factors.
UNIQUE = -1
_POSITION_BITS = 32
_POSITION_MASK = (1 << _POSITION_BITS) - 1


class Runs(NamedTuple):
    """Maximal repetitions, each with its smallest period, sorted by start and then period."""

    starts: np.ndarray
    lengths: np.ndarray
    periods: np.ndarray


class _FactorTable(NamedTuple):
    """Factors of one length: the name at each position, and the repeated ones as sorted, packed (name, position) keys."""

    length: int
    names: np.ndarray
    occurrences: np.ndarray


def find_maximal_runs(
    symbols: np.ndarray, offsets: np.ndarray, min_length: int
) -> Runs:
    """Return the runs that span at least two periods and at least `min_length` symbols.

    `symbols` holds concatenated sequences delimited by `offsets`. Each must end in a terminator that occurs in it only once.
    """
    dictionary = _build_factor_dictionary(symbols, offsets)
    runs = [np.empty((3, 0), dtype=np.int64)]
    # At least half of a run is repeated, so a factor of that length cannot be unique at the start of a run.
    prefix_level = max((min_length + 1) // 2, 1).bit_length() - 1
    for factors in dictionary if prefix_level < len(dictionary) else []:
        starts, periods = _find_candidate_runs(factors, dictionary[prefix_level].names)
        is_left_maximal = symbols[starts - 1] != symbols[starts + periods - 1]
        starts = starts[is_left_maximal]
        periods = periods[is_left_maximal]
        lengths = periods + _common_prefix_lengths(dictionary, starts, starts + periods)
        runs.append(
            np.stack([starts, lengths, periods])[
                :, lengths >= np.maximum(2 * periods, min_length)
            ]
        )
    return _deduplicate_runs(np.hstack(runs))


def _build_factor_dictionary(
    symbols: np.ndarray, offsets: np.ndarray
) -> list[_FactorTable]:
    """Build factor tables for lengths 1, 2, 4, ... until no factor repeats, deriving each name from its two halves."""
    sequence_ids = np.repeat(
        np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets)
    )
    dictionary = []
    length = 1
    positions = np.arange(len(symbols))
    labels = symbols
    while True:
        sorted_keys = np.sort(labels.astype(np.int64) << _POSITION_BITS | positions)
        is_group_start = run_start_mask(
            sorted_keys & ~_POSITION_MASK | sequence_ids[sorted_keys & _POSITION_MASK]
        )
        occurrences = sorted_keys[~(is_group_start & np.roll(is_group_start, -1))]
        if len(occurrences) == 0:
            return dictionary
        names = np.full(len(symbols), UNIQUE, dtype=np.int32)
        names[occurrences & _POSITION_MASK] = occurrences >> _POSITION_BITS
        dictionary.append(_FactorTable(length, names, occurrences))

        positions = np.flatnonzero(
            (names[:-length] != UNIQUE) & (names[length:] != UNIQUE)
        )
        name_pairs = (
            names[positions].astype(np.int64) << _POSITION_BITS
            | names[positions + length]
        )
        labels = pa.array(name_pairs).dictionary_encode().indices.to_numpy()
        length = 2 * length


def _find_candidate_runs(
    factors: _FactorTable, prefix_names: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and periods of candidate runs with `factors.length <= period < 2 * factors.length`.

    A progression of three or more occurrences lies in a region with a much shorter period. A run spanning such regions
    must align either its start with the first occurrence in the next region, or the end of one region with the end of
    the next.
    """
    length = factors.length
    occurrences = np.append(factors.occurrences, [np.iinfo(np.int64).max] * 2)
    start_idx = np.flatnonzero(
        prefix_names[factors.occurrences & _POSITION_MASK] != UNIQUE
    )
    next_idx = np.searchsorted(occurrences, occurrences[start_idx] + length)
    progression_ends = np.flatnonzero(
        np.append(np.diff(occurrences) > length // 2, True)
    )

    def get_progression_end(idx: np.ndarray) -> np.ndarray:
        return occurrences[progression_ends[np.searchsorted(progression_ends, idx)]]

    first_distance, second_distance = (
        occurrences[idx] - occurrences[start_idx] for idx in (next_idx, next_idx + 1)
    )
    periods = np.concatenate(
        [
            first_distance,
            second_distance,
            get_progression_end(next_idx) - get_progression_end(start_idx),
        ]
    )
    in_window = (length <= periods) & (periods < 2 * length)
    return (
        np.tile(occurrences[start_idx] & _POSITION_MASK, 3)[in_window],
        periods[in_window],
    )


def _common_prefix_lengths(
    dictionary: list[_FactorTable], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the longest common prefix length for pairs of positions in a sequence, comparing the longest factors first."""
    prefix_lengths = np.zeros(len(left), dtype=np.int64)
    for length, names, _ in reversed(dictionary):
        left_names = names[left + prefix_lengths]
        prefix_lengths += length * (
            (left_names != UNIQUE) & (left_names == names[right + prefix_lengths])
        )
    return prefix_lengths


def _deduplicate_runs(runs: np.ndarray) -> Runs:
    """Keep the smallest period per start and length, since a run is also found at multiples of its period."""
    runs = runs[:, np.lexsort(runs[::-1])]
    starts, lengths, periods = runs[
        :, run_start_mask(runs[0]) | run_start_mask(runs[1])
    ]
    order = np.lexsort((periods, starts))
    return Runs(starts[order], lengths[order], periods[order])
