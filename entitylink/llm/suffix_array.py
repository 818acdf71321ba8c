"""Build a shard's suffix array with SA-IS (Nong, Zhang and Chan 2009), and its longest common prefix (LCP) array."""

import numpy as np

from entitylink.llm.batches import sizes_to_offsets, sliding_uint64, concat_ranges

_PENDING = -1
_BLOCK_BITS = 16


def build_suffix_array(data: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes of a byte array, in lexicographic order of the suffixes."""
    return _sort_suffixes(np.append(data.astype(np.int16) + 1, np.int16(0)))[1:]


def permuted_lcp(data: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return, for each position, the LCP length of its suffix and the preceding suffix in `suffix_array`.

    If both suffixes are preceded by the same byte, the value is one less than at the previous position. Only the
    remaining, irreducible values need a direct comparison (Karkkainen, Manzini and Puglisi 2009), which is done eight
    bytes at a time.
    """
    size, words = len(data), sliding_uint64(data)
    prev_suffix = np.full(size, size)
    prev_suffix[suffix_array[1:]] = suffix_array[:-1]
    prev_byte = np.concatenate([[-1], data[:-1], [-2]], dtype=np.int16)
    starts = np.flatnonzero(prev_byte[:size] != prev_byte[prev_suffix])
    pos = starts
    other_pos = prev_suffix[starts]
    match_ends = np.zeros(size, dtype=np.int64)
    while len(starts):
        diff_bits = words[pos] ^ words[other_pos]
        trailing_zeros = np.bitwise_count(~diff_bits & diff_bits - np.uint64(1))
        n_matched = np.minimum(trailing_zeros // 8, size - np.maximum(pos, other_pos))
        match_ends[starts] = pos + n_matched
        active = np.flatnonzero(n_matched == 8)
        starts = starts[active]
        pos = pos[active] + 8
        other_pos = other_pos[active] + 8
    return np.maximum.accumulate(match_ends) - np.arange(size)


def _sort_suffixes(text: np.ndarray) -> np.ndarray:
    """Sort the suffixes of `text` with SA-IS. `text` must end with a zero sentinel and contain no other zeros."""
    if len(text) == 1:
        return np.zeros(1, dtype=np.intp)
    is_s_type = _classify_suffixes(text)
    lms_positions = np.flatnonzero(is_s_type[1:] & ~is_s_type[:-1]) + 1
    lms_index = np.full(len(text), -1, dtype=np.int32)
    lms_index[lms_positions] = np.arange(len(lms_positions))

    lms_order = lms_index[
        _induced_sort(
            text,
            is_s_type,
            lms_positions[np.argsort(text[lms_positions], kind="stable")],
        )
    ]
    lms_order = lms_order[lms_order >= 0]
    names = _name_lms_substrings(text, lms_positions, lms_order)
    if names.max() + 1 < len(names):
        lms_order = _sort_suffixes(names)
    return _induced_sort(text, is_s_type, lms_positions[lms_order])


def _classify_suffixes(text: np.ndarray) -> np.ndarray:
    """Return whether each suffix is S-type, i.e. smaller than the next suffix.

    All positions in a run of equal symbols have the same type, determined by the first symbol after the run.
    """
    run_ends = np.flatnonzero(text[:-1] != text[1:])
    return np.append(
        np.repeat(text[run_ends] < text[run_ends + 1], np.diff(run_ends, prepend=-1)),
        True,
    )


def _name_lms_substrings(
    text: np.ndarray, lms_positions: np.ndarray, lms_order: np.ndarray
) -> np.ndarray:
    """Name each LMS (leftmost S-type) substring by its dense rank in `lms_order`, so equal substrings share a name."""
    starts = lms_positions[lms_order]
    sizes = np.diff(lms_positions, append=lms_positions[-1])[lms_order] + 1
    candidates = np.flatnonzero(
        (sizes[1:] == sizes[:-1]) & (text[starts[1:]] == text[starts[:-1]])
    )
    positions = concat_ranges(starts[candidates], sizes[candidates])
    differs = (
        text[positions]
        != text[
            positions
            + np.repeat(starts[candidates + 1] - starts[candidates], sizes[candidates])
        ]
    )
    is_new = np.ones(len(starts), dtype=bool)
    is_new[candidates + 1] = (
        np.diff(sizes_to_offsets(differs)[sizes_to_offsets(sizes[candidates])]) > 0
    )
    names = np.empty(len(starts), dtype=np.int32)
    names[lms_order] = np.cumsum(is_new) - 1
    return names


def _induced_sort(
    text: np.ndarray, is_s_type: np.ndarray, sorted_lms: np.ndarray
) -> np.ndarray:
    """From sorted LMS suffixes, induce the L-type suffixes left to right, then the S-type suffixes right to left."""
    counts = np.bincount(text * 2 + is_s_type, minlength=2 * int(text.max()) + 2)
    bucket_offsets = sizes_to_offsets(counts)
    is_s_slot = np.repeat(np.arange(len(counts)) % 2 == 1, counts)
    # Empty slots hold 0, because suffix 0 is the only one with no predecessor to induce.
    suffix_array = np.where(is_s_slot, 0, _PENDING)
    suffix_array[
        bucket_offsets[1::2][text[sorted_lms]] + _rank_in_run(text[sorted_lms])
    ] = sorted_lms
    _scan(suffix_array, np.roll(text * ~is_s_type, 1), bucket_offsets[:-1:2].copy())
    suffix_array[1:][is_s_slot[1:]] = _PENDING
    _scan(
        suffix_array[::-1],
        np.roll(text * is_s_type, 1),
        len(text) - bucket_offsets[2::2],
    )
    return suffix_array


def _scan(
    suffix_array: np.ndarray, prev_symbol: np.ndarray, bucket_heads: np.ndarray
) -> None:
    """Scan `suffix_array` in place, putting each suffix's predecessor at its bucket head unless `prev_symbol` is 0.

    All entries before the next pending slot are final, so they are processed as one vectorized block.
    """
    cursor, lookahead = 0, 1
    while cursor < len(suffix_array):
        block = suffix_array[cursor : cursor + lookahead]
        if block[stop := block.argmin()] == _PENDING:
            block = block[:stop]
        symbols = prev_symbol[block]
        (inducing_idx,) = symbols.nonzero()
        sort_keys = (
            np.left_shift(symbols[inducing_idx], _BLOCK_BITS, dtype=np.int64)
            | inducing_idx
        )
        sort_keys.sort()
        symbols = sort_keys >> _BLOCK_BITS
        slots = bucket_heads[symbols] + _rank_in_run(symbols)
        suffix_array[slots] = block[sort_keys & (1 << _BLOCK_BITS) - 1] - 1
        bucket_heads[symbols] = slots + 1
        cursor = cursor + len(block)
        lookahead = min(2 * len(block) + 256, 1 << _BLOCK_BITS)


def _rank_in_run(sorted_values: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its run of equal values."""
    return np.arange(len(sorted_values)) - sorted_values.searchsorted(sorted_values)
