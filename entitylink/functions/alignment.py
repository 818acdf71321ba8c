"""Jaro-Winkler similarity and affine gap distance, which Spark SQL lacks, as vectorised Arrow UDFs.

Pairs are bucketed by length and encoded as two matrices of code points, so each iteration processes one character
position for many pairs at once. Strings are never truncated.
"""

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

# Winkler prefix boost: scaling factor per character, maximum prefix length, and minimum Jaro similarity to apply it.
PREFIX_SCALE = 0.1
PREFIX_LENGTH = 4
BOOST_THRESHOLD = 0.7
# Bounds memory usage on long strings and keeps the matrices in the CPU cache.
MAX_MATRIX_CELLS = 100_000
_MATCHED_SENTINEL = -3


def jaro_winkler(first: Column, second: Column) -> Column:
    """Return the Jaro-Winkler similarity over code points (Winkler 1990), or null if either input is null."""
    return _as_udf(_jaro_winkler, if_equal=1.0)(
        first.cast("string"), second.cast("string")
    )


def jaro_winkler_of_arrays(first: pa.Array, second: pa.Array) -> pa.Array:
    """Compute `jaro_winkler` directly on Arrow arrays, for use inside a task."""
    return _compare_batch(_jaro_winkler, 1.0, first, second)


def affine_gap_distance(
    first: Column,
    second: Column,
    mismatch: float = 1.0,
    gap_open: float = 1.0,
    gap_extend: float = 0.5,
) -> Column:
    """Return the minimum alignment cost, where a gap of k characters costs `gap_open + gap_extend * (k - 1)`.

    One long gap costs less than the same number of scattered edits (Gotoh 1982). Returns null if either input is null.
    """
    if not 0 <= gap_extend <= gap_open:
        raise ValueError(
            "Extending a gap must cost between nothing and as much as opening one."
        )
    kernel = partial(
        _affine_gap, mismatch=mismatch, gap_open=gap_open, gap_extend=gap_extend
    )
    return _as_udf(kernel, if_equal=0.0)(first.cast("string"), second.cast("string"))


class _PaddedTexts(NamedTuple):
    """Strings encoded one per row of `codes`, padded with a negative value that cannot match any code point."""

    codes: np.ndarray
    lengths: np.ndarray


_Kernel = Callable[[_PaddedTexts, _PaddedTexts], np.ndarray]


def _as_udf(kernel: _Kernel, if_equal: float) -> Callable[[Column, Column], Column]:
    def compare_texts(first: pa.Array, second: pa.Array) -> pa.Array:
        return _compare_batch(kernel, if_equal, first, second)

    # Mark as nondeterministic so Catalyst does not inline the UDF into every filter and projection that uses it.
    return F.arrow_udf(compare_texts, DoubleType()).asNondeterministic()


def _compare_batch(
    kernel: _Kernel, if_equal: float, first: pa.Array, second: pa.Array
) -> pa.Array:
    is_different = pc.not_equal(first, second)
    values = np.full(len(first), if_equal)
    max_lengths = (
        pc.max_element_wise(pc.utf8_length(first), pc.utf8_length(second))
        .fill_null(0)
        .to_numpy()
    )
    pending_rows = np.flatnonzero(
        is_different.fill_null(False).to_numpy(zero_copy_only=False)
    )
    length_buckets = np.ceil(2 * np.log2(np.maximum(max_lengths[pending_rows], 8)))
    for bucket in np.unique(length_buckets):
        bucket_rows = pending_rows[length_buckets == bucket]
        width = int(max_lengths[bucket_rows].max())
        for rows in np.array_split(
            bucket_rows,
            min(len(bucket_rows) * width // MAX_MATRIX_CELLS + 1, len(bucket_rows)),
        ):
            values[rows] = kernel(
                _encode_and_pad(first.take(rows), width, -1),
                _encode_and_pad(second.take(rows), width, -2),
            )
    return pa.array(values, mask=is_different.is_null().to_numpy(zero_copy_only=False))


def _encode_and_pad(texts: pa.Array, width: int, pad_value: int) -> _PaddedTexts:
    lengths = pc.utf8_length(texts).to_numpy()
    codes = (
        texts.to_numpy(zero_copy_only=False)
        .astype(f"U{width}")
        .view(np.int32)
        .reshape(-1, width)
    )
    codes[np.arange(width) >= lengths[:, None]] = pad_value
    return _PaddedTexts(codes, lengths)


def _jaro_winkler(first: _PaddedTexts, second: _PaddedTexts) -> np.ndarray:
    num_pairs, width = first.codes.shape
    rows = np.arange(num_pairs)
    match_window = np.maximum(np.maximum(first.lengths, second.lengths) // 2 - 1, 0)
    max_window = int(match_window.max())
    in_window = np.abs(np.arange(-max_window, max_window + 1)) <= match_window[:, None]
    unmatched_codes = second.codes.copy()
    matched = np.zeros((num_pairs, width), dtype=bool)
    for pos in range(int(first.lengths.max())):
        low = max(pos - max_window, 0)
        high = min(pos + max_window + 1, width)
        hits = unmatched_codes[:, low:high] == first.codes[:, pos, None]
        hits &= in_window[:, low - pos + max_window : high - pos + max_window]
        first_hit = hits.argmax(axis=1)
        found = hits[rows, first_hit]
        matched[:, pos] = found
        unmatched_codes[rows[found], low + first_hit[found]] = _MATCHED_SENTINEL

    matches = matched.sum(axis=1)
    out_of_order = (
        first.codes[matched] != second.codes[unmatched_codes == _MATCHED_SENTINEL]
    )
    transpositions = (
        np.bincount(np.repeat(rows, matches)[out_of_order], minlength=num_pairs) // 2
    )
    jaro = (
        matches / np.maximum(first.lengths, 1)
        + matches / np.maximum(second.lengths, 1)
        + (matches - transpositions) / np.maximum(matches, 1)
    ) / 3
    prefix_len = np.cumprod(
        first.codes[:, :PREFIX_LENGTH] == second.codes[:, :PREFIX_LENGTH], axis=1
    ).sum(axis=1)
    return np.where(
        np.round(jaro, 6) >= BOOST_THRESHOLD,
        jaro + prefix_len * PREFIX_SCALE * (1 - jaro),
        jaro,
    )


def _affine_gap(
    first: _PaddedTexts,
    second: _PaddedTexts,
    mismatch: float,
    gap_open: float,
    gap_extend: float,
) -> np.ndarray:
    num_pairs, width = first.codes.shape
    rows = np.arange(num_pairs)
    extend_cost = gap_extend * np.arange(width + 1, dtype=float)
    min_cost = np.tile(gap_open - gap_extend + extend_cost, (num_pairs, 1))
    min_cost[:, 0] = 0
    gap_cost = np.full_like(min_cost, np.inf)
    distances = min_cost[rows, second.lengths]
    for pos in range(int(first.lengths.max())):
        gap_cost = np.minimum(min_cost + gap_open, gap_cost + gap_extend)
        substitution_cost = min_cost[:, :-1] + mismatch * (
            second.codes != first.codes[:, pos, None]
        )
        min_cost = gap_cost.copy()
        min_cost[:, 1:] = np.minimum(min_cost[:, 1:], substitution_cost)
        # A cumulative minimum finds the cheapest gap start in the second string for all end positions in one pass.
        min_start_cost = np.minimum.accumulate(min_cost - extend_cost, axis=1)
        min_cost[:, 1:] = np.minimum(
            min_cost[:, 1:], min_start_cost[:, :-1] + gap_open + extend_cost[:-1]
        )
        distances = np.where(
            first.lengths == pos + 1, min_cost[rows, second.lengths], distances
        )
    return distances
