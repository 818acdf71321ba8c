"""Represent texts as sets of shingles (word n-grams). Words are lowercased and split on ASCII whitespace.

A text with fewer than n words, including one with no words, has a single shingle containing all of its words.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from numpy.lib.stride_tricks import sliding_window_view

from entitylink.llm.batches import (
    matrix_to_binary_array,
    sizes_to_offsets,
    run_start_mask,
    concat_ranges,
    mix_bits,
    split_words,
)

_SHINGLES_PER_MATMUL = 8192


def shingle_hashes(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hashes of all shingles and each text's offsets into them. Hashes are stable across batches."""
    words, word_offsets = split_words(pc.utf8_lower(texts))
    vocabulary = words.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)
    shingles, offsets = _build_shingle_windows(
        word_hashes[words.indices], word_offsets, shingle_size
    )
    hashes = np.zeros(len(shingles), dtype=np.uint64)
    for column in shingles.T:
        hashes = mix_bits(hashes + column)
    return hashes, offsets


def find_shingle_owners(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct shingle hashes, the only row containing each (-1 if shared), and each row's shingle count."""
    hashes, offsets = shingle_hashes(texts, shingle_size)
    order = np.argsort(hashes)
    rows = np.repeat(np.arange(len(texts)), np.diff(offsets))[order]
    starts = np.flatnonzero(run_start_mask(hashes[order]))
    min_row = np.minimum.reduceat(rows, starts)
    max_row = np.maximum.reduceat(rows, starts)
    return (
        hashes[order[starts]],
        np.where(min_row == max_row, min_row, -1),
        np.diff(offsets),
    )


def jaccard(
    texts: pa.Array, left: np.ndarray, right: np.ndarray, shingle_size: int
) -> np.ndarray:
    """Return the exact Jaccard similarity of each (`left`, `right`) row pair, comparing shingles rather than hashes."""
    if len(left) == 0:
        return np.empty(0)
    unique_rows, inverse = np.unique([left, right], return_inverse=True)
    overlaps = _count_shared_shingles(texts.take(unique_rows), shingle_size)
    left, right = inverse.reshape(2, -1)
    return overlaps[left, right] / (
        overlaps[left, left] + overlaps[right, right] - overlaps[left, right]
    )


def is_near_consensus(
    texts: pa.Array, voter_mask: np.ndarray, shingle_size: int, threshold: float
) -> np.ndarray:
    """Flag texts close enough to the consensus that any two flagged texts have a similarity of at least `threshold`.

    The consensus is the set of n shingles found in a majority of the texts selected by `voter_mask`. Two texts that
    are missing a and b of them, and have c and d extra shingles, have a similarity of at least
    (n - a - b) / (n + c + d). This bound lies between the bounds for each text paired with itself, so each text can be
    checked independently.
    """
    shingle_ids, rows = _shingle_row_pairs(texts, shingle_size)
    is_consensus = 2 * np.bincount(shingle_ids, voter_mask[rows]) > voter_mask.sum()
    n_consensus = is_consensus.sum()
    n_matched = np.bincount(rows, is_consensus[shingle_ids])
    n_missing = n_consensus - n_matched
    n_extra = np.bincount(rows) - n_matched
    return (n_consensus - 2 * n_missing) / (n_consensus + 2 * n_extra) >= threshold


def _shingle_row_pairs(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (shingle id, row index) pairs as two arrays, sorted by shingle id."""
    words, word_offsets = split_words(pc.utf8_lower(texts))
    shingles, offsets = _build_shingle_windows(
        words.indices.to_numpy() + 1, word_offsets, shingle_size
    )
    shingle_ids = (
        matrix_to_binary_array(shingles)
        .dictionary_encode()
        .indices.to_numpy()
        .astype(np.int64)
    )
    pair_keys = np.sort(
        shingle_ids * len(texts) + np.repeat(np.arange(len(texts)), np.diff(offsets))
    )
    return np.divmod(pair_keys[run_start_mask(pair_keys)], len(texts))


def _count_shared_shingles(texts: pa.Array, shingle_size: int) -> np.ndarray:
    """Count the distinct shingles each pair of texts shares, as the text-by-shingle matrix times its transpose."""
    shingle_ids, rows = _shingle_row_pairs(texts, shingle_size)
    is_shared = np.bincount(shingle_ids)[shingle_ids] > 1
    row_idx = rows[is_shared]
    col_idx = np.cumsum(run_start_mask(shingle_ids[is_shared])) - 1
    overlaps = np.zeros((len(texts), len(texts)))
    n_cols = col_idx.max(initial=-1) + 1
    for block_start in range(0, n_cols, _SHINGLES_PER_MATMUL):
        block = slice(
            *np.searchsorted(col_idx, [block_start, block_start + _SHINGLES_PER_MATMUL])
        )
        incidence = np.zeros(
            (len(texts), min(n_cols - block_start, _SHINGLES_PER_MATMUL)),
            dtype=np.float32,
        )
        incidence[row_idx[block], col_idx[block] - block_start] = 1
        overlaps += incidence @ incidence.T
    np.fill_diagonal(overlaps, np.bincount(rows))
    return overlaps


def _build_shingle_windows(
    word_ids: np.ndarray, offsets: np.ndarray, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return one zero-padded row of `shingle_size` word ids per shingle, and each text's offsets into those rows."""
    padded = np.insert(word_ids, np.repeat(offsets[1:], shingle_size - 1), 0)
    counts = np.maximum(np.diff(offsets) - shingle_size + 1, 1)
    starts = offsets[:-1] + np.arange(len(counts)) * (shingle_size - 1)
    return sliding_window_view(padded, shingle_size)[
        concat_ranges(starts, counts)
    ], sizes_to_offsets(counts)
