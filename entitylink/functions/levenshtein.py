"""High-throughput Levenshtein distance, bit-parallel (Myers 1999) and vectorised over Arrow batches.

Each column of the edit distance matrix is packed into machine words, so a pair takes one step per character instead
of one per cell. Pairs that are too long or not ASCII fall back to Spark's built-in `levenshtein`.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

WORD_BITS = 64
# A batch takes one iteration per character of its longest string, so rare long strings are not worth vectorising.
MAX_SCAN_LENGTH = 128
_ALPHABET_SIZE = 128
_ALL_BITS = ~np.uint64(0)


def bulk_levenshtein(first: Column, second: Column) -> Column:
    """Compute the same result as `levenshtein`. Runs on every row, even inside a conditional, so filter first."""
    # Mark as nondeterministic so Catalyst does not inline the UDF into every filter and projection that uses it.
    short_text_udf = F.arrow_udf(
        _short_text_distances, IntegerType()
    ).asNondeterministic()
    return F.coalesce(
        short_text_udf(first.cast("string"), second.cast("string")),
        F.levenshtein(first, second),
    )


def _short_text_distances(first: pa.Array, second: pa.Array) -> pa.Array:
    swap = pc.greater(pc.binary_length(first), WORD_BITS)
    patterns = pc.if_else(swap, second, first)
    texts = pc.if_else(swap, first, second)
    pattern_lengths, text_lengths = (
        pc.binary_length(arr).fill_null(0).to_numpy() for arr in (patterns, texts)
    )
    is_ascii = _to_numpy_mask(
        pc.and_(pc.string_is_ascii(first), pc.string_is_ascii(second))
    )
    eligible = (
        is_ascii & (pattern_lengths <= WORD_BITS) & (text_lengths <= MAX_SCAN_LENGTH)
    )
    distances = np.zeros(len(first), np.int32)
    rows = np.flatnonzero(eligible & _to_numpy_mask(pc.not_equal(first, second)))
    if len(rows):
        rows = rows[np.argsort(-text_lengths[rows].astype(np.int16), kind="stable")]
        distances[rows] = _bit_parallel_distances(patterns.take(rows), texts.take(rows))
    return pa.array(distances, mask=~eligible)


def _bit_parallel_distances(patterns: pa.Array, texts: pa.Array) -> np.ndarray:
    """Run Myers' algorithm on each pair. `texts` must be sorted by descending length.

    Bit i of `pos_deltas` (VP) or `neg_deltas` (VN) marks a vertical delta of +1 or -1 from row i to row i + 1.
    """
    encoded = patterns.dictionary_encode()
    pattern_ids = encoded.indices.to_numpy().astype(np.int64)
    chars, offsets, pattern_lengths = _unpack_strings(encoded.dictionary)
    char_pattern_ids = np.repeat(np.arange(len(pattern_lengths)), pattern_lengths)
    position_bits = np.uint64(1) << (
        np.arange(len(chars)) - offsets[char_pattern_ids]
    ).astype(np.uint64)
    match_masks = np.zeros(len(pattern_lengths) * _ALPHABET_SIZE, np.uint64)
    mask_offsets = pattern_ids * _ALPHABET_SIZE
    np.add.at(match_masks, char_pattern_ids * _ALPHABET_SIZE + chars, position_bits)

    chars, offsets, text_lengths = _unpack_strings(texts)
    pos_deltas = np.full(len(texts), _ALL_BITS)
    neg_deltas = np.zeros(len(texts), np.uint64)
    for i, num_active in enumerate(
        np.searchsorted(-text_lengths, -np.arange(text_lengths[0]))
    ):
        vp = pos_deltas[:num_active]
        vn = neg_deltas[:num_active]
        eq = match_masks.take(
            mask_offsets[:num_active] + chars[i:].take(offsets[:num_active])
        )
        d0 = ((eq & vp) + vp ^ vp) | eq | vn
        hp = (vn | ~(d0 | vp)) << 1 | 1
        vp[:], vn[:] = (d0 & vp) << 1 | ~(d0 | hp), hp & d0
    length_mask = ~(_ALL_BITS << pattern_lengths.astype(np.uint64))[pattern_ids]
    return (
        text_lengths
        + np.bitwise_count(pos_deltas & length_mask)
        - np.bitwise_count(neg_deltas & length_mask)
    )


def _unpack_strings(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the data buffer, string offsets and string lengths of a newly built (unsliced) array."""
    lengths = pc.binary_length(texts).to_numpy().astype(np.int64)
    return (
        np.frombuffer(texts.buffers()[2] or b"", np.uint8)[: lengths.sum()],
        lengths.cumsum() - lengths,
        lengths,
    )


def _to_numpy_mask(condition: pa.Array) -> np.ndarray:
    return condition.fill_null(False).to_numpy(zero_copy_only=False)
