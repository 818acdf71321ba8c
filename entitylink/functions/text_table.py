"""Bit-parallel Levenshtein distances between strings held in a task's memory (Myers 1999, Hyyrö 2003).

Pairs reference strings by index, so each string is decoded only once. Strings of any length and alphabet are
supported, without truncation.
"""

from collections import defaultdict
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Maximum pattern length -> (word dtype, word count) of the bit vectors for one column of the edit distance matrix.
_BIT_VECTOR_LAYOUTS = {
    16: (np.uint16, 1),
    32: (np.uint32, 1),
    64: (np.uint64, 1),
    128: (np.uint64, 2),
    256: (np.uint64, 4),
}
# These limits keep each scan in the CPU cache and bound the size of its lookup table for large alphabets.
_PAIRS_PER_SCAN, _CELLS_PER_TABLE = 8_192, 1 << 20


class TextTable:
    """A zero-indexed table of non-null strings for computing pairwise edit distances."""

    def __init__(self, texts: pa.Array):
        self._texts = texts.to_numpy(zero_copy_only=False)
        self._lengths = pc.utf8_length(texts).to_numpy().astype(np.int64)
        self._starts = self._lengths.cumsum() - self._lengths
        encoded_chars = pa.array(
            np.frombuffer("".join(self._texts).encode("utf-32-le"), "<u4")
        ).dictionary_encode()
        self._alphabet = max(len(encoded_chars.dictionary), 1)
        self._letters = encoded_chars.indices.to_numpy().astype(
            np.min_scalar_type(self._alphabet)
        )

    def edit_similarities(
        self, left_ids: np.ndarray, right_ids: np.ndarray
    ) -> np.ndarray:
        """Return 1 minus the distance normalised by the longer length. Duplicate pairs are computed only once."""
        pairs = pa.array(
            left_ids.astype(np.int64) << 32 | right_ids
        ).dictionary_encode()
        left_ids, right_ids = np.divmod(pairs.dictionary.to_numpy(), 1 << 32)
        max_lengths = np.maximum(self._lengths[left_ids], self._lengths[right_ids])
        return (1.0 - self.distances(left_ids, right_ids) / max_lengths.clip(1))[
            pairs.indices.to_numpy()
        ]

    def similarity_ceilings(
        self, left_ids: np.ndarray, right_ids: np.ndarray
    ) -> np.ndarray:
        """Return a much cheaper upper bound on `edit_similarities`: each unmatched character needs an edit."""
        bitmaps, overflow_counts = self._bags
        max_matches = np.minimum(overflow_counts[left_ids], overflow_counts[right_ids])
        for bitmap in bitmaps:
            max_matches += np.bitwise_count(bitmap[left_ids] & bitmap[right_ids])
        max_lengths = np.maximum(self._lengths[left_ids], self._lengths[right_ids])
        return 1.0 - (max_lengths - max_matches) / max_lengths.clip(1)

    def distances(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        """Return the Levenshtein distance of each pair. Fastest when pairs are grouped by `left_ids`."""
        distances = np.zeros(len(left_ids), np.int64)
        text_lengths = self._lengths[right_ids]
        pending = left_ids != right_ids
        batch_size = max(min(_PAIRS_PER_SCAN, _CELLS_PER_TABLE // self._alphabet), 1)
        widths = np.where(
            text_lengths <= max(_BIT_VECTOR_LAYOUTS),
            self._lengths[left_ids],
            text_lengths,
        )
        for max_width, layout in _BIT_VECTOR_LAYOUTS.items():
            rows = np.flatnonzero(pending & (widths <= max_width))
            pending[rows] = False
            for start in range(0, len(rows), batch_size):
                batch = rows[start : start + batch_size]
                batch = batch[
                    np.argsort(-text_lengths[batch].astype(np.int16), kind="stable")
                ]
                distances[batch] = self._scan(
                    left_ids[batch], right_ids[batch], *layout
                )
        for row in np.flatnonzero(pending):
            distances[row] = _bigint_distance(
                self._texts[left_ids[row]], self._texts[right_ids[row]]
            )
        return distances

    @cached_property
    def _bags(self) -> tuple[list[np.ndarray], np.ndarray]:
        """Character bitmaps for each string, and the number of characters that they do not capture.

        The two bitmaps mark the character codes, modulo 64, that occur at least once and at least twice.
        """
        num_texts = len(self._lengths)
        bins = np.repeat(64 * np.arange(num_texts), self._lengths) + (
            self._letters & 63
        )
        char_counts = np.bincount(bins, minlength=64 * num_texts)
        bitmaps = [
            np.packbits(char_counts >= min_count).view(np.uint64)
            for min_count in (1, 2)
        ]
        return bitmaps, self._lengths - sum(map(np.bitwise_count, bitmaps))

    def _scan(
        self, patterns: np.ndarray, texts: np.ndarray, dtype: type, num_words: int
    ) -> np.ndarray:
        """Run Myers' algorithm on a batch of pairs. `texts` must be sorted by descending string length.

        Bit i of `pos_deltas` (VP) or `neg_deltas` (VN) marks a vertical delta of +1 or -1 from row i to row i + 1.
        """
        word_bits = np.iinfo(dtype).bits
        lengths = self._lengths[texts]
        offsets = self._starts[texts]
        match_masks, mask_offsets = self._places(patterns, dtype, num_words)
        neg_deltas = np.zeros((num_words, len(texts)), dtype)
        pos_deltas = ~neg_deltas
        for i, num_active in enumerate(
            np.searchsorted(-lengths, -np.arange(lengths[0])).tolist()
        ):
            mask_indices = mask_offsets[:num_active] + self._letters[i:].take(
                offsets[:num_active]
            )
            carries = None
            for word_idx in range(num_words):
                vp = pos_deltas[word_idx, :num_active]
                vn = neg_deltas[word_idx, :num_active]
                eq = match_masks[word_idx].take(mask_indices)
                if carries:
                    eq |= carries[1]
                d0 = ((eq & vp) + vp ^ vp) | eq | vn
                horizontal_deltas = vn | ~(d0 | vp), d0 & vp
                hp, hn = (delta + delta for delta in horizontal_deltas)
                hp |= carries[0] if carries else dtype(1)
                if carries:
                    hn |= carries[1]
                if word_idx + 1 < num_words:
                    carries = [delta >> word_bits - 1 for delta in horizontal_deltas]
                np.bitwise_or(hn, ~(d0 | hp), out=vp)
                np.bitwise_and(hp, d0, out=vn)
        bits_used = (
            self._lengths[patterns] - word_bits * np.arange(num_words)[:, None]
        ).clip(0, word_bits)
        length_mask = np.array(
            [(1 << width) - 1 for width in range(word_bits + 1)], dtype
        )[bits_used]
        return lengths + (
            np.bitwise_count(pos_deltas & length_mask).astype(np.int64)
            - np.bitwise_count(neg_deltas & length_mask)
        ).sum(axis=0)

    def _places(
        self, patterns: np.ndarray, dtype: type, num_words: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the position bitmasks per word, distinct pattern and character, and each pattern's offset in them."""
        encoded = pa.array(patterns).dictionary_encode()
        distinct_patterns = encoded.dictionary.to_numpy()
        pattern_lengths = self._lengths[distinct_patterns]
        char_pattern_ids = np.repeat(np.arange(len(distinct_patterns)), pattern_lengths)
        positions = (
            np.arange(len(char_pattern_ids))
            - (pattern_lengths.cumsum() - pattern_lengths)[char_pattern_ids]
        )
        word_idx, bit_idx = np.divmod(positions, np.iinfo(dtype).bits)
        chars = self._letters[
            self._starts[distinct_patterns][char_pattern_ids] + positions
        ]
        mask_indices = (
            word_idx * len(distinct_patterns) + char_pattern_ids
        ) * self._alphabet + chars
        match_masks = np.zeros(
            num_words * len(distinct_patterns) * self._alphabet, dtype
        )
        np.add.at(match_masks, mask_indices, dtype(1) << bit_idx.astype(dtype))
        return (
            match_masks.reshape(num_words, -1),
            encoded.indices.to_numpy().astype(np.int64) * self._alphabet,
        )


def _bigint_distance(first: str, second: str) -> int:
    """Run Myers' algorithm on a single pair using arbitrary-precision integers."""
    text, pattern = sorted((first, second), key=len)
    match_masks = defaultdict(int)
    length_mask = (1 << len(pattern)) - 1
    for i, char in enumerate(pattern):
        match_masks[char] |= 1 << i
    vp, vn = length_mask, 0
    for char in text:
        d0 = ((match_masks[char] & vp) + vp ^ vp) | match_masks[char] | vn
        hp = (vn | ~(d0 | vp)) << 1 | 1
        vp = ((d0 & vp) << 1 | ~(d0 | hp)) & length_mask
        vn = hp & d0 & length_mask
    return len(text) + vp.bit_count() - vn.bit_count()
