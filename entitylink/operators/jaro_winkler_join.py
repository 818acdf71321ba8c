"""Exact Jaro-Winkler similarity join that prunes most pairs before computing their similarity.

Strings of lengths a and b with m matching characters and t transpositions have a Jaro similarity of
(m/a + m/b + 1 - t/m) / 3, and each common prefix character closes a tenth of the gap to 1. This gives four filters:
- length: m is at most the shorter length, so a tile only compares strings of similar length;
- prefix: strings without a common prefix get no bonus, and need a larger m;
- overlap: m is at most the number of shared characters, which a matrix product bounds for a whole tile;
- order: matches that are not transposed form a common subsequence, so the longest one (LCS) gives a lower bound on t.

The matrix product costs a few nanoseconds per pair of similar length. This step is quadratic and evenly distributed:
Jaro-Winkler tolerates so much reordering that strings can meet the threshold without sharing a selective join key.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from entitylink.functions.alignment import (
    PREFIX_LENGTH,
    PREFIX_SCALE,
    jaro_winkler_of_arrays,
)
from entitylink.functions.scores import MILLION, round_score
from entitylink.operators.records import union_sources
from entitylink.operators.skew import OVERSPLIT_FACTOR
from entitylink.runtime import parallelism, create_small_dataframe

# String lengths in a bucket differ by less than this factor. Each bucket is split into partitions of bounded size.
LENGTH_STEP = 1.2
MIN_PIECE_TEXTS = 512
MAX_PIECE_TEXTS = 32_768
MAX_PIECE_CHARACTERS = 1_600_000
# Character codes are taken modulo this value. Collisions can only overestimate the overlap.
_ALPHABET_SIZE = 128
# Character occurrences found in less than this fraction of strings are pooled into columns of about this frequency.
_RARE_CHAR_SHARE = 0.08
_ROWS_PER_PRODUCT = 512
_COLUMNS_PER_PRODUCT = 1_024
_PAIRS_PER_SCAN = 6_144
# The top bit of each word is reserved for the carry. Longer strings skip the LCS filter and are scored directly.
_WORD_BITS, _LONGEST_SCANNED = 63, 252

PairBatch = tuple[np.ndarray, ...]


def jaro_winkler_join(
    values: DataFrame, threshold: float, right_values: DataFrame | None = None
) -> DataFrame:
    """Self-join the distinct strings in `value` into pairs `value_l` < `value_r` with `similarity` >= `threshold`.

    With `right_values`, pair each `value_l` in `values` with the unequal strings there, regardless of sort order.
    The threshold is checked at six decimal places. Null and empty strings never match. The inputs are read twice.
    """
    min_similarity = threshold - 1 / MILLION
    has_right = right_values is not None
    tables = [
        df.select("value") for df in ([values, right_values] if has_right else [values])
    ]
    length_bucket = F.floor(F.log(LENGTH_STEP, F.length("value")))
    texts = (
        union_sources(dict(enumerate(tables)), "side")
        .filter("value <> ''")
        .withColumn("class", length_bucket)
    )
    partitions, num_tasks = _partition_by_length(
        texts, _min_overlap_by_prefix(min_similarity)[-1] - 1, has_right
    )
    replicated = texts.join(F.broadcast(partitions), ["side", "class"]).selectExpr(
        "value",
        "start + pmod(xxhash64(value), pieces) AS piece",
        "explode(sequence(first_met, last_met)) AS other",
    )
    tile_keys = {"low": F.least("piece", "other"), "high": F.greatest("piece", "other")}
    tiles = (
        replicated.withColumns(tile_keys)
        .drop("other")
        .repartition(num_tasks, *tile_keys)
        .groupBy(*tile_keys)
    )

    def compare(tile: pa.Table) -> pa.Table:
        return _compare_tile(min_similarity, tile)

    scored = tiles.applyInArrow(compare, "one string, other string, similarity double")
    pair_columns = (
        ("one", "other")
        if has_right
        else (F.least("one", "other"), F.greatest("one", "other"))
    )
    matches = scored.filter(round_score(F.col("similarity")) >= threshold).filter(
        "one <> other"
    )
    return matches.select(*pair_columns, "similarity").toDF(
        "value_l", "value_r", "similarity"
    )


def _min_overlap_by_prefix(similarity: float) -> np.ndarray:
    """Return the minimum m/a + m/b - t/m needed to reach `similarity`, indexed by common prefix length."""
    bonus = PREFIX_SCALE * np.arange(PREFIX_LENGTH + 1)
    return (3 * (similarity - bonus) / (1 - bonus) - 1 - 1e-5).astype(np.float32)


def _partition_by_length(
    texts: DataFrame, min_ratio: float, has_right: bool
) -> tuple[DataFrame, int]:
    """Return the partitions and range to compare with per side and length bucket (at most 120), and a task count."""
    length_aggs = F.count("*").alias("texts"), *[
        agg(F.length("value")) for agg in (F.min, F.max)
    ]
    buckets = sorted(texts.groupBy("side", "class").agg(*length_aggs).collect())
    tasks = parallelism(texts.sparkSession)
    target_size = sum(row.texts for row in buckets) / math.sqrt(
        2 * OVERSPLIT_FACTOR * tasks
    )
    starts, rows = [0], []
    for *_, count, _, max_length in buckets:
        size = min(
            max(target_size, MIN_PIECE_TEXTS),
            MAX_PIECE_TEXTS,
            math.ceil(MAX_PIECE_CHARACTERS / max_length),
        )
        starts.append(starts[-1] + math.ceil(count / size))
    for start, end, (side, bucket, _, min_length, max_length) in zip(
        starts, starts[1:], buckets
    ):
        compatible = [
            i
            for i, (other_side, *_, low, high) in enumerate(buckets)
            if (other_side != side) == has_right
            and min(high / min_length, max_length / low) >= min_ratio
        ]
        if compatible:
            rows.append(
                (
                    side,
                    bucket,
                    start,
                    end - start,
                    starts[compatible[0]],
                    starts[compatible[-1] + 1] - 1,
                )
            )
    schema = (
        "side int, class long, start long, pieces long, first_met long, last_met long"
    )
    full_tiles = (sum(row.texts for row in buckets) // MAX_PIECE_TEXTS) ** 2 // 2
    return create_small_dataframe(texts.sparkSession, rows, schema), min(
        max(full_tiles, tasks), OVERSPLIT_FACTOR * tasks
    )


class _Piece(NamedTuple):
    """A partition of strings, sorted so that those with a common prefix are contiguous."""

    texts: pa.Array
    lengths: np.ndarray
    codes: np.ndarray
    """One row per position and one column per string, padded with `_ALPHABET_SIZE`."""
    counts: np.ndarray
    """One row per character and one column per string."""
    openings: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "_Piece":
        texts = texts.sort()
        strings = texts.to_pylist()
        lengths = pc.utf8_length(texts).to_numpy()
        codes = np.full((len(texts), lengths.max()), _ALPHABET_SIZE, np.uint8)
        characters = (
            np.frombuffer("".join(strings).encode("utf-32-le"), np.uint8)[::4]
            % _ALPHABET_SIZE
        )
        codes[np.arange(lengths.max()) < lengths[:, None]] = characters
        counts = np.zeros(
            (_ALPHABET_SIZE + 1, len(texts)), np.min_scalar_type(lengths.max())
        )
        np.add.at(counts, (codes, np.arange(len(texts))[:, None]), counts.dtype.type(1))
        return cls(
            texts,
            lengths,
            codes.T.copy(),
            counts[:-1],
            np.array(strings, f"U{PREFIX_LENGTH}"),
        )


def _compare_tile(min_similarity: float, tile: pa.Table) -> pa.Table:
    partition_ids = dict.fromkeys(tile[key][0].as_py() for key in ("low", "high"))
    sides = [
        tile["value"].filter(pc.equal(tile["piece"], part_id)).combine_chunks()
        for part_id in partition_ids
    ]
    matches = [
        pa.table(
            {"one": sides[0][:0], "other": sides[0][:0], "similarity": np.empty(0)}
        )
    ]
    if all(map(len, sides)):
        parts = list(map(_Piece.of, sides))
        for left, right in _rebatch_pairs(
            _iter_candidate_pairs(
                parts[0], parts[-1], _min_overlap_by_prefix(min_similarity)
            )
        ):
            pairs = {
                "one": parts[0].texts.take(left),
                "other": parts[-1].texts.take(right),
            }
            scores = jaro_winkler_of_arrays(*pairs.values())
            matches.append(
                pa.table({**pairs, "similarity": scores}).filter(
                    scores.to_numpy() >= min_similarity
                )
            )
    return pa.concat_tables(matches)


def _rebatch_pairs(batches: Iterator[PairBatch]) -> Iterator[PairBatch]:
    """Yield evenly sized batches, large enough to amortize per-character overhead but fitting in the CPU cache."""
    buffer, count = [], 0
    for batch in batches:
        buffer.append(batch)
        count += len(batch[0])
        if count >= _PAIRS_PER_SCAN:
            yield from zip(
                *(
                    np.array_split(np.concatenate(arrays), count // _PAIRS_PER_SCAN)
                    for arrays in zip(*buffer)
                )
            )
            buffer, count = [], 0
    if count:
        yield tuple(map(np.concatenate, zip(*buffer)))


def _iter_candidate_pairs(
    left: _Piece, right: _Piece, needed: np.ndarray
) -> Iterator[PairBatch]:
    """Yield batches of row indices for the pairs that pass the filters."""
    left_matrix, right_matrix = _character_matrices(left, right)
    needed = needed - 2 * left_matrix.shape[1] * np.finfo(np.float32).eps
    starts, ends = _find_prefix_ranges(left, right)
    ratio = min(
        left.lengths.max() / right.lengths.min(),
        right.lengths.max() / left.lengths.min(),
    )
    min_prefix = min(np.count_nonzero(needed > 1 + ratio), PREFIX_LENGTH)
    for offset in range(0, len(left.texts), _ROWS_PER_PRODUCT):
        block = slice(offset, offset + _ROWS_PER_PRODUCT)
        ranges = starts[min_prefix:, block], ends[min_prefix:, block]
        candidates = _filter_by_min_overlap(
            left_matrix[block], right_matrix, *ranges, needed[min_prefix:]
        )
        use_lcs_filter = max(len(left.codes), len(right.codes)) <= _LONGEST_SCANNED
        masks = (
            _character_position_masks(left.codes[:, block]) if use_lcs_filter else None
        )
        for left_idx, right_idx, overlap, min_overlap in _rebatch_pairs(candidates):
            if use_lcs_filter:
                match_weight = (
                    1 / left.lengths[offset + left_idx] + 1 / right.lengths[right_idx]
                )
                # Transpositions are halved and rounded down, which allows one extra match. The bound is convex between
                # that match count and the maximum possible, so it peaks at one of the two endpoints.
                lcs_overlap = (
                    _lcs_lengths(masks, left_idx, right.codes, right_idx) + 1
                ) * match_weight
                passes = (lcs_overlap >= min_overlap) | (
                    lcs_overlap >= overlap * (1 - 2 * (overlap - min_overlap))
                )
                left_idx = left_idx[passes]
                right_idx = right_idx[passes]
            yield offset + left_idx, right_idx


def _find_prefix_ranges(left: _Piece, right: _Piece) -> tuple[np.ndarray, np.ndarray]:
    """Find the range of right strings sharing each prefix of each left string. Within a partition, only later rows."""
    prefixes = [
        [part.openings.astype(f"U{size}") for part in (right, left)]
        for size in range(1, PREFIX_LENGTH + 1)
    ]
    count = len(left.texts)
    starts = np.array(
        [
            np.zeros(count, int),
            *[np.searchsorted(*arrays, "left") for arrays in prefixes],
        ]
    )
    ends = np.array(
        [
            np.full(count, len(right.texts)),
            *[np.searchsorted(*arrays, "right") for arrays in prefixes],
        ]
    )
    return np.maximum(starts, np.arange(count) + 1) if left is right else starts, ends


def _filter_by_min_overlap(
    block: np.ndarray,
    right_matrix: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    needed: np.ndarray,
) -> Iterator[PairBatch]:
    """Yield the row, column, overlap and minimum overlap of product cells that meet the minimum for their prefix."""
    spans = list(zip(starts.min(axis=1).tolist(), ends.max(axis=1).tolist()))
    for offset in range(*spans[0], _COLUMNS_PER_PRODUCT):
        overlaps = (
            block
            @ right_matrix[offset : min(offset + _COLUMNS_PER_PRODUCT, spans[0][1])].T
        )
        thresholds = np.empty(overlaps.shape[1], np.float32)
        for (start, end), min_overlap in zip(spans, needed):
            thresholds[max(start - offset, 0) : max(end - offset, 0)] = min_overlap
        cells = np.flatnonzero(overlaps >= thresholds)
        row = cells // len(thresholds)
        column, overlap = offset + cells - row * len(thresholds), overlaps.take(cells)
        range_hits = sum(
            (start.take(row) <= column) & (column < end.take(row))
            for start, end in zip(starts, ends)
        )
        min_overlap = np.append(np.inf, needed).take(range_hits)
        passes = np.flatnonzero(overlap >= min_overlap)
        yield row[passes], column[passes], overlap[passes], min_overlap[passes]


def _character_matrices(left: _Piece, right: _Piece) -> list[np.ndarray]:
    """Encode each string as a row, such that the dot product of a left and a right row is at least their m/a + m/b.

    Columns represent the nth occurrence of each character. Rows are scaled by two factors whose product is an upper
    bound on 1/a + 1/b. The bound is tight because strings in a partition have similar lengths.
    """
    counts = np.hstack([left.counts, right.counts])
    char_freqs = [
        (np.bincount(char_counts)[:0:-1].cumsum() / len(char_counts))[::-1]
        for char_counts in counts
    ]
    occurrences = sorted(
        (freq, code, nth)
        for code, freqs in enumerate(char_freqs)
        for nth, freq in enumerate(freqs)
    )
    columns = np.cumsum(
        [min(freq / _RARE_CHAR_SHARE, 1) for freq, *_ in occurrences]
    ).astype(int)

    left_scale = 1 / left.lengths + 1 / right.lengths.mean()
    extremes = left.lengths.argmin(), left.lengths.argmax()
    right_scale = np.maximum(
        *[
            (1 / left.lengths[row] + 1 / right.lengths) / left_scale[row]
            for row in extremes
        ]
    )

    def build_matrix(part: _Piece, scale: np.ndarray) -> np.ndarray:
        features = np.zeros((columns[-1] + 1, len(scale)), part.counts.dtype)
        for column, (_, code, nth) in zip(columns, occurrences):
            features[column] += part.counts[code] > nth
        return np.multiply(features.T, scale[:, None], dtype=np.float32, order="C")

    return [build_matrix(left, left_scale), build_matrix(right, right_scale)]


def _character_position_masks(codes: np.ndarray) -> np.ndarray:
    """Build bitmasks of character positions, indexed by machine word, string and character."""
    masks = np.zeros(
        (math.ceil(len(codes) / _WORD_BITS), codes.shape[1], _ALPHABET_SIZE + 1),
        np.uint64,
    )
    for position, characters in enumerate(codes):
        masks[
            position // _WORD_BITS, np.arange(len(characters)), characters
        ] |= np.uint64(1 << position % _WORD_BITS)
    masks[:, :, _ALPHABET_SIZE] = 0
    return masks


def _lcs_lengths(
    masks: np.ndarray, left_idx: np.ndarray, codes: np.ndarray, right_idx: np.ndarray
) -> np.ndarray:
    """Compute each pair's longest common subsequence length with a bit-parallel algorithm (Hyyrö 2004)."""
    all_bits = np.uint64((1 << _WORD_BITS) - 1)
    offsets = left_idx * (_ALPHABET_SIZE + 1)
    unmatched = np.full((len(masks), len(left_idx)), all_bits)
    for characters in codes:
        cells = offsets + characters.take(right_idx)
        total = None
        for word, table in zip(unmatched, masks):
            hits = table.take(cells) & word
            total = (
                word + hits if total is None else word + hits + (total >> _WORD_BITS)
            )
            word ^= hits
            word |= total
            word &= all_bits
    return (_WORD_BITS - np.bitwise_count(unmatched)).sum(axis=0)
