"""Exact edit-distance self-join, using an index in which matching texts are guaranteed to share a key.

Short texts are indexed by their deletion neighbourhood: two texts k edits apart can be made equal by deleting at most
k characters from each (Bocek, Hunt and Stiller 2007). That neighbourhood grows with the k-th power of the length, so
long texts are indexed by segments instead: k edits leave at least one of k + 1 segments intact and shift it by at most
k positions (Li et al. 2011).

A short text has hundreds of deletion variants, too many to shuffle. However, equal variants have the same histogram
over a few character classes (`tally`), and the variants of a text have few distinct histograms: 6 for one edit and 21
for two. Each text is shuffled once per histogram, and its variants are only generated in the task that matches them.
"""

import math
from collections.abc import Iterator
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from entitylink.functions.columns import pair_columns, prevent_pushdown
from entitylink.operators.skew import salted_block_join
from entitylink.runtime import parallelism, repartition_fixed, stored

MAX_DELETION_TEXT_LENGTH = 48
ENTRIES_PER_BATCH = 20_000
# Up to this many texts sharing a variant are paired within one task. Larger groups are distributed by a salted join.
MAX_TEXTS_PER_VARIANT = 300
# A histogram is packed into one integer, with a bit field for the count of each character class.
_CLASSES = 5
_COUNT_BITS = MAX_DELETION_TEXT_LENGTH.bit_length()
_COUNT_MASK = (1 << _COUNT_BITS) - 1
_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_RANGE = 1 << 64


def edit_join(values: DataFrame, max_edits: int, *kept: str) -> DataFrame:
    """Return all pairs `value_l` < `value_r` of the distinct texts in `value` within `max_edits`, with their `edits`.

    The columns in `kept` are included for both sides. `values` is read several times.
    """
    texts = values.filter("value IS NOT NULL").select(
        "value", F.struct("value", *kept).alias("text")
    )
    edits = prevent_pushdown(F.levenshtein("l.value", "r.value", max_edits)).alias(
        "edits"
    )
    short_candidates = stored(
        _find_deletion_candidates(texts, max_edits)
        .select("*", edits)
        .filter("edits > 0 OR key IS NOT NULL")
    )
    entries = (
        short_candidates.filter("key IS NOT NULL")
        .select("l", "key")
        .union(_segment_keys(texts, max_edits))
    )
    joined = salted_block_join(
        *[entries.toDF(side, "key") for side in "lr"], ["key"], mirrored=True
    ).filter("l.value < r.value")
    pairs = (
        joined.select("l", "r", edits)
        .union(short_candidates.drop("key"))
        .filter("edits > 0")
    )
    extra_cols = [col for name in kept for col in pair_columns(name)]
    return pairs.select(*pair_columns("value"), "edits", *extra_cols).distinct()


def _find_deletion_candidates(texts: DataFrame, max_edits: int) -> DataFrame:
    """Find pairs of short texts, `l` and `r`, that share a deletion variant.

    A variant shared by more than `MAX_TEXTS_PER_VARIANT` texts instead yields one row per text, with its hash as `key`.
    """
    short_texts = texts.filter(F.length("value") <= MAX_DELETION_TEXT_LENGTH)
    increments = [0, *(1 << _COUNT_BITS * char_class for char_class in range(_CLASSES))]
    deletion_histograms = [
        sum(combination)
        for combination in combinations_with_replacement(increments, max_edits)
    ]
    num_entries = short_texts.count() * len(deletion_histograms)
    num_batches = max(
        math.ceil(num_entries / ENTRIES_PER_BATCH), parallelism(texts.sparkSession)
    )
    increment_sql = f"IF(letter = '', 0, shiftleft(1L, {_COUNT_BITS} * (ascii(letter) % {_CLASSES})))"
    with_histogram = short_texts.selectExpr(
        "text",
        f"aggregate(split(value, ''), 0L, (sum, letter) -> sum + {increment_sql}) AS tally",
    )
    entries = with_histogram.withColumn(
        "deleted", F.explode(F.lit(deletion_histograms))
    ).selectExpr(
        "text", "deleted", f"pmod(xxhash64(tally - deleted), {num_batches}) AS batch"
    )

    def generate_pairs(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return _pair_texts_by_variant(pa.Table.from_batches(list(record_batches)))

    text_type = texts.schema["text"].dataType
    schema = StructType().add("l", text_type).add("r", text_type).add("key", LongType())
    return (
        repartition_fixed(entries, "batch", row_count=num_entries)
        .groupBy("batch")
        .applyInArrow(generate_pairs, schema)
    )


def _pair_texts_by_variant(entries: pa.Table) -> Iterator[pa.RecordBatch]:
    """Yield the rows of `_find_deletion_candidates` for one batch. Arrow and Spark both sort strings in byte order."""
    entries = entries.take(pc.sort_indices(pc.struct_field(entries["text"], "value")))
    texts = entries["text"].combine_chunks()
    deletion_histograms = entries["deleted"].to_numpy()
    keys, text_ids = map(
        np.concatenate,
        zip(*_hash_deletion_variants(texts.field("value"), deletion_histograms)),
    )
    order = np.lexsort((text_ids, keys))
    keys, text_ids = keys[order], text_ids[order]
    is_first = (np.diff(keys, prepend=0) != 0) | (np.diff(text_ids, prepend=-1) != 0)
    keys = keys[is_first]
    text_ids = text_ids[is_first]
    _, group_sizes = np.unique(keys, return_counts=True)
    is_hot_key = np.repeat(group_sizes > MAX_TEXTS_PER_VARIANT, group_sizes)
    hot_key_texts = texts.take(text_ids[is_hot_key])
    yield pa.record_batch(
        {"l": hot_key_texts, "r": hot_key_texts, "key": keys[is_hot_key]}
    )

    remaining_in_group = (
        np.repeat(group_sizes.cumsum(), group_sizes) - np.arange(len(keys)) - 1
    )
    positions, offset = np.flatnonzero(~is_hot_key), 1
    while len(positions := positions[remaining_in_group[positions] >= offset]):
        left_ids, right_ids = np.divmod(
            np.unique(text_ids[positions] * len(texts) + text_ids[positions + offset]),
            len(texts),
        )
        yield pa.record_batch(
            {
                "l": texts.take(left_ids),
                "r": texts.take(right_ids),
                "key": pa.nulls(len(left_ids), "int64"),
            }
        )
        offset += 1


def _hash_deletion_variants(
    texts: pa.Array, deletion_histograms: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the hashes of deletion variants, together with the indices of their source texts.

    `deletion_histograms` gives the number of characters to delete from each text, per class. Characters are deleted
    from left to right. The hash is polynomial, so it can be computed from prefix sums.
    """
    for offset in range(0, len(texts), ENTRIES_PER_BATCH):
        chunk, to_delete = (
            texts[offset : offset + ENTRIES_PER_BATCH],
            deletion_histograms[offset : offset + ENTRIES_PER_BATCH],
        )
        lengths = pc.utf8_length(chunk).to_numpy()
        positions = np.arange(max(lengths.max(), 1))
        code_points = (
            chunk.to_numpy(zero_copy_only=False)
            .astype(f"U{len(positions)}")
            .view(np.uint32)
            .reshape(len(chunk), -1)
        )
        class_masks = (_COUNT_MASK << code_points % _CLASSES * _COUNT_BITS) * (
            positions < lengths[:, None]
        )
        powers = np.array(
            [pow(_HASH_BASE, position, _HASH_RANGE) for position in positions.tolist()],
            np.uint64,
        )
        prefix_sums = np.pad(
            ((code_points + 1) * powers).cumsum(axis=1), ((0, 0), (1, 0))
        )
        rows, to_delete, shift = np.arange(len(chunk)), to_delete.astype(np.uint32), 0
        starts, hashes = np.zeros_like(rows), np.zeros(len(rows), np.uint64)
        while len(rows):
            scale, done = (
                np.uint64(pow(_HASH_BASE, -shift, _HASH_RANGE)),
                to_delete == 0,
            )
            suffix_sums = (
                prefix_sums[rows[done], lengths[rows[done]]]
                - prefix_sums[rows[done], starts[done]]
            )
            yield (hashes[done] + suffix_sums * scale).view(np.int64), offset + rows[
                done
            ]
            rows, starts, hashes, to_delete = (
                array[~done] for array in (rows, starts, hashes, to_delete)
            )
            parents, delete_at = np.nonzero(
                (class_masks[rows] & to_delete[:, None] > 0)
                & (positions >= starts[:, None])
            )
            rows = rows[parents]
            hashes = (
                hashes[parents]
                + (prefix_sums[rows, delete_at] - prefix_sums[rows, starts[parents]])
                * scale
            )
            starts, to_delete, shift = (
                delete_at + 1,
                to_delete[parents] - class_masks[rows, delete_at] // _COUNT_MASK,
                shift + 1,
            )


def _segment_keys(texts: DataFrame, max_edits: int) -> DataFrame:
    """Generate segment join keys for long texts.

    For each possible length (`size`) of a pair's longer text, hash every segment at shifts of up to `max_edits`.
    """
    sizes_sql = f"sequence(greatest(length(value), {MAX_DELETION_TEXT_LENGTH + 1}), length(value) + {max_edits})"
    start_sql, end_sql = (
        f"int(bigint(size) * (segment + {offset}) DIV {max_edits + 1})"
        for offset in (0, 1)
    )
    key_sql = f"xxhash64(size, segment, substr(value, greatest({start_sql} + shift, 0) + 1, {end_sql} - {start_sql}))"
    keys_sql = f"array_distinct(transform(sequence(-{max_edits}, {max_edits}), shift -> {key_sql}))"
    return (
        texts.filter(F.length("value") > MAX_DELETION_TEXT_LENGTH - max_edits)
        .selectExpr("*", f"explode({sizes_sql}) AS size")
        .selectExpr("*", f"explode(sequence(0, {max_edits})) AS segment")
        .selectExpr("text", f"explode({keys_sql}) AS key")
    )
