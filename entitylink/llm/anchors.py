"""Use minimizers to find the few regions of a corpus that may contain a duplicate substring of a given width.

The anchor (minimizer) of a window is the minimum hash of its n-grams (Roberts et al. 2004), so equal windows have equal
anchors. Consecutive windows usually share an anchor and form a chunk. If an anchor is unique in the corpus, so is
every window in its chunk. This check shuffles only hashes and positions.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from entitylink.llm.batches import (
    flatten_bytes,
    sliding_uint64,
    run_start_mask,
    concat_ranges,
    mix_bits,
    slice_batches,
)
from entitylink.runtime import parallelism, repartition_fixed

MAX_WINDOWS_PER_CHUNK = 256
TEXT_BYTES_PER_BUCKET = 32 << 20
_TEXT_BYTES_PER_SHUFFLE_BATCH = 16 << 20
_WINDOWS_PER_CACHE_BLOCK = 1 << 15
_CHUNK_FIELDS = {
    "key": "long",
    "start": "int",
    "windows": "short",
    "anchor": "long",
    "echoes": "boolean",
    "tally": "int",
}


def find_candidate_chunks(df: DataFrame, width: int) -> DataFrame:
    """Return the chunks of each `text` that may contain a duplicate window. There are no false negatives.

    Columns: `key`, `start` (byte offset of the first window), `windows` (window count), `anchor`, `echoes` (whether
    the anchor repeats within the chunk) and `occurrences` (the anchor's count on one of its chunks, 0 on the others).
    """
    total_bytes = df.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(
        total_bytes // TEXT_BYTES_PER_BUCKET + 1, 4 * parallelism(df.sparkSession)
    )
    # A chunk's bucket depends on its batch, so sort the rows to keep batches deterministic across task retries.
    sorted_df = df.select("key", "text").sortWithinPartitions("key")
    array_fields = ", ".join(
        f"{name} array<{data_type}>" for name, data_type in _CHUNK_FIELDS.items()
    )
    bucketed_df = sorted_df.mapInArrow(
        partial(_bucket_chunks, width, buckets), f"bucket long, {array_fields}"
    )
    schema = "key long, start int, windows short, anchor long, echoes boolean, occurrences long"
    return (
        repartition_fixed(bucketed_df, "bucket")
        .groupBy("bucket")
        .applyInArrow(_filter_candidate_chunks, schema)
    )


def split_into_chunks(
    data: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, ...]:
    """Split concatenated texts into chunks and return their starts, window counts, anchors and repeat flags.

    A chunk is flagged if its anchor occurs in it more than once, as in periodic text.
    """
    change_positions, anchors, repeat_positions = _find_anchor_changes(data, width)
    window_ends = np.maximum(offsets[1:] - width + 1, offsets[:-1])
    split_points = np.sort(np.concatenate([change_positions, offsets, window_ends]))
    split_points = split_points[run_start_mask(split_points)]
    in_bounds = (
        split_points[:-1]
        < window_ends[np.searchsorted(offsets, split_points[:-1], "right") - 1]
    )
    starts = split_points[:-1][in_bounds]
    ends = split_points[1:][in_bounds]

    num_chunks = -((starts - ends) // MAX_WINDOWS_PER_CHUNK)
    starts = (
        np.repeat(starts, num_chunks)
        + concat_ranges(np.zeros_like(num_chunks), num_chunks) * MAX_WINDOWS_PER_CHUNK
    )
    ends = np.minimum(np.repeat(ends, num_chunks), starts + MAX_WINDOWS_PER_CHUNK)
    has_repeat = np.searchsorted(repeat_positions, ends) > np.searchsorted(
        repeat_positions, starts
    )
    return (
        starts,
        ends - starts,
        anchors[np.searchsorted(change_positions, starts, "right") - 1].view(np.int64),
        has_repeat,
    )


def _find_anchor_changes(data: np.ndarray, width: int) -> tuple[np.ndarray, ...]:
    """Return the positions where the anchor changes, the new anchors, and the positions where an anchor repeats.

    A repeat is recorded at a window that starts with its anchor when the next window still has the same anchor.
    """
    ngram_size = 1 << max(width // 3, 1).bit_length() - 1
    results = [(np.empty(0, np.intp), np.empty(0, np.uint64), np.empty(0, np.intp))]
    for block_start in range(0, len(data) - width + 1, _WINDOWS_PER_CACHE_BLOCK):
        hashes = _hash_ngrams(
            data[block_start : block_start + _WINDOWS_PER_CACHE_BLOCK + width],
            ngram_size,
        )
        min_hashes = _sliding_minimum(hashes, width - ngram_size + 1)
        is_change = run_start_mask(min_hashes)
        is_change[0] = block_start == 0
        is_repeat = ~is_change[1:] & (hashes[: len(min_hashes) - 1] == min_hashes[:-1])
        change_positions = np.flatnonzero(is_change)
        results.append(
            (
                block_start + change_positions,
                min_hashes[change_positions],
                block_start + np.flatnonzero(is_repeat),
            )
        )
    return tuple(map(np.concatenate, zip(*results)))


def _hash_ngrams(data: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash the `ngram_size` bytes at each position. `ngram_size` must be a power of two."""
    span = min(ngram_size, 8)
    hashes = mix_bits(
        ~(sliding_uint64(data)[: len(data) - span + 1] & np.uint64((1 << 8 * span) - 1))
    )
    while span < ngram_size:
        hashes = mix_bits(mix_bits(hashes[:-span]) + hashes[span:])
        span = span * 2
    return hashes


def _sliding_minimum(values: np.ndarray, window_size: int) -> np.ndarray:
    span = 1
    while step := min(span, window_size - span):
        values = np.minimum(values[:-step], values[step:])
        span = span + step
    return values


def _bucket_chunks(
    width: int, buckets: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Assign chunks to buckets and yield one row of list columns per bucket for each batch.

    When chunks in a batch share an anchor, only one is sent to the anchor's bucket, with their count in `tally`. The
    others are already known candidates and are spread across buckets to avoid skew from frequent anchors.
    """
    for batch in slice_batches(batches, _TEXT_BYTES_PER_SHUFFLE_BATCH):
        data, offsets = flatten_bytes(batch["text"])
        starts, window_counts, anchors, has_repeat = split_into_chunks(
            data, offsets, width
        )
        _, first_indices, counts = np.unique(
            anchors, return_index=True, return_counts=True
        )
        partial_counts = np.zeros(len(starts), dtype=np.int32)
        partial_counts[first_indices] = counts + has_repeat[first_indices]
        row_indices = np.searchsorted(offsets, starts, "right") - 1
        keys = batch["key"].to_numpy()[row_indices]
        relative_starts = (starts - offsets[row_indices]).astype(np.int32)

        bucket_ids = (
            np.where(partial_counts > 0, anchors, np.arange(len(starts))) % buckets
        )
        order = np.argsort(bucket_ids, kind="stable")
        bucket_starts = np.flatnonzero(run_start_mask(bucket_ids[order]))
        fields = (
            keys,
            relative_starts,
            window_counts.astype(np.int16),
            anchors,
            has_repeat,
            partial_counts,
        )
        list_arrays = [
            pa.ListArray.from_arrays(
                np.append(bucket_starts, len(order)), values[order]
            )
            for values in fields
        ]
        yield pa.record_batch(
            [bucket_ids[order[bucket_starts]], *list_arrays],
            names=["bucket", *_CHUNK_FIELDS],
        )


def _filter_candidate_chunks(parcels: pa.Table) -> pa.Table:
    chunks = pa.table({name: pc.list_flatten(parcels[name]) for name in _CHUNK_FIELDS})
    partial_counts = chunks["tally"].to_numpy()
    anchor_ids = (
        chunks["anchor"].combine_chunks().dictionary_encode().indices.to_numpy()
    )
    totals = np.bincount(anchor_ids, partial_counts).astype(np.int64)[anchor_ids]
    occurrences = pa.array(totals * run_start_mask(np.maximum.accumulate(anchor_ids)))
    return (
        chunks.drop_columns("tally")
        .append_column("occurrences", occurrences)
        .filter((partial_counts == 0) | (totals > 1))
    )
