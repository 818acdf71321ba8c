"""Remove long substrings that occurred earlier in the corpus (Lee et al. 2022), using sharded suffix arrays.

A window is a substring of the minimum repeat length. Candidate chunks, which may contain a repeated window, are sorted
by anchor and split into shards of a few megabytes, so that all copies of a window land in the same shard. The copies
form an interval of that shard's suffix array, and only the earliest is kept. All other windows in the candidate chunks
are removed.

Identical chunks are deduplicated before the shuffle. Some anchors are still hot after that, such as one inside a footer
that follows many different texts. To avoid skew, their chunks are exploded into single windows, each partitioned by its
own hash.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from entitylink.llm.anchors import find_candidate_chunks
from entitylink.llm.batches import (
    to_binary_array,
    sizes_to_offsets,
    flatten_bytes,
    run_start_mask,
    concat_ranges,
    slice_batches,
)
from entitylink.llm.corpus import with_row_keys
from entitylink.llm.suffix_array import permuted_lcp, build_suffix_array
from entitylink.runtime import repartition_fixed, stored

MIN_REPEAT_BYTES = 100
SHARD_BYTES = 3 << 20
CROWDED_OCCURRENCES = 10_000
# Caps the broadcast list of hot anchors. Any anchor cut off by this limit has under a millionth of all chunks.
MAX_HOT_ANCHORS = 1_000_000
_TEXT_BYTES_PER_MERGE = 1 << 20


def remove_repeated_substrings(
    docs: DataFrame, min_bytes: int = MIN_REPEAT_BYTES
) -> DataFrame:
    """Remove every UTF-8 byte covered by a substring of `min_bytes` bytes that also starts earlier in the corpus.

    Substrings never cross document boundaries, may overlap their earlier occurrence, and are matched against the
    original input. Null texts are treated as empty, and a duplicate row counts as a later occurrence.

    Returns each document's `doc_id`, `n_bytes`, maximal `removed` spans (`start` and `end`), and `kept` bytes. `kept`
    is binary because a span may end inside a multibyte character.
    """
    if min_bytes < 2:
        raise ValueError("A repeat must have at least two bytes.")
    keyed_docs = with_row_keys(docs).select("key", "doc_id", "text")
    chunks = stored(find_candidate_chunks(keyed_docs, min_bytes))
    hot_chunks = chunks.filter(F.col("occurrences") > CROWDED_OCCURRENCES).orderBy(
        F.desc("occurrences")
    )
    hot_anchors = np.sort(
        hot_chunks.limit(MAX_HOT_ANCHORS).select("anchor").toArrow()["anchor"]
    )

    # Both consumers of `with_candidates` read all of its columns, so Spark shuffles the texts only once.
    with_candidates = keyed_docs.join(
        _collect_per_document(chunks.drop("occurrences"), "suspects"), "key", "left"
    )
    extract_bytes = partial(
        _extract_chunk_bytes,
        min_bytes,
        docs.sparkSession.sparkContext.broadcast(hot_anchors),
    )
    contents = with_candidates.mapInArrow(
        extract_bytes,
        "key long, start long, anchor long, echoes boolean, content binary",
    )
    partitioned = repartition_fixed(
        contents.withColumn("anchor", F.coalesce("anchor", F.xxhash64("content"))),
        "anchor",
    )
    find_first = partial(_find_first_occurrences, min_bytes, SHARD_BYTES)
    first_occurrences = partitioned.sortWithinPartitions("anchor").mapInArrow(
        find_first, "key long, start long, windows long"
    )

    joined = with_candidates.join(
        _collect_per_document(first_occurrences, "firsts"), "key", "left"
    )
    schema = "doc_id long, n_bytes long, removed array<struct<start long, end long>>, kept binary"
    return joined.mapInArrow(partial(_remove_duplicate_spans, min_bytes), schema)


def _collect_per_document(chunks: DataFrame, name: str) -> DataFrame:
    return chunks.groupBy("key").agg(
        F.collect_list(F.struct(*chunks.drop("key").columns)).alias(name)
    )


def _flatten_chunks(chunks: pa.ListArray) -> tuple[np.ndarray, ...]:
    """Return each chunk's parent row index, followed by one array per struct field."""
    fields = [pc.list_parent_indices(chunks), *chunks.flatten().flatten()]
    return tuple(
        field.to_numpy(zero_copy_only=False).astype(np.int64) for field in fields
    )


def _extract_chunk_bytes(
    width: int, crowded: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the bytes of each candidate chunk.

    Chunks with a hot anchor (one listed in `crowded`) are exploded into single windows with a null anchor, which the
    caller fills in.
    """
    for batch in slice_batches(batches, _TEXT_BYTES_PER_MERGE):
        row, starts, n_windows, anchors, self_repeats = _flatten_chunks(
            batch["suspects"]
        )
        content = _extract_substrings(batch["text"], row, starts, n_windows + width - 1)
        positions = {"key": batch["key"].take(row), "start": starts}
        chunks = _folded(
            pa.table(
                {
                    **positions,
                    "anchor": anchors,
                    "echoes": self_repeats > 0,
                    "content": content,
                }
            )
        )
        is_hot = np.less(
            *[
                crowded.value.searchsorted(chunks["anchor"], side)
                for side in ("left", "right")
            ]
        )
        yield chunks.filter(~is_hot)

        hot_chunks = chunks.filter(is_hot)
        counts = pc.binary_length(hot_chunks["content"]).to_numpy() - width + 1
        row = np.repeat(np.arange(len(counts)), counts)
        shift = concat_ranges(np.zeros_like(counts), counts)
        exploded = {
            "key": hot_chunks["key"].take(row),
            "start": hot_chunks["start"].to_numpy()[row] + shift,
            "anchor": pa.nulls(len(row), pa.int64()),
            "echoes": np.zeros(len(row), dtype=bool),
            "content": _extract_substrings(hot_chunks["content"], row, shift, width),
        }
        yield _folded(pa.table(exploded))


def _extract_substrings(
    values: pa.Array, row: np.ndarray, starts: np.ndarray, sizes: np.ndarray | int
) -> pa.Array:
    data, offsets = flatten_bytes(values)
    buffer = data.tobytes()
    abs_starts = offsets[row] + starts
    return pa.array(
        [
            buffer[start:end]
            for start, end in zip(abs_starts.tolist(), (abs_starts + sizes).tolist())
        ],
        pa.binary(),
    )


def _folded(chunks: pa.Table) -> pa.RecordBatch:
    """Deduplicate chunks by content, keeping the earliest of each, and return them in corpus order."""
    columns = [column.combine_chunks() for column in chunks.columns]
    ordered = pa.record_batch(columns, schema=chunks.schema).sort_by(
        [("key", "ascending"), ("start", "ascending")]
    )
    return ordered.filter(
        run_start_mask(
            np.maximum.accumulate(
                ordered["content"].dictionary_encode().indices.to_numpy()
            )
        )
    )


def _rebatch_by_anchor(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deduplicate and rebatch chunks so that no anchor spans two batches. The input must be sorted by anchor."""
    pending = []
    for batch in batches:
        chunks = pa.Table.from_batches([*pending, batch])
        last_anchor_start = np.searchsorted(
            chunks["anchor"].to_numpy(), chunks["anchor"][-1].as_py()
        )
        yield _folded(chunks[:last_anchor_start])
        pending = [_folded(chunks[last_anchor_start:])]
    yield from pending


def _find_first_occurrences(
    width: int, shard_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield runs of windows that have no earlier occurrence.

    A chunk whose anchor occurs only once after deduplication cannot have repeated windows, so it skips the suffix array.
    """
    shard = []
    for chunks in _rebatch_by_anchor(batches):
        _, inverse, counts = np.unique(
            chunks["anchor"], return_inverse=True, return_counts=True
        )
        may_repeat = (counts[inverse] > 1) | chunks["echoes"].to_numpy(
            zero_copy_only=False
        )
        unique_chunks = chunks.filter(~may_repeat)
        n_windows = (
            pc.binary_length(unique_chunks["content"]).to_numpy().astype(np.int64)
            - width
            + 1
        )
        yield pa.record_batch(
            {
                "key": unique_chunks["key"],
                "start": unique_chunks["start"],
                "windows": n_windows,
            }
        )
        shard.append(chunks.filter(may_repeat))
        if sum(part["content"].nbytes for part in shard) >= shard_bytes:
            yield _find_first_occurrences_in_shard(shard, width)
            shard = []
    if shard:
        yield _find_first_occurrences_in_shard(shard, width)


def _find_first_occurrences_in_shard(
    parts: list[pa.RecordBatch], width: int
) -> pa.RecordBatch:
    shard = _folded(pa.Table.from_batches(parts))
    data, offsets = flatten_bytes(shard["content"])
    first_positions = _first_window_positions(data, offsets, width)
    run_starts = np.flatnonzero(
        run_start_mask(first_positions - np.arange(len(first_positions)))
    )
    row = np.searchsorted(offsets, first_positions[run_starts], "right") - 1
    starts = shard["start"].to_numpy()[row] + first_positions[run_starts] - offsets[row]
    n_windows = np.diff(run_starts, append=len(first_positions))
    return pa.record_batch(
        {"key": shard["key"].take(row), "start": starts, "windows": n_windows}
    )


def _first_window_positions(
    data: np.ndarray, offsets: np.ndarray, width: int
) -> np.ndarray:
    """Return the first position of each distinct window in ascending order, ignoring windows that span chunks."""
    is_window_start = np.zeros(len(data), dtype=bool)
    is_window_start[concat_ranges(offsets[:-1], np.diff(offsets) - width + 1)] = True
    suffix_array = build_suffix_array(data)
    interval_ids = np.cumsum((permuted_lcp(data, suffix_array) < width)[suffix_array])
    is_valid = is_window_start[suffix_array]
    return np.sort(
        np.minimum.reduceat(
            suffix_array[is_valid],
            np.flatnonzero(run_start_mask(interval_ids[is_valid])),
        )
    )


def _remove_duplicate_spans(
    width: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        data, offsets = flatten_bytes(batch["text"])
        row, starts, ends = _find_duplicate_spans(batch, offsets, width)
        span_offsets = np.searchsorted(row, np.arange(len(offsets)))
        spans = pa.StructArray.from_arrays(
            [starts - offsets[row], ends - offsets[row]], ["start", "end"]
        )
        segment_lengths = np.diff(
            np.column_stack([starts, ends]).ravel(), prepend=0, append=len(data)
        )
        keep_mask = np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
        columns = {
            "doc_id": batch["doc_id"],
            "n_bytes": np.diff(offsets),
            "removed": pa.ListArray.from_arrays(span_offsets, spans),
            "kept": to_binary_array(
                data[keep_mask], offsets - sizes_to_offsets(ends - starts)[span_offsets]
            ),
        }
        yield pa.record_batch(columns)


def _find_duplicate_spans(
    batch: pa.RecordBatch, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, ...]:
    """Return the row, start and end of each byte span covered by candidate windows that are not first occurrences."""
    deltas = np.zeros(offsets[-1] + 1, dtype=np.int8)
    for name, sign in (("suspects", 1), ("firsts", -1)):
        row, starts, n_windows, *_ = _flatten_chunks(batch[name])
        deltas[offsets[row] + starts] += sign
        deltas[offsets[row] + starts + n_windows] -= sign
    starts = np.flatnonzero(deltas > 0)
    ends = np.flatnonzero(deltas < 0) + width - 1
    row = np.searchsorted(offsets, starts, "right") - 1
    is_span_start = run_start_mask(row) | (starts > np.roll(ends, 1))
    return row[is_span_start], starts[is_span_start], ends[np.roll(is_span_start, -1)]
