"""Bin-pack documents into as few fixed-capacity training sequences as possible.

Spark computes a histogram of chunk lengths, with at most one row per length, and `packing_plan` turns it into packing
patterns for the whole corpus. Each chunk's sequence and offset are then derived from its global position when sorted by
length. Positions come from a range-partitioned sort, so a very common length is spread across many tasks.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from entitylink.llm.batches import (
    to_binary_array,
    sizes_to_offsets,
    concat_ranges,
    slice_batches,
)
from entitylink.llm.corpus import text_or_empty
from entitylink.llm.encoding import Encoder
from entitylink.llm.packing_plan import PackingPattern, plan_sequences
from entitylink.operators.ordering import with_position
from entitylink.runtime import stored

MAX_SEQUENCE_LENGTH = 4096


def tokenize_into_chunks(
    docs: DataFrame, encoder: Encoder, capacity: int = MAX_SEQUENCE_LENGTH
) -> DataFrame:
    """Tokenize documents, splitting only those longer than `capacity` into full chunks plus a remainder.

    Returns, per chunk: `doc_id`, `piece` (zero-based chunk index), `start` within the document, `length`, and `ids`
    (token ids packed as binary). A null or empty text yields one chunk containing only the end-of-text token. Duplicate
    rows yield duplicate chunks.
    """
    texts = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    schema = "doc_id long, piece int, start long, length long, ids binary"
    return texts.mapInArrow(partial(_encode_and_chunk, encoder, capacity), schema)


def pack_chunks(chunks: DataFrame, capacity: int = MAX_SEQUENCE_LENGTH) -> DataFrame:
    """Assign each chunk from `tokenize_into_chunks` a zero-based `sequence_id` and an `offset` within that sequence.

    Sequences have no gaps. All input columns are preserved, except that existing `sequence_id` and `offset` columns are
    overwritten. Chunks of equal length are ordered by `doc_id` and `piece`, so the result is deterministic. Empty input
    produces no sequences.
    """
    rows = stored(
        chunks.select(
            F.struct("*").alias("row"), F.monotonically_increasing_id().alias("tie")
        )
    )
    valid_length = F.when(F.col("row.length").between(1, capacity), F.col("row.length"))
    length_counts = dict(rows.groupBy(valid_length).count().collect())
    if None in length_counts:
        raise ValueError(
            f"{length_counts[None]} pieces do not have a length from 1 to {capacity}."
        )
    positioned = with_position(
        rows, ["row.length", "row.doc_id", "row.piece", "tie"], "position"
    )
    assigned = positioned.withColumn(
        "place", _place(F.col("position"), plan_sequences(length_counts, capacity))
    )
    row = (
        F.col("row")
        .withField("sequence_id", F.col("place.sequence_id"))
        .withField("offset", F.col("place.offset"))
    )
    return assigned.select(row.alias("row")).select("row.*")


def pack_chunks_with_ids(
    chunks: DataFrame, capacity: int = MAX_SEQUENCE_LENGTH
) -> DataFrame:
    """Like `pack_chunks`, but use less disk by dropping the large `ids` column for the sort and joining it back."""
    numbered = stored(chunks.withColumn("_number", F.monotonically_increasing_id()))
    assignments = pack_chunks(numbered.drop("ids"), capacity).hint("shuffle_hash")
    return assignments.join(numbered.select("_number", "ids"), "_number").drop(
        "_number"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed chunks into sequences with `sequence_id`, `ids`, and the chunks' `doc_ids` and `lengths`."""
    sorted_chunks = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    ).alias("pieces")
    ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, chunk_ids: F.concat(acc, chunk_ids)
    ).alias("ids")
    sequences = packed.groupBy("sequence_id").agg(sorted_chunks)
    return sequences.select(
        "sequence_id",
        ids,
        F.expr("pieces.doc_id AS doc_ids"),
        F.expr("pieces.length AS lengths"),
    )


def _encode_and_chunk(
    encoder: Encoder, capacity: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        ids, doc_offsets = encoder.encode(batch["text"])
        counts = -(-np.diff(doc_offsets) // capacity)
        doc_idx = np.repeat(np.arange(len(counts)), counts)
        chunk_idx = concat_ranges(np.zeros_like(counts), counts)
        chunk_offsets = np.append(doc_offsets[doc_idx] + chunk_idx * capacity, len(ids))
        columns = {
            "doc_id": batch["doc_id"].take(doc_idx),
            "piece": chunk_idx.astype(np.int32),
            "start": chunk_idx * capacity,
            "length": np.diff(chunk_offsets),
            "ids": to_binary_array(ids, chunk_offsets),
        }
        yield pa.record_batch(columns)


def _place(position: Column, patterns: list[PackingPattern]) -> Column:
    """Map a chunk's position in length order to its `sequence_id` and `offset`.

    Each (pattern, length) pair is a slot that covers a contiguous range of positions, `per_seq` of them per sequence.
    """
    slots, sequence_id = [], 0
    for length_counts, repeats in patterns:
        offset = 0
        for length, per_seq in length_counts.items():
            slots.append((length, sequence_id, offset, per_seq, repeats))
            offset += length * per_seq
        sequence_id += repeats
    lengths, first_sequence_ids, offsets, per_seq, repeats = (
        np.array(sorted(slots), dtype=np.int64).reshape(-1, 5).T
    )
    first_positions = sizes_to_offsets(per_seq * repeats)

    def locate(positions: pa.Array) -> pa.Array:
        slot = np.searchsorted(first_positions, positions, "right") - 1
        repeat, rank = np.divmod(
            positions.to_numpy() - first_positions[slot], per_seq[slot]
        )
        fields = [
            first_sequence_ids[slot] + repeat,
            offsets[slot] + rank * lengths[slot],
        ]
        return pa.StructArray.from_arrays(fields, ["sequence_id", "offset"])

    return F.arrow_udf(locate, "sequence_id long, offset long")(position)
