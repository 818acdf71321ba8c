"""Read and write a corpus as flat token id files that a trainer can memory-map.

A folder holds consecutive parts of the corpus. Each part consists of three files:

- `<name>.tokens`: the concatenated token ids, as little-endian uint16 if the vocabulary fits and uint32 otherwise;
- `<name>.offsets`: the start offset of each document, followed by the end offset of the last one, as uint64;
- `<name>.documents`: the `doc_id` of each document, as an Arrow IPC file.

The `manifest` Parquet table lists each part with its `base`, the total token count of all earlier parts. It is
written last. Every task attempt uses a unique file name, so files orphaned by a failed attempt are never read.
"""

import uuid
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import accumulate, chain
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from entitylink.llm.batches import (
    MAX_SLICE_BYTES,
    to_binary_array,
    slice_batches,
    split_ranges_by_size,
)
from entitylink.llm.corpus import with_row_keys
from entitylink.llm.encoding import TOKEN_ID, Encoder
from entitylink.runtime import parallelism, create_small_dataframe
from entitylink.sources.files import exists, qualify_path

_PART_SCHEMA = "part long, name string, id_bytes long, n_documents long, n_tokens long"
_DOCUMENT_ID_SCHEMA = pa.schema({"doc_id": pa.int64()})


def write_token_files(
    docs: DataFrame, encoder: Encoder, folder: str, parts: int | None = None
) -> None:
    """Encode all documents and write them in corpus order. `parts` defaults to the number of shuffle partitions.

    Null or empty text is encoded as just the end-of-text id, duplicate rows are kept, and an empty input produces an
    empty manifest. Raises `FileExistsError` if the folder already has a manifest.
    """
    spark = docs.sparkSession
    if exists(spark, f"{folder}/manifest"):
        raise FileExistsError(f"{folder} already holds token files.")
    sorted_docs = (
        with_row_keys(docs)
        .select("key", "doc_id", "text")
        .repartitionByRange(parts or parallelism(spark), "key")
        .sortWithinPartitions("key")
    )
    part_rows = sorted(
        sorted_docs.mapInArrow(
            partial(_write_part, encoder, qualify_path(spark, folder)), _PART_SCHEMA
        ).collect()
    )
    base_offsets = accumulate((part["n_tokens"] for part in part_rows), initial=0)
    manifest = create_small_dataframe(
        spark,
        [(*part, base) for part, base in zip(part_rows, base_offsets)],
        f"{_PART_SCHEMA}, base long",
    )
    manifest.write.parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per document: `doc_id`, global token offset `start`, `n_tokens`, and `ids` as packed `TOKEN_ID`s."""
    manifest = spark.read.schema(f"{_PART_SCHEMA}, base long").parquet(
        f"{folder}/manifest"
    )
    return manifest.repartitionByRange(parallelism(spark), "part").mapInArrow(
        partial(_read_parts, qualify_path(spark, folder)),
        "doc_id long, start long, n_tokens long, ids binary",
    )


def _write_part(
    encoder: Encoder, folder: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    slices = slice_batches(batches)
    if (first_slice := next(slices, None)) is None:
        return
    filesystem, path = _resolve_filesystem(folder)
    filesystem.create_dir(path)
    partition_id = TaskContext.get().partitionId()
    name = f"tokens-{partition_id:06}-{uuid.uuid4().hex}"
    id_bytes = 2 if encoder.vocabulary_size <= 1 << 16 else 4
    n_documents = n_tokens = 0
    with (
        filesystem.open_output_stream(f"{path}/{name}.tokens") as tokens_file,
        filesystem.open_output_stream(f"{path}/{name}.offsets") as offsets_file,
        filesystem.open_output_stream(f"{path}/{name}.documents") as documents_file,
        pa.ipc.new_file(documents_file, _DOCUMENT_ID_SCHEMA) as doc_id_writer,
    ):
        offsets_file.write(np.zeros(1, "<u8").tobytes())
        for batch in chain([first_slice], slices):
            token_ids, offsets = encoder.encode(batch["text"])
            tokens_file.write(token_ids.astype(f"<u{id_bytes}").tobytes())
            offsets_file.write((n_tokens + offsets[1:]).astype("<u8").tobytes())
            doc_id_writer.write(pa.record_batch([batch["doc_id"]], _DOCUMENT_ID_SCHEMA))
            n_documents, n_tokens = n_documents + batch.num_rows, n_tokens + len(
                token_ids
            )
    manifest_entry = {
        "part": partition_id,
        "name": name,
        "id_bytes": id_bytes,
        "n_documents": n_documents,
        "n_tokens": n_tokens,
    }
    yield pa.RecordBatch.from_pylist([manifest_entry])


def _read_parts(
    folder: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for part in chain.from_iterable(batch.to_pylist() for batch in batches):
        path_prefix = f"{folder}/{part['name']}"
        id_bytes = part["id_bytes"]
        with (
            _open_random_access(f"{path_prefix}.tokens") as tokens_file,
            _open_random_access(f"{path_prefix}.offsets") as offsets_file,
            _open_random_access(f"{path_prefix}.documents") as documents_file,
        ):
            part_offsets = np.frombuffer(offsets_file.read_buffer(), "<i8")
            doc_ids = pa.ipc.open_file(documents_file).read_all()["doc_id"]
            for start, end in split_ranges_by_size(
                part_offsets, MAX_SLICE_BYTES // TOKEN_ID.itemsize
            ):
                offsets = part_offsets[start : end + 1]
                tokens_file.seek(offsets[0] * id_bytes)
                token_ids = np.frombuffer(
                    tokens_file.read_buffer((offsets[-1] - offsets[0]) * id_bytes),
                    f"<u{id_bytes}",
                )
                columns = {
                    "doc_id": doc_ids[start:end].combine_chunks(),
                    "start": part["base"] + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": to_binary_array(
                        token_ids.astype(TOKEN_ID), offsets - offsets[0]
                    ),
                }
                yield pa.record_batch(columns)


def _resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow filesystem and path for a location. Hadoop leaves paths unescaped, but Arrow needs a valid URI."""
    return fs.FileSystem.from_uri(quote(location, safe="/:@"))


def _open_random_access(location: str) -> pa.NativeFile:
    """Memory-map a local or mounted file. Object stores cannot be memory-mapped, so they use range reads instead."""
    filesystem, path = _resolve_filesystem(location)
    return (
        pa.memory_map(path)
        if isinstance(filesystem, fs.LocalFileSystem)
        else filesystem.open_input_file(path)
    )
