"""Helpers for processing Arrow text batches as flat NumPy arrays, in slices of bounded size."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from entitylink.llm.corpus import text_or_empty

MAX_SLICE_BYTES = 4 << 20
# 2 ** 64 divided by the golden ratio, the standard multiplier for Fibonacci hashing.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def map_texts(
    func: Callable[[pa.Array], pa.Array], text: Column | str, return_type: DataType
) -> Column:
    """Apply `func` as an Arrow UDF to slices of texts of similar length.

    `func` receives non-null, valid UTF-8 strings and must return one value per string.
    """

    def apply_in_slices(texts: pa.Array) -> pa.Array:
        sizes = pc.binary_length(texts).to_numpy()
        order = np.argsort(sizes)
        slices = (
            texts.take(order[start:end])
            for start, end in split_ranges_by_size(
                sizes_to_offsets(sizes[order]), MAX_SLICE_BYTES
            )
        )
        return pa.concat_arrays(map(func, slices)).take(np.argsort(order))

    return F.arrow_udf(apply_in_slices, return_type)(
        F.make_valid_utf8(text_or_empty(text))
    )


def slice_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = MAX_SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with at most `max_bytes` of `text`. An oversized row gets its own slice."""
    for batch in batches:
        for start, end in split_ranges_by_size(
            sizes_to_offsets(pc.binary_length(batch["text"]).to_numpy()), max_bytes
        ):
            yield batch.slice(start, end - start)


def split_ranges_by_size(
    offsets: np.ndarray, max_size: int
) -> Iterator[tuple[int, int]]:
    """Yield consecutive index ranges whose items total at most `max_size`. An oversized item gets its own range."""
    start = 0
    while start < len(offsets) - 1:
        end = max(
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
            start + 1,
        )
        yield start, end
        start = end


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each concatenated item, followed by the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and sizes."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), dtype=bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the bytes of a non-null string or binary array, and the offsets of its values."""
    sizes = pc.binary_length(values).to_numpy()
    if not sizes.any():
        return np.empty(0, dtype=np.uint8), sizes_to_offsets(sizes)
    _, offsets, data = values.buffers()
    is_large = values.type in (pa.large_string(), pa.large_binary())
    start = np.frombuffer(
        offsets, np.int64 if is_large else np.int32, values.offset + 1
    )[-1]
    return np.frombuffer(data, np.uint8, sizes.sum(), start), sizes_to_offsets(sizes)


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the slices of `data` between consecutive offsets."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def matrix_to_binary_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow binary array with one value per row."""
    return to_binary_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def binary_array_to_matrix(values: pa.Array, dtype: np.dtype = np.uint8) -> np.ndarray:
    """Convert a non-empty array of equal-length binary values to a matrix with one row per value."""
    return flatten_bytes(values)[0].view(dtype).reshape(len(values), -1)


def matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read a little-endian uint64 at every byte offset up to and including `len(data)`, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, dtype=np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=1)


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to uint64 values."""
    product = values * _GOLDEN_RATIO_64
    product ^= product >> np.uint64(29)
    return product


def split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split on ASCII whitespace into dictionary-encoded words and per-text offsets. A blank text yields one empty word."""
    words = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(texts))
    return words.flatten().dictionary_encode(), sizes_to_offsets(
        words.value_lengths().to_numpy()
    )


def split_words_with_terminator(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split on ASCII whitespace into words and per-text offsets, terminating each text with one empty word."""
    trimmed = pc.ascii_trim_whitespace(texts)
    empty, space = (pa.scalar(text, texts.type) for text in ("", " "))
    terminated = pc.binary_join_element_wise(
        trimmed, empty, pc.if_else(pc.equal(trimmed, empty), empty, space)
    )
    words = pc.ascii_split_whitespace(terminated)
    return words.flatten(), sizes_to_offsets(words.value_lengths().to_numpy())
