"""Locality-sensitive hashing (LSH) keys based on the two sketches of Broder (1997), vectorised over Arrow batches."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

CODE_POINT_BITS = 21


def minhash_bands(
    text: Column, num_bands: int, band_width: int, seed: int = 0
) -> Column:
    """Return one hash per band of the MinHash signature over three-character shingles. `text` must be non-null.

    Two texts whose shingle sets have Jaccard similarity s collide in a given band with probability s ** band_width.
    """
    multipliers = (
        np.random.default_rng(seed).integers(
            1 << 64, size=(num_bands, band_width), dtype=np.uint64
        )
        | 1
    )

    def band_hashes(texts: pa.Array) -> pa.Array:
        shingles, offsets = _encode_shingles(texts.to_pylist())
        hashes = np.zeros((len(texts), num_bands), dtype=np.uint64)
        for (band, _), multiplier in np.ndenumerate(multipliers):
            hashes[:, band] += np.minimum.reduceat(shingles * multiplier, offsets)
        return pa.ListArray.from_arrays(
            np.arange(0, hashes.size + 1, num_bands), hashes.view(np.int64).ravel()
        )

    return F.arrow_udf(band_hashes, ArrayType(LongType()))(text)


def sampled_bands(
    text: Column, num_bands: int, sample_rate: float, seed: int = 0
) -> Column:
    """Return one hash per band over the shingles that the band samples at `sample_rate`, omitting empty bands.

    Two texts that differ in d shingles collide in a band with probability (1 - sample_rate) ** d, regardless of length.
    This catches short texts with one or two typos, which would sharply lower their Jaccard similarity.
    """
    multipliers = (
        np.random.default_rng(seed).integers(1 << 64, size=num_bands, dtype=np.uint64)
        | 1
    )

    def band_hashes(texts: pa.Array) -> pa.Array:
        shingles, offsets = _encode_shingles(texts.to_pylist())
        hashes = np.zeros((len(texts), num_bands), dtype=np.uint64)
        for band, multiplier in enumerate(multipliers):
            values = shingles * multiplier
            hashes[:, band] = np.add.reduceat(
                (values ^ values >> 29) * (values < int(sample_rate * 2**64)), offsets
            )
        list_offsets = np.append(0, (hashes > 0).sum(axis=1).cumsum())
        return pa.ListArray.from_arrays(list_offsets, hashes[hashes > 0].view(np.int64))

    return F.arrow_udf(band_hashes, ArrayType(LongType()))(text)


def _encode_shingles(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return all shingles as integers, and each text's start offset. Padding ensures at least two shingles per text."""
    padded = "".join(f"\0\0{text}" for text in texts) + "\0\0"
    codes = np.frombuffer(padded.encode("utf-32-le"), dtype=np.uint32).astype(np.uint64)
    shingles = (
        codes[:-2] << 2 * CODE_POINT_BITS | codes[1:-1] << CODE_POINT_BITS | codes[2:]
    )
    return shingles, np.cumsum([0] + [len(text) + 2 for text in texts])[:-1]
