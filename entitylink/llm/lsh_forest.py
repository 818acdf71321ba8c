"""LSH Forest: a set of prefix tries over MinHash signatures (Bawa, Condie and Ganesan 2005).

Each text has one path of MinHash values per tree. Two texts with Jaccard similarity s share a prefix of length d with
probability s ** d. A trie is stored as its sorted paths, so the texts under any node are contiguous at every depth.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from entitylink.llm.batches import (
    matrix_to_binary_array,
    map_texts,
    binary_array_to_matrix,
    split_ranges_by_size,
)
from entitylink.llm.neighbourhoods import MAX_TABLES
from entitylink.llm.shingles import shingle_hashes
from entitylink.runtime import parallelism

MAX_DEPTH = 16
STEP_DTYPE = np.dtype("<u2")
_SHINGLES_PER_CACHE_BLOCK = 1 << 16


@dataclass(frozen=True)
class LSHForest:
    """An LSH Forest for finding links: pairs of texts with a Jaccard similarity of at least `threshold`.

    Similarity is measured on shingles of `shingle_words` words. `target_recall` is the required probability of finding
    all of a document's links.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    target_recall: float = 0.9999
    trees: int = 32
    seed: int = 0

    def __post_init__(self):
        if not 1 <= self.trees <= MAX_TABLES:
            raise ValueError(f"A forest has 1 to {MAX_TABLES} trees.")
        if self.miss_chance(self.threshold, 1) > 1 - self.target_recall:
            raise ValueError(
                f"{self.trees} trees cannot reach a recall of {self.target_recall} at {self.threshold}."
            )

    @property
    def depth(self) -> int:
        """The path length: the longest prefix that meets the target recall for a document with a single link."""
        return self.depth_for(links=1)

    def depth_for(self, links: int) -> int:
        """Return the maximum prefix length that meets the target recall with `links` links exactly at the threshold."""
        miss_bounds = links * self.miss_chance(
            self.threshold, np.arange(1, MAX_DEPTH + 1)
        )
        return max(int((miss_bounds <= 1 - self.target_recall).sum()), 1)

    def miss_chance(
        self, similarity: float | np.ndarray, depth: int | np.ndarray
    ) -> float | np.ndarray:
        """Return the false negative probability: that a pair shares no prefix of length `depth` in any tree."""
        return (1 - similarity**depth) ** self.trees

    def signature(self, text: Column | str) -> Column:
        """Compute a text's MinHash signature: its paths in all trees, concatenated."""
        return map_texts(self._signatures, text, BinaryType())

    def paths(self, signatures: pa.Array) -> np.ndarray:
        """Decode signatures into an array of shape (texts, trees, depth)."""
        return binary_array_to_matrix(signatures, STEP_DTYPE).reshape(
            len(signatures), self.trees, -1
        )

    def tries(self, profiles: DataFrame, min_depth: int) -> DataFrame:
        """Build the tries as one row per `key` and `tree`, sorted by `path`.

        `shared` is the length of the longest common prefix with an adjacent path. Paths with `shared` below `min_depth`
        cannot match anything and are filtered out.
        """
        path_bytes = self.depth * STEP_DTYPE.itemsize
        roots = F.posexplode(
            F.array(*[F.lit(bytes([tree])) for tree in range(self.trees)])
        ).alias("tree", "root")
        path = F.concat(
            "root", F.substring("signature", F.col("tree") * path_bytes + 1, path_bytes)
        )
        paths = profiles.select("key", "signature", roots).select(
            "key", "tree", path.alias("path")
        )
        ordered = paths.repartitionByRange(
            parallelism(paths.sparkSession), "path", "key"
        ).sortWithinPartitions("path")
        annotated = ordered.mapInArrow(
            _with_common_prefix_lengths, "key long, tree int, path binary, shared long"
        )
        return annotated.filter(F.col("shared") >= min_depth)

    def _signatures(self, texts: pa.Array) -> pa.Array:
        multipliers = np.random.default_rng(self.seed).integers(
            1 << 32, size=self.trees * self.depth, dtype=np.uint32
        )
        hashes, offsets = shingle_hashes(texts, self.shingle_words)
        minhashes = np.empty((len(multipliers), len(texts)), dtype=np.uint32)
        for start, end in split_ranges_by_size(offsets, _SHINGLES_PER_CACHE_BLOCK):
            block = hashes[offsets[start] : offsets[end]].astype(np.uint32)
            starts = offsets[start:end] - offsets[start]
            for row, multiplier in zip(minhashes, multipliers | 1):
                row[start:end] = np.minimum.reduceat(block * multiplier, starts)
        return matrix_to_binary_array(
            (minhashes ^ minhashes >> 16).T.astype(STEP_DTYPE)
        )


def tries_to_hash_tables(tries: DataFrame, min_depth: int, max_depth: int) -> DataFrame:
    """Convert tries to hash table entries per `key`, with depth as `level`, tree as `table` and prefix as `bucket`."""
    levels = tries.withColumn(
        "level", F.expr(f"explode(sequence({min_depth}, {max_depth}))")
    ).filter("level <= shared")
    prefix = F.substring("path", 1, 1 + F.col("level") * STEP_DTYPE.itemsize)
    return levels.select(
        "key", "level", F.col("tree").alias("table"), prefix.alias("bucket")
    )


def _with_common_prefix_lengths(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Add `shared`, the length of the longest common prefix with the previous or next path.

    The first and last paths of a batch may have a neighbour in another batch, so they are assumed to match it in full.
    """
    for batch in batches:
        paths = binary_array_to_matrix(batch["path"])
        common_bytes = np.logical_and.accumulate(paths[1:] == paths[:-1], axis=1).sum(
            axis=1
        )
        padded = np.pad(common_bytes, 1, constant_values=paths.shape[1])
        yield batch.append_column(
            "shared",
            pa.array((np.maximum(padded[1:], padded[:-1]) - 1) // STEP_DTYPE.itemsize),
        )
