"""Partition-local scoring of profile pairs that share a block key.

A join produces a row with two full records for every pair, even though most pairs are only counted or filtered out.
Instead, Spark sorts the records into tiles of bounded size, each task represents the pairs in its tiles as row
indices, and only the requested output is returned. The pairs match `generate_pairs_by_block_key`, and the scores
match `PairClassifier.score`.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType

from entitylink.functions.columns import column
from entitylink.functions.scores import MILLION, WIDE_INTEGER
from entitylink.operators.blocking import BLOCK_KEYS
from entitylink.operators.classifier import PairClassifier
from entitylink.operators.components import dense_ranks
from entitylink.operators.copies import COPIES_COL
from entitylink.operators.features import RowMeasure, features_by_row
from entitylink.operators.skew import partition_into_sorted_tiles

PAIRS_PER_BATCH = 65_536
_TILE_COLUMNS = ["cluster_id", "block", "_row", "_col"]
_PAIR_COLUMNS = ["id_l", "id_r", "copies_l", "copies_r", "score", "cluster_id"]

PairIndices = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class BlockScorer:
    """Scores candidate pairs of deduplicated profiles that have a `BLOCK_KEYS` column."""

    classifier: PairClassifier
    identical_is_certain: bool

    def fits(self, profiles: DataFrame) -> bool:
        """Check that every field supports row-indexed measures and has a type whose string cast preserves equality."""
        data_types = {
            field: profiles.select(column(field.name)).schema[0].dataType
            for field in self.classifier.fields
        }
        return all(
            field.comparator.measures_by_row
            and (data_type == StringType() or isinstance(data_type, IntegralType))
            for field, data_type in data_types.items()
        )

    def pairs(self, profiles: DataFrame, key: str, threshold: float = 0.0) -> DataFrame:
        """Return pairs scoring at least `threshold`, as `id_l`, `id_r`, `copies_l`, `copies_r` and `score`."""
        return self._scored(self._tiles(profiles, key, F.lit(0)), threshold).drop(
            "cluster_id"
        )

    def pairs_inside(
        self, profiles: DataFrame, key: str, cluster_col: str
    ) -> DataFrame:
        """Like `pairs`, but generate only pairs with the same `cluster_col` value, returned as `cluster_id`."""
        return self._scored(self._tiles(profiles, key, column(cluster_col)), 0.0)

    def score_counts(self, profiles: DataFrame, key: str) -> DataFrame:
        """Return a score histogram per partition: each `score` with its `pair_count` of record pairs."""
        counts = self._tiles(profiles, key, F.lit(0)).mapInArrow(
            self._counted, "score double, pair_count bigint"
        )
        return counts.withColumn("pair_count", F.col("pair_count").cast(WIDE_INTEGER))

    def task_rows(self, profiles: DataFrame, key: str, cluster_id: Column) -> DataFrame:
        """Select `id`, `copies`, the field values, `cluster_id` and `keys` for each profile with a non-null key."""
        values = [
            column(field.name).cast("string").alias(f"value_{i}")
            for i, field in enumerate(self.classifier.fields)
        ]
        key_cols = cluster_id.alias("cluster_id"), F.sort_array(BLOCK_KEYS).alias(
            "keys"
        )
        records = profiles.select(
            column(key).alias("id"),
            F.col(COPIES_COL).alias("copies"),
            *values,
            *key_cols,
        )
        return records.filter("id IS NOT NULL")

    def pairs_by_row(
        self, batch: pa.RecordBatch
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Compute `pairs_inside` on the `task_rows` of complete clusters.

        Returns the left and right row indices, in sorted order, and the scores in millionths.
        """
        score_fn = self._levels(batch)
        scored_batches = [
            (*pairs, score_fn(*pairs)) for pairs in _iter_intra_cluster_pairs(batch)
        ]
        return tuple(map(np.concatenate, zip(*scored_batches)))

    def _scored(self, tiles: DataFrame, threshold: float) -> DataFrame:
        schema = (
            tiles.selectExpr("id", "id", "copies", "copies", "0D", "cluster_id")
            .toDF(*_PAIR_COLUMNS)
            .schema
        )
        return tiles.mapInArrow(partial(self._listed, threshold), schema)

    def _tiles(self, profiles: DataFrame, key: str, cluster_id: Column) -> DataFrame:
        exploded = self.task_rows(profiles, key, cluster_id).selectExpr(
            "*", "posexplode(keys) AS (place, block)"
        )
        exploded = exploded.withColumn("earlier", F.expr("slice(keys, 1, place)")).drop(
            "keys", "place"
        )
        return partition_into_sorted_tiles(exploded, ["cluster_id", "block"], "id")

    def _listed(
        self, threshold: float, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in align_batches_to_groups(batches, _TILE_COLUMNS):
            score_fn = self._levels(batch)
            for pairs in _prune_by_upper_bound(
                _pairs(batch), partial(score_fn, upper_bound=True), threshold
            ):
                scores = score_fn(*pairs) / MILLION
                match_idx = np.flatnonzero(scores >= threshold)
                pair_cols = [
                    batch[name].take(side[match_idx])
                    for name in ("id", "copies")
                    for side in pairs
                ]
                yield pa.record_batch(
                    [
                        *pair_cols,
                        scores[match_idx],
                        batch["cluster_id"].take(pairs[0][match_idx]),
                    ],
                    names=_PAIR_COLUMNS,
                )

    def _counted(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(MILLION + 1, np.int64)
        for batch in align_batches_to_groups(batches, _TILE_COLUMNS):
            score_fn = self._levels(batch)
            copies = batch["copies"].to_numpy()
            id_ranks = dense_ranks(batch["id"])
            for left, right in _pairs(batch):
                ordered_pair_counts = copies[left] * np.where(
                    id_ranks[left] == id_ranks[right],
                    copies[left] - 1,
                    2 * copies[right],
                )
                np.add.at(counts, score_fn(left, right), ordered_pair_counts // 2)
        observed_scores = np.flatnonzero(counts)
        yield pa.record_batch(
            [observed_scores / MILLION, counts[observed_scores]],
            names=["score", "pair_count"],
        )

    def _levels(self, batch: pa.RecordBatch) -> Callable[..., np.ndarray]:
        """Build a function that scores row index pairs in millionths, or bounds them cheaply with `upper_bound`."""
        fields = self.classifier.fields
        encoded_values = {
            field: batch[f"value_{i}"].dictionary_encode()
            for i, field in enumerate(fields)
        }
        field_codes = [
            encoded.indices.fill_null(-1).to_numpy()
            for encoded in encoded_values.values()
        ]
        features = features_by_row(encoded_values)

        def score_pairs(
            left: np.ndarray, right: np.ndarray, upper_bound: bool = False
        ) -> np.ndarray:
            log_odds = np.full(len(left), float(self.classifier.intercept))
            for name, weight in self.classifier.weights.items():
                measure = (
                    features[name].ceiling
                    if upper_bound and weight > 0
                    else features[name].exact
                )
                log_odds += measure(left, right) * float(weight)
            with np.errstate(over="ignore"):
                scores = np.floor(
                    1.0 / (1.0 + np.exp(-log_odds)) * MILLION + 0.5
                ).astype(np.int64)
            if self.identical_is_certain:
                identical = np.arange(len(left))
                for codes in field_codes:
                    identical = identical[
                        (codes[left[identical]] == codes[right[identical]])
                        & (codes[left[identical]] >= 0)
                    ]
                scores[identical] = MILLION
            return scores

        return score_pairs


def align_batches_to_groups(
    batches: Iterable[pa.RecordBatch], group_cols: list[str]
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows so that batch boundaries fall only where a value in `group_cols` changes."""
    buffer = []
    for batch in filter(len, batches):
        starts = find_group_starts(batch, group_cols)
        if (
            starts[-1]
            or buffer
            and not buffer[-1]
            .select(group_cols)[-1:]
            .equals(batch.select(group_cols)[:1])
        ):
            yield _joined([*buffer, batch[: starts[-1]]])
            buffer = []
        buffer.append(batch[starts[-1] :])
    if buffer:
        yield _joined(buffer)


def _joined(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    table = pa.Table.from_batches(batches)
    return pa.record_batch(
        [col.combine_chunks() for col in table.columns], schema=table.schema
    )


def find_group_starts(batch: pa.RecordBatch, group_cols: list[str]) -> np.ndarray:
    """Return the indices of the first row and of every row that differs from the previous one in `group_cols`."""
    return np.flatnonzero(
        np.append(
            True,
            np.any([_value_change_mask(batch[name]) for name in group_cols], axis=0),
        )
    )


def _value_change_mask(values: pa.Array) -> np.ndarray:
    if (
        values.null_count
        or pa.types.is_struct(values.type)
        or pa.types.is_floating(values.type)
    ):
        return np.diff(dense_ranks(values)) != 0
    return pc.not_equal(values[1:], values[:-1]).to_numpy(zero_copy_only=False)


def _pairs(batch: pa.RecordBatch) -> Iterator[PairIndices]:
    """Yield batches of the pairs in each tile that share no earlier block key, with the smaller id on the left."""
    num_rows = len(batch)
    row_indices = np.arange(len(batch))
    boundaries = [
        np.append(find_group_starts(batch, cols), num_rows)
        for cols in (_TILE_COLUMNS, [*_TILE_COLUMNS, "_piece"])
    ]
    ends, piece_ends = (np.repeat(bounds[1:], np.diff(bounds)) for bounds in boundaries)
    has_copies = batch["copies"].to_numpy() > 1
    id_ranks = dense_ranks(batch["id"])
    starts = np.where(
        batch["_row"].to_numpy() == batch["_col"].to_numpy(),
        row_indices + ~has_copies,
        piece_ends,
    )

    # Postings are sorted by key and row, so a row's candidates that share a given earlier key form a contiguous range.
    key_rows = np.repeat(row_indices, batch["earlier"].value_lengths().to_numpy())
    key_offsets = (
        batch["earlier"]
        .flatten()
        .dictionary_encode()
        .indices.to_numpy()
        .astype(np.int64)
        * num_rows
    )
    postings = np.sort(key_offsets + key_rows)
    seen_starts, seen_ends = (
        np.searchsorted(postings, key_offsets + bound[key_rows])
        for bound in (starts, ends)
    )

    batch_ids = (
        ends - starts + np.bincount(key_rows, seen_ends - seen_starts, num_rows)
    ).cumsum() // PAIRS_PER_BATCH
    for low, high in pairwise([0, *(np.flatnonzero(np.diff(batch_ids)) + 1), num_rows]):
        relative_left, right, offsets = _expand_ranges(starts[low:high], ends[low:high])
        key_slice = slice(*np.searchsorted(key_rows, [low, high]))
        key_idx, posting_idx, _ = _expand_ranges(
            seen_starts[key_slice], seen_ends[key_slice]
        )
        is_new = np.ones(len(right), bool)
        is_new[
            postings[posting_idx]
            - key_offsets[key_slice][key_idx]
            - offsets[key_rows[key_slice][key_idx] - low]
        ] = False
        left = low + relative_left[is_new]
        right = right[is_new]
        forward = id_ranks[left] < id_ranks[right] + has_copies[left]
        backward = (id_ranks[right] < id_ranks[left] + has_copies[right]) & (
            left != right
        )
        yield np.append(left[forward], right[backward]), np.append(
            right[forward], left[backward]
        )


def _iter_intra_cluster_pairs(batch: pa.RecordBatch) -> Iterator[PairIndices]:
    """Yield sorted batches of the distinct pairs of `task_rows` that share a cluster and a block key."""
    num_rows = len(batch)
    keys = batch["keys"].flatten().dictionary_encode()
    key_rows = np.repeat(np.arange(num_rows), batch["keys"].value_lengths().to_numpy())
    blocks = pa.array(
        dense_ranks(batch["cluster_id"])[key_rows] * len(keys.dictionary)
        + keys.indices.to_numpy()
    )
    blocks = blocks.dictionary_encode().indices.to_numpy().astype(np.int64) * num_rows
    postings = np.sort(blocks + key_rows)
    is_single = batch["copies"].to_numpy() == 1
    starts, ends = (
        np.searchsorted(postings, blocks + bound)
        for bound in (key_rows + is_single[key_rows], num_rows)
    )

    batch_ids = (
        np.bincount(key_rows, ends - starts, num_rows).cumsum() // PAIRS_PER_BATCH
    )
    for low, high in pairwise(
        np.searchsorted(
            key_rows, [0, *(np.flatnonzero(np.diff(batch_ids)) + 1), num_rows]
        )
    ):
        key_idx, posting_idx, _ = _expand_ranges(starts[low:high], ends[low:high])
        pair_codes = np.sort(
            key_rows[low + key_idx] * num_rows + postings[posting_idx] % num_rows
        )
        yield np.divmod(pair_codes[np.diff(pair_codes, prepend=-1) > 0], num_rows)


def _prune_by_upper_bound(
    pair_batches: Iterable[PairIndices], upper_bound_fn: RowMeasure, threshold: float
) -> Iterator[PairIndices]:
    """Drop pairs whose upper bound is below `threshold`, with a tolerance of one millionth, and rebatch the rest."""
    buffer, num_buffered = [], 0
    for left, right in pair_batches:
        if threshold > 0:
            candidate_idx = np.flatnonzero(
                upper_bound_fn(left, right) + 1 >= threshold * MILLION
            )
            left = left[candidate_idx]
            right = right[candidate_idx]
        buffer.append((left, right))
        num_buffered += len(left)
        if num_buffered >= PAIRS_PER_BATCH:
            yield tuple(map(np.concatenate, zip(*buffer)))
            buffer, num_buffered = [], 0
    if num_buffered:
        yield tuple(map(np.concatenate, zip(*buffer)))


def _expand_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Flatten half-open ranges into (range index per value, values, offset from output position to value per range)."""
    sizes = ends - starts
    range_idx = np.repeat(np.arange(len(sizes)), sizes)
    offsets = ends - sizes.cumsum()
    return range_idx, np.arange(len(range_idx)) + offsets[range_idx], offsets
