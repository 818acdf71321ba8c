"""Split connected components into clusters using average linkage with key-based blocking.

Nearly all components are small. Spark sorts their profiles by component, and a single task scores a component's pairs,
clusters it and computes its confidence scores, so each profile is shuffled once and pairs are never shuffled. The
remaining components use tiled pair generation and distributed clustering. Both paths produce the same clusters and
confidence scores.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from entitylink.functions.columns import column
from entitylink.functions.scores import MILLION
from entitylink.operators.block_scoring import (
    BlockScorer,
    find_group_starts,
    align_batches_to_groups,
)
from entitylink.operators.clusters import with_intra_cluster_confidence
from entitylink.operators.component_tasks import COMPONENT_COL, MAX_COMPONENT_EDGES
from entitylink.operators.copies import COPIES_COL
from entitylink.operators.hierarchy import average_linkage, average_linkage_by_row
from entitylink.runtime import run_concurrently, repartition_fixed, stored, union_all

# A component with this many records has at most `MAX_COMPONENT_EDGES` pairs.
SMALL_COMPONENT_RECORDS = 1_000
_LABEL_COLUMNS = ["id", "component_id", "cluster_id", "confidence_score"]


def refine_components(
    scorer: BlockScorer,
    profiles: DataFrame,
    key: str,
    components: DataFrame,
    threshold: float,
    confidence: bool,
) -> DataFrame:
    """Return `component_id`, `cluster_id` and optionally `confidence_score` for each profile `id` in `components`."""
    labelled = stored(profiles.join(components.toDF(key, COMPONENT_COL), key))
    is_large = F.sum(COPIES_COL) > SMALL_COMPONENT_RECORDS
    has_duplicate_keys = F.count_distinct(column(key)) < F.count("*")
    component_flags = labelled.groupBy(COMPONENT_COL).agg(
        (is_large | has_duplicate_keys).alias("needs_tiles")
    )
    tiled_components = stored(
        component_flags.filter("needs_tiles").select(COMPONENT_COL)
    )

    def refine_local(members: DataFrame) -> DataFrame:
        df = repartition_fixed(
            scorer.task_rows(members, key, F.col(COMPONENT_COL)),
            "cluster_id",
            row_count=labelled.count(),
        )
        schema = (
            df.selectExpr("id", "cluster_id", "id", "double(NULL)")
            .toDF(*_LABEL_COLUMNS)
            .schema
        )
        labels = df.sortWithinPartitions("cluster_id", "id").mapInArrow(
            partial(_refine_partition, scorer, threshold), schema
        )
        return stored(labels if confidence else labels.drop("confidence_score"))

    def refine_tiled(members: DataFrame) -> DataFrame:
        members = stored(members)
        component_labels = (
            members.select(column(key), COMPONENT_COL)
            .distinct()
            .toDF("id", "cluster_id")
        )
        labels = stored(
            average_linkage(
                scorer.pairs_inside(members, key, COMPONENT_COL),
                component_labels,
                threshold,
            )
        )
        if not confidence:
            return labels
        # Few of a component's pairs are intra-cluster, so rescoring them is cheaper than joining all pairs to labels.
        clustered = members.drop(COMPONENT_COL).join(
            labels.select("id", "cluster_id").toDF(key, COMPONENT_COL), key
        )
        return with_intra_cluster_confidence(
            labels, scorer.pairs_inside(stored(clustered), key, COMPONENT_COL)
        )

    if tiled_components.isEmpty():
        return refine_local(labelled)
    local_df, tiled_df = (
        labelled.join(tiled_components, COMPONENT_COL, how) for how in ("anti", "semi")
    )
    return union_all(
        run_concurrently(
            profiles.sparkSession,
            partial(refine_local, local_df),
            partial(refine_tiled, tiled_df),
        )
    )


def _refine_partition(
    scorer: BlockScorer, threshold: float, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in _batch_components(batches):
        copies, (low, high, scores) = batch["copies"].to_numpy(), scorer.pairs_by_row(
            batch
        )
        totals = scores * copies[low] * copies[high]
        not_self = low != high
        labels = average_linkage_by_row(
            low[not_self],
            high[not_self],
            totals[not_self],
            copies,
            round(threshold * MILLION),
        )
        same_cluster = labels[low] == labels[high]
        confidences = _compute_confidence_scores(
            low[same_cluster], high[same_cluster], scores[same_cluster], copies
        )
        yield pa.record_batch(
            [batch["id"], batch["cluster_id"], batch["id"].take(labels), confidences],
            names=_LABEL_COLUMNS,
        )


def _batch_components(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield batches of complete components, with at most twice `MAX_COMPONENT_EDGES` pairs per batch."""
    for batch in align_batches_to_groups(batches, ["cluster_id"]):
        starts = find_group_starts(batch, ["cluster_id"])
        chunk_ids = (
            np.diff(starts, append=len(batch)) ** 2 // 2
        ).cumsum() // MAX_COMPONENT_EDGES
        for start, end in pairwise(
            [0, *starts[np.flatnonzero(np.diff(chunk_ids)) + 1], len(batch)]
        ):
            yield batch[start:end]


def _compute_confidence_scores(
    low: np.ndarray, high: np.ndarray, scores: np.ndarray, copies: np.ndarray
) -> pa.Array:
    """Compute the same scores as `with_intra_cluster_confidence` for pairs given as row indices."""
    endpoints = np.append(low, high)
    weights = np.append(
        copies[high] - (low == high), np.where(low == high, 0, copies[low])
    )
    totals, counts = (
        np.bincount(endpoints, values, len(copies))
        for values in (np.tile(scores, 2) * weights, weights)
    )
    return pa.array(totals / counts.clip(1) / MILLION, mask=counts == 0)
