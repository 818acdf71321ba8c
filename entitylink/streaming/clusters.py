"""Incremental clustering of streaming records.

Links never cross blocks, so each block's records and cluster IDs form one entry in Spark's state store. A new record
only needs that entry, with no table scan. Entry size is bounded: a block that exceeds the limit at any point is
permanently flagged as oversized (`crowded`). Its new records are then linked to its persisted members by a tiled join
across many tasks, which gives the same result.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from entitylink.functions.alignment import jaro_winkler_of_arrays
from entitylink.functions.columns import column
from entitylink.operators.clusters import assign_clusters_from_profiles
from entitylink.operators.components import connected_components, find_component_roots
from entitylink.operators.copies import DeduplicatedRecords
from entitylink.operators.skew import lookup
from entitylink.plans.similarity_rule import SimilarityRule
from entitylink.runtime import stored
from entitylink.streaming.state import BatchTable

# Size limits for a single state store entry.
MAX_HELD_RECORDS = 500
MAX_HELD_CHARACTERS = 100_000
_MEMBER_COLUMNS = ["id", "block", "text", "cluster_id"]


@dataclass(frozen=True)
class IncrementalClusterer:
    """Labels each record with the smallest key in its connected component, regardless of batching or arrival order.

    Rows with the same key are treated as duplicates, and rows with a null key are ignored. A record with a null in any
    rule column remains a singleton. `clean` must be a row-wise transformation. Two queries are used: `admit` persists
    new records, and `cluster` upserts them into the members table, along with members whose cluster ID changed.
    """

    spark: SparkSession
    location: str
    rule: SimilarityRule
    key: str
    clean: Callable[[DataFrame], DataFrame]

    def admit(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume ingesting a stream read via `create_state_session`. The state tracks the keys seen."""
        return self._arrivals.follow(
            self._records(stream_df).dropDuplicates(["id"]),
            _with_routing_flags,
            interval,
        )

    def cluster(self, interval: str | None = None) -> StreamingQuery:
        """Start or resume the clustering query. `admit` must have written at least one batch."""
        threshold = self.rule.threshold
        limits = (MAX_HELD_RECORDS, MAX_HELD_CHARACTERS)

        def update_state(
            _: tuple, batches: Iterable[pd.DataFrame], state: GroupState
        ) -> Iterator[pd.DataFrame]:
            yield _update_block_state(state, pd.concat(batches), threshold, *limits)

        incoming_df = self._arrivals.as_stream().withColumn(
            "cluster_id", F.expr("IF(block IS NULL, id, NULL)")
        )
        bypass_df = incoming_df.where("block IS NULL OR NOT visits_state").select(
            _MEMBER_COLUMNS
        )
        stateful_df = incoming_df.where("block IS NOT NULL AND visits_state").select(
            "id", "block", "text", "crowded"
        )
        entry_df = stateful_df.selectExpr(
            "array(id) AS ids", "array(text) AS texts", "array(id) AS names", "crowded"
        )
        updates_df = stateful_df.groupBy("block").applyInPandasWithState(
            update_state,
            bypass_df.schema,
            entry_df.schema,
            "update",
            GroupStateTimeout.NoTimeout,
        )
        return self._members.follow(
            updates_df.union(bypass_df), self._settled, interval
        )

    def catch_up(self, stream_df: DataFrame) -> None:
        """Process all records that have arrived since the last run."""
        self.admit(stream_df).awaitTermination()
        self.cluster().awaitTermination()

    def members(self) -> DataFrame:
        """Return each record's key and `cluster_id`."""
        return self._members.current().select(F.col("id").alias(self.key), "cluster_id")

    @property
    def _arrivals(self) -> BatchTable:
        return BatchTable(self.spark, f"{self.location}/arrivals")

    @property
    def _members(self) -> BatchTable:
        return BatchTable(self.spark, f"{self.location}/members", ["id"])

    def _records(self, df: DataFrame) -> DataFrame:
        """Select `id`, `text` and `block`: the exact-match columns as JSON, or null if any rule column is null."""
        is_complete = (
            sum(column(name).isNull().cast("int") for name in self.rule.columns) == 0
        )
        block_key = F.to_json(
            F.array(*[column(name).cast("string") for name in self.rule.equal])
        )
        exprs = (
            column(self.key),
            F.when(is_complete, block_key),
            column(self.rule.similar).cast("string"),
        )
        return (
            self.clean(df)
            .select(*exprs)
            .toDF("id", "block", "text")
            .where("id IS NOT NULL")
        )

    def _settled(self, updates_df: DataFrame) -> DataFrame:
        """Cluster new records in oversized blocks, which the stateful operator leaves without a `cluster_id`."""
        updates_df = stored(updates_df)
        pending_df = updates_df.where("cluster_id IS NULL").drop("cluster_id")
        if pending_df.isEmpty():
            return updates_df
        existing_df = updates_df.limit(0)
        if self._members.has_batches():
            blocks_df = stored(pending_df.select("block").distinct())
            existing_df = stored(
                self._members.current(
                    lambda df: lookup(df, blocks_df, ["block"], "semi")
                )
            )
        merged_df = _merge_clusters_with_join(
            pending_df,
            existing_df,
            SimilarityRule(("block",), "text", self.rule.threshold),
        )
        return updates_df.where("cluster_id IS NOT NULL").unionByName(merged_df)


def _with_routing_flags(records: DataFrame) -> DataFrame:
    """Flag blocks that exceed the record limit in this batch alone as `crowded`.

    Only one record per oversized block has `visits_state` set, to propagate the flag to the state store.
    """
    records = stored(records)
    sizes_df = records.groupBy("block").agg(
        F.count("*").alias("count"), F.min("id").alias("first")
    )
    oversized_df = sizes_df.where(
        f"block IS NOT NULL AND count > {MAX_HELD_RECORDS}"
    ).drop("count")
    if oversized_df.isEmpty():
        return records.selectExpr("*", "false AS crowded", "true AS visits_state")
    flag_exprs = (
        "first IS NOT NULL AS crowded",
        "coalesce(id = first, true) AS visits_state",
    )
    return lookup(records, oversized_df, ["block"], "left").selectExpr(
        *records.columns, *flag_exprs
    )


def _update_block_state(
    state: GroupState,
    new_pdf: pd.DataFrame,
    threshold: float,
    max_records: int,
    max_characters: int,
) -> pd.DataFrame:
    """Update a block's state and return the new records plus existing ones whose cluster ID changed.

    An oversized block keeps no records in state, and its new records get a null cluster ID.
    """
    old_ids, old_texts, old_labels, was_oversized = (
        state.get if state.exists else ([], [], [], False)
    )
    ids = [*old_ids, *new_pdf["id"].tolist()]
    texts = [*old_texts, *new_pdf["text"].tolist()]
    if (
        was_oversized
        or new_pdf["crowded"].any()
        or len(ids) > max_records
        or sum(map(len, texts)) > max_characters
    ):
        labels = [*old_labels, *[None] * len(new_pdf)]
        state.update(([], [], [], True))
    else:
        labels = _merge_similar_clusters(
            [*old_labels, *ids[len(old_ids) :]], texts, len(set(old_texts)), threshold
        )
        state.update((ids, texts, labels, False))
    block = new_pdf["block"].iat[0]
    old_members = set(zip(old_ids, old_labels))
    changed = [
        (key, block, text, label)
        for key, text, label in zip(ids, texts, labels)
        if (key, label) not in old_members
    ]
    return pd.DataFrame(changed, columns=_MEMBER_COLUMNS, dtype=object)


def _merge_similar_clusters(
    names: list, texts: list[str], num_compared: int, threshold: float
) -> list:
    """Merge clusters with similar texts, given each record's cluster ID in `names`, and return the updated IDs.

    The first `num_compared` distinct texts have already been compared with each other.
    """
    encoded_texts = pa.array(texts, pa.string()).dictionary_encode()
    cluster_ids, cluster_indices = np.unique(
        np.array(names, dtype=object), return_inverse=True
    )
    cluster_by_text = np.empty(len(encoded_texts.dictionary), dtype=np.int64)
    cluster_by_text[encoded_texts.indices] = cluster_indices
    pairs = np.array(np.triu_indices(len(cluster_by_text), 1))
    pairs = pairs[:, pairs[1] >= num_compared]
    if pairs.size:
        similarity = jaro_winkler_of_arrays(*map(encoded_texts.dictionary.take, pairs))
        pairs = pairs[:, similarity.to_numpy().round(6) >= threshold]
    edges = np.hstack(
        [
            cluster_by_text[pairs],
            [cluster_indices, cluster_by_text[encoded_texts.indices]],
        ]
    )
    return cluster_ids[
        find_component_roots(*edges, len(cluster_ids))[cluster_indices]
    ].tolist()


def _merge_clusters_with_join(
    incoming_df: DataFrame, earlier: DataFrame, rule: SimilarityRule
) -> DataFrame:
    """Cluster the incoming records and return them with the `earlier` members whose cluster ID changed.

    Each existing cluster is contracted to a single graph node.
    """
    deduplicated = DeduplicatedRecords(incoming_df, "id", rule.columns)
    neighbours_df = stored(
        earlier.selectExpr("cluster_id AS id", *rule.columns).distinct()
    )
    edges_df = rule.links(deduplicated.profiles, "id").unionByName(
        rule.links(deduplicated.profiles, "id", neighbours_df)
    )
    labels_df = stored(connected_components(edges_df))
    mapping_df = labels_df.where("id <> cluster_id").toDF("cluster_id", "new_name")
    relabelled_df = (
        lookup(earlier, mapping_df, ["cluster_id"])
        .drop("cluster_id")
        .withColumnRenamed("new_name", "cluster_id")
    )
    return incoming_df.join(
        assign_clusters_from_profiles(deduplicated, labels_df), "id"
    ).unionByName(relabelled_df)
