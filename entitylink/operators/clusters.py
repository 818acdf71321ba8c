"""Post-processing of cluster labels: membership, sizes, renumbering, confidence scores and canonical records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from entitylink.functions.columns import column
from entitylink.functions.scores import MILLION, to_millionths
from entitylink.operators.copies import DeduplicatedRecords
from entitylink.operators.medoids import medoids
from entitylink.operators.ordering import with_position
from entitylink.operators.skew import SkewedKeys, find_skewed_ids, lookup
from entitylink.runtime import materialize, stored

SINGLETON_MODES = ("null", "zero", "drop")


def assign_clusters(records: DataFrame, key: str, labels: DataFrame) -> DataFrame:
    """Return each record's `id` with its `cluster_id` from `labels`. Unlabelled records become singleton clusters."""
    return _fill_singleton_labels(
        records.select(column(key).alias("id")).join(labels, "id", "left"),
        ["cluster_id"],
    )


def assign_clusters_from_profiles(
    deduplicated: DeduplicatedRecords,
    labels: DataFrame,
    label_cols: Sequence[str] = ("cluster_id",),
) -> DataFrame:
    """Like `assign_clusters`, for profile-level `label_cols`. Each copy of an unlabelled profile is a singleton."""
    return _fill_singleton_labels(deduplicated.unfold(labels, "left"), label_cols)


def cluster_sizes(members: DataFrame) -> DataFrame:
    """Return one row per `cluster_id` with its `cluster_size`."""
    return members.groupBy("cluster_id").agg(F.count("*").alias("cluster_size"))


def with_cluster_size(members: DataFrame) -> DataFrame:
    """Add `cluster_size` to each member."""
    members = materialize(members)
    return lookup(members, cluster_sizes(members), ["cluster_id"]).select(
        *members.columns, "cluster_size"
    )


def with_pair_cluster_ids(
    pairs: DataFrame, labels: DataFrame, skewed_keys: SkewedKeys
) -> DataFrame:
    """Add `cluster_l` and `cluster_r` from `labels`, dropping pairs whose `id_l` or `id_r` is unlabelled."""
    for side in "lr":
        side_labels = labels.selectExpr(
            f"id AS id_{side}", f"cluster_id AS cluster_{side}"
        )
        pairs = skewed_keys.join(pairs, side_labels, [f"id_{side}"])
    return pairs


def pairs_inside(
    pairs: DataFrame, labels: DataFrame, skewed_keys: SkewedKeys
) -> DataFrame:
    """Return the pairs whose `id_l` and `id_r` have the same `cluster_id` in `labels`, with that column added."""
    intra_cluster_pairs = with_pair_cluster_ids(pairs, labels, skewed_keys).filter(
        "cluster_l = cluster_r"
    )
    return intra_cluster_pairs.drop("cluster_r").withColumnRenamed(
        "cluster_l", "cluster_id"
    )


def with_confidence(
    labels: DataFrame, scored_pairs: DataFrame, skewed_keys: SkewedKeys | None = None
) -> DataFrame:
    """Add `confidence_score` to each labelled profile: the mean score of its records' compared intra-cluster pairs.

    Pass `skewed_keys` if the skewed ids of `scored_pairs` have already been computed.
    """
    return with_intra_cluster_confidence(
        labels,
        pairs_inside(
            scored_pairs, labels, skewed_keys or find_skewed_ids(scored_pairs)
        ),
    )


def with_intra_cluster_confidence(
    labels: DataFrame, intra_cluster_pairs: DataFrame
) -> DataFrame:
    """Like `with_confidence`, given only intra-cluster pairs. They are read once and aggregated before any shuffle."""
    weighted_scores = intra_cluster_pairs.selectExpr(
        "score",
        "stack(2, id_l, copies_r - int(id_l = id_r), id_r, IF(id_l = id_r, 0, copies_l)) AS (id, partners)",
    )
    mean_score = (
        F.sum(to_millionths(F.col("score")) * F.col("partners"))
        / F.sum("partners")
        / MILLION
    )
    return labels.join(
        weighted_scores.groupBy("id").agg(mean_score.alias("confidence_score")),
        "id",
        "left",
    )


def renumber_clusters(members: DataFrame, singles: str = "null") -> DataFrame:
    """Renumber clusters consecutively from 0, duplicate sets first, and add `cluster_size`.

    `singles` controls how singletons are handled: "null" or "zero" sets their `confidence_score`; "drop" removes them.
    """
    if singles not in SINGLETON_MODES:
        raise ValueError(
            f"Unknown layout {singles!r}; choose from {', '.join(SINGLETON_MODES)}."
        )
    members = stored(members)
    clusters = cluster_sizes(members).withColumn(
        "is_single", F.expr("cluster_size = 1")
    )
    if singles == "drop":
        clusters = clusters.filter("NOT is_single")
    numbered_clusters = with_position(clusters, ["is_single", "cluster_id"], "number")
    key_counts = numbered_clusters.selectExpr("cluster_id", "cluster_size AS count")
    return lookup(
        members, numbered_clusters, ["cluster_id"], demand=key_counts
    ).selectExpr(
        "id",
        "number AS cluster_id",
        f"IF(is_single, {'0D' if singles == 'zero' else 'NULL'}, confidence_score) AS confidence_score",
        "cluster_size",
    )


def duplicate_set_report(members: DataFrame, record_count: int) -> DataFrame:
    """Summarise duplicate sets by size: the number of sets, their records, and how many a merge would remove."""
    size_counts = (
        cluster_sizes(members)
        .filter("cluster_size > 1")
        .groupBy("cluster_size")
        .count()
    )
    return size_counts.selectExpr(
        "cluster_size",
        "count AS duplicate_sets",
        "count * cluster_size AS record_count",
        "count * (cluster_size - 1) AS removable_records",
        f"try_divide(count * cluster_size, {record_count}) AS record_share",
    )


def build_canonical_records(members: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return `canonical_<field>` for each `cluster_id` and field: the value with the lowest total edit distance.

    Only distinct values are compared, weighted by their frequency in the cluster. Ties go to the smallest value.
    Clusters with only null values are omitted.
    """
    string_values = F.array(*[column(name).cast("string") for name in fields])
    unpivoted = members.select(
        "cluster_id", F.posexplode(string_values).alias("field", "value")
    ).filter("value IS NOT NULL")
    value_counts = materialize(
        unpivoted.groupBy(
            F.struct("cluster_id", "field").alias("group"), "value"
        ).count()
    )
    canonical_cols = [
        F.expr(f"min(IF(group.field = {i}, value, NULL))").alias(f"canonical_{name}")
        for i, name in enumerate(fields)
    ]
    return (
        medoids(value_counts)
        .groupBy(F.col("group.cluster_id").alias("cluster_id"))
        .agg(*canonical_cols)
    )


def _fill_singleton_labels(members: DataFrame, label_cols: Sequence[str]) -> DataFrame:
    return members.withColumns(
        {name: F.coalesce(column(name), F.col("id")) for name in label_cols}
    )
