"""Average-linkage clustering, used to split connected components that are only weakly linked.

The two clusters with the highest mean score are merged repeatedly while that mean meets the threshold. Unscored pairs
count as 0, means are compared exactly, a cluster is labelled by its smallest id, and ties go to the smaller labels.

Components that fit in one task are clustered in memory. Larger ones are first contracted in distributed passes that
merge mutual nearest neighbours. A merge never gives a third cluster a closer neighbour than it had, so the result is
the same as merging sequentially (Sumengen et al. 2021). Merges can depend on each other, so a large component is
partitioned into regions, where a task keeps merging while no external neighbour can be closer (Dhulipala et al. 2023).
"""

import heapq
import logging
import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from entitylink.functions.scores import (
    MILLION,
    to_millionths,
    count_pairs_between,
    count_pairs_within,
)
from entitylink.operators.clusters import pairs_inside, with_pair_cluster_ids
from entitylink.operators.component_tasks import (
    COMPONENT_COL,
    MAX_COMPONENT_EDGES,
    solve_small_components,
)
from entitylink.operators.components import connected_components, dense_ranks
from entitylink.operators.skew import SkewedKeys, find_skewed_ids, lookup
from entitylink.runtime import stored, union_all

log = logging.getLogger(__name__)

# Number of times a region is merged with its nearest neighbour. Each level at least doubles its size.
REGION_LEVELS = 3
# A vectorized round costs about 1% of merging sequentially, but may find only one merge per component.
ARRAY_ROUNDS = 50
# Unequal means of one cluster differ by at least 1 over the product of three cluster sizes. Doubles resolve 2 ** -33.
_EXACT_GROUP_SIZE = 1_500
_MERGE_COLUMNS = ["cluster_id", "merged_into", "merged_size"]
_EDGE_COLUMNS = ["id_l", "id_r", "copies_l", "copies_r", "total"]
_MEAN_SCORE_SQL = "total DIV copies_l DIV copies_r"
_BOTH_DIRECTIONS_SQL = (
    "stack(2, id_l, copies_l, id_r, copies_r, id_r, copies_r, id_l, copies_l)"
)


def average_linkage(
    scored_pairs: DataFrame,
    components: DataFrame,
    threshold: float,
    max_edges: int = MAX_COMPONENT_EDGES,
    hubs: SkewedKeys | None = None,
) -> DataFrame:
    """Return the `component_id` and refined `cluster_id` of each profile `id` in `components`.

    `components` holds the connected components at the threshold. `scored_pairs` holds profile pairs (`id_l`, `id_r`,
    `copies_l`, `copies_r`, `score`), including low scores. All copies of a profile start in one cluster. `hubs` are the
    skewed ids of `scored_pairs`, if already computed. If every pair lies within a component, the component can be
    supplied in a `cluster_id` column, and the pairs are then read only once.
    """
    min_score = round(threshold * MILLION)
    record_pairs = count_pairs_between(F.col("copies_l"), F.col("copies_r"))
    edges = scored_pairs.filter("id_l <> id_r").withColumn(
        "total", record_pairs * to_millionths(F.col("score"))
    )
    if "cluster_id" not in edges.columns:
        edges = pairs_inside(
            edges.select(*_EDGE_COLUMNS),
            components,
            hubs or find_skewed_ids(scored_pairs),
        )

    passes = []
    while True:
        assignments, large_edges = _merge_small_clusters(edges, min_score, max_edges)
        if large_edges is None:
            break
        log.info(
            "Shrinking the components that are too large for a task, pass %d",
            len(passes) + 1,
        )
        if not passes:
            large_edges, hubs = _narrowed(large_edges), hubs or find_skewed_ids(
                large_edges
            )
        merges = stored(
            _find_guaranteed_merges(large_edges, min_score, max_edges, hubs)
        )
        passes.append((assignments, merges))
        edges = stored(_contract(large_edges, merges, hubs))
        hubs = find_skewed_ids(edges)
        edges = pairs_inside(
            edges,
            stored(connected_components(_filter_strong_edges(edges, min_score))),
            hubs,
        )
    for finalized, merges in reversed(passes):
        assignments = finalized.union(_compose_merges(merges, stored(assignments)))
    clusters = components.selectExpr(
        "id", "cluster_id AS component_id", "id AS cluster_id"
    )
    return clusters.join(assignments, "cluster_id", "left").selectExpr(
        "id", "component_id", "coalesce(merged_into, cluster_id) AS cluster_id"
    )


def average_linkage_by_row(
    low: np.ndarray,
    high: np.ndarray,
    totals: np.ndarray,
    sizes: np.ndarray,
    min_score: int,
    external_bounds: np.ndarray | int = 0,
) -> np.ndarray:
    """Label each row with the first row index of its cluster, merging all mutual nearest neighbours in each round.

    Edges are distinct, sorted pairs of row indices, with `totals` and `min_score` in millionths. Within a region,
    `external_bounds` divided by a cluster's size is a strict upper bound on its mean with any external neighbour.
    """
    n, sizes, external_bounds = (
        len(sizes),
        sizes.copy(),
        np.zeros_like(sizes) + external_bounds,
    )
    labels, rounds = np.arange(n), 0
    while rounds < ARRAY_ROUNDS and sizes.max() <= _EXACT_GROUP_SIZE:
        pair_counts = sizes[low] * sizes[high]
        strong_idx = np.flatnonzero(totals >= min_score * pair_counts)
        strong_idx = strong_idx[
            np.argsort(-totals[strong_idx] / pair_counts[strong_idx], kind="stable")
        ]
        u = low[strong_idx]
        v = high[strong_idx]
        ranks = np.arange(len(strong_idx))
        best = np.full(n, len(strong_idx))
        for side in (u, v):
            np.minimum.at(best, side, ranks)
        merge_mask = (best[u] == ranks) & (best[v] == ranks)
        if rounds:
            merge_mask &= totals[strong_idx] >= np.maximum(
                external_bounds[u] * sizes[v], external_bounds[v] * sizes[u]
            )
        if not merge_mask.any():
            return labels
        u = u[merge_mask]
        v = v[merge_mask]
        merged_into = np.arange(n)
        merged_into[v] = u
        sizes[u] += sizes[v]
        external_bounds[u] += external_bounds[v]
        labels = merged_into[labels]
        low = merged_into[low]
        high = merged_into[high]
        rounds = rounds + 1

        # A cluster with no edge that meets the threshold can never gain one.
        edge_mask = (low != high) & (
            np.maximum(best[low], best[high]) < len(strong_idx)
        )
        keys, inverse = np.unique(
            (np.minimum(low, high) * n + np.maximum(low, high))[edge_mask],
            return_inverse=True,
        )
        (low, high), totals = np.divmod(keys, n), np.bincount(
            inverse, totals[edge_mask]
        ).astype(np.int64)
    rows, merged_into = np.arange(n), np.arange(n)
    low = np.append(low, rows)
    high = np.append(high, rows)
    edges = pa.table(
        [low, high, sizes[low], sizes[high], np.append(totals, external_bounds - 1)],
        names=_EDGE_COLUMNS,
    )
    merges = _agglomerate_with_heap(edges, min_score, holds_best_partners=not rounds)
    merged_into[merges["cluster_id"].to_numpy()] = merges["merged_into"].to_numpy()
    return merged_into[labels]


def _narrowed(edges: DataFrame) -> DataFrame:
    """Downcast `total` to bigint, which is much cheaper to sum and shuffle, if no merge can overflow it."""
    fits_bigint = edges.agg(F.sum("total")).first()[0] < 1 << 63
    return (
        edges.withColumn("total", F.col("total").cast("bigint"))
        if fits_bigint
        else edges
    )


def _filter_strong_edges(edges: DataFrame, min_score: int) -> DataFrame:
    return edges.filter(F.expr(_MEAN_SCORE_SQL) >= min_score)


def _merge_small_clusters(
    edges: DataFrame, min_score: int, max_edges: float
) -> tuple[DataFrame, DataFrame | None]:
    """Return the merges within each `cluster_id` with at most `max_edges` edges, and the edges of the larger ones."""

    def agglomerate(table: pa.Table) -> pa.Table:
        return _agglomerate(table, min_score)

    id_type = edges.schema["id_l"].dataType
    schema = (
        StructType()
        .add("cluster_id", id_type)
        .add("merged_into", id_type)
        .add("merged_size", LongType())
    )
    labelled = edges.select(*_EDGE_COLUMNS, F.col("cluster_id").alias(COMPONENT_COL))
    return solve_small_components(labelled, agglomerate, schema, max_edges)


def _compose_merges(merges: DataFrame, later_merges: DataFrame) -> DataFrame:
    """Compose two successive sets of merges into a single mapping."""
    joined = lookup(
        merges,
        later_merges.toDF("merged_into", "last_name", "last_size"),
        ["merged_into"],
        "left",
    )
    composed = joined.selectExpr(
        "cluster_id",
        "coalesce(last_name, merged_into)",
        "coalesce(last_size, merged_size)",
    )
    return later_merges.join(merges, "cluster_id", "anti").union(composed)


def _find_guaranteed_merges(
    edges: DataFrame, min_score: int, max_edges: int, hubs: SkewedKeys
) -> DataFrame:
    """Find the merges certain to occur: components that are cliques of strong edges, and merges within regions."""
    strong_edges = stored(_filter_strong_edges(edges, min_score))
    directed = strong_edges.selectExpr(
        COMPONENT_COL,
        "total",
        f"{_BOTH_DIRECTIONS_SQL} AS (id, size, partner, partner_size)",
    )
    # Sort by quotient and remainder to compare total / partner_size without rounding errors.
    sort_key = "struct(-(total DIV partner_size), -double(total % partner_size) / partner_size, partner)"
    neighbour_aggs = F.expr(f"min({sort_key}).partner AS partner"), F.count("*").alias(
        "degree"
    )
    nearest = stored(directed.groupBy(COMPONENT_COL, "id", "size").agg(*neighbour_aggs))
    is_clique = (F.sum("degree") == 2 * count_pairs_within(F.count("*"))).alias(
        "complete"
    )
    stats = nearest.groupBy(COMPONENT_COL).agg(
        F.min("id").alias("merged_into"), F.sum("size").alias("merged_size"), is_clique
    )
    stats = stored(stats)
    nearest = nearest.join(F.broadcast(stats), COMPONENT_COL)
    clique_merges = nearest.filter("complete").selectExpr(
        "id AS cluster_id", "merged_into", "merged_size"
    )
    if stats.filter("NOT complete").isEmpty():
        return clique_merges

    region_edges = stored(
        with_pair_cluster_ids(
            edges,
            _assign_regions(
                nearest.filter("NOT complete"), strong_edges, max_edges, hubs
            ),
            hubs,
        )
    )
    internal_edges = region_edges.filter("cluster_l = cluster_r").selectExpr(
        *_EDGE_COLUMNS, "cluster_l AS cluster_id"
    )
    bounds = (
        _find_boundary_edges(region_edges)
        .groupBy("cluster_id", "id", "size")
        .agg(F.max("mean").alias("mean"))
    )
    self_loops = bounds.select(
        "id",
        "id",
        "size",
        "size",
        count_pairs_between(F.col("size"), F.col("mean")),
        "cluster_id",
    )
    return union_all(
        [
            clique_merges,
            _merge_small_clusters(
                internal_edges.union(self_loops), min_score, math.inf
            )[0],
        ]
    )


def _assign_regions(
    nearest: DataFrame, strong_edges: DataFrame, max_edges: int, hubs: SkewedKeys
) -> DataFrame:
    """Assign each `id` to a region (`cluster_id`) that fits in one task, either alone or with its nearest neighbour."""
    reverse_edges = nearest.selectExpr(
        "partner AS id", "id AS partner", "least(id, partner) AS couple"
    )
    levels = [
        nearest.join(reverse_edges, ["id", "partner"], "left").selectExpr(
            "id", "coalesce(couple, id) AS cluster_id"
        )
    ]
    links = nearest.selectExpr("id AS id_l", "partner AS id_r")
    for _ in range(REGION_LEVELS):
        regions = stored(connected_components(links))
        oversized = (
            regions.groupBy("cluster_id")
            .count()
            .filter(count_pairs_within(F.col("count")) > max_edges)
        )
        levels.append(regions.join(F.broadcast(oversized), "cluster_id", "anti"))
        boundary_edges = _find_boundary_edges(
            with_pair_cluster_ids(strong_edges, regions, hubs)
        ).groupBy("cluster_id")
        links = regions.union(
            boundary_edges.agg(F.expr("min(struct(-mean, partner)).partner"))
        ).toDF("id_l", "id_r")
    # Levels are nested and labelled by their smallest id, so the minimum label identifies the largest region that fits.
    return stored(
        union_all(levels).groupBy("id").agg(F.min("cluster_id").alias("cluster_id"))
    )


def _find_boundary_edges(edges: DataFrame) -> DataFrame:
    """Return both endpoints of each cross-region edge, with their `cluster_id` and a strict integer bound on `mean`."""
    directed = edges.filter("cluster_l <> cluster_r").selectExpr(
        "*", f"{_BOTH_DIRECTIONS_SQL} AS (id, size, partner, _)"
    )
    upper_bound = F.expr(f"{_MEAN_SCORE_SQL} + 1 AS mean")
    return directed.select(
        "id",
        "size",
        "partner",
        F.expr("IF(id = id_l, cluster_l, cluster_r) AS cluster_id"),
        upper_bound,
    )


def _contract(edges: DataFrame, merges: DataFrame, hubs: SkewedKeys) -> DataFrame:
    """Contract the graph by applying `merges`, summing the scores of parallel edges."""
    for side in "lr":
        cluster_sql = f"struct(coalesce(merged_into, id_{side}) AS id, coalesce(merged_size, copies_{side}) AS size)"
        edges = hubs.join(
            edges,
            merges.withColumnRenamed("cluster_id", f"id_{side}"),
            [f"id_{side}"],
            "left",
        )
        edges = edges.withColumn(side, F.expr(cluster_sql)).drop(
            "merged_into", "merged_size"
        )
    return (
        edges.filter("l.id <> r.id")
        .groupBy(F.least("l", "r").alias("low"), F.greatest("l", "r").alias("high"))
        .agg(F.sum("total").alias("total"))
        .select("low.id", "high.id", "low.size", "high.size", "total")
        .toDF(*_EDGE_COLUMNS)
    )


def _agglomerate(edges: pa.Table, min_score: int) -> pa.Table:
    """Cluster components or regions in memory and return the final label and size of each merged cluster.

    A self-loop marks a cluster with external neighbours, whose mean score is at most `total` divided by its size.
    """
    ids = pa.concat_arrays(
        edges["id_l"].chunks + edges["id_r"].cast(edges["id_l"].type).chunks
    )
    endpoints = dense_ranks(ids)
    copies = np.append(edges["copies_l"], edges["copies_r"]).astype(np.int64)
    id_positions = np.empty(endpoints.max() + 1, np.int64)
    id_positions[endpoints] = np.arange(len(endpoints))
    (low, high), sizes = np.sort(np.split(endpoints, 2), axis=0), copies[id_positions]
    order = np.unique(low * len(sizes) + high, return_index=True)[1]
    has_duplicate_ids = len(order) < len(low) or (sizes[endpoints] != copies).any()
    if has_duplicate_ids or sizes.max() > _EXACT_GROUP_SIZE:
        return _agglomerate_with_heap(edges, min_score)

    totals = edges["total"].cast(pa.int64()).to_numpy()
    external_bounds = np.zeros_like(sizes)
    external_bounds[low[low == high]] = totals[low == high] + 1
    order = order[low[order] != high[order]]
    labels = average_linkage_by_row(
        low[order], high[order], totals[order], sizes, min_score, external_bounds
    )
    final_sizes = np.bincount(labels, sizes).astype(np.int64)[labels]
    assignments = pa.table(
        [ids.take(id_positions), ids.take(id_positions[labels]), final_sizes],
        names=_MERGE_COLUMNS,
    )
    return assignments.filter(final_sizes > sizes)


def _agglomerate_with_heap(
    edges: pa.Table, min_score: int, holds_best_partners: bool = True
) -> pa.Table:
    """Run `_agglomerate` with a heap, for any cluster size. A merged cluster's nearest neighbour may be external."""
    sizes = {}
    totals = defaultdict(dict)
    heap = []
    merged_into = {}
    external_bounds = defaultdict(int)
    seen = set()
    deferred = set()

    def push_candidate(u, v) -> None:
        low, high = sorted((u, v))
        total = totals[low][high]
        pair_count = sizes[low] * sizes[high]
        if total >= min_score * pair_count:
            heapq.heappush(
                heap,
                (-((total << 192) // pair_count), low, high, sizes[low], sizes[high]),
            )

    for u, v, u_size, v_size, total in zip(
        *(edges[name].to_pylist() for name in _EDGE_COLUMNS)
    ):
        if u == v:
            external_bounds[u] = int(total) + 1
            continue
        sizes[u], sizes[v] = u_size, v_size
        totals[u][v] = totals[v][u] = int(total)
        push_candidate(u, v)
    while heap:
        _, low, high, low_size, high_size = heapq.heappop(heap)
        is_mutual_nearest = holds_best_partners and seen.isdisjoint((low, high))
        seen.update((low, high))
        if (sizes.get(low), sizes.get(high)) != (low_size, high_size):
            continue
        meets_bounds = totals[low][high] >= max(
            external_bounds[low] * high_size, external_bounds[high] * low_size
        )
        if (
            low in deferred
            or high in deferred
            or not (is_mutual_nearest or meets_bounds)
        ):
            deferred.update((low, high))
            continue
        merged_into[low] = merged_into[high] = low
        external_bounds[low] += external_bounds.pop(high)
        sizes[low] += sizes.pop(high)
        for neighbour, total in totals.pop(high).items():
            del totals[neighbour][high]
            if neighbour != low:
                totals[low][neighbour] = totals[neighbour][low] = (
                    totals[low].get(neighbour, 0) + total
                )
        for neighbour in totals[low]:
            push_candidate(low, neighbour)
    for label in sorted(merged_into):
        merged_into[label] = merged_into[merged_into[label]]
    id_arrays = [
        pa.array(list(values), edges["id_l"].type)
        for values in (merged_into.keys(), merged_into.values())
    ]
    final_sizes = pa.array([sizes[label] for label in merged_into.values()], pa.int64())
    return pa.table([*id_arrays, final_sizes], names=_MERGE_COLUMNS)
