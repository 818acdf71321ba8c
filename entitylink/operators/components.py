"""Connected components of the graph whose edges are matching pairs.

Each task contracts its edges into stars, which resolves most components in one pass because the pairs of a block are
co-located. Records that appear in several tasks create bridge edges between their stars, and this much smaller graph
is solved recursively. Recursive passes choose star centres at random, so even a long chain shrinks by a constant
factor per pass. A task holds at most `task_edges` edges in memory, and a high-degree node adds one row per such chunk.
"""

from collections.abc import Iterable, Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from entitylink.functions.columns import quoted
from entitylink.operators.skew import lookup
from entitylink.runtime import materialize

MAX_EDGES_PER_TASK = 500_000


def connected_components(
    edges: DataFrame, task_edges: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Return each `id` found in `id_l` or `id_r`, with the smallest id in its component as `cluster_id`."""
    return _label_components(edges, task_edges, depth=0)


def components_by_level(
    edges: DataFrame, level_conditions: Mapping[str, Column]
) -> DataFrame:
    """Compute connected components under several edge conditions in one run.

    Returns `id` and one cluster column per level, which is null if the node has no edge at that level.
    """
    level_indices = [
        F.when(condition, i) for i, condition in enumerate(level_conditions.values())
    ]
    layered_edges = (
        edges.select("id_l", "id_r", F.explode(F.array(*level_indices)).alias("level"))
        .filter("level IS NOT NULL")
        .selectExpr(
            "struct(level, id_l AS id) AS id_l", "struct(level, id_r AS id) AS id_r"
        )
    )
    cluster_exprs = [
        f"min(IF(id.level = {i}, cluster_id.id, NULL)) AS {quoted(name)}"
        for i, name in enumerate(level_conditions)
    ]
    return (
        connected_components(layered_edges)
        .groupBy(F.expr("id.id AS id"))
        .agg(*map(F.expr, cluster_exprs))
    )


def _label_components(edges: DataFrame, task_edges: int, depth: int) -> DataFrame:
    """Label each node with its component: the smallest node id at depth 0, or an arbitrary one in recursive calls."""
    priority_window = (
        Window.partitionBy("id")
        .orderBy("priority", "centre")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    window_cols = {
        "parent": F.first("centre").over(priority_window),
        "is_first": F.row_number().over(priority_window) == 1,
    }
    stars = materialize(
        _contract_to_stars(edges, task_edges, seed=depth)
        .withColumns(window_cols)
        .drop("priority")
    )
    parents = stars.filter("is_first").select("id", "parent")
    bridges = stars.filter("centre <> parent").selectExpr(
        "centre AS id_l", "parent AS id_r"
    )

    bridge_count = bridges.count()
    if bridge_count == 0:
        return parents.withColumnRenamed("parent", "cluster_id")
    if bridge_count <= task_edges:
        parent_labels = _contract_to_stars(
            bridges.repartition(1), task_edges
        ).selectExpr("id AS parent", "centre AS cluster_id")
        labelled = parents.join(F.broadcast(parent_labels), "parent", "left")
    else:
        parent_labels = materialize(
            _label_components(bridges.distinct(), task_edges, depth + 1)
        )
        if depth == 0:
            parent_labels = _relabel_by_min_id(parent_labels)
        labelled = lookup(
            parents, parent_labels.withColumnRenamed("id", "parent"), ["parent"], "left"
        )
    return labelled.selectExpr("id", "coalesce(cluster_id, parent) AS cluster_id")


def _relabel_by_min_id(labels: DataFrame) -> DataFrame:
    min_ids = labels.groupBy("cluster_id").agg(F.min("id").alias("smallest"))
    return lookup(labels, min_ids, ["cluster_id"]).selectExpr(
        "id", "smallest AS cluster_id"
    )


def _contract_to_stars(edges: DataFrame, task_edges: int, seed: int = 0) -> DataFrame:
    """Map each node to its component's centre within each edge chunk: the smallest node, or a random one if seeded."""
    priorities = [
        F.xxhash64(side, F.lit(seed)) if seed else F.lit(0) for side in ("id_l", "id_r")
    ]
    prioritised_edges = edges.select(
        "id_l",
        "id_r",
        priorities[0].alias("priority_l"),
        priorities[1].alias("priority_r"),
    )
    schema = prioritised_edges.selectExpr(
        "id_l AS id", "id_l AS centre", "priority_l AS priority"
    ).schema
    return prioritised_edges.mapInArrow(
        partial(_merge_chunks, task_edges=task_edges), schema
    )


def _merge_chunks(
    batches: Iterable[pa.RecordBatch], task_edges: int
) -> Iterator[pa.RecordBatch]:
    for chunk in _iter_chunks(batches, task_edges):
        endpoints = pa.concat_arrays(
            chunk["id_l"].chunks + chunk["id_r"].cast(chunk["id_l"].type).chunks
        )
        priorities = pa.concat_arrays(
            chunk["priority_l"].chunks + chunk["priority_r"].chunks
        )
        node_ranks = dense_ranks(
            pa.StructArray.from_arrays([priorities, endpoints], ["priority", "id"])
        )
        node_positions = np.empty(node_ranks.max() + 1, dtype=np.int64)
        node_positions[node_ranks] = np.arange(len(node_ranks))
        centre_positions = node_positions[
            find_component_roots(*np.split(node_ranks, 2), len(node_positions))
        ]
        columns = [
            endpoints.take(node_positions),
            endpoints.take(centre_positions),
            priorities.take(centre_positions),
        ]
        yield pa.record_batch(columns, names=["id", "centre", "priority"])


def _iter_chunks(
    batches: Iterable[pa.RecordBatch], chunk_size: int
) -> Iterator[pa.Table]:
    buffer, num_buffered = [], 0
    for batch in batches:
        buffer.append(batch)
        num_buffered += batch.num_rows
        while num_buffered >= chunk_size:
            table = pa.Table.from_batches(buffer)
            yield table.slice(0, chunk_size)
            buffer = table.slice(chunk_size).to_batches()
            num_buffered = num_buffered - chunk_size
    if num_buffered:
        yield pa.Table.from_batches(buffer)


def dense_ranks(values: pa.Array) -> np.ndarray:
    """Return zero-based dense ranks in Spark's sort order. Structs are compared field by field."""
    if pa.types.is_struct(values.type):
        ranks = np.zeros(len(values), dtype=np.int64)
        for field in values.flatten():
            ranks = np.unique(
                ranks * len(values) + dense_ranks(field), return_inverse=True
            )[1]
        return ranks
    return pc.rank(values, tiebreaker="dense").to_numpy().astype(np.int64) - 1


def find_component_roots(
    src: np.ndarray, dst: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Run vectorised union-find: repeatedly link each root to its smallest neighbouring root and compress paths."""
    roots = np.arange(num_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(roots, compressed := roots[roots]):
            roots = compressed
        is_unmerged = roots[src] != roots[dst]
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
    return roots
