"""Run a sequential algorithm on each connected component that is small enough to fit in a single task."""

import math
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from entitylink.runtime import parallelism, repartition_fixed, stored

COMPONENT_COL = "_component"
MAX_COMPONENT_EDGES = 500_000
EDGES_PER_BATCH = 20_000


def solve_small_components(
    edges: DataFrame,
    solve_fn: Callable[[pa.Table], pa.Table],
    schema: StructType,
    max_edges: float,
) -> tuple[DataFrame, DataFrame | None]:
    """Apply `solve_fn` to components with at most `max_edges` edges; return its output and the remaining edges.

    `COMPONENT_COL` holds the component id of each edge. `solve_fn` receives many complete components at a time, which
    avoids a Python call per small component. The second result is None if no component exceeds the limit.
    """
    edges = stored(edges)
    component_sizes = edges.groupBy(COMPONENT_COL).count()
    total_edges, max_size = component_sizes.agg(F.sum("count"), F.max("count")).first()
    small_edges, oversized_edges = edges, None
    if (max_size or 0) > max_edges:
        # Safe to broadcast: there is at most one oversized component per `max_edges` edges.
        oversized_ids = F.broadcast(
            stored(component_sizes.filter(F.col("count") > max_edges))
        )
        small_edges, oversized_edges = (
            edges.join(oversized_ids, COMPONENT_COL, how) for how in ("anti", "semi")
        )
    num_batches = max(
        math.ceil((total_edges or 0) / EDGES_PER_BATCH),
        4 * parallelism(edges.sparkSession),
    )
    batched_edges = small_edges.withColumn(
        "_batch", F.pmod(F.xxhash64(COMPONENT_COL), F.lit(num_batches))
    )
    return (
        repartition_fixed(batched_edges, "_batch")
        .groupBy("_batch")
        .applyInArrow(solve_fn, schema),
        oversized_edges,
    )
