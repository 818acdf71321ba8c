"""Apply cardinality constraints to scored links (`id_l`, `id_r`, `score`) between two sources. Smaller ids win ties."""

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from entitylink.operators.component_tasks import (
    COMPONENT_COL,
    MAX_COMPONENT_EDGES,
    solve_small_components,
)
from entitylink.operators.components import connected_components
from entitylink.operators.copies import DeduplicatedRecords
from entitylink.operators.ordering import top_per_group, with_group_position
from entitylink.operators.skew import lookup
from entitylink.runtime import materialize, stored, union_all

MANY_TO_MANY, MANY_TO_ONE, ONE_TO_ONE = CONSTRAINTS = (
    "many-to-many",
    "many-to-one",
    "one-to-one",
)
_LINK_COLUMNS = ["id_l", "id_r", "score"]


def apply_link_constraint(links: DataFrame, constraint: str) -> DataFrame:
    """Filter links to satisfy `constraint`, which must be one of `CONSTRAINTS`."""
    if constraint not in CONSTRAINTS:
        raise ValueError(
            f"Unknown constraint {constraint!r}; choose from {', '.join(CONSTRAINTS)}."
        )
    if constraint == ONE_TO_ONE:
        return one_to_one(links)
    return (top_links_per_record(links) if constraint == MANY_TO_ONE else links).select(
        *_LINK_COLUMNS
    )


def top_links_per_record(links: DataFrame, count: int = 1) -> DataFrame:
    """Return the `count` highest-scoring links for each left record, with a 1-based `match_rank`."""
    return top_per_group(
        links, ["id_l"], [F.desc("score"), "id_r"], count, "match_rank"
    )


def one_to_one(links: DataFrame, max_edges: int = MAX_COMPONENT_EDGES) -> DataFrame:
    """Compute a greedy one-to-one matching, taking links in descending score order and using each record at most once.

    Links conflict only within a connected component, so small components are solved in parallel tasks. Large ones are
    reduced iteratively: their top-ranked links can be resolved independently of lower-ranked ones, and a link that is
    the best for both of its records is always selected, whatever its rank. Removing the matched records then splits
    the remaining links into smaller components.
    """
    results = []
    remaining = materialize(links.select(*_LINK_COLUMNS))
    schema = remaining.schema
    while True:
        small_matches, large_components = solve_small_components(
            _with_component_id(remaining), _assign_greedily, schema, max_edges
        )
        results.append(small_matches)
        if large_components is None:
            return union_all(results)
        ranked = with_group_position(
            large_components, COMPONENT_COL, [F.desc("score"), "id_l", "id_r"], "place"
        )
        top_matches, _ = solve_small_components(
            ranked.filter(F.col("place") < max_edges),
            _assign_greedily,
            schema,
            max_edges,
        )
        large_matches = materialize(
            top_matches.unionByName(_mutual_best_links(large_components)).distinct()
        )
        results.append(large_matches)
        remaining = large_components
        for id_col in ("id_l", "id_r"):
            remaining = stored(
                lookup(
                    remaining, large_matches.select(id_col), [id_col], "left_anti"
                ).select(*_LINK_COLUMNS)
            )


def expand_one_to_one_candidates(
    profile_links: DataFrame, first: DeduplicatedRecords, second: DeduplicatedRecords
) -> DataFrame:
    """Expand links between deduplicated profiles into the record-level links that `one_to_one` could select.

    Duplicates are matched in id order, so the i-th left duplicate can match the j-th right duplicate only if i - j is
    accounted for by duplicates matched to other candidates with an equal or higher score. Two large groups of
    duplicates therefore produce a narrow band of links rather than their full cross product.
    """
    links = materialize(profile_links)
    for side, other_side in ("lr", "rl"):
        tie_keys = [f"id_{side}", "score"]
        other_copies = F.col(f"copies_{other_side}")
        cumulative_copies = (
            F.sum("tied")
            .over(Window.partitionBy(f"id_{side}").orderBy(F.desc("score")))
            .alias("as_good")
        )
        totals = (
            links.groupBy(*tie_keys)
            .agg(F.sum(other_copies).alias("tied"))
            .select(*tie_keys, cumulative_copies)
        )
        links = (
            lookup(links, totals, tie_keys)
            .withColumn(f"rivals_{side}", F.col("as_good") - other_copies)
            .drop("as_good")
        )
        links = stored(links)
    left_records = _number_profile_copies(first, links, "l")
    right_records = _number_profile_copies(second, links, "r")
    return (
        lookup(left_records, links, ["id_l"])
        .selectExpr(
            "*",
            "greatest(copy_l - rivals_l, 0) AS low",
            "least(copy_l + rivals_r, copies_r - 1) AS high",
        )
        .filter("low <= high")
        .withColumn("copy_r", F.explode(F.sequence("low", "high")))
        .join(right_records, ["id_r", "copy_r"])
        .selectExpr("record_l AS id_l", "record_r AS id_r", "score")
    )


def _number_profile_copies(
    deduplicated: DeduplicatedRecords, links: DataFrame, side: str
) -> DataFrame:
    """Expand the profiles on one side of the links into their records, numbered from 0 within each profile."""
    linked_profiles = links.selectExpr(f"id_{side} AS id", f"id_{side}").distinct()
    records = materialize(
        deduplicated.unfold(linked_profiles).withColumnRenamed("id", f"record_{side}")
    )
    return materialize(
        with_group_position(records, f"id_{side}", [f"record_{side}"], f"copy_{side}")
    )


def _with_component_id(links: DataFrame) -> DataFrame:
    """Add each link's connected component id.

    Ids from both sources are hashed into one id space. A collision only merges two components, which is harmless.
    """
    node_l = F.xxhash64(F.lit("l"), "id_l")
    node_r = F.xxhash64(F.lit("r"), "id_r")
    components = connected_components(
        links.select(node_l.alias("id_l"), node_r.alias("id_r"))
    )
    return lookup(
        links.withColumn("node", node_l),
        components.toDF("node", COMPONENT_COL),
        ["node"],
    ).drop("node")


def _mutual_best_links(links: DataFrame) -> DataFrame:
    best_per_right = top_per_group(links, ["id_r"], [F.desc("score"), "id_l"], 1)
    return (
        top_links_per_record(links)
        .select(*_LINK_COLUMNS)
        .intersect(best_per_right.select(*_LINK_COLUMNS))
    )


def _assign_greedily(links: pa.Table) -> pa.Table:
    sorted_links = links.select(_LINK_COLUMNS).sort_by(
        [("score", "descending"), ("id_l", "ascending"), ("id_r", "ascending")]
    )
    matched_l, matched_r, keep_mask = set(), set(), []
    for id_l, id_r in zip(
        sorted_links["id_l"].to_pylist(), sorted_links["id_r"].to_pylist()
    ):
        keep_mask.append(id_l not in matched_l and id_r not in matched_r)
        if keep_mask[-1]:
            matched_l.add(id_l)
            matched_r.add(id_r)
    return sorted_links.filter(pa.array(keep_mask, pa.bool_()))
