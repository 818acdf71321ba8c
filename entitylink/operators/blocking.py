"""Candidate pair generation: only records that share a block are compared.

Each pair carries its records in the struct columns `l` and `r`. All rules or keys share one shuffle, and a pair
that occurs in several blocks is kept only in the first, which avoids a second shuffle to deduplicate. Inputs are read
more than once, so they should be materialized or cheap to recompute.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from entitylink.functions.columns import column, left, right
from entitylink.functions.scores import count_pairs_between, count_pairs_within
from entitylink.operators.copies import COPIES_COL
from entitylink.operators.ordering import with_position
from entitylink.operators.rule_blocks import per_block, with_rule_blocks
from entitylink.operators.rules import Rule
from entitylink.operators.skew import salted_block_join, lookup

BLOCK_KEYS = "_block_keys"
NEIGHBOURHOOD_RUN = 1_000


def generate_pairs_by_rules(
    first: DataFrame, key: str, rules: Sequence[Rule], second: DataFrame | None = None
) -> DataFrame:
    """Return the distinct pairs matching any rule, within `first` (smaller key on the left) or across both tables."""
    is_symmetric = second is None and all(rule.is_symmetric for rule in rules)
    sides = with_rule_blocks(first, rules, first if second is None else second)
    pairs = salted_block_join(
        *map(per_block, sides.values()), ["via", "block"], is_symmetric
    )
    if second is None:
        pairs = pairs.filter(_canonical_pair_condition(first, key))
    return pairs.filter(first_matching_rule(rules) == F.col("via")).select("l", "r")


def estimate_pair_count(records: DataFrame, rules: Sequence[Rule]) -> int:
    """Estimate from the block sizes how many pairs `generate_pairs_by_rules` has to evaluate."""
    sides = with_rule_blocks(records, rules, records)
    left_sizes, right_sizes = (
        per_block(sides[side]).groupBy("block").agg(F.count("*").alias(side))
        for side in "lr"
    )
    if all(rule.is_symmetric for rule in rules):
        return int(
            left_sizes.agg(F.sum(count_pairs_within(F.col("l")))).first()[0] or 0
        )
    return (
        int(
            left_sizes.join(right_sizes, "block")
            .agg(F.sum(count_pairs_between(F.col("l"), F.col("r"))))
            .first()[0]
            or 0
        )
        // 2
    )


def first_matching_rule(rules: Sequence[Rule]) -> Column:
    """Return the zero-based index of the first rule that matches a pair, or null if none does."""
    return F.expr(
        "CASE "
        + " ".join(f"WHEN {rule.sql} THEN {i}" for i, rule in enumerate(rules))
        + " END"
    )


def generate_pairs_by_block_key(
    first: DataFrame, key: str, second: DataFrame | None = None
) -> DataFrame:
    """Return the distinct pairs whose `BLOCK_KEYS` arrays overlap. The arrays must not contain duplicates."""

    def explode_block_keys(records: DataFrame, side: str) -> DataFrame:
        record = F.struct("*").dropFields(BLOCK_KEYS).alias(side)
        exploded = records.select(
            record, F.sort_array(BLOCK_KEYS).alias("keys")
        ).selectExpr("*", "posexplode(keys)")
        return exploded.selectExpr(
            side, "col AS block", f"slice(keys, 1, pos) AS earlier_{side}"
        )

    right_df = first if second is None else second
    pairs = salted_block_join(
        explode_block_keys(first, "l"),
        explode_block_keys(right_df, "r"),
        ["block"],
        mirrored=second is None,
    )
    if second is None:
        pairs = pairs.filter(_canonical_pair_condition(first, key))
    return pairs.filter("NOT arrays_overlap(earlier_l, earlier_r)").select("l", "r")


def join_records_to_pairs(
    ids: DataFrame, first: DataFrame, key: str, second: DataFrame | None = None
) -> DataFrame:
    """Join the records `l` and `r` onto `ids` by `id_l` and `id_r`. Rows with an unknown id are dropped."""
    pairs = ids
    for side, records in (("l", first), ("r", first if second is None else second)):
        records_by_id = records.select(
            column(key).alias(f"id_{side}"), F.struct("*").alias(side)
        )
        pairs = lookup(
            pairs,
            records_by_id,
            [f"id_{side}"],
            demand=ids.groupBy(f"id_{side}").count(),
        )
    return pairs


def sorted_neighbours(
    records: DataFrame, key: str, sort_column: str, window: int
) -> DataFrame:
    """Return pairs at most `window` positions apart in sort order, as `id_l` (the earlier), `id_r` and `distance`.

    The sorted rows are partitioned into short runs, each of which also includes the first rows of the next run.
    """
    sort_values = records.select(
        column(key).alias("id"), column(sort_column).alias("value")
    ).filter("value IS NOT NULL")
    run_length = max(NEIGHBOURHOOD_RUN, window)
    runs = with_position(sort_values, ["value", "id"], "place").selectExpr(
        "id",
        "place",
        f"explode(sequence(greatest(place - {window}, 0) DIV {run_length}, place DIV {run_length})) run",
    )
    following_ids = F.collect_list("id").over(
        Window.partitionBy("run").orderBy("place").rowsBetween(1, window)
    )
    return (
        runs.withColumn("following", following_ids)
        .filter(f"run = place DIV {run_length}")
        .selectExpr("id AS id_l", "posexplode(following) AS (offset, id_r)")
        .selectExpr("id_l", "id_r", "offset + 1 AS distance")
    )


def _canonical_pair_condition(records: DataFrame, key: str) -> Column:
    """Build a filter that keeps one ordering of each pair, plus self-pairs of deduplicated profiles with copies."""
    if COPIES_COL in records.columns:
        return (left(key) < right(key)) | (
            (left(key) == right(key)) & (left(COPIES_COL) > 1)
        )
    return left(key) < right(key)
