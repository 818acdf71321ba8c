"""Block key generation for blocking rules. Any two records that satisfy a rule share at least one of its blocks.

A block key is a hash, so candidate pairs must still be checked against the rule. The hash inputs follow Spark's
comparison semantics:
- Both operands of an equality are cast to the types in which Spark compares them.
- Collated strings are normalized to one canonical value per group of strings that Spark treats as equal.
- A numeric band buckets values, using the bound as the bucket width. A left record is assigned to its own bucket, and
  a right record also to the two adjacent ones.
- An edit distance bound splits large blocks. A left record is keyed by its own string, and a right record by every
  string within the bound, as found by an exact edit distance join on the distinct strings in those blocks.
"""

import math
from collections import defaultdict
from collections.abc import Sequence
from itertools import chain, product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from entitylink.operators.edit_join import edit_join
from entitylink.operators.rules import NumericBand, EditDistanceBound, Rule
from entitylink.operators.skew import salted_block_join, lookup
from entitylink.runtime import materialize, stored, union_all

# Each band triples a right record's block count. Any further bands in a rule are only applied as filters.
MAX_BANDS = 2
# Up to this many candidate pairs per record, filtering on a rule's edit distance bound is cheaper than indexing it.
MAX_CHECKED_PAIRS_PER_RECORD = 100
# Non-integer buckets are widened by this factor to absorb rounding error up to the maximum positive or negative index.
_CELL_MARGIN = 1.001
_MAX_CELL_INDEX = 2.0**40

RecordsBySide = dict[str, DataFrame]
EqualityKeys = dict[tuple[str, str], dict[str, Column]]


def with_rule_blocks(
    first: DataFrame, rules: Sequence[Rule], second: DataFrame, lasting: bool = False
) -> RecordsBySide:
    """Return each side's records as an `l` or `r` struct, with a `blocks` array of rule index `via` and hash `block`.

    With `lasting`, block keys depend only on the record, so they can be persisted. They ignore collated strings and
    edit distance bounds, which makes the blocks larger. Otherwise, a record's blocks may span multiple rows.
    """
    sides = {
        "l": first.selectExpr("struct(*) AS l"),
        "r": second.selectExpr("struct(*) AS r"),
    }
    null_structs = [
        F.lit(None).cast(df.schema[side].dataType).alias(side)
        for side, df in sides.items()
    ]
    empty_pairs = first.sparkSession.range(0).select(*null_structs)
    keys, collated_equalities = _resolve_key_types(empty_pairs, rules)
    for index, equality in enumerate(collated_equalities):
        if not lasting:
            sides = _normalize_collated_values(
                sides, keys[equality], f"_spelling_{index}"
            )
        canonical_value = F.lit("") if lasting else F.col(f"_spelling_{index}")
        keys[equality] = {
            side: F.when(value.isNotNull(), canonical_value)
            for side, value in keys[equality].items()
        }

    def assign_blocks(df: DataFrame, side: str) -> DataFrame:
        block_structs = []
        for rule_index, rule in enumerate(rules):
            values = [keys[equality][side] for equality in rule.equalities]
            for buckets in product(
                *[
                    _band_cells(empty_pairs, band, side)
                    for band in rule.bands[:MAX_BANDS]
                ]
            ):
                is_eligible = F.expr(
                    Rule(conditions=tuple(rule.conditions_on(side))).sql
                )
                for value in (*values, *buckets):
                    is_eligible &= value.isNotNull()
                block = F.when(
                    is_eligible, F.xxhash64(F.lit(rule_index), *values, *buckets)
                )
                block_structs.append(
                    F.struct(F.lit(rule_index).alias("via"), block.alias("block"))
                )
        return df.select(side, F.array(*block_structs).alias("blocks"))

    blocked = {side: assign_blocks(df, side) for side, df in sides.items()}
    return blocked if lasting else _split_blocks_by_edit_distance(blocked, rules)


def per_block(records: DataFrame) -> DataFrame:
    """Explode `blocks` into `via` and `block` columns, with one row per record and non-null block."""
    return (
        records.select("*", F.inline("blocks"))
        .drop("blocks")
        .filter("block IS NOT NULL")
    )


def _resolve_key_types(
    empty_pairs: DataFrame, rules: Sequence[Rule]
) -> tuple[EqualityKeys, list[tuple[str, str]]]:
    """Return each equality's operands cast to the types Spark's analyser resolves, and the collated equalities."""
    ansi_enabled = (
        empty_pairs.sparkSession.conf.get("spark.sql.ansi.enabled").lower() == "true"
    )
    cast_fn = "try_cast" if ansi_enabled else "cast"
    keys = {}
    collated_equalities = []
    for equality in dict.fromkeys(eq for rule in rules for eq in rule.equalities):
        analysed_plan = (
            empty_pairs.selectExpr(Rule((equality,)).sql)
            ._jdf.queryExecution()
            .analyzed()
        )
        comparison = analysed_plan.expressions().head().child()
        types = [
            operand.dataType().asNullable().sql()
            for operand in (comparison.left(), comparison.right())
        ]
        keys[equality] = {
            side: F.expr(f"{cast_fn}({expr} AS {dtype})")
            for side, expr, dtype in zip("lr", equality, types)
        }
        if "STRING COLLATE" in types[0]:
            collated_equalities.append(equality)
    return keys, collated_equalities


def _normalize_collated_values(
    sides: RecordsBySide, values: dict[str, Column], name: str
) -> RecordsBySide:
    """Add column `name` with one canonical form for collation-equal values. Only distinct raw values are grouped."""
    encoded = {
        side: sides[side].withColumn(
            "own", F.to_json(F.array(values[side])).cast("binary")
        )
        for side in "lr"
    }
    combined = union_all(
        df.select("own", values[side].alias("value")) for side, df in encoded.items()
    )
    value_counts = combined.groupBy("own").agg(
        F.first("value").alias("value"), F.count("*").alias("count")
    )
    mapping = materialize(
        value_counts.select(
            "own", "count", F.min("own").over(Window.partitionBy("value")).alias(name)
        )
    )
    return {
        side: lookup(df, mapping.drop("count"), ["own"], demand=mapping)
        for side, df in encoded.items()
    }


def _split_blocks_by_edit_distance(
    blocked: RecordsBySide, rules: Sequence[Rule]
) -> RecordsBySide:
    """Split large blocks by edit distance for rules that would otherwise yield too many pairs. Keep small ones intact."""
    if not (
        edit_rule_indices := [
            index for index, rule in enumerate(rules) if rule.edit_bound
        ]
    ):
        return blocked
    exploded = {side: per_block(df) for side, df in blocked.items()}
    rules_by_bound = defaultdict(list)
    combined = union_all(
        df.select("via", "block", F.lit(side).alias("side"))
        for side, df in exploded.items()
    )
    counts = [F.count_if(F.col("side") == side).alias(side) for side in "lr"]
    sizes = stored(
        combined.filter(F.col("via").isin(edit_rule_indices))
        .groupBy("via", "block")
        .agg(*counts)
    )
    for rule_index, pairs_per_record in sorted(
        sizes.groupBy("via").agg(F.expr("sum(double(l) * r) / sum(l + r)")).collect()
    ):
        if pairs_per_record > MAX_CHECKED_PAIRS_PER_RECORD:
            rules_by_bound[rules[rule_index].edit_bound].append(rule_index)
    if not rules_by_bound:
        return blocked

    # Each large block has hundreds of records, so there are few enough of them to broadcast.
    is_large = F.expr("double(l) * r / (l + r)") > MAX_CHECKED_PAIRS_PER_RECORD
    large_blocks = F.broadcast(
        sizes.filter(
            is_large & F.col("via").isin(*chain(*rules_by_bound.values()))
        ).select("via", "block")
    )
    parts = [
        {
            side: df.join(large_blocks, large_blocks.columns, "anti")
            for side, df in exploded.items()
        }
    ]
    for bound, rule_indices in rules_by_bound.items():
        to_split = large_blocks.filter(F.col("via").isin(rule_indices))
        neighbours = _with_edit_neighbours(
            {
                side: df.join(to_split, large_blocks.columns, "semi")
                for side, df in exploded.items()
            },
            bound,
        )
        block = F.when(F.col("near").isNotNull(), F.xxhash64("block", "near"))
        parts.append(
            {side: df.withColumn("block", block) for side, df in neighbours.items()}
        )
    blocks_expr = "array(struct(via, block)) AS blocks"
    return {
        side: union_all(part[side].selectExpr(side, blocks_expr) for part in parts)
        for side in "lr"
    }


def _with_edit_neighbours(
    sides: RecordsBySide, bound: EditDistanceBound
) -> RecordsBySide:
    """Add `near`: a left record's own string, or for a right record, one row per left string within the bound."""
    texts = {
        side: F.expr(expr).cast("string")
        for side, expr in zip("lr", (bound.left, bound.right))
    }
    combined = union_all(
        sides[side].select(texts[side].alias("value"), F.lit(side == "l").alias("left"))
        for side in "lr"
    )
    values = stored(
        combined.filter("value IS NOT NULL")
        .groupBy("value")
        .agg(F.max("left").alias("is_left"))
    )
    symmetric_pairs_expr = (
        "stack(2, value_l, value_r, value_r, value_l) AS (value, near)"
    )
    left_values = values.filter("is_left").selectExpr("value", "value AS near")
    similar_pairs = (
        edit_join(values, bound.edits)
        .selectExpr(symmetric_pairs_expr)
        .join(left_values, "near", "semi")
    )
    right_records = (
        sides["r"].withColumn("value", texts["r"]).filter("value IS NOT NULL")
    )
    neighbours = stored(similar_pairs.unionByName(left_values))
    return {
        "l": sides["l"].withColumn("near", texts["l"]),
        "r": salted_block_join(right_records, neighbours, ["value"]),
    }


def _band_cells(empty_pairs: DataFrame, band: NumericBand, side: str) -> list[Column]:
    value = band.left if side == "l" else band.right
    if isinstance(
        empty_pairs.selectExpr(f"({band.left}) - ({band.right})").schema[0].dataType,
        IntegralType,
    ):
        bucket = f"try_cast({value} AS bigint) DIV {max(math.ceil(band.bound), 1)}"
    else:
        scaled = f"try_cast({value} AS double) / {float(band.bound) * _CELL_MARGIN or 1.0!r}D"
        bucket = (
            f"floor(greatest(least({scaled}, {_MAX_CELL_INDEX}D), -{_MAX_CELL_INDEX}D))"
        )
        bucket = f"IF(({value}) IS NULL, NULL, {bucket})"
    return [
        F.expr(f"try_add({bucket}, {offset})")
        for offset in ((0,) if side == "l" else (-1, 0, 1))
    ]
