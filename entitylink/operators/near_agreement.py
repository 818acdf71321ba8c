"""Count and generate record pairs that match approximately, but not exactly, on columns compared by similarity.

Every other pair falls in the lowest or highest comparison level, which an equality check can distinguish. A model can
therefore be fitted on all pairs of a table from exact-match counts, adjusted by the corrections computed here.

Two similar values form a *value pair*, identified by `_couple`. Each record is replicated once per value pair that
contains its value, so each value pair is a two-sided block whose record pairs can be counted from group sizes. Value
pairs from several columns form a composite block, and inclusion-exclusion over the column subsets ensures that every
record pair is corrected exactly once.
"""

from collections.abc import Iterator, Sequence
from itertools import chain, combinations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from entitylink.functions.columns import column, left, right
from entitylink.operators.blocking import generate_pairs_by_rules
from entitylink.operators.comparisons import Comparison, similarity_level
from entitylink.operators.jaro_winkler_join import jaro_winkler_join
from entitylink.operators.pair_counts import count_agreements
from entitylink.operators.rules import Rule
from entitylink.operators.skew import salted_block_join
from entitylink.runtime import map_concurrently, stored

# Below this similarity, so many unrelated strings match that enumerating them costs more than comparing them directly.
MIN_CUTOFF = 0.8
# Each combination of comparison levels across these columns requires a separate count.
MAX_GRADED_COLUMNS = 3
_SAME_COUPLES_RULE = Rule.on("_couples")

Levels = dict[Comparison, int]


class NearAgreement:
    """Finds approximate matches within `records`, or between the records that satisfy `is_left` and the rest."""

    def __init__(
        self,
        records: DataFrame,
        comparisons: Sequence[Comparison],
        is_left: Column | None = None,
    ):
        self._spark = records.sparkSession
        self._comparisons = tuple(comparisons)
        self._is_left = is_left

        def build_blocks(comparison: Comparison) -> tuple[DataFrame, DataFrame]:
            endpoints = self._couple_ends(records, comparison)
            return endpoints, self._in_couples(records, comparison, endpoints)

        blocks = dict(
            zip(comparisons, map_concurrently(self._spark, build_blocks, comparisons))
        )
        self._ends = {comp: endpoints for comp, (endpoints, _) in blocks.items()}
        self._members = {(comp,): members for comp, (_, members) in blocks.items()}

    def corrections(
        self, columns: Sequence[str]
    ) -> Iterator[tuple[Levels, dict[str, int], int]]:
        """Yield additive corrections for pair counts that treat similar values as different.

        Each correction holds the comparison levels, the states of the other `columns` (see `count_agreements`) and a
        count delta, which may be negative. A column with neither a level nor a state has differing values.
        """
        for *prefix, last in (
            subset for subset in _iter_subsets(self._comparisons) if len(subset) > 1
        ):
            self._members[*prefix, last] = self._in_couples(
                self._members[tuple(prefix)], last, self._ends[last]
            )

        def count_at_levels(levels: Levels) -> list[tuple[dict[str, int], int]]:
            members = self._members[tuple(levels)].filter(
                F.col("_levels") == F.lit(list(levels.values()))
            )
            other_columns = [
                name for name in columns if all(name != comp.column for comp in levels)
            ]
            return count_agreements(
                members, other_columns, [_SAME_COUPLES_RULE], F.col("_is_first")
            )

        level_combos = [
            dict(zip(subset, levels))
            for subset in self._members
            for levels in product(*[range(1, comp.levels) for comp in subset])
        ]
        for levels, counts in zip(
            level_combos, map_concurrently(self._spark, count_at_levels, level_combos)
        ):
            for subset, (states, count) in product(_iter_subsets(list(levels)), counts):
                yield {comp: levels[comp] for comp in subset}, states, (-1) ** (
                    len(levels) - len(subset)
                ) * count

    def pairs(
        self, comparison: Comparison, key: str, rules: Sequence[Rule]
    ) -> DataFrame:
        """Return the pairs that match approximately on one column and satisfy any rule.

        The rule set as a whole must be symmetric in the left and right records.
        """
        left_df, right_df = (
            self._members[(comparison,)].filter(side)
            for side in ("_is_first", "NOT _is_first")
        )
        pairs = generate_pairs_by_rules(
            left_df, key, [_SAME_COUPLES_RULE & rule for rule in rules], right_df
        )
        if self._is_left is not None:
            return pairs
        flagged_pairs = pairs.withColumn("in_order", left(key) < right(key))
        return flagged_pairs.selectExpr(
            "IF(in_order, l, r) AS l", "IF(in_order, r, l) AS r"
        )

    def _couple_ends(self, records: DataFrame, comparison: Comparison) -> DataFrame:
        """Return two rows per value pair, one for each `_value`, with its `_level`. `_leads` marks the left value."""
        sides = (
            [records]
            if self._is_left is None
            else [records.filter(self._is_left), records.filter(~self._is_left)]
        )
        value = column(comparison.column).cast("string").alias("value")
        values, *other_values = (
            stored(side.select(value).distinct()) for side in sides
        )
        matches = jaro_winkler_join(values, comparison.cutoffs[0], *other_values)
        level = similarity_level(F.col("similarity"), comparison.cutoffs)
        return stored(
            matches.withColumns(
                {"_couple": F.monotonically_increasing_id(), "_level": level}
            )
        ).selectExpr(
            "_couple",
            "_level",
            "stack(2, value_l, true, value_r, false) AS (_value, _leads)",
        )

    def _in_couples(
        self, df: DataFrame, comparison: Comparison, endpoints: DataFrame
    ) -> DataFrame:
        """Join each row to its value pairs for one more column, appending to `_couples` and `_levels`.

        The first column assigns the row to a side. For each later column, the block key also encodes which side holds
        the left value.
        """
        keyed_df = df.withColumn(
            "_value", column(comparison.column).cast("string")
        ).filter("_value IS NOT NULL")
        members = salted_block_join(keyed_df, endpoints, ["_value"])
        if self._is_left is not None:
            members = members.filter(F.col("_leads") == self._is_left)
        if "_couples" in df.columns:
            block_key_sql = "_couples || array(_couple, IF(_leads = _is_first, 1, 0))"
            exprs = {"_couples": block_key_sql, "_levels": "_levels || array(_level)"}
        else:
            exprs = {
                "_couples": "array(_couple)",
                "_levels": "array(_level)",
                "_is_first": "_leads",
            }
        return stored(
            members.withColumns(
                {name: F.expr(sql) for name, sql in exprs.items()}
            ).drop(*endpoints.columns)
        )


def _iter_subsets(items: Sequence[Comparison]) -> Iterator[tuple[Comparison, ...]]:
    """Iterate over all subsets of `items` in order of increasing size."""
    return chain.from_iterable(
        combinations(items, size) for size in range(len(items) + 1)
    )
