"""Build a suffix array by distributed prefix doubling and find each suffix's longest earlier match, in pure Spark SQL.

A suffix starts at `at`, a struct of document `key` and `line`, and ends before line `end`. Each round doubles the
length of the prefix used for sorting (Manber and Myers 1993). A suffix's `rank` is the number of suffixes known to be
smaller, so suffixes with equal prefixes share the suffix array interval from `rank` to `rank + count`. Once a suffix is
the only one in its interval, or has been compared in full, its rank is final and it is not sorted again (Dementiev et
al. 2008).

The rank tables are then used to descend the tree of common-prefix intervals, halving the step size each time
(Apostolico et al. 1988): each interval is partitioned by the rank of the symbols after its common prefix, and all but
the earliest suffix of each partition move to that child interval.

Each step uses window functions when all intervals are small. Otherwise, to handle skew, it aggregates the intervals
first and attaches the results with a salted join.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from entitylink.operators.ordering import with_running_totals
from entitylink.operators.skew import lookup
from entitylink.runtime import stored

MAX_WINDOW_ROWS = 200_000
_SUFFIX_COLUMNS = ["at", "end", "rank", "count"]


class RankTable(NamedTuple):
    """Suffixes ranked by their first `depth` symbols. `widest` is the size of the largest interval still `tied`.

    Sequences with no suffix tied in the previous table (`was_tied`) are omitted.
    """

    depth: int
    suffixes: DataFrame
    widest: int


def build_rank_tables(suffixes: DataFrame) -> list[RankTable]:
    """Build rank tables for depths 1, 2, 4, ... until all ranks are final, given suffixes ranked by first symbol."""
    tables = [
        _make_rank_table(
            suffixes.select(*_SUFFIX_COLUMNS, F.lit(True).alias("was_tied")), 1
        )
    ]
    while tables[-1].widest:
        tables.append(
            _make_rank_table(_double_prefix_length(tables[-1]), 2 * tables[-1].depth)
        )
    return tables


def find_earlier_matches(tables: Sequence[RankTable]) -> DataFrame:
    """Find the longest earlier match of each suffix that shares a prefix with an earlier one.

    Returns the suffix position `at`, the match `length`, and the position of the match's first occurrence, `source`.
    """
    matches = (
        tables[0].suffixes.selectExpr("at", "0 AS length", "at AS source").limit(0)
    )
    for table, next_table in reversed(list(zip(tables, tables[1:]))):
        resolved = next_table.suffixes.filter("was_tied AND NOT tied").selectExpr(
            "at", "0 AS length", "at AS source"
        )
        matches = stored(_extend_matches(matches.unionByName(resolved), table))
    return matches.filter("length > 0")


def _make_rank_table(suffixes: DataFrame, depth: int) -> RankTable:
    suffixes = stored(
        suffixes.withColumn("tied", F.expr(f"count > 1 AND end - at.line >= {depth}"))
    )
    return RankTable(
        depth, suffixes, suffixes.filter("tied").agg(F.max("count")).first()[0] or 0
    )


def _double_prefix_length(table: RankTable) -> DataFrame:
    sequence_window = Window.partitionBy("at.key", "end").orderBy("at.line")
    full_window = sequence_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    columns = {
        "ahead": F.lead("rank", table.depth, -1).over(sequence_window),
        "needed": F.max("tied").over(full_window),
    }
    rank_pairs = (
        table.suffixes.withColumns(columns)
        .filter("needed")
        .withColumn("was_tied", F.col("tied"))
    )
    rerank = (
        _rerank_with_window
        if table.widest <= MAX_WINDOW_ROWS
        else _rerank_with_prefix_sums
    )
    dfs = rerank(rank_pairs.filter("tied")), rank_pairs.filter("NOT tied")
    return DataFrame.union(*[df.select(*_SUFFIX_COLUMNS, "was_tied") for df in dfs])


def _rerank_with_window(tied: DataFrame) -> DataFrame:
    """Rerank the suffixes in each interval by their lookahead rank, `ahead`, using window functions."""
    window = Window.partitionBy("rank").orderBy("ahead")
    peer_window = window.rangeBetween(Window.currentRow, Window.currentRow)
    return tied.withColumns(
        {
            "rank": F.col("rank") + F.rank().over(window) - 1,
            "count": F.count("*").over(peer_window),
        }
    )


def _rerank_with_prefix_sums(tied: DataFrame) -> DataFrame:
    """Rerank like `_rerank_with_window`, but with prefix sums so that intervals can be any size."""
    tied = stored(tied.drop("count"))
    group_keys = ["rank", "ahead"]
    groups = stored(
        with_running_totals(
            tied.groupBy(*group_keys).count(), group_keys, {"through": F.col("count")}
        )
    )
    interval_starts = groups.groupBy("rank").agg(
        F.expr("min(through - count) AS start")
    )
    joined = lookup(
        tied, lookup(groups, interval_starts, ["rank"]), group_keys, demand=groups
    )
    return joined.withColumn("rank", F.expr("rank + through - count - start"))


def _extend_matches(matches: DataFrame, table: RankTable) -> DataFrame:
    """Extend each match by `table.depth` symbols if an earlier suffix in its interval has the same continuation."""
    fits_in_window = table.widest <= MAX_WINDOW_ROWS
    join = DataFrame.join if fits_in_window else lookup
    for start_col, rank_col in (("source", "source_ahead"), ("at", "ahead")):
        ranks = table.suffixes.filter("tied").selectExpr(
            "at.key", "at.line", f"rank AS {rank_col}"
        )
        match_ends = matches.selectExpr(
            "*", f"{start_col}.key", f"{start_col}.line + length AS line"
        )
        matches = join(match_ends, ranks, ["key", "line"], "left").drop("key", "line")

    keyed = matches.withColumn(
        "part", F.expr("struct(IF(length > 0, source, NULL) AS source, length, ahead)")
    )
    earliest = F.min(F.expr("IF(ahead = source_ahead, source, at)"))
    if fits_in_window:
        keyed = keyed.withColumn("earliest", earliest.over(Window.partitionBy("part")))
    else:
        keyed = stored(keyed)
        keyed = lookup(
            keyed, keyed.groupBy("part").agg(earliest.alias("earliest")), ["part"]
        )
    can_extend = "ahead IS NOT NULL AND earliest < at"
    length = f"length + IF({can_extend}, {table.depth}, 0) AS length"
    source = f"IF({can_extend}, earliest, source) AS source"
    return keyed.selectExpr("at", length, source)
