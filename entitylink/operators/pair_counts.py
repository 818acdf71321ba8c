"""Exact pair counts computed from group sizes. Pairs are not generated, so block size does not matter."""

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from entitylink.functions.columns import column, quoted
from entitylink.functions.scores import count_pairs_between, count_pairs_within
from entitylink.operators.blocking import generate_pairs_by_rules, estimate_pair_count
from entitylink.operators.ordering import top_per_group
from entitylink.operators.rules import Rule
from entitylink.operators.skew import MAX_SALTED_KEYS, ROWS_PER_SALT
from entitylink.runtime import (
    materialize,
    create_small_dataframe,
    repartition_fixed,
    union_all,
)

MISSING, DIFFERENT, EQUAL = -1, 0, 1
# Counting replicates each record once per subset of the free (unconstrained) columns. Up to this many columns, that is
# cheaper than computing block sizes.
FREE_COLUMNS_THRESHOLD = 3


def get_unconstrained_columns(
    columns: Sequence[str], rules: Sequence[Rule]
) -> list[str]:
    """Return the columns, among `columns` and the rules' keys, on which a candidate pair could disagree."""
    all_columns = dict.fromkeys(
        [*columns, *(name for rule in rules for name in rule.columns)]
    )
    return [
        name
        for name in all_columns
        if not all(name in rule.equal_columns for rule in rules)
    ]


def is_cheaper_to_count(
    records: DataFrame, columns: Sequence[str], rules: Sequence[Rule]
) -> bool:
    """Return whether `count_agreements` supports the rules and processes fewer rows than there are pairs.

    A single large block is enough to make counting cheaper.
    """
    if not all(rule.is_plain for rule in rules):
        return False
    num_free = len(get_unconstrained_columns(columns, rules))
    return (
        num_free <= FREE_COLUMNS_THRESHOLD
        or records.count() << num_free < estimate_pair_count(records, rules)
    )


def count_agreements(
    records: DataFrame,
    columns: Sequence[str],
    rules: Sequence[Rule],
    is_left: Column | None = None,
) -> list[tuple[dict[str, int], int]]:
    """Count the pairs that satisfy any rule, grouped by their state (`EQUAL`, `DIFFERENT`, `MISSING`) in each column.

    Pairs are counted within `records`, or between the records that satisfy `is_left` and the rest. For each column
    subset, Spark counts the pairs that agree on at least those columns; inclusion-exclusion then gives the number that
    agree on exactly those columns.
    """
    if not all(rule.is_plain for rule in rules):
        raise ValueError("Counting needs rules on equal columns.")
    free_cols = get_unconstrained_columns(columns, rules)
    block_cols = [
        name for name in dict.fromkeys(rules[0].equal_columns) if name not in free_cols
    ]

    def satisfies_any_rule(equal_cols: set[str]) -> bool:
        return any(
            equal_cols.union(block_cols).issuperset(rule.equal_columns)
            for rule in rules
        )

    equal_masks = [
        mask
        for mask in range(1 << len(free_cols))
        if satisfies_any_rule(_members(mask, free_cols))
    ]
    counts = _count_by_agreement_mask(
        records, block_cols, free_cols, equal_masks, is_left
    )
    for bit in (1 << i for i in range(len(free_cols))):
        for equal_mask, present_mask in counts:
            if not equal_mask & bit:
                counts[equal_mask, present_mask] -= counts[
                    equal_mask | bit, present_mask
                ]

    def decode_states(equal_mask: int, present_mask: int) -> dict[str, int]:
        states = dict.fromkeys(free_cols, MISSING) | dict.fromkeys(
            _members(present_mask, free_cols), DIFFERENT
        )
        return states | dict.fromkeys(
            [*block_cols, *_members(equal_mask, free_cols)], EQUAL
        )

    return [(decode_states(*masks), count) for masks, count in counts.items() if count]


def check_pair_budget(
    records: DataFrame, key: str, rules: Sequence[Rule], pairs_per_record: int
) -> DataFrame:
    """Report each rule's pair count, how many of its pairs no earlier rule matches, and whether it is over budget."""
    totals, new_counts = [0] * len(rules), [0] * len(rules)
    for rule_matches, count in _count_by_matching_rules(records, key, rules):
        new_counts[rule_matches.index(True)] += count
        totals = [
            total + count * is_match for total, is_match in zip(totals, rule_matches)
        ]
    budget = pairs_per_record * records.count()
    rows = [
        (i, totals[i], new_counts[i], totals[i] > budget) for i in range(len(rules))
    ]
    schema = "rule_no int, pair_count bigint, new_pairs bigint, over_budget boolean"
    return create_small_dataframe(records.sparkSession, rows, schema)


def find_largest_blocks(
    records: DataFrame, columns: Sequence[str], count: int
) -> DataFrame:
    """Return the `count` largest blocks each column would produce, with their share of that column's pairs."""
    string_cols = [column(name).cast("string").alias(name) for name in columns]
    blocks = materialize(
        records.unpivot([], string_cols, "block_column", "block_value")
        .filter("block_value IS NOT NULL")
        .groupBy("block_column", "block_value")
        .agg(F.count("*").alias("record_count"))
        .filter("record_count > 1")
        .withColumn("pair_count", count_pairs_within(F.col("record_count")))
    )
    totals = blocks.groupBy("block_column").agg(F.sum("pair_count").alias("all_pairs"))
    largest = top_per_group(
        blocks,
        ["block_column"],
        [F.desc("record_count"), "block_value"],
        count,
        "block_rank",
    )
    return largest.join(F.broadcast(totals), "block_column").selectExpr(
        "block_column",
        "block_rank",
        "block_value",
        "record_count",
        "bigint(pair_count) AS pair_count",
        "double(pair_count) / double(all_pairs) AS pair_share",
    )


def _members(mask: int, columns: Sequence[str]) -> set[str]:
    return {name for i, name in enumerate(columns) if mask >> i & 1}


def _count_by_matching_rules(
    records: DataFrame, key: str, rules: Sequence[Rule]
) -> list[tuple[list[bool], int]]:
    """Count pairs by the rules they satisfy.

    Computed keys are treated as columns. Pairs only have to be generated if a rule is asymmetric.
    """
    if not all(rule.is_symmetric for rule in rules):
        rule_matches = F.array(*[F.expr(f"({rule.sql}) IS TRUE") for rule in rules])
        return (
            generate_pairs_by_rules(records, key, rules)
            .groupBy(rule_matches)
            .count()
            .collect()
        )
    key_exprs = dict.fromkeys(expr for rule in rules for expr, _ in rule.equalities)
    aliases = {expr: f"key_{i}" for i, expr in enumerate(key_exprs)}
    keyed_df = records.selectExpr("struct(*) AS l").withColumns(
        {name: F.expr(expr) for expr, name in aliases.items()}
    )
    plain_rules = [
        Rule.on(*[aliases[expr] for expr, _ in rule.equalities]) for rule in rules
    ]
    return [
        (
            [
                all(states[name] == EQUAL for name in rule.columns)
                for rule in plain_rules
            ],
            count,
        )
        for states, count in count_agreements(keyed_df, [], plain_rules)
    ]


def _count_by_agreement_mask(
    records: DataFrame,
    block_cols: Sequence[str],
    free_cols: Sequence[str],
    masks: Sequence[int],
    is_left: Column | None,
) -> Counter[tuple[int, int]]:
    """Count pairs by two bitmasks over `free_cols`: those known to be equal, and exactly those non-null on both sides."""
    present_sql = (
        " + ".join(
            f"IF({quoted(name)} IS NULL, 0, {1 << i})"
            for i, name in enumerate(free_cols)
        )
        or "0"
    )
    df = records.filter(
        " AND ".join(f"{quoted(name)} IS NOT NULL" for name in block_cols) or "true"
    ).select(
        *map(quoted, [*block_cols, *free_cols]),
        (F.lit(True) if is_left is None else is_left).alias("_is_left"),
        F.expr(f"{present_sql} AS _present"),
    )
    parts = (
        _split_by_block_size(df, block_cols, len(masks))
        if block_cols and len(masks) > 1
        else [df]
    )
    counts = union_all(
        _count_pairs_per_group(part, block_cols, free_cols, masks, is_left is not None)
        for part in parts
    )
    totals = counts.groupBy("_equal", "present").sum("pairs").collect()
    return Counter(
        {
            (equal_mask, present_mask): int(count)
            for equal_mask, present_mask, count in sorted(totals)
        }
    )


def _split_by_block_size(
    df: DataFrame, block_cols: Sequence[str], fanout: int
) -> list[DataFrame]:
    """Split the rows into regular blocks, partitioned by block key, and skewed blocks.

    All groups of a regular block share its partition, so its rows are shuffled once rather than once per column subset.
    """
    keys = list(map(column, block_cols))
    sizes = (
        df.groupBy(*keys)
        .agg(F.count("*").alias("_size"))
        .filter(F.col("_size") > ROWS_PER_SALT)
    )
    hot_keys = F.broadcast(
        materialize(sizes.orderBy(F.desc("_size")).limit(MAX_SALTED_KEYS))
    )
    regular_df = repartition_fixed(
        df.join(hot_keys, list(block_cols), "anti"),
        *keys,
        row_count=df.count() * fanout,
    )
    sized_df = regular_df.withColumn(
        "_size", F.count("*").over(Window.partitionBy(*keys))
    )
    return [sized_df.filter("_size > 1"), df.join(hot_keys, list(block_cols), "semi")]


def _count_pairs_per_group(
    df: DataFrame,
    block_cols: Sequence[str],
    free_cols: Sequence[str],
    masks: Sequence[int],
    two_sided: bool,
) -> DataFrame:
    """Count `pairs` in each group of rows that agree on the `_equal` columns, by the columns `present` in both rows."""
    exploded_df = df.withColumn(
        "_equal", F.expr(f"explode(array({', '.join(map(str, masks))}))")
    )
    masked_keys = [
        F.expr(f"IF(_equal & {1 << i} > 0, {quoted(name)}, NULL)")
        for i, name in enumerate(free_cols)
    ]
    group_keys = {
        f"_key{i}": key
        for i, key in enumerate([*map(column, block_cols), *masked_keys])
    }
    is_right = "NOT _is_left" if two_sided else "true"
    cell = F.expr(
        f"struct(_present AS present, count_if(_is_left) AS lefts, count_if({is_right}) AS rights) AS cell"
    )
    keyed_df = exploded_df.filter("_present & _equal = _equal").withColumns(group_keys)
    cells = keyed_df.groupBy("_equal", *group_keys, "_present").agg(cell)
    # The collected list is bounded: a group has at most one cell per mask, regardless of its record count.
    groups = cells.groupBy("_equal", *group_keys).agg(
        F.collect_list("cell").alias("cells")
    )
    cell_pairs = groups.withColumn("a", F.explode("cells")).withColumn(
        "b", F.explode("cells")
    )
    pair_count = count_pairs_between(F.col("a.lefts"), F.col("b.rights"))
    if not two_sided:
        cell_pairs = cell_pairs.filter("a.present <= b.present")
        pair_count = F.when(
            F.expr("a.present = b.present"), count_pairs_within(F.col("a.lefts"))
        ).otherwise(pair_count)
    return cell_pairs.select(
        "_equal", F.expr("a.present & b.present AS present"), pair_count.alias("pairs")
    )
