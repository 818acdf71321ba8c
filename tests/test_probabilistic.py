"""Tests for blocking rules and probabilistic linker optimizations, checked against scoring all pairs."""

import random
import re
from collections import Counter
from dataclasses import replace
from itertools import combinations, cycle
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from entitylink.operators.blocking import generate_pairs_by_rules, estimate_pair_count
from entitylink.operators.comparisons import Comparison
from entitylink.operators.pair_counts import check_pair_budget
from entitylink.operators.rules import Rule, rules_from_sql
from entitylink.plans.probabilistic import (
    LINK_ONLY,
    FittedLinkage,
    LinkageSettings,
    ProbabilisticLinker,
)
from entitylink.runtime import create_small_dataframe
from tests.brute_force import basics
from tests.comparing import assert_same_rows, get_executed_plan, collect_rows

COLUMNS = ["name", "a", "b", "c", "d"]
SCHEMA = "key int, " + ", ".join(f"{name} string" for name in COLUMNS)


def generate_people(seed):
    """Generate noisy duplicate records for 30 people, a third of whom share the same name."""
    rng, rows = random.Random(seed), {}
    for key in range(150):
        person_id = rng.randrange(30)
        name = "common" if person_id < 10 else f"name{person_id}"
        clean_values = [
            name,
            *[f"{person_id % n}value{person_id % n}" for n in (2, 7, 11, 30)],
        ]
        noisy_values = [
            rng.choices([value, None, value + "x"], [8, 1, 1])[0]
            for value in clean_values
        ]
        rows[key] = SimpleNamespace(key=key, **dict(zip(COLUMNS, noisy_values)))
    return rows


def create_people_df(spark, rows):
    return create_small_dataframe(
        spark, [tuple(vars(row).values()) for row in rows.values()], SCHEMA
    )


def build_linkage_settings(rules, levels):
    comparisons = [
        Comparison.at_levels(name, n, position == 0)
        for position, (name, n) in enumerate(levels.items())
    ]
    return LinkageSettings(
        "key", tuple(Rule.on(*rule) for rule in rules), tuple(comparisons)
    )


@pytest.mark.parametrize(
    "condition, keys",
    [
        ("l.a = r.a AND (r.`b` == l.b)", [2]),
        ("substr(l.name, 1, 5) = substr(r.name, 1, 5) and l.d <> r.d", [1]),
        ("l.b = r.c and l.name = 'r.name and l.a = r.a'", [1]),
        ("l.b = r.c", [1]),
        ("l.d = r.d or l.b = r.b and l.c = r.c", [1, 2]),
        ("l.name = r.name and (l.a = r.a and l.b = r.b or l.c = r.c)", [1]),
        ("not l.a = r.a and not(l.b) = r.b", [0]),
        ("l.c between '0' and '5' and l.d = r.d", [1]),
        (
            "case when l.a = r.a and l.b = r.b and l.c = r.c then false else l.d = r.d end",
            [0],
        ),
        ("l.a || l.b = r.a || r.b", [1]),
        ("r.key = l.key + 1.0 or lpad(l.key, 4, '0') = r.key - 2", [1, 1]),
        ("l.a <=> r.a and l.b <=> r.c", [2]),
        ("split(l.d, 'v')[0] = split(r.d, 'v')[0]", [1]),
        (
            "case when l.a = 'x' then l.b else l.c end = r.c and l.key <= r.key and l.d != r.d",
            [1],
        ),
    ],
)
def test_rules_extract_join_keys_and_preserve_sql_semantics(spark, condition, keys):
    rules = rules_from_sql([condition], allow_all_pairs=True)
    df = create_people_df(spark, generate_people(1))
    assert [len(rule.equalities) for rule in rules] == keys
    expected = spark.sql(
        f"SELECT l.key, r.key FROM {{t}} l, {{t}} r WHERE l.key < r.key AND ({condition})",
        t=df,
    )
    assert_same_rows(
        generate_pairs_by_rules(df, "key", rules).select("l.key", "r.key"),
        collect_rows(expected),
    )


EDGE_CASE_VALUES = {
    "n string": ["Café", "CAFE", "cafe", "cafe ", "Straße", "", None],
    "x string": [
        "0.0",
        "-0.0",
        "0",
        "NaN",
        "NaN",
        "0.1",
        "0.3",
        "0.2",
        "-0.05",
        "1e300",
        "1e300",
        "Infinity",
        None,
    ],
    "k long": [-5, -4, -1, 0, 3, 4, 5, 9, 10**18 - 1, 10**18 + 3, 10**18 + 4, None],
}


@pytest.mark.parametrize(
    "condition",
    [
        "l.n COLLATE UNICODE_CI_AI = r.n COLLATE UNICODE_CI_AI",
        "l.n COLLATE UTF8_LCASE = r.n or l.n COLLATE UTF8_BINARY_RTRIM <=> r.n",
        "double(l.x) = double(r.x)",
        "CAST(l.k AS decimal(30, 4)) = r.k + 1 or float(l.x) = r.k",
        "abs(l.k - r.k) < 5",
        "ABS(r.k * 2 - (l.k - 1)) <= 4 and abs(l.key - r.key) < 20.5",
        "abs(double(l.x) - double(r.x)) <= 1e-1 and l.n <> r.n",
        "abs(float(l.x) - r.k / 10) <= 0",
    ],
)
def test_collations_casts_and_band_joins_preserve_sql_semantics(
    spark, without_broadcasts, condition
):
    rows = zip(range(40), *map(cycle, EDGE_CASE_VALUES.values()))
    df = create_small_dataframe(spark, rows, ", ".join(["key int", *EDGE_CASE_VALUES]))
    expected = spark.sql(
        f"SELECT l.key, r.key FROM {{t}} l, {{t}} r WHERE l.key < r.key AND ({condition})",
        t=df,
    )
    pairs = generate_pairs_by_rules(df, "key", rules_from_sql(condition)).select(
        "l.key", "r.key"
    )
    assert_same_rows(pairs, collect_rows(expected))
    assert collect_rows(pairs) and not re.search(
        "Cartesian|NestedLoop", get_executed_plan(pairs)
    )


def test_band_join_compares_only_adjacent_buckets_and_splits_skewed_bucket(spark):
    records = spark.range(200_000).selectExpr(
        "id AS key", "IF(id < 1000, -100, 10 * id) AS x"
    )
    rules = rules_from_sql("abs(l.x - r.x) <= 10")
    assert estimate_pair_count(records, rules) < 1000 * 1000 / 2 + 2 * 200_000
    partition_counts = (
        generate_pairs_by_rules(records, "key", rules)
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    )
    assert (
        sum(count for _, count in partition_counts)
        == basics.pairs_of(1000) + 198_999
        > 2 * max(row[1] for row in partition_counts)
    )


@pytest.mark.parametrize(
    "condition",
    ["abs(l.k - r.k - 9) < 5", "abs(l.k + r.k) < 5", "abs(l.k - r.k) < 5 * l.k"],
)
def test_rejects_unsupported_band_conditions(condition):
    with pytest.raises(ValueError, match="all pairs"):
        rules_from_sql(condition)


def test_rejects_rule_without_join_key():
    with pytest.raises(ValueError, match="all pairs"):
        rules_from_sql("l.a = r.a or levenshtein(l.b, r.b) = 1")
    assert rules_from_sql("true") == (Rule(),)


@pytest.mark.parametrize("second", ["l.b <=> r.b", "l.b = r.c"])
def test_pair_budget_supports_computed_join_keys(spark, second):
    df = create_people_df(spark, generate_people(5))
    first = "left(l.d, 1) = left(r.d, 1)"
    count_exprs = f"count_if({first}), count_if({second}), count_if({second} AND ({first}) IS NOT TRUE)"
    first_count, second_count, incremental_count = spark.sql(
        f"SELECT {count_exprs} FROM {{t}} l, {{t}} r WHERE l.key < r.key", t=df
    ).first()
    budget = check_pair_budget(df, "key", rules_from_sql([first, second]), 100)
    assert collect_rows(budget) == [
        (0, first_count, first_count, False),
        (1, second_count, incremental_count, False),
    ]


def test_counts_eight_column_patterns_in_skewed_block_without_enumerating_pairs(
    spark, monkeypatch
):
    monkeypatch.delattr(ProbabilisticLinker, "_pairs")
    columns = [f"bit{bit}" for bit in range(8)]
    bit_exprs = [
        f"shiftright(id, {bit}) & 1 AS {name}" for bit, name in enumerate(columns)
    ]
    records = spark.range(1024).selectExpr("id AS key", "'common' AS name", *bit_exprs)
    counts = ProbabilisticLinker(
        build_linkage_settings([["name"]], dict.fromkeys(columns, 2)), records
    ).pattern_counts
    assert (
        counts.pop((1,) * 8) == 256 * 6
        and len(counts) == 255
        and set(counts.values()) == {128 * 16}
    )


def test_empty_rule_list_generates_all_pairs(spark):
    pairs = generate_pairs_by_rules(spark.range(20), "id", rules_from_sql([]))
    assert_same_rows(pairs.select("l.id", "r.id"), combinations(range(20), 2))


@pytest.mark.parametrize(
    "rules, levels, linking",
    [
        ([["name"], ["d"]], dict.fromkeys(COLUMNS, 2), False),
        ([["name", "a"], ["b"]], {"d": 2, "name": 2, "c": 2}, True),
        ([["a"]], {"name": 4, "d": 3, "b": 2}, False),
        ([[]], {"name": 3, "c": 2}, True),
        ([[]], {"c": 2, "d": 3, "b": 2}, False),
        ([[]], {"name": 3, "d": 3, "b": 2}, True),
        ([[]], {"d": 3, "name": 3, "a": 3, "c": 2}, False),
    ],
)
def test_pattern_counts_and_scored_pairs_match_brute_force(
    spark, rules, levels, linking
):
    left = generate_people(2)
    right = generate_people(3) if linking else None
    expected = basics.Linkage(left, rules, levels, right)
    settings = build_linkage_settings(rules, levels)
    input_dfs = [create_people_df(spark, rows) for rows in (left, right) if rows]
    linker = ProbabilisticLinker(
        replace(settings, link_type=LINK_ONLY) if linking else settings, *input_dfs
    )
    assert dict(linker.pattern_counts) == Counter(pair.gamma for pair in expected.pairs)
    for threshold in (0.02, 0.6, 1.0):
        scored = linker.as_result(linker.scored_pairs(threshold)).select(
            "key_l", "key_r", "match_weight"
        )
        assert_same_rows(
            scored,
            [(pair.a, pair.b, pair.weight) for pair in expected.above(threshold)],
        )


def test_scoring_does_not_enumerate_large_block(spark):
    """The block for the common name contains five billion pairs."""
    records = spark.range(300_000).selectExpr(
        "id AS key",
        "IF(id < 100000, 'common', string(id DIV 2)) AS name",
        "id DIV 2 AS a",
        "id DIV 2 AS b",
    )
    linker = ProbabilisticLinker(
        build_linkage_settings([["name"]], {"name": 4, "a": 2, "b": 2}), records
    )
    assert linker.scored_pairs(0.5).count() == 150_000


def test_counts_similar_frequent_values_without_enumerating_pairs(spark):
    """The cross product of the two spellings of the common title contains ten billion pairs."""
    records = spark.range(200_000).selectExpr(
        "id AS key", "IF(id % 2 = 0, 'Editorial', 'Editorail') AS name"
    )
    settings = build_linkage_settings([[]], {"name": 3, "a": 2})
    counts = ProbabilisticLinker(
        settings, records.withColumn("a", F.expr("key DIV 2"))
    ).pattern_counts
    assert counts == {(2, 1): 100_000, (2, 0): basics.pairs_of(200_000) - 100_000}


def test_counts_two_fuzzy_columns_without_enumerating_pairs(spark, monkeypatch):
    """Each of the four spelling combinations has 50,000 records. Only the two authors have a similarity below 0.94."""
    monkeypatch.delattr(ProbabilisticLinker, "_pairs")
    spelling_exprs = (
        "IF(id % 2 = 0, 'Editorial', 'Editorail') AS name",
        "IF(id % 4 < 2, 'Martha', 'Marthe') AS a",
    )
    records = spark.range(200_000).selectExpr(
        "id AS key", *spelling_exprs, "id DIV 4 AS b"
    )
    counts = ProbabilisticLinker(
        build_linkage_settings([[]], {"name": 3, "a": 3, "b": 2}), records
    ).pattern_counts
    same_author_count = 2 * basics.pairs_of(100_000) - 100_000
    similar_author_count = 100_000**2 - 200_000
    assert counts == {
        (2, 2, 1): 100_000,
        (2, 1, 1): 200_000,
        (2, 2, 0): same_author_count,
        (2, 1, 0): similar_author_count,
    }


def test_saved_and_reloaded_model_produces_same_scores(spark, tmp_path):
    settings = build_linkage_settings([["a"]], {"name": 3, "d": 2})
    df = create_people_df(spark, generate_people(4))
    assert FittedLinkage.load(spark, str(tmp_path)) is None
    linker = ProbabilisticLinker(settings, df)
    linker.fitted.save(spark, str(tmp_path))
    loaded = FittedLinkage.load(spark, str(tmp_path))
    assert loaded.model == linker.model
    assert_same_rows(
        ProbabilisticLinker(settings, df, fitted=loaded).scored_pairs(),
        collect_rows(linker.scored_pairs()),
    )
    with pytest.raises(ValueError, match="other comparisons"):
        ProbabilisticLinker(
            build_linkage_settings([["a"]], {"name": 2}), df, fitted=loaded
        )
