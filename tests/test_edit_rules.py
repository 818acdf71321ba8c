"""Test edit-distance blocking rules against equivalent Spark SQL. All test data is synthetic."""

import re
from itertools import cycle

import pytest

from entitylink.operators import rule_blocks
from entitylink.operators.blocking import generate_pairs_by_rules, estimate_pair_count
from entitylink.operators.rules import rules_from_sql
from entitylink.runtime import create_small_dataframe
from tests.comparing import assert_same_rows, get_executed_plan, collect_rows

NAMES = ["Café", "cafe", "CAFE", "caffe", "cfae", "a", "", None, "🛒a", "a, b"]
NAMES += ["long " * 20, "lung " + "long " * 19, "7"]


@pytest.mark.parametrize(
    "condition, across",
    [
        ("LEVENSHTEIN(r.name, concat(l.name, ',')) < 3 or l.key = r.key - 1", False),
        (
            "l.name COLLATE UTF8_LCASE = r.name and levenshtein(l.key, r.key) <= 1",
            False,
        ),
        (
            "levenshtein(l.name, r.name) <= 2 and abs(l.key - r.key) < 9 or levenshtein(l.name, r.key) < 1",
            True,
        ),
    ],
)
def test_indexed_edit_distance_rules_match_sql_results(
    spark, without_broadcasts, monkeypatch, condition, across
):
    monkeypatch.setattr(rule_blocks, "MAX_CHECKED_PAIRS_PER_RECORD", 0)
    left_df = create_small_dataframe(
        spark, zip(range(40), cycle(NAMES)), "key int, name string"
    )
    right_df, pair_filter = (
        (left_df.filter("key % 3 = 1"), "true")
        if across
        else (left_df, "l.key < r.key")
    )
    query = f"SELECT l.key, r.key FROM {{first}} l, {{second}} r WHERE {pair_filter} AND ({condition})"
    expected_df = spark.sql(query, first=left_df, second=right_df)
    pairs_df = generate_pairs_by_rules(
        left_df, "key", rules_from_sql(condition), right_df if across else None
    ).select("l.key", "r.key")
    assert_same_rows(pairs_df, collect_rows(expected_df))
    assert collect_rows(pairs_df) and not re.search(
        "Cartesian|NestedLoop", get_executed_plan(pairs_df)
    )


def test_edit_distance_bound_prunes_large_block_to_matching_pairs(spark):
    """Blocking on the shared name alone would generate about 200 million pairs."""
    records_df = spark.range(20_000).selectExpr(
        "id AS key", "'common' AS name", "md5(string(id DIV 2)) || id % 2 AS code"
    )
    rules = rules_from_sql("l.name = r.name AND levenshtein(l.code, r.code) <= 1")
    assert (
        estimate_pair_count(records_df, rules) == 20_000
        and generate_pairs_by_rules(records_df, "key", rules).count() == 10_000
    )


def test_small_blocks_skip_edit_distance_index(spark, monkeypatch):
    monkeypatch.delattr(rule_blocks, "edit_join")
    records_df = spark.range(1_000).selectExpr("id AS key", "id DIV 2 AS name")
    rules = rules_from_sql("l.name = r.name AND levenshtein(l.key, r.key) <= 1")
    assert generate_pairs_by_rules(records_df, "key", rules).count() == 500


@pytest.mark.parametrize(
    "condition",
    [
        "levenshtein(l.a, r.a) <= 3",
        "levenshtein(l.a, r.a, 2) <= 2",
        "levenshtein(l.a, l.b) <= 1",
        "levenshtein(l.a || r.b, r.a) <= 1",
        "levenshtein(l.a, r.a) <= 1 + l.k",
        "not levenshtein(l.a, r.a) <= 1",
    ],
)
def test_rejects_non_indexable_conditions(condition):
    with pytest.raises(ValueError, match="all pairs"):
        rules_from_sql(condition)
