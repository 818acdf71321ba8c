"""Tests for which blocks are split by an edit-distance condition. The store records are synthetic."""

from entitylink.operators import rule_blocks
from entitylink.operators.blocking import generate_pairs_by_rules
from entitylink.operators.rules import rules_from_sql
from tests.comparing import assert_same_rows


def test_only_values_in_large_blocks_are_indexed(spark, monkeypatch):
    indexed_counts = []

    def edit_join_spy(values, max_edits, original_join=rule_blocks.edit_join):
        indexed_counts.append(values.count())
        return original_join(values, max_edits)

    monkeypatch.setattr(rule_blocks, "edit_join", edit_join_spy)
    name_expr = "IF(id < 600, 'chain', string(id DIV 4))"
    address_expr = "md5(string(id DIV 2)) || string(id % 2)"
    stores = spark.range(1_000).selectExpr(
        "id", f"{name_expr} AS name", f"{address_expr} AS address"
    )
    rules = rules_from_sql(
        ["l.name = r.name AND levenshtein(l.address, r.address) <= 1"], False
    )
    pairs = generate_pairs_by_rules(stores, "id", rules).select("l.id", "r.id")
    assert_same_rows(pairs, [(key, key + 1) for key in range(0, 1_000, 2)])
    assert indexed_counts == [600]
