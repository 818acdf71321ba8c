"""Tests that counting pairs by agreement pattern shuffles each record once. All test data is synthetic."""

from collections import Counter
from itertools import combinations

from entitylink.operators import pair_counts
from entitylink.operators.rules import Rule
from entitylink.runtime import create_small_dataframe
from tests.costs import measure_disk_usage

RECORD_BYTES = 4 * 32


def test_unskewed_blocks_are_shuffled_once(spark):
    value_exprs = [f"md5('{name}' || id) AS {name}" for name in "abc"]
    records = spark.range(20_000).selectExpr(
        "md5(string(id DIV 2)) AS name", *value_exprs
    )
    counts, disk_bytes = measure_disk_usage(
        spark,
        lambda: pair_counts.count_agreements(records, [*"abc"], [Rule.on("name")]),
    )
    assert counts == [({"name": 1, "a": 0, "b": 0, "c": 0}, 10_000)]
    assert disk_bytes < 2 * 20_000 * RECORD_BYTES


def test_counts_match_brute_force_across_skewed_and_unskewed_blocks(spark, monkeypatch):
    monkeypatch.setattr(pair_counts, "ROWS_PER_SALT", 10)
    rows = [
        (max(key // 3, 10) if key % 11 else None, key % 4 or None, key % 5 or None)
        for key in range(61)
    ]
    expected = Counter(
        tuple(
            -1 if None in values else int(values[0] == values[1])
            for values in zip(left[1:], right[1:])
        )
        for left, right in combinations(rows, 2)
        if left[0] is not None and left[0] == right[0]
    )
    records = create_small_dataframe(spark, rows, "name int, a int, b int")
    counts = pair_counts.count_agreements(records, [*"ab"], [Rule.on("name")])
    assert {
        (pattern["a"], pattern["b"]): count for pattern, count in counts
    } == expected
