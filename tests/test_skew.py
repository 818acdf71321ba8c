"""Tests for joins, blocking and ordering on skewed data, where one hot key holds a third of the rows."""

import random
from itertools import accumulate, combinations

import pytest
from pyspark.sql import functions as F

from entitylink.operators import blocking
from entitylink.operators.blocking import (
    BLOCK_KEYS,
    generate_pairs_by_rules,
    generate_pairs_by_block_key,
    sorted_neighbours,
)
from entitylink.operators.ordering import (
    with_group_position,
    with_position,
    with_running_totals,
)
from entitylink.operators.pair_counts import EQUAL, count_agreements
from entitylink.operators.rules import Rule
from entitylink.operators.sampling import sample_pairs
from entitylink.operators.skew import lookup
from entitylink.operators.token_blocking import build_rare_term_blocks
from entitylink.runtime import parallelism, create_small_dataframe
from tests.brute_force.basics import pairs_of
from tests.comparing import assert_same_rows, collect_rows

pytestmark = pytest.mark.usefixtures("without_broadcasts")


def create_skewed_df(spark, num_rows):
    return spark.range(num_rows).selectExpr(
        "id", "CASE WHEN id % 3 = 0 THEN -1 WHEN id % 7 > 0 THEN id DIV 4 END AS key"
    )


def largest_task_share(df):
    partition_sizes = [
        size for _, size in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(spark, how):
    skewed_df = create_skewed_df(spark, 100_000)
    lookup_df = spark.range(-1, 9000).selectExpr(
        "int(id) AS key", "explode(array('a', 'b')) AS value"
    )
    salted_df = lookup(skewed_df, lookup_df, ["key"], how)
    plain_df = skewed_df.join(lookup_df, "key", how)
    checksum_exprs = "count(*)", f"bit_xor(xxhash64({', '.join(plain_df.columns)}))"
    assert salted_df.columns == plain_df.columns
    assert (
        salted_df.selectExpr(*checksum_exprs).first()
        == plain_df.selectExpr(*checksum_exprs).first()
    )


def test_lookup_spreads_hot_key_across_partitions(spark):
    df = spark.range(900_000).selectExpr("xxhash64(id) AS id", "bigint(id < 0) AS key")
    assert (
        largest_task_share(lookup(df, spark.range(5).toDF("key"), ["key"]).checkpoint())
        < 0.7
    )


def test_lookup_spreads_identical_rows_across_partitions(spark):
    df = spark.range(0, 200_000, numPartitions=12).selectExpr("bigint(id < 0) AS key")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        assert (
            largest_task_share(
                lookup(df, spark.range(5).toDF("key"), ["key"]).checkpoint()
            )
            < 0.7
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_hot_block_is_tiled_across_partitions(spark):
    records_df = create_skewed_df(spark, 6000)
    pairs_df = (
        generate_pairs_by_rules(records_df, "id", [Rule.on("key")])
        .selectExpr("l.id AS a", "r.id AS b")
        .checkpoint()
    )
    expected_count = sum(
        pairs_of(size)
        for key, size in records_df.groupBy("key").count().collect()
        if key is not None
    )
    assert (
        pairs_df.count()
        == pairs_df.filter("a < b").distinct().count()
        == expected_count
    )
    assert pairs_df.rdd.getNumPartitions() > parallelism(spark)
    assert largest_task_share(pairs_df) < 0.5


def test_two_table_hot_block_with_map_columns_is_tiled(spark):
    left_df, right_df = (
        spark.range(n).selectExpr("id", "1 AS key", "map(id, id) AS vector")
        for n in (6000, 600)
    )
    pairs_df = (
        generate_pairs_by_rules(left_df, "id", [Rule.on("key")], right_df)
        .selectExpr("l.id * 600 + r.id AS number")
        .checkpoint()
    )
    assert tuple(pairs_df.selectExpr("count(*)", "sum(number)").first()) == (
        3_600_000,
        pairs_of(3_600_000),
    )
    assert largest_task_share(pairs_df) < 0.5


def test_hot_keys_in_arrays_produce_no_duplicate_pairs(spark):
    rng = random.Random(5)
    keys_by_id = {
        id_: rng.sample(["a", "b", "c", f"own{id_ // 2}"], rng.randint(0, 4))
        for id_ in range(700)
    }
    records_df = create_small_dataframe(
        spark, keys_by_id.items(), f"id int, {BLOCK_KEYS} array<string>"
    )
    expected = [
        (a, b)
        for a, b in combinations(keys_by_id, 2)
        if set(keys_by_id[a]) & set(keys_by_id[b])
    ]
    assert (
        sorted(
            collect_rows(
                generate_pairs_by_block_key(records_df, "id").select("l.id", "r.id")
            )
        )
        == expected
    )


def test_counts_and_samples_billions_of_pairs_without_materializing_them(spark):
    records_df = spark.range(300_000).selectExpr("id", "IF(id % 3 = 0, -1, id) AS key")
    assert count_agreements(records_df, [], [Rule.on("key")]) == [
        ({"key": EQUAL}, pairs_of(100_000))
    ]
    samples = [
        set(
            collect_rows(
                sample_pairs(df, "id", [Rule.on("key")], 500, seed=1).select(
                    "l.id", "r.id"
                )
            )
        )
        for df in (records_df, records_df.repartition(5))
    ]
    assert samples[0] == samples[1]
    assert len(samples[0]) == 500 and all(
        a < b and a % 3 == b % 3 == 0 for a, b in samples[0]
    )


def test_frequent_term_rows_are_limited_before_shuffle(spark, capsys):
    blocks_df = build_rare_term_blocks(
        spark.range(3000).selectExpr("id", "array('the', string(id DIV 3)) AS terms"),
        20,
    )
    blocks_df.explain()
    assert "row_number(), 21, Partial" in capsys.readouterr().out
    assert blocks_df.count() == 1000


def test_positions_and_running_totals(spark):
    df = create_skewed_df(spark, 5000).fillna(-2)
    sorted_rows = sorted(collect_rows(df), key=lambda row: (row[1], -row[0]))
    order_by = ["key", F.desc("id")]
    assert_same_rows(
        with_position(df, order_by, "n"),
        [(*row, position) for position, row in enumerate(sorted_rows)],
    )
    totals = accumulate(id_ for id_, _ in sorted_rows)
    assert_same_rows(
        with_running_totals(df, order_by, {"n": F.col("id")}),
        [(*r, t) for r, t in zip(sorted_rows, totals)],
    )
    group_offsets = {
        key: position for position, (_, key) in reversed(list(enumerate(sorted_rows)))
    }
    group_positions = [
        (id_, key, position - group_offsets[key])
        for position, (id_, key) in enumerate(sorted_rows)
    ]
    assert_same_rows(
        with_group_position(df, "key", order_by[1:], "n").select("id", "key", "n"),
        group_positions,
    )


def test_sorted_neighbourhoods_span_run_boundaries(spark, monkeypatch):
    monkeypatch.setattr(blocking, "NEIGHBOURHOOD_RUN", 7)
    records_df = create_skewed_df(spark, 100)
    sorted_ids = [
        id_
        for key, id_ in sorted(
            (key, id_) for id_, key in records_df.collect() if key is not None
        )
    ]
    expected = [
        (a, b, distance)
        for distance in range(1, 6)
        for a, b in zip(sorted_ids, sorted_ids[distance:])
    ]
    assert_same_rows(sorted_neighbours(records_df, "id", "key", 5), expected)
