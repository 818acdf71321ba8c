"""Test medoids, dendrograms and block schedules against brute-force references and check that they scale."""

import random
import string
from itertools import combinations, combinations_with_replacement

import pytest
from entitylink.operators import block_schedule
from entitylink.operators.block_schedule import BlockSchedule
from entitylink.operators.centroid_linkage import build_dendrograms
from entitylink.runtime import create_small_dataframe, stored
from tests.brute_force import basics as b
from tests.brute_force.publications import scheduled_pairs
from tests.comparing import assert_same_rows, collect_rows
from tests.costs import measure_disk_usage

VALUE_COUNT_SCHEMA = "group int, value string, count long"
MEMBERS = "id int, profile int, cluster_id int"
SCORED = "cluster_id int, id_l int, id_r int, score double"


def test_dendrograms_match_brute_force_with_ties_duplicates_and_inversions(spark):
    rng, members, scored_pairs, expected = random.Random(10), [], [], []
    for component in range(0, 4000, 100):
        profile_by_id = {
            component + n: component + rng.randrange(7)
            for n in range(rng.randint(2, 14))
        }
        profile_pairs = combinations_with_replacement(
            sorted(set(profile_by_id.values())), 2
        )
        scores = {
            pair: rng.choice([0.1, 0.5, 0.5, 0.9, 1.0])
            for pair in profile_pairs
            if rng.random() < 0.5
        }
        members += [(*member, component) for member in profile_by_id.items()]
        scored_pairs += [(component, *pair, score) for pair, score in scores.items()]
        scores_by_ids = {
            ids: scores.get(tuple(sorted(map(profile_by_id.get, ids))), 0)
            for ids in combinations(profile_by_id, 2)
        }
        merges = b.centroid_merges(
            profile_by_id, {ids: b.micro(score) for ids, score in scores_by_ids.items()}
        )
        expected += [(component, *merge) for merge in merges]
    assert any(x[0] == y[0] and x[5] > y[5] for x, y in zip(expected, expected[1:]))
    actual_df = build_dendrograms(
        create_small_dataframe(spark, members, MEMBERS),
        create_small_dataframe(spark, scored_pairs, SCORED),
        0.5,
    )
    assert_same_rows(actual_df, expected)


def test_duplicates_merge_without_enumerating_pairs(spark):
    members_df = spark.range(30_000).selectExpr(
        "int(id) AS id", "0 AS profile", "0 AS cluster_id"
    )
    merges_df = build_dendrograms(
        members_df, create_small_dataframe(spark, [(0, 0, 0, 0.9)], SCORED), 0.5
    )
    assert (
        merges_df.filter("applied AND group_l = 0 AND group_r = merge_no").count()
        == 29_999
    )


@pytest.mark.parametrize("budget", [0, 150, 10_000])
def test_a_schedule_stops_at_its_budget(spark, budget):
    rng = random.Random(11)
    terms_by_id = {
        key: {
            letter + suffix
            for letter in rng.sample("abcdéfgh", key % 4)
            for suffix in "123"
        }
        for key in range(40)
    }
    terms_df = create_small_dataframe(
        spark,
        [(key, list(terms)) for key, terms in terms_by_id.items()],
        "id int, terms array<string>",
    )
    ranked_pairs = enumerate(scheduled_pairs(terms_by_id)[:budget])
    expected = [
        (rank, term, x, y, float(b.jaccard(terms_by_id[x], terms_by_id[y])))
        for rank, ((x, y), term) in ranked_pairs
    ]
    assert_same_rows(BlockSchedule(terms_df).first_pairs(budget), expected)


def test_schedule_is_consistent_across_gathered_blocks_tiled_blocks_and_runs(
    spark, monkeypatch
):
    monkeypatch.setattr(block_schedule, "MAX_GATHERED_RECORDS", 7)
    monkeypatch.setattr(block_schedule, "SLOTS_PER_RUN", 16)
    test_a_schedule_stops_at_its_budget(spark, 150)


def test_schedule_disk_usage_per_pair_is_bounded(spark):
    schedule = BlockSchedule(
        spark.range(3_000).selectExpr("id", "array(string(id DIV 100)) AS terms")
    )
    last_pair_rows, disk_bytes = measure_disk_usage(
        spark,
        lambda: collect_rows(schedule.first_pairs(99_000).filter("place = 98999")),
    )
    assert (
        last_pair_rows == [(98_999, "26", 2_698, 2_699, 1.0)]
        and disk_bytes < 70 * 99_000
    )


def test_budget_limits_pair_generation_in_large_block(spark):
    """The block for the common term has five billion candidate pairs."""
    schedule = BlockSchedule(
        spark.range(100_000).selectExpr(
            "id", "array('common', string(id DIV 2)) AS terms"
        )
    )
    assert collect_rows(schedule.first_pairs(50_010).filter("place = 50009")) == [
        (50_009, "common", 0, 11, 1 / 3)
    ]
    assert schedule.formed < 2 * 50_010
