"""Tests for average linkage on components too large for a single task."""

import random

from entitylink.operators import hierarchy
from entitylink.operators.components import connected_components
from entitylink.runtime import create_small_dataframe, stored
from tests.brute_force import basics
from tests.comparing import assert_same_rows


def check_clusters(spark, scores, threshold, max_edges):
    rows = [(*pair, 1, 1, score / 1e6) for pair, score in scores.items()]
    scored = create_small_dataframe(
        spark, rows, "id_l long, id_r long, copies_l long, copies_r long, score double"
    )
    components = stored(
        connected_components(scored.filter(f"score >= {threshold / 1e6}"))
    )
    expected = basics.average_linkage(
        [row.id for row in components.collect()], scores, threshold
    )
    actual = hierarchy.average_linkage(scored, components, threshold / 1e6, max_edges)
    assert_same_rows(actual.select("id", "cluster_id"), expected.items())


def test_dependent_merges_complete_in_one_pass(spark, monkeypatch):
    """Each cluster of twelve grows by one member at a time, and lower-scoring edges chain the clusters together."""
    passes = []
    original_contract = hierarchy._contract
    monkeypatch.setattr(
        hierarchy,
        "_contract",
        lambda *args: passes.append(1) or original_contract(*args),
    )
    pairs = [
        (low, high)
        for high in range(48)
        for low in range(high)
        if high // 12 - low // 12 <= 1
    ]
    scores = {
        (low, high): 990_000 - 1_000 * high if low // 12 == high // 12 else 600_000
        for low, high in pairs
    }
    check_clusters(spark, scores, 500_000, max_edges=70)
    assert len(passes) == 1


def test_merge_is_deferred_when_better_neighbour_is_in_another_partition(spark):
    rng = random.Random(0)
    pairs = [
        (low, high) for high in range(200) for low in range(max(high - 4, 0), high)
    ]
    check_clusters(
        spark,
        {pair: 100_000 * rng.randrange(11) for pair in pairs},
        200_000,
        max_edges=300,
    )
