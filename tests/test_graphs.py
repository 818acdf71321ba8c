"""Tests for connected components, average linkage and one-to-one matching. Low task limits force the large-graph code paths."""

import random
from itertools import combinations, product

import pytest

from entitylink.operators import assignment, skew
from entitylink.operators.assignment import (
    apply_link_constraint,
    one_to_one,
    expand_one_to_one_candidates,
)
from entitylink.operators.clusters import renumber_clusters, with_confidence
from entitylink.operators.components import connected_components
from entitylink.operators.copies import DeduplicatedRecords
from entitylink.operators.hierarchy import average_linkage
from entitylink.runtime import materialize, create_small_dataframe
from tests.brute_force import basics
from tests.comparing import assert_same_rows

LINK_SCHEMA = "id_l bigint, id_r bigint, score double"


def expected_components(edges):
    return basics.components({node for edge in edges for node in edge}, edges).items()


@pytest.mark.parametrize("task_edges", [300, 100_000])
def test_connected_components_with_chains_hubs_and_random_edges(spark, task_edges):
    rng = random.Random(6)
    edges = (
        [(n, n + 1) for n in range(1500)]
        + [(9999, n) for n in range(2000, 3000)]
        + [(7777, 7777)]
    )
    edges += [
        (rng.randrange(4000, 5000), rng.randrange(4000, 5000)) for _ in range(600)
    ]
    edges_df = create_small_dataframe(
        spark, edges, "id_l bigint, id_r bigint"
    ).repartition(4)
    assert_same_rows(
        connected_components(edges_df, task_edges), expected_components(edges)
    )


def test_connected_components_use_spark_ordering_for_string_and_struct_ids(spark):
    edges = [
        (("b", "t2"), ("b", "t10")),
        (("b", "t2"), ("c", "a")),
        (("a", "🛒"), ("a", "￮")),
    ]
    edges_df = create_small_dataframe(
        spark,
        edges,
        "id_l struct<s: string, k: string>, id_r struct<s: string, k: string>",
    )
    labels = connected_components(edges_df.repartition(3)).collect()
    assert_same_rows(
        [tuple(map(tuple, row)) for row in labels], expected_components(edges)
    )


@pytest.mark.parametrize("max_edges", [25, 100_000])
def test_average_linkage_with_many_ties(spark, max_edges):
    rng = random.Random(7)
    nearby_pairs = [
        (a, b)
        for a, b in combinations(range(60), 2)
        if b - a < 5 and rng.random() < 0.8
    ]
    scores = {
        pair: rng.choice([100_000, 500_000, 750_000, 1_000_000])
        for pair in nearby_pairs
    }
    scores |= dict.fromkeys(combinations(range(100, 130), 2), 600_000)
    rows = [(*pair, score / 1e6, 1, 1) for pair, score in scores.items()]
    scored = create_small_dataframe(
        spark, rows, f"{LINK_SCHEMA}, copies_l bigint, copies_r bigint"
    )
    components = materialize(connected_components(scored.filter("score >= 0.5")))
    expected = basics.average_linkage(
        [row.id for row in components.collect()], scores, 500_000
    )
    assert_same_rows(
        average_linkage(scored, components, 0.5, max_edges).select("id", "cluster_id"),
        expected.items(),
    )


@pytest.mark.parametrize("max_edges", [120, 100_000])
def test_one_to_one_resolves_long_chains_of_tied_scores(spark, max_edges):
    rng = random.Random(8)
    chain = [(n, n + step, 0.7) for n in range(150) for step in (0, 1)]
    dense = [
        (a, b, rng.choice([0.6, 0.9])) for a, b in product(range(1000, 1020), repeat=2)
    ]
    links = [*chain, *dense, (5000, 0, 0.8), (6000, 6000, 0.5)]
    assert_same_rows(
        one_to_one(create_small_dataframe(spark, links, LINK_SCHEMA), max_edges),
        basics.greedy_links(links, True),
    )


def test_one_to_one_expansion_prunes_candidates_with_duplicates_on_both_sides(spark):
    rng = random.Random(9)
    rows_by_side = [
        list(enumerate(rng.choices(range(5), [60, 1, 1, 1, 1], k=size)))
        for size in (400, 300)
    ]
    scores = {
        pair: rng.choice([0.6, 0.9, 0.95]) for pair in product(range(5), repeat=2)
    } | {(0, 0): 0.9}
    left, right = (
        DeduplicatedRecords(
            create_small_dataframe(spark, rows, "key bigint, kind int"), "key", ["kind"]
        )
        for rows in rows_by_side
    )
    profile_links = [
        (a.key, b.key, scores[a.kind, b.kind], a["_copies"], b["_copies"])
        for a, b in product(left.profiles.collect(), right.profiles.collect())
    ]
    links_df = create_small_dataframe(
        spark, profile_links, f"{LINK_SCHEMA}, copies_l bigint, copies_r bigint"
    )
    candidates = materialize(expand_one_to_one_candidates(links_df, left, right))
    all_links = [(a, b, scores[x, y]) for (a, x), (b, y) in product(*rows_by_side)]
    assert candidates.count() < len(all_links) / 3
    assert_same_rows(one_to_one(candidates), basics.greedy_links(all_links, True))


def test_hot_key_is_aggregated_by_score_before_window(spark, capsys, monkeypatch):
    def explain_and_materialize(df):
        df.explain()
        return materialize(df)

    num_rows = 30_000
    monkeypatch.setattr(assignment, "stored", explain_and_materialize)
    hub, spokes = (
        DeduplicatedRecords(
            spark.range(n).selectExpr("id", "id AS kind"), "id", ["kind"]
        )
        for n in (1, num_rows)
    )
    links = spark.range(num_rows).selectExpr(
        "0L id_l", "id id_r", "0.5D + id % 2 / 10 score", "1L copies_l", "1L copies_r"
    )
    assert_same_rows(
        one_to_one(expand_one_to_one_candidates(links, hub, spokes)), [(0, 1, 0.6)]
    )
    plan = capsys.readouterr().out
    assert "_salt" in plan and "partial_sum(copies_r" in plan[plan.index("Window") :]


@pytest.mark.parametrize("max_edges", [100, 100_000])
def test_salting_hot_keys_preserves_clusters_and_confidence_scores(
    spark, monkeypatch, capsys, max_edges
):
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 10)
    scores = {
        (min(n, 50), max(n, 50)): 600_000 + 1_000 * n for n in range(101) if n != 50
    }
    scores |= {(n, n + 1): 900_000 for n in range(0, 100, 2)}
    rows = [(*pair, score / 1e6, 1, 1) for pair, score in scores.items()]
    scored = create_small_dataframe(
        spark, rows, f"{LINK_SCHEMA}, copies_l bigint, copies_r bigint"
    )
    components = materialize(connected_components(scored))
    labels = materialize(
        average_linkage(scored, components, 0.5, max_edges).select("id", "cluster_id")
    )
    clusters = basics.average_linkage(list(range(101)), scores, 500_000)

    def expected_confidence(node):
        node_scores = [
            score
            for (a, b), score in scores.items()
            if node in (a, b) and clusters[a] == clusters[b]
        ]
        return sum(node_scores) / len(node_scores) / 1e6 if node_scores else None

    members = with_confidence(labels, scored)
    members.explain()
    assert "_salt" in capsys.readouterr().out
    assert_same_rows(
        members,
        [
            (node, cluster, expected_confidence(node))
            for node, cluster in clusters.items()
        ],
    )


def test_rejects_unknown_link_constraint(spark):
    with pytest.raises(ValueError, match="one-to-many"):
        apply_link_constraint(
            create_small_dataframe(spark, [], LINK_SCHEMA), "one-to-many"
        )


@pytest.mark.parametrize(
    "singles, rest",
    [("null", [(1, 1, None, 1)]), ("zero", [(1, 1, 0.0, 1)]), ("drop", [])],
)
def test_renumber_clusters_applies_singleton_mode(spark, singles, rest):
    rows = [(1, 1, None), (2, 2, 0.9), (3, 2, 0.8)]
    members = create_small_dataframe(
        spark, rows, "id int, cluster_id int, confidence_score double"
    )
    assert_same_rows(
        renumber_clusters(members, singles), [(2, 0, 0.9, 2), (3, 0, 0.8, 2), *rest]
    )
