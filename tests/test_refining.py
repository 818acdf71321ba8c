"""Tests that task-local component refinement matches the join-based implementation. All test data is synthetic."""

import random
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from entitylink.functions.text_table import TextTable
from entitylink.operators import hierarchy, refining
from entitylink.operators.block_scoring import BlockScorer
from entitylink.plans.supervised import Deduplication
from entitylink.runtime import create_small_dataframe
from tests.brute_force import basics
from tests.test_block_scoring import CLASSIFIER, MATCHER


@pytest.mark.parametrize("rounds", [1, hierarchy.ARRAY_ROUNDS])
def test_vectorized_linkage_matches_sequential_merging(monkeypatch, rounds):
    monkeypatch.setattr(hierarchy, "ARRAY_ROUNDS", rounds)
    rng = random.Random(0)
    for _ in range(30):
        pairs = [
            (low, high)
            for low in range(40)
            for high in range(low + 1, min(low + 7, 40))
            if rng.random() < 0.8
        ]
        scores = {pair: 200_000 * rng.randrange(6) for pair in pairs}
        edge_scores = np.array(list(scores.values()))
        sizes = np.ones(40, np.int64)
        labels = hierarchy.average_linkage_by_row(
            *np.transpose(pairs), edge_scores, sizes, 300_000
        )
        assert dict(enumerate(labels.tolist())) == basics.average_linkage(
            list(range(40)), scores, 300_000
        )


@pytest.mark.parametrize("rounds", [1, hierarchy.ARRAY_ROUNDS])
def test_merged_cluster_defers_merge_when_external_neighbour_may_score_higher(
    monkeypatch, rounds
):
    monkeypatch.setattr(hierarchy, "ARRAY_ROUNDS", rounds)
    graph = (
        np.array([0, 0, 1]),
        np.array([1, 2, 2]),
        np.array([900_000, 600_000, 600_000]),
        np.ones(3, np.int64),
    )
    assert hierarchy.average_linkage_by_row(
        *graph, 500_000, np.array([800_000, 700_000, 0])
    ).tolist() == [0, 0, 2]
    assert hierarchy.average_linkage_by_row(
        *graph, 500_000, np.array([800_000, 300_000, 0])
    ).tolist() == [0, 0, 0]


def test_mean_scores_of_large_clusters_are_compared_exactly():
    """Both means round to the same double, but the second is greater in exact arithmetic."""
    sizes = np.array([1, 10_000_001, 10_000_000])
    edges = np.array([0, 0]), np.array([1, 2]), 900_000 * sizes[1:] + 1
    assert hierarchy.average_linkage_by_row(*edges, sizes, 500_000).tolist() == [
        0,
        1,
        0,
    ]


@pytest.mark.parametrize("key", ["key", "string(key)"])
def test_refinement_matches_join_based_result_for_small_and_large_components(
    spark, monkeypatch, key
):
    rng, rows = random.Random(2), []
    for shelf in range(40):
        words = [f"{word}{shelf}" for word in ("red", "kettle", "kéttle", "pan", "lid")]
        for _ in range(shelf + 1):
            rows.append(
                (
                    len(rows),
                    " ".join(rng.choices(words, k=rng.randrange(4))) or None,
                    shelf,
                )
            )
    rows += [
        (None, "no key", 50),
        (2000, "no keys", 50),
        (2001, "one key a", 51),
        (2001, "one key b", 51),
    ]
    rows += [(2002, "one key c", 51), (2003, None, None), (2004, None, None)]
    records = create_small_dataframe(
        spark, rows, "key long, name string, shelf int"
    ).selectExpr(f"{key} AS key", "name", "shelf")

    def collect_members():
        return sorted(
            Deduplication(records, "key", MATCHER)
            .refined(0.6, confidence=True)
            .collect(),
            key=repr,
        )

    monkeypatch.setattr(refining, "SMALL_COMPONENT_RECORDS", 15)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "11")
    try:
        actual = collect_members()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    monkeypatch.setattr(BlockScorer, "fits", lambda *_: False)
    assert actual == collect_members()
    assert any(row.cluster_id != row.component_id for row in actual)


def test_unmatched_records_form_singleton_clusters(spark):
    records = spark.range(5).selectExpr(
        "id AS key", "md5(string(id)) AS name", "1 AS shelf"
    )
    members = (
        Deduplication(records, "key", MATCHER).refined(0.9, confidence=True).collect()
    )
    assert sorted(map(tuple, members)) == [(key, key, key, None) for key in range(5)]


def test_edit_similarity_never_exceeds_upper_bound():
    rng = random.Random(0)
    alphabets = ["a", "ab", "abé東😀 ", "".join(map(chr, range(0x4E00, 0x4F80)))]
    texts = [
        "".join(rng.choices(alphabet, k=length))
        for length in (0, 1, 2, 3, 9, 70, 400)
        for alphabet in alphabets
    ]
    texts += [text[1:] + "x" for text in texts]
    table = TextTable(pa.array(texts))
    pairs = np.divmod(np.arange(len(texts) ** 2), len(texts))
    assert (table.similarity_ceilings(*pairs) >= table.edit_similarities(*pairs)).all()


def test_upper_bound_pruning_keeps_matches_with_negative_weight(spark):
    matcher = replace(
        MATCHER,
        classifier=replace(CLASSIFIER, intercept=2.0, weights={"name_sim": -6.0}),
    )
    records = create_small_dataframe(
        spark, [(1, "abcd", 1), (2, "dcba", 1)], "key long, name string, shelf int"
    )
    assert [
        row.cluster_id
        for row in Deduplication(records, "key", matcher).components(0.5).collect()
    ] == [1, 1]
