"""Test that scoring blocks within tasks matches join-based pair scoring. All test data is synthetic."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from entitylink.functions.text_table import TextTable
from entitylink.operators import skew
from entitylink.operators.block_scoring import BlockScorer
from entitylink.operators.classifier import PairClassifier
from entitylink.operators.copies import DeduplicatedRecords, record_pair_count
from entitylink.operators.features import Field
from entitylink.operators.predicates import Predicate
from entitylink.plans.matcher import Matcher
from entitylink.plans.supervised import Deduplication
from entitylink.runtime import create_small_dataframe

WEIGHTS = {"name_sim": 6.0, "name_missing": 2.5, "shelf_equal": 1.0}
CLASSIFIER = PairClassifier(
    (Field("name", has_missing=True), Field("shelf", "Exact")), -4.0, WEIGHTS
)
PREDICATES = Predicate.of("words", "name", "words"), Predicate.of(
    "shelf", "shelf", "whole"
)
MATCHER = Matcher(CLASSIFIER, predicates=PREDICATES, identical_is_certain=True)


def test_edit_distances_match_spark_levenshtein_across_lengths(spark):
    rng = random.Random(0)
    lengths = [0, 1, 15, 16, 17, 32, 33, 63, 64, 65, 127, 128, 129, 200, 256, 257, 400]
    texts = [
        "".join(rng.choices(alphabet, k=length))
        for length in lengths
        for alphabet in ("a", "ab", "abé東😀 ")
    ]
    left_idx, right_idx = np.divmod(np.arange(len(texts) ** 2), len(texts))
    pairs_df = create_small_dataframe(
        spark,
        [(texts[a], texts[b]) for a, b in zip(left_idx, right_idx)],
        "a string, b string",
    )
    expected = [row[0] for row in pairs_df.selectExpr("levenshtein(a, b)").collect()]
    assert (
        TextTable(pa.array(texts)).distances(left_idx, right_idx).tolist() == expected
    )


@pytest.fixture
def small_tiles(spark, monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_PIECE", 15)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "11")
    yield
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_pairs_and_counts_match_join_based_scoring(spark, small_tiles):
    rng = random.Random(1)
    words = ["red", "kettle", "kéttle", "pan", "lid"]
    names = [
        " ".join(rng.choices(words, k=rng.randrange(4))) or None for _ in range(200)
    ]
    rows = [
        (key % 190 or None, name, rng.choice([1, 2, None]))
        for key, name in enumerate(names)
    ]
    records_df = create_small_dataframe(spark, rows, "key long, name string, shelf int")
    profiles_df = MATCHER.prepare(
        DeduplicatedRecords(records_df, "key", MATCHER.columns).profiles, "key"
    )
    expected = (
        MATCHER.scored_pairs(profiles_df, "key")
        .withColumn("pair_count", record_pair_count())
        .collect()
    )

    scorer = BlockScorer(CLASSIFIER, identical_is_certain=True)
    for threshold in (0.0, 0.5):
        actual = map(tuple, scorer.pairs(profiles_df, "key", threshold).collect())
        assert sorted(actual) == sorted(
            row[:-1] for row in expected if row.score >= threshold
        )
    expected_counts = Counter()
    for row in expected:
        expected_counts[row.score] += row.pair_count
    assert (
        dict(
            scorer.score_counts(profiles_df, "key")
            .groupBy("score")
            .sum("pair_count")
            .collect()
        )
        == expected_counts
    )


def test_clustering_with_learned_blocking_skips_candidate_pair_join(spark, monkeypatch):
    monkeypatch.delattr(Matcher, "candidates")
    records_df = spark.range(60).selectExpr(
        "id AS key", "md5(string(id DIV 2)) || id % 2 AS name", "1 AS shelf"
    )
    deduplication = Deduplication(records_df, "key", MATCHER)
    assert 0 < deduplication.best_threshold(2) < 1
    members = deduplication.refined(0.9, confidence=True).collect()
    assert {(row.id, row.cluster_id) for row in members} == {
        (key, key - key % 2) for key in range(60)
    }
    assert {row.confidence_score for row in members} == {0.94365}
