"""Test that clustering with learned blocking writes few pairs to disk. All test data is synthetic."""

from entitylink.operators.classifier import PairClassifier
from entitylink.operators.features import Field
from entitylink.operators.predicates import Predicate
from entitylink.plans.matcher import Matcher
from entitylink.plans.supervised import Deduplication
from tests.comparing import assert_same_rows, collect_rows
from tests.costs import measure_disk_usage

NUM_RECORDS = 600
NUM_PAIRS = NUM_RECORDS * (NUM_RECORDS - 1) // 2
NAME_CLASSIFIER = PairClassifier(
    (Field("name"), Field("serial", "Exact")), -40.0, {"name_sim": 42.0}
)
MATCHER = Matcher(
    NAME_CLASSIFIER, predicates=(Predicate.of("shelf", "shelf", "whole"),)
)
EQUAL_NAME_SCORE = 0.880797
OUTPUT_COLUMNS = "id", "cluster_id", "confidence_score"


def build_single_block_deduplication(spark, name_expr):
    records_df = spark.range(NUM_RECORDS).selectExpr(
        "id AS key", f"{name_expr} AS name", "id AS serial", "'a' AS shelf"
    )
    return Deduplication(records_df, "key", MATCHER)


def test_large_component_pairs_are_not_materialized(spark):
    def collect_members():
        return collect_rows(
            build_single_block_deduplication(spark, "'red kettle'")
            .components(0.5, confidence=True)
            .select(*OUTPUT_COLUMNS)
        )

    actual, disk_usage = measure_disk_usage(spark, collect_members)
    assert_same_rows(actual, [(key, 0, EQUAL_NAME_SCORE) for key in range(NUM_RECORDS)])
    assert disk_usage < 10 * NUM_PAIRS


def test_refinement_does_not_materialize_cross_component_pairs(spark):
    def collect_members():
        deduplication = build_single_block_deduplication(spark, "md5(string(id DIV 2))")
        return collect_rows(
            deduplication.refined(
                deduplication.best_threshold(2), confidence=True
            ).select(*OUTPUT_COLUMNS)
        )

    actual, disk_usage = measure_disk_usage(spark, collect_members)
    assert_same_rows(
        actual, [(key, key - key % 2, EQUAL_NAME_SCORE) for key in range(NUM_RECORDS)]
    )
    assert disk_usage < 10 * NUM_PAIRS


def test_refinement_does_not_shuffle_small_component_pairs(spark):
    def collect_members():
        return collect_rows(
            build_single_block_deduplication(spark, "'red kettle'")
            .refined(0.5, confidence=True)
            .select(*OUTPUT_COLUMNS)
        )

    actual, disk_usage = measure_disk_usage(spark, collect_members)
    assert_same_rows(actual, [(key, 0, EQUAL_NAME_SCORE) for key in range(NUM_RECORDS)])
    assert disk_usage < 5 * NUM_PAIRS
