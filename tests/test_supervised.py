"""Tests for training, and for deduplication and linkage when a third of the records are exact duplicates of one record."""

import pytest
from pyspark.sql import functions as F

from entitylink.jobs.inputs import load_packaged_config
from entitylink.operators import classifier, predicate_learning
from entitylink.operators.assignment import MANY_TO_ONE, ONE_TO_ONE
from entitylink.operators.features import (
    Field,
    pair_features,
    prepare_records,
    register_comparator,
)
from entitylink.plans.matcher import Matcher
from entitylink.plans.supervised import Deduplication, link
from entitylink.plans.training import load_or_train, get_recall_warning, train_matcher
from entitylink.runtime import create_small_dataframe
from tests.comparing import assert_same_rows

NUM_COPIES = 20_000


def shops(spark):
    """Return `NUM_COPIES` identical store records (200 million pairs), then `NUM_COPIES` stores with two records each."""
    store_id_expr = f"IF(id < {NUM_COPIES}, -1, id DIV 2)"
    columns = ("store_name", "address", "zip_code", "phone")
    return spark.range(3 * NUM_COPIES).selectExpr(
        "id",
        *[f"left(md5({store_id_expr} || '{name}'), 12) {name}" for name in columns],
    )


def pair_by_id_offset(records_df, offset):
    left_df, right_df = (records_df.select(F.struct("*").alias(side)) for side in "lr")
    return left_df.join(right_df, F.expr(f"l.id + {offset} = r.id"))


def test_exact_duplicates_do_not_degrade_learned_blocking_and_are_not_compared(spark):
    records_df = shops(spark)
    training_df = records_df.filter(f"id BETWEEN {NUM_COPIES} AND {NUM_COPIES + 99}")
    labels_df = pair_by_id_offset(training_df, 1).withColumn(
        "label", F.expr("int(l.id % 2 = 0)")
    )
    matcher = train_matcher(
        labels_df, [Field("store_name"), Field("address", "JaroWinkler")], [records_df]
    )
    assert [
        predicate for predicate in matcher.predicates if predicate.name != "identical"
    ]
    clusters_df = Deduplication(records_df, "id", matcher).refined(0.5, confidence=True)
    expected_condition = (
        f"cluster_id = IF(id < {NUM_COPIES}, 0, id - id % 2) AND confidence_score = 1"
    )
    assert clusters_df.filter(expected_condition).count() == 3 * NUM_COPIES


@pytest.mark.parametrize(
    "constraint, partner",
    [
        (ONE_TO_ONE, "id_l"),
        (MANY_TO_ONE, f"IF(id_l < {NUM_COPIES}, 0, id_l - id_l % 2)"),
    ],
)
def test_links_exact_duplicates_on_both_sides_without_generating_all_pairs(
    spark, constraint, partner
):
    links_df = link(
        shops(spark),
        shops(spark),
        "id",
        Matcher.from_dict(load_packaged_config("store_matcher")),
        0.5,
        constraint,
    )
    assert tuple(
        links_df.selectExpr("count(*)", f"count_if(id_r = {partner})").first()
    ) == (3 * NUM_COPIES, 3 * NUM_COPIES)


def create_firms_df(spark, num_rows):
    """Create synthetic firms in 50 towns with a common name prefix and suffix. Each has one duplicate with a typo."""
    core_name_expr = "overlay(left(md5(string(id DIV 2)), 12) PLACING IF(id % 2 = 1, 'x', '') FROM int(id DIV 2 % 12 + 1))"
    name_expr = f"'northern ' || {core_name_expr} || ' holdings' AS name"
    return spark.range(num_rows).selectExpr(
        "id", name_expr, "string(id DIV 2 % 50) AS town"
    )


def create_firm_labels_df(spark):
    training_df = create_firms_df(spark, 400)
    pairs_df = pair_by_id_offset(training_df, 1).unionByName(
        pair_by_id_offset(training_df, 100)
    )
    return pairs_df.withColumn("label", F.expr("int(l.id DIV 2 = r.id DIV 2)"))


@pytest.mark.parametrize("rows", [2_000, 20_000])
def test_learned_blocking_maintains_recall_across_dataset_sizes(spark, rows):
    matcher = train_matcher(
        create_firm_labels_df(spark),
        [Field("name"), Field("town", "Exact")],
        [create_firms_df(spark, rows)],
    )
    matches_df = matcher.matches(
        matcher.prepare(create_firms_df(spark, rows), "id"), "id", 0.5
    )
    assert get_recall_warning(matcher) is None
    assert matches_df.filter("id_l DIV 2 = id_r DIV 2").count() >= 0.97 * rows / 2


def test_distributed_training_matches_local_training(spark, monkeypatch):
    def train():
        return train_matcher(
            create_firm_labels_df(spark), [Field("name")], [create_firms_df(spark, 400)]
        )

    local_matcher = train()
    monkeypatch.setattr(predicate_learning, "MAX_COLLECTED_PATTERNS", 1)
    monkeypatch.setattr(classifier, "EXAMPLES_PER_TASK", 400)
    distributed_matcher = train()
    assert distributed_matcher.predicates == local_matcher.predicates
    assert distributed_matcher.classifier.weights == pytest.approx(
        local_matcher.classifier.weights, rel=1e-4
    )


def test_single_class_labels_fall_back_to_exact_matching(spark, tmp_path, caplog):
    records_df = create_small_dataframe(
        spark,
        [(1, "a"), (2, "a"), (3, "ab"), (4, None), (5, None)],
        "id int, name string",
    )
    positive_labels_df = pair_by_id_offset(records_df, 1).withColumn("label", F.lit(1))
    matcher = load_or_train(
        str(tmp_path), lambda: positive_labels_df, [Field("name")], [records_df]
    )
    assert (
        "identical records only" in caplog.text
        and "only identical" in get_recall_warning(matcher)
    )
    assert Matcher.load(spark, str(tmp_path)) is None
    assert_same_rows(
        Deduplication(records_df, "id", matcher).components(0.5),
        [(1, 1), (2, 1), (3, 3), (4, 4), (5, 5)],
    )


def test_registered_comparator_is_available_as_field_type(spark):
    with pytest.raises(ValueError, match="unknown type"):
        Field("name", "Length")
    register_comparator(
        "Length", {"gap": lambda left, right: F.abs(left - right)}, prepare=F.length
    )
    fields = [Field.from_dict({"field": "name", "type": "Length", "has missing": True})]
    records_df = create_small_dataframe(
        spark, [(1, "a"), (2, "abc"), (3, None)], "id int, name string"
    )
    features = pair_features(fields)
    assert list(features) == ["name_gap", "name_missing"]
    assert_same_rows(
        pair_by_id_offset(prepare_records(records_df, "id", fields), 1).select(
            *features.values()
        ),
        [(2, 0), (0, 1)],
    )
