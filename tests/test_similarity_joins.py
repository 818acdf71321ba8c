"""Tests for exact similarity joins against brute force, and for learned blocking based on those joins."""

import random
import string
from itertools import combinations

import pytest

from entitylink.operators import edit_join, jaro_winkler_join
from entitylink.operators.features import Field
from entitylink.operators.index_predicates import (
    IndexPredicate,
    ValueIndex,
    index_predicates,
)
from entitylink.plans.matcher import Matcher
from entitylink.plans.supervised import Deduplication
from entitylink.plans.training import learn_blocking, train_matcher
from entitylink.runtime import create_small_dataframe
from tests.brute_force import basics as b
from tests.comparing import assert_same_rows, collect_rows
from tests.costs import measure_disk_usage
from tests.odd_tables import EDGE_CASE_TEXTS


def apply_random_edits(text, num_edits, rng, alphabet="abcé🛒 "):
    for _ in range(num_edits):
        position = rng.randrange(len(text) + 1)
        text = (
            text[:position]
            + rng.choice(["", rng.choice(alphabet)])
            + text[position + rng.randrange(2) :]
        )
    return text


def generate_text_variants(lengths, alphabet):
    rng = random.Random(5)
    originals = ["".join(rng.choices(alphabet, k=length)) for length in lengths]
    texts = {
        apply_random_edits(text, num_edits, rng)
        for text in originals
        for num_edits in (0, 1, 1, 2, 2, 3, 5, 9)
    }
    return sorted(texts.union(filter(None, EDGE_CASE_TEXTS)))


def create_values_df(spark, texts):
    return create_small_dataframe(
        spark, [(text,) for text in [*texts, None]], "value string"
    )


@pytest.mark.parametrize("threshold", [0.8, 0.88])
def test_jaro_winkler_join_matches_brute_force_and_prunes_most_pairs(
    spark, monkeypatch, threshold
):
    comparison_count = spark.sparkContext.accumulator(0)
    original_jaro_winkler = jaro_winkler_join.jaro_winkler_of_arrays

    def jaro_winkler_spy(left, right):
        comparison_count.add(len(left))
        return original_jaro_winkler(left, right)

    monkeypatch.setattr(jaro_winkler_join, "jaro_winkler_of_arrays", jaro_winkler_spy)
    monkeypatch.setattr(jaro_winkler_join, "MAX_PIECE_TEXTS", 16)
    # Boundary case: at these lengths, four matching characters are just enough to reach 0.88.
    texts = sorted(
        {
            *generate_text_variants(range(1, 60, 2), string.ascii_lowercase),
            "wxyz",
            "wxyz123456",
            "xwzy",
        }
        - {""}
    )
    all_pairs = [(x, y, b.jaro_winkler(x, y)) for x, y in combinations(texts, 2)]
    expected = [pair for pair in all_pairs if round(pair[2], 6) >= threshold]
    assert_same_rows(
        jaro_winkler_join.jaro_winkler_join(create_values_df(spark, texts), threshold),
        expected,
    )
    assert len(expected) <= comparison_count.value < 0.1 * b.pairs_of(len(texts))


@pytest.mark.parametrize("max_edits", [1, 2])
def test_edit_join_matches_brute_force_around_long_text_threshold(spark, max_edits):
    texts = generate_text_variants([0, 1, 2, 3, 4, 9, *range(45, 53), 300], "aaabc")
    expected = [
        (x, y, b.levenshtein(x, y))
        for x, y in combinations(texts, 2)
        if b.within_edit_distance(x, y, max_edits)
    ]
    assert_same_rows(
        edit_join.edit_join(create_values_df(spark, texts), max_edits), expected
    )


def test_edit_join_finds_all_pairs_for_skewed_variant(spark):
    skewed_texts = [
        f"shop {chr(0x4E00 + offset)}"
        for offset in range(edit_join.MAX_TEXTS_PER_VARIANT + 1)
    ]
    expected = [(x, y, 1) for x, y in combinations(skewed_texts, 2)] + [
        ("mart", "marts", 1)
    ]
    assert_same_rows(
        edit_join.edit_join(
            create_values_df(spark, [*skewed_texts, "mart", "marts"]), 1
        ),
        expected,
    )


def test_edit_join_does_not_shuffle_text_variants(spark):
    rng = random.Random(8)
    texts = ["".join(rng.choices(string.ascii_lowercase, k=40)) for _ in range(1_000)]
    values_df = create_values_df(spark, [*texts, f"{texts[0]}xy"])
    actual, disk_bytes = measure_disk_usage(
        spark, lambda: collect_rows(edit_join.edit_join(values_df, 2))
    )
    assert actual == [(texts[0], f"{texts[0]}xy", 2)] and disk_bytes < 2_000 * len(
        texts
    )


def test_index_predicates_return_exact_pairs_and_counts_across_two_tables(spark):
    rng = random.Random(6)
    words = [
        "the",
        "the",
        "the",
        "shop",
        "shop",
        "shops",
        "mart",
        "deli",
        "north",
        "7",
        "!",
    ]
    sides = [
        [
            None,
            "!",
            *(" ".join(rng.choices(words, k=rng.randint(1, 4))) for _ in range(50)),
        ]
        for _ in "lr"
    ]
    predicates, expected, counts = index_predicates(["name"]), {}, {}
    for predicate_id, predicate in enumerate(predicates):
        similar_pairs = b.similar_value_pairs(
            sides[0] + sides[1], predicate.measure, predicate.bound
        )
        pairs = [
            (x, y)
            for x, left in enumerate(sides[0])
            for y, right in enumerate(sides[1])
            if (left, right) in similar_pairs
        ]
        expected, counts[predicate] = dict.fromkeys(
            pairs, predicate_id
        ) | expected, len(pairs)
    index = ValueIndex(
        [
            create_small_dataframe(spark, enumerate(side), "key int, name string")
            for side in sides
        ],
        predicates,
    )
    assert (
        index.comparisons(limit=counts[predicates[0]] // 2) == {}
        and index.comparisons() == counts
    )
    assert_same_rows(
        index.pairs("key", predicates),
        [(*pair, predicate_id) for pair, predicate_id in expected.items()],
    )


def test_rejects_unknown_similarity_measure():
    with pytest.raises(ValueError, match="choose"):
        IndexPredicate("name", "cosine", 0)


def test_similarity_blocking_handles_typos_in_every_field(spark, tmp_path):
    rng, fields = random.Random(7), [Field("name")]
    names = ["".join(rng.choices(string.ascii_lowercase, k=8)) for _ in range(120)]
    # One typo near each end leaves no word, affix or half of a name intact.
    misspelled_names = [f"{name[:2]}é{name[3:5]}é{name[6:]}" for name in names]
    labeled_pairs = [
        ((names[n],), (misspelled_names[n + 1 - label],), label)
        for n in range(60)
        for label in (0, 1)
    ]
    labels = create_small_dataframe(
        spark,
        labeled_pairs,
        "l struct<name: string>, r struct<name: string>, label int",
    )
    records = create_small_dataframe(
        spark, enumerate(names + misspelled_names), "key int, name string"
    )
    assert learn_blocking(labels.filter("label = 1"), fields, [records]).recall < 0.5

    train_matcher(labels, fields, [records], by_similarity=True).save(
        spark, str(tmp_path)
    )
    matcher = Matcher.load(spark, str(tmp_path))
    assert [predicate.name for predicate in matcher.index_predicates] == [
        "name:edit2"
    ] and matcher.blocking_recall == 1
    clusters = (
        Deduplication(records, "key", matcher)
        .components(0.5)
        .select("id", "cluster_id")
    )
    assert sorted(collect_rows(clusters)) == [(key, key % 120) for key in range(240)]
