"""Tests that the Jaro-Winkler join filters never drop a matching pair. All test data is synthetic."""

import random
import string
from itertools import combinations, product

import pyarrow as pa
import pytest

from entitylink.functions.alignment import jaro_winkler_of_arrays
from entitylink.operators import jaro_winkler_join as joins
from entitylink.runtime import create_small_dataframe


def create_values_df(spark, texts):
    return create_small_dataframe(spark, [(text,) for text in texts], "value string")


def pairs_meeting_threshold(pairs, threshold):
    similarities = jaro_winkler_of_arrays(*map(pa.array, zip(*pairs))).to_pylist()
    return sorted(
        pair
        for pair, similarity in zip(pairs, similarities)
        if round(similarity, 6) >= threshold
    )


def generate_misspellings(seed):
    rng, texts = random.Random(seed), set()
    for length in (1, 3, 5, 12, 40, 62, 64, 126, 130, 260):
        chars = rng.choices("abcdefghij é東😀", k=length)
        for _ in range(25):
            position = rng.randrange(len(chars))
            chars.insert(
                rng.randrange(len(chars)),
                chars.pop(position) if rng.random() < 0.7 else "z",
            )
            texts.add("".join(chars))
    return sorted(texts)


@pytest.mark.parametrize("threshold", [0.8, 0.88, 0.94])
def test_join_finds_all_matches_across_string_lengths(spark, threshold):
    texts = generate_misspellings(0)
    actual = joins.jaro_winkler_join(
        create_values_df(spark, texts), threshold
    ).collect()
    assert sorted(row[:2] for row in actual) == pairs_meeting_threshold(
        list(combinations(texts, 2)), threshold
    )


def test_most_anagram_pairs_are_pruned_before_scoring(monkeypatch):
    rng, batch_sizes = random.Random(0), []

    def jaro_winkler_spy(left, right):
        batch_sizes.append(len(left))
        return jaro_winkler_of_arrays(left, right)

    monkeypatch.setattr(joins, "jaro_winkler_of_arrays", jaro_winkler_spy)
    texts = ["".join(rng.sample(string.ascii_letters, 52)) for _ in range(300)]
    joins._compare_tile(
        0.94,
        pa.table(
            {"value": texts} | dict.fromkeys(("piece", "low", "high"), [0] * len(texts))
        ),
    )
    assert sum(batch_sizes) < len(texts)


def test_two_table_join_returns_only_cross_table_pairs(spark):
    texts = generate_misspellings(1)
    left_texts, right_texts = texts[::2], texts[::3]
    actual = joins.jaro_winkler_join(
        create_values_df(spark, left_texts), 0.88, create_values_df(spark, right_texts)
    ).collect()
    cross_pairs = [
        (left, right)
        for left, right in product(left_texts, right_texts)
        if left != right
    ]
    assert sorted(row[:2] for row in actual) == pairs_meeting_threshold(
        cross_pairs, 0.88
    )
    assert joins.jaro_winkler_join(
        create_values_df(spark, left_texts), 0.88, create_values_df(spark, [])
    ).isEmpty()
