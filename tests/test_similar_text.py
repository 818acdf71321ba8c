"""Tests that near-duplicate strings are found even when they are short. The misspellings are synthetic."""

import random
import string
from itertools import combinations

import pytest

from entitylink.operators.similar_text import find_similar_texts
from entitylink.runtime import create_small_dataframe
from tests.brute_force.basics import jaro_winkler
from tests.costs import measure_disk_usage


def add_typo(text, rng):
    position = rng.randrange(1, len(text) - 1)
    letter = rng.choice(string.ascii_lowercase)
    first, second = text[position : position + 2]
    replacement = rng.choice(
        [second, letter + first + second, letter + second, second + first]
    )
    return text[:position] + replacement + text[position + 2 :]


@pytest.mark.parametrize(
    "title",
    ["editorial", "guest editorial", "on the very long and wordy titles of papers"],
)
def test_finds_misspellings_with_high_recall_and_no_false_positives(spark, title):
    rng = random.Random(12)
    texts = sorted({add_typo(title, rng) for _ in range(120)})
    expected = {
        pair for pair in combinations(texts, 2) if round(jaro_winkler(*pair), 6) >= 0.94
    }
    df = create_small_dataframe(
        spark, [(text,) for text in [*texts, texts[0], "", None]], "text string"
    )
    actual = {row[:2] for row in find_similar_texts(df, 0.94).collect()}
    assert actual <= expected and len(actual) >= 0.9 * len(expected)


def test_full_key_list_is_not_shuffled_for_each_blocking_key(spark):
    rng = random.Random(13)
    titles = ["".join(rng.choices(string.ascii_lowercase, k=60)) for _ in range(500)]
    df = create_small_dataframe(
        spark,
        [(title + suffix,) for title in titles for suffix in ("", "s")],
        "text string",
    )
    actual, disk_bytes = measure_disk_usage(
        spark, lambda: {row[:2] for row in find_similar_texts(df, 0.94).collect()}
    )
    assert actual == {
        (title, f"{title}s") for title in titles
    } and disk_bytes < 1_800 * 2 * len(titles)
