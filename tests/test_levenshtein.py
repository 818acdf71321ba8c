"""Tests that vectorized Levenshtein distances match Spark's built-in function."""

import random
from itertools import product

from pyspark.sql import functions as F

from entitylink.functions.levenshtein import bulk_levenshtein
from entitylink.jobs.store_pairs import store_matcher
from entitylink.runtime import create_small_dataframe
from tests.comparing import assert_same_rows, get_executed_plan, collect_rows


def test_bulk_levenshtein_matches_builtin_at_length_boundaries(spark):
    rng = random.Random(2)
    lengths = [0, 1, 2, 7, 30, 63, 64, 65, 128, 129]
    texts = [
        None,
        "é",
        "ab🛒",
        *("".join(rng.choices("abc\0", k=length)) for length in lengths * 3),
    ]
    pairs = create_small_dataframe(spark, product(texts, texts), "x string, y string")
    actual = pairs.withColumn("edits", bulk_levenshtein(F.col("x"), F.col("y")))
    assert_same_rows(
        actual, collect_rows(pairs.withColumn("edits", F.levenshtein("x", "y")))
    )


def test_vectorized_scoring_matches_score_expression(spark):
    # The store records are synthetic.
    stores = enumerate(
        product(
            ["corner shop", "córner shop", None],
            ["1 high st", "9 low rd"],
            ["1"],
            ["55", "56"],
        )
    )
    schema = "key int, store_name string, address string, zip_code string, phone string"
    matcher = store_matcher(spark)
    records = create_small_dataframe(
        spark, [(key, *store) for key, store in stores], schema
    )
    scored = matcher.scored_pairs(records, "key")
    assert_same_rows(
        scored,
        collect_rows(
            matcher.candidates(records, "key").select("l.key", "r.key", matcher.score())
        ),
    )
    assert "ArrowEvalPython" in get_executed_plan(scored)
