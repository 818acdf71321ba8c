"""Test column expressions against Python reference implementations on random text with edge-case characters."""

import random

import pytest
from pyspark.sql import functions as F

from entitylink.functions.alignment import affine_gap_distance, jaro_winkler
from entitylink.functions.columns import sql_string_literal, quoted
from entitylink.functions.scores import count_pairs_within
from entitylink.functions.similarity import (
    character_bag,
    edit_similarity,
    edit_similarity_ceiling,
)
from entitylink.functions.text import (
    clean_text,
    fold_accents,
    parse_price,
    tidy_product_text,
    tokens,
)
from entitylink.operators.records import clean_records
from entitylink.runtime import create_small_dataframe
from tests.brute_force import basics
from tests.comparing import assert_same_rows

ALPHABET = "abhwAB019  \t\r\n\"'-,/:é́ßẞ４ﬁЖ中🛒 \\"


def random_texts(count, alphabet, max_length, seed):
    rng = random.Random(seed)
    return [
        "".join(rng.choices(alphabet, k=rng.randint(0, max_length)))
        for _ in range(count)
    ]


def test_cleaning_and_tokenization_match_reference(spark):
    texts = random_texts(2000, ALPHABET, 12, seed=1)
    text_col = F.col("text")
    df = create_small_dataframe(
        spark, [(text,) for text in [*texts, None]], "text string"
    )
    expected = [
        (text, basics.clean(text), basics.clean_product(text), basics.tokens(text))
        for text in texts
    ]
    actual_df = df.select(
        text_col,
        clean_text(text_col),
        tidy_product_text(fold_accents(text_col)),
        tokens(text_col),
    )
    assert_same_rows(actual_df, [*expected, (None,) * 4])


def test_clean_records_uses_whole_stage_codegen(spark, capsys):
    records_df = spark.range(2).select(
        F.concat(F.lit(' "Café  '), "id", F.lit('"')).alias("a.b")
    )
    cleaned_df = clean_records(records_df, ["a.b"])
    assert_same_rows(cleaned_df, [("cafe 0",), ("cafe 1",)])
    cleaned_df.explain()
    plan_nodes = [
        line for line in capsys.readouterr().out.splitlines() if "lower(" in line
    ]
    assert plan_nodes and all(
        "*(" in node and "java_method" not in node for node in plan_nodes
    )


def test_parse_price(spark):
    prices = {
        "$12.50": 12.5,
        "€3": 3.0,
        "12": 2.0,
        "$": None,
        "$1.": None,
        "$.5": None,
        "$1e3": None,
        "$1\n": None,
    }
    df = create_small_dataframe(spark, [(text,) for text in prices], "text string")
    assert_same_rows(df.select("text", parse_price(F.col("text"))), prices.items())


def test_jaro_winkler_and_affine_gap_match_reference(spark):
    samples = [
        random_texts(1500, "abc🛒\0", 12, seed)
        + random_texts(20, "abcdefg ", 150, seed)
        for seed in (3, 4)
    ]
    pairs = list(zip(*samples))
    df = create_small_dataframe(
        spark, [*pairs, ("a", None), (None, None)], "a string, b string"
    )
    actual_df = df.select(
        "a",
        "b",
        jaro_winkler(F.col("a"), F.col("b")),
        affine_gap_distance(F.col("a"), F.col("b")),
    )
    expected = [
        (a, b, basics.jaro_winkler(a, b), basics.affine_gap(a, b)) for a, b in pairs
    ]
    assert_same_rows(actual_df, [*expected, ("a", None, None, None), (None,) * 4])


def test_edit_similarity_ceiling_is_an_upper_bound(spark):
    samples = [
        random_texts(3000, "aab1AÁ🛒 ", 9, seed) + random_texts(50, ALPHABET, 200, seed)
        for seed in (5, 6)
    ]
    text_cols = F.col("a"), F.col("b")
    slack = edit_similarity_ceiling(*map(character_bag, text_cols)) - edit_similarity(
        *text_cols
    )
    min_slack, mean_slack = (
        create_small_dataframe(spark, zip(*samples), "a string, b string")
        .agg(F.min(slack), F.avg(slack))
        .first()
    )
    assert min_slack == 0 and mean_slack < 0.3


def test_jaro_winkler_matches_published_values(spark):
    expected = [
        ("MARTHA", "MARHTA", 0.961),
        ("DWAYNE", "DUANE", 0.840),
        ("DIXON", "DICKSONX", 0.813),
    ]
    df = create_small_dataframe(spark, expected, "a string, b string, value double")
    assert_same_rows(
        df.select("a", "b", jaro_winkler(F.col("a"), F.col("b"))),
        expected,
        tolerance=5e-4,
    )


def test_affine_gap_rejects_invalid_gap_costs(spark):
    with pytest.raises(ValueError):
        affine_gap_distance(F.lit("a"), F.lit("b"), gap_open=1, gap_extend=2)


def test_pair_counts_beyond_bigint_range_do_not_overflow(spark):
    assert spark.range(1).select(count_pairs_within(F.lit(10**12 + 1))).first()[
        0
    ] == basics.pairs_of(10**12 + 1)


def test_escapes_sql_literals_and_identifiers(spark):
    name = "it's a `b`.\\c"
    assert spark.range(1).selectExpr(
        f"{sql_string_literal(name)} AS {quoted(name)}"
    ).first().asDict() == {name: name}
