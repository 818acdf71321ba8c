import os
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from entitylink.llm import prefix_doubling, substring_dedup
from entitylink.llm.exact_dedup import content_hash, drop_exact_duplicates, exact_copies
from entitylink.llm.line_dedup import drop_repeated_lines, repeated_line_runs
from entitylink.llm.substring_dedup import remove_repeated_substrings
from entitylink.llm.suffix_array import permuted_lcp, build_suffix_array
from entitylink.runtime import create_small_dataframe
from tests.llm.brute_force import (
    maximal_repeated_runs,
    remove_repeated_runs,
    remove_repeated_windows,
)
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    by_id,
    create_documents_df,
    random_words,
    table,
    replace_random_words,
)

LONG_LINE = " ".join(random_words(40, 1))


@pytest.mark.parametrize("digest", [content_hash, lambda text: F.length(text) % 2])
def test_groups_only_byte_identical_texts_despite_hash_collisions(spark, digest):
    texts = EDGE_CASE_TEXTS + ["b", "A", "a", "é", "é", "a"]
    coalesced = [text or "" for text in texts]
    rows = by_id(exact_copies(create_documents_df(spark, texts), digest=digest))
    assert [(row.keep_id, row.group_size, row.kept) for row in rows] == [
        (coalesced.index(text), coalesced.count(text), coalesced.index(text) == i)
        for i, text in enumerate(coalesced)
    ]


def test_exact_deduplication_keeps_one_row_per_group(spark):
    docs = table(
        spark, [(1, "x"), (2, "x"), (2, "x"), (2, "y"), (None, "z"), (None, "z")]
    )
    rows = by_id(exact_copies(docs, keep="largest"))
    assert len(rows) == 6 and [row.doc_id for row in rows if row.kept] == [2, 2, None]
    deduped_df = drop_exact_duplicates(docs)
    assert deduped_df.columns == docs.columns and [
        row[:2] for row in by_id(deduped_df)
    ] == [(1, "x"), (2, "y"), (None, "z")]


@settings(deadline=None, database=None)
@given(
    st.one_of(
        st.binary(max_size=60),
        st.lists(st.sampled_from([b"\0", b"ab", b"aba", b"\xff"])).map(b"".join),
    )
)
def test_suffix_array_and_lcp_match_brute_force(text):
    data = np.frombuffer(text, np.uint8)
    suffix_array = build_suffix_array(data)
    suffixes = [text[start:] for start in suffix_array]
    assert suffixes == sorted(text[start:] for start in range(len(text)))
    expected_lcp = [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *suffixes], suffixes)
    ]
    assert permuted_lcp(data, suffix_array)[suffix_array].tolist() == expected_lcp


@pytest.mark.parametrize(
    "width, crowded, shard_bytes", [(100, 10_000, 2 << 20), (100, 3, 500), (7, 50, 500)]
)
def test_substring_removal_matches_brute_force(
    spark, monkeypatch, width, crowded, shard_bytes
):
    monkeypatch.setattr(substring_dedup, "CROWDED_OCCURRENCES", crowded)
    monkeypatch.setattr(substring_dedup, "SHARD_BYTES", shard_bytes)
    rng = random.Random(2)
    base_words = random_words(300, 2)
    texts = EDGE_CASE_TEXTS * 2 + [
        " ".join(replace_random_words(base_words, count, count)) for count in range(12)
    ]
    texts += [
        " ".join(
            [
                *random_words(15, seed),
                LONG_LINE[: 60 + seed],
                *random_words(15, -seed - 500),
            ]
        )
        for seed in range(80)
    ]
    texts += ["".join(rng.choices(["ab" * 20, "a" * 70, "é"], k=40)) for _ in range(8)]
    texts += [
        LONG_LINE[:99],
        LONG_LINE[:100],
        LONG_LINE[100:],
        " ".join(random_words(15_000, 3) + base_words),
    ]
    rows = by_id(remove_repeated_substrings(create_documents_df(spark, texts), width))
    actual = [
        (row.n_bytes, list(map(tuple, row.removed)), bytes(row.kept)) for row in rows
    ]
    assert actual == list(remove_repeated_windows(texts, width))


@pytest.mark.parametrize("min_chars, window_rows", [(0, 10_000), (14, 195)])
def test_line_removal_matches_brute_force(spark, monkeypatch, min_chars, window_rows):
    monkeypatch.setattr(prefix_doubling, "MAX_WINDOW_ROWS", window_rows)
    rng = random.Random(4)
    lines = ["a", "b", "c", "dé", " a\r", "", "  ", "eeeeee", "f" * 13]
    texts = EDGE_CASE_TEXTS * 2 + [
        "a\n" * 200,
        *[f"{'long ' * 200_000}\nend {n}" for n in range(2)],
    ]
    texts += [
        "\n".join(rng.choices([*lines, f"once {n}"], k=rng.randrange(25)))
        for n in range(150)
    ]
    rows = by_id(repeated_line_runs(create_documents_df(spark, texts), min_chars))
    removed_lines = [
        sorted({n for start, size, *_ in row.runs for n in range(start, start + size)})
        for row in rows
    ]
    assert list(zip(removed_lines, [row.text for row in rows])) == list(
        remove_repeated_runs(texts, min_chars)
    )
    assert [row.n_removed for row in rows] == list(map(len, removed_lines))
    assert [list(map(tuple, row.runs)) for row in rows] == list(
        maximal_repeated_runs(texts, min_chars)
    )


def test_distinguishes_contiguous_run_from_lines_copied_from_different_documents(spark):
    contiguous, scattered = (
        [f"{kind} {n}" for n in range(40)] for kind in ("together", "apart")
    )
    texts = [
        *scattered,
        "\n".join(["title", *contiguous]),
        "\n".join(contiguous),
        "\n".join(scattered),
    ]
    *_, contiguous_row, scattered_row = by_id(
        repeated_line_runs(create_documents_df(spark, texts))
    )
    assert list(map(tuple, contiguous_row.runs)) == [(0, 40, 40, 1)]
    assert list(map(tuple, scattered_row.runs)) == [(n, 1, n, 0) for n in range(40)]


def test_prefix_doubling_converges_to_suffix_array_ranks(spark):
    sequences = ["mississippi", "mississippi", "aaaaaa", "issa", "m"]
    suffixes = {
        (key, line): text[line:]
        for key, text in enumerate(sequences)
        for line in range(len(text))
    }
    first_chars = sorted(suffix[0] for suffix in suffixes.values())
    sorted_suffixes = sorted(suffixes.values())
    rows = [
        (pos, pos[1] + len(s), first_chars.index(s[0]), first_chars.count(s[0]))
        for pos, s in suffixes.items()
    ]
    initial_df = create_small_dataframe(
        spark, rows, "at struct<key: long, line: int>, end int, rank long, count long"
    )
    ranks = {
        tuple(row.at): row.rank
        for level in prefix_doubling.build_rank_tables(initial_df)
        for row in level.suffixes.collect()
    }
    assert ranks == {
        pos: sorted_suffixes.index(suffix) for pos, suffix in suffixes.items()
    }


def test_removes_short_duplicate_lines_adjacent_to_unique_text(spark):
    # The footer and texts are synthetic test data.
    footer = "All rights reserved."
    bodies = [" ".join(random_words(20, seed)) for seed in range(5)]
    docs = create_documents_df(
        spark, [f"{body}\n{footer}" for body in bodies] + ["Twice.", "Twice."]
    )
    assert [row.text for row in by_id(drop_repeated_lines(docs))] == [
        f"{bodies[0]}\n{footer}",
        *bodies[1:],
        "Twice.",
    ]


def test_duplicate_row_is_treated_as_later_occurrence(spark):
    docs = table(
        spark,
        [
            (1, LONG_LINE),
            (1, LONG_LINE),
            (2, None),
            (3, f"\n{LONG_LINE}"),
            (None, f"own\n{LONG_LINE}"),
        ],
    )
    deduped_df = drop_repeated_lines(docs)
    assert deduped_df.columns == docs.columns
    assert [row[:2] for row in by_id(deduped_df)] == [
        (1, LONG_LINE),
        (2, None),
        (None, "own"),
    ]
    retained_texts = sorted(
        row.kept.decode() for row in remove_repeated_substrings(docs).collect()
    )
    assert retained_texts == sorted([LONG_LINE, "", "", "\n", "own"])


@pytest.mark.parametrize(
    "operator", [exact_copies, repeated_line_runs, remove_repeated_substrings]
)
def test_empty_input_returns_empty_result(spark, operator):
    assert operator(table(spark, [])).collect() == []
