import random
import re
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from entitylink.llm.basic_factors import find_maximal_runs
from entitylink.llm.batches import sizes_to_offsets
from entitylink.llm.periodic_runs import collapse_periodic_runs, find_periodic_runs
from tests.llm.brute_force import all_runs, collapsed, words_of
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    by_id,
    create_documents_df,
    random_words,
    table,
)

NESTED_REPEATS = st.recursive(
    st.text("abc", min_size=1, max_size=3),
    lambda inner: st.lists(
        st.tuples(inner, st.integers(1, 7), st.integers(0, 9)), min_size=1, max_size=3
    ).map(
        lambda parts: "".join(
            part * repeats + part[:remainder] for part, repeats, remainder in parts
        )[:400]
    ),
    max_leaves=6,
)


def assert_finds_all_runs(sequences, min_length):
    offsets = sizes_to_offsets([len(seq) + 1 for seq in sequences])
    symbols = np.frombuffer("".join(f"{seq}$" for seq in sequences).encode(), np.uint8)
    assert list(zip(*find_maximal_runs(symbols, offsets, min_length))) == [
        (offset + start, length, period)
        for offset, seq in zip(offsets, sequences)
        for start, length, period in all_runs(seq, min_length)
    ]


@pytest.mark.parametrize("min_length", [0, 7, 12])
def test_finds_runs_in_all_short_binary_sequences(min_length):
    assert_finds_all_runs(
        ["".join(chars) for size in range(14) for chars in product("ab", repeat=size)],
        min_length,
    )


@settings(deadline=None, database=None, max_examples=400)
@given(st.lists(NESTED_REPEATS, min_size=1, max_size=3), st.sampled_from([2, 12, 40]))
def test_finds_nested_runs(sequences, min_length):
    assert_finds_all_runs(sequences, min_length)


def test_finds_runs_in_highly_repetitive_sequences():
    previous, fibonacci = "a", "ab"
    while len(fibonacci) < 900:
        previous, fibonacci = fibonacci, fibonacci + previous
    padded = [
        "a" * lead + ("b" + "a" * 40) * 2 + "b" + "a" * tail
        for lead in (0, 17, 39, 70)
        for tail in (0, 22, 90)
    ]
    assert_finds_all_runs([fibonacci, "c" + ("aba" * 9 + "ab") * 2 + "c", *padded], 2)


def test_document_runs_match_brute_force(spark):
    line = " ".join(random_words(7, 1))
    texts = [*EDGE_CASE_TEXTS, "x " * 11, "x\t" * 12]
    texts += [
        f"{line}\n{line}",
        line,
        line,
        f"so {line} {line.upper()}",
        "é\x0bé " * 9,
    ]
    expected = [
        (len(words), all_runs(words), collapsed(words, all_runs(words)))
        for words in map(words_of, texts)
    ]
    rows = by_id(find_periodic_runs(create_documents_df(spark, texts)))
    assert [
        (row.n_words, list(map(tuple, row.runs)), row.collapsed) for row in rows
    ] == expected


def test_finds_runs_in_long_texts_with_duplicate_or_null_ids(spark):
    passage = [f"w{index}" for index in range(70_001)]
    docs = table(
        spark,
        [
            (1, "go " * 300_000),
            (1, "go " * 300_000),
            (None, " ".join(["once", *passage * 2, "w0"])),
        ],
    )
    assert [
        (row.doc_id, list(map(tuple, row.runs)), row.collapsed)
        for row in by_id(find_periodic_runs(docs))
    ] == [
        *[(1, [(0, 300_000, 1)], "go")] * 2,
        (None, [(1, 140_003, 70_001)], " ".join(["once", *passage])),
    ]


def test_collapse_preserves_whitespace_other_columns_and_texts_without_runs(spark):
    def collapse_text(text):
        runs = all_runs(words_of(text))
        dropped = {
            index
            for start, length, period in runs
            for index in range(start + period, start + length)
        }
        tokens = re.findall(r"\s*\S+|\s+", text or "", re.ASCII)
        return text and "".join(
            token for index, token in enumerate(tokens) if index not in dropped
        )

    rng = random.Random(4)
    texts = [
        *EDGE_CASE_TEXTS,
        "  Menu:\n" + "\tbuy it now\n" * 9 + "\nThe end. ",
        "go " * 11 + "go",
        "go",
    ]
    texts += [
        "".join(rng.choices(["é ", "é\r\n", "b\t", "é b "], [9, 3, 1, 2], k=80))
        for _ in range(40)
    ]
    docs = create_documents_df(spark, texts)
    rows = by_id(collapse_periodic_runs(docs))
    assert [row.text for row in rows] == list(map(collapse_text, texts))
    assert rows[len(EDGE_CASE_TEXTS)].text == "  Menu:\n\tbuy it now\n\nThe end. "
    assert [row[2:] for row in rows] == [row[2:] for row in by_id(docs)]


def test_collapse_handles_long_texts_and_duplicate_or_null_ids(spark):
    docs = table(spark, [(1, "go " * 300_000), (1, "go " * 300_000), (None, None)])
    assert [row[:2] for row in by_id(collapse_periodic_runs(docs))] == [
        (1, "go "),
        (1, "go "),
        (None, None),
    ]


def test_empty_input_returns_empty_result(spark):
    assert (
        find_periodic_runs(table(spark, [])).collect()
        == collapse_periodic_runs(table(spark, [])).collect()
        == []
    )
