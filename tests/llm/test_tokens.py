import random
import zlib
from collections import Counter
from itertools import accumulate, groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from entitylink.llm.encoding import (
    TOKEN_ID,
    Encoder,
    load_tokenizer,
    resolve_tokenizer_path,
)
from entitylink.llm.packing import pack_chunks, assemble_sequences, tokenize_into_chunks
from entitylink.llm.packing_plan import best_fit_decreasing, plan_sequences
from entitylink.llm.queries import (
    COUNTING_VOCABULARY,
    TRAINING_VOCABULARY,
    build_sequence_layout,
    load_training_encoder,
)
from entitylink.llm.token_counts import count_bpe_tokens, token_count
from entitylink.llm.token_files import read_token_files, write_token_files
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    by_id,
    create_documents_df,
    random_words,
    table,
)

VOCABULARIES = [TRAINING_VOCABULARY, COUNTING_VOCABULARY]
TEXTS = EDGE_CASE_TEXTS + [
    " ".join(random_words(size, size)) for size in [*range(1, 120, 3), 9000]
]
ROWS = [*enumerate(TEXTS), (12, TEXTS[12]), (None, "no id")]


def random_mixed_texts(count):
    rng = random.Random(1)
    fragments = [
        *"    \n\t\r.,'abcSTİıŉßµªéÉΣ1́̈ \u0085　\x1c한😀",
        "<|endoftext|>",
        "'s",
        "'ll",
    ]
    return ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(count)]


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = load_tokenizer(resolve_tokenizer_path(TRAINING_VOCABULARY))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids + [1]


@pytest.mark.parametrize("by_words", [True, False])
@pytest.mark.parametrize("vocabulary", VOCABULARIES)
def test_token_ids_and_counts_match_reference_tokenizer(spark, vocabulary, by_words):
    path = resolve_tokenizer_path(vocabulary)
    texts = TEXTS + random_mixed_texts(3000)
    tokenizer = load_tokenizer(path)
    expected = [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    ids, offsets = Encoder.load(spark, path, 7, by_words).encode(
        pa.array([text or "" for text in texts])
    )
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == [
        [*token_ids, 7] for token_ids in expected
    ]
    counts_df = create_documents_df(spark, texts).select(
        "doc_id", token_count(spark, path, by_words=by_words).alias("tokens")
    )
    assert [row.tokens for row in by_id(counts_df)] == list(map(len, expected))


@pytest.mark.parametrize("added", ["plainword", "<two words>"])
def test_per_word_encoding_rejects_incompatible_added_tokens(spark, tmp_path, added):
    tokenizer = load_tokenizer(resolve_tokenizer_path(COUNTING_VOCABULARY))
    tokenizer.add_tokens([added])
    tokenizer.save(str(tmp_path / "extended.json"))
    with pytest.raises(ValueError, match="word by word"):
        Encoder.load(spark, str(tmp_path / "extended.json"), 1, by_words=True)


def test_bpe_merges_leftmost_pair_on_rank_tie():
    assert count_bpe_tokens(list("aaab"), {("a", "a"): 0, ("a", "b"): 1}) == 2
    assert count_bpe_tokens(list("aaab"), {("a", "a"): 0, ("aa", "b"): 1}) == 3
    assert count_bpe_tokens([], {}) == 0


def test_token_files_round_trip_and_support_memory_mapping(spark, tmp_path, ids_of):
    output_dir = tmp_path / "with space"
    write_token_files(
        table(spark, ROWS), load_training_encoder(spark), str(output_dir), parts=4
    )
    sorted_rows = sorted(ROWS, key=lambda row: (row[0] is None, row[0]))
    expected = [ids_of(text) for _, text in sorted_rows]
    memmaps = [
        np.memmap(path, "<u2", "r") for path in sorted(output_dir.glob("*.tokens"))
    ]
    assert len(memmaps) == 4 and np.concatenate(memmaps).tolist() == sum(expected, [])

    (output_dir / "tokens-000000-lostattempt.tokens").write_bytes(b"half")
    actual = sorted(
        read_token_files(spark, str(output_dir)).collect(), key=lambda row: row.start
    )
    assert [row.doc_id for row in actual] == [doc_id for doc_id, _ in sorted_rows]
    assert [np.frombuffer(row.ids, TOKEN_ID).tolist() for row in actual] == expected
    assert [row.start + row.n_tokens for row in actual] == list(
        accumulate(map(len, expected))
    )
    with pytest.raises(FileExistsError):
        write_token_files(
            table(spark, ROWS), load_training_encoder(spark), str(output_dir)
        )


def test_token_files_support_ids_above_uint16_range(spark, tmp_path):
    encoder = Encoder.load(
        spark, resolve_tokenizer_path(TRAINING_VOCABULARY), end_id=70_000
    )
    write_token_files(create_documents_df(spark, [""]), encoder, str(tmp_path))
    assert np.frombuffer(
        read_token_files(spark, str(tmp_path)).first().ids, TOKEN_ID
    ).tolist() == [70_000]


def test_packed_sequences_contain_each_chunk_exactly_once(spark, ids_of):
    packed_df = pack_chunks(
        tokenize_into_chunks(
            table(spark, ROWS), load_training_encoder(spark), 512
        ).withColumn("tie", F.lit(1)),
        512,
    )
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, TOKEN_ID).tolist()
        for row in assemble_sequences(packed_df).collect()
    }
    actual = [
        (
            row.doc_id,
            row.piece,
            row.start,
            *sequences[row.sequence_id][row.offset : row.offset + row.length],
        )
        for row in packed_df.collect()
    ]
    expected = [
        (doc_id, start // 512, start, *ids[start : start + 512])
        for doc_id, ids in [(doc_id, ids_of(text)) for doc_id, text in ROWS]
        for start in range(0, len(ids), 512)
    ]
    assert Counter(actual) == Counter(expected)
    total_tokens = sum(len(chunk) - 3 for chunk in expected)
    assert (
        sum(map(len, sequences.values())) == total_tokens
        and max(map(len, sequences.values())) <= 512
    )
    assert len(sequences) <= total_tokens // 512 + 2


def test_sequence_layout_is_contiguous_with_skewed_chunk_lengths(spark, ids_of):
    texts = ["the same few words"] * 3000 + TEXTS
    rows = sorted(
        build_sequence_layout(create_documents_df(spark, texts)).collect(),
        key=lambda row: (row.sequence_id, row.offset),
    )
    for _, group in groupby(rows, key=lambda row: row.sequence_id):
        chunks = list(group)
        *offsets, sequence_length = accumulate(
            (chunk.length for chunk in chunks), initial=0
        )
        assert [chunk.offset for chunk in chunks] == offsets and sequence_length <= 4096
    assert {row.ids_crc32 for row in rows if row.doc_id < 3000} == {
        zlib.crc32(np.array(ids_of(texts[0]), TOKEN_ID))
    }


def test_packing_rejects_chunks_exceeding_capacity(spark):
    with pytest.raises(ValueError):
        pack_chunks(
            spark.sql("SELECT 1 AS doc_id, 0 AS piece, 11 AS length"), capacity=10
        )


@settings(deadline=None, database=None)
@given(
    st.dictionaries(
        st.integers(1, 40), st.one_of(st.integers(1, 5), st.integers(1, 10**12))
    )
)
def test_packing_plan_assigns_each_chunk_once_within_capacity(counts):
    assigned_counts = Counter()
    for chunk_counts, repeats in plan_sequences(counts, 40):
        assert repeats > 0 and 0 < sum(chunk_counts.elements()) <= 40
        assigned_counts.update(
            {length: count * repeats for length, count in chunk_counts.items()}
        )
    assert assigned_counts == Counter(counts)


def test_exact_fit_packing_uses_fewer_sequences_than_best_fit_decreasing():
    counts = {51: 600, 27: 600, 26: 600, 23: 1200}
    assert sum(pattern.repeats for pattern in plan_sequences(counts, 100)) == 900
    assert sum(pattern.repeats for pattern in best_fit_decreasing(counts, 100)) == 1100


def test_empty_input_returns_empty_results(spark, tmp_path):
    empty_df = table(spark, [])
    write_token_files(empty_df, load_training_encoder(spark), str(tmp_path))
    assert read_token_files(spark, str(tmp_path)).collect() == []
    assert build_sequence_layout(empty_df).collect() == []
    assert (
        empty_df.select(
            token_count(spark, resolve_tokenizer_path(COUNTING_VOCABULARY))
        ).collect()
        == []
    )
