"""Tests for the built-in reports and the pipeline, run against the tables in a data folder."""

import hashlib
import zlib
from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from entitylink.llm import queries
from entitylink.llm.encoding import TOKEN_ID, resolve_tokenizer_path
from entitylink.llm.packing import assemble_sequences
from entitylink.runtime import stored
from tests.comparing import assert_same_rows
from tests.llm.brute_force import (
    find_similar_texts,
    remove_repeated_runs,
    remove_repeated_windows,
    words_of,
)
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    by_id,
    create_documents_df,
    random_words,
    table,
)


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="module")
def texts(folder):
    return (
        pq.read_table(f"{folder}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )


@pytest.mark.parametrize(
    "query, sql",
    [
        (queries.exact_duplicates, queries.EXACT_DUPLICATES_SQL),
        (queries.near_duplicate_classes, queries.NEAR_DUPLICATE_CLASSES_SQL),
    ],
    ids=["exact", "near"],
)
def test_duplicate_reports_match_reference_sql(spark, folder, query, sql):
    connection = duckdb.connect()
    connection.read_parquet(f"{folder}/documents.parquet").create_view("documents")
    assert_same_rows(query(spark, folder), connection.sql(sql).fetchall())


def test_repeated_substrings_match_brute_force(spark, folder, texts):
    assert [row[1:] for row in by_id(queries.repeated_substrings(spark, folder))] == [
        (size, size - len(retained), len(spans), hashlib.sha256(retained).hexdigest())
        for size, spans, retained in remove_repeated_windows(texts, 100)
    ]


def test_line_deduplication_keeps_each_distinct_line_once(spark, folder, texts):
    def extract_lines(corpus):
        return [
            content
            for text in corpus
            for line in (text or "").split("\n")
            if (content := line.strip(" \t\r"))
        ]

    deduped_texts = [
        row.text for row in by_id(queries.deduplicated_lines(spark, folder))
    ]
    assert extract_lines(deduped_texts) == list(dict.fromkeys(extract_lines(texts)))


def test_quality_predictions_match_held_out_labels(spark, folder):
    rows = {
        row.doc_id: row for row in queries.document_quality(spark, folder).collect()
    }
    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, row in rows.items()
    )
    labels = [
        row
        for row in pq.read_table(f"{folder}/labels.parquet").to_pylist()
        if rows[row["doc_id"]].held_out
    ]
    assert sum(
        rows[label["doc_id"]].predicted == label["quality"] for label in labels
    ) >= 0.95 * len(labels)


def test_held_out_labels_have_no_effect_on_scores(spark, folder, tmp_path):
    labels = pq.read_table(f"{folder}/labels.parquet").to_pandas()
    held_out = labels.doc_id.map(
        lambda doc_id: zlib.crc32(str(doc_id).encode()) % 5 == 0
    )
    labels.assign(quality=labels.quality.mask(held_out, 1 - labels.quality)).to_parquet(
        tmp_path / "labels.parquet"
    )
    pq.write_table(
        pq.read_table(f"{folder}/documents.parquet"), tmp_path / "documents.parquet"
    )
    assert by_id(queries.document_quality(spark, str(tmp_path))) == by_id(
        queries.document_quality(spark, folder)
    )


def reference_token_ids(vocabulary, texts):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(vocabulary))
    return [
        enc.ids
        for enc in tokenizer.encode_batch(
            [text or "" for text in texts], add_special_tokens=False
        )
    ]


def test_token_reports_match_reference_tokenizer(spark, folder, texts):
    def checksum(ids):
        return zlib.crc32(np.array(ids, "<u4"))

    ids_with_eos = [
        [*ids, 1] for ids in reference_token_ids(queries.TRAINING_VOCABULARY, texts)
    ]
    offsets = np.cumsum([0, *map(len, ids_with_eos)])
    file_rows = [
        (row.start, row.n_tokens, row.ids_crc32)
        for row in by_id(queries.token_file_contents(spark, folder))
    ]
    assert file_rows == [
        (start, len(ids), checksum(ids)) for start, ids in zip(offsets, ids_with_eos)
    ]

    chunks = [
        (start, ids[start : start + 4096])
        for ids in ids_with_eos
        for start in range(0, len(ids), 4096)
    ]
    packed_df = queries.packed_documents(spark, folder).orderBy("doc_id", "piece")
    actual = [
        (row.piece, row.start, row.length, row.ids_crc32) for row in packed_df.collect()
    ]
    assert actual == [
        (start // 4096, start, len(ids), checksum(ids)) for start, ids in chunks
    ]

    counts = map(len, reference_token_ids(queries.COUNTING_VOCABULARY, texts))
    expected = [
        (len((text or "").encode()), count, count > 1024)
        for text, count in zip(texts, counts)
    ]
    assert [
        row[1:] for row in by_id(queries.document_token_counts(spark, folder))
    ] == expected


def test_source_mix_matches_water_filling_reference(spark, folder):
    docs = pq.read_table(f"{folder}/documents.parquet").sort_by("doc_id").to_pylist()
    sizes, sampled_sizes = Counter(), Counter()
    for doc in docs:
        sizes[doc["source"]] += len(words_of(doc["text"]))
    weights = {
        name: 1 + n % 3
        for n, name in enumerate(sorted(sizes, key=lambda name: (name is None, name)))
    }
    targets = dict.fromkeys(sizes, 0)
    while (remaining_budget := sizes.total() - sum(targets.values())) > 1e-6:
        level = remaining_budget / sum(
            weights[name] for name in sizes if targets[name] < 3 * sizes[name]
        )
        targets = {
            name: min(target + level * weights[name], 3 * sizes[name])
            for name, target in targets.items()
        }
    rows = by_id(queries.source_mix(spark, folder))
    for row, doc in zip(rows, docs, strict=True):
        assert (row.size, row.source_size) == (
            len(words_of(doc["text"])),
            sizes[doc["source"]],
        )
        assert (
            row.target == pytest.approx(targets[doc["source"]])
            and row.taken <= 3 * row.size
        )
        sampled_sizes[doc["source"]] += row.taken
    assert all(
        abs(sampled_sizes[name] - target) <= max(row.size for row in rows)
        for name, target in targets.items()
    )


@pytest.mark.parametrize(
    "stage", dict(corpus_pipeline.STAGES).values(), ids=dict(corpus_pipeline.STAGES)
)
def test_each_stage_handles_edge_case_and_long_texts_in_isolation(spark, folder, stage):
    long_text = " ".join(random_words(100_000, 2))
    docs = table(
        spark,
        [(-1, long_text, "a"), *enumerate(EDGE_CASE_TEXTS), (4, "a"), (None, "no id")],
    )
    docs = docs.selectExpr("*", "coalesce(length(text), 0) AS n_chars")
    rows = stage(spark, docs, folder).collect()
    if stage is corpus_pipeline.pack_sequences:
        assert sum(row.piece == 0 for row in rows) == docs.count()
    else:
        assert all(
            list(row.asDict()) == docs.columns and row.n_chars == len(row.text or "")
            for row in rows
        )
        assert stage is corpus_pipeline.filter_by_quality or long_text in {
            row.text for row in rows
        }


def test_each_stage_transforms_previous_stage_output(spark, folder, texts):
    rows = [
        (n, text, "abc"[n % 3]) for n, text in enumerate(texts[:150] + EDGE_CASE_TEXTS)
    ]
    long_text = max(texts[:150], key=lambda text: text.count(". ") * ("!" not in text))
    rows += [
        rows[0],
        (None, texts[151], None),
        (900, long_text.replace("\n", " "), "a"),
    ]
    docs = table(spark, rows).selectExpr("*", "length(text) AS n_chars")
    results = []
    for _, stage in corpus_pipeline.STAGES:
        results.append(stored(stage(spark, results[-1] if results else docs, folder)))
    assert all(result.columns == docs.columns for result in results[:-1])
    filtered, line_deduped, doc_deduped, mixed, packed = map(by_id, results)

    assert 110 < len(filtered) < len(rows) and not any(
        "$$$" in (row.text or "") for row in filtered
    )
    expected = [
        text
        for removed, text in remove_repeated_runs([row.text for row in filtered], 0)
        if text.strip() or not removed
    ]
    assert [row.text or "" for row in line_deduped] == expected and len(expected) < len(
        filtered
    )
    assert all(row.n_chars == len(row.text) for row in line_deduped if row.text)
    assert set(doc_deduped) < set(line_deduped) and not any(
        find_similar_texts([row.text for row in doc_deduped])
    )
    assert set(mixed) < set(doc_deduped) and max(Counter(mixed).values()) in (2, 3)
    assert [row.doc_id for row in packed if row.piece == 0] == [
        row.doc_id for row in mixed
    ]


def test_assembles_sequences_from_last_stage_output_alone(spark, folder, texts):
    sample_texts = [*texts[:20], " ".join(random_words(5000, 1)), ""]
    _, last_stage = corpus_pipeline.STAGES[-1]
    packed_df = stored(
        last_stage(spark, create_documents_df(spark, sample_texts), folder)
    )
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, TOKEN_ID)
        for row in assemble_sequences(packed_df).collect()
    }
    chunks = packed_df.orderBy("doc_id", "piece").collect()
    actual = np.concatenate(
        [
            sequences[row.sequence_id][row.offset : row.offset + row.length]
            for row in chunks
        ]
    )
    expected, _ = queries.load_training_encoder(spark).encode(pa.array(sample_texts))
    assert actual.tolist() == expected.tolist() and sum(
        map(len, sequences.values())
    ) == len(expected)


def test_pipeline_handles_empty_corpus(spark, folder, tmp_path):
    for name in ("documents", "labels"):
        pq.write_table(
            pq.read_table(f"{folder}/{name}.parquet")[:0], tmp_path / f"{name}.parquet"
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
