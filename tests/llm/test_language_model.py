import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from entitylink.llm import language_model
from entitylink.llm.language_model import LanguageModel
from entitylink.llm.log_bilinear import LogBilinear, TrainingParams
from entitylink.llm.queries import language_model_scores
from entitylink.llm.vocabulary import VocabularySizes
from tests.llm.brute_force import words_of
from tests.llm.samples import EDGE_CASE_TEXTS, by_id, create_documents_df, table

# Small enough that some words share a symbol and others fall outside the word list.
SIZES = VocabularySizes(listed_words=40, endings=8, context_symbols=36, symbols=44)
TRAINING = TrainingParams(batch_size=256)


def tokenize_text(text):
    return [*words_of((text or "").encode().lower().decode()), ""]


def counting_text(seed):
    """Generate synthetic text where each word is followed by one of two successors, or occasionally a rare word."""
    rng, word_id, words = random.Random(seed), 0, []
    for _ in range(100):
        word_id = (word_id + rng.choice([1, 2])) % 25
        words.append(
            f"Word{word_id}" if rng.random() < 0.97 else f"rare{rng.randrange(60)}"
        )
    return " ".join(words)


TEXTS = [*EDGE_CASE_TEXTS, *map(counting_text, range(400))]


@pytest.fixture(scope="module")
def model(spark):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(language_model, "TOKENS_PER_COPY", 1000)
        return LanguageModel.fit(create_documents_df(spark, TEXTS), SIZES, TRAINING)


def reference_scores(model, counts, text):
    """Score a text token by token, using a full softmax over the vocabulary plus the unknown token."""
    vocabulary = list(counts)
    tokens = tokenize_text(text)
    symbols = model.listed.look_up(pa.array(vocabulary))[1]
    priors = np.array([*counts.values(), 0]) + 1
    priors = priors / priors.sum()
    base_score = score = 0
    for token, context in zip(
        tokens, model.listed.contexts(model.listed.look_up(pa.array(tokens))[1]).T
    ):
        weights = priors * np.exp(
            [*model.network.gains(np.tile(context[:, None], len(symbols)), symbols), 0]
        )
        index = vocabulary.index(token) if token in counts else -1
        base_score = base_score + math.log10(priors[index])
        score = score + math.log10(weights[index] / weights.sum())
    return len(tokens), sum(token in counts for token in tokens), base_score, score


def test_scores_match_full_softmax_reference(spark, model):
    counts = Counter(token for text in TEXTS for token in tokenize_text(text))
    assert dict(model.counts.collect()) == counts and model.tokens == counts.total()
    texts = [*EDGE_CASE_TEXTS, counting_text(1000), "WORD1 never seen word3 rare7 Ünï"]
    for row, text in zip(
        by_id(model.score(create_documents_df(spark, texts))), texts, strict=True
    ):
        assert row[1:5] == pytest.approx(
            reference_scores(model, counts, text), rel=1e-4
        )


def test_model_learns_word_order(spark, model):
    words = counting_text(2000).split()
    shuffled = random.Random(0).sample(words, len(words))
    natural, garbled = by_id(
        model.score(create_documents_df(spark, [" ".join(words), " ".join(shuffled)]))
    )
    assert natural.base_score == pytest.approx(garbled.base_score)
    assert garbled.score < natural.base_score < natural.score and natural.perplexity < 6


def test_perplexity_filter_drops_garbled_rows_and_keeps_fluent_rows_with_same_id(
    spark, model
):
    text = counting_text(2001)
    garbled = " ".join(sorted(text.split()))
    fluent_rows = [(1, text), (1, text), (2, f"{text} " * 1000), (None, text)]
    docs = table(spark, [*fluent_rows, (1, garbled), (3, garbled), (None, garbled)])
    assert by_id(model.drop_improbable(docs, 10)) == by_id(table(spark, fluent_rows))
    assert model.drop_improbable(table(spark, []), 10).collect() == []
    assert [
        row.text
        for row in by_id(
            model.drop_improbable(create_documents_df(spark, [None, ""]), math.inf)
        )
    ] == [None, ""]


def test_context_resets_at_document_boundary(model):
    _, symbols = model.listed.look_up(pa.array(["word9", "", "word1", "word2", ""]))
    assert model.listed.contexts(symbols)[:, 2:].tolist() == [
        [0, symbols[2], symbols[3]],
        [0, 0, symbols[2]],
    ]


def test_scores_long_texts_and_duplicate_or_null_ids(spark, model):
    text = counting_text(3000)
    first, duplicate, long_doc = by_id(
        model.score(table(spark, [(1, text), (1, text), (None, f"{text} " * 4000)]))
    )
    assert (
        first == pytest.approx(duplicate)
        and long_doc.n_tokens == long_doc.n_known == 400_001
        and long_doc.perplexity < 6
    )


def test_save_and_load_preserves_scores(spark, model, tmp_path):
    model.save(str(tmp_path))
    docs = create_documents_df(spark, TEXTS[:20])
    for actual, expected in zip(
        *(
            by_id(lm.score(docs))
            for lm in (LanguageModel.load(spark, str(tmp_path)), model)
        )
    ):
        assert actual == pytest.approx(expected, rel=1e-12)


def test_training_is_independent_of_partitioning(spark, model, monkeypatch):
    monkeypatch.setattr(language_model, "TOKENS_PER_COPY", 1000)
    retrained = LanguageModel.fit(
        create_documents_df(spark, TEXTS).repartition(5), SIZES, TRAINING
    )
    assert np.array_equal(retrained.network.table, model.network.table)


def test_empty_training_set_gives_perplexity_of_one(spark):
    model = LanguageModel.fit(table(spark, []), SIZES)
    assert [
        tuple(row)
        for row in model.score(create_documents_df(spark, ["two words"])).collect()
    ] == [(0, 3, 0, 0, 0, 1)]
    assert model.score(table(spark, [])).collect() == []


def test_gradients_match_finite_differences_of_contrastive_loss():
    rng, num_negatives = np.random.default_rng(0), 3
    network = LogBilinear(rng.normal(0, 0.5, (5 + 2 * 4 + 7, 5)), context_symbols=5)
    contexts = rng.integers(5, size=(2, 8))
    symbols = rng.integers(7, size=8)

    def compute_loss():
        pairs = np.array(
            [(i, j) for i in range(8) for j in range(8) if i // 4 == j // 4]
        ).T
        log_odds = network.gains(contexts[:, pairs[0]], symbols[pairs[1]]) - math.log(
            num_negatives
        )
        return np.logaddexp(
            0, np.where(pairs[0] == pairs[1], -log_odds, log_odds)
        ).sum()

    for row, gradient in zip(*network.gradients(contexts, symbols, num_negatives)):
        for dimension, derivative in enumerate(gradient):
            loss_before = compute_loss()
            network.table[row, dimension] += 1e-7
            assert (compute_loss() - loss_before) / 1e-7 == pytest.approx(
                derivative, abs=1e-3
            )


def test_report_has_exact_counts_and_beats_unigram_baseline_on_held_out_documents(
    spark, data_root
):
    docs = (
        pq.read_table(f"{data_root}/sf0.01/documents.parquet")
        .sort_by("doc_id")
        .to_pylist()
    )
    held_out = [zlib.crc32(str(doc["doc_id"]).encode()) % 7 == 2 for doc in docs]
    tokenized = [tokenize_text(doc["text"]) for doc in docs]
    counts = Counter(
        token
        for tokens, is_held_out in zip(tokenized, held_out)
        if not is_held_out
        for token in tokens
    )
    rows = by_id(language_model_scores(spark, f"{data_root}/sf0.01"))
    total = counts.total()
    for row, tokens, is_held_out in zip(rows, tokenized, held_out, strict=True):
        base_score = sum(
            math.log10((counts[token] + 1) / (total + len(counts) + 1))
            for token in tokens
        )
        assert row[1:5] == (
            is_held_out,
            len(tokens),
            sum(token in counts for token in tokens),
            total,
        )
        assert row.base_score == pytest.approx(base_score, rel=1e-12) and row.score < 0
    held_out_rows = [row for row in rows if row.held_out]
    assert sum(row.score - row.base_score for row in held_out_rows) > 0.2 * sum(
        row.n_tokens for row in held_out_rows
    )
