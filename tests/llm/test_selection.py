import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from entitylink.llm.boosted_trees import fit_trees
from entitylink.llm.mixing import assign_cyclic_weights, mix, plan_mix
from entitylink.llm.quality import drop_low_quality, fit_quality_model, quality_score
from entitylink.llm.text_statistics import compute_text_statistics
from entitylink.runtime import create_small_dataframe
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    by_id,
    create_documents_df,
    random_words,
    table,
)

LABEL_SCHEMA = "doc_id long, quality int"


def expected_source_targets(sizes, weights):
    targets, budget = {}, sum(sizes.values())
    while True:
        uncapped = {
            source: weight
            for source, weight in weights.items()
            if source not in targets
        }
        quotas = {
            source: (budget - sum(targets.values()))
            * uncapped[source]
            / sum(uncapped.values())
            for source in uncapped
        }
        capped = {
            source: 3 * sizes[source]
            for source in uncapped
            if quotas[source] > 3 * sizes[source]
        }
        if not capped:
            return targets | quotas
        targets |= capped


def test_sampled_source_sizes_approximate_capped_targets(spark):
    rng = random.Random(1)
    sources = ["B"] * 600 + ["a"] * 58 + ["tiny"] * 2 + ["é"] * 100 + [None] * 150
    rows = [
        (n, " \t".join(["wo rd"] * rng.randrange(40)), source)
        for n, source in enumerate(sources)
    ]
    rows += [
        rows[5],
        (None, "no id", "a"),
        (5000, None, "wordless"),
        (5001, " \n", "wordless"),
    ]
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len((text or "").encode().split())
    targets = expected_source_targets(
        sizes, {"B": 1, "a": 2, "tiny": 3, "wordless": 1, "é": 2, None: 3}
    )
    assert targets["a"] == 3 * sizes["a"] > sum(sizes.values()) * 2 / 12

    docs = table(spark, rows)
    weights = assign_cyclic_weights(docs, [1, 2, 3])
    plan = plan_mix(docs, weights).collect()
    assert len(plan) == len(rows) and all(
        row.taken == row.copies * row.size and row.copies <= 3 for row in plan
    )
    for source, target in targets.items():
        source_rows = [row for row in plan if row.source == source]
        assert {row.source_size for row in source_rows} == {
            sizes[source]
        } and source_rows[0].target == pytest.approx(target)
        assert abs(sum(row.taken for row in source_rows) - target) <= 20

    mixed_df = mix(docs.repartition(5), weights)
    assert mixed_df.columns == docs.columns
    assert Counter(row.doc_id for row in mixed_df.collect()) == Counter(
        r.doc_id for r in plan for _ in range(r.copies)
    )


def test_unweighted_sources_are_excluded_and_caps_override_budget(spark):
    docs = table(spark, [(1, "one two", "wanted"), (2, "word " * 50, "other")])
    weights = create_small_dataframe(
        spark, [("wanted", 1.0)], "source string, weight double"
    )
    assert [(row.target, row.taken) for row in by_id(plan_mix(docs, weights))] == [
        (6, 6),
        (0, 0),
    ]


def test_trees_generalize_feature_interaction_to_held_out_rows():
    features = np.random.default_rng(0).random((4000, 5))
    labels = ((features[:, 0] > 0.3) != (features[:, 3] > 0.6)).astype(float)
    model = fit_trees(features[:3000], labels[:3000])
    assert np.mean((model.probabilities(features[3000:]) > 0.5) == labels[3000:]) > 0.97


def test_statistics_are_finite_and_independent_of_batching():
    texts = [text or "" for text in EDGE_CASE_TEXTS]
    batch_stats = np.column_stack(
        list(compute_text_statistics(pa.array(texts)).values())
    )
    per_text_stats = [
        np.concatenate(list(compute_text_statistics(pa.array([text])).values()))
        for text in texts
    ]
    assert np.isfinite(batch_stats).all() and np.allclose(
        batch_stats, per_text_stats, rtol=1e-12
    )


def test_drops_low_quality_unlabelled_documents(spark):
    # Synthetic low-quality text: all caps, symbol noise and repeated words.
    formatters = [" ".join] * 3 + [
        lambda w: "!! ".join(w).upper(),
        "$$$ ".join,
        lambda w: " ".join(w[:1] * len(w)),
    ]
    texts = [formatters[n % 6](random_words(20 + n, n)) for n in range(360)]
    docs = table(
        spark, [*enumerate(texts + EDGE_CASE_TEXTS), (0, texts[0]), (None, "no id")]
    )
    labels = [(n, int(n % 6 < 3)) for n in range(240)] + [
        (0, 1),
        (1, None),
        (None, 1),
        (2, 7),
        (9999, 0),
    ]
    model = fit_quality_model(
        docs, create_small_dataframe(spark, labels, LABEL_SCHEMA), max_rows=200
    )
    filtered_df = drop_low_quality(docs.filter("doc_id BETWEEN 240 AND 359"), model)
    assert filtered_df.columns == docs.columns
    assert [row.doc_id for row in by_id(filtered_df)] == [
        n for n in range(240, 360) if n % 6 < 3
    ]
    scores = dict(docs.select("doc_id", quality_score(model)).collect())
    assert (
        all(0 <= score <= 1 for score in scores.values()) and scores[360] == scores[361]
    )


def test_quality_model_and_mixing_handle_empty_input(spark):
    empty_df = table(spark, [])
    model = fit_quality_model(empty_df, create_small_dataframe(spark, [], LABEL_SCHEMA))
    assert (
        create_documents_df(spark, ["any text"]).select(quality_score(model)).first()[0]
        == 0.5
    )
    assert drop_low_quality(empty_df, model).collect() == []
    assert plan_mix(empty_df, assign_cyclic_weights(empty_df, [1])).collect() == []
