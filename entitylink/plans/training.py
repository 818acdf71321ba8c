"""Train a matcher's classifier and blocking predicates from labelled pairs."""

import logging
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from entitylink.functions.columns import quoted
from entitylink.operators.classifier import (
    InsufficientLabelsError,
    PairClassifier,
    build_training_examples,
)
from entitylink.operators.features import (
    Field,
    field_names,
    build_field_corpus,
    prepare_records,
)
from entitylink.operators.index_predicates import (
    IndexPredicate,
    ValueIndex,
    index_predicates,
)
from entitylink.operators.predicate_learning import (
    PredicateLearner,
    generate_candidate_predicates,
)
from entitylink.operators.predicates import (
    COMPARISONS_PER_KEY,
    Predicate,
    estimate_predicate_costs,
    with_coverage,
)
from entitylink.operators.rules import Rule
from entitylink.operators.tfidf import Corpus
from entitylink.plans.matcher import Matcher
from entitylink.runtime import run_concurrently, materialize, union_all
from entitylink.sources.label_files import deduplicate_labelled_pairs, write_label_files

log = logging.getLogger(__name__)

TARGET_BLOCKING_RECALL = 0.97
# Threshold selection treats scores as probabilities, and strong regularization would shrink them all towards 0.5.
L2_PENALTY = 0.1


class Blocking(NamedTuple):
    """Learned blocking predicates and their recall on the labelled matches."""

    predicates: tuple[Predicate, ...]
    recall: float
    index_predicates: tuple[IndexPredicate, ...] = ()


def get_usable_labels(labelled_pairs: DataFrame) -> DataFrame:
    """Deduplicate labelled pairs (`l`, `r`, `label`) and drop those with conflicting labels."""
    return materialize(
        deduplicate_labelled_pairs(labelled_pairs)
        .filter("NOT conflicting")
        .select("l", "r", "label")
    )


def train_matcher(
    labels: DataFrame,
    fields: Sequence[Field],
    tables: Sequence[DataFrame],
    corpus: Corpus | None = None,
    by_similarity: bool = False,
) -> Matcher:
    """Train a classifier and low-cost blocking to deduplicate one table of cleaned records or link two.

    `labels` comes from `get_usable_labels`. If `corpus` is omitted, it is built from the tables' Text fields.
    """
    corpus = corpus or build_corpus(tables, fields)
    classifier, blocking = run_concurrently(
        labels.sparkSession,
        lambda: _train_classifier(labels, fields, corpus),
        lambda: learn_blocking(
            labels.filter("label = 1"), fields, tables, by_similarity
        ),
    )
    return build_matcher(classifier, blocking, corpus)


def build_corpus(tables: Sequence[DataFrame], fields: Sequence[Field]) -> Corpus | None:
    """Build a corpus from the Text fields of all tables, or return None if there are no Text fields."""
    return build_field_corpus(
        union_all(_select_compared_columns(tables, fields)), fields
    )


def learn_blocking(
    matches: DataFrame,
    fields: Sequence[Field],
    tables: Sequence[DataFrame],
    by_similarity: bool = False,
) -> Blocking:
    """Learn predicates that reach `TARGET_BLOCKING_RECALL` on `matches`, or the highest achievable recall.

    Cost ranks the predicates but never stops the search, because large blocks are tiled rather than dropped.
    If `by_similarity` is set, index predicates are considered alongside key-equality predicates.
    """
    exact_fields, tables = field_names(
        fields, "Exact", "Price"
    ), _select_compared_columns(tables, fields)
    text_fields = [name for name in field_names(fields) if name not in exact_fields]
    key_candidates = generate_candidate_predicates(text_fields, exact_fields)
    index_candidates = (
        [p for p in index_predicates(text_fields) if p.bound > 0]
        if by_similarity
        else []
    )
    index = (
        ValueIndex([materialize(df.distinct()) for df in tables], index_candidates)
        if index_candidates
        else None
    )

    def compute_coverage(pairs: DataFrame, _: Sequence) -> DataFrame:
        if not index:
            return with_coverage(pairs, key_candidates)
        index_coverage = index.with_coverage(pairs, index_candidates).withColumnRenamed(
            "covered", "alike"
        )
        return with_coverage(index_coverage, key_candidates).selectExpr(
            "covered || alike AS covered"
        )

    def estimate_index_costs() -> dict[IndexPredicate, int]:
        comparison_counts = index.comparisons() if index else {}
        return {
            p: count + COMPARISONS_PER_KEY * index.entries(p)
            for p, count in comparison_counts.items()
        }

    learner, costs, index_costs = run_concurrently(
        matches.sparkSession,
        lambda: PredicateLearner(
            matches, key_candidates + index_candidates, compute_coverage
        ),
        lambda: estimate_predicate_costs(tables, key_candidates),
        estimate_index_costs,
    )
    costs |= index_costs
    selected, recall = learner.pruned(
        list(learner.steps(costs, TARGET_BLOCKING_RECALL)), TARGET_BLOCKING_RECALL
    )
    log.info(
        "Blocking keeps %.1f%% of the labelled matches: %s",
        100 * recall,
        {p.name: costs[p] for p in selected},
    )
    key_predicates = _ensure_exact_match_coverage(
        [p for p in selected if p not in index_candidates], fields
    )
    return Blocking(
        key_predicates, recall, tuple(p for p in selected if p in index_candidates)
    )


def build_matcher(
    classifier: PairClassifier, blocking: Blocking, corpus: Corpus | None
) -> Matcher:
    """Build a matcher from a trained classifier, learned blocking and an optional corpus."""
    return Matcher(
        classifier,
        (),
        blocking.predicates,
        corpus,
        True,
        blocking.recall,
        blocking.index_predicates,
    )


def get_recall_warning(matcher: Matcher) -> str | None:
    """Return a warning if a matcher from `load_or_train` will have low recall, otherwise None."""
    if not matcher.classifier.weights:
        return "The labels lack matches or distinct pairs, so only identical records were matched."
    if (
        matcher.blocking_recall is not None
        and matcher.blocking_recall < TARGET_BLOCKING_RECALL
    ):
        return f"No blocking keeps more than {matcher.blocking_recall:.1%} of the labelled matches together."
    return None


def load_or_train(
    location: str,
    read_labels: Callable[[], DataFrame],
    fields: Sequence[Field],
    tables: Sequence[DataFrame],
    corpus: Corpus | None = None,
    by_similarity: bool = False,
) -> Matcher:
    """Load the matcher saved at `location`. If none exists, train one and save it with its training labels.

    If either label class is missing, return an unsaved fallback matcher that only matches identical records.
    """
    spark = tables[0].sparkSession
    matcher = Matcher.load(spark, location)
    if matcher:
        if matcher.classifier.fields != tuple(fields):
            raise ValueError(f"The matcher at {location} was trained on other fields.")
        log.info("Using the matcher saved at %s", location)
        return matcher
    labels = get_usable_labels(read_labels())
    try:
        matcher = train_matcher(labels, fields, tables, corpus, by_similarity)
    except InsufficientLabelsError as error:
        log.warning("Matching identical records only. %s", error)
        exact_fields = tuple(Field(name, "Exact") for name in field_names(fields))
        return Matcher(
            PairClassifier(exact_fields, 0.0, {}),
            (Rule.on(*field_names(fields)),),
            identical_is_certain=True,
        )
    if warning := get_recall_warning(matcher):
        log.warning(warning)
    write_label_files(labels, f"{location}/labels")
    matcher.save(spark, location)
    return matcher


def _ensure_exact_match_coverage(
    predicates: Sequence[Predicate], fields: Sequence[Field]
) -> tuple[Predicate, ...]:
    """Add an exact-match predicate if identical records might get no blocking key; any key they do get is shared."""
    if any(
        all(function in ("whole", "prefix", "suffix") for _, function in p.parts)
        for p in predicates
    ):
        return tuple(predicates)
    return (
        *predicates,
        Predicate("identical", tuple((name, "whole") for name in field_names(fields))),
    )


def _select_compared_columns(
    tables: Sequence[DataFrame], fields: Sequence[Field]
) -> list[DataFrame]:
    return [df.select(*map(quoted, field_names(fields))) for df in tables]


def _train_classifier(
    labels: DataFrame, fields: Sequence[Field], corpus: Corpus | None
) -> PairClassifier:
    examples = build_training_examples(
        prepare_labelled_pairs(labels, fields, corpus), fields
    )
    return PairClassifier.train(examples, fields, L2_PENALTY)


def prepare_labelled_pairs(
    labels: DataFrame, fields: Sequence[Field], corpus: Corpus | None
) -> DataFrame:
    """Unpivot labelled pairs into individual records, apply `prepare_records` and join them back into pairs."""
    if all(field.prepared == field.name for field in fields):
        return labels
    pairs_with_id = materialize(
        labels.withColumn("_pair", F.monotonically_increasing_id())
    )
    records = union_all(
        pairs_with_id.selectExpr(
            f"struct(_pair, label, '{side}' AS side) AS _id", f"{side}.*"
        )
        for side in "lr"
    )
    prepared = materialize(prepare_records(records, "_id", fields, corpus))
    left, right = (
        prepared.filter(f"_id.side = '{side}'").selectExpr(
            "_id._pair", "_id.label", f"struct(*) AS {side}"
        )
        for side in "lr"
    )
    return left.join(right, ["_pair", "label"])
