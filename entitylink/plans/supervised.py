"""Deduplicating one table, or linking two, with a matcher."""

import logging
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from entitylink.functions.columns import column, prevent_pushdown, quoted
from entitylink.functions.text import (
    fold_accents,
    parse_price,
    tidy_product_text,
    tidy_text,
)
from entitylink.operators.assignment import (
    MANY_TO_MANY,
    MANY_TO_ONE,
    apply_link_constraint,
    expand_one_to_one_candidates,
)
from entitylink.operators.block_scoring import BlockScorer
from entitylink.operators.centroid_linkage import build_dendrograms
from entitylink.operators.clusters import (
    assign_clusters_from_profiles,
    pairs_inside,
    with_confidence,
    with_intra_cluster_confidence,
)
from entitylink.operators.components import components_by_level, connected_components
from entitylink.operators.copies import (
    DeduplicatedRecords,
    limit_copies,
    record_pair_count,
)
from entitylink.operators.evaluation import find_best_thresholds
from entitylink.operators.features import Field, field_names
from entitylink.operators.hierarchy import average_linkage
from entitylink.operators.records import TextTransform, strip_field_accents
from entitylink.operators.refining import refine_components
from entitylink.operators.skew import find_skewed_ids
from entitylink.plans.matcher import Matcher
from entitylink.runtime import materialize, stored

log = logging.getLogger(__name__)

DEFAULT_THRESHOLD = 0.5
# Up to this many copies of a record, linking them individually is cheaper than deduplicating and numbering them.
FEW_COPIES_THRESHOLD = 100


def clean_fields(
    records: DataFrame,
    key: str,
    fields: Sequence[Field],
    normalize: TextTransform = tidy_text,
    fold: TextTransform = fold_accents,
) -> DataFrame:
    """Select the key and comparison fields from raw records, stripping accents and normalizing each field by type."""
    unaccented_df = strip_field_accents(records, field_names(fields), fold)
    return materialize(
        unaccented_df.select(column(key), *_normalize_fields(fields, normalize, column))
    )


def clean_pair_record(
    side: str,
    fields: Sequence[Field],
    normalize: TextTransform = tidy_text,
    fold: TextTransform = fold_accents,
) -> Column:
    """Clean the `l` or `r` record of a pair in the same way as `clean_fields`."""
    return F.struct(
        *_normalize_fields(
            fields, normalize, lambda name: fold(F.col(side)[name].cast("string"))
        )
    )


def clean_labelled_pairs(
    labelled_pairs: DataFrame,
    fields: Sequence[Field],
    normalize: TextTransform = tidy_text,
    fold: TextTransform = fold_accents,
) -> DataFrame:
    """Clean both records of each labelled pair."""
    return labelled_pairs.select(
        "label",
        *[clean_pair_record(side, fields, normalize, fold).alias(side) for side in "lr"]
    )


class Deduplication:
    """Finds duplicates in one table of cleaned records. Identical records are compared as a single profile.

    Results have one row per record, with its key as `id` and the smallest key of its cluster as `cluster_id`.
    """

    def __init__(self, records: DataFrame, key: str, matcher: Matcher):
        self._key = key
        self._matcher = matcher
        self._folded = DeduplicatedRecords(records, key, matcher.columns)
        self._profiles = matcher.prepare(self._folded.profiles, key)
        # Index predicates depend on the whole table, so their pairs cannot be regenerated per cluster.
        self._kept = (
            stored(matcher.scored_pairs(self._profiles, key))
            if matcher.index_predicates
            else None
        )
        scorer = BlockScorer(matcher.classifier, matcher.identical_is_certain)
        self._scorer = (
            scorer
            if matcher.predicates and self._kept is None and scorer.fits(self._profiles)
            else None
        )

    def scores(self) -> DataFrame:
        """Return the `score` of each candidate profile pair and the `pair_count` of record pairs it represents."""
        scored_df = (
            self._matcher.scored_pairs(self._profiles, self._key)
            if self._kept is None
            else self._kept
        )
        return scored_df.withColumn("pair_count", record_pair_count())

    def best_threshold(self, recall_weight: float) -> float:
        """Return the threshold with the best expected F-measure, or the default if no pair has a positive score."""
        scores = (
            self._scorer.score_counts(self._profiles, self._key)
            if self._scorer
            else self.scores()
        )
        best_row = find_best_thresholds(scores, [recall_weight]).first()
        threshold = best_row["threshold"] if best_row else DEFAULT_THRESHOLD
        log.info("Threshold for recall weight %s: %s", recall_weight, threshold)
        return threshold

    def components(self, threshold: float, confidence: bool = False) -> DataFrame:
        """Cluster records into the connected components of pairs scoring at or above the threshold."""
        labels = connected_components(self._links(threshold))
        if confidence:
            labels = stored(labels)
            labels = stored(
                with_intra_cluster_confidence(labels, self._inner_pairs(labels))
            )
        return assign_clusters_from_profiles(self._folded, labels)

    def components_at(self, thresholds: Mapping[str, float]) -> DataFrame:
        """Compute `components` at several thresholds at once, with one cluster column per named threshold."""
        levels = {
            name: F.col("score") >= threshold for name, threshold in thresholds.items()
        }
        labels = components_by_level(self._links(min(thresholds.values())), levels)
        return assign_clusters_from_profiles(self._folded, labels, list(thresholds))

    def refined(self, threshold: float, confidence: bool = False) -> DataFrame:
        """Split connected components into clusters by average linkage, keeping each parent `component_id`."""
        components = stored(connected_components(self._links(threshold)))
        if self._scorer:
            labels = refine_components(
                self._scorer,
                self._profiles,
                self._key,
                components,
                threshold,
                confidence,
            )
        else:
            component_pairs = stored(self._inner_pairs(components))
            skewed_ids = find_skewed_ids(component_pairs)
            labels = average_linkage(
                component_pairs, components, threshold, hubs=skewed_ids
            )
            if confidence:
                labels = with_confidence(stored(labels), component_pairs, skewed_ids)
        return assign_clusters_from_profiles(
            self._folded, labels, ["component_id", "cluster_id"]
        )

    def merge_trees(self, link_threshold: float, threshold: float) -> DataFrame:
        """Build a centroid-linkage dendrogram for each of the `components` at `link_threshold`. See `build_dendrograms`."""
        components = stored(connected_components(self._links(link_threshold)))
        component_pairs = stored(self._inner_pairs(components).drop("cluster_id"))
        members = self._folded.unfold(components.withColumn("profile", F.col("id")))
        return build_dendrograms(
            members,
            pairs_inside(component_pairs, components, find_skewed_ids(component_pairs)),
            threshold,
        )

    def _links(self, threshold: float) -> DataFrame:
        if self._kept is not None:
            return self._kept.filter(F.col("score") >= threshold)
        if self._scorer:
            return self._scorer.pairs(self._profiles, self._key, threshold)
        if not self._matcher.predicates:
            return self._matcher.matches(self._profiles, self._key, threshold)
        # Predicates are trained to cover true matches, so a large fraction of their pairs may need full scoring.
        scored_df = self._matcher.scored(
            self._matcher.contenders(self._profiles, self._key, threshold), self._key
        )
        return scored_df.withColumn("score", prevent_pushdown(F.col("score"))).filter(
            F.col("score") >= threshold
        )

    def _inner_pairs(self, labels: DataFrame) -> DataFrame:
        """Return scored intra-cluster pairs, including low scores. The output can be quadratic in cluster size."""
        if self._matcher.index_predicates:
            return pairs_inside(self._kept, labels, find_skewed_ids(self._kept)).drop(
                "cluster_id"
            )
        clustered_profiles = self._profiles.join(
            labels.toDF(self._key, "_cluster"), self._key
        )
        if self._scorer:
            return self._scorer.pairs_inside(
                stored(clustered_profiles), self._key, "_cluster"
            )
        pairs = self._matcher.candidates(
            materialize(clustered_profiles), self._key
        ).filter("l._cluster = r._cluster")
        return self._matcher.scored(pairs, self._key)


def link(
    left_df: DataFrame,
    right_df: DataFrame,
    key: str,
    matcher: Matcher,
    threshold: float = DEFAULT_THRESHOLD,
    constraint: str = MANY_TO_MANY,
) -> DataFrame:
    """Return the links (`id_l`, `id_r`, `score`) at or above the threshold between two tables of cleaned records."""

    def find_links(left_records: DataFrame, right_records: DataFrame) -> DataFrame:
        return matcher.matches(
            matcher.prepare(left_records, key),
            key,
            threshold,
            matcher.prepare(right_records, key),
        )

    if constraint == MANY_TO_ONE:
        links = find_links(
            left_df, materialize(limit_copies(right_df, key, matcher.columns, 1))
        )
    elif constraint == MANY_TO_MANY or _has_few_copies(right_df, matcher.columns):
        links = find_links(left_df, right_df)
    else:
        left_deduped, right_deduped = (
            DeduplicatedRecords(df, key, matcher.columns) for df in (left_df, right_df)
        )
        links = expand_one_to_one_candidates(
            find_links(left_deduped.profiles, right_deduped.profiles),
            left_deduped,
            right_deduped,
        )
    return apply_link_constraint(links, constraint)


def _has_few_copies(records: DataFrame, columns: Sequence[str]) -> bool:
    copy_counts = records.groupBy(F.xxhash64(*map(quoted, columns))).count()
    return copy_counts.filter(F.col("count") > FEW_COPIES_THRESHOLD).isEmpty()


def _normalize_fields(
    fields: Sequence[Field],
    normalize: TextTransform,
    get_text_col: Callable[[str], Column],
) -> list[Column]:
    normalized_cols = {}
    for field in fields:
        text = get_text_col(field.name)
        if field.type == "Price":
            normalized_cols[field.name] = F.coalesce(
                text.try_cast("double"), parse_price(tidy_product_text(text))
            )
        else:
            normalized_cols[field.name] = normalize(text)
    return [col.alias(name) for name, col in normalized_cols.items()]
