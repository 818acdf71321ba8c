"""Match messy records against a canonical dataset (the gazetteer). Both tables must use the same key column name."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from entitylink.functions.columns import column
from entitylink.functions.scores import count_pairs_between
from entitylink.operators.assignment import top_links_per_record
from entitylink.operators.blocking import BLOCK_KEYS
from entitylink.operators.copies import DeduplicatedRecords, limit_copies
from entitylink.operators.evaluation import find_best_thresholds
from entitylink.operators.skew import lookup
from entitylink.plans.matcher import Matcher
from entitylink.runtime import run_concurrently, map_concurrently, materialize

log = logging.getLogger(__name__)


class BestMatches(NamedTuple):
    """The result of `match_at_best_threshold`. The threshold is None if no pair had a positive score."""

    links: DataFrame
    threshold: float | None


def block_index(records: DataFrame, *key: str) -> DataFrame:
    """Explode the records' block keys into an inverted index with one row per `block_key` and record."""
    return records.select(F.explode(BLOCK_KEYS).alias("block_key"), *map(column, key))


def find_canonical_candidates(
    canonical: DataFrame, index: DataFrame, messy: DataFrame, key: str
) -> DataFrame:
    """Use the block index to find the canonical records that share a block key with any messy record."""
    query_keys = block_index(messy).distinct()
    candidate_ids = lookup(index, query_keys, ["block_key"], "left_semi").select(
        column(key)
    )
    return materialize(canonical.join(candidate_ids, key, "left_semi"))


def prepare_canonical_records(
    matcher: Matcher, canonical: DataFrame, key: str, top_k: int = 1
) -> DataFrame:
    """Prepare canonical records for search, dropping duplicates that could never rank among the `top_k` matches."""
    return matcher.prepare(
        materialize(limit_copies(canonical, key, matcher.columns, top_k)), key
    )


def search_prepared(
    matcher: Matcher,
    messy: DataFrame,
    canonical: DataFrame,
    key: str,
    threshold: float,
    top_k: int = 1,
) -> DataFrame:
    """Return the `top_k` canonical matches (`id_r`) for each messy record (`id_l`), with `score` and `match_rank`."""
    return top_links_per_record(
        matcher.matches(messy, key, threshold, canonical), top_k
    )


def search(
    matcher: Matcher,
    messy: DataFrame,
    canonical: DataFrame,
    key: str,
    threshold: float,
    top_k: int = 1,
) -> DataFrame:
    """Prepare both sets of cleaned records, then run `search_prepared`."""
    messy, canonical = run_concurrently(
        messy.sparkSession,
        lambda: matcher.prepare(messy, key),
        lambda: prepare_canonical_records(matcher, canonical, key, top_k),
    )
    return search_prepared(matcher, messy, canonical, key, threshold, top_k)


def match_at_best_threshold(
    matcher: Matcher,
    messy: DataFrame,
    canonical: DataFrame,
    key: str,
    recall_weight: float,
) -> BestMatches:
    """Find each messy record's best canonical match, using a threshold estimated from all candidate scores."""

    def deduplicate_and_prepare(
        records: DataFrame,
    ) -> tuple[DeduplicatedRecords, DataFrame]:
        deduped = DeduplicatedRecords(records, key, matcher.columns)
        return deduped, matcher.prepare(deduped.profiles, key)

    (deduped_messy, prepared_messy), (_, prepared_canonical) = map_concurrently(
        messy.sparkSession, deduplicate_and_prepare, [messy, canonical]
    )
    scored = materialize(matcher.scored_pairs(prepared_messy, key, prepared_canonical))
    pair_count = count_pairs_between(F.col("copies_l"), F.col("copies_r"))
    best = find_best_thresholds(
        scored.withColumn("pair_count", pair_count), [recall_weight]
    ).first()
    threshold = best["threshold"] if best else None
    log.info("Threshold for recall weight %s: %s", recall_weight, threshold)
    top_links = top_links_per_record(
        scored.filter(F.col("score") >= F.lit(threshold))
    ).selectExpr("id_l AS id", "id_r", "score")
    return BestMatches(
        materialize(deduped_messy.unfold(top_links).withColumnRenamed("id", "id_l")),
        threshold,
    )


def with_match_clusters(
    messy: DataFrame,
    canonical: DataFrame,
    key: str,
    matches: DataFrame,
    cluster_id_col: str,
) -> DataFrame:
    """Union both tables and add `cluster_id` and `link_score`, which are null for unmatched records.

    Each matched messy record defines a cluster, identified by its `cluster_id_col` value. A canonical record appears
    once in every cluster that it was matched to.
    """
    cluster_ids = messy.select(
        column(key).alias("id_l"), column(cluster_id_col).alias("cluster_id")
    ).distinct()
    links = materialize(
        matches.join(cluster_ids, "id_l").withColumnRenamed("score", "link_score")
    )
    top_links = links.filter("match_rank = 1").select(
        F.col("id_l").alias(key), "cluster_id", "link_score"
    )
    canonical_links = links.select(F.col("id_r").alias(key), "cluster_id", "link_score")
    unmatched = lookup(
        canonical, canonical_links.select(column(key)).distinct(), [key], "left_anti"
    )
    return (
        lookup(messy, top_links, [key], "left")
        .unionByName(
            lookup(canonical_links, canonical, [key]), allowMissingColumns=True
        )
        .unionByName(unmatched, allowMissingColumns=True)
    )
