"""Token-based entity resolution without rules, labels or a model. Input terms come from `build_term_sets`."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from entitylink.operators.assignment import top_links_per_record
from entitylink.operators.block_schedule import BlockSchedule
from entitylink.operators.clusters import assign_clusters, with_cluster_size
from entitylink.operators.components import connected_components
from entitylink.operators.ordering import with_position, with_running_totals
from entitylink.operators.records import union_sources
from entitylink.operators.token_blocking import (
    prune_edges_by_mean_weight,
    count_co_occurrences,
    prune_pairs_by_sketch,
    build_rare_term_blocks,
    compute_edge_weights,
    with_term_sketches,
    with_term_similarity,
)
from entitylink.runtime import materialize, create_small_dataframe, stored

MAX_BLOCK_SIZE = 20
MIN_SIMILARITY = 0.5


def resolve_by_terms(
    terms: DataFrame,
    prune: bool,
    max_block_size: int = MAX_BLOCK_SIZE,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Assign `cluster_id` and `cluster_size` by matching records that share a rare term and meet `min_similarity`.

    If `prune` is set, meta-blocking first drops candidate pairs that share fewer blocks than average.
    """
    blocks = build_rare_term_blocks(with_term_sketches(terms), max_block_size)
    if prune:
        blocks = stored(blocks)
        all_pairs = count_co_occurrences(blocks.selectExpr("ids.key AS ids"))
        candidates = prune_edges_by_mean_weight(
            prune_pairs_by_sketch(blocks, min_similarity), among=all_pairs
        )
    else:
        candidates = prune_pairs_by_sketch(blocks, min_similarity)
    matches = with_term_similarity(candidates, terms).filter(
        F.col("similarity") >= min_similarity
    )
    return with_cluster_size(
        assign_clusters(terms, "id", connected_components(matches))
    )


def resolve_progressively(
    terms: DataFrame,
    budget: int,
    max_block_size: int = MAX_BLOCK_SIZE,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Compare the top `budget` pairs by descending edge weight, with a running match count (Simonini et al. 2018)."""
    edges = materialize(
        compute_edge_weights(build_rare_term_blocks(terms, max_block_size)).drop(
            "shared_blocks"
        )
    )
    top_pairs = with_position(
        edges, [F.desc("block_jaccard"), "id_l", "id_r"], "place"
    ).filter(F.col("place") < budget)
    scored = with_term_similarity(top_pairs, terms).withColumn(
        "is_match", F.col("similarity") >= min_similarity
    )
    totals = with_running_totals(
        materialize(scored), ["place"], {"matches_so_far": F.expr("bigint(is_match)")}
    )
    return totals.selectExpr(
        "place + 1 AS emit_rank",
        "id_l",
        "id_r",
        "block_jaccard",
        "is_match",
        "matches_so_far",
    )


def resolve_block_by_block(
    terms: DataFrame, budget: int, min_similarity: float = MIN_SIMILARITY
) -> DataFrame:
    """Compare `budget` pairs, rarest shared term first. Unlike `resolve_progressively`, cost scales with the budget."""
    pairs = BlockSchedule(terms).first_pairs(budget)
    return stored(
        pairs.withColumns(
            {
                "place": F.col("place") + 1,
                "is_match": F.col("similarity") >= min_similarity,
            }
        )
    )


def recall_by_budget(
    scored: DataFrame, budgets: Sequence[int], known_matches: DataFrame
) -> DataFrame:
    """Compute match counts and recall of `resolve_block_by_block` output at each budget, indexed by `number`.

    `known_matches` must contain each labelled match once, with `id_l` < `id_r`.
    """
    flagged = scored.join(
        known_matches.selectExpr("id_l", "id_r", "true AS is_labelled"),
        ["id_l", "id_r"],
        "left",
    )
    budgets_df = create_small_dataframe(
        scored.sparkSession, enumerate(budgets), "number int, budget bigint"
    )
    in_budget = flagged.select(
        "*", F.posexplode(F.lit(list(budgets))).alias("number", "budget")
    ).filter("place <= budget")
    conditions = {
        "comparisons": "true",
        "matches_found": "is_match",
        "labelled_compared": "is_labelled",
        "labelled_found": "is_labelled AND is_match",
    }
    count_exprs = [
        F.expr(f"count_if({condition}) AS {name}")
        for name, condition in conditions.items()
    ]
    metrics = in_budget.groupBy("number").agg(
        F.max_by("term", "place").alias("last_term"), *count_exprs
    )
    recall = F.try_divide("labelled_found", F.lit(known_matches.count()))
    return (
        budgets_df.join(metrics, "number", "left")
        .fillna(0, list(conditions))
        .withColumn("pair_recall", recall)
    )


def link_by_terms(
    left: DataFrame,
    right: DataFrame,
    max_block_size: int = MAX_BLOCK_SIZE,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Link each `left` record (`id_l`) to its best match in `right` (`id_r`, `score`), with nulls if unmatched."""
    terms = union_sources({0: left, 1: right}, "source").selectExpr(
        "struct(source, id) AS id", "terms"
    )
    blocks = build_rare_term_blocks(with_term_sketches(terms), max_block_size)
    candidates = prune_pairs_by_sketch(blocks, min_similarity).filter(
        "id_l.source < id_r.source"
    )
    matches = with_term_similarity(candidates, terms).filter(
        F.col("similarity") >= min_similarity
    )
    top_links = top_links_per_record(
        matches.selectExpr("id_l.id AS id_l", "id_r.id AS id_r", "similarity AS score")
    )
    return left.selectExpr("id AS id_l").join(
        top_links.drop("match_rank"), "id_l", "left"
    )
