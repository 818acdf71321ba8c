"""Resolve duplicate, reversed and conflicting judgements into one label per pair."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from entitylink.operators.skew import lookup
from entitylink.runtime import materialize

MATCH, DISTINCT = VERDICTS = ("match", "distinct")


def normalize_pair_order(pairs: DataFrame) -> DataFrame:
    """Order each pair so that `id_l` < `id_r`, and drop self-pairs."""
    ordered_ids = {"id_l": F.least("id_l", "id_r"), "id_r": F.greatest("id_l", "id_r")}
    return pairs.filter("id_l <> id_r").withColumns(ordered_ids)


def count_votes(judgements: DataFrame) -> DataFrame:
    """Count `match_votes` and `distinct_votes` per pair, ignoring any other `verdict`."""
    vote_counts = [
        F.count_if(F.col("verdict") == verdict).alias(f"{verdict}_votes")
        for verdict in VERDICTS
    ]
    return materialize(
        judgements.filter(F.col("verdict").isin(*VERDICTS))
        .groupBy("id_l", "id_r")
        .agg(*vote_counts)
    )


def get_unanimous_labels(votes: DataFrame) -> DataFrame:
    """Return the pairs whose votes all agree, with `label` 1 for a match and 0 otherwise."""
    return votes.filter("match_votes = 0 OR distinct_votes = 0").selectExpr(
        "id_l", "id_r", "int(match_votes > 0) label"
    )


def with_label_status(
    votes: DataFrame, left_ids: DataFrame, right_ids: DataFrame
) -> DataFrame:
    """Add `status`: "unknown_id" if an id is not in its one-column table, else "conflict", "match" or "distinct"."""
    joined = votes
    for side, ids in (("l", left_ids), ("r", right_ids)):
        known_ids = (
            ids.toDF(f"id_{side}").distinct().withColumn(f"known_{side}", F.lit(True))
        )
        joined = lookup(
            joined,
            known_ids,
            [f"id_{side}"],
            "left",
            demand=votes.groupBy(f"id_{side}").count(),
        )
    status = (
        F.when(F.expr("known_l IS NULL OR known_r IS NULL"), "unknown_id")
        .when(F.expr("match_votes > 0 AND distinct_votes > 0"), "conflict")
        .when(F.expr("match_votes > 0"), MATCH)
        .otherwise(DISTINCT)
    )
    return joined.select(*votes.columns, status.alias("status"))


def resolve_clerical_scores(judgements: DataFrame) -> DataFrame:
    """Return the highest valid `clerical_match_score` per unordered pair, with `is_match` set if it is at least 0.5."""
    valid_judgements = normalize_pair_order(
        judgements.filter("clerical_match_score BETWEEN 0 AND 1")
    )
    max_scores = valid_judgements.groupBy("id_l", "id_r").agg(
        F.max("clerical_match_score").alias("clerical_match_score")
    )
    return materialize(
        max_scores.withColumn("is_match", F.expr("clerical_match_score >= 0.5"))
    )
