"""Evaluation of scores and clusters: thresholds, histograms, curves, precision and recall."""

from collections import Counter
from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from entitylink.functions.columns import column, left, right
from entitylink.functions.scores import (
    MILLION,
    WIDE_INTEGER,
    to_millionths,
    count_pairs_within,
)
from entitylink.operators.blocking import join_records_to_pairs
from entitylink.operators.ordering import with_running_totals
from entitylink.operators.pair_counts import count_agreements
from entitylink.operators.records import union_sources
from entitylink.operators.rules import Rule
from entitylink.operators.skew import lookup
from entitylink.runtime import materialize, create_small_dataframe, union_all

_PRECISION_SQL = (
    "try_divide(true_positives, true_positives + false_positives) AS pair_precision"
)
_RECALL_SQL = "try_divide(true_positives, true_positives + missed) AS pair_recall"


def find_best_thresholds(
    scores: DataFrame, recall_weights: Sequence[float]
) -> DataFrame:
    """Find the threshold that maximises the expected F-measure per recall weight w, treating scores as probabilities.

    `scores` has a `score` and its `pair_count`. If s and n are the sum and count of the accepted scores and S is the
    sum of all scores, F is proportional to s / (n + w^2 * S). Accepting another score increases F if and only if the
    score exceeds that ratio, so the best threshold is the lowest such score. The comparison uses integer arithmetic to
    avoid rounding errors.
    """
    by_score = scores.groupBy(to_millionths(F.col("score")).alias("level"))
    # Filter after materializing, or the predicate would be pushed down to the pairs and every score computed twice.
    histogram = materialize(
        by_score.agg(F.sum("pair_count").cast(WIDE_INTEGER).alias("pairs"))
    ).filter("level > 0")
    score_mass = F.expr("pairs * level")
    total_mass = histogram.agg(F.sum(score_mass)).first()[0] or 0
    cumulative = with_running_totals(
        histogram, [F.desc("level")], {"taken": F.col("pairs"), "mass": score_mass}
    )

    def filter_improving_scores(weight: float) -> DataFrame:
        numerator, denominator = (Fraction(str(weight)) ** 2).as_integer_ratio()
        condition = f"level * (taken * {MILLION * denominator} + {numerator * int(total_mass)}BD) > mass * {MILLION * denominator}"
        return cumulative.filter(condition).withColumn("recall_weight", F.lit(weight))

    threshold_aggs = (
        F.min("level").alias("level"),
        F.max("taken").alias("taken"),
        F.max("mass").alias("mass"),
    )
    best = (
        union_all(map(filter_improving_scores, recall_weights))
        .groupBy("recall_weight")
        .agg(*threshold_aggs)
    )
    return best.selectExpr(
        "recall_weight",
        f"level / {MILLION} AS threshold",
        "bigint(taken) AS pairs_taken",
        f"double(mass) / double(taken) / {MILLION} AS expected_precision",
        f"try_divide(double(mass), {total_mass}D) AS expected_recall",
    )


def score_histogram(
    scores: DataFrame, bins: int, score_col: str = "score", symmetric: bool = False
) -> DataFrame:
    """Sum `pair_count` over equal-width bins of `score_col` at six decimal places, including empty bins.

    Bins cover 0 to 1, extended to fit any scores outside that range. With `symmetric`, they cover -W to W, where W is
    the maximum absolute score, or 1 if that is 0. Each bin includes its lower edge; the last includes both edges.
    """
    by_score = scores.filter(column(score_col).isNotNull()).groupBy(
        to_millionths(column(score_col)).alias("level")
    )
    by_score = materialize(by_score.agg(F.sum("pair_count").alias("pairs")))
    low, high = by_score.selectExpr(
        "least(min(level), 0)", "greatest(max(level), 0)"
    ).first()
    high = (max(-low, high) or MILLION) if symmetric else max(high, MILLION)
    low = -high if symmetric else low
    bin_no = F.expr(f"least((level - ({low}L)) * {bins} DIV {high - low}L, {bins - 1})")
    counts = Counter(
        {
            index: int(count)
            for index, count in by_score.groupBy(bin_no).sum("pairs").collect()
        }
    )
    edges = [
        (low * bins + (high - low) * n) / (bins * MILLION) for n in range(bins + 1)
    ]
    total = counts.total()
    rows = [
        (n, edges[n], edges[n + 1], counts[n], counts[n] / total if total else None)
        for n in range(bins)
    ]
    schema = "bin_no int, bin_low double, bin_high double, pair_count bigint, pair_share double"
    return create_small_dataframe(scores.sparkSession, rows, schema)


def threshold_curve(labelled: DataFrame) -> DataFrame:
    """Compute ROC and precision-recall metrics at each distinct score, for pairs with `score` and `is_match`."""
    by_score = labelled.groupBy(
        to_millionths(F.col("score")).cast("int").alias("threshold_millionths")
    )
    label_counts = F.expr("count_if(is_match) AS matches"), F.expr(
        "count_if(NOT is_match) AS others"
    )
    histogram = materialize(by_score.agg(*label_counts))
    num_matches, num_non_matches = histogram.selectExpr(
        "coalesce(sum(matches), 0)", "coalesce(sum(others), 0)"
    ).first()
    totals = {"true_positives": F.col("matches"), "false_positives": F.col("others")}
    curve = with_running_totals(histogram, [F.desc("threshold_millionths")], totals)
    return curve.withColumn("missed", num_matches - F.col("true_positives")).selectExpr(
        "threshold_millionths",
        "true_positives",
        "false_positives",
        "missed",
        _PRECISION_SQL,
        _RECALL_SQL,
        f"try_divide(false_positives, {num_non_matches}) AS false_positive_rate",
    )


def evaluate_links(
    links: DataFrame, first: DataFrame, second: DataFrame, key: str, truth_col: str
) -> DataFrame:
    """Return one row with the precision and recall of links (`id_l`, `id_r`). True matches agree on `truth_col`.

    Links to records outside the two tables cannot be evaluated and are ignored. True pairs are counted without being
    enumerated.
    """
    first, second = (
        records.select(column(key), column(truth_col)) for records in (first, second)
    )
    record_pairs = join_records_to_pairs(
        materialize(links.select("id_l", "id_r").distinct()), first, key, second
    )
    all_records = union_sources({0: first, 1: second}, "_side")
    true_pairs = sum(
        count
        for _, count in count_agreements(
            all_records, [], [Rule.on(truth_col)], F.expr("_side = 0")
        )
    )
    is_match = left(truth_col) == right(truth_col)
    counts = record_pairs.agg(
        F.count("*").alias("found_pairs"), F.count_if(is_match).alias("true_positives")
    )
    return counts.selectExpr(
        "found_pairs",
        f"{true_pairs}L AS true_pairs",
        "true_positives",
        "found_pairs - true_positives AS false_positives",
        f"{true_pairs}L - true_positives AS missed",
    ).selectExpr("*", _PRECISION_SQL, _RECALL_SQL)


def evaluate_clusterings(
    members: DataFrame, cluster_cols: Sequence[str], labelled: DataFrame
) -> DataFrame:
    """Evaluate each cluster column of `members` against pairs with a `label`, returning one row per `clustering`."""
    members = materialize(members)
    clusters = members.unpivot(
        [], list(cluster_cols), "clustering", "cluster_id"
    ).groupBy("clustering", "cluster_id")
    duplicate_sets = clusters.count().filter("count > 1").groupBy("clustering")
    totals = duplicate_sets.agg(
        F.count("*"), F.sum(count_pairs_within(F.col("count")))
    ).collect()
    sizes = {
        name: (set_count, int(pair_count)) for name, set_count, pair_count in totals
    }
    confusion_exprs = [
        f"struct(count_if(label = 1 AND l.{name} = r.{name}), count_if(label = 0 AND l.{name} = r.{name}),"
        f" count_if(label = 1 AND l.{name} <> r.{name})) AS {name}"
        for name in cluster_cols
    ]
    confusion_counts = (
        join_records_to_pairs(labelled, members, "id")
        .selectExpr(*confusion_exprs)
        .first()
    )
    rows = [
        (name, *sizes.get(name, (0, 0)), *confusion_counts[name])
        for name in cluster_cols
    ]
    count_cols = (
        "duplicate_sets",
        "implied_pairs",
        "true_positives",
        "false_positives",
        "missed",
    )
    schema = "clustering string, " + ", ".join(f"{name} bigint" for name in count_cols)
    return create_small_dataframe(members.sparkSession, rows, schema).selectExpr(
        "*", _PRECISION_SQL, _RECALL_SQL
    )


def evaluate_against_entities(members: DataFrame) -> DataFrame:
    """Evaluate the records' `cluster_id` against their ground-truth `entity`, grouped by `entity_size`.

    An entity is split if it spans several clusters, mixed if it shares one with another entity, and exact otherwise.
    B-cubed precision and recall (Bagga and Baldwin 1998) are the overlap between a record's cluster and its entity,
    divided by the cluster size and the entity size respectively, and averaged over records.
    """
    overlaps = materialize(
        members.groupBy("cluster_id", "entity").agg(F.count("*").alias("common"))
    )
    with_cluster_size = lookup(
        overlaps,
        overlaps.groupBy("cluster_id").agg(F.sum("common").alias("cluster_size")),
        ["cluster_id"],
    )
    entity_metrics = with_cluster_size.groupBy("entity").agg(
        F.expr("sum(common) AS entity_size"),
        F.expr("count(*) > 1 AS split"),
        F.expr("bool_or(common < cluster_size) AS mixed"),
        F.expr("sum(common / cluster_size * common) / sum(common) AS precision"),
        F.expr("sum(double(common) * common) / sum(common) / sum(common) AS recall"),
    )
    return entity_metrics.groupBy("entity_size").agg(
        F.expr("count(*) AS entity_count"),
        F.expr("count_if(NOT split AND NOT mixed) AS exact_entities"),
        F.expr("count_if(split) AS split_entities"),
        F.expr("count_if(mixed) AS mixed_entities"),
        F.expr("avg(precision) AS bcubed_precision"),
        F.expr("avg(recall) AS bcubed_recall"),
    )


def count_candidates(
    pairs_by_method: Mapping[str, DataFrame], matches: DataFrame
) -> dict[str, tuple[int, int]]:
    """Count each blocking method's candidate pairs, and how many of them are in `matches`.

    Pairs in `matches` must have the smaller id as `id_l`.
    """
    ordered_ids = "least(id_l, id_r) AS id_l", "greatest(id_l, id_r) AS id_r"
    candidates = union_all(
        pairs.selectExpr(*ordered_ids).withColumn("method", F.lit(name))
        for name, pairs in pairs_by_method.items()
    )
    flagged = candidates.join(
        matches.selectExpr("id_l", "id_r", "true AS kept"), ["id_l", "id_r"], "left"
    )
    counts = flagged.groupBy("method").agg(F.count("*"), F.count("kept")).collect()
    return {
        **dict.fromkeys(pairs_by_method, (0, 0)),
        **{name: (total, matched) for name, total, matched in counts},
    }
