"""Jobs that deduplicate the film and series catalogue, blocking on title type and director."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from entitylink.functions.alignment import affine_gap_distance, jaro_winkler
from entitylink.functions.columns import pair_columns, left, right
from entitylink.jobs.inputs import (
    KEY,
    PAIR_KEYS,
    load_linkage_settings,
    resolve_output_folder,
    table,
)
from entitylink.jobs.registry import job
from entitylink.operators.blocking import generate_pairs_by_rules
from entitylink.operators.comparisons import (
    DEFAULT_CUTOFFS,
    equality_level,
    similarity_level,
)
from entitylink.operators.evaluation import score_histogram
from entitylink.operators.records import replace_blanks_with_null, clean_records
from entitylink.operators.rules import Rule
from entitylink.operators.sampling import sample_records
from entitylink.plans.probabilistic import ProbabilisticLinker, exceeds_threshold
from entitylink.runtime import materialize
from entitylink.sources.tables import write_csv

HIGH_CONFIDENCE_THRESHOLD = 0.95


@job
def title_comparison_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each candidate pair's title similarity and its gamma values for two, three and four comparison levels."""
    titles = (left("title"), right("title"))
    similarity = F.col("title_similarity")
    pairs = _generate_candidate_pairs(_records(spark, data_dir)).withColumn(
        "title_similarity", jaro_winkler(*titles)
    )
    gammas = [
        similarity_level(similarity, DEFAULT_CUTOFFS[levels]).alias(
            f"gamma_title_{levels}"
        )
        for levels in (3, 4)
    ]
    return pairs.select(
        *pair_columns(KEY),
        similarity,
        equality_level(*titles).alias("gamma_title_2"),
        *gammas,
    )


@job
def affine_gap_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each candidate pair's affine gap title distance. A missing subtitle costs less than scattered typos."""
    titles = left("title"), right("title")
    records = materialize(clean_records(_records(spark, data_dir), ["title"]))
    pairs = _generate_candidate_pairs(records).withColumn(
        "gap_distance", affine_gap_distance(*titles)
    )
    relative_distance = F.expr(
        "gap_distance / (length(l.title) + length(r.title)) AS relative_distance"
    )
    return pairs.select(*pair_columns(KEY), "gap_distance", relative_distance)


@job
def probabilistic_dedupe_titles(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return high-confidence duplicate pairs found by an unsupervised model, and write all scored pairs as CSV."""
    linker = _build_title_linker(spark, data_dir, shown=("title", "director"))
    scored = linker.as_result(linker.scored_pairs())
    write_csv(scored, f"{resolve_output_folder(spark, output)}/scored_pairs")
    duplicates = scored.filter(exceeds_threshold(HIGH_CONFIDENCE_THRESHOLD))
    return duplicates.withColumnRenamed("director_l", "director").drop(
        "director_r", "gamma_director"
    )


@job
def explain_title_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each high-confidence duplicate's match weight into the prior and per-column contributions."""
    linker = _build_title_linker(spark, data_dir)
    duplicates = linker.scored_pairs().filter(
        exceeds_threshold(HIGH_CONFIDENCE_THRESHOLD)
    )
    return linker.model.explain(duplicates, list(PAIR_KEYS)).withColumnsRenamed(
        PAIR_KEYS
    )


@job
def title_clusters_at_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each title to a cluster at match probability thresholds of 0.5 and 0.9."""
    return (
        _build_title_linker(spark, data_dir)
        .clusters({"cluster_0_5": 0.5, "cluster_0_9": 0.9})
        .withColumnRenamed("id", KEY)
    )


@job
def title_score_histogram(
    spark: SparkSession, data_dir: str, bins: int = 100
) -> DataFrame:
    """Compute a histogram of match probabilities to help choose a threshold."""
    return score_histogram(
        _build_title_linker(spark, data_dir).scored_profile_pairs(),
        bins,
        "match_probability",
    )


@job
def symmetric_score_histogram(
    spark: SparkSession,
    data_dir: str,
    score: str = "match_weight",
    bins: int = 100,
    symmetric: bool = True,
) -> DataFrame:
    """Compute a histogram of match weights centred on even odds, which spreads out probabilities near 0 and 1."""
    return score_histogram(
        _build_title_linker(spark, data_dir).scored_profile_pairs(),
        bins,
        score,
        symmetric,
    )


@job
def clerical_label_sample(
    spark: SparkSession, data_dir: str, size: int = 300, seed: int = 0
) -> DataFrame:
    """Generate proxy labels for all pairs in a small random sample, marking those with the same director as matches."""
    sample = materialize(
        sample_records(
            _records(spark, data_dir).select(KEY, "director"), KEY, size, seed
        )
    )
    return generate_pairs_by_rules(sample, KEY, [Rule()]).selectExpr(
        "r.unique_id AS unique_id_l",
        "l.unique_id AS unique_id_r",
        "IF(l.director = r.director, 1D, 0D) AS clerical_match_score",
    )


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return replace_blanks_with_null(
        table(spark, data_dir, "screen_titles"), ["title_type", "title", "director"]
    )


def _generate_candidate_pairs(records: DataFrame) -> DataFrame:
    return generate_pairs_by_rules(
        records, KEY, load_linkage_settings(records.sparkSession, "title_linkage").rules
    )


def _build_title_linker(
    spark: SparkSession, data_dir: str, shown: tuple[str, ...] = ()
) -> ProbabilisticLinker:
    settings = replace(load_linkage_settings(spark, "title_linkage"), shown=shown)
    return ProbabilisticLinker(settings, table(spark, data_dir, "screen_titles"))
