"""Jobs that apply the saved classifier to store listing pairs: features, scores, thresholds and registry links."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from entitylink.functions.columns import pair_columns
from entitylink.jobs.inputs import KEY, MATCH_THRESHOLD, PAIR_KEYS, load_matcher, table
from entitylink.jobs.labels import load_unanimous_store_pairs
from entitylink.jobs.registry import job
from entitylink.jobs.store_records import STORE_SOURCES, load_cleaned_listings
from entitylink.operators.assignment import MANY_TO_MANY, MANY_TO_ONE, ONE_TO_ONE
from entitylink.operators.blocking import join_records_to_pairs
from entitylink.operators.evaluation import find_best_thresholds, threshold_curve
from entitylink.operators.features import pair_features
from entitylink.operators.skew import lookup
from entitylink.plans.matcher import Matcher
from entitylink.plans.supervised import Deduplication, link
from entitylink.runtime import map_concurrently

FEATURE_COLUMNS = {
    "store_name_sim": "name_sim",
    "address_sim": "address_sim",
    "phone_sim": "phone_sim",
    "zip_code_equal": "zip_equal",
    "zip_code_missing": "zip_missing",
    "phone_missing": "phone_missing",
}


def store_matcher(spark: SparkSession) -> Matcher:
    """Load the saved matcher for store listings. The packaged default blocks on zip code or phone."""
    return load_matcher(spark, "store_matcher")


@job
def store_pair_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the classifier's features for each candidate pair: field comparisons and missing-value indicators."""
    matcher = store_matcher(spark)
    features = pair_features(matcher.classifier.fields)
    pairs = matcher.candidates(
        matcher.prepare(load_cleaned_listings(spark, data_dir), KEY), KEY
    )
    return pairs.select(
        *pair_columns(KEY),
        *[features[name].alias(alias) for name, alias in FEATURE_COLUMNS.items()]
    )


@job
def score_store_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every candidate pair with the saved classifier."""
    matcher = store_matcher(spark)
    records = matcher.prepare(load_cleaned_listings(spark, data_dir), KEY)
    return matcher.scored_pairs(records, KEY).withColumnsRenamed(PAIR_KEYS)


@job
def best_store_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the thresholds that best balance expected precision and recall at recall weights 1 and 2, without labels."""
    deduplication = Deduplication(
        load_cleaned_listings(spark, data_dir), KEY, store_matcher(spark)
    )
    return find_best_thresholds(deduplication.scores(), recall_weights=[1, 2])


@job
def store_precision_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the precision-recall curve against unanimous labels. Pairs missed by blocking score 0."""
    matcher = store_matcher(spark)
    records = matcher.prepare(load_cleaned_listings(spark, data_dir), KEY)
    score = F.when(matcher.is_candidate(), matcher.score()).otherwise(0.0)
    labelled = join_records_to_pairs(
        load_unanimous_store_pairs(spark, data_dir), records, KEY
    )
    curve = threshold_curve(
        labelled.select(score.alias("score"), F.expr("label = 1 AS is_match"))
    )
    return curve.drop("false_positive_rate")


@job
def link_many_to_many(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every pair of store listing and registry record whose score meets the match threshold."""
    return _link_stores_to_registry(spark, data_dir, MANY_TO_MANY)


@job
def link_many_to_one(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each raw store row to its listing's best registry match, with nulls if unmatched."""
    links = _link_stores_to_registry(spark, data_dir, MANY_TO_ONE).withColumnRenamed(
        "store_id", KEY
    )
    raw_stores = table(spark, data_dir, "stores").select("row_no", KEY, "store_name")
    return lookup(raw_stores, links, [KEY], "left").select(
        *raw_stores.columns, "registry_id", "score"
    )


@job
def link_one_to_one(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greedily match listings to registry records by descending score, using each record at most once."""
    return _link_stores_to_registry(spark, data_dir, ONE_TO_ONE)


def _link_stores_to_registry(
    spark: SparkSession, data_dir: str, constraint: str
) -> DataFrame:
    sources = map_concurrently(
        spark, lambda name: load_cleaned_listings(spark, data_dir, name), STORE_SOURCES
    )
    links = link(*sources, KEY, store_matcher(spark), MATCH_THRESHOLD, constraint)
    return links.toDF("store_id", "registry_id", "score")
