"""Jobs that load seller offers and the product catalogue, index the catalogue, and compare candidate pairs."""

from dataclasses import replace
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from entitylink.functions.text import parse_price, tidy_product_text
from entitylink.jobs.inputs import resolve_output_folder, load_matcher, table
from entitylink.jobs.registry import job
from entitylink.operators.blocking import (
    generate_pairs_by_rules,
    generate_pairs_by_block_key,
)
from entitylink.operators.classifier import cross_validate, build_training_examples
from entitylink.operators.copies import limit_copies
from entitylink.operators.features import pair_features
from entitylink.operators.ordering import with_position
from entitylink.operators.predicates import with_block_keys
from entitylink.operators.records import clean_records, union_sources
from entitylink.operators.rules import Rule
from entitylink.operators.similar_text import nearest_by_cosine
from entitylink.operators.tfidf import Corpus
from entitylink.plans.gazetteer import block_index
from entitylink.plans.matcher import Matcher
from entitylink.runtime import map_concurrently, materialize
from entitylink.sources.tables import write_parquet

RECORD_NO = "record_no"
PRODUCT_FIELDS = ["title", "description", "price"]
OFFER_SOURCE, PRODUCT_SOURCE = 0, 1
HAS_ID_FILTER = "unique_id <> ''"
_PAIR_RECORD_NO_COLUMNS = ["l.record_no AS offer_no", "r.record_no AS product_no"]


class Market(NamedTuple):
    """Cleaned, materialized offers and products, and the saved matcher with its TF-IDF corpus."""

    offers: DataFrame
    products: DataFrame
    matcher: Matcher

    @classmethod
    def load(cls, spark: SparkSession, data_dir: str) -> "Market":
        """Load and clean both tables. If the saved matcher has no corpus, build one from their descriptions."""
        raw_dfs = [
            raw_offers(spark, data_dir).drop("batch_no", "listed_at"),
            raw_products(spark, data_dir),
        ]
        offers, products = map_concurrently(
            spark, lambda df: materialize(clean_products(df)), raw_dfs
        )
        matcher = load_matcher(spark, "offer_matcher")
        corpus = matcher.corpus or Corpus.of(
            offers.unionByName(products), "description"
        )
        return cls(offers, products, replace(matcher, corpus=corpus))

    def candidates(self, condition: str = "true") -> DataFrame:
        """Return prepared candidate pairs (offer `l`, product `r`) from the records that satisfy `condition`."""
        sources = [self.offers.filter(condition), self.products.filter(condition)]
        prepare = partial(self.matcher.prepare, key=RECORD_NO)
        offers, products = map_concurrently(self.offers.sparkSession, prepare, sources)
        return self.matcher.candidates(offers, RECORD_NO, products)


def raw_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the offers, keyed and deduplicated by `record_no`."""
    return (
        table(spark, data_dir, "offers")
        .withColumnRenamed("offer_no", RECORD_NO)
        .dropDuplicates([RECORD_NO])
    )


def raw_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the product catalogue, keyed by `record_no`."""
    return table(spark, data_dir, "catalog_products").withColumnRenamed(
        "product_no", RECORD_NO
    )


def clean_products(df: DataFrame) -> DataFrame:
    """Normalise the title and description of offers or products, and parse the price as a number."""
    return clean_records(df, PRODUCT_FIELDS, tidy_product_text).withColumn(
        "price", parse_price(F.col("price"))
    )


@job
def load_product_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and union offers (source 0) and products (source 1), with a zero-based `id` within each source."""

    def number_and_clean(df: DataFrame) -> DataFrame:
        return clean_products(
            with_position(df.select(RECORD_NO, *PRODUCT_FIELDS), [RECORD_NO], "id")
        )

    offers, products = map_concurrently(
        spark,
        number_and_clean,
        [raw_offers(spark, data_dir), raw_products(spark, data_dir)],
    )
    combined = union_sources(
        {OFFER_SOURCE: offers, PRODUCT_SOURCE: products}, "source_file"
    )
    return combined.select("source_file", RECORD_NO, "id", *PRODUCT_FIELDS)


@job
def build_catalog_index(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the block index for offer-to-product lookups, keyed by a title's first two words and by model code."""
    index = block_index(
        _titles_with_block_keys(raw_products(spark, data_dir)), RECORD_NO
    ).toDF("block_key", "product_no")
    return write_parquet(
        index.sortWithinPartitions("block_key"),
        f"{resolve_output_folder(spark, output)}/block_index",
    )


@job
def offer_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products that share a block key with each offer."""
    sources = [raw_offers(spark, data_dir), raw_products(spark, data_dir)]
    offers, products = map_concurrently(
        spark, lambda df: materialize(_titles_with_block_keys(df)), sources
    )
    pairs = generate_pairs_by_block_key(
        offers.drop("title"), RECORD_NO, products
    ).selectExpr(*_PAIR_RECORD_NO_COLUMNS, "r.title")
    grouped = pairs.groupBy("offer_no").agg(
        F.expr("sort_array(collect_list(struct(product_no, title))) AS found")
    )
    return grouped.selectExpr(
        "offer_no",
        "size(found) AS candidate_count",
        "found.product_no AS product_nos",
        "found.title AS product_titles",
    )


@job
def offer_pair_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute edit similarity, TF-IDF cosine and price features for each candidate offer-product pair."""
    market = Market.load(spark, data_dir)
    features = pair_features(market.matcher.classifier.fields)
    return (
        market.candidates()
        .withColumns(features)
        .selectExpr(*_PAIR_RECORD_NO_COLUMNS, *features)
    )


@job
def known_product_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ground-truth links by joining offers to products on their verified `unique_id`."""
    sources = raw_offers(spark, data_dir), raw_products(spark, data_dir)
    offers, products = (
        df.select(RECORD_NO, "unique_id").filter(HAS_ID_FILTER) for df in sources
    )
    return generate_pairs_by_rules(
        offers, RECORD_NO, [Rule.on("unique_id")], products
    ).selectExpr(*_PAIR_RECORD_NO_COLUMNS, "l.unique_id")


@job
def cross_validate_offer_matcher(
    spark: SparkSession, data_dir: str, folds: int = 5
) -> DataFrame:
    """Compute out-of-fold scores for candidate pairs with verified ids, grouping folds by offer to avoid leakage."""
    market = Market.load(spark, data_dir)
    fields = market.matcher.classifier.fields
    labelled = market.candidates(HAS_ID_FILTER).selectExpr(
        "*",
        *_PAIR_RECORD_NO_COLUMNS,
        "int(l.unique_id = r.unique_id) AS label",
        f"pmod(hash(l.record_no), {folds}) AS fold",
    )
    scored = cross_validate(build_training_examples(labelled, fields), fields, folds)
    return scored.selectExpr(
        "offer_no", "product_no", "label = 1 AS is_match", "fold", "score"
    )


@job
def approx_catalog_text_search(
    spark: SparkSession, data_dir: str, threshold: float = 0.6
) -> DataFrame:
    """Find each offer's nearest catalogue title by cosine similarity, to recover matches that blocking misses."""
    market = Market.load(spark, data_dir)

    def vectorize_titles(records: DataFrame) -> DataFrame:
        titles = records.select(RECORD_NO, "title")
        return materialize(
            market.matcher.corpus.with_vectors(
                titles, RECORD_NO, {"vector": "title"}
            ).drop("title")
        )

    distinct_titles = limit_copies(market.products, RECORD_NO, ["title"], 1)
    offers, products = map_concurrently(
        spark, vectorize_titles, [market.offers, distinct_titles]
    )
    nearest = nearest_by_cosine(offers, products, RECORD_NO, "vector", threshold)
    return nearest.toDF("offer_no", "product_no", "title_cosine")


def _titles_with_block_keys(df: DataFrame) -> DataFrame:
    titles = clean_products(df).select(RECORD_NO, "title")
    return with_block_keys(
        titles, load_matcher(df.sparkSession, "offer_matcher").predicates
    )
