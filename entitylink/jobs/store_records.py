"""Jobs that clean and profile store listings and measure blocking cost before matching."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from entitylink.functions.transliteration import transliterate
from entitylink.jobs.inputs import KEY, table
from entitylink.jobs.registry import job
from entitylink.operators.frequencies import TermFrequencies
from entitylink.operators.pair_counts import find_largest_blocks, check_pair_budget
from entitylink.operators.profiling import profile_fields
from entitylink.operators.records import (
    replace_blanks_with_null,
    clean_records,
    get_latest_records,
    union_sources,
)
from entitylink.operators.rules import Rule
from entitylink.runtime import materialize

STORE_SOURCES = ["stores", "registry_stores"]
STORE_FIELDS = ["store_name", "address", "zip_code", "phone"]
BLOCKING_COLUMNS = ["store_name", "zip_code", "phone"]
SEQUENCE_COLUMN = "row_no"
PAIRS_PER_RECORD = 100


def load_latest_listings(
    spark: SparkSession, data_dir: str, source: str = "stores"
) -> DataFrame:
    """Load the latest raw row for each listing in `source`."""
    return get_latest_records(table(spark, data_dir, source), KEY, SEQUENCE_COLUMN)


def load_cleaned_listings(
    spark: SparkSession, data_dir: str, source: str = "stores"
) -> DataFrame:
    """Load the key and cleaned fields of each listing in `source`, materialized for reuse."""
    return materialize(
        clean_records(load_latest_listings(spark, data_dir, source), STORE_FIELDS).drop(
            SEQUENCE_COLUMN
        )
    )


@job
def clean_store_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest row for each store listing, with its text normalised for comparison."""
    return clean_records(load_latest_listings(spark, data_dir), STORE_FIELDS).select(
        KEY, SEQUENCE_COLUMN, *STORE_FIELDS
    )


@job
def transliterate_store_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transliterate the cleaned listings to ASCII, including non-Latin scripts, and flag the rows that changed."""
    baseline_columns = {f"plain_{name}": F.col(name) for name in STORE_FIELDS}
    cleaned = clean_records(
        load_latest_listings(spark, data_dir).withColumns(baseline_columns),
        list(baseline_columns),
    )
    is_changed = (F.array(*STORE_FIELDS) != F.array(*baseline_columns)).alias(
        "respelled"
    )
    return clean_records(cleaned, STORE_FIELDS, fold=transliterate).select(
        KEY, SEQUENCE_COLUMN, *STORE_FIELDS, is_changed
    )


@job
def profile_store_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the columns of both raw store sources: nulls, distinct values and the most frequent value."""
    profiles = {
        name: profile_fields(table(spark, data_dir, name), [KEY, *STORE_FIELDS])
        for name in STORE_SOURCES
    }
    return union_sources(profiles, "table_name")


@job
def store_name_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each store name's term frequency and the resulting match weight adjustment in bits."""
    records = replace_blanks_with_null(
        load_latest_listings(spark, data_dir), ["store_name"]
    )
    return (
        TermFrequencies.of(records, "store_name")
        .table()
        .withColumnRenamed("value", "store_name")
    )


@job
def blocking_pair_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count candidate pairs for blocking on name, zip code or phone, and for no blocking, without generating them."""
    rules = [*map(Rule.on, BLOCKING_COLUMNS), Rule()]
    records = materialize(
        clean_store_records(spark, data_dir).select(KEY, *BLOCKING_COLUMNS)
    )
    return check_pair_budget(records, KEY, rules, PAIRS_PER_RECORD)


@job
def block_size_report(
    spark: SparkSession, data_dir: str, blocks: int = 20
) -> DataFrame:
    """Report the largest blocks for each blocking column, to detect skew before it stalls a run."""
    return find_largest_blocks(
        clean_store_records(spark, data_dir), BLOCKING_COLUMNS, blocks
    )
