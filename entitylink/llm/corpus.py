"""Helpers for assigning unique row keys to corpus documents and joining on them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from entitylink.operators.ordering import with_position
from entitylink.runtime import materialize

MAX_BROADCAST_KEYS = 1_000_000


def text_or_empty(column: Column | str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return F.coalesce(column, F.lit(""))


def with_row_keys(docs: DataFrame) -> DataFrame:
    """Return a unique `key` ascending in corpus order, `doc_id`, a non-null `text` and the original row as struct `doc`.

    Unique ids are used directly as keys. Surrogate keys are generated only if there are null or duplicate ids.
    """
    df = docs.select(
        F.col("doc_id").cast("long"),
        text_or_empty().alias("text"),
        F.struct("*").alias("doc"),
    )
    if df.groupBy("doc_id").count().filter("count > 1 OR doc_id IS NULL").isEmpty():
        return df.withColumn("key", F.col("doc_id"))
    with_tiebreaker = materialize(
        df.select("doc_id", "doc", F.monotonically_increasing_id().alias("tie"))
    )
    sort_cols = [
        F.asc_nulls_last("doc_id"),
        F.xxhash64(text_or_empty("doc.text")),
        F.xxhash64(F.to_json("doc")),
        "tie",
    ]
    return with_position(with_tiebreaker, sort_cols, "key").select(
        "doc_id", text_or_empty("doc.text").alias("text"), "doc", "key"
    )


def prefilter_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Prepare a wide `df` for a sort-merge join on `key`.

    If `keys_df` is small enough to broadcast, a semi join drops unmatched rows before the shuffle.
    """
    if keys_df.count() <= MAX_BROADCAST_KEYS:
        df = df.join(F.broadcast(keys_df.select("key")), "key", "semi")
    return df.hint("merge")
