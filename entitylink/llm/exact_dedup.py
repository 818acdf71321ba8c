"""Exact deduplication of documents with byte-identical text."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from entitylink.llm.corpus import with_row_keys
from entitylink.operators.skew import lookup
from entitylink.runtime import stored

Digest = Callable[[Column], Column]

_KEEP_AGGREGATES = {"smallest": (F.min, F.min_by), "largest": (F.max, F.max_by)}


def content_hash(text: Column) -> Column:
    """Return a 128-bit hash of the text. It need not be secure, since collisions are resolved by comparing bytes."""
    return F.unhex(F.md5(text))


def exact_copies(
    docs: DataFrame,
    keep: str = "smallest",
    describe: Digest = F.md5,
    digest: Digest = content_hash,
) -> DataFrame:
    """Assign each row to its group of exact duplicates.

    Returns `doc_id`, `keep_id` (the id of the retained row), `group_size`, `kept` and the text's `description`.

    `keep` selects whether the row with the "smallest" or "largest" id is retained; null ids sort last. Null and empty
    texts are treated as equal. Exactly one row per group is kept, even if the entire row is duplicated. `describe` is
    evaluated once per distinct text.
    """
    rows = with_row_keys(docs).select(
        "key", "doc_id", "text", digest(F.col("text")).alias("digest")
    )
    groups = stored(_groups(rows, keep, describe).drop("text"))
    key_counts = groups.selectExpr("digest", "group_size AS count")
    collisions = groups.groupBy("digest").count().filter("count > 1").select("digest")
    if collisions.isEmpty():
        members = lookup(rows.drop("text"), groups, ["digest"], demand=key_counts)
    else:
        by_digest = lookup(
            rows.drop("text"),
            groups.join(collisions, "digest", "anti"),
            ["digest"],
            demand=key_counts,
        )
        colliding_rows = stored(lookup(rows, collisions, ["digest"], "semi"))
        by_text = lookup(
            colliding_rows, _groups(colliding_rows, keep, describe), ["digest", "text"]
        )
        members = by_digest.unionByName(by_text.drop("text"))
    return members.selectExpr(
        "doc_id", "keep_id", "group_size", "key = keep_key AS kept", "description"
    )


def drop_exact_duplicates(docs: DataFrame, keep: str = "smallest") -> DataFrame:
    """Deduplicate `docs` by text, returning the rows that `exact_copies` marks as kept."""
    _, agg_by = _KEEP_AGGREGATES[keep]
    groups = with_row_keys(docs).groupBy(content_hash(F.col("text")), "text")
    return groups.agg(agg_by("doc", "key").alias("doc")).select("doc.*")


def _groups(rows: DataFrame, keep: str, describe: Digest) -> DataFrame:
    """Group rows by digest and text. With partial aggregation, each task shuffles a frequent text only once."""
    agg, agg_by = _KEEP_AGGREGATES[keep]
    keep_columns = agg("key").alias("keep_key"), agg_by("doc_id", "key").alias(
        "keep_id"
    )
    groups = rows.groupBy("digest", "text").agg(
        *keep_columns, F.count("*").alias("group_size")
    )
    return groups.withColumn("description", describe(F.col("text")))
