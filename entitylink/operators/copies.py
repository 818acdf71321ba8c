"""Deduplication of identical records, so that each distinct record is compared only once.

A *profile* is a distinct combination of values in the compared fields. It is identified by the smallest key among its
records and stores their count. A pair of profiles represents all pairs of their records, and a profile paired with
itself represents the pairs among its own duplicates.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from entitylink.functions.columns import column, quoted
from entitylink.functions.scores import count_pairs_between, count_pairs_within
from entitylink.operators.ordering import top_per_group
from entitylink.operators.skew import lookup
from entitylink.runtime import materialize

COPIES_COL = "_copies"


class DeduplicatedRecords:
    """Records and their deduplicated profiles. `unfold` reads `records` again, so it should be cheap to read."""

    def __init__(self, records: DataFrame, key: str, fields: Sequence[str]):
        self.records = records
        self.key = key
        self.fields = list(dict.fromkeys(fields))
        grouped = records.groupBy(*map(quoted, self.fields))
        self.profiles = materialize(
            grouped.agg(F.min(column(key)).alias(key), F.count("*").alias(COPIES_COL))
        )

    def unfold(self, profile_rows: DataFrame, how: str = "inner") -> DataFrame:
        """Expand each row keyed by profile `id` to one row per record, replacing `id` with the record's key.

        With `how="left"`, records whose profile has no row are kept with nulls.
        """
        record_id = column(self.key).alias("id")
        values = F.struct(*map(quoted, self.fields)).alias("_values")
        # A leading hash key makes sorting structs much faster. Only strings without a collation are hashed, because
        # only they are guaranteed to have equal hashes when they compare equal.
        compared_schema = self.profiles.schema[: len(self.fields)]
        string_cols = [
            quoted(field.name)
            for field in compared_schema
            if field.dataType == StringType()
        ]
        digest = F.xxhash64(F.lit(0), *string_cols).alias("_digest")
        join_keys = ["_digest", "_values"]
        lookup_df = (
            self.profiles.select(record_id, digest, values)
            .join(profile_rows, "id")
            .drop("id")
        )
        key_counts = self.profiles.select(
            digest, values, F.col(COPIES_COL).alias("count")
        )
        return lookup(
            self.records.select(record_id, digest, values),
            lookup_df,
            join_keys,
            how,
            key_counts,
        ).drop(*join_keys)


def record_pair_count() -> Column:
    """Count the record pairs represented by a profile pair with columns `id_l`, `id_r`, `copies_l` and `copies_r`."""
    copies = F.col("copies_l"), F.col("copies_r")
    return F.when(F.expr("id_l = id_r"), count_pairs_within(copies[0])).otherwise(
        count_pairs_between(*copies)
    )


def limit_copies(
    records: DataFrame, key: str, fields: Sequence[str], max_copies: int
) -> DataFrame:
    """Keep the `max_copies` records with the smallest keys in each group of duplicates.

    Duplicates have equal scores and ties go to the smaller key, so the rest cannot rank in the top `max_copies`.
    """
    return top_per_group(
        records, list(dict.fromkeys(fields)), [column(key)], max_copies
    )
