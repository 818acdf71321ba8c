"""Deterministic sampling by a seeded hash of the keys, independent of row order and partitioning."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from entitylink.functions.columns import column, left, right
from entitylink.operators.blocking import generate_pairs_by_rules, estimate_pair_count
from entitylink.operators.rules import Rule
from entitylink.runtime import materialize

OVERSAMPLING_FACTOR = 4


def sample_records(records: DataFrame, key: str, size: int, seed: int) -> DataFrame:
    """Return a uniform sample of `size` records, or all records if there are fewer."""
    return records.orderBy(F.xxhash64(column(key), F.lit(seed)), column(key)).limit(
        size
    )


def sample_pairs(
    records: DataFrame, key: str, rules: Sequence[Rule], size: int, seed: int
) -> DataFrame:
    """Return a uniform sample of `size` pairs that satisfy the rules, or all such pairs if there are fewer.

    To avoid generating every pair, records are hashed into buckets and paired only within a bucket. This
    downsamples all blocks at the same rate, and the sample is drawn from the remaining pairs.
    """
    num_buckets = max(
        estimate_pair_count(records, rules) // (OVERSAMPLING_FACTOR * size), 1
    )
    bucket_rules = [rule & Rule.on("_lot") for rule in rules]
    sort_keys = [F.xxhash64(left(key), right(key), F.lit(seed)), left(key), right(key)]
    while True:
        bucketed = records.withColumn(
            "_lot", F.pmod(F.xxhash64(F.lit(seed), column(key)), F.lit(num_buckets))
        )
        sample = materialize(
            generate_pairs_by_rules(bucketed, key, bucket_rules)
            .orderBy(*sort_keys)
            .limit(size)
        )
        if num_buckets == 1 or sample.count() == size:
            return sample.select(
                *[F.col(side).dropFields("_lot").alias(side) for side in "lr"]
            )
        num_buckets //= 2
