"""TF-IDF vectors for text fields. The vocabulary is kept in a distributed DataFrame regardless of its size."""

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from entitylink.functions.columns import column, quoted
from entitylink.functions.text import tokens
from entitylink.operators.skew import lookup
from entitylink.runtime import materialize, repartition_fixed


@dataclass(frozen=True)
class Corpus:
    """Corpus statistics for computing IDF as ln(1 + size / texts). Unseen tokens get a document frequency of 1."""

    counts: DataFrame
    """One row per `token`, with its document frequency in `texts`."""
    size: int

    @classmethod
    def of(cls, records: DataFrame, *fields: str) -> "Corpus":
        """Build a corpus from all non-null values of the given fields."""
        texts = records.select(
            F.explode(F.array(*map(quoted, fields))).alias("text")
        ).filter("text IS NOT NULL")
        distinct_tokens = texts.select(
            F.explode(F.array_distinct(tokens(F.col("text")))).alias("token")
        )
        return cls(
            materialize(
                distinct_tokens.groupBy("token").agg(F.count("*").alias("texts"))
            ),
            texts.count(),
        )

    def with_vectors(
        self, records: DataFrame, key: str, vector_fields: Mapping[str, str]
    ) -> DataFrame:
        """Add an L2-normalized TF-IDF vector per entry of `vector_fields`, which maps output columns to text fields.

        Each vector maps token hashes to weights. It is empty if the text has no tokens, and null if the text is null.
        """
        texts = F.posexplode(F.array(*map(quoted, vector_fields.values()))).alias(
            "field", "text"
        )
        occurrences = records.select(column(key).alias("id"), texts).select(
            "id", "field", F.explode(tokens(F.col("text"))).alias("token")
        )
        idf = F.coalesce(
            F.log1p(self.size / F.col("texts")), F.lit(math.log1p(self.size))
        )
        weights = (
            repartition_fixed(lookup(occurrences, self.counts, ["token"], "left"), "id")
            .groupBy("id", "field", F.xxhash64("token").alias("term"))
            .agg((F.count("*") * F.max(idf)).alias("weight"))
            .filter("weight > 0")
        )
        # Sort the entries so the floating-point sums below do not depend on partitioning.
        entries = [
            F.expr(
                f"sort_array(collect_list(IF(field = {i}, struct(term, weight), NULL))) AS entries_{i}"
            )
            for i in range(len(vector_fields))
        ]
        norms = {
            f"norm_{i}": F.expr(
                f"sqrt(aggregate(entries_{i}, 0D, (sum, e) -> sum + e.weight * e.weight))"
            )
            for i in range(len(vector_fields))
        }
        record_weights = weights.groupBy("id").agg(*entries).withColumns(norms)
        unit_vectors = [
            F.expr(
                f"map_from_arrays(entries_{i}.term, transform(entries_{i}.weight, w -> w / norm_{i}))"
            ).alias(name)
            for i, name in enumerate(vector_fields)
        ]
        joined = records.join(
            record_weights.select(F.col("id").alias(key), *unit_vectors), key, "left"
        )
        empty_vector = F.create_map().cast("map<bigint,double>")
        for name, field in vector_fields.items():
            joined = joined.withColumn(
                name,
                F.when(
                    column(field).isNotNull(), F.coalesce(column(name), empty_vector)
                ),
            )
        return joined
