"""Term frequency adjustments: agreement on a rare value is stronger evidence than on a common one (Winkler 1989)."""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from entitylink.functions.columns import column
from entitylink.operators.skew import lookup
from entitylink.runtime import materialize


@dataclass(frozen=True)
class TermFrequencies:
    """Occurrence counts for the non-null values of a column."""

    counts: DataFrame
    """One row per `value`, with its `record_count`."""
    total: int
    largest: int
    typical: float
    """The expected count of a randomly chosen record's value. A value with this count gets no adjustment."""

    @classmethod
    def of(cls, records: DataFrame, value_col: str) -> "TermFrequencies":
        """Count the occurrences of each non-null value in `value_col`."""
        values = records.select(column(value_col).alias("value")).filter(
            "value IS NOT NULL"
        )
        return cls.from_counts(
            materialize(values.groupBy("value").agg(F.count("*").alias("record_count")))
        )

    @classmethod
    def from_counts(cls, counts: DataFrame) -> "TermFrequencies":
        """Build term frequencies from a stored `counts` table."""
        total, max_count, sum_squares = counts.selectExpr(
            "sum(record_count)",
            "max(record_count)",
            "sum(CAST(record_count AS decimal(18,0)) * record_count)",
        ).first()
        return cls(
            counts,
            total or 0,
            max_count or 1,
            int(sum_squares) / total if total else 1.0,
        )

    @property
    def weight_range(self) -> tuple[float, float]:
        """The weight adjustments for the most frequent value and for a value that occurs once."""
        return math.log2(self.typical / self.largest), math.log2(self.typical)

    def table(self) -> DataFrame:
        """Return the counts with each value's `frequency` and its `weight_adjustment` in bits."""
        count = F.col("record_count")
        frequency = F.try_divide(count, F.lit(self.total))
        return self.counts.withColumns(
            {"frequency": frequency, "weight_adjustment": self._weight(count)}
        )

    def attach(self, records: DataFrame, value_col: str, weight_col: str) -> DataFrame:
        """Add the weight adjustment for each record's value as `weight_col`. Unseen values default to a count of 1."""
        with_counts = lookup(
            records, self.counts.toDF(value_col, "_count"), [value_col], "left"
        )
        return with_counts.withColumn(
            weight_col, self._weight(F.coalesce("_count", F.lit(1)))
        ).drop("_count")

    def _weight(self, count: Column) -> Column:
        return F.log2(self.typical / count)
