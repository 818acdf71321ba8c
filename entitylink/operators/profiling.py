"""Column profiling to help choose the record key and the blocking and comparison fields."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from entitylink.functions.columns import column
from entitylink.runtime import create_small_dataframe

# With 2^14 HyperLogLog registers, the distinct count has a standard error below 1%.
SKETCH_BITS = 14
# Tracking this many values keeps the error of an estimated count below 0.1% of the rows.
MAX_TRACKED_VALUES = 10_000


def profile_fields(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute exact counts, the most frequent value and the maximum length of each column.

    Values are cast to strings. Frequency ties resolve to the smallest value.
    """
    value_counts = _values(df, columns).groupBy("column_name", "value").count()
    profile = value_counts.groupBy("column_name").agg(
        F.sum("count").alias("row_count"),
        F.expr("sum(IF(value IS NULL, 0, count)) AS non_null_count"),
        F.count("value").alias("distinct_count"),
        F.expr(
            "min(IF(value IS NULL, NULL, struct(-count AS minus_count, value))) AS top"
        ),
        F.max(F.length("value")).alias("max_length"),
    )
    return _include_all_columns(profile, columns).selectExpr(
        "column_name",
        *[
            f"coalesce({name}, 0) AS {name}"
            for name in ("row_count", "non_null_count", "distinct_count")
        ],
        "top.value AS top_value",
        "coalesce(-top.minus_count, 0) AS top_count",
        "max_length",
    )


def sketch_fields(
    df: DataFrame, columns: Sequence[str], min_support: float = 0.015
) -> DataFrame:
    """Estimate distinct counts and heavy hitters: values with a relative frequency of about `min_support` or more.

    Fixed-size sketches are built in a single pass, and only the sketches are shuffled.
    """
    top_k = int(1 / min_support) + 1
    sketches = (
        _values(df, columns)
        .filter("value IS NOT NULL")
        .groupBy("column_name")
        .agg(
            F.count("*").alias("present"),
            # Hash the values first because the sketch ignores empty strings.
            F.hll_sketch_estimate(
                F.hll_sketch_agg(F.xxhash64("value"), SKETCH_BITS)
            ).alias("estimate"),
            F.expr(
                f"approx_top_k(value, {top_k}, {max(MAX_TRACKED_VALUES, top_k)}) AS top"
            ),
        )
    )
    return _include_all_columns(sketches, columns).selectExpr(
        "column_name",
        "coalesce(present, 0) AS non_null_count",
        "coalesce(estimate, 0) AS distinct_estimate",
        f"coalesce(filter(top, entry -> entry.count >= {min_support}D * present).item, array()) AS heavy_values",
    )


def _values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.unpivot(
        [],
        [column(name).cast("string").alias(name) for name in columns],
        "column_name",
        "value",
    )


def _include_all_columns(profile: DataFrame, columns: Sequence[str]) -> DataFrame:
    names_df = create_small_dataframe(
        profile.sparkSession, [(name,) for name in columns], "column_name string"
    )
    return names_df.join(F.broadcast(profile), "column_name", "left")
