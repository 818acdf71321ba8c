"""Row indexes, running totals and top-N queries that avoid an unpartitioned window over the whole table.

Every `order_by` must define a total order, so end it with a unique key as a tiebreaker.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from entitylink.functions.columns import quoted
from entitylink.operators.skew import lookup
from entitylink.runtime import materialize, parallelism, create_small_dataframe

Order = Sequence[Column | str]


def with_position(df: DataFrame, order_by: Order, output_col: str) -> DataFrame:
    """Add a consecutive, zero-based row index following `order_by`. `df` is read twice."""
    partitioned_df = _range_partition_and_number(df, order_by)
    offsets = _compute_range_offsets(partitioned_df, {"_before": F.count("*")})
    indexed_df = partitioned_df.join(offsets, "_range").withColumn(
        output_col, F.expr("_before + _place")
    )
    return indexed_df.drop("_range", "_place", "_before")


def with_group_position(
    df: DataFrame, group_by: str, order_by: Order, name: str
) -> DataFrame:
    """Add a zero-based row index within each group. Unlike a window, this spreads a large group over many tasks."""
    indexed_df = with_position(df, [group_by, *order_by], name)
    offsets = indexed_df.groupBy(group_by).agg(F.min(name).alias("_start"))
    return (
        lookup(indexed_df, offsets, [group_by])
        .withColumn(name, F.col(name) - F.col("_start"))
        .drop("_start")
    )


def with_running_totals(
    df: DataFrame, order_by: Order, totals: Mapping[str, Column]
) -> DataFrame:
    """Add a cumulative sum, including the current row, for each named expression in `totals`."""
    partitioned_df = _range_partition_and_number(df, order_by)
    offsets = _compute_range_offsets(
        partitioned_df,
        {f"_before_{name}": F.sum(expr) for name, expr in totals.items()},
    )
    window = (
        Window.partitionBy("_range")
        .orderBy("_place")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_totals = {
        name: F.col(f"_before_{name}") + F.sum(expr).over(window)
        for name, expr in totals.items()
    }
    return (
        partitioned_df.join(offsets, "_range")
        .withColumns(running_totals)
        .drop("_place", *offsets.columns)
    )


def top_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Order,
    n: int,
    rank_col: str = "_rank",
) -> DataFrame:
    """Return the first `n` rows of each group, with a one-based rank in `rank_col` if a name is given.

    For `n` up to 1,000, Spark also applies the limit before the shuffle, so no task receives an entire large group.
    """
    window = Window.partitionBy(*map(quoted, group_by)).orderBy(*order_by)
    return (
        df.withColumn(rank_col, F.row_number().over(window))
        .filter(F.col(rank_col) <= n)
        .drop("_rank")
    )


def top_rows(df: DataFrame, order_by: Order, n: int, rank_col: str) -> DataFrame:
    """Return the first `n` rows with a one-based rank. The limit is applied before the ranking window."""
    return (
        df.orderBy(*order_by)
        .limit(n)
        .withColumn(rank_col, F.row_number().over(Window.orderBy(*order_by)))
    )


def _range_partition_and_number(df: DataFrame, order_by: Order) -> DataFrame:
    """Range-partition the rows and number them within each partition.

    The result is materialized because the partition boundaries are sampled and could change on recomputation.
    """
    sorted_df = df.repartitionByRange(
        parallelism(df.sparkSession), *order_by
    ).sortWithinPartitions(*order_by)
    index_in_partition = F.monotonically_increasing_id() % (1 << 33)
    return materialize(
        sorted_df.withColumns(
            {"_range": F.spark_partition_id(), "_place": index_in_partition}
        )
    )


def _compute_range_offsets(
    partitioned_df: DataFrame, aggregates: Mapping[str, Column]
) -> DataFrame:
    """Return a broadcast DataFrame with one row per partition, holding the totals of all preceding partitions."""
    partition_totals = partitioned_df.groupBy("_range").agg(
        *[expr.alias(name) for name, expr in aggregates.items()]
    )
    offsets, running_totals = [], [0] * len(aggregates)
    for partition_id, *totals in sorted(partition_totals.collect()):
        offsets.append((partition_id, *running_totals))
        running_totals = [
            acc + (total or 0) for acc, total in zip(running_totals, totals)
        ]
    return F.broadcast(
        create_small_dataframe(
            partitioned_df.sparkSession, offsets, partition_totals.schema
        )
    )
