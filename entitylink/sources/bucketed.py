"""Parquet tables bucketed and sorted by a join key, so that joins on that key do not shuffle them.

Spark stores bucketing metadata in its catalog. A copy is saved alongside the data files so that a session with a
different catalog can register the table again.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession

from entitylink.functions.columns import column, sql_string_literal, quoted
from entitylink.runtime import parallelism
from entitylink.sources.files import qualify_path, read_json, write_json
from entitylink.sources.tables import get_overwrite_writer


def write_bucketed(df: DataFrame, key: str, location: str) -> None:
    """Write `df` bucketed by `key`, with one single-file bucket per shuffle partition, overwriting previous output."""
    spark = df.sparkSession
    table = f"entitylink_{uuid.uuid4().hex}"
    num_buckets = parallelism(spark)
    writer = (
        get_overwrite_writer(df.repartition(num_buckets, column(key)), location)
        .bucketBy(num_buckets, key)
        .sortBy(key)
    )
    writer.format("parquet").option("path", qualify_path(spark, location)).saveAsTable(
        table
    )
    layout = {
        "table": table,
        "column": key,
        "buckets": num_buckets,
        "schema": spark.table(table).schema.toDDL(),
    }
    write_json(spark, f"{location}/_layout.json", layout)


def read_bucketed(spark: SparkSession, location: str) -> DataFrame:
    """Read a table written by `write_bucketed` in any session, registering it in the catalog if needed."""
    layout = read_json(spark, f"{location}/_layout.json")
    table = quoted(layout["table"])
    key = quoted(layout["column"])
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({layout['schema']}) USING parquet CLUSTERED BY ({key}) SORTED BY ({key})"
        f" INTO {int(layout['buckets'])} BUCKETS LOCATION {sql_string_literal(qualify_path(spark, location))}"
    )
    return spark.table(table)
