"""Read input tables and write output directories."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from entitylink.functions.columns import column, quoted
from entitylink.operators.ordering import with_group_position
from entitylink.operators.records import get_latest_records
from entitylink.runtime import materialize
from entitylink.sources.files import has_glob_match, is_file

# RFC 4180: a header row, doubled quotes instead of backslash escapes, and whitespace preserved.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
PARTITION_NO_COL = "partition_no"
_OPEN_QUOTE_PATTERN = r'"(?:[^"]++|"")*+'
_ENDS_IN_QUOTES_PATTERN = (
    rf'\A(?:(?:{_OPEN_QUOTE_PATTERN}"|(?!"))[^,]*+,)*+{_OPEN_QUOTE_PATTERN}\z'
)


def read_table(
    spark: SparkSession, location: str, multi_line: bool | None = None
) -> DataFrame:
    """Read a file or directory as Parquet or ORC based on its extension, or as CSV with a header and string columns.

    Quoted line breaks prevent Spark from splitting a CSV file across tasks. If `multi_line` is None, a parallel scan
    detects whether there are any.
    """
    location = location.rstrip("/")
    for fmt in ("parquet", "orc"):
        if location.endswith(f".{fmt}") or has_glob_match(
            spark, location, f"{{*,*=*/*,*=*/*=*/*}}.{fmt}"
        ):
            return spark.read.format(fmt).load(location)
    if multi_line is None:
        multi_line = (
            not spark.read.text(location)
            .filter(F.col("value").rlike(_ENDS_IN_QUOTES_PATTERN))
            .isEmpty()
        )
    return spark.read.options(**CSV_OPTIONS, multiLine=multi_line).csv(location)


def read_records(
    spark: SparkSession,
    location: str,
    key: str,
    sequence_col: str | None = None,
    multi_line: bool | None = None,
) -> DataFrame:
    """Read a table with `read_table` and keep the latest row per key using `deduplicate_by_key`."""
    return deduplicate_by_key(
        read_table(spark, location, multi_line), key, sequence_col
    )


def deduplicate_by_key(
    df: DataFrame, key: str, sequence_col: str | None = None
) -> DataFrame:
    """Keep the latest row per key of a table read from files, by `sequence_col` if given, otherwise by file order.

    A string sequence column is ordered numerically where its values can be cast to numbers.
    """
    if sequence_col is None:
        sort_key = _file_position()
    elif dict(df.dtypes).get(sequence_col) == "string":
        sort_key = F.struct(
            column(sequence_col).try_cast("decimal(38,9)").alias("number"),
            column(sequence_col).alias("text"),
        )
    else:
        sort_key = column(sequence_col)
    return get_latest_records(
        df.withColumn("_arrival", sort_key), key, "_arrival"
    ).drop("_arrival")


def read_with_row_ids(
    spark: SparkSession, location: str, key: str, multi_line: bool | None = None
) -> DataFrame:
    """Read a table with `read_table` and add a surrogate `key` of the form `<file name>:<0-based row position>`."""
    df = read_table(spark, location, multi_line)
    with_metadata = materialize(
        df.withColumns(
            {"_file": F.col("_metadata.file_name"), "_arrival": _file_position()}
        )
    )
    numbered = with_group_position(with_metadata, "_file", ["_arrival"], "_position")
    return numbered.select(
        F.concat_ws(":", "_file", "_position").alias(key), *map(quoted, df.columns)
    )


def get_overwrite_writer(df: DataFrame, location: str) -> DataFrameWriter:
    """Return an overwrite-mode writer. Raise if `location` is a file or a non-empty directory without Spark output."""
    spark = df.sparkSession
    has_content = is_file(spark, location) or has_glob_match(spark, location, "*")
    if has_content and not has_glob_match(
        spark, location, "{_SUCCESS,_temporary,part-*}"
    ):
        raise FileExistsError(
            f"{location} holds something that is not an earlier result; choose another location."
        )
    return df.write.mode("overwrite")


def write_csv(df: DataFrame, location: str) -> None:
    """Write a directory of CSV files with headers, one per task, overwriting previous output."""
    get_overwrite_writer(df, location).options(**CSV_OPTIONS, lineSep="\n").csv(
        location
    )


def read_written_csv(
    spark: SparkSession, location: str, schema: StructType | str
) -> DataFrame:
    """Read the output of `write_csv` back, with every value unchanged."""
    return (
        spark.read.options(**CSV_OPTIONS, multiLine=True, lineSep="\n")
        .schema(schema)
        .csv(location)
    )


def write_parquet(df: DataFrame, location: str) -> DataFrame:
    """Write a Parquet directory, overwriting previous output, and read it back."""
    get_overwrite_writer(df, location).parquet(location)
    return df.sparkSession.read.schema(df.schema).parquet(location)


def partition_by_list(col_name: str, values: Sequence[str]) -> Column:
    """Return a partition number: the index of the column's value in `values`, or `len(values)` if not listed."""
    return F.coalesce(
        *[F.when(column(col_name) == value, i) for i, value in enumerate(values)],
        F.lit(len(values)),
    )


def partition_by_hash(col_name: str, num_partitions: int) -> Column:
    """Hash a column to a partition number below `num_partitions`, so that equal values share a partition."""
    return F.pmod(F.hash(column(col_name)), F.lit(num_partitions))


def write_partitioned(
    df: DataFrame, partition_expr: Column, location: str
) -> DataFrame:
    """Write one Parquet directory per partition number and read the result back, including `partition_no`.

    There is no shuffle: each task adds its own files to the directories, so a large partition is written in parallel.
    """
    with_partition_no = df.withColumn(PARTITION_NO_COL, partition_expr)
    get_overwrite_writer(with_partition_no, location).partitionBy(
        PARTITION_NO_COL
    ).parquet(location)
    return df.sparkSession.read.schema(with_partition_no.schema).parquet(location)


def _file_position() -> Column:
    return F.struct(
        "_metadata.file_path",
        "_metadata.file_block_start",
        F.monotonically_increasing_id(),
    )
