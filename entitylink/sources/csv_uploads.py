"""Parse batches of CSV files, each with its own header, stored as text in a `csv_text` column.

Spark's CSV reader requires one schema for all files, so uploads are split into records and fields by regular
expressions that follow RFC 4180. All quantifiers are possessive, which keeps matching linear on long fields.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from entitylink.functions.text import (
    blank_to_null,
    has_special_character,
    needs_json_escape,
)
from entitylink.runtime import parallelism, repartition_fixed
from entitylink.sources.tables import get_overwrite_writer

_QUOTED_FIELD_PATTERN = r'"(?:[^"]++|"")*+"'
_FIELD_PATTERN = rf"(?:{_QUOTED_FIELD_PATTERN})?+(?:[^,\r\n]++|\r(?!\n))*+"
_LINE_ENDS_PATTERN = r"(?:\r?\n)*+"
_RECORD_PATTERN = (
    rf"\G{_LINE_ENDS_PATTERN}(?!\z)({_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+)"
)


def read_uploads(spark: SparkSession, location: str) -> DataFrame:
    """Read each file at `location` as one row with `upload_id` (the file path), `file_name` and `csv_text`."""
    files = spark.read.text(location, wholetext=True)
    return files.selectExpr(
        "_metadata.file_path AS upload_id", "_metadata.file_name", "value AS csv_text"
    )


def parse_upload_records(uploads: DataFrame) -> DataFrame:
    """Return one row per `upload_id` and 1-based `record_no`, with unnormalized `header` and `fields` arrays."""
    lines = uploads.select(
        "upload_id",
        F.regexp_extract_all(
            _csv_text_without_bom(), F.lit(_RECORD_PATTERN), F.lit(1)
        ).alias("lines"),
    )
    with_header = lines.withColumn("header", _parse_csv_fields(F.get("lines", 0)))
    records = with_header.selectExpr(
        "upload_id", "header", "posexplode_outer(lines) AS (record_no, line)"
    )
    # Repartition records before parsing their fields so that one very large upload does not cause task skew.
    partitioned = repartition_fixed(
        records.filter("record_no > 0"), "upload_id", F.expr("record_no DIV 256")
    )
    return partitioned.select(
        "upload_id",
        "record_no",
        "header",
        _parse_csv_fields(F.col("line")).alias("fields"),
    )


def parse_upload_cells(uploads: DataFrame, key_name: str) -> DataFrame:
    """Return one row per record and header column, with the first column renamed to `key_name`.

    Empty and missing fields become null and extra fields are dropped; `ragged` flags a field count mismatch.
    """
    cells = parse_upload_records(uploads).selectExpr(
        "*", "posexplode(header) AS (place, name)"
    )
    return cells.select(
        "upload_id",
        "record_no",
        F.expr("place + 1 AS column_no"),
        F.when(F.col("place") == 0, key_name)
        .otherwise(F.col("name"))
        .alias("column_name"),
        blank_to_null(F.get("fields", "place")).alias("field_value"),
        F.expr("size(fields) <> size(header) AS ragged"),
    )


def write_upload_records(uploads: DataFrame, key_name: str, location: str) -> None:
    """Overwrite `location` with the records of `parse_upload_cells` as CSV, one `layout=<hash>` directory per header.

    Each directory is a table ready for matching. Every task starts its file for each layout with the header line.
    """
    column_names = F.concat(
        F.array(F.lit(key_name)), F.slice("header", 2, F.size("header"))
    )
    values = F.transform("header", lambda _, index: F.get("fields", index))
    num_partitions = parallelism(uploads.sparkSession)
    lines = parse_upload_records(uploads).select(
        F.struct("upload_id", "record_no").alias("place"),
        F.pmod(
            F.hash("upload_id", F.expr("record_no DIV 256")), F.lit(num_partitions)
        ).alias("task"),
        _format_csv_line(column_names).alias("header"),
        _format_csv_line(values).alias("line"),
    )
    partitioned = lines.withColumn("layout", F.md5("header")).repartitionById(
        num_partitions, "task"
    )
    ranked = partitioned.withColumn(
        "number",
        F.row_number().over(Window.partitionBy("task", "layout").orderBy("place")),
    )
    with_header = ranked.selectExpr(
        "layout",
        "number",
        "posexplode(IF(number = 1, array(header, line), array(line)))",
    )
    sorted_lines = with_header.sortWithinPartitions("layout", "number", "pos").select(
        "layout", "col"
    )
    get_overwrite_writer(sorted_lines, location).option(
        "maxRecordsPerFile", 0
    ).partitionBy("layout").text(location)


def find_special_column_names(uploads: DataFrame) -> DataFrame:
    """Return the header columns whose names contain a special character."""
    first_line = uploads.select(
        "upload_id",
        "file_name",
        F.regexp_extract(_csv_text_without_bom(), _RECORD_PATTERN, 1).alias("line"),
    )
    names = first_line.select(
        "*",
        F.posexplode_outer(_parse_csv_fields(F.col("line"))).alias(
            "place", "column_name"
        ),
    )
    flagged = names.filter(has_special_character(F.col("column_name")))
    return flagged.selectExpr(
        "upload_id", "place + 1 AS column_no", "file_name", "column_name"
    )


def find_records_needing_escapes(uploads: DataFrame) -> DataFrame:
    """Return records whose values or column names need escaping in ASCII JSON. `record_key` is the first field."""
    content = F.expr("concat_ws('', header, slice(fields, 1, size(header)))")
    flagged = parse_upload_records(uploads).filter(needs_json_escape(content))
    return flagged.select(
        "upload_id", "record_no", blank_to_null(F.get("fields", 0)).alias("record_key")
    )


def _format_csv_line(values: Column) -> Column:
    """Format a CSV line, quoting every field so that a single empty field does not produce a blank line."""
    escaped = F.transform(
        values, lambda value: F.replace(value, F.lit('"'), F.lit('""'))
    )
    return F.concat(F.lit('"'), F.array_join(escaped, '","', ""), F.lit('"'))


def _csv_text_without_bom() -> Column:
    return F.regexp_replace("csv_text", r"\A\x{FEFF}", "")


def _parse_csv_fields(record: Column) -> Column:
    raw_fields = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(f",({_FIELD_PATTERN})"), F.lit(1)
    )
    return F.transform(raw_fields, _unquote_field)


def _unquote_field(field: Column) -> Column:
    unquoted = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.like('"%"'), unquoted).otherwise(field)
