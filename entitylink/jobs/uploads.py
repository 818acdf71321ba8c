"""Jobs that ingest uploaded CSV files and run data quality checks before matching."""

from pyspark.sql import DataFrame, SparkSession

from entitylink.jobs.inputs import KEY, resolve_output_folder, table
from entitylink.jobs.registry import job
from entitylink.sources.csv_uploads import (
    find_records_needing_escapes,
    find_special_column_names,
    parse_upload_cells,
    write_upload_records,
)


@job
def ingest_csv_uploads(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rename each upload's first column to the key, write its records as CSV, and return every cell as a string."""
    uploads = table(spark, data_dir, "csv_uploads")
    write_upload_records(
        uploads, KEY, f"{resolve_output_folder(spark, output)}/records"
    )
    return parse_upload_cells(uploads, KEY)


@job
def audit_column_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the uploaded column names that contain special characters."""
    return find_special_column_names(table(spark, data_dir, "csv_uploads"))


@job
def audit_escaped_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keys of uploaded records that need escaping when serialized as ASCII JSON."""
    return find_records_needing_escapes(table(spark, data_dir, "csv_uploads"))
