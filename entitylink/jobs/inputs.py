"""Job inputs: source tables, and the settings and models bundled with the package."""

import json
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

from entitylink.plans.matcher import Matcher
from entitylink.plans.probabilistic import LinkageSettings
from entitylink.runtime import new_output_path
from entitylink.sources.files import qualify_path, read_json

KEY = "unique_id"
PAIR_KEYS = {"id_l": "unique_id_l", "id_r": "unique_id_r"}
MATCH_THRESHOLD = 0.5

STORE_RECORD_SCHEMA = "store_name string, address string, zip_code string, phone string"
_PUBLICATION_SCHEMA = (
    "unique_id bigint, venue string, pub_year string, title string, authors string"
)
_PRODUCT_SCHEMA = "unique_id string, title string, description string, price string"
SCHEMAS = {
    "stores": f"row_no bigint, unique_id bigint, {STORE_RECORD_SCHEMA}",
    "registry_stores": f"row_no bigint, unique_id bigint, {STORE_RECORD_SCHEMA}",
    "store_labels": "label_id bigint, task string, unique_id_l bigint, unique_id_r bigint, verdict string,"
    f" record_l struct<{STORE_RECORD_SCHEMA}>, record_r struct<{STORE_RECORD_SCHEMA}>",
    "publications": _PUBLICATION_SCHEMA,
    "citations": _PUBLICATION_SCHEMA,
    "publication_labels": "unique_id_l bigint, unique_id_r bigint, clerical_match_score double",
    "screen_titles": "unique_id string, title_type string, title string, director string",
    "catalog_products": f"product_no bigint, {_PRODUCT_SCHEMA}",
    "offers": f"offer_no bigint, {_PRODUCT_SCHEMA}, batch_no int, listed_at timestamp_ntz",
    "label_files": "file_id bigint, json_text string",
    "inventory_lines": "invoice_no string, stock_code string, description string, quantity string,"
    " invoice_date string, unit_price string, customer_id string, country string",
    "csv_uploads": "upload_id bigint, file_name string, csv_text string",
}


def table_location(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return the fully qualified path of a table's `<name>.parquet` file or directory."""
    return qualify_path(spark, f"{data_dir}/{name}.parquet")


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table using its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    """Return the fully qualified `output` path, defaulting to a new path in shared storage."""
    return qualify_path(spark, output or new_output_path(spark, "output"))


def load_packaged_config(name: str) -> dict:
    """Load a JSON file from this package's `config` directory."""
    return json.loads((files(__package__) / "config" / f"{name}.json").read_text())


def load_linkage_settings(
    spark: SparkSession, name: str, settings_file: str | None = None
) -> LinkageSettings:
    """Load settings from `settings_file` if given, otherwise from the packaged config `name`."""
    return LinkageSettings.from_dict(
        read_json(spark, settings_file) if settings_file else load_packaged_config(name)
    )


def load_matcher(spark: SparkSession, name: str) -> Matcher:
    """Load the matcher from the path in `spark.entitylink.<name>` if set, otherwise from the packaged config."""
    model_path = spark.conf.get(f"spark.entitylink.{name}", None)
    matcher = (
        Matcher.load(spark, model_path)
        if model_path
        else Matcher.from_dict(load_packaged_config(name))
    )
    if matcher is None:
        raise FileNotFoundError(f"No matcher is saved at {model_path}.")
    return matcher
