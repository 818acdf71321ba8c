"""Jobs that consolidate manual pair labels and import or export them as JSON training files."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from entitylink.jobs.inputs import (
    KEY,
    PAIR_KEYS,
    STORE_RECORD_SCHEMA,
    resolve_output_folder,
    table,
)
from entitylink.jobs.registry import job
from entitylink.operators.labels import (
    DISTINCT,
    MATCH,
    VERDICTS,
    count_votes,
    get_unanimous_labels,
    normalize_pair_order,
    with_label_status,
)
from entitylink.runtime import (
    map_concurrently,
    materialize,
    repartition_fixed,
    union_all,
)
from entitylink.sources.label_files import (
    extract_labelled_pairs,
    parse_documents,
    read_documents,
    deduplicate_labelled_pairs,
    write_label_files,
)
from entitylink.sources.tables import write_csv

log = logging.getLogger(__name__)

DEDUPE, LINK = "dedupe", "link"
PRODUCT_RECORD_SCHEMA = (
    "unique_id string, title string, description string, price double"
)


def load_store_judgements(spark: SparkSession, data_dir: str, task: str) -> DataFrame:
    """Load a task's judgements as `id_l`, `id_r` and `verdict`. For deduplication, `id_l` is the smaller id."""
    judgements = table(spark, data_dir, "store_labels").filter(F.col("task") == task)
    pairs = judgements.selectExpr(
        "unique_id_l AS id_l", "unique_id_r AS id_r", "verdict"
    )
    return normalize_pair_order(pairs) if task == DEDUPE else pairs


def load_unanimous_store_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the store listing pairs with unanimous judgements, with their `label`. Ids are not validated here."""
    return get_unanimous_labels(
        count_votes(load_store_judgements(spark, data_dir, DEDUPE))
    )


def load_labeled_store_records(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    """Load the record snapshots `l` and `r` of each match or distinct judgement, with its `task` and `label`."""
    judgements = table(spark, data_dir, "store_labels").filter(
        F.col("verdict").isin(*VERDICTS)
    )
    complete = judgements.filter("record_l IS NOT NULL AND record_r IS NOT NULL")
    return complete.selectExpr(
        *extra_columns,
        "task",
        "record_l AS l",
        "record_r AS r",
        f"int(verdict = '{MATCH}') AS label",
    )


def parse_label_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse and materialize the JSON training files of offer-product pairs."""
    documents = repartition_fixed(table(spark, data_dir, "label_files"), "file_id")
    return materialize(
        parse_documents(documents, StructType.fromDDL(PRODUCT_RECORD_SCHEMA))
    )


@job
def consolidate_store_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per labelled listing pair, with its vote counts and status (settled, conflicting or unknown)."""

    def consolidate_task(task: str) -> DataFrame:
        sources = "stores", "stores" if task == DEDUPE else "registry_stores"
        known_ids = [table(spark, data_dir, source).select(KEY) for source in sources]
        votes = count_votes(load_store_judgements(spark, data_dir, task))
        return with_label_status(votes, *known_ids).select(
            F.lit(task).alias("task"), "*"
        )

    return union_all(
        map_concurrently(spark, consolidate_task, [DEDUPE, LINK])
    ).withColumnsRenamed(PAIR_KEYS)


@job
def read_label_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Read deduplicated labelled pairs from the JSON training files. Unreadable files are listed in `skipped_files`."""
    parsed = parse_label_files(spark, data_dir)
    report_path = f"{resolve_output_folder(spark, output)}/skipped_files"
    write_csv(parsed.filter("NOT readable").select("file_id"), report_path)
    log.info("Label files that could not be read are listed in %s", report_path)
    pairs = deduplicate_labelled_pairs(extract_labelled_pairs(parsed))
    return pairs.selectExpr(
        "label", *_flatten_pair_fields(pairs), "times", "conflicting"
    )


@job
def export_label_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the labelled store pairs as JSON training files partitioned by task, and return the written pairs."""
    labels_path = f"{resolve_output_folder(spark, output)}/labels"
    write_label_files(
        load_labeled_store_records(spark, data_dir), labels_path, ["task"]
    )
    documents = read_documents(spark, labels_path, ["task"])
    pairs = extract_labelled_pairs(
        parse_documents(documents, StructType.fromDDL(STORE_RECORD_SCHEMA)), ["task"]
    )
    # Spark reads an empty-string partition value back as null.
    task_expr = "coalesce(task, '') AS task"
    return pairs.selectExpr(
        task_expr,
        f"IF(label = 1, '{MATCH}', '{DISTINCT}') AS verdict",
        *_flatten_pair_fields(pairs),
    )


def _flatten_pair_fields(pairs: DataFrame) -> list[str]:
    return [
        f"{side}.{name} AS {name}_{side}"
        for side in "lr"
        for name in pairs.schema[side].dataType.names
    ]
