"""Read and write labelled pairs as JSON training files.

A file is `{"match": [entry, ...], "distinct": [entry, ...]}`, and an entry is
`{"__class__": "tuple", "__value__": [left record, right record]}`. In Spark, labelled pairs have the struct columns
`l` and `r` and a `label` of 1 or 0.
"""

import json
import math
from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from operator import and_

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from entitylink.runtime import materialize, create_small_dataframe, repartition_fixed
from entitylink.sources.files import has_glob_match
from entitylink.sources.tables import get_overwrite_writer

LABELS = {"match": 1, "distinct": 0}
PAIRS_PER_FILE = 1_000


def read_documents(
    spark: SparkSession, location: str, groups: Sequence[str] = ()
) -> DataFrame:
    """Read each file as one `json_text` row, with the partition columns (`groups`) used by `write_label_files`."""
    schema = StructType(
        [StructField(name, StringType()) for name in ["value", *groups]]
    )
    no_partitions = groups and not has_glob_match(spark, location, "*=*")
    files = (
        create_small_dataframe(spark, [], schema)
        if no_partitions
        else spark.read.schema(schema).text(location, wholetext=True)
    )
    return files.withColumnRenamed("value", "json_text")


def create_inline_document(
    spark: SparkSession, labels: Mapping[str, Sequence]
) -> DataFrame:
    """Create one document from labels passed in a request or in code. An entry may also be a list of two records."""
    document = {
        label_name: [
            entry if isinstance(entry, Mapping) else {"__value__": list(entry)}
            for entry in entries
        ]
        for label_name, entries in labels.items()
    }
    return create_small_dataframe(spark, [(json.dumps(document),)], "json_text string")


def read_labels(
    spark: SparkSession, labels: str | Mapping, columns: Sequence[str]
) -> DataFrame:
    """Read labelled pairs from a path or an inline document, casting `columns` to strings."""
    documents = (
        read_documents(spark, labels)
        if isinstance(labels, str)
        else create_inline_document(spark, labels)
    )
    record_schema = StructType([StructField(name, StringType()) for name in columns])
    return extract_labelled_pairs(
        parse_documents(documents, record_schema, strict=False)
    )


def parse_documents(
    documents: DataFrame, record_schema: StructType, strict: bool = True
) -> DataFrame:
    """Replace `json_text` with a `readable` flag and `match` and `distinct` arrays containing each entry's records.

    A document is unreadable if it is null, is not exactly one complete JSON value, or has the wrong structure. With
    `strict`, a string/number type mismatch against `record_schema` also makes it unreadable; otherwise values are cast.
    For duplicate keys, the last value is used.
    """
    parsed = _with_parsed_json(documents)

    def matches_schema(record: Column) -> Column:
        return reduce(
            and_,
            [
                _is_null_or_type(
                    _get_json_field(record, field.name), _allowed_json_types(field)
                )
                for field in record_schema
            ],
        )

    def is_valid_entry(entry: Column) -> Column:
        return _is_list_of_objects(
            _get_json_field(entry, "__value__"),
            matches_schema if strict else lambda _: F.lit(True),
        )

    document = F.col("json")
    is_readable = document.try_cast("map<string,variant>").isNotNull()
    for label_name in LABELS:
        is_readable &= _is_list_of_objects(
            _get_json_field(document, label_name), is_valid_entry
        )
    entries_type = f"array<struct<__value__: array<struct<{record_schema.toDDL()}>>>>"
    label_cols = {
        name: _get_json_field(document, name).try_cast(entries_type)["__value__"]
        for name in LABELS
    }
    return parsed.withColumns({"readable": is_readable, **label_cols}).drop(
        "json_text", "json"
    )


def extract_labelled_pairs(parsed: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """Return one row per entry with exactly two non-null records, skipping unreadable documents."""
    stack_args = ", ".join(
        f"{label}, IF(readable, `{name}`, NULL)" for name, label in LABELS.items()
    )
    by_label = parsed.selectExpr(
        *groups, f"stack({len(LABELS)}, {stack_args}) AS (label, entries)"
    )
    entries = by_label.withColumn("sides", F.explode("entries"))
    valid_entries = entries.filter(
        "size(sides) = 2 AND get(sides, 0) IS NOT NULL AND get(sides, 1) IS NOT NULL"
    )
    return valid_entries.selectExpr(*groups, "sides[0] AS l", "sides[1] AS r", "label")


def deduplicate_labelled_pairs(pairs: DataFrame) -> DataFrame:
    """Return one row per pair and label with its count (`times`), flagging pairs with both labels as `conflicting`."""
    counts = pairs.groupBy("l", "r").agg(
        F.expr("array(count_if(label = 0), count_if(label = 1)) AS votes")
    )
    labels = counts.selectExpr(
        "l",
        "r",
        "posexplode(votes) AS (label, times)",
        "array_min(votes) > 0 AS conflicting",
    )
    return labels.filter("times > 0")


def write_label_files(
    pairs: DataFrame, location: str, groups: Sequence[str] = ()
) -> None:
    """Write distinct labelled pairs partitioned by `groups`, with about `PAIRS_PER_FILE` pairs per file."""
    pairs = materialize(pairs.select(*groups, "l", "r", "label").distinct())
    file_no = F.pmod(
        F.xxhash64("l", "r"), F.lit(max(math.ceil(pairs.count() / PAIRS_PER_FILE), 1))
    )
    entry = F.struct(
        F.lit("tuple").alias("__class__"), F.array("l", "r").alias("__value__")
    )
    agg_exprs = [
        F.collect_list(F.when(F.col("label") == label, entry)).alias(name)
        for name, label in LABELS.items()
    ]
    files = (
        repartition_fixed(pairs.withColumn("file_no", file_no), *groups, "file_no")
        .groupBy(*groups, "file_no")
        .agg(*agg_exprs)
    )
    texts = files.select(
        *groups, F.to_json(F.struct(*LABELS), {"ignoreNullFields": "false"})
    )
    get_overwrite_writer(texts, location).option("maxRecordsPerFile", 1).partitionBy(
        *groups
    ).text(location)


def _with_parsed_json(documents: DataFrame) -> DataFrame:
    """Parse `json_text` into a variant column `json`, which is null unless the text is exactly one complete value.

    Spark's parser ignores trailing content. To detect it, the text is wrapped in an array whose second element must be
    the text's own digest, which it cannot contain. Only text that Spark rejects falls back to the Python parser.
    """
    text = F.col("json_text")
    digest = F.sha2("json_text", 256)
    wrapped = F.concat(F.lit("["), text, F.lit(',"'), digest, F.lit('"]'))
    parsed = documents.withColumn("json", F.try_parse_json(wrapped))
    is_complete = F.try_variant_get("json", "$[1]", "string") == digest
    fallback = F.try_parse_json(
        F.arrow_udf(_without_repeated_keys, StringType())(
            F.when(F.isnull("json"), text)
        )
    )
    return parsed.withColumn(
        "json",
        F.when(is_complete, F.variant_get("json", "$[0]", "variant")).otherwise(
            fallback
        ),
    )


def _without_repeated_keys(texts: pa.Array) -> pa.Array:
    """Deduplicate the keys in each JSON string, keeping the last value. Invalid JSON becomes null."""

    def deduplicate_keys(text: str | None) -> str | None:
        try:
            return text and json.dumps(json.loads(text), allow_nan=False)
        except (ValueError, RecursionError):
            return None

    return pa.array(map(deduplicate_keys, texts.to_pylist()), pa.string())


def _get_json_field(value: Column, name: str) -> Column:
    return F.try_variant_get(value, f'$["{name}"]', "variant")


def _allowed_json_types(field: StructField) -> Sequence[str]:
    return (
        ["STRING"]
        if isinstance(field.dataType, StringType)
        else ["BIGINT", "DECIMAL", "DOUBLE"]
    )


def _is_null_or_type(value: Column, types: Sequence[str]) -> Column:
    """Check whether a JSON value is missing, null or one of the given types."""
    return F.coalesce(
        F.schema_of_variant(value).rlike(f"^({'|'.join(['VOID', *types])})"),
        F.lit(True),
    )


def _is_list_of_objects(value: Column, predicate: Callable[[Column], Column]) -> Column:
    """Check whether a JSON value is missing, null, or an array of nulls and objects that satisfy `predicate`."""
    all_valid = F.forall(
        value.try_cast("array<variant>"),
        lambda x: _is_null_or_type(x, ["OBJECT"]) & predicate(x),
    )
    return F.coalesce(all_valid, _is_null_or_type(value, []))
