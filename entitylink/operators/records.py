"""Prepare records from raw rows: deduplicate by key, normalize text, tag sources and fill nulls."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from entitylink.functions.columns import column
from entitylink.functions.text import blank_to_null, fold_accents, tidy_text
from entitylink.operators.ordering import top_per_group
from entitylink.runtime import union_all

TextTransform = Callable[[Column], Column]


def get_latest_records(df: DataFrame, key: str, sequence_col: str) -> DataFrame:
    """Return the row with the highest `sequence_col` for each non-null key."""
    return top_per_group(
        df.filter(column(key).isNotNull()), [key], [column(sequence_col).desc()], 1
    )


def strip_field_accents(
    records: DataFrame, fields: Sequence[str], fold: TextTransform = fold_accents
) -> DataFrame:
    """Apply `fold` to `fields` in a separate projection, so only that projection falls outside whole-stage codegen."""
    return records.withColumns(
        {name: fold(column(name).cast("string")) for name in fields}
    )


def clean_records(
    records: DataFrame,
    fields: Sequence[str],
    normalize: TextTransform = tidy_text,
    fold: TextTransform = fold_accents,
) -> DataFrame:
    """Clean the given fields by applying `fold` (accent stripping by default) and then `normalize`."""
    return strip_field_accents(records, fields, fold).withColumns(
        {name: normalize(column(name)) for name in fields}
    )


def replace_blanks_with_null(records: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Replace blank strings with null in the given fields, leaving all other values unchanged."""
    string_fields = [
        name for name, dtype in records.dtypes if name in fields and dtype == "string"
    ]
    return records.withColumns(
        {name: blank_to_null(column(name)) for name in string_fields}
    )


def union_sources(sources: Mapping[str | int, DataFrame], source_col: str) -> DataFrame:
    """Union tables with the same columns, prepending `source_col` with the name of each row's source."""
    return union_all(
        table.select(F.lit(name).alias(source_col), "*")
        for name, table in sources.items()
    )


def fill_missing(df: DataFrame, value: str) -> DataFrame:
    """Replace nulls with `value` in every string column and add `filled_fields`, the replacement count per row."""
    string_fields = [name for name, dtype in df.dtypes if dtype == "string"]
    filled_cols = {
        name: F.coalesce(column(name), F.lit(value)) for name in string_fields
    }
    null_count = sum(
        (column(name).isNull().cast("int") for name in string_fields), F.lit(0)
    )
    return df.withColumns({**filled_cols, "filled_fields": null_count})
