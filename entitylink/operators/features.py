"""Numeric features for record pairs, computed from a list of typed fields.

The built-in field types are String (edit similarity), Exact (equality), Text (TF-IDF cosine), Price (logarithmic gap),
JaroWinkler and AffineGap. Use `register_comparator` to add more.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from entitylink.functions.alignment import affine_gap_distance, jaro_winkler
from entitylink.functions.columns import column, left, right
from entitylink.functions.levenshtein import bulk_levenshtein
from entitylink.functions.similarity import (
    character_bag,
    cosine,
    edit_similarity,
    edit_similarity_ceiling,
    equality,
    log_gap,
)
from entitylink.functions.text_table import TextTable
from entitylink.operators.tfidf import Corpus

TEXT_FIELD_TYPE = "Text"
Measure = Callable[[Column, Column], Column]
RowMeasure = Callable[[np.ndarray, np.ndarray], np.ndarray]


class BoundedMeasure(NamedTuple):
    """A measure over row indices and a much cheaper upper bound on it. A cheap measure serves as its own bound."""

    exact: RowMeasure
    ceiling: RowMeasure


@dataclass(frozen=True)
class Comparator:
    """The measures of a field type. Each produces the feature `<field>_<measure>` and returns null for null input."""

    measures: Mapping[str, Measure]
    prepare: Callable[[Column], Column] | None = None
    """Preprocessing applied once per record rather than once per pair. Returning null marks the value as missing."""
    ceiling: "Comparator | None" = None
    """A much cheaper comparator that gives upper bounds on the measures, used to prune pairs early."""
    bulk_measures: Mapping[str, Measure] | None = None
    """Equivalent measures that are faster when evaluated for every pair in a large table."""
    measures_by_row: Mapping[str, Callable[[pa.Array], BoundedMeasure]] | None = None
    """Equivalent measures for use within a task. Each takes distinct texts and returns functions of index pairs."""


def _edit_similarity_by_row(texts: pa.Array) -> BoundedMeasure:
    table = TextTable(texts)
    return BoundedMeasure(table.edit_similarities, table.similarity_ceilings)


def _relative_affine_gap(first: Column, second: Column) -> Column:
    return affine_gap_distance(first, second) / F.greatest(
        F.length(first) + F.length(second), F.lit(1)
    )


_COMPARATORS = {
    "String": Comparator(
        {"sim": edit_similarity},
        ceiling=Comparator({"sim": edit_similarity_ceiling}, character_bag),
        bulk_measures={"sim": partial(edit_similarity, distance=bulk_levenshtein)},
        measures_by_row={"sim": _edit_similarity_by_row},
    ),
    "Exact": Comparator(
        {"equal": equality},
        measures_by_row={"equal": lambda _: BoundedMeasure(np.equal, np.equal)},
    ),
    TEXT_FIELD_TYPE: Comparator({"cosine": cosine}),
    "Price": Comparator(
        {"gap": log_gap}, prepare=lambda price: F.when(price > 0, price)
    ),
    "JaroWinkler": Comparator({"jaro_winkler": jaro_winkler}),
    "AffineGap": Comparator({"affine_gap": _relative_affine_gap}),
}


def register_comparator(
    name: str,
    measures: Mapping[str, Measure],
    prepare: Callable[[Column], Column] | None = None,
) -> None:
    """Register `name` as a field type. Measures are column expressions and may call a pandas or Arrow UDF."""
    _COMPARATORS[name] = Comparator(dict(measures), prepare)


@dataclass(frozen=True)
class Field:
    """A column to compare. `has_missing` adds an indicator feature to distinguish missing values from mismatches."""

    name: str
    type: str = "String"
    has_missing: bool = False

    def __post_init__(self):
        if self.type not in _COMPARATORS:
            raise ValueError(
                f"{self.name}: unknown type {self.type!r}; choose from {', '.join(_COMPARATORS)}."
            )

    @classmethod
    def from_dict(cls, config: Mapping) -> "Field":
        """Parse an entry of a JSON field list: `{"field": ..., "type": ..., "has missing": ...}`."""
        return cls(
            config["field"],
            config.get("type", "String"),
            str(config.get("has missing")).lower() == "true",
        )

    def to_dict(self) -> dict:
        """Serialize the field to the format read by `from_dict`."""
        return {"field": self.name, "type": self.type, "has missing": self.has_missing}

    @property
    def comparator(self) -> Comparator:
        """The comparator registered for this field's type."""
        return _COMPARATORS[self.type]

    @property
    def prepared(self) -> str:
        """The name of the record column that the measures read."""
        return (
            f"_{self.name}_{self.type}"
            if self.type == TEXT_FIELD_TYPE or self.comparator.prepare
            else self.name
        )


def field_names(fields: Sequence[Field], *types: str) -> list[str]:
    """Return the distinct column names of the fields, optionally filtered to the given types."""
    return list(
        dict.fromkeys(
            field.name for field in fields if not types or field.type in types
        )
    )


def build_field_corpus(records: DataFrame, fields: Sequence[Field]) -> Corpus | None:
    """Build a corpus from the records' Text fields, or return None if there are no such fields."""
    text_cols = field_names(fields, TEXT_FIELD_TYPE)
    return Corpus.of(records, *text_cols) if text_cols else None


def prepare_records(
    records: DataFrame, key: str, fields: Sequence[Field], corpus: Corpus | None = None
) -> DataFrame:
    """Add the per-record columns that `pair_features` reads. Text fields require a corpus."""
    vector_cols = {
        field.prepared: field.name for field in fields if field.type == TEXT_FIELD_TYPE
    }
    if vector_cols:
        if corpus is None:
            raise ValueError("Text fields need a corpus.")
        records = corpus.with_vectors(records, key, vector_cols)
    preprocessors = {
        field: field.comparator.prepare for field in fields if field.comparator.prepare
    }
    return records.withColumns(
        {
            field.prepared: prepare(column(field.name))
            for field, prepare in preprocessors.items()
        }
    )


def pair_features(
    fields: Sequence[Field], zero_if_missing: bool = True, in_bulk: bool = False
) -> dict[str, Column]:
    """Return the feature expressions for a pair of prepared records, keyed by feature name."""
    features = {}
    for field in fields:
        left_col = left(field.prepared)
        right_col = right(field.prepared)
        measures = (
            in_bulk and field.comparator.bulk_measures
        ) or field.comparator.measures
        for name, measure in measures.items():
            value = measure(left_col, right_col)
            features[f"{field.name}_{name}"] = (
                F.coalesce(value, F.lit(0)) if zero_if_missing else value
            )
        if field.has_missing:
            features[f"{field.name}_missing"] = (
                left_col.isNull() | right_col.isNull()
            ).cast("int")
    return features


def features_by_row(
    values_by_field: Mapping[Field, pa.DictionaryArray],
) -> dict[str, BoundedMeasure]:
    """Return `pair_features` as functions of row indices, for a task that holds each field's values in memory."""
    features = {}
    for field, encoded in values_by_field.items():
        indices = encoded.indices.fill_null(-1).to_numpy().astype(np.int64)
        for name, build_measure in field.comparator.measures_by_row.items():
            measures = [
                partial(_measure_non_null, measure, indices)
                for measure in build_measure(encoded.dictionary)
            ]
            features[f"{field.name}_{name}"] = BoundedMeasure(*measures)
        if field.has_missing:
            is_missing = partial(_either_flag_set, indices < 0)
            features[f"{field.name}_missing"] = BoundedMeasure(is_missing, is_missing)
    return features


def with_upper_bound_inputs(records: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Add the per-record columns that `feature_upper_bounds` reads."""
    return records.withColumns(
        {
            f"_{name}_ceiling": comparator.prepare(column(name))
            for name, comparator in _upper_bound_comparators(fields)
        }
    )


def feature_upper_bounds(fields: Sequence[Field]) -> dict[str, Column]:
    """Return a cheap upper bound for each of the `pair_features` that has one."""
    return {
        f"{name}_{measure_name}": F.coalesce(
            bound(left(f"_{name}_ceiling"), right(f"_{name}_ceiling")), F.lit(0)
        )
        for name, comparator in _upper_bound_comparators(fields)
        for measure_name, bound in comparator.measures.items()
    }


def _measure_non_null(
    measure: RowMeasure, numbers: np.ndarray, first: np.ndarray, second: np.ndarray
) -> np.ndarray:
    first, second, values = numbers[first], numbers[second], np.zeros(len(first))
    non_null = np.flatnonzero((first >= 0) & (second >= 0))
    values[non_null] = measure(first[non_null], second[non_null])
    return values


def _either_flag_set(
    flags: np.ndarray, first: np.ndarray, second: np.ndarray
) -> np.ndarray:
    return flags[first] | flags[second]


def _upper_bound_comparators(fields: Sequence[Field]) -> list[tuple[str, Comparator]]:
    return [
        (field.name, field.comparator.ceiling)
        for field in fields
        if field.comparator.ceiling
    ]
