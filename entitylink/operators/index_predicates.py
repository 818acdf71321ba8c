"""Similarity blocking by edit distance or TF-IDF cosine similarity.

These predicates can pair records that have a typo in every field, which exact-match blocking keys cannot. They operate
on the distinct values of a column, so the record pairs a predicate covers can be counted without being generated.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from entitylink.functions.columns import column, left, right
from entitylink.functions.scores import (
    count_pairs_between,
    count_pairs_within,
    round_score,
)
from entitylink.functions.similarity import cosine
from entitylink.functions.text import TOKEN_PATTERN
from entitylink.operators.cosine_join import cosine_join
from entitylink.operators.edit_join import MAX_DELETION_TEXT_LENGTH, edit_join
from entitylink.operators.records import union_sources
from entitylink.operators.skew import salted_block_join, lookup
from entitylink.operators.tfidf import Corpus
from entitylink.runtime import map_concurrently, stored, union_all

EDIT, COSINE = "edit", "cosine"
_ROW_COUNT_COLUMNS = "rows_l", "rows_r"


@dataclass(frozen=True)
class IndexPredicate:
    """Covers record pairs with an edit distance of at most `bound`, or a cosine of at least `bound` percent."""

    column: str
    measure: str
    bound: int

    def __post_init__(self):
        if self.bound not in {EDIT: range(4), COSINE: range(1, 101)}.get(
            self.measure, ()
        ):
            raise ValueError(
                f"{self.name}: choose {EDIT} with 0 to 3 edits, or {COSINE} with 1 to 100 percent."
            )

    @property
    def name(self) -> str:
        """The predicate's identifier, such as `address:edit1` or `address:cosine80`."""
        return f"{self.column}:{self.measure}{self.bound}"

    def is_met(self, score: Column) -> Column:
        """Return whether an edit distance or cosine similarity satisfies the bound."""
        return (
            score.between(0, self.bound)
            if self.measure == EDIT
            else round_score(score) >= self.bound / 100
        )


def index_predicates(
    text_columns: Sequence[str], code_columns: Sequence[str] = ()
) -> list[IndexPredicate]:
    """Build candidate predicates for learning. Codes allow at most one edit, as two match too many short codes."""
    code_specs = [(EDIT, 0), (EDIT, 1)]
    text_specs = [*code_specs, (EDIT, 2), (COSINE, 60), (COSINE, 80)]
    specs_by_column = dict.fromkeys(code_columns, code_specs) | dict.fromkeys(
        text_columns, text_specs
    )
    return [
        IndexPredicate(name, *spec)
        for name, specs in specs_by_column.items()
        for spec in specs
    ]


class ValueIndex:
    """Evaluates `predicates` within one table or between two. Null values never match.

    Token weights are computed per column, with one document per row. Similar values are searched for lazily. Cosine
    matches are counted as they are found, and recomputed only if their pairs are requested.
    """

    def __init__(
        self, tables: Sequence[DataFrame], predicates: Sequence[IndexPredicate]
    ):
        self._tables = tables
        self._spark = tables[0].sparkSession
        names = list(dict.fromkeys(pred.column for pred in predicates))

        def build_index(name: str) -> _ColumnIndex:
            return _ColumnIndex(
                tables, name, [pred for pred in predicates if pred.column == name]
            )

        self._columns = dict(
            zip(names, map_concurrently(self._spark, build_index, names))
        )

    def comparisons(self, limit: float = math.inf) -> dict[IndexPredicate, int]:
        """Return the exact number of pairs each predicate covers, omitting predicates that exceed `limit`."""
        tasks = [
            (index, measure)
            for index in self._columns.values()
            for measure in index.predicates
        ]
        results = map_concurrently(
            self._spark, lambda task: task[0].comparisons(task[1], limit), tasks
        )
        return {
            pred: count
            for counts in results
            for pred, count in counts.items()
            if count <= limit
        }

    def entries(self, predicate: IndexPredicate) -> int:
        """Estimate the number of index keys needed for a predicate."""
        edits = predicate.bound if predicate.measure == EDIT else 0
        key_count = F.pow(
            F.least(F.length("value"), F.lit(MAX_DELETION_TEXT_LENGTH)), edits
        ) / math.factorial(edits)
        return round(
            self._columns[predicate.column].values.agg(F.sum(key_count)).first()[0] or 0
        )

    def with_coverage(
        self, pairs: DataFrame, predicates: Sequence[IndexPredicate]
    ) -> DataFrame:
        """Add a `covered` array flagging which predicates cover records `l` and `r`, which need not be indexed."""
        scored = pairs
        columns = list(
            dict.fromkeys(pred.column for pred in predicates if pred.measure == COSINE)
        )
        for i, name in enumerate(columns):
            scored = stored(self._columns[name].with_cosine(scored, f"_cosine_{i}"))

        def is_covered(pred: IndexPredicate) -> Column:
            texts = left(pred.column).cast("string"), right(pred.column).cast("string")
            is_edit = pred.measure == EDIT
            score = (
                F.levenshtein(*texts, pred.bound)
                if is_edit
                else F.col(f"_cosine_{columns.index(pred.column)}")
            )
            return F.coalesce(pred.is_met(score), F.lit(False))

        return scored.select(
            *map(column, pairs.columns),
            F.array(*map(is_covered, predicates)).alias("covered"),
        )

    def pairs(self, key: str, predicates: Sequence[IndexPredicate]) -> DataFrame:
        """Return distinct covered pairs (`id_l`, `id_r`) with the index (`number`) of the first matching predicate."""
        names = list(dict.fromkeys(pred.column for pred in predicates))

        def get_value_pairs(name: str, measure: str) -> DataFrame:
            selected = [
                (i, pred)
                for i, pred in enumerate(predicates)
                if (pred.column, pred.measure) == (name, measure)
            ]
            first_match = F.coalesce(
                *[F.when(pred.is_met(F.col("measured")), i) for i, pred in selected]
            )
            value_pairs = (
                self._columns[name]
                .couples(measure)
                .withColumn("field", F.lit(names.index(name)))
            )
            return value_pairs.withColumn("number", first_match).filter(
                "number IS NOT NULL"
            )

        column_measures = dict.fromkeys(
            (pred.column, pred.measure) for pred in predicates
        )
        all_value_pairs = union_all(
            get_value_pairs(*column_measure) for column_measure in column_measures
        )
        pairs = all_value_pairs.groupBy("field", "value_l", "value_r").agg(
            F.min("number").alias("number")
        )
        for side, table in (("l", self._tables[0]), ("r", self._tables[-1])):
            join_keys = ["field", f"value_{side}"]
            texts = F.array(*[column(name).cast("string") for name in names])
            record_values = table.select(
                column(key).alias(f"id_{side}"), F.posexplode(texts).alias(*join_keys)
            )
            pairs = salted_block_join(
                stored(pairs),
                record_values.filter(f"value_{side} IS NOT NULL"),
                join_keys,
            )
        if len(self._tables) == 1:
            ordered_ids = {
                "id_l": F.least("id_l", "id_r"),
                "id_r": F.greatest("id_l", "id_r"),
            }
            pairs = pairs.filter("value_l <> value_r OR id_l < id_r").withColumns(
                ordered_ids
            )
        return pairs.groupBy("id_l", "id_r").agg(F.min("number").alias("number"))


class _ColumnIndex:
    """The distinct values of a column, with their row counts in the left and right tables."""

    def __init__(
        self,
        tables: Sequence[DataFrame],
        name: str,
        predicates: Sequence[IndexPredicate],
    ):
        self._name = name
        self._across = len(tables) == 2
        self._couples = {}
        self.predicates = {
            pred.measure: [p for p in predicates if p.measure == pred.measure]
            for pred in predicates
        }
        texts = {
            side: table.select(column(name).cast("string").alias("value"))
            for side, table in zip("lr", tables)
        }
        self._texts = union_sources(texts, "side").filter("value IS NOT NULL")
        row_counts = [
            F.count_if(F.col("side") == side).alias(f"rows_{side}") for side in "lr"
        ]
        self.values = stored(self._texts.groupBy("value").agg(*row_counts))

    def comparisons(self, measure: str, limit: float) -> dict[IndexPredicate, int]:
        """Count pairs per predicate. Skip the search and return no counts if exact matches alone exceed `limit`."""
        if (
            limit < math.inf
            and (self._equal_couples(measure).agg(F.sum("pair_count")).first()[0] or 0)
            > limit
        ):
            return {}
        predicates = self.predicates[measure]
        totals = [
            F.sum(F.when(pred.is_met(F.col("measured")), F.col("pair_count")))
            for pred in predicates
        ]
        return {
            pred: int(total or 0)
            for pred, total in zip(
                predicates, self.couples(measure).agg(*totals).first()
            )
        }

    def couples(self, measure: str) -> DataFrame:
        """Return the value pairs within the loosest bound, as `value_l`, `value_r`, `measured` and `pair_count`."""
        if measure not in self._couples:
            bounds = [pred.bound for pred in self.predicates[measure]]
            matches = [self._equal_couples(measure)]
            if measure == COSINE:
                matches.append(
                    self._counted(
                        cosine_join(
                            self.values,
                            self._corpus,
                            min(bounds) / 100,
                            *_ROW_COUNT_COLUMNS,
                        )
                    )
                )
            elif max(bounds) > 0:
                matches.append(
                    self._counted(
                        edit_join(self.values, max(bounds), *_ROW_COUNT_COLUMNS)
                    )
                )
            self._couples[measure] = union_all(matches)
        return self._couples[measure]

    def with_cosine(self, pairs: DataFrame, name: str) -> DataFrame:
        """Add the cosine similarity of the two records' values as column `name`."""
        with_values = joined = pairs.withColumns(
            {f"_{side}": F.col(side)[self._name].cast("string") for side in "lr"}
        )
        texts = stored(
            with_values.selectExpr("explode(array(_l, _r)) AS value").distinct()
        )
        vectors = stored(self._corpus.with_vectors(texts, "value", {"vector": "value"}))
        for side in ("_l", "_r"):
            joined = lookup(
                joined,
                vectors.toDF(side, f"_vector{side}"),
                [side],
                "left",
                with_values.groupBy(side).count(),
            )
        return joined.select(
            *map(column, pairs.columns),
            cosine(F.col("_vector_l"), F.col("_vector_r")).alias(name),
        )

    @cached_property
    def _corpus(self) -> Corpus:
        return Corpus.of(self._texts, "value")

    def _equal_couples(self, measure: str) -> DataFrame:
        """Return exact-match value pairs. For cosine, skip values without tokens, whose similarity is undefined."""
        values = (
            self.values
            if measure == EDIT
            else self.values.filter(F.col("value").rlike(TOKEN_PATTERN))
        )
        pair_count = (
            count_pairs_between(F.col("rows_l"), F.col("rows_r"))
            if self._across
            else count_pairs_within(F.col("rows_l"))
        )
        value_pairs = values.select(
            "value", "value", F.lit(float(measure == COSINE)), pair_count
        )
        return value_pairs.toDF("value_l", "value_r", "measured", "pair_count").filter(
            "pair_count > 0"
        )

    def _counted(self, matches: DataFrame) -> DataFrame:
        """Add the record `pair_count` of each value pair. Between two tables, both orientations are counted."""
        value_pairs = matches.toDF(
            "value_l",
            "value_r",
            "measured",
            "firsts_l",
            "firsts_r",
            "seconds_l",
            "seconds_r",
        )
        if self._across:
            stack_sql = "stack(2, value_l, value_r, firsts_l, seconds_r, value_r, value_l, firsts_r, seconds_l)"
            value_pairs = value_pairs.selectExpr(
                "measured", f"{stack_sql} AS (value_l, value_r, firsts_l, seconds_r)"
            )
        pair_count = count_pairs_between(
            F.col("firsts_l"), F.col("seconds_r" if self._across else "firsts_r")
        )
        with_counts = value_pairs.select(
            "value_l", "value_r", F.col("measured").cast("double"), pair_count
        )
        return with_counts.toDF("value_l", "value_r", "measured", "pair_count").filter(
            "pair_count > 0"
        )
