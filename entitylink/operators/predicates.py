"""Blocking predicates: named functions that derive block keys from a record."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from entitylink.functions.block_keys import SINGLE_KEY_FUNCTIONS, MULTI_KEY_FUNCTIONS
from entitylink.functions.columns import sql_string_literal, quoted
from entitylink.functions.scores import count_pairs_between, count_pairs_within
from entitylink.operators.blocking import BLOCK_KEYS
from entitylink.operators.records import union_sources
from entitylink.runtime import repartition_fixed

# Each block key shuffles a copy of its record, which costs about as much as this many comparisons.
COMPARISONS_PER_KEY = 3
# Expected number of sampled pairs for a predicate that generates one comparison per record.
PAIRS_PER_ESTIMATE = 500


@dataclass(frozen=True)
class Predicate:
    """Derives block keys from a record. With several parts, two records share a key only if they do in every part."""

    name: str
    parts: tuple[tuple[str, str], ...]
    """Each part is a column and the name of a function in `functions.block_keys`."""

    def __post_init__(self):
        supported = {**SINGLE_KEY_FUNCTIONS, **MULTI_KEY_FUNCTIONS}
        functions = [function for _, function in self.parts]
        if not all(function in supported for function in functions):
            raise ValueError(
                f"{self.name}: choose its functions from {', '.join(supported)}."
            )
        if sum(function in MULTI_KEY_FUNCTIONS for function in functions) > 1:
            raise ValueError(
                f"{self.name}: only one of its parts may give several keys."
            )

    @classmethod
    def of(cls, name: str, column: str, function: str) -> "Predicate":
        """Create a single-part predicate."""
        return cls(name, ((column, function),))

    @classmethod
    def from_dict(cls, data: Mapping) -> "Predicate":
        """Deserialize a predicate from the output of `dataclasses.asdict`."""
        return cls(data["name"], tuple(map(tuple, data["parts"])))

    def __and__(self, other: "Predicate") -> "Predicate":
        return Predicate(f"{self.name}&{other.name}", self.parts + other.parts)


def explode_block_keys(
    records: DataFrame, predicates: Sequence[Predicate], key: str
) -> DataFrame:
    """Return one row per record, `predicate` and `block_key`."""
    names_sql = ", ".join(
        sql_string_literal(predicate.name) for predicate in predicates
    )
    keys_df = _explode_predicate_keys(records, predicates)
    return keys_df.selectExpr(
        quoted(key), f"array({names_sql})[_number] AS predicate", "block_key"
    )


def with_block_keys(records: DataFrame, predicates: Sequence[Predicate]) -> DataFrame:
    """Add a `BLOCK_KEYS` array holding every predicate's keys, each prefixed with the predicate name and a colon."""
    parts_df, key_exprs = _build_key_arrays(records, predicates, labelled=True)
    return parts_df.selectExpr(
        *map(quoted, records.columns), f"concat({', '.join(key_exprs)}) AS {BLOCK_KEYS}"
    )


def count_comparisons(
    left_df: DataFrame,
    predicates: Sequence[Predicate],
    right_df: DataFrame | None = None,
) -> dict[Predicate, int]:
    """Count the comparisons each predicate generates within `left_df`, or between the two tables, from block sizes."""
    pair_counts, _ = _count_pairs_and_keys(
        [left_df] if right_df is None else [left_df, right_df], predicates
    )
    return pair_counts


def estimate_predicate_costs(
    tables: Sequence[DataFrame], predicates: Sequence[Predicate]
) -> dict[Predicate, int]:
    """Estimate each predicate's cost in comparisons and block keys, within one table or between two.

    Exact duplicates count once because they are compared once. The sampling fraction is inversely proportional to the
    square root of the record count, which keeps the per-record error constant across table sizes.
    """
    if not predicates:
        return {}
    fraction = min(
        math.sqrt(PAIRS_PER_ESTIMATE / max(sum(table.count() for table in tables), 1)),
        1,
    )

    def sample_distinct(seed: int, table: DataFrame) -> DataFrame:
        columns = list(map(quoted, table.columns))
        is_sampled = F.pmod(
            F.xxhash64(F.lit(seed), *columns), F.lit(1 << 40)
        ) < fraction * (1 << 40)
        return repartition_fixed(table.filter(is_sampled), *columns).distinct()

    pairs, keys = _count_pairs_and_keys(
        [sample_distinct(*args) for args in enumerate(tables)], predicates
    )
    return {
        pred: round(
            pairs[pred] / fraction**2 + COMPARISONS_PER_KEY * keys[pred] / fraction
        )
        for pred in predicates
    }


def with_coverage(pairs: DataFrame, predicates: Sequence[Predicate]) -> DataFrame:
    """Replace the records `l` and `r` with a `covered` array indicating, per predicate, whether they share a key."""
    left_parts_df, keys_l = _build_key_arrays(pairs, predicates, "l.")
    parts_df, keys_r = _build_key_arrays(left_parts_df, predicates, "r.")
    covered_sql = ", ".join(
        f"arrays_overlap({left}, {right})" for left, right in zip(keys_l, keys_r)
    )
    return parts_df.selectExpr(
        *map(quoted, pairs.drop("l", "r").columns), f"array({covered_sql}) AS covered"
    )


def count_covered_pairs(
    coverage: DataFrame, predicates: Sequence[Predicate]
) -> tuple[int, dict[Predicate, int]]:
    """Return the total number of pairs in a `with_coverage` result and the number each predicate covers."""
    count_exprs = [f"count_if(covered[{i}])" for i in range(len(predicates))]
    total, *covered_counts = coverage.selectExpr("count(*)", *count_exprs).first()
    return total, dict(zip(predicates, covered_counts))


def _count_pairs_and_keys(
    tables: Sequence[DataFrame], predicates: Sequence[Predicate]
) -> list[dict[Predicate, int]]:
    records = union_sources(dict(enumerate(tables)), "_side")
    blocks = _explode_predicate_keys(records, predicates).groupBy(
        "_number", "block_key"
    )
    sizes = blocks.agg(
        F.expr("count_if(_side = 0) AS size_l"), F.expr("count_if(_side = 1) AS size_r")
    )
    pairs = (
        count_pairs_within(F.col("size_l"))
        if len(tables) == 1
        else count_pairs_between(F.col("size_l"), F.col("size_r"))
    )
    totals = (
        sizes.groupBy("_number")
        .agg(F.sum(pairs), F.expr("sum(size_l + size_r)"))
        .collect()
    )
    return [
        dict.fromkeys(predicates, 0)
        | {predicates[row[0]]: int(row[i]) for row in totals}
        for i in (1, 2)
    ]


def _explode_predicate_keys(
    records: DataFrame, predicates: Sequence[Predicate]
) -> DataFrame:
    parts_df, key_exprs = _build_key_arrays(records, predicates)
    per_predicate = parts_df.selectExpr(
        "*", f"posexplode(array({', '.join(key_exprs)})) AS (_number, _keys)"
    )
    return per_predicate.withColumn("block_key", F.explode("_keys"))


def _build_key_arrays(
    df: DataFrame,
    predicates: Sequence[Predicate],
    prefix: str = "",
    labelled: bool = False,
) -> tuple[DataFrame, list[str]]:
    """Return `df` with a column per distinct predicate part, and the SQL for each predicate's distinct key array."""
    parts = dict.fromkeys(part for predicate in predicates for part in predicate.parts)
    aliases = {part: f"_part_{prefix[:1]}{i}" for i, part in enumerate(parts)}

    def build_part(column: str, function: str) -> Column:
        return {**SINGLE_KEY_FUNCTIONS, **MULTI_KEY_FUNCTIONS}[function](
            F.expr(f"string({prefix}{quoted(column)})")
        )

    def build_keys_sql(predicate: Predicate) -> str:
        label = sql_string_literal(f"{predicate.name}:" if labelled else "")
        scalar_cols = [
            aliases[part] for part in predicate.parts if part[1] in SINGLE_KEY_FUNCTIONS
        ]
        array_cols = [
            aliases[part] for part in predicate.parts if part[1] in MULTI_KEY_FUNCTIONS
        ]
        is_present = " AND ".join(
            [f"{col} <> ''" for col in scalar_cols]
            + [f"{col} IS NOT NULL" for col in array_cols]
        )
        key = f"{label} || concat_ws('|', {', '.join(scalar_cols + ['_each'] * len(array_cols))})"
        key_array = (
            f"transform(array_distinct({array_cols[0]}), _each -> {key})"
            if array_cols
            else f"array({key})"
        )
        return f"IF({is_present}, {key_array}, array())"

    return df.withColumns({aliases[part]: build_part(*part) for part in parts}), list(
        map(build_keys_sql, predicates)
    )
