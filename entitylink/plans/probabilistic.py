"""Probabilistic record linkage without labels: block, grade, fit the Fellegi-Sunter model, score and cluster.

The work is arranged so that a huge block does not cost its square:
- if all comparisons test equality, the model is fitted from group sizes, and no pair is made for it;
- without blocking, so it is if comparisons grade similarity: joins on their distinct values correct the counts;
- otherwise identical records are folded first, and pairs of profiles stand for pairs of records;
- given a threshold, the rules are narrowed to the pairs that can reach it.
"""

from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from entitylink.functions.columns import pair_columns, column, left, quoted, right
from entitylink.functions.scores import round_score
from entitylink.operators.blocking import (
    first_matching_rule,
    generate_pairs_by_rules,
    join_records_to_pairs,
)
from entitylink.operators.clusters import assign_clusters_from_profiles
from entitylink.operators.comparisons import Comparison, with_comparison_levels
from entitylink.operators.components import components_by_level
from entitylink.operators.copies import (
    COPIES_COL,
    DeduplicatedRecords,
    record_pair_count,
)
from entitylink.operators.fellegi_sunter import (
    EMIteration,
    LinkageModel,
    PatternCounts,
    run_em_iterations,
)
from entitylink.operators.frequencies import TermFrequencies
from entitylink.operators.narrowing import narrow_rules
from entitylink.operators.near_agreement import (
    MAX_GRADED_COLUMNS,
    MIN_CUTOFF,
    Levels,
    NearAgreement,
)
from entitylink.operators.pair_counts import (
    DIFFERENT,
    EQUAL,
    count_agreements,
    is_cheaper_to_count,
)
from entitylink.operators.records import replace_blanks_with_null, union_sources
from entitylink.operators.rules import Rule, rules_from_sql
from entitylink.runtime import materialize, create_small_dataframe, union_all
from entitylink.sources.files import exists, read_json, write_json
from entitylink.sources.tables import write_parquet

DEDUPE_ONLY, LINK_ONLY, LINK_AND_DEDUPE = LINK_TYPES = (
    "dedupe_only",
    "link_only",
    "link_and_dedupe",
)
SOURCE_COL = "source_dataset"
SOURCE_TAGS = ("df_1", "df_2")
_ID_COL = "_id"


@dataclass(frozen=True)
class LinkageSettings:
    """Blocking rules, comparisons and EM stopping criteria for a linkage run."""

    key: str
    rules: tuple[Rule, ...]
    comparisons: tuple[Comparison, ...]
    link_type: str = DEDUPE_ONLY
    convergence: float = 0.01
    max_iterations: int = 4
    shown: tuple[str, ...] = ()
    """Columns passed through unchanged with each pair, suffixed `_l` and `_r`."""

    def __post_init__(self):
        if self.link_type not in LINK_TYPES:
            raise ValueError(
                f"Unknown link type {self.link_type!r}; choose from {', '.join(LINK_TYPES)}."
            )
        if not self.comparisons or len(
            {comp.column for comp in self.comparisons}
        ) < len(self.comparisons):
            raise ValueError("Name at least one comparison column, and each only once.")

    @classmethod
    def from_dict(cls, given: Mapping) -> "LinkageSettings":
        """Create settings from a parsed JSON config; see the README. Numbers and booleans may be strings."""
        return cls(
            key=given.get("unique_id_column_name", "unique_id"),
            rules=rules_from_sql(
                given.get("blocking_rules", []),
                str(given.get("allow_all_pairs")).lower() == "true",
            ),
            comparisons=tuple(map(_comparison_from_dict, given["comparison_columns"])),
            link_type=given.get("link_type", cls.link_type),
            convergence=float(given.get("em_convergence", cls.convergence)),
            max_iterations=int(given.get("max_iterations", cls.max_iterations)),
            shown=tuple(given.get("additional_columns_to_retain", ())),
        )

    @property
    def columns(self) -> list[str]:
        """All columns used by the blocking rules and comparisons."""
        rule_cols = [name for rule in self.rules for name in rule.columns]
        return list(
            dict.fromkeys(rule_cols + [comp.column for comp in self.comparisons])
        )

    @property
    def always_equal(self) -> set[str]:
        """The columns that every blocking rule requires to be equal."""
        return set.intersection(*(set(rule.equal_columns) for rule in self.rules))

    def fit(self, counts: PatternCounts) -> list[EMIteration]:
        """Run EM on the pattern counts and return all iterations. The last one holds the fitted model."""
        return list(
            run_em_iterations(
                counts, self.comparisons, self.convergence, self.max_iterations
            )
        )


@dataclass(frozen=True)
class FittedLinkage:
    """The fitted model and per-column term frequencies needed for scoring."""

    model: LinkageModel
    frequencies: Mapping[str, TermFrequencies]

    def save(self, spark: SparkSession, location: str) -> None:
        """Save to a directory. The model file is written last to mark the save as complete."""
        for index, comp in enumerate(self.model.comparisons):
            if comp.term_frequency:
                write_parquet(
                    self.frequencies[comp.column].counts,
                    f"{location}/frequencies_{index}",
                )
        write_json(spark, f"{location}/model.json", self.model.to_dict())

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> "FittedLinkage | None":
        """Load the model and term frequencies written by `save`, or return None if no model exists."""
        if not exists(spark, f"{location}/model.json"):
            return None
        model = LinkageModel.from_dict(read_json(spark, f"{location}/model.json"))
        frequencies = {
            comp.column: TermFrequencies.from_counts(
                spark.read.parquet(f"{location}/frequencies_{index}")
            )
            for index, comp in enumerate(model.comparisons)
            if comp.term_frequency
        }
        return cls(model, frequencies)


class ProbabilisticLinker:
    """A linkage run over one or two tables. Each step is computed lazily and cached.

    Pairs have the columns `id_l` and `id_r`: the key, or for two tables a struct of source tag and key.
    Pass `fitted` to reuse a model instead of refitting.
    """

    def __init__(
        self,
        settings: LinkageSettings,
        first: DataFrame,
        second: DataFrame | None = None,
        fitted: FittedLinkage | None = None,
    ):
        if (second is None) != (settings.link_type == DEDUPE_ONLY):
            raise ValueError(
                f"{DEDUPE_ONLY} takes one table, and the other link types take two."
            )
        if fitted and fitted.model.comparisons != settings.comparisons:
            raise ValueError("The saved model was fitted with other comparisons.")
        self.settings = settings
        self._tables = [first] if second is None else [first, second]
        self._saved = fitted
        self._model = fitted.model if fitted else None

    @property
    def model(self) -> LinkageModel:
        """The model, fitted on all candidate pairs."""
        return self._model or self._fit(self.pattern_counts)

    @property
    def fitted(self) -> FittedLinkage:
        """The model with its term frequencies."""
        return FittedLinkage(self.model, self._frequencies)

    @cached_property
    def pattern_counts(self) -> PatternCounts:
        """The exact number of candidate pairs for each observed combination of comparison levels."""
        if not self._is_countable:
            return self._count_patterns(
                self._grade_profiles(self.settings.rules), F.sum("pair_count")
            )
        settings, counts = self.settings, Counter()

        def build_pattern(
            states: Mapping[str, int], fuzzy_levels: Levels
        ) -> tuple[int, ...]:
            levels = {
                comp: states.get(comp.column, DIFFERENT)
                for comp in settings.comparisons
            }
            levels |= {
                comp: comp.levels - 1
                for comp, state in levels.items()
                if state == EQUAL
            }
            return tuple((levels | fuzzy_levels).values())

        for states, count in count_agreements(
            self._records, settings.columns, settings.rules, self._is_left
        ):
            counts[build_pattern(states, {})] += count
        for fuzzy_levels, states, count in (
            self._near.corrections(settings.columns) if self._joined else ()
        ):
            counts[build_pattern(states, fuzzy_levels)] += count
        return +counts

    def patterns(self) -> DataFrame:
        """Return `pattern_counts` as a DataFrame with the gamma columns and `pair_count`."""
        schema = (
            ", ".join(f"{quoted(comp.gamma)} int" for comp in self.settings.comparisons)
            + ", pair_count bigint"
        )
        rows = [(*levels, count) for levels, count in self.pattern_counts.items()]
        return create_small_dataframe(self._records.sparkSession, rows, schema)

    def scored_pairs(self, threshold: float | None = None) -> DataFrame:
        """Return candidate pairs with their levels, match weight and probability, optionally only those above `threshold`."""
        if threshold is None:
            return self._score_all(
                self._grade(self._pairs(self._weighted, self.settings.rules)),
                F.count("*"),
            )
        rule_pairs = self._pairs(
            self._weighted, self._narrowed(threshold, *self._joined)
        )
        comparison_dfs = [self._grade_unless_near(rule_pairs, self._joined)]
        for index, comp in enumerate(self._joined):
            previous_comparisons = self._joined[:index]
            fuzzy_pairs = self._near.pairs(
                comp, _ID_COL, self._narrowed(threshold, *previous_comparisons)
            )
            comparison_dfs.append(
                self._grade_unless_near(fuzzy_pairs, previous_comparisons)
            )
        return self._score(union_all(comparison_dfs), threshold)

    def score_named_pairs(self, pair_ids: DataFrame) -> DataFrame:
        """Score only the pairs identified by `id_l` and `id_r`. `match_key` is null if no blocking rule matches."""
        extra_cols = [name for name in pair_ids.columns if name not in ("id_l", "id_r")]
        return self._score(
            self._grade(
                join_records_to_pairs(pair_ids, self._weighted, _ID_COL), *extra_cols
            )
        )

    def scored_profile_pairs(self, threshold: float | None = None) -> DataFrame:
        """Like `scored_pairs`, with identical records deduplicated: each row represents `pair_count` record pairs."""
        if threshold is not None and self._is_countable:
            return self._score(
                self._grade_profiles(self._narrowed(threshold)), threshold
            )
        return self._score_all(
            self._grade_profiles(self.settings.rules), F.sum("pair_count"), threshold
        )

    def strongest_records(self, num_pairs: int) -> DataFrame:
        """Return a superset of the record `id`s in the top `num_pairs` pairs by match weight, with ties to smaller ids.

        One extra profile pair is included because a profile's self-pair sorts before the record pairs it represents.
        """
        ranked_pairs = self.scored_profile_pairs().orderBy(
            round_score(F.col("match_weight")).desc(), "id_l", "id_r"
        )
        return self._folded.unfold(
            ranked_pairs.limit(num_pairs + 1)
            .selectExpr("explode(array(id_l, id_r)) AS id")
            .distinct()
        )

    def clusters(self, thresholds: Mapping[str, float]) -> DataFrame:
        """Return each record's `id` and a column per named threshold with the smallest id connected by pairs above it."""
        links = self.scored_profile_pairs(min(thresholds.values()))
        labels = components_by_level(
            links,
            {
                name: exceeds_threshold(threshold)
                for name, threshold in thresholds.items()
            },
        )
        return assign_clusters_from_profiles(self._folded, labels, list(thresholds))

    def as_result(self, scored_df: DataFrame) -> DataFrame:
        """Select the output columns for scored pairs. Source tags and `match_key` are included only if they can vary."""
        key = self.settings.key
        link_type = self.settings.link_type
        id_cols = []
        for side in "lr":
            if link_type == LINK_AND_DEDUPE:
                id_cols.append(F.col(f"id_{side}.source").alias(f"{SOURCE_COL}_{side}"))
            id_cols.append(
                F.col(
                    f"id_{side}" if link_type == DEDUPE_ONLY else f"id_{side}.key"
                ).alias(f"{key}_{side}")
            )
        names = [f"{name}_{side}" for name in self.settings.shown for side in "lr"]
        names += ["match_key"] if len(self.settings.rules) > 1 else []
        names += [comp.gamma for comp in self.settings.comparisons]
        return scored_df.select(
            *id_cols, *map(quoted, names), "match_weight", "match_probability"
        )

    @cached_property
    def _records(self) -> DataFrame:
        key = self.settings.key
        columns = self.settings.columns
        input_df, record_id = self._tables[0], column(key)
        if len(self._tables) == 2:
            required_cols = dict.fromkeys(
                quoted(name)
                for name in (key, *columns, *self.settings.shown)
                if name != SOURCE_COL
            )
            input_df = union_sources(
                {
                    tag: table.select(*required_cols)
                    for tag, table in zip(SOURCE_TAGS, self._tables)
                },
                SOURCE_COL,
            )
            record_id = F.struct(
                F.col(SOURCE_COL).alias("source"), record_id.alias("key")
            )
        passthrough_cols = [
            column(name).alias(f"_shown_{name}") for name in self.settings.shown
        ]
        records = input_df.filter(column(key).isNotNull()).select(
            record_id.alias(_ID_COL), *map(quoted, columns), *passthrough_cols
        )
        return materialize(replace_blanks_with_null(records, columns))

    @cached_property
    def _frequencies(self) -> Mapping[str, TermFrequencies]:
        if self._saved:
            return self._saved.frequencies
        return {
            comp.column: TermFrequencies.of(self._records, comp.column)
            for comp in self._adjusted
        }

    @cached_property
    def _weighted(self) -> DataFrame:
        """Records with their term frequency weights. Joining them here is far cheaper than joining them to pairs."""
        records = self._records
        for comp in self._adjusted:
            records = materialize(
                self._frequencies[comp.column].attach(
                    records, comp.column, comp.frequency_weight
                )
            )
        return records

    @cached_property
    def _folded(self) -> DeduplicatedRecords:
        """Deduplicated records, kept separate where pairing requires: by source when linking, by key for asymmetric rules."""
        records = self._weighted
        if self.settings.link_type == LINK_ONLY:
            records = records.withColumn("_apart", _is_from_first_source())
        elif not all(rule.is_symmetric for rule in self.settings.rules):
            records = records.withColumn("_apart", F.col(_ID_COL))
        return DeduplicatedRecords(
            records, _ID_COL, [name for name in records.columns if name != _ID_COL]
        )

    @property
    def _adjusted(self) -> list[Comparison]:
        return [comp for comp in self.settings.comparisons if comp.term_frequency]

    @property
    def _is_left(self) -> Column | None:
        return _is_from_first_source() if self.settings.link_type == LINK_ONLY else None

    @cached_property
    def _joined(self) -> list[Comparison]:
        """The fuzzy comparisons of a run without blocking, if their similar values are few enough to enumerate."""
        fuzzy_comparisons = [comp for comp in self.settings.comparisons if comp.cutoffs]
        can_enumerate = len(fuzzy_comparisons) <= MAX_GRADED_COLUMNS and all(
            MIN_CUTOFF <= comp.cutoffs[0] <= 1 for comp in fuzzy_comparisons
        )
        return (
            fuzzy_comparisons
            if can_enumerate and tuple(self.settings.rules) == (Rule(),)
            else []
        )

    @cached_property
    def _near(self) -> NearAgreement:
        return NearAgreement(self._weighted, self._joined, self._is_left)

    @cached_property
    def _is_countable(self) -> bool:
        settings = self.settings
        fuzzy_comparisons = [
            comp
            for comp in settings.comparisons
            if comp.cutoffs and comp not in self._joined
        ]
        is_equality_only = all(
            comp.column in settings.always_equal for comp in fuzzy_comparisons
        )
        return is_equality_only and is_cheaper_to_count(
            self._records, settings.columns, settings.rules
        )

    def _narrowed(
        self, threshold: float, *exact_only_comparisons: Comparison
    ) -> Sequence[Rule]:
        weight_ranges = {
            name: frequencies.weight_range
            for name, frequencies in self._frequencies.items()
        }
        return narrow_rules(
            self.settings.rules,
            self.model,
            weight_ranges,
            threshold,
            exact_only_comparisons,
        )

    def _pairs(self, records: DataFrame, rules: Sequence[Rule]) -> DataFrame:
        if self.settings.link_type != LINK_ONLY:
            return generate_pairs_by_rules(records, _ID_COL, rules)
        return generate_pairs_by_rules(
            records.filter(_is_from_first_source()),
            _ID_COL,
            rules,
            records.filter(~_is_from_first_source()),
        )

    def _grade(self, pairs: DataFrame, *extra_cols: Column | str) -> DataFrame:
        columns = [
            *pair_columns(_ID_COL, "id"),
            *extra_cols,
            first_matching_rule(self.settings.rules).alias("match_key"),
        ]
        columns += [
            side
            for name in self.settings.shown
            for side in pair_columns(f"_shown_{name}", name)
        ]
        columns += [column(comp.gamma) for comp in self.settings.comparisons]
        for comp in self._adjusted:
            is_exact_match = left(comp.column) == right(comp.column)
            columns.append(
                F.when(is_exact_match, left(comp.frequency_weight))
                .otherwise(0.0)
                .alias(comp.frequency_weight)
            )
        return with_comparison_levels(
            pairs, self.settings.comparisons, self.settings.always_equal
        ).select(*columns)

    def _grade_unless_near(
        self, pairs: DataFrame, comparisons: Sequence[Comparison]
    ) -> DataFrame:
        """Compute comparison levels, excluding pairs that are similar but not equal in any of `comparisons`."""
        mismatch_flags = F.array(
            *[left(comp.column) != right(comp.column) for comp in comparisons]
        )
        comparison_df = self._grade(pairs, mismatch_flags.alias("_differ"))
        for index, comp in enumerate(comparisons):
            comparison_df = comparison_df.filter(
                (column(comp.gamma) <= 0) | ~F.col("_differ")[index]
            )
        return comparison_df.drop("_differ")

    def _grade_profiles(self, rules: Sequence[Rule]) -> DataFrame:
        comparison_df = self._grade(
            self._pairs(self._folded.profiles, rules),
            *pair_columns(COPIES_COL, "copies"),
        )
        return comparison_df.withColumn("pair_count", record_pair_count())

    def _count_patterns(
        self, comparison_df: DataFrame, count_expr: Column
    ) -> PatternCounts:
        gamma_cols = [quoted(comp.gamma) for comp in self.settings.comparisons]
        return {
            tuple(levels): int(count)
            for *levels, count in comparison_df.groupBy(*gamma_cols)
            .agg(count_expr)
            .collect()
        }

    def _fit(self, counts: PatternCounts) -> LinkageModel:
        self._model = self.settings.fit(counts)[-1].model
        return self._model

    def _score_all(
        self,
        comparison_df: DataFrame,
        count_expr: Column,
        threshold: float | None = None,
    ) -> DataFrame:
        """Score all candidate pairs. If fitting also needs them, materialize them to avoid recomputing their levels."""
        if self._model is None and not self._is_countable:
            comparison_df = materialize(comparison_df)
            self._fit(self._count_patterns(comparison_df, count_expr))
        return self._score(comparison_df, threshold)

    def _score(
        self, comparison_df: DataFrame, threshold: float | None = None
    ) -> DataFrame:
        scored_df = self.model.score(comparison_df)
        return (
            scored_df
            if threshold is None
            else scored_df.filter(exceeds_threshold(threshold))
        )


def exceeds_threshold(threshold: float) -> Column:
    """Return whether a pair's match probability, rounded to six decimals, exceeds the threshold."""
    return round_score(F.col("match_probability")) > threshold


def _is_from_first_source() -> Column:
    return F.col(f"{_ID_COL}.source") == SOURCE_TAGS[0]


def _comparison_from_dict(given: Mapping) -> Comparison:
    use_term_frequency = str(given.get("term_frequency_adjustments")).lower() == "true"
    if "cutoffs" in given:
        return Comparison(
            given["col_name"],
            tuple(sorted(map(float, given["cutoffs"]))),
            use_term_frequency,
        )
    return Comparison.at_levels(
        given["col_name"], int(given.get("num_levels", 2)), use_term_frequency
    )
