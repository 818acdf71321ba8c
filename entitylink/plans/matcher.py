"""Candidate pair generation and scoring. A matcher is trained on labelled pairs or configured manually."""

from collections.abc import Mapping
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from entitylink.functions.columns import pair_columns, prevent_pushdown, left, right
from entitylink.operators.blocking import (
    BLOCK_KEYS,
    first_matching_rule,
    generate_pairs_by_rules,
    join_records_to_pairs,
    generate_pairs_by_block_key,
)
from entitylink.operators.classifier import PairClassifier
from entitylink.operators.copies import COPIES_COL
from entitylink.operators.features import (
    field_names,
    prepare_records,
    with_upper_bound_inputs,
)
from entitylink.operators.index_predicates import IndexPredicate, ValueIndex
from entitylink.operators.predicates import Predicate, with_block_keys
from entitylink.operators.rule_blocks import with_rule_blocks
from entitylink.operators.rules import Rule, rules_from_sql
from entitylink.operators.tfidf import Corpus
from entitylink.runtime import materialize
from entitylink.sources.files import exists, read_json, write_json
from entitylink.sources.tables import write_parquet


@dataclass(frozen=True)
class Matcher:
    """A pair classifier and its blocking configuration. Blocks on `predicates` if present, otherwise on `rules`."""

    classifier: PairClassifier
    rules: tuple[Rule, ...] = ()
    predicates: tuple[Predicate, ...] = ()
    corpus: Corpus | None = None
    """The token weights for Text fields."""
    identical_is_certain: bool = False
    """Whether records that are equal and non-null in every field score 1, overriding the classifier."""
    blocking_recall: float | None = None
    """For learned blocking, the fraction of labelled matches that become candidate pairs."""
    index_predicates: tuple[IndexPredicate, ...] = ()
    """Similarity predicates that generate candidates in addition to those from `predicates`."""

    @property
    def columns(self) -> list[str]:
        """All columns used for blocking or scoring."""
        names = field_names(self.classifier.fields)
        names += [name for rule in self.rules for name in rule.columns]
        names += [name for predicate in self.predicates for name, _ in predicate.parts]
        names += [predicate.column for predicate in self.index_predicates]
        return list(dict.fromkeys(names))

    def prepare(self, records: DataFrame, key: str) -> DataFrame:
        """Add precomputed per-record columns to cleaned records: vectors, prepared values and block keys."""
        prepared = prepare_records(records, key, self.classifier.fields, self.corpus)
        if self.predicates:
            prepared = with_block_keys(prepared, self.predicates)
        return records if prepared.columns == records.columns else materialize(prepared)

    def candidates(
        self, left_df: DataFrame, key: str, right_df: DataFrame | None = None
    ) -> DataFrame:
        """Generate candidate pairs (`l`, `r`) of prepared records, within `left_df` or across the two tables."""
        if not self.predicates:
            return generate_pairs_by_rules(left_df, key, self.rules, right_df)
        block_key_pairs = generate_pairs_by_block_key(left_df, key, right_df)
        if not self.index_predicates:
            return block_key_pairs
        index = ValueIndex(
            [left_df] if right_df is None else [left_df, right_df],
            self.index_predicates,
        )
        similar_pairs = join_records_to_pairs(
            materialize(index.pairs(key, self.index_predicates)), left_df, key, right_df
        )
        extra_pairs = similar_pairs.filter(
            ~F.arrays_overlap(left(BLOCK_KEYS), right(BLOCK_KEYS))
        )
        return block_key_pairs.union(
            extra_pairs.select(*[F.col(side).dropFields(BLOCK_KEYS) for side in "lr"])
        )

    def with_blocks(self, prepared: DataFrame, side: str) -> DataFrame:
        """Return each record as struct `l` or `r` with persistable `blocks`: a `block` hash and its origin, `via`."""
        self._check_blocks_by_keys()
        if not self.predicates:
            return with_rule_blocks(prepared, self.rules, prepared, lasting=True)[side]
        blocks_expr = f"transform({BLOCK_KEYS}, key -> struct(key AS via, xxhash64(key) AS block)) AS blocks"
        return prepared.selectExpr(f"struct(*) AS {side}", blocks_expr)

    def first_block(self) -> Column:
        """Return the `via` of the first block shared by a pair of prepared records, or null if there is none."""
        self._check_blocks_by_keys()
        if self.predicates:
            return F.array_min(F.array_intersect(left(BLOCK_KEYS), right(BLOCK_KEYS)))
        return first_matching_rule(self.rules)

    def is_candidate(self) -> Column:
        """Return whether a pair of prepared records shares a block."""
        return self.first_block().isNotNull()

    def score(self) -> Column:
        """Return the match probability of a candidate pair, rounded to six decimals."""
        return self._unless_certain(self.classifier.score())

    def scored(self, pairs: DataFrame, key: str) -> DataFrame:
        """Score pairs, returning `id_l`, `id_r` and `score`, plus `copies_l` and `copies_r` for deduplicated records."""
        return _select_scored_pairs(
            pairs, key, self._unless_certain(self.classifier.score(in_bulk=True))
        )

    def scored_pairs(
        self, left_df: DataFrame, key: str, right_df: DataFrame | None = None
    ) -> DataFrame:
        """Generate and score all candidate pairs."""
        return self.scored(self.candidates(left_df, key, right_df), key)

    def matches(
        self,
        left_df: DataFrame,
        key: str,
        threshold: float,
        right_df: DataFrame | None = None,
    ) -> DataFrame:
        """Return the `scored_pairs` at or above the threshold.

        Most candidates cannot match, so an upper bound on the score prunes them before any edit distance is computed.
        """
        left_df = with_upper_bound_inputs(left_df, self.classifier.fields)
        right_df = (
            None
            if right_df is None
            else with_upper_bound_inputs(right_df, self.classifier.fields)
        )
        return self.matches_among(
            self.candidates(left_df, key, right_df), key, threshold
        )

    def contenders(self, records: DataFrame, key: str, threshold: float) -> DataFrame:
        """Return the `candidates` whose score upper bound meets the threshold. Use with `scored` when many remain."""
        pairs = self.candidates(
            with_upper_bound_inputs(records, self.classifier.fields), key
        )
        upper_bound = prevent_pushdown(
            self._unless_certain(self.classifier.score_ceiling())
        )
        return (
            pairs.withColumn("ceiling", upper_bound)
            .filter(F.col("ceiling") >= threshold)
            .drop("ceiling")
        )

    def matches_among(
        self, pairs: DataFrame, key: str, threshold: float, *extra_cols: str
    ) -> DataFrame:
        """Like `matches`, for existing pairs of prepared records that already have their upper bound inputs."""
        score = F.when(
            self._unless_certain(self.classifier.score_ceiling()) >= threshold,
            self.score(),
        )
        return _select_scored_pairs(
            pairs, key, prevent_pushdown(score), *extra_cols
        ).filter(F.col("score") >= threshold)

    @classmethod
    def from_dict(cls, config: Mapping, corpus: Corpus | None = None) -> "Matcher":
        """Create a matcher from its parsed JSON config."""
        predicates = tuple(
            map(Predicate.from_dict, config.get("blocking_predicates", []))
        )
        rules = (
            ()
            if predicates
            else rules_from_sql(
                config.get("blocking_rules", []), config.get("allow_all_pairs")
            )
        )
        identical_is_certain = config.get("identical_is_certain", False)
        recall = config.get("blocking_recall")
        index_predicates = tuple(
            IndexPredicate(**spec) for spec in config.get("index_predicates", [])
        )
        return cls(
            PairClassifier.from_dict(config),
            rules,
            predicates,
            corpus,
            identical_is_certain,
            recall,
            index_predicates,
        )

    def save(self, spark: SparkSession, location: str) -> None:
        """Save the matcher to a directory. The config file is written last to mark the save as complete."""
        config = {
            **self.classifier.to_dict(),
            "blocking_rules": [rule.sql for rule in self.rules],
            "allow_all_pairs": not all(rule.equalities for rule in self.rules),
            "blocking_predicates": [asdict(predicate) for predicate in self.predicates],
            "index_predicates": [
                asdict(predicate) for predicate in self.index_predicates
            ],
            "identical_is_certain": self.identical_is_certain,
            "blocking_recall": self.blocking_recall,
        }
        if self.corpus:
            write_parquet(self.corpus.counts, f"{location}/corpus")
            config["corpus_size"] = self.corpus.size
        write_json(spark, f"{location}/matcher.json", config)

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> "Matcher | None":
        """Load a matcher written by `save`, or return None if it does not exist."""
        if not exists(spark, f"{location}/matcher.json"):
            return None
        config = read_json(spark, f"{location}/matcher.json")
        if "corpus_size" not in config:
            return cls.from_dict(config)
        return cls.from_dict(
            config,
            Corpus(spark.read.parquet(f"{location}/corpus"), config["corpus_size"]),
        )

    def _check_blocks_by_keys(self) -> None:
        if self.index_predicates:
            raise ValueError(
                "Blocking by similar values needs whole tables. Train this matcher without it."
            )

    def _unless_certain(self, score: Column) -> Column:
        exact_match_rule = Rule.on(*field_names(self.classifier.fields))
        return (
            F.when(F.expr(exact_match_rule.sql), 1.0).otherwise(score)
            if self.identical_is_certain
            else score
        )


def _select_scored_pairs(
    pairs: DataFrame, key: str, score: Column, *extra_cols: str
) -> DataFrame:
    copy_count_cols = (
        pair_columns(COPIES_COL, "copies")
        if COPIES_COL in pairs.schema["l"].dataType.names
        else []
    )
    return pairs.select(
        *pair_columns(key, "id"), *copy_count_cols, *extra_cols, score.alias("score")
    )
