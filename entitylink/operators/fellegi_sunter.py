"""The Fellegi-Sunter record linkage model (1969), fitted without labels by expectation maximisation (EM).

The model treats pairs with the same comparison levels identically, so Spark aggregates all pairs to one count per
pattern of levels. EM iterates over that table, whose size depends on the comparisons rather than on the data volume.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from entitylink.functions.columns import column, quoted
from entitylink.functions.scores import weight_to_probability
from entitylink.operators.comparisons import Comparison
from entitylink.runtime import create_small_dataframe

INITIAL_MATCH_SHARE = 0.3
INITIAL_SLOPE = 8
MIN_PROBABILITY = 1e-9

PatternCounts = Mapping[tuple[int, ...], int]


@dataclass(frozen=True)
class LinkageModel:
    """The prior match probability and each comparison level's probability among matches (m) and non-matches (u)."""

    comparisons: tuple[Comparison, ...]
    match_share: float
    m: tuple[tuple[float, ...], ...]
    u: tuple[tuple[float, ...], ...]

    @classmethod
    def start(cls, comparisons: Sequence[Comparison]) -> "LinkageModel":
        """Create the initial model for EM, in which matches favour high levels and non-matches favour low ones."""
        unnormalised_m = [
            1 + INITIAL_SLOPE * np.arange(comparison.levels)
            for comparison in comparisons
        ]
        m = tuple(
            tuple((weights / weights.sum()).tolist()) for weights in unnormalised_m
        )
        return cls(
            tuple(comparisons),
            INITIAL_MATCH_SHARE,
            m,
            tuple(level_probs[::-1] for level_probs in m),
        )

    @property
    def prior_weight(self) -> float:
        """The prior log odds of a match, in bits."""
        return math.log2(self.match_share / (1 - self.match_share))

    def level_weights(self, comparison: Comparison) -> list[float]:
        """Return the match weight of each level in bits, log2(m/u)."""
        index = self.comparisons.index(comparison)
        return [math.log2(m / u) for m, u in zip(self.m[index], self.u[index])]

    def score(self, compared_pairs: DataFrame) -> DataFrame:
        """Add `match_weight` and `match_probability` to pairs that have gamma and frequency weight columns."""
        weighted = compared_pairs.withColumn(
            "match_weight", sum(weight for _, weight in self._terms())
        )
        return weighted.withColumn(
            "match_probability", weight_to_probability(F.col("match_weight"))
        )

    def explain(self, compared_pairs: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return one row per pair and match weight term, with the cumulative match probability after that term."""
        stack_args, cumulative_weight = [], F.lit(0.0)
        for step_no, (name, weight) in enumerate(self._terms()):
            cumulative_weight += weight
            stack_args += [
                F.lit(step_no),
                F.lit(name),
                weight,
                weight_to_probability(cumulative_weight),
            ]
        rows = F.stack(F.lit(len(stack_args) // 4), *stack_args)
        return compared_pairs.select(
            *keys, rows.alias("step_no", "term", "weight", "probability_so_far")
        )

    def table(self, spark: SparkSession) -> DataFrame:
        """Return the model parameters, with one row per column and level."""
        rows = [
            (comparison.column, level, m[level], u[level], weight, self.match_share)
            for comparison, m, u in zip(self.comparisons, self.m, self.u)
            for level, weight in enumerate(self.level_weights(comparison))
        ]
        schema = "column_name string, gamma int, m double, u double, log2_bayes_factor double, match_share double"
        return create_small_dataframe(spark, rows, schema)

    def to_dict(self) -> dict:
        """Serialize the model to a JSON-compatible dict."""
        return asdict(self)

    @classmethod
    def from_dict(cls, data: Mapping) -> "LinkageModel":
        """Deserialize a model from the output of `to_dict`."""
        comparisons = tuple(
            Comparison(**{**spec, "cutoffs": tuple(spec["cutoffs"])})
            for spec in data["comparisons"]
        )
        return cls(
            comparisons,
            data["match_share"],
            tuple(map(tuple, data["m"])),
            tuple(map(tuple, data["u"])),
        )

    def _terms(self) -> list[tuple[str, Column]]:
        terms = [("prior", F.lit(self.prior_weight))]
        for comparison in self.comparisons:
            cases = " ".join(
                f"WHEN {level} THEN {weight!r}D"
                for level, weight in enumerate(self.level_weights(comparison))
            )
            terms.append(
                (
                    comparison.column,
                    F.expr(f"CASE {quoted(comparison.gamma)} {cases} ELSE 0D END"),
                )
            )
            if comparison.term_frequency:
                terms.append(
                    (
                        f"{comparison.column}_frequency",
                        column(comparison.frequency_weight),
                    )
                )
        return terms


class EMIteration(NamedTuple):
    """The model at one EM iteration, its log-likelihood, and the largest parameter change since the previous one."""

    model: LinkageModel
    log_likelihood: float
    largest_change: float | None


def run_em_iterations(
    counts: PatternCounts,
    comparisons: Sequence[Comparison],
    tolerance: float,
    max_iterations: int,
) -> Iterator[EMIteration]:
    """Yield the initial model and the result of each EM iteration.

    Stops once every parameter changes by less than `tolerance`, or after `max_iterations`.
    """
    patterns = np.array(sorted(counts), dtype=int).reshape(
        len(counts), len(comparisons)
    )
    pair_counts = np.array([float(counts[pattern]) for pattern in sorted(counts)])
    model = LinkageModel.start(comparisons)
    max_change = None
    for iteration in range(max_iterations + 1):
        joint_match = model.match_share * _likelihood(model.m, patterns)
        joint_non_match = (1 - model.match_share) * _likelihood(model.u, patterns)
        yield EMIteration(
            model,
            float(pair_counts @ np.log(joint_match + joint_non_match)),
            max_change,
        )
        if not counts or (iteration > 0 and max_change < tolerance):
            return
        matches, non_matches = (
            pair_counts * joint / (joint_match + joint_non_match)
            for joint in (joint_match, joint_non_match)
        )
        previous = model
        model = _maximization_step(model, patterns, matches, non_matches)
        max_change = float(
            np.abs(_flatten_parameters(model) - _flatten_parameters(previous)).max()
        )


def _maximization_step(
    previous: LinkageModel,
    patterns: np.ndarray,
    matches: np.ndarray,
    non_matches: np.ndarray,
) -> LinkageModel:
    """Return the maximum-likelihood model given the expected match and non-match counts per pattern."""
    return LinkageModel(
        previous.comparisons,
        float(_clip_probability(matches.sum() / (matches.sum() + non_matches.sum()))),
        tuple(
            _estimate_level_probabilities(levels, matches, m)
            for levels, m in zip(patterns.T, previous.m)
        ),
        tuple(
            _estimate_level_probabilities(levels, non_matches, u)
            for levels, u in zip(patterns.T, previous.u)
        ),
    )


def _flatten_parameters(model: LinkageModel) -> np.ndarray:
    return np.concatenate([[model.match_share], *model.m, *model.u])


def _likelihood(
    probabilities: Sequence[Sequence[float]], patterns: np.ndarray
) -> np.ndarray:
    # Level -1 indexes the appended 1.0, so missing values do not affect the likelihood.
    return np.prod(
        [
            np.append(level_probs, 1.0)[levels]
            for level_probs, levels in zip(probabilities, patterns.T)
        ],
        axis=0,
    )


def _estimate_level_probabilities(
    levels: np.ndarray, pair_counts: np.ndarray, previous: tuple[float, ...]
) -> tuple[float, ...]:
    observed = levels >= 0
    level_counts = np.bincount(
        levels[observed], weights=pair_counts[observed], minlength=len(previous)
    )
    return (
        tuple(_clip_probability(level_counts / level_counts.sum()).tolist())
        if level_counts.any()
        else previous
    )


def _clip_probability(probability: np.ndarray) -> np.ndarray:
    return np.clip(probability, MIN_PROBABILITY, 1 - MIN_PROBABILITY)
