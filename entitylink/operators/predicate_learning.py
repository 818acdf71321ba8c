"""Learn blocking predicates from labelled matches using greedy set cover (Bilenko et al. 2006)."""

from collections import Counter
from collections.abc import Callable, Iterator, Mapping, Sequence
from fractions import Fraction
from itertools import combinations, product
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from entitylink.operators.predicates import Predicate, with_coverage
from entitylink.runtime import materialize

# Up to this many coverage patterns are collected to the driver once. Beyond that, Spark aggregates each step's gains.
MAX_COLLECTED_PATTERNS = 50_000


class SelectionStep(NamedTuple):
    """The result of one iteration of greedy predicate selection."""

    predicate: Predicate
    new_matches: int
    cost: int
    recall_so_far: float


def generate_candidate_predicates(
    text_columns: Sequence[str], exact_columns: Sequence[str] = ()
) -> list[Predicate]:
    """Generate a general-purpose set of candidate predicates.

    Conjunctions over two or three columns stay selective where single-column blocks grow large.
    """

    def build(columns: Sequence[str], *functions: str) -> list[Predicate]:
        return [
            Predicate.of(f"{name}.{function}", name, function)
            for name in columns
            for function in functions
        ]

    exact = build([*text_columns, *exact_columns], "whole")
    affixes = build(text_columns, "prefix", "suffix")
    halves = build(text_columns, "first_half", "second_half")
    token_based = build(
        text_columns,
        "sorted_tokens",
        "leading_words",
        "digits",
        "model_codes",
        "bigrams",
    )
    pairs = [
        *product(exact, affixes + halves + build(text_columns, "words")),
        *combinations(affixes, 2),
    ]
    triples = combinations(
        build(text_columns, "first_token") + build(exact_columns, "whole"), 3
    )
    conjunctions = [a & b for a, b in pairs if a.parts[0][0] != b.parts[0][0]] + [
        a & b & c for a, b, c in triples
    ]
    return exact + affixes + halves + token_based + conjunctions


class PredicateLearner:
    """Selects `predicates` that cover `matches`, a DataFrame of record pairs `l` and `r`.

    Matches are aggregated by coverage pattern: the indices of the predicates that cover them. Custom predicate types
    need only a `name` and a `coverage_fn` that behaves like `with_coverage`.
    """

    def __init__(
        self,
        matches: DataFrame,
        predicates: Sequence[Predicate],
        coverage_fn: Callable = with_coverage,
    ):
        self._predicates = list(predicates)
        indices_sql = "array_compact(transform(covered, (covers, number) -> IF(covers, number, NULL))) AS numbers"
        self._patterns = (
            coverage_fn(matches.select("l", "r"), predicates)
            .groupBy(F.expr(indices_sql))
            .count()
        )
        self._collected = self._patterns.limit(MAX_COLLECTED_PATTERNS + 1).collect()
        self.match_count = sum(count for _, count in self._collected)
        if len(self._collected) > MAX_COLLECTED_PATTERNS:
            self._patterns = materialize(self._patterns)
            self._collected = None
            self.match_count = self._patterns.agg(F.sum("count")).first()[0]

    def gains(self, selected: Sequence[Predicate] = ()) -> dict[Predicate, int]:
        """Return how many matches each predicate covers that `selected` does not, omitting predicates with no gain."""
        selected_indices = {self._predicates.index(pred) for pred in selected}
        if self._collected is None:
            uncovered = self._patterns.filter(
                ~F.exists("numbers", lambda index: index.isin(-1, *selected_indices))
            )
            totals = dict(
                uncovered.selectExpr("explode(numbers) AS n", "count")
                .groupBy("n")
                .sum("count")
                .collect()
            )
        else:
            totals = Counter()
            for indices, count in self._collected:
                if selected_indices.isdisjoint(indices):
                    totals.update(dict.fromkeys(indices, count))
        return {
            self._predicates[index]: total for index, total in sorted(totals.items())
        }

    def steps(
        self, costs: Mapping[Predicate, int], target_recall: float
    ) -> Iterator[SelectionStep]:
        """Yield greedy steps, each selecting the predicate in `costs` with the most new matches per unit cost.

        Stops when `target_recall` is reached or no predicate adds coverage.
        """
        selected, covered_count = [], 0
        while covered_count < Fraction(str(target_recall)) * self.match_count:
            gains = {
                pred: gain
                for pred, gain in self.gains(selected).items()
                if pred in costs
            }
            if not gains:
                return
            best = min(
                gains,
                key=lambda pred: (
                    Fraction(max(costs[pred], 1), gains[pred]),
                    pred.name,
                ),
            )
            selected.append(best)
            covered_count += gains[best]
            yield SelectionStep(
                best, gains[best], costs[best], covered_count / self.match_count
            )

    def pruned(
        self, steps: Sequence[SelectionStep], target_recall: float
    ) -> tuple[list[Predicate], float]:
        """Drop predicates made redundant by later steps, most expensive first, and return the rest and their recall."""
        selected, covered_count = [step.predicate for step in steps], sum(
            step.new_matches for step in steps
        )
        required_count = min(
            covered_count, Fraction(str(target_recall)) * self.match_count
        )
        for step in sorted(steps, key=lambda step: -step.cost):
            remaining = [pred for pred in selected if pred != step.predicate]
            lost_count = self.gains(remaining).get(step.predicate, 0)
            if covered_count - lost_count >= required_count:
                selected, covered_count = remaining, covered_count - lost_count
        return selected, covered_count / max(self.match_count, 1)
