"""Tighten blocking rules to avoid generating pairs that cannot reach a threshold.

In the block for a very common name, few pairs can reach the threshold: given the term frequency penalty, a pair also
needs, for example, an equal address or zip code. Each such minimal requirement becomes a separate rule with a longer
blocking key. The pruning is lossless: every pair above the threshold satisfies one of the new rules.
"""

import math
from collections.abc import Collection, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import product

from entitylink.functions.columns import quoted
from entitylink.operators.comparisons import Comparison
from entitylink.operators.fellegi_sunter import LinkageModel
from entitylink.operators.rules import Rule

# Combinations grow exponentially, so only the most discriminative columns are constrained. Others assume max weight.
MAX_REQUIRED_COLUMNS = 3
# Possible requirements on a column: none, equal values, or a null on the given side.
_ANY, _EQUAL = "any", "equal"
_REQUIREMENTS = (_ANY, _EQUAL, "l", "r")

Requirements = dict[Comparison, str]


def narrow_rules(
    rules: Sequence[Rule],
    model: LinkageModel,
    weight_ranges: Mapping[str, tuple[float, float]],
    threshold: float,
    exact_only: Collection[Comparison] = (),
) -> Sequence[Rule]:
    """Return rules matching a subset of the pairs of `rules`, including all whose probability exceeds `threshold`.

    Records must include their frequency weight columns; `weight_ranges` gives the min and max of each by column name.
    Pairs with similar but unequal values in one of the `exact_only` comparisons may be missed.
    """
    min_probability = min(threshold, 1.0) - 1e-6
    if min_probability <= 0:
        return rules
    bounds = _WeightBounds(
        model,
        weight_ranges,
        math.log2(min_probability / (1 - min_probability)),
        exact_only,
    )
    return [narrowed for rule in rules for narrowed in bounds.narrow(rule)] or [
        Rule(conditions=("false",))
    ]


@dataclass(frozen=True)
class _WeightBounds:
    """Upper bounds on the match weight of pairs that satisfy a set of requirements."""

    model: LinkageModel
    weight_ranges: Mapping[str, tuple[float, float]]
    needed_weight: float
    never_near: Collection[Comparison]

    def narrow(self, rule: Rule) -> Iterator[Rule]:
        """Yield a rule per set of requirements, restricted to the records for which it is sufficient and minimal."""
        implied = {
            comp: _EQUAL
            for comp in self.model.comparisons
            if comp.column in rule.equal_columns
        }
        unconstrained = [comp for comp in self.model.comparisons if comp not in implied]
        selected = sorted(unconstrained, key=self._spread, reverse=True)[
            :MAX_REQUIRED_COLUMNS
        ]
        for combination in product(_REQUIREMENTS, repeat=len(selected)):
            requirements = {**implied, **dict(zip(selected, combination))}
            added = {
                comp: requirements[comp]
                for comp in selected
                if requirements[comp] != _ANY
            }
            can_pass = self._can_pass(requirements)
            relaxed = [self._can_pass({**requirements, comp: _ANY}) for comp in added]
            if can_pass is False or any(check is True for check in relaxed):
                continue
            conditions = [] if can_pass is True else list(can_pass)
            conditions += [
                f"NOT ({check})"
                for checks in relaxed
                if checks is not False
                for check in checks
            ]
            conditions += [
                f"{req}.{quoted(comp.column)} IS NULL"
                for comp, req in added.items()
                if req != _EQUAL
            ]
            equal_columns = [
                comp.column for comp, req in added.items() if req == _EQUAL
            ]
            yield rule & Rule.on(*equal_columns) & Rule(conditions=tuple(conditions))

    def _can_pass(self, requirements: Requirements) -> bool | list[str]:
        """Return whether the threshold is reachable, or a SQL condition per side if frequency weights decide it."""
        shortfall = self.needed_weight - self.model.prior_weight
        shortfall -= sum(
            self._best_weight(comp, requirements.get(comp))
            for comp in self.model.comparisons
        )
        tf_adjusted = [
            comp
            for comp, req in requirements.items()
            if req == _EQUAL and comp.term_frequency
        ]
        min_weight, max_weight = (
            sum(self.weight_ranges[comp.column][i] for comp in tf_adjusted)
            for i in (0, 1)
        )
        if not min_weight < shortfall <= max_weight:
            return min_weight >= shortfall
        sums = [
            " + ".join(
                f"{side}.{quoted(comp.frequency_weight)}" for comp in tf_adjusted
            )
            for side in "lr"
        ]
        return [f"{total} >= {shortfall!r}D" for total in sums]

    def _best_weight(self, comparison: Comparison, requirement: str | None) -> float:
        """Return the maximum weight. `_ANY` assumes unequal values, as equal and null have their own requirements."""
        weights = self.model.level_weights(comparison)
        if requirement is None:
            max_tf_weight = (
                self.weight_ranges[comparison.column][1]
                if comparison.term_frequency
                else 0.0
            )
            return max(0.0, weights[-1] + max_tf_weight, *weights)
        if requirement == _ANY:
            return (
                max(weights)
                if comparison.cutoffs and comparison not in self.never_near
                else weights[0]
            )
        return weights[-1] if requirement == _EQUAL else 0.0

    def _spread(self, comparison: Comparison) -> float:
        return self._best_weight(comparison, None) - self._best_weight(comparison, _ANY)
