"""Blocking rules, expressed as SQL predicates on the `l` and `r` records of a pair.

Spark evaluates the predicates. This module only extracts the parts usable for blocking: equalities, numeric bands and
edit distance bounds.
"""

import re
from collections.abc import Iterable
from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

from entitylink.functions.columns import quoted

_STRING_LITERAL_PATTERN = r"""'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*\""""
_QUOTED_NAME_PATTERN = r"`(?:[^`]|``)*`"
_FIELD_RE = re.compile(
    rf"(?<![\w.`])([lr])\.(\w+|{_QUOTED_NAME_PATTERN})", re.IGNORECASE
)
_CASE_PATTERN = r"\bcase\b.*\bend\b"
# Operators whose precedence is no higher than that of equality.
_LOW_PRECEDENCE_OPERATOR_RE = re.compile(
    r"[<>!=]+|\b(?:not|is|in|between|[ir]?like|regexp|and|or)\b", re.IGNORECASE
)
_ABS_BOUND_RE = re.compile(
    r"abs\s*\((_*)\)\s*<=?\s*(\d*\.?\d+(?:e[+-]?\d+)?)", re.IGNORECASE
)
_DIFFERENCE_RE = re.compile(r"([\w\s.()\[\]*/%:]+)-([\w\s.()\[\]*/%:]+)")
_LEVENSHTEIN_BOUND_RE = re.compile(
    r"levenshtein\s*\((_*)\)\s*(<=?)\s*(\d+)", re.IGNORECASE
)
# The edit distance index grows as the string length raised to this power.
MAX_EDITS = 2


class NumericBand(NamedTuple):
    """Numeric expressions on `l` and `r` that may differ by at most `bound`."""

    left: str
    right: str
    bound: Fraction


class EditDistanceBound(NamedTuple):
    """String expressions on `l` and `r` whose edit distance may be at most `edits`."""

    left: str
    right: str
    edits: int


@dataclass(frozen=True)
class Rule:
    """A conjunction of predicates that selects candidate pairs. An empty rule matches every pair."""

    equalities: tuple[tuple[str, str], ...] = ()
    """Expressions on `l` and `r` that must be equal. Their values form the block key."""
    conditions: tuple[str, ...] = ()
    """Residual predicates, applied in addition to the equalities."""

    @classmethod
    def on(cls, *columns: str) -> "Rule":
        """Create a rule requiring both records to have equal, non-null values in `columns`."""
        return cls(
            tuple((f"l.{quoted(name)}", f"r.{quoted(name)}") for name in columns)
        )

    def __and__(self, other: "Rule") -> "Rule":
        return Rule(
            self.equalities + other.equalities, self.conditions + other.conditions
        )

    @property
    def sql(self) -> str:
        """The rule as a single SQL predicate."""
        predicates = [f"{left} = {right}" for left, right in self.equalities] + list(
            self.conditions
        )
        return " AND ".join(f"({predicate})" for predicate in predicates) or "true"

    @property
    def columns(self) -> list[str]:
        """The distinct columns referenced by the rule."""
        return list(dict.fromkeys(name for _, name in _referenced_fields(self.sql)))

    @property
    def equal_columns(self) -> list[str]:
        """The columns that must be equal in both records."""
        return [
            _referenced_fields(left)[0][1]
            for left, right in self.equalities
            if _FIELD_RE.fullmatch(left)
            and _strip_side_prefix(left) == _strip_side_prefix(right)
        ]

    @property
    def is_plain(self) -> bool:
        """Whether the rule consists only of same-column equalities."""
        return not self.conditions and len(self.equal_columns) == len(self.equalities)

    @property
    def is_symmetric(self) -> bool:
        """Whether the rule is known to give the same result when `l` and `r` are swapped."""
        return not self.conditions and all(
            _strip_side_prefix(a) == _strip_side_prefix(b) for a, b in self.equalities
        )

    @property
    def bands(self) -> list[NumericBand]:
        """The numeric bands parsed from conditions such as `abs(l.x - r.x) < 5`."""
        return list(filter(None, map(_parse_band, self.conditions)))

    @property
    def edit_bound(self) -> EditDistanceBound | None:
        """The tightest bound parsed from conditions such as `levenshtein(l.x, r.x) <= 2`, if any."""
        return min(
            filter(None, map(_parse_edit_bound, self.conditions)),
            key=lambda bound: bound.edits,
            default=None,
        )

    def conditions_on(self, side: str) -> list[str]:
        """Return the conditions that can be evaluated on `side` alone, before the join."""
        return [
            condition
            for condition in self.conditions
            if _referenced_sides(condition) <= {side}
        ]


def rules_from_sql(
    conditions: str | Iterable[str], allow_all_pairs: bool = False
) -> tuple[Rule, ...]:
    """Parse rules from conditions such as `l.venue = r.venue and l.year = r.year + 1`. An empty list matches all pairs.

    Each OR branch becomes a separate rule, in order, because Spark cannot shuffle on an OR. A rule with no equality,
    band or edit distance bound between the two records requires a cross join. It raises ValueError unless
    `allow_all_pairs` is set or the rule is just `true`.
    """
    condition_list = [conditions] if isinstance(conditions, str) else conditions
    rules = tuple(
        _parse_rule(branch)
        for condition in condition_list
        for branch in _split_top_level(condition, "or")
    )
    for rule in rules:
        if rule.conditions and not (
            rule.equalities or rule.bands or rule.edit_bound or allow_all_pairs
        ):
            raise ValueError(
                f"{rule.sql} has no equality, band or edit bound, so all pairs would be compared."
            )
    return rules or (Rule(),)


def _parse_rule(condition: str) -> Rule:
    conjuncts = {
        expr: _parse_equality(expr)
        for expr in _split_top_level(condition, "and")
        if expr.lower() != "true"
    }
    return Rule(
        tuple(filter(None, conjuncts.values())),
        tuple(expr for expr, equality in conjuncts.items() if not equality),
    )


def _parse_equality(condition: str) -> tuple[str, str] | None:
    """Return the `l` and `r` operands if the condition is a single equality between the two sides, otherwise None."""
    operators = list(
        _LOW_PRECEDENCE_OPERATOR_RE.finditer(
            re.sub(
                _CASE_PATTERN, _mask_match, _mask_sql(condition), flags=re.I | re.DOTALL
            )
        )
    )
    if len(operators) != 1 or operators[0].group() not in ("=", "==", "<=>"):
        return None
    operands = (
        condition[: operators[0].start()].strip(),
        condition[operators[0].end() :].strip(),
    )
    # Nulls compare equal inside arrays, so wrapping the operands gives null-safe equality.
    by_side = {
        "".join(_referenced_sides(expr)): (
            f"array({expr})" if operators[0].group() == "<=>" else expr
        )
        for expr in operands
    }
    return (by_side["l"], by_side["r"]) if set(by_side) == {"l", "r"} else None


def _parse_band(condition: str) -> NumericBand | None:
    """Parse a constant bound on the absolute difference between the two sides, or return None."""
    match = _ABS_BOUND_RE.fullmatch(_mask_sql(condition))
    argument = condition[slice(*match.span(1))] if match else ""
    masked = re.sub(
        rf"{_CASE_PATTERN}|\de-\d",
        _mask_match,
        _mask_sql(argument),
        flags=re.IGNORECASE | re.DOTALL,
    )
    difference = _DIFFERENCE_RE.fullmatch(masked)
    if not difference or _LOW_PRECEDENCE_OPERATOR_RE.search(masked):
        return None
    by_side = {
        "".join(_referenced_sides(expr)): expr.strip()
        for expr in (argument[slice(*difference.span(n))] for n in (1, 2))
    }
    return (
        NumericBand(by_side["l"], by_side["r"], Fraction(match.group(2)))
        if set(by_side) == {"l", "r"}
        else None
    )


def _parse_edit_bound(condition: str) -> EditDistanceBound | None:
    """Parse a Levenshtein bound of at most `MAX_EDITS` between the two sides, or return None."""
    match = _LEVENSHTEIN_BOUND_RE.fullmatch(_mask_sql(condition))
    arguments = condition[slice(*match.span(1))] if match else ""
    if _mask_sql(arguments).count(",") != 1:
        return None
    comma = _mask_sql(arguments).index(",")
    max_edits = int(match.group(3)) - (match.group(2) == "<")
    by_side = {
        "".join(_referenced_sides(expr)): expr.strip()
        for expr in (arguments[:comma], arguments[comma + 1 :])
    }
    is_indexable = set(by_side) == {"l", "r"} and 0 <= max_edits <= MAX_EDITS
    return (
        EditDistanceBound(by_side["l"], by_side["r"], max_edits)
        if is_indexable
        else None
    )


def _split_top_level(sql: str, operator: str) -> list[str]:
    """Split `sql` on a top-level AND or OR operator. Expressions that cannot be split safely are left intact."""
    sql = sql.strip()
    masked = _mask_sql(sql).lower()
    if re.fullmatch(r"\(_*\)", masked):
        return _split_top_level(sql[1:-1], operator)
    masked = re.sub(
        rf"{_CASE_PATTERN}|\bbetween\b.*?\band\b", _mask_match, masked, flags=re.DOTALL
    )
    match = re.search(rf"\b{operator}\b", masked)
    if not match or (operator == "and" and re.search(r"\bor\b", masked)):
        return [sql]
    return _split_top_level(sql[: match.start()], operator) + _split_top_level(
        sql[match.end() :], operator
    )


def _mask_sql(sql: str) -> str:
    """Mask field references, quoted text and the contents of parentheses and brackets with underscores."""
    masked, depth = [], 0
    for character in re.sub(
        f"{_STRING_LITERAL_PATTERN}|{_FIELD_RE.pattern}|{_QUOTED_NAME_PATTERN}",
        _mask_match,
        sql,
        flags=re.IGNORECASE,
    ):
        depth -= character in ")]"
        masked.append("_" if depth else character)
        depth += character in "(["
    return "".join(masked)


def _mask_match(found: re.Match) -> str:
    return "_" * len(found.group())


def _referenced_fields(sql: str) -> list[tuple[str, str]]:
    """Return the side and column name of each field referenced in `sql`, ignoring string literals."""
    matches = re.findall(
        f"{_FIELD_RE.pattern}|{_STRING_LITERAL_PATTERN}", sql, re.IGNORECASE
    )
    return [(side.lower(), _unquote_identifier(name)) for side, name in matches if side]


def _unquote_identifier(name: str) -> str:
    return name[1:-1].replace("``", "`") if name.startswith("`") else name


def _referenced_sides(sql: str) -> set[str]:
    return {side for side, _ in _referenced_fields(sql)}


def _strip_side_prefix(sql: str) -> str:
    return _FIELD_RE.sub(lambda match: quoted(_unquote_identifier(match.group(2))), sql)
