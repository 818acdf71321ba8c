"""Helpers for referencing columns with user-supplied names, which may contain dots, spaces or backticks."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote `name` as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def sql_string_literal(text: str) -> str:
    """Escape and quote `text` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def column(name: str) -> Column:
    """Reference a column by its literal name."""
    return F.expr(quoted(name))


def left(name: str) -> Column:
    """Return a field of a pair's left record. Pairs store their records in the struct columns `l` and `r`."""
    return F.expr(f"l.{quoted(name)}")


def right(name: str) -> Column:
    """Return a field of a pair's right record."""
    return F.expr(f"r.{quoted(name)}")


def pair_columns(name: str, alias: str | None = None) -> list[Column]:
    """Return a field from both records of a pair, as columns suffixed `_l` and `_r`."""
    return [
        left(name).alias(f"{alias or name}_l"),
        right(name).alias(f"{alias or name}_r"),
    ]


def prevent_pushdown(expr: Column) -> Column:
    """Wrap an expensive expression to prevent predicate pushdown of filters on it.

    Catalyst would otherwise push the expression into the upstream join and evaluate it before the cheap conditions.
    """
    return F.explode(F.array(expr))
