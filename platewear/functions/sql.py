"""Helpers for safely embedding identifiers and literals in SQL expressions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import expr


def quote(name: str) -> str:
    """Quote a column name so that dots, spaces and keywords are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def double(value: float | None) -> str:
    """Format a double literal without loss of precision."""
    return (
        "CAST(NULL AS DOUBLE)"
        if value is None
        else f"CAST('{float(value)!r}' AS DOUBLE)"
    )


def text(value: str | None) -> str:
    """Format a string literal as UTF-8 hex to avoid quoting issues and variable substitution."""
    return (
        "CAST(NULL AS STRING)"
        if value is None
        else f"CAST(X'{value.encode().hex()}' AS STRING)"
    )


def array(items: Iterable[str]) -> str:
    """Build an array from the given expressions."""
    return f"array({', '.join(items)})"


def to_select_exprs(expressions: Mapping[str, str]) -> list[str]:
    """Convert ``{name: expression}`` to arguments for ``selectExpr``."""
    return [
        f"{expression} AS {quote(name)}" for name, expression in expressions.items()
    ]


def to_agg_columns(expressions: Mapping[str, str]) -> list[Column]:
    """Convert ``{name: expression}`` to arguments for ``agg``."""
    return [expr(expression) for expression in to_select_exprs(expressions)]


def pushdown_barrier(expressions: Mapping[str, str]) -> str:
    """Select expensive expressions while blocking predicate pushdown on their results.

    Catalyst pushes a filter below a projection by inlining the projected expressions, which would
    parse each document several times. It cannot push the filter below this single-row generator.
    """
    return f"inline(array(struct({', '.join(to_select_exprs(expressions))})))"
