"""Exact integer arithmetic and null-safe predicates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(value: Column | str) -> Column:
    """Convert a column name or SQL expression to a Column; return a Column unchanged."""
    return F.expr(value) if isinstance(value, str) else value


def int_div(dividend: Column | str, divisor: Column | int) -> Column:
    """Divide and truncate towards zero, without converting to floating point."""
    return F.call_function("div", as_column(dividend), F.lit(divisor))


def floor_to(value: Column | str, step: int) -> Column:
    """Round the integer ``value`` down to a multiple of ``step``."""
    return as_column(value) - F.pmod(as_column(value), F.lit(step))


def is_finite(value: Column | str) -> Column:
    """Return whether ``value`` is neither NaN nor infinite; null for null input."""
    return F.abs(as_column(value)) < float("inf")


def is_true(condition: Column | str) -> Column:
    """Coalesce a null condition to false, so that it is safe to negate."""
    return F.coalesce(as_column(condition), F.lit(False))
