"""Scalar column expressions used across the reports and audits."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` as a double; NULL when either is NULL or the divisor is 0.

    Both operands are aggregated exactly first and cast to double only for
    the division, so the quotient is the correctly rounded double of the
    exact values rather than a rounded decimal.
    """
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def relative_change(now: Column, before: Column) -> Column:
    """``(now - before) / before`` as a double fraction (0.25 is +25%); NULL when undefined."""
    return ratio(now - before, before)


def calendar_parts(date: Column) -> dict[str, Column]:
    """Year, quarter, month, day of month and weekday (Sunday = 1 ... Saturday = 7)."""
    return {
        "year": F.year(date),
        "quarter": F.quarter(date),
        "month": F.month(date),
        "day": F.dayofmonth(date),
        "weekday": F.dayofweek(date),
    }


def strip_lower(text: Column) -> Column:
    """Remove leading and trailing Unicode white space, then lower-case (Unicode aware)."""
    return F.lower(F.regexp_replace(text, r"(?U)^\s+|\s+$", ""))
