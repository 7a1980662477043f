"""Sums, means and rates in exact decimal arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, try_divide

TOTAL_TYPE = "decimal(20,2)"


def money_or_zero(amount: Column | str) -> Column:
    """Cast an amount to ``TOTAL_TYPE``, replacing null with 0."""
    return coalesce(amount, lit(0)).cast(TOTAL_TYPE)


def money_sum(amount: Column | str) -> Column:
    """Sum amounts, returning 0 for empty input."""
    return money_or_zero(F.sum(amount))


def _safe_divide(numerator: Column, denominator: Column) -> Column:
    return try_divide(
        numerator.cast("decimal(20,0)"), denominator.cast("decimal(20,0)")
    )


def mean_minutes(minutes: Column | str) -> Column:
    """Average whole minutes to four decimals, rounding half away from zero. Avoids ``avg``, which uses a double."""
    return _safe_divide(F.sum(minutes), count(minutes)).cast("decimal(14,4)")


def percentage(count_col: str, total_col: str) -> Column:
    """Return a count as a percentage of a total, rounded half up to one decimal, or null if the total is 0."""
    return _safe_divide(col(count_col) * 100, col(total_col)).cast("decimal(4,1)")
