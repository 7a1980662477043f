"""Wall-clock date and time expressions. They avoid zoned timestamps, so the session time zone has no effect."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import col, date_format, expr, lit, trunc


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Convert a datetime to a ``timestamp_ntz`` literal."""
    return lit(timestamp.replace(tzinfo=None).isoformat()).cast("timestamp_ntz")


def day_of(column: str) -> Column:
    """Return the date part of a timestamp."""
    return col(column).cast("date")


def within_days(column: str, start: date, end: date) -> Column:
    """Check whether a date or timestamp is within an inclusive date range. Supports predicate pushdown."""
    return day_of(column).between(
        lit(start.isoformat()).cast("date"), lit(end.isoformat()).cast("date")
    )


def month_start(column: str) -> Column:
    """Return the first day of the month, which is a cheaper grouping key than the formatted label."""
    return trunc(day_of(column), "month")


def month_label(column: str) -> Column:
    """Format the month as ``yyyy-MM``."""
    return date_format(day_of(column), "yyyy-MM")


def hour_start(column: str) -> Column:
    """Truncate a timestamp to the hour. ``date_trunc`` would shift times that fall in a daylight saving gap."""
    return expr(
        f"CAST(CAST({column} AS date) AS timestamp_ntz) + make_dt_interval(0, hour({column}))"
    )


def to_epoch_micros(column: str) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch."""
    return expr(f"({column} - TIMESTAMP_NTZ '1970-01-01') DIV INTERVAL 1 MICROSECOND")


def from_epoch_micros(column: str) -> Column:
    """Convert epoch microseconds to a timestamp. Inverse of :func:`to_epoch_micros`."""
    return expr(f"TIMESTAMP_NTZ '1970-01-01' + INTERVAL 1 MICROSECOND * {column}")


def visit_minutes() -> Column:
    """Return the appointment duration in whole minutes, truncated toward zero, or null if it has no end time."""
    return expr("(ends_at - starts_at) DIV INTERVAL 1 MINUTE")
