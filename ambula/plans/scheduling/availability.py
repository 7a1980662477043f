"""Doctor availability for new bookings."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, struct

from ambula.defaults import AS_OF
from ambula.functions.times import visit_minutes, timestamp_ntz_literal
from ambula.operators.intervals import gaps, with_bounds, with_times
from ambula.operators.joins import anti_join, lookup_join
from ambula.operators.skew import detect_key_skew
from ambula.plans.scheduling.policies import DEFAULT_POLICY, policy_named
from ambula.sources.snapshot import Source, open_tables


def _closed_intervals(
    as_of: datetime, days: int, opens: int, closes: int
) -> list[tuple[datetime, datetime]]:
    """Return the intervals that fall before ``as_of`` or outside opening hours, over ``days`` calendar days."""
    midnight = datetime(as_of.year, as_of.month, as_of.day)
    dates = (midnight + timedelta(day) for day in range(days + 1))
    off_hours = [
        (date + timedelta(hours=closes - 24), date + timedelta(hours=opens))
        for date in dates
    ]
    return [(midnight, as_of), *off_hours]


def free_slots(
    spark: SparkSession,
    source: Source,
    as_of: datetime = AS_OF,
    days: int = 7,
    opens: int = 8,
    closes: int = 18,
    minutes: int = 15,
    policy: str = DEFAULT_POLICY,
) -> DataFrame:
    """Return each doctor's free slots of at least ``minutes``, to offer when a booking is rejected.

    Slots fall between the hours ``opens`` and ``closes``, over ``days`` calendar days starting at ``as_of``, and are
    bookable under ``policy``. A cancelled appointment therefore still blocks its slot, and one that ends before it
    starts splits a slot at its end time. Except under ``strict``, an open-ended one blocks all of its doctor's slots.
    """
    if not 0 <= opens < closes <= 24:
        raise ValueError(
            f"opening hours must lie within one day, not from {opens} to {closes}"
        )
    tables = open_tables(spark, source)
    closed_hours = _closed_intervals(as_of, days, opens, closes)
    periods = (
        struct(
            timestamp_ntz_literal(start).alias("starts_at"),
            timestamp_ntz_literal(end).alias("ends_at"),
        )
        for start, end in closed_hours
    )
    doctors = tables["doctor"].select("doctor_id")
    if policy_named(policy).open_ends_block:
        doctors = anti_join(
            doctors, tables["appointment"].filter("ends_at IS NULL"), "doctor_id"
        )
    closed = doctors.select("doctor_id", inline(array(*periods)))
    booked = (
        tables["appointment"]
        .selectExpr("doctor_id", "least(starts_at, ends_at) AS starts_at", "ends_at")
        .filter(
            (col("starts_at") < timestamp_ntz_literal(closed_hours[-1][0]))
            & (col("ends_at") > timestamp_ntz_literal(as_of))
        )
    )
    unavailable = lookup_join(
        booked, doctors, "doctor_id", how="left_semi"
    ).unionByName(closed)
    return (
        with_times(gaps(with_bounds(unavailable), detect_key_skew(booked, "doctor_id")))
        .select(
            "doctor_id", "starts_at", "ends_at", visit_minutes().alias("free_minutes")
        )
        .filter(col("free_minutes") >= minutes)
    )
