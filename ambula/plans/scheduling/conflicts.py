"""Double bookings of doctors and rooms. Status is ignored: a cancelled appointment still blocks its slot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ambula.functions.text import normalize_name
from ambula.functions.times import from_epoch_micros
from ambula.operators.intervals import (
    count_enclosures,
    count_overlaps,
    overlapping_pairs,
    summarize_chains,
    with_bounds,
    with_times,
)
from ambula.operators.joins import lookup_join
from ambula.operators.skew import detect_key_skew
from ambula.sources.snapshot import Source, Tables, open_tables


def _appointment_intervals(tables: Tables, condition: str) -> DataFrame:
    """Return the appointments matching ``condition`` as intervals."""
    return with_bounds(tables["appointment"].filter(condition)).select(
        "appt_id", "doctor_id", "lo", "hi"
    )


def overlapping_appointments(spark: SparkSession, source: Source) -> DataFrame:
    """Return every appointment pair that double-books a doctor, sorted by doctor name and the first one's start.

    Open-ended appointments are excluded. Cost scales with the number of pairs, which can be very large for a doctor
    with many concurrent appointments; :func:`double_booked_appointments` and
    :func:`appointment_conflict_groups` report the same conflicts in at most one row per appointment.
    """
    tables = open_tables(spark, source)
    doctors = tables["doctor"].select(
        "doctor_id", "full_name", normalize_name("full_name").alias("name")
    )
    time_columns = {
        "start1": "one.lo",
        "end1": "one.hi",
        "start2": "other.lo",
        "end2": "other.hi",
    }
    return (
        overlapping_pairs(
            _appointment_intervals(tables, "ends_at IS NOT NULL"),
            "doctor_id",
            "appt_id",
        )
        .join(doctors, "doctor_id")
        .withColumns(
            {name: from_epoch_micros(bound) for name, bound in time_columns.items()}
        )
        .selectExpr(
            "one.appt_id AS appt1",
            "other.appt_id AS appt2",
            "doctor_id",
            "full_name",
            *time_columns,
            "name",
        )
        # A global sort reads its input twice. Shuffle first so the pairs are computed only once.
        .hint("rebalance", "appt1", "appt2")
        .orderBy("name", "start1", "appt1", "appt2")
        .drop("name")
    )


def double_booked_appointments(spark: SparkSession, source: Source) -> DataFrame:
    """Return each appointment that appears in :func:`overlapping_appointments`, with its overlap count."""
    tables = open_tables(spark, source)
    intervals = _appointment_intervals(tables, "ends_at IS NOT NULL")
    counts = count_overlaps(
        intervals.filter("lo <= hi"), detect_key_skew(intervals, "doctor_id")
    ).filter("overlap_count > 0")
    totals = (
        counts.unionByName(count_enclosures(intervals, "doctor_id"))
        .groupBy(*intervals.columns)
        .agg(F.sum("overlap_count").alias("overlap_count"))
    )
    matched_totals = lookup_join(totals, tables["doctor"], "doctor_id", how="left_semi")
    return with_times(matched_totals).select(
        "doctor_id", "appt_id", "starts_at", "ends_at", "overlap_count"
    )


def appointment_conflict_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Group each doctor's transitively overlapping appointments, which must be rescheduled together.

    ``group_id`` is the group's lowest appointment id. ``peak_concurrent`` is its maximum concurrency.
    """
    intervals = _appointment_intervals(
        open_tables(spark, source), "starts_at < ends_at"
    )
    groups = summarize_chains(
        intervals, detect_key_skew(intervals, "doctor_id"), "appt_id"
    ).filter("size > 1")
    return with_times(groups).selectExpr(
        "lowest_id AS group_id",
        "doctor_id",
        "size AS appointments_count",
        "starts_at",
        "ends_at",
        "peak AS peak_concurrent",
    )


def room_double_bookings(spark: SparkSession, source: Source) -> DataFrame:
    """Return the appointments that overlap others in the same room, with their overlap counts.

    Room assignment does not check for conflicts. Overlaps are counted without generating pairs, so thousands of
    concurrent visits cost no more in one room than in separate rooms. Duplicate room assignments count once.
    """
    tables = open_tables(spark, source)
    assignments = tables["appointment_room"]
    intervals = assignments.join(
        _appointment_intervals(tables, "starts_at < ends_at").drop("doctor_id"),
        "appt_id",
    )
    counts = detect_key_skew(assignments, "room_id").apart(
        intervals, lambda df, skew: count_overlaps(df.distinct(), skew)
    )
    conflicts = counts.filter("overlap_count > 0")
    return with_times(conflicts).selectExpr(
        "room_id", "appt_id", "starts_at", "ends_at", "overlap_count AS clash_count"
    )
