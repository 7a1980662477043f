"""Appointment lists, calendars and worklists."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from ambula.defaults import AS_OF
from ambula.functions.times import timestamp_ntz_literal
from ambula.operators.joins import anti_join
from ambula.sources.snapshot import Source, Tables, read_date_range, open_tables


def with_patient_and_doctor_names(appointments: DataFrame, tables: Tables) -> DataFrame:
    """Add ``patient_name`` and ``doctor_name``, dropping appointments with an unmatched patient or doctor.

    Both joins are structured so that AQE can split the skewed keys (the walk-in patient and the duty doctor).
    """
    patients = tables["patient"].selectExpr("patient_id", "full_name AS patient_name")
    doctors = tables["doctor"].selectExpr("doctor_id", "full_name AS doctor_name")
    return appointments.join(doctors, "doctor_id").join(patients, "patient_id")


def sort_newest_first(appointments: DataFrame) -> DataFrame:
    """Sort by start time descending. The id tiebreaker also lets Spark spread a skewed start time across tasks."""
    return appointments.orderBy(desc("starts_at"), "appt_id")


def appointment_list(spark: SparkSession, source: Source) -> DataFrame:
    """Return all appointments with patient and doctor names, newest first."""
    tables = open_tables(spark, source)
    enriched = with_patient_and_doctor_names(tables["appointment"], tables)
    return sort_newest_first(
        enriched.select(
            "appt_id",
            "patient_name",
            "doctor_name",
            "starts_at",
            "ends_at",
            "status",
            "reason",
        )
    )


def upcoming_appointments(
    spark: SparkSession, source: Source, as_of: datetime = AS_OF, days: int = 7
) -> DataFrame:
    """Return appointments of any status that start in ``[as_of, as_of + days)``, earliest first."""
    tables = open_tables(spark, source)
    end_ts = as_of + timedelta(days)
    upcoming = read_date_range(
        tables, "appointment", as_of.date(), end_ts.date()
    ).filter(
        (col("starts_at") >= timestamp_ntz_literal(as_of))
        & (col("starts_at") < timestamp_ntz_literal(end_ts))
    )
    return (
        with_patient_and_doctor_names(upcoming, tables)
        .selectExpr(
            "appt_id",
            "patient_name AS patient",
            "doctor_name AS doctor",
            "starts_at",
            "ends_at",
            "status",
        )
        .orderBy("starts_at", "appt_id")
    )


def upcoming_calendar(
    spark: SparkSession,
    source: Source,
    as_of: datetime = AS_OF,
    days: int = 7,
    limit: int = 20,
) -> DataFrame:
    """Return the first ``limit`` appointments for the dashboard calendar.

    Covers the ``as_of`` date from midnight and the following ``days`` days.
    """
    tables = open_tables(spark, source)
    upcoming = read_date_range(
        tables, "appointment", as_of.date(), as_of.date() + timedelta(days)
    )
    return (
        with_patient_and_doctor_names(upcoming, tables)
        .select(
            "appt_id", "starts_at", "patient_name", "doctor_name", "reason", "status"
        )
        .orderBy("starts_at", "appt_id")
        .limit(limit)
    )


def _build_worklist(tables: Tables, child_table: str) -> DataFrame:
    unmatched = anti_join(tables["appointment"], tables[child_table], "appt_id")
    return sort_newest_first(
        with_patient_and_doctor_names(unmatched, tables).select(
            "appt_id", "patient_name", "doctor_name", "starts_at"
        )
    )


def unbilled_appointments(spark: SparkSession, source: Source) -> DataFrame:
    """Return appointments with no bill, including cancelled ones, newest first."""
    return _build_worklist(open_tables(spark, source), "billing")


def appointments_without_prescription(spark: SparkSession, source: Source) -> DataFrame:
    """Return appointments with no prescription, newest first."""
    return _build_worklist(open_tables(spark, source), "prescription")


def appointments_without_room(spark: SparkSession, source: Source) -> DataFrame:
    """Return appointments with no room assignment, newest first."""
    return _build_worklist(open_tables(spark, source), "appointment_room")
