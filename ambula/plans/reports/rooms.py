"""Room schedule, utilization and availability reports."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, desc

from ambula.defaults import AS_OF
from ambula.functions.measures import mean_minutes
from ambula.functions.times import visit_minutes
from ambula.operators.joins import Ids, anti_join, filter_by_ids
from ambula.plans.reports.appointments import with_patient_and_doctor_names
from ambula.sources.snapshot import Source, Tables, read_date_range, open_tables


def _with_room_name(df: DataFrame, tables: Tables) -> DataFrame:
    rooms = tables["care_room"].select("room_id", "room_name")
    return df.join(rooms, "room_id", "left").fillna({"room_name": "Unknown"})


def resolve_room_names(
    spark: SparkSession, source: Source, room_ids: Ids | None = None
) -> DataFrame:
    """Look up names for the given room ids (all assigned rooms by default). Unmatched ids resolve to ``Unknown``."""
    tables = open_tables(spark, source)
    if room_ids is None:
        room_ids = tables["appointment_room"]
    elif not isinstance(room_ids, DataFrame):
        room_ids = spark.createDataFrame(
            [(room_id,) for room_id in room_ids], "room_id bigint"
        )
    return _with_room_name(room_ids.select("room_id").distinct(), tables)


def room_schedule(
    spark: SparkSession, source: Source, room_ids: Ids | None = None
) -> DataFrame:
    """Return appointments for the given rooms (all by default) with patient and doctor names.

    Room assignments are deduplicated. Results are sorted by room, then newest first.
    """
    tables = open_tables(spark, source)
    assignments = (
        filter_by_ids(tables["appointment_room"], "room_id", room_ids)
        .select("appt_id", "room_id")
        .distinct()
    )
    appointments = assignments.join(tables["appointment"], "appt_id")
    return (
        _with_room_name(with_patient_and_doctor_names(appointments, tables), tables)
        .select(
            "room_id",
            "room_name",
            "appt_id",
            "patient_name",
            "doctor_name",
            "starts_at",
            "ends_at",
            "status",
        )
        .orderBy("room_id", desc("starts_at"), "appt_id")
    )


def appointments_with_rooms(
    spark: SparkSession, source: Source, limit: int = 20
) -> DataFrame:
    """Return the earliest appointments with room, patient and doctor names, one row per room assignment."""
    tables = open_tables(spark, source)
    appointments = tables["appointment_room"].join(tables["appointment"], "appt_id")
    return (
        with_patient_and_doctor_names(appointments, tables)
        .join(tables["care_room"], "room_id")
        .select(
            "appt_id",
            "room_id",
            "patient_name",
            "doctor_name",
            "room_name",
            "starts_at",
            "ends_at",
        )
        .orderBy("starts_at", "appt_id", "room_id")
        .limit(limit)
    )


def room_use(spark: SparkSession, source: Source) -> DataFrame:
    """Return the unsorted rows of :func:`room_utilization`."""
    tables = open_tables(spark, source)
    durations = (
        tables["appointment"]
        .filter("ends_at IS NOT NULL")
        .select("appt_id", visit_minutes().alias("minutes"))
    )
    usage = (
        tables["appointment_room"]
        .join(durations, "appt_id", "left")
        .groupBy("room_id")
        .agg(
            count("*").alias("links"), mean_minutes("minutes").alias("avg_duration_min")
        )
    )
    return (
        tables["care_room"]
        .join(usage, "room_id", "left")
        .selectExpr(
            "room_id",
            "room_name",
            "coalesce(links, 0) AS appointments_count",
            "avg_duration_min",
        )
    )


def room_utilization(spark: SparkSession, source: Source) -> DataFrame:
    """Return the appointment count and average duration for each room, highest count first.

    Appointments with no end time are counted but excluded from the average.
    """
    return room_use(spark, source).orderBy(desc("appointments_count"), "room_id")


def room_occupancy(spark: SparkSession, source: Source) -> DataFrame:
    """Return each room's all-time assignment count and occupancy: ``Free`` if zero, otherwise ``In Use``."""
    tables = open_tables(spark, source)
    return (
        tables["care_room"]
        .join(tables["appointment_room"].groupBy("room_id").count(), "room_id", "left")
        .selectExpr(
            "room_id",
            "room_name",
            "room_type",
            "notes",
            "coalesce(count, 0) AS appointments_count",
            "if(count IS NULL, 'Free', 'In Use') AS occupancy",
        )
        .orderBy("room_id")
    )


def available_rooms(
    spark: SparkSession, source: Source, as_of: datetime = AS_OF
) -> DataFrame:
    """Return rooms with no appointment starting on the ``as_of`` date. Cancelled appointments still occupy a room."""
    tables = open_tables(spark, source)
    day_appointments = read_date_range(
        tables, "appointment", as_of.date(), as_of.date()
    )
    occupied = tables["appointment_room"].join(day_appointments, "appt_id", "left_semi")
    return anti_join(tables["care_room"], occupied, "room_id").select(
        "room_id", "room_name"
    )
