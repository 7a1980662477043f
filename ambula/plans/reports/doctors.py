"""Doctor workload reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, count, count_distinct, count_if, desc, lit

from ambula.functions.measures import mean_minutes, money_sum, percentage
from ambula.functions.text import has_status
from ambula.functions.times import month_label, month_start, visit_minutes
from ambula.operators.joins import anti_join, lookup_join
from ambula.plans.reports.revenue import aggregate_bills_per_appointment
from ambula.sources.layout import specialties_per_doctor
from ambula.sources.snapshot import Source, open_tables


def mean_visit_lengths(spark: SparkSession, source: Source) -> DataFrame:
    """Return the unsorted rows of :func:`avg_duration_per_doctor`."""
    tables = open_tables(spark, source)
    return (
        tables["appointment"]
        .filter("ends_at IS NOT NULL")
        .groupBy("doctor_id")
        .agg(mean_minutes(visit_minutes()).alias("avg_duration_min"))
        .join(tables["doctor"], "doctor_id")
        .select("doctor_id", "full_name", "avg_duration_min")
    )


def avg_duration_per_doctor(spark: SparkSession, source: Source) -> DataFrame:
    """Return each doctor's average appointment duration in minutes, longest first.

    Doctors are excluded if none of their appointments has an end time.
    """
    return mean_visit_lengths(spark, source).orderBy(
        desc("avg_duration_min"), "doctor_id"
    )


def idle_doctors(spark: SparkSession, source: Source) -> DataFrame:
    """Return doctors with no appointments of any status or date."""
    tables = open_tables(spark, source)
    return anti_join(tables["doctor"], tables["appointment"], "doctor_id").select(
        "doctor_id", "full_name"
    )


def specialty_monthly_report(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate appointments, distinct patients, completion rate and revenue by specialty and month.

    Each specialty also has a subtotal row with month ``all``. An appointment counts in full under each of its
    doctor's specialties, or under null if the doctor has none.
    """
    tables = open_tables(spark, source)
    specialties = specialties_per_doctor(tables).withColumnRenamed(
        "specialty_name", "specialty"
    )
    appointments = (
        tables["appointment"]
        .withColumns(
            {
                "month": month_start("starts_at"),
                "is_completed": has_status("status", "completed"),
            }
        )
        .join(aggregate_bills_per_appointment(tables["billing"]), "appt_id", "left")
    )
    return (
        lookup_join(appointments, specialties, "doctor_id", how="inner")
        .groupingSets([["specialty", "month"], ["specialty"]], "specialty", "month")
        .agg(
            count("*").alias("appointments_count"),
            count_distinct("patient_id").alias("patients_count"),
            count_if("is_completed").alias("completed"),
            money_sum("billed").alias("total_billed"),
        )
        .select(
            "specialty",
            coalesce(month_label("month"), lit("all")).alias("month"),
            "appointments_count",
            "patients_count",
            percentage("completed", "appointments_count").alias("completion_rate"),
            "total_billed",
        )
    )
