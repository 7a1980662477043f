"""Patient and doctor directories, insurance coverage and patient summaries."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from ambula.defaults import AS_OF
from ambula.functions.measures import money_or_zero
from ambula.functions.text import has_status
from ambula.functions.times import timestamp_ntz_literal
from ambula.operators.joins import union_all
from ambula.plans.reports.billing import amount_if_status
from ambula.sources.layout import awaiting_results
from ambula.sources.snapshot import Source, Tables, open_tables

_PERSON_TABLES = ("patient", "doctor")


def people_directory(spark: SparkSession, source: Source) -> DataFrame:
    """Return all patients and doctors with contact details. ``entity`` is the source table of ``person_id``."""
    tables = open_tables(spark, source)
    return union_all(
        tables[entity].selectExpr(
            f"'{entity}' AS entity",
            f"{entity}_id AS person_id",
            "full_name",
            "email",
            "phone",
        )
        for entity in _PERSON_TABLES
    )


def patient_directory(spark: SparkSession, source: Source) -> DataFrame:
    """Return all patients with contact details."""
    return open_tables(spark, source)["patient"].select(
        "patient_id", "full_name", "email", "phone"
    )


def name_index(
    spark: SparkSession, source: Source, entity: str = "doctor"
) -> DataFrame:
    """Return the id and name of every ``doctor`` or every ``patient``, for pick lists."""
    if entity not in _PERSON_TABLES:
        raise ValueError(f"entity must be one of {_PERSON_TABLES}, not {entity!r}")
    return open_tables(spark, source)[entity].select(f"{entity}_id", "full_name")


def uninsured_patients(spark: SparkSession, source: Source) -> DataFrame:
    """Return patients with no insurance plan."""
    return (
        open_tables(spark, source)["patient"]
        .filter("plan_id IS NULL")
        .select("patient_id", "full_name")
    )


def patients_per_plan(spark: SparkSession, source: Source) -> DataFrame:
    """Return the patient count for each insurance plan, including plans with no patients."""
    tables = open_tables(spark, source)
    return (
        tables["insurance_plan"]
        .join(tables["patient"].groupBy("plan_id").count(), "plan_id", "left")
        .selectExpr("plan_id", "provider_name", "coalesce(count, 0) AS patients_count")
    )


def _activity_per_appointment(tables: Tables) -> DataFrame:
    """Aggregate prescriptions, open lab tests and bills per appointment.

    The inputs are unioned and summed in one shuffle to avoid join fan-out.
    """
    activity = union_all(
        [
            tables["prescription"].selectExpr("appt_id", "1 AS prescriptions_count"),
            awaiting_results(tables).selectExpr("appt_id", "1 AS open_lab_tests"),
            tables["billing"].select(
                "appt_id",
                col("amount").alias("total_billed"),
                amount_if_status("unpaid").alias("total_due"),
            ),
        ]
    )
    return activity.groupBy("appt_id").agg(
        *(F.sum(name).alias(name) for name in activity.columns[1:])
    )


def patient_summary(
    spark: SparkSession, source: Source, as_of: datetime = AS_OF
) -> DataFrame:
    """Return one summary row per patient: plan, visits, prescriptions, open lab tests and outstanding balance.

    ``last_visit`` is the latest completed appointment before ``as_of``. ``next_visit`` is the earliest scheduled
    appointment at or after ``as_of``.
    """
    tables = open_tables(spark, source)
    activity = _activity_per_appointment(tables)
    starts_at = col("starts_at")
    is_past = starts_at < timestamp_ntz_literal(as_of)
    per_patient = (
        tables["appointment"]
        .join(activity, "appt_id", "left")
        .groupBy("patient_id")
        .agg(
            count("*").alias("appointments_count"),
            F.max(when(is_past & has_status("status", "completed"), starts_at)).alias(
                "last_visit"
            ),
            F.min(when(~is_past & has_status("status", "scheduled"), starts_at)).alias(
                "next_visit"
            ),
            *(F.sum(name).alias(name) for name in activity.columns[1:]),
        )
    )
    return (
        tables["patient"]
        .join(per_patient, "patient_id", "left")
        .join(tables["insurance_plan"], "plan_id", "left")
        .select("patient_id", "provider_name", *per_patient.columns[1:])
        .fillna(0, ["appointments_count", "prescriptions_count", "open_lab_tests"])
        .withColumns(
            {name: money_or_zero(name) for name in ("total_billed", "total_due")}
        )
    )
