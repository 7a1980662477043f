"""Lab test status reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc_nulls_last, lower

from ambula.plans.reports.appointments import with_patient_and_doctor_names
from ambula.sources.layout import awaiting_results
from ambula.sources.snapshot import Source, Tables, open_tables


def build_pending_results_worklist(tables: Tables) -> DataFrame:
    """Return lab tests that have no result, with patient and doctor names, unsorted."""
    pending_tests = (
        awaiting_results(tables).drop("status").join(tables["appointment"], "appt_id")
    )
    return with_patient_and_doctor_names(pending_tests, tables).selectExpr(
        "test_id",
        "patient_name AS patient",
        "doctor_name AS doctor",
        "test_name",
        "test_date",
    )


def lab_tests_without_results(spark: SparkSession, source: Source) -> DataFrame:
    """Return lab tests that have no result, with patient and doctor names, newest first and null dates last."""
    return build_pending_results_worklist(open_tables(spark, source)).orderBy(
        desc_nulls_last("test_date"), "test_id"
    )


def lab_tests_by_status(spark: SparkSession, source: Source) -> DataFrame:
    """Return the lab test count and date range for each lowercased status."""
    return (
        open_tables(spark, source)["lab_test"]
        .groupBy(lower("status").alias("status"))
        .agg(
            count("*").alias("tests_count"),
            F.min("test_date").alias("earliest_test"),
            F.max("test_date").alias("latest_test"),
        )
    )
