"""Spark SQL temp views for tables and reports, and the threshold reports that query them."""

from __future__ import annotations

from collections.abc import Iterable
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from ambula.operators.joins import union_all
from ambula.plans.reports.doctors import mean_visit_lengths
from ambula.plans.reports.lab_tests import lab_tests_by_status
from ambula.plans.reports.medications import medication_use
from ambula.plans.reports.people import patients_per_plan
from ambula.plans.reports.revenue import billing_per_doctor, billing_per_patient
from ambula.plans.reports.rooms import room_use
from ambula.sources.layout import extract_side_tables
from ambula.sources.snapshot import Source, Tables, open_tables, with_month

VIEWS = {
    "vw_billing_per_patient": billing_per_patient,
    "vw_billing_per_doctor": billing_per_doctor,
    "vw_avg_appt_duration_per_doctor": mean_visit_lengths,
    "vw_prescriptions_per_medication": medication_use,
    "vw_patients_per_plan": patients_per_plan,
    "vw_lab_tests_by_status": lab_tests_by_status,
    "vw_room_utilization": room_use,
}


def _create_temp_views(
    spark: SparkSession, tables: Tables, view_names: Iterable[str]
) -> None:
    for view_name in view_names:
        VIEWS[view_name](spark, tables).createOrReplaceTempView(view_name)


def register_views(spark: SparkSession, source: Source) -> None:
    """Register all tables, including embedded ones, and the seven reporting views as temp views.

    Tables partitioned by month also expose the ``month`` partition column (``yyyy-MM``) for filtering.
    """
    tables = open_tables(spark, source)
    for name, df in (
        {name: with_month(tables, name) for name in tables}
        | extract_side_tables(tables)
    ).items():
        df.createOrReplaceTempView(name)
    _create_temp_views(spark, tables, VIEWS)


def run_sql(spark: SparkSession, source: Source, query: str) -> DataFrame:
    """Run a Spark SQL query against the tables and reporting views."""
    register_views(spark, source)
    return spark.sql(query)


def _filter_above_thresholds(
    spark: SparkSession,
    source: Source | None,
    view_name: str,
    **thresholds: int | Decimal,
) -> DataFrame:
    """Return view rows that exceed all thresholds. If ``source`` is ``None``, the view must already be registered."""
    if source is not None:
        _create_temp_views(spark, open_tables(spark, source), [view_name])
    condition = " AND ".join(f"{column} > :{column}" for column in thresholds)
    return spark.sql(f"SELECT * FROM {view_name} WHERE {condition}", thresholds)


def patients_billed_over(
    spark: SparkSession, source: Source | None, amount: Decimal = Decimal(300)
) -> DataFrame:
    """Return patients whose billed total exceeds ``amount``."""
    return _filter_above_thresholds(
        spark, source, "vw_billing_per_patient", total_billed=amount
    )


def doctors_with_long_visits(
    spark: SparkSession, source: Source | None, minutes: int = 20
) -> DataFrame:
    """Return doctors whose average appointment duration exceeds ``minutes``."""
    return _filter_above_thresholds(
        spark, source, "vw_avg_appt_duration_per_doctor", avg_duration_min=minutes
    )


def medications_prescribed_over(
    spark: SparkSession, source: Source | None, times: int = 2
) -> DataFrame:
    """Return medications whose prescription count exceeds ``times``."""
    return _filter_above_thresholds(
        spark, source, "vw_prescriptions_per_medication", prescriptions_count=times
    )


def high_volume_doctors(
    spark: SparkSession,
    source: Source | None,
    invoices: int = 3,
    amount: Decimal = Decimal(500),
) -> DataFrame:
    """Return doctors whose invoice count exceeds ``invoices`` and whose billed total exceeds ``amount``."""
    doctors = _filter_above_thresholds(
        spark,
        source,
        "vw_billing_per_doctor",
        invoices_count=invoices,
        total_billed=amount,
    )
    return doctors.select("doctor_id", "full_name", "invoices_count", "total_billed")


def sql_view_reports(spark: SparkSession, source: Source) -> DataFrame:
    """Register the tables and views, and return the union of the four threshold reports."""
    register_views(spark, source)
    report_specs = (
        (patients_billed_over, "patient_id", "full_name", "total_billed"),
        (doctors_with_long_visits, "doctor_id", "full_name", "avg_duration_min"),
        (medications_prescribed_over, "med_id", "med_name", "prescriptions_count"),
        (high_volume_doctors, "doctor_id", "full_name", "total_billed"),
    )
    return union_all(
        report_fn(spark, None).selectExpr(
            f"'{report_fn.__name__}' AS report",
            f"{id_column} AS entity_id",
            f"{name_column} AS name",
            f"CAST({measure_column} AS decimal(24,4)) AS measure",
        )
        for report_fn, id_column, name_column, measure_column in report_specs
    )
