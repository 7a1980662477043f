"""Run the routine data quality checks as a single job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ambula.operators.joins import union_all
from ambula.plans.quality.constraints import find_orphans
from ambula.plans.reports.doctors import idle_doctors
from ambula.plans.reports.lab_tests import build_pending_results_worklist
from ambula.plans.reports.people import uninsured_patients
from ambula.plans.scheduling.conflicts import double_booked_appointments
from ambula.schema import TABLES
from ambula.scratch import workspace
from ambula.sources.snapshot import Source, Tables, open_tables
from ambula.sources.store import save

# Each row counts as one finding, except for overlaps: both appointments in a pair report it, so the total is halved.
_FINDING_COUNT_EXPRS = {
    "overlapping_appointments": "coalesce(sum(overlap_count), 0) DIV 2"
}


def _find_violations(spark: SparkSession, tables: Tables) -> dict[str, DataFrame]:
    appointment = TABLES["appointment"]
    return {
        "missing_patient": find_orphans(
            tables, "appointment", appointment.field("patient_id")
        ),
        "missing_doctor": find_orphans(
            tables, "appointment", appointment.field("doctor_id")
        ),
        "duplicate_patients": tables["patient"]
        .groupBy("patient_id", "full_name")
        .count()
        .filter("count > 1"),
        "uninsured_patients": uninsured_patients(spark, tables),
        "idle_doctors": idle_doctors(spark, tables),
        "lab_tests_without_results": build_pending_results_worklist(tables),
        "overlapping_appointments": double_booked_appointments(spark, tables),
    }


def integrity_check_run(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Run all quality checks on one snapshot, save each check's failing rows as a table, and return the counts."""
    with workspace(spark):
        violations_by_check = _find_violations(spark, open_tables(spark, source))
        snapshot = save(spark, output, **violations_by_check)
    return union_all(
        snapshot[name].selectExpr(
            f"'{name}' AS check_name",
            f"{_FINDING_COUNT_EXPRS.get(name, 'count(*)')} AS findings",
        )
        for name in violations_by_check
    )
