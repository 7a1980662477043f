"""CSV export and import of the core tables, for exchange with external systems."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ambula.functions.measures import money_or_zero
from ambula.plans.reports.dashboard import table_row_counts
from ambula.plans.reports.revenue import aggregate_bills_per_appointment
from ambula.sources.files import load_tables, write_tables
from ambula.sources.snapshot import Source, open_snapshot, open_tables
from ambula.sources.store import Store, save

CORE_TABLES = ("patient", "appointment", "billing")


def export_tables(
    spark: SparkSession,
    source: Source,
    output: str,
    names: Sequence[str] = CORE_TABLES,
    file_format: str = "csv",
) -> DataFrame:
    """Export each table to a new directory under ``output`` and return the row counts of the exported files."""
    write_tables(open_tables(spark, source), names, output, file_format)
    return table_row_counts(
        spark, load_tables(spark, output, file_format, names), names
    )


def import_tables(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    names: Sequence[str] = CORE_TABLES,
    file_format: str = "csv",
) -> DataFrame:
    """Commit exported files as typed tables and return their row counts. A malformed record fails the whole import."""
    return table_row_counts(
        spark,
        save(spark, output, **load_tables(spark, source, file_format, names)),
        names,
    )


def csv_table_exchange(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Round-trip patients, appointments and bills through CSV and return a summary of the imported data.

    The result lists every imported patient with their latest appointment start and total billed, for downstream
    reconciliation. Each run writes to a new directory under ``<output>/csv``.
    """
    location = Store(spark, output).location
    export_path = f"{location}/csv/{uuid.uuid4().hex[:12]}"
    export_tables(spark, source, export_path)
    import_tables(spark, export_path, location)
    imported = open_snapshot(spark, location)
    activity = (
        imported["appointment"]
        .join(aggregate_bills_per_appointment(imported["billing"]), "appt_id", "left")
        .groupBy("patient_id")
        .agg(
            F.max("starts_at").alias("last_start"),
            F.sum("billed").alias("total_billed"),
        )
    )
    patients = imported["patient"].join(activity, "patient_id", "left")
    return patients.withColumn("total_billed", money_or_zero("total_billed"))
