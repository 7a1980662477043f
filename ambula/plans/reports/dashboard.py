"""Dashboard KPIs and table row counts."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, lit

from ambula.defaults import AS_OF
from ambula.functions.measures import percentage
from ambula.functions.text import has_status
from ambula.functions.times import within_days
from ambula.operators.joins import union_all
from ambula.plans.reports.rooms import available_rooms
from ambula.sources.snapshot import Source, open_tables

MAIN_TABLES = ("insurance_plan", "patient", "doctor", "appointment", "billing")


def _count_rows(df: DataFrame, alias: str) -> DataFrame:
    return df.agg(count("*").alias(alias))


def table_row_counts(
    spark: SparkSession, source: Source, names: Sequence[str] = MAIN_TABLES
) -> DataFrame:
    """Return the row count of each table in ``names``, for load reconciliation."""
    tables = open_tables(spark, source)
    return union_all(
        _count_rows(tables[name], "cnt").select(lit(name).alias("table_name"), "cnt")
        for name in names
    )


def completion_rate(spark: SparkSession, source: Source) -> DataFrame:
    """Return the percentage of completed appointments in one row. The rate is null if there are no appointments."""
    return (
        open_tables(spark, source)["appointment"]
        .agg(
            count("*").alias("total"),
            count_if(has_status("status", "completed")).alias("completed"),
        )
        .select(percentage("completed", "total").alias("completion_rate"))
    )


def dashboard_kpis(
    spark: SparkSession, source: Source, as_of: datetime = AS_OF
) -> DataFrame:
    """Return one row with ten counts and the completion rate for the ``as_of`` date, computed from one snapshot."""
    tables = open_tables(spark, source)
    metrics = union_all(
        [
            _count_rows(tables["patient"], "total_patients"),
            tables["appointment"].agg(
                count("*").alias("total_appointments"),
                count_if(within_days("starts_at", as_of.date(), as_of.date())).alias(
                    "today_appointments"
                ),
                count_if(has_status("status", "scheduled")).alias("scheduled_count"),
                count_if(has_status("status", "completed")).alias("completed_count"),
            ),
            _count_rows(available_rooms(spark, tables, as_of), "available_rooms"),
            _count_rows(tables["medication"], "total_medications"),
            _count_rows(tables["doctor"], "total_doctors"),
            _count_rows(tables["care_room"], "total_rooms"),
            _count_rows(
                tables["billing"].filter(has_status("payment_status", "unpaid")),
                "unpaid_bills",
            ),
        ]
    )
    return metrics.agg(
        *(F.max(name).alias(name) for name in metrics.columns)
    ).withColumn("completion_rate", percentage("completed_count", "total_appointments"))
