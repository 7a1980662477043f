"""Revenue by patient, doctor and month. Revenue is the amount billed, regardless of payment or appointment status."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, expr, lit, lower, percentile_approx

from ambula.defaults import REPORT_YEAR
from ambula.functions.measures import money_or_zero, money_sum
from ambula.functions.times import month_label, month_start
from ambula.operators.ordered import OrderAxis, with_running_aggregates
from ambula.operators.skew import GLOBAL_KEY
from ambula.sources.snapshot import Source, Tables, read_date_range, open_tables

# Rank totals in buckets of 2**18 cents. Even 100 trillion in revenue yields fewer than 300,000 non-empty buckets.
_TOTAL_DESC_AXIS = OrderAxis("cents", block_bits=(18,), has_ties=True, descending=True)


def aggregate_bills_per_appointment(bills: DataFrame) -> DataFrame:
    """Pre-aggregate bills to a total (``billed``) and count (``invoices``) per appointment to avoid join fan-out."""
    return bills.groupBy("appt_id").agg(
        F.sum("amount").alias("billed"), count("*").alias("invoices")
    )


def billed_totals(
    appointments: DataFrame, bills: DataFrame, group_key: str
) -> DataFrame:
    """Return ``total_billed`` and ``invoices_count`` for billed appointments, grouped by their ``group_key`` column."""
    return (
        appointments.join(aggregate_bills_per_appointment(bills), "appt_id")
        .groupBy(group_key)
        .agg(
            money_sum("billed").alias("total_billed"),
            F.sum("invoices").alias("invoices_count"),
        )
    )


def _billing_per_person(tables: Tables, person_table: str, id_column: str) -> DataFrame:
    totals = billed_totals(tables["appointment"], tables["billing"], id_column)
    return (
        tables[person_table]
        .join(totals, id_column, "left")
        .select(
            id_column,
            "full_name",
            money_or_zero("total_billed").alias("total_billed"),
            expr("coalesce(invoices_count, 0) AS invoices_count"),
        )
    )


def billing_per_patient(spark: SparkSession, source: Source) -> DataFrame:
    """Return the billed total and invoice count per patient, including patients with no bills."""
    return _billing_per_person(open_tables(spark, source), "patient", "patient_id")


def billing_per_doctor(spark: SparkSession, source: Source) -> DataFrame:
    """Return the billed total and invoice count per doctor, including doctors with no bills."""
    return _billing_per_person(open_tables(spark, source), "doctor", "doctor_id")


def top_patients(spark: SparkSession, source: Source, limit: int = 10) -> DataFrame:
    """Return the top ``limit`` patients by billed total, breaking ties by lowest id."""
    return (
        billing_per_patient(spark, source)
        .orderBy(desc("total_billed"), "patient_id")
        .limit(limit)
    )


def top_doctors(spark: SparkSession, source: Source, limit: int = 5) -> DataFrame:
    """Return the top ``limit`` doctors by billed total, breaking ties by lowest id."""
    return (
        billing_per_doctor(spark, source)
        .orderBy(desc("total_billed"), "doctor_id")
        .limit(limit)
    )


def doctor_revenue_rank(spark: SparkSession, source: Source) -> DataFrame:
    """Rank all doctors by revenue. Ties share a rank and leave a gap, as in SQL ``RANK``.

    The rank is a running count of doctors over the distinct totals; ``rank()`` would sort all doctors in one task.
    """
    doctors = billing_per_doctor(spark, source).withColumn(
        "cents", expr("CAST(total_billed * 100 AS bigint)")
    )
    return with_running_aggregates(
        doctors, GLOBAL_KEY, _TOTAL_DESC_AXIS, ahead=(F.sum, lit(1))
    ).selectExpr(
        "doctor_id",
        "full_name",
        "total_billed",
        "CAST(coalesce(ahead, 0) + 1 AS int) AS billing_rank",
    )


def _revenue_per_month(bills: DataFrame) -> DataFrame:
    return (
        bills.groupBy(month_start("billing_date").alias("month"))
        .agg(
            count("*").alias("invoices_count"),
            money_sum("amount").alias("total_revenue"),
        )
        .withColumn("month", month_label("month"))
    )


def monthly_revenue(
    spark: SparkSession, source: Source, year: int = REPORT_YEAR
) -> DataFrame:
    """Return the invoice count and revenue for each month of ``year`` that has bills, earliest first."""
    bills = read_date_range(
        open_tables(spark, source), "billing", date(year, 1, 1), date(year, 12, 31)
    )
    return _revenue_per_month(bills).orderBy("month")


def recent_monthly_revenue(
    spark: SparkSession, source: Source, months: int = 12
) -> DataFrame:
    """Return the invoice count and revenue for the most recent months that have bills, newest first."""
    return (
        _revenue_per_month(open_tables(spark, source)["billing"])
        .orderBy(desc("month"))
        .limit(months)
    )


def approx_bill_percentiles(
    spark: SparkSession, source: Source, accuracy: int = 1000
) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of bill amounts by month and payment method.

    Each estimate is an actual bill amount with a relative rank error of at most ``1 / accuracy``. Mergeable quantile
    sketches are shuffled instead of individual bills.
    """
    bills = open_tables(spark, source)["billing"]
    return (
        bills.groupBy(
            month_start("billing_date").alias("month"),
            lower("payment_method").alias("payment_method"),
        )
        .agg(
            count("*").alias("invoices_count"),
            percentile_approx("amount", [0.5, 0.9, 0.99], accuracy).alias("amounts"),
        )
        .withColumn("month", month_label("month"))
        .selectExpr(
            "month",
            "payment_method",
            "invoices_count",
            "amounts[0] AS p50",
            "amounts[1] AS p90",
            "amounts[2] AS p99",
        )
    )
