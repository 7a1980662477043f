"""Billing reports: ledger, accounts receivable and invoices."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, desc, when

from ambula.defaults import AS_OF
from ambula.functions.measures import money_sum
from ambula.functions.text import has_status
from ambula.functions.times import timestamp_ntz_literal
from ambula.operators.joins import Ids, filter_by_ids
from ambula.plans.reports.appointments import with_patient_and_doctor_names
from ambula.plans.reports.revenue import billed_totals
from ambula.sources.snapshot import Source, Tables, open_tables
from ambula.sources.store import save

_BILL_VALUE_COLUMNS = ("amount", "payment_status", "payment_method", "billing_date")


def amount_if_status(status: str) -> Column:
    """Return the bill amount if its payment status matches ``status``, otherwise null."""
    return when(has_status("payment_status", status), col("amount"))


def _unpaid_bills(tables: Tables) -> DataFrame:
    return tables["billing"].filter(has_status("payment_status", "unpaid"))


def billing_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Return total, paid and unpaid amounts in one row. Bills with any other status count only toward the total."""
    return open_tables(spark, source)["billing"].agg(
        money_sum("amount").alias("total"),
        money_sum(amount_if_status("paid")).alias("paid"),
        money_sum(amount_if_status("unpaid")).alias("unpaid"),
    )


def _amounts_due(tables: Tables) -> DataFrame:
    return (
        billed_totals(tables["appointment"], _unpaid_bills(tables), "patient_id")
        .filter("total_billed > 0")
        .join(tables["patient"], "patient_id")
        .selectExpr(
            "patient_id",
            "full_name",
            "invoices_count AS unpaid_count",
            "total_billed AS total_due",
        )
    )


def accounts_receivable(spark: SparkSession, source: Source) -> DataFrame:
    """Return the unpaid bill count and total for each patient with an outstanding balance, largest balance first."""
    return _amounts_due(open_tables(spark, source)).orderBy(
        desc("total_due"), "patient_id"
    )


def receivables_aging(
    spark: SparkSession, source: Source, as_of: datetime = AS_OF
) -> DataFrame:
    """Aggregate unpaid bills by insurance plan and aging bucket (in days) to prioritize collections.

    Uninsured patients are grouped under a null plan.
    """
    tables = open_tables(spark, source)
    age_days = datediff(timestamp_ntz_literal(as_of).cast("date"), "billing_date")
    age_band = (
        when(age_days <= 30, "0-30")
        .when(age_days <= 60, "31-60")
        .when(age_days <= 90, "61-90")
        .otherwise("over 90")
    )
    per_patient = (
        _unpaid_bills(tables)
        .join(tables["appointment"], "appt_id")
        .groupBy("patient_id", age_band.alias("age_band"))
        .agg(count("*").alias("bills"), F.sum("amount").alias("due"))
    )
    return (
        per_patient.join(tables["patient"], "patient_id")
        .groupBy("plan_id", "age_band")
        .agg(
            F.sum("bills").alias("unpaid_count"),
            count("*").alias("patients_count"),
            money_sum("due").alias("total_due"),
        )
        .join(tables["insurance_plan"], "plan_id", "left")
        .select(
            "plan_id",
            "age_band",
            "provider_name",
            "unpaid_count",
            "patients_count",
            "total_due",
        )
    )


def billing_ledger(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write the billing report and return the ledger of all bills with appointment details, newest first.

    The tables ``billing_ledger``, ``billing_summary`` and ``accounts_receivable`` are built from one snapshot and
    committed together, so they are always consistent.
    """
    tables = open_tables(spark, source)
    ledger = with_patient_and_doctor_names(
        tables["billing"].join(tables["appointment"], "appt_id"), tables
    ).select(
        "bill_id",
        "appt_id",
        "patient_name",
        "doctor_name",
        "starts_at",
        *_BILL_VALUE_COLUMNS,
    )
    report = save(
        spark,
        output,
        billing_ledger=ledger,
        billing_summary=billing_summary(spark, tables),
        accounts_receivable=_amounts_due(tables),
    )
    return report["billing_ledger"].orderBy(desc("billing_date"), "bill_id")


def _bills_with_contacts(tables: Tables, bill_ids: Ids | None) -> DataFrame:
    doctors = tables["doctor"].selectExpr(
        "doctor_id", "full_name AS doctor_name", "email AS doctor_email"
    )
    patient_columns = ("patient_id", "full_name", "email", "phone", "address")
    visit_columns = ("doctor_name", "doctor_email", "starts_at", "reason")
    return (
        filter_by_ids(tables["billing"], "bill_id", bill_ids)
        .join(tables["appointment"], "appt_id")
        .join(doctors, "doctor_id")
        .join(tables["patient"], "patient_id")
        .select(
            "bill_id", "appt_id", *patient_columns, *visit_columns, *_BILL_VALUE_COLUMNS
        )
    )


def bill_records(
    spark: SparkSession, source: Source, bill_ids: Ids | None = None
) -> DataFrame:
    """Return the given bills (all by default) with the appointment and patient contact details needed for editing."""
    return _bills_with_contacts(open_tables(spark, source), bill_ids).drop(
        "address", "doctor_email"
    )


def invoice_run(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    bill_ids: Ids | None = None,
) -> DataFrame:
    """Write the ``invoices`` table for the given bills (all by default). Invoices are ``PENDING`` unless paid."""
    status = when(has_status("payment_status", "paid"), "PAID").otherwise("PENDING")
    invoices = _bills_with_contacts(open_tables(spark, source), bill_ids).withColumn(
        "status", status
    )
    return save(spark, output, invoices=invoices)["invoices"]
