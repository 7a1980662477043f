"""CDC streams that maintain the audit log, the billing table and hourly dashboard metrics."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, when

from ambula.functions.measures import money_sum
from ambula.functions.text import has_status
from ambula.functions.times import hour_start
from ambula.plans.changes.audit import (
    AUDIT_COLUMNS,
    AUDIT_LOG,
    audit_entries,
    log_entries,
)
from ambula.plans.changes.merge import merge_changes
from ambula.scratch import materialize, workspace
from ambula.sources.inbox import filter_new_messages, extract_row_changes
from ambula.sources.snapshot import open_snapshot
from ambula.sources.store import Edit, Replace, Store
from ambula.streaming.runtime import Pace, inbox_stream, run_batches

HOURLY_ACTIVITY = "hourly_activity"
HOURLY_ACTIVITY_LOG = "hourly_activity_log"


def stream_audit(
    spark: SparkSession, source: str, output: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Append each incoming row change to ``audit_log`` exactly once, even if it is redelivered."""
    store = Store(spark, output, seed=open_snapshot(spark, source))
    entries = audit_entries(inbox_stream(spark, source, pace))
    return run_batches(entries, log_entries, store, AUDIT_LOG, pace).select(
        "seq", *AUDIT_COLUMNS
    )


def stream_bill_upserts(
    spark: SparkSession, source: str, output: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Maintain a replica of the billing table from CDC events that may be late, out of order or duplicated.

    Each micro-batch only appends its changes, so its cost is independent of table size. Changes are merged on read
    until ``compact_tables`` or the next batch job on the table compacts them.
    """
    store = Store(spark, output, seed=open_snapshot(spark, source))
    changes = extract_row_changes(inbox_stream(spark, source, pace), "billing").drop(
        "old"
    )
    return run_batches(
        changes,
        partial(merge_changes, table="billing", rewrite=False),
        store,
        "billing",
        pace,
    )


def _status_changed_to(status: str) -> Column:
    is_update = expr("target = 'appointment' AND action = 'UPDATE'")
    return (
        is_update & has_status("new.status", status) & ~has_status("old.status", status)
    ).cast("int")


def _amount_delta(only_paid: bool) -> Column:
    def get_amount(row_image: str, excluded_action: str) -> Column:
        condition = expr(f"target = 'billing' AND action <> '{excluded_action}'")
        if only_paid:
            condition &= has_status(f"{row_image}.payment_status", "paid")
        return coalesce(when(condition, col(f"{row_image}.amount")), lit(0))

    return get_amount("new", excluded_action="DELETE") - get_amount(
        "old", excluded_action="INSERT"
    )


def _compute_activity_deltas(inbox: DataFrame) -> DataFrame:
    """Compute the hourly metric deltas for each appointment or billing change."""
    return extract_row_changes(inbox, "appointment", "billing").select(
        "seq",
        hour_start("sent_at").alias("hour_start"),
        expr("if(target = 'appointment' AND action = 'INSERT', 1, 0) AS booked"),
        _status_changed_to("completed").alias("completed"),
        _status_changed_to("cancelled").alias("cancelled"),
        _amount_delta(only_paid=False).alias("billed_change"),
        _amount_delta(only_paid=True).alias("paid_change"),
    )


def _update_hourly_totals(store: Store, effects: DataFrame) -> None:
    """Commit the updated totals and the processed ``seq`` values atomically to prevent double counting."""
    with workspace(store.spark):
        new_deltas = materialize(
            filter_new_messages(effects, store.tables, HOURLY_ACTIVITY_LOG)
        )
        metrics = new_deltas.drop("seq")
        if HOURLY_ACTIVITY in store.tables:
            if new_deltas.isEmpty():
                return
            metrics = metrics.unionByName(store.tables[HOURLY_ACTIVITY])
        hourly_totals = metrics.groupBy("hour_start").agg(
            *(F.sum(name).alias(name) for name in ("booked", "completed", "cancelled")),
            *(money_sum(name).alias(name) for name in ("billed_change", "paid_change")),
        )
        store.commit(
            {
                HOURLY_ACTIVITY: Replace(hourly_totals),
                HOURLY_ACTIVITY_LOG: Edit(new_deltas.select("seq")),
            }
        )


def stream_hourly_activity(
    spark: SparkSession, source: str, output: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Maintain ``hourly_activity``: bookings, completions, cancellations, and billed and paid amounts per hour.

    Late events update their event-time hour. The table grows by at most 8,760 rows a year regardless of traffic, so
    each micro-batch overwrites it in full.
    """
    deltas = _compute_activity_deltas(inbox_stream(spark, source, pace))
    return run_batches(
        deltas, _update_hourly_totals, Store(spark, output), HOURLY_ACTIVITY, pace
    )
