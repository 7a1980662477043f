"""Merge the change feed into tables and incrementally refresh the doctor billing report.

Changes were validated upstream, so they are applied without revalidation. For each row, the change with the highest
``seq`` wins. That ``seq`` is persisted, including for deletes, so late or duplicate changes never overwrite newer
ones and the resulting tables do not depend on how the feed is batched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from ambula.functions.measures import money_or_zero, money_sum
from ambula.operators.joins import semi_join, anti_join, union_all
from ambula.plans.reports.revenue import billed_totals, billing_per_doctor
from ambula.schema import INBOX, TABLES
from ambula.scratch import materialize, workspace
from ambula.session import run_in_parallel
from ambula.sources.inbox import extract_row_changes
from ambula.sources.snapshot import Snapshot, Tables, open_snapshot
from ambula.sources.store import Edit, Replace, Store, Upsert, Writes

DOCTOR_BILLING = "doctor_billing"
OPENING_TOTALS = "doctor_billing_opening"


class TableMerge:
    """The net effect of a batch of row changes on a table: the changed ``keys`` and the ``new_rows`` to upsert."""

    def __init__(self, tables: Tables, table: str, changes: DataFrame) -> None:
        self._table = table
        self._positions = f"{table}_positions"
        key = TABLES[table].id_column
        changes = changes.filter("entity_id IS NOT NULL").withColumnRenamed(
            "entity_id", key
        )
        latest = changes.groupBy(key).agg(
            F.max("seq").alias("seq"),
            expr("max_by(if(action = 'DELETE', NULL, new), seq) AS new"),
        )
        if self._positions in tables:
            # Positions below the batch's minimum seq cannot supersede its changes, so older row groups are skipped.
            recent_positions = tables[self._positions].filter(
                col("seq") >= changes.agg(F.min("seq")).scalar()
            )
            merged_seqs = (
                semi_join(recent_positions, changes, key)
                .groupBy(key)
                .agg(F.max("seq").alias("merged_seq"))
            )
            latest = (
                latest.join(merged_seqs, key, "left")
                .filter("coalesce(merged_seq < seq, true)")
                .drop("merged_seq")
            )
        self._latest = materialize(latest)
        self.keys = self._latest.select(key)
        self.new_rows = self._latest.filter("new IS NOT NULL").select("new.*")

    def applied_to(self, df: DataFrame) -> DataFrame:
        """Return the unchanged rows of ``df`` plus all upserted rows."""
        return anti_join(df, self.keys, *self.keys.columns).unionByName(
            self.new_rows.select(*df.columns)
        )

    def writes(self, rewrite: bool = True) -> Writes:
        """Return the writes that persist the merged table and the last merged ``seq`` of each row."""
        table_write = (
            Edit(self.new_rows, [self.keys]) if rewrite else Upsert(self._latest)
        )
        return {
            self._table: table_write,
            self._positions: Edit(self._latest.drop("new")),
        }


def merge_changes(
    store: Store, changes: DataFrame, table: str, rewrite: bool = True
) -> Snapshot:
    """Merge changes into ``appointment``, ``billing`` or ``prescription``, committing a version if any are new.

    With ``rewrite=False`` (merge-on-read), the changes are appended without reading or rewriting the table.
    """
    with workspace(store.spark):
        merge = TableMerge(store.tables, table, changes)
        return (
            store.tables
            if store.tables.version and merge.keys.isEmpty()
            else store.commit(merge.writes(rewrite))
        )


def _merged_table(
    spark: SparkSession, source: str, output: str | None, table: str
) -> DataFrame:
    source_snapshot = open_snapshot(spark, source)
    return merge_changes(
        Store(spark, output, seed=source_snapshot),
        extract_row_changes(source_snapshot[INBOX], table),
        table,
    )[table]


def merge_appointment_changes(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Merge the change feed into the appointment table and return the updated table."""
    return _merged_table(spark, source, output, "appointment")


def merge_prescription_changes(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Merge the change feed into the prescription table and return the updated table."""
    return _merged_table(spark, source, output, "prescription")


def _revenue_deltas(
    tables: Tables, appointment_merge: TableMerge, billing_merge: TableMerge
) -> DataFrame:
    """Compute the merges' deltas to each doctor's totals, using only the affected appointments."""
    old_bills = semi_join(tables["billing"], billing_merge.keys, "bill_id")
    affected_ids = materialize(
        union_all(
            df.select("appt_id")
            for df in (appointment_merge.keys, old_bills, billing_merge.new_rows)
        )
    )
    appointments = materialize(
        semi_join(tables["appointment"], affected_ids, "appt_id").select(
            "appt_id", "doctor_id"
        )
    )
    bills = materialize(
        semi_join(tables["billing"], affected_ids, "appt_id").select(
            "bill_id", "appt_id", "amount"
        )
    )
    new_totals = billed_totals(
        appointment_merge.applied_to(appointments),
        billing_merge.applied_to(bills),
        "doctor_id",
    )
    old_totals = billed_totals(appointments, bills, "doctor_id")
    retractions = old_totals.selectExpr(
        "doctor_id",
        "-total_billed AS total_billed",
        "-invoices_count AS invoices_count",
    )
    return new_totals.unionByName(retractions).withColumn(
        "billed_change", col("total_billed")
    )


def _build_incremental_writes(tables: Tables, inbox: DataFrame) -> Writes:
    appointment_merge, billing_merge = run_in_parallel(
        inbox.sparkSession,
        lambda table: TableMerge(tables, table, extract_row_changes(inbox, table)),
        ["appointment", "billing"],
    ).values()
    deltas = _revenue_deltas(tables, appointment_merge, billing_merge).join(
        tables[DOCTOR_BILLING], "doctor_id", "left_semi"
    )
    report = (
        tables[DOCTOR_BILLING]
        .unionByName(deltas)
        .groupBy("doctor_id")
        .agg(
            money_sum("total_billed").alias("total_billed"),
            F.sum("invoices_count").alias("invoices_count"),
            money_sum("billed_change").alias("billed_change"),
        )
    )
    return (
        appointment_merge.writes()
        | billing_merge.writes()
        | {DOCTOR_BILLING: Replace(report)}
    )


def _build_full_refresh_writes(tables: Tables, source_snapshot: Snapshot) -> Writes:
    """Return writes that recompute the report against the source's opening totals, which are saved on the first run."""
    writes = {}
    if OPENING_TOTALS in tables:
        opening_totals = tables[OPENING_TOTALS]
    else:
        opening_totals = billing_per_doctor(
            source_snapshot.spark, source_snapshot
        ).selectExpr("doctor_id", "total_billed AS opening_total")
        writes[OPENING_TOTALS] = Replace(opening_totals)
    billed_change = money_or_zero(
        col("total_billed") - money_or_zero("opening_total")
    ).alias("billed_change")
    report = billing_per_doctor(source_snapshot.spark, tables).join(
        opening_totals, "doctor_id", "left"
    )
    return writes | {
        DOCTOR_BILLING: Replace(
            report.select("doctor_id", "total_billed", "invoices_count", billed_change)
        )
    }


def refresh_doctor_billing(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Incrementally refresh the ``doctor_billing`` report from bill and appointment changes, and return it.

    The first run builds the report from the snapshot. Every run then applies the deltas from new changes and commits
    the report together with the merged tables. If another job has committed to ``output`` since the last run, the
    totals are fully recomputed first. ``billed_change`` is always relative to the source's totals at the first run.
    """
    source_snapshot = open_snapshot(spark, source)
    store = Store(spark, output, seed=source_snapshot)
    if not store.last_commit_wrote(DOCTOR_BILLING):
        store.commit(_build_full_refresh_writes(store.tables, source_snapshot))
    with workspace(spark):
        return store.commit(
            _build_incremental_writes(store.tables, source_snapshot[INBOX])
        )[DOCTOR_BILLING]
