"""Streaming ingestion of dump lines into landing tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ambula.plans.loading.lines import get_valid_rows, stage_lines
from ambula.schema import TABLES
from ambula.scratch import workspace
from ambula.sources.inbox import extract_dump_lines, filter_new_messages
from ambula.sources.store import Edit, Replace, Store
from ambula.streaming.runtime import Pace, inbox_stream, run_batches

INTAKE_LOG = "intake_log"
INTAKE_QUARANTINE = "intake_quarantine"
INTAKE_COUNTS = "intake_counts"


def land_lines(store: Store, lines: DataFrame) -> None:
    """Validate unprocessed lines and commit the typed rows, quarantined lines and updated counts."""
    with workspace(store.spark):
        staged = stage_lines(filter_new_messages(lines, store.tables, INTAKE_LOG))
        if INTAKE_LOG in store.tables and staged.isEmpty():
            return
        outcomes = staged.selectExpr(
            "seq", "sent_at", "target", "record", "coalesce(error, 'landed') AS outcome"
        )
        counts = outcomes.selectExpr("target", "outcome", "1L AS line_count")
        if INTAKE_COUNTS in store.tables:
            counts = counts.unionByName(store.tables[INTAKE_COUNTS])
        totals = counts.groupBy("target", "outcome").agg(
            F.sum("line_count").alias("line_count")
        )
        store.commit(
            {
                INTAKE_LOG: Edit(outcomes.select("seq", "outcome")),
                INTAKE_QUARANTINE: Edit(outcomes.filter("outcome <> 'landed'")),
                INTAKE_COUNTS: Replace(totals),
                **{
                    f"landed_{name}": Edit(get_valid_rows(staged, table))
                    for name, table in TABLES.items()
                },
            }
        )


def stream_load_intake(
    spark: SparkSession, source: str, output: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Route each dump line to ``landed_<table>`` or ``intake_quarantine`` and return the running counts.

    Validation is row-level: a line is ``landed``, ``malformed``, or fails a ``column`` rule or a ``check``. Uniqueness
    and foreign key checks require the complete dump, so they are deferred to the bulk load.
    """
    store = Store(spark, output)
    lines = extract_dump_lines(inbox_stream(spark, source, pace))
    return run_batches(lines, land_lines, store, INTAKE_COUNTS, pace)
