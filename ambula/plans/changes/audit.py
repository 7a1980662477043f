"""The audit log: one numbered row for each insert, update and delete of an appointment, bill or prescription."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit

from ambula.functions.audit import (
    AUDITED_COLUMN,
    AUDITED_TABLES,
    audit_details_by_target,
)
from ambula.operators.joins import semi_join, lookup_join, union_all
from ambula.operators.ordered import (
    integer_axis,
    with_row_numbers,
    with_running_aggregates,
)
from ambula.operators.skew import detect_key_skew
from ambula.schema import AUDIT_TABLE, INBOX, TABLES
from ambula.scratch import workspace
from ambula.sources.inbox import (
    deduplicate_messages,
    filter_new_messages,
    extract_row_changes,
)
from ambula.sources.snapshot import Snapshot, Source, Tables, open_snapshot, open_tables
from ambula.sources.store import Edit, Store

AUDIT_LOG = AUDIT_TABLE.name
AUDIT_COLUMNS = tuple(AUDIT_TABLE.columns[1:])


def to_stored_log(entries: DataFrame) -> DataFrame:
    """Cast an external audit log to the stored schema. ``seq`` is null because its entries have no inbox message."""
    typed_columns = (col(field.name).cast(field.type) for field in AUDIT_TABLE.fields)
    return entries.select(*typed_columns, lit(None).cast("bigint").alias("seq"))


def audit_entries(inbox: DataFrame) -> DataFrame:
    """Return an unnumbered audit entry, with its ``seq``, for each delivery of a row change in a batch or stream."""
    return (
        extract_row_changes(inbox, *AUDITED_TABLES)
        .withColumn("details", audit_details_by_target())
        .withColumnsRenamed({"target": "entity_name", "sent_at": "performed_at"})
        .select("seq", *AUDIT_COLUMNS)
    )


def number_audit_entries(
    tables: Tables, entries: DataFrame, order: Sequence[Column | str] | None = None
) -> DataFrame:
    """Assign consecutive ``log_id`` values to ``entries``, continuing from the audit log's current maximum.

    Unless ``order`` is given, entries are ordered by ``seq``, with child rows first within a request. ``seq`` is
    retained so that each entry can be traced back to its source message.
    """
    last_id = (
        tables[AUDIT_LOG].agg(F.max("log_id")).first()[0]
        if AUDIT_LOG in tables
        else None
    )
    order = order or [
        "seq",
        expr(f"array_position(array{AUDITED_TABLES!r}, entity_name)"),
        "entity_id",
    ]
    return with_row_numbers(entries, order, "log_id", (last_id or 0) + 1).select(
        "log_id", *AUDIT_COLUMNS, "seq"
    )


def log_entries(store: Store, entries: DataFrame) -> Snapshot:
    """Commit entries from :func:`audit_entries` to the store's audit log, skipping those already logged."""
    new_entries = filter_new_messages(entries, store.tables, AUDIT_LOG)
    if AUDIT_LOG in store.tables and new_entries.isEmpty():
        return store.tables
    with workspace(store.spark):
        return store.commit(
            {
                AUDIT_LOG: Edit(
                    number_audit_entries(store.tables, new_entries, order=["seq"])
                )
            }
        )


def audit_trail(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Append unlogged row changes, including no-op updates, to the audit log and return the log."""
    source_snapshot = open_snapshot(spark, source)
    return log_entries(
        Store(spark, output, seed=source_snapshot),
        audit_entries(source_snapshot[INBOX]),
    )[AUDIT_LOG].drop("seq")


def _audited_value(row_image: str) -> str:
    branches = (
        f"WHEN '{table}' THEN CAST({row_image}.{column} AS string)"
        for table, column in AUDITED_COLUMN.items()
    )
    return f"CASE target {' '.join(branches)} END"


def _stored_states(tables: Tables, changes: DataFrame) -> DataFrame:
    """Return the audited value of each stored row referenced by ``changes``."""
    return union_all(
        semi_join(
            tables[table].selectExpr(
                f"'{table}' AS target",
                f"{TABLES[table].id_column} AS entity_id",
                f"struct(true AS present, CAST({column} AS string) AS value) AS stored",
            ),
            changes.filter(col("target") == table),
            "entity_id",
        )
        for table, column in AUDITED_COLUMN.items()
    )


def change_feed_gaps(spark: SparkSession, source: Source) -> DataFrame:
    """Return changes that are inconsistent with their row's previous state, indicating a gap in the change feed.

    ``problem`` is ``insert_of_present``, ``change_of_absent``, or ``stale_value`` when the audited value in the
    change's before image differs from the row's previous value.
    """
    tables = open_tables(spark, source)
    raw_changes = extract_row_changes(tables[INBOX], *AUDITED_TABLES).filter(
        "entity_id IS NOT NULL"
    )
    changes = deduplicate_messages(
        raw_changes.selectExpr(
            "seq",
            "target",
            "entity_id",
            "action",
            f"{_audited_value('old')} AS old_value",
            f"{_audited_value('new')} AS new_value",
        )
    )
    state_after_change = expr(
        "struct(seq, struct(action <> 'DELETE' AS present, new_value AS value) AS state)"
    )
    key_skew = detect_key_skew(raw_changes, "target", "entity_id")
    changes_with_previous = with_running_aggregates(
        changes, key_skew, integer_axis("seq"), previous=(F.max, state_after_change)
    )
    problem_expr = """
        CASE WHEN action = 'INSERT' THEN if(state.present, 'insert_of_present', NULL)
             WHEN state.present IS NOT TRUE THEN 'change_of_absent'
             WHEN state.value IS DISTINCT FROM old_value THEN 'stale_value' END
    """
    return (
        lookup_join(
            changes_with_previous,
            _stored_states(tables, raw_changes),
            "target",
            "entity_id",
        )
        .withColumn("state", coalesce("previous.state", "stored"))
        .selectExpr("seq", "target", "entity_id", f"{problem_expr} AS problem")
        .filter("problem IS NOT NULL")
    )
