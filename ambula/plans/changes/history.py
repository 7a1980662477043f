"""Bill version history (SCD Type 2) and historical daily receivables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    count_if,
    expr,
    lag,
    lead,
    lit,
    min_by,
    sequence,
    struct,
    when,
)

from ambula.functions.measures import money_or_zero
from ambula.functions.text import has_status
from ambula.functions.times import day_of
from ambula.operators.joins import (
    with_membership_flag,
    semi_join,
    lookup_join,
    union_all,
)
from ambula.operators.ordered import integer_axis, with_running_aggregates
from ambula.operators.skew import detect_key_skew
from ambula.schema import INBOX
from ambula.scratch import materialize, workspace
from ambula.sources.inbox import deduplicate_messages, extract_row_changes
from ambula.sources.snapshot import Source, Tables, open_tables
from ambula.sources.store import save

_VALUES = ("amount", "payment_status", "payment_method")


def bill_versions(tables: Tables) -> DataFrame:
    """Return one version for each stored bill and each later insert or update, with its validity interval.

    Only the changes are sorted. The much larger billing table is just joined to their per-bill summary.
    """
    changes = materialize(
        deduplicate_messages(
            extract_row_changes(tables[INBOX], "billing")
            .filter("entity_id IS NOT NULL")
            .selectExpr("seq", "sent_at", "action <> 'DELETE' AS is_version", "new.*")
            .drop("appt_id", "billing_date")
        )
    )
    change_summary = changes.groupBy("bill_id").agg(
        count_if("is_version").alias("versions"),
        min_by("sent_at", "seq").alias("first_change"),
    )
    stored_versions = (
        tables["billing"]
        .join(change_summary, "bill_id", "left")
        .selectExpr(
            "bill_id",
            "1 AS version",
            *_VALUES,
            "NULL AS valid_from",
            "first_change AS valid_to",
        )
    )
    changes_with_next = with_running_aggregates(
        changes,
        detect_key_skew(changes, "bill_id"),
        integer_axis("seq", descending=True),
        later_versions=(F.sum, expr("if(is_version, 1, 0)")),
        next_change=(F.min, struct("seq", "sent_at")),
    )
    version_counts = with_membership_flag(
        change_summary,
        "is_stored",
        semi_join(tables["billing"], changes, "bill_id").select("bill_id"),
    )
    new_versions = lookup_join(
        changes_with_next.filter("is_version"), version_counts, "bill_id"
    ).selectExpr(
        "bill_id",
        "CAST(if(is_stored, 1, 0) + versions - coalesce(later_versions, 0) AS int) AS version",
        *_VALUES,
        "sent_at AS valid_from",
        "next_change.sent_at AS valid_to",
    )
    return stored_versions.unionByName(new_versions).withColumn(
        "is_current", expr("valid_to IS NULL")
    )


def bill_history(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write the ``bill_history`` table, from which past receivables can be reconstructed.

    A version is valid from the change that created it until the bill's next change. A delete closes the current
    version without creating one. Timestamps come from the senders, so clock skew can put ``valid_to`` before
    ``valid_from``.
    """
    with workspace(spark):
        return save(
            spark, output, bill_history=bill_versions(open_tables(spark, source))
        )["bill_history"]


def _unpaid_contribution(exists: Column) -> Column:
    """Return a bill's contribution to the unpaid bill count and the total amount due."""
    is_unpaid = exists & has_status("payment_status", "unpaid")
    due = money_or_zero(when(is_unpaid, col("amount")))
    return struct(is_unpaid.cast("int").alias("bills"), due.alias("due"))


def _daily_debt_deltas(tables: Tables) -> DataFrame:
    """Return the deltas in unpaid count (``bills``) and amount (``due``) for each bill and each ``day`` it changed.

    Changes are first reduced to the latest per bill and day, so even a heavily edited bill has few rows to sort.
    A change has a zero delta if clock skew dates a newer change on an earlier day.
    """
    changes = (
        extract_row_changes(tables[INBOX], "billing")
        .filter("entity_id IS NOT NULL")
        .select("*", "new.*")
    )
    state = struct(
        "seq", _unpaid_contribution(expr("action <> 'DELETE'")).alias("debt")
    )
    stored_balances = semi_join(tables["billing"], changes, "bill_id").select(
        "bill_id", _unpaid_contribution(lit(True)).alias("stored")
    )
    bill_window = Window.partitionBy("bill_id").orderBy("day")
    return (
        changes.groupBy("bill_id", day_of("sent_at").alias("day"))
        .agg(F.max(state).alias("state"))
        .join(stored_balances, "bill_id", "left")
        .withColumn("after", F.max("state").over(bill_window)["debt"])
        .withColumn("before", coalesce(lag("after").over(bill_window), "stored"))
        .selectExpr(
            "day",
            *(
                f"after.{name} - coalesce(before.{name}, 0) AS {name}"
                for name in ("bills", "due")
            ),
        )
    )


def receivables_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Return the end-of-day count and total of unpaid bills for each day from the first billing change to the last.

    A bill's end-of-day state is the change with the highest ``seq`` sent by then, falling back to its stored row.
    """
    tables = open_tables(spark, source)
    opening_balances = (
        tables["billing"]
        .select(_unpaid_contribution(lit(True)).alias("debt"))
        .select("debt.*")
    )
    # This unpartitioned window holds only one row per day, preceded by a null-day row for the opening balance.
    running_window = Window.orderBy(asc_nulls_first("day"))
    return (
        union_all([_daily_debt_deltas(tables), opening_balances])
        .groupBy("day")
        .agg(F.sum("bills").alias("bills"), F.sum("due").alias("due"))
        .select(
            sequence(
                "day", coalesce(lead("day").over(running_window) - 1, "day")
            ).alias("days"),
            F.sum("bills").over(running_window).alias("unpaid_count"),
            money_or_zero(F.sum("due").over(running_window)).alias("total_due"),
        )
        .selectExpr("explode(days) AS day", "unpaid_count", "total_due")
        .orderBy("day")
    )
