"""Read the message log, which holds pending requests, change data capture (CDC) events and raw dump lines.

Messages are applied in ``seq`` order, but may be delivered out of order or more than once. Rows with the same
``seq`` are duplicates. The functions that filter by message type support both batch and streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct, to_json

from ambula.functions.audit import ROW_ACTIONS
from ambula.operators.joins import semi_join, anti_join
from ambula.schema import ID, TABLES
from ambula.sources.snapshot import Tables

REQUEST_HEADER = ("seq", "sent_at", "action")

# Payload fields for each request action. IDs are top-level columns; other values are nested in the ``form`` struct.
REQUEST_FIELDS = {
    "add_patient": ("full_name", "email", "phone"),
    "add_room": ("room_name", "room_type", "notes"),
    "add_medication": ("med_name", "form_type", "strength", "notes"),
    "schedule_appointment": (
        "patient_id",
        "doctor_id",
        "starts_at",
        "ends_at",
        "reason",
    ),
    "assign_room": ("appt_id", "room_id"),
    "prescribe": (
        "med_id",
        "appt_id",
        "dosage",
        "route",
        "frequency",
        "quantity",
        "instructions",
    ),
    "add_bill": ("appt_id", "amount", "payment_status", "payment_method"),
    "bill_appointment": ("appt_id", "amount", "payment_method"),
    "update_bill": ("bill_id", "amount", "payment_status", "payment_method"),
    "mark_bill_paid": ("bill_id", "payment_method"),
    "delete_patient": ("patient_id",),
    "delete_appointment": ("appt_id",),
    "delete_bill": ("bill_id",),
    "delete_medication": ("med_id",),
    "delete_room": ("room_id",),
}


def deduplicate_messages(messages: DataFrame) -> DataFrame:
    """Drop duplicate messages from a batch. Select the required columns first to reduce the shuffle size.

    Comparing whole rows lets Spark use hash aggregation, whereas picking one row per ``seq`` would require a sort.
    Partial aggregation removes duplicates before the shuffle, so a heavily duplicated message does not cause skew.
    """
    return messages.distinct()


def filter_new_messages(
    messages: DataFrame, tables: Tables, log_table: str
) -> DataFrame:
    """Return deduplicated messages whose ``seq`` is not in ``log_table``, which may not exist yet.

    Log row groups older than the batch's first message are skipped, and the rest are filtered to the batch's ``seq``
    values on read. One late message in a small batch therefore costs a scan of that column, not a shuffle.
    """
    if log_table not in tables:
        return deduplicate_messages(messages)
    recent_seqs = (
        tables[log_table]
        .select("seq")
        .filter(col("seq") >= messages.agg(F.min("seq")).scalar())
    )
    return anti_join(
        deduplicate_messages(messages), semi_join(recent_seqs, messages, "seq"), "seq"
    )


def request_columns(*actions: str) -> list[str]:
    """Return the header and payload column names for the given request actions."""
    fields = dict.fromkeys(
        field for action in actions for field in REQUEST_FIELDS[action]
    )
    return [*REQUEST_HEADER, *fields]


def extract_requests(inbox: DataFrame, *actions: str) -> DataFrame:
    """Return requests for the given actions with their payload flattened into columns. Does not deduplicate."""
    columns = (
        name if name in inbox.columns else f"form.{name}"
        for name in request_columns(*actions)
    )
    return inbox.filter(col("action").isin(*actions)).select(*columns)


def filter_by_action(requests: DataFrame, *actions: str) -> DataFrame:
    """Filter the output of :func:`extract_requests` to the given actions and select only their columns."""
    return requests.filter(col("action").isin(*actions)).select(
        *request_columns(*actions)
    )


def request_values_json(requests: DataFrame) -> Column:
    """Serialize the request payload as a JSON object, omitting null fields."""
    return to_json(
        struct(*(name for name in requests.columns if name not in REQUEST_HEADER))
    )


def extract_row_changes(inbox: DataFrame, *tables: str) -> DataFrame:
    """Return the insert, update and delete events for the given tables. Does not deduplicate.

    ``entity_id`` is the changed row's ID. The ``old`` and ``new`` structs hold its full before and after images.
    """
    fields = {field.name: field for table in tables for field in TABLES[table].fields}

    def build_row_image(struct_col: str) -> Column:
        return struct(
            *(
                name if field.type == ID else f"{struct_col}.{name}"
                for name, field in fields.items()
            )
        )

    id_cases = " ".join(
        f"WHEN '{table}' THEN {TABLES[table].id_column}" for table in tables
    )
    return inbox.filter(
        col("action").isin(*ROW_ACTIONS) & col("target").isin(*tables)
    ).select(
        "seq",
        "sent_at",
        "target",
        "action",
        expr(f"CASE target {id_cases} END AS entity_id"),
        build_row_image("old_row").alias("old"),
        build_row_image("new_row").alias("new"),
    )


def extract_dump_lines(inbox: DataFrame, target: str | None = None) -> DataFrame:
    """Return raw dump lines, optionally filtered to one target table. Does not deduplicate."""
    lines = inbox.filter("action = 'load'").select("seq", "sent_at", "target", "record")
    return lines if target is None else lines.filter(col("target") == target)
