"""Column expressions that build the detail text of audit log entries."""

from __future__ import annotations

from string import Formatter

from pyspark.sql import Column
from pyspark.sql.functions import expr

INSERT, UPDATE, DELETE = ROW_ACTIONS = ("INSERT", "UPDATE", "DELETE")

# Detail templates keyed by (table, action). ``old`` and ``new`` are the row before and after the change.
_DETAIL_TEMPLATES = {
    ("appointment", INSERT): "patient={new.patient_id},doctor={new.doctor_id}",
    ("appointment", UPDATE): "status:{old.status}->{new.status}",
    ("appointment", DELETE): "deleted appointment for patient={old.patient_id}",
    ("billing", INSERT): "amount={new.amount},status={new.payment_status}",
    ("billing", UPDATE): "status:{old.payment_status}->{new.payment_status}",
    ("billing", DELETE): "deleted billing for appt={old.appt_id}",
    ("prescription", INSERT): "variant={new.variant_id},quantity={new.quantity}",
    ("prescription", UPDATE): "quantity:{old.quantity}->{new.quantity}",
    ("prescription", DELETE): "deleted prescription for appt={old.appt_id}",
}

# Maps each audited table to the column reported on update. Key order sets the logging order within a request.
AUDITED_COLUMN = {
    "billing": "payment_status",
    "prescription": "quantity",
    "appointment": "status",
}
AUDITED_TABLES = tuple(AUDITED_COLUMN)


def _details_sql(template: str) -> str:
    operands = (
        f"'{text}', CAST({name} AS string)"
        for text, name, _, _ in Formatter().parse(template)
    )
    return f"concat({', '.join(operands)})"


def audit_details(table: str, action: str) -> Column:
    """Build the audit details for a table and action from the ``old`` and ``new`` struct columns.

    The result is null if any referenced value is null or the table is not audited.
    """
    template = _DETAIL_TEMPLATES.get((table, action))
    return expr(_details_sql(template) if template else "CAST(NULL AS string)")


def audit_details_by_target() -> Column:
    """Build the audit details for each row, choosing the template by its ``target`` and ``action`` columns."""
    branches = (
        f"WHEN target = '{table}' AND action = '{action}' THEN {_details_sql(template)}"
        for (table, action), template in _DETAIL_TEMPLATES.items()
    )
    return expr(f"CASE {' '.join(branches)} END")
