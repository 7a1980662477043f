"""Column expressions that validate typed rows against table constraints, and the errors they report."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    expr,
    struct,
    when,
)

from ambula.functions.text import normalize_name
from ambula.schema import TEXT, Field, Table

# Validation errors for rejected rows, in order of precedence.
MALFORMED_ERROR = "malformed"
NEGATIVE_AMOUNT_ERROR = "Billing amount cannot be negative"
COLUMN_ERROR = "column"
CHECK_ERROR = "check"
DUPLICATE_ERROR = "duplicate"
FOREIGN_KEY_ERROR = "foreign_key"


def column_fault(field: Field) -> Column:
    """Return the column's constraint violation (``required`` or ``too_long``), or null if the value is valid."""
    max_length = "NULL" if field.max_length is None else field.max_length
    return expr(
        f"CASE WHEN {field.required} AND {field.name} IS NULL THEN 'required'"
        f" WHEN char_length({field.name}) > {max_length} THEN 'too_long' END"
    )


def column_error(fields: Iterable[Field]) -> Column:
    """Return ``COLUMN_ERROR`` if any of the fields violates a column constraint, otherwise null."""
    return when(coalesce(*map(column_fault, fields)).isNotNull(), COLUMN_ERROR)


def violated_checks(table: Table) -> Column:
    """Return the names of the check constraints that a row violates."""
    names = (
        when(expr(f"NOT ({condition})"), name)
        for name, condition in table.checks.items()
    )
    return array_compact(array(*names))


def violates_any_check(table: Table) -> Column:
    """Return true if a row violates any check constraint. Both false and null mean the row passes."""
    return expr(
        " OR ".join(f"NOT ({condition})" for condition in table.checks.values())
        or "false"
    )


def check_error(table: Table) -> Column:
    """Return ``CHECK_ERROR`` if a row violates a check constraint, otherwise null."""
    return when(violates_any_check(table), CHECK_ERROR)


def new_row_error(table: Table) -> Column:
    """Return the first row-level validation error for a new row whose ID is not yet assigned."""
    return coalesce(column_error(table.fields[1:]), check_error(table))


def negative_amount_error(amount: str = "amount") -> Column:
    """Return the error for a new bill with a negative amount. It takes precedence over other violations."""
    return when(expr(f"{amount} < 0"), NEGATIVE_AMOUNT_ERROR)


def table_keys(table: Table) -> dict[str, list[Field]]:
    """Return the fields of the ``primary`` key and, if the table has one, the ``unique`` key."""
    keys = {"primary": table.key, "unique": table.unique}
    return {
        key_type: [table.field(name) for name in names]
        for key_type, names in keys.items()
        if names
    }


def normalize_key_value(field: Field, value: Column) -> Column:
    """Normalize a key value for comparison. Non-text values are unchanged."""
    return normalize_name(value) if field.type == TEXT else value


def normalized_key_struct(fields: Iterable[Field]) -> Column:
    """Build a struct of normalized key values. Two rows have duplicate keys exactly when their structs are equal."""
    return struct(
        *(
            normalize_key_value(field, col(field.name)).alias(field.name)
            for field in fields
        )
    )
