"""Reference implementation of the dump loader that processes one line at a time."""

from __future__ import annotations

import json
import re
from datetime import date, datetime
from decimal import Decimal

from ambula.schema import DATE, ID, INT, MONEY, TABLES, TEXT, Field
from tests.support.front_desk import (
    PAYMENT_METHODS,
    ROUTES,
    is_invalid_email,
    is_before,
    distinct_sorted_messages,
    plain,
    is_invalid_choice,
)

_CHECK_VIOLATION_PREDICATES = {
    "insurance_plan": lambda row: row["provider_name"] == "",
    "medication_variant": lambda row: row["strength"] == "",
    "patient": lambda row: is_invalid_email(row["email"]),
    "doctor": lambda row: is_invalid_email(row["email"]),
    "appointment": lambda row: (
        is_invalid_choice(row["status"], ("scheduled", "completed", "cancelled"))
        or is_before(row["ends_at"], row["starts_at"])
    ),
    "prescription": lambda row: is_before(row["quantity"], 0)
    or is_invalid_choice(row["route"], ROUTES),
    "billing": lambda row: (
        is_invalid_choice(row["payment_status"], ("paid", "unpaid"))
        or is_invalid_choice(row["payment_method"], PAYMENT_METHODS)
    ),
    "lab_test": lambda row: is_invalid_choice(row["status"], ("pending", "completed")),
}


def _parse_value(text: str, data_type: str):
    if data_type == TEXT:
        return text
    if data_type in (ID, INT):
        limit = 2 ** (63 if data_type == ID else 31)
        return (
            int(text)
            if re.fullmatch("-?[0-9]+", text) and -limit <= int(text) < limit
            else None
        )
    if data_type == MONEY:
        return (
            Decimal(text)
            if re.fullmatch(r"-?[0-9]{1,8}(\.[0-9][0-9]?)?", text)
            else None
        )
    try:
        value = (date if data_type == DATE else datetime).fromisoformat(text)
    except ValueError:
        return None
    return value if str(value) == text and len(text) <= 19 else None


class Line:
    """A parsed dump line: ``row`` holds typed values (None if malformed) and ``faults`` maps columns to errors."""

    def __init__(self, message: dict) -> None:
        self.seq = message["seq"]
        self.target = message["target"]
        self.sent_at = message["sent_at"]
        self.row = None
        self.faults = {}
        self.defaults_used = 0
        self.date_filled = False
        try:
            record = json.loads(
                message["record"] or "",
                parse_int=str,
                parse_float=str,
                parse_constant=int,
            )
        except ValueError:
            return
        if isinstance(record, dict) and self.target in TABLES:
            self.row = {
                field.name: self._read(field, record)
                for field in TABLES[self.target].fields
            }

    def _read(self, field: Field, record: dict):
        raw_value = record.get(field.name)
        if field.name == "billing_date" and raw_value in (None, "0000-00-00"):
            self.date_filled = True
            return self.sent_at.date()
        if field.name not in record and field.default is not None:
            self.defaults_used += 1
            return field.default
        if raw_value is None:
            if field.required:
                self.faults[field.name] = "required"
            return None
        value = _parse_value(
            raw_value if isinstance(raw_value, str) else json.dumps(raw_value),
            field.type,
        )
        if value is None:
            self.faults[field.name] = "type"
        elif field.max_length and len(value) > field.max_length:
            self.faults[field.name] = "too_long"
        return value

    @property
    def own_error(self) -> str | None:
        if self.row is None:
            return "malformed"
        if is_before(self.row.get("amount"), 0):
            return "Billing amount cannot be negative"
        if self.faults:
            return "column"
        return (
            "check"
            if self.target in _CHECK_VIOLATION_PREDICATES
            and _CHECK_VIOLATION_PREDICATES[self.target](self.row)
            else None
        )

    @property
    def intake_outcome(self) -> str:
        """The intake outcome. A negative amount is an ordinary check violation here, so column errors take precedence."""
        if self.own_error == "Billing amount cannot be negative":
            return "column" if self.faults else "check"
        return self.own_error or "landed"

    @property
    def keys(self) -> set[tuple]:
        """A ``(table, constraint, *values)`` tuple for each primary or unique key with no null values."""
        table = TABLES[self.target]
        key_columns = {"primary": table.key, "unique": table.unique}
        key_values = {
            constraint: [self.row[name] for name in names]
            for constraint, names in key_columns.items()
        }
        return {
            (
                self.target,
                constraint,
                *(
                    plain(value) if isinstance(value, str) else value
                    for value in values
                ),
            )
            for constraint, values in key_values.items()
            if values and None not in values
        }


def read_lines(inbox: list[dict]) -> list[Line]:
    return [Line(message) for message in distinct_sorted_messages(inbox, "load")]


def load(
    lines: list[Line], loaded_keys: set[tuple] | None = None
) -> dict[int, str | None]:
    """Return each line's error by ``seq``, adding the keys of accepted lines to ``loaded_keys`` in place."""
    loaded_keys = set() if loaded_keys is None else loaded_keys
    errors = {line.seq: line.own_error for line in lines}
    for name, table in TABLES.items():
        for line in (
            line for line in lines if line.target == name and not line.own_error
        ):
            parent_keys = {
                (key.parent, "primary", line.row[key.name])
                for key in table.foreign_keys
            }
            if line.keys & loaded_keys:
                errors[line.seq] = "duplicate"
            elif any(
                parent_key[2] is not None and parent_key not in loaded_keys
                for parent_key in parent_keys
            ):
                errors[line.seq] = "foreign_key"
            else:
                loaded_keys |= line.keys
    return errors
