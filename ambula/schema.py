"""Table definitions: columns, keys, defaults and check constraints.

Parquet enforces none of these constraints. They are defined once here, and the readers, the quality reports, the dump
loader and the request jobs all derive their logic from them.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

ID = "bigint"
INT = "int"
TEXT = "string"
MONEY = "decimal(10,2)"
DATE = "date"
TIME = "timestamp_ntz"


@dataclass(frozen=True)
class Field:
    """A column definition. For a foreign key, ``parent`` is the referenced table."""

    name: str
    type: str
    required: bool = False
    max_length: int | None = None
    default: str | int | None = None
    parent: str | None = None


@dataclass(frozen=True)
class Table:
    """A table definition.

    Attributes:
        key_width: the number of leading columns that form the primary key.
        unique: the columns of a unique constraint. Text comparison is case- and accent-insensitive.
        checks: SQL predicates by constraint name. Only false is a violation, so null passes.
        embedded: a column denormalized from a side table in the stored layout.
        dated_by: the column used to partition the published table by month.
        first_id: the id assigned to the first row that a request inserts into an empty table.
    """

    name: str
    fields: tuple[Field, ...]
    key_width: int = 1
    unique: tuple[str, ...] = ()
    checks: Mapping[str, str] = field(default_factory=dict)
    embedded: Field | None = None
    dated_by: str | None = None
    first_id: int = 1

    @property
    def columns(self) -> list[str]:
        return [column.name for column in self.fields]

    @property
    def key(self) -> list[str]:
        return self.columns[: self.key_width]

    @property
    def id_column(self) -> str:
        return self.fields[0].name

    @property
    def foreign_keys(self) -> list[Field]:
        return [column for column in self.fields if column.parent]

    @property
    def ddl(self) -> str:
        """The Spark DDL schema of the declared columns."""
        return ", ".join(f"{column.name} {column.type}" for column in self.fields)

    @property
    def stored_ddl(self) -> str:
        """The Spark DDL schema of the declared columns plus the embedded column, if any."""
        return (
            f"{self.ddl}, {self.embedded.name} {self.embedded.type}"
            if self.embedded
            else self.ddl
        )

    def field(self, name: str) -> Field:
        """Look up a column definition by name."""
        return self.fields[self.columns.index(name)]


def _id(name: str, parent: str | None = None) -> Field:
    return Field(name, ID, required=True, parent=parent)


def _text_field(
    name: str, max_length: int, required: bool = False, default: str | None = None
) -> Field:
    return Field(name, TEXT, required, max_length, default)


def _enum_check(column: str, values: tuple[str, ...]) -> str:
    return f"lower({column}) IN {values!r}"


# Allowed values for the enum columns (case-insensitive).
APPOINTMENT_STATUSES = ("scheduled", "completed", "cancelled")
ROUTES = (
    "oral",
    "intravenous",
    "intramuscular",
    "topical",
    "inhalation",
    "subcutaneous",
)
PAYMENT_STATUSES = ("paid", "unpaid")
PAYMENT_METHODS = ("cash", "card", "insurance", "check", "online")
TEST_STATUSES = ("pending", "completed")

_EMAIL_FORMAT_CHECK = "email LIKE '%@%.%'"

# Listed in dependency order: parent tables before child tables.
_TABLE_DEFINITIONS = (
    Table(
        "insurance_plan",
        (
            _id("plan_id"),
            _text_field("provider_name", 150, required=True),
            _text_field("plan_name", 150),
            _text_field("coverage_details", 255),
        ),
        checks={"chk_provider_name": "provider_name <> ''"},
    ),
    Table(
        "care_room",
        (
            _id("room_id"),
            _text_field("room_name", 50, required=True),
            _text_field("room_type", 100, default="General"),
            _text_field("notes", 255, default="No notes"),
        ),
    ),
    Table(
        "specialty",
        (_id("specialty_id"), _text_field("specialty_name", 100, required=True)),
        unique=("specialty_name",),
    ),
    Table(
        "patient",
        (
            _id("patient_id"),
            _text_field("full_name", 150, required=True),
            Field("dob", DATE),
            _text_field("email", 255),
            _text_field("phone", 30),
            _text_field("address", 255),
            Field("plan_id", ID, parent="insurance_plan"),
        ),
        checks={"chk_patient_email": _EMAIL_FORMAT_CHECK},
    ),
    Table(
        "doctor",
        (
            _id("doctor_id"),
            _text_field("full_name", 150, required=True),
            _text_field("email", 255),
            _text_field("phone", 30),
        ),
        checks={"chk_doctor_email": _EMAIL_FORMAT_CHECK},
        embedded=Field("specialties", "array<string>"),
    ),
    Table(
        "doctor_specialty",
        (_id("doctor_id", "doctor"), _id("specialty_id", "specialty")),
        key_width=2,
    ),
    Table(
        "medication_form",
        (_id("form_id"), _text_field("form_name", 50, required=True)),
        unique=("form_name",),
    ),
    Table(
        "medication",
        (
            _id("med_id"),
            _text_field("med_name", 150, required=True),
            _text_field("notes", 255),
        ),
    ),
    Table(
        "medication_variant",
        (
            _id("variant_id"),
            _id("med_id", "medication"),
            _id("form_id", "medication_form"),
            _text_field("strength", 50, required=True),
        ),
        unique=("med_id", "form_id", "strength"),
        checks={"chk_mv_strength": "strength <> ''"},
        embedded=Field("form_name", TEXT),
    ),
    Table(
        "appointment",
        (
            _id("appt_id"),
            _id("patient_id", "patient"),
            _id("doctor_id", "doctor"),
            Field("starts_at", TIME, required=True),
            Field("ends_at", TIME),
            _text_field("status", 20, default="scheduled"),
            _text_field("reason", 255),
        ),
        checks={
            "chk_appt_status": _enum_check("status", APPOINTMENT_STATUSES),
            "chk_appt_time": "ends_at >= starts_at",
        },
        dated_by="starts_at",
        first_id=101,
    ),
    Table(
        "appointment_room",
        (_id("appt_id", "appointment"), _id("room_id", "care_room")),
        key_width=2,
    ),
    Table(
        "prescription",
        (
            _id("rx_id"),
            _id("appt_id", "appointment"),
            _id("variant_id", "medication_variant"),
            _text_field("dosage", 100),
            _text_field("route", 50, default="oral"),
            _text_field("frequency", 100, default="once daily"),
            _text_field("instructions", 255),
            Field("quantity", INT, default=0),
        ),
        checks={
            "chk_rx_quantity": "quantity >= 0",
            "chk_rx_route": _enum_check("route", ROUTES),
        },
        first_id=1001,
    ),
    Table(
        "billing",
        (
            _id("bill_id"),
            _id("appt_id", "appointment"),
            Field("amount", MONEY, required=True),
            _text_field("payment_status", 20, default="unpaid"),
            _text_field("payment_method", 50, default="cash"),
            Field("billing_date", DATE, required=True),
        ),
        checks={
            "chk_billing_amount": "amount >= 0",
            "chk_billing_status": _enum_check("payment_status", PAYMENT_STATUSES),
            "chk_billing_method": _enum_check("payment_method", PAYMENT_METHODS),
        },
        dated_by="billing_date",
        first_id=2001,
    ),
    Table(
        "lab_test",
        (
            _id("test_id"),
            _id("appt_id", "appointment"),
            _text_field("test_name", 150, required=True),
            _text_field("status", 30, default="pending"),
            Field("test_date", DATE),
        ),
        checks={"chk_test_status": _enum_check("status", TEST_STATUSES)},
        embedded=Field(
            "results", "array<struct<result_id: bigint, result_detail: string>>"
        ),
        dated_by="test_date",
    ),
    Table(
        "lab_test_result",
        (
            _id("result_id"),
            _id("test_id", "lab_test"),
            _text_field("result_detail", 255),
        ),
    ),
)

TABLES: Mapping[str, Table] = {table.name: table for table in _TABLE_DEFINITIONS}

# The stored layout denormalizes these four into doctor, medication_variant and lab_test.
SIDE_TABLES = ("specialty", "doctor_specialty", "medication_form", "lab_test_result")
STORED_TABLES: Mapping[str, Table] = {
    name: table for name, table in TABLES.items() if name not in SIDE_TABLES
}

# Audit log of all changes to appointments, bills and prescriptions. Dumps and requests never write to it directly. The
# stored layout extends the database server's columns with the ``seq`` of the originating inbox message, if any.
AUDIT_TABLE = Table(
    "audit_log",
    (
        _id("log_id"),
        _text_field("entity_name", 64, required=True),
        Field("entity_id", ID),
        _text_field("action", 16, required=True),
        Field("performed_at", TIME, required=True),
        _text_field("details", 1024),
    ),
    embedded=Field("seq", ID),
)

_REQUEST_FORM_DDL = (
    f"struct<starts_at: {TIME}, ends_at: {TIME}, reason: string, amount: {MONEY}, payment_status: string,"
    " payment_method: string, dosage: string, route: string, frequency: string, instructions: string, quantity: int,"
    " full_name: string, email: string, phone: string, med_name: string, form_type: string, strength: string,"
    " notes: string, room_name: string, room_type: string>"
)
_ROW_IMAGE_DDL = (
    f"struct<starts_at: {TIME}, ends_at: {TIME}, status: string, reason: string, amount: {MONEY},"
    " payment_status: string, payment_method: string, billing_date: date, dosage: string, route: string,"
    " frequency: string, instructions: string, quantity: int>"
)

# The message log containing requests, row changes and dump lines.
INBOX = "inbox"
INBOX_DDL = (
    f"seq bigint, sent_at {TIME}, action string, target string, patient_id bigint, doctor_id bigint, appt_id bigint,"
    " bill_id bigint, rx_id bigint, med_id bigint, variant_id bigint, room_id bigint,"
    f" form {_REQUEST_FORM_DDL}, old_row {_ROW_IMAGE_DDL}, new_row {_ROW_IMAGE_DDL}, record string"
)

# A second, request-only log with its own sequence numbers. Its requests are applied after all inbox requests.
FOLLOWUP = "followup"
FOLLOWUP_DDL = (
    f"seq bigint, sent_at {TIME}, action string, patient_id bigint, doctor_id bigint, appt_id bigint, bill_id bigint,"
    f" med_id bigint, room_id bigint, form {_REQUEST_FORM_DDL}"
)

# Message log schemas, in processing order.
MESSAGE_LOGS: Mapping[str, str] = {INBOX: INBOX_DDL, FOLLOWUP: FOLLOWUP_DDL}
