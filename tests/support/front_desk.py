"""Reference implementation that applies requests sequentially to in-memory tables."""

from __future__ import annotations

import re
import unicodedata

FIRST_IDS = {"appointment": 101, "prescription": 1001, "billing": 2001}
ID_COLUMNS = {
    "patient": "patient_id",
    "care_room": "room_id",
    "medication": "med_id",
    "medication_form": "form_id",
    "medication_variant": "variant_id",
    "appointment": "appt_id",
    "prescription": "rx_id",
    "billing": "bill_id",
}
PAYMENT_METHODS = ("cash", "card", "insurance", "check", "online")
ROUTES = (
    "oral",
    "intravenous",
    "intramuscular",
    "topical",
    "inhalation",
    "subcutaneous",
)


def plain(name: str) -> str:
    decomposed = unicodedata.normalize("NFD", name)
    return "".join(
        char for char in decomposed if not unicodedata.category(char).startswith("M")
    ).lower()


def distinct_sorted_messages(inbox: list[dict], *actions: str) -> list[dict]:
    """Return the messages with the given actions, deduplicated and sorted by ``seq``."""
    messages = {
        message["seq"]: message for message in inbox if message["action"] in actions
    }
    return [messages[seq] for seq in sorted(messages)]


def is_before(left, right) -> bool:
    return left is not None and right is not None and left < right


def is_invalid_choice(value: str | None, choices: tuple[str, ...]) -> bool:
    return value is not None and value.lower() not in choices


def is_invalid_email(email: str | None) -> bool:
    return email is not None and not re.search(r"@.*\.", email, re.DOTALL)


def joined(*parts) -> str | None:
    return None if None in parts else "".join(map(str, parts))


class RequestRejected(Exception):
    pass


def reject_if(condition: bool, error: str) -> None:
    if condition:
        raise RequestRejected(error)


class RequestPayload(dict):
    """Request fields with attribute access; missing fields return None."""

    __getattr__ = dict.get

    def pick(self, *names: str) -> dict:
        return {name: self.get(name) for name in names}

    def check_columns(self, *required: str, **max_lengths: int) -> None:
        too_long = any(
            len(self.get(name) or "") > max_length
            for name, max_length in max_lengths.items()
        )
        reject_if(too_long or None in self.pick(*required).values(), "column")


class ReferenceRequestProcessor:
    """Test oracle whose ``tables``, ``outcomes`` and ``audit`` hold the expected job output after :meth:`take`."""

    def __init__(self, tables: dict[str, list[dict]], policy: str = "no_past") -> None:
        self.tables = {
            name: [dict(row) for row in rows] for name, rows in tables.items()
        }
        variants = tables["medication_variant"]
        self.tables["medication_form"] = [
            RequestPayload(row).pick("form_id", "form_name") for row in variants
        ]
        self.policy = policy
        self.outcomes: list[dict] = []
        self.audit: list[tuple] = []

    def take(self, *actions: str, source: str = "inbox") -> ReferenceRequestProcessor:
        for message in distinct_sorted_messages(self.tables[source], *actions):
            request = RequestPayload(
                message | (message.get("form") or {}), source=source
            )
            self.outcome = request | {
                "outcome": "no_op",
                "error": None,
                "new_id": None,
                "rows_removed": 0,
            }
            self.outcomes.append(self.outcome)
            try:
                self.outcome["new_id"] = getattr(self, request.action)(request)
            except RequestRejected as exc:
                self.outcome |= {"outcome": "refused", "error": str(exc)}
        return self

    def find(self, table: str, column: str, value) -> list[dict]:
        return [row for row in self.tables[table] if row[column] == value]

    def log(self, table: str, row: dict, action: str, *parts) -> None:
        self.outcome["details"] = joined(*parts)
        seq = self.outcome["seq"] if self.outcome["source"] == "inbox" else None
        entry = (
            table,
            row[ID_COLUMNS[table]],
            action,
            self.outcome["sent_at"],
            joined(*parts),
            seq,
        )
        self.audit.append((len(self.audit) + 1, *entry))

    def insert(self, table: str, row: dict) -> int:
        key = ID_COLUMNS[table]
        row[key] = max(
            (existing[key] + 1 for existing in self.tables[table]),
            default=FIRST_IDS.get(table, 1),
        )
        self.tables[table].append(row)
        self.outcome["outcome"] = "applied"
        return row[key]

    def remove(self, table: str, column: str, value) -> None:
        for row in sorted(
            self.find(table, column, value),
            key=lambda row: row.get(ID_COLUMNS.get(table), 0),
        ):
            self.tables[table].remove(row)
            self.outcome |= {
                "outcome": "applied",
                "rows_removed": self.outcome["rows_removed"] + 1,
            }
            if table == "appointment":
                self.log(
                    table,
                    row,
                    "DELETE",
                    "deleted appointment for patient=",
                    row["patient_id"],
                )
            elif table in ("billing", "prescription"):
                self.log(
                    table, row, "DELETE", f"deleted {table} for appt=", row["appt_id"]
                )

    def add_patient(self, request: RequestPayload) -> int:
        request.check_columns("full_name", full_name=150, email=255, phone=30)
        reject_if(is_invalid_email(request.email), "check")
        return self.insert("patient", request.pick("full_name", "email", "phone"))

    def add_room(self, request: RequestPayload) -> int:
        request.check_columns("room_name", room_name=50, room_type=100, notes=255)
        return self.insert(
            "care_room",
            request.pick("room_name", "room_type") | {"notes": request.notes or ""},
        )

    def add_medication(self, request: RequestPayload) -> int:
        request.check_columns(
            "med_name",
            "form_type",
            "strength",
            med_name=150,
            form_type=50,
            strength=50,
            notes=255,
        )
        reject_if(request.strength == "", "check")
        med_id = self.insert(
            "medication", {"med_name": request.med_name, "notes": request.notes or ""}
        )
        named_forms = [
            row
            for row in self.tables["medication_form"]
            if row["form_name"] is not None
        ]
        matching_forms = [
            row
            for row in named_forms
            if plain(row["form_name"]) == plain(request.form_type)
        ]
        dosage_form = min(
            matching_forms,
            key=lambda row: row["form_id"],
            default={"form_name": request.form_type},
        )
        if not matching_forms:
            self.insert("medication_form", dosage_form)
        self.insert(
            "medication_variant",
            {"med_id": med_id, "strength": request.strength, **dosage_form},
        )
        return med_id

    def schedule_appointment(self, request: RequestPayload) -> int:
        bookings = self.find("appointment", "doctor_id", request.doctor_id)
        has_overlap = any(
            is_before(row["starts_at"], request.ends_at)
            and is_before(request.starts_at, row["ends_at"])
            for row in bookings
        )
        if self.policy == "strict":
            reject_if(
                None in (request.starts_at, request.ends_at),
                "Start time and end time are required",
            )
            reject_if(
                request.ends_at <= request.starts_at,
                "End time must be after the start time",
            )
            reject_if(
                has_overlap,
                "This doctor already has an appointment during the selected time range",
            )
        else:
            is_past = self.policy == "no_past" and is_before(
                request.starts_at, request.sent_at
            )
            reject_if(is_past, "Cannot schedule appointment in the past")
            is_open_ended = any(
                None in (row["ends_at"], request.ends_at) for row in bookings
            )
            reject_if(
                has_overlap or is_open_ended, "Overlapping appointment for this doctor"
            )
        request.check_columns("patient_id", "doctor_id", "starts_at", reason=255)
        reject_if(is_before(request.ends_at, request.starts_at), "check")
        reject_if(
            not self.find("patient", "patient_id", request.patient_id), "foreign_key"
        )
        reject_if(
            not self.find("doctor", "doctor_id", request.doctor_id), "foreign_key"
        )
        row = request.pick(
            "patient_id", "doctor_id", "starts_at", "ends_at", "reason"
        ) | {"status": "scheduled"}
        self.insert("appointment", row)
        self.log(
            "appointment",
            row,
            "INSERT",
            "patient=",
            request.patient_id,
            ",doctor=",
            request.doctor_id,
        )
        return row["appt_id"]

    def assign_room(self, request: RequestPayload) -> None:
        request.check_columns("appt_id", "room_id")
        assignment = request.pick("appt_id", "room_id")
        reject_if(assignment in self.tables["appointment_room"], "duplicate")
        reject_if(
            not self.find("appointment", "appt_id", request.appt_id), "foreign_key"
        )
        reject_if(not self.find("care_room", "room_id", request.room_id), "foreign_key")
        self.tables["appointment_room"].append(assignment)
        self.outcome["outcome"] = "applied"

    def prescribe(self, request: RequestPayload) -> int:
        variant_ids = [
            row["variant_id"]
            for row in self.find("medication_variant", "med_id", request.med_id)
        ]
        reject_if(not variant_ids, "no_variant")
        request.check_columns(
            "appt_id", dosage=100, frequency=100, route=50, instructions=255
        )
        reject_if(
            is_before(request.quantity, 0) or is_invalid_choice(request.route, ROUTES),
            "check",
        )
        reject_if(
            not self.find("appointment", "appt_id", request.appt_id), "foreign_key"
        )
        row = request.pick("appt_id", "dosage", "route", "frequency", "quantity")
        row |= {
            "variant_id": min(variant_ids),
            "instructions": request.instructions or "",
        }
        self.insert("prescription", row)
        self.log(
            "prescription",
            row,
            "INSERT",
            "variant=",
            min(variant_ids),
            ",quantity=",
            request.quantity,
        )
        return row["rx_id"]

    def add_bill(self, request: RequestPayload) -> int:
        reject_if(is_before(request.amount, 0), "Billing amount cannot be negative")
        self.check_bill(request)
        reject_if(
            not self.find("appointment", "appt_id", request.appt_id), "foreign_key"
        )
        row = request.pick("appt_id", "amount", "payment_status", "payment_method") | {
            "billing_date": request.sent_at.date()
        }
        self.insert("billing", row)
        self.log(
            "billing",
            row,
            "INSERT",
            "amount=",
            request.amount,
            ",status=",
            request.payment_status,
        )
        return row["bill_id"]

    def bill_appointment(self, request: RequestPayload) -> int:
        reject_if(
            not self.find("appointment", "appt_id", request.appt_id),
            "Appointment does not exist",
        )
        return self.add_bill(RequestPayload(request, payment_status="unpaid"))

    def check_bill(self, bill: RequestPayload) -> None:
        bill.check_columns("appt_id", "amount", payment_status=20, payment_method=50)
        has_invalid_choice = is_invalid_choice(
            bill.payment_status, ("paid", "unpaid")
        ) or is_invalid_choice(bill.payment_method, PAYMENT_METHODS)
        reject_if(bill.amount < 0 or has_invalid_choice, "check")

    def overwrite_bill(self, bill_id: int, updates: dict) -> None:
        for bill in self.find("billing", "bill_id", bill_id):
            self.check_bill(RequestPayload(bill | updates))
            self.log(
                "billing",
                bill,
                "UPDATE",
                "status:",
                bill["payment_status"],
                "->",
                updates["payment_status"],
            )
            bill |= updates
            self.outcome |= {"outcome": "applied", "amount_left": bill["amount"]}

    def update_bill(self, request: RequestPayload) -> None:
        self.overwrite_bill(
            request.bill_id, request.pick("amount", "payment_status", "payment_method")
        )

    def mark_bill_paid(self, request: RequestPayload) -> None:
        self.overwrite_bill(
            request.bill_id,
            {"payment_status": "paid", "payment_method": request.payment_method},
        )

    def delete_bill(self, request: RequestPayload) -> None:
        self.remove("billing", "bill_id", request.bill_id)

    def delete_patient(self, request: RequestPayload) -> None:
        is_referenced = all(
            self.find(table, "patient_id", request.patient_id)
            for table in ("patient", "appointment")
        )
        reject_if(is_referenced, "foreign_key")
        self.remove("patient", "patient_id", request.patient_id)

    def delete_appointment(self, request: RequestPayload) -> None:
        is_referenced = all(
            self.find(table, "appt_id", request.appt_id)
            for table in ("appointment", "lab_test")
        )
        reject_if(is_referenced, "foreign_key")
        for table in ("billing", "prescription", "appointment_room", "appointment"):
            self.remove(table, "appt_id", request.appt_id)

    def delete_medication(self, request: RequestPayload) -> None:
        variant_ids = {
            row["variant_id"]
            for row in self.find("medication_variant", "med_id", request.med_id)
        }
        for rx_id in sorted(
            row["rx_id"]
            for row in self.tables["prescription"]
            if row["variant_id"] in variant_ids
        ):
            self.remove("prescription", "rx_id", rx_id)
        self.remove("medication_variant", "med_id", request.med_id)
        self.remove("medication", "med_id", request.med_id)

    def delete_room(self, request: RequestPayload) -> None:
        self.remove("appointment_room", "room_id", request.room_id)
        self.remove("care_room", "room_id", request.room_id)
