"""Generate a small random practice dataset with frequent collisions. All names, contacts and malformed lines are synthetic.

IDs are drawn from ranges that extend slightly beyond the stored rows. This produces orphaned rows, requests that
reference rows created by earlier requests, and inserts whose IDs match previously dangling foreign keys.
"""

from __future__ import annotations

import json
from datetime import date, datetime, timedelta
from random import Random

from ambula.schema import DATE, ID, INT, MONEY, TABLES, TIME
from ambula.sources.inbox import REQUEST_FIELDS
from tests.support.tables import NOW, money

STORED_ROW_COUNTS = {
    "insurance_plan": 4,
    "care_room": 6,
    "patient": 30,
    "doctor": 8,
    "medication": 10,
    "medication_variant": 14,
    "appointment": 60,
    "prescription": 70,
    "billing": 60,
    "lab_test": 14,
}
_MAX_IDS = {TABLES[name].id_column: count for name, count in STORED_ROW_COUNTS.items()}

_NAMES = [
    "Zoé Vérin",
    "ZOE VERIN",
    "Zoé Vérin ",
    "Irén O'Bray",
    "Mäl Garth",
    "Вельра\nДон",
    "NULL",
    'A, "B"\\',
    "",
]
_TEXT_SAMPLES = {
    "full_name": _NAMES,
    "email": [
        "a@b.example",
        "A@B.example",
        "c@d.example",
        "e@f.example",
        "@.",
        "",
        "none",
    ],
    "phone": ["1", "2", "3", "4", "5", "", " 1"],
    "med_name": ["Calmol", "CÁLMOL", "Calmol ", "Dorvex", "Émulin"],
    "form_name": ["pill", "Pill", "gelée", "GELEE", "syrup", "foam", "FÖAM", "foam "],
    "specialty_name": ["Eye", "ÉYE", "Skin", "Lung", "lung", "Heart"],
    "strength": ["5 mg", "5 MG", "10 mg", "20 mg", ""],
    "status": [
        "scheduled",
        "completed",
        "completed",
        "Completed",
        "cancelled",
        "CANCELLED",
        "pending",
        "completed ",
    ],
    "payment_status": ["paid", "unpaid", "paid", "unpaid", "PAID", "Unpaid", "owed"],
    "payment_method": [
        "cash",
        "card",
        "Online",
        "check",
        "insurance",
        "CASH",
        "barter",
    ],
    "route": ["oral", "Topical", "inhalation", "oral", "ocular"],
}
_TEXT_SAMPLES["form_type"] = _TEXT_SAMPLES["form_name"]
_INVALID_VALUES = {
    ID: ["12x", "", "1.0", "+1", "9223372036854775808", 1.5, True],
    INT: ["two", 2147483648, " 1"],
    MONEY: ["12,50", "1.234", "123456789", ".5", "1e2"],
    DATE: ["2023-02-29", "0000-00-00", "2024-3-9", "2024-03-09 "],
    TIME: ["2024-03-09T14:05:00", "2024-03-09 24:00:00", "2024-03-09"],
}


class _PracticeGenerator(Random):
    def id(self, column: str) -> int:
        return self.randint(1, _MAX_IDS.get(column, 8) * 5 // 4 + 1)

    def time(self) -> datetime:
        if self.random() < 0.1:
            return datetime(self.choice([2024, 2025]), 3, 9, self.choice([1, 2, 3]), 30)
        return NOW + timedelta(
            days=self.choice([-1, 0, 0, 1, 1, 7]), minutes=10 * self.randint(-6, 75)
        )

    def value(self, column: str, data_type: str):
        if data_type == ID:
            return self.id(column)
        if data_type == INT:
            return self.choice([-1, 0, 1, 2, 7, 28])
        if data_type == MONEY:
            return money(
                self.choice(["-5", "0", "0.5", "120", "350", "600.25", "99999999.99"])
            )
        if data_type == DATE:
            return date(2025, 6, 16) - timedelta(
                self.choice([-3, 0, 30, 31, 60, 61, 90, 91, 200, 400])
            )
        if data_type == TIME:
            return self.time()
        return (
            "é" * 256
            if self.random() < 0.02
            else self.choice(_TEXT_SAMPLES.get(column, ["Earache", "Mole, left", ""]))
        )

    def row(
        self, column_types: dict[str, str], nullable: set[str], null_rate: float
    ) -> dict:
        row = {
            column: self.value(column, data_type)
            for column, data_type in column_types.items()
        }
        if "ends_at" in row:
            seconds = self.choice(
                [-610, 0, 80, 600, 600, 1200, 1200, 1800, 1800, 3600, 9000, 90_000]
            )
            row["ends_at"] = row["starts_at"] + timedelta(seconds=seconds)
        return {
            column: None if column in nullable and self.random() < null_rate else value
            for column, value in row.items()
        }

    def stored_row(self, table_name: str) -> dict:
        fields = TABLES[table_name].fields
        nullable = {field.name for field in fields if not field.required}
        return self.row(
            {field.name: field.type for field in fields}, nullable, null_rate=0.05
        )

    def request(self, action: str) -> dict:
        column_types = {
            field.name: field.type
            for table in TABLES.values()
            for field in table.fields
        }
        columns = REQUEST_FIELDS[action]
        values = self.row(
            {column: column_types.get(column) for column in columns},
            set(columns),
            null_rate=0.04,
        )
        ids = {
            column: values.pop(column) for column in columns if column.endswith("_id")
        }
        return {
            "action": action,
            "form": values if self.random() > 0.02 else None,
            **ids,
        }

    def change(self) -> dict:
        target = self.choice(["appointment", "billing", "prescription"])
        action = self.choice(["INSERT", "UPDATE", "UPDATE", "DELETE"])
        column_types = {field.name: field.type for field in TABLES[target].fields}
        old, new = (
            self.row(column_types, set(column_types), null_rate=0.05) for _ in range(2)
        )
        row_images = {
            "old_row": None if action == "INSERT" else old,
            "new_row": None if action == "DELETE" else new,
        }
        return {
            "action": action,
            "target": target,
            **row_images,
            **{key: new[key] for key in new if column_types[key] == ID},
        }

    def line(self) -> dict:
        target = self.choice(
            [*TABLES, "patient", "doctor", "appointment", "appointment", "medication"]
        )
        record = {"note": "undeclared"}
        for column, value in self.stored_row(target).items():
            random_draw = self.random()
            data_type = TABLES[target].field(column).type
            if random_draw < 0.03 and data_type in _INVALID_VALUES:
                record[column] = self.choice(_INVALID_VALUES[data_type])
            elif random_draw < 0.96:
                record[column] = (
                    value
                    if value is None or (data_type in (ID, INT) and random_draw < 0.8)
                    else str(value)
                )
        text = json.dumps(record, ensure_ascii=self.random() < 0.5)
        if self.random() < 0.03:
            text = self.choice(
                [None, "", text[:-5], f"[{text}]", f"{text} {text}", "null"]
            )
        if self.random() <= 0.01:
            target = self.choice([None, "ward"])
        return {"action": "load", "target": target, "record": text}


def generate_random_practice(
    seed: int, num_requests: int = 450, num_changes: int = 200, num_lines: int = 900
) -> dict[str, list[dict]]:
    """Generate tables with only primary key and not-null constraints enforced, plus a shuffled inbox with duplicates."""
    generator = _PracticeGenerator(seed)
    tables = {
        name: [
            generator.stored_row(name) | {TABLES[name].id_column: key}
            for key in range(1, count + 1)
            if key % 11 != 3
        ]
        for name, count in STORED_ROW_COUNTS.items()
    }
    assignments = {
        (generator.id("appt_id"), generator.id("room_id")) for _ in range(70)
    }
    tables["appointment_room"] = [
        {"appt_id": appt_id, "room_id": room_id}
        for appt_id, room_id in sorted(assignments)
    ]
    for doctor in tables["doctor"]:
        doctor["specialties"] = generator.choice(
            [None, [], [None], ["Eye"], ["Eye", "Eye", "eye"], ["Skin", None, "Eye"]]
        )
    for lab_test in tables["lab_test"]:
        lab_test["results"] = generator.choice(
            [
                None,
                [],
                [None],
                [{"result_id": lab_test["test_id"], "result_detail": None}],
            ]
        )
    for variant in tables["medication_variant"]:
        variant["form_id"] = generator.randint(1, 4)
        variant["form_name"] = (
            _TEXT_SAMPLES["form_name"][variant["form_id"] - 1]
            if generator.random() > 0.1
            else None
        )

    actions = [
        *REQUEST_FIELDS,
        *["schedule_appointment"] * 5,
        *["update_bill", "mark_bill_paid"] * 2,
    ]
    actions += [
        action
        for action in actions
        if action not in ("delete_room", "delete_medication")
    ]
    messages = [
        generator.request(generator.choice(actions)) for _ in range(num_requests)
    ]
    messages += [generator.change() for _ in range(num_changes)] + [
        generator.line() for _ in range(num_lines)
    ]
    generator.shuffle(messages)
    seq = -1000
    for message in messages:
        seq += generator.choice(
            [1, 1, 100, 2**19, 2**41 if generator.random() < 0.05 else 7]
        )
        message |= {
            "seq": seq,
            "sent_at": NOW + timedelta(minutes=generator.randint(-600, 120)),
        }
    inbox = messages + generator.sample(messages, len(messages) // 10)
    generator.shuffle(inbox)
    return tables | {"inbox": inbox}
