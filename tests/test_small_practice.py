"""Test jobs against hand-computed results for a synthetic practice with nine appointments.

The data includes orphan rows, nulls, duplicate names, ties at row limits, and totals exactly at report thresholds.
"""

from collections import Counter
from datetime import date, timedelta
from decimal import Decimal

import pytest

from ambula.jobs import JOBS
from ambula.schema import TABLES
from tests.support.tables import (
    NOW,
    at,
    collect_multiset,
    change,
    money,
    request,
    collect_tuples,
    write_folder,
)

TODAY = NOW.date()

PLANS = [(7, "Heron Mutual"), (8, "Plover Care")]
ROOMS = [
    (31, "Birch", "Surgery", None),
    (32, "Larch", None, "Cold"),
    (33, "Rowan", None, None),
]
DOCTORS = [
    (21, "Dr Ash", "ash@clinic.example"),
    (22, "Dr Elm"),
    (23, "Dr Elm"),
    (24, "Dr Yew", None, "9"),
]
PATIENTS = [
    (11, "Ida", date(1990, 2, 3), "ida@home.example", "1", 'Dock 4, "B"', 7),
    (12, "Omar", None, None, "", None, 7),
    (13, "Pia", None, "none", None, "NULL", None),
    (14, "Ida", None, None, None, "", 99),
]
MEDICATIONS = [(41, "Sorbex"), (42, "SORBEX"), (43, "Tarnil")]
VARIANTS = [(52, 41, 1, "20 mg"), (51, 41, 1, "10 mg"), (53, 42, 1, "5 ml")]

# ID, patient ID, doctor ID, start time, duration in minutes, status. Patient 19 and doctor 29 do not exist.
APPOINTMENTS = [
    (1, 11, 21, at("08:00", 2), 10, "completed"),
    (2, 11, 21, at("08:00", 9), 30, "Completed"),
    (3, 12, 22, at("10:00", 9), 21, "completed"),
    (4, 13, 22, at("11:00", 16), 20, "cancelled"),
    (5, 12, 22, at("12:00", 16), 20, "scheduled"),
    (6, 11, 21, at("15:00", 18), None, "scheduled"),
    (7, 19, 24, at("09:00", 20), None, "cancelled"),
    (8, 13, 29, at("09:00", 21), 45, None),
    (9, 13, 21, at("12:00", 23), 20, "scheduled"),
]
APPOINTMENT_ROOMS = [(1, 32), (2, 32), (2, 31), (4, 31), (5, 39), (70, 31)]
PRESCRIPTIONS = [
    (61, 1, 51),
    (62, 1, 52),
    (63, 70, 52),
    (64, 3, 53),
    (65, 8, 53),
    (66, 3, 59),
]

# ID, appointment ID, amount, status, age in days.
BILLS = [
    (81, 1, "100", "paid", 14),
    (82, 1, "150", "unpaid", 30),
    (83, 2, "50", "Unpaid", 31),
    (84, 3, "300.01", "unpaid", 0),
    (85, 9, "200.01", "unpaid", 91),
    (86, 4, "199.99", None, 90),
    (87, 4, "0", "unpaid", 90),
    (88, 5, "0", "paid", -1),
    (89, 8, "-100", "paid", 5),
    (90, 70, "40", "unpaid", 5),
]
LAB_TESTS = [
    (95, 3, "Swab", "completed", date(2025, 6, 9)),
    (96, 3, "Panel", "pending", None),
]


def make_records(table, rows):
    return [dict(zip(TABLES[table].columns, row)) for row in rows]


@pytest.fixture(scope="module")
def practice(tmp_path_factory):
    appointments = [
        (*ids, start, duration and start + timedelta(minutes=duration), status)
        for *ids, start, duration, status in APPOINTMENTS
    ]
    bills = [
        (*ids, money(amount), status, None, TODAY - timedelta(age_days))
        for *ids, amount, status, age_days in BILLS
    ]
    tables = {
        "insurance_plan": PLANS,
        "care_room": ROOMS,
        "doctor": DOCTORS,
        "patient": PATIENTS,
        "medication": MEDICATIONS,
        "medication_variant": VARIANTS,
        "appointment": appointments,
        "appointment_room": APPOINTMENT_ROOMS,
        "prescription": PRESCRIPTIONS,
        "billing": bills,
        "lab_test": LAB_TESTS,
    }
    tables = {name: make_records(name, rows) for name, rows in tables.items()}
    tables["lab_test"][0]["results"] = [{"result_id": 1}]
    inbox = [
        request(1, "delete_appointment", appt_id=1),
        request(2, "delete_appointment", appt_id=3),
        change(6, "DELETE", "prescription", rx_id=61),
        change(
            5,
            "UPDATE",
            "prescription",
            new={"quantity": 9},
            rx_id=61,
            appt_id=1,
            variant_id=51,
        ),
        change(
            7,
            "UPDATE",
            "prescription",
            new={"quantity": 3},
            rx_id=62,
            appt_id=2,
            variant_id=52,
        ),
        change(
            8,
            "INSERT",
            "prescription",
            new={"quantity": 1},
            rx_id=67,
            appt_id=9,
            variant_id=53,
        ),
    ]
    return write_folder(tmp_path_factory.mktemp("small"), **tables, inbox=inbox)


# Patients 11 and 13 are billed exactly 300, and patient 12 is billed 300.01. Doctors 21 and 22 have four bills each,
# totalling 500.01 and exactly 500, and average exactly 20 and 20.3333 minutes per appointment. Medication 42 is
# prescribed exactly twice. Each entry maps a job name to (columns to compare, expected rows).
EXPECTED_ORDERED_RESULTS = {
    "top_patients": (
        ("patient_id", "total_billed", "invoices_count"),
        [(12, money("300.01"), 2), (11, 300, 3), (13, 300, 4), (14, 0, 0)],
    ),
    "appointment_list": (
        ("appt_id", "patient_name"),
        [
            (9, "Pia"),
            (6, "Ida"),
            (5, "Omar"),
            (4, "Pia"),
            (3, "Omar"),
            (2, "Ida"),
            (1, "Ida"),
        ],
    ),
    "appointments_without_room": (
        ("appt_id", "doctor_name"),
        [(9, "Dr Ash"), (6, "Dr Ash"), (3, "Dr Elm")],
    ),
    "appointments_without_prescription": (("appt_id",), [(9,), (6,), (5,), (4,), (2,)]),
    "unbilled_appointments": (("appt_id",), [(6,)]),
    "appointments_with_rooms": (
        ("appt_id", "room_name"),
        [(1, "Larch"), (2, "Birch"), (2, "Larch"), (4, "Birch")],
    ),
    "upcoming_appointments": (("appt_id",), [(5,), (6,)]),
    "upcoming_calendar": (("appt_id",), [(4,), (5,), (6,), (9,)]),
    "room_occupancy": (
        (),
        [(*ROOMS[0], 3, "In Use"), (*ROOMS[1], 2, "In Use"), (*ROOMS[2], 0, "Free")],
    ),
    "prescriptions_per_medication": (
        (),
        [(41, "Sorbex", 3), (42, "SORBEX", 2), (43, "Tarnil", 0)],
    ),
    "accounts_receivable": (
        ("patient_id", "unpaid_count", "total_due"),
        [(12, 1, money("300.01")), (13, 2, money("200.01")), (11, 2, 200)],
    ),
    "recent_monthly_revenue": (
        (),
        [("2025-06", 5, money("340.01")), ("2025-05", 2, 200), ("2025-03", 3, 400)],
    ),
}
EXPECTED_UNORDERED_RESULTS = {
    "billing_summary": ((), [(money("940.01"), 0, money("740.02"))]),
    "receivables_aging": (
        (),
        [
            (7, "0-30", "Heron Mutual", 2, 2, money("450.01")),
            (7, "31-60", "Heron Mutual", 1, 1, 50),
            (None, "61-90", None, 1, 1, 0),
            (None, "over 90", None, 1, 1, money("200.01")),
        ],
    ),
    "doctor_revenue_rank": (
        ("doctor_id", "billing_rank"),
        [(21, 1), (22, 2), (23, 3), (24, 3)],
    ),
    "patients_billed_over": (("patient_id",), [(12,)]),
    "doctors_with_long_visits": (
        ("doctor_id", "avg_duration_min"),
        [(22, Decimal("20.3333"))],
    ),
    "medications_prescribed_over": ((), [(41, "Sorbex", 3)]),
    "high_volume_doctors": ((), [(21, "Dr Ash", 4, money("500.01"))]),
    "sql_view_reports": (
        (),
        [
            ("patients_billed_over", 12, "Omar", money("300.01")),
            ("doctors_with_long_visits", 22, "Dr Elm", Decimal("20.3333")),
            ("medications_prescribed_over", 41, "Sorbex", 3),
            ("high_volume_doctors", 21, "Dr Ash", money("500.01")),
        ],
    ),
    "idle_doctors": ((), [(23, "Dr Elm")]),
    "completion_rate": ((), [(Decimal("33.3"),)]),
    "dashboard_kpis": ((), [(4, 9, 2, 3, 3, 2, 3, 4, 3, 6, Decimal("33.3"))]),
    "table_row_counts": (
        (),
        [
            ("insurance_plan", 2),
            ("patient", 4),
            ("doctor", 4),
            ("appointment", 9),
            ("billing", 10),
        ],
    ),
    "patient_directory": (
        (),
        [
            (11, "Ida", "ida@home.example", "1"),
            (12, "Omar", None, ""),
            (13, "Pia", "none", None),
            (14, "Ida", None, None),
        ],
    ),
    "people_directory": (
        ("entity", "person_id", "phone"),
        [
            *(
                ("patient", *contact)
                for contact in [(11, "1"), (12, ""), (13, None), (14, None)]
            ),
            *(
                ("doctor", *contact)
                for contact in [(21, None), (22, None), (23, None), (24, "9")]
            ),
        ],
    ),
    "patients_per_plan": (("plan_id", "patients_count"), [(7, 2), (8, 0)]),
    "patient_summary": (
        (),
        [
            (11, "Heron Mutual", 3, at("08:00", 9), at("15:00", 18), 2, 0, 300, 200),
            (
                12,
                "Heron Mutual",
                2,
                at("10:00", 9),
                NOW,
                2,
                1,
                money("300.01"),
                money("300.01"),
            ),
            (13, None, 3, None, at("12:00", 23), 1, 0, 300, money("200.01")),
            (14, None, 0, None, None, 0, 0, 0, 0),
        ],
    ),
    "room_utilization": (
        ("room_id", "avg_duration_min"),
        [(31, 25), (32, 20), (33, None)],
    ),
    "available_rooms": (("room_id",), [(32,), (33,)]),
    "default_variants": (
        (),
        [
            (41, "Sorbex", 51, "10 mg", 1),
            (42, "SORBEX", 53, "5 ml", 2),
            (43, "Tarnil", None, None, 0),
        ],
    ),
    "top_medications": (("times_prescribed",), [(5,)]),
    "lab_tests_by_status": (
        (),
        [
            ("completed", 1, date(2025, 6, 9), date(2025, 6, 9)),
            ("pending", 1, None, None),
        ],
    ),
    "orphan_appointments": (
        (),
        [(7, "patient", 19, at("09:00", 20)), (8, "doctor", 29, at("09:00", 21))],
    ),
    "foreign_key_violations": (
        ("row_key", "missing_id"),
        [
            ("14", 99),
            ("7", 19),
            ("8", 29),
            ("5,39", 39),
            ("70,31", 70),
            ("63", 70),
            ("66", 59),
            ("90", 70),
        ],
    ),
    "check_violations": (
        (),
        [("patient", 13, "chk_patient_email"), ("billing", 89, "chk_billing_amount")],
    ),
    "merge_prescription_changes": (
        ("rx_id", "appt_id", "quantity"),
        [
            (62, 2, 3),
            (63, 70, None),
            (64, 3, None),
            (65, 8, None),
            (66, 3, None),
            (67, 9, 1),
        ],
    ),
    "csv_table_exchange": (
        (),
        [
            (*PATIENTS[0], at("15:00", 18), 300),
            (*PATIENTS[1], NOW, money("300.01")),
            (*PATIENTS[2], at("12:00", 23), 300),
            (*PATIENTS[3], None, 0),
        ],
    ),
}


@pytest.mark.parametrize("job", EXPECTED_ORDERED_RESULTS)
def test_ordered_report(spark, practice, job):
    columns, expected = EXPECTED_ORDERED_RESULTS[job]
    assert collect_tuples(JOBS[job](spark, practice), *columns) == expected


@pytest.mark.parametrize("job", EXPECTED_UNORDERED_RESULTS)
def test_unordered_report(spark, practice, job):
    columns, expected = EXPECTED_UNORDERED_RESULTS[job]
    assert collect_multiset(JOBS[job](spark, practice), *columns) == Counter(expected)


def test_ties_at_limit_are_broken_by_lowest_id(spark, practice):
    assert collect_tuples(
        JOBS["top_patients"](spark, practice, limit=2), "patient_id"
    ) == [(12,), (11,)]
    assert collect_tuples(
        JOBS["appointments_with_rooms"](spark, practice, limit=2), "appt_id", "room_id"
    ) == [(1, 32), (2, 31)]
