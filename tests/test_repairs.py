"""Test what the repair and merge jobs write, beyond what their reference queries check. All people are fictional."""

import pytest

from ambula.plans.quality.identity import merge_duplicate_patients
from ambula.plans.quality.repair import repair_snapshot
from ambula.schema import STORED_TABLES
from ambula.sources.snapshot import open_snapshot
from tests.support.tables import NOW, collect_multiset, collect_tuples

pytestmark = pytest.mark.background


def make_appointment(appt_id, patient_id, status=None):
    return {
        "appt_id": appt_id,
        "patient_id": patient_id,
        "doctor_id": 1,
        "starts_at": NOW,
        "status": status,
    }


def test_repair_is_lossless_and_idempotent(spark, cramped, output):
    repair_snapshot(spark, cramped, output)

    original = open_snapshot(spark, cramped)
    repaired = open_snapshot(spark, output)
    for name, table in STORED_TABLES.items():
        multisets = (
            collect_multiset(repaired[output_table], *table.columns)
            for output_table in (name, f"{name}_quarantine")
        )
        assert next(multisets) + next(multisets) == collect_multiset(
            original[name], *table.columns
        ), name
    assert repair_snapshot(spark, output).isEmpty()


def test_repeated_junction_rows_are_duplicates_only_if_otherwise_valid(spark, folder):
    source = folder(
        patient=[
            {"patient_id": 1, "full_name": "Ana"},
            {"patient_id": 2, "full_name": "Bo", "email": "none"},
        ],
        doctor=[{"doctor_id": 1, "full_name": "Béla"}],
        care_room=[{"room_id": 1, "room_name": "Annex"}],
        appointment=[make_appointment(1, 1), make_appointment(2, 2)],
        appointment_room=[
            {"appt_id": appt_id, "room_id": 1} for appt_id in (1, 1, 1, 2, 2)
        ],
    )

    assert collect_multiset(repair_snapshot(spark, source)) == {
        ("patient", "2", "check"): 1,
        ("appointment", "2", "foreign_key"): 1,
        ("appointment_room", "2,1", "foreign_key"): 2,
        ("appointment_room", "1,1", "duplicate"): 2,
    }


def test_merge_reassigns_and_audits_appointments_once(spark, folder, output):
    patients = [
        {
            "patient_id": 1,
            "full_name": "Zoé Lind",
            "email": "",
            "phone": "5",
            "address": "",
        },
        {
            "patient_id": 2,
            "full_name": "ZOE LIND ",
            "email": "z@l.example",
            "phone": "5",
        },
        {
            "patient_id": 3,
            "full_name": "zoe lind",
            "email": "Z@L.example",
            "plan_id": 4,
        },
        {"patient_id": 4, "full_name": "Zoé Lind"},
    ]
    source = folder(
        patient=patients,
        appointment=[
            make_appointment(1, 1),
            make_appointment(2, 3, "Cancelled"),
            make_appointment(3, 3),
            make_appointment(4, 9),
        ],
    )

    first_run, second_run = (
        sorted(collect_tuples(merge_duplicate_patients(spark, source, output)))
        for _ in range(2)
    )

    tables = open_snapshot(spark, output)
    assert first_run == second_run
    assert first_run == [
        (1, "Zoé Lind", None, "z@l.example", "5", "", 4, 2, 2, 3),
        (4, "Zoé Lind", None, None, None, None, None, 0, 0, 0),
    ]
    assert sorted(collect_tuples(tables["appointment"], "appt_id", "patient_id")) == [
        (1, 1),
        (2, 1),
        (3, 1),
        (4, 9),
    ]
    assert sorted(collect_tuples(tables["merged_patients"])) == [(2, 1, 0), (3, 1, 2)]
    assert sorted(
        collect_tuples(tables["audit_log"], "log_id", "entity_id", "action", "details")
    ) == [
        (1, 2, "UPDATE", "status:Cancelled->Cancelled"),
        (2, 3, "UPDATE", None),
    ]
