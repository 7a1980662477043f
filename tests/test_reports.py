"""Test parameters and edge cases of the reports and data quality checks."""

import unicodedata
from collections import Counter
from datetime import date, datetime
from decimal import Decimal

import pytest

from ambula.functions.text import normalize_name
from ambula.plans.quality.constraints import column_violations, key_violations
from ambula.plans.quality.scorecard import integrity_check_run
from ambula.plans.reports.appointments import upcoming_appointments, upcoming_calendar
from ambula.plans.reports.billing import bill_records, invoice_run
from ambula.plans.reports.doctors import avg_duration_per_doctor
from ambula.plans.reports.people import name_index
from ambula.plans.reports.revenue import (
    doctor_revenue_rank,
    monthly_revenue,
    top_doctors,
)
from ambula.plans.reports.rooms import resolve_room_names, room_schedule
from ambula.plans.reports.search import (
    search_appointments_by_date,
    search_appointments_by_doctor,
    search_patients,
)
from ambula.plans.reports.views import VIEWS, patients_billed_over, run_sql
from ambula.plans.scheduling.availability import free_slots
from ambula.plans.scheduling.conflicts import room_double_bookings
from tests.support.front_desk import plain
from tests.support.tables import (
    at,
    collect_multiset,
    make_df,
    money,
    query_duckdb,
    request,
    run_reference_query,
    collect_tuples,
)

pytestmark = pytest.mark.background

PEOPLE = {
    "patient": [{"patient_id": 1, "full_name": "Ana"}],
    "doctor": [{"doctor_id": 1, "full_name": "Béla"}],
}


def make_appointment(appt_id, starts_at, ends_at=None, doctor_id=1):
    return {
        "appt_id": appt_id,
        "patient_id": 1,
        "doctor_id": doctor_id,
        "starts_at": starts_at,
        "ends_at": ends_at,
    }


def test_normalize_name_matches_unicode_decomposition(spark):
    names = [
        "Zoé",
        "ZOÉ ",
        "İpek",
        "Nguyễn",
        "Łódź",
        "Straße",
        "Ёлка Й",
        "Άννα",
        "ガブ",
        "Å",
        "😀",
        "",
    ]
    normalized_df = make_df(spark, [(name,) for name in names], "name string").select(
        "name", normalize_name("name")
    )
    assert dict(collect_tuples(normalized_df)) == {name: plain(name) for name in names}


def test_search_terms(spark, folder):
    names = ["Zoé", "Zoéy", "a\\b", "a.b", "Line\nbreak", "Κώστας"]
    source = folder(
        patient=[
            {"patient_id": patient_id, "full_name": name}
            for patient_id, name in enumerate(names)
        ]
    )
    expected = {
        "zoe": [0, 1],
        "z_É": [0, 1],
        "o_y": [1],
        "\\": [2],
        "a.": [3],
        "e%k": [4],
        "ΚΩΣ": [5],
    }

    matches = collect_tuples(
        search_patients(spark, source, [*expected, "\tzoe\n", "", "nobody"]),
        "term",
        "patient_id",
    )

    assert sorted(matches) == sorted(
        (term, patient_id)
        for term, patient_ids in expected.items()
        for patient_id in patient_ids
    )
    assert search_patients(spark, source, []).isEmpty()


@pytest.mark.parametrize(
    "search", [search_appointments_by_date, search_appointments_by_doctor]
)
def test_blank_search_returns_no_rows(spark, cramped, search):
    assert search(spark, cramped, " ").isEmpty()


def test_upcoming_week_boundaries(spark, folder):
    starts = [
        at("23:59:59", 1),
        at("00:00", 2),
        at("08:00", 2),
        at("07:59:59", 9),
        at("08:00", 9),
        at("00:00", 10),
    ]
    source = folder(
        **PEOPLE,
        appointment=[
            make_appointment(appt_id, start) for appt_id, start in enumerate(starts)
        ]
    )

    assert collect_tuples(
        upcoming_appointments(spark, source, at("08:00", 2)), "appt_id"
    ) == [(2,), (3,)]
    assert collect_tuples(
        upcoming_calendar(spark, source, at("08:00", 2)), "appt_id"
    ) == [(1,), (2,), (3,), (4,)]
    assert collect_tuples(
        search_appointments_by_date(spark, source, " 2025-06-02 "), "appt_id"
    ) == [(2,), (1,)]


def test_durations_truncate_and_averages_round_half_away_from_zero(spark, folder):
    dst_appointment = make_appointment(
        1, datetime(2025, 3, 9, 1, 30), datetime(2025, 3, 9, 3, 30, 59), doctor_id=2
    )
    nonpositive_duration_rows = [make_appointment(2, at("10:02:10"), at("10:00:50"))]
    nonpositive_duration_rows += [
        make_appointment(appt_id, at("09:00"), at("09:00")) for appt_id in range(3, 34)
    ]
    doctors = [{"doctor_id": doctor_id, "full_name": "Béla"} for doctor_id in (1, 2)]
    source = folder(
        doctor=doctors, appointment=[dst_appointment, *nonpositive_duration_rows]
    )

    assert collect_tuples(
        avg_duration_per_doctor(spark, source), "avg_duration_min"
    ) == [(120,), (Decimal("-0.0313"),)]


def test_tied_doctors_share_a_rank(spark, folder):
    amounts = {
        1: "99999999.99",
        2: "5000",
        3: "5000",
        4: "4999.99",
        6: "-0.01",
        7: "-7000",
    }
    source = folder(
        doctor=[{"doctor_id": key, "full_name": "Béla"} for key in range(1, 8)],
        appointment=[
            make_appointment(key, at("09:00"), doctor_id=key) for key in amounts
        ],
        billing=[
            {
                "bill_id": key,
                "appt_id": key,
                "amount": money(amount),
                "billing_date": date(2020 + key, 1, 1),
            }
            for key, amount in amounts.items()
        ],
    )

    ranks = dict(
        collect_tuples(doctor_revenue_rank(spark, source), "doctor_id", "billing_rank")
    )

    assert ranks == {1: 1, 2: 2, 3: 2, 4: 4, 5: 5, 6: 6, 7: 7}
    assert collect_tuples(top_doctors(spark, source, limit=2), "doctor_id") == [
        (1,),
        (2,),
    ]
    assert collect_tuples(monthly_revenue(spark, source, year=2022)) == [
        ("2022-01", 1, 5000)
    ]


def test_reports_filter_by_ids(spark, sample):
    invoices = run_reference_query(sample, "invoice_run")
    bill_ids = sorted(row[0] for row in invoices)[:2]
    bill_ids_df = make_df(
        spark, [(bill_id,) for bill_id in bill_ids * 2], "bill_id bigint"
    )

    assert set(collect_multiset(invoice_run(spark, sample, bill_ids=bill_ids))) == {
        row for row in invoices if row[0] in bill_ids
    }
    assert sorted(
        collect_tuples(bill_records(spark, sample, bill_ids_df), "bill_id")
    ) == [(bill_id,) for bill_id in bill_ids]
    assert bill_records(spark, sample, []).isEmpty()
    schedules = run_reference_query(sample, "room_schedule")
    assert set(collect_multiset(room_schedule(spark, sample, [1]))) == {
        row for row in schedules if row[0] == 1
    }
    assert collect_tuples(resolve_room_names(spark, sample, [-1, -1])) == [
        (-1, "Unknown")
    ]


def test_name_index_validates_entity(spark, folder):
    source = folder(**PEOPLE)
    assert collect_tuples(name_index(spark, source, "patient")) == [(1, "Ana")]
    with pytest.raises(ValueError, match="entity must be one of"):
        name_index(spark, source, "billing")


def test_run_sql_registers_tables_and_views(spark, cramped):
    session = spark.newSession()
    sql = "SELECT count(*), max(quantity) FROM prescription JOIN appointment USING (appt_id)"

    assert (
        collect_tuples(run_sql(session, cramped, sql)) == query_duckdb(cramped, sql)[1]
    )
    for view in VIEWS:
        report = view.removeprefix("vw_").replace("avg_appt", "avg")
        assert collect_multiset(session.table(view)) == run_reference_query(
            cramped, report
        ), view
    specialties_df = session.sql(
        "SELECT doctor_id, specialty_name FROM doctor_specialty JOIN specialty USING (specialty_id)"
    )
    expected_specialties = query_duckdb(
        cramped, "SELECT doctor_id, unnest(list_distinct(specialties)) FROM doctor"
    )[1]
    assert sorted(collect_tuples(specialties_df)) == sorted(expected_specialties)
    expected = {
        row for row in run_reference_query(cramped, "billing_per_patient") if row[2] > 0
    }
    assert (
        set(collect_multiset(patients_billed_over(session, cramped, Decimal(0))))
        == expected
    )


def test_reports_handle_duplicate_rows(spark, folder):
    source = folder(
        patient=PEOPLE["patient"] * 2,
        appointment=[
            make_appointment(appt_id, at("09:00"), at("09:30")) for appt_id in (1, 2)
        ],
        appointment_room=[{"appt_id": appt_id, "room_id": 1} for appt_id in (1, 1, 2)],
    )

    assert dict(
        collect_tuples(room_double_bookings(spark, source), "appt_id", "clash_count")
    ) == {1: 1, 2: 1}
    assert (
        dict(collect_tuples(integrity_check_run(spark, source)))["duplicate_patients"]
        == 1
    )


def test_column_and_key_violations(spark, folder):
    variant = {"med_id": 1, "form_id": 1}
    source = folder(
        patient=[
            {"patient_id": 1, "full_name": "😀" * 150},
            {"patient_id": 1, "phone": " " * 31},
        ],
        appointment_room=[
            {"appt_id": 1, "room_id": room_id} for room_id in (1, 2, 2, 2)
        ],
        medication_variant=[
            variant | {"variant_id": variant_id, "strength": strength}
            for variant_id, strength in enumerate(["5 mg", "5 MG", "5 mg "])
        ],
    )

    assert sorted(collect_tuples(column_violations(spark, source))) == [
        ("patient", "1", "full_name", "required"),
        ("patient", "1", "phone", "too_long"),
    ]
    assert sorted(collect_tuples(key_violations(spark, source))) == [
        ("appointment_room", "1,2", "primary", "1,2", 3),
        ("medication_variant", "0", "unique", "1,1,5 mg", 2),
        ("patient", "1", "primary", "1", 2),
    ]


def test_composed_and_decomposed_hangul_names_compare_equal(spark):
    names = ["김하나 É😀", unicodedata.normalize("NFD", "김하나 É😀"), "가힣"]
    normalized_df = make_df(spark, [(name,) for name in names], "name string").select(
        normalize_name("name")
    )
    assert collect_multiset(normalized_df) == Counter((plain(name),) for name in names)
