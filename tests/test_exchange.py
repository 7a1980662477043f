"""Round-trip tests for exporting and importing tables through files and a relational database."""

from contextlib import closing
from datetime import date, datetime
from pathlib import Path

import pytest
from ambula.plans.changes.audit import audit_trail
from ambula.plans.exchange.csv_exchange import export_tables, import_tables
from ambula.plans.reports.doctors import specialty_monthly_report
from ambula.schema import TABLES
from ambula.sources.layout import flatten_tables
from ambula.sources.snapshot import open_snapshot
from tests.support.tables import collect_multiset, change, money

# Synthetic strings that exercise CSV parsing edge cases.
EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    "NULL",
    '""',
    '"',
    "\\",
    '\\"',
    "\\N",
    " a, b ",
    "a\nb",
    "a\rb",
    "a\r\nb",
]
EDGE_CASE_STRINGS += ["\r", "\n", "#", "\0", "﻿ミラ 😀", "\t", '","', "x" * 70_000]
BILLING_HEADER = "bill_id,appt_id,amount,payment_status,payment_method,billing_date\n"


@pytest.mark.parametrize("file_format", ["csv", "json", "orc"])
def test_file_round_trip_is_lossless(spark, folder, tmp_path, output, file_format):
    tables = {
        "patient": [
            {
                "patient_id": -index,
                "full_name": text or "",
                "email": text,
                "address": text,
                "dob": date(1500, 2, 28),
            }
            for index, text in enumerate(EDGE_CASE_STRINGS)
        ],
        "appointment": [
            {"appt_id": 2**62 + index, "patient_id": 1, "doctor_id": 1, "reason": text}
            | {
                "starts_at": datetime(2025, 3, 9, 2, 30, 0, index),
                "ends_at": datetime(9999, 12, 31, 23, 59, 59),
            }
            for index, text in enumerate(EDGE_CASE_STRINGS)
        ],
        "billing": [
            {
                "bill_id": 1,
                "appt_id": 1,
                "amount": money("-99999999.99"),
                "billing_date": date(9999, 12, 31),
            }
        ],
    }
    export_dir = str(tmp_path / "files")

    export_tables(spark, folder(**tables), export_dir, file_format=file_format)
    import_tables(spark, export_dir, output, file_format=file_format)

    imported = open_snapshot(spark, output)
    for name, rows in tables.items():
        assert collect_multiset(imported[name]) == collect_multiset(
            rows, *TABLES[name].columns
        ), name


@pytest.mark.parametrize(
    "text",
    [
        BILLING_HEADER + "1,1,free,paid,cash,2025-01-01\n",
        BILLING_HEADER + "1,1,5.00,paid,cash\n",
        BILLING_HEADER + "1,1,5.00,paid,cash,2025-02-30\n",
        BILLING_HEADER + "1,,5.00,paid,cash,2025-01-01\n",
        BILLING_HEADER.replace("bill_id,appt_id", "appt_id,bill_id")
        + "1,2,5.00,paid,cash,2025-01-01\n",
    ],
    ids=["mistyped", "short", "impossible date", "missing value", "swapped columns"],
)
def test_import_fails_on_schema_violation(spark, tmp_path, output, text):
    (tmp_path / "billing").mkdir()
    (tmp_path / "billing" / "part.csv").write_text(text)

    with pytest.raises(Exception, match="MALFORMED|is required|header"):
        import_tables(spark, str(tmp_path), output, ["billing"])
    assert not (Path(output) / "_versions").exists()


def execute(spark, url, sql):
    with closing(spark._jvm.java.sql.DriverManager.getConnection(url)) as connection:
        connection.createStatement().execute(sql)


@pytest.fixture(scope="module")
def flat_tables(spark, cramped):
    return flatten_tables(open_snapshot(spark, cramped))
