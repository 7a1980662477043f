"""Test that streaming results match batch results across micro-batches, restarts and replays."""

import os
import time

import pytest
from ambula.streaming.changes import (
    stream_audit,
    stream_bill_upserts,
    stream_hourly_activity,
)
from ambula.streaming.intake import stream_load_intake
from tests.support.tables import add_file, at, collect_multiset, change, line, request

pytestmark = pytest.mark.background


def test_ingests_file_with_old_modification_time(spark, folder, output):
    source = folder(inbox=[change(2, "DELETE", "billing", bill_id=1)])
    stream_audit(spark, source, output)
    os.utime(
        add_file(source, "inbox", [change(1, "DELETE", "billing", bill_id=2)]),
        (10**9, 10**9),
    )

    assert sorted(collect_multiset(stream_audit(spark, source, output), "seq")) == [
        (1,),
        (2,),
    ]


def test_intake_column_error_takes_precedence_over_negative_amount(spark, folder):
    bill = {"bill_id": 1, "appt_id": 1, "amount": "-5.00"}
    inbox = [line(1, "billing", bill), line(2, "billing", bill | {"appt_id": None})]

    counts_df = stream_load_intake(spark, folder(inbox=inbox))

    assert sorted(collect_multiset(counts_df)) == [
        ("billing", "check", 1),
        ("billing", "column", 1),
    ]


def test_stream_without_input_files_returns_empty_table(spark, tmp_path):
    (tmp_path / "inbox.parquet").mkdir()
    assert stream_hourly_activity(spark, str(tmp_path)).isEmpty()
    assert stream_audit(spark, str(tmp_path)).isEmpty()
