"""Test that change-feed jobs produce the same result regardless of batch boundaries and clock skew."""

import pytest

from ambula.plans.changes.audit import audit_trail
from ambula.plans.changes.history import bill_history, receivables_trend
from ambula.plans.changes.merge import merge_appointment_changes, refresh_doctor_billing
from ambula.sources.snapshot import open_snapshot
from tests.support.tables import (
    add_file,
    at,
    collect_multiset,
    change,
    money,
    read_folder,
    run_reference_query,
    collect_tuples,
)

pytestmark = pytest.mark.background


@pytest.mark.parametrize("job", [merge_appointment_changes, refresh_doctor_billing])
def test_incremental_runs_with_out_of_order_and_duplicate_events_match_full_run(
    spark, cramped, folder, output, job
):
    tables = read_folder(cramped)
    inbox = tables.pop("inbox")
    source = folder(**tables)

    for batch in (inbox[:700], inbox[600:], inbox):
        add_file(source, "inbox", batch)
        result_df = job(spark, source, output)

    assert collect_multiset(result_df) == run_reference_query(cramped, job.__name__)


def test_snapshot_report_is_saved_before_refresh(spark, cramped, output):
    refresh_doctor_billing(spark, cramped, output)

    saved_df = open_snapshot(spark, output, version=1)["doctor_billing"]
    expected = run_reference_query(cramped, "billing_per_doctor")
    assert set(collect_tuples(saved_df)) == {
        (doctor_id, total, count, 0) for doctor_id, _, total, count in expected
    }


def test_refresh_includes_changes_merged_by_another_job(spark, cramped, folder, output):
    tables = read_folder(cramped)
    source = folder(**tables | {"inbox": []})
    refresh_doctor_billing(spark, source, output)
    add_file(source, "inbox", tables["inbox"])
    merge_appointment_changes(spark, source, output)

    report_df = refresh_doctor_billing(spark, source, output)

    assert collect_multiset(report_df) == run_reference_query(
        cramped, "refresh_doctor_billing"
    )


def test_audit_log_ids_continue_from_max_id(spark, folder, output):
    noop_update = change(
        20, "UPDATE", "prescription", {"quantity": 2}, {"quantity": 2}, rx_id=5
    )
    source = folder(inbox=[noop_update])
    audit_trail(spark, source, output)
    add_file(
        source,
        "inbox",
        [noop_update, change(10, "DELETE", "appointment", appt_id=3), noop_update],
    )

    audit_df = audit_trail(spark, source, output)

    assert sorted(collect_tuples(audit_df, "log_id", "entity_id", "details")) == [
        (1, 5, "quantity:2->2"),
        (2, 3, None),
    ]


def test_payment_with_clock_skew_is_not_overwritten_by_preceding_update(spark, folder):
    unpaid = {"amount": money(10), "payment_status": "unpaid"}
    bills = [
        unpaid
        | {"bill_id": bill_id, "appt_id": 1, "billing_date": at("00:00", 1).date()}
        for bill_id in (1, 2)
    ]
    inbox = [
        change(
            1,
            "UPDATE",
            "billing",
            new=unpaid | {"amount": money(99)},
            bill_id=1,
            sent_at=at("09:00", 20),
        ),
        change(
            2,
            "UPDATE",
            "billing",
            new=unpaid | {"payment_status": "paid"},
            bill_id=1,
            sent_at=at("09:00", 18),
        ),
    ]
    source = folder(billing=bills, inbox=inbox)

    assert collect_tuples(receivables_trend(spark, source)) == [
        (at("00:00", day).date(), 1, 10) for day in (18, 19, 20)
    ]
    assert sorted(
        collect_tuples(
            bill_history(spark, source).filter("bill_id = 1"),
            "version",
            "valid_from",
            "valid_to",
        )
    ) == [
        (1, None, at("09:00", 20)),
        (2, at("09:00", 20), at("09:00", 18)),
        (3, at("09:00", 18), None),
    ]
