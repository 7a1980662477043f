"""Test that batch and sequential request processing produce the same tables, rejections and audit log."""

import json
import re
from collections import defaultdict
from dataclasses import replace

import pytest
from ambula.plans.requests.resubmissions import double_submissions
from ambula.schema import STORED_TABLES
from ambula.sources.inbox import REQUEST_FIELDS
from tests.support.front_desk import ReferenceRequestProcessor
from tests.support.tables import (
    NOW,
    at,
    collect_multiset,
    money,
    read_folder,
    request,
    collect_tuples,
)

pytestmark = pytest.mark.background
OUTCOME_COLUMNS = ("seq", "action", "outcome", "error", "new_id", "rows_removed")

APPOINTMENT = {
    "appt_id": 1,
    "patient_id": 1,
    "doctor_id": 1,
    "starts_at": at("09:00"),
    "ends_at": at("09:30"),
}
BILL = {
    "bill_id": 7,
    "appt_id": 1,
    "amount": money(50),
    "payment_status": "unpaid",
    "billing_date": NOW.date(),
}


def assert_same_state(tables, reference):
    for name in STORED_TABLES.keys() - {"insurance_plan", "doctor", "lab_test"}:
        assert collect_multiset(tables[name]) == collect_multiset(
            reference.tables[name], *tables[name].columns
        ), name
    assert collect_multiset(tables["request_log"]) == collect_multiset(
        reference.outcomes, "seq", "sent_at", "action", "error"
    )
    rejected = [outcome for outcome in reference.outcomes if outcome["error"]]
    assert collect_multiset(
        tables["refused_requests"], "seq", "error"
    ) == collect_multiset(rejected, "seq", "error")
    assert (
        sorted(collect_tuples(tables["audit_log"])) if "audit_log" in tables else []
    ) == reference.audit


@pytest.mark.parametrize("tables", ["sample", "cramped"])
def test_double_submissions_counts_only_applied_requests(spark, folders, tables):
    source = folders[tables]
    seqs_by_request = defaultdict(list)
    for outcome in (
        ReferenceRequestProcessor(read_folder(source)).take(*REQUEST_FIELDS).outcomes
    ):
        if outcome["outcome"] == "applied":
            seqs_by_request[
                (
                    outcome["action"],
                    *map(outcome.get, REQUEST_FIELDS[outcome["action"]]),
                )
            ].append(outcome["seq"])

    actual = collect_tuples(
        double_submissions(spark, source),
        "action",
        "first_seq",
        "last_seq",
        "submissions",
    )

    expected = [
        (key[0], seqs[0], seqs[-1], len(seqs))
        for key, seqs in seqs_by_request.items()
        if len(seqs) > 1
    ]
    assert actual and sorted(actual) == sorted(expected)
