"""Test the bulk load jobs against a line-by-line reference loader."""

from collections import Counter, defaultdict

import pytest

from ambula.plans.loading.bulk import bulk_load
from ambula.plans.loading.inspection import load_column_violations, load_key_violations
from ambula.plans.loading.preparation import (
    load_normalize_bills,
    load_prescription_defaults,
)
from ambula.plans.quality.constraints import (
    check_violations,
    column_violations,
    foreign_key_violations,
    key_violations,
)
from ambula.plans.reports.lab_tests import lab_tests_without_results
from ambula.plans.reports.medications import medication_catalog
from ambula.schema import TABLES
from ambula.sources.snapshot import open_snapshot
from ambula.streaming.intake import stream_load_intake
from tests.support.dump_reader import load, read_lines
from tests.support.tables import (
    NOW,
    add_file,
    collect_multiset,
    line,
    money,
    read_folder,
    collect_tuples,
)


@pytest.fixture(scope="module", params=["sample", "cramped"])
def source(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def lines(source):
    return read_lines(read_folder(source)["inbox"])


@pytest.fixture(scope="module")
def loaded(spark, source, tmp_path_factory):
    output = str(tmp_path_factory.mktemp("loaded"))
    return bulk_load(spark, source, output), open_snapshot(spark, output)


def test_every_line_is_loaded_or_quarantined(loaded, lines):
    outcomes_df, tables = loaded
    errors = load(lines)

    assert collect_multiset(outcomes_df) == Counter(
        (record.seq, record.target, errors[record.seq]) for record in lines
    )
    assert len(set(errors.values())) == 7
    assert collect_multiset(tables["load_quarantine"], "seq", "error") == Counter(
        item for item in errors.items() if item[1]
    )
    for name, table in TABLES.items():
        expected_rows = [
            record.row
            for record in lines
            if record.target == name and not errors[record.seq]
        ]
        assert collect_multiset(tables[name], *table.columns) == collect_multiset(
            expected_rows
        ), name


def test_audit_log_records_parent_tables_first(loaded, lines):
    errors = load(lines)
    expected = [
        (record.target, next(iter(record.row.values())), "INSERT", record.sent_at)
        for name in ("appointment", "prescription", "billing")
        for record in lines
        if record.target == name and not errors[record.seq]
    ]
    audit_rows = collect_tuples(
        loaded[1]["audit_log"],
        "log_id",
        "entity_name",
        "entity_id",
        "action",
        "performed_at",
    )
    assert sorted(audit_rows) == [
        (log_id, *entry) for log_id, entry in enumerate(expected, start=1)
    ]


def test_loaded_tables_satisfy_constraints_and_support_reports(spark, loaded):
    tables = loaded[1]
    for find_violations in (
        foreign_key_violations,
        check_violations,
        column_violations,
        key_violations,
    ):
        assert find_violations(spark, tables).isEmpty()
    ids_without_results = set(collect_tuples(tables["lab_test"], "test_id")) - set(
        collect_tuples(tables["lab_test_result"], "test_id")
    )
    assert (
        set(collect_tuples(lab_tests_without_results(spark, tables), "test_id"))
        == ids_without_results
    )


def test_reports_use_loaded_lookup_tables(spark, loaded):
    tables = loaded[1]
    form_names = dict(collect_tuples(tables["medication_form"]))
    expected = {
        variant_id: form_names[form_id]
        for variant_id, form_id in collect_tuples(
            tables["medication_variant"], "variant_id", "form_id"
        )
    }
    catalog_df = medication_catalog(spark, tables).filter("variant_id IS NOT NULL")
    assert dict(collect_tuples(catalog_df, "variant_id", "form_name")) == expected


@pytest.mark.background
def test_incremental_load_processes_only_new_lines(spark, cramped, folder, output):
    inbox = read_folder(cramped)["inbox"]
    lines = read_lines(inbox)
    source = folder(
        inbox=[message for message in inbox if message["seq"] < lines[450].seq]
    )
    bulk_load(spark, source, output)
    add_file(source, "inbox", inbox)

    outcomes_df = bulk_load(spark, source, output)

    existing_keys = set()
    assert collect_multiset(outcomes_df, "seq", "error") == Counter(
        (load(lines[:450], existing_keys) | load(lines[450:], existing_keys)).items()
    )


@pytest.mark.background
def test_empty_dump_creates_empty_tables(spark, empty, output):
    assert bulk_load(spark, empty, output).isEmpty()
    assert TABLES.keys() <= open_snapshot(spark, output).keys()


def test_bulk_load_rejects_output_in_stored_layout(spark, empty, folder):
    with pytest.raises(ValueError, match="all fifteen declared tables or none"):
        bulk_load(spark, empty, output=folder())


def test_column_violations(spark, source, lines):
    expected = [
        (record.seq, record.target, None, "malformed")
        for record in lines
        if record.row is None
    ]
    expected += [
        (record.seq, record.target, *violation)
        for record in lines
        for violation in record.faults.items()
    ]
    assert collect_multiset(load_column_violations(spark, source)) == Counter(expected)


def test_key_violations(spark, source, lines):
    seqs_by_key = defaultdict(list)
    for record in lines:
        for key in record.keys if record.row else ():
            seqs_by_key[key].append(record.seq)
    expected = [
        (*key[:2], seqs[0], seqs[-1], len(seqs))
        for key, seqs in seqs_by_key.items()
        if len(seqs) > 1
    ]
    assert collect_multiset(load_key_violations(spark, source)) == Counter(expected)


def test_prescription_defaults(spark, source, lines, output):
    prescription_lines = [record for record in lines if record.target == "prescription"]

    result_df = load_prescription_defaults(spark, source, output)

    assert collect_multiset(result_df) == Counter(
        (record.seq, *record.row.values(), record.defaults_used)
        for record in prescription_lines
        if record.row
    )
    rejected_df = open_snapshot(spark, output)["prescription_set_aside"]
    assert collect_multiset(rejected_df, "seq") == Counter(
        (record.seq,) for record in prescription_lines if not record.row
    )


def test_normalized_bills(spark, source, lines, output):
    billing_lines = [record for record in lines if record.target == "billing"]
    errors = {
        record.seq: record.own_error
        for record in billing_lines
        if record.own_error not in (None, "column", "check")
    }

    result_df = load_normalize_bills(spark, source, output)

    expected = (
        (record.seq, *record.row.values(), record.date_filled, errors.get(record.seq))
        for record in billing_lines
        if record.row
    )
    assert collect_multiset(result_df) == Counter(expected)
    assert collect_multiset(
        open_snapshot(spark, output)["billing_set_aside"], "seq", "error"
    ) == Counter(errors.items())


@pytest.mark.background
def test_unquoted_numbers_are_read_verbatim(spark, folder):
    # Synthetic edge cases and malformed records.
    records = [
        '{"amount": 12345678.50, "payment_method": "a:1.50,\\" b:2e1"}',
        '{"payment_method": 1.50, "amount": -0.5}',
        '{"amount": 1e2, "payment_method": null}',
        '{"amount": 1.500}',
        ' {"amount": 7}\n',
        '{"amount": 01.5}',
        '{"amount": 1.}',
        '{"amount": 1} trailing',
        '{"amount": 1},{"amount": 2}',
        "{'amount': 1}",
    ]
    source = folder(
        inbox=[line(seq, "billing", record) for seq, record in enumerate(records)]
    )

    assert sorted(
        collect_tuples(
            load_normalize_bills(spark, source),
            "seq",
            "amount",
            "payment_method",
            "billing_date",
        )
    ) == [
        (0, money("12345678.50"), 'a:1.50," b:2e1', NOW.date()),
        (1, money("-0.5"), "1.50", NOW.date()),
        (2, None, None, NOW.date()),
        (3, None, "cash", NOW.date()),
        (4, money(7), "cash", NOW.date()),
    ]


@pytest.mark.background
def test_invalid_dates_are_type_violations(spark, folder):
    valid_dates = ["0001-01-01", "2024-02-29", "9999-12-31"]
    invalid_dates = [
        "0000-01-01",
        "0000-00-00",
        "2023-02-29",
        "2024-13-01",
        "2024-01-01\n",
        "12024-01-01",
        "",
    ]
    patient = {"patient_id": 1, "full_name": "Ana"}
    source = folder(
        inbox=[
            line(seq, "patient", patient | {"dob": dob})
            for seq, dob in enumerate(invalid_dates + valid_dates)
        ]
    )

    violations = collect_tuples(
        load_column_violations(spark, source), "seq", "column_name", "rule"
    )

    assert sorted(violations) == [
        (seq, "dob", "type") for seq in range(len(invalid_dates))
    ]


@pytest.mark.background
def test_trailing_text_after_json_object_is_malformed(spark, folder, output):
    # All lines except the last are deliberately malformed.
    suffixes = ["]}", "]{}", "] x }", ",{}", ",{}]}", " {}", " \n"]
    records = [
        f'{{"med_id":{seq},"med_name":"a"}}{suffix}'
        for seq, suffix in enumerate(suffixes)
    ]
    source = folder(
        inbox=[line(seq, "medication", record) for seq, record in enumerate(records)]
    )

    bulk_load(spark, source, output)

    assert collect_tuples(open_snapshot(spark, output)["medication"], "med_id") == [
        (6,)
    ]
    violations = collect_tuples(load_column_violations(spark, source), "seq", "rule")
    assert sorted(violations) == [(seq, "malformed") for seq in range(6)]
    assert ("medication", "malformed", 6) in collect_multiset(
        stream_load_intake(spark, source)
    )
