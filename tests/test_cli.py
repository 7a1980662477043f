"""Test that the CLI dispatches jobs and passes their parameters."""

import inspect

import pytest

from ambula.cli import build_parser, main
from ambula.jobs import JOBS
from ambula.sources.snapshot import open_snapshot
from tests.support.tables import collect_multiset, run_reference_query


def test_report_is_saved_under_job_name(spark, cramped, output):
    main(
        [
            "dashboard_kpis",
            "--input",
            cramped,
            "--output",
            output,
            "--as-of",
            "2025-06-16",
        ]
    )
    assert collect_multiset(
        open_snapshot(spark, output)["dashboard_kpis"]
    ) == run_reference_query(cramped, "dashboard_kpis")


def test_report_without_output_path_prints_to_stdout(spark, cramped, capsys):
    main(["search_patients", "--input", cramped, "--terms", "garth", "nobody"])
    assert "Mäl Garth" in capsys.readouterr().out


def test_job_commits_all_output_tables(spark, cramped, output):
    main(["billing_ledger", "--input", cramped, "--output", output])

    tables = open_snapshot(spark, output)
    assert set(tables) == {"billing_ledger", "billing_summary", "accounts_receivable"}
    for name, df in tables.items():
        assert collect_multiset(df) == run_reference_query(cramped, name)


def test_stream_without_trigger_interval_processes_available_data_and_stops(
    spark, cramped, output
):
    main(
        [
            "stream_hourly_activity",
            "--input",
            cramped,
            "--output",
            output,
            "--max-bytes",
            "1000",
        ]
    )
    assert collect_multiset(
        open_snapshot(spark, output)["hourly_activity"]
    ) == run_reference_query(cramped, "stream_hourly_activity")


def test_every_job_parameter_has_cli_option(capsys):
    parser = build_parser()
    for name, job in JOBS.items():
        with pytest.raises(SystemExit):
            parser.parse_args([name, "--help"])
        usage = capsys.readouterr().out
        for parameter in inspect.signature(job).parameters.keys() - {
            "spark",
            "source",
            "pace",
        }:
            assert f"--{parameter.replace('_', '-')}" in usage, name
