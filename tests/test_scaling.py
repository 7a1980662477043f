"""Test that query plans contain the expected optimizations and that skew handling does not change results."""

import re
from pathlib import Path
from types import SimpleNamespace

import pytest

from ambula.jobs import JOBS
from ambula.operators.joins import semi_join, lookup_join
from ambula.operators.skew import SKEW_THRESHOLD_SETTING, JOIN_ROWS_SETTING
from ambula.scratch import materialize, get_shared_folder, workspace
from ambula.sources.inbox import filter_new_messages
from ambula.sources.snapshot import open_snapshot
from tests.support.tables import collect_multiset, run_reference_query

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def session_with_settings(spark, settings):
    session = spark.newSession()
    for name, value in settings.items():
        session.conf.set(name, value)
    return session


@pytest.fixture
def plan(capsys):
    def explain(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.mark.background
@pytest.mark.parametrize(
    ("job", "calm_rows"),
    [
        ("appointment_conflict_groups", 4),
        ("double_booked_appointments", 4),
        ("room_double_bookings", 4),
        ("free_slots", 3),
        ("change_feed_gaps", 1),
        ("bill_history", 1),
        ("patient_identity_groups", 4),
    ],
)
def test_reports_with_skewed_keys(spark, cramped, job, calm_rows):
    result_df = JOBS[job](
        session_with_settings(spark, {SKEW_THRESHOLD_SETTING: calm_rows}), cramped
    )
    assert collect_multiset(result_df) == run_reference_query(cramped, job)


@pytest.mark.parametrize(
    "job",
    ["appointment_conflict_groups", "room_double_bookings", "patient_identity_groups"],
)
def test_unskewed_keys_use_single_shuffle(spark, sample, plan, job):
    assert len(re.findall(r"\bExchange ", plan(JOBS[job](spark, sample)))) == 1


@pytest.mark.background
@pytest.mark.parametrize("job", ["foreign_key_violations", "orphan_appointments"])
def test_orphan_detection_with_large_parent_tables_and_skewed_keys(spark, cramped, job):
    result_df = JOBS[job](
        session_with_settings(
            spark, {JOIN_ROWS_SETTING: 10, SKEW_THRESHOLD_SETTING: 3}
        ),
        cramped,
    )
    assert collect_multiset(result_df) == run_reference_query(cramped, job)


@pytest.mark.background
def test_foreign_key_check_limits_rows_per_partition(spark):
    session = session_with_settings(spark, NO_BROADCAST | {JOIN_ROWS_SETTING: 1_000})
    tables = {
        "appointment": session.range(0, 2_000, 1, 1).toDF("appt_id"),
        "billing": session.range(0, 20_000, 1, 2).selectExpr(
            "id AS bill_id", "id AS appt_id"
        ),
    }

    rows_per_partition = collect_multiset(
        JOBS["foreign_key_violations"](session, tables).selectExpr(
            "spark_partition_id()"
        )
    )

    assert rows_per_partition.total() == 18_000
    assert max(rows_per_partition.values()) <= 1_000


def test_lookup_join_uses_aqe_skew_join_with_aggregated_table(spark, plan):
    low_thresholds = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    session = session_with_settings(spark, NO_BROADCAST | low_thresholds)
    df = session.range(0, 60_000, 1, 8).selectExpr(
        "xxhash64(id) AS value", "if(id % 4 = 0, id, 1) AS key"
    )

    joined_df = lookup_join(df, df.groupBy("key").count(), "key")

    assert len(joined_df.collect()) == 60_000
    assert "skew=true" in plan(joined_df)


@pytest.mark.parametrize(
    ("job", "pushed"),
    [
        ("monthly_revenue", "GreaterThanOrEqual(billing_date,2024-01-01)"),
        ("search_appointments_by_date", "LessThan(starts_at,2025-06-17T00:00)"),
        ("upcoming_calendar", "LessThan(starts_at,2025-06-24T00:00)"),
        ("available_rooms", "GreaterThanOrEqual(starts_at,2025-06-16T00:00)"),
        ("uninsured_patients", "IsNull(plan_id)"),
        ("duplicate_patients", "EqualTo(target,patient)"),
    ],
)
def test_filters_are_pushed_down(spark, sample, plan, job, pushed):
    assert pushed in " ".join(
        re.findall("PushedFilters.*", plan(JOBS[job](spark, sample), "formatted"))
    )


def test_log_scan_is_filtered_by_min_batch_seq(spark, plan):
    log_df = materialize(spark.range(100).toDF("seq"))
    new_messages_df = filter_new_messages(
        spark.range(98, 102).toDF("seq"), {"log": log_df}, "log"
    )

    assert "GreaterThanOrEqual(seq,ScalarSubquery" in plan(new_messages_df, "formatted")
    assert sorted(collect_multiset(new_messages_df)) == [(100,), (101,)]


def test_old_message_does_not_trigger_log_shuffle(spark, plan):
    session = session_with_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "5k"}
    )
    log_df, batch_df = (
        materialize(session.range(0, 200_000, step, 1).toDF("seq"))
        for step in (2, 99_999)
    )

    new_messages_df = filter_new_messages(batch_df, {"log": log_df}, "log")

    assert re.search("BroadcastHashJoin .*LeftSemi", plan(new_messages_df))
    assert list(collect_multiset(new_messages_df)) == [(99_999,)]


def test_prescriptions_are_aggregated_before_appointment_join(spark, sample, plan):
    physical_plan = plan(
        JOBS["approx_distinct_patients"](
            session_with_settings(spark, NO_BROADCAST), sample
        )
    )
    partial_agg_pattern = (
        r"HashAggregate\(keys=\[appt_id#\w+, med_id#\w+\], functions=\[partial"
    )
    assert re.search(
        rf"Join \[appt_id.*{partial_agg_pattern}", physical_plan, re.DOTALL
    )


def test_semi_join_broadcasts_small_batch(spark, sample, plan):
    session = session_with_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "5k"}
    )
    batch_df = materialize(session.range(101, 104, 1, 1).toDF("appt_id"))

    matched_df = semi_join(
        open_snapshot(session, sample)["prescription"], batch_df, "appt_id"
    )

    assert "BroadcastHashJoin" in plan(matched_df)


def test_materialized_tables_stay_in_shared_folder_until_workspace_exits(spark):
    with workspace(spark):
        (file,) = materialize(spark.range(0, 5, 1, 1)).inputFiles()
        path = Path(file.removeprefix("file://"))
        assert path.exists() and path.is_relative_to(
            get_shared_folder(spark).removeprefix("file:")
        )
    assert not path.exists()


def test_cluster_requires_configured_shared_folder():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


@pytest.mark.background
def test_concurrent_appointments_are_counted_without_pairwise_join(spark, folder):
    count = 200_000
    appointments_df = spark.range(count).selectExpr(
        "id AS appt_id",
        "1L AS patient_id",
        "1L AS doctor_id",
        "TIMESTAMP_NTZ '2025-06-20 09:00' AS starts_at",
        "TIMESTAMP_NTZ '2025-06-20 09:30' AS ends_at",
    )
    tables = {
        **open_snapshot(spark, folder(doctor=[{"doctor_id": 1, "full_name": "Béla"}])),
        "appointment": appointments_df,
        "appointment_room": appointments_df.selectExpr("appt_id", "1L AS room_id"),
    }

    assert ("overlapping_appointments", count * (count - 1) // 2) in collect_multiset(
        JOBS["integrity_check_run"](spark, tables)
    )
    assert list(
        collect_multiset(
            JOBS["room_double_bookings"](spark, tables).groupBy("clash_count").count()
        )
    ) == [(count - 1, count)]
    assert list(
        collect_multiset(
            JOBS["appointment_conflict_groups"](spark, tables),
            "group_id",
            "peak_concurrent",
        )
    ) == [(0, count)]
