"""Test that commits are atomic, rewrite only affected files and preserve earlier versions."""

import re
import shutil
from datetime import date

import pytest
from ambula.plans.reports.revenue import monthly_revenue
from ambula.plans.reports.views import run_sql
from ambula.sources.snapshot import Manifests, Snapshot, open_snapshot
from ambula.sources.store import Edit, Replace, Store
from ambula.streaming.changes import stream_bill_upserts
from tests.support.tables import make_df, request, collect_tuples


def make_ids_df(spark, *values):
    return make_df(spark, [(value,) for value in values], "id bigint").coalesce(1)


def test_failed_commit_leaves_all_tables_unchanged(spark, output):
    store = Store(spark, output)
    store.commit(
        {"one": Replace(make_ids_df(spark, 1)), "two": Replace(make_ids_df(spark, 2))}
    )

    with pytest.raises(Exception, match="broken"):
        failing_df = make_ids_df(spark, 4).selectExpr(
            "CAST(raise_error('broken') AS bigint) AS id"
        )
        store.commit({"one": Replace(make_ids_df(spark, 3)), "two": Edit(failing_df)})

    tables = open_snapshot(spark, output)
    assert (
        tables.version,
        collect_tuples(tables["one"]),
        collect_tuples(tables["two"]),
    ) == (1, [(1,)], [(2,)])


def test_delete_rewrites_only_affected_files_and_preserves_old_versions(
    spark, tmp_path
):
    output = str(tmp_path / "odd name 100%25 é")
    store = Store(spark, output)
    (unaffected_file,) = store.commit({"ids": Edit(make_ids_df(spark, 1, 2))})[
        "ids"
    ].inputFiles()
    store.commit({"ids": Edit(make_ids_df(spark, 3, 4))})

    latest_df = store.commit(
        {"ids": Edit(add=make_ids_df(spark, 5), remove=[make_ids_df(spark, 3, 9)])}
    )["ids"]

    assert sorted(collect_tuples(latest_df)) == [(1,), (2,), (4,), (5,)]
    assert unaffected_file in latest_df.inputFiles()
    assert not any(
        path.endswith(".parquet") for path in store.tables.files["ids"].paths
    )
    assert sorted(collect_tuples(open_snapshot(spark, output, version=2)["ids"])) == [
        (1,),
        (2,),
        (3,),
        (4,),
    ]


def test_second_writer_fails_on_commit_conflict(spark, output):
    first_writer = Store(spark, output)
    second_writer = Store(spark, output)
    first_writer.commit({"ids": Edit(make_ids_df(spark, 1))})

    with pytest.raises(FileExistsError):
        second_writer.commit({"ids": Edit(make_ids_df(spark, 2))})
    assert collect_tuples(open_snapshot(spark, output)["ids"]) == [(1,)]


def test_commit_to_unversioned_folder_preserves_existing_tables(spark, folder):
    source = folder(doctor=[{"doctor_id": 1, "full_name": "Béla"}])

    Store(spark, source).commit({"ids": Edit(make_ids_df(spark, 1))})

    tables = open_snapshot(spark, source)
    assert (
        collect_tuples(tables["doctor"], "full_name"),
        collect_tuples(tables["ids"]),
    ) == ([("Béla",)], [(1,)])


def test_missing_table_error_includes_table_name(spark, output):
    with pytest.raises(KeyError, match="no table 'billing'"):
        monthly_revenue(spark, output)


def test_finds_latest_manifest_version(spark, output):
    manifests = Manifests(spark, output)
    for version in range(20):
        assert manifests.latest_version() == version
        manifests.write(Snapshot(spark, {}, version + 1))
