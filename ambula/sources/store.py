"""Atomic commits across multiple Parquet tables.

A commit writes data to new directories, then publishes a single manifest listing every table's files. Readers resolve
files through the manifest, so they never see a partial commit or orphan files from an interrupted run. Files are never
overwritten or deleted, and unchanged files are referenced by the new manifest rather than copied.
A store supports one writer at a time. A concurrent writer fails if its version already exists, but simultaneous
commits are only detected on file systems where rename does not overwrite the destination, such as HDFS.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Sequence
from dataclasses import dataclass, replace
from pathlib import PurePosixPath
from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from ambula.functions.times import month_label
from ambula.operators.joins import lookup_join, union_all
from ambula.scratch import new_scratch_path
from ambula.session import run_in_parallel
from ambula.sources.snapshot import (
    COMMIT_COLUMN,
    MONTH_COLUMN,
    Manifests,
    Snapshot,
    TableFiles,
)

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Replace:
    """Overwrite a table with ``rows``, partitioned by month if ``split_by`` names a date or timestamp column."""

    rows: DataFrame
    split_by: str | None = None


@dataclass(frozen=True)
class Edit:
    """Delete and append rows using copy-on-write, creating the table if it does not exist.

    Each DataFrame in ``remove`` holds distinct keys over a subset of the table's columns. Matching stored rows are
    deleted.
    """

    add: DataFrame | None = None
    remove: Sequence[DataFrame] = ()


@dataclass(frozen=True)
class Upsert:
    """Upsert rows using merge-on-read: readers apply ``changes`` until the table is next edited or replaced.

    Each change holds the row ID, a ``seq`` (the highest wins) and the ``new`` row as a struct, or null for a delete.
    """

    changes: DataFrame


Writes = dict[str, Replace | Edit | Upsert]


class Store:
    """A versioned table store that jobs commit to.

    Args:
        location: the output path. Defaults to a new directory under the cluster's shared scratch directory.
        seed: initial tables, whose files are referenced in place. The store's own tables take precedence.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str | None = None,
        seed: Snapshot | None = None,
    ) -> None:
        self.spark = spark
        self._manifests = Manifests(spark, location or new_scratch_path(spark))
        self.location = self._manifests.location
        self._seed = seed.files if seed else {}
        version = self._manifests.latest_version()
        self.tables = Snapshot(
            spark, self._seed | self._manifests.read(version).files, version
        )

    def build_on(self, version: int, keep: Sequence[str] = ()) -> None:
        """Base the next commit on an earlier version, retaining the current state of the tables in ``keep``."""
        retained = {
            name: files for name, files in self.tables.files.items() if name in keep
        }
        self.tables = Snapshot(
            self.spark,
            self._seed | self._manifests.read(version).files | retained,
            self.tables.version,
        )

    def last_commit_wrote(self, name: str) -> bool:
        """Return whether the table exists and was written by the latest commit."""
        if not self.tables.version or name not in self.tables:
            return False
        return self.tables.files[name] != self._manifests.read(
            self.tables.version - 1
        ).files.get(name)

    def commit(self, writes: Writes) -> Snapshot:
        """Atomically commit ``writes`` as the next version and return its snapshot."""
        version = self.tables.version + 1
        commit_dir = f"{COMMIT_COLUMN}=v{version}-{uuid.uuid4().hex[:12]}"
        updated_files = run_in_parallel(
            self.spark,
            lambda name: self._apply(
                name, writes[name], f"{self.location}/{name}/{commit_dir}"
            ),
            writes,
        )
        snapshot = Snapshot(self.spark, self.tables.files | updated_files, version)
        self._manifests.write(snapshot)
        _log.info(
            "Committed version %d at %s: %s", version, self.location, ", ".join(writes)
        )
        self.tables = snapshot
        return snapshot

    def _apply(
        self, name: str, write: Replace | Edit | Upsert, output_dir: str
    ) -> TableFiles:
        if isinstance(write, Replace):
            return _append_rows(
                TableFiles(_schema_ddl(write.rows), split_by=write.split_by),
                write.rows,
                output_dir,
            )
        if name not in self.tables:
            return self._apply(name, Replace(write.add), output_dir)
        files = self.tables.files[name]
        if isinstance(write, Upsert):
            write.changes.write.parquet(output_dir)
            return replace(files, upserts=[*files.upserts, output_dir])
        dfs = [] if write.add is None else [write.add]
        if write.remove or files.upserts:
            upsert_keys = (
                [files.latest_upserts(self.spark).drop("new")] if files.upserts else []
            )
            unaffected_paths, affected_files = _split_paths_by_removals(
                self.spark, files, [*write.remove, *upsert_keys]
            )
            remaining_df = replace(files, paths=affected_files).read(self.spark)
            for keys in write.remove:
                remaining_df = lookup_join(
                    remaining_df, keys, *keys.columns, how="left_anti"
                )
            dfs.append(remaining_df)
            files = replace(files, paths=unaffected_paths, upserts=())
        schema = StructType.fromDDL(files.schema)
        return _append_rows(
            files,
            union_all(df.select(*schema.names).to(schema) for df in dfs),
            output_dir,
        )


def save(spark: SparkSession, output: str | None, **tables: DataFrame) -> Snapshot:
    """Write the DataFrames in a single commit, replacing any tables with the same names."""
    return Store(spark, output).commit(
        {name: Replace(df) for name, df in tables.items()}
    )


def _schema_ddl(df: DataFrame) -> str:
    return ", ".join(f"`{name}` {dtype}" for name, dtype in df.dtypes)


def _append_rows(files: TableFiles, df: DataFrame, output_dir: str) -> TableFiles:
    """Write ``df`` to the new directory ``output_dir`` and return ``files`` with that path appended."""
    if files.split_by:
        # Rebalance to avoid small files while still splitting skewed months across tasks.
        df = df.withColumn(MONTH_COLUMN, month_label(files.split_by)).hint(
            "rebalance", MONTH_COLUMN
        )
    df.write.parquet(output_dir, partitionBy=MONTH_COLUMN if files.split_by else None)
    return replace(files, paths=[*files.paths, output_dir])


def _split_paths_by_removals(
    spark: SparkSession, files: TableFiles, removals: Sequence[DataFrame]
) -> tuple[list[str], list[str]]:
    """Return a table's unaffected paths and the files to rewrite for ``removals``. Only key columns are read.

    A directory is expanded into individual files only if it contains affected files.
    """
    scans = files.scans(spark)
    files_by_uri = {
        urlsplit(uri): unquote(uri) for scan in scans for uri in scan.inputFiles()
    }
    if len(files_by_uri) <= 1:
        return [], list(files_by_uri.values())
    df = union_all(
        scan.withColumn("_file", col("_metadata.file_path")) for scan in scans
    )
    matches = union_all(
        lookup_join(df, keys, *keys.columns, how="left_semi").select("_file")
        for keys in removals
    )
    affected_files = [
        files_by_uri.pop(urlsplit(uri)) for (uri,) in matches.distinct().collect()
    ]

    table_paths = set(map(PurePosixPath, files.paths))
    affected_paths = {
        path
        for file in map(PurePosixPath, affected_files)
        for path in (file, *file.parents)
    } & table_paths
    unaffected_paths = [
        path for path in files.paths if PurePosixPath(path) not in affected_paths
    ]
    return [
        *unaffected_paths,
        *(
            file
            for file in files_by_uri.values()
            if not affected_paths.isdisjoint(PurePosixPath(file).parents)
        ),
    ], affected_files
