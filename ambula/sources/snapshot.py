"""Read a consistent snapshot of all tables.

A location is either a plain directory with one ``<table>.parquet`` file or directory per table, or a versioned store
that jobs commit to (see :mod:`ambula.sources.store`). Both are read with explicit schemas, without schema
inference.
"""

from __future__ import annotations

import json
from bisect import bisect_left
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass
from datetime import date
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, max_by
from pyspark.sql.types import StructType

from ambula.functions.times import month_label, within_days
from ambula.operators.joins import anti_join, union_all
from ambula.schema import AUDIT_TABLE, MESSAGE_LOGS, STORED_TABLES, TABLES
from ambula.sources.catalog import CATALOG_PREFIX, load_catalog_tables
from ambula.sources.folders import Folder

Tables = Mapping[str, DataFrame]
Source = str | Tables

_DEFAULT_SCHEMAS = {
    table.name: table.stored_ddl for table in (*STORED_TABLES.values(), AUDIT_TABLE)
} | MESSAGE_LOGS

# Partition columns for tables partitioned by month: ``<table>/commit=<name>/month=<yyyy-MM>``.
COMMIT_COLUMN, MONTH_COLUMN = "commit", "month"


@dataclass(frozen=True)
class TableFiles:
    """The Parquet files and directories that make up a table.

    Attributes:
        split_by: the date or timestamp column used for monthly partitioning, or None if unpartitioned.
        upserts: directories of changes not yet compacted into ``paths``: the ID, ``seq``, and the ``new`` row or null.
    """

    schema: str
    paths: Sequence[str] = ()
    split_by: str | None = None
    upserts: Sequence[str] = ()

    def scans(self, spark: SparkSession) -> list[DataFrame]:
        """Return DataFrames that scan ``paths``. Partition discovery runs separately for each base path."""
        partition_ddl = (
            f", `{COMMIT_COLUMN}` string, {MONTH_COLUMN} string"
            if self.split_by
            else ""
        )
        if not self.paths:
            return [spark.createDataFrame([], self.schema + partition_ddl).limit(0)]
        if not self.split_by:
            return [
                spark.read.schema(self.schema)
                .option("recursiveFileLookup", True)
                .parquet(*self.paths)
            ]
        path_groups = groupby(
            self.paths, lambda path: path.rpartition(f"/{COMMIT_COLUMN}=")[0]
        )
        reader = spark.read.schema(self.schema + partition_ddl)
        return [
            reader.option("basePath", base_path).parquet(*paths)
            for base_path, paths in path_groups
        ]

    def latest_upserts(self, spark: SparkSession) -> DataFrame:
        """Return the ``new`` row with the highest ``seq`` for each upserted ID."""
        key = StructType.fromDDL(self.schema).names[0]
        changes = spark.read.schema(
            f"{key} bigint, seq bigint, new struct<{self.schema}>"
        ).parquet(*self.upserts)
        return changes.groupBy(key).agg(max_by("new", "seq").alias("new"))

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the table with pending upserts applied, including the ``month`` column if it is partitioned."""
        base_df = union_all(
            scan.drop(COMMIT_COLUMN) if self.split_by else scan
            for scan in self.scans(spark)
        )
        if not self.upserts:
            return base_df
        upserts_df = self.latest_upserts(spark)
        new_rows = upserts_df.filter("new IS NOT NULL").select("new.*")
        partition_cols = (
            {MONTH_COLUMN: month_label(self.split_by)} if self.split_by else {}
        )
        return anti_join(base_df, upserts_df, base_df.columns[0]).unionByName(
            new_rows.withColumns(partition_cols)
        )


class Snapshot(Tables):
    """Tables at one version, keyed by name and isolated from later commits. Version 0 is a plain directory."""

    def __init__(
        self, spark: SparkSession, files: Mapping[str, TableFiles], version: int = 0
    ) -> None:
        self.spark = spark
        self.files = dict(files)
        self.version = version
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        df = self.with_month(name)
        return df.drop(MONTH_COLUMN) if self.files[name].split_by else df

    def with_month(self, name: str) -> DataFrame:
        """Return the table with its ``month`` partition column, if any, so that filters can prune partitions."""
        if name not in self.files:
            raise KeyError(
                f"There is no table {name!r} at this location. It has {sorted(self.files) or 'no tables'}."
            )
        if name not in self._opened:
            self._opened[name] = self.files[name].read(self.spark)
        return self._opened[name]

    def __contains__(self, name: object) -> bool:
        return name in self.files

    def __iter__(self) -> Iterator[str]:
        return iter(self.files)

    def __len__(self) -> int:
        return len(self.files)


class Manifests:
    """The numbered manifests of a store. Each lists the files of every table in one version."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._spark = spark
        self._folder = Folder(spark, location)
        self.location = self._folder.location

    @staticmethod
    def _name(version: int) -> str:
        return f"_versions/{version:010d}.json"

    def latest_version(self) -> int:
        """Return the latest version, or 0 if there is none.

        Versions are contiguous from 1, so an exponential search avoids listing the manifest directory.
        """
        upper = 1
        while self._folder.has(self._name(upper)):
            upper *= 2
        lower = upper // 2
        candidates = range(lower + 1, upper)
        return lower + bisect_left(
            candidates,
            True,
            key=lambda version: not self._folder.has(self._name(version)),
        )

    def read(self, version: int) -> Snapshot:
        """Return the snapshot at ``version``. Version 0 consists of the location's ``<table>.parquet`` paths."""
        if not version:
            filenames = self._folder.names()
            tables = (
                name for name in _DEFAULT_SCHEMAS if f"{name}.parquet" in filenames
            )
            files = {
                name: TableFiles(
                    _DEFAULT_SCHEMAS[name], [f"{self.location}/{name}.parquet"]
                )
                for name in tables
            }
            return Snapshot(self._spark, files)
        entries = json.loads(self._folder.read_text(self._name(version)))
        files = {
            name: TableFiles(**_replace_path_prefix(entry, "./", f"{self.location}/"))
            for name, entry in entries.items()
        }
        return Snapshot(self._spark, files, version)

    def write(self, snapshot: Snapshot) -> None:
        """Publish the manifest for ``snapshot``. Paths inside the store are relative so the store can be moved."""
        entries = {
            name: _replace_path_prefix(asdict(files), f"{self.location}/", "./")
            for name, files in snapshot.files.items()
        }
        self._folder.create_text(
            self._name(snapshot.version), json.dumps(entries, indent=1)
        )


def _replace_path_prefix(entry: dict, old: str, new: str) -> dict:
    """Return a copy of a manifest entry with the path prefix ``old`` replaced by ``new``."""
    return entry | {
        field: [
            new + path.removeprefix(old) if path.startswith(old) else path
            for path in entry.get(field, ())
        ]
        for field in ("paths", "upserts")
    }


def open_snapshot(
    spark: SparkSession, location: str, version: int | None = None
) -> Snapshot:
    """Open a snapshot of the store or plain directory at ``location``. Defaults to the latest version."""
    manifests = Manifests(spark, location)
    return manifests.read(manifests.latest_version() if version is None else version)


def open_tables(spark: SparkSession, source: Source) -> Tables:
    """Resolve a report's input tables from a path, a ``catalog:<database>`` reference or a mapping of DataFrames."""
    if isinstance(source, Mapping):
        return source
    if str(source).startswith(CATALOG_PREFIX):
        return load_catalog_tables(spark, source.removeprefix(CATALOG_PREFIX))
    return open_snapshot(spark, source)


def with_month(tables: Tables, name: str) -> DataFrame:
    """Return a table from any source, including its ``month`` column if it is partitioned by month."""
    return tables.with_month(name) if isinstance(tables, Snapshot) else tables[name]


def read_date_range(
    tables: Tables, name: str, first: date = date.min, last: date = date.max
) -> DataFrame:
    """Read the rows dated ``first`` through ``last``, pruning monthly partitions outside that range."""
    df = with_month(tables, name)
    if MONTH_COLUMN in df.columns:
        df = df.filter(
            col(MONTH_COLUMN).between(first.isoformat()[:7], last.isoformat()[:7])
        ).drop(MONTH_COLUMN)
    return df.filter(within_days(TABLES[name].dated_by, first, last))
