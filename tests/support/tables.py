"""Helpers for writing small Parquet test tables and collecting results as Python values."""

from __future__ import annotations

import json
import os
from collections import Counter
from collections.abc import Iterable
from datetime import datetime
from decimal import Decimal
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

import ambula
from ambula.schema import MESSAGE_LOGS, STORED_TABLES

NOW = datetime(2025, 6, 16, 12, 0)

SCHEMAS = {
    name: table.stored_ddl for name, table in STORED_TABLES.items()
} | MESSAGE_LOGS
SQL_FILES = {
    path.stem: path for path in sorted(Path(ambula.__file__).parent.rglob("*.sql"))
}


@cache
def _arrow_schema(name: str) -> pa.Schema:
    ddl = SCHEMAS[name].replace("timestamp_ntz", "timestamp").replace(":", "")
    ddl = (
        ddl.replace("array<string>", "string[]")
        .replace("array<struct<", "struct(")
        .replace(">>", ")[]")
    )
    with duckdb.connect() as connection:
        connection.sql(
            f"CREATE TABLE shape ({ddl.replace('<', '(').replace('>', ')')})"
        )
        return pa.table(connection.table("shape")).schema


def add_file(folder: str | Path, name: str, rows: Iterable[dict]) -> Path:
    """Append a part file with the table's latest mtime. The write is atomic because a stream may be reading the table."""
    table_dir = Path(folder) / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    existing_files = list(table_dir.iterdir())
    temp_file = table_dir / ".draft"
    pq.write_table(pa.Table.from_pylist(list(rows), _arrow_schema(name)), temp_file)
    mtime = max(path.stat().st_mtime for path in (*existing_files, temp_file)) + 0.01
    os.utime(temp_file, (mtime, mtime))
    return temp_file.rename(table_dir / f"part-{len(existing_files)}.parquet")


def write_folder(folder: Path, **tables: Iterable[dict]) -> str:
    for name in SCHEMAS:
        add_file(folder, name, tables.get(name, ()))
    return str(folder)


def read_folder(folder: str) -> dict[str, list[dict]]:
    return {
        name: pq.read_table(f"{folder}/{name}.parquet").to_pylist() for name in SCHEMAS
    }


def make_df(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    column_names = [column.split()[0] for column in schema.split(", ")]
    return spark.createDataFrame(
        pa.table(list(map(list, zip(*rows))), column_names), schema
    )


def collect_dicts(df: DataFrame) -> list[dict]:
    return [row.asDict(recursive=True) for row in df.collect()]


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]


def collect_multiset(rows: DataFrame | Iterable[dict], *columns: str) -> Counter:
    """Collect rows, optionally projected to ``columns``, into a multiset for order-independent comparison."""
    if isinstance(rows, DataFrame):
        return Counter(collect_tuples(rows, *columns))
    return Counter(tuple(row.get(column) for column in columns or row) for row in rows)


def query_duckdb(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in DuckDB against the tables in ``folder`` and return the column names and rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(folder) / f"{name}.parquet"
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def run_reference_query(folder: str, job_name: str) -> Counter:
    return Counter(
        query_duckdb(folder, SQL_FILES[job_name].read_text(encoding="utf-8"))[1]
    )


def at(time_of_day: str, day: int = 20) -> datetime:
    """Return a datetime for the given time and day in June 2025."""
    return datetime.fromisoformat(f"2025-06-{day:02d} {time_of_day}")


def money(amount: str | int) -> Decimal:
    return Decimal(amount).quantize(Decimal("0.01"))


def request(seq: int, action: str, sent_at: datetime = NOW, **values) -> dict:
    ids = {name: value for name, value in values.items() if name.endswith("_id")}
    form = {name: value for name, value in values.items() if name not in ids}
    return {"seq": seq, "sent_at": sent_at, "action": action, "form": form, **ids}


def change(
    seq: int,
    action: str,
    target: str,
    old: dict | None = None,
    new: dict | None = None,
    **columns,
) -> dict:
    return {
        "seq": seq,
        "sent_at": NOW,
        "action": action,
        "target": target,
        "old_row": old,
        "new_row": new,
        **columns,
    }


def line(seq: int, target: str | None, record: dict | str | None) -> dict:
    text = json.dumps(record) if isinstance(record, dict) else record
    return {
        "seq": seq,
        "sent_at": NOW,
        "action": "load",
        "target": target,
        "record": text,
    }
