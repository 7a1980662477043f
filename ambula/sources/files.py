"""Read and write tables as CSV, JSON, ORC or Parquet directories, for exchange with other systems."""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, raise_error

from ambula.schema import STORED_TABLES, TABLES, Table
from ambula.session import run_in_parallel
from ambula.sources.snapshot import Tables

_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss[.SSSSSS]"

# RFC 4180 with a header. Nulls are empty fields and empty strings are quoted, so no string can be mistaken for null.
_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "lineSep": "\n",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": _TIME_FORMAT,
}

# Cap the file size: multiline CSV is not splittable, so each file is read by a single task.
ROWS_PER_FILE = 1_000_000


def _write_options(file_format: str) -> dict[str, str]:
    return (
        _CSV_OPTIONS if file_format == "csv" else {"timestampNTZFormat": _TIME_FORMAT}
    )


def _read_options(file_format: str) -> dict[str, str]:
    options = _write_options(file_format) | {"mode": "FAILFAST"}
    if file_format == "csv":
        # Use a random nullValue, as Spark reads even quoted matches as null. Unquoted empty fields are null regardless.
        options |= {
            "nullValue": uuid.uuid4().hex,
            "multiLine": "true",
            "enforceSchema": "false",
        }
        options |= {"columnPruning": "false", "unescapedQuoteHandling": "RAISE_ERROR"}
    return options


def write_tables(
    tables: Tables,
    table_names: Iterable[str],
    location: str,
    file_format: str,
    rows_per_file: int = ROWS_PER_FILE,
) -> None:
    """Write each named table to a new directory ``<location>/<table>``. CSV is flat and omits embedded columns."""

    def write_table(name: str) -> None:
        df = (
            tables[name].select(*TABLES[name].columns)
            if file_format == "csv"
            else tables[name]
        )
        writer = df.write.format(file_format).options(**_write_options(file_format))
        writer.option("maxRecordsPerFile", rows_per_file).save(f"{location}/{name}")

    table_names = list(table_names)
    run_in_parallel(tables[table_names[0]].sparkSession, write_table, table_names)


def load_tables(
    spark: SparkSession,
    location: str,
    file_format: str,
    table_names: Iterable[str] = tuple(STORED_TABLES),
) -> dict[str, DataFrame]:
    """Load each ``<location>/<table>`` with its declared schema. The result can be the source of any report.

    Reading fails on a record that does not match the schema or is missing a required value.
    """
    return {
        name: _load_table(spark, f"{location}/{name}", file_format, TABLES[name])
        for name in table_names
    }


def _load_table(
    spark: SparkSession, path: str, file_format: str, table: Table
) -> DataFrame:
    schema = table.ddl if file_format == "csv" else table.stored_ddl
    df = (
        spark.read.format(file_format)
        .schema(schema)
        .options(**_read_options(file_format))
        .load(path)
    )
    return df.withColumns(
        {
            field.name: coalesce(
                field.name, raise_error(f"{table.name}.{field.name} is required")
            )
            for field in table.fields
            if field.required
        }
    )
