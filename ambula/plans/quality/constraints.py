"""Find constraint violations in the stored tables.

Unlike a database, which rejects one statement at a time, these jobs report every violating row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, explode, lit

from ambula.functions.rules import (
    violates_any_check,
    violated_checks,
    column_error,
    column_fault,
    normalized_key_struct,
    table_keys,
)
from ambula.operators.joins import union_all
from ambula.operators.skew import sized_anti_join
from ambula.schema import TABLES, Field, Table
from ambula.session import run_in_parallel
from ambula.sources.snapshot import Source, Tables, open_tables


def _get_existing_tables(tables: Tables) -> list[Table]:
    """Return the declared tables present in a source: the eleven stored tables, plus the side tables after a load."""
    return [table for name, table in TABLES.items() if name in tables]


def row_identity(table: Table) -> tuple[Column, Column]:
    """Return the ``table_name`` and ``row_key`` columns that identify a violating row."""
    return lit(table.name).alias("table_name"), concat_ws(",", *table.key).alias(
        "row_key"
    )


def find_orphans(tables: Tables, child: str, foreign_key: Field) -> DataFrame:
    """Return the rows of ``child`` whose non-null foreign key has no match in the parent table."""
    child_df = tables[child].filter(f"{foreign_key.name} IS NOT NULL")
    return sized_anti_join(child_df, tables[foreign_key.parent], foreign_key.name)


def foreign_key_violations(spark: SparkSession, source: Source) -> DataFrame:
    """Return one violation per row and foreign key column that references a missing parent."""
    tables = open_tables(spark, source)

    def find_violations(reference: tuple[str, Field]) -> DataFrame:
        child, key = reference
        return find_orphans(tables, child, key).select(
            *row_identity(TABLES[child]),
            lit(key.name).alias("column_name"),
            col(key.name).alias("missing_id"),
        )

    references = [
        (table.name, key)
        for table in _get_existing_tables(tables)
        for key in table.foreign_keys
        if key.parent in tables
    ]
    return union_all(run_in_parallel(spark, find_violations, references).values())


def orphan_appointments(spark: SparkSession, source: Source) -> DataFrame:
    """Return appointments that reference a missing patient or doctor, with one row per missing ``parent``."""
    tables = open_tables(spark, source)
    return union_all(
        find_orphans(tables, "appointment", key).selectExpr(
            "appt_id",
            f"'{key.parent}' AS parent",
            f"{key.name} AS missing_id",
            "starts_at",
        )
        for key in TABLES["appointment"].foreign_keys
    )


def check_violations(spark: SparkSession, source: Source) -> DataFrame:
    """Return one violation per row and failed check constraint. Scans each table once, with no shuffle."""
    tables = open_tables(spark, source)
    return union_all(
        tables[table.name]
        .filter(violates_any_check(table))
        .select(
            lit(table.name).alias("table_name"),
            col(table.id_column).alias("row_id"),
            explode(violated_checks(table)).alias("rule"),
        )
        for table in _get_existing_tables(tables)
        if table.checks
    )


def column_violations(spark: SparkSession, source: Source) -> DataFrame:
    """Return every not-null (``required``) and maximum length (``too_long``) violation in the stored tables."""
    tables = open_tables(spark, source)
    return union_all(
        tables[table.name]
        .filter(column_error(table.fields).isNotNull())
        .select(
            *row_identity(table),
            *(column_fault(field).alias(field.name) for field in table.fields),
        )
        .unpivot(["table_name", "row_key"], table.columns, "column_name", "rule")
        for table in _get_existing_tables(tables)
    ).filter("rule IS NOT NULL")


def key_violations(spark: SparkSession, source: Source) -> DataFrame:
    """Return every duplicate ``primary`` or ``unique`` key value.

    ``key_value`` is the normalized key, ``row_key`` is the lowest primary key among the rows that share it, and
    ``rows_count`` is the number of those rows.
    """
    tables = open_tables(spark, source)
    return union_all(
        tables[table.name]
        .dropna(subset=[field.name for field in fields])
        .groupBy(normalized_key_struct(fields).alias("key"))
        .agg(
            *(F.min(name).alias(name) for name in table.key),
            count("*").alias("rows_count"),
        )
        .filter("rows_count > 1")
        .withColumns({"rule": lit(rule), "key_value": concat_ws(",", "key.*")})
        .select(*row_identity(table), "rule", "key_value", "rows_count")
        for table in _get_existing_tables(tables)
        for rule, fields in table_keys(table).items()
    )
