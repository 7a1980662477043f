"""Build a copy of the stored tables that satisfies all declared constraints."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    sequence,
    when,
)

from ambula.functions.rules import (
    DUPLICATE_ERROR,
    FOREIGN_KEY_ERROR,
    check_error,
    column_error,
    normalized_key_struct,
    table_keys,
)
from ambula.operators.joins import with_membership_flag, lookup_join, union_all
from ambula.plans.quality.constraints import row_identity
from ambula.plans.reports.dashboard import table_row_counts
from ambula.schema import STORED_TABLES, Table
from ambula.scratch import materialize, workspace
from ambula.session import run_in_parallel
from ambula.sources.snapshot import Source, Tables, open_tables
from ambula.sources.store import save


def _parent_tables(table: Table) -> set[str]:
    return {key.parent for key in table.foreign_keys} & STORED_TABLES.keys()


def _validate_rows(table: Table, df: DataFrame, valid_tables: Tables) -> DataFrame:
    """Add an ``error`` column, checking foreign keys against the parent rows in ``valid_tables``."""
    columns, is_orphan = df.columns, lit(False)
    if table.key_width > 1:
        df = df.groupBy(*columns).agg(count("*").alias("copies"))
    for key in table.foreign_keys:
        if key.parent in valid_tables:
            df = with_membership_flag(
                df, f"has_{key.parent}", valid_tables[key.parent].select(key.name)
            )
            is_orphan |= col(key.name).isNotNull() & ~col(f"has_{key.parent}")
    row_error = coalesce(column_error(table.fields), check_error(table))
    df = df.withColumns({"fault": row_error, "is_orphan": is_orphan})

    is_duplicate = lit(False)
    if table.key_width > 1:
        df = df.withColumn("copy", explode(sequence(lit(1), "copies")))
        is_duplicate = expr("copy > 1 AND NOT is_orphan")
    elif table.unique:
        df = df.withColumn("key", normalized_key_struct(table_keys(table)["unique"]))
        candidates_df = df.filter("fault IS NULL AND NOT is_orphan")
        owners_df = candidates_df.groupBy("key").agg(
            F.min(table.id_column).alias("holder")
        )
        df = lookup_join(df, owners_df, "key")
        is_duplicate = col("holder") < col(table.id_column)
    error = coalesce(
        "fault",
        when(is_duplicate, DUPLICATE_ERROR),
        when(col("is_orphan"), FOREIGN_KEY_ERROR),
    )
    return df.select(*columns, error.alias("error"))


def _check_row_counts(
    spark: SparkSession, tables: Tables, checked_tables: Tables
) -> None:
    input_counts, output_counts = (
        dict(table_row_counts(spark, dfs, list(checked_tables)).collect())
        for dfs in (tables, checked_tables)
    )
    if input_counts != output_counts:
        raise ValueError(
            f"Kept and quarantined rows come to {output_counts}, not {input_counts}. Does a parent's id repeat?"
        )


def repair_snapshot(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Commit a copy of the tables without invalid rows or their dependents, and return those rows' keys and errors.

    Removed rows are written in full to ``<table>_quarantine`` with the first ``error`` that applies: ``column``,
    ``check``, ``duplicate`` for a duplicate of a retained link or variant, or ``foreign_key`` if a parent is missing or
    quarantined. Nothing is committed unless each table's valid and quarantined row counts add up to its input count.
    """
    tables, checked_tables, valid_tables = open_tables(spark, source), {}, {}

    def validate_table(name: str) -> DataFrame:
        return materialize(
            _validate_rows(STORED_TABLES[name], tables[name], valid_tables)
        )

    with workspace(spark):
        while pending := [
            table for name, table in STORED_TABLES.items() if name not in valid_tables
        ]:
            ready = [
                table.name
                for table in pending
                if _parent_tables(table) <= valid_tables.keys()
            ]
            checked_tables |= run_in_parallel(spark, validate_table, ready)
            valid_tables |= {
                name: checked_tables[name].filter("error IS NULL").drop("error")
                for name in ready
            }
        _check_row_counts(spark, tables, checked_tables)
        quarantine_tables = {
            f"{name}_quarantine": df.filter("error IS NOT NULL")
            for name, df in checked_tables.items()
        }
        snapshot = save(spark, output, **valid_tables, **quarantine_tables)
    return union_all(
        snapshot[f"{name}_quarantine"].select(*row_identity(table), "error")
        for name, table in STORED_TABLES.items()
    )
