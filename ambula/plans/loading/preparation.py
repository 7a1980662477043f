"""Convert one table's raw lines to typed rows, without cross-row validation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, expr

from ambula.functions.rules import MALFORMED_ERROR, negative_amount_error
from ambula.plans.loading.lines import (
    IS_UNDATED_SQL,
    is_omitted_sql,
    parse_lines,
    typed_columns_sql,
)
from ambula.schema import INBOX, TABLES, Table
from ambula.scratch import materialize, workspace
from ambula.sources.inbox import extract_dump_lines, deduplicate_messages
from ambula.sources.snapshot import Source, open_tables
from ambula.sources.store import save


def apply_defaults(lines: DataFrame, table: Table) -> DataFrame:
    """Parse raw lines into rows of ``table``, filling omitted columns with their defaults and keeping explicit nulls.

    Adds a ``defaults_used`` count and an ``error`` column, which is ``malformed`` if the line cannot be parsed.
    """
    default_flags = [
        f"if({is_omitted_sql(field)}, 1, 0)"
        for field in table.fields
        if field.default is not None
    ]
    return parse_lines(lines).selectExpr(
        "seq",
        "record",
        "fields",
        *typed_columns_sql(table),
        f"{' + '.join(default_flags) or 0} AS defaults_used",
        f"if(fields IS NULL, '{MALFORMED_ERROR}', NULL) AS error",
    )


def normalize_bills(lines: DataFrame) -> DataFrame:
    """Run :func:`apply_defaults` on billing lines, add a ``date_filled`` flag and mark negative amounts as errors."""
    return apply_defaults(lines, TABLES["billing"]).withColumns(
        {
            "date_filled": expr(IS_UNDATED_SQL),
            "error": coalesce("error", negative_amount_error()),
        }
    )


def _read_table_lines(spark: SparkSession, source: Source, table: Table) -> DataFrame:
    return deduplicate_messages(
        extract_dump_lines(open_tables(spark, source)[INBOX], table.name)
    )


def _write_prepared_rows(
    prepared_df: DataFrame, output: str | None, table: Table, *extra_columns: str
) -> DataFrame:
    """Write successfully parsed lines to ``<table>_prepared`` and lines with an error to ``<table>_set_aside``."""
    spark = prepared_df.sparkSession
    name = f"{table.name}_prepared"
    with workspace(spark):
        staged_df = materialize(
            prepared_df.drop("fields").withColumn(
                "record", expr("if(error IS NULL, NULL, record)")
            )
        )
        parsed_df = staged_df.filter(
            f"error IS DISTINCT FROM '{MALFORMED_ERROR}'"
        ).select("seq", *table.columns, *extra_columns)
        quarantined_df = staged_df.filter("error IS NOT NULL").select(
            "seq", "record", "error"
        )
        return save(
            spark,
            output,
            **{name: parsed_df, f"{table.name}_set_aside": quarantined_df},
        )[name]


def load_prescription_defaults(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Load a dump's prescription lines as typed rows, applying defaults and quarantining malformed lines."""
    table = TABLES["prescription"]
    return _write_prepared_rows(
        apply_defaults(_read_table_lines(spark, source, table), table),
        output,
        table,
        "defaults_used",
    )


def load_normalize_bills(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Load a dump's bills, filling missing dates and quarantining negative amounts and malformed lines."""
    table = TABLES["billing"]
    return _write_prepared_rows(
        normalize_bills(_read_table_lines(spark, source, table)),
        output,
        table,
        "date_filled",
        "error",
    )
