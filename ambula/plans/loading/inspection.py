"""Report all validation errors in a dump so that the sender can fix them in one pass."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    expr,
    inline,
    min_by,
    transform,
    when,
)

from ambula.functions.rules import MALFORMED_ERROR, table_keys
from ambula.functions.text import normalize_name
from ambula.plans.loading.lines import (
    column_violations,
    parse_lines,
    target_lookup_sql,
    try_cast_sql,
    typed_columns_sql,
)
from ambula.schema import ID, INBOX, TABLES, TEXT, Field, Table
from ambula.sources.inbox import extract_dump_lines
from ambula.sources.snapshot import Source, open_tables


def _read_parsed_lines(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Read and parse dump lines, keeping duplicate deliveries.

    Deduplicating the violations later shuffles far less data than deduplicating the raw records.
    """
    return parse_lines(extract_dump_lines(open_tables(spark, source)[INBOX], target))


def load_column_violations(spark: SparkSession, source: Source) -> DataFrame:
    """Return every ``malformed`` line and every ``required``, ``too_long`` or ``type`` violation in a dump."""
    malformed = expr(
        f"array(struct(CAST(NULL AS string) AS column_name, '{MALFORMED_ERROR}' AS rule))"
    )
    violations = when(expr("fields IS NULL"), malformed).otherwise(column_violations())
    return (
        _read_parsed_lines(spark, source)
        .select("seq", "target", inline(violations))
        .distinct()
    )


def _field_names_sql(fields: Iterable[Field], data_type: str) -> str:
    return f"CAST(array({', '.join(repr(field.name) for field in fields if field.type == data_type)}) AS array<string>)"


def _describe_keys(table: Table) -> Iterator[str]:
    for rule, fields in table_keys(table).items():
        yield f"struct('{rule}' AS rule, {_field_names_sql(fields, ID)} AS ids, {_field_names_sql(fields, TEXT)} AS texts)"


def load_key_violations(spark: SparkSession, source: Source) -> DataFrame:
    """Return the first and last ``seq`` and line count of each duplicate ``primary`` or ``unique`` key per table."""
    keys_df = (
        _read_parsed_lines(spark, source)
        .selectExpr(
            "seq", "target", "fields", f"inline({target_lookup_sql(_describe_keys)})"
        )
        .withColumn(
            "ids", expr(f"transform(ids, name -> {try_cast_sql(ID, 'fields[name]')})")
        )
        .withColumn(
            "texts",
            transform("texts", lambda name: normalize_name(col("fields")[name])),
        )
        .filter(
            "NOT exists(ids, id -> id IS NULL) AND NOT exists(texts, text -> text IS NULL)"
        )
    )
    return (
        keys_df.groupBy("target", "rule", "ids", "texts")
        .agg(
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
            count_distinct("seq").alias("line_count"),
        )
        .filter("line_count > 1")
        .drop("ids", "texts")
    )


def duplicate_patients(spark: SparkSession, source: Source) -> DataFrame:
    """Return a dump's duplicate patients by id and normalized name, using the spelling from their first line."""
    return (
        _read_parsed_lines(spark, source, "patient")
        .selectExpr("seq", *typed_columns_sql(TABLES["patient"]))
        .filter("patient_id IS NOT NULL AND full_name IS NOT NULL")
        .groupBy("patient_id", normalize_name("full_name").alias("name"))
        .agg(
            min_by("full_name", "seq").alias("full_name"),
            count_distinct("seq").alias("cnt"),
        )
        .filter("cnt > 1")
        .drop("name")
    )
