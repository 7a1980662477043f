"""Parsing, default values, type casting and row-level validation for dump lines.

Each record is parsed once into ``fields``, a map of strings, so that omitted fields, explicit nulls and values that
cannot be cast to their type remain distinguishable.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    from_json,
    lit,
    regexp_replace,
    size,
    when,
)

from ambula.functions.rules import CHECK_ERROR, COLUMN_ERROR, MALFORMED_ERROR
from ambula.schema import DATE, ID, INT, MONEY, TABLES, TEXT, TIME, Field, Table
from ambula.scratch import materialize

# The only accepted input formats for each type. The cast then rejects invalid dates and overflow.
_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TYPE_PATTERNS = {
    ID: "-?[0-9]+",
    INT: "-?[0-9]+",
    MONEY: "-?[0-9]{1,8}([.][0-9]{1,2})?",
    DATE: _DATE_PATTERN,
    TIME: _DATE_PATTERN + " [0-9]{2}:[0-9]{2}:[0-9]{2}",
}

# A missing or zero billing date defaults to the date the line was sent.
_DEFAULTED_DATE_COLUMN = "billing_date"
IS_UNDATED_SQL = f"nullif(fields['{_DEFAULTED_DATE_COLUMN}'], '0000-00-00') IS NULL"

_END_MARKER = uuid.uuid4().hex
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_FLOAT_PATTERN = r"-?(?:0|[1-9]\d*+)(?=[.eE])(?:\.\d++)?+(?:[eE][+-]?\d++)?+"
_NEXT_UNQUOTED_FLOAT_PATTERN = rf'\G((?:[^":]++|"(?:[^"\\]++|\\.)*+"|:(?!\s*+{_FLOAT_PATTERN}))*+:\s*+)({_FLOAT_PATTERN})'


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each record into ``fields``, which is null if the target is unknown or the record is not a JSON object.

    Spark would convert an unquoted ``12345678.50`` to a double, so such numbers are quoted first. It would also
    ignore trailing content after the object. To detect that, the record is parsed as the first element of an array
    and accepted only if the second and final element is a random sentinel that no record can predict.
    """
    record = col("record")
    quoted = when(
        record.rlike(r":\s*-?\d+[.eE]"),
        regexp_replace(record, _NEXT_UNQUOTED_FLOAT_PATTERN, '$1"$2"'),
    )
    passes_precheck = expr(
        rf"target IN {tuple(TABLES)!r} AND endswith(btrim(record, ' \t\r\n'), '}}')"
    )
    wrapped = when(
        passes_precheck,
        concat(lit("["), quoted.otherwise(record), lit(f',{{"{_END_MARKER}":""}}]')),
    )
    is_well_formed = (
        f"size(objects) = 2 AND map_contains_key(get(objects, 1), '{_END_MARKER}')"
    )
    # Unlike array indexing, the generator blocks predicate pushdown, which would parse the record again.
    return lines.withColumn(
        "objects",
        from_json(wrapped, "array<map<string, string>>", _STRICT_JSON_OPTIONS),
    ).selectExpr(
        *lines.columns,
        f"explode_outer(if({is_well_formed}, slice(objects, 1, 1), NULL)) AS fields",
    )


def try_cast_sql(data_type: str, value_sql: str) -> str:
    """Return SQL that casts the string expression ``value_sql`` to ``data_type``, yielding null for invalid values."""
    if data_type == TEXT:
        return value_sql
    return rf"if({value_sql} RLIKE r'\A{_TYPE_PATTERNS[data_type]}\z', try_cast({value_sql} AS {data_type}), NULL)"


def is_omitted_sql(field: Field) -> str:
    """Return a SQL predicate that is true if the record omits the field. An explicit null is not an omission."""
    return f"NOT map_contains_key(fields, '{field.name}')"


def _typed_column_sql(field: Field) -> str:
    value_sql = try_cast_sql(field.type, f"fields['{field.name}']")
    if field.name == _DEFAULTED_DATE_COLUMN:
        value_sql = f"if({IS_UNDATED_SQL}, CAST(sent_at AS date), {value_sql})"
    elif field.default is not None:
        value_sql = f"if({is_omitted_sql(field)}, {field.default!r}, {value_sql})"
    return f"{value_sql} AS {field.name}"


def typed_columns_sql(table: Table) -> list[str]:
    """Return SQL expressions that extract a table's typed columns from ``fields``.

    Defaults apply only to omitted fields; values that cannot be cast become null.
    """
    return [_typed_column_sql(field) for field in table.fields]


def target_lookup_sql(get_literals: Callable[[Table], Iterable[str]]) -> str:
    """Return SQL that maps a line's target to the array of constants that ``get_literals`` returns for that table."""
    entries = (
        f"'{name}', array({', '.join(get_literals(table))})"
        for name, table in TABLES.items()
    )
    return f"map({', '.join(entries)})[target]"


def column_violations() -> Column:
    """Return an array of ``column_name`` and ``rule`` (``required``, ``too_long`` or ``type``) per invalid value.

    One compact expression iterates over the declared columns of the line's table, validating all tables in one pass.
    """
    field_specs_sql = target_lookup_sql(
        lambda table: (
            f"struct('{field.name}' AS name, '{field.type}' AS type, {field.required} AS required,"
            f" {field.max_length or 0} AS max_length)"
            for field in table.fields
        )
    )
    value_sql = "fields[field.name]"
    type_error_cases = (
        f"WHEN '{data_type}' THEN {try_cast_sql(data_type, value_sql)} IS NULL"
        for data_type in _TYPE_PATTERNS
    )
    rule_sql = f"""
        CASE WHEN field.name = '{_DEFAULTED_DATE_COLUMN}' AND {IS_UNDATED_SQL} THEN NULL
             WHEN {value_sql} IS NULL THEN if(field.required, 'required', NULL)
             WHEN field.type = '{TEXT}' THEN if(char_length({value_sql}) > field.max_length, 'too_long', NULL)
             WHEN CASE field.type {" ".join(type_error_cases)} END THEN 'type' END
    """
    results_sql = f"transform({field_specs_sql}, field -> struct(field.name AS column_name, {rule_sql} AS rule))"
    return expr(f"filter({results_sql}, fault -> fault.rule IS NOT NULL)")


def validate_lines(lines: DataFrame) -> DataFrame:
    """Parse lines and add an ``error`` column with each line's first row-level validation error."""
    checks = [
        (table, rule) for table in TABLES.values() for rule in table.checks.values()
    ]
    # Both defaults and nulls pass all check constraints, so defaults need not be applied to the checked columns.
    checked_columns = {
        field.name: expr(try_cast_sql(field.type, f"fields['{field.name}']"))
        for table, rule in checks
        for field in table.fields
        if field.name in rule
    }
    violates_check_sql = " OR ".join(
        f"(target = '{table.name}' AND NOT ({rule}))" for table, rule in checks
    )
    error = coalesce(
        when(expr("fields IS NULL"), MALFORMED_ERROR),
        when(size(column_violations()) > 0, COLUMN_ERROR),
        when(expr(violates_check_sql), CHECK_ERROR),
    )
    return (
        parse_lines(lines)
        .withColumns(checked_columns)
        .select(*lines.columns, "fields", error.alias("error"))
    )


def stage_lines(lines: DataFrame, **extra_columns: Column) -> DataFrame:
    """Validate lines once, add ``extra_columns`` and materialize the result, partitioned by ``clean_table``.

    ``clean_table`` is the target table for valid lines and null otherwise.
    """
    validated_df = validate_lines(lines).withColumn(
        "clean_table", expr("if(error IS NULL, target, NULL)")
    )
    return materialize(validated_df.withColumns(extra_columns), split_by="clean_table")


def get_valid_rows(staged_df: DataFrame, table: Table) -> DataFrame:
    """Return a table's valid lines as typed rows with ``seq`` and ``sent_at``, reading only that table's partition."""
    return staged_df.filter(f"clean_table = '{table.name}'").selectExpr(
        "seq", "sent_at", *typed_columns_sql(table)
    )
