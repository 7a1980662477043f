"""Bulk load a dump, enforcing all declared constraints.

Lines are parsed and validated once. Key constraints are then resolved on the keys of the valid lines alone, one
table dependency level at a time, so full records are never joined to their parents.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from graphlib import TopologicalSorter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, concat, explode, expr, lit, when

from ambula.functions.audit import AUDITED_TABLES, INSERT, audit_details
from ambula.functions.rules import (
    DUPLICATE_ERROR,
    FOREIGN_KEY_ERROR,
    normalize_key_value,
    negative_amount_error,
    table_keys,
)
from ambula.operators.claims import resolve_claims
from ambula.operators.joins import semi_join, lookup_join, union_all
from ambula.plans.changes.audit import AUDIT_LOG, number_audit_entries
from ambula.plans.loading.lines import get_valid_rows, try_cast_sql, stage_lines
from ambula.schema import INBOX, MONEY, TABLES, Field, Table
from ambula.scratch import materialize, workspace
from ambula.sources.inbox import extract_dump_lines, filter_new_messages
from ambula.sources.snapshot import Source, Tables, open_tables
from ambula.sources.store import Edit, Store, Writes

LOAD_OUTCOMES = "load_outcomes"
LOAD_QUARANTINE = "load_quarantine"

# Sentinel ``seq`` that orders previously stored rows before all incoming lines.
_STORED_ROW_SEQ = -(2**63)


def bulk_load(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Load a dump into the fifteen declared tables at ``output`` and return each line's error (null if loaded).

    Parents load before their children and each table loads in ``seq`` order, so a rejection cascades to the line's
    descendants. Rejected lines go to ``load_quarantine`` with their raw record. Booking rules do not apply, since a
    dump is historical data. The load is a single commit, and later runs append only new lines to the existing rows.
    """
    store = Store(spark, output)
    if 0 < len(TABLES.keys() & store.tables.keys()) < len(TABLES):
        raise ValueError(
            f"{store.location} must hold either all fifteen declared tables or none of them."
        )
    lines = filter_new_messages(
        extract_dump_lines(open_tables(spark, source)[INBOX]),
        store.tables,
        LOAD_OUTCOMES,
    )
    with workspace(spark):
        staged_df = stage_lines(
            lines,
            amount_error=negative_amount_error(
                try_cast_sql(MONEY, "if(target = 'billing', fields['amount'], NULL)")
            ),
            own_keys=_keys_by_table(_unique_keys),
            parent_keys=_keys_by_table(_parent_keys),
        )
        if LOAD_OUTCOMES not in store.tables or not staged_df.isEmpty():
            store.commit(_writes(store.tables, staged_df))
    return store.tables[LOAD_OUTCOMES]


def _writes(tables: Tables, staged_df: DataFrame) -> Writes:
    key_errors_df = _key_errors(staged_df, _resolve_key_owners(staged_df, tables))
    accepted_dfs = {
        name: get_valid_rows(staged_df, table).join(key_errors_df, "seq", "left_anti")
        for name, table in TABLES.items()
    }
    outcomes_df = staged_df.join(key_errors_df, "seq", "left").selectExpr(
        "seq", "target", "record", "coalesce(amount_error, error, key_error) AS error"
    )
    return {
        LOAD_OUTCOMES: Edit(outcomes_df.drop("record")),
        LOAD_QUARANTINE: Edit(outcomes_df.filter("error IS NOT NULL")),
        **{
            name: Edit(df.select(*TABLES[name].columns))
            for name, df in accepted_dfs.items()
        },
        AUDIT_LOG: Edit(
            number_audit_entries(
                tables, _audit_entries(accepted_dfs), order=["load_order", "seq"]
            )
        ),
    }


def _line_value(field: Field) -> Column:
    return expr(f"try_cast(fields['{field.name}'] AS {field.type})")


def _encode_key(
    table: str, fields: Iterable[Field], value: Callable[[Field], Column]
) -> Column:
    """Encode a key as a string that is unique across tables and keys, or null if any of its values is null."""
    parts = (
        part
        for field in fields
        for part in (lit(f" {field.name}="), normalize_key_value(field, value(field)))
    )
    return concat(lit(table), *parts)


def _unique_keys(
    table: Table, value: Callable[[Field], Column] = _line_value
) -> list[Column]:
    """Return the encoded primary key, followed by the unique key if the table has one."""
    return [
        _encode_key(table.name, fields, value) for fields in table_keys(table).values()
    ]


def _parent_keys(table: Table) -> list[Column]:
    return [
        _encode_key(field.parent, [field], _line_value) for field in table.foreign_keys
    ]


def _keys_by_table(get_keys: Callable[[Table], list[Column]]) -> Column:
    """Build an array column of the keys that ``get_keys`` returns for each valid line's table."""
    table_key_cols = {name: get_keys(table) for name, table in TABLES.items()}
    branches = (
        when(expr(f"clean_table = '{name}'"), array(*cols))
        for name, cols in table_key_cols.items()
        if cols
    )
    return coalesce(*branches)


def _explode_keys(lines: DataFrame, keys_sql: str) -> DataFrame:
    return lines.selectExpr("seq", f"explode({keys_sql}) AS key").filter(
        "key IS NOT NULL"
    )


def _table_dependency_levels() -> Iterator[tuple[str, ...]]:
    """Yield groups of table names in topological order, with each table's parents in earlier groups."""
    sorter = TopologicalSorter(
        {
            name: [key.parent for key in table.foreign_keys]
            for name, table in TABLES.items()
        }
    )
    sorter.prepare()
    while sorter.is_active():
        ready = sorter.get_ready()
        yield ready
        sorter.done(*ready)


def _resolve_key_owners(staged_df: DataFrame, tables: Tables) -> DataFrame:
    """Return each loaded ``key`` with the ``seq`` of the line that owns it.

    Only accepted lines own their keys, so an orphan never causes a later line to be rejected as a duplicate.
    """
    stored_keys_df = _stored_key_owners(staged_df, tables)
    owner_dfs = [] if stored_keys_df is None else [stored_keys_df]
    for level_tables in _table_dependency_levels():
        lines = staged_df.filter(col("clean_table").isin(*level_tables))
        candidates_df = lines.selectExpr(
            "seq", "own_keys[0] AS primary_key", "get(own_keys, 1) AS unique_key"
        )
        if owner_dfs:
            orphans_df = lookup_join(
                _explode_keys(lines, "parent_keys"),
                union_all(owner_dfs),
                "key",
                how="left_anti",
            )
            candidates_df = candidates_df.join(orphans_df, "seq", "left_anti")
        if stored_keys_df is not None:
            duplicates_df = lookup_join(
                _explode_keys(lines, "own_keys"), stored_keys_df, "key", how="left_semi"
            )
            candidates_df = candidates_df.join(duplicates_df, "seq", "left_anti")
        level_owners_df = resolve_claims(
            candidates_df.filter("unique_key IS NULL"), "primary_key"
        ).selectExpr("seq", "primary_key AS key")
        if any(TABLES[name].unique for name in level_tables):
            accepted_df = resolve_claims(
                candidates_df.filter("unique_key IS NOT NULL"),
                "primary_key",
                "unique_key",
            )
            level_owners_df = level_owners_df.unionByName(
                _explode_keys(accepted_df, "array(primary_key, unique_key)")
            )
        owner_dfs.append(materialize(level_owners_df))
    return union_all(owner_dfs)


def _stored_key_owners(staged_df: DataFrame, tables: Tables) -> DataFrame | None:
    """Return the previously loaded keys that appear in the staged lines, or None on the first run."""
    if not TABLES.keys() <= tables.keys():
        return None
    stored_key_dfs = (
        tables[name].select(
            explode(array(*_unique_keys(table, lambda field: col(field.name)))).alias(
                "key"
            )
        )
        for name, table in TABLES.items()
    )
    staged_keys_df = _explode_keys(staged_df, "own_keys").unionByName(
        _explode_keys(staged_df, "parent_keys")
    )
    return materialize(
        semi_join(union_all(stored_key_dfs), staged_keys_df, "key")
        .distinct()
        .withColumn("seq", lit(_STORED_ROW_SEQ))
    )


def _key_errors(staged_df: DataFrame, owners_df: DataFrame) -> DataFrame:
    """Return the ``key_error`` of each otherwise valid line that violates a key constraint.

    A line is a duplicate if an earlier line owns one of its keys; otherwise it has a missing parent.
    """
    return materialize(
        lookup_join(
            _explode_keys(staged_df, "own_keys"),
            owners_df.withColumnRenamed("seq", "holder"),
            "key",
        )
        .filter("holder IS DISTINCT FROM seq")
        .groupBy("seq")
        .agg(
            expr(
                f"if(min(holder) < seq, '{DUPLICATE_ERROR}', '{FOREIGN_KEY_ERROR}') AS key_error"
            )
        )
    )


def _audit_entries(accepted_dfs: Mapping[str, DataFrame]) -> DataFrame:
    return union_all(
        accepted_dfs[name]
        .selectExpr(
            f"{load_order} AS load_order",
            "seq",
            f"'{name}' AS entity_name",
            f"{table.id_column} AS entity_id",
            f"'{INSERT}' AS action",
            "sent_at AS performed_at",
            "struct(*) AS new",
        )
        .withColumn("details", audit_details(name, INSERT))
        .drop("new")
        for load_order, (name, table) in enumerate(TABLES.items())
        if name in AUDITED_TABLES
    )
