"""Staged table changes for a batch of requests, before anything is committed."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field, replace
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, max_by, struct

from ambula.functions.audit import AUDITED_TABLES, DELETE, INSERT, UPDATE, audit_details
from ambula.operators.joins import semi_join, lookup_join, union_all
from ambula.operators.lifetimes import LIFETIME_COLUMNS, is_alive
from ambula.operators.ordered import integer_axis, with_running_aggregates
from ambula.operators.skew import detect_key_skew
from ambula.schema import TABLES
from ambula.scratch import materialize
from ambula.sources.layout import extract_medication_forms
from ambula.sources.snapshot import Tables
from ambula.sources.store import Edit, Replace, Writes

_MEDICATION_FORM_TABLE = "medication_form"


@dataclass(frozen=True)
class StagedState:
    """The stored tables plus the changes staged by the requests so far. Staging a change returns a new instance.

    Attributes:
        added: inserted rows with ``added_at``, keyed by table.
        removals: delete keys, keyed by table and column. ``stored_removed_at`` and ``new_removed_at`` give the ``seq``
            at which matching stored rows and matching rows inserted in this batch are deleted, respectively.
        updates: one row per applied update, keyed by table: ``seq``, ``removed_at`` and structs ``old`` and ``new``.
        aliases: mappings from ``alias`` to ``id``, effective from request ``added_at`` and keyed by id column.
            A row that reuses an id has an alias until it is written, which keeps ids unique within the batch.
        next_ids: cache for :meth:`next_id`, shared by all staged states of a batch.
    """

    tables: Tables
    added: Mapping[str, DataFrame] = field(default_factory=dict)
    removals: Mapping[tuple[str, str], DataFrame] = field(default_factory=dict)
    updates: Mapping[str, DataFrame] = field(default_factory=dict)
    aliases: Mapping[str, DataFrame] = field(default_factory=dict)
    next_ids: dict[str, int] = field(default_factory=dict)

    def adding(self, table: str, outcomes: DataFrame) -> StagedState:
        """Stage an insert for each row of ``outcomes`` that has no ``error``."""
        inserts = outcomes.filter("error IS NULL").selectExpr(
            *self._stored(table).columns, "seq AS added_at"
        )
        return replace(self, added={**self.added, table: inserts})

    def removing(
        self, tables: Iterable[str], column: str, deletes: DataFrame
    ) -> StagedState:
        """Stage deletes for the rows of ``tables`` that match ``deletes`` on ``column``, at each key's ``seq``."""
        return replace(
            self,
            removals={
                **self.removals,
                **{(table, column): deletes for table in tables},
            },
        )

    def updating(self, table: str, updates: DataFrame) -> StagedState:
        """Stage the applied updates to ``table``."""
        return replace(self, updates={**self.updates, table: updates})

    def merged(self, other: StagedState) -> StagedState:
        """Merge in the changes from ``other``, which must have been staged independently of this state's."""
        return StagedState(
            self.tables,
            {**self.added, **other.added},
            {**self.removals, **other.removals},
            {**self.updates, **other.updates},
            {**self.aliases, **other.aliases},
            self.next_ids,
        )

    def renumbered(
        self, tables: Iterable[str], column: str, id_mapping: DataFrame
    ) -> StagedState:
        """Remap ``column`` in rows inserted into ``tables``, per :func:`~ambula.operators.reissue.reissue_ids`."""
        staged_ids = id_mapping.selectExpr(
            "added_at", f"coalesce(alias, id) AS {column}"
        )
        added = {
            table: self.added[table]
            .drop(column)
            .join(staged_ids, "added_at")
            .select(*self.added[table].columns)
            for table in tables
        }
        return replace(
            self,
            added={**self.added, **added},
            aliases={**self.aliases, column: id_mapping.dropna()},
        )

    def with_aliases(self, requests: DataFrame) -> DataFrame:
        """Replace each id in ``requests`` with its alias if the id was reissued before that request."""
        for column in self.aliases.keys() & requests.columns:
            reissues = self.aliases[column].selectExpr(
                f"id AS {column}", "added_at AS seq", "alias"
            )
            events = union_all(
                [semi_join(requests, reissues, column).select(column, "seq"), reissues]
            )
            latest = with_running_aggregates(
                events,
                detect_key_skew(events, column),
                integer_axis("seq"),
                alias=(F.max, col("alias")),
            )
            aliased = requests.join(latest.drop(column), "seq", "left").withColumn(
                column, coalesce("alias", column)
            )
            requests = materialize(aliased.select(*requests.columns))
        return requests

    def with_true_ids(self, df: DataFrame) -> DataFrame:
        """Resolve each alias in ``df`` to its actual id."""
        for column in self.aliases.keys() & df.columns:
            joined = lookup_join(
                df, self.aliases[column].selectExpr(f"alias AS {column}", "id"), column
            )
            df = joined.withColumn(column, coalesce("id", column)).select(*df.columns)
        return df

    @property
    def shrinking_tables(self) -> list[str]:
        return list(dict.fromkeys(table for table, _ in self.removals))

    def _stored(self, table: str) -> DataFrame:
        if table == _MEDICATION_FORM_TABLE and table not in self.tables:
            return self.tables["medication_variant"].select(
                *TABLES[_MEDICATION_FORM_TABLE].columns
            )
        return self.tables[table]

    def _removals_from(self, table: str) -> dict[str, DataFrame]:
        return {
            column: deletes
            for (name, column), deletes in self.removals.items()
            if name == table
        }

    def rows(self, table: str) -> DataFrame:
        """Return every row that exists in the table at any point in the batch, with its lifetime columns."""
        df = self._stored(table).withColumns(
            dict.fromkeys(LIFETIME_COLUMNS, expr("CAST(NULL AS bigint)"))
        )
        if table in self.added:
            df = union_all([df, self.added[table]])
        columns = df.columns
        earliest_removal = expr(
            "least(removed_at, if(added_at IS NULL, stored_removed_at, new_removed_at))"
        )
        for column, deletes in self._removals_from(table).items():
            df = (
                lookup_join(df, deletes, column)
                .withColumn("removed_at", earliest_removal)
                .select(*columns)
            )
        return df

    def with_presence(
        self, requests: DataFrame, table: str, key_source: DataFrame | None = None
    ) -> DataFrame:
        """Add ``<table>_exists``, indicating whether the referenced row exists as of each request.

        The keys are read twice, so if ``requests`` is expensive to compute, pass the raw requests as ``key_source``.
        """
        key = TABLES[table].key
        referenced = semi_join(
            self.rows(table), requests if key_source is None else key_source, *key
        )
        lifetimes = referenced.select(*key, struct(*LIFETIME_COLUMNS).alias("lifetime"))
        # Junction tables have no surrogate key, so they may contain duplicate rows.
        joined = lookup_join(
            requests, lifetimes.distinct() if len(key) > 1 else lifetimes, *key
        )
        exists = col("lifetime").isNotNull() & is_alive("lifetime.")
        return joined.select(*requests.columns, exists.alias(f"{table}_exists"))

    def next_id(self, table: str) -> int:
        """Return the maximum stored id plus one, or the table's ``first_id`` if it is empty."""
        if table not in self.next_ids:
            max_id = self._stored(table).agg(F.max(TABLES[table].id_column)).first()[0]
            self.next_ids[table] = (
                TABLES[table].first_id if max_id is None else max_id + 1
            )
        return self.next_ids[table]

    @cached_property
    def removed(self) -> DataFrame:
        """One change record per deleted row. Cached because both the counts and the audit log need it."""
        deleted = {
            table: self.rows(table).filter("removed_at IS NOT NULL")
            for table in self.shrinking_tables
        }
        return materialize(
            union_all(
                _build_change_records(
                    table,
                    DELETE,
                    self.with_true_ids(df).selectExpr(
                        "removed_at AS seq", "struct(*) AS old"
                    ),
                )
                for table, df in deleted.items()
            )
        )

    def audited_changes(self) -> DataFrame | None:
        """Return the change records for audited tables, or None if none of them has staged changes."""
        inserts = {
            table: self.with_true_ids(df).selectExpr(
                "added_at AS seq", "struct(*) AS new"
            )
            for table, df in self.added.items()
        }
        updates = {
            table: self.with_true_ids(df.select("seq", "old", "new.*")).selectExpr(
                "seq", "old", "struct(*) AS new"
            )
            for table, df in self.updates.items()
        }
        changes = [
            _build_change_records(table, action, df)
            for action, images_by_table in ((INSERT, inserts), (UPDATE, updates))
            for table, df in images_by_table.items()
            if table in AUDITED_TABLES
        ]
        if any(table in AUDITED_TABLES for table in self.shrinking_tables):
            changes.append(
                self.removed.filter(col("entity_name").isin(*AUDITED_TABLES))
            )
        return union_all(changes) if changes else None

    def writes(self) -> Writes:
        """Build the writes that apply the staged changes to a store."""
        writes = {
            table: self._edit(table)
            for table in (*self.added, *self.updates, *self.shrinking_tables)
        }
        if "medication_variant" in writes and _MEDICATION_FORM_TABLE not in self.tables:
            # Forms must survive deletion of the variants that embed them, so store them in their own table from now on.
            writes[_MEDICATION_FORM_TABLE] = Replace(
                extract_medication_forms(self.rows(_MEDICATION_FORM_TABLE))
            )
        return writes

    def _edit(self, table: str) -> Edit:
        delete_keys = [
            deletes.filter("stored_removed_at IS NOT NULL").select(column)
            for column, deletes in self._removals_from(table).items()
        ]
        upserts = (
            [self.rows(table).filter("added_at IS NOT NULL AND removed_at IS NULL")]
            if table in self.added
            else []
        )
        if table in self.updates:
            id_column = TABLES[table].id_column
            live_updates = self.updates[table].filter("removed_at IS NULL")
            latest = (
                live_updates.groupBy(f"new.{id_column}")
                .agg(max_by("new", "seq").alias("new"))
                .select("new.*")
            )
            delete_keys.append(latest.select(id_column))
            upserts = [
                latest,
                *(df.join(latest, id_column, "left_anti") for df in upserts),
            ]
        return Edit(
            self.with_true_ids(union_all(upserts)) if upserts else None, delete_keys
        )


class BatchResult(NamedTuple):
    """The staged state after a batch, plus one outcome row per request with its ``error`` (null on success)."""

    draft: StagedState
    outcomes: DataFrame


def _build_change_records(table: str, action: str, row_images: DataFrame) -> DataFrame:
    return row_images.select(
        "seq",
        lit(table).alias("entity_name"),
        col(f"{'old' if action == DELETE else 'new'}.{TABLES[table].id_column}").alias(
            "entity_id"
        ),
        lit(action).alias("action"),
        audit_details(table, action).alias("details"),
    )
