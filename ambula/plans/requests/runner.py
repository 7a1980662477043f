"""Process a batch of inbox requests and commit the result as a new version."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from ambula.operators.joins import lookup_join
from ambula.operators.ordered import with_row_numbers
from ambula.operators.reissue import BatchTooLargeError
from ambula.plans.changes.audit import AUDIT_LOG, to_stored_log, number_audit_entries
from ambula.plans.requests.draft import BatchResult, StagedState
from ambula.schema import INBOX
from ambula.scratch import materialize, workspace
from ambula.sources.inbox import (
    REQUEST_HEADER,
    filter_new_messages,
    request_values_json,
    extract_requests,
)
from ambula.sources.snapshot import Snapshot, open_snapshot
from ambula.sources.store import Edit, Store, Writes

REJECTED_REQUESTS = "refused_requests"

RequestHandler = Callable[[StagedState, DataFrame], BatchResult]


@dataclass(frozen=True)
class RequestJob:
    """A request-processing job, defined by the actions it accepts, their handler and its outcomes table.

    Attributes:
        source: the message log to read requests from.
        request_log: the table that tracks which requests from that log have been processed by any job.
        commits_table: optional table with one row per commit: its ``version``, ``source`` and maximum ``seq``.
    """

    outcomes_table: str
    actions: tuple[str, ...]
    decide: RequestHandler
    source: str = INBOX
    request_log: str = "request_log"
    commits_table: str | None = None

    def reading(self, source: str) -> RequestJob:
        """Configure this inbox job for ``source``. Each log has its own sequence, so it needs separate tables."""
        if source == INBOX:
            return self
        outcomes_table, request_log = (
            f"{source}_{name}" for name in (self.outcomes_table, self.request_log)
        )
        return replace(
            self, source=source, outcomes_table=outcomes_table, request_log=request_log
        )

    def run(self, spark: SparkSession, source: str, output: str | None) -> Snapshot:
        """Apply the source's requests to the store at ``output``, which is seeded from the source's tables."""
        snapshot = open_snapshot(spark, source)
        return self.apply(
            Store(spark, output, seed=snapshot),
            extract_requests(snapshot[self.source], *self.actions),
        )

    def outcomes(
        self, spark: SparkSession, source: str, output: str | None
    ) -> DataFrame:
        """Run the job and return the outcomes of all requests it has processed at ``output``."""
        return self.run(spark, source, output)[self.outcomes_table]

    def apply(self, store: Store, requests: DataFrame) -> Snapshot:
        """Process the requests that are new to the store and commit the resulting changes atomically.

        The same commit records the requests in ``request_log``. An interrupted commit therefore applies nothing,
        and reruns are idempotent, whether by this job or another.
        """
        with workspace(store.spark):
            new_requests = filter_new_messages(requests, store.tables, self.request_log)
            # Most steps filter on one action, so partition by action to enable partition pruning.
            pending = materialize(
                new_requests, split_by="action" if len(self.actions) > 1 else None
            ).select(*new_requests.columns)
            if self.outcomes_table not in store.tables or not pending.isEmpty():
                self._commit(store, pending)
        return store.tables

    def _commit(self, store: Store, pending: DataFrame) -> None:
        """Commit the batch, recursively splitting it in half if it is too large for id reissuing."""
        try:
            store.commit(self._writes(store.tables, pending))
        except BatchTooLargeError:
            for batch in split_into_batches(pending, (pending.count() + 1) // 2):
                self._commit(store, batch)

    def _writes(self, tables: Snapshot, pending: DataFrame) -> Writes:
        state, outcomes = self.decide(StagedState(tables), pending)
        source = lit(self.source).alias("source")
        writes = state.writes() | {
            self.outcomes_table: Edit(outcomes),
            self.request_log: Edit(outcomes.select(*REQUEST_HEADER, "error")),
            REJECTED_REQUESTS: Edit(
                _build_rejected_requests(pending, outcomes).select("*", source)
            ),
        }
        if self.commits_table:
            version = lit(tables.version + 1).alias("version")
            writes[self.commits_table] = Edit(
                pending.agg(F.max("seq").alias("seq")).select(version, source, "seq")
            )
        changes = state.audited_changes()
        if changes is None:
            return writes
        entries = number_audit_entries(
            tables,
            lookup_join(
                changes, pending.selectExpr("seq", "sent_at AS performed_at"), "seq"
            ),
        )
        return writes | {
            AUDIT_LOG: Edit(entries if self.source == INBOX else to_stored_log(entries))
        }


def split_into_batches(messages: DataFrame, batch_size: int) -> list[DataFrame]:
    """Split deduplicated messages, in ``seq`` order, into one or more batches of at most ``batch_size`` rows."""
    count = messages.count()
    if count <= batch_size:
        return [messages]
    numbered = with_row_numbers(messages, ["seq"], "turn", first=0)
    predicates = (
        col("turn").between(offset, offset + batch_size - 1)
        for offset in range(0, count, batch_size)
    )
    return [numbered.filter(predicate).drop("turn") for predicate in predicates]


def _build_rejected_requests(pending: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Return each rejected request with its error and its original payload as JSON."""
    errors = outcomes.filter("error IS NOT NULL").select("seq", "error")
    return pending.join(errors, "seq").select(
        *REQUEST_HEADER, "error", request_values_json(pending).alias("request")
    )
