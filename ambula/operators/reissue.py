"""Id assignment using ``max(id) + 1`` for batches that also delete rows.

New rows get consecutive ids until a request deletes the row with the highest id. That id and any free ids directly
below it are then reused. A join detects whether any reuse occurs. If it does, the row a delete targets depends on all
earlier assignments, so the batch's inserts and deletes are replayed sequentially. The replay size is capped, and a
batch that exceeds the cap must be split in two.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, coalesce, col, lit

from ambula.operators.joins import union_all
from ambula.scratch import materialize

# Session config for the maximum rows per replay. The default takes a second or two. Does not affect results.
MAX_REPLAY_ROWS_SETTING = "spark.ambula.idWalkRows"
_DEFAULT_MAX_REPLAY_ROWS = 1_000_000

# Aliases are allocated above all real ids.
_FIRST_ALIAS = (1 << 63) - (1 << 40)


class BatchTooLargeError(Exception):
    """Raised when a batch reuses ids and exceeds the row limit for a single replay."""


def has_id_reuse(df: DataFrame, next_id: int) -> bool:
    """Return whether any row is inserted after the row with the preceding id was deleted.

    ``df`` must have the lifetime columns and a consecutively assigned ``id``.
    """
    latest_rows = df.filter(col("id") >= next_id - 1)
    deleted_predecessors = latest_rows.filter("removed_at IS NOT NULL").selectExpr(
        "id + 1 AS id", "removed_at AS freed_at"
    )
    return (
        not latest_rows.join(deleted_predecessors, "id")
        .filter("freed_at < added_at")
        .isEmpty()
    )


def reissue_ids(
    existing: DataFrame, inserts: DataFrame, deletes: DataFrame, first_id: int
) -> DataFrame:
    """Return each new row's ``added_at``, its assigned ``id``, and a unique ``alias`` if that id is being reused.

    Args:
        existing: ``id`` and ``removed_at``, which is null for rows that are not deleted.
        inserts: ``added_at``, and ``removed_at`` if the row is removed by a cascading delete.
        deletes: ``seq`` and target ``id`` of each delete request. The target row may not exist.
        first_id: the id assigned to a row inserted into an empty table.
    """
    # Ids below the highest retained id can never become the maximum, so they need no replay.
    max_retained_id = existing.filter("removed_at IS NULL").agg(F.max("id")).scalar()
    events = union_all(
        [deletes.dropna(), existing, inserts.withColumnRenamed("added_at", "seq")]
    )
    events = materialize(
        events.filter(coalesce(col("id") >= max_retained_id, lit(True))).select(
            "seq", "id", "removed_at"
        )
    )
    if events.count() > int(
        events.sparkSession.conf.get(
            MAX_REPLAY_ROWS_SETTING, str(_DEFAULT_MAX_REPLAY_ROWS)
        )
    ):
        raise BatchTooLargeError

    def replay_events(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The stack holds ids in ascending order. Deleted ids are popped lazily, once they reach the top.
        stack = []
        removed_at_by_id = {}
        aliases = count(_FIRST_ALIAS)
        for batch in batches:
            assignments = []
            for seq, row_id, removed_at in zip(*batch.to_pydict().values()):
                if seq is None:
                    stack.append(row_id)
                    removed_at_by_id[row_id] = removed_at
                elif row_id is None:
                    while (
                        stack
                        and removed_at_by_id[stack[-1]] is not None
                        and removed_at_by_id[stack[-1]] < seq
                    ):
                        stack.pop()
                    stack.append(stack[-1] + 1 if stack else first_id)
                    assignments.append(
                        (
                            seq,
                            stack[-1],
                            next(aliases) if stack[-1] in removed_at_by_id else None,
                        )
                    )
                    removed_at_by_id[stack[-1]] = removed_at
                elif row_id in removed_at_by_id:
                    removed_at_by_id[row_id] = seq
            if assignments:
                columns = [pa.array(values, pa.int64()) for values in zip(*assignments)]
                yield pa.record_batch(columns, ["added_at", "id", "alias"])

    sorted_events = events.coalesce(1).sortWithinPartitions(
        asc_nulls_first("seq"), "id"
    )
    return materialize(
        sorted_events.mapInArrow(
            replay_events, "added_at bigint, id bigint, alias bigint"
        )
    )
