"""Point-in-time lookups on rows that are inserted or deleted during a batch of requests.

A row's lifetime is given by ``added_at`` and ``removed_at``, the ``seq`` of the requests that inserted and deleted
it. ``added_at`` is null if the row predates the batch, and ``removed_at`` is null if it still exists afterwards.
This lets a join determine whether a row existed at the time of a request, without replaying the batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from ambula.operators.intervals import flag_overlaps, over_overlaps, overlap_join
from ambula.operators.joins import semi_join, lookup_join
from ambula.scratch import materialize

LIFETIME_COLUMNS = ("added_at", "removed_at")


def is_alive(prefix: str = "") -> Column:
    """Return whether the request's ``seq`` falls within the lifetime whose column names start with ``prefix``."""
    return expr(
        f"coalesce({prefix}added_at < seq, true) AND coalesce(seq < {prefix}removed_at, true)"
    )


def find_requests_with_live_key(
    requests: DataFrame, records: DataFrame, *keys: str
) -> DataFrame:
    """Return the ``seq`` of each request whose key matches a record that exists at the time of the request.

    For each key, lifetimes that start before the batch are merged, as are those that extend beyond it, so requests
    join to only a few rows no matter how many records the key has.
    """
    merge_group = expr(
        "struct(added_at IS NULL, removed_at IS NULL, if(removed_at IS NULL, NULL, added_at))"
    )
    lifetimes = records.groupBy(*keys, merge_group).agg(
        F.min("added_at").alias("added_at"), F.max("removed_at").alias("removed_at")
    )
    requested_lifetimes = semi_join(
        lifetimes.select(*keys, *LIFETIME_COLUMNS), requests, *keys
    )
    matched = lookup_join(
        requests.select("seq", *keys), requested_lifetimes, *keys, how="inner"
    )
    return matched.filter(is_alive()).select("seq").distinct()


def find_overlapping_requests(
    requests: DataFrame, records: DataFrame, key: str
) -> DataFrame:
    """Return the ``seq`` of each request whose interval overlaps a record that exists at the time of the request.

    Requested slots are deduplicated first, so each is compared with the records only once.
    """
    slots = requests.select(key, "lo", "hi").distinct()
    overlaps = overlap_join(
        slots, records.select(key, "lo", "hi", *LIFETIME_COLUMNS), key
    )
    conflicts = overlaps.select(
        key, "one.lo", "one.hi", "other.added_at", "other.removed_at"
    )
    return find_requests_with_live_key(requests, conflicts, key, "lo", "hi")


def flag_taken_slots(requests: DataFrame, records: DataFrame, key: str) -> DataFrame:
    """Add ``slot_taken``, marking requests that overlap a record not yet deleted at the time of the request.

    All ``records`` must have been inserted before the requests. Records that are never deleted are checked with an
    interval sweep. For those the batch deletes, only the latest deletion per slot matters.
    """
    flagged = flag_overlaps(
        requests, records.filter("removed_at IS NULL"), key, slot_taken=lit(True)
    )
    deleted = records.filter("removed_at IS NOT NULL").selectExpr(
        key, "lo", "hi", "removed_at AS value"
    )
    if deleted.isEmpty():
        return flagged
    deleted = materialize(deleted)
    freed_slots = over_overlaps(
        semi_join(requests, deleted, key), deleted, [key], F.max
    ).withColumnRenamed("total", "freed_at")
    slot_taken_expr = "slot_taken OR coalesce(seq < freed_at, false) AS slot_taken"
    return lookup_join(flagged, freed_slots, key, "lo", "hi").selectExpr(
        *requests.columns, slot_taken_expr
    )
