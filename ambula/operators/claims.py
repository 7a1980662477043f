"""First-come, first-served conflict resolution for claims on one or more unique keys."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from ambula.operators.joins import lookup_join, union_all
from ambula.scratch import materialize

MAX_QUEUE = 50_000


def resolve_claims(
    claims: DataFrame, *keys: str, max_queue: int = MAX_QUEUE
) -> DataFrame:
    """Return ``seq`` and ``keys`` for the claims that share no key value with an earlier winning claim.

    With a single key, the earliest claim on each value wins. With multiple keys, a claim rejected on one key leaves its
    other keys available to later claims, so winners are resolved in rounds. Each round accepts the claims that are
    earliest on all their keys and drops conflicting claims, until few enough remain for one task to process in order.
    That alone would resolve a long chain of conflicts one claim per round, so later rounds also resolve the earliest
    ``max_queue`` claims sequentially.
    """
    claims = claims.select("seq", *keys)
    if len(keys) == 1:
        return claims.groupBy(*keys).agg(F.min("seq").alias("seq"))
    winners_by_round = []
    while not winners_by_round or claims.count() > max_queue:
        winners = _earliest_on_all_keys(claims, keys)
        if winners_by_round:
            winners = winners.union(
                _resolve_sequentially(claims.orderBy("seq").limit(max_queue)).select(
                    "seq"
                )
            )
        winners_by_round.append(materialize(claims.join(winners, "seq", "left_semi")))
        for key in keys:
            claims = lookup_join(
                claims, winners_by_round[-1].select(key), key, how="left_anti"
            )
        claims = materialize(claims.select("seq", *keys))
    return union_all([*winners_by_round, _resolve_sequentially(claims)])


def _earliest_on_all_keys(claims: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    earliest = union_all(
        claims.groupBy(key).agg(F.min("seq").alias("seq")).select("seq") for key in keys
    )
    return (
        earliest.groupBy("seq").count().filter(col("count") == len(keys)).select("seq")
    )


def _resolve_sequentially(claims: DataFrame) -> DataFrame:
    """Resolve a bounded number of claims in ``seq`` order in a single task and return the winners."""

    def filter_winners(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        claimed_keys = set()
        for batch in batches:
            winner_mask = []
            for _, *key_values in zip(*batch.to_pydict().values()):
                winner_mask.append(claimed_keys.isdisjoint(enumerate(key_values)))
                if winner_mask[-1]:
                    claimed_keys.update(enumerate(key_values))
            yield batch.filter(pa.array(winner_mask, pa.bool_()))

    return (
        claims.coalesce(1)
        .sortWithinPartitions("seq")
        .mapInArrow(filter_winners, claims.schema)
    )
