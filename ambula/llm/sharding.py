"""Evenly sized shards that co-locate linked documents, using balanced label propagation.

Follows Ugander and Backstrom (WSDM 2013). Each iteration proposes moving a document to the shard with the most of its
neighbours, and a quota for each pair of shards limits how many moves are applied. Only ids are shuffled, and only one
count per pair of shards is collected to the driver.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    desc,
    expr,
    least,
    lit,
    size,
    struct,
    xxhash64,
)

from ambula.llm.arrays import lengths_to_offsets
from ambula.operators.joins import anti_join, lookup_join, force_reshuffle
from ambula.operators.ordered import with_row_numbers
from ambula.scratch import materialize


def group_links(docs: DataFrame, group_col: Column | str) -> DataFrame:
    """Link each document to the lowest id in its group, which avoids generating all pairs. Null groups are ignored."""
    members = docs.select(
        "doc_id",
        (col(group_col) if isinstance(group_col, str) else group_col).alias("group"),
    ).dropna()
    representatives = members.groupBy("group").agg(
        F.min("doc_id").alias("linked_id"), F.count("*").alias("members")
    )
    linked = lookup_join(
        members, representatives.filter("members > 1"), "group", how="inner"
    )
    return linked.filter("doc_id != linked_id").select("doc_id", "linked_id")


def assign_balanced_shards(
    docs: DataFrame, links: DataFrame, n_shards: int, max_iterations: int = 10
) -> DataFrame:
    """Assign each distinct ``doc_id`` a ``shard`` and a ``slot`` within it, both zero-based and contiguous.

    Shard sizes differ by at most one document, even if a linked group is larger than a shard. Every iteration reduces
    the edge cut, and iteration stops early when no document can move.

    Args:
        docs: only ``doc_id`` is read. Duplicate ids are assigned once and null ids are dropped. Empty input produces
            empty output.
        links: undirected ``doc_id``, ``linked_id`` pairs. Duplicates count once. Self-links and links to null or
            unknown ids are ignored.
    """
    if n_shards < 1:
        raise ValueError("There must be at least one shard.")
    nodes = docs.select("doc_id").dropna().distinct()
    edges = materialize(_symmetrize_links(links, nodes))

    # Initially place linked documents by their lowest neighbour. Isolated ones sort last and fill the spare capacity.
    seeds = edges.groupBy("doc_id").agg(
        least("doc_id", F.min("linked_id")).alias("seed")
    )
    order = [asc_nulls_last("seed"), xxhash64("doc_id"), "doc_id"]
    ordered_nodes = with_row_numbers(
        nodes.join(seeds, "doc_id", "left"), order, "place", first=0
    )
    n_nodes, n_linked = ordered_nodes.agg(F.count("*"), F.count("seed")).first()
    capacities = _balanced_shard_sizes(n_nodes, n_shards)
    loads = _balanced_shard_sizes(n_linked, n_shards)
    assignments = ordered_nodes.filter("seed IS NOT NULL").select(
        "doc_id", _shard_for_position(col("place"), loads)
    )

    for _ in range(max_iterations):
        best_moves = materialize(_best_moves(edges, assignments))
        assignments = best_moves.selectExpr("doc_id", "source AS shard")
        candidate_moves = best_moves.filter("gain > 0")
        quotas = compute_move_quotas(
            _count_moves(candidate_moves, n_shards), capacities - loads
        )
        if not quotas.any():
            break
        # A move with no quota must not block a neighbour, so compute quotas both before and after resolving conflicts.
        moves = _drop_conflicting_moves(
            _with_limits(candidate_moves, quotas).drop("limit"), edges
        )
        ranked_moves = with_row_numbers(
            moves, ["source", "target", desc("gain"), "doc_id"], "turn", first=0
        )
        move_counts = _count_moves(ranked_moves, n_shards)
        quotas = compute_move_quotas(move_counts, capacities - loads)
        if not quotas.any():
            break
        assignments = _apply_moves(assignments, ranked_moves, move_counts, quotas)
        loads = loads + quotas.sum(axis=0) - quotas.sum(axis=1)

    isolated_assignments = ordered_nodes.filter("seed IS NULL").select(
        "doc_id", _shard_for_position(col("place") - n_linked, capacities - loads)
    )
    numbered = with_row_numbers(
        assignments.unionByName(isolated_assignments),
        ["shard", "doc_id"],
        "place",
        first=0,
    )
    shard_offset = lit(lengths_to_offsets(capacities).tolist())[col("shard")]
    return numbered.select(
        "doc_id", "shard", (col("place") - shard_offset).alias("slot")
    )


def shard_rows(
    df: DataFrame, group_col: str, n_shards: int, max_iterations: int = 10
) -> DataFrame:
    """Add ``shard`` and ``slot`` columns, co-locating rows with the same value of ``group_col``.

    No id is required, and duplicate rows each get a slot. Existing ``shard`` and ``slot`` columns are replaced. Rows
    are numbered by sorting on all columns, so pass a digest instead of a long text.
    """
    df = df.select(
        struct(*df.drop("shard", "slot").columns).alias("row"),
        col(group_col).alias("group"),
    )
    nodes = with_row_numbers(df, ["row", "group"], "doc_id")
    assignments = assign_balanced_shards(
        nodes, group_links(nodes, "group"), n_shards, max_iterations
    )
    return nodes.join(assignments, "doc_id").select("row.*", "shard", "slot")


def write_shards(docs: DataFrame, assignments: DataFrame, path: str) -> None:
    """Write the assigned documents to a new path as Parquet, partitioned by shard and sorted by slot."""
    sharded_docs = (
        docs.drop("shard", "slot")
        .join(assignments, "doc_id")
        .repartitionByRange("shard", "slot")
    )
    sharded_docs.sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard"
    ).parquet(path)


def compute_move_quotas(
    move_counts: np.ndarray, spare_capacity: np.ndarray
) -> np.ndarray:
    """Return how many of the ``move_counts[source, target]`` moves fit within each shard's spare capacity.

    Swaps need no capacity. One-way moves into an overloaded shard are reduced proportionally, which may in turn
    overload their sources. Moves that form a cycle are preserved.
    """
    swaps = np.minimum(move_counts, move_counts.T)
    one_way = move_counts - swaps
    while (
        (excess := one_way.sum(axis=0) - one_way.sum(axis=1) - spare_capacity) > 0
    ).any():
        for target in np.flatnonzero(excess > 0):
            cumulative_inflow = np.cumsum(one_way[:, target]).astype(object)
            one_way[:, target] -= np.diff(
                cumulative_inflow * int(excess[target]) // cumulative_inflow[-1],
                prepend=0,
            ).astype(np.int64)
    return swaps + one_way


def _balanced_shard_sizes(total: int, n_shards: int) -> np.ndarray:
    return total // n_shards + (np.arange(n_shards) < total % n_shards)


def _shard_for_position(position: Column, sizes: np.ndarray) -> Column:
    """Return the shard containing ``position`` when shards of the given sizes are filled sequentially."""
    return size(
        F.filter(lit(np.cumsum(sizes).tolist()), lambda end: end <= position)
    ).alias("shard")


def _symmetrize_links(links: DataFrame, nodes: DataFrame) -> DataFrame:
    valid_links = lookup_join(
        links.select("doc_id", "linked_id").filter("doc_id != linked_id"),
        nodes,
        "doc_id",
        how="left_semi",
    )
    valid_links = lookup_join(
        valid_links, nodes.toDF("linked_id"), "linked_id", how="left_semi"
    )
    return valid_links.selectExpr(
        "stack(2, doc_id, linked_id, linked_id, doc_id) AS (doc_id, linked_id)"
    ).distinct()


def _best_moves(edges: DataFrame, assignments: DataFrame) -> DataFrame:
    """Return each assigned document's current shard ``source``, best shard ``target`` and edge cut reduction ``gain``."""
    neighbours = lookup_join(
        edges,
        assignments.withColumnRenamed("doc_id", "linked_id"),
        "linked_id",
        how="inner",
    )
    current_shards = assignments.selectExpr(
        "doc_id", "shard", "0 AS votes", "true AS is_own"
    )
    votes = neighbours.selectExpr(
        "doc_id", "shard", "1 AS votes", "false AS is_own"
    ).unionByName(current_shards)
    vote_counts = votes.groupBy("doc_id", "shard").agg(
        F.sum("votes").alias("votes"), F.max("is_own").alias("is_own")
    )
    return vote_counts.groupBy("doc_id").agg(
        expr("max(shard) FILTER (WHERE is_own) AS source"),
        expr("max_by(shard, struct(votes, -shard)) AS target"),
        expr("max(votes) - max(votes) FILTER (WHERE is_own) AS gain"),
    )


def _drop_conflicting_moves(moves: DataFrame, edges: DataFrame) -> DataFrame:
    """Keep only the higher-gain move of any two neighbours, which could otherwise swap shards indefinitely."""
    neighbour_gains = moves.selectExpr("doc_id AS linked_id", "gain AS rival_gain")
    conflicts = lookup_join(
        lookup_join(edges, moves, "doc_id", how="inner"),
        neighbour_gains,
        "linked_id",
        how="inner",
    )
    rejected_moves = conflicts.filter(
        "rival_gain > gain OR rival_gain = gain AND linked_id > doc_id"
    )
    return anti_join(moves, force_reshuffle(rejected_moves, "doc_id"), "doc_id")


def _count_moves(moves: DataFrame, n_shards: int) -> np.ndarray:
    counts = np.zeros((n_shards, n_shards), np.int64)
    for source, target, count in moves.groupBy("source", "target").count().collect():
        counts[source, target] = count
    return counts


def _with_limits(moves: DataFrame, limits: np.ndarray) -> DataFrame:
    """Add ``limits[source, target]`` to each move as ``limit``, dropping moves whose limit is zero."""
    source, target = np.nonzero(limits)
    limit_lookup = pa.table(
        {"source": source, "target": target, "limit": limits[source, target]}
    )
    limit_lookup = moves.sparkSession.createDataFrame(
        limit_lookup, "source int, target int, limit bigint"
    )
    return moves.join(broadcast(limit_lookup), ["source", "target"])


def _apply_moves(
    assignments: DataFrame,
    ranked_moves: DataFrame,
    move_counts: np.ndarray,
    quotas: np.ndarray,
) -> DataFrame:
    """Apply the highest-gain moves within each quota and return the updated assignments."""
    rank_limits = np.where(
        quotas > 0,
        lengths_to_offsets(move_counts.ravel())[:-1].reshape(move_counts.shape)
        + quotas,
        0,
    )
    accepted_moves = (
        _with_limits(ranked_moves, rank_limits)
        .filter("turn < limit")
        .select("doc_id", "target")
    )
    return assignments.join(accepted_moves, "doc_id", "left").selectExpr(
        "doc_id", "coalesce(target, shard) AS shard"
    )
