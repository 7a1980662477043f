"""Exact top-k maximum inner product search (MIPS) over integer vectors, with pruning to skip most products.

Items are scanned in descending norm order, and a query terminates early once the product of the norms falls below its
k-th best score (Teflioudi et al., SIGMOD 2015). Vectors are also rotated into their SVD basis, so a partial product
over the leading components plus a Cauchy-Schwarz bound on the residual prunes most other candidates (Li et al., SIGMOD
2017). The remaining candidates are scored exactly.

Both sides are partitioned into blocks and each task processes one pair of blocks, so neither side is broadcast or
collected. Only one row per block is broadcast, to route vectors to the tasks that need them.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    expr,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    size,
    transform,
    when,
    xxhash64,
)

from ambula.llm.arrays import changes
from ambula.llm.tasks import Batches, sum_over_partitions
from ambula.operators.ordered import with_row_numbers
from ambula.scratch import materialize

_LOWEST = np.iinfo(np.int64).min
_HIGHEST = np.iinfo(np.int64).max
_CELLS_PER_BATCH = 1 << 20
_VISITS_PER_TASK = 1 << 18

# Bounds are computed in floating point, so they are widened by this fraction of the product of the norms.
_ROUNDING_TOLERANCE = 1e-9


def quantize(
    embeddings: DataFrame, column: str = "embedding", scale: int = 256
) -> DataFrame:
    """Return ``vec_id`` and a ``vector`` of ``floor(scale * x)``, which is null if any component is null or not finite."""
    values = col(column).cast("array<double>")
    all_finite = forall(values, lambda x: F.abs(x) < float("inf"))
    vector = when(all_finite, transform(values, lambda x: floor(x * scale)))
    return embeddings.select("vec_id", vector.alias("vector"))


def top_inner_products(
    queries: DataFrame,
    items: DataFrame,
    k: int,
    exclude_self: bool = True,
    energy: float = 0.9,
    block_rows: int = 8_192,
) -> DataFrame:
    """Return up to ``k`` top items per query as ``query_id``, ``rank`` (starting at 1), ``vec_id`` and ``score``.

    Ties go to the smaller ``vec_id``. Rows with a null id, vector or component are dropped. Ids are deduplicated by
    keeping the lexicographically smallest vector. Vectors are zero-padded to equal size, and scores saturate at 64 bits.

    Args:
        queries, items: ``vec_id`` and ``vector``, an array of integers. Either may be empty.
        exclude_self: whether to skip the item with the same id as the query.
        energy: the fraction of the squared singular values covered by the partial products. Affects only performance.
        block_rows: the approximate number of queries, and the maximum number of items, that a task holds in memory.
    """
    items = with_row_numbers(
        _prepare_vectors(items), [desc("length"), "vec_id"], "place", first=0
    )
    items = items.selectExpr(
        "vec_id", "vector", "length", f"place DIV {block_rows} AS block"
    )
    queries = materialize(_prepare_vectors(queries))
    (n_items, item_dim), (n_queries, query_dim) = (
        df.agg(count("*"), F.max(size("vector"))).first() for df in (items, queries)
    )
    search = _BlockSearch(
        *_fit_svd_rotation(items, max(item_dim or 1, query_dim or 1), energy),
        k,
        exclude_self,
    )
    n_groups = n_queries // block_rows + 1
    queries = queries.withColumn("group", pmod(xxhash64("vec_id"), lit(n_groups)))

    def search_blocks(probes: DataFrame) -> DataFrame:
        # Blocks are in descending norm order, so each query group probes a contiguous range of blocks.
        block_ranges = probes.groupBy("group").agg(
            F.min("block").alias("first"), F.max("block").alias("last")
        )
        routed_items = items.join(
            broadcast(block_ranges), col("block").between(col("first"), col("last"))
        )
        item_blocks = routed_items.selectExpr(
            "block AS at", "group AS by", "vec_id AS item_id", "vector AS item"
        )
        cogrouped = probes.groupBy("block", "group").cogroup(
            item_blocks.groupBy("at", "by")
        )
        return cogrouped.applyInArrow(
            lambda left, right: search.run(left, right),
            "query_id long, vec_id long, score long",
        )

    # Searching the highest-norm block first gives each query a score threshold for pruning low-norm blocks.
    initial_results = materialize(
        search_blocks(
            queries.withColumns({"block": lit(0).cast("bigint"), "floor": lit(_LOWEST)})
        )
    )
    kth_score = when(count("*") >= k, F.min("score")).alias("floor")
    thresholds = initial_results.groupBy(col("query_id").alias("vec_id")).agg(kth_score)
    remaining_blocks = (
        items.filter("block > 0").groupBy("block").agg(F.max("length").alias("longest"))
    )
    # Spark sizes this stage by the queries alone and ignores the per-block fan-out, so repartition before the join.
    probes = (
        queries.join(thresholds, "vec_id", "left")
        .withColumn("floor", coalesce("floor", lit(_LOWEST)))
        .repartition(
            n_queries * (n_items // block_rows) // _VISITS_PER_TASK + 1,
            xxhash64("vec_id"),
        )
        .join(
            broadcast(remaining_blocks),
            col("length") * col("longest") * (1 + _ROUNDING_TOLERANCE) >= col("floor"),
        )
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    ranked = initial_results.unionByName(search_blocks(probes)).select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    )
    return ranked.filter(col("rank") <= k)


def _prepare_vectors(vectors: DataFrame) -> DataFrame:
    valid_vectors = vectors.select(
        col("vec_id").cast("bigint"), col("vector").cast("array<bigint>")
    )
    valid_vectors = valid_vectors.filter(
        "vec_id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)"
    )
    norm = expr("sqrt(aggregate(vector, 0D, (total, x) -> total + double(x) * x))")
    return (
        valid_vectors.groupBy("vec_id")
        .agg(F.min("vector").alias("vector"))
        .withColumn("length", norm)
    )


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), dim), np.int64)
    matrix[np.arange(dim) < pc.list_value_length(vectors).to_numpy()[:, None]] = (
        pc.list_flatten(vectors).to_numpy()
    )
    return matrix


def _fit_svd_rotation(
    items: DataFrame, dim: int, energy: float
) -> tuple[np.ndarray, int]:
    """Return the items' right singular vectors, via their Gram matrix, and the number needed to cover ``energy``."""

    def compute_gram(batches: Batches) -> np.ndarray:
        matrices = (
            _to_matrix(batch["vector"], dim).astype(np.float64) for batch in batches
        )
        return sum((matrix.T @ matrix for matrix in matrices), np.zeros((dim, dim)))

    rotation, eigenvalues, _ = np.linalg.svd(
        sum_over_partitions(items.select("vector"), compute_gram, dim**2).reshape(
            dim, dim
        )
    )
    return (
        rotation,
        int(np.searchsorted(np.cumsum(eigenvalues), energy * eigenvalues.sum())) + 1,
    )


def _exact_products(
    left: np.ndarray, right: np.ndarray, may_overflow: bool
) -> np.ndarray:
    if not may_overflow:
        return np.einsum("ij,ij->i", left, right)
    return np.clip(
        (left.astype(object) * right.astype(object)).sum(axis=1), _LOWEST + 1, _HIGHEST
    ).astype(np.int64)


@dataclass(frozen=True)
class _BlockSearch:
    """Top-k search over one item block for one query group."""

    rotation: np.ndarray
    n_leading: int
    k: int
    exclude_own: bool

    def _bounding(self, vectors: np.ndarray, norms: np.ndarray) -> np.ndarray:
        """Build reduced vectors whose inner products are upper bounds: partial product + residual bound + tolerance."""
        leading, residual = np.hsplit(vectors @ self.rotation, [self.n_leading])
        return np.column_stack(
            [
                leading,
                np.linalg.norm(residual, axis=1),
                norms * _ROUNDING_TOLERANCE**0.5,
            ]
        )

    def run(self, query_group: pa.Table, item_block: pa.Table) -> pa.Table:
        queries = _to_matrix(query_group["vector"], len(self.rotation))
        items = _to_matrix(item_block["item"], len(self.rotation))
        query_ids = query_group["vec_id"].to_numpy()
        item_ids = item_block["item_id"].to_numpy()
        query_norms = np.linalg.norm(queries, axis=1)
        item_norms = np.linalg.norm(items, axis=1)
        query_bounds = self._bounding(queries, query_norms)
        item_bounds = self._bounding(items, item_norms)
        may_overflow = query_norms.max(initial=0) * item_norms.max(initial=0) >= 2.0**62
        initial_thresholds = query_group["floor"].to_numpy()
        order = np.lexsort((item_ids, -item_norms))
        scores = np.full((len(queries), self.k), _LOWEST)
        ids = np.full((len(queries), self.k), _HIGHEST)

        n_scanned = 0
        batch_size = max(_CELLS_PER_BATCH // len(self.rotation), 1)
        while n_scanned < len(order):
            thresholds = np.maximum(scores[:, -1], initial_thresholds).astype(
                np.float64
            )
            active = np.flatnonzero(
                query_norms * item_norms[order[n_scanned]] * (1 + _ROUNDING_TOLERANCE)
                >= thresholds
            )
            if not len(active):
                break
            tile = order[
                n_scanned : n_scanned
                + min(n_scanned + 4 * self.k, _CELLS_PER_BATCH // len(active) + 1)
            ]
            n_scanned += len(tile)
            # An item that loses the tie-break must score at least 1 higher, which prunes large sets of duplicate vectors.
            loses_tie = item_ids[tile] > ids[active, -1:]
            thresholds = np.maximum(
                thresholds[active, None],
                scores[active, -1:] + loses_tie.astype(np.float64),
            )
            rows, columns = np.nonzero(
                np.maximum(query_bounds[active] @ item_bounds[tile].T, _LOWEST)
                >= thresholds
            )
            rows, columns = active[rows], tile[columns]
            if self.exclude_own:
                not_self = query_ids[rows] != item_ids[columns]
                rows, columns = rows[not_self], columns[not_self]
            for start in range(0, len(rows), batch_size):
                query_idx = rows[start : start + batch_size]
                item_idx = columns[start : start + batch_size]
                _merge_top_k(
                    scores,
                    ids,
                    query_idx,
                    _exact_products(queries[query_idx], items[item_idx], may_overflow),
                    item_ids[item_idx],
                )

        found = scores > _LOWEST
        return pa.table(
            {
                "query_id": query_ids[np.nonzero(found)[0]],
                "vec_id": ids[found],
                "score": scores[found],
            }
        )


def _merge_top_k(
    scores: np.ndarray,
    ids: np.ndarray,
    rows: np.ndarray,
    new_scores: np.ndarray,
    new_ids: np.ndarray,
):
    """Merge new results into each query's top-k list in place. ``rows`` holds their query indices, sorted ascending."""
    k = scores.shape[1]
    updated_rows = rows[changes(rows)]
    rows = np.append(np.repeat(updated_rows, k), rows)
    all_scores = np.append(scores[updated_rows], new_scores)
    all_ids = np.append(ids[updated_rows], new_ids)
    order = np.lexsort((all_ids, ~all_scores, rows))
    top_k = order[np.flatnonzero(changes(rows[order]))[:, None] + np.arange(k)]
    scores[updated_rows], ids[updated_rows] = all_scores[top_k], all_ids[top_k]
