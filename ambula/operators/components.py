"""Connected components of a graph partitioned by a blocking key, such as records blocked by name."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from ambula.operators.joins import lookup_join
from ambula.operators.skew import KeySkew
from ambula.scratch import materialize


def connected_components(edges: DataFrame, block_skew: KeySkew) -> DataFrame:
    """Return each ``node`` in ``edges`` with its ``component`` (the minimum node id) and the component's ``size``.

    Args:
        edges: an edge list with the 64-bit columns ``node`` and ``lower``, where ``lower < node``.
        block_skew: the blocking key and its skew. Connected edges must have the same key.

    Non-skewed blocks use union-find within a single task. Skewed blocks use distributed star contraction, whose
    iteration count is logarithmic in the longest path and which never collects a node's adjacency list.
    """
    return block_skew.apart(
        edges,
        lambda df, skew: (
            _contract_to_stars(df) if skew.crowded else _union_find(df, skew.columns)
        ),
    )


def _union_find(edges: DataFrame, block_columns: tuple[str, ...]) -> DataFrame:
    def find_components(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parents: dict[int, int] = {}

        def find_root(node: int) -> int:
            while (parent := parents.setdefault(node, node)) != node:
                parents[node] = parents[parent]
                node = parents[node]
            return node

        def flush_components() -> pa.RecordBatch:
            nodes = list(parents)
            components = list(map(find_root, nodes))
            sizes = Counter(components)
            parents.clear()
            columns = {
                "node": nodes,
                "component": components,
                "size": [sizes[root] for root in components],
            }
            return pa.record_batch(
                {name: pa.array(values, pa.int64()) for name, values in columns.items()}
            )

        current_key = None
        for batch in batches:
            for node, lower, *block_key in zip(*batch.to_pydict().values()):
                if block_key != current_key and len(parents) > batch.num_rows:
                    yield flush_components()
                current_key = block_key
                min_root, max_root = sorted((find_root(node), find_root(lower)))
                parents[max_root] = min_root
        yield flush_components()

    sorted_edges = edges.select("node", "lower", *block_columns).sortWithinPartitions(
        *block_columns
    )
    return sorted_edges.mapInArrow(
        find_components, "node bigint, component bigint, size bigint"
    )


def _contract_to_stars(edges: DataFrame) -> DataFrame:
    """Alternate large-star and small-star steps (Kiveris et al., SoCC 2014) until the graph is a star forest."""
    edges = materialize(edges.select("node", "lower").distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)).distinct())
    leaves = edges.selectExpr("node", "lower AS component")
    components = leaves.groupBy("component").agg(expr("count(*) + 1 AS size"))
    return components.selectExpr("component AS node", "*").unionByName(
        lookup_join(leaves, components, "component")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a lower node has no other edge."""
    return (
        edges.selectExpr("stack(2, node, true, lower, false) AS (node, points_down)")
        .groupBy("node")
        .agg(expr("bool_or(points_down) AND count(*) > 1 AS is_inner"))
        .filter("is_inner")
        .isEmpty()
    )


def _lowest_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("lower").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's higher neighbours to the lowest node in its neighbourhood, including itself."""
    min_neighbours = _lowest_neighbours(edges).withColumnRenamed("node", "lower")
    return (
        lookup_join(edges, min_neighbours, "lower")
        .selectExpr("node", "coalesce(lowest, lower) AS lower")
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its lower neighbours to the lowest of them."""
    return lookup_join(edges, _lowest_neighbours(edges), "node").selectExpr(
        "if(lower = lowest, node, lower) AS node", "lowest AS lower"
    )
