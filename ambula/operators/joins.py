"""Join helpers shared by the jobs. None forces a broadcast; Spark decides based on size statistics."""

from __future__ import annotations

from collections.abc import Collection, Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

Ids = Collection[int] | DataFrame


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def force_reshuffle(df: DataFrame, *keys: str) -> DataFrame:
    """Force the next operation on ``keys`` to shuffle, even if ``df`` is already partitioned by them.

    Spark would otherwise reuse the existing partitioning, leaving all rows of a skewed key in one task. Wrapping
    each key in ``greatest(key, key)`` preserves its value but hides the partitioning from the optimizer.
    """
    return df.withColumns({key: expr(f"greatest({key}, {key})") for key in keys})


def lookup_join(
    df: DataFrame, table: DataFrame, *keys: str, how: str = "left"
) -> DataFrame:
    """Join a possibly skewed ``df`` to a lookup ``table`` with few rows per join key.

    Adaptive query execution (AQE) splits skewed partitions only if both sides of the join come directly from a
    shuffle. A table just grouped by the join keys needs no shuffle, which would silently disable skew handling.
    Grouping the result by the same keys also disables it; call :func:`force_reshuffle` on the result first.
    """
    return df.join(force_reshuffle(table, *keys), list(keys), how)


def semi_join(left: DataFrame, right: DataFrame, *keys: str) -> DataFrame:
    """Return the rows of ``left`` whose key exists in ``right``. Either side may have any number of duplicate keys.

    Use this to prefilter a large table before left-joining a batch to it. An outer join cannot broadcast its
    preserved side and would shuffle the whole table, whereas a semi join against a small batch only scans it.
    """
    return lookup_join(left, right.select(*keys).distinct(), *keys, how="left_semi")


def anti_join(left: DataFrame, right: DataFrame, *keys: str) -> DataFrame:
    """Return the rows of ``left`` whose key does not exist in ``right``.

    ``left`` should have few rows per key; ``right`` may have any number of duplicate keys.
    """
    return left.join(right.select(*keys).distinct(), list(keys), "left_anti")


def with_membership_flag(
    df: DataFrame, flag_column: str, members: DataFrame
) -> DataFrame:
    """Add a boolean ``flag_column`` marking rows whose key is in ``members``, a DataFrame of distinct keys."""
    return lookup_join(
        df, members.withColumn(flag_column, lit(True)), *members.columns
    ).fillna(False, [flag_column])


def filter_by_ids(df: DataFrame, column: str, ids: Ids | None) -> DataFrame:
    """Keep rows whose ``column`` is in ``ids``, a collection or a DataFrame with that column. None keeps all rows."""
    if ids is None:
        return df
    return (
        semi_join(df, ids, column)
        if isinstance(ids, DataFrame)
        else df.filter(col(column).isin(list(ids)))
    )
