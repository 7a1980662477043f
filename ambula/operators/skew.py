"""Detection and handling of skewed keys, which have too many rows for a single task.

Operations that need a key's rows co-located, such as windows, are cheapest as one shuffle by key. That works for
nearly every doctor, room or bill, but not for the duty account that holds a third of all appointments. Key frequencies
are therefore measured first, so that only skewed keys incur the cost of being split across tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import expr

from ambula.operators.joins import lookup_join, force_reshuffle
from ambula.scratch import materialize

# Session config for the minimum skew threshold, in rows. Affects the query plan but not the results.
SKEW_THRESHOLD_SETTING = "spark.ambula.calmKeyRows"
_MIN_SKEW_THRESHOLD = 10_000
_MAX_SKEW_THRESHOLD = 5_000_000
_N_BUCKETS = 1 << 15

# Session config for the approximate rows sorted per task in :func:`sized_anti_join`. Does not affect results.
JOIN_ROWS_SETTING = "spark.ambula.joinTaskRows"
_DEFAULT_JOIN_ROWS = 500_000


@dataclass(frozen=True)
class KeySkew:
    """Key columns and their skewed values. ``crowded`` is True (all), False (none) or a SQL predicate matching them."""

    columns: tuple[str, ...]
    crowded: bool | str

    def apart(
        self, df: DataFrame, transform: Callable[[DataFrame, KeySkew], DataFrame]
    ) -> DataFrame:
        """Apply ``transform`` separately to the non-skewed and skewed keys, and union the results.

        ``transform`` receives a ``KeySkew`` whose ``crowded`` is a plain boolean. Non-skewed rows are repartitioned
        by key first, so all windows and aggregations on that key share a single shuffle.
        """
        if self.crowded is False:
            return transform(df.repartition(*self.columns), self)
        if self.crowded is True:
            return transform(force_reshuffle(df, *self.columns), self)
        non_skewed = KeySkew(self.columns, crowded=False).apart(
            df.filter(f"NOT ({self.crowded})"), transform
        )
        skewed = KeySkew(self.columns, crowded=True).apart(
            df.filter(self.crowded), transform
        )
        return non_skewed.unionByName(skewed)


# Treats the whole table as a single skewed key.
GLOBAL_KEY = KeySkew(columns=(), crowded=True)


def detect_key_skew(
    df: DataFrame, *columns: str, never_calm: int = _MAX_SKEW_THRESHOLD
) -> KeySkew:
    """Detect skewed keys with a single scan of the key columns.

    Rows are counted in a fixed number of hash buckets, so neither the shuffle nor the collected counts grow with the
    data. A bucket above the minimum threshold is skewed if it exceeds four times the mean size or ``never_calm`` rows.
    There are no false negatives; a non-skewed key that hashes to a skewed bucket just takes the slower path.
    """
    min_threshold = int(
        df.sparkSession.conf.get(SKEW_THRESHOLD_SETTING, str(_MIN_SKEW_THRESHOLD))
    )
    bucket_expr = f"pmod(xxhash64({', '.join(columns)}), {_N_BUCKETS})"
    bucket_ids, row_counts = (
        column.to_numpy()
        for column in df.groupBy(expr(bucket_expr)).count().toArrow().columns
    )
    threshold = max(min(4 * row_counts.sum() / _N_BUCKETS, never_calm), min_threshold)
    skewed_buckets = ", ".join(map(str, sorted(bucket_ids[row_counts > threshold])))
    return KeySkew(
        columns, f"{bucket_expr} IN ({skewed_buckets})" if skewed_buckets else False
    )


def with_group_aggregates(
    df: DataFrame, key_skew: KeySkew, within: Sequence[str] = (), **aggregates: Column
) -> DataFrame:
    """Add group aggregates to each row, grouping by the key columns and ``within``, which must all be non-null."""
    group_columns = [*key_skew.columns, *within]

    def add_aggregates(subset: DataFrame, subset_skew: KeySkew) -> DataFrame:
        if subset_skew.crowded:
            aggregated = subset.groupBy(*group_columns).agg(
                *(agg.alias(name) for name, agg in aggregates.items())
            )
            return lookup_join(subset, aggregated, *group_columns)
        return subset.withColumns(
            {
                name: agg.over(Window.partitionBy(*group_columns))
                for name, agg in aggregates.items()
            }
        )

    return key_skew.apart(df, add_aggregates)


def sized_anti_join(df: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Anti-join a possibly skewed ``df`` against a ``table`` with few rows per join key.

    AQE sizes tasks by compressed bytes, and ids compress so well that a single task would sort ten million of them.
    Non-skewed keys are therefore repartitioned based on row count. A small table, or the small subset of a large one
    that can match the skewed keys, is left for Spark to broadcast.
    """
    rows_per_task = int(
        df.sparkSession.conf.get(JOIN_ROWS_SETTING, str(_DEFAULT_JOIN_ROWS))
    )
    ids = table.select(key)
    n_ids = ids.count()
    if n_ids <= rows_per_task:
        return df.join(ids, key, "left_anti")
    n_tasks = (df.count() + n_ids) // rows_per_task + 1

    def sort_merge_anti_join(non_skewed: DataFrame) -> DataFrame:
        return non_skewed.repartition(n_tasks, key).join(
            ids.repartition(n_tasks, key).hint("merge"), key, "left_anti"
        )

    skew_predicate = detect_key_skew(df, key).crowded
    if not skew_predicate:
        return sort_merge_anti_join(df)
    skewed_unmatched = df.filter(skew_predicate).join(
        ids.filter(skew_predicate), key, "left_anti"
    )
    return sort_merge_anti_join(df.filter(f"NOT ({skew_predicate})")).unionByName(
        skewed_unmatched
    )


def salted_join(
    left: DataFrame, right: DataFrame, *keys: str, share_size: int = 250
) -> DataFrame:
    """Perform a salted inner join for keys that may be skewed on both sides.

    Such keys produce far more output rows than input rows, which AQE cannot detect. Their ``right`` rows are hashed
    into salt buckets of about ``share_size`` rows, and their ``left`` rows are replicated to every bucket, so all
    matching pairs are preserved.
    """
    skewed_keys = (
        right.groupBy(*keys)
        .agg(expr(f"ceil(count(*) / {share_size}) AS shares"))
        .filter("shares > 1")
    )
    if skewed_keys.isEmpty():
        return left.join(right, list(keys))
    skewed_keys = materialize(skewed_keys)
    n_salts_expr = "coalesce(shares, 1)"
    salted_right = lookup_join(right, skewed_keys, *keys).selectExpr(
        *right.columns, f"pmod(xxhash64(*), {n_salts_expr}) AS share"
    )
    replicated_left = lookup_join(left, skewed_keys, *keys).selectExpr(
        *left.columns, f"explode(sequence(0, {n_salts_expr} - 1)) AS share"
    )
    # If Spark broadcasts the right side, the join runs in the left side's partitions, so repartition it first.
    repartitioned_left = replicated_left.repartition(
        int(left.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        *replicated_left.columns,
    )
    return repartitioned_left.join(salted_right, [*keys, "share"]).drop("share")
