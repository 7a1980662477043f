"""Running aggregates and row numbering that avoid sorting a skewed key or a whole table in a single task."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_first,
    desc_nulls_first,
    expr,
    monotonically_increasing_id,
    shiftright,
)

from ambula.operators.joins import lookup_join
from ambula.operators.skew import KeySkew
from ambula.scratch import materialize

AggregateFunction = Callable[[str], Column]

# monotonically_increasing_id stores the row offset in this many low bits, with the partition id above them.
_ROW_BITS = 33


@dataclass(frozen=True)
class OrderAxis:
    """A non-null integer column to order by.

    Attributes:
        block_bits: how a skewed key is split along the axis: into blocks of ``2**block_bits[0]`` values, then into
            groups of ``2**block_bits[1]`` blocks, and so on.
        has_ties: whether rows with the same key can share a value. If so, results for null keys are undefined.
    """

    column: str
    block_bits: tuple[int, ...]
    has_ties: bool = False
    descending: bool = False


def integer_axis(column: str, descending: bool = False) -> OrderAxis:
    """Return an axis for unique 64-bit integers that limits windows to 2**24 rows, regardless of distribution."""
    return OrderAxis(column, (18, 22), descending=descending)


def with_running_aggregates(
    df: DataFrame,
    key_skew: KeySkew,
    axis: OrderAxis,
    **measures: tuple[AggregateFunction, Column],
) -> DataFrame:
    """Add running aggregates over the rows with the same key that strictly precede each row on ``axis``.

    Each measure is ``name=(agg_func, value)``, where ``agg_func`` is ``F.sum``, ``F.min`` or ``F.max``. The result is
    null if there are no preceding rows. Non-skewed keys use a plain window; skewed keys use one per block of the axis.
    """
    values = {name: value for name, (_, value) in measures.items()}
    agg_funcs = {name: agg_func for name, (agg_func, _) in measures.items()}

    def add_aggregates(subset: DataFrame, subset_skew: KeySkew) -> DataFrame:
        values_df = subset.withColumns(values)
        if not subset_skew.crowded:
            return _aggregate_preceding_rows(
                values_df, key_skew.columns, axis, agg_funcs
            )
        if not axis.has_ties:
            return _scan_in_blocks(values_df, key_skew.columns, axis, agg_funcs)
        # Any number of rows can tie, so pre-aggregate by key and axis value, scan once and join the result back.
        group_columns = [*key_skew.columns, axis.column]
        running_aggs = _scan_in_blocks(
            _aggregate_by_group(values_df, group_columns, agg_funcs),
            key_skew.columns,
            axis,
            agg_funcs,
        )
        return lookup_join(subset.drop(*measures), running_aggs, *group_columns).select(
            *values_df.columns
        )

    return key_skew.apart(df, add_aggregates)


def _aggregate_by_group(
    df: DataFrame,
    group_columns: Sequence[str],
    agg_funcs: Mapping[str, AggregateFunction],
) -> DataFrame:
    return df.groupBy(*group_columns).agg(
        *(agg_func(name).alias(name) for name, agg_func in agg_funcs.items())
    )


def _aggregate_preceding_rows(
    df: DataFrame,
    keys: Sequence[str],
    axis: OrderAxis,
    agg_funcs: Mapping[str, AggregateFunction],
) -> DataFrame:
    order = (
        desc_nulls_first(axis.column)
        if axis.descending
        else asc_nulls_first(axis.column)
    )
    window = Window.partitionBy(*keys).orderBy(order)
    preceding_window = (window.rangeBetween if axis.has_ties else window.rowsBetween)(
        Window.unboundedPreceding, -1
    )
    return df.withColumns(
        {
            name: agg_func(name).over(preceding_window)
            for name, agg_func in agg_funcs.items()
        }
    )


def _scan_in_blocks(
    df: DataFrame,
    keys: Sequence[str],
    axis: OrderAxis,
    agg_funcs: Mapping[str, AggregateFunction],
) -> DataFrame:
    """Run a prefix scan per block, seeding each with an extra row that aggregates the key's preceding blocks."""
    if not axis.block_bits:
        return _aggregate_preceding_rows(df, keys, axis, agg_funcs)
    block_axis = OrderAxis(
        f"{axis.column}_block", axis.block_bits[1:], descending=axis.descending
    )
    block_keys = [*keys, block_axis.column]
    df = df.withColumn(block_axis.column, shiftright(axis.column, axis.block_bits[0]))
    seed_rows = _scan_in_blocks(
        _aggregate_by_group(df, block_keys, agg_funcs), keys, block_axis, agg_funcs
    )
    row_axis = OrderAxis(axis.column, (), descending=axis.descending)
    running_aggs = _aggregate_preceding_rows(
        df.unionByName(seed_rows, allowMissingColumns=True),
        block_keys,
        row_axis,
        agg_funcs,
    )
    return running_aggs.filter(f"{axis.column} IS NOT NULL").drop(block_axis.column)


def with_row_numbers(
    df: DataFrame, order: Sequence[Column | str], output_column: str, first: int = 1
) -> DataFrame:
    """Add ``output_column`` with consecutive row numbers starting at ``first``. The sort key ``order`` must be unique.

    The rows are globally sorted and materialized, so losing an executor cannot change the numbering. Only one count
    per partition is collected to the driver.
    """
    sorted_df = materialize(
        df.orderBy(*order).withColumn("_place", monotonically_increasing_id())
    )
    offset_expr = f"{first}L"
    if len(sorted_df.inputFiles()) > 1:
        partition_expr = f"CAST(shiftright(_place, {_ROW_BITS}) AS int)"
        row_counts = dict(sorted_df.groupBy(expr(partition_expr)).count().collect())
        offsets = accumulate(
            (row_counts.get(index, 0) for index in range(max(row_counts, default=0))),
            initial=first,
        )
        offset_expr = (
            f"array({', '.join(f'{offset}L' for offset in offsets)})[{partition_expr}]"
        )
    return sorted_df.withColumn(
        output_column, expr(f"{offset_expr} + _place % {1 << _ROW_BITS}")
    ).drop("_place")
