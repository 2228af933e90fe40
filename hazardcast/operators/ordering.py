"""Skew-tolerant window operations for groups of any size.

A window processes a whole group in one task. That suits panels, but not raw events, where one unit
may hold a third of the log. These operators range-partition the rows evenly, compute within each
partition, and exchange only one subtotal per group and partition.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from hazardcast.operators.joins import broadcast_if_small
from hazardcast.workspace import materialize, materialize_as_parquet


def _range_partition(
    df: DataFrame, group_col: str, order_by: Sequence[str]
) -> DataFrame:
    """Range-partition and sort the rows, with consecutive ``_serial`` IDs within each partition.

    Spark samples the partition boundaries, so the result is materialized to keep them stable across
    downstream steps and retries.
    """
    sorted_df = df.repartitionByRange(group_col, *order_by).sortWithinPartitions(
        group_col, *order_by
    )
    partitioned_df = sorted_df.selectExpr(
        "*",
        "spark_partition_id() AS _slice",
        "monotonically_increasing_id() AS _serial",
    )
    return materialize_as_parquet(partitioned_df)


def _with_partition_offsets(
    partitioned_df: DataFrame, group_col: str, value_expr: str
) -> DataFrame:
    """Add each group's total over preceding partitions and its first ``_serial`` in the current one."""
    totals_df = partitioned_df.groupBy(group_col, "_slice").agg(
        F.expr(f"sum({value_expr}) AS total"), F.expr("min(_serial) AS _first_serial")
    )
    offsets_df = totals_df.selectExpr(
        f"{group_col} AS _carry_group",
        "_slice AS _carry_slice",
        f"sum(total) OVER (PARTITION BY {group_col} ORDER BY _slice) - total AS _carry",
        "_first_serial",
    )
    join_condition = F.expr(f"{group_col} <=> _carry_group AND _slice = _carry_slice")
    return partitioned_df.join(
        broadcast_if_small(materialize(offsets_df)), join_condition
    )


def with_row_number(
    df: DataFrame, group_col: str, order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add a 1-based row number per group. ``order_by`` must leave no ties within a group."""
    with_offsets_df = _with_partition_offsets(
        _range_partition(df, group_col, order_by), group_col, "1"
    )
    return with_offsets_df.selectExpr(
        *df.columns, f"_carry + _serial - _first_serial + 1 AS {output_col}"
    )


def with_running_total(
    df: DataFrame,
    group_col: str,
    order_by: Sequence[str],
    value_expr: str,
    output_col: str,
) -> DataFrame:
    """Add a running total of ``value_expr`` per group, up to and including the current row."""
    with_offsets_df = _with_partition_offsets(
        _range_partition(df, group_col, order_by), group_col, value_expr
    )
    local_sum = (
        f"sum({value_expr}) OVER (PARTITION BY {group_col}, _slice ORDER BY _serial)"
    )
    return with_offsets_df.selectExpr(
        *df.columns, f"_carry + {local_sum} AS {output_col}"
    )


def with_bounded_windows(
    df: DataFrame,
    group_col: str,
    position_col: str,
    preceding: int,
    following: int,
    build_columns: Callable[[WindowSpec], Mapping[str, Column]],
    block_rows: int = 10_000,
) -> DataFrame:
    """Add window columns that look at most ``preceding`` rows back and ``following`` rows ahead.

    ``position_col`` must number each group's rows without gaps, and ``build_columns`` builds the new
    columns from a window spec. The window covers blocks of ``block_rows`` rows. Rows near a boundary
    are replicated to the adjacent block, so the result matches one window over the whole group.
    """
    first_block = f"greatest({position_col} - {following}, 0) div {block_rows}"
    last_block = f"({position_col} + {preceding}) div {block_rows}"
    blocks_df = df.selectExpr(
        "*", f"explode(sequence({first_block}, {last_block})) AS _block"
    )
    window = Window.partitionBy(group_col, "_block").orderBy(position_col)
    return (
        blocks_df.withColumns(dict(build_columns(window)))
        .filter(f"_block = {position_col} div {block_rows}")
        .drop("_block")
    )
