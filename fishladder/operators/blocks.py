"""Window computations over groups that may be too large for one task.

A plain window sends a whole group to one task, so each group is split into ordered blocks instead.
Per-block aggregates are propagated across the group and unioned back in as boundary rows,
where an ordinary window partitioned by block can read them.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from fishladder.functions.numbers import as_column, floor_to, int_div
from fishladder.scratch import create_small_df

BLOCK = "block"
ROWS_PER_BLOCK = 100_000
MICROS_PER_BLOCK = 1_000_000

_BLOCK_EDGE = "block_edge"


def running_frame(window: WindowSpec) -> WindowSpec:
    """Set an ordered window's frame to all rows up to and including the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def earlier(window: WindowSpec) -> WindowSpec:
    """Set an ordered window's frame to all rows preceding the current row."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


def full_frame(window: WindowSpec) -> WindowSpec:
    """Set an ordered window's frame to the entire partition."""
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def row_block(position: Column | str) -> Column:
    """Return the block index of the row at ``position`` within its group."""
    return int_div(position, ROWS_PER_BLOCK)


def with_neighbours(
    df: DataFrame,
    group_col: str,
    order_col: str,
    before: Mapping[str, Column],
    after: Mapping[str, Column],
) -> DataFrame:
    """Add the previous and next non-null values within each row's group.

    Args:
        df: Rows whose integer ``order_col`` is unique within ``group_col``.
        before: New columns, each taking the nearest preceding non-null value of its expression.
        after: New columns, each taking the nearest following non-null value of its expression.

    Returns:
        The rows with the new columns and ``BLOCK``, partitioned by group and block.
    """

    def build_lag_lead_columns(window: WindowSpec) -> dict[str, Column]:
        offset_funcs = dict.fromkeys(before, "lag") | dict.fromkeys(after, "lead")
        return {
            name: F.expr(f"{func}({name}) IGNORE NULLS").over(window)
            for name, func in offset_funcs.items()
        }

    def position_if_not_null(name: str) -> Column:
        return F.when(F.col(name).isNotNull(), F.col(order_col))

    data_rows = df.withColumns(
        {**before, **after, BLOCK: row_block(order_col), _BLOCK_EDGE: F.lit(0)}
    )
    boundary_rows = (
        data_rows.groupBy(group_col, BLOCK)
        .agg(
            *(
                F.max_by(name, position_if_not_null(name)).alias(name)
                for name in before
            ),
            *(F.min_by(name, position_if_not_null(name)).alias(name) for name in after),
        )
        .withColumns(
            build_lag_lead_columns(Window.partitionBy(group_col).orderBy(BLOCK))
        )
        .withColumn(_BLOCK_EDGE, F.explode(F.lit([-1, 1])))
    )
    return (
        data_rows.unionByName(boundary_rows, allowMissingColumns=True)
        .withColumns(
            build_lag_lead_columns(
                Window.partitionBy(group_col, BLOCK).orderBy(_BLOCK_EDGE, order_col)
            )
        )
        .where(F.col(_BLOCK_EDGE) == 0)
        .drop(_BLOCK_EDGE)
    )


def with_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_col: Column | str,
    amounts: Mapping[str, Column],
    block_size: int = MICROS_PER_BLOCK,
) -> DataFrame:
    """Add running totals of ``amounts`` within each group, including the current row.

    The integer ``order_col``, usually a time in microseconds, must be unique within a group, so no block
    has more than ``block_size`` rows. ``df`` is read twice; checkpoint it if it is expensive to compute.
    """
    data_rows = df.withColumns(
        {**amounts, BLOCK: floor_to(order_col, block_size), _BLOCK_EDGE: F.lit(0)}
    )
    preceding_blocks = earlier(Window.partitionBy(*group_cols).orderBy(BLOCK))
    block_offsets = (
        data_rows.groupBy(*group_cols, BLOCK)
        .agg(*(F.sum(name).alias(name) for name in amounts))
        .withColumns(
            {name: F.sum(name).over(preceding_blocks) for name in amounts}
            | {_BLOCK_EDGE: F.lit(-1)}
        )
    )
    block_window = running_frame(
        Window.partitionBy(*group_cols, BLOCK).orderBy(
            _BLOCK_EDGE, as_column(order_col)
        )
    )
    return (
        data_rows.unionByName(block_offsets, allowMissingColumns=True)
        .withColumns({name: F.sum(name).over(block_window) for name in amounts})
        .where(F.col(_BLOCK_EDGE) == 0)
        .drop(_BLOCK_EDGE, BLOCK)
    )


def with_row_numbers(
    df: DataFrame, order: Sequence[str], materialize: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Add a global zero-based ``row_no`` following the total ordering ``order``, without a single-task sort.

    ``materialize`` is applied to the sorted rows to pin their partitioning. One count per partition is collected.
    """
    id_cols = {BLOCK: F.spark_partition_id(), "row_no": F.monotonically_increasing_id()}
    sorted_df = materialize(df.orderBy(*order).withColumns(id_cols))
    block_stats = sorted(
        sorted_df.groupBy(BLOCK).agg(F.min("row_no"), F.count("*")).collect()
    )
    starts = accumulate((size for *_, size in block_stats), initial=0)
    offsets = [
        (block, start - min_id)
        for (block, min_id, _), start in zip(block_stats, starts, strict=False)
    ]
    joined = sorted_df.join(
        F.broadcast(
            create_small_df(df.sparkSession, offsets, f"{BLOCK} int, shift long")
        ),
        BLOCK,
    )
    return joined.select(
        *df.columns, (F.col("row_no") + F.col("shift")).alias("row_no")
    )


def median_micros(
    df: DataFrame, group_cols: Sequence[str], time_us_col: str
) -> DataFrame:
    """Compute the exact ``median_us`` of each group. Group columns must not be null.

    Avoids Spark's built-in ``median``, which holds all of a group's distinct values in one task's memory.
    """
    counts = df.groupBy(*group_cols, time_us_col).agg(F.count("*").alias("n_equal"))
    midpoints = df.groupBy(*group_cols).agg((F.count("*") / 2).alias("half"))
    cumulative_counts = with_running_totals(
        counts, group_cols, time_us_col, {"n_so_far": F.col("n_equal")}
    )
    return (
        cumulative_counts.join(midpoints, list(group_cols))
        .where(
            F.col("half").between(
                F.col("n_so_far") - F.col("n_equal"), F.col("n_so_far")
            )
        )
        .groupBy(*group_cols)
        .agg(F.avg(time_us_col).alias("median_us"))
    )
