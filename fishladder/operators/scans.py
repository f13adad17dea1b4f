"""Distributed prefix scan that propagates state across any number of blocks in a group.

Each block is summarized by its effect on the state, such as a maximum, a transition table or a matrix.
Summaries combine associatively, so a tree scan can compute the prefix for every block (Blelloch, "Prefix
sums and their applications", 1990). No task holds more than ``FAN_IN`` summaries at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fishladder.functions.numbers import int_div
from fishladder.operators.blocks import BLOCK, earlier
from fishladder.scratch import Workspace

FAN_IN = 64

Combine = Callable[[Column, Column], Column]

_PLACE, _PARENT = "scan_place", "scan_parent"


def with_exclusive_scan(
    blocks: DataFrame,
    group_keys: Sequence[str],
    summary: Column,
    combine: Combine,
    workspace: Workspace,
    backwards: bool = False,
) -> DataFrame:
    """Add ``carry``: the summaries of the group's preceding blocks combined in order, or null for the first block.

    Args:
        blocks: One row per ``group_keys`` and integer ``BLOCK``; none of these may be null.
        summary: Non-null expression for a block's effect on the state. It is evaluated once.
        combine: Associative function that merges the summaries of two block ranges, given in scan order.
        backwards: Whether to scan from the last block to the first.
    """
    materialized = workspace.spool(blocks.withColumn("summary", summary))
    min_block, max_block = (
        bound or 0 for bound in materialized.agg(F.min(BLOCK), F.max(BLOCK)).first()
    )
    indexed = materialized.withColumn(
        _PLACE, max_block - F.col(BLOCK) if backwards else F.col(BLOCK) - min_block
    )
    return _scan(
        indexed, list(group_keys), combine, workspace, max_block - min_block
    ).drop("summary", _PLACE)


def followed_by(first: Column, second: Column) -> Column:
    """Compose two transition tables, each an array that maps a zero-based state to the next state."""
    return F.transform(first, lambda state: second[state])


def _scan(
    nodes: DataFrame,
    group_keys: list[str],
    combine: Combine,
    workspace: Workspace,
    max_position: int,
) -> DataFrame:
    def reduce_summaries(summaries: Column) -> Column:
        return F.aggregate(
            F.slice(summaries, 2, FAN_IN),
            F.get(summaries, 0),
            lambda acc, x: combine(acc, x),
        )

    children = nodes.withColumn(_PARENT, int_div(_PLACE, FAN_IN))
    preceding_summaries = F.collect_list("summary").over(
        earlier(Window.partitionBy(*group_keys, _PARENT).orderBy(_PLACE))
    )
    if max_position >= FAN_IN:
        summaries_by_parent = children.groupBy(
            *group_keys, F.col(_PARENT).alias(_PLACE)
        ).agg(
            F.sort_array(F.collect_list(F.struct(_PLACE, "summary")))["summary"].alias(
                "summary"
            )
        )
        parents = workspace.spool(
            summaries_by_parent.withColumn(
                "summary", reduce_summaries(F.col("summary"))
            )
        )
        parent_prefixes = _scan(
            parents, group_keys, combine, workspace, max_position // FAN_IN
        )
        children = children.join(
            parent_prefixes.select(*group_keys, F.col(_PLACE).alias(_PARENT), "carry"),
            [*group_keys, _PARENT],
        )
        preceding_summaries = F.array_compact(
            F.array_prepend(preceding_summaries, F.col("carry"))
        )
    return children.select(
        *nodes.columns, preceding_summaries.alias("carry")
    ).withColumn("carry", reduce_summaries(F.col("carry")))
