"""Make a download's timestamps non-decreasing while shifting them as little as possible.

The least-squares fit is an isotonic regression: adjacent out-of-order reads are *pooled* at their mean
timestamp until the pool means are non-decreasing. Sums are integers, so the fit is exact.

Each block of lines is fitted independently. The rest of a multi-block file can only clamp that fit between a lower
and an upper bound, the block's *levels*. To find them, blocks are split into a few *parts* made of whole pools, and
only the parts are pooled across the file. Each block is then split again where its fit crosses the levels. Once no
block needs a new split, no part straddles a level and the levels are exact. Like Newton's method, this converges in
very few iterations, even when one pool spans the whole file.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterable
from fractions import Fraction
from itertools import accumulate, pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fishladder.functions.clock import epoch_micros, from_epoch_micros
from fishladder.operators.blocks import BLOCK, row_block
from fishladder.operators.skew import broadcast_if_small, lookup
from fishladder.scratch import Workspace

_BLOCK_KEY = ["source_file", BLOCK]
# (read count, sum of timestamps)
_Pool = tuple[int, int]
_POOL_SCHEMA = "struct<size: long, total: decimal(38, 0)>"
_POOL_ARROW_TYPE = pa.struct({"size": pa.int64(), "total": pa.decimal128(38)})


def repair_clocks(reads: DataFrame, workspace: Workspace) -> DataFrame:
    """Add ``repaired_ts``, non-decreasing by ``line_no`` within each ``source_file``, and its ``shift_us``.

    Fitted timestamps are rounded half up to the microsecond. Every read must have a ``ts``.
    """

    @F.arrow_udf("array<long>")
    def fit_blocks(block_times: pa.Array) -> pa.Array:
        return pa.array(
            [_fit_isotonic(times.values.to_numpy().tolist()) for times in block_times],
            pa.list_(pa.int64()),
        )

    line = F.struct(
        "line_no",
        *(name for name in reads.columns if name not in ("source_file", "line_no")),
    )
    by_block = reads.groupBy("source_file", row_block("line_no").alias(BLOCK))
    blocks = workspace.spool(
        by_block.agg(F.sort_array(F.collect_list(line)).alias("lines"))
    )

    repaired_us = F.col("fitted_us")
    multi_block_files = workspace.spool(
        blocks.groupBy("source_file").count().where(F.col("count") > 1)
    )
    if not multi_block_files.isEmpty():
        levels = _compute_block_levels(
            lookup(blocks, multi_block_files, ["source_file"], [BLOCK]), workspace
        )
        blocks = blocks.join(
            broadcast_if_small(levels.select(*_BLOCK_KEY, "limits_us")),
            _BLOCK_KEY,
            "left",
        )
        repaired_us = F.least(
            F.greatest(repaired_us, F.col("limits_us")[0]), F.col("limits_us")[1]
        )

    fitted = blocks.withColumn("fitted", fit_blocks(_line_times_us()))
    exploded = fitted.select(
        "*", F.inline(F.arrays_zip("lines", "fitted")).alias("line", "fitted_us")
    )
    return exploded.select(
        "source_file", "line.*", repaired_us.alias("repaired_us")
    ).select(
        *reads.columns,
        from_epoch_micros("repaired_us").alias("repaired_ts"),
        (F.col("repaired_us") - epoch_micros("ts")).alias("shift_us"),
    )


def _line_times_us() -> Column:
    return F.transform("lines", lambda line: epoch_micros(line["ts"]))


def _compute_block_levels(blocks: DataFrame, workspace: Workspace) -> DataFrame:
    """Compute each block's lower and upper bounds, as pools (``levels``) and as rounded means (``limits_us``)."""

    @F.arrow_udf(f"array<{_POOL_SCHEMA}>")
    def refine_blocks(
        block_times: pa.Array, parts: pa.Array, levels: pa.Array
    ) -> pa.Array:
        states = zip(
            block_times,
            map(_pools_from_arrow, parts),
            map(_pools_from_arrow, levels),
            strict=True,
        )
        refined_parts = [
            _refine_parts(times.values.to_numpy().tolist(), *state)
            for times, *state in states
        ]
        return pa.array(refined_parts, pa.list_(_POOL_ARROW_TYPE))

    empty_pools = F.array().cast(f"array<{_POOL_SCHEMA}>")
    state_schema = f"source_file string, {BLOCK} long, parts array<{_POOL_SCHEMA}>, levels array<{_POOL_SCHEMA}>, limits_us array<long>"
    state, n_parts = (
        blocks.select(
            *_BLOCK_KEY, empty_pools.alias("parts"), empty_pools.alias("levels")
        ),
        0,
    )
    while True:
        refined = blocks.join(state, _BLOCK_KEY).select(
            *_BLOCK_KEY,
            refine_blocks(_line_times_us(), "parts", "levels").alias("parts"),
        )
        state = workspace.spool(
            refined.groupBy("source_file").applyInArrow(
                _pool_across_blocks, state_schema
            )
        )
        prev_n_parts, (n_parts,) = n_parts, state.agg(F.sum(F.size("parts"))).first()
        if n_parts == prev_n_parts:
            return state


def _pool_adjacent_violators(parts: Iterable[_Pool]) -> list[_Pool]:
    """Merge adjacent pools until their means are non-decreasing (PAVA)."""
    pools: list[_Pool] = []
    for size, total in parts:
        while pools and pools[-1][1] * size > total * pools[-1][0]:
            prev_size, prev_total = pools.pop()
            size, total = size + prev_size, total + prev_total
        pools.append((size, total))
    return pools


def _rounded_mean(size: int, total: int) -> int:
    return (2 * total + size) // (2 * size)


def _fit_isotonic(times: list[int]) -> list[int]:
    if times == sorted(times):
        return times
    return [
        time
        for size, total in _pool_adjacent_violators((1, time) for time in times)
        for time in [_rounded_mean(size, total)] * size
    ]


def _refine_parts(
    times: list[int], parts: list[_Pool], levels: list[_Pool]
) -> list[_Pool]:
    """Keep a block's existing splits and add one at each level, or at both ends on the first iteration.

    Extra splits are added at power-of-two offsets around each new one.
    """

    def mean(pool: _Pool) -> Fraction:
        return Fraction(pool[1], pool[0])

    pools = _pool_adjacent_violators((1, time) for time in times)
    cum_sizes, cum_totals = (
        list(accumulate(column, initial=0)) for column in zip(*pools, strict=True)
    )
    splits = {
        bisect_left(cum_sizes, size)
        for size in accumulate((size for size, _ in parts), initial=0)
        if parts
    }
    targets = {bisect_left(pools, mean(level), key=mean) for level in levels} or {
        0,
        len(pools),
    }
    offsets = [
        0,
        *(
            sign << power
            for power in range(len(pools).bit_length())
            for sign in (-1, 1)
        ),
    ]
    splits |= {
        split + offset
        for split in targets - splits
        for offset in offsets
        if 0 <= split + offset <= len(pools)
    }
    return [
        (cum_sizes[stop] - cum_sizes[start], cum_totals[stop] - cum_totals[start])
        for start, stop in pairwise(sorted(splits))
    ]


def _pool_across_blocks(of_file: pa.Table) -> pa.Table:
    """Pool parts across a file's blocks. A block's levels are the pools containing its first and last read."""
    of_file = of_file.sort_by(BLOCK)
    parts = list(map(_pools_from_arrow, of_file["parts"]))
    pools = _pool_adjacent_violators(
        part for block_parts in parts for part in block_parts
    )
    pool_ends = list(accumulate(size for size, _ in pools))
    block_ends = accumulate(
        (sum(size for size, _ in block_parts) for block_parts in parts), initial=0
    )
    levels = [
        [pools[bisect_left(pool_ends, pos)] for pos in (start + 1, end)]
        for start, end in pairwise(block_ends)
    ]
    with_levels = of_file.append_column(
        "levels", pa.array(levels, pa.list_(_POOL_ARROW_TYPE))
    )
    return with_levels.append_column(
        "limits_us",
        pa.array([[_rounded_mean(*pool) for pool in pair] for pair in levels]),
    )


def _pools_from_arrow(pools: pa.ListScalar) -> list[_Pool]:
    return [(pool["size"], int(pool["total"])) for pool in pools.as_py()]
