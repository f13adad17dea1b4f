"""Pre-aggregation of reads into slots, which reduces the data volume for all downstream steps.

Slots are time buckets no wider than the gap threshold, split further at every period boundary.
The reads of one tag in one slot therefore always share a presence and a period, so one summary
row can represent them all. Summaries are aggregated map-side and reads are never shuffled.

Regardless of its read count, a tag has only one row per slot: 2,160 a day at a gap of 40 seconds,
plus one per period boundary. This bound makes it safe to partition downstream windows by tag.

A *segment* is any such summary of reads: a slot, a run or an attempt. Segments share the
columns in ``SEGMENT_COLUMNS`` and can be merged in any order.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fishladder.functions.clock import MINUTE_US, epoch_micros, to_micros
from fishladder.functions.numbers import as_column, floor_to, is_true
from fishladder.operators.reads import LOAD

SEGMENT_COLUMNS = (
    "first_ts",
    "first_seq",
    "first_antenna",
    "last_ts",
    "last_seq",
    "last_antenna",
    "min_antenna",
    "low_ts",
    "max_antenna",
    "peak_ts",
    "n_reads",
)

# A read's offset within its slot must fit in a 64-bit sort key alongside a 32-bit value.
_MAX_SLOT_US = 30 * MINUTE_US


def with_slot(
    reads: DataFrame, gap_s: float, boundaries: DataFrame | None = None
) -> DataFrame:
    """Add ``clock_us``, the read's timestamp, and ``slot``, the start of its slot.

    Both are epoch microseconds. ``boundaries`` lists additional times at which a slot must start.
    """
    width_us = min(max(to_micros(gap_s), 1), _MAX_SLOT_US)
    clock_us = F.col("clock_us")
    bucketed = reads.withColumn("clock_us", epoch_micros("ts")).withColumn(
        "slot", floor_to(clock_us, width_us)
    )
    if boundaries is None:
        return bucketed
    next_boundary = F.lead("cut").over(Window.partitionBy("cell").orderBy("cut"))
    intervals = boundaries.withColumn("cell", floor_to("cut", width_us)).withColumn(
        "next_cut", F.coalesce(next_boundary, F.col("cell") + width_us)
    )
    in_interval = (
        (F.col("slot") == F.col("cell"))
        & (F.col("cut") <= clock_us)
        & (clock_us < F.col("next_cut"))
    )
    slot = F.coalesce("cut", "slot").alias("slot")
    return bucketed.join(intervals, in_interval, "left").select(
        *reads.columns, clock_us, slot
    )


def summarize_slots(
    slotted_reads: DataFrame,
    split_by: Sequence[str] = (),
    first_read_columns: Sequence[str] = (),
) -> DataFrame:
    """Aggregate the output of :func:`with_slot` into one segment per tag and slot.

    Selecting first and last reads by struct keys would force a sort aggregation over all reads. 64-bit keys
    allow hash aggregation, which is three times as fast. Only half of ``seq`` fits in such a key, so reads
    are merged by the low 32 bits first, and the few remaining rows by the high 32 bits.

    Args:
        split_by: Additional grouping columns; each value gets its own segment within a slot.
        first_read_columns: Columns whose value is taken from the first read.
    """
    keys = ["tag", "slot", *split_by]
    has_load = LOAD in slotted_reads.columns
    extra_keys = [LOAD, *first_read_columns] if has_load else first_read_columns
    single_read_segments = slotted_reads.selectExpr(
        *keys,
        *extra_keys,
        *(f"ts AS {prefix}_ts" for prefix in ("first", "last", "low", "peak")),
        *(f"antenna AS {prefix}_antenna" for prefix in ("first", "last", "min", "max")),
        *(f"seq AS {prefix}_seq" for prefix in ("first", "last")),
        "1 AS n_reads",
        "clock_us - slot AS offset_us",
        "shiftright(seq, 32) AS seq_high",
        "seq & 4294967295 AS seq_low",
    )
    partial_segments = _merge_by_sort_keys(
        single_read_segments,
        [*keys, *extra_keys, "seq_high"],
        _pack_sort_keys(lambda _: F.col("offset_us"), "seq_low"),
    )
    if has_load:
        partial_segments = partial_segments.withColumns(
            {name: F.struct(LOAD, name) for name in ("first_seq", "last_seq")}
        )
    if extra_keys:
        return merge_segments(
            partial_segments, keys, *map(at_first_read, first_read_columns)
        )
    # A slot rarely has more than one partial segment, so repartition by tag without aggregating again first.
    partitioned_by_tag = partial_segments.repartition("tag")
    return _merge_by_sort_keys(
        partitioned_by_tag,
        keys,
        _pack_sort_keys(lambda ts: epoch_micros(ts) - F.col("slot"), "seq_high"),
    )


def merge_segments(
    segments: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Merge segments with the same ``keys`` into one, also computing any additional ``aggregates``."""
    sort_keys = _SortKeys(
        first="struct(first_ts, first_seq)",
        last="struct(last_ts, last_seq)",
        low="struct(min_antenna, low_ts)",
        peak="struct(~max_antenna, peak_ts)",
    )
    return _merge_by_sort_keys(segments, keys, sort_keys, *aggregates)


def merge_slots(
    slots: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Merge whole slots, ordered within each tag by ``slot_no``. Faster than :func:`merge_segments`."""
    return _merge_by_sort_keys(
        slots,
        keys,
        _pack_sort_keys(lambda _: F.col("slot_no"), tie_break="0"),
        *aggregates,
    )


def at_first_read(name: str) -> Column:
    """Return a merge aggregate that takes a column's value from the segment containing the first read."""
    return F.expr(f"min_by({name}, first_rank) AS {name}")


def at_peak(name: str) -> Column:
    """Return a merge aggregate that takes a column's value from the first segment to reach the highest antenna."""
    return F.expr(f"min_by({name}, peak_rank) AS {name}")


def summarize_slots_with_drop_rule(
    slotted_reads: DataFrame, drop_when: Column | str
) -> DataFrame:
    """Like :func:`summarize_slots`, with a second summary, ``spared``, of the reads not matching ``drop_when``.

    Presences are built from all reads; :func:`apply_drop_rule` then substitutes the filtered summary.
    """
    split_segments = summarize_slots(
        slotted_reads.withColumn("dropped", is_true(drop_when)), split_by=["dropped"]
    )
    retained_summary = F.max(F.when(~F.col("dropped"), F.struct(*SEGMENT_COLUMNS)))
    return merge_segments(
        split_segments.repartition("tag"),
        ["tag", "slot"],
        retained_summary.alias("spared"),
    )


def apply_drop_rule(presences: DataFrame) -> DataFrame:
    """Restrict sessionized slots from :func:`summarize_slots_with_drop_rule` to their retained reads."""
    retained_summary = F.col("spared")
    is_first_read_retained = retained_summary["first_seq"] == F.col("first_seq")
    summary_columns = {name: retained_summary[name] for name in SEGMENT_COLUMNS}
    return (
        presences.where(retained_summary.isNotNull())
        .withColumns(
            summary_columns | {"stitched": F.col("stitched") & is_first_read_retained}
        )
        .drop("spared")
    )


class _SortKeys(NamedTuple):
    """Sort keys for selecting a segment: the maximum for ``last``, and the minimum for the others."""

    first: Column | str
    last: Column | str
    low: Column | str
    peak: Column | str


def _pack_sort_keys(to_ordinal: Callable[[str], Column], tie_break: str) -> _SortKeys:
    """Pack each sort key into one integer; ``to_ordinal`` maps a time column to an order-preserving 31-bit value."""
    return _SortKeys(
        first=F.shiftleft(to_ordinal("first_ts"), 32) + F.expr(tie_break),
        last=F.shiftleft(to_ordinal("last_ts"), 32) + F.expr(tie_break),
        low=F.expr("shiftleft(bigint(min_antenna), 32)") + to_ordinal("low_ts"),
        peak=F.expr("shiftleft(bigint(~max_antenna), 32)") + to_ordinal("peak_ts"),
    )


def _merge_by_sort_keys(
    segments: DataFrame, keys: Sequence[str], sort_keys: _SortKeys, *aggregates: Column
) -> DataFrame:
    summary_exprs = (
        "min(first_ts) AS first_ts",
        "min_by(first_seq, first_rank) AS first_seq",
        "min_by(first_antenna, first_rank) AS first_antenna",
        "max(last_ts) AS last_ts",
        "max_by(last_seq, last_rank) AS last_seq",
        "max_by(last_antenna, last_rank) AS last_antenna",
        "min(min_antenna) AS min_antenna",
        "min_by(low_ts, low_rank) AS low_ts",
        "max(max_antenna) AS max_antenna",
        "min_by(peak_ts, peak_rank) AS peak_ts",
        "sum(n_reads) AS n_reads",
    )
    ranked = segments.withColumns(
        {
            f"{name}_rank": as_column(sort_key)
            for name, sort_key in sort_keys._asdict().items()
        }
    )
    return ranked.groupBy(*keys).agg(*map(F.expr, summary_exprs), *aggregates)
