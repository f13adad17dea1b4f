"""Sessionization of each tag's slots.

A *run* is a session defined by the gap threshold alone. A *presence* also applies exception rules,
which may stitch runs across a long gap. All windows here operate on slots, whose count per tag is
bounded by the duration of the study rather than by the number of reads.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from fishladder.config import StudyConfig
from fishladder.functions.clock import micros_between, seconds_between, to_micros
from fishladder.functions.numbers import is_true
from fishladder.functions.rules import classify_presence, stitch_rule
from fishladder.operators.blocks import earlier, running_frame, full_frame
from fishladder.operators.calendar import PERIOD_COLUMNS, assign_periods


def _tag_window() -> WindowSpec:
    return Window.partitionBy("tag").orderBy("slot")


def _row_number(window: WindowSpec) -> Column:
    return F.row_number().over(window).cast("bigint")


def number_runs(
    stretches: DataFrame, gap_us: Column | int, per: Sequence[str] = ("tag",)
) -> DataFrame:
    """Add ``slot_no`` and a ``run`` number that starts at 1 and increments at every gap above ``gap_us``.

    Input segments may overlap, e.g. slots split by antenna, or runs combined with late-arriving reads.
    """
    window = Window.partitionBy(*per).orderBy("first_ts")
    preceding_gap_us = micros_between(
        F.max("last_ts").over(earlier(window)), "first_ts"
    )
    starts_run = ~is_true(preceding_gap_us <= gap_us)
    flagged = stretches.withColumns(
        {"opens": starts_run, "slot_no": _row_number(window)}
    )
    return flagged.withColumn("run", F.count_if("opens").over(window)).drop("opens")


def merge_runs(
    stretches: DataFrame, gap_us: Column | int, per: Sequence[str] = ("tag",)
) -> DataFrame:
    """Merge segments into runs, keeping only the time range, read count and highest antenna."""
    return (
        number_runs(stretches, gap_us, per)
        .groupBy(*per, "run")
        .agg(
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            F.sum("n_reads").alias("n_reads"),
            F.max("max_antenna").alias("max_antenna"),
        )
        .drop("run")
    )


def sessionize(slots: DataFrame, gap_s: float, stitch_when: Column | str) -> DataFrame:
    """Number each tag's presences from 1.

    A presence starts at a tag's first read and at any read more than ``gap_s`` after the previous
    one, unless ``stitch_when`` is true. Null counts as false. The rule may use the read's ``tag``,
    ``ts`` and ``antenna``; ``previous_ts``, ``previous_antenna``, ``gap_s`` and ``antenna_step``;
    and any other column of ``slots``, such as the period columns.

    Returns:
        The slots with those columns, ``slot_no``, ``presence``, and the flags ``opens`` and ``stitched``.
        Only a slot's first read can follow a long gap, so they all describe that read.
    """
    window = _tag_window()
    previous_ts = F.lag("last_ts").over(window)
    previous_antenna = F.lag("last_antenna").over(window)
    is_long_gap = micros_between("previous_ts", "ts") > to_micros(gap_s)
    is_stitched = is_true(is_long_gap) & is_true(stitch_when)
    return (
        slots.withColumns(
            {
                "slot_no": _row_number(window),
                "ts": F.col("first_ts"),
                "antenna": F.col("first_antenna"),
                "previous_ts": previous_ts,
                "previous_antenna": previous_antenna,
            }
        )
        .withColumns(
            {
                "gap_s": seconds_between("previous_ts", "ts"),
                "antenna_step": F.col("antenna").cast("bigint")
                - F.col("previous_antenna"),
            }
        )
        .withColumns(
            {
                "stitched": is_stitched,
                "opens": F.coalesce(is_long_gap, F.lit(True)) & ~is_stitched,
            }
        )
        .withColumn("presence", F.count_if("opens").over(running_frame(window)))
    )


def fill_forward(slots: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Forward-fill nulls in ``columns`` with the tag's last non-null value."""
    running_window = running_frame(_tag_window())
    return slots.withColumns(
        {name: F.last(name, ignorenulls=True).over(running_window) for name in columns}
    )


def find_presences(
    slots: DataFrame, calendar: DataFrame, config: StudyConfig
) -> DataFrame:
    """Assign each slot to its period and sessionize using the study's stitch rules."""
    # Repartition by tag before adding the period columns, so the shuffled rows are narrower.
    slots_with_periods = assign_periods(
        slots.repartition("tag"), calendar, at="first_ts"
    )
    return sessionize(slots_with_periods, config.gap_s, stitch_rule(config))


def label_presences(
    slots: DataFrame, calendar: DataFrame, config: StudyConfig
) -> DataFrame:
    """Find presences, then forward-fill each tag's period across calendar gaps if configured.

    Filling runs after sessionization so that a fish read outside every period is never treated as station holding.
    """
    presences = find_presences(slots, calendar, config)
    return fill_forward(presences, PERIOD_COLUMNS) if config.fill_periods else presences


def attach_category(presences: DataFrame, config: StudyConfig) -> DataFrame:
    """Add the presence's ``category`` and its supporting columns to each slot.

    These are ``first_flow``, ``last_flow`` and ``first_configuration``. ``configuration_changed``
    flags slots whose baffle configuration differs from the one at the start of the presence.
    """
    presence_window = full_frame(Window.partitionBy("tag", "presence").orderBy("slot"))
    return presences.withColumns(
        {
            "first_flow": F.first("flow", ignorenulls=True).over(presence_window),
            "last_flow": F.last("flow", ignorenulls=True).over(presence_window),
            "first_configuration": F.first("configuration", ignorenulls=True).over(
                presence_window
            ),
        }
    ).withColumns(
        {
            "category": classify_presence(
                F.col("first_flow"), F.col("last_flow"), config
            ),
            "configuration_changed": ~F.col("configuration").eqNullSafe(
                F.col("first_configuration")
            ),
        }
    )


def mark_excluded_pairs(slots: DataFrame, excluded_pairs: DataFrame) -> DataFrame:
    """Add ``excluded_pair``: whether the fish is excluded under the slot's configuration.

    The tag is the only join key, which avoids reshuffling the slots even if the exclusion list is large.
    """
    configurations_by_tag = excluded_pairs.groupBy("tag").agg(
        F.collect_set("configuration").alias("layouts")
    )
    is_excluded = is_true("array_contains(layouts, configuration)")
    return (
        slots.join(configurations_by_tag, "tag", "left")
        .withColumn("excluded_pair", is_excluded)
        .drop("layouts")
    )
