"""Alerts for fish that go undetected among the baffles, and for late-arriving reads.

A feed's *clock* is the maximum event time seen so far. A read is *late* if, on arrival, it is behind the clock
by more than the allowed lateness, and *on time* otherwise. Only on-time reads raise or clear an ``unseen``
alert. :class:`fishladder.streaming.UnseenAlerts` applies the same rules to a stream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fishladder.config import StudyConfig
from fishladder.functions.clock import epoch_micros, from_epoch_micros, to_micros
from fishladder.functions.numbers import is_true
from fishladder.operators.blocks import BLOCK, row_block, running_frame
from fishladder.operators.calendar import assign_periods
from fishladder.operators.scans import with_exclusive_scan
from fishladder.operators.skew import broadcast_if_small
from fishladder.operators.slots import summarize_slots, with_slot
from fishladder.scratch import Workspace, spool


def flag_late_reads(
    reads: DataFrame, lateness_s: float, work: Workspace, clock_us: int | None = None
) -> tuple[DataFrame, int | None]:
    """Return the reads with an ``is_late`` flag, using ``seq`` as arrival order, and the updated clock.

    The clock is propagated across blocks of arrivals. A read can only be late relative to another in its block if
    the block spans more than the allowed lateness, so only those blocks are sorted. They are rare in a live feed.

    Args:
        clock_us: The maximum event time of earlier reads, if there were any.
    """
    time_us = epoch_micros("ts")
    lateness_us = to_micros(lateness_s)
    with_block = reads.select(
        "seq", "tag", "antenna", "ts", row_block("seq").alias(BLOCK)
    )
    spans = with_block.groupBy(BLOCK).agg(
        F.min(time_us).alias("earliest"), F.max(time_us).alias("latest")
    )
    block_clocks = work.spool(
        with_exclusive_scan(spans, [], F.col("latest"), F.greatest, work).select(
            BLOCK,
            "latest",
            F.greatest("carry", F.lit(clock_us).cast("long")).alias("clock"),
            (F.col("latest") - F.col("earliest") > lateness_us).alias("is_wide"),
        )
    )
    with_block_clock = with_block.join(broadcast_if_small(block_clocks), BLOCK)
    running_max = F.greatest(
        "clock",
        F.max(time_us).over(running_frame(Window.partitionBy(BLOCK).orderBy("seq"))),
    )
    with_clock = (
        with_block_clock.where("is_wide")
        .withColumn("clock", running_max)
        .union(with_block_clock.where("NOT is_wide"))
    )
    is_late = is_true(F.col("clock") - time_us > lateness_us).alias("is_late")
    (new_clock_us,) = block_clocks.agg(F.max(F.greatest("clock", "latest"))).first()
    return (
        work.spool(with_clock.select("seq", "tag", "antenna", "ts", is_late)),
        new_clock_us,
    )


def aggregate_on_time_reads(
    flagged_reads: DataFrame, calendar: DataFrame, config: StudyConfig
) -> DataFrame:
    """Aggregate on-time reads into slots (``first_us`` to ``last_us``) too short to contain a reportable gap.

    ``seq`` and ``antenna`` come from the slot's last read, and ``may_hide`` is true if it was among the baffles.
    """
    slots = summarize_slots(
        with_slot(flagged_reads.where("NOT is_late"), config.silence_s)
    )
    is_hold_configuration = F.col("configuration").isin(*config.hold_configurations)
    return assign_periods(slots, calendar, at="last_ts").select(
        "tag",
        epoch_micros("first_ts").alias("first_us"),
        epoch_micros("last_ts").alias("last_us"),
        F.col("last_seq").alias("seq"),
        F.col("last_antenna").alias("antenna"),
        is_true(
            is_hold_configuration & (F.col("last_antenna") != config.entry_antenna)
        ).alias("may_hide"),
    )


def build_alerts(
    gaps: DataFrame, late_reads: DataFrame, clock_us: int | None, silence_s: float
) -> DataFrame:
    """Return one ``late`` alert per late read and one ``unseen`` alert per detection gap longer than ``silence_s``.

    A gap runs from its read's ``ts`` to ``seen_again_ts``, or to the clock if that is null.
    """

    def to_alert_rows(reads: DataFrame, kind: str, seen_again: Column) -> DataFrame:
        return reads.select(
            "seq",
            F.lit(kind).alias("kind"),
            "tag",
            "antenna",
            "ts",
            seen_again.alias("seen_again_ts"),
        )

    gap_end_us = F.coalesce(epoch_micros("seen_again_ts"), F.lit(clock_us).cast("long"))
    long_gaps = gaps.where(gap_end_us - epoch_micros("ts") > to_micros(silence_s))
    null_ts = F.lit(None).cast("timestamp_ntz")
    return to_alert_rows(long_gaps, "unseen", F.col("seen_again_ts")).union(
        to_alert_rows(late_reads, "late", null_ts)
    )


def unseen_alerts(
    reads: DataFrame, calendar: DataFrame, config: StudyConfig
) -> DataFrame:
    """Compute the streaming job's alerts in batch, to backtest its lateness and silence thresholds on an archive."""
    with Workspace(reads.sparkSession, "silences") as work:
        flagged_reads, clock_us = flag_late_reads(reads, config.lateness_s, work)
        seen_again_us = F.lead("first_us").over(
            Window.partitionBy("tag").orderBy("first_us")
        )
        gap_bounds = {
            "ts": from_epoch_micros("last_us"),
            "seen_again_ts": from_epoch_micros(seen_again_us),
        }
        gaps = (
            aggregate_on_time_reads(flagged_reads, calendar, config)
            .withColumns(gap_bounds)
            .where("may_hide")
        )
        return spool(
            build_alerts(
                gaps, flagged_reads.where("is_late"), clock_us, config.silence_s
            ),
            "alerts",
        )
