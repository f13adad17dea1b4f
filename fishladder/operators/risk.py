"""Convert attempts into risk intervals for recurrent-event analysis.

A fish is at risk of attempting whenever it is in the tank and not in the flume. Each interval ends in
an attempt (``event`` 1) or is censored by the end of the trial (``event`` 0).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fishladder.config import Category
from fishladder.functions.clock import MINUTE_US, micros_between
from fishladder.functions.numbers import is_true

_ATTEMPT_ONLY_COLUMNS = (
    "presence",
    "trial_attempt",
    "day_attempt",
    "attempt_start",
    "attempt_stop",
)


def add_censored_tail(attempts: DataFrame) -> DataFrame:
    """Add ``event``, plus a censored row if a fish's last attempt falls entirely within the trial."""
    is_last = (
        F.lead("presence")
        .over(Window.partitionBy("tag", "trial").orderBy("presence"))
        .isNull()
    )
    has_censored_tail = is_last & (F.col("category") == Category.WITHIN_TRIAL)
    return (
        attempts.withColumn(
            "events", F.when(has_censored_tail, F.lit([1, 0])).otherwise(F.lit([1]))
        )
        .select(*attempts.columns, F.explode("events").alias("event"))
        .withColumns(
            {
                name: F.when(F.col("event") == 1, F.col(name))
                for name in _ATTEMPT_ONLY_COLUMNS
            }
        )
    )


def with_trial_clock(intervals: DataFrame) -> DataFrame:
    """Add ``start_us`` and ``stop_us``, the bounds of each interval relative to its trial's time origin.

    A trial's first interval starts at zero, unless the fish was still in the flume from the previous
    trial. An attempt that overruns may peak in a buffer, so its time origin is ``risk_origin``.
    """
    day_window = Window.partitionBy("tag", "trial_date").orderBy(
        "trial", F.asc_nulls_last("trial_attempt")
    )
    is_overrunning = F.col("category").isin(*Category.OVERRUNNING)
    origin = F.when(is_overrunning, F.col("risk_origin")).otherwise(
        F.col("trial_start")
    )
    is_carried_over = is_true(
        F.lag("category").over(day_window) == Category.ACROSS_TRIALS
    )
    starts_at_origin = (F.col("trial_attempt") == 1) & ~is_carried_over
    start = F.when(starts_at_origin, origin).otherwise(
        F.lag("attempt_stop").over(day_window)
    )
    stop = F.coalesce("attempt_start", "trial_stop")
    return intervals.withColumns(
        {
            "start_us": micros_between(origin, start),
            "stop_us": micros_between(origin, stop),
        }
    )


def add_non_attempters(
    intervals: DataFrame, roster: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Add a full-trial censored interval for rostered fish with no attempts, and number rows as ``trial_interval``.

    Each roster pair gets a fallback row that sorts last and is kept only if it ranks first.
    This avoids an anti join, which would need a second scan of the reads.
    """
    fallback_intervals = roster.join(calendar, "trial").select(
        "tag",
        "trial",
        F.lit(0).alias("event"),
        F.lit(0).cast("bigint").alias("start_us"),
        micros_between("trial_start", "trial_stop").alias("stop_us"),
    )
    trial_window = Window.partitionBy("tag", "trial").orderBy(
        F.asc_nulls_last("trial_attempt"), F.asc_nulls_last("category")
    )
    return (
        intervals.unionByName(fallback_intervals, allowMissingColumns=True)
        .repartition("tag")
        .withColumn("trial_interval", F.row_number().over(trial_window).cast("bigint"))
        .where(F.col("category").isNotNull() | (F.col("trial_interval") == 1))
    )


def risk_intervals(
    attempts: DataFrame, roster: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Return all risk intervals per tag and trial, with bounds in minutes and in exact microseconds."""
    intervals = with_trial_clock(add_censored_tail(attempts))
    return add_non_attempters(intervals, roster, calendar).select(
        "tag",
        "trial",
        "trial_interval",
        "presence",
        "category",
        "trial_attempt",
        "day_attempt",
        "attempt_start",
        "attempt_stop",
        "event",
        (F.col("start_us") / MINUTE_US).alias("start_min"),
        (F.col("stop_us") / MINUTE_US).alias("stop_min"),
        "start_us",
        "stop_us",
    )
