"""Assign timestamps to trial and buffer periods in the calendar."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fishladder.functions.clock import epoch_micros

PERIOD_COLUMNS = (
    "trial",
    "trial_date",
    "trial_start",
    "trial_stop",
    "risk_origin",
    "flow",
    "configuration",
)
DAY_KEYS = 256


def select_calendar(periods: DataFrame, name: str) -> DataFrame:
    """Return the periods of the named calendar."""
    return periods.where(F.col("calendar") == name).drop("calendar")


def day_key(time_col: str) -> Column:
    """Return the epoch day of a timestamp or date column, modulo ``DAY_KEYS``."""
    return F.pmod(F.unix_date(F.col(time_col).cast("date")), F.lit(DAY_KEYS))


def explode_period_days(calendar: DataFrame) -> DataFrame:
    """Explode each period into one row per :func:`day_key` it overlaps, stored as ``period_day``.

    This join key turns a range join into a hash join. It wraps around, so a period has at most ``DAY_KEYS`` rows
    and a small calendar stays small, even if a stop time was mistyped by centuries.
    """
    max_offset = F.least(
        F.datediff(F.col("trial_stop").cast("date"), F.col("trial_start").cast("date")),
        F.lit(DAY_KEYS - 1),
    )
    keys = F.transform(
        F.sequence(F.lit(0), max_offset),
        lambda offset: (day_key("trial_start") + offset) % DAY_KEYS,
    )
    return calendar.withColumn("period_day", F.explode(keys))


def period_edges(periods: DataFrame) -> DataFrame:
    """Return each period's start and stop times as ``cut``, in epoch microseconds."""
    boundaries = F.array(epoch_micros("trial_start"), epoch_micros("trial_stop"))
    return periods.select(F.explode(boundaries).alias("cut"))


def assign_periods(
    df: DataFrame, calendar: DataFrame, at: str = "ts", how: str = "left"
) -> DataFrame:
    """Join each row to the period where ``trial_start <= at < trial_stop``.

    Unmatched rows get nulls, or are dropped if ``how`` is ``inner``.
    ``df`` may be a streaming DataFrame.
    """
    ts = F.col(at)
    join_condition = (
        (day_key(at) == F.col("period_day"))
        & (F.col("trial_start") <= ts)
        & (ts < F.col("trial_stop"))
    )
    return df.join(explode_period_days(calendar), join_condition, how).drop(
        "period_day"
    )
