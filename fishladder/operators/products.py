"""Output tables for analysts: attempts enriched with fish and trial attributes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fishladder.functions.clock import days_between, seconds_between
from fishladder.functions.numbers import is_true
from fishladder.operators.attempts import select_best_attempts, with_previous_attempt

_COVARIATES = (
    "configuration",
    "flow",
    "temp",
    "holding_days",
    "trial_date",
    "species",
    "fork_length",
)

ATTEMPT_RATE_COLUMNS = (
    "tag",
    "presence",
    "category",
    "trial",
    *_COVARIATES,
    "trial_attempt",
    "day_attempt",
    "attempt_start",
    "attempt_stop",
    "event",
    "start_min",
    "stop_min",
    "gap_start_min",
    "gap_stop_min",
    "day_interval",
    "valid_interval",
)
MAX_ASCENT_COLUMNS = (
    "tag",
    "trial",
    "presence",
    "category",
    *_COVARIATES,
    "trial_attempt",
    "attempt_start",
    "attempt_stop",
    "max_antenna",
    "distance",
    "duration_s",
    "time_to_max_s",
)
VIDEO_COLUMNS = (
    "tag",
    "attempt_start",
    "attempt_stop",
    "trial",
    "trial_attempt",
    "max_antenna",
    "configuration",
    "duration_s",
    "video_start",
    "clip_start_s",
    "clip_end_s",
)
REPORT_COLUMNS = (
    "tag",
    "presence",
    "trial",
    "trial_attempt",
    "category",
    "attempt_start",
    "max_antenna",
    "distance",
    "time_to_max_s",
    "duration_s",
    "first_wait_s",
    "rest_s",
    "species",
    "fork_length",
    "weight",
    "flow",
    "temp",
)


def attach_trials(df: DataFrame, calendar: DataFrame) -> DataFrame:
    """Join the calendar columns on ``trial``, replacing any taken from the attempt's peak period."""
    trial_cols = [name for name in calendar.columns if name != "trial"]
    return df.drop(*trial_cols).join(calendar, "trial")


def attach_subjects(
    df: DataFrame, subjects: DataFrame, species: Sequence[str]
) -> DataFrame:
    """Filter to registered fish of the given species, and add their attributes and days in captivity."""
    selected_subjects = subjects.where(F.col("species").isin(*species))
    return df.join(selected_subjects, "tag").withColumn(
        "holding_days", days_between("capture_ts", "trial_start")
    )


def attach_distance(attempts: DataFrame, antennas: DataFrame) -> DataFrame:
    """Add the ``distance`` of each attempt's highest antenna, null if its position is unknown."""
    return attempts.join(
        antennas.withColumnRenamed("antenna", "max_antenna"), "max_antenna", "left"
    )


def clip_offset(ts_col: str) -> Column:
    """Return the whole seconds from the start of the recording to ``ts_col``, rounded half to even."""
    return F.bround(seconds_between("video_start", ts_col)).cast("bigint")


def attempt_rate(
    intervals: DataFrame,
    calendar: DataFrame,
    subjects: DataFrame,
    species: Sequence[str],
) -> DataFrame:
    """Return risk intervals with covariates, in both trial time and gap time (reset after each attempt).

    Attempts that begin in a buffer can produce negative or empty intervals. These are retained with
    ``valid_interval`` set to false, so the analyst can decide how to handle them.
    """
    day_window = Window.partitionBy("tag", "trial_date").orderBy(
        "trial", "trial_interval"
    )
    return attach_subjects(
        attach_trials(intervals, calendar), subjects, species
    ).withColumns(
        {
            "gap_start_min": F.lit(0.0),
            "gap_stop_min": F.col("stop_min") - F.col("start_min"),
            "day_interval": F.row_number().over(day_window).cast("bigint"),
            "valid_interval": is_true(
                (F.col("start_us") >= 0) & (F.col("start_us") < F.col("stop_us"))
            ),
        }
    )


def max_ascent(
    attempts: DataFrame,
    calendar: DataFrame,
    subjects: DataFrame,
    antennas: DataFrame,
    species: Sequence[str],
) -> DataFrame:
    """Return each fish's furthest attempt per trial, with its distance and covariates."""
    best_attempts = attach_trials(select_best_attempts(attempts), calendar)
    return attach_distance(attach_subjects(best_attempts, subjects, species), antennas)


def video_clips(
    attempts: DataFrame,
    calendar: DataFrame,
    subjects: DataFrame,
    cameras: DataFrame,
    configurations: Sequence[int],
) -> DataFrame:
    """Compute clip offsets for each attempt by a registered fish in each recording of its trial.

    Keeps only attempts that begin after the recording starts, have a positive duration and use one of
    the ``configurations`` in which the baffles do not block the view.
    """
    is_visible = (F.col("duration_s") > 0) & F.col("configuration").isin(
        *configurations
    )
    return (
        attach_trials(attempts, calendar)
        .join(subjects, "tag", "left_semi")
        .join(cameras, "trial")
        .withColumns(
            {
                "clip_start_s": clip_offset("attempt_start"),
                "clip_end_s": clip_offset("attempt_stop"),
            }
        )
        .where(is_visible & (F.col("clip_start_s") > 0))
    )


def attempt_report(
    attempts: DataFrame, calendar: DataFrame, subjects: DataFrame, antennas: DataFrame
) -> DataFrame:
    """Return every attempt with its distance, preceding wait time, and fish and trial attributes."""
    first_wait = F.when(
        F.col("trial_attempt") == 1, seconds_between("trial_start", "attempt_start")
    )
    enriched = attach_trials(with_previous_attempt(attempts), calendar).join(
        subjects, "tag", "left"
    )
    return (
        attach_distance(enriched, antennas)
        .withColumn("first_wait_s", first_wait)
        .select(*REPORT_COLUMNS)
    )
