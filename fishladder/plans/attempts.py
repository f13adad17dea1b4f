"""Queries for each pipeline stage from archived reads to attempts and waiting times."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fishladder.config import ATTEMPT_RATE, MODES, TWO_HOUR_CALENDAR
from fishladder.functions.clock import SECOND_US
from fishladder.functions.rules import KEPT
from fishladder.jobs.exports import EXPORTS
from fishladder.operators import calendar, products
from fishladder.operators.attempts import apply_rules
from fishladder.operators.sessions import find_presences
from fishladder.scratch import new_scratch_path
from fishladder.sources.tables import write_result
from fishladder.study import Study

_READ_COLUMNS = ("seq", "tag", "antenna", "ts")


def read_gaps(spark: SparkSession, study_dir: str) -> DataFrame:
    """Return each read with the gap in seconds and the antenna difference from the fish's previous read."""
    gap_s = (F.col("gap_us") / SECOND_US).alias("gap_s")
    antenna_step = (F.col("antenna") - F.col("previous_antenna")).alias("antenna_step")
    return (
        Study.open(spark, study_dir).steps().select(*_READ_COLUMNS, gap_s, antenna_step)
    )


def assign_periods(spark: SparkSession, study_dir: str) -> DataFrame:
    """Return each archived row with its trial or buffer period in both calendars."""
    study = Study.open(spark, study_dir)
    base_columns = ("seq", "tag", "ts")
    two_hour_aliases = {"trial": "two_hour_trial", "flow": "two_hour_flow"}
    with_two_hour_periods = calendar.assign_periods(
        study.table("detections"), study.calendar(TWO_HOUR_CALENDAR)
    )
    renamed = with_two_hour_periods.select(
        *base_columns, *two_hour_aliases
    ).withColumnsRenamed(two_hour_aliases)
    with_both_periods = calendar.assign_periods(renamed, study.calendar())
    return with_both_periods.select(
        *base_columns,
        "trial",
        "trial_date",
        "flow",
        "configuration",
        "temp",
        *two_hour_aliases.values(),
    )


def presence_labels(spark: SparkSession, study_dir: str) -> DataFrame:
    """Return each read with its presence, its period and whether it directly follows station holding."""
    study = Study.open(spark, study_dir)
    was_holding = F.col("stitched") & (F.col("seq") == F.col("first_seq"))
    return study.spread_to_reads(study.presences()).select(
        *_READ_COLUMNS,
        was_holding.alias("holding"),
        "presence",
        *calendar.PERIOD_COLUMNS,
    )


def presence_starts(spark: SparkSession, study_dir: str) -> DataFrame:
    """Return the first read of each presence with the preceding gap and its period, without forward-filling."""
    study = Study.open(spark, study_dir)
    first_slots = find_presences(study.slots, study.calendar(), study.config).where(
        "opens"
    )
    seq = F.col("first_seq").alias("seq")
    return first_slots.select(
        "tag",
        "presence",
        seq,
        "antenna",
        "ts",
        "gap_s",
        "trial",
        "flow",
        "configuration",
    )


def presence_categories(spark: SparkSession, study_dir: str) -> DataFrame:
    """Return each presence with its first and last flow and the category derived from them."""
    attribute_columns = ("configuration", "first_flow", "last_flow", "category")
    slots = (
        Study.open(spark, study_dir)
        .categorised()
        .withColumn("configuration", F.col("first_configuration"))
    )
    presences = slots.groupBy("tag", "presence", *attribute_columns).agg(
        F.sum("n_reads").alias("n_reads")
    )
    return presences.select("tag", "presence", "n_reads", *attribute_columns)


def mode_reads(spark: SparkSession, study_dir: str) -> DataFrame:
    """Return the reads that each export mode retains after applying its exception rules."""
    study = Study.open(spark, study_dir).condensed()
    retained_slots = study.fates(*MODES).where(F.col("fate") == KEPT)
    return study.spread_to_reads(retained_slots).select(
        "mode", "seq", "tag", "presence", "category", "trial"
    )


def attempt_table(spark: SparkSession, study_dir: str) -> DataFrame:
    """Return one row per attempt with its time range, height, speed and number within the trial and the day."""
    return Study.open(spark, study_dir).attempts()


def attempt_report(
    spark: SparkSession, study_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write and return a CSV report of each attempt with its distance, waiting time, and fish and trial details."""
    study = Study.open(spark, study_dir)
    report = products.attempt_report(
        study.attempts(),
        study.calendar(),
        study.sheet("subjects"),
        study.lookup("antennas"),
    )
    return write_result(
        report, output_dir or new_scratch_path(spark, "attempt-report"), "csv"
    )


def risk_intervals(spark: SparkSession, study_dir: str) -> DataFrame:
    """Return the at-risk intervals per fish and trial, each ended by an attempt or censored at the trial's end."""
    return Study.open(spark, study_dir).risk_intervals().drop("start_us", "stop_us")


def attempt_rate(spark: SparkSession, study_dir: str) -> DataFrame:
    """Return the archive's attempt-rate export: at-risk intervals with covariates, for survival analysis."""
    return (
        Study.open(spark, study_dir)
        .attempt_rate()
        .select(*products.ATTEMPT_RATE_COLUMNS)
    )


def max_ascent(spark: SparkSession, study_dir: str) -> DataFrame:
    """Return the archive's maximum-ascent export: each fish's furthest attempt per two-hour trial."""
    return (
        Study.open(spark, study_dir).max_ascent().select(*products.MAX_ASCENT_COLUMNS)
    )


def video_clips(spark: SparkSession, study_dir: str) -> DataFrame:
    """Return the archive's video export: the position of each attempt in its trial's recordings."""
    return Study.open(spark, study_dir).video_clips().select(*products.VIDEO_COLUMNS)


def attempt_rate_without_exceptions(
    spark: SparkSession,
    study_dir: str,
    *,
    station_holding: bool = False,
    categories: bool = False,
    output_dir: str | None = None,
) -> DataFrame:
    """Write and return the archive's attempt-rate export with the optional rules disabled by default."""
    study = Study.open(
        spark, study_dir, station_holding=station_holding, categories=categories
    )
    return write_result(
        EXPORTS[ATTEMPT_RATE].rows(study),
        output_dir or new_scratch_path(spark, "attempt-rate"),
    )


def plain_attempts(spark: SparkSession, study_dir: str) -> DataFrame:
    """Return attempts based only on the gap threshold, which requires no calendar or sheets."""
    return Study.open(spark, study_dir).runs()


def custom_rule_attempts(
    spark: SparkSession,
    study_dir: str,
    *,
    gap_s: float = 60,
    stitch_when: (
        Column | str
    ) = "antenna >= 3 AND previous_antenna >= 3 AND gap_s <= 600",
    drop_when: Column | str = "antenna = 1",
) -> DataFrame:
    """Return attempts based on custom gap, stitch and drop rules.

    The defaults suit a flume with a resting pool starting at antenna 3, and an entrance antenna that
    also detects fish that are only passing by.
    """
    study = Study.open(spark, study_dir)
    return study.fish_only(
        apply_rules(study.complete_rows, gap_s, stitch_when, drop_when)
    )
