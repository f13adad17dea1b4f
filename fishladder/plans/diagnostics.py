"""Data quality and sensitivity checks to run before relying on the results."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fishladder.analysis import (
    antennas,
    exceptions,
    gaps,
    participation,
    shared_tags,
    silences,
    tags,
)
from fishladder.config import FULL_CALENDAR, MAX_ASCENT, MODES
from fishladder.models.change_points import detect_change_points
from fishladder.operators.skew import broadcast_if_small
from fishladder.schemas import TABLE_SCHEMAS
from fishladder.scratch import Workspace, new_scratch_path, spool
from fishladder.sources.tables import write_result
from fishladder.study import Study


def roster_reconciliation(spark: SparkSession, study_dir: str) -> DataFrame:
    """Reconcile the tank roster with observed attempts to find fish with no attempts or no roster entry."""
    study = Study.open(spark, study_dir)
    return participation.reconcile_roster(
        study.attempts(),
        study.sheet("roster"),
        study.calendar(),
        study.sheet("subjects"),
    )


def read_attrition(spark: SparkSession, study_dir: str) -> DataFrame:
    """Count the archived rows dropped by each rule and the rows retained, per export mode."""
    study = Study.open(spark, study_dir).condensed()
    return exceptions.read_attrition(
        study.table("detections"),
        study.table("excluded_tags"),
        study.fates(*MODES),
        [mode.name for mode in MODES],
    )


def unknown_tags(spark: SparkSession, study_dir: str) -> DataFrame:
    """Find unregistered tags, which the exports drop, and the registered tag each may be a misread of."""
    study = Study.open(spark, study_dir)
    return tags.unknown_tags(
        study.complete_rows, study.table("excluded_tags"), study.table("subjects")
    )


def parked_tags(spark: SparkSession, study_dir: str) -> DataFrame:
    """Find exclusion candidates: tags with excessive daily reads, such as a tag shed beside an antenna."""
    study = Study.open(spark, study_dir)
    return tags.parked_tags(study.complete_rows, study.table("excluded_tags"))


def cloned_tags(spark: SparkSession, study_dir: str) -> DataFrame:
    """Find tags read in two channels at the same time, whose attempts therefore mix multiple fish."""
    study = Study.open(spark, study_dir)
    return study.fish_only(tags.cloned_tags(study.complete_rows))


def split_shared_tag(
    spark: SparkSession,
    study_dir: str,
    *,
    tag: int | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Assign the track segments of a tag shared by multiple transponders to the minimum number of fish.

    ``tag`` defaults to the tag with the most reads. Each of its reads is written with its reader and fish.
    """
    study = Study.open(spark, study_dir)
    target_tag = shared_tags.find_most_read_tag(study.reads()) if tag is None else tag
    with Workspace(spark, "shared-tag") as work:
        split = shared_tags.split_into_fish(
            study.reads().where(F.col("tag") == target_tag), study.config.gap_s, work
        )
        write_result(split.reads, output_dir or new_scratch_path(spark, "single-fish"))
        return spool(split.pieces, "pieces")


def separate_shared_tags(
    spark: SparkSession,
    study_dir: str,
    *,
    max_days: int = shared_tags.MAX_DAYS,
    output_dir: str | None = None,
) -> DataFrame:
    """Assign a synthetic tag to each fish that shares a tag, and return the runs of all fish.

    A tag counts as shared if it was read on more than ``max_days`` days. The reads of all fish are written with the
    ``detections`` schema, so they can replace that table in a study. Runs of synthetic tags have
    ``shared_tag``, ``reader`` and ``fish`` populated; these columns are null for other runs.
    """
    study = Study.open(spark, study_dir)
    with Workspace(spark, "shared-tags") as work:
        shared = shared_tags.find_tags_exceeding_max_days(study.reads(), max_days)
        reads, tag_mapping = shared_tags.assign_synthetic_tags(
            study.reads(), shared, study.config.gap_s, work
        )
        stored = write_result(
            reads.select(*TABLE_SCHEMAS["detections"]),
            output_dir or new_scratch_path(spark, "separated"),
        )
        return spool(
            study.with_rows(stored)
            .runs()
            .join(broadcast_if_small(tag_mapping), "tag", "left"),
            "separated-runs",
        )


def approx_dominant_tags(spark: SparkSession, study_dir: str) -> DataFrame:
    """Find tags that account for roughly 1% or more of the archive, and flag whether they are excluded."""
    study = Study.open(spark, study_dir)
    return tags.dominant_tags(study.table("detections"), study.table("excluded_tags"))


def approx_active_tags(
    spark: SparkSession, study_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write a tag sketch per day and antenna, and return approximate distinct counts by day, week and season."""
    sketches = tags.daily_tag_sketches(Study.open(spark, study_dir).reads())
    return tags.active_tags(
        write_result(sketches, output_dir or new_scratch_path(spark, "tag-sketches"))
    )


def dead_antennas(spark: SparkSession, study_dir: str) -> DataFrame:
    """Report, per download, which antennas missed the test tags that staff pulled through the flume."""
    study = Study.open(spark, study_dir)
    return antennas.dead_antennas(
        study.complete_rows, study.table("excluded_tags"), study.sheet("antennas")
    )


def antenna_efficiency(spark: SparkSession, study_dir: str) -> DataFrame:
    """Estimate each antenna's daily detection rate from the fish known to have passed it."""
    study = Study.open(spark, study_dir)
    return antennas.antenna_efficiency(study.antenna_slots(), study.sheet("antennas"))


def gap_threshold_sweep(spark: SparkSession, study_dir: str) -> DataFrame:
    """Summarise attempt counts and shapes for gap thresholds from 5 to 640 seconds."""
    return gaps.threshold_sweep(
        Study.open(spark, study_dir).plain_slots(min(gaps.THRESHOLDS_S))
    )


def gap_histogram(spark: SparkSession, study_dir: str) -> DataFrame:
    """Build a log-scale histogram of gaps between reads. The gap threshold should fall in its trough."""
    study = Study.open(spark, study_dir)
    return gaps.gap_histogram(study.steps(), study.config.entry_antenna)


def approx_gap_quantiles(spark: SparkSession, study_dir: str) -> DataFrame:
    """Compute the approximate median and upper quantiles of the gaps at each antenna."""
    return gaps.gap_quantiles(Study.open(spark, study_dir).steps())


def station_holding_episodes(spark: SparkSession, study_dir: str) -> DataFrame:
    """Return each inferred station-holding episode and whether the fish advanced afterwards."""
    return exceptions.holding_episodes(Study.open(spark, study_dir).presences())


def unseen_alerts(spark: SparkSession, study_dir: str) -> DataFrame:
    """Return the alerts and late reads the live job would report if the archive were replayed in load order."""
    study = Study.open(spark, study_dir)
    return silences.unseen_alerts(study.reads(), study.calendar(), study.config)


def calendar_holes(spark: SparkSession, study_dir: str) -> DataFrame:
    """Find calendar gaps that contain reads, which inherit their period from an earlier read."""
    study = Study.open(spark, study_dir)
    return exceptions.calendar_holes(study.slots, study.calendar())


def proposed_period_edges(spark: SparkSession, study_dir: str) -> DataFrame:
    """Detect change points in each day's run rate and propose those in calendar gaps as period boundaries."""
    study = Study.open(spark, study_dir)
    return detect_change_points(study.runs(), study.calendar())


def calendar_sensitivity(spark: SparkSession, study_dir: str) -> DataFrame:
    """Compute each fish's reduction in attempts and antennas reached when trials are truncated to two hours."""
    study = Study.open(spark, study_dir).condensed()
    full_calendar_mode = replace(MAX_ASCENT, calendar=FULL_CALENDAR)
    return exceptions.compare_calendars(
        study.attempts(full_calendar_mode), study.attempts(MAX_ASCENT)
    )


def review_sample(spark: SparkSession, study_dir: str, *, seed: int = 0) -> DataFrame:
    """Sample 20 random attempts per category and configuration for manual review."""
    return exceptions.stratified_sample(
        Study.open(spark, study_dir).attempts(), seed=seed
    )
