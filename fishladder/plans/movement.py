"""Queries on fish movement and co-occurrence within the flume."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fishladder.analysis import crowding, movement
from fishladder.analysis.sequence_rules import match_rules
from fishladder.analysis.similar_routes import similar_runs
from fishladder.operators import tracks
from fishladder.scratch import Workspace, spool
from fishladder.study import Study


def antenna_visits(spark: SparkSession, study_dir: str) -> DataFrame:
    """Return each run's track as a sequence of antenna visits."""
    return Study.open(spark, study_dir).visits()


def antenna_transitions(spark: SparkSession, study_dir: str) -> DataFrame:
    """Summarise the frequency and speed of transitions between each pair of antennas."""
    study = Study.open(spark, study_dir)
    return movement.transitions(study.steps(), study.config.gap_s)


def ascent_speeds(spark: SparkSession, study_dir: str) -> DataFrame:
    """Compute ground speed, in metres and body lengths per second, whenever a run reaches a new highest antenna."""
    study = Study.open(spark, study_dir)
    return movement.ascent_speeds(
        study.antenna_slots(), study.lookup("antennas"), study.sheet("subjects")
    )


def common_paths(spark: SparkSession, study_dir: str) -> DataFrame:
    """Return the 50 most frequent antenna sequences across runs."""
    return movement.common_paths(Study.open(spark, study_dir).visits())


def sequence_rule_matches(
    spark: SparkSession,
    study_dir: str,
    *,
    rules: Mapping[str, str] | None = None,
    pause_s: float | None = None,
) -> DataFrame:
    """Match named rules against each run's pauses and moves. ``rules`` and ``pause_s`` default to the study config."""
    study = Study.open(spark, study_dir)
    rules = study.config.sequence_rules if rules is None else rules
    pause_s = study.config.pause_s if pause_s is None else pause_s
    with Workspace(spark, "rules") as work:
        return spool(
            match_rules(study.steps(), rules, study.config.gap_s, pause_s, work),
            "matches",
        )


def similar_attempts(spark: SparkSession, study_dir: str, *, top: int = 3) -> DataFrame:
    """Find each run's nearest neighbours by route similarity, with runs built per tag and reader."""
    study = Study.open(spark, study_dir)
    antennas = range(study.config.entry_antenna, study.config.top_antenna + 1)
    with Workspace(spark, "routes") as work:
        legs = tracks.build_route_legs(
            tracks.with_previous_read_by_reader(study.reads()), study.config.gap_s, work
        )
        runs = legs.withColumns(
            {"run": F.struct("tag.reader", "run"), "tag": F.col("tag.tag")}
        )
        return spool(similar_runs(runs, antennas, work, top), "neighbours")


def flume_occupancy(spark: SparkSession, study_dir: str) -> DataFrame:
    """Summarise occupancy levels and their duration per channel and day."""
    return crowding.occupancy(Study.open(spark, study_dir).runs())


def following_pairs(spark: SparkSession, study_dir: str) -> DataFrame:
    """Find pairs of fish where one enters right behind the other, so their attempts are not independent."""
    study = Study.open(spark, study_dir)
    return crowding.following_pairs(
        crowding.run_starts(study.runs()), study.config.entry_antenna
    )


def following_groups(spark: SparkSession, study_dir: str) -> DataFrame:
    """Find the connected components of the graph of leader-follower pairs."""
    study = Study.open(spark, study_dir)
    starts = crowding.run_starts(study.runs())
    return crowding.following_groups(
        starts, crowding.following_pairs(starts, study.config.entry_antenna)
    )
