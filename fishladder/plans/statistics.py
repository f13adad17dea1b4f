"""Queries that summarise attempt frequency, timing and ascent distance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fishladder.analysis import antennas, ascent, participation, rates, survival, video
from fishladder.config import FULL_CALENDAR, MAX_ASCENT
from fishladder.operators.attempts import with_previous_attempt
from fishladder.operators.calendar import select_calendar
from fishladder.study import Study


def trial_summary(spark: SparkSession, study_dir: str) -> DataFrame:
    """Summarise each trial: fish in the tank, participating fish, attempt counts and ascent distance."""
    study = Study.open(spark, study_dir)
    trials = study.in_trials(select_calendar(study.sheet("periods"), FULL_CALENDAR))
    return participation.trial_summary(trials, study.attempts(), study.sheet("roster"))


def fish_history(spark: SparkSession, study_dir: str) -> DataFrame:
    """Summarise each registered fish's activity over the study and rank it within its species."""
    study = Study.open(spark, study_dir)
    return participation.fish_history(
        study.sheet("subjects"), study.attempts(), study.sheet("roster")
    )


def clip_reels(spark: SparkSession, study_dir: str) -> DataFrame:
    """Group the archive's overlapping video clips into reels so that no footage is extracted twice."""
    return video.clip_reels(Study.open(spark, study_dir).video_clips())


def attempt_rate_by_treatment(spark: SparkSession, study_dir: str) -> DataFrame:
    """Compute attempts per hour at risk by species, flow and configuration, with all subtotals."""
    return rates.rate_by_treatment(Study.open(spark, study_dir).trial_waits())


def attempt_rate_by_trial_time(spark: SparkSession, study_dir: str) -> DataFrame:
    """Compute attempts per hour at risk in 10-minute bins of trial time, by species and flow."""
    return rates.rate_by_trial_time(Study.open(spark, study_dir).trial_waits())


def bootstrap_attempt_rate(
    spark: SparkSession, study_dir: str, *, seed: int = 0
) -> DataFrame:
    """Estimate attempt rates and their uncertainty with a cluster bootstrap that resamples fish."""
    return rates.bootstrap_rate(Study.open(spark, study_dir).trial_waits(), seed=seed)


def first_attempt_survival(spark: SparkSession, study_dir: str) -> DataFrame:
    """Compute Kaplan-Meier curves of the time to first attempt, by species and flow."""
    return survival.kaplan_meier(
        survival.first_waits(Study.open(spark, study_dir).trial_waits())
    )


def flow_logrank_test(spark: SparkSession, study_dir: str) -> DataFrame:
    """Run a log-rank test per species for the effect of flow on the time to first attempt."""
    study = Study.open(spark, study_dir)
    return survival.logrank_test(
        survival.first_waits(study.trial_waits()), study.config.trial_flows[-1]
    )


def cumulative_attempt_hazard(spark: SparkSession, study_dir: str) -> DataFrame:
    """Compute Nelson-Aalen curves of recurrent attempts over a trial, by species and flow."""
    return survival.nelson_aalen(Study.open(spark, study_dir).trial_waits())


def passage_curve(spark: SparkSession, study_dir: str) -> DataFrame:
    """Compute the proportion of best attempts that reach each antenna, per treatment."""
    study = Study.open(spark, study_dir)
    return ascent.passage_curve(study.trial_ascents(), study.sheet("antennas"))


def ascent_by_body_size(spark: SparkSession, study_dir: str) -> DataFrame:
    """Summarise ascent distance and body condition by fork length class."""
    return ascent.by_body_size(Study.open(spark, study_dir).trial_ascents())


def ascent_by_attempt_number(spark: SparkSession, study_dir: str) -> DataFrame:
    """Summarise ascent height and rest time by attempt number within a trial, to show fatigue or learning."""
    study = Study.open(spark, study_dir)
    return ascent.by_attempt_number(
        study.in_trials(with_previous_attempt(study.attempts()))
    )


def ascent_repeatability(spark: SparkSession, study_dir: str) -> DataFrame:
    """Estimate the within-fish repeatability of ascents across trials as an intraclass correlation."""
    return ascent.repeatability(Study.open(spark, study_dir).trial_ascents())


def configuration_contrasts(spark: SparkSession, study_dir: str) -> DataFrame:
    """Compute within-fish differences in ascent distance between baffle configurations."""
    return ascent.configuration_contrasts(Study.open(spark, study_dir).trial_ascents())


def detection_corrected_passage(spark: SparkSession, study_dir: str) -> DataFrame:
    """Estimate the passage probability of each flume section, corrected for missed detections."""
    study = Study.open(spark, study_dir)
    by_antenna = study.spread_to_antennas(study.kept_slots(MAX_ASCENT))
    trials = study.in_trials(study.calendar(MAX_ASCENT.calendar))
    return antennas.estimate_cjs_passage(by_antenna, trials, study.sheet("antennas"))
