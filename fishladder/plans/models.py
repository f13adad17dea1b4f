"""Queries that fit a statistical model to the whole study."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fishladder.analysis.rates import exposure
from fishladder.models import (
    ascent,
    cox,
    frailty,
    gap_mixture,
    hidden_walk,
    markov,
    motivation,
    shapes,
)
from fishladder.models.design import common_terms
from fishladder.operators.tracks import build_route_legs
from fishladder.parallel import run_concurrently
from fishladder.scratch import Workspace, collect_bounded, new_scratch_path, spool
from fishladder.sources.study_folder import MAX_SMALL_SHEET_ROWS
from fishladder.sources.tables import write_result
from fishladder.study import Study


def cox_trial_time_model(spark: SparkSession, study_dir: str) -> DataFrame:
    """Fit a Cox model of the attempt rate, with time measured from the start of the trial."""
    study = Study.open(spark, study_dir)
    return cox.cox_model(study.trial_waits(), cox.attempt_terms(study.config))


def cox_gap_time_model(spark: SparkSession, study_dir: str) -> DataFrame:
    """Fit a Cox model of the attempt rate on the gap-time scale, which resets after each attempt."""
    study = Study.open(spark, study_dir)
    return cox.cox_model(
        cox.to_gap_time(study.trial_waits()), cox.attempt_terms(study.config)
    )


def cox_robust_errors(spark: SparkSession, study_dir: str) -> DataFrame:
    """Fit both Cox models with robust standard errors clustered by fish."""
    return _analyze_both_time_scales(cox.robust_errors, Study.open(spark, study_dir))


def cox_proportionality_test(spark: SparkSession, study_dir: str) -> DataFrame:
    """Test the proportional hazards assumption for both Cox models."""
    return _analyze_both_time_scales(
        cox.proportionality_test, Study.open(spark, study_dir)
    )


def cox_mixed_effects_model(spark: SparkSession, study_dir: str) -> DataFrame:
    """Fit a Cox model of the attempt rate with random effects for fish and trial."""
    study = Study.open(spark, study_dir)
    return frailty.mixed_effects_model(
        study.trial_waits(), cox.attempt_terms(study.config)
    )


def fish_motivation(spark: SparkSession, study_dir: str) -> DataFrame:
    """Estimate each fish's attempt rate relative to its species, adjusting for limited exposure."""
    return motivation.fish_motivation(
        exposure(Study.open(spark, study_dir).trial_waits(), "species")
    )


def ascent_weibull_model(spark: SparkSession, study_dir: str) -> DataFrame:
    """Fit a Weibull model of ascent distance, right-censored at the top of the flume."""
    study = Study.open(spark, study_dir)
    top_antenna = study.sheet("antennas").agg(F.max("antenna")).first()[0]
    return ascent.fit_weibull_model(
        study.trial_ascents(), common_terms(study.config), top_antenna
    )


def passage_prediction(
    spark: SparkSession,
    study_dir: str,
    *,
    goal_antenna: int = 6,
    output_dir: str | None = None,
) -> DataFrame:
    """Fit and save a model of whether a fish reaches ``goal_antenna``, then score all ascents with the saved model."""
    study = Study.open(spark, study_dir)
    terms = ascent.passage_terms(study.config)
    examples = ascent.build_passage_examples(study.trial_ascents(), terms, goal_antenna)
    model = ascent.fit_passage_model(examples, list(terms))
    saved_model = write_result(
        model.coalesce(1), output_dir or new_scratch_path(spark, "passage-model")
    )
    return ascent.predict_passage(examples, saved_model, list(terms))


def gap_mixture_threshold(spark: SparkSession, study_dir: str) -> DataFrame:
    """Estimate the gap threshold by fitting a mixture model to the gaps between reads."""
    return gap_mixture.gap_mixture(Study.open(spark, study_dir).steps())


def attempt_shape_clusters(
    spark: SparkSession, study_dir: str, *, seed: int = 0, output_dir: str | None = None
) -> DataFrame:
    """Cluster attempts into four behaviour types, and save the centroids and scaling parameters."""
    clustering = shapes.cluster_attempts(
        Study.open(spark, study_dir).attempts(), seed=seed
    )
    write_result(
        clustering.centres.coalesce(1),
        output_dir or new_scratch_path(spark, "attempt-shapes"),
    )
    return clustering.attempts


def passage_chances(
    spark: SparkSession, study_dir: str, *, local_states: int = markov.MAX_LOCAL_STATES
) -> DataFrame:
    """Estimate the probability of reaching the top from each antenna, by direction of arrival."""
    study = Study.open(spark, study_dir)
    return markov.passage_probabilities(
        study.visits(), study.config.top_antenna, local_states
    )


def likely_peaks(
    spark: SparkSession,
    study_dir: str,
    *,
    keep: float = hidden_walk.KEEP_HEADING_PROBABILITY,
) -> DataFrame:
    """Estimate each run's true peak, accounting for missed detections and antenna outages."""
    study = Study.open(spark, study_dir)
    antennas = [
        row.antenna
        for row in collect_bounded(
            study.sheet("antennas"), MAX_SMALL_SHEET_ROWS, "antennas"
        )
    ]
    with Workspace(spark, "walks") as work:
        legs = build_route_legs(study.steps(), study.config.gap_s, work)
        return spool(hidden_walk.estimate_peaks(legs, antennas, work, keep), "peaks")


def _analyze_both_time_scales(
    analysis_fn: Callable[[DataFrame, dict], DataFrame], study: Study
) -> DataFrame:
    terms = cox.attempt_terms(study.config)
    with Workspace(study.spark, "waits") as work:
        waits = work.spool(study.trial_waits())
        time_scales = {"trial_time": waits, "gap_time": cox.to_gap_time(waits)}
        results = run_concurrently(
            study.spark,
            *(partial(analysis_fn, df, terms) for df in time_scales.values()),
        )
    labelled = (
        result.select(F.lit(name).alias("model"), "*")
        for name, result in zip(time_scales, results, strict=True)
    )
    return reduce(DataFrame.union, labelled)
