"""Roster reconciliation and participation summaries, per trial and per fish."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fishladder.functions.clock import SECOND_US, micros_between
from fishladder.operators.blocks import earlier, median_micros
from fishladder.operators.reads import with_membership_flag
from fishladder.scratch import checkpoint


def match_roster(attempts: DataFrame, roster: DataFrame) -> DataFrame:
    """Full outer join attempt counts to the roster on tag and trial; ``side`` says where each key was found."""
    attempt_stats = attempts.groupBy("tag", "trial").agg(
        F.count("*").alias("n_attempts"), F.max("max_antenna").alias("best_antenna")
    )
    side = (
        F.when(F.col("n_attempts").isNull(), "roster_only")
        .when(F.col("listed").isNull(), "attempts_only")
        .otherwise("both")
    )
    return (
        attempt_stats.join(
            roster.withColumn("listed", F.lit(True)), ["tag", "trial"], "full"
        )
        .select("tag", "trial", side.alias("side"), "n_attempts", "best_antenna")
        .fillna(0, ["n_attempts"])
    )


def reconcile_roster(
    attempts: DataFrame, roster: DataFrame, calendar: DataFrame, subjects: DataFrame
) -> DataFrame:
    """Extend :func:`match_roster` with flags for whether the trial is in the calendar and the fish is registered."""
    known_trials = calendar.select("trial", F.lit(True).alias("known_trial"), "flow")
    matched = (
        match_roster(attempts, roster)
        .join(known_trials, "trial", "left")
        .fillna(False, ["known_trial"])
        .select("tag", "trial", "side", "n_attempts", "known_trial", "flow")
    )
    return with_membership_flag(matched, subjects.select("tag"), "registered")


def trial_summary(
    trials: DataFrame, attempts: DataFrame, roster: DataFrame
) -> DataFrame:
    """Summarize participation, attempts, best antenna and median duration per trial, including trials without fish."""
    duration_us = micros_between("attempt_start", "attempt_stop").alias("duration_us")
    attempts = checkpoint(attempts.select("tag", "trial", "max_antenna", duration_us))
    side = F.col("side")
    counts = {
        "n_roster": F.count_if(side != "attempts_only"),
        "n_attempts": F.sum("n_attempts"),
        "n_attempters": F.count_if(side != "roster_only"),
        "n_roster_attempters": F.count_if(side == "both"),
    }
    participation = (
        match_roster(attempts, roster)
        .groupBy("trial")
        .agg(
            *(count.alias(name) for name, count in counts.items()),
            F.try_divide(counts["n_roster_attempters"], counts["n_roster"]).alias(
                "participation"
            ),
            F.max("best_antenna").alias("best_antenna"),
        )
    )
    medians = median_micros(attempts, ["trial"], "duration_us").select(
        "trial", (F.col("median_us") / SECOND_US).alias("median_duration_s")
    )
    return (
        trials.select("trial", "flow", "configuration", "temp")
        .join(participation, "trial", "left")
        .join(medians, "trial", "left")
        .fillna(0, list(counts))
    )


def fish_history(
    subjects: DataFrame, attempts: DataFrame, roster: DataFrame
) -> DataFrame:
    """Summarize trials, attempts, best result and rank within species, with one row per registered fish."""
    trial_counts = roster.groupBy("tag").agg(F.count("*").alias("n_trials"))
    attempt_stats = attempts.groupBy("tag").agg(
        F.count("*").alias("n_attempts"),
        (F.sum(micros_between("attempt_start", "attempt_stop")) / SECOND_US).alias(
            "total_duration_s"
        ),
        F.min("attempt_start").alias("first_attempt_ts"),
        F.max("max_antenna").alias("best_antenna"),
        F.max_by("trial", F.struct("max_antenna", -F.col("presence"))).alias(
            "best_trial"
        ),
    )
    fish = checkpoint(
        subjects.select("tag", "species")
        .join(trial_counts, "tag", "left")
        .join(attempt_stats, "tag", "left")
        .fillna(0, ["n_trials", "n_attempts", "total_duration_s"])
    )
    # Derive ranks from per-antenna counts to avoid sorting a whole species in one task.
    rank_key = F.struct("species", "best_antenna").alias("standing")
    n_better = F.sum("count").over(
        earlier(Window.partitionBy("species").orderBy(F.desc("best_antenna")))
    )
    ranks = (
        fish.where(F.col("n_attempts") > 0)
        .groupBy("species", "best_antenna")
        .count()
        .select(rank_key, (F.zeroifnull(n_better) + 1).alias("species_rank"))
    )
    return fish.select("*", rank_key).join(ranks, "standing", "left").drop("standing")
