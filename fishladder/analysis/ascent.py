"""Statistics on ascent distance and the factors that affect it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fishladder.analysis.antennas import antenna_numbers
from fishladder.config import Category
from fishladder.functions.numbers import is_finite

# Scales grams per cubic millimetre to Fulton's condition factor, which is near 1.
CONDITION_SCALE = 100_000


def passage_curve(ascents: DataFrame, antennas: DataFrame) -> DataFrame:
    """Count how many best attempts reached each antenna and how many stopped there, per treatment."""
    treatment_keys = ["species", "flow", "configuration"]
    antenna, count = F.col("antenna"), F.col("count")
    return (
        ascents.where(F.col("configuration").isNotNull())
        .groupBy(*treatment_keys, "max_antenna")
        .count()
        .withColumn("antenna", F.explode(antenna_numbers(antennas)))
        .join(antennas, "antenna")
        .groupBy(*treatment_keys, "antenna", "distance")
        .agg(
            F.sum(count).alias("n_ascents"),
            F.sum(F.when(F.col("max_antenna") >= antenna, count).otherwise(0)).alias(
                "n_reached"
            ),
            F.sum(F.when(F.col("max_antenna") == antenna, count).otherwise(0)).alias(
                "n_stopped"
            ),
        )
        .withColumn("share_reached", F.col("n_reached") / F.col("n_ascents"))
    )


def by_body_size(ascents: DataFrame, bin_width_mm: int = 20) -> DataFrame:
    """Aggregate distance and body condition by species, flow and fork length bin.

    The exact median is safe at scale here: it keeps one counter per distinct distance, i.e. per antenna.
    """
    length = F.col("fork_length")
    return (
        ascents.where(F.col("distance").isNotNull() & is_finite(length) & (length > 0))
        .groupBy(
            "species",
            "flow",
            (F.floor(length / bin_width_mm) * bin_width_mm).alias("length_class"),
        )
        .agg(
            F.count("*").alias("n_ascents"),
            F.count_distinct("tag").alias("n_fish"),
            F.avg("distance").alias("mean_distance"),
            F.median("distance").alias("median_distance"),
            F.avg(F.try_divide(CONDITION_SCALE * F.col("weight"), length**3)).alias(
                "mean_condition"
            ),
        )
    )


def by_attempt_number(attempts_with_previous: DataFrame) -> DataFrame:
    """Aggregate ascent and rest metrics by flow and attempt number within the trial.

    Each input row must include the columns describing the previous attempt.
    """
    max_antenna = F.col("max_antenna")
    previous_max_antenna = F.col("previous_max_antenna")
    return (
        attempts_with_previous.where(F.col("category") == Category.WITHIN_TRIAL)
        .groupBy("flow", "trial_attempt")
        .agg(
            F.count("*").alias("n_attempts"),
            F.avg(max_antenna).alias("mean_max_antenna"),
            F.count_if(max_antenna > previous_max_antenna).alias("n_higher"),
            F.count_if(max_antenna < previous_max_antenna).alias("n_lower"),
            F.avg("rest_s").alias("mean_rest_s"),
        )
    )


def repeatability(ascents: DataFrame) -> DataFrame:
    """Estimate the between-fish share of variance in distance (intraclass correlation) with a one-way ANOVA.

    Only includes fish with at least two ascents, and groups with at least two such fish.
    """
    n, mean = F.col("n"), F.col("mean")
    fish_stats = (
        ascents.where(F.col("distance").isNotNull())
        .groupBy("species", "flow", "tag")
        .agg(
            F.count("*").alias("n"),
            F.avg("distance").alias("mean"),
            F.var_pop("distance").alias("variance"),
            F.min("distance").alias("least"),
            F.max("distance").alias("most"),
        )
        .where(n >= 2)
    )
    n_fish, n_ascents = F.count("*"), F.sum(n)
    has_variance = F.min("least") < F.max("most")
    ss_between = F.greatest(
        F.sum(n * mean**2) - F.sum(n * mean) ** 2 / n_ascents, F.lit(0.0)
    )
    ms_between = F.try_divide(
        F.when(has_variance, ss_between).otherwise(0.0), n_fish - 1
    )
    ms_within = F.when(has_variance, F.sum(n * F.col("variance"))).otherwise(0.0) / (
        n_ascents - n_fish
    )
    effective_n = F.try_divide(n_ascents - F.sum(n * n) / n_ascents, n_fish - 1)
    return (
        fish_stats.groupBy("species", "flow")
        .agg(
            n_fish.alias("n_fish"),
            n_ascents.alias("n_ascents"),
            ms_between.alias("ms_between"),
            ms_within.alias("ms_within"),
            F.try_divide(
                ms_between - ms_within, ms_between + (effective_n - 1) * ms_within
            ).alias("repeatability"),
        )
        .where(F.col("n_fish") >= 2)
    )


def configuration_contrasts(ascents: DataFrame) -> DataFrame:
    """Compare each pair of baffle configurations on fish that swam both at the same flow, weighting fish equally."""
    fish_keys = ["species", "flow", "tag"]
    scores = (
        ascents.where(F.isnotnull("configuration") & is_finite("distance"))
        .groupBy(*fish_keys, "configuration")
        .agg(F.avg("distance").alias("score"))
        .groupBy(*fish_keys)
        .agg(F.collect_list(F.struct("configuration", "score")).alias("scores"))
    )
    difference = F.col("score_b") - F.col("score_a")
    return (
        scores.select("*", F.inline("scores").alias("configuration_a", "score_a"))
        .select("*", F.inline("scores").alias("configuration_b", "score_b"))
        .where(F.col("configuration_a") < F.col("configuration_b"))
        .groupBy("species", "flow", "configuration_a", "configuration_b")
        .agg(
            F.count("*").alias("n_fish"),
            F.avg("score_a").alias("mean_distance_a"),
            F.avg("score_b").alias("mean_distance_b"),
            (F.stddev_samp(difference) / F.sqrt(F.count("*"))).alias("std_error"),
        )
    )
