"""Attempts per hour at risk, computed from valid wait intervals within trials."""

from __future__ import annotations

import math
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fishladder.functions.clock import MINUTE_US
from fishladder.functions.numbers import int_div


def exposure(waits: DataFrame, *group_cols: str) -> DataFrame:
    """Aggregate ``n_intervals``, ``n_attempts`` and ``hours_at_risk`` by tag and ``group_cols``."""
    return waits.groupBy("tag", *group_cols).agg(
        F.count("*").alias("n_intervals"),
        F.sum("event").alias("n_attempts"),
        (F.sum("gap_stop_min") / 60).alias("hours_at_risk"),
    )


def rate_by_treatment(waits: DataFrame) -> DataFrame:
    """Compute rates over a cube of species, flow and configuration; ``all`` marks a subtotal."""
    treatment_cols = ["species", "flow", "configuration"]
    return (
        exposure(waits, *treatment_cols)
        .withColumn(
            "configuration",
            F.coalesce(F.col("configuration").cast("string"), F.lit("unknown")),
        )
        .cube(*treatment_cols)
        .agg(
            F.count_distinct("tag").alias("n_fish"),
            *(
                F.sum(name).alias(name)
                for name in ("n_intervals", "n_attempts", "hours_at_risk")
            ),
        )
        .fillna("all", treatment_cols)
        .withColumn("attempts_per_hour", F.col("n_attempts") / F.col("hours_at_risk"))
    )


def rate_by_trial_time(waits: DataFrame, bin_minutes: int = 10) -> DataFrame:
    """Compute rates per species, flow and bin of elapsed trial time. Bins are start-exclusive and end-inclusive."""
    width = bin_minutes * MINUTE_US
    last_bin = int_div(F.col("stop_us") - 1, width)
    bin_start = F.col("bin") * width
    at_risk_us = F.least("stop_us", bin_start + width) - F.greatest(
        "start_us", bin_start
    )
    return (
        waits.withColumn(
            "bin", F.explode(F.sequence(int_div("start_us", width), last_bin))
        )
        .groupBy("species", "flow", (F.col("bin") * bin_minutes).alias("bin_start_min"))
        .agg(
            F.sum(at_risk_us / MINUTE_US).alias("minutes_at_risk"),
            F.count_if((F.col("event") == 1) & (F.col("bin") == last_bin)).alias(
                "n_attempts"
            ),
        )
        .withColumn(
            "attempts_per_hour", 60 * F.col("n_attempts") / F.col("minutes_at_risk")
        )
    )


def bootstrap_rate(waits: DataFrame, resamples: int = 500, seed: int = 0) -> DataFrame:
    """Estimate rates per species and flow, with a standard error and a 95% confidence interval.

    Uses a Poisson bootstrap: each fish gets a Poisson weight in each resample, so tasks need no
    coordination and resamples are aggregated map-side. Resample 0 is the observed data.
    """
    is_observed = F.col("resample") == 0
    weight = F.col("copies")
    rates = (
        exposure(waits, "species", "flow")
        .withColumn("resample", F.explode(F.sequence(F.lit(0), F.lit(resamples))))
        .withColumn(
            "draw", F.xxhash64(F.lit(seed), "tag", "flow", "resample") / 2.0**64 + 0.5
        )
        .withColumn(
            "copies",
            F.when(is_observed, 1).otherwise(_uniform_to_poisson(F.col("draw"))),
        )
        .groupBy("species", "flow", "resample")
        .agg(
            F.sum(weight).alias("n_fish"),
            F.try_divide(
                F.sum(weight * F.col("n_attempts")),
                F.sum(weight * F.col("hours_at_risk")),
            ).alias("rate"),
        )
    )
    resampled_rate = F.when(~is_observed, F.col("rate"))
    return rates.groupBy("species", "flow").agg(
        F.min_by("n_fish", "resample").alias("n_fish"),
        F.min_by("rate", "resample").alias("attempts_per_hour"),
        F.stddev(resampled_rate).alias("std_error"),
        F.percentile(resampled_rate, 0.025).alias("ci_low"),
        F.percentile(resampled_rate, 0.975).alias("ci_high"),
    )


def _uniform_to_poisson(uniform: Column, max_count: int = 16) -> Column:
    """Convert a uniform draw to a Poisson count with mean 1."""
    cdf = accumulate(math.exp(-1) / math.factorial(count) for count in range(max_count))
    return sum((uniform >= threshold).cast("int") for threshold in cdf)
