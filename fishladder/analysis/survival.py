"""Non-parametric survival curves and tests for the time to an attempt.

Observations are pre-aggregated per distinct time, and risk sets are running totals over those
counts, so no group of fish is ever sorted in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fishladder.functions.clock import MINUTE_US
from fishladder.functions.numbers import int_div
from fishladder.operators.blocks import running_frame, with_running_totals
from fishladder.scratch import checkpoint


def first_waits(waits: DataFrame) -> DataFrame:
    """Return each fish's waiting time from the start of a trial, as ``time_us`` and ``event``."""
    from_start = (F.col("trial_interval") == 1) & (F.col("start_us") == 0)
    return waits.where(from_start).select(
        "species", "flow", F.col("stop_us").alias("time_us"), "event"
    )


def kaplan_meier(observations: DataFrame) -> DataFrame:
    """Estimate the fraction of fish yet to make an attempt at each event time, per species and flow."""
    group_keys = ["species", "flow"]
    counts_by_time = checkpoint(
        observations.groupBy(*group_keys, "time_us").agg(
            F.count("*").alias("n_ended"), F.sum("event").alias("n_events")
        )
    )
    at_risk = with_running_totals(
        counts_by_time, group_keys, -F.col("time_us"), {"n_at_risk": F.col("n_ended")}
    )
    hazard = F.col("n_events") / F.col("n_at_risk")
    curve = with_running_totals(
        at_risk.where(F.col("n_events") > 0),
        group_keys,
        "time_us",
        {"log_s": F.log1p(-hazard)},
    )
    survival = F.when(hazard < 1, F.exp("log_s")).otherwise(0.0)
    return curve.select(
        *group_keys, "time_us", "n_at_risk", "n_events", survival.alias("survival")
    )


def logrank_test(observations: DataFrame, tested_flow: str) -> DataFrame:
    """Run a log-rank test per species, comparing time to first attempt at ``tested_flow`` with other flows."""
    is_tested = F.col("flow") == tested_flow
    counts_by_time = checkpoint(
        observations.groupBy("species", "time_us").agg(
            F.count("*").alias("n_ended"),
            F.count_if(is_tested).alias("n_ended_tested"),
            F.sum("event").alias("n_events"),
            F.count_if(is_tested & (F.col("event") == 1)).alias("n_events_tested"),
        )
    )
    risk_sets = {
        "n_at_risk": F.col("n_ended"),
        "n_at_risk_tested": F.col("n_ended_tested"),
    }
    n, events = F.col("n_at_risk"), F.col("n_events")
    share = F.col("n_at_risk_tested") / n
    variance = F.when(
        n > 1, events * share * (1 - share) * (n - events) / (n - 1)
    ).otherwise(0.0)
    return (
        with_running_totals(counts_by_time, ["species"], -F.col("time_us"), risk_sets)
        .groupBy("species")
        .agg(
            F.sum("n_ended").alias("n_observations"),
            F.sum("n_events_tested").alias("observed"),
            F.sum(events * share).alias("expected"),
            F.sum(variance).alias("score_variance"),
        )
        .withColumn(
            "chi_square",
            F.try_divide(
                (F.col("observed") - F.col("expected")) ** 2, "score_variance"
            ),
        )
    )


def nelson_aalen(waits: DataFrame) -> DataFrame:
    """Estimate the cumulative hazard of repeated attempts by trial minute, per species and flow."""
    group_keys = ["species", "flow"]
    endpoints = F.array(
        F.struct(
            F.col("start_us").alias("time_us"),
            F.lit(1).alias("joining"),
            F.lit(0).alias("event"),
        ),
        F.struct(
            F.col("stop_us").alias("time_us"), F.lit(-1).alias("joining"), "event"
        ),
    )
    risk_set_deltas = checkpoint(
        waits.select(*group_keys, F.inline(endpoints))
        .groupBy(*group_keys, "time_us")
        .agg(F.sum("joining").alias("joining"), F.sum("event").alias("n_events"))
    )
    n_at_risk = F.col("n_afterwards") - F.col("joining")
    minute = int_div(F.col("time_us") + (MINUTE_US - 1), MINUTE_US)
    cumulative_window = running_frame(
        Window.partitionBy(*group_keys).orderBy("trial_minute")
    )
    return (
        with_running_totals(
            risk_set_deltas, group_keys, "time_us", {"n_afterwards": F.col("joining")}
        )
        .where(F.col("n_events") > 0)
        .groupBy(*group_keys, minute.alias("trial_minute"))
        .agg(
            F.sum("n_events").alias("n_events"),
            F.sum(F.col("n_events") / n_at_risk).alias("hazard"),
        )
        .withColumn("cumulative_hazard", F.sum("hazard").over(cumulative_window))
        .drop("hazard")
    )
