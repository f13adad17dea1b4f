"""Reports on how the exception rules and the choice of calendar affect the data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fishladder.operators.blocks import earlier, full_frame
from fishladder.operators.calendar import assign_periods
from fishladder.operators.reads import is_complete, with_membership_flag
from fishladder.scratch import checkpoint


def holding_episodes(presences: DataFrame) -> DataFrame:
    """Return each long gap merged into a presence and whether the fish then exceeded its previous max antenna."""
    window = Window.partitionBy("tag", "presence").orderBy("slot")
    went_further = F.max("max_antenna").over(full_frame(window)) > F.max(
        "max_antenna"
    ).over(earlier(window))
    return (
        presences.withColumn("went_further", went_further)
        .where("stitched")
        .select(
            F.col("first_seq").alias("seq"),
            "tag",
            "presence",
            "trial",
            F.col("previous_ts").alias("hidden_from"),
            F.col("ts").alias("hidden_until"),
            F.col("gap_s").alias("hidden_s"),
            F.col("previous_antenna").alias("antenna_before"),
            F.col("antenna").alias("antenna_after"),
            "went_further",
        )
    )


def read_attrition(
    detections: DataFrame,
    excluded_tags: DataFrame,
    rule_outcomes: DataFrame,
    modes: Sequence[str],
) -> DataFrame:
    """Count rows and distinct tags per mode and outcome, including rows dropped before any rule is applied."""
    per_tag = detections.groupBy("tag", is_complete().alias("complete")).agg(
        F.count("*").alias("n_reads")
    )
    drop_reason = F.when(~F.col("complete"), "incomplete").when(
        F.col("excluded"), "excluded_tag"
    )
    dropped_before_rules = (
        with_membership_flag(per_tag, excluded_tags.select("tag"), "excluded")
        .select(
            F.explode(F.lit(list(modes))).alias("mode"),
            drop_reason.alias("fate"),
            "tag",
            "n_reads",
        )
        .where(F.col("fate").isNotNull())
    )
    return (
        dropped_before_rules.unionByName(
            rule_outcomes.select(*dropped_before_rules.columns)
        )
        .groupBy("mode", "fate")
        .agg(F.sum("n_reads").alias("n_rows"), F.count_distinct("tag").alias("n_tags"))
    )


def calendar_holes(slots: DataFrame, calendar: DataFrame) -> DataFrame:
    """Count reads and tags in the gaps between consecutive accepted periods, omitting gaps with no reads.

    A gap with many reads usually indicates a trial whose row was rejected or never entered.
    """
    window = Window.orderBy("trial_start")
    gaps = calendar.select(
        F.col("trial").alias("after_trial"),
        F.lead("trial").over(window).alias("before_trial"),
        F.col("trial_stop").alias("hole_start"),
        F.lead("trial_start").over(window).alias("hole_stop"),
    ).where(F.col("hole_start") < F.col("hole_stop"))
    gap_periods = gaps.withColumns(
        {"trial_start": F.col("hole_start"), "trial_stop": F.col("hole_stop")}
    )
    return (
        assign_periods(slots, gap_periods, at="first_ts", how="inner")
        .groupBy(*gaps.columns)
        .agg(F.sum("n_reads").alias("n_reads"), F.count_distinct("tag").alias("n_tags"))
    )


def compare_calendars(
    full_attempts: DataFrame, two_hour_attempts: DataFrame
) -> DataFrame:
    """Compare attempt count and max antenna per fish and trial between the full and two-hour calendars."""

    def aggregate_by_trial(attempts: DataFrame, prefix: str) -> DataFrame:
        return attempts.groupBy("tag", "trial").agg(
            F.count("*").alias(f"{prefix}_attempts"),
            F.max("max_antenna").alias(f"{prefix}_max_antenna"),
        )

    count_cols = ["full_attempts", "two_hour_attempts"]
    return (
        aggregate_by_trial(full_attempts, "full")
        .join(
            aggregate_by_trial(two_hour_attempts, "two_hour"), ["tag", "trial"], "full"
        )
        .fillna(0, count_cols)
        .select("tag", "trial", *count_cols, "full_max_antenna", "two_hour_max_antenna")
        .withColumn(
            "antennas_lost", F.col("full_max_antenna") - F.col("two_hour_max_antenna")
        )
    )


def stratified_sample(
    attempts: DataFrame, per_stratum: int = 20, seed: int = 0
) -> DataFrame:
    """Draw a simple random sample of attempts per category and configuration, with sampling weights.

    Attempts are ranked by a seeded hash of their key, so the sample does not depend on row order. Each task
    emits only its ``per_stratum`` lowest hashes per stratum, so a large stratum is never shuffled in full.
    """
    columns = (
        "tag",
        "presence",
        "category",
        "configuration",
        "trial",
        "attempt_start",
        "attempt_stop",
    )
    population = checkpoint(
        attempts.select(
            *columns, F.struct("category", "configuration").alias("stratum")
        )
    )
    stratum_sizes = population.groupBy("stratum").agg(
        F.count("*").alias("stratum_size")
    )
    window = Window.partitionBy("stratum").orderBy(
        F.xxhash64(F.lit(seed), "tag", "presence"), "tag", "presence"
    )
    weight = F.col("stratum_size") / F.least("stratum_size", F.lit(per_stratum))
    return (
        population.withColumn("place", F.row_number().over(window))
        .where(F.col("place") <= per_stratum)
        .join(stratum_sizes, "stratum")
        .select(*columns, "stratum_size", weight.alias("sample_weight"))
    )
