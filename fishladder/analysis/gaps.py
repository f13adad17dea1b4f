"""Statistics for tuning the gap threshold."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fishladder.functions.clock import DAY_US, SECOND_US, epoch_micros, seconds_between
from fishladder.functions.numbers import floor_to, int_div
from fishladder.operators.blocks import running_frame, full_frame
from fishladder.operators.sessions import merge_runs
from fishladder.operators.skew import estimate_task_count
from fishladder.scratch import Workspace, spool

THRESHOLDS_S = (5, 10, 20, 40, 80, 160, 320, 640)
PERMILLES = (500, 900, 950, 990, 999)
# Accuracy for percentile_approx: the inverse of the relative rank error.
QUANTILE_ACCURACY = 5_000


def threshold_sweep(
    slots: DataFrame, thresholds_s: Sequence[int] = THRESHOLDS_S
) -> DataFrame:
    """Compute run statistics for each gap threshold. Slots must be no wider than the smallest threshold.

    Runs at larger thresholds are unions of runs at the smallest, so only those base runs are
    replicated per threshold, and they remain partitioned by tag and day.
    """
    thresholds = F.explode(F.lit(list(thresholds_s)))
    with Workspace(slots.sparkSession, "sweep") as workspace:
        run_stats = spool(
            _summarize_runs(_runs_per_threshold(slots, thresholds_s, workspace)),
            "shapes",
        )
    all_thresholds = slots.sparkSession.range(1, numPartitions=1).select(
        thresholds.alias("threshold_s")
    )
    return all_thresholds.join(run_stats, "threshold_s", "left").fillna(
        0, ["n_runs", "n_single"]
    )


def _runs_per_threshold(
    slots: DataFrame, thresholds_s: Sequence[int], workspace: Workspace
) -> DataFrame:
    """Sessionize slots into runs per day and threshold, then merge the few runs that may cross midnight."""
    staged_slots = workspace.spool(
        slots.select("tag", "first_ts", "last_ts", "n_reads", "max_antenna")
    )
    first_us = epoch_micros("first_ts")
    last_us = epoch_micros("last_ts")
    day = F.col("day")
    gap_us = F.col("threshold_s").cast("bigint") * SECOND_US
    partition_keys = ["tag", "day"]
    slots_with_day = staged_slots.withColumn("day", floor_to(first_us, DAY_US))
    partitioned = slots_with_day.repartition(
        estimate_task_count(staged_slots, len(thresholds_s)), *partition_keys
    )
    base_runs = merge_runs(partitioned, min(thresholds_s) * SECOND_US, partition_keys)
    replicated_runs = base_runs.withColumn(
        "threshold_s", F.explode(F.lit(list(thresholds_s)))
    )
    daily_runs = workspace.spool(
        merge_runs(replicated_runs, gap_us, [*partition_keys, "threshold_s"])
    )
    # A day's last slot may extend into the next day by less than one gap threshold.
    near_midnight = (first_us - day <= 2 * gap_us) | (day + DAY_US - last_us <= gap_us)
    boundary_runs = merge_runs(
        daily_runs.where(near_midnight), gap_us, ["tag", "threshold_s"]
    )
    return daily_runs.where(~near_midnight).drop("day").unionByName(boundary_runs)


def _summarize_runs(runs: DataFrame) -> DataFrame:
    return runs.groupBy("threshold_s").agg(
        F.count("*").alias("n_runs"),
        F.count_if(F.col("n_reads") == 1).alias("n_single"),
        F.avg(seconds_between("first_ts", "last_ts")).alias("mean_duration_s"),
        F.avg("max_antenna").alias("mean_max_antenna"),
    )


def gap_histogram(steps: DataFrame, entry_antenna: int) -> DataFrame:
    """Count gaps in power-of-two bins, split by whether they end at the entry antenna."""
    seconds = int_div("gap_us", SECOND_US)
    power_of_two = F.pow(2, F.length(F.bin(seconds)) - 1).cast("bigint")
    window = Window.partitionBy("at_entrance").orderBy(F.desc("bin_low_s"))
    share = F.sum("n_gaps").over(running_frame(window)) / F.sum("n_gaps").over(
        full_frame(window)
    )
    return (
        steps.where(F.col("gap_us").isNotNull())
        .groupBy(
            (F.col("antenna") == entry_antenna).alias("at_entrance"),
            F.when(seconds > 0, power_of_two).otherwise(0).alias("bin_low_s"),
        )
        .agg(F.count("*").alias("n_gaps"))
        .withColumn("survivor_share", share)
    )


def gap_quantiles(steps: DataFrame, permilles: Sequence[int] = PERMILLES) -> DataFrame:
    """Compute approximate quantiles of the gaps ending at each antenna, using mergeable sketches."""
    quantiles = F.percentile_approx(
        "gap_us", [permille / 1000 for permille in permilles], QUANTILE_ACCURACY
    )
    return (
        steps.where(F.col("gap_us").isNotNull())
        .groupBy("antenna")
        .agg(
            F.count("*").alias("n_gaps"),
            F.map_from_arrays(F.lit(list(permilles)), quantiles).alias("quantiles"),
        )
        .select("antenna", "n_gaps", F.explode("quantiles").alias("permille", "gap_us"))
        .select(
            "antenna",
            "permille",
            "n_gaps",
            (F.col("gap_us") / SECOND_US).alias("gap_s"),
        )
    )
