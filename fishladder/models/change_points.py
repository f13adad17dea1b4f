"""Change-point detection on the intraday attempt rate, used to propose period boundaries.

Spark counts run starts per minute, which gives at most 1,440 values per day regardless of the size of the study.
Each day is then split into segments of constant Poisson rate by optimal partitioning (Jackson et al., 2005),
which maximises the likelihood of the counts with a penalty per segment. Days are processed in parallel.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fishladder.functions.clock import MINUTE_US, epoch_micros, from_epoch_micros
from fishladder.functions.numbers import floor_to
from fishladder.operators.calendar import day_key, explode_period_days
from fishladder.operators.skew import task_count

# Total costs within this tolerance of the minimum are treated as ties.
TIE = 1e-7


def detect_change_points(runs: DataFrame, calendar: DataFrame) -> DataFrame:
    """Segment each day between its first and last ``run_start``, and report ``n_runs`` per segment.

    A segment of m minutes with n of the day's N runs costs ln(1 + N) - n ln(n / m). Ties are broken by the longest
    last segment, then the longest preceding one. A segment's start is ``proposed`` as a boundary if it is not the
    day's first and falls in a gap in the ``calendar``. The calendar does not affect the segmentation itself.
    """
    minute = floor_to(epoch_micros("run_start"), MINUTE_US).alias("minute_us")
    counts = runs.groupBy(
        F.col("run_start").cast("date").alias("run_date"), minute
    ).count()
    counts_by_day = counts.repartition(
        task_count(runs.sparkSession), "run_date"
    ).groupBy("run_date")
    segments = counts_by_day.applyInArrow(
        _segment_day, "start_us long, stop_us long, n_runs long, is_first boolean"
    ).select(
        from_epoch_micros("start_us").cast("date").alias("run_date"),
        from_epoch_micros("start_us").alias("segment_start"),
        from_epoch_micros("stop_us").alias("segment_stop"),
        "n_runs",
        "is_first",
    )
    starts_in_period = F.col("segment_start").between(
        F.col("trial_start"), F.col("trial_stop")
    )
    return (
        segments.join(
            explode_period_days(calendar),
            (day_key("run_date") == F.col("period_day")) & starts_in_period,
            "left",
        )
        .groupBy(*segments.columns)
        .agg((~F.col("is_first") & (F.count("trial_start") == 0)).alias("proposed"))
        .drop("is_first")
    )


def find_optimal_boundaries(counts: np.ndarray) -> list[int]:
    """Return the starting minute offset of each segment in one day, followed by ``len(counts)``."""
    prefix_sums = np.concatenate([[0], np.cumsum(counts)])
    penalty = np.log1p(prefix_sums[-1])
    min_costs = np.zeros(len(prefix_sums))

    def compute_costs(stop: int) -> np.ndarray:
        """Return the total cost up to ``stop`` for each candidate start of the last segment."""
        n_runs = prefix_sums[stop] - prefix_sums[:stop]
        minutes = np.arange(stop, 0, -1)
        return (
            min_costs[:stop]
            + penalty
            - n_runs * np.log(np.maximum(n_runs, 1) / minutes)
        )

    for stop in range(1, len(prefix_sums)):
        min_costs[stop] = compute_costs(stop).min()

    boundaries, tolerance = [len(counts)], TIE
    while boundaries[-1]:
        excess_costs = compute_costs(boundaries[-1]) - min_costs[boundaries[-1]]
        boundaries.append(int(np.argmax(excess_costs <= tolerance)))
        tolerance -= excess_costs[boundaries[-1]]
    return boundaries[::-1]


def _segment_day(of_day: pa.Table) -> pa.Table:
    minutes = of_day["minute_us"].to_numpy() // MINUTE_US
    counts = np.zeros(np.ptp(minutes) + 1, np.int64)
    counts[minutes - minutes.min()] = of_day["count"].to_numpy()
    boundaries = np.array(find_optimal_boundaries(counts))
    times = (minutes.min() + boundaries) * MINUTE_US
    n_runs = np.add.reduceat(counts, boundaries[:-1])
    return pa.table(
        {
            "start_us": times[:-1],
            "stop_us": times[1:],
            "n_runs": n_runs,
            "is_first": boundaries[:-1] == 0,
        }
    )
