"""Channel occupancy and leader-follower analysis."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fishladder.functions.clock import (
    SECOND_US,
    epoch_micros,
    from_epoch_micros,
    micros_between,
    to_micros,
)
from fishladder.functions.log_format import extract_reader
from fishladder.functions.numbers import floor_to
from fishladder.operators.blocks import with_running_totals
from fishladder.operators.graph import symmetrize_edges, connected_components
from fishladder.scratch import checkpoint


def occupancy(runs: DataFrame) -> DataFrame:
    """Compute peak occupancy, occupied time (1+ fish) and crowded time (2+ fish) per reader and day.

    A sweep line over run start and stop events gives the fish count after each timestamp.
    """
    group_keys = ["reader", "run_date"]

    def make_event(ts_col: str, arrivals: int) -> Column:
        time_us = micros_between(F.col("run_date").cast("timestamp_ntz"), ts_col).alias(
            "time_us"
        )
        return F.struct(
            F.col(ts_col).alias("ts"), time_us, F.lit(arrivals).alias("arrivals")
        )

    event_counts = checkpoint(
        runs.withColumns(
            {
                "reader": extract_reader("source_file"),
                "run_date": F.col("run_start").cast("date"),
            }
        )
        .select(
            *group_keys,
            F.inline(F.array(make_event("run_start", 1), make_event("run_stop", 0))),
        )
        .groupBy(*group_keys, "ts", "time_us")
        .agg(
            F.sum("arrivals").alias("arrivals"),
            F.sum(1 - F.col("arrivals")).alias("departures"),
        )
    )
    n_after = F.col("n_after")
    n_during = n_after + F.col("departures")
    n_before = n_during - F.col("arrivals")

    def sum_occupied_seconds(min_fish: int) -> Column:
        # Sum the durations of intervals with at least min_fish by adding end times and subtracting start times.
        sign = (n_before >= min_fish).cast("int") - (n_after >= min_fish).cast("int")
        return F.sum(sign * F.col("time_us")) / SECOND_US

    return (
        with_running_totals(
            event_counts,
            group_keys,
            "time_us",
            {"n_after": F.col("arrivals") - F.col("departures")},
        )
        .groupBy(*group_keys)
        .agg(
            F.sum("arrivals").alias("n_runs"),
            F.max(n_during).alias("peak_fish"),
            F.min_by("ts", F.struct(-n_during, "ts")).alias("peak_ts"),
            sum_occupied_seconds(1).alias("occupied_s"),
            sum_occupied_seconds(2).alias("crowded_s"),
        )
    )


def run_starts(runs: DataFrame) -> DataFrame:
    """Return each run's start location and time, checkpointed for reuse in the joins below."""
    return checkpoint(
        runs.select(
            "tag",
            "source_file",
            "first_antenna",
            epoch_micros("run_start").alias("start_us"),
        )
    )


def following_pairs(
    starts: DataFrame, entry_antenna: int, max_lag_s: float = 5
) -> DataFrame:
    """Count how often one fish entered at most ``max_lag_s`` seconds after another.

    Distinct entry times are range-joined within each download using buckets of that width, then
    joined back to the tags. The cost therefore scales with the number of matching pairs, regardless
    of download size or how many fish share a timestamp.
    """
    max_lag_us = to_micros(max_lag_s)
    entries = starts.where(F.col("first_antenna") == entry_antenna).select(
        "source_file", "start_us", "tag"
    )
    entry_times = (
        entries.drop("tag")
        .distinct()
        .withColumn("cell", floor_to("start_us", max_lag_us))
    )
    lag_us = F.col("start_us") - F.col("leader_us")
    return (
        entry_times.withColumnRenamed("start_us", "leader_us")
        .withColumn("cell", F.explode(F.array("cell", F.col("cell") + max_lag_us)))
        .join(entry_times, ["source_file", "cell"])
        .where(lag_us.between(1, max_lag_us))
        .join(
            entries.toDF("source_file", "leader_us", "leader_tag"),
            ["source_file", "leader_us"],
        )
        .join(
            entries.toDF("source_file", "start_us", "follower_tag"),
            ["source_file", "start_us"],
        )
        .where(F.col("leader_tag") != F.col("follower_tag"))
        .groupBy("leader_tag", "follower_tag")
        .agg(
            F.count("*").alias("n_follows"),
            (F.avg(lag_us) / SECOND_US).alias("mean_lag_s"),
            from_epoch_micros(F.min("start_us")).alias("first_ts"),
        )
    )


def following_groups(starts: DataFrame, pairs: DataFrame) -> DataFrame:
    """Assign each fish to a connected component of the leader-follower graph, labeled by its smallest tag."""
    edges = checkpoint(symmetrize_edges(pairs, "leader_tag", "follower_tag"))
    degrees = edges.groupBy("node").agg(F.count("*").alias("n_partners"))
    members = checkpoint(connected_components(edges).join(degrees, "node"))
    groups = members.groupBy("component").agg(
        F.min("node").alias("group_tag"), F.count("*").alias("group_size")
    )
    tag_groups = members.join(groups, "component").withColumnRenamed("node", "tag")
    return (
        starts.select("tag")
        .distinct()
        .join(tag_groups, "tag", "left")
        .select(
            "tag",
            F.coalesce("group_tag", "tag").alias("group_tag"),
            "group_size",
            "n_partners",
        )
        .fillna({"group_size": 1, "n_partners": 0})
    )
