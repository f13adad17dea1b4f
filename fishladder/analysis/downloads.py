"""Data quality checks for readers and the ingestion of their downloads."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fishladder.functions.clock import (
    SECOND_US,
    epoch_micros,
    micros_between,
    seconds_between,
    to_micros,
)
from fishladder.functions.log_format import extract_reader
from fishladder.functions.numbers import floor_to
from fishladder.operators.blocks import earlier, with_neighbours
from fishladder.operators.calendar import day_key, explode_period_days
from fishladder.scratch import checkpoint


def garbled_bursts(parsed_lines: DataFrame) -> DataFrame:
    """Group consecutive garbled lines into bursts, with the timestamps of the nearest reads before and after."""
    is_garbled = F.col("kind") == "garbled"
    read_ts = F.when(F.col("kind") == "read", F.col("ts"))
    lines_with_neighbours = with_neighbours(
        parsed_lines,
        "source_file",
        "line_no",
        before={
            "ts_before": read_ts,
            "last_sound_line": F.when(~is_garbled, F.col("line_no")),
        },
        after={"ts_after": read_ts},
    )
    return (
        lines_with_neighbours.where(is_garbled)
        .groupBy("source_file", "last_sound_line")
        .agg(
            F.min("line_no").alias("first_line_no"),
            F.max("line_no").alias("last_line_no"),
            F.count("*").alias("n_lines"),
            F.min("ts_before").alias("ts_before"),
            F.min("ts_after").alias("ts_after"),
        )
        .drop("last_sound_line")
    )


def reader_outages(
    manifest: DataFrame, trials: DataFrame, min_minutes: float
) -> DataFrame:
    """Find gaps between usable downloads per reader and day, and their overlap with ``trials`` in seconds."""
    # Usable downloads that start within the minimum duration of each other must overlap.
    # Merging them first leaves at most 288 intervals per reader and day at the usual five-minute minimum.
    intervals = (
        manifest.where(F.col("status") == "usable")
        .groupBy(
            extract_reader("source_file").alias("reader"),
            F.col("start_ts").cast("date").alias("log_date"),
            floor_to(epoch_micros("start_ts"), max(to_micros(60 * min_minutes), 1)),
        )
        .agg(F.min("start_ts").alias("on_ts"), F.max("end_ts").alias("end_ts"))
    )
    covered_until = F.max("end_ts").over(
        earlier(Window.partitionBy("reader", "log_date").orderBy("on_ts"))
    )
    off, on = F.col("off_ts"), F.col("on_ts")
    overlaps = (
        (day_key("log_date") == F.col("period_day"))
        & (F.col("trial_start") < on)
        & (off < F.col("trial_stop"))
    )
    overlap_us = micros_between(
        F.greatest("trial_start", off), F.least("trial_stop", on)
    )
    return (
        intervals.withColumn("off_ts", covered_until)
        .where(off < on)
        .join(explode_period_days(trials), overlaps, "left")
        .groupBy("reader", "log_date", "off_ts", "on_ts")
        .agg(
            seconds_between(off, on).alias("outage_s"),
            (F.sum(F.when(overlaps, overlap_us).otherwise(0)) / SECOND_US).alias(
                "trial_s"
            ),
        )
    )


def duplicate_downloads(detections: DataFrame) -> DataFrame:
    """Find downloads with the same reads as a previously loaded download, ignoring row order.

    Each download is fingerprinted by its row count and two sums of independent 64-bit row hashes. The sums
    are order-independent and combine map-side, so reads are neither shuffled nor compared pairwise.
    """
    fields = [F.col(name) for name in ("tag", "antenna", "ts")]
    # Spark's hash skips nulls, so also hash a null indicator for each field.
    hash_inputs = [*fields, *(field.isNull() for field in fields)]
    hash_sums = (
        F.sum(F.xxhash64(F.lit(seed), *hash_inputs).cast("decimal(19, 0)"))
        for seed in range(2)
    )
    fingerprints = checkpoint(
        detections.groupBy("source_file").agg(
            F.count("*").alias("n_rows"),
            F.array(*hash_sums).alias("content"),
            F.min("seq").alias("first_seq"),
        )
    )
    originals = fingerprints.groupBy("n_rows", "content").agg(
        F.min_by("source_file", "first_seq").alias("original_file")
    )
    return (
        fingerprints.join(originals, ["n_rows", "content"])
        .where(F.col("source_file") != F.col("original_file"))
        .select("source_file", "original_file", "n_rows")
    )


def backward_clock_steps(detections: DataFrame) -> DataFrame:
    """Find rows whose timestamp is earlier than the previous non-null timestamp in the same download."""
    ts = F.col("ts")
    rows_with_neighbours = with_neighbours(
        detections.where(ts.isNotNull()),
        "source_file",
        "seq",
        before={"previous_ts": ts},
        after={"next_ts": ts},
    )
    return rows_with_neighbours.where(ts < F.col("previous_ts")).select(
        "seq",
        "source_file",
        "tag",
        "ts",
        "previous_ts",
        seconds_between(ts, "previous_ts").alias("back_s"),
        F.col("next_ts").isNull().alias("is_last"),
    )
