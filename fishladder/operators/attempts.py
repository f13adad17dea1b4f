"""Aggregate sessions into attempts with their timing, highest antenna and sequence numbers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fishladder.functions.clock import seconds_between, to_micros
from fishladder.operators.sessions import number_runs, sessionize
from fishladder.operators.slots import (
    apply_drop_rule,
    at_first_read,
    at_peak,
    summarize_slots_with_drop_rule,
    merge_slots,
    with_slot,
)

_PEAK_COLUMNS = ("flow", "trial_date", "trial_start", "trial_stop", "risk_origin")


def attempt_duration() -> Column:
    """Return the seconds between the first and last read."""
    return seconds_between("first_ts", "last_ts").alias("duration_s")


def time_to_max() -> Column:
    """Return the seconds from reaching the lowest antenna to reaching the highest.

    Negative if the lowest antenna only detected the fish on its way down.
    """
    return seconds_between("low_ts", "peak_ts").alias("time_to_max_s")


def summarize_attempts(filtered_slots: DataFrame) -> DataFrame:
    """Aggregate slots to one row per tag and presence, excluding presences that overlap no trial or buffer.

    An attempt is assigned to the trial in which it began, but its flow and trial timing columns come from the
    period in which it peaked.
    """

    def first_non_null(name: str) -> Column:
        return F.expr(
            f"min_by({name}, slot) FILTER (WHERE {name} IS NOT NULL) AS {name}"
        )

    merged = merge_slots(
        filtered_slots,
        ["tag", "presence"],
        F.max("category").alias("category"),
        first_non_null("trial"),
        first_non_null("configuration"),
        *map(at_peak, _PEAK_COLUMNS),
    )
    return merged.where(F.col("trial").isNotNull()).select(
        "tag",
        "presence",
        "category",
        "trial",
        "configuration",
        F.col("first_ts").alias("attempt_start"),
        F.col("last_ts").alias("attempt_stop"),
        "max_antenna",
        "first_antenna",
        "last_antenna",
        attempt_duration(),
        "peak_ts",
        time_to_max(),
        *_PEAK_COLUMNS,
    )


def number_attempts(attempts: DataFrame) -> DataFrame:
    """Number a fish's attempts from 1 within each trial and within each study day."""

    def row_number_within(column: str) -> Column:
        return (
            F.row_number()
            .over(Window.partitionBy("tag", column).orderBy("presence"))
            .cast("bigint")
        )

    # Apply the trial window last because downstream steps need the same sort order.
    day_numbered = attempts.withColumn("day_attempt", row_number_within("trial_date"))
    return day_numbered.select(
        *attempts.columns,
        row_number_within("trial").alias("trial_attempt"),
        "day_attempt",
    )


def with_previous_attempt(attempts: DataFrame) -> DataFrame:
    """Add ``rest_s`` and ``previous_max_antenna`` from the fish's previous attempt in the trial."""
    trial_window = Window.partitionBy("tag", "trial").orderBy("presence")
    return attempts.withColumns(
        {
            "rest_s": seconds_between(
                F.lag("attempt_stop").over(trial_window), "attempt_start"
            ),
            "previous_max_antenna": F.lag("max_antenna").over(trial_window),
        }
    )


def select_best_attempts(attempts: DataFrame) -> DataFrame:
    """Return the attempt with the highest antenna per fish and trial, taking the earliest on ties."""
    rank_window = Window.partitionBy("tag", "trial").orderBy(
        F.desc("max_antenna"), "presence"
    )
    return (
        attempts.withColumn("place", F.row_number().over(rank_window))
        .where(F.col("place") == 1)
        .drop("place")
    )


def summarize_runs_by_gap(slots: DataFrame, gap_s: float) -> DataFrame:
    """Aggregate slots into attempts using only the gap threshold. ``slots`` must include ``source_file``."""
    numbered = number_runs(slots, to_micros(gap_s))
    return merge_slots(numbered, ["tag", "run"], at_first_read("source_file")).select(
        "tag",
        "run",
        F.col("first_ts").alias("run_start"),
        F.col("last_ts").alias("run_stop"),
        "first_antenna",
        "last_antenna",
        "max_antenna",
        "n_reads",
        attempt_duration(),
        time_to_max(),
        "source_file",
    )


def apply_rules(
    reads: DataFrame, gap_s: float, stitch_when: Column | str, drop_when: Column | str
) -> DataFrame:
    """Build attempts using study-specific stitch and drop rules, without a calendar.

    Args:
        stitch_when: Condition for long gaps that do not split a session; see :func:`sessions.sessionize` for columns.
        drop_when: Condition on a read's own columns. Matching reads are removed after presences have
            been numbered. Both rules treat null as false.
    """
    slots = summarize_slots_with_drop_rule(with_slot(reads, gap_s), drop_when)
    return (
        apply_drop_rule(sessionize(slots, gap_s, stitch_when))
        .groupBy("tag", "presence")
        .agg(
            F.min("first_ts").alias("attempt_start"),
            F.max("last_ts").alias("attempt_stop"),
            F.max("max_antenna").alias("max_antenna"),
            F.sum("n_reads").alias("n_reads"),
            F.count_if("stitched").alias("n_stitched"),
        )
    )
