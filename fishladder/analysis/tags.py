"""Tag diagnostics: unregistered, cloned and high-volume tags, and distinct tag counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fishladder.functions.clock import (
    MINUTE_US,
    SECOND_US,
    epoch_micros,
    from_epoch_micros,
)
from fishladder.functions.log_format import TAG_DIGITS, extract_reader, format_tag
from fishladder.functions.numbers import floor_to
from fishladder.operators.reads import exclude_tags, with_membership_flag
from fishladder.scratch import checkpoint

# 2^14 HyperLogLog registers: at most 16 KB per sketch, with a standard error of 0.8 percent.
SKETCH_LG_SIZE = 14
# Number of counters in the frequent-items sketch; the count error is below 0.04 percent of all rows.
TRACKED_TAGS = 10_000


def unknown_tags(
    reads: DataFrame, excluded_tags: DataFrame, register: DataFrame
) -> DataFrame:
    """Find tags that were read but are not registered, and match them to registered tags that differ by one digit.

    Two distinct tags differ in one digit if and only if they are equal once that digit is masked. Joining on
    masked tags finds all such pairs, and no join key can have more than ten tags on either side.
    """
    tag_stats = reads.groupBy("tag").agg(
        F.count("*").alias("n_reads"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    registered = register.select(F.col("tag").alias("candidate")).distinct()
    unknown = exclude_tags(
        exclude_tags(tag_stats, excluded_tags), registered.toDF("tag")
    )
    # Force a sort-merge join: Spark's size estimate ignores the 14x growth from explode and could trigger a broadcast.
    candidates = registered.withColumn(
        "pattern", F.explode(_single_digit_masks("candidate"))
    ).hint("merge")
    n_candidates = F.count("candidate")
    return (
        unknown.withColumn("pattern", F.explode_outer(_single_digit_masks("tag")))
        .join(candidates, "pattern", "left")
        .groupBy(*unknown.columns)
        .agg(
            n_candidates.alias("n_candidates"),
            F.when(n_candidates == 1, F.max("candidate")).alias("likely_tag"),
        )
    )


def _single_digit_masks(tag_col: str) -> Column:
    patterns = (
        F.overlay(format_tag(tag_col), F.lit("_"), position)
        for position in range(1, TAG_DIGITS + 1)
    )
    return F.when(F.col(tag_col).between(0, 10**TAG_DIGITS - 1), F.array(*patterns))


def parked_tags(
    reads: DataFrame, excluded_tags: DataFrame, min_reads: int = 200
) -> DataFrame:
    """Find tags with at least ``min_reads`` reads in one day, and report how concentrated those reads are."""
    tag_day_keys = ("tag", "read_date")
    minute_counts = reads.groupBy(
        "tag",
        F.col("ts").cast("date").alias("read_date"),
        "antenna",
        floor_to(epoch_micros("ts"), MINUTE_US).alias("minute"),
    ).count()
    daily_stats = checkpoint(
        exclude_tags(minute_counts, excluded_tags)
        .repartition(*tag_day_keys)
        .withColumn(
            "at_antenna",
            F.sum("count").over(Window.partitionBy(*tag_day_keys, "antenna")),
        )
        .groupBy(*tag_day_keys)
        .agg(
            F.sum("count").alias("n_reads"),
            F.count_distinct("minute").alias("n_minutes"),
            F.min_by("antenna", F.struct(-F.col("at_antenna"), "antenna")).alias(
                "top_antenna"
            ),
            (F.max("at_antenna") / F.sum("count")).alias("top_share"),
        )
    )
    daily_totals = daily_stats.groupBy("read_date").agg(
        F.sum("n_reads").alias("day_reads")
    )
    return (
        daily_stats.where(F.col("n_reads") >= min_reads)
        .join(daily_totals, "read_date")
        .select(
            *daily_stats.columns,
            (F.col("n_reads") / F.col("day_reads")).alias("day_share"),
        )
    )


def cloned_tags(reads: DataFrame) -> DataFrame:
    """Find tags detected by two readers at most one second apart, which is impossible for a single fish.

    ``n_seconds`` counts the one-second buckets with such a read; ``first_ts`` and ``last_ts`` are the starts of the
    first and last of them. Each reader's last read in a bucket is carried forward to the next bucket and compared
    with the first read there.
    """
    is_original = F.col("later") == 0
    carried_last_us = F.max(F.when(F.isnull("first_us"), F.col("last_us")))
    return (
        reads.withColumn("clock_us", epoch_micros("ts"))
        .groupBy(
            "tag",
            floor_to("clock_us", SECOND_US).alias("second"),
            extract_reader("source_file").alias("reader"),
        )
        .agg(F.min("clock_us").alias("first_us"), F.max("clock_us").alias("last_us"))
        .withColumn("later", F.explode(F.lit([0, SECOND_US])))
        .groupBy("tag", (F.col("second") + F.col("later")).alias("second"), "reader")
        .agg(
            F.min(F.when(is_original, F.col("first_us"))).alias("first_us"),
            F.max("last_us").alias("last_us"),
        )
        .groupBy("tag", "second")
        .agg(
            (
                (F.count("first_us") > 1)
                | (F.min("first_us") - carried_last_us <= SECOND_US)
            ).alias("clashes")
        )
        .where("clashes")
        .groupBy("tag")
        .agg(
            F.count("*").alias("n_seconds"),
            from_epoch_micros(F.min("second")).alias("first_ts"),
            from_epoch_micros(F.max("second")).alias("last_ts"),
        )
    )


def dominant_tags(
    detections: DataFrame, excluded_tags: DataFrame, min_share: float = 0.0075
) -> DataFrame:
    """Find tags that account for roughly ``min_share`` of all rows or more, in one pass with fixed memory."""
    top_tags = F.expr(f"approx_top_k(tag, {int(2 / min_share)}, {TRACKED_TAGS})")
    dominant = (
        detections.where(F.col("tag").isNotNull())
        .agg(top_tags.alias("most"), F.count("*").alias("total_rows"))
        .select(F.inline("most").alias("tag", "approx_rows"), "total_rows")
        .where(F.col("approx_rows") >= min_share * F.col("total_rows"))
    )
    return with_membership_flag(dominant, excluded_tags.select("tag"), "is_excluded")


def daily_tag_sketches(reads: DataFrame) -> DataFrame:
    """Return the read count and a mergeable HyperLogLog sketch of tags per day and antenna."""
    return reads.groupBy(F.col("ts").cast("date").alias("read_date"), "antenna").agg(
        F.count("*").alias("n_reads"),
        F.hll_sketch_agg("tag", SKETCH_LG_SIZE).alias("tags"),
    )


def active_tags(sketches: DataFrame) -> DataFrame:
    """Estimate distinct tags per antenna by day, week and season, using only :func:`daily_tag_sketches` output."""
    day = F.col("read_date")
    first_day = sketches.agg(F.min(day)).first()[0]
    span_starts = F.array(day, F.date_sub(day, F.weekday(day)), F.lit(first_day))
    start_by_grain = F.map_from_arrays(F.lit(["day", "week", "season"]), span_starts)
    return (
        sketches.select("*", F.explode(start_by_grain).alias("grain", "span_start"))
        .groupBy("grain", "span_start", "antenna")
        .agg(
            F.sum("n_reads").alias("n_reads"),
            F.hll_sketch_estimate(F.hll_union_agg("tags")).alias("approx_tags"),
        )
    )
