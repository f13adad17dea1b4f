"""Fish movement along the flume: antenna transitions, speeds and routes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fishladder.functions.clock import SECOND_US, seconds_between, to_micros
from fishladder.operators.blocks import earlier, median_micros, row_block
from fishladder.scratch import checkpoint, spool

MM_PER_METRE = 1000
# Prefix length used to break ties between equally common routes before building full route strings.
OPENING_CHARS = 128


def transitions(steps: DataFrame, gap_s: float) -> DataFrame:
    """Compute counts, shares and median travel times for antenna-to-antenna moves within runs."""
    pair_keys = ["from_antenna", "to_antenna"]
    is_move = (F.col("gap_us") <= to_micros(gap_s)) & (
        F.col("antenna") != F.col("previous_antenna")
    )
    moves = checkpoint(
        steps.where(is_move).select("previous_antenna", "antenna", "tag", "gap_us")
    ).toDF(*pair_keys, "tag", "travel_us")
    return (
        moves.groupBy(*pair_keys)
        .agg(F.count("*").alias("n_moves"), F.count_distinct("tag").alias("n_tags"))
        .withColumn(
            "move_share",
            F.col("n_moves")
            / F.sum("n_moves").over(Window.partitionBy("from_antenna")),
        )
        .join(median_micros(moves, pair_keys, "travel_us"), pair_keys)
        .withColumn("median_travel_s", F.col("median_us") / SECOND_US)
        .drop("median_us")
    )


def ascent_speeds(
    antenna_slots: DataFrame, antennas: DataFrame, subjects: DataFrame
) -> DataFrame:
    """Compute the speed between successive running maxima of the antenna number within each run."""
    run_window = Window.partitionBy("tag", "run").orderBy("first_ts", "first_seq")
    previous_max = F.col("from_antenna")
    ascent_segments = (
        antenna_slots.withColumn(
            "from_antenna", F.max("antenna").over(earlier(run_window))
        )
        .where(previous_max.isNull() | (F.col("antenna") > previous_max))
        .withColumn(
            "travel_s", seconds_between(F.lag("first_ts").over(run_window), "first_ts")
        )
        .where(previous_max.isNotNull())
        .withColumnRenamed("antenna", "to_antenna")
    )
    metres = F.col("to_distance") - F.col("from_distance")
    speed = F.try_divide(metres, "travel_s")
    length = F.col("fork_length")
    return (
        ascent_segments.join(subjects, "tag", "left")
        .join(antennas.toDF("from_antenna", "from_distance"), "from_antenna", "left")
        .join(antennas.toDF("to_antenna", "to_distance"), "to_antenna", "left")
        .select(
            "tag",
            "run",
            "from_antenna",
            "to_antenna",
            "travel_s",
            metres.alias("metres"),
            speed.alias("speed_m_s"),
            F.when(length > 0, MM_PER_METRE * speed / length).alias("body_lengths_s"),
        )
    )


def common_paths(visits: DataFrame, top: int = 50) -> DataFrame:
    """Return the ``top`` routes by run count, formatted like ``1>2>3>1``, breaking ties by route string.

    Runs are grouped by a 128-bit route fingerprint aggregated from per-visit hashes. The route string
    is built for only one representative run per candidate route. This avoids building a stationary
    tag's very long route just because it ties at the cutoff.
    """
    visits = checkpoint(visits.select("tag", "run", "visit", "antenna"))
    route_hashes = (
        F.bit_xor(F.xxhash64(F.lit(seed), "visit", "antenna")) for seed in range(2)
    )
    routes = checkpoint(
        visits.groupBy("tag", "run")
        .agg(F.array(F.count("*"), *route_hashes).alias("fingerprint"))
        .groupBy("fingerprint", "tag")
        .agg(F.count("*").alias("n_runs"), F.min("run").alias("run"))
        .groupBy("fingerprint")
        .agg(
            F.sum("n_runs").alias("n_runs"),
            F.count("*").alias("n_tags"),
            F.min("tag").alias("tag"),
            F.min_by("run", "tag").alias("run"),
        )
    )
    total_runs = routes.agg(F.sum("n_runs")).scalar()
    route_cols = ["tag", "run", "n_runs", "n_tags"]
    candidates = _contenders(routes.select(*route_cols), visits, top)
    sort_keys = (F.desc("n_runs"), "route")
    return (
        visits.join(candidates, ["tag", "run"])
        .groupBy(*route_cols, row_block("visit").alias("leg"))
        .agg(_concat_in_order("visit", F.col("antenna").cast("string")).alias("route"))
        .groupBy(*route_cols)
        .agg(_concat_in_order("leg", F.col("route")).alias("route"))
        .orderBy(*sort_keys)
        .limit(top)
        .select(
            F.row_number()
            .over(Window.orderBy(*sort_keys))
            .cast("bigint")
            .alias("route_rank"),
            "route",
            "n_runs",
            "n_tags",
            (F.col("n_runs") / total_runs).alias("run_share"),
        )
    )


def _contenders(routes: DataFrame, visits: DataFrame, top: int) -> DataFrame:
    """Select candidates for the ``top`` routes, pruning first by run count and then by route prefix.

    Truncating strings to a fixed length never reverses their order, so neither step drops a top route.
    """

    def take_top_with_ties(df: DataFrame, sort_key: Column) -> DataFrame:
        ranked = df.withColumn("standing", sort_key)
        cutoff = ranked.orderBy("standing").limit(top).agg(F.max("standing")).scalar()
        return spool(
            ranked.where(F.col("standing") <= cutoff).select(*routes.columns),
            "common-routes",
        )

    prefix = F.substring(
        _concat_in_order("visit", F.col("antenna").cast("string")), 1, OPENING_CHARS
    )
    route_prefixes = checkpoint(
        visits.where(F.col("visit") <= OPENING_CHARS)
        .join(take_top_with_ties(routes, -F.col("n_runs")), ["tag", "run"])
        .groupBy(*routes.columns)
        .agg(prefix.alias("opening"))
    )
    return take_top_with_ties(route_prefixes, F.struct(-F.col("n_runs"), "opening"))


def _concat_in_order(order_col: str, text: Column) -> Column:
    return F.array_join(
        F.sort_array(F.collect_list(F.struct(order_col, text.alias("text"))))["text"],
        ">",
    )
