"""Antenna health checks and detection efficiency metrics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fishladder.operators.reads import with_membership_flag


def antenna_numbers(antennas: DataFrame) -> Column:
    """Return the flume's antenna numbers as an array-valued scalar subquery for per-antenna reports."""
    return antennas.agg(F.collect_list("antenna")).scalar()


def dead_antennas(
    detections: DataFrame, excluded_tags: DataFrame, antennas: DataFrame
) -> DataFrame:
    """Report the status of every antenna for each download that contains a test tag read.

    The status is ``ok`` if it read a test tag, ``missed`` if it read only other tags, and ``silent`` otherwise.
    """
    antenna_ids = antenna_numbers(antennas)
    test_tags = excluded_tags.where(F.col("reason") == "test").select("tag")
    per_tag = with_membership_flag(
        detections.groupBy("source_file", "antenna", "tag").count(),
        test_tags,
        "is_test",
    )
    n_tests = F.sum(F.when(F.col("is_test"), F.col("count")).otherwise(0))
    per_antenna = per_tag.groupBy("source_file", "antenna").agg(
        F.struct(
            n_tests.alias("n_test_reads"),
            (F.sum("count") - n_tests).alias("n_other_reads"),
        ).alias("counts")
    )
    map_entry = F.when(
        F.array_contains(antenna_ids, F.col("antenna")), F.struct("antenna", "counts")
    )
    status = (
        F.when(F.col("n_test_reads") > 0, "ok")
        .when(F.col("n_other_reads") > 0, "missed")
        .otherwise("silent")
    )
    return (
        per_antenna.groupBy("source_file")
        .agg(
            F.map_from_entries(F.collect_list(map_entry)).alias("seen"),
            F.sum("counts.n_test_reads").alias("n_tests"),
        )
        .where(F.col("n_tests") > 0)
        .withColumn("antenna", F.explode(antenna_ids))
        .withColumn("counts", F.try_element_at("seen", "antenna"))
        .select("source_file", "antenna", "counts.*")
        .fillna(0)
        .withColumn("verdict", status)
    )


def antenna_efficiency(antenna_slots: DataFrame, antennas: DataFrame) -> DataFrame:
    """Compute each antenna's daily detection rate among runs detected both upstream and downstream of it."""
    antenna_ids = antenna_numbers(antennas)
    antenna = F.col("antenna")
    runs = antenna_slots.groupBy("tag", "run").agg(
        F.min("first_ts").cast("date").alias("run_date"),
        F.collect_set(F.when(F.array_contains(antenna_ids, antenna), antenna)).alias(
            "seen_by"
        ),
    )
    return (
        runs.withColumn("antenna", F.explode(antenna_ids))
        .where((F.array_min("seen_by") < antenna) & (antenna < F.array_max("seen_by")))
        .groupBy("run_date", "antenna")
        .agg(
            F.count("*").alias("n_passes"),
            F.count_if(F.array_contains("seen_by", antenna)).alias("n_detected"),
        )
        .withColumn("efficiency", F.col("n_detected") / F.col("n_passes"))
    )


def estimate_cjs_passage(
    antenna_slots: DataFrame, trials: DataFrame, antennas: DataFrame
) -> DataFrame:
    """Compute Cormack-Jolly-Seber estimates per flow, configuration and antenna.

    ``antenna_slots`` holds the retained per-antenna slots of each attempt. An antenna detects an attempt
    if it reads the fish at or before the attempt's peak. ``detection_chance`` is estimated from attempts
    that it missed but that were detected both upstream and downstream. ``onward_chance`` is the probability
    of reaching the next antenna, corrected for missed detections. Both are null on division by zero.
    """
    treatment_keys = ["flow", "configuration"]
    antenna = F.col("antenna")
    seen = F.col("seen")
    arrival = F.struct("first_ts", "first_seq")
    known_trial = F.when(F.isnotnull("trial"), F.struct("slot", "trial"))
    antennas_until_peak = F.filter(
        "arrivals", lambda x: x.arrival <= F.array_max("arrivals").arrival
    ).antenna
    capture_histories = (
        antenna_slots.groupBy("tag", "presence", "antenna")
        .agg(F.min(arrival).alias("arrival"), F.min(known_trial).alias("began"))
        .groupBy("tag", "presence")
        .agg(
            F.collect_list(F.struct("antenna", "arrival")).alias("arrivals"),
            F.min("began").trial.alias("trial"),
        )
        .join(trials.where(F.isnotnull("configuration")), "trial")
        .withColumn(
            "seen", F.array_intersect(antenna_numbers(antennas), antennas_until_peak)
        )
        .groupBy(*treatment_keys, "seen")
        .count()
    )
    detected = F.array_contains(seen, antenna)
    below = F.array_min(seen) < antenna
    above = F.array_max(seen) > antenna
    missed = ~detected & below & above
    cases = {
        "n_seen": detected,
        "n_from_below": detected & below,
        "n_onward": detected & above,
        "n_missed": missed,
    }
    n_seen = F.col("n_seen")
    n_from_below = F.col("n_from_below")
    n_arrived = F.col("n_arrived")
    n_arrived_next = F.lead(n_arrived).over(
        Window.partitionBy(*treatment_keys).orderBy(antenna)
    )
    return (
        capture_histories.withColumn("antenna", F.explode(antenna_numbers(antennas)))
        .groupBy(*treatment_keys, "antenna")
        .agg(
            *(
                F.sum(F.when(case, F.col("count")).otherwise(0)).alias(name)
                for name, case in cases.items()
            )
        )
        .withColumn(
            "n_arrived", n_from_below + n_seen * F.try_divide("n_missed", "n_onward")
        )
        .withColumn("detection_chance", F.try_divide(n_from_below, n_arrived))
        .withColumn(
            "onward_chance",
            F.try_divide(n_arrived_next, n_arrived - n_from_below + n_seen),
        )
        .drop("n_arrived")
    )
