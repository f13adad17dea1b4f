"""Plan the segments to cut from video recordings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fishladder.functions.numbers import is_true
from fishladder.operators.blocks import earlier, running_frame
from fishladder.scratch import checkpoint


def clip_reels(clips: DataFrame) -> DataFrame:
    """Merge each recording's overlapping clips (endpoints inclusive) into numbered reels.

    Clips are pre-aggregated, so the window processes one row per start second regardless of the clip count.
    """
    recording_keys = ["trial", "video_start"]
    clips = checkpoint(
        clips.select(*recording_keys, "clip_start_s", "clip_end_s", "tag")
    )
    window = Window.partitionBy(*recording_keys).orderBy("clip_start_s")
    overlaps_previous = is_true(
        F.col("clip_start_s") <= F.max("reach").over(earlier(window))
    )
    reel_by_start = (
        clips.groupBy(*recording_keys, "clip_start_s")
        .agg(F.max("clip_end_s").alias("reach"))
        .withColumn("opens", ~overlaps_previous)
        .withColumn("reel", F.count_if("opens").over(running_frame(window)))
    )
    return (
        clips.join(reel_by_start, [*recording_keys, "clip_start_s"])
        .groupBy(*recording_keys, "reel")
        .agg(
            F.min("clip_start_s").alias("reel_start_s"),
            F.max("clip_end_s").alias("reel_end_s"),
            F.count("*").alias("n_clips"),
            F.count_distinct("tag").alias("n_tags"),
        )
    )
