"""Streaming jobs that track how far fish have ascended the ladder."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from fishladder.config import TWO_HOUR_CALENDAR
from fishladder.functions.clock import (
    MINUTE_US,
    epoch_micros,
    from_epoch_micros,
    micros_between,
    seconds_between,
)
from fishladder.functions.numbers import floor_to
from fishladder.operators.blocks import running_frame
from fishladder.operators.calendar import assign_periods
from fishladder.scratch import Workspace
from fishladder.streaming.base import LiveTable

MAX_TRANSIT_US = 2 * MINUTE_US
PASSAGE_BLOCK_US = 5 * MINUTE_US


class BestAscents(LiveTable):
    """Tracks the highest antenna reached per fish and two-hour trial.

    State is one small row per fish and trial, so this uses a standard streaming aggregation
    and upserts the changed rows.
    """

    key = ("tag", "trial")

    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        trials = self.study.in_trials(self.study.calendar(TWO_HOUR_CALENDAR))
        best_ascents_df = (
            assign_periods(
                self.study.with_rows(stream_df).complete_rows, trials, how="inner"
            )
            .groupBy(*self.key, "trial_start")
            .agg(
                F.max("antenna").alias("max_antenna"),
                F.min_by("ts", F.struct(F.bitwise_not("antenna"), "ts")).alias(
                    "peak_ts"
                ),
                F.min("ts").alias("first_ts"),
                F.max("ts").alias("last_ts"),
                F.count("*").alias("n_reads"),
            )
        )
        return super().writers(best_ascents_df)

    def summarize(self, batch_df: DataFrame) -> DataFrame:
        return self.filed(batch_df, "trial_start").drop("trial_start")

    def update(self, updates_df: DataFrame, label: str, workspace: Workspace) -> None:
        self.table.upsert(
            updates_df, updates_df.select(*self.key, *self.partition_by), label
        )


class FullPassages(LiveTable):
    """Detects fish that reach the top within two minutes of their latest read at the entrance.

    Passages are keyed by tag and the time block of their entry. Entry and top antenna reads are
    replicated to every block whose passages they can affect, so a micro-batch recomputes only the
    affected blocks, each independently.
    """

    key = ("tag", "block", *LiveTable.partition_by)

    def result(self) -> DataFrame:
        return super().result().drop("block")

    def update(self, updates_df: DataFrame, label: str, workspace: Workspace) -> None:
        self.remember(updates_df, label)
        affected_keys_df = updates_df.select(*self.key).distinct()
        endpoint_reads_df = self.history.read(near=updates_df).join(
            affected_keys_df, list(self.key), "left_semi"
        )
        self.table.upsert(
            workspace.spool(self._passages(endpoint_reads_df)), affected_keys_df, label
        )

    def summarize(self, batch_df: DataFrame) -> DataFrame:
        config = self.study.config
        ts_us = epoch_micros("ts")
        counts_df = (
            self.study.with_rows(batch_df)
            .complete_rows.where(
                F.col("antenna").isin(config.entry_antenna, config.top_antenna)
            )
            .groupBy(
                "tag", "ts", (F.col("antenna") == config.top_antenna).alias("at_top")
            )
            .count()
        )
        blocks = F.array(
            floor_to(ts_us, PASSAGE_BLOCK_US),
            floor_to(ts_us - MAX_TRANSIT_US, PASSAGE_BLOCK_US),
        )
        return self.filed(
            counts_df.withColumn("block", F.explode(F.array_distinct(blocks))),
            from_epoch_micros("block"),
        )

    def _passages(self, endpoint_reads_df: DataFrame) -> DataFrame:
        # Sort top reads first on timestamp ties, so the matched entry is strictly earlier.
        running_window = running_frame(
            Window.partitionBy(*self.key).orderBy("ts", F.desc("at_top"))
        )
        within_max_transit = micros_between("entry_ts", "ts") <= MAX_TRANSIT_US
        entry_in_block = floor_to(epoch_micros("entry_ts"), PASSAGE_BLOCK_US) == F.col(
            "block"
        )
        return (
            endpoint_reads_df.withColumn(
                "entry_ts",
                F.max(F.when(~F.col("at_top"), F.col("ts"))).over(running_window),
            )
            .where(F.col("at_top") & within_max_transit & entry_in_block)
            .groupBy(*self.key, "entry_ts")
            .agg(
                F.min("ts").alias("top_ts"),
                seconds_between("entry_ts", F.min("ts")).alias("transit_s"),
                F.sum("count").alias("n_top_reads"),
            )
        )
