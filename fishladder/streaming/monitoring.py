"""Streaming monitors for a running study: antenna activity and off-roster tag alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fishladder.functions.clock import (
    MINUTE_US,
    add_micros,
    epoch_micros,
    from_epoch_micros,
)
from fishladder.functions.numbers import floor_to
from fishladder.operators.calendar import assign_periods
from fishladder.operators.reads import with_membership_flag
from fishladder.operators.skew import broadcast_if_small, estimate_task_count
from fishladder.scratch import Workspace
from fishladder.streaming.base import LiveTable

WINDOW_US = 10 * MINUTE_US
SLIDE_US = 5 * MINUTE_US


class AntennaActivity(LiveTable):
    """Read counts and exact distinct tag counts per antenna, in 10-minute windows sliding every 5 minutes."""

    partition_by = ("day",)

    def summarize(self, batch_df: DataFrame) -> DataFrame:
        pane_counts = (
            self.study.with_rows(batch_df)
            .complete_rows.groupBy(
                "tag", "antenna", floor_to(epoch_micros("ts"), SLIDE_US).alias("pane")
            )
            .count()
        )
        starts = F.array(
            *(
                from_epoch_micros(F.col("pane") - offset)
                for offset in range(0, WINDOW_US, SLIDE_US)
            )
        )
        return self.filed(
            pane_counts.withColumn("window_start", F.explode(starts)).drop("pane"),
            "window_start",
        )

    def update(self, updates: DataFrame, label: str, workspace: Workspace) -> None:
        self.remember(updates, label)
        affected_keys = broadcast_if_small(
            workspace.spool(updates.select("window_start", "antenna", "day").distinct())
        )
        self.table.upsert(
            workspace.spool(self._windows(affected_keys)), affected_keys, label
        )

    def _windows(self, affected_keys: DataFrame) -> DataFrame:
        """Recompute the affected windows from the history table.

        Repartition first: the history has about one row per tag and window, so map-side aggregation
        would only waste memory.
        """
        history = self.history.read(near=affected_keys)
        return (
            history.join(affected_keys, affected_keys.columns, "left_semi")
            .repartition(estimate_task_count(history), "window_start", "antenna")
            .groupBy(
                "window_start",
                add_micros("window_start", WINDOW_US).alias("window_end"),
                "antenna",
                "day",
            )
            .agg(
                F.sum("count").alias("n_reads"), F.count_distinct("tag").alias("n_tags")
            )
        )


class OffRosterAlerts(LiveTable):
    """One alert per tag and trial, raised at the first read of a tag that is not on that trial's roster."""

    def summarize(self, batch_df: DataFrame) -> DataFrame:
        trials = self.study.in_trials(self.study.calendar())
        off_roster_reads = (
            assign_periods(
                self.study.with_rows(batch_df).complete_rows, trials, how="inner"
            )
            .groupBy("tag", "trial", "trial_start")
            .agg(
                F.min_by(F.struct("seq", "ts", "antenna", "source_file"), "seq").alias(
                    "first"
                )
            )
            .select("tag", "trial", "trial_start", "first.*")
            .join(self.study.sheet("roster"), ["tag", "trial"], "left_anti")
        )
        return self.filed(off_roster_reads, "trial_start").drop("trial_start")

    def update(self, updates: DataFrame, label: str, workspace: Workspace) -> None:
        if self.table.exists():
            updates = updates.join(
                self.table.read(near=updates), ["tag", "trial"], "left_anti"
            )
        self.remember(
            with_membership_flag(
                updates, self.study.sheet("subjects").select("tag"), "registered"
            ),
            label,
            self.table,
        )
