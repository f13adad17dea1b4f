"""Streaming sessionization of reads into attempts.

A late-arriving read may extend, merge or split existing attempts, so no attempt is ever final.

An attempt can span several days, so it is partitioned by its start day and its ``reach``: the number of
additional days it spans, rounded up to a power of two. A micro-batch can then prune to the few partitions
whose attempts may overlap its days, without listing or reading any others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fishladder.functions.clock import DAY_US, add_micros, to_micros
from fishladder.operators.sessions import find_presences, merge_runs, number_runs
from fishladder.operators.slots import merge_slots, merge_segments
from fishladder.scratch import Workspace
from fishladder.sources.tables import StoredTable
from fishladder.streaming.base import LiveTable
from fishladder.study import Study

_FISH_KEYS = ["tag", "tag_bucket"]


class _LiveAttempts(LiveTable):
    partition_by = ("reach", "day", "tag_bucket")
    # Names of the timestamp columns for an attempt's first and last read.
    span: tuple[str, str]

    def stored_near(self, fish_days_df: DataFrame) -> DataFrame:
        """Read the partitions whose attempts may overlap any of the given days."""
        reaches = F.lit(self.table.top_partitions()).cast("array<int>")
        candidates_df = (
            fish_days_df.select("day", "tag_bucket")
            .distinct()
            .withColumn("reach", F.explode(reaches))
        )
        start_days = F.sequence(F.date_sub("day", "reach"), "day")
        return self.table.read(
            near=candidates_df.withColumn("day", F.explode(start_days))
        )

    def file_attempts(self, attempts_df: DataFrame) -> DataFrame:
        """Filter attempts to fish tags and add the partition columns."""
        start, stop = (F.col(name).cast("date") for name in self.span)
        reach = F.when(start == stop, 0).otherwise(
            F.pow(2, F.ceil(F.log2(F.datediff(stop, start))))
        )
        return self.filed(attempts_df, start).withColumn("reach", reach.cast("int"))

    def exchange(
        self, old_df: DataFrame, new_df: DataFrame, label: str, workspace: Workspace
    ) -> None:
        """Replace the stored attempts in ``old_df`` with those in ``new_df``."""
        self.table.exchange(old_df, new_df, ["tag", self.span[0]], label, workspace)


class LiveRuns(_LiveAttempts):
    """Sessionizes reads into runs using only the inactivity gap.

    New reads can only extend or merge runs, so the stored runs are the only state required.
    """

    span = ("run_start", "run_stop")

    def summarize(self, batch_df: DataFrame) -> DataFrame:
        slots_df = self.study.with_rows(batch_df).plain_slots(self.study.config.gap_s)
        return self._merged(
            slots_df.withColumnsRenamed(
                {"first_ts": "run_start", "last_ts": "run_stop"}
            )
        )

    def update(self, updates_df: DataFrame, label: str, workspace: Workspace) -> None:
        if not self.table.exists():
            self.remember(updates_df, label, self.table)
            return
        gap_us = to_micros(self.study.config.gap_s)
        candidates_df = self.stored_near(
            _explode_days(
                updates_df,
                add_micros("run_start", -gap_us),
                add_micros("run_stop", gap_us),
            )
        )
        old_df = candidates_df.join(updates_df, "tag", "left_semi")
        self.exchange(
            old_df, self._merged(updates_df.unionByName(old_df)), label, workspace
        )

    def _merged(self, runs_df: DataFrame) -> DataFrame:
        intervals_df = runs_df.withColumnsRenamed(
            {"run_start": "first_ts", "run_stop": "last_ts"}
        )
        merged_df = merge_runs(intervals_df, to_micros(self.study.config.gap_s))
        return self.file_attempts(
            merged_df.withColumnsRenamed(
                {"first_ts": "run_start", "last_ts": "run_stop"}
            )
        )


class LivePresences(_LiveAttempts):
    """Sessionizes reads into presences by the station-holding rule: an undetected fish may reappear after any gap.

    A late read can split a presence, so slots from all batches are retained. It can only affect the presences
    of the adjacent reads, however distant in time; ``days_seen`` indexes the days on which those occur. Each
    affected interval is an *island* of complete presences and is recomputed, skipping the gaps between islands.
    """

    span = ("presence_start", "presence_stop")

    def __init__(self, study: Study, output_dir: str) -> None:
        super().__init__(study, output_dir)
        self.days_seen = StoredTable(
            study.spark, f"{output_dir}/days_seen", ["tag_bucket"]
        )

    def summarize(self, batch_df: DataFrame) -> DataFrame:
        return self.filed(self.study.with_rows(batch_df).slots, "first_ts")

    def update(self, updates_df: DataFrame, label: str, workspace: Workspace) -> None:
        self.remember(updates_df, label)
        batch_days_df = updates_df.select(*_FISH_KEYS, "day").distinct()
        if not self.table.exists():
            self.remember(batch_days_df, label, self.days_seen)
            self.remember(
                self._presences(updates_df.withColumn("island", F.lit(1))),
                label,
                self.table,
            )
            return
        existing_days_df = workspace.spool(
            self.days_seen.read(near=updates_df).join(updates_df, "tag", "left_semi")
        )
        self.remember(batch_days_df.subtract(existing_days_df), label, self.days_seen)

        all_days_df = existing_days_df.union(batch_days_df).distinct()
        tag_window = Window.partitionBy("tag").orderBy("day")
        day = F.col("day")
        adjacent_days = F.array_compact(
            F.array(F.lag(day).over(tag_window), day, F.lead(day).over(tag_window))
        )
        affected_df = workspace.spool(
            all_days_df.withColumn("days", adjacent_days).join(
                batch_days_df, batch_days_df.columns, "left_semi"
            )
        )
        old_df = workspace.spool(
            self._stored_on(
                affected_df.select(*_FISH_KEYS, F.explode("days").alias("day"))
            )
        )
        self.exchange(
            old_df,
            self._presences(
                self._slots_of(
                    _merge_overlapping_intervals(affected_df, old_df),
                    all_days_df,
                    workspace,
                )
            ),
            label,
            workspace,
        )

    def _stored_on(self, fish_days_df: DataFrame) -> DataFrame:
        """Return each fish's stored presences that overlap any of its given days."""
        days_by_tag_df = fish_days_df.groupBy("tag").agg(
            F.collect_set("day").alias("days")
        )
        overlaps_any_day = F.exists(
            "days",
            lambda day: day.between(*(F.col(name).cast("date") for name in self.span)),
        )
        return (
            self.stored_near(fish_days_df)
            .join(days_by_tag_df, "tag")
            .where(overlaps_any_day)
            .drop("days")
        )

    def _slots_of(
        self, islands_df: DataFrame, fish_days_df: DataFrame, workspace: Workspace
    ) -> DataFrame:
        """Return the slots from all batches that fall within an island, with the island ID."""
        bounds = F.col("earliest"), F.col("latest")
        island_days_df = fish_days_df.join(islands_df, "tag").where(
            F.col("day").between(*(ts.cast("date") for ts in bounds))
        )
        days_df = workspace.spool(island_days_df)
        slots_df = (
            self.history.read(near=days_df)
            .join(days_df, [*_FISH_KEYS, "day"])
            .where(F.col("first_ts").between(*bounds))
        )
        return merge_segments(slots_df, ["tag", "slot", "island"])

    def _presences(self, slots_df: DataFrame) -> DataFrame:
        """Aggregate slots into presences. Each island starts a new presence, however the previous island ended."""
        same_island = F.lag("island").over(
            Window.partitionBy("tag").orderBy("slot")
        ) == F.col("island")
        sessionized_df = find_presences(
            slots_df, self.study.calendar(), self.study.config
        ).withColumn("goes_on", same_island)
        n_holds = F.count_if(F.col("stitched") & F.col("goes_on")).alias("n_holds")
        presences_df = merge_slots(
            sessionized_df, ["tag", "presence", "island"], n_holds
        ).select(
            "tag",
            F.col("first_ts").alias("presence_start"),
            F.col("last_ts").alias("presence_stop"),
            "n_reads",
            "n_holds",
            "max_antenna",
            "last_antenna",
        )
        return self.file_attempts(presences_df)


def _merge_overlapping_intervals(
    affected_df: DataFrame, presences_df: DataFrame
) -> DataFrame:
    """Merge each fish's overlapping ``days`` ranges and presence intervals into islands."""
    first_day, last_day = (
        bound_fn("days").cast("timestamp_ntz")
        for bound_fn in (F.array_min, F.array_max)
    )
    intervals_df = affected_df.select(
        "tag",
        first_day.alias("first_ts"),
        add_micros(last_day, DAY_US - 1).alias("last_ts"),
    )
    numbered_df = number_runs(
        intervals_df.union(presences_df.select("tag", *LivePresences.span)), gap_us=0
    )
    return numbered_df.groupBy("tag", F.col("run").alias("island")).agg(
        F.min("first_ts").alias("earliest"), F.max("last_ts").alias("latest")
    )


def _explode_days(df: DataFrame, start: Column, stop: Column) -> DataFrame:
    return df.select(
        *_FISH_KEYS,
        F.explode(F.sequence(start.cast("date"), stop.cast("date"))).alias("day"),
    )
