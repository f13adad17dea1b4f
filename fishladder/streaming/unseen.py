"""Streaming alerts for fish that go undetected among the baffles, triggered by timeouts rather than the next read.

Lateness depends on all tags, while silence is tracked per tag, so the pipeline chains two queries:

1. The ingest query (``gate``) checks each micro-batch against the feed's maximum event time. It stores late reads,
   aggregates on-time reads into segments and publishes them to ``timely``, one directory per batch. Like
   checkpointing, this requires atomic renames.
2. The stateful query keeps each tag's recent segments in Spark's state store, with an event-time timeout at the
   silence threshold. It uses the feed's maximum event time as its own event time. That value never decreases,
   so the watermark triggers timeouts without dropping any rows.

An on-time read can arrive out of order and retract or shorten an existing alert. Segments are evicted once no
on-time read can affect them, as are tags without an open alert. State per tag is therefore bounded by the allowed
lateness divided by the silence threshold (typically 144 segments), regardless of the number of reads.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from fishladder.analysis import silences
from fishladder.functions.clock import from_epoch_micros, to_micros
from fishladder.scratch import Workspace
from fishladder.sources.files import SharedPath
from fishladder.sources.tables import StoredTable
from fishladder.streaming.base import LiveTable
from fishladder.study import Study

# The watermark must lag the max event time, or Spark would drop the rows of a batch that does not advance it.
_LAG_MS = 1
# Timeout timestamps must be positive, and pandas cannot represent timestamps after 2262.
_FIRST_TICK_MS, _LAST_TICK_MS = 1_000, 9 * 10**12

_ON_TIME_READS_SCHEMA = "tag long, first_us long, last_us long, seq long, antenna int, may_hide boolean, now_ms long"
_STATE_SCHEMA = "stretches array<array<long>>, is_overdue boolean"
_CHANGE_COLUMNS = ("tag", "change", "seq", "antenna", "last_us", "seen_again_us")


class UnseenAlerts(LiveTable):
    """Alerts for fish undetected for the study's ``silence_s``, plus reads arriving more than ``lateness_s`` late.

    Alerts are stored in ``result`` and late reads in ``late_reads``; :meth:`result` returns both. Arrival order
    is assumed to be batch order, then ``seq`` within a batch. Spark timeouts have millisecond precision, so an
    alert may be stored up to 1 ms early, but it is only returned from the exact microsecond it is due.
    """

    def __init__(self, study: Study, output_dir: str) -> None:
        super().__init__(study, output_dir)
        self.late_reads = StoredTable(study.spark, f"{output_dir}/late_reads")
        self._timely = f"{output_dir}/timely"

    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        config = self.study.config
        tracker = _SilenceTracker(
            to_micros(config.silence_s), to_micros(config.lateness_s)
        )
        SharedPath(self.study.spark, self._timely).make_folder()
        on_time_df = self.study.spark.readStream.schema(_ON_TIME_READS_SCHEMA).parquet(
            self._timely, recursiveFileLookup=True
        )
        watermarked_df = on_time_df.withColumn(
            "now", F.timestamp_millis("now_ms")
        ).withWatermark("now", f"{_LAG_MS} millisecond")
        output_schema = ", ".join(f"{name} long" for name in _CHANGE_COLUMNS)
        changes = watermarked_df.groupBy("tag").applyInPandasWithState(
            tracker.advance,
            output_schema,
            _STATE_SCHEMA,
            "update",
            GroupStateTimeout.EventTimeTimeout,
        )
        return {
            "gate": stream_df.writeStream.foreachBatch(self.admit)
        } | super().writers(changes)

    def catch_up(self, stream_df: DataFrame) -> None:
        for name, writer in self.writers(stream_df).items():
            self._drain({name: writer})

    def result(self) -> DataFrame:
        _, max_event_us = json.loads(self.late_reads.label())
        return silences.build_alerts(
            super().result(),
            self.late_reads.read(),
            max_event_us,
            self.study.config.silence_s,
        )

    def admit(self, batch_df: DataFrame, batch_id: int) -> None:
        """Split a micro-batch into late reads and on-time segments, and write both.

        The ``late_reads`` label is committed last and records the batch ID and maximum event time.
        """
        last_batch_id, max_event_us = json.loads(
            self.late_reads.last_label() or "[null, null]"
        )
        if last_batch_id == batch_id:
            return
        study = self.study
        with Workspace(study.spark, "gate") as workspace:
            reads = study.with_rows(batch_df).reads()
            flagged_df, max_event_us = silences.flag_late_reads(
                reads, study.config.lateness_s, workspace, max_event_us
            )
            segments = silences.aggregate_on_time_reads(
                flagged_df, study.calendar(), study.config
            )
            self._hand_on(
                segments.withColumn(
                    "now_ms", F.lit(_to_timer_ms(max_event_us or 0)).cast("long")
                ),
                batch_id,
            )
            late_df = flagged_df.where("is_late").drop("is_late").hint("rebalance")
            self.late_reads.append(late_df, json.dumps([batch_id, max_event_us]))

    def summarize(self, batch_df: DataFrame) -> DataFrame:
        timestamp_columns = {
            "ts": from_epoch_micros("last_us"),
            "seen_again_ts": from_epoch_micros("seen_again_us"),
        }
        changes = batch_df.withColumns(
            timestamp_columns | {"antenna": F.col("antenna").cast("int")}
        )
        return self.filed(changes.drop("last_us", "seen_again_us"), "ts")

    def update(self, updates: DataFrame, label: str, workspace: Workspace) -> None:
        retracted_keys = updates.where("change < 0").select(
            *self.partition_by, "tag", "seq"
        )
        self.table.upsert(
            updates.where("change > 0").drop("change"), retracted_keys, label
        )

    def _hand_on(self, segments: DataFrame, batch_id: int) -> None:
        """Publish a batch to the stateful query atomically and idempotently."""
        target_path = SharedPath(self.study.spark, f"{self._timely}/batch-{batch_id}")
        if not target_path.exists():
            staging_path = f"{self._timely}.staging-{uuid.uuid4().hex}"
            segments.write.parquet(staging_path)
            SharedPath(self.study.spark, staging_path).move_to(target_path)


class _ReadSegment(NamedTuple):
    """On-time reads of one tag with no gap above the silence threshold.

    The last three fields describe the latest read.
    """

    first_us: int
    last_us: int
    seq: int
    antenna: int
    may_hide: int


@dataclass(frozen=True)
class _SilenceTracker:
    """Per-tag state update logic, driven by new reads and event-time timeouts."""

    silence_us: int
    lateness_us: int

    def advance(
        self, key: tuple[int], batches: Iterable[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        """Process a tag's new segments or timeout, and yield retracted (-1) and raised (+1) alerts."""
        stored_segments, was_overdue = state.getOption or ([], False)
        segments = [_ReadSegment(*fields) for fields in stored_segments]
        old_alerts = _build_alerts(segments, was_overdue)

        now_ms = state.getCurrentWatermarkMs() + _LAG_MS
        for batch in () if state.hasTimedOut else batches:
            now_ms = max(now_ms, *batch["now_ms"].tolist())
            segments += map(
                _ReadSegment,
                *(map(int, batch[name].tolist()) for name in _ReadSegment._fields),
            )
            segments = self._merged(segments)
        is_overdue = _to_timer_ms(segments[-1].last_us + self.silence_us) <= now_ms
        new_alerts = _build_alerts(segments, is_overdue)

        self._remember(state, segments, is_overdue, now_ms)
        changes = [(*key, -1, *alert) for alert in old_alerts - new_alerts] + [
            (*key, 1, *alert) for alert in new_alerts - old_alerts
        ]
        if changes:
            yield pd.DataFrame(changes, columns=_CHANGE_COLUMNS, dtype=object)

    def _merged(self, segments: list[_ReadSegment]) -> list[_ReadSegment]:
        merged: list[_ReadSegment] = []
        for segment in sorted(segments):
            if not merged or segment.first_us - merged[-1].last_us > self.silence_us:
                merged.append(segment)
            elif (segment.last_us, segment.seq) > (merged[-1].last_us, merged[-1].seq):
                merged[-1] = segment._replace(first_us=merged[-1].first_us)
        return merged

    def _remember(
        self,
        state: GroupState,
        segments: list[_ReadSegment],
        is_overdue: bool,
        now_ms: int,
    ) -> None:
        """Save the state that on-time reads can still change, and set a timeout for the alert or for eviction."""

        def get_expiry_ms(time_us: int) -> int:
            return _to_timer_ms(time_us + self.lateness_us) + 1

        latest = segments[-1]
        is_expired = get_expiry_ms(latest.last_us) <= now_ms
        if is_expired and not latest.may_hide:
            state.remove()
            return
        active_segments = [
            segment
            for segment, next_segment in pairwise(segments)
            if get_expiry_ms(next_segment.first_us) > now_ms
        ]
        state.update(
            ([list(segment) for segment in (*active_segments, latest)], is_overdue)
        )
        if latest.may_hide and not is_overdue:
            _set_timeout(state, _to_timer_ms(latest.last_us + self.silence_us))
        elif not is_expired:
            _set_timeout(state, get_expiry_ms(latest.last_us))


def _build_alerts(segments: list[_ReadSegment], is_overdue: bool) -> set[tuple]:
    gap_ends = [segment.first_us for segment in segments[1:]] + [None] * is_overdue
    gaps = zip(segments, gap_ends, strict=False)
    return {
        (segment.seq, segment.antenna, segment.last_us, seen_again_us)
        for segment, seen_again_us in gaps
        if segment.may_hide
    }


def _set_timeout(state: GroupState, event_time_ms: int) -> None:
    """Set a timeout for ``event_time_ms``, offset because Spark fires it only after the watermark passes it."""
    state.setTimeoutTimestamp(event_time_ms - _LAG_MS - 1)


def _to_timer_ms(time_us: int) -> int:
    """Convert microseconds to milliseconds, clamped to the supported timeout range.

    The conversion is monotonic, so no timeout fires late.
    """
    return min(max(time_us // 1000, _FIRST_TICK_MS), _LAST_TICK_MS)
