"""Streaming tests for unseen-fish alerts: timers, late reads, restarts, and parity with a reference implementation."""

from __future__ import annotations

import random
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from fishladder import StoredTable, Study
from fishladder.analysis.silences import unseen_alerts
from fishladder.streaming import UnseenAlerts
from tests.support import (
    at_time,
    run_incremental_batches,
    sort_rows,
    make_detections,
    make_period,
    read_parquet_rows,
    rows_of,
    make_reads,
    write_study,
    write_table,
)

BAFFLE_PERIOD = (at_time("09:00"), at_time("12:00"))


@pytest.fixture(scope="module")
def spark(spark):
    """Use only two shuffle partitions, since each has a state store that is checkpointed every micro-batch."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2")
    return session


@pytest.fixture(scope="module")
def study_dir(tmp_path_factory):
    periods = [
        make_period(11, "100", "09:00", "12:00", configuration=500),
        make_period(13, "150", "12:00", "16:00"),
    ]
    return write_study(
        tmp_path_factory.mktemp("unseen"), periods=periods, excluded_tags=[(99, "test")]
    )


def reference_alerts(
    rows: list[tuple], silence_threshold: timedelta, allowed_lateness: timedelta
) -> list[tuple]:
    max_event_ts, on_time_reads, alerts = None, [], []
    for seq, tag, antenna, ts, _ in (
        row for row in rows if None not in row and row[1] != 99
    ):
        max_event_ts = max(max_event_ts or ts, ts)
        if max_event_ts - ts > allowed_lateness:
            alerts.append((seq, "late", tag, antenna, ts, None))
        else:
            on_time_reads.append((ts, seq, tag, antenna))
    for ts, seq, tag, antenna in on_time_reads:
        next_ts = min(
            (
                other[0]
                for other in on_time_reads
                if other[2] == tag and other[:2] > (ts, seq)
            ),
            default=None,
        )
        if (
            antenna != 1
            and BAFFLE_PERIOD[0] <= ts < BAFFLE_PERIOD[1]
            and (next_ts or max_event_ts) - ts > silence_threshold
        ):
            alerts.append((seq, "unseen", tag, antenna, ts, next_ts))
    return sort_rows(alerts)


def test_alerts_fire_on_event_time_and_are_updated_by_later_reads(
    spark, study_dir, tmp_path
):
    batches = [
        make_reads(1, "09:00@4") + make_reads(2, "09:10@1") + make_reads(99, "23:00@5"),
        make_reads(2, "09:10:00.000001@1") + make_reads(3, "09:05@6"),
        make_reads(2, "09:20@1"),
        make_reads(1, "09:30@1") + make_reads(3, "09:15@1"),
    ]
    tag1_alert = (1, "unseen", 1, 4, at_time("09:00"))
    tag3_alert = (5, "unseen", 3, 6, at_time("09:05"))
    assert run_incremental_batches(
        UnseenAlerts, Study.open(spark, study_dir), tmp_path, *batches
    ) == [
        [],
        [(*tag1_alert, None)],
        [(*tag1_alert, None), (*tag3_alert, None)],
        [(*tag1_alert, at_time("09:30"))],
    ]
    assert read_parquet_rows(tmp_path / "out/result", "seq", "seen_again_ts") == [
        (1, at_time("09:30"))
    ]


def test_results_match_reference_and_batch_query_across_restarts(
    spark, study_dir, tmp_path
):
    rng, reads = random.Random(3), []
    for step in range(400):
        delay = rng.choice([0] * 6 + [rng.randint(0, 45)] * 3 + [30])
        ts = at_time("08:50") + timedelta(
            minutes=step // 2 - delay, microseconds=rng.choice([0, 0, 0, 1])
        )
        reads += [
            (rng.choice([*range(12), 99, None]), rng.randint(1, 4), ts, "R1_A.txt")
        ] * rng.choice([1, 1, 1, 2])
    offsets = [0, 1, 150, 320, len(reads)]
    study = Study.open(spark, study_dir, silence_s=300, lateness_s=1800, tag_buckets=2)
    thresholds = timedelta(minutes=5), timedelta(minutes=30)

    results = run_incremental_batches(
        UnseenAlerts,
        study,
        tmp_path,
        *(reads[start:end] for start, end in zip(offsets, offsets[1:], strict=False)),
    )
    assert results == [
        reference_alerts(make_detections(reads[:offset]), *thresholds)
        for offset in offsets[1:]
    ]
    batch_study = study.with_rows(spark.read.parquet(f"{tmp_path}/feed"))
    assert (
        rows_of(unseen_alerts(batch_study.reads(), study.calendar(), study.config))
        == results[-1]
    )
    assert all(
        sum(row[1] == kind for row in results[-1]) > 20 for kind in ("late", "unseen")
    )


def test_state_retains_only_recent_intervals_and_open_alerts(
    spark, study_dir, tmp_path
):
    bulk_reads = [
        (7, 1, at_time("09:00") + timedelta(minutes=11 * step), "R1_A.txt")
        for step in range(1000)
    ]
    study = Study.open(spark, study_dir)
    run_incremental_batches(
        UnseenAlerts,
        study,
        tmp_path,
        make_reads(1, "09:00@4") + make_reads(2, "09:00@4 09:01@1"),
        bulk_reads,
    )

    state_df = spark.read.format("statestore").load(
        f"{tmp_path}/out/checkpoints/result"
    )
    state_sizes = dict(
        rows_of(state_df.select("key.tag", F.size("value.groupState.stretches")))
    )
    assert (
        state_sizes.keys() == {1, 7} and state_sizes[1] == 1 and state_sizes[7] <= 144
    )


def test_timestamps_outside_timer_range_do_not_drop_alerts(spark, study_dir, tmp_path):
    early_reads = make_reads(1, "09:00@4", date(1899, 12, 30))
    later_reads = make_reads(1, "09:00@4") + make_reads(2, "09:00@1", date(9999, 1, 1))
    *_, result = run_incremental_batches(
        UnseenAlerts,
        Study.open(spark, study_dir),
        tmp_path,
        early_reads,
        later_reads + make_reads(1, "09:01@4"),
    )
    assert result == [
        (2, "unseen", 1, 4, at_time("09:00"), None),
        (4, "late", 1, 4, at_time("09:01"), None),
    ]


def test_streaming_queries_recover_batches_that_failed_in_either_stage(
    spark, study_dir, tmp_path, monkeypatch
):
    def fail_after(func):
        def wrapper(*args):
            func(*args)
            raise RuntimeError("killed")

        return wrapper

    rows = make_detections(
        make_reads(1, "09:00@4 09:30@4"),
        make_reads(2, "09:00@4", date(2022, 8, 1)),
        make_reads(3, "10:00@1"),
    )
    write_table(tmp_path / "feed/first.parquet", "detections", rows[:3])
    job = UnseenAlerts(Study.open(spark, study_dir), f"{tmp_path}/out")
    for cls, method_name in ((UnseenAlerts, "_hand_on"), (StoredTable, "upsert")):
        with monkeypatch.context() as patch, pytest.raises(Exception, match="killed"):
            patch.setattr(cls, method_name, fail_after(getattr(cls, method_name)))
            job.catch_up(job.read_feed(f"{tmp_path}/feed"))

    write_table(tmp_path / "feed/second.parquet", "detections", rows[3:])
    for query in job.start(job.read_feed(f"{tmp_path}/feed")):
        query.processAllAvailable()
        query.stop()
    assert rows_of(job.result()) == reference_alerts(
        rows, timedelta(minutes=10), timedelta(hours=24)
    )
    assert rows_of(job.result(), "kind") == [("late",), ("unseen",), ("unseen",)]
