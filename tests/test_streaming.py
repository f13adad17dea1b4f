"""Tests for streaming tables with late-arriving reads, restarts and replayed batches."""

from __future__ import annotations

import re
from datetime import date

import pytest

from fishladder import StoredTable, Study, streaming
from fishladder.operators import skew
from fishladder.scratch import Workspace
from tests.support import (
    at_time,
    make_log_lines,
    run_incremental_batches,
    make_detections,
    make_period,
    rows_of,
    get_file_mtimes,
    make_reads,
    unreadable,
    write_study,
    write_table,
    get_modified_folders,
)

AUGUST = {day: date(2022, 8, day) for day in range(1, 32)}


@pytest.fixture(scope="module")
def study(spark, tmp_path_factory):
    study_dir = write_study(
        tmp_path_factory.mktemp("live"),
        periods=[
            make_period(11, "100", "09:00", "12:00", configuration=500),
            make_period(51, "100", "09:00", "12:00", AUGUST[20], configuration=500),
            make_period(11, "100", "09:00", "11:00", calendar="two_hour"),
            make_period(12, "MDB", "11:00", "13:00", calendar="two_hour"),
        ],
        roster=[(1, 11)],
        subjects=[(2, "R", None, None, None)],
        excluded_tags=[(99, "test")],
    )
    return Study.open(spark, study_dir, tag_buckets=3)


def test_late_read_merges_two_runs(study, tmp_path):
    initial_reads = (
        make_reads(1, "09:00:00@1 09:01:20@2")
        + make_reads(2, "09:00@1")
        + make_reads(99, "09:00@1")
    )
    before, after = run_incremental_batches(
        streaming.LiveRuns, study, tmp_path, initial_reads, make_reads(1, "09:00:40@3")
    )
    assert len(before) == 3
    assert after == [
        (1, at_time("09:00"), at_time("09:01:20"), 3, 3),
        (2, at_time("09:00"), at_time("09:00"), 1, 1),
    ]


def test_late_read_splits_presence(study, tmp_path):
    before, after = run_incremental_batches(
        streaming.LivePresences,
        study,
        tmp_path,
        make_reads(1, "09:00@4 11:00@5"),
        make_reads(1, "10:00@1"),
    )
    assert before == [(1, at_time("09:00"), at_time("11:00"), 2, 1, 5, 5)]
    assert [presence[1:5] for presence in after] == [
        (at_time(time), at_time(time), 1, 0) for time in ("09:00", "10:00", "11:00")
    ]


def test_late_read_merges_runs_across_midnight(study, tmp_path):
    initial_reads = make_reads(1, "23:59:20@1") + make_reads(1, "00:00:30@2", AUGUST[4])
    *_, after = run_incremental_batches(
        streaming.LiveRuns,
        study,
        tmp_path,
        initial_reads,
        make_reads(1, "23:59:55@1"),
        make_reads(1, "00:01@3", AUGUST[4]),
    )
    assert after == [(1, at_time("23:59:20"), at_time("00:01", AUGUST[4]), 4, 3)]


def test_late_read_updates_presences_weeks_apart(study, tmp_path):
    initial_reads = (
        make_reads(1, "09:00@4")
        + make_reads(2, "09:00@9")
        + [*make_reads(1, "10:00@5", AUGUST[20]), *make_reads(2, "10:00@5", AUGUST[20])]
    )
    late_reads = make_reads(1, "10:00@1", AUGUST[10]) + make_reads(
        2, "10:00@6", AUGUST[10]
    )
    before, after = run_incremental_batches(
        streaming.LivePresences, study, tmp_path, initial_reads, late_reads
    )
    assert [(tag, start.day, stop.day) for tag, start, stop, *_ in before] == [
        (1, 3, 20),
        (2, 3, 3),
        (2, 20, 20),
    ]
    spans = [(tag, start.day, stop.day) for tag, start, stop, *_ in after]
    assert spans == [(1, 3, 3), (1, 10, 10), (1, 20, 20), (2, 3, 3), (2, 10, 20)]


@pytest.mark.parametrize(
    "job_class",
    [
        streaming.LiveRuns,
        streaming.LivePresences,
        streaming.AntennaActivity,
        streaming.FullPassages,
    ],
)
def test_batch_does_not_read_or_write_unrelated_day_partitions(
    study, tmp_path, job_class
):
    initial_detections = make_detections(
        *(make_reads(1, "09:00:00@1 09:00:30@12", AUGUST[day]) for day in range(11, 18))
    )
    write_table(tmp_path / "feed/season.parquet", "detections", initial_detections)
    job = job_class(study, f"{tmp_path}/out")
    output_dir = tmp_path / "out"
    job.catch_up(job.read_feed(f"{tmp_path}/feed"))

    mtimes_before = get_file_mtimes(output_dir)
    rows_before = rows_of(job.result())
    write_table(
        tmp_path / "feed/late.parquet",
        "detections",
        [(99, *make_reads(1, "09:00:40@12", AUGUST[14])[0])],
    )
    with unreadable(
        output_dir / path
        for path in mtimes_before
        if re.search("/day=2022-08-1[1267]", str(path))
    ):
        job.catch_up(job.read_feed(f"{tmp_path}/feed"))
    assert set(
        re.findall(
            "day=2022-08-(..)", str(get_modified_folders(mtimes_before, output_dir))
        )
    ) == {"14"}
    assert (
        len(rows_of(job.result())) == len(rows_before)
        and rows_of(job.result()) != rows_before
    )


def test_late_read_moves_peak_time_earlier(study, tmp_path):
    results = run_incremental_batches(
        streaming.BestAscents,
        study,
        tmp_path,
        make_reads(1, "10:00@5 10:10@2 11:30@9"),
        make_reads(1, "09:30@5"),
    )
    assert results[-1] == [
        (1, 11, 5, at_time("09:30"), at_time("09:30"), at_time("10:10"), 3)
    ]


def test_late_entry_read_updates_passage_start(study, tmp_path):
    initial_reads = make_reads(
        1, "09:04:00@1 09:05:30@12 09:06:00@12 09:06:01@12"
    ) + make_reads(2, "09:00@1 09:00@12")
    before, after = run_incremental_batches(
        streaming.FullPassages,
        study,
        tmp_path,
        initial_reads,
        make_reads(1, "09:05:10@1"),
    )
    assert before == [(1, at_time("09:04"), at_time("09:05:30"), 90, 2)]
    assert after == [(1, at_time("09:05:10"), at_time("09:05:30"), 20, 3)]


def test_counts_distinct_fish_per_window_across_batches(study, tmp_path):
    late_reads = make_reads(1, "09:01@1") + make_reads(2, "09:05@1")
    assert run_incremental_batches(
        streaming.AntennaActivity, study, tmp_path, make_reads(1, "09:04@1"), late_reads
    )[-1] == [
        (at_time("08:55"), at_time("09:05"), 1, 2, 1),
        (at_time("09:00"), at_time("09:10"), 1, 3, 2),
        (at_time("09:05"), at_time("09:15"), 1, 1, 1),
    ]


def test_deduplicates_reads_within_and_across_batches(study, tmp_path):
    overlapping_reads = make_reads(1, "09:00@1 09:00@2", source_file="copy")
    results = run_incremental_batches(
        streaming.DistinctReads,
        study,
        tmp_path,
        make_reads(1, "09:00@1 09:00@1"),
        overlapping_reads,
    )
    assert results[-1] == [
        (1, 1, at_time("09:00"), 1, "R1_A.txt"),
        (1, 2, at_time("09:00"), 4, "copy"),
    ]


def test_alerts_once_per_off_roster_tag_on_arrival(study, tmp_path):
    initial_reads = make_reads(1, "10:00@1") + make_reads(2, "08:00@1 10:00@3")
    late_reads = make_reads(2, "09:30@1") + make_reads(3, "09:40@2")
    before, after = run_incremental_batches(
        streaming.OffRosterAlerts, study, tmp_path, initial_reads, late_reads
    )
    assert before == [(2, 11, 3, at_time("10:00"), 3, "R1_A.txt", True)]
    assert after == [*before, (3, 11, 5, at_time("09:40"), 2, "R1_A.txt", False)]


@pytest.mark.parametrize(
    ("job_class", "failing_step"),
    [
        (streaming.LiveRuns, (Workspace, "__exit__")),
        (streaming.BestAscents, (Workspace, "__exit__")),
        (streaming.LivePresences, (streaming.LivePresences, "_presences")),
        (streaming.AntennaActivity, (StoredTable, "upsert")),
    ],
)
def test_batch_replay_after_crash_is_idempotent(
    study, tmp_path, monkeypatch, job_class, failing_step
):
    def crash(*_, **__):
        raise RuntimeError("killed")

    with monkeypatch.context() as patch, pytest.raises(Exception, match="killed"):
        patch.setattr(*failing_step, crash)
        run_incremental_batches(
            job_class, study, tmp_path, make_reads(1, "09:00:00@1 09:00:10@2")
        )

    write_table(
        tmp_path / "feed/later.parquet",
        "detections",
        [(3, 1, 2, at_time("09:00:20"), "R1_A.txt")],
    )
    job = job_class(study, f"{tmp_path}/out")
    job.catch_up(job.read_feed(f"{tmp_path}/feed"))
    windows_per_read = 2 if job_class is streaming.AntennaActivity else 1
    assert sum(row.n_reads for row in job.result().collect()) == 3 * windows_per_read


def test_lines_are_ingested_or_quarantined_exactly_once(study, tmp_path):
    # The second and third lines are deliberately malformed.
    lines = [
        '2,"00000000000001",44776.375',
        "???",
        '2,"00000000000001",soon',
        '2,"00000000000099",44776.375',
    ]
    for name in ("A", "B"):
        write_table(
            tmp_path / f"feed/{name}.parquet", "log_lines", make_log_lines(name, *lines)
        )
        job = streaming.LiveLogIngest(study, f"{tmp_path}/out")
        job.catch_up(job.read_feed(f"{tmp_path}/feed"))

    assert rows_of(job.result()) == [
        (name, 1, 1, 2, at_time("09:00"), 11, "100", 500) for name in "AB"
    ]
    assert (tmp_path / "out/reads/read_date=2022-08-03").is_dir()
    quarantine = study.spark.read.parquet(f"{tmp_path}/out/quarantine")
    assert (
        rows_of(quarantine, "line_no", "reason")
        == [(2, "garbled")] * 2 + [(3, "no_time")] * 2
    )


def test_fish_count_parallelism_scales_with_history_size(study, tmp_path, monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 4)
    reads = [
        read
        for tag in range(10)
        for read in make_reads(tag, "09:01@1 09:21@2 09:41@3 10:01@4")
    ]
    (windows,) = run_incremental_batches(
        streaming.AntennaActivity, study, tmp_path, reads
    )
    assert [window[3:] for window in windows] == [(10, 10)] * 8

    job = streaming.AntennaActivity(study, f"{tmp_path}/out")
    assert (
        job._windows(
            job.table.read().select("window_start", "antenna", "day")
        ).rdd.getNumPartitions()
        > 80 / 4
    )


def test_deduplication_avoids_join_with_previously_emitted_reads(
    study, tmp_path, monkeypatch, capsys
):
    original_append = StoredTable.append
    monkeypatch.setattr(
        StoredTable,
        "append",
        lambda table, rows, label: rows.explain()
        or original_append(table, rows, label),
    )
    results = run_incremental_batches(
        streaming.DistinctReads,
        study,
        tmp_path,
        make_reads(1, "09:00@1"),
        make_reads(1, "09:00@1 10:00@1 10:00@1"),
    )
    assert results[-1] == [
        (1, 1, at_time("09:00"), 1, "R1_A.txt"),
        (1, 1, at_time("10:00"), 3, "R1_A.txt"),
    ]
    plan = capsys.readouterr().out.rsplit("Physical Plan", 1)[1]
    assert "Join" not in plan and plan.count("Exchange") == 2
