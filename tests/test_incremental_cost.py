"""Test that I/O for merges, refreshes, corrections and streaming batches is proportional to the data changed."""

from __future__ import annotations

import random
import re
from datetime import date, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from fishladder import StoredTable, Study, streaming
from fishladder.jobs.archive import Archive
from fishladder.jobs.corrections import CorrectableExport
from fishladder.operators import skew
from fishladder.operators.products import ATTEMPT_RATE_COLUMNS
from fishladder.scratch import create_small_df
from fishladder.sources import tables
from tests.support import (
    at_time,
    run_incremental_batches,
    make_detections,
    make_period,
    read_parquet_rows,
    rows_of,
    get_file_mtimes,
    make_reads,
    unreadable,
    write_study,
    write_table,
)

DAYS = [date(2022, 8, 1) + timedelta(days=offset) for offset in range(20)]
CLEAN_READ_SCHEMA = (
    "source_file string, line_no bigint, tag bigint, antenna int, ts timestamp_ntz"
)
SHARED_TAG = 7


def count_parquet_rows(folder: Path, files) -> int:
    return sum(pq.read_metadata(folder / path).num_rows for path in files)


def get_rewritten_and_new_files(
    mtimes_before: dict[Path, int], folder: Path
) -> tuple[list[Path], list[Path]]:
    """Return the files rewritten and the files added since the ``mtimes_before`` snapshot."""
    mtimes = get_file_mtimes(folder)
    return [path for path in mtimes_before if mtimes[path] != mtimes_before[path]], [
        path for path in mtimes if path not in mtimes_before
    ]


def day_of_reads(number: int) -> list[tuple]:
    """Build one day of reads for ten tags that are active for two days each, plus one that is read every day."""
    day = DAYS[number]
    source_file = f"R1_{DAYS[number]:%y%m%d}A.txt"
    tags = [SHARED_TAG, *range(100 + 5 * number, 110 + 5 * number)]
    return [
        read
        for tag in tags
        for read in make_reads(
            tag, "09:10:00@1 09:10:10@2 09:10:20@3 11:00@1", day, source_file
        )
    ]


@pytest.fixture
def season(spark, tmp_path):
    periods = [
        make_period(trial, "100", "09:00", "12:00", day)
        for trial, day in enumerate(DAYS)
    ]
    subjects = [(tag, "R", 150.0, None, None) for tag in range(300)]
    detections = make_detections(*map(day_of_reads, range(19)))
    return Study.open(
        spark,
        write_study(
            tmp_path, detections=detections, periods=periods, subjects=subjects
        ),
    )


def test_upsert_rewrites_only_files_with_stale_rows_and_writes_no_success_marker(
    spark, tmp_path, monkeypatch
):
    def make_df(*names: str):
        return create_small_df(
            spark, [(name, 1) for name in names], "name string, part int"
        )

    folder = tmp_path / "table"
    table = StoredTable(spark, str(folder), ["part"])
    table.replace(make_df("a", "b"))
    mtimes_before = get_file_mtimes(folder)
    table.upsert(make_df("c", "d"), stale=make_df("c", "d"))
    table.upsert(make_df("e"), stale=make_df("c"))
    assert not get_rewritten_and_new_files(mtimes_before, folder)[
        0
    ] and read_parquet_rows(folder, "name") == [("a",), ("b",), ("d",), ("e",)]

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(tables, "copy_files", lambda *_: 1 / 0)
        table.replace(make_df("f"))
    assert (
        not list(folder.rglob("*SUCCESS*"))
        and "copies" in (folder / "_table.json").read_text()
    )
    with pytest.raises(FileNotFoundError):
        table.label()


def test_new_day_refresh_is_append_only_and_reads_only_affected_tags(
    spark, season, tmp_path
):
    folder = tmp_path / "archive"
    archive = Archive(spark, str(folder))
    archive.seed(season.table("detections"))
    archive.build_attempts(season)
    mtimes_before = get_file_mtimes(folder)
    batch = [
        (source_file, line_no, *read)
        for line_no, (*read, source_file) in enumerate(day_of_reads(19))
    ]

    required_pattern = re.compile(
        "fish_days|tag_bucket=-1|file_day=220819|week=2022-08-15"
    )
    pruned_files = [
        path for path in mtimes_before if not required_pattern.search(str(path))
    ]
    assert (
        count_parquet_rows(
            folder, (path for path in pruned_files if path.parts[0] == "reads")
        )
        == 18 * 40
    )
    with unreadable(folder / path for path in pruned_files):
        archive.refresh(season, create_small_df(spark, batch, CLEAN_READ_SCHEMA))

    rewritten_files, new_files = get_rewritten_and_new_files(mtimes_before, folder)
    assert (
        not rewritten_files
        and count_parquet_rows(folder, new_files) == len(batch) + 2 * 11 + 11
    )
    write_table(
        tmp_path / "all/detections.parquet",
        "detections",
        make_detections(*map(day_of_reads, range(20))),
    )
    recomputed_df = season.with_rows(
        spark.read.parquet(f"{tmp_path}/all/detections.parquet")
    ).attempts()
    assert rows_of(archive.attempts.read(), *recomputed_df.columns) == rows_of(
        recomputed_df
    )

    mtimes_before = get_file_mtimes(folder)
    with unreadable(
        folder / path
        for path in mtimes_before
        if re.search("file_day=(?!220820)", str(path))
    ):
        archive.merge(create_small_df(spark, batch[4:], CLEAN_READ_SCHEMA))
    assert (
        count_parquet_rows(
            folder, sum(get_rewritten_and_new_files(mtimes_before, folder), [])
        )
        == len(batch) - 4
    )


def test_single_tag_correction_reads_one_bucket_and_skips_archive(season, tmp_path):
    folder = tmp_path / "out"
    periods_df = season.table("periods")
    subjects_df = season.table("subjects")
    job = CorrectableExport(season, str(folder))
    assert job.correct(periods_df, subjects_df).isEmpty()
    mtimes_before = get_file_mtimes(folder)
    n_stored = job.export.read().count()
    target_partition = (
        f"tag_bucket={job.export.read().where('tag = 150').first().tag_bucket}"
    )

    corrected_subjects_df = subjects_df.withColumn(
        "fork_length", F.when(F.col("tag") == 150, 160).otherwise(F.col("fork_length"))
    )
    bucketed_files = (
        folder / path
        for path in mtimes_before
        if path.parts[0] in ("slots", "export", "fish_days")
    )
    with unreadable(
        [
            tmp_path / "detections.parquet",
            *(path for path in bucketed_files if target_partition not in path.parts),
        ]
    ):
        assert set(
            rows_of(
                job.correct(periods_df, corrected_subjects_df), "tag", "change_kind"
            )
        ) == {(150, "updated")}
    written_files = [
        path
        for files in get_rewritten_and_new_files(mtimes_before, folder)
        for path in files
        if path.parts[0] == "export"
    ]
    assert 0 < count_parquet_rows(folder, written_files) < n_stored / 5


def test_moved_period_boundaries_split_stored_slots(season, tmp_path):
    job = CorrectableExport(season, f"{tmp_path}/out")
    subjects_df = season.table("subjects")
    for start in ("09:10:05", "09:10:15"):
        new_start = F.when(
            F.col("trial") == 4,
            F.lit(str(at_time(start, DAYS[4]))).cast("timestamp_ntz"),
        )
        periods_df = season.table("periods").withColumn(
            "trial_start", new_start.otherwise(F.col("trial_start"))
        )
        assert not job.correct(periods_df, subjects_df).isEmpty()
        recomputed_df = season.with_sheets(periods=periods_df).attempt_rate()
        assert read_parquet_rows(job.export.path, *ATTEMPT_RATE_COLUMNS) == rows_of(
            recomputed_df, *ATTEMPT_RATE_COLUMNS
        )


@pytest.mark.parametrize("job_class", [streaming.LiveRuns, streaming.LivePresences])
def test_batch_with_late_and_current_reads_is_append_only_and_skips_intervening_days(
    season, tmp_path, job_class
):
    (initial_rows,) = run_incremental_batches(
        job_class,
        season,
        tmp_path,
        [read for day_index in range(19) for read in day_of_reads(day_index)],
    )
    folder = tmp_path / "out"
    mtimes_before = get_file_mtimes(folder)
    reads = make_reads(SHARED_TAG, "10:00@1", DAYS[1]) + make_reads(
        SHARED_TAG, "10:00@1", DAYS[19]
    )
    write_table(
        tmp_path / "feed/two.parquet",
        "detections",
        [(9000 + i, *read) for i, read in enumerate(reads)],
    )

    job = job_class(season, str(folder))
    with unreadable(
        folder / path
        for path in mtimes_before
        if any(f"day={day}" in path.parts for day in DAYS[3:18])
    ):
        job.catch_up(job.read_feed(f"{tmp_path}/feed"))
    rewritten_files, new_files = get_rewritten_and_new_files(mtimes_before, folder)
    assert not rewritten_files and count_parquet_rows(folder, new_files) == (
        2 if job_class is streaming.LiveRuns else 2 + 2 + 1
    )
    assert job.result().count() == len(initial_rows) + 2


def test_presences_from_out_of_order_batches_match_single_batch(spark, tmp_path):
    rng = random.Random(11)
    periods = [
        make_period(trial, "100", "00:00", "23:59", day, configuration=500)
        for trial, day in enumerate(DAYS)
        if trial % 5
    ]
    study = Study.open(spark, write_study(tmp_path, periods=periods))
    times = ["00:00:00", "00:00:10", "09:00", "09:00:30", "15:00", "23:59:50"]
    reads = [
        (i % 40, rng.randint(1, 6), at_time(rng.choice(times), rng.choice(DAYS)), "R")
        for i in range(700)
    ]
    *_, incremental_rows = run_incremental_batches(
        streaming.LivePresences,
        study,
        tmp_path / "parts",
        reads[:500],
        reads[500:600],
        reads[600:],
    )
    assert [incremental_rows] == run_incremental_batches(
        streaming.LivePresences, study, tmp_path / "whole", reads
    )


def test_large_refresh_partially_aggregates_archive_before_shuffle(
    no_guessing, season, monkeypatch, capsys
):
    def explain_and_exchange(table, old_df, new_df, *args):
        new_df.explain()
        original_exchange(table, old_df, new_df, *args)

    study = Study.open(no_guessing, season.folder.path)
    original_exchange = StoredTable.exchange
    archive = Archive(no_guessing, f"{study.folder.path}/archive")
    archive.seed(study.table("detections"))
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 0)
    monkeypatch.setattr(StoredTable, "exchange", explain_and_exchange)
    batch = [
        (source_file, line_no, *read)
        for line_no, (*read, source_file) in enumerate(day_of_reads(19))
    ]
    archive.refresh(study, create_small_df(no_guessing, batch, CLEAN_READ_SCHEMA))

    plan_above_scan = capsys.readouterr().out.split("/archive/reads")[0]
    assert "partial_" in plan_above_scan.rsplit("Exchange hashpartitioning", 1)[1]
    assert archive.attempts.read().count() == 2 * 11 * len(DAYS)
