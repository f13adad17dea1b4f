"""End-to-end tests for batch jobs, from input files to stored tables, including crashes, restarts and reruns."""

from __future__ import annotations

import csv
import gzip
import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from fishladder import Study, run_study
from fishladder.cli import main
from fishladder.jobs import ingest
from fishladder.jobs.archive import (
    UNDATED_PARTITIONS,
    Archive,
    compact_reads,
    with_change_kind,
)
from fishladder.jobs.corrections import CorrectableExport
from fishladder.jobs.exports import describe_exports
from fishladder.jobs.ingest import LogIngest
from fishladder.operators.products import ATTEMPT_RATE_COLUMNS
from fishladder.scratch import create_small_df, spool
from fishladder.sources.tables import StoredTable, hash_bucket
from tests.support import (
    at_time,
    make_detections,
    make_period,
    read_parquet_rows,
    rows_of,
    to_serial_date,
    get_file_mtimes,
    make_reads,
    unreadable,
    write_study,
    write_table,
    get_modified_folders,
)

MODES = ["attempt_rate", "max_ascent", "video"]


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


def stop(*_):
    raise SimulatedCrash


def write_download(path: Path, *reads: tuple) -> None:
    # The "???" line is a synthetic corrupt record.
    lines = [
        f'{antenna},"{tag:014d}",{to_serial_date(ts)}' for tag, antenna, ts, _ in reads
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(
        "\r\n".join(
            ['0,0,"Start Time = 08-03-22 08:00:00"', "Antenna", "???", *lines, "0,0,0"]
        ).encode()
    )


@pytest.fixture
def study_dir(tmp_path):
    folder = tmp_path / "study"
    write_download(
        folder / "downloads/R1_A.txt", *make_reads(1, "09:09:00@1 09:09:27@2")
    )
    write_download(folder / "downloads/R1_B.txt", *make_reads(1, "09:18:00@1"))
    trial_template = (
        "11,2022-08-03,2022-08-03 09:00,2022-08-03 {},2022-08-03 09:00,100,0,15"
    )
    sheets = {
        "periods": [
            "calendar,trial,trial_date,trial_start,trial_stop,risk_origin,flow,configuration,temp",
            "full," + trial_template.format("12:00"),
            "two_hour," + trial_template.format("11:00"),
        ],
        "subjects": [
            "tag,species,fork_length,weight,capture_ts",
            "1,R,150,,2022-08-01",
            "2,K,160,,2022-08-01",
        ],
        "roster": ["tag,trial", "1,11", "2,11", "2,11", ",11"],
        "cameras": ["trial,video_start", "11,2022-08-03 09:05"],
        "antennas": ["antenna,distance", "1,0.2", "2,0.9"],
    }
    for name, lines in sheets.items():
        (folder / f"{name}.csv").write_text("\n".join(lines))
    return folder


def test_restart_skips_completed_exports_and_writes_remaining_ones(
    spark, study_dir, tmp_path
):
    args = (spark, str(study_dir), f"{tmp_path}/out", MODES)
    with pytest.raises(SimulatedCrash):
        run_study(*args, on_export=stop)
    assert not (tmp_path / "out/max_ascent").exists()
    mtimes_before = get_file_mtimes(tmp_path / "out")
    exports = run_study(*args)

    assert get_modified_folders(mtimes_before, tmp_path / "out") == {
        "max_ascent",
        "video",
    }
    assert rows_of(
        describe_exports(exports), "mode", "n_rows", "n_tags", "last_stop"
    ) == [
        ("attempt_rate", 4, 2, at_time("09:18")),
        ("max_ascent", 1, 1, at_time("09:09:27")),
        ("video", 1, 1, at_time("09:09:27")),
    ]
    quarantine_dir = f"{tmp_path}/out/quarantine"
    lines_df, sheets_df = (
        StoredTable.open(spark, f"{quarantine_dir}/{name}").read()
        for name in ("lines", "sheets")
    )
    assert rows_of(lines_df) == [
        ("R1_A.txt", 3, "???", "garbled"),
        ("R1_B.txt", 3, "???", "garbled"),
    ]
    assert rows_of(sheets_df) == [
        ("roster", "null_key", 1, '{"trial":11}'),
        ("roster", "repeat", 1, '{"tag":2,"trial":11}'),
    ]


def test_rerun_overwrites_export_when_config_or_inputs_change(
    spark, study_dir, tmp_path, capsys
):
    def run_and_read_waits(*options):
        main(["run", str(study_dir), f"{tmp_path}/out", "--format", "csv", *options])
        folder = Path(capsys.readouterr().out.removeprefix("attempt_rate: ").strip())
        rows = (
            row
            for part in sorted(folder.glob("*.csv"))
            for row in csv.DictReader(part.read_text().splitlines())
        )
        return [(row["tag"], row["stop_min"]) for row in rows]

    assert run_and_read_waits() == [
        ("1", "9.0"),
        ("1", "18.0"),
        ("1", "180.0"),
        ("2", "180.0"),
    ]
    assert run_and_read_waits("--gap", "600") == [
        ("1", "9.0"),
        ("1", "180.0"),
        ("2", "180.0"),
    ]
    write_download(study_dir / "downloads/R2_A.txt", *make_reads(2, "09:27@1"))
    assert run_and_read_waits("--gap", "600") == [
        ("1", "9.0"),
        ("1", "180.0"),
        ("2", "27.0"),
        ("2", "180.0"),
    ]


def test_invalid_requests_raise_before_writing_output(spark, study_dir, tmp_path):
    args = (spark, str(study_dir), f"{tmp_path}/out")
    with pytest.raises(ValueError, match="unknown mode"):
        run_study(*args, ["attempt_rate", "furthest"])
    with pytest.raises(ValueError, match="unknown format"):
        run_study(*args, file_format="xls")
    with pytest.raises(ValueError, match="unknown categories"):
        run_study(*args, kept_categories={"video": [0, 9]})
    with pytest.raises(ValueError, match="two meanings.*MDB"):
        run_study(*args, end_buffers=["EDB", "MDB"])
    (study_dir / "cameras.csv").write_text("trial\n11\n")
    with pytest.raises(ValueError, match="video_start"):
        run_study(*args, MODES)
    assert not (tmp_path / "out").exists()


def test_ingest_recovers_from_crash_between_data_write_and_ledger_commit(
    spark, study_dir, tmp_path, monkeypatch
):
    args = (spark, f"{study_dir}/downloads", f"{tmp_path}/out")
    crashed_job = LogIngest(*args, files_per_batch=1)
    first_batch, second_batch = crashed_job.pending_batches()
    crashed_job.record(first_batch, crashed_job.store(first_batch))
    crashed_job.store(second_batch)

    # The first download is already in the ledger, so the restart must ignore this change.
    write_download(study_dir / "downloads/R1_A.txt", *make_reads(7, "10:30@1"))
    # These files sort first, so the restart does not begin with the interrupted batch.
    (study_dir / "downloads/R0_A.txt.gz").write_bytes(gzip.compress(b""))
    (study_dir / "downloads/R0_B.txt").touch()
    list_calls = []
    list_downloads = ingest.list_downloads
    monkeypatch.setattr(
        ingest,
        "list_downloads",
        lambda *args: list_calls.append(args) or list_downloads(*args),
    )
    restarted_job = LogIngest(*args, files_per_batch=1)
    restarted_job.run()

    assert len(list_calls) == 1 and not list(restarted_job.pending_batches())
    assert rows_of(
        restarted_job.summary(),
        "source_file",
        "status",
        "n_lines",
        "n_stored",
        "last_ts",
    ) == [
        ("R0_A.txt.gz", "no_reads", 0, 0, None),
        ("R0_B.txt", "no_reads", 0, 0, None),
        ("R1_A.txt", "usable", 6, 2, at_time("09:09:27")),
        ("R1_B.txt", "usable", 5, 1, at_time("09:18")),
    ]
    stored_rows = read_parquet_rows(tmp_path / "out/reads", "source_file", "line_no")
    assert stored_rows == [("R1_A.txt", 4), ("R1_A.txt", 5), ("R1_B.txt", 4)]
    assert spark.read.parquet(f"{tmp_path}/out/quarantine").count() == 2
    assert (tmp_path / "out/reads/batch=1/read_date=2022-08-03").is_dir()


def test_refresh_touches_only_affected_partitions_and_is_idempotent(
    no_guessing, tmp_path, monkeypatch
):
    unaffected_reads = [
        make_reads(tag, "10:00@1", source_file=f"other {tag % 13}")
        for tag in range(100, 160)
    ]
    affected_reads = make_reads(
        1, "09:10:00@1 09:11:00@1", source_file="A"
    ) + make_reads(3, "09:30@1", source_file="B")
    detections = make_detections(
        affected_reads, make_reads(2, "09:20@1", source_file="A"), *unaffected_reads
    )
    periods = [make_period(11, "100", "09:00", "12:00")]
    study = Study.open(
        no_guessing, write_study(tmp_path, detections=detections, periods=periods)
    )
    archive_dir = tmp_path / "archive"
    archive = Archive(no_guessing, str(archive_dir))
    archive.seed(study.table("detections"), n_buckets=6)
    archive.build_attempts(study)
    previous_df = spool(archive.attempts.read(), "earlier")
    mtimes_before = get_file_mtimes(archive_dir)
    schema = (
        "source_file string, line_no bigint, tag bigint, antenna int, ts timestamp_ntz"
    )
    refetched_df = create_small_df(
        no_guessing,
        [("B", 3, 1, 4, at_time("09:10:30")), ("B", 4, 4, 2, at_time("09:40"))],
        schema,
    )

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(archive, "_store", stop)
        archive.refresh(study, refetched_df)
    assert archive.reads.read().count() == len(detections)

    keys_df = create_small_df(
        no_guessing, [(tag, "B") for tag in (1, 3, 4)], "tag bigint, source_file string"
    )
    partitions = rows_of(
        keys_df.select(
            hash_bucket("tag", 6), -1 - hash_bucket("source_file", UNDATED_PARTITIONS)
        )
    )
    required_dirs = {
        name
        for bucket, day in partitions
        for name in (f"tag_bucket={bucket}", f"file_day={day}")
    }
    with unreadable(
        archive_dir / path
        for path in mtimes_before
        if not {"fish_days", *required_dirs} & set(path.parts)
    ):
        archive.refresh(study, refetched_df)
    expected_dirs = {
        name
        for bucket, day in partitions
        for name in (f"attempts/2022-08-01/{bucket}", f"reads/{day}/{bucket}")
    }
    modified_dirs = {
        re.sub(r"\w+=", "", name)
        for name in get_modified_folders(mtimes_before, archive_dir)
    }
    assert {
        name for name in modified_dirs if not name.startswith("fish_days")
    } == expected_dirs

    archive.refresh(study, refetched_df)
    changes_df = with_change_kind(
        archive.attempts.read(), previous_df, ["tag", "presence"]
    ).where("tag < 100")
    assert rows_of(changes_df, "tag", "presence", "max_antenna", "change_kind") == [
        (1, 1, 4, "updated"),
        (1, 2, 1, "deleted"),
        (2, 1, 1, "unchanged"),
        (3, 1, 1, "deleted"),
        (4, 1, 2, "inserted"),
    ]
    rows = read_parquet_rows(archive_dir / "reads", "source_file", "origin")
    assert rows[:5] == [("A", "archive")] * 3 + [("B", "log")] * 2 and len(
        rows
    ) == 5 + len(unaffected_reads)


def test_sheet_corrections_update_export_and_log_changes(spark, tmp_path):
    periods = [
        make_period(11, "100", "09:00", "12:00"),
        make_period(13, "150", "13:00", "16:00"),
    ]
    subjects = [
        (tag, species, 150.0, None, None)
        for tag, species in enumerate("RRRkR", start=1)
    ]
    # Fish 1's second read is outside every period and inherits its trial from the first. Fish 2 has no attempts.
    reads = make_detections(
        make_reads(1, "11:00@1 12:30@1"),
        make_reads(3, "14:00@1"),
        make_reads(4, "14:00@1"),
    )
    sheets = {"periods": periods, "subjects": subjects, "roster": [(2, 11), (5, 13)]}
    study = Study.open(spark, write_study(tmp_path, detections=reads, **sheets))
    corrected_sheets = (
        study.table("periods").withColumn(
            "temp", F.when(F.col("trial") == 11, 18).otherwise(F.col("temp"))
        ),
        study.table("subjects")
        .where("tag != 5")
        .withColumn("species", F.upper("species")),
    )
    job = CorrectableExport(study, f"{tmp_path}/out")

    assert rows_of(
        job.correct(*corrected_sheets), "tag", "day_interval", "change_kind", "temp"
    ) == [
        *((1, interval, "updated", 18) for interval in (1, 2, 3)),
        (2, 1, "updated", 18),
        (4, 1, "inserted", 15),
        (4, 2, "inserted", 15),
        (5, 1, "deleted", 15),
    ]
    assert job.correct(*corrected_sheets).isEmpty()
    recomputed_df = study.with_sheets(
        periods=corrected_sheets[0], subjects=corrected_sheets[1]
    ).attempt_rate()
    assert read_parquet_rows(job.export.path, *ATTEMPT_RATE_COLUMNS) == rows_of(
        recomputed_df, *ATTEMPT_RATE_COLUMNS
    )


def test_compaction_sorts_files_and_quarantines_incomplete_rows(
    spark, awkward_study, tmp_path
):
    detections_df = Study.open(spark, awkward_study).table("detections")
    compacted = compact_reads(detections_df, str(tmp_path))

    tables = [
        pq.ParquetFile(path).read()
        for path in Path(compacted.path).glob("read_date=*/*.parquet")
    ]
    assert all(
        table.equals(table.sort_by([("tag", "ascending"), ("ts", "ascending")]))
        for table in tables
    )
    quarantined_rows = rows_of(
        StoredTable.open(spark, f"{tmp_path}/quarantine").read(), "reason"
    )
    assert set(quarantined_rows) == {("null_tag",), ("null_antenna",), ("null_ts",)}
    assert (
        sum(sum(table["n_copies"].to_pylist()) for table in tables)
        + len(quarantined_rows)
        == detections_df.count()
    )


def test_cli_lists_and_runs_queries(spark, study_dir, tmp_path, capsys):
    main(["list"])
    assert "log_manifest" in capsys.readouterr().out
    main(["query", "log_manifest", str(study_dir), f"{tmp_path}/out"])
    assert rows_of(spark.read.parquet(capsys.readouterr().out.strip()), "n_reads") == [
        (1,),
        (2,),
    ]


def test_cli_runs_ingest_and_streaming_jobs(spark, study_dir, tmp_path, capsys):
    main(["ingest", f"{study_dir}/downloads", f"{tmp_path}/ingested"])
    assert "|usable|    2|" in capsys.readouterr().out

    for seq, *read in make_detections(make_reads(1, "09:00:00@1 09:00:30@2")):
        write_table(tmp_path / f"feed/{seq}.parquet", "detections", [(seq, *read)])
    main(
        [
            "watch",
            "runs",
            str(study_dir),
            f"{tmp_path}/feed",
            f"{tmp_path}/live",
            "--files-per-batch",
            "1",
        ]
    )
    runs_table = StoredTable.open(spark, f"{tmp_path}/live/result")
    assert runs_table.last_label() == "batch-1"
    assert rows_of(runs_table.read(), "run_start", "run_stop") == [
        (at_time("09:00"), at_time("09:00:30"))
    ]
