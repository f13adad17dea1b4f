"""Tests for reading downloaded logs and study sheets, and for persisting tables."""

from __future__ import annotations

import gzip
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from py4j.java_collections import JavaArray
from pyspark.errors import PySparkException

from fishladder import Study
from fishladder.scratch import (
    Workspace,
    collect_bounded,
    new_scratch_path,
    get_checkpoint_dir,
    create_small_df,
)
from fishladder.sources import downloads, tables
from fishladder.sources.study_folder import StudyFolder
from fishladder.sources.tables import StoredTable
from tests.support import (
    at_time,
    make_log_lines,
    read_parquet_rows,
    rows_of,
    get_file_mtimes,
    get_modified_folders,
)


@pytest.mark.parametrize("whole_file_bytes", [0, 10**6], ids=["split", "whole"])
def test_scan_preserves_source_file_and_line_number(
    spark, tmp_path, monkeypatch, whole_file_bytes
):
    monkeypatch.setattr(downloads, "WHOLE_FILE_BYTES", whole_file_bytes)
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "2k")
    long_file_lines = [f"line {number}" for number in range(2000)]
    (tmp_path / "long.txt").write_bytes("\r\n".join(long_file_lines).encode())
    (tmp_path / "blank end é+%20.txt").write_bytes(b"a\r\n\r\n")
    (tmp_path / "unix.txt").write_bytes(b"\n a\rb \n")
    # Synthetic line noise (invalid UTF-8).
    (tmp_path / "noise.txt").write_bytes(b"a\xff\r\nb\xe2\r\n")
    (tmp_path / "packed.txt.gz").write_bytes(gzip.compress(b"a\r\nb"))
    (tmp_path / "empty.txt").write_bytes(b"")

    assert rows_of(downloads.scan_logs(session, str(tmp_path))) == [
        *make_log_lines("blank end é+%20.txt", "a", ""),
        *make_log_lines("long.txt", *long_file_lines),
        *make_log_lines("noise.txt", "a\ufffd", "b\ufffd"),
        *make_log_lines("packed.txt.gz", "a", "b"),
        *make_log_lines("unix.txt", "", " a\rb "),
    ]


@pytest.mark.parametrize("whole_file_bytes", [0, 10**6], ids=["split", "whole"])
def test_scan_strips_leading_bom_and_preserves_file_names(
    spark, tmp_path, monkeypatch, whole_file_bytes
):
    monkeypatch.setattr(downloads, "WHOLE_FILE_BYTES", whole_file_bytes)
    text = "a\r\n\ufeffb"
    files = {
        "R1%5FA.txt": text,
        "R1_A.txt": f"\ufeff{text}",
        "R[1]*.gz": text,
        "R{1}.gz": f"\ufeff{text}",
    }
    for name, content in (files | {"only a mark": "\ufeff"}).items():
        (tmp_path / name).write_bytes(
            gzip.compress(content.encode())
            if name.endswith(".gz")
            else content.encode()
        )

    lines = [line for name in files for line in make_log_lines(name, "a", "\ufeffb")]
    assert rows_of(downloads.scan_logs(spark, str(tmp_path))) == lines
    assert sorted(downloads.list_downloads(spark, str(tmp_path))) == [
        *files,
        "only a mark",
    ]


def test_scan_opens_only_requested_files(spark, tmp_path):
    requested_names = [f"é +%20'{number}.txt" for number in range(12)]
    for name in requested_names:
        (tmp_path / name).write_text("line")
    # Deliberately corrupt archive: opening it would fail.
    (tmp_path / "other.gz").write_text("not compressed")
    paths = downloads.list_downloads(spark, str(tmp_path))
    assert downloads.scan_logs(
        spark, str(tmp_path), only=[paths[name] for name in requested_names]
    ).count() == len(requested_names)


def test_written_logs_round_trip(spark, awkward_study, tmp_path):
    lines = StudyFolder(spark, awkward_study).log_lines()
    downloads.write_logs(lines, f"{tmp_path}/new folder")
    assert rows_of(downloads.scan_logs(spark, f"{tmp_path}/new folder")) == rows_of(
        lines
    )
    with pytest.raises(FileExistsError):
        downloads.write_logs(lines, f"{tmp_path}/new folder")


def test_csv_sheets_are_read_by_column_name(spark, tmp_path):
    (tmp_path / "cameras.csv").write_text(
        "note,video_start,trial\nleft,2022-08-03 09:00:00.5,11\n,,13\n"
    )
    cameras = StudyFolder(spark, str(tmp_path)).read("cameras")
    assert cameras.dtypes == [("trial", "bigint"), ("video_start", "timestamp_ntz")]
    assert rows_of(cameras) == [(11, at_time("09:00:00.5")), (13, None)]


def test_invalid_sheets_raise_descriptive_errors(spark, tmp_path):
    (tmp_path / "roster.csv").write_text("tag\n1\n")
    (tmp_path / "antennas.csv").write_text("antenna,distance\n1,far\n")
    folder = StudyFolder(spark, str(tmp_path))
    with pytest.raises(ValueError, match="lacks the column.*trial"):
        folder.read("roster")
    with pytest.raises(Exception, match='antennas.csv(?s:.*)"far"'):
        folder.read("antennas").collect()
    with pytest.raises(FileNotFoundError, match="periods"):
        folder.read("periods")
    assert folder.read("excluded_tags").collect() == []


def test_reads_partitioned_parquet_and_rejects_missing_columns(spark, tmp_path):
    spark.sql("SELECT 1L AS tag, 11 AS trial").write.partitionBy("trial").parquet(
        f"{tmp_path}/roster.parquet"
    )
    spark.sql("SELECT 1 AS antenna").write.parquet(f"{tmp_path}/antennas.parquet")
    folder = StudyFolder(spark, str(tmp_path))
    assert rows_of(folder.read("roster")) == [(1, 11)]
    with pytest.raises(ValueError, match="lacks the column.*distance"):
        folder.read("antennas")


def test_config_merges_study_file_with_caller_overrides(spark, tmp_path):
    (tmp_path / "study.toml").write_text(
        'gap_s = 20\ntrial_flows = [80, 120]\nspecies = ["S", "T"]\n'
    )
    config = Study.open(spark, str(tmp_path), gap_s=30).config
    assert (config.gap_s, config.trial_flows, config.species) == (
        30,
        ("80", "120"),
        ("S", "T"),
    )
    with pytest.raises(ValueError, match="unknown setting"):
        Study.open(spark, str(tmp_path), gap=30)
    with pytest.raises(ValueError, match="positive"):
        Study.open(spark, str(tmp_path), gap_s=0)


def create_name_size_df(spark, *rows):
    return create_small_df(spark, rows, "name string, size int")


@pytest.mark.parametrize("file_format", ["parquet", "csv"])
def test_replace_overwrites_existing_rows(spark, tmp_path, file_format):
    table = StoredTable(spark, str(tmp_path), file_format=file_format)
    rows = [("", 1), (" padded ", None), ('a,"b"\nc', 2), (None, 3)]
    table.replace(create_name_size_df(spark, ("old", 0)))
    table.replace(create_name_size_df(spark, *rows))
    assert rows_of(StoredTable.open(spark, str(tmp_path)).read()) == rows


def test_replace_writes_plain_ordered_parquet_for_any_file_count(spark, tmp_path):
    table = StoredTable(spark, f"{tmp_path}/out put")
    for n_files in (3, 5, 2):
        table.replace(spark.range(10 * n_files, numPartitions=n_files))
        files = sorted(tmp_path.rglob("*.parquet"))
        assert [
            row for file in files for row in pq.read_table(file)["id"].to_pylist()
        ] == list(range(10 * n_files))
        assert spark.read.parquet(table.path).count() == 10 * n_files


def test_upsert_rewrites_only_affected_partitions(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), ["size"])
    table.upsert(
        create_name_size_df(spark, ("a", 1), ("b", 1), ("a", 2), ("c", 4)),
        create_name_size_df(spark),
    )
    mtimes_before = get_file_mtimes(tmp_path)
    table.upsert(
        create_name_size_df(spark, ("a", 3), ("d", 1)),
        stale=create_name_size_df(spark, ("a", 1), ("a", 2)),
    )
    table.append(create_name_size_df(spark, ("e", 3)), "last")

    expected = [("a", 3), ("b", 1), ("c", 4), ("d", 1), ("e", 3)]
    assert (
        read_parquet_rows(tmp_path, "name", "size")
        == rows_of(StoredTable.open(spark, str(tmp_path)).read())
        == expected
    )
    assert get_modified_folders(mtimes_before, tmp_path) == {
        "size=1",
        "size=2",
        "size=3",
    }
    assert table.last_label() == "last"


def test_rejects_directory_with_unmanaged_files_or_different_layout(spark, tmp_path):
    StoredTable(spark, f"{tmp_path}/own").replace(create_name_size_df(spark, ("a", 1)))
    with pytest.raises(ValueError, match="was written with"):
        StoredTable(spark, f"{tmp_path}/own", file_format="csv").replace(
            create_name_size_df(spark)
        )
    with pytest.raises(FileExistsError, match="did not write"):
        StoredTable(spark, str(tmp_path)).replace(create_name_size_df(spark))
    assert read_parquet_rows(tmp_path / "own", "name") == [("a",)]


def test_failed_write_leaves_table_unchanged_and_interrupted_copy_is_recovered(
    spark, tmp_path, monkeypatch
):
    table = StoredTable(spark, f"{tmp_path}/table", ["size"])
    table.replace(create_name_size_df(spark, ("a", 1), ("b", 1)))
    with pytest.raises(PySparkException):
        table.replace(
            spark.range(1).selectExpr(
                "string(raise_error('lost')) AS name", "1 AS size"
            )
        )
    assert [path.name for path in tmp_path.iterdir()] == [
        "table"
    ] and table.read().count() == 2

    def fail_mid_copy(_, path_prefix, copies):
        Path(path_prefix + copies[0][1]).write_text("half a file, made up for the test")
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(tables, "copy_files", fail_mid_copy)
        table.upsert(
            create_name_size_df(spark, ("c", 1)),
            stale=create_name_size_df(spark, ("a", 1)),
            label="stopped",
        )
    with pytest.raises(FileNotFoundError, match="not finished"):
        table.read()
    (tmp_path / "table/_table.json").write_text('{"half a record, made up for the test')
    assert table.last_label() == "stopped" and read_parquet_rows(
        table.path, "name"
    ) == [("b",), ("c",)]


def test_workspace_is_deleted_on_exit(spark):
    with Workspace(spark, "test") as workspace:
        (file,) = workspace.spool(spark.range(1, numPartitions=1)).inputFiles()
    assert not Path(file.removeprefix("file:")).parents[1].exists()


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    first = new_scratch_path(spark, "work")
    second = new_scratch_path(spark, "work")
    assert first != second
    assert Path(first).parent == Path(
        spark.conf.get("spark.checkpoint.dir", get_checkpoint_dir(spark))
    )


def test_cluster_requires_configured_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(3), 3, "rows")) == 3
    with pytest.raises(ValueError, match="more than 2 rows"):
        collect_bounded(spark.range(3), 2, "rows")


def test_partition_count_is_bounded_for_many_small_files(spark, tmp_path):
    session = spark.newSession()
    n_tasks = max(8, spark.sparkContext.defaultParallelism)
    session.conf.set("spark.sql.files.openCostInBytes", "128m")
    for number in range(5 * n_tasks):
        (tmp_path / f"{number}.txt").write_text("line")
    for df in (
        downloads.scan_logs(session, str(tmp_path)),
        downloads.list_files(session, [str(tmp_path)]),
    ):
        assert df.count() == 5 * n_tasks and df.rdd.getNumPartitions() <= n_tasks


def test_scan_reuses_listing_for_consecutive_files_and_skips_others(
    spark, tmp_path, monkeypatch
):
    names = ["a.txt", "b +%20.txt", "b!.txt", "bé.txt", "c.txt"]
    for name in names:
        (tmp_path / name).write_text("line")
    listing = downloads.list_downloads(spark, str(tmp_path))
    # Delete a listed file so that any attempt to open it fails.
    (tmp_path / "c.txt").unlink()

    def scan_file_names(requested_names: list[str]) -> list[str]:
        return [
            name
            for name, *_ in rows_of(
                listing.scan({name: listing[name] for name in requested_names})
            )
        ]

    assert scan_file_names(names[0:3:2]) == names[0:3:2]
    monkeypatch.delattr(downloads, "_open_files")
    assert scan_file_names(names[1:4]) == names[1:4]


def test_list_downloads_fetches_paths_in_bulk(spark, tmp_path, monkeypatch):
    assert downloads.list_downloads(spark, str(tmp_path)) == {}
    for name in "abc":
        (tmp_path / name).write_text("line")
    monkeypatch.setattr(
        JavaArray, "__getitem__", lambda *_: pytest.fail("a single path was fetched")
    )
    assert sorted(downloads.list_downloads(spark, str(tmp_path))) == ["a", "b", "c"]


def test_large_logs_are_written_in_bounded_chunks(spark, tmp_path, monkeypatch):
    # Synthetic line noise.
    texts = ["é\U0001f41f" * 3000, "", "x" * 1023, "end"] * 5
    captured_dfs = []
    original_in_pieces = downloads._in_pieces
    monkeypatch.setattr(
        downloads,
        "_in_pieces",
        lambda chunks: captured_dfs.append(original_in_pieces(chunks))
        or captured_dfs[0],
    )
    lines = create_small_df(
        spark,
        make_log_lines("long.txt", *texts),
        "source_file string, line_no long, line string",
    )
    downloads.write_logs(lines, f"{tmp_path}/out")
    assert (tmp_path / "out/long.txt").read_bytes() == "".join(
        f"{text}\r\n" for text in texts
    ).encode()
    assert (
        max(len(text.decode()) for (text,) in rows_of(captured_dfs[0], "text"))
        == downloads.CHARS_PER_CHUNK
    )
