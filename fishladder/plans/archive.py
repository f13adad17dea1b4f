"""Queries that validate and maintain the archive of reads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fishladder.analysis import downloads, overlaps
from fishladder.jobs.archive import Archive, compact_reads, with_change_kind
from fishladder.jobs.ingest import ParsedDownloads
from fishladder.operators.blocks import with_row_numbers
from fishladder.operators.reads import LOAD, with_download_order
from fishladder.schemas import TABLE_SCHEMAS
from fishladder.scratch import Workspace, new_scratch_path, spool
from fishladder.sources.study_folder import StudyFolder
from fishladder.sources.tables import write_result
from fishladder.study import Study

_DUPLICATE_READ_COLUMNS = (
    "origin",
    "source_file",
    "read_no",
    "tag",
    "antenna",
    "ts",
    "repeats_origin",
    "repeats_file",
)
_COMPARISON_COLUMNS = (
    "tag",
    "presence",
    "category",
    "trial",
    "attempt_start",
    "attempt_stop",
    "max_antenna",
    "peak_ts",
    "trial_attempt",
    "day_attempt",
)


def duplicate_downloads(spark: SparkSession, study_dir: str) -> DataFrame:
    """Return archived downloads that duplicate an earlier download under a different name."""
    return downloads.duplicate_downloads(
        StudyFolder(spark, study_dir).read("detections")
    )


def overlapping_downloads(
    spark: SparkSession,
    study_dir: str,
    *,
    min_percent: int = 50,
    tolerance_us: int = overlaps.TOLERANCE_US,
) -> DataFrame:
    """Return archived or raw downloads whose reads largely overlap another download and would be double-counted."""
    with Workspace(spark, "cleaning", compact=True) as workspace:
        reads = _union_archived_and_raw(Study.open(spark, study_dir), workspace)
        return overlaps.overlapping_downloads(reads, min_percent, tolerance_us)


def reconcile_downloads(
    spark: SparkSession,
    study_dir: str,
    *,
    min_percent: int = 50,
    tolerance_us: int = overlaps.TOLERANCE_US,
    output_dir: str | None = None,
) -> DataFrame:
    """Union archived and raw downloads, deduplicate overlaps, and return dropped rows with the file they duplicate.

    Retained rows are written with the ``detections`` schema, so they can replace that table in a study. Their
    ``seq`` is renumbered from 1: archived rows first in their original order, then raw downloads by name and line.
    """
    with Workspace(spark, "reconcile", compact=True) as workspace:
        reads = _union_archived_and_raw(Study.open(spark, study_dir), workspace)
        flagged = workspace.spool(
            overlaps.flag_duplicate_reads(reads, workspace, min_percent, tolerance_us)
        )
        deduplicated = with_row_numbers(
            flagged.where(F.isnull("repeats_file")), [LOAD, "seq"], workspace.spool
        )
        detections = deduplicated.withColumn("seq", F.col("row_no") + 1).select(
            *TABLE_SCHEMAS["detections"]
        )
        write_result(detections, output_dir or new_scratch_path(spark, "reconciled"))
        duplicates = flagged.where(F.isnotnull("repeats_file")).withColumnRenamed(
            "seq", "read_no"
        )
        return spool(duplicates.select(*_DUPLICATE_READ_COLUMNS), "repeats")


def backward_clock_steps(spark: SparkSession, study_dir: str) -> DataFrame:
    """Return archived rows where the timestamp decreases within a download."""
    return downloads.backward_clock_steps(
        StudyFolder(spark, study_dir).read("detections")
    )


def compact_archive(
    spark: SparkSession, study_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate the archive, write it partitioned by day, and return it."""
    detections = StudyFolder(spark, study_dir).read("detections")
    return compact_reads(
        detections, output_dir or new_scratch_path(spark, "compacted")
    ).read()


def merge_downloads(
    spark: SparkSession, study_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Merge the downloads into the archive in ``output_dir``, seeded from ``detections`` if new, and return it."""
    study = Study.open(spark, study_dir)
    archive = _open_archive(study.folder, output_dir)
    with Workspace(spark, "cleaning") as workspace:
        archive.merge(
            ParsedDownloads.parse(
                study.folder.log_lines(), study.config, workspace
            ).reads()
        )
    return archive.reads.read().drop(*archive.reads.partition_by)


def refresh_attempt_table(
    spark: SparkSession, study_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Merge the downloads, refresh the archive's attempt table, and return its rows with their ``change_kind``."""
    study = Study.open(spark, study_dir)
    archive = _open_archive(study.folder, output_dir)
    if not archive.attempts.exists():
        archive.build_attempts(study)
    previous_attempts = spool(
        archive.attempts.read().select(*_COMPARISON_COLUMNS), "earlier-attempts"
    )
    with Workspace(spark, "cleaning", compact=True) as workspace:
        archive.refresh(
            study,
            ParsedDownloads.parse(
                study.folder.log_lines(), study.config, workspace
            ).reads(),
        )
    diff = with_change_kind(
        archive.attempts.read().select(*_COMPARISON_COLUMNS),
        previous_attempts,
        ["tag", "presence"],
    )
    return diff.where("change_kind != 'deleted'")


def _union_archived_and_raw(study: Study, workspace: Workspace) -> DataFrame:
    """Union ``detections`` with the cleaned reads from the downloads, adding an ``origin`` column."""
    raw = with_download_order(
        ParsedDownloads.parse(study.folder.log_lines(), study.config, workspace).reads()
    )
    archived = study.table("detections").withColumn("origin", F.lit("archive"))
    return archived.unionByName(
        raw.select(*TABLE_SCHEMAS["detections"], LOAD, F.lit("log").alias("origin")),
        True,
    )


def _open_archive(folder: StudyFolder, output_dir: str | None) -> Archive:
    archive = Archive(
        folder.spark, output_dir or new_scratch_path(folder.spark, "archive")
    )
    if not archive.reads.exists():
        archive.seed(folder.read("detections"))
    return archive
