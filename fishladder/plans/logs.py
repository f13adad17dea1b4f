"""Queries on the raw downloads and the manually maintained sheets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fishladder.analysis import downloads, provenance
from fishladder.config import ATTEMPT_RATE
from fishladder.jobs.ingest import ParsedDownloads
from fishladder.jobs.sheets import load_sheets
from fishladder.operators import cleaning
from fishladder.operators.clock_repair import repair_clocks
from fishladder.operators.reads import with_download_order
from fishladder.scratch import Workspace, new_scratch_path, spool
from fishladder.sources.downloads import scan_logs, write_logs
from fishladder.sources.study_folder import StudyFolder
from fishladder.sources.tables import write_result
from fishladder.study import Study


def parse_log_lines(spark: SparkSession, study_dir: str) -> DataFrame:
    """Parse each line of every download into its kind and typed fields."""
    return _load_parsed_lines(spark, study_dir).drop("line")


def log_manifest(spark: SparkSession, study_dir: str) -> DataFrame:
    """Return one row per download: when the reader ran, how it stopped and whether the file is usable."""
    min_minutes = Study.open(spark, study_dir).config.min_minutes
    return cleaning.build_download_manifest(
        _load_parsed_lines(spark, study_dir), min_minutes
    ).drop("landmarks")


def clean_reads(spark: SparkSession, study_dir: str) -> DataFrame:
    """Return the reads that ingesting the downloads would write, with any timestamp repairs."""
    return _downloads(spark, study_dir).reads()


def log_cleaning_audit(
    spark: SparkSession, study_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write and return an audit table of the lines dropped or repaired during cleaning."""
    with Workspace(spark, "cleaning") as work:
        return write_result(
            _downloads(spark, study_dir, work).audit(),
            output_dir or new_scratch_path(spark, "audit"),
        )


def rewrite_clean_logs(
    spark: SparkSession, study_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write cleaned copies of the downloads for tools that expect the reader's format, and return their lines."""
    output_dir = output_dir or new_scratch_path(spark, "clean-downloads")
    with Workspace(spark, "cleaning") as work:
        logs = _downloads(spark, study_dir, work)
        write_logs(
            cleaning.render_downloads(work.spool(logs.reads()), logs.manifest),
            output_dir,
        )
    return scan_logs(spark, output_dir)


def repair_log_clocks(
    spark: SparkSession, study_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write and return clean ``reads`` with non-decreasing timestamps, and write an ``audit`` of adjusted reads."""
    output_dir = output_dir or new_scratch_path(spark, "repaired-clocks")
    with Workspace(spark, "cleaning") as work:
        repaired = repair_clocks(
            _downloads(spark, study_dir, work).reads().drop("repair"), work
        )
        reads = write_result(repaired, f"{output_dir}/reads")
    write_result(reads.where("shift_us != 0").hint("rebalance"), f"{output_dir}/audit")
    return reads


def attempt_provenance(
    spark: SparkSession, study_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Trace each attempt back to the downloads, and write a lineage table mapping retained lines to attempts."""
    with Workspace(spark, "cleaning") as work:
        logs = _downloads(spark, study_dir, work)
        study = Study.open(spark, study_dir).with_rows(
            with_download_order(work.spool(logs.reads()))
        )
        retained_reads = study.spread_to_reads(study.kept_slots(ATTEMPT_RATE)).select(
            *provenance.LINK_COLUMNS
        )
        lineage = write_result(
            retained_reads, output_dir or new_scratch_path(spark, "attempt-lines")
        )
        evidence = provenance.attempt_evidence(
            lineage, logs.parsed, logs.manifest, study.config.gap_s, work
        )
        return spool(evidence.where("trial IS NOT NULL"), "evidence")


def garbled_bursts(spark: SparkSession, study_dir: str) -> DataFrame:
    """Find bursts of malformed lines, each with the time range in which reads may have been lost."""
    line_kinds = _load_parsed_lines(spark, study_dir).select(
        "source_file", "line_no", "kind", "ts"
    )
    return downloads.garbled_bursts(spool(line_kinds, "line-kinds"))


def reader_outages(spark: SparkSession, study_dir: str) -> DataFrame:
    """Find outages during each reader's operating day and the trial time they missed."""
    study = Study.open(spark, study_dir)
    trials = study.in_trials(study.calendar())
    return downloads.reader_outages(
        log_manifest(spark, study_dir), trials, study.config.min_minutes
    )


def load_study_sheets(
    spark: SparkSession, study_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Validate and write the manually maintained sheets, and return row counts by validation status."""
    return load_sheets(
        Study.open(spark, study_dir), output_dir or new_scratch_path(spark, "sheets")
    )


def _load_parsed_lines(spark: SparkSession, study_dir: str) -> DataFrame:
    return cleaning.parse_lines(StudyFolder(spark, study_dir).log_lines())


def _downloads(
    spark: SparkSession, study_dir: str, work: Workspace | None = None
) -> ParsedDownloads:
    study = Study.open(spark, study_dir)
    return ParsedDownloads.parse(study.folder.log_lines(), study.config, work)
