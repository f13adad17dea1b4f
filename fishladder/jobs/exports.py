"""The main job, which builds the study's exports from a folder of raw downloads and sheets."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fishladder.config import ATTEMPT_RATE, MAX_ASCENT, VIDEO, get_mode
from fishladder.functions.clock import micros_between
from fishladder.jobs.ingest import ParsedDownloads
from fishladder.jobs.sheets import rejected_rows
from fishladder.operators import products
from fishladder.operators.reads import with_download_order
from fishladder.parallel import run_concurrently
from fishladder.schemas import SHEET_KEYS
from fishladder.scratch import Workspace
from fishladder.sources.downloads import list_files
from fishladder.sources.study_folder import OPTIONAL_TABLES
from fishladder.sources.tables import StoredTable
from fishladder.study import Study

_SUMMARY_COLUMNS = ("tag", "trial", "attempt_start", "attempt_stop")


@dataclass(frozen=True)
class ExportSpec:
    """Defines an export's builder, columns, sort order and required sheets."""

    build: Callable[[Study], DataFrame]
    columns: Sequence[str]
    order: Sequence[str]
    sheets: Sequence[str]

    def rows(self, study: Study) -> DataFrame:
        """Build the export with its output columns and sort order."""
        df = self.build(study).select(*self.columns).orderBy(*self.order)
        return df if study.config.categories else df.drop("category")


EXPORTS = {
    ATTEMPT_RATE: ExportSpec(
        Study.attempt_rate,
        products.ATTEMPT_RATE_COLUMNS,
        order=("tag", "trial", "day_interval"),
        sheets=("periods", "subjects", "roster"),
    ),
    MAX_ASCENT: ExportSpec(
        Study.max_ascent,
        products.MAX_ASCENT_COLUMNS,
        order=("tag", "trial"),
        sheets=("periods", "subjects", "antennas"),
    ),
    VIDEO: ExportSpec(
        Study.video_clips,
        products.VIDEO_COLUMNS,
        order=("tag", "trial", "trial_attempt", "video_start"),
        sheets=("periods", "subjects", "cameras"),
    ),
}


def run_study(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    modes: Sequence[str] = (ATTEMPT_RATE.name,),
    gap_s: float | None = None,
    *,
    file_format: str = "parquet",
    downloads_dir: str | None = None,
    on_export: Callable[[str, StoredTable], None] | None = None,
    **settings: object,
) -> dict[str, StoredTable]:
    """Clean the downloads, validate the sheets and write one export per mode.

    Every output is labelled with a digest of the inputs and settings. A restart after an interruption
    skips the completed outputs, while a run with different inputs or settings overwrites the earlier
    exports. The job refuses to overwrite a folder that it did not write.

    Args:
        input_dir: The study folder; see :mod:`fishladder.sources.study_folder`.
        output_dir: Destination for one folder of plain files per mode, the aggregated reads in ``slots``,
            and the rejected ``lines`` and ``sheets`` under ``quarantine``.
        modes: Any of ``attempt_rate``, ``max_ascent`` and ``video``.
        gap_s: Inactivity gap in seconds that ends an attempt. Defaults to the study's
            own setting, or 40 if it has none.
        file_format: Export format, ``parquet`` or ``csv``.
        downloads_dir: Location of the downloads, if not in the study folder.
        on_export: Callback invoked with the name and table of each completed export.
        settings: Overrides for other fields of :class:`fishladder.config.StudyConfig`.

    Returns:
        The export tables, keyed by mode name.
    """
    exports = {
        get_mode(name): StoredTable(
            spark, f"{output_dir}/{name}", file_format=file_format
        )
        for name in modes
    }
    if gap_s is not None:
        settings["gap_s"] = gap_s
    study = Study.open(spark, input_dir, downloads_dir, **settings)
    study.folder.require(*(sheet for mode in exports for sheet in EXPORTS[mode].sheets))
    stored_labels = {mode: table.last_label() for mode, table in exports.items()}

    digest = _input_digest(study)
    slots = StoredTable(spark, f"{output_dir}/slots")
    _prepare_shared_tables(study, slots, f"{output_dir}/quarantine", digest)
    study = study.with_slots(slots.read())

    label = f"{digest}-{file_format}"
    for mode, table in exports.items():
        if stored_labels[mode] != label:
            table.replace(EXPORTS[mode].rows(study), label)
        if on_export:
            on_export(mode.name, table)
    return {mode.name: table for mode, table in exports.items()}


def describe_exports(exports: Mapping[str, StoredTable]) -> DataFrame:
    """Return one row per stored export with its row, tag and trial counts and the time range of its attempts."""
    summaries = (
        table.read().agg(
            F.lit(name).alias("mode"),
            F.count("*").alias("n_rows"),
            F.count_distinct("tag").alias("n_tags"),
            F.count_distinct("trial").alias("n_trials"),
            F.min("attempt_start").alias("first_start"),
            F.max("attempt_stop").alias("last_stop"),
        )
        for name, table in exports.items()
    )
    return reduce(DataFrame.unionByName, summaries)


def summarize_published(
    spark: SparkSession, output_dir: str, modes: Sequence[str]
) -> DataFrame:
    """Aggregate exports by mode, tag and trial, reading the Parquet folders directly as an external tool would."""
    attempts = (
        spark.read.parquet(f"{output_dir}/{mode}").select(
            F.lit(mode).alias("mode"), *_SUMMARY_COLUMNS
        )
        for mode in modes
    )
    return (
        reduce(DataFrame.union, attempts)
        .groupBy("mode", "tag", "trial")
        .agg(
            F.count("*").alias("n_rows"),
            F.min("attempt_start").alias("first_start"),
            F.max("attempt_stop").alias("last_stop"),
            F.sum(micros_between("attempt_start", "attempt_stop")).alias("attempt_us"),
        )
    )


def _prepare_shared_tables(
    study: Study, slots: StoredTable, quarantine_dir: str, digest: str
) -> None:
    """Write the slots and quarantine tables shared by all modes, unless they are already up to date."""
    lines, sheets = (
        StoredTable(study.spark, f"{quarantine_dir}/{name}")
        for name in ("lines", "sheets")
    )

    def clean_downloads() -> None:
        if slots.last_label() == lines.last_label() == digest:
            return
        with Workspace(study.spark, "cleaning") as workspace:
            downloads = ParsedDownloads.parse(
                study.folder.log_lines(), study.config, workspace
            )
            cleaned_study = study.with_rows(with_download_order(downloads.reads()))
            run_concurrently(
                study.spark,
                lambda: slots.replace(cleaned_study.slots, digest),
                lambda: lines.replace(downloads.quarantine(), digest),
            )

    def validate_sheets() -> None:
        if sheets.last_label() != digest:
            sheets.replace(rejected_rows(study), digest)

    run_concurrently(study.spark, clean_downloads, validate_sheets)


def _input_digest(study: Study) -> str:
    """Return a short hash of the settings and input file listing, used to detect changes."""
    folder = study.folder
    paths = [folder.locate_downloads() or folder.locate("log_lines")]
    paths += [folder.locate(name) for name in (*SHEET_KEYS, *OPTIONAL_TABLES)]
    files = list_files(study.spark, [path for path in paths if path])
    fingerprint = files.agg(F.count("*"), F.bit_xor(F.xxhash64(*files.columns))).first()
    return hashlib.sha256(repr((study.config, *fingerprint)).encode()).hexdigest()[:16]
