"""Ingestion of raw downloads into a stored table of clean reads."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fishladder.config import StudyConfig
from fishladder.operators import cleaning
from fishladder.parallel import run_concurrently
from fishladder.scratch import Workspace, create_small_df, spool
from fishladder.sources.downloads import DownloadListing, list_downloads
from fishladder.sources.tables import StoredTable

FILES_PER_BATCH = 100_000


@dataclass(frozen=True)
class ParsedDownloads:
    """A set of downloads, parsed once and reused for all cleaning outputs."""

    parsed: DataFrame
    manifest: DataFrame
    config: StudyConfig

    @classmethod
    def parse(
        cls, lines: DataFrame, config: StudyConfig, workspace: Workspace | None = None
    ) -> ParsedDownloads:
        """Materialise the parsed lines and manifest, in ``workspace`` if given, scanning the raw text only once."""
        materialize = (
            workspace.spool if workspace else partial(spool, purpose="parsed-lines")
        )
        parsed = materialize(cleaning.parse_lines(lines))
        return cls(
            parsed,
            materialize(cleaning.build_download_manifest(parsed, config.min_minutes)),
            config,
        )

    def reads(self) -> DataFrame:
        """Return the clean reads."""
        return cleaning.clean_reads(self.parsed, self.manifest, self.config.step_ms)

    def quarantine(self) -> DataFrame:
        """Return the dropped lines, each with its drop reason."""
        return cleaning.dropped_lines(self.parsed, self.manifest).hint("rebalance")

    def audit(self) -> DataFrame:
        """Return the lines that were dropped or repaired."""
        return cleaning.audit_lines(self.parsed, self.manifest, self.config.step_ms)


class LogIngest:
    """Ingests a folder of downloads in numbered batches of whole files.

    Writes three tables partitioned by ``batch``: ``reads``, also partitioned by date; ``quarantine``;
    and ``manifest``, which doubles as the commit log of ingested downloads. A batch is written first
    and committed to the manifest afterwards. If the job stops in between, the next run reuses the batch
    number and overwrites the uncommitted data, so each file is ingested exactly once.
    """

    def __init__(
        self,
        spark: SparkSession,
        downloads_dir: str,
        output_dir: str,
        files_per_batch: int = FILES_PER_BATCH,
        config: StudyConfig = StudyConfig(),
    ) -> None:
        self._spark = spark
        self._downloads_dir = downloads_dir
        self._files_per_batch = files_per_batch
        self._config = config
        self._listing: DownloadListing | None = None
        self.reads = StoredTable(spark, f"{output_dir}/reads", ["batch", "read_date"])
        self.quarantine = StoredTable(spark, f"{output_dir}/quarantine", ["batch"])
        self.manifest = StoredTable(spark, f"{output_dir}/manifest", ["batch"])

    def run(self) -> None:
        """Ingest every download that is not yet in the manifest."""
        for batch in self.pending_batches():
            with Workspace(self._spark, "ingest") as workspace:
                self.record(batch, self.store(batch, workspace))

    def pending_batches(self) -> Iterator[dict[str, str]]:
        """List the folder once and yield batches of uncommitted downloads, each mapping file name to path.

        A first run without downloads yields one empty batch, so that empty tables are created.
        """
        paths = self._listing = list_downloads(self._spark, self._downloads_dir)
        if self.manifest.exists():
            uncommitted = self._names(paths).join(
                self.manifest.read(), "source_file", "left_anti"
            )
            paths = {
                name: paths[name]
                for name in uncommitted.toArrow()["source_file"].to_pylist()
            }
        elif not paths:
            yield {}
        pending = sorted(paths.items())
        for offset in range(0, len(pending), self._files_per_batch):
            yield dict(pending[offset : offset + self._files_per_batch])

    def store(
        self, batch: Mapping[str, str], workspace: Workspace | None = None
    ) -> ParsedDownloads:
        """Write a batch's clean reads and quarantined lines."""
        listing = self._listing or list_downloads(self._spark, self._downloads_dir)
        downloads = ParsedDownloads.parse(listing.scan(batch), self._config, workspace)
        by_day = (
            downloads.reads()
            .withColumn("read_date", F.col("ts").cast("date"))
            .hint("rebalance", "read_date")
        )
        run_concurrently(
            self._spark,
            lambda: self._write_batch(self.reads, by_day),
            lambda: self._write_batch(self.quarantine, downloads.quarantine()),
        )
        return downloads

    def record(self, batch: Mapping[str, str], downloads: ParsedDownloads) -> None:
        """Commit a written batch to the manifest, including its empty files."""
        empty_file_defaults = {
            "n_lines": 0,
            "n_reads": 0,
            "n_garbled": 0,
            "shutdown": "missing",
            "status": "no_reads",
        }
        entries = (
            self._names(batch)
            .join(downloads.manifest, "source_file", "left")
            .fillna(empty_file_defaults)
        )
        self._write_batch(self.manifest, entries.coalesce(1))

    def summary(self) -> DataFrame:
        """Return one row per ingested download, with statistics computed from the stored reads."""
        read_stats = (
            self.reads.read()
            .groupBy("source_file")
            .agg(
                F.count("*").alias("n_stored"),
                F.count_if(F.col("repair") != "none").alias("n_repaired"),
                F.min("ts").alias("first_ts"),
                F.max("ts").alias("last_ts"),
            )
        )
        manifest = self.manifest.read().select("source_file", "status", "n_lines")
        return manifest.join(read_stats, "source_file", "left").fillna(
            0, ["n_stored", "n_repaired"]
        )

    def _write_batch(self, table: StoredTable, df: DataFrame) -> None:
        """Overwrite the partition of the first batch not yet committed to the manifest."""
        batch_id = int(self.manifest.last_label() or 0) + 1
        table.replace(
            df.withColumn("batch", F.lit(batch_id)),
            str(batch_id),
            partition=f"batch={batch_id}",
        )

    def _names(self, paths: Mapping[str, str]) -> DataFrame:
        return create_small_df(
            self._spark, [(name,) for name in paths], "source_file string"
        )
