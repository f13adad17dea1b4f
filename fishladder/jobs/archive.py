"""Maintenance of the read archive and the attempts derived from it."""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fishladder.operators.reads import LOAD, deduplicate_reads, is_complete
from fishladder.operators.skew import broadcast_if_small
from fishladder.parallel import run_concurrently
from fishladder.scratch import Workspace
from fishladder.sources.tables import StoredTable, hash_bucket
from fishladder.study import Study

# A season lasts about 100 days, which gives roughly five million reads per partition.
READS_PER_BUCKET = 500_000_000
# A tag with this share of all reads appears in nearly every batch. At most 20 tags can reach it.
HOT_TAG_SHARE = 0.05
# Number of hash partitions for downloads without a date in their file name.
UNDATED_PARTITIONS = 64


@dataclass(frozen=True)
class _TagBuckets:
    """Hash bucketing of tags. Hot tags share a separate bucket, so reading them does not scan other tags."""

    n_buckets: int = 1
    dominant_tags: tuple[int, ...] = ()

    def column(self) -> Column:
        return F.when(F.col("tag").isin(*self.dominant_tags), -1).otherwise(
            hash_bucket("tag", self.n_buckets)
        )

    def label(self) -> str:
        return json.dumps(asdict(self))


class Archive:
    """Stores all reads loaded so far in ``reads``, and optionally their ``attempts``.

    A re-fetched download replaces all rows previously loaded from that file, so merges are
    idempotent and whole files can be batched in any way.

    Reads are partitioned by the date in their file name and by tag bucket, so a batch scans only the
    partitions for its own dates. New downloads are appended as new files, and an existing file is rewritten only
    if it contains a re-fetched download. Attempts, which are far fewer, are partitioned by week and tag bucket.
    ``fish_days``, with about one row per fish and day, indexes the partitions of both tables by fish.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.reads = StoredTable(spark, f"{folder}/reads", ["file_day", "tag_bucket"])
        self.attempts = StoredTable(spark, f"{folder}/attempts", ["week", "tag_bucket"])
        self.fish_days = StoredTable(spark, f"{folder}/fish_days", ["tag_bucket"])

    def seed(self, detections: DataFrame, n_buckets: int | None = None) -> None:
        """Initialise the archive from externally loaded reads. By default, the row count sets ``n_buckets``."""
        n_reads = detections.count()
        tag_counts = detections.where(F.isnotnull("tag")).groupBy("tag").count()
        hot_tags = sorted(
            row.tag
            for row in tag_counts.where(
                F.col("count") >= HOT_TAG_SHARE * n_reads
            ).collect()
        )
        buckets = _TagBuckets(
            n_buckets or n_reads // READS_PER_BUCKET + 1, tuple(hot_tags)
        )
        archive_rows = _to_archive_rows(detections, "seq", "archive", buckets)
        self.reads.replace(
            archive_rows.hint("rebalance", *self.reads.partition_by), buckets.label()
        )

    def merge(self, clean_reads: DataFrame) -> None:
        """Upsert clean reads by source file, inserting new downloads and replacing re-fetched ones."""
        with Workspace(self.reads.spark, "merge") as workspace:
            self._store(*self._receive(clean_reads, workspace))

    def build_attempts(self, study: Study) -> None:
        """Compute and write the attempts for the whole archive, using the study's sheets and settings."""
        reads = self.reads.read()
        self.fish_days.replace(_fish_days(reads).hint("rebalance", "tag_bucket"))
        self.attempts.replace(
            self._attempts_of(reads, study).hint(
                "rebalance", *self.attempts.partition_by
            )
        )

    def refresh(self, study: Study, clean_reads: DataFrame) -> None:
        """Merge downloads and recompute attempts only for fish with inserted or deleted reads.

        Attempts are written first. Superseded reads stay in the archive until the merge completes,
        so a restart finds the same affected fish. The attempts table is built up front if it is missing.
        """
        if not self.attempts.exists():
            self.build_attempts(study)
        with Workspace(self.reads.spark, "refresh", compact=True) as workspace:
            incoming, files = self._receive(clean_reads, workspace)
            existing = (
                self.reads.read(near=files).select(*files.columns, "tag").distinct()
            )
            superseded = workspace.spool(
                existing.join(broadcast_if_small(files), files.columns, "left_semi")
            )
            refetched = workspace.spool(superseded.select(*files.columns).distinct())
            affected_tags = study.fish_only(
                incoming.select("tag").union(superseded.select("tag")).distinct()
            )
            partitions = workspace.spool(
                self.fish_days.read().join(affected_tags, "tag", "left_semi")
            )
            tags = broadcast_if_small(
                workspace.spool(partitions.select("tag").distinct())
            )

            retained = self.reads.read(near=partitions).join(
                broadcast_if_small(refetched), files.columns, "left_anti"
            )
            old_attempts = self.attempts.read(near=partitions).join(
                tags, "tag", "left_semi"
            )
            new_attempts = self._attempts_of(
                retained.unionByName(incoming), study, tags
            )
            self.attempts.exchange(
                old_attempts, new_attempts, ["tag", "presence"], "done", workspace
            )
            self._store(incoming, refetched)

    @property
    def _buckets(self) -> _TagBuckets:
        """The bucketing scheme, persisted in the label of the reads table."""
        return _TagBuckets(**json.loads(self.reads.last_label() or "{}"))

    def _receive(
        self, clean_reads: DataFrame, workspace: Workspace
    ) -> tuple[DataFrame, DataFrame]:
        """Stage the incoming rows and their file list. Index them up front, as extra index entries are harmless."""
        incoming = workspace.spool(
            _to_archive_rows(clean_reads, "line_no", "log", self._buckets)
        )
        if self.fish_days.exists():
            self.fish_days.append(
                _fish_days(incoming)
                .subtract(self.fish_days.read())
                .hint("rebalance", "tag_bucket")
            )
        return incoming, workspace.spool(
            incoming.select("file_day", "source_file").distinct()
        )

    def _store(self, incoming: DataFrame, files: DataFrame) -> None:
        self.reads.upsert(incoming, broadcast_if_small(files), self._buckets.label())

    def _attempts_of(
        self, archive_rows: DataFrame, study: Study, tags: DataFrame | None = None
    ) -> DataFrame:
        """Compute attempts. On timestamp ties, seeded reads come first, in order, then downloads by name and line.

        The optional ``tags`` filter is applied to the slots. Spark pushes it down to the scan if there are few tags,
        and otherwise shuffles only the slots for the join.
        """
        order_columns = {
            LOAD: F.when(F.col("origin") == "log", F.col("source_file")),
            "seq": F.col("read_no"),
        }
        slots = study.with_rows(archive_rows.withColumns(order_columns)).slots
        attempts = study.with_slots(
            slots if tags is None else slots.join(tags, "tag", "left_semi")
        ).attempts()
        return attempts.withColumns(
            {"week": _week_start("attempt_start"), "tag_bucket": self._buckets.column()}
        )


def compact_reads(detections: DataFrame, output_dir: str) -> StoredTable:
    """Write deduplicated reads to ``reads`` and incomplete rows to ``quarantine``.

    Files are range-partitioned by date, tag and timestamp. This keeps file sizes even despite skewed
    dates or tags, and lets a query for one fish skip most files.
    """
    spark = detections.sparkSession
    reads = StoredTable(spark, f"{output_dir}/reads", ["read_date"])
    quarantine = StoredTable(spark, f"{output_dir}/quarantine")
    reason = F.coalesce(
        *(
            F.when(F.col(name).isNull(), f"null_{name}")
            for name in ("tag", "antenna", "ts")
        )
    )
    run_concurrently(
        spark,
        lambda: reads.replace(
            deduplicate_reads(detections.where(is_complete())).orderBy(
                "read_date", "tag", "ts"
            )
        ),
        lambda: quarantine.replace(
            detections.where(~is_complete())
            .withColumn("reason", reason)
            .hint("rebalance")
        ),
    )
    return reads


def with_change_kind(after: DataFrame, before: DataFrame, key: list[str]) -> DataFrame:
    """Diff two snapshots on ``key``, marking rows as ``inserted``, ``updated``, ``unchanged`` or ``deleted``."""
    values = F.struct(*(name for name in after.columns if name not in key))
    new, old = F.col("now"), F.col("was")
    kind = (
        F.when(old.isNull(), "inserted")
        .when(new.isNull(), "deleted")
        .when(old == new, "unchanged")
    )
    joined = after.select(*key, values.alias("now")).join(
        before.select(*key, values.alias("was")), key, "full"
    )
    diff = joined.select(
        *key,
        F.coalesce(new, old).alias("row"),
        kind.otherwise("updated").alias("change_kind"),
    )
    return diff.select(*key, "row.*", "change_kind")


def _to_archive_rows(
    reads: DataFrame, read_no_col: str, origin: str, buckets: _TagBuckets
) -> DataFrame:
    numbered = reads.select(
        "source_file", F.col(read_no_col).alias("read_no"), "tag", "antenna", "ts"
    )
    parsed_day = F.regexp_extract("source_file", "_([0-9]{6,8})", 1).try_cast("int")
    file_day = F.coalesce(
        parsed_day, -1 - hash_bucket("source_file", UNDATED_PARTITIONS)
    )
    return numbered.withColumns(
        {"origin": F.lit(origin), "file_day": file_day, "tag_bucket": buckets.column()}
    )


def _fish_days(archive_rows: DataFrame) -> DataFrame:
    week = _week_start("ts").alias("week")
    return (
        archive_rows.where(is_complete())
        .select("tag", "file_day", week, "tag_bucket")
        .distinct()
    )


def _week_start(ts_col: str) -> Column:
    return F.trunc(F.col(ts_col).cast("date"), "week")
