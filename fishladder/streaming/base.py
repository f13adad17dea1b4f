"""Base classes for the streaming jobs.

Downloads can arrive weeks late and must still be processed, so no reads are dropped by a watermark. State
that grows with the reads is therefore kept in tables instead of Spark's state store. These are partitioned
by day and, where applicable, by tag bucket. Each micro-batch is summarized first, then reads only the
affected partitions and rewrites only the files that contain changed rows.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from fishladder.functions.numbers import as_column
from fishladder.schemas import TABLE_SCHEMAS, to_ddl
from fishladder.scratch import Workspace
from fishladder.sources.tables import StoredTable, hash_bucket
from fishladder.study import Study


class LiveJob(ABC):
    """Base class for a streaming job that stores its tables and checkpoints under ``output_dir``.

    The study supplies the reference tables and configuration, which must not change while checkpoints are in use.
    """

    feed_table = "detections"

    def __init__(self, study: Study, output_dir: str) -> None:
        self.study = study
        self.output_dir = output_dir

    def read_feed(self, feed_dir: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a directory of Parquet files as a stream with the declared schema."""
        reader = self.study.spark.readStream.schema(
            to_ddl(TABLE_SCHEMAS[self.feed_table])
        )
        return (
            reader.option("maxFilesPerTrigger", files_per_batch)
            if files_per_batch
            else reader
        ).parquet(feed_dir)

    def start(self, stream_df: DataFrame, **trigger: object) -> list[StreamingQuery]:
        """Start the queries on any stream of ``feed_table`` rows, resuming from existing checkpoints."""
        return self._launch(self.writers(stream_df), **trigger)

    def catch_up(self, stream_df: DataFrame) -> None:
        """Process all available data, then stop."""
        self._drain(self.writers(stream_df))

    @abstractmethod
    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the job's stream writers, keyed by checkpoint name."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output table as of the last committed micro-batch."""

    def _launch(
        self, writers: Mapping[str, DataStreamWriter], **trigger: object
    ) -> list[StreamingQuery]:
        queries = []
        for name, writer in writers.items():
            configured_writer = writer.trigger(**trigger) if trigger else writer
            queries.append(
                configured_writer.start(
                    checkpointLocation=f"{self.output_dir}/checkpoints/{name}"
                )
            )
        return queries

    def _drain(self, writers: Mapping[str, DataStreamWriter]) -> None:
        queries = self._launch(writers, availableNow=True)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()


class LiveTable(LiveJob):
    """A streaming job that updates one stored table per micro-batch and is idempotent on replay."""

    partition_by: Sequence[str] = ("day", "tag_bucket")

    def __init__(self, study: Study, output_dir: str) -> None:
        super().__init__(study, output_dir)
        self.table = StoredTable(study.spark, f"{output_dir}/result", self.partition_by)
        self.history = StoredTable(
            study.spark, f"{output_dir}/history", LiveTable.partition_by
        )

    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        return {
            "result": stream_df.writeStream.outputMode("update").foreachBatch(
                self.absorb
            )
        }

    def result(self) -> DataFrame:
        return self.table.read().drop(*self.partition_by)

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply a micro-batch to the table unless it has already been committed."""
        label = f"batch-{batch_id}"
        if self.table.last_label() != label:
            with Workspace(self.study.spark, "batch") as workspace:
                self.update(workspace.spool(self.summarize(batch_df)), label, workspace)
        else:
            # Upstream stateful operators only commit their state if the batch is fully consumed.
            batch_df.write.format("noop").mode("append").save()

    @abstractmethod
    def summarize(self, batch_df: DataFrame) -> DataFrame:
        """Reduce a micro-batch to the data needed by :meth:`update`."""

    @abstractmethod
    def update(self, updates_df: DataFrame, label: str, workspace: Workspace) -> None:
        """Apply a materialized batch summary to ``table`` under ``label``. That write must be the final step."""

    def remember(
        self, df: DataFrame, label: str, table: StoredTable | None = None
    ) -> None:
        """Append a batch's rows exactly once to a state table, which defaults to ``history``."""
        table = table or self.history
        if table.last_label() != label:
            table.append(df.hint("rebalance", *table.partition_by), label)

    def filed(self, df: DataFrame, ts_col: Column | str) -> DataFrame:
        """Filter to fish tags and add the partition columns ``day`` (from ``ts_col``) and ``tag_bucket``."""
        partition_cols = {
            "day": as_column(ts_col).cast("date"),
            "tag_bucket": hash_bucket("tag", self.study.config.tag_buckets),
        }
        return self.study.fish_only(df).withColumns(partition_cols)
