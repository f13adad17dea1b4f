"""Streaming ingestion of log lines and deduplication of reads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from fishladder.functions.clock import MINUTE_US, epoch_micros
from fishladder.functions.numbers import int_div
from fishladder.operators.calendar import assign_periods
from fishladder.operators.cleaning import parse_lines
from fishladder.operators.reads import deduplicate_reads
from fishladder.operators.skew import estimate_task_count
from fishladder.schemas import to_ddl
from fishladder.scratch import Workspace
from fishladder.streaming.base import LiveJob, LiveTable

_POSITIONED_READ_SCHEMA = {
    "source_file": "string",
    "line_no": "bigint",
    "tag": "bigint",
    "antenna": "int",
    "ts": "timestamp_ntz",
    "trial": "bigint",
    "flow": "string",
    "configuration": "int",
}


class LiveLogIngest(LiveJob):
    """Parses log lines and appends fish reads, enriched with their trial, to ``reads``, partitioned by day.

    Lines are parsed independently, so timestamps are not repaired: malformed lines and reads without a
    timestamp go to ``quarantine``. Both outputs are standard file sinks with built-in exactly-once guarantees.
    """

    feed_table = "log_lines"

    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        parsed_df = parse_lines(stream_df)
        is_read = F.col("kind") == "read"
        has_ts = F.col("ts").isNotNull()
        reads_df = assign_periods(
            self.study.fish_only(parsed_df.where(is_read & has_ts)),
            self.study.calendar(),
        )
        valid_df = reads_df.select(
            *_POSITIONED_READ_SCHEMA, F.col("ts").cast("date").alias("read_date")
        )
        reason = F.when(F.col("kind") == "garbled", "garbled").when(
            is_read & ~has_ts, "no_time"
        )
        rejected_df = parsed_df.select(
            *stream_df.columns, reason.alias("reason")
        ).where(F.col("reason").isNotNull())
        return {
            name: df.writeStream.format("parquet")
            .partitionBy(*partition_cols)
            .option("path", f"{self.output_dir}/{name}")
            for name, df, partition_cols in (
                ("reads", valid_df, ["read_date"]),
                ("quarantine", rejected_df, []),
            )
        }

    def result(self) -> DataFrame:
        reader = self.study.spark.read.schema(
            to_ddl(_POSITIONED_READ_SCHEMA | {"read_date": "date"})
        )
        return reader.parquet(f"{self.output_dir}/reads").drop("read_date")


class DistinctReads(LiveTable):
    """Deduplicates physical reads, however often or late they are redelivered.

    The output table doubles as the deduplication state, and each micro-batch is compared only with the days it
    contains. A single shuffle finds duplicates both within the batch and against the table. It also colocates
    reads by tag and hour, which improves compression.
    """

    def summarize(self, batch_df: DataFrame) -> DataFrame:
        return self.filed(self.study.with_rows(batch_df).complete_rows, "ts")

    def update(self, updates_df: DataFrame, label: str, workspace: Workspace) -> None:
        reads_df = updates_df.withColumn("is_new", F.lit(True))
        if self.table.exists():
            existing_df = (
                self.table.read(near=updates_df)
                .drop("seq", "source_file")
                .withColumn("is_new", F.lit(False))
            )
            reads_df = reads_df.unionByName(existing_df, allowMissingColumns=True)
        hour = int_div(epoch_micros("ts"), 60 * MINUTE_US)
        partitioned_df = reads_df.withColumn("hour", hour).repartition(
            estimate_task_count(reads_df), "tag", "hour"
        )
        deduped_df = deduplicate_reads(
            partitioned_df,
            F.every("is_new").alias("is_new"),
            within=["hour", *self.partition_by],
        )
        self.remember(
            deduped_df.where("is_new").drop("hour", "n_copies", "read_date", "is_new"),
            label,
            self.table,
        )
