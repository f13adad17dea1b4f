"""Incremental updates to a stored attempt-rate export after corrections to the calendar or fish register."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fishladder.config import FULL_CALENDAR
from fishladder.functions.clock import epoch_micros, from_epoch_micros
from fishladder.jobs.archive import with_change_kind
from fishladder.operators.calendar import (
    day_key,
    explode_period_days,
    period_edges,
    select_calendar,
)
from fishladder.operators.products import ATTEMPT_RATE_COLUMNS
from fishladder.operators.skew import broadcast_if_small, lookup
from fishladder.operators.slots import with_slot
from fishladder.parallel import run_concurrently
from fishladder.scratch import Workspace
from fishladder.sources.tables import StoredTable, hash_bucket
from fishladder.study import Study

KEY = ["tag", "trial", "day_interval"]
# A correction to a single fish reads and writes only one bucket.
MIN_BUCKETS = 16
READS_PER_BUCKET = 20_000_000

_SHEETS = ("periods", "subjects")


class CorrectableExport:
    """The attempt-rate export of a study's archive, with versioned input sheets and a change log.

    Corrections are numbered. Each writes its sheets, then its ``change_log``, and finally applies the changes
    to ``export``, whose label is the number of the last applied correction. A correction interrupted
    before that commit has no effect, and the next one reuses its number.

    The archive is aggregated once into ``slots``, partitioned by tag bucket, and must not change afterwards.
    ``fish_days`` indexes when each fish was read. A correction scans only the buckets of the fish it can affect,
    and re-reads the archive only for the seconds around a new period boundary.
    """

    def __init__(self, study: Study, folder: str) -> None:
        self._study = study
        self._sheets = {
            name: StoredTable(study.spark, f"{folder}/{name}", ["correction"])
            for name in _SHEETS
        }
        self._slots = StoredTable(study.spark, f"{folder}/slots", ["tag_bucket"])
        self._fish_days = StoredTable(study.spark, f"{folder}/fish_days")
        self.export = StoredTable(study.spark, f"{folder}/export", ["tag_bucket"])
        self.change_log = StoredTable(
            study.spark, f"{folder}/change_log", ["correction"]
        )

    def correct(self, periods: DataFrame, subjects: DataFrame) -> DataFrame:
        """Validate the corrected sheets, recompute the fish they can affect and return the changed rows.

        A missing export is first built from the study's original sheets. Reapplying the same sheets changes no rows.
        """
        corrected = self._study.with_sheets(periods=periods, subjects=subjects)
        if not self.export.exists():
            self._build()
        number = int(self.export.last_label()) + 1
        self._store_sheets(corrected, number)

        with Workspace(self._study.spark, "correction") as workspace:
            tags = workspace.spool(
                self._bucketed(
                    self._affected_tags(self._as_of(number - 1), corrected, workspace)
                )
            )
            slots, before, roster = (
                df.join(tags, "tag", "left_semi")
                for df in (
                    self._slots.read(near=tags),
                    self.export.read(near=tags),
                    corrected.table("roster"),
                )
            )
            split_slots = self._cut_at_new_edges(
                slots.drop("tag_bucket"), corrected, workspace
            )
            after = self._rows(
                corrected.with_sheets(roster=roster).with_slots(split_slots)
            )
            _store(
                self.change_log,
                with_change_kind(after, before, KEY).where(
                    "change_kind != 'unchanged'"
                ),
                number,
            )

        changes = _read_correction(self.change_log, number)
        upserts = changes.where("change_kind != 'deleted'").select(
            *ATTEMPT_RATE_COLUMNS, "tag_bucket"
        )
        self.export.upsert(upserts, changes.select(*KEY, "tag_bucket"), str(number))
        return changes.drop("tag_bucket")

    def _build(self) -> None:
        """Build the initial export and its supporting tables, storing the bucket count as the slots label."""
        study = self._study
        n_buckets = max(
            study.config.tag_buckets,
            MIN_BUCKETS,
            study.table("detections").count() // READS_PER_BUCKET,
        )
        bucketed = study.slots.withColumn("tag_bucket", hash_bucket("tag", n_buckets))
        self._slots.replace(bucketed.hint("rebalance", "tag_bucket"), str(n_buckets))

        slots = self._slots.read().drop("tag_bucket")
        slot_days = slots.withColumn(
            "day", F.explode(F.array("first_ts", "last_ts").cast("array<date>"))
        )
        daily_spans = slot_days.groupBy("tag", "day").agg(
            F.min("first_ts"), F.max("last_ts")
        )
        by_day = daily_spans.toDF(
            "tag", "day", "first_ts", "last_ts"
        ).sortWithinPartitions("day")
        run_concurrently(
            study.spark,
            partial(self._fish_days.replace, by_day),
            partial(self._store_sheets, study, 0),
        )
        self.export.replace(
            self._rows(study.with_slots(slots)).hint("rebalance", "tag_bucket"), "0"
        )

    def _affected_tags(
        self, before: Study, after: Study, workspace: Workspace
    ) -> DataFrame:
        """Return tags whose subject record changed, or that were rostered for or present during a changed period.

        This also covers inherited periods: a read can only inherit one from a read of the same fish in that period.
        """

        def diff_sheet(sheet: str) -> DataFrame:
            combined = before.sheet(sheet).unionByName(after.sheet(sheet))
            return (
                combined.groupBy(*combined.columns)
                .count()
                .where("count = 1")
                .drop("count")
            )

        affected = [diff_sheet("subjects")]
        periods = broadcast_if_small(
            workspace.spool(select_calendar(diff_sheet("periods"), FULL_CALENDAR))
        )
        start, stop = periods.agg(
            F.min(epoch_micros("trial_start")), F.max(epoch_micros("trial_stop"))
        ).first()
        if start is not None:
            first_day, last_day = (
                from_epoch_micros(F.lit(micros)).cast("date")
                for micros in (start, stop)
            )
            days = self._fish_days.read().where(
                F.col("day").between(first_day, last_day)
            )
            overlaps = F.expr("first_ts < trial_stop AND trial_start <= last_ts")
            affected.append(
                days.join(
                    explode_period_days(periods),
                    (day_key("day") == F.col("period_day")) & overlaps,
                )
            )
            affected.append(after.sheet("roster").join(periods, "trial", "left_semi"))
        return reduce(DataFrame.union, (df.select("tag") for df in affected)).distinct()

    def _cut_at_new_edges(
        self, slots: DataFrame, corrected: Study, workspace: Workspace
    ) -> DataFrame:
        """Re-aggregate reads for each tag and time bucket (``cell``) where a period boundary now splits a slot."""

        def with_cell(rows: DataFrame, ts: Column) -> DataFrame:
            timestamped = rows.select(F.struct("*").alias("row"), ts.alias("ts"))
            return with_slot(timestamped, corrected.config.gap_s).select(
                "row.*", F.col("slot").alias("cell")
            )

        stored = with_cell(slots, F.col("first_ts"))
        boundaries = with_cell(
            period_edges(corrected.calendar()), from_epoch_micros("cut")
        )
        crosses_boundary = (epoch_micros("first_ts") < F.col("cut")) & (
            F.col("cut") <= epoch_micros("last_ts")
        )
        crossing_slots = stored.join(boundaries, "cell").where(crosses_boundary)
        by_cell = stored.join(crossing_slots, ["tag", "cell"], "left_semi").groupBy(
            "tag", "cell"
        )
        cells = workspace.spool(
            by_cell.agg(F.max(epoch_micros("last_ts")).alias("last_us"))
        )
        start, stop = cells.agg(F.min("cell"), F.max("last_us")).first()
        if start is None:
            return slots
        in_range = F.col("ts").between(
            *(from_epoch_micros(F.lit(micros)) for micros in (start, stop))
        )
        reads = lookup(
            with_cell(corrected.complete_rows.where(in_range), F.col("ts")),
            cells,
            ["tag", "cell"],
            ["seq"],
        )
        unaffected_slots = stored.join(cells, ["tag", "cell"], "left_anti").drop("cell")
        return unaffected_slots.unionByName(
            corrected.with_rows(reads.drop("cell")).slots
        )

    def _store_sheets(self, study: Study, number: int) -> None:
        write_tasks = (
            partial(_store, table, study.table(name), number)
            for name, table in self._sheets.items()
        )
        run_concurrently(study.spark, *write_tasks)

    def _as_of(self, number: int) -> Study:
        return self._study.with_sheets(
            **{
                name: _read_correction(table, number)
                for name, table in self._sheets.items()
            }
        )

    def _rows(self, study: Study) -> DataFrame:
        return self._bucketed(study.attempt_rate().select(*ATTEMPT_RATE_COLUMNS))

    def _bucketed(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn(
            "tag_bucket", hash_bucket("tag", int(self._slots.label()))
        )


def _store(table: StoredTable, rows: DataFrame, number: int) -> None:
    table.replace(
        rows.withColumn("correction", F.lit(number)), partition=f"correction={number}"
    )


def _read_correction(table: StoredTable, number: int) -> DataFrame:
    return table.read().where(F.col("correction") == number).drop("correction")
