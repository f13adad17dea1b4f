"""Entry point for a study's validated sheets and all derived tables, from reads to exports.

Members compose the operators into lazily evaluated DataFrames::

    study = Study.open(spark, "/data/flume-2022")
    study.attempts().show()
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fishladder.config import (
    ATTEMPT_RATE,
    FULL_CALENDAR,
    MAX_ASCENT,
    VIDEO,
    Category,
    Mode,
    StudyConfig,
)
from fishladder.functions.clock import to_micros
from fishladder.functions.rules import KEPT, classify_read_fate
from fishladder.operators import products, risk, sessions, tracks
from fishladder.operators.attempts import (
    number_attempts,
    summarize_runs_by_gap,
    summarize_attempts,
)
from fishladder.operators.blocks import row_block
from fishladder.operators.calendar import period_edges, select_calendar
from fishladder.operators.reads import exclude_tags, is_complete
from fishladder.operators.slots import (
    apply_drop_rule,
    summarize_slots,
    summarize_slots_with_drop_rule,
    with_slot,
)
from fishladder.scratch import checkpoint
from fishladder.sources.study_folder import StudyFolder


@dataclass(frozen=True)
class Study:
    """The input and derived tables of a study for a given configuration."""

    folder: StudyFolder
    config: StudyConfig
    _rows: DataFrame | None = None
    _slots: DataFrame | None = None

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        study_dir: str,
        downloads_dir: str | None = None,
        **settings: object,
    ) -> Study:
        """Open the study in ``study_dir``. ``settings`` override the values in its ``study.toml``."""
        folder = StudyFolder(spark, study_dir, downloads_dir)
        return cls(folder, StudyConfig.of(folder.settings() | settings))

    def with_rows(self, detections: DataFrame) -> Study:
        """Return a copy of the study with its ``detections`` table replaced."""
        return replace(self, _rows=detections, _slots=None)

    def with_slots(self, slots: DataFrame) -> Study:
        """Return a copy of the study that derives presences and all downstream tables from ``slots``."""
        return replace(self, _slots=slots)

    def with_sheets(self, **sheets: DataFrame) -> Study:
        """Return a copy of the study with the given sheets replaced by rows that are not yet validated."""
        return replace(self, folder=self.folder.with_tables(sheets), _slots=None)

    def condensed(self) -> Study:
        """Return a copy of the study with its slots eagerly checkpointed, so multiple modes share one scan."""
        return self.with_slots(checkpoint(self.slots))

    @property
    def spark(self) -> SparkSession:
        """The SparkSession used to open the study."""
        return self.folder.spark

    # Inputs

    def table(self, name: str) -> DataFrame:
        """Return a raw input table."""
        return (
            self._rows
            if name == "detections" and self._rows is not None
            else self.folder.read(name)
        )

    def sheet(self, name: str) -> DataFrame:
        """Return the valid rows of a manually maintained sheet."""
        return self.folder.accepted(name)

    def lookup(self, name: str) -> DataFrame:
        """Return a sheet's valid rows as a lookup table, with a broadcast hint if it is verified to be small."""
        return (
            F.broadcast(self.sheet(name))
            if self.folder.is_small(name)
            else self.sheet(name)
        )

    def calendar(self, name: str = FULL_CALENDAR) -> DataFrame:
        """Return a calendar's valid periods as a lookup table."""
        return select_calendar(self.lookup("periods"), name)

    def in_trials(self, df: DataFrame) -> DataFrame:
        """Filter to rows whose ``flow`` belongs to a trial rather than a buffer period."""
        return df.where(F.col("flow").isin(*self.config.trial_flows))

    def fish_only(self, df: DataFrame) -> DataFrame:
        """Filter out rows with an excluded tag.

        Best applied after aggregation: Spark pushes the filter down to the scan if the exclusion list
        can be broadcast, and otherwise shuffles only the aggregated rows.
        """
        return exclude_tags(df, self.table("excluded_tags"))

    @cached_property
    def complete_rows(self) -> DataFrame:
        """Detections with a non-null tag, antenna and timestamp, including excluded tags."""
        return self.table("detections").where(is_complete())

    # Calendar-independent tables

    def reads(self) -> DataFrame:
        """Return complete detections with excluded tags removed."""
        return self.fish_only(self.complete_rows)

    def steps(self) -> DataFrame:
        """Pair each read with the tag's previous read."""
        reads = self.complete_rows
        excluded_tags = self.table("excluded_tags")
        if self.folder.is_small("excluded_tags"):
            reads = exclude_tags(reads, F.broadcast(excluded_tags))
            excluded_tags = excluded_tags.limit(0)
        return tracks.with_previous_read(reads, excluded_tags)

    def visits(self) -> DataFrame:
        """Return one row per antenna visit within each run."""
        return tracks.antenna_visits(self.steps(), self.config.gap_s)

    def plain_slots(
        self, gap_s: float, split_by: Sequence[str] = (), carry: Sequence[str] = ()
    ) -> DataFrame:
        """Aggregate reads into slots, ignoring calendar boundaries."""
        return self.fish_only(
            summarize_slots(with_slot(self.complete_rows, gap_s), split_by, carry)
        )

    def runs(self) -> DataFrame:
        """Sessionize reads into attempts using only the gap threshold."""
        return summarize_runs_by_gap(
            self.plain_slots(self.config.gap_s, carry=["source_file"]),
            self.config.gap_s,
        )

    def antenna_slots(self) -> DataFrame:
        """Return one segment per tag, slot and antenna, with its ``run`` number."""
        slots = self.plain_slots(self.config.gap_s, split_by=["antenna"])
        return sessions.number_runs(slots, to_micros(self.config.gap_s))

    # From reads to attempts

    @cached_property
    def slots(self) -> DataFrame:
        """Reads aggregated into slots, split at all calendars' period boundaries so every mode can use them."""
        if self._slots is not None:
            return self._slots
        if self.config.drop_when:
            return self.fish_only(
                summarize_slots_with_drop_rule(
                    self._slotted_rows, self.config.drop_when
                )
            )
        return self.fish_only(summarize_slots(self._slotted_rows))

    def spread_to_reads(self, slots: DataFrame) -> DataFrame:
        """Join slots from :meth:`presences` or a downstream table back to their underlying reads."""
        # A slot can hold any number of duplicate reads, so salt the join key with a chunk of consecutive rows.
        join_keys = ["tag", "slot", "chunk"]
        reads = self._spared_rows.withColumn("chunk", row_block("seq"))
        chunks = (
            reads.select(*join_keys)
            .distinct()
            .join(slots.drop(*set(reads.columns) - set(join_keys)), join_keys[:2])
        )
        return reads.join(chunks, join_keys).drop("chunk")

    def spread_to_antennas(self, slots: DataFrame) -> DataFrame:
        """Split slots by ``antenna``, keeping the ``presence`` and ``trial`` of the parent slot."""
        slots_by_antenna = summarize_slots(self._spared_rows, split_by=["antenna"])
        return slots_by_antenna.join(
            slots.select("tag", "slot", "presence", "trial"), ["tag", "slot"]
        )

    def presences(self, calendar: str = FULL_CALENDAR) -> DataFrame:
        """Return slots labelled with their presence number and filled period."""
        labelled_slots = sessions.label_presences(
            self.slots, self.calendar(calendar), self.config
        )
        return (
            apply_drop_rule(labelled_slots) if self.config.drop_when else labelled_slots
        )

    def categorised(self, calendar: str = FULL_CALENDAR) -> DataFrame:
        """Return slots labelled with their presence category."""
        return sessions.attach_category(self.presences(calendar), self.config)

    def fates(self, *modes: Mode) -> DataFrame:
        """Return one row per slot and ``mode``, with the filter outcome of its reads in ``fate``."""
        calendar_dfs = []
        for calendar in dict.fromkeys(mode.calendar for mode in modes):
            calendar_modes = [mode for mode in modes if mode.calendar == calendar]
            mode_fates = F.array(
                *(
                    F.struct(F.lit(mode.name), classify_read_fate(mode, self.config))
                    for mode in calendar_modes
                )
            )
            calendar_dfs.append(
                self._judged(calendar).select(
                    "*", F.inline(mode_fates).alias("mode", "fate")
                )
            )
        return reduce(DataFrame.unionByName, calendar_dfs)

    def kept_slots(self, mode: Mode) -> DataFrame:
        """Return the slots used to build attempts for ``mode``."""
        return self._judged(mode.calendar).where(
            classify_read_fate(mode, self.config) == KEPT
        )

    def attempts(self, mode: Mode = ATTEMPT_RATE) -> DataFrame:
        """Return one row per attempt retained by ``mode``."""
        return number_attempts(summarize_attempts(self.kept_slots(mode)))

    # From attempts to exports

    def risk_intervals(self) -> DataFrame:
        """Return all time-to-attempt risk intervals, including those of fish with no attempts."""
        return risk.risk_intervals(
            self.attempts(), self.sheet("roster"), self.calendar()
        )

    def attempt_rate(self) -> DataFrame:
        """Return the risk intervals for the study species, with covariates."""
        intervals = self.risk_intervals()
        return products.attempt_rate(
            intervals, self.calendar(), self.sheet("subjects"), self.config.species
        )

    def trial_waits(self) -> DataFrame:
        """Return valid risk intervals within trials (excluding buffers), used to estimate rates and fit models."""
        return self.in_trials(self.attempt_rate().where("valid_interval"))

    def max_ascent(self) -> DataFrame:
        """Return the furthest attempt per fish and two-hour trial for the study species."""
        return products.max_ascent(
            self.attempts(MAX_ASCENT),
            self.calendar(MAX_ASCENT.calendar),
            self.sheet("subjects"),
            self.lookup("antennas"),
            self.config.species,
        )

    def trial_ascents(self) -> DataFrame:
        """Return maximum ascents within trials (excluding buffers), used to estimate curves and fit models."""
        return self.in_trials(self.max_ascent())

    def video_clips(self) -> DataFrame:
        """Return the attempts that can be clipped from a recording, with their video offsets."""
        return products.video_clips(
            self.attempts(VIDEO),
            self.calendar(VIDEO.calendar),
            self.sheet("subjects"),
            self.lookup("cameras"),
            self.config.video_configurations,
        )

    @cached_property
    def _slotted_rows(self) -> DataFrame:
        return with_slot(
            self.complete_rows, self.config.gap_s, period_edges(self.lookup("periods"))
        )

    @property
    def _spared_rows(self) -> DataFrame:
        return self._slotted_rows.where(
            f"({self.config.drop_when or 'false'}) IS NOT TRUE"
        )

    def _judged(self, calendar: str) -> DataFrame:
        """Return slots with all columns required by :func:`classify_read_fate`."""
        if not self.config.categories:
            return self.presences(calendar).withColumn(
                "category", F.lit(Category.WITHIN_TRIAL)
            )
        return sessions.mark_excluded_pairs(
            self.categorised(calendar), self.table("excluded_pairs")
        )
