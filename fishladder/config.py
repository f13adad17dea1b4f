"""Study configuration and the definitions of the three export modes."""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass, field, fields, replace

FULL_CALENDAR = "full"
TWO_HOUR_CALENDAR = "two_hour"

# Config fields that classify the labels in the calendar's flow column.
_LABEL_FIELDS = ("trial_flows", "start_buffers", "mid_buffers", "end_buffers")
# Default behaviour patterns, matched against a run's letter-encoded movements. A study can override them.
SEQUENCE_RULES = {"give_up": "U+P+D+", "retry": "D+P*U+", "dither": "UP*D(P*UP*D)+"}


class Category:
    """Codes for where in the study day a presence began and ended."""

    WITHIN_TRIAL = 0
    BEFORE_TRIALS = 1
    EARLY_START = 2
    INTO_MID_BUFFER = 3
    WITHIN_MID_BUFFER = 4
    OUT_OF_MID_BUFFER = 5
    ACROSS_TRIALS = 6
    INTO_END_BUFFER = 7
    AFTER_TRIALS = 8

    ALL = range(9)
    OVERRUNNING = (INTO_MID_BUFFER, ACROSS_TRIALS, INTO_END_BUFFER)


@dataclass(frozen=True)
class Mode:
    """Rules for selecting the reads that an export is built from.

    Attributes:
        name: Name of the export.
        calendar: Calendar used to assign reads to periods.
        categories: Presence categories to keep, unless overridden by the study.
        trim_overrun: Whether to drop reads after the end of an attempt's trial.
    """

    name: str
    calendar: str
    categories: tuple[int, ...]
    trim_overrun: bool = False


# The three export modes, each with the category codes it keeps by default.
ATTEMPT_RATE = Mode("attempt_rate", FULL_CALENDAR, categories=(0, 2, 3, 4, 5, 6, 7))
MAX_ASCENT = Mode(
    "max_ascent", TWO_HOUR_CALENDAR, categories=(0, 2, 3, 5, 6, 7), trim_overrun=True
)
VIDEO = Mode("video", FULL_CALENDAR, categories=(0,))
MODES = (ATTEMPT_RATE, MAX_ASCENT, VIDEO)


def get_mode(name: str) -> Mode:
    """Look up an export mode by name, raising ``ValueError`` if it is unknown."""
    for mode in MODES:
        if mode.name == name:
            return mode
    raise ValueError(
        f"unknown mode {name!r}; choose from {[mode.name for mode in MODES]}"
    )


@dataclass(frozen=True)
class StudyConfig:
    """Per-study settings.

    Attributes:
        gap_s: Inactivity timeout. After a longer gap, a fish's next read starts a new attempt.
        station_holding: Whether a fish that only hid behind a baffle continues its attempt.
        hold_configurations: Baffle layouts in which fish can hide.
        hold_max_step: Maximum distance, in antennas, between where a hidden fish was last read and where it reappears.
        fill_periods: Whether a read outside every period inherits its fish's latest period.
        categories: Whether presences are classified and filtered by the export's mode.
            If not, each one is treated as within a trial and no read is dropped.
        stitch_when: SQL predicate for additional long gaps that do not start a new attempt.
            See :func:`fishladder.operators.sessions.sessionize` for the columns it may use.
        drop_when: SQL predicate on a read's own columns. Matching reads still count for
            sessionization, but are excluded from the presence summary.
        entry_antenna: Antenna at the bottom of the flume.
        top_antenna: Antenna at the top of the flume.
        trial_flows: Flow rates of actual trials; models compare the last with the others.
        start_buffers, mid_buffers, end_buffers: Labels in the calendar's flow column for the buffer
            periods before, between and after a day's trials. They must match exactly.
        kept_categories: Overrides of the categories to keep, keyed by mode name.
        min_minutes: Minimum time span of a download. Shorter ones are dropped as accidental reader activations.
        step_ms: Offset from the previous read, used to impute a download's truncated final timestamp.
        tag_buckets: Number of tag buckets per day in a live table. With more buckets, a small, late
            download scans less of that day's data; file sizes are bounded regardless.
        silence_s: Alert threshold for how long a fish last read among the baffles may go undetected.
        lateness_s: Allowed lateness. A read further than this behind one already received is too late for alerting.
        pause_s: Minimum gap between consecutive reads that is encoded as a pause for ``sequence_rules``.
        sequence_rules: Named regular expressions over a run's encoded movements: P (pause), U (up) and D (down).
        species: The two study species; models use the first as their baseline.
        video_configurations: Baffle layouts in which fish are visible on video.
    """

    gap_s: float = 40
    station_holding: bool = True
    hold_configurations: tuple[int, ...] = (500,)
    hold_max_step: int = 2
    fill_periods: bool = True
    categories: bool = True
    stitch_when: str | None = None
    drop_when: str | None = None
    entry_antenna: int = 1
    top_antenna: int = 12
    trial_flows: tuple[str, ...] = ("100", "150")
    start_buffers: tuple[str, ...] = ("SDB",)
    mid_buffers: tuple[str, ...] = ("MDB",)
    end_buffers: tuple[str, ...] = ("EDB",)
    kept_categories: Mapping[str, tuple[int, ...]] = field(default_factory=dict)
    min_minutes: float = 5
    step_ms: float = 1
    tag_buckets: int = 1
    silence_s: float = 600
    lateness_s: float = 24 * 3600
    pause_s: float = 5
    sequence_rules: Mapping[str, str] = field(default_factory=SEQUENCE_RULES.copy)
    species: tuple[str, ...] = ("R", "K")
    video_configurations: tuple[int, ...] = (0, 212, 333)

    def __post_init__(self) -> None:
        for name in ("gap_s", "tag_buckets", "silence_s"):
            if not getattr(self, name) > 0:
                raise ValueError(f"{name} must be positive, got {getattr(self, name)}")
        for name in ("min_minutes", "step_ms", "lateness_s", "pause_s"):
            if not getattr(self, name) >= 0:
                raise ValueError(
                    f"{name} must not be negative, got {getattr(self, name)}"
                )
        label_counts = Counter(
            label for name in _LABEL_FIELDS for label in set(getattr(self, name))
        )
        if ambiguous := sorted(
            label for label, count in label_counts.items() if count > 1
        ):
            raise ValueError(f"label(s) with two meanings: {ambiguous}")
        for name in self.kept_categories:
            if unknown := [
                code
                for code in self.categories_of(get_mode(name))
                if code not in Category.ALL
            ]:
                raise ValueError(
                    f"unknown categories {unknown} for {name}; they run from 0 to {Category.ALL[-1]}"
                )

    def categories_of(self, mode: Mode) -> tuple[int, ...]:
        """Return the categories that ``mode`` keeps in this study."""
        return self.kept_categories.get(mode.name, mode.categories)

    @classmethod
    def of(cls, settings: Mapping[str, object]) -> StudyConfig:
        """Build a configuration from plain values, as read from a file or a command line."""
        unknown = sorted(set(settings) - {setting.name for setting in fields(cls)})
        if unknown:
            raise ValueError(f"unknown setting(s) {', '.join(unknown)}")
        values = {
            name: tuple(value) if isinstance(value, list) else value
            for name, value in settings.items()
        }
        for name in values.keys() & _LABEL_FIELDS:
            values[name] = tuple(
                map(
                    str,
                    values[name] if isinstance(values[name], tuple) else [values[name]],
                )
            )
        config = cls(**values)
        kept_categories = {
            name: tuple(codes) for name, codes in sorted(config.kept_categories.items())
        }
        return replace(
            config, gap_s=float(config.gap_s), kept_categories=kept_categories
        )
