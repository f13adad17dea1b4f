"""Timestamp arithmetic on local times, with microsecond precision.

Readers record timestamps without a time zone. Spark's ``timestamp_diff``, ``date_trunc`` and
``date_format`` convert these through the session time zone, which shifts any that fall in a
daylight-saving gap. Interval arithmetic does not, so this module uses it throughout.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fishladder.functions.numbers import as_column, int_div

SECOND_US = 1_000_000
MINUTE_US = 60 * SECOND_US
DAY_US = 24 * 60 * MINUTE_US

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MICROSECOND = "INTERVAL 1 MICROSECOND"


def to_micros(seconds: float) -> int:
    """Convert seconds to whole microseconds, the unit used for threshold comparisons."""
    return round(seconds * SECOND_US)


def micros_between(start: Column | str, stop: Column | str) -> Column:
    """Return the signed whole microseconds from ``start`` to ``stop``."""
    return int_div(as_column(stop) - as_column(start), F.expr(_MICROSECOND))


def seconds_between(start: Column | str, stop: Column | str) -> Column:
    """Return the signed fractional seconds from ``start`` to ``stop``."""
    return micros_between(start, stop) / SECOND_US


def days_between(start: Column | str, stop: Column | str) -> Column:
    """Return the signed fractional days from ``start`` to ``stop``."""
    return micros_between(start, stop) / DAY_US


def add_micros(ts: Column | str, micros: Column | int) -> Column:
    """Add ``micros`` microseconds to ``ts``."""
    return as_column(ts) + F.expr(_MICROSECOND) * micros


def epoch_micros(ts: Column | str) -> Column:
    """Convert a timestamp to microseconds since 1970-01-01 00:00 local time."""
    return micros_between(_EPOCH, ts)


def from_epoch_micros(micros: Column | str) -> Column:
    """Convert epoch microseconds to a timestamp; the inverse of :func:`epoch_micros`."""
    return add_micros(_EPOCH, as_column(micros))
