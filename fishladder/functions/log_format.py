"""Parsing and formatting of the log files downloaded from a reader.

A well-formed download looks like this::

    0,0,"Start Time = 08-03-22 07:31:05"
    Antenna, Tag number, Time
    3,"00640000012345",44776.3862511574
    0,0,"End Time = 08-03-22 16:58:40"

Each read has an antenna, a 14-digit tag and a serial time (days since 1899-12-30).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fishladder.functions.clock import add_micros, micros_between
from fishladder.functions.numbers import as_column, int_div

# Marker and header strings that a reader writes around its reads.
START_PREFIX = '0,0,"Start Time = '
END_PREFIX = '0,0,"End Time = '
UNCLEAN_FOOTER = "0,0,0"
HEADER_PREFIX = "Antenna"
HEADER = "Antenna, Tag number, Time"

TAG_DIGITS = 14
MARKER_KINDS = ("start", "end", "unclean")

_READ_PATTERN = rf'^[0-9]{{1,2}},"[0-9]{{{TAG_DIGITS}}}",'
_SERIAL_PATTERN = r"^[0-9]{5}(\.[0-9]{0,10})?\z"
_MARKER_TIME_PATTERN = r'^[^=]*= (\d\d-\d\d-\d\d \d\d:\d\d:[0-5]\d)"\z'
_SERIAL_EPOCH = "TIMESTAMP_NTZ '1899-12-30 00:00:00'"
_SERIAL_DIGITS, _SERIAL_DECIMALS = 5, 10
# One tick (1e-10 days) is 8.64 microseconds, so scale by 100 to keep the arithmetic in integers.
_HUNDRED_TICKS_US = 864


def classify_line(line: Column) -> Column:
    """Classify a stripped line as read, start, end, unclean, header or garbled."""
    return (
        F.when(line.rlike(_READ_PATTERN), "read")
        .when(line.startswith(START_PREFIX), "start")
        .when(line.startswith(END_PREFIX), "end")
        .when(line == UNCLEAN_FOOTER, "unclean")
        .when(line.startswith(HEADER_PREFIX), "header")
        .otherwise("garbled")
    )


def parse_read_fields(line: Column) -> tuple[Column, Column, Column]:
    """Extract the antenna, tag and raw serial time from a line already classified as a read."""
    antenna = F.substring_index(line, ",", 1)
    tag_start = F.octet_length(antenna) + len(',"') + 1
    tag = _ascii_slice(line, tag_start, TAG_DIGITS)
    serial = _ascii_slice(
        line, tag_start + TAG_DIGITS + len('",'), F.octet_length(line)
    )
    return antenna.cast("int"), tag.cast("bigint"), serial


def serial_to_timestamp(serial: Column) -> Column:
    """Parse serial days into a timestamp, rounded to the nearest microsecond; null if malformed."""
    digits = F.concat(F.replace(serial, F.lit(".")), F.lit("0" * _SERIAL_DECIMALS))
    ticks = _ascii_slice(digits, 1, _SERIAL_DIGITS + _SERIAL_DECIMALS).cast("bigint")
    micros = int_div(ticks * _HUNDRED_TICKS_US + 50, 100)
    return F.when(serial.rlike(_SERIAL_PATTERN), add_micros(_SERIAL_EPOCH, micros))


def timestamp_to_serial(ts: Column | str) -> Column:
    """Format a timestamp as serial days with ten decimal places, rounded half up."""
    scaled_micros = micros_between(_SERIAL_EPOCH, ts) * 100
    ticks = int_div(scaled_micros + _HUNDRED_TICKS_US // 2, _HUNDRED_TICKS_US)
    days = int_div(ticks, 10**_SERIAL_DECIMALS)
    decimals = ticks % 10**_SERIAL_DECIMALS
    return F.concat_ws(
        ".", days, F.lpad(decimals.cast("string"), _SERIAL_DECIMALS, "0")
    )


def parse_marker_timestamp(line: Column) -> Column:
    """Parse the timestamp of a start or end marker; null if it is not a valid date and time."""
    ts_text = F.regexp_extract(line, _MARKER_TIME_PATTERN, 1)
    month, day, year, hour, minute, second = (
        F.substring(ts_text, 3 * field + 1, 2).try_cast("int") for field in range(6)
    )
    return F.try_make_timestamp_ntz(year + 2000, month, day, hour, minute, second)


def format_marker_line(prefix: str, ts: Column | str) -> Column:
    """Format a start or end marker, truncating the timestamp to whole seconds."""
    iso = as_column(ts).cast("string")
    ts_text = F.regexp_replace(iso, r"^\d\d(\d\d)-(\d\d-\d\d) (.{8}).*", "$2-$1 $3")
    return F.concat(F.lit(prefix), ts_text, F.lit('"'))


def format_tag(tag: Column | str) -> Column:
    """Zero-pad a tag to match the reader's format."""
    return F.lpad(as_column(tag).cast("string"), TAG_DIGITS, "0")


def format_read_line(
    antenna: Column | str, tag: Column | str, ts: Column | str
) -> Column:
    """Format a read as a log line."""
    quoted_tag = F.concat(F.lit('"'), format_tag(tag), F.lit('"'))
    return F.concat_ws(",", antenna, quoted_tag, timestamp_to_serial(ts))


def extract_reader(source_file: Column | str) -> Column:
    """Extract the reader ID: the file name up to the first underscore."""
    return F.substring_index(source_file, "_", 1)


def _ascii_slice(text: Column, start: Column | int, length: Column | int) -> Column:
    """Take a substring by byte position to avoid the cost of counting characters."""
    return F.substring(text.cast("binary"), start, length).cast("string")
