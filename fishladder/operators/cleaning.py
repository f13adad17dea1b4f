"""Parse and clean the raw lines of reader downloads, recording a reason for every change.

Input rows are ``(source_file, line_no, line)``. No step needs a whole file in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fishladder.functions import log_format
from fishladder.functions.clock import add_micros, micros_between, to_micros
from fishladder.functions.numbers import is_true
from fishladder.operators.blocks import (
    BLOCK,
    ROWS_PER_BLOCK,
    row_block,
    with_neighbours,
    with_running_totals,
)
from fishladder.operators.skew import broadcast_if_small

READ_COLUMNS = ("source_file", "line_no", "tag", "antenna", "ts", "repair")


def _is_read() -> Column:
    return F.col("kind") == "read"


def _read_ts() -> Column:
    return F.when(_is_read(), F.col("ts"))


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add each line's ``kind`` and, where present, its ``antenna``, ``tag`` and ``ts``.

    Lines are classified by content rather than position, so no read is lost if the footer is missing.
    Supports streaming DataFrames.
    """
    text = F.col("text")
    antenna, tag, serial = log_format.parse_read_fields(text)
    fields = {"antenna": antenna, "tag": tag, "serial": serial}
    ts = F.when(_is_read(), log_format.serial_to_timestamp(F.col("serial"))).when(
        F.col("kind").isin("start", "end"), log_format.parse_marker_timestamp(text)
    )
    # The generator blocks predicate pushdown. Without it, Spark would inline the whole parsing
    # expression into every downstream filter on these columns.
    pushdown_barrier = F.inline(
        F.array(F.struct("kind", "antenna", "tag", ts.alias("ts")))
    )
    return (
        lines.withColumn("text", F.btrim("line", F.lit(" \t\r")))
        .withColumn("kind", log_format.classify_line(text))
        .withColumns(
            {name: F.when(_is_read(), field) for name, field in fields.items()}
        )
        .select(*lines.columns, pushdown_barrier)
    )


def build_download_manifest(parsed: DataFrame, min_minutes: float) -> DataFrame:
    """Build one manifest row per download with its time range, line counts, shutdown type and status.

    The footer is the last marker, provided that no read follows it. A missing marker timestamp
    falls back to the earliest or latest read. ``status`` is ``usable``, ``too_short`` or
    ``no_reads``. ``landmarks`` holds the line numbers used in cleaning, and ``in_order``: whether
    all reads have a timestamp and the last is the latest, in which case no repair is needed.
    """
    line_no, kind = F.col("line_no"), F.col("kind")
    marker_line_no = F.when(kind.isin(*log_format.MARKER_KINDS), line_no)
    last_marker = F.max(marker_line_no)
    has_footer = last_marker > F.max(F.when(_is_read(), line_no).otherwise(0))
    start_marker_ts = F.min_by(F.when(kind == "start", F.col("ts")), line_no)
    footer_ts = F.when(has_footer, F.max_by("ts", marker_line_no))
    shutdown = (
        F.when(has_footer & F.max_by(kind == "end", marker_line_no), "clean")
        .when(has_footer & F.max_by(kind == "unclean", marker_line_no), "unclean")
        .otherwise("missing")
    )
    last_read_is_latest = F.max_by("ts", F.when(_is_read(), line_no)) == F.max(
        _read_ts()
    )
    landmarks = F.struct(
        F.min(line_no).alias("first"),
        F.max(F.when(_read_ts().isNotNull(), line_no)).alias("last_timed"),
        F.when(has_footer, last_marker).alias("footer"),
        F.max(line_no).alias("last"),
        ((F.count(_read_ts()) == F.count_if(_is_read())) & last_read_is_latest).alias(
            "in_order"
        ),
    )
    status = (
        F.when(F.col("landmarks.last_timed").isNull(), "no_reads")
        .when(
            micros_between("start_ts", "end_ts") < to_micros(60 * min_minutes),
            "too_short",
        )
        .otherwise("usable")
    )
    return (
        parsed.groupBy("source_file")
        .agg(
            F.coalesce(start_marker_ts, F.min(_read_ts())).alias("start_ts"),
            F.coalesce(footer_ts, F.max(_read_ts())).alias("end_ts"),
            F.count("*").alias("n_lines"),
            F.count_if(_is_read()).alias("n_reads"),
            F.count_if(kind == "garbled").alias("n_garbled"),
            shutdown.alias("shutdown"),
            landmarks.alias("landmarks"),
        )
        .withColumn("status", status)
    )


def with_drop_reason(parsed: DataFrame, manifest: DataFrame) -> DataFrame:
    """Add the ``reason`` a line is dropped during cleaning, or null if it is retained."""
    line_no = F.col("line_no")
    # Replicate manifest rows per block so that a very large file does not skew the join.
    manifest_blocks = manifest.select(
        "source_file",
        F.explode(
            F.sequence(row_block("landmarks.first"), row_block("landmarks.last"))
        ).alias(BLOCK),
        "status",
        "landmarks",
    )
    is_surplus = (line_no > F.col("landmarks.first")) & ~line_no.eqNullSafe(
        F.col("landmarks.footer")
    )
    reason = (
        F.when(F.col("status") != "usable", F.col("status"))
        .when(F.col("kind") == "garbled", "garbled")
        .when(
            F.col("kind").isin(*log_format.MARKER_KINDS) & is_surplus, "surplus_marker"
        )
        .when(_is_read() & (line_no > F.col("landmarks.last_timed")), "no_time")
    )
    keyed_lines = (
        parsed
        if BLOCK in parsed.columns
        else parsed.withColumn(BLOCK, row_block(line_no))
    )
    return keyed_lines.join(manifest_blocks, ["source_file", BLOCK]).select(
        *parsed.columns, reason.alias("reason")
    )


def with_repairs(parsed: DataFrame, step_ms: float) -> DataFrame:
    """Add ``repair`` and ``new_ts`` to reads with an invalid timestamp; both are null on other lines.

    A missing timestamp is backfilled from the next read (``imputed``). A file's last timestamp is often
    truncated by the shutdown. If it precedes the previous read, it is set to ``step_ms`` after that read
    (``final_time``) so that the attempt does not get a negative duration.
    """
    neighbours_df = with_neighbours(
        parsed,
        "source_file",
        "line_no",
        before={
            "previous_ts": _read_ts(),
            "previous_is_timed": F.when(_is_read(), F.col("ts").isNotNull()),
        },
        after={"next_ts": _read_ts()},
    )
    is_imputed = _is_read() & F.col("ts").isNull() & F.col("next_ts").isNotNull()
    is_truncated = (
        F.col("next_ts").isNull()
        & F.col("previous_is_timed")
        & (_read_ts() < F.col("previous_ts"))
    )
    return neighbours_df.select(
        *parsed.columns,
        BLOCK,
        F.when(is_imputed, "imputed").when(is_truncated, "final_time").alias("repair"),
        F.when(is_imputed, F.col("next_ts"))
        .when(is_truncated, add_micros("previous_ts", to_micros(step_ms / 1000)))
        .alias("new_ts"),
    )


def clean_reads(parsed: DataFrame, manifest: DataFrame, step_ms: float) -> DataFrame:
    """Return the reads of usable downloads with repaired timestamps. Duplicates are retained.

    Only downloads that may need a repair are sorted. A usable download that needs none keeps all its
    reads, so only the others are looked up in the ``manifest``, which must cover every file in ``parsed``.
    """
    reads = parsed.where(
        _is_read() & F.isnotnull("source_file") & F.isnotnull("line_no")
    )
    in_order = F.col("landmarks.in_order")
    flagged_files = manifest.where(
        ~is_true(in_order & (F.col("status") == "usable"))
    ).select("source_file")
    valid_reads = reads.join(
        broadcast_if_small(flagged_files), "source_file", "left_anti"
    )
    unordered_reads = with_drop_reason(
        reads, broadcast_if_small(manifest.where(~in_order))
    )
    repaired_reads = with_repairs(
        unordered_reads.where(F.col("reason").isNull()), step_ms
    )
    return (
        repaired_reads.unionByName(valid_reads, allowMissingColumns=True)
        .withColumns(
            {
                "ts": F.coalesce("new_ts", "ts"),
                "repair": F.coalesce("repair", F.lit("none")),
            }
        )
        .select(*READ_COLUMNS)
    )


def dropped_lines(parsed: DataFrame, manifest: DataFrame) -> DataFrame:
    """Return the quarantine records: the raw text of every dropped line, with its drop reason."""
    annotated = with_drop_reason(parsed, manifest)
    return annotated.where(F.col("reason").isNotNull()).select(
        "source_file", "line_no", "line", "reason"
    )


def audit_lines(parsed: DataFrame, manifest: DataFrame, step_ms: float) -> DataFrame:
    """Return every dropped or repaired line, with the ``action`` taken and any ``new_ts``."""
    return (
        with_drop_reason(with_repairs(parsed, step_ms), manifest)
        .select(
            "source_file",
            "line_no",
            "line",
            F.coalesce("reason", "repair").alias("action"),
            F.when(F.col("reason").isNull(), F.col("new_ts")).alias("new_ts"),
        )
        .where(F.col("action").isNotNull())
    )


def render_downloads(reads: DataFrame, manifest: DataFrame) -> DataFrame:
    """Format clean reads as the lines of well-formed downloads: start marker, header, reads, footer."""
    numbered = with_running_totals(
        reads, ["source_file"], "line_no", {"read_no": F.lit(1)}, ROWS_PER_BLOCK
    )
    body = numbered.select(
        "source_file",
        (F.col("read_no") + 2).alias("line_no"),
        log_format.format_read_line("antenna", "tag", "ts").alias("line"),
    )
    footer = F.when(
        F.col("shutdown") == "clean",
        log_format.format_marker_line(log_format.END_PREFIX, "end_ts"),
    ).otherwise(log_format.UNCLEAN_FOOTER)
    metadata_lines = F.map_from_arrays(
        F.array(F.lit(1), F.lit(2), F.col("count") + 3),
        F.array(
            log_format.format_marker_line(log_format.START_PREFIX, "start_ts"),
            F.lit(log_format.HEADER),
            footer,
        ),
    )
    files = reads.groupBy("source_file").count().join(manifest, "source_file")
    return body.unionByName(
        files.select("source_file", F.explode(metadata_lines).alias("line_no", "line"))
    )
