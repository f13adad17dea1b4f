"""Lineage for each attempt: its source log lines and their data quality indicators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fishladder.functions.clock import micros_between, to_micros
from fishladder.operators import blocks
from fishladder.operators.skew import lookup
from fishladder.scratch import Workspace

LINK_COLUMNS = (
    "source_file",
    "line_no",
    "tag",
    "presence",
    "trial",
    "antenna",
    "ts",
    "repair",
)

_ATTEMPT_KEY = ["tag", "presence"]


def attempt_evidence(
    links: DataFrame,
    parsed: DataFrame,
    manifest: DataFrame,
    gap_s: float,
    work: Workspace,
) -> DataFrame:
    """Return each attempt's first and peak read locations, read and file counts, and three data quality indicators.

    ``n_repaired`` counts reads with a repaired timestamp. ``n_garbled`` counts garbled lines between the attempt's
    first and last line in each file, which may have been reads of this fish. ``near_edge`` is true if a read is
    within ``gap_s`` of its reader's start or stop, in which case the attempt may be truncated.

    Args:
        links: The ``LINK_COLUMNS`` of every read that belongs to an attempt.
        parsed, manifest: The parsed log lines and the metadata of the downloads.
    """
    line = F.struct("ts", "source_file", "line_no")
    file_stats = work.spool(
        links.groupBy(*_ATTEMPT_KEY, "source_file").agg(
            F.min(line).alias("first"),
            F.min(
                F.struct(F.bitwise_not("antenna").alias("depth"), line.alias("line"))
            ).alias("peak"),
            F.min(
                F.when(F.isnotnull("trial"), F.struct(line.alias("line"), "trial"))
            ).alias("began"),
            F.array(F.min("line_no"), F.max("line_no")).alias("span"),
            F.max("ts").alias("last_ts"),
            F.count("*").alias("n_reads"),
            F.count_if(F.col("repair") != "none").alias("n_repaired"),
        )
    )
    margin_us = F.least(
        micros_between("start_ts", "first.ts"), micros_between("last_ts", "end_ts")
    )
    return (
        lookup(
            file_stats,
            manifest.select("source_file", "start_ts", "end_ts"),
            ["source_file"],
            _ATTEMPT_KEY,
        )
        .unionByName(
            _garbled_counts_at_boundaries(file_stats, parsed), allowMissingColumns=True
        )
        .groupBy(*_ATTEMPT_KEY)
        .agg(
            F.min("began")["trial"].alias("trial"),
            F.min("first")["source_file"].alias("first_file"),
            F.min("first")["line_no"].alias("first_line_no"),
            F.min("peak")["line"]["source_file"].alias("peak_file"),
            F.min("peak")["line"]["line_no"].alias("peak_line_no"),
            F.sum("n_reads").alias("n_reads"),
            F.count("source_file").alias("n_files"),
            F.sum("n_repaired").alias("n_repaired"),
            F.sum("n_garbled").alias("n_garbled"),
            F.bool_or(margin_us <= to_micros(gap_s)).alias("near_edge"),
        )
    )


def _garbled_counts_at_boundaries(
    file_stats: DataFrame, parsed: DataFrame
) -> DataFrame:
    """Return a file's running garbled-line count at each span boundary, negated at the start, to avoid a range join."""
    boundaries = file_stats.select(
        *_ATTEMPT_KEY, "source_file", F.posexplode("span").alias("side", "line_no")
    )
    garbled = parsed.where(F.col("kind") == "garbled").select(
        "source_file", "line_no", F.lit(0).alias("side")
    )
    running_counts = blocks.with_running_totals(
        boundaries.unionByName(garbled, allowMissingColumns=True),
        ["source_file"],
        "2 * line_no + side",
        {"n_so_far": F.isnull("tag").cast("int")},
        blocks.ROWS_PER_BLOCK,
    )
    return running_counts.where(F.isnotnull("tag")).selectExpr(
        *_ATTEMPT_KEY, "(2 * side - 1) * n_so_far AS n_garbled"
    )
