"""Prepare reads in the schema the other operators expect: ``tag``, ``antenna``, ``ts`` and ``seq``.

A tag's reads are ordered by ``ts`` and then ``seq``. If ``seq`` is scoped to a single download,
an optional ``load`` column comes between the two in the sort key; nulls sort first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LOAD = "load"


def is_complete() -> Column:
    """Return whether ``tag``, ``antenna`` and ``ts`` are all non-null."""
    return (
        F.col("tag").isNotNull()
        & F.col("antenna").isNotNull()
        & F.col("ts").isNotNull()
    )


def exclude_tags(df: DataFrame, excluded_tags: DataFrame) -> DataFrame:
    """Filter out rows with excluded (non-fish) tags."""
    return df.join(excluded_tags.select("tag"), "tag", "left_anti")


def with_membership_flag(
    df: DataFrame, lookup_df: DataFrame, flag_col: str
) -> DataFrame:
    """Add ``flag_col``, indicating whether a row has a match in ``lookup_df``, which may contain duplicates."""
    flagged_keys = lookup_df.distinct().withColumn(flag_col, F.lit(True))
    return df.join(flagged_keys, lookup_df.columns, "left").select(
        *df.columns, F.col(flag_col).isNotNull().alias(flag_col)
    )


def with_download_order(logged_reads: DataFrame) -> DataFrame:
    """Use file name and line number as sort tiebreakers for reads loaded directly from downloads."""
    return logged_reads.withColumns(
        {LOAD: F.col("source_file"), "seq": F.col("line_no")}
    )


def deduplicate_reads(
    reads: DataFrame, *aggregates: Column, within: Sequence[str] = ()
) -> DataFrame:
    """Keep the first-loaded copy of each read, adding ``n_copies``, ``read_date`` and any extra ``aggregates``.

    ``within`` names columns shared by all duplicates. They are retained, and input partitioned by them avoids a shuffle.
    """
    return reads.groupBy("tag", "antenna", "ts", *within).agg(
        F.min("seq").alias("seq"),
        F.min_by("source_file", "seq").alias("source_file"),
        F.count("*").alias("n_copies"),
        F.col("ts").cast("date").alias("read_date"),
        *aggregates,
    )
