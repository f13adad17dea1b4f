"""Build a distributed suffix array over document lines and use it to find repeated line sequences.

A *suffix* runs from a given line to the end of its document. Suffixes are first sorted by their *head*,
a fixed-length prefix of line ids. Prefix doubling (Manber and Myers, 1993; Flick and Aluru, 2015) then
derives the order by ``2n`` lines from the order by ``n`` lines of each suffix and the one ``n`` lines later.

Each pass sorts only the distinct keys, so identical suffixes cannot skew a task, and assigns them
ascending labels (``name``). A suffix is discarded once it has ended or is unique. Its labels up to that
point (``names``) sort in the same order as the suffix itself. A line that occurs only once cannot be
part of a repeat: it gets no id and terminates the preceding suffixes, like the end of a document.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fishladder.functions.numbers import int_div
from fishladder.llm.documents import KEY, common_prefix_length, digest
from fishladder.operators.blocks import with_row_numbers
from fishladder.operators.skew import broadcast_if_small, lookup, salt_count
from fishladder.scratch import Workspace

# Start position of a suffix. Sorting by these columns gives corpus order.
POSITION_COLUMNS = (*KEY, "line")
HEAD_LINES = 32
# Per-task limits: adjacent suffixes scanned in the first pass, and reduced blocks merged in each later pass.
MAX_RANKS_PER_BLOCK = 100_000
BLOCKS_PER_MERGE = 1024


class SuffixArray(NamedTuple):
    """Suffix array of the suffixes that start with a repeated line.

    Attributes:
        suffixes: One row per suffix, with ``POSITION_COLUMNS``, ``remaining`` line count, ``head`` and ``names``.
        entries: The suffixes deduplicated to their earliest occurrence, with a zero-based ``rank``.
    """

    suffixes: DataFrame
    entries: DataFrame


def build_suffix_array(lines_df: DataFrame, workspace: Workspace) -> SuffixArray:
    """Build the suffix array from the materialized ``POSITION_COLUMNS`` and ``digest`` of all lines."""
    keyed_df = _with_initial_sort_keys(lines_df, workspace)
    prefix_length = HEAD_LINES
    doc_window = Window.partitionBy(*KEY).orderBy("line")
    extended_labels = F.array_append("names", F.col("name"))
    columns = [*POSITION_COLUMNS, "remaining", "head", "names"]
    suffix_dfs, entry_dfs = [], []
    while True:
        keyed_df = workspace.spool(keyed_df)
        labels_df = workspace.spool(
            _label_sort_keys(keyed_df.where(F.isnotnull("key")), F.struct(*columns))
        )
        resolved_df = labels_df.where(~F.col("is_open")).select("first.*", "name")
        entry_dfs.append(resolved_df.withColumn("names", extended_labels).drop("name"))

        hashed_key = {"key": F.when(F.isnotnull("key"), digest(F.col("key")))}
        labeled_df = lookup(
            keyed_df.withColumns(hashed_key),
            labels_df.drop("first").withColumns(hashed_key),
            ["key"],
            POSITION_COLUMNS,
            "left",
        )
        labeled_df = labeled_df.withColumn("names", F.array_compact(extended_labels))
        if labels_df.where("is_open").isEmpty():
            break
        # Keep all suffixes of longer segments, even resolved ones, because unresolved suffixes need their labels.
        suffix_dfs.append(
            labeled_df.where(F.col("segment_lines") <= prefix_length).select(*columns)
        )
        sort_key = F.when(
            F.col("is_open"),
            _suffix_sort_key(
                F.lead("names", prefix_length).over(doc_window), 2 * prefix_length
            ),
        )
        keyed_df = labeled_df.where(F.col("segment_lines") > prefix_length).select(
            *columns, "segment_lines", sort_key.alias("key")
        )
        prefix_length *= 2
    ranked_df = with_row_numbers(
        reduce(DataFrame.union, entry_dfs), ["names"], workspace.spool
    )
    all_suffixes_df = workspace.spool(
        reduce(DataFrame.union, suffix_dfs, labeled_df.select(*columns))
    )
    return SuffixArray(all_suffixes_df, ranked_df.withColumnRenamed("row_no", "rank"))


def find_longest_repeats(
    lines_df: DataFrame, common_count: int, workspace: Workspace
) -> DataFrame:
    """For each position, return the length (``n_lines``) of the longest line sequence that also starts earlier.

    An *LCP interval* of the suffix array holds all suffixes with a given common prefix. A suffix's repeat
    length is the prefix length of the narrowest enclosing interval in which it is not the earliest. For
    identical suffixes, all but the earliest repeat in full. Positions without a repeat are omitted, and
    the result is partitioned by document.

    ``is_common`` indicates whether the line at that position occurs at least ``common_count`` times.
    """
    array = build_suffix_array(lines_df, workspace)
    repeats_df = _close_lcp_intervals(
        _with_common_prefixes(array, workspace), workspace
    )
    suffix_lengths_df = array.suffixes.select(
        *POSITION_COLUMNS,
        F.col("remaining").alias("n_lines"),
        F.col("head")[0].alias("line_id"),
    )
    common_lines_df = (
        suffix_lengths_df.groupBy("line_id")
        .agg((F.count("*") >= common_count).alias("is_common"))
        .where("is_common")
    )
    flagged_df = lookup(
        suffix_lengths_df,
        workspace.spool(common_lines_df),
        ["line_id"],
        POSITION_COLUMNS,
        "left",
    ).drop("line_id")
    upper_bounds_df = flagged_df.fillna({"is_common": False}).unionByName(
        repeats_df.withColumn("is_common", F.lit(False))
    )
    by_position = upper_bounds_df.repartition(*KEY).groupBy(*POSITION_COLUMNS)
    return by_position.agg(
        F.min("n_lines").alias("n_lines"), F.max("is_common").alias("is_common")
    ).where("n_lines > 0")


def _with_initial_sort_keys(lines_df: DataFrame, workspace: Workspace) -> DataFrame:
    """Return the suffixes with their initial sort key. A *segment* is a run of consecutive repeated lines."""
    repeated_df = lines_df.groupBy("digest").count().where("count > 1")
    line_ids_df = workspace.spool(
        repeated_df.select("digest", F.monotonically_increasing_id().alias("line_id"))
    )
    segment_window = Window.partitionBy(*KEY, "segment")
    return (
        lookup(lines_df, line_ids_df, ["digest"], POSITION_COLUMNS)
        .groupBy(*KEY)
        .agg(F.sort_array(F.collect_set(F.struct("line", "line_id"))).alias("lines"))
        .select(*KEY, F.posexplode("lines"))
        .select(*KEY, "col.*", (F.col("col.line") - F.col("pos")).alias("segment"))
        .select(
            *POSITION_COLUMNS,
            (F.max("line").over(segment_window) - F.col("line") + 1).alias("remaining"),
            F.collect_list("line_id")
            .over(segment_window.orderBy("line").rowsBetween(0, HEAD_LINES - 1))
            .alias("head"),
            F.array().cast("array<long>").alias("names"),
            F.count("*").over(segment_window).alias("segment_lines"),
        )
        .withColumn("key", _suffix_sort_key(F.col("head"), HEAD_LINES))
    )


def _suffix_sort_key(continuation: Column, prefix_length: int) -> Column:
    """Build a sort key over the first ``prefix_length`` lines. On a tie, suffixes that end there sort first."""
    return F.struct(
        "names",
        continuation.alias("continuation"),
        (F.col("remaining") > prefix_length).alias("goes_on"),
    )


def _label_sort_keys(keyed_df: DataFrame, suffix: Column) -> DataFrame:
    """Return each distinct ``key`` with its label (``name``), ``first`` suffix, and whether it needs another pass."""
    is_open = ((F.count("*") > 1) & F.col("key.goes_on")).alias("is_open")
    distinct_keys_df = keyed_df.groupBy("key").agg(
        F.min(suffix).alias("first"), is_open
    )
    return distinct_keys_df.orderBy("key").withColumn(
        "name", F.monotonically_increasing_id()
    )


def _with_common_prefixes(array: SuffixArray, workspace: Workspace) -> DataFrame:
    """Return each entry's ``rank``, position and longest common prefix (LCP) with the previous entry, as ``n_lines``.

    Each additional matching label doubles the number of lines known to match. A pair skips the longest
    such prefix and continues with the suffixes after it, until their heads differ.
    """

    def next_position(side: str) -> Column:
        return F.struct(
            *(f"{side}.{name}" for name in KEY),
            (F.col(f"{side}.line") + F.col("step")).alias("line"),
        )

    suffix = F.struct(*array.suffixes.columns)
    previous_df = array.entries.select(
        (F.col("rank") + 1).alias("rank"), suffix.alias("other")
    )
    pairs_df = array.entries.select(
        "rank", *POSITION_COLUMNS, F.lit(0).alias("n_lines"), suffix.alias("one")
    )
    pairs_df = pairs_df.join(previous_df, "rank", "left")
    n_matching_labels = F.col("n_names")
    min_remaining = F.least("one.remaining", "other.remaining")
    matched_lines = F.least(
        F.call_function("shiftleft", F.lit(HEAD_LINES), n_matching_labels - 1),
        min_remaining,
    )

    resolved_dfs = []
    while True:
        advanced_df = workspace.spool(
            pairs_df.withColumn(
                "n_names", common_prefix_length("one.names", "other.names")
            )
            .withColumn(
                "step",
                F.when(n_matching_labels > 0, matched_lines).otherwise(
                    common_prefix_length("one.head", "other.head")
                ),
            )
            .withColumn("n_lines", F.col("n_lines") + F.col("step"))
            .withColumn(
                "goes_on", (n_matching_labels > 0) & (min_remaining > F.col("step"))
            )
            .withColumns(
                {
                    side: F.when(F.col("goes_on"), next_position(side))
                    for side in ("one", "other")
                }
            )
        )
        resolved_dfs.append(
            advanced_df.where(~F.col("goes_on")).select(
                "rank", *POSITION_COLUMNS, "n_lines"
            )
        )
        unresolved_df = advanced_df.where("goes_on")
        if unresolved_df.isEmpty():
            return reduce(DataFrame.union, resolved_dfs)
        lookup_keys_df = unresolved_df.select(
            "rank", F.posexplode(F.array("one", "other"))
        ).select("rank", "pos", "col.*")
        side_aggs = (
            F.max(F.when(F.col("pos") == pos, suffix)).alias(side)
            for pos, side in enumerate(("one", "other"))
        )
        next_suffixes_df = (
            array.suffixes.join(
                broadcast_if_small(lookup_keys_df), list(POSITION_COLUMNS)
            )
            .groupBy("rank")
            .agg(*side_aggs)
        )
        pairs_df = unresolved_df.drop("one", "other").join(next_suffixes_df, "rank")


def _close_lcp_intervals(entries_df: DataFrame, workspace: Workspace) -> DataFrame:
    """Compute each entry's maximum LCP with any entry earlier in the corpus, from the LCPs of adjacent entries."""
    n_entries = entries_df.count()
    block_size = min(
        n_entries // salt_count(entries_df.sparkSession) + 1, MAX_RANKS_PER_BLOCK
    )
    entries_df = entries_df.withColumn("outranked", F.lit(False))
    resolved_dfs = []
    while True:
        blocks_df = entries_df.withColumns(
            {
                "block": int_div("rank", block_size),
                "is_last": F.lit(block_size >= n_entries),
            }
        )
        scanned_df = workspace.spool(
            blocks_df.groupBy("block").applyInArrow(
                _close_block_intervals, entries_df.schema
            )
        )
        resolved_dfs.append(
            scanned_df.where("outranked").select(*POSITION_COLUMNS, "n_lines")
        )
        if block_size >= n_entries:
            return reduce(DataFrame.union, resolved_dfs)
        entries_df = scanned_df.where(~F.col("outranked"))
        block_size = block_size * BLOCKS_PER_MERGE


def _close_block_intervals(block: pa.Table) -> pa.Table:
    """Close the LCP intervals within a block of ranks by bottom-up traversal (Abouelhoda et al., 2004).

    When two adjacent entries close an interval, the later position is emitted as ``outranked`` with their
    LCP, and the earlier one represents both. One entry remains per interval that crosses the block boundary.
    """
    entries = block.drop_columns(["block", "is_last"]).sort_by("rank")
    positions = zip(
        *(entries[name].to_pylist() for name in POSITION_COLUMNS), strict=True
    )
    is_last_pass = block["is_last"][0].as_py()
    stack: list[tuple[int, int, tuple]] = []
    rows = []

    def close_intervals(next_lcp: int) -> None:
        while len(stack) > 1 and stack[-1][1] >= max(next_lcp, stack[-2][1]):
            (_, right_lcp, right_position), (rank, left_lcp, left_position) = (
                stack.pop(),
                stack.pop(),
            )
            rows.append((rank, *max(left_position, right_position), right_lcp, True))
            stack.append((rank, left_lcp, min(left_position, right_position)))

    for entry in zip(
        entries["rank"].to_pylist(),
        entries["n_lines"].to_pylist(),
        positions,
        strict=True,
    ):
        close_intervals(entry[1])
        stack.append(entry)
    if is_last_pass:
        close_intervals(0)
    rows += [(rank, *position, lcp, is_last_pass) for rank, lcp, position in stack]
    return pa.table(
        [list(column) for column in zip(*rows, strict=True)], schema=entries.schema
    )
