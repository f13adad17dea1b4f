"""Deduplicate runs of consecutive lines using a suffix array over all documents.

Texts are split on line feeds and lines are compared exactly. Documents are ordered by id, nulls last.
A run is a *duplicate* if the same lines also start at an earlier position, in the same document or
another, and *maximal* if no longer duplicate contains it. Every duplicate run that contains text is
removed, and the first occurrence of each line is kept. Empty lines are removed only as part of such a run.

For source code, set a minimum length. A short line such as "}" is then kept in new code and removed
within a duplicated passage. Duplicate *boilerplate* is still removed regardless of length. A run is
boilerplate if it contains a letter or digit and all of its lines are common in the corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fishladder.llm.documents import KEY, digest, key_columns
from fishladder.llm.suffix_array import find_longest_repeats
from fishladder.scratch import Workspace, spool

# Minimum number of occurrences in the corpus for a line to count as common.
COMMON_COUNT = 10


def drop_repeated_runs(
    docs: DataFrame,
    min_chars: int = 1,
    min_lines: int = 1,
    common_count: int = COMMON_COUNT,
) -> DataFrame:
    """Remove duplicate runs from ``text`` if they are boilerplate or have at least ``min_chars`` characters.

    In both cases a run must have at least ``min_lines`` lines. No rows are dropped.

    Adds ``n_lines_removed`` and ``removed_runs``, the maximal runs of each kind as zero-based
    ``[start, stop)`` line ranges, which may overlap. A text with all lines removed becomes empty; a
    null text stays null. Rows with the same id and text count as one document and get the same result.
    Different texts with the same id are ordered by hash. Text length is unlimited, other columns pass
    through, and empty input produces empty output.
    """
    with Workspace(docs.sparkSession, "line-dedup") as workspace:
        digests = docs.select(
            *key_columns(), F.transform(_split_lines("text"), digest).alias("digests")
        )
        lines = workspace.spool(digests).select(
            *KEY, F.posexplode("digests").alias("line", "digest")
        )
        duplicate_runs = spool(
            _find_maximal_runs(find_longest_repeats(lines, common_count, workspace)),
            "repeated-runs",
        )

    def get_run_text(run: Column) -> Column:
        return F.array_join(F.slice("lines", run.start + 1, run.stop - run.start), "")

    def get_spans_to_remove(run: Column) -> Column:
        full_run = F.array(F.struct(run.start.alias("start"), run.stop.alias("stop")))
        boilerplate = F.filter(
            run.common, lambda span: get_run_text(span).rlike(r"[\p{L}\p{N}]")
        )
        spans = F.when(F.length(get_run_text(run)) >= min_chars, full_run).otherwise(
            boilerplate
        )
        return F.filter(spans, lambda span: span.stop - span.start >= min_lines)

    removed_indices = F.flatten(
        F.transform("runs", lambda run: F.sequence(run.start, run.stop - 1))
    )
    annotated_docs = (
        docs.select(F.struct("*").alias("document"), *key_columns())
        .join(duplicate_runs, list(KEY), "left")
        .withColumn("lines", F.when(F.isnotnull("runs"), _split_lines("document.text")))
        .withColumn("runs", F.flatten(F.transform("runs", get_spans_to_remove)))
        .withColumn(
            "kept",
            F.array_except(
                F.sequence(F.lit(0), F.array_size("lines") - 1), removed_indices
            ),
        )
    )
    deduplicated_text = F.array_join(
        F.transform("kept", lambda index: F.get("lines", index)), "\n"
    )
    updated_columns = {
        "text": F.coalesce(deduplicated_text, "document.text"),
        "removed_runs": F.coalesce("runs", F.array()),
        "n_lines_removed": F.coalesce(
            F.array_size("lines") - F.array_size("kept"), F.lit(0)
        ),
    }
    columns = {name: F.col("document")[name] for name in docs.columns} | updated_columns
    return annotated_docs.select(
        *(column.alias(name) for name, column in columns.items())
    )


def _split_lines(text_col: str) -> Column:
    return F.split(text_col, "\n")


def _find_maximal_runs(repeats: DataFrame) -> DataFrame:
    """Collect each document's ``runs``, keeping the longest of the repeats that end at the same line.

    The same rule applies to repeats made up only of common lines. Each is listed in the ``common``
    field of one enclosing run.
    """
    reverse_window = Window.partitionBy(*KEY).orderBy(F.desc("line"))
    stop = F.col("line") + F.col("n_lines")
    next_rare_line = F.min(F.when(~F.col("is_common"), F.col("line"))).over(
        reverse_window
    )
    is_span_start = F.col("is_common") & ~F.lead("common_stop").over(
        reverse_window
    ).eqNullSafe(F.col("common_stop"))
    common_span = F.when(
        is_span_start,
        F.struct(F.col("line").alias("start"), F.col("common_stop").alias("stop")),
    )
    runs = (
        repeats.withColumn("common_stop", F.least(stop, next_rare_line))
        .withColumn("common", common_span)
        .groupBy(*KEY, stop.alias("stop"))
        .agg(
            F.min("line").alias("start"),
            F.sort_array(F.collect_list("common")).alias("common"),
        )
    )
    return runs.groupBy(*KEY).agg(
        F.sort_array(F.collect_list(F.struct("start", "stop", "common"))).alias("runs")
    )
