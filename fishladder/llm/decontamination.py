"""Benchmark decontamination by winnowing (Schleimer, Wilkerson and Aiken, 2003).

A *window* is ``window_words`` consecutive words of a benchmark item, or the whole item if it is shorter. Within
each window, only the k-gram with the smallest hash is kept as a fingerprint. Documents are winnowed
the same way, so a window has the same fingerprint in a document as in its benchmark item, and
no shared span of that length can be missed. The two sides are joined on fingerprint, and each hit is
extended word by word in both directions until the texts differ or the window is full.

Each fingerprint includes a few context words, so full texts are read once and never shuffled. A fixed-size
bit set built from the benchmark items filters out most non-matching fingerprints before the join.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from fishladder.llm.batches import enumerate_runs, make_text_udf
from fishladder.llm.documents import KEY, common_prefix_length, key_columns, without
from fishladder.llm.words import WordBatch, encode_utf8, phrase_hashes
from fishladder.operators.skew import salted_join
from fishladder.scratch import Workspace, spool

_WINNOWED_SCHEMA = """n_words long, prints array<struct<
    fingerprint long, width int, gram string, position int, before array<string>, after array<string>>>"""


@dataclass(frozen=True)
class OverlapRule:
    """Thresholds and tuning parameters for contamination detection.

    Attributes:
        window_words: Minimum length of a shared span, in words.
        words_per_hit: A document is contaminated if at least one in this many words lies in a shared span.
        gram_words: The k-gram size. Affects the number of fingerprints but not the result.
        filter_bits: Size of the bit set, a multiple of 64. Increase it for benchmarks with tens of
            millions of words; a saturated bit set slows the job down but does not change the result.
    """

    window_words: int = 13
    words_per_hit: int = 20
    gram_words: int = 7
    filter_bits: int = 1 << 26


def benchmark_overlap(
    docs_df: DataFrame, benchmark_df: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Measure each document's overlap with ``benchmark_df`` (``item_id``, ``text``).

    Returns one row per row of ``docs_df``, including duplicates: ``doc_id``; ``n_words``; ``n_hit``, the
    number of words in a matched window; ``spans``, their maximal runs as word positions from ``start``
    to ``stop`` (exclusive); ``item_ids``, the sorted distinct ids of matched items; and ``contaminated``.

    A null or empty text on either side has no words, so it matches nothing. An item with a null id still
    matches words but is omitted from ``item_ids``. Texts may have any length, and other columns are ignored.
    An empty benchmark matches nothing, and an empty ``docs_df`` produces empty output.
    """
    return _compute_overlap(docs_df, benchmark_df, rule).drop(*KEY)


def drop_contaminated(
    docs_df: DataFrame, benchmark_df: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Drop the documents that :func:`benchmark_overlap` flags as contaminated, preserving all columns."""
    return without(
        docs_df, _compute_overlap(docs_df, benchmark_df, rule).where("contaminated")
    )


def winnow(hashes: np.ndarray, window_starts: np.ndarray, n_grams: int) -> np.ndarray:
    """Return the distinct positions of the minimum in each window of ``n_grams`` hashes.

    ``window_starts`` must be ascending. Ties go to the rightmost hash, so the choice depends only on window content.
    """
    n_windows = max(len(hashes) - n_grams + 1, 0)
    min_hashes = hashes[:n_windows]
    min_offsets = np.zeros(n_windows, np.int32)
    for offset in range(1, n_grams):
        candidates = hashes[offset : offset + n_windows]
        min_offsets = np.maximum(
            min_offsets, (candidates <= min_hashes) * np.int32(offset)
        )
        min_hashes = np.minimum(min_hashes, candidates)
    selected = window_starts + min_offsets[window_starts]
    return selected[np.diff(selected, prepend=-1) > 0]


def _compute_overlap(
    docs_df: DataFrame, benchmark_df: DataFrame, rule: OverlapRule
) -> DataFrame:
    spark = docs_df.sparkSession
    with Workspace(spark, "decontamination") as workspace:
        winnow_item = _make_winnow_udf(rule, range(1, rule.window_words + 1))
        items_df = workspace.spool(
            benchmark_df.select("item_id", F.inline(winnow_item("text").prints))
            .drop("position")
            .distinct()
        )
        widths = sorted(
            row.width for row in items_df.select("width").distinct().collect()
        )
        bit_set = spark.sparkContext.broadcast(
            _build_bit_set(items_df, rule.filter_bits)
        )

        winnow_document = _make_winnow_udf(rule, widths, lambda: bit_set.value)
        winnowed_df = docs_df.select(
            "doc_id", *key_columns(), winnow_document("text").alias("found")
        )
        indexed_df = workspace.spool(
            winnowed_df.select(
                "doc_id", *KEY, "found.*", F.monotonically_increasing_id().alias("row")
            )
        )

        doc_fingerprints_df = indexed_df.select("row", F.inline("prints"))
        item_fingerprints_df = items_df.withColumnsRenamed(
            {"before": "item_before", "after": "item_after"}
        )
        hits_df = salted_join(
            doc_fingerprints_df,
            item_fingerprints_df,
            ["fingerprint", "width", "gram"],
            ["row"],
        )
        flagged_df = _flag_contaminated(
            indexed_df.drop("prints").join(_extend_hits(hits_df), "row", "left"), rule
        )
        return spool(flagged_df, "benchmark-overlap")


def _make_winnow_udf(
    rule: OverlapRule,
    widths: Sequence[int],
    get_bit_set: Callable[[], np.ndarray] | None = None,
) -> Callable[..., Column]:
    """Create a UDF that counts a text's words and fingerprints its windows of the given widths.

    If ``get_bit_set`` is None, the texts are treated as benchmark items, each with a single window width.
    """
    arrow_type = to_arrow_type(DataType.fromDDL(_WINNOWED_SCHEMA))

    def winnow_texts(texts: pa.Array) -> pa.Array:
        words = WordBatch(encode_utf8(texts))
        word_hashes = words.hashes()
        fingerprints: list[list[tuple]] = [[] for _ in range(len(texts))]
        for width in widths:
            k = min(rule.gram_words, width)
            n_windows = np.maximum(words.counts - width + 1, 0)
            if get_bit_set is None:
                n_windows *= np.minimum(words.counts, rule.window_words) == width
            row_indices, positions = enumerate_runs(n_windows)
            hashes = phrase_hashes(
                word_hashes, np.arange(len(word_hashes) - k + 1), k
            ).view(np.int64)
            selected = winnow(
                hashes, words.offsets[row_indices] + positions, width - k + 1
            )
            if get_bit_set is not None:
                bit_indices = hashes[selected] % rule.filter_bits
                selected = selected[
                    (get_bit_set()[bit_indices >> 6] >> (bit_indices & 63)) & 1 == 1
                ]
            for pos, row in zip(
                selected,
                np.searchsorted(words.offsets, selected, side="right") - 1,
                strict=True,
            ):
                start, stop = words.offsets[row : row + 2]
                before = words.spell(max(pos + k - width, start), pos)[::-1]
                after = words.spell(pos + k, min(pos + width, stop))
                fingerprints[row].append(
                    (
                        hashes[pos],
                        width,
                        " ".join(words.spell(pos, pos + k)),
                        pos - start,
                        before,
                        after,
                    )
                )
        return pa.array(list(zip(words.counts, fingerprints, strict=True)), arrow_type)

    return make_text_udf(winnow_texts, _WINNOWED_SCHEMA)


def _build_bit_set(items_df: DataFrame, n_bits: int) -> np.ndarray:
    bit_index = F.pmod("fingerprint", F.lit(n_bits))
    mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), (bit_index % 64).cast("int")
    )
    bitmasks = (
        items_df.groupBy(F.shiftright(bit_index, 6).alias("place"))
        .agg(F.bit_or(mask).alias("bits"))
        .toArrow()
    )
    bit_set = np.zeros(n_bits // 64, np.int64)
    bit_set[bitmasks["place"].to_numpy()] = bitmasks["bits"].to_numpy()
    return bit_set


def _extend_hits(hits_df: DataFrame) -> DataFrame:
    """Extend hits, keep those covering a window, and collect ``hit_words`` positions and ``item_ids`` per document."""
    first = F.col("position") - common_prefix_length("before", "item_before")
    last = (
        F.col("position")
        + F.regexp_count("gram", F.lit(" "))
        + common_prefix_length("after", "item_after")
    )
    return (
        hits_df.select(
            "row", "item_id", "width", F.sequence(first, last).alias("shared")
        )
        .where(F.size("shared") >= F.col("width"))
        .groupBy("row")
        .agg(
            F.sort_array(F.array_distinct(F.flatten(F.collect_set("shared")))).alias(
                "hit_words"
            ),
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        )
    )


def _flag_contaminated(df: DataFrame, rule: OverlapRule) -> DataFrame:
    positions = F.coalesce("hit_words", F.array())
    next_positions = F.transform(positions, lambda pos: pos + 1)
    spans = F.arrays_zip(
        F.array_except(positions, next_positions).alias("start"),
        F.array_except(next_positions, positions).alias("stop"),
    )
    n_hit = F.size(positions).cast("long")
    return df.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        spans.alias("spans"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        ((n_hit > 0) & (n_hit * rule.words_per_hit >= F.col("n_words"))).alias(
            "contaminated"
        ),
        *KEY,
    )
