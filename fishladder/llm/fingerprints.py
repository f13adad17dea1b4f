"""Document fingerprints as bottom-k sketches (Broder, 1997; Beyer et al., 2007).

A sketch holds the ``k`` smallest distinct shingle hashes of a text, as an ascending array of 63-bit
integers. It is a uniform sample of the shingles, drawn consistently across texts. The sketch of a union
is the ``k`` smallest hashes of its input sketches, so sketches roll up (pages to books, books to sources)
without rereading the text. Estimates are exact below ``k`` shingles. Beyond that, the standard error is
about ``1 / sqrt(k)`` of a distinct count, and at most half that for Jaccard similarity.

Use the same ``k`` for every function in a calculation. A null sketch yields a null estimate.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fishladder.llm.batches import to_list_array, row_offsets, make_text_udf
from fishladder.llm.words import SHINGLE_WORDS, build_shingle_multisets
from fishladder.operators.skew import SALT, with_salt

SKETCH_SIZE = 128

_MAX_HASH = 2**63 - 1


def sketch(
    text: Column | str, k: int = SKETCH_SIZE, shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Compute the sketch of a full text. Text shorter than a shingle has one hash; null or empty text has none."""

    def compute_sketches(texts: pa.Array) -> pa.Array:
        shingles = build_shingle_multisets(texts, shingle_words)
        in_bottom_k = (
            np.arange(len(shingles.owners))
            - row_offsets(shingles.owners, len(texts))[shingles.owners]
            < k
        )
        return to_list_array(
            shingles.owners[in_bottom_k],
            (shingles.elements[in_bottom_k] >> np.uint64(1)).view(np.int64),
            len(texts),
        )

    return make_text_udf(compute_sketches, "array<long>")(text)


def fingerprint_documents(
    docs: DataFrame, k: int = SKETCH_SIZE, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Add ``sketch`` and ``n_shingles``, the estimated distinct shingle count, to each row.

    Null and empty texts get an empty sketch and a count of 0. Identical texts of any length get identical
    sketches. All rows and other columns are preserved, and empty input yields an empty result.
    """
    sketched = docs.withColumn("sketch", sketch("text", k, shingle_words))
    return sketched.withColumn(
        "n_shingles", estimate_distinct_count(F.col("sketch"), k)
    )


def merge(left: Column, right: Column, k: int = SKETCH_SIZE) -> Column:
    """Return the sketch of the union. Chunks of the same text must overlap by the shingle size minus one word."""
    return F.slice(F.sort_array(F.array_union(left, right)), 1, k)


def merge_sketches(
    sketches: DataFrame, keys: Sequence[str], k: int = SKETCH_SIZE
) -> DataFrame:
    """Merge the ``sketch`` column within groups of any size. Null keys form a group; null sketches are ignored."""

    def keep_bottom_k(df: DataFrame, *partition_cols: str) -> DataFrame:
        rank = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(F.asc_nulls_last("hash"))
        )
        return df.withColumn("place", rank).where(F.col("place") <= k)

    hashes = sketches.select(
        F.struct(*keys).alias("group"), F.explode_outer("sketch").alias("hash")
    ).distinct()
    bottom_k = keep_bottom_k(
        keep_bottom_k(with_salt(hashes, ["hash"]), "group", SALT), "group"
    )
    return (
        bottom_k.groupBy("group")
        .agg(F.sort_array(F.collect_list("hash")).alias("sketch"))
        .select("group.*", "sketch")
    )


def estimate_distinct_count(hashes: Column, k: int = SKETCH_SIZE) -> Column:
    """Return an unbiased estimate of the distinct shingle count, based on the k-th smallest hash."""
    n_hashes = F.array_size(hashes)
    estimate = (k - 1) * float(_MAX_HASH) / (F.get(hashes, k - 1) + 1.0)
    return F.when(n_hashes < k, n_hashes.cast("double")).otherwise(estimate)


def estimate_jaccard(left: Column, right: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate the Jaccard similarity of two shingle sets. Returns 1 if both are empty."""
    n_shared = F.array_size(F.array_intersect(left, right))
    return _overlap_ratio(
        n_shared, _n_comparable(F.array_union(left, right), left, right, k)
    )


def estimate_containment(
    query: Column, reference: Column, k: int = SKETCH_SIZE
) -> Column:
    """Estimate the fraction of shingles in ``query`` that also occur in ``reference``.

    Returns 1 if ``query`` is empty, and null if ``reference`` is so much larger that no hash of ``query``
    falls within the range of its sketch.
    """
    containment = F.try_divide(
        F.array_size(F.array_intersect(query, reference)),
        _n_comparable(query, query, reference, k),
    )
    return F.when((F.array_size(query) == 0) & reference.isNotNull(), 1.0).otherwise(
        containment
    )


def sketch_to_hex(hashes: Column) -> Column:
    """Serialize a sketch as 16 hexadecimal digits per hash."""
    return F.lower(
        F.array_join(
            F.transform(hashes, lambda value: F.lpad(F.hex(value), 16, "0")), ""
        )
    )


def sketch_from_hex(fingerprint: Column) -> Column:
    """Parse a sketch serialized by :func:`sketch_to_hex`."""
    hex_hashes = F.regexp_extract_all(fingerprint, F.lit(".{16}"), 0)
    return F.transform(hex_hashes, lambda digits: F.conv(digits, 16, 10).cast("long"))


def _n_comparable(hashes: Column, left: Column, right: Column, k: int) -> Column:
    """Count the ``hashes`` in the range that both sketches fully cover."""
    upper_bound = F.least(F.get(left, k - 1), F.get(right, k - 1), F.lit(_MAX_HASH))
    return F.array_size(F.filter(hashes, lambda value: value <= upper_bound))


def _overlap_ratio(n_shared: Column, n_total: Column) -> Column:
    return F.coalesce(F.try_divide(n_shared, n_total), F.when(n_shared == 0, 1.0))
