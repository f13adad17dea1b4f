"""Pre-filter a join with a Bloom filter to avoid shuffling rows that cannot match.

A key set that is too large to broadcast is summarized as a split block Bloom filter (Putze, Sanders
and Singler, 2007): a key's hash selects a block and one bit in each of the block's words. The blocks
are the rows of a small table, built with an aggregation and probed with a broadcast join.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fishladder.operators import skew

WORDS_PER_BLOCK = 4
# Caps the broadcast bitset at 16 MB.
MAX_BLOCKS = 500_000
# Target load per block, giving a false positive rate of about 1 in 300.
KEYS_PER_BLOCK = 16
# Above this load most rows would pass, so the filter is not worth the cost of probing.
KEYS_PER_FULL_BLOCK = 128


class BloomSplit(NamedTuple):
    """The input rows, split into those that may have a join match and those that definitely do not."""

    possible: DataFrame
    unmatched: DataFrame


def split_by_bloom_filter(
    df: DataFrame, table: DataFrame, join_keys: Sequence[str]
) -> BloomSplit:
    """Split ``df`` by whether each row may match the materialized ``table`` on ``join_keys``.

    The join keys must be integers on both sides. All rows are returned as ``possible`` if the table is
    small enough to broadcast directly, or too large for the filter.
    """
    n_keys = table.count()
    if not skew.MAX_BROADCAST_ROWS < n_keys <= MAX_BLOCKS * KEYS_PER_FULL_BLOCK:
        return BloomSplit(df, df.limit(0))

    key_hash = F.xxhash64(*(F.col(name).cast("long") for name in join_keys)).alias(
        "hash"
    )
    n_blocks = min(n_keys // KEYS_PER_BLOCK + 1, MAX_BLOCKS)
    block_index = F.shiftrightunsigned("hash", 6 * WORDS_PER_BLOCK) % n_blocks
    masks = {
        f"word_{word_index}": _bloom_bit_mask(word_index)
        for word_index in range(WORDS_PER_BLOCK)
    }
    word_aggs = (F.bit_or(mask).alias(word) for word, mask in masks.items())
    bloom_df = (
        table.select(key_hash).groupBy(block_index.alias("block")).agg(*word_aggs)
    )

    probed_df = df.select(F.struct("*").alias("row"), key_hash).join(
        F.broadcast(bloom_df), block_index == F.col("block"), "left"
    )
    may_match = reduce(
        and_, (F.zeroifnull(word).bitwiseAND(mask) != 0 for word, mask in masks.items())
    )
    return BloomSplit(
        probed_df.where(may_match).select("row.*"),
        probed_df.where(~may_match).select("row.*"),
    )


def _bloom_bit_mask(word_index: int) -> Column:
    """Return the single-bit mask for the given word, selected by six bits of the hash."""
    bit_index = F.shiftrightunsigned("hash", 6 * word_index).bitwiseAND(63).cast("int")
    return F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)
