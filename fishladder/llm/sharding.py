"""Size-bounded sharding with extendible hashing (Fagin et al., 1979), in pure Spark SQL.

A document's *address* is a hash of its id and text. A bucket holds the addresses that share its bit
prefix. Starting from a single bucket, only oversized buckets are split on the next bit. When the
corpus grows, a document can therefore only move into a descendant of its previous shard.

A bucket id is its prefix with a leading 1 bit: the root is 1, and ``n`` splits into ``2n`` and
``2n + 1``. Splits are computed from aggregated sizes, without shuffling the texts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fishladder.llm.documents import key_columns, text_or_empty
from fishladder.operators.skew import broadcast_if_small
from fishladder.scratch import Workspace, spool

MAX_SHARD_BYTES = 64 * 1024 * 1024
ADDRESS_BITS = 62
# Number of additional split levels resolved in each pass over the remaining oversized buckets.
BITS_PER_PASS = 8

_SHARD_STAT_COLUMNS = ("shard_bytes", "shard_docs", "n_addresses")


def assign_shards(docs: DataFrame, max_bytes: int = MAX_SHARD_BYTES) -> DataFrame:
    """Add each document's ``n_bytes`` and ``shard``, plus the shard's ``depth``, ``shard_bytes`` and ``shard_docs``.

    Document size is the UTF-8 byte length of the text, or 0 for null. No shard exceeds ``max_bytes``,
    except that a single oversized document gets its own shard. Rows with the same id and text share a
    shard unless their combined size exceeds the limit, in which case they are salted across shards.
    Null ids are hashed like any other value, and empty input produces no shards.
    """
    if max_bytes < 1:
        raise ValueError("max_bytes must be positive")
    text_bytes = F.octet_length(text_or_empty()).cast("long").alias("n_bytes")
    hashed_df = docs.select(
        F.struct("*").alias("document"), text_bytes, _hash_address(*key_columns())
    )
    with Workspace(docs.sparkSession, "sharding") as workspace:
        sizes_df = workspace.spool(_aggregate_address_sizes(hashed_df))
        collisions_df = sizes_df.where(
            (F.col("shard_docs") > 1) & (F.col("shard_bytes") > max_bytes)
        ).select("address")
        if not collisions_df.isEmpty():
            hashed_df = _reassign_colliding_addresses(
                hashed_df, broadcast_if_small(spool(collisions_df, "piles"))
            )
            sizes_df = workspace.spool(_aggregate_address_sizes(hashed_df))
        n_addresses, total_bytes = sizes_df.agg(
            F.count("*"), F.coalesce(F.sum("shard_bytes"), F.lit(0))
        ).first()
        # At this depth the average bucket is at most a quarter full, so few need further splits.
        global_depth = min(total_bytes // max_bytes, n_addresses).bit_length() + 2
        directory_df = spool(
            _build_shard_directory(
                _split_buckets(sizes_df, max_bytes, global_depth, workspace),
                global_depth,
            ),
            "shard-directory",
        )

    joined_df = hashed_df.withColumn("slot", _address_prefix(global_depth)).join(
        broadcast_if_small(directory_df), "slot"
    )
    bucket = F.filter(
        "buckets", lambda candidate: _address_prefix(candidate.depth) == candidate.shard
    )[0]
    added_columns = ("n_bytes", "shard", "depth", "shard_bytes", "shard_docs")
    doc_columns = [
        F.col("document")[name].alias(name)
        for name in docs.columns
        if name.lower() not in added_columns
    ]
    return joined_df.withColumn("bucket", bucket).select(
        *doc_columns, "n_bytes", "bucket.*"
    )


def write_shards(docs: DataFrame, path: str, max_bytes: int = MAX_SHARD_BYTES) -> None:
    """Write one Parquet file per shard, sorted by id, under ``path/shard=N``. ``path`` must not exist yet."""
    sharded_df = assign_shards(docs, max_bytes).drop(
        "depth", "shard_bytes", "shard_docs"
    )
    sharded_df.repartition("shard").sortWithinPartitions(
        "shard", "doc_id"
    ).write.partitionBy("shard").parquet(path)


def _hash_address(*columns: Column) -> Column:
    hash_bits = F.shiftrightunsigned(F.xxhash64(*columns), 64 - ADDRESS_BITS)
    return hash_bits.bitwiseOR(F.lit(1 << ADDRESS_BITS)).alias("address")


def _shift(direction: str, value: Column, n_bits: Column | int) -> Column:
    return F.call_function(f"shift{direction}", value, F.lit(n_bits))


def _address_prefix(depth: Column | int) -> Column:
    """Return the id of the bucket that contains the address at the given depth."""
    return _shift("right", F.col("address"), ADDRESS_BITS - depth)


def _aggregate_address_sizes(df: DataFrame) -> DataFrame:
    sizes_df = df.groupBy("address").agg(
        F.sum("n_bytes").alias("shard_bytes"), F.count("*").alias("shard_docs")
    )
    return sizes_df.withColumn("n_addresses", F.lit(1))


def _reassign_colliding_addresses(df: DataFrame, collisions_df: DataFrame) -> DataFrame:
    """Salt colliding addresses so they can be split. The salt is nondeterministic, so salted rows are materialized."""
    colliding_rows_df = df.join(collisions_df, "address", "left_semi")
    salted_df = colliding_rows_df.withColumn(
        "address", _hash_address(F.col("address"), F.monotonically_increasing_id())
    )
    return df.join(collisions_df, "address", "left_anti").unionByName(
        spool(salted_df, "dealt-rows")
    )


def _split_buckets(
    sizes_df: DataFrame, max_bytes: int, initial_depth: int, workspace: Workspace
) -> DataFrame:
    """Split oversized buckets repeatedly and return the leaf buckets."""

    def should_split(n_bytes: Column, n_addresses: Column) -> Column:
        return (n_bytes > max_bytes) & (n_addresses > 1)

    sum_exprs = [F.sum(name).alias(name) for name in _SHARD_STAT_COLUMNS]
    sibling_window = Window.partitionBy(F.shiftright("shard", 1))
    parent_needs_split = should_split(
        F.sum("shard_bytes").over(sibling_window),
        F.sum("n_addresses").over(sibling_window),
    )
    needs_split = should_split(F.col("shard_bytes"), F.col("n_addresses"))

    leaf_dfs = []
    min_depth, max_depth = 0, initial_depth
    while True:
        buckets_df = workspace.spool(
            sizes_df.groupBy(_address_prefix(max_depth).alias("cell"))
            .agg(*sum_exprs)
            .withColumn(
                "depth", F.explode(F.sequence(F.lit(min_depth), F.lit(max_depth)))
            )
            .groupBy(
                "depth",
                _shift("right", F.col("cell"), max_depth - F.col("depth")).alias(
                    "shard"
                ),
            )
            .agg(*sum_exprs)
            .withColumn("arises", (F.col("depth") == 0) | parent_needs_split)
            .where("arises")
        )
        leaf_dfs.append(buckets_df.where(~needs_split))
        oversized_df = buckets_df.where(
            needs_split & (F.col("depth") == max_depth)
        ).select("shard")
        if oversized_df.isEmpty():
            return reduce(DataFrame.union, leaf_dfs)
        sizes_df = workspace.spool(
            sizes_df.join(
                broadcast_if_small(oversized_df),
                _address_prefix(max_depth) == F.col("shard"),
                "left_semi",
            )
        )
        min_depth = max_depth + 1
        max_depth = min(max_depth + BITS_PER_PASS, ADDRESS_BITS)


def _build_shard_directory(shards_df: DataFrame, global_depth: int) -> DataFrame:
    """Build the directory that maps each ``slot`` (a prefix of ``global_depth`` bits) to its buckets.

    A shallower bucket spans several slots. The few deeper buckets share a slot, so that isolating one
    very large document does not repeatedly double the directory size.
    """
    depth_diff = global_depth - F.col("depth")
    shard = F.col("shard")
    descendant_slots = F.sequence(
        _shift("left", shard, depth_diff), _shift("left", shard + 1, depth_diff) - 1
    )
    slots = F.when(depth_diff >= 0, descendant_slots).otherwise(
        F.array(_shift("right", shard, -depth_diff))
    )
    bucket = F.struct("shard", "depth", "shard_bytes", "shard_docs")
    return (
        shards_df.withColumn("slot", F.explode(slots))
        .groupBy("slot")
        .agg(F.collect_list(bucket).alias("buckets"))
    )
