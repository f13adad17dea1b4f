"""Joins on skewed keys, where a single key may account for a large share of all rows.

Compute totals for such groups with an aggregation, which combines map-side, then materialize them and
join them back with :func:`lookup`. A window function would put the whole group in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SALT = "salt"
# Use several salts per partition, because hashing distributes them unevenly.
SALTS_PER_PARTITION = 4
# A hash table of this many rows with a few numeric columns takes under 100 MB.
MAX_BROADCAST_ROWS = 500_000
# A task can sort or group this many narrow rows in about 100 MB.
ROWS_PER_TASK = 1_000_000


def task_count(spark: SparkSession) -> int:
    """Return the shuffle partition count. Passing it explicitly stops AQE coalescing small but expensive partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_task_count(df: DataFrame, replication_factor: int = 1) -> int:
    """Estimate the task count that keeps all cores busy and tasks small when replicating a materialized ``df``.

    Spark sizes tasks by compressed bytes, which underestimate the memory needed for highly compressible rows.
    """
    return max(
        df.sparkSession.sparkContext.defaultParallelism,
        df.count() * replication_factor // ROWS_PER_TASK + 1,
    )


def salt_count(spark: SparkSession) -> int:
    """Return the number of salt buckets needed to spread a key across all shuffle partitions."""
    return SALTS_PER_PARTITION * task_count(spark)


def with_salt(df: DataFrame, identity: Sequence[str]) -> DataFrame:
    """Add ``SALT`` as a hash of the ``identity`` columns, so it is deterministic across task retries."""
    return df.withColumn(
        SALT,
        F.pmod(F.xxhash64(*identity), F.lit(salt_count(df.sparkSession))).cast("int"),
    )


def salted_join(
    df: DataFrame,
    table: DataFrame,
    join_keys: Sequence[str],
    identity: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Perform a salted inner or left join that spreads each key of ``df`` across tasks.

    Rows of ``df`` are salted by the ``identity`` columns that distinguish them. Rows of ``table`` are
    replicated for each salt that occurs with their key.
    """
    salted = with_salt(df, identity)
    replicated = salted.select(*join_keys, SALT).distinct().join(table, list(join_keys))
    return salted.join(replicated, [*join_keys, SALT], how).drop(SALT)


def lookup(
    df: DataFrame,
    table: DataFrame,
    join_keys: Sequence[str],
    identity: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join a narrow, materialized ``table``: broadcast it if its row count is small, else use :func:`salted_join`."""
    if table.count() <= MAX_BROADCAST_ROWS:
        return df.join(F.broadcast(table), list(join_keys), how)
    return salted_join(df, table, join_keys, identity, how)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a narrow, materialized ``df`` if its row count is small; otherwise return it as is."""
    return F.broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df
