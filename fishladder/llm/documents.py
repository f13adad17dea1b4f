"""Schema conventions and shared helpers for document tables.

A document is a row with an integer ``doc_id`` and a ``text``. Both are nullable and may contain duplicates.
Other columns are never read by accident, whatever their names. An operator that adds columns to its
input overwrites any existing columns with the same names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fishladder.llm.sieve import split_by_bloom_filter
from fishladder.operators.skew import broadcast_if_small

# Composite key that identifies a document without shuffling its text. Both columns are non-null,
# and sorting by them orders documents by id, with null ids last.
KEY = ("doc_key", "text_key")

_MAX_LONG = 2**63 - 1


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from a corpus directory."""
    return spark.read.parquet(f"{corpus_dir}/{name}.parquet")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text"), F.lit(""))


def nulls_last(col_name: str) -> Column:
    """Cast an integer column to long and replace nulls with the maximum value so they sort last."""
    return F.coalesce(F.col(col_name).cast("long"), F.lit(_MAX_LONG))


def key_columns() -> list[Column]:
    """Return the column expressions for ``KEY``."""
    return [
        nulls_last("doc_id").alias(KEY[0]),
        F.xxhash64(text_or_empty()).alias(KEY[1]),
    ]


def digest(value: Column) -> Column:
    """Return a 128-bit hash. The collision probability among a trillion values is about 1e-15."""
    return F.struct(
        F.xxhash64(value).alias("high"), F.xxhash64(F.lit(1), value).alias("low")
    )


def common_prefix_length(left: str, right: str) -> Column:
    """Return the length of the common prefix of two array columns, or 0 if either is null."""
    matches = F.zip_with(left, right, lambda a, b: a.eqNullSafe(b))
    return F.coalesce(
        F.array_position(F.array_append(matches, False), False) - 1, F.lit(0)
    ).cast("int")


def in_fold(n_folds: int, fold: int) -> Column:
    """Return whether ``doc_id`` hashes to the given fold. Folds are deterministic and exclude null ids."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def only(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the documents whose ``KEY`` is in the materialized table ``keys`` (a semi join)."""
    return (
        split_by_bloom_filter(_pack_with_keys(docs), keys, KEY)
        .possible.join(_build_key_lookup(keys), list(KEY))
        .select("document.*")
    )


def without(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the documents whose ``KEY`` is not in the materialized table ``keys`` (an anti join)."""
    candidates, unmatched = split_by_bloom_filter(_pack_with_keys(docs), keys, KEY)
    # Use a left join: Spark would push an anti join below the Bloom filter and shuffle every text anyway.
    false_positives = candidates.join(_build_key_lookup(keys), list(KEY), "left").where(
        F.isnull("listed")
    )
    return false_positives.select("document.*").union(unmatched.select("document.*"))


def _pack_with_keys(docs: DataFrame) -> DataFrame:
    return docs.select(F.struct("*").alias("document"), *key_columns())


def _build_key_lookup(keys: DataFrame) -> DataFrame:
    return broadcast_if_small(
        keys.select(*KEY).distinct().withColumn("listed", F.lit(True))
    )
