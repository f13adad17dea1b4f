"""Single-pass aggregations whose result size is bounded regardless of the input size."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Partial sums are merged on the executors so that the driver collects at most this many.
FAN_IN = 64
# Bins are 0.25% wide, so about 12,500 cover the range from a microsecond to a year.
BINS_PER_LOG_UNIT = 400


def sum_vectors(
    df: DataFrame,
    partition_fn: Callable[[Iterator[pa.RecordBatch]], Iterator[np.ndarray]],
) -> np.ndarray:
    """Sum the vectors that ``partition_fn`` yields across all partitions of the checkpointed ``df``."""

    def sum_partition(vectors: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
        total = sum(vectors)
        if isinstance(total, np.ndarray):
            yield pa.record_batch({"total": [total.astype(float).tobytes()]})

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        return (
            np.frombuffer(packed)
            for batch in batches
            for packed in batch["total"].to_pylist()
        )

    sums_df = df.mapInArrow(
        lambda batches: sum_partition(partition_fn(batches)), "total binary"
    )
    if df.rdd.getNumPartitions() > FAN_IN:
        sums_df = sums_df.repartition(FAN_IN).mapInArrow(
            lambda batches: sum_partition(unpack(batches)), "total binary"
        )
    return sum(np.frombuffer(row.total) for row in sums_df.collect())


class Histogram(NamedTuple):
    """Weighted points that approximate the distribution of a column of positive values."""

    values: np.ndarray
    weights: np.ndarray


def log_histograms(
    df: DataFrame, value: Column, weight: Column, group_by: Sequence[str] = ()
) -> dict[tuple, Histogram]:
    """Build a histogram of each group's positive values, using narrow bins on a log scale.

    Each bin is represented by two points that preserve its exact weight, mean and variance. The sum of
    any smooth function over the points matches the sum over the rows to about nine digits, which allows
    an exhaustive search of a model with few parameters after a single pass.
    """
    lower_edge = F.exp(F.col("bin") / BINS_PER_LOG_UNIT)
    offset = value - lower_edge
    mean_offset = F.sum(weight * offset) / F.sum(weight)
    variance = F.greatest(
        F.sum(weight * offset * offset) / F.sum(weight) - mean_offset * mean_offset,
        F.lit(0.0),
    )
    bins_df = (
        df.where(weight > 0)
        .withColumn("bin", F.floor(F.log(value) * BINS_PER_LOG_UNIT))
        .groupBy(*group_by, "bin")
        .agg(
            F.array(
                F.min(lower_edge) + mean_offset, F.sqrt(variance), F.sum(weight)
            ).alias("moments")
        )
        .groupBy(*group_by)
        .agg(F.sort_array(F.collect_list("moments")))
    )
    histograms = {}
    for *key, moments in bins_df.collect():
        mean, std_dev, total = np.array(moments).reshape(-1, 3).T
        histograms[tuple(key)] = Histogram(
            np.concatenate([mean - std_dev, mean + std_dev]), np.tile(total / 2, 2)
        )
    return histograms
