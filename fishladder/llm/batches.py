"""Helpers for running NumPy code over Arrow batches of text.

Spark passes thousands of rows per batch. They are processed in small slices, so that temporary
arrays fit in the CPU cache and memory use scales with the longest text rather than the batch size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLICE_BYTES = 1 << 19
SLICE_ROWS = 512


def iter_slices(*columns: pa.Array) -> Iterator[list[pa.Array]]:
    """Split text columns into slices of whole rows, replacing nulls with empty strings."""
    row_sizes = sum(
        pc.binary_length(column).fill_null(0).to_numpy().astype(np.int64)
        for column in columns
    )
    end_offsets = np.cumsum(row_sizes)
    start = 0
    while start < len(end_offsets):
        stop = min(
            int(
                np.searchsorted(
                    end_offsets, end_offsets[start] + SLICE_BYTES, side="right"
                )
            ),
            start + SLICE_ROWS,
        )
        yield [column[start:stop].fill_null("") for column in columns]
        start = stop


def make_text_udf(
    func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF over one or more text columns. ``func`` takes slices and returns one value per row."""

    def apply_to_slices(*columns: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(*texts) for texts in iter_slices(*columns)])

    return F.arrow_udf(apply_to_slices, return_type)


def count_codes(
    df: DataFrame, n_codes: int, extract_codes: Callable[[pa.Array], np.ndarray]
) -> DataFrame:
    """Count the integer codes below ``n_codes`` that ``extract_codes`` finds in ``text``, as ``code`` and ``n``.

    Counts are pre-aggregated within each partition before the shuffle.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_codes, np.int64)
        for batch in batches:
            for (texts,) in iter_slices(batch["text"]):
                np.add.at(counts, extract_codes(texts), 1)
        seen_codes = np.flatnonzero(counts)
        yield pa.record_batch({"code": seen_codes, "n": counts[seen_codes]})

    return (
        df.select("text")
        .mapInArrow(count_partition, "code long, n long")
        .groupBy("code")
        .agg(F.sum("n").alias("n"))
    )


def to_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    """Combine equal-length arrays into a struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def to_list_array(
    row_indices: np.ndarray, values: pa.Array | np.ndarray, n_rows: int
) -> pa.ListArray:
    """Group ``values`` into one list per row. ``row_indices`` gives each value's row and must be ascending."""
    return pa.ListArray.from_arrays(
        row_offsets(row_indices, n_rows).astype(np.int32), values
    )


def row_offsets(row_indices: np.ndarray, n_rows: int) -> np.ndarray:
    """Return each row's start offset in the ascending ``row_indices``, followed by the last row's end offset."""
    return np.searchsorted(row_indices, np.arange(n_rows + 1))


def enumerate_runs(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's run index and position within its run, for consecutive runs of the given lengths."""
    run_indices = np.repeat(np.arange(len(lengths)), lengths)
    return (
        run_indices,
        np.arange(len(run_indices)) - (np.cumsum(lengths) - lengths)[run_indices],
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 output function."""
    mixed = values.astype(np.uint64, copy=False) + np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(30)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed
