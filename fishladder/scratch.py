"""Intermediate results, kept in the shared folder named by ``spark.checkpoint.dir``.

Whatever is stored there survives the loss of any executor.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from fishladder.sources.files import SharedPath

# Parquet v2 uses delta encoding for integers and timestamps.
_PARQUET_WRITE_OPTIONS = {"compression": "zstd", "parquet.writer.version": "v2"}


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, falling back to a temporary one only in local mode."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if not checkpoint_dir:
        if context.master.split("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="fishladder-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` for reuse, preserving partitioning and order."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def spool(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialise ``rows`` as Parquet and read them back.

    Unlike :func:`checkpoint`, this allows column pruning on large tables. It also gives Spark accurate size
    statistics, so it can broadcast a small aggregate instead of first shuffling the other side of a join.
    """
    return _store(rows.sparkSession, rows, new_scratch_path(rows.sparkSession, purpose))


class Workspace:
    """Context manager that creates a scratch directory for intermediate results and deletes it on exit.

    Results used after the ``with`` block must be materialised elsewhere, for example with :func:`spool`.
    ``compact`` enables zstd and delta encoding, which suits reads as their IDs and timestamps rise in small increments.
    """

    def __init__(
        self, spark: SparkSession, purpose: str, *, compact: bool = False
    ) -> None:
        self._spark = spark
        self._options = _PARQUET_WRITE_OPTIONS if compact else {}
        self._folder = new_scratch_path(spark, purpose)

    def __enter__(self) -> Workspace:
        SharedPath(self._spark, self._folder).make_folder()
        return self

    def __exit__(self, *exc_info: object) -> None:
        SharedPath(self._spark, self._folder).remove()

    def spool(self, rows: DataFrame) -> DataFrame:
        """Materialise ``rows`` like :func:`spool`. The result is valid only until the workspace exits."""
        return _store(
            self._spark, rows, f"{self._folder}/{uuid.uuid4().hex}", **self._options
        )


def _store(
    spark: SparkSession, rows: DataFrame, path: str, **options: str
) -> DataFrame:
    rows.write.options(**options).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def collect_bounded(rows: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect ``rows`` to the driver, raising ``ValueError`` instead of truncating if there are more than ``limit``."""
    collected = rows.limit(limit + 1).collect()
    if len(collected) > limit:
        raise ValueError(f"more than {limit} {description}")
    return collected


def create_small_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, such as model estimates, using Arrow to avoid Python tasks."""
    struct = DataType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
