"""Output tables stored as plain Parquet or CSV directories, readable by Spark, PyArrow, pandas or R.

Spark writes to a staging directory next to the table. On the first write, the staged data is renamed
to the table path. On later writes, executors copy the staged files into the table, either as new files
or over superseded ones. The library never deletes files written by an earlier run, so a superseded file
with no replacement is overwritten with a zero-row file.

``_table.json`` marks the directory as managed by this library and records the label of the last write.
During a commit it also lists the pending ``copies``, so an interrupted job can complete the write on
restart. Metadata without that list is the only commit marker: no ``_SUCCESS`` file is written, because
it would go stale on the next write. Concurrent writers are not supported.
"""

from __future__ import annotations

import json
import uuid
from collections import defaultdict
from collections.abc import Iterable, Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from itertools import zip_longest

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fishladder.scratch import Workspace, create_small_df
from fishladder.sources.files import SharedPath, copy_files

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}
WRITE_OPTIONS = {
    "parquet": {},
    "csv": _CSV_OPTIONS
    | {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False},
}
# A nullValue sentinel that never occurs distinguishes quoted empty strings from blank fields, which are null.
READ_OPTIONS = {
    "parquet": {},
    "csv": _CSV_OPTIONS | {"multiLine": True, "nullValue": "\0"},
}

_NO_SUCCESS_FILE = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": False}
_METADATA_FILE = "_table.json"
# Written just before the primary metadata file, so one of the two is always intact if a job is killed.
_BACKUP_METADATA_FILE = "_table.spare.json"


@dataclass(frozen=True)
class StoredTable:
    """A table stored in a directory. Use :meth:`open` to load an existing one.

    Each write takes a ``label``, which lets a restarted job detect writes it has already committed.

    Attributes:
        partition_by: Partition columns, which must be non-null dates or integers.
        file_format: ``parquet`` or ``csv``.
    """

    spark: SparkSession
    path: str
    partition_by: Sequence[str] = ()
    file_format: str = "parquet"

    def __post_init__(self) -> None:
        if self.file_format not in WRITE_OPTIONS:
            raise ValueError(
                f"unknown format {self.file_format!r}; choose from {list(WRITE_OPTIONS)}"
            )

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> StoredTable:
        """Open an existing table using the partitioning and format recorded in its metadata."""
        return cls(
            spark,
            path,
            **json.loads(SharedPath(spark, f"{path}/{_METADATA_FILE}").read_text())[
                "layout"
            ],
        )

    def replace(self, df: DataFrame, label: str = "done", partition: str = "") -> None:
        """Overwrite the table, or a single ``partition`` such as ``batch=3``, with ``df``."""
        self._write(df, self._files([partition]) if self.exists() else [], label)

    def append(self, df: DataFrame, label: str = "done") -> None:
        """Append ``df`` to the table."""
        self._write(df, [], label)

    def upsert(self, df: DataFrame, stale: DataFrame, label: str = "done") -> None:
        """Delete the rows that match ``stale`` and insert ``df``, rewriting only files with a matching row.

        ``stale`` must include the partition columns and is evaluated several times. Retained rows and new rows
        go to separate files, since the new rows are the most likely to change again in the next write.
        """
        df = df.hint("rebalance", *self.partition_by)
        stale_files = []
        if self.exists() and (partition_dirs := self._folders_near(stale)):
            file_col = F.concat_ws(
                "/",
                *_build_partition_dir_names(self.partition_by),
                "_metadata.file_name",
            ).alias("file")
            matched_df = (
                self._load(partition_dirs)
                .select(*stale.columns, file_col)
                .join(stale, stale.columns, "left_semi")
            )
            stale_files = [
                row.file for row in matched_df.select("file").distinct().collect()
            ]
        if stale_files:
            retained_df = self._load(stale_files).join(
                stale, stale.columns, "left_anti"
            )
            df = df.unionByName(retained_df.hint("rebalance", *self.partition_by))
        self._write(df, stale_files, label)

    def exchange(
        self,
        old_df: DataFrame,
        new_df: DataFrame,
        key: Sequence[str],
        label: str,
        workspace: Workspace,
    ) -> None:
        """Replace the stored rows in ``old_df`` with ``new_df``, upserting only the rows that differ."""
        signed_df = new_df.withColumn("change", F.lit(1)).unionByName(
            old_df.withColumn("change", F.lit(-1))
        )
        diff_df = workspace.spool(
            signed_df.groupBy(*new_df.columns)
            .agg(F.sum("change").alias("change"))
            .where("change != 0")
        )
        deleted_keys_df = diff_df.where("change < 0").select(*self.partition_by, *key)
        self.upsert(diff_df.where("change > 0").drop("change"), deleted_keys_df, label)

    def read(self, near: DataFrame | None = None) -> DataFrame:
        """Read the table, optionally pruned to the partition values found in ``near``.

        Pruned partitions are not listed. The result is only valid until the next write.
        """
        df = self._load([""] if near is None else self._folders_near(near))
        return df.select(*self._schema().names)

    def top_partitions(self) -> list[str]:
        """Return every value ever written to the first partition column, as strings."""
        return [name.partition("=")[2] for name in self._at("").names() if "=" in name]

    def label(self) -> str:
        """Return the last write's label. Safe for readers; like :meth:`read`, raises if the write is uncommitted."""
        return self._finished_record()["label"]

    def exists(self) -> bool:
        """Return whether the table has been written. Writer only; raises if the directory has unmanaged content."""
        return self.last_label() is not None

    def last_label(self) -> str | None:
        """Return the last write's label, first completing that write if it was interrupted. Writer only."""
        metadata = self._record() or {}
        if "copies" in metadata:
            self._finish(metadata)
        return metadata.get("label")

    def _schema(self) -> StructType:
        return StructType.fromJson(self._finished_record()["schema"])

    def _files(self, within: Sequence[str]) -> list[str]:
        return self._at("").data_files(len(self.partition_by), within)

    def _folders_near(self, near: DataFrame) -> list[str]:
        dir_names = zip(
            self.partition_by,
            _build_partition_dir_names(self.partition_by),
            strict=True,
        )
        pattern = F.concat_ws(
            "/",
            *(
                folder if name in near.columns else F.lit("*")
                for name, folder in dir_names
            ),
        )
        return list(
            _group_files_by_folder(
                self._files(
                    [folder for (folder,) in near.select(pattern).distinct().collect()]
                )
            )
        )

    def _load(self, relative_paths: Sequence[str]) -> DataFrame:
        """Read the given directories or files of the table."""
        if not relative_paths:
            return create_small_df(self.spark, [], self._schema().toNullable().toDDL())
        paths = [f"{self.path}/{path}" for path in relative_paths]
        options = READ_OPTIONS[self.file_format]
        return self.spark.read.load(
            paths, self.file_format, self._schema(), basePath=self.path, **options
        )

    def _write(
        self, df: DataFrame, superseded_files: Sequence[str], label: str
    ) -> None:
        metadata = {
            "layout": self._layout(),
            "schema": df.schema.jsonValue(),
            "label": label,
        }
        is_new = not self.exists()
        staging_dir = f"{self.path.rstrip('/')}.staging-{uuid.uuid4().hex}"
        with ExitStack() as cleanup:
            cleanup.callback(SharedPath(self.spark, staging_dir).remove)
            self._stage(df, f"{staging_dir}/rows", self.partition_by)
            if is_new and not self._at("").exists():
                SharedPath(
                    self.spark, f"{staging_dir}/rows/{_METADATA_FILE}"
                ).write_text(json.dumps(metadata))
                SharedPath(self.spark, f"{staging_dir}/rows").move_to(self._at(""))
                return
            metadata["copies"] = self._plan_copies(
                staging_dir, superseded_files, df.drop(*self.partition_by).schema
            )
            # From here on the staged files may be the only complete copy, so keep them on failure for recovery.
            deferred_cleanup = cleanup.pop_all()
        self._keep(metadata)
        self._finish(metadata)
        deferred_cleanup.close()

    def _stage(self, df: DataFrame, folder: str, partition_by: Sequence[str]) -> None:
        options = WRITE_OPTIONS[self.file_format] | _NO_SUCCESS_FILE
        df.write.save(
            folder, self.file_format, partitionBy=list(partition_by), **options
        )

    def _plan_copies(
        self, staging_dir: str, superseded_files: Sequence[str], schema: StructType
    ) -> list[tuple[str, str]]:
        """Pair staged files with superseded files in each partition, in name order to preserve row ordering."""
        staged_files = _group_files_by_folder(
            SharedPath(self.spark, f"{staging_dir}/rows").data_files(
                len(self.partition_by)
            )
        )
        old_files = _group_files_by_folder(superseded_files)
        pairs = [
            (
                src,
                dst
                or (
                    _build_appended_file_name(src, index) if old_files[folder] else src
                ),
            )
            for folder in staged_files | old_files
            for index, (src, dst) in enumerate(
                zip_longest(staged_files[folder], old_files[folder])
            )
        ]
        empty_file = None
        if any(src is None for src, _ in pairs):
            self._stage(
                create_small_df(self.spark, [], schema.toDDL()),
                f"{staging_dir}/blank",
                (),
            )
            (empty_file,) = SharedPath(self.spark, f"{staging_dir}/blank").data_files(0)
        suffix = staging_dir.removeprefix(self.path.rstrip("/"))
        return [
            (
                f"{suffix}/rows/{src}" if src else f"{suffix}/blank/{empty_file}",
                f"/{dst}",
            )
            for src, dst in pairs
        ]

    def _finish(self, metadata: dict) -> None:
        copy_files(self.spark, self.path, metadata.pop("copies"))
        self._keep(metadata)

    def _keep(self, metadata: dict) -> None:
        for name in (_BACKUP_METADATA_FILE, _METADATA_FILE):
            self._at(name).write_text(json.dumps(metadata))

    def _record(self) -> dict | None:
        if not self._at(_METADATA_FILE).exists():
            if set(self._at("").names()) - {_BACKUP_METADATA_FILE}:
                raise FileExistsError(
                    f"{self.path} holds files that this library did not write; choose a new folder"
                )
            return None
        try:
            metadata = json.loads(self._at(_METADATA_FILE).read_text())
        except (ValueError, Py4JJavaError):
            metadata = json.loads(self._at(_BACKUP_METADATA_FILE).read_text())
        if metadata["layout"] != self._layout():
            raise ValueError(
                f"{self.path} was written with {metadata['layout']}; keep that or choose a new folder"
            )
        return metadata

    def _finished_record(self) -> dict:
        metadata = self._record()
        if metadata is None or "copies" in metadata:
            raise FileNotFoundError(f"the last write to {self.path} has not finished")
        return metadata

    def _layout(self) -> dict:
        return {
            "partition_by": list(self.partition_by),
            "file_format": self.file_format,
        }

    def _at(self, name: str) -> SharedPath:
        return SharedPath(self.spark, f"{self.path}/{name}")


def write_result(df: DataFrame, path: str, file_format: str = "parquet") -> DataFrame:
    """Write ``df`` to ``path``, overwriting any previous result, and read it back."""
    table = StoredTable(df.sparkSession, path, file_format=file_format)
    table.replace(df)
    return table.read()


def hash_bucket(column: str, n_buckets: int) -> Column:
    """Hash a column into ``n_buckets`` evenly distributed buckets for partitioning."""
    return F.pmod(F.xxhash64(column), F.lit(n_buckets)).cast("int")


def _build_partition_dir_names(partition_by: Sequence[str]) -> list[Column]:
    return [
        F.concat(F.lit(f"{name}="), F.col(name).cast("string")) for name in partition_by
    ]


def _group_files_by_folder(files: Iterable[str]) -> defaultdict[str, list[str]]:
    files_by_folder = defaultdict(list)
    for file in sorted(files):
        files_by_folder[file.rpartition("/")[0]].append(file)
    return files_by_folder


def _build_appended_file_name(file: str, number: int) -> str:
    """Add a sequence number to a staged file's name so it sorts after Spark's own ``part-00000-...`` files."""
    folder, _, name = file.rpartition("/")
    return f"{folder}/part-x{number:07d}{name.removeprefix('part')}".lstrip("/")
