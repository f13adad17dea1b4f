"""File system utilities that Spark's readers and writers do not provide.

Path operations and small text I/O use the session's Hadoop file system, so they work on any storage
Spark can read. Data files are copied on the executors using PyArrow file systems.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from contextlib import closing
from posixpath import basename, dirname

import pyarrow as pa
from py4j.java_gateway import JavaClass, JavaObject
from pyarrow.fs import FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession


class SharedPath:
    """A file or directory on storage shared by the whole cluster."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._path = self._java("org.apache.hadoop.fs.Path")(str(path))
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the fully qualified URI with a PyArrow-compatible scheme."""
        return (
            self._fs.makeQualified(self._path)
            .toUri()
            .toASCIIString()
            .replace("s3a://", "s3://", 1)
        )

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._fs.exists(self._path)

    def size(self) -> int:
        """Return the total size of the file or directory in bytes."""
        return self._fs.getContentSummary(self._path).getLength()

    def names(self) -> list[str]:
        """List the directory's entries, or return an empty list if it does not exist."""
        return (
            self._relative(self._fs.listStatus(self._path), 0) if self.exists() else []
        )

    def data_files(self, depth: int, subdirs: Sequence[str] = ("",)) -> list[str]:
        """List the relative paths of Spark part files ``depth`` directory levels below this path.

        Only ``subdirs`` are searched. They need not exist, and ``*`` matches any name.
        """
        if not subdirs:
            return []
        prefixes = (list(filter(None, subdir.split("/"))) for subdir in subdirs)
        globs = ",".join(
            "/".join([*prefix, *"*" * (depth - len(prefix)), "part-*"])
            for prefix in prefixes
        )
        pattern = f"{escape_wildcards(self._path.toString())}/{{{globs}}}"
        return self._relative(
            self._fs.globStatus(self._java("org.apache.hadoop.fs.Path")(pattern)), depth
        )

    def parquet_columns(self) -> list[str] | None:
        """Return the Parquet table's column names, or None if it has no data files.

        Uses one file's footer and partition directory names, because Spark's schema inference
        would list all files again and run a job.
        """
        root = self._fs.makeQualified(self._path).toString()
        files = self._fs.listFiles(self._path, True)
        while files.hasNext():
            file = files.next().getPath()
            path_parts = file.toString().removeprefix(root).split("/")
            if not any(name.startswith(("_", ".")) for name in path_parts):
                reader_class = self._java("org.apache.parquet.hadoop.ParquetFileReader")
                with closing(reader_class.open(self._fs.getConf(), file)) as reader:
                    schema = reader.getFileMetaData().getSchema()
                data_columns = [
                    schema.getFieldName(index)
                    for index in range(schema.getFieldCount())
                ]
                return data_columns + [
                    name.partition("=")[0] for name in path_parts if "=" in name
                ]
        return None

    def make_folder(self) -> None:
        """Create this directory and any missing parents."""
        self._fs.mkdirs(self._path)

    def remove(self) -> None:
        """Delete recursively. Use only on a uniquely named temporary directory that the caller just created."""
        self._fs.delete(self._path, True)

    def read_text(self) -> str:
        """Read a small file as text."""
        with closing(self._fs.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, text: str) -> None:
        """Write a small text file, overwriting any existing content."""
        with closing(self._fs.create(self._path, True)) as stream:
            stream.write(text.encode())

    def move_to(self, target: SharedPath) -> None:
        """Rename this path to ``target``, which must not exist."""
        if target.exists() or not self._fs.rename(self._path, target._path):
            raise FileExistsError(target.uri())

    def _relative(self, statuses: JavaObject, depth: int) -> list[str]:
        """Return the last ``depth + 1`` components of each path, fetched from the JVM as a single string."""
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        listing = self._java("scala.Predef").genericWrapArray(paths).mkString("\0")
        return [
            "/".join(path.split("/")[-depth - 1 :])
            for path in listing.split("\0")
            if path
        ]

    def _java(self, class_name: str) -> JavaClass:
        return getattr(self._spark._jvm, class_name)


def escape_wildcards(path: str) -> str:
    """Escape glob characters so the path matches literally; Spark and Hadoop treat every path as a glob."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def get_input_files(df: DataFrame) -> list[str]:
    """Return ``df.inputFiles()``, fetched as a single string to avoid one JVM call per file."""
    predef = getattr(df.sparkSession._jvm, "scala.Predef")
    return list(
        filter(
            None,
            predef.genericWrapArray(df._jdf.inputFiles()).mkString("\0").split("\0"),
        )
    )


def copy_files(
    spark: SparkSession, path_prefix: str, copies: Sequence[Sequence[str]]
) -> None:
    """Copy files on the executors, given (source, target) pairs of suffixes to append to ``path_prefix``.

    The operation is idempotent. Hadoop checksum files are also copied if present.
    """
    uri = SharedPath(spark, path_prefix).uri()

    def copy_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(uri)
        for pair in (pair for batch in batches for pair in batch["pair"].to_pylist()):
            paths = [root + suffix for suffix in pair]
            checksum_paths = [
                f"{dirname(path)}/.{basename(path)}.crc" for path in paths
            ]
            fs.create_dir(dirname(paths[1]))
            fs.copy_file(*paths)
            if fs.get_file_info(checksum_paths[0]).type == FileType.File:
                fs.copy_file(*checksum_paths)
        yield from ()

    if copies:
        spark.createDataFrame(pa.table({"pair": list(map(list, copies))})).mapInArrow(
            copy_partition, "done int"
        ).collect()
