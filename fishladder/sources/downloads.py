"""Read a folder of reader downloads into a DataFrame of numbered lines, and write lines back to files."""

from __future__ import annotations

import re
import uuid
from bisect import bisect_left
from collections.abc import Iterator, Mapping, Sequence
from itertools import groupby
from operator import itemgetter
from urllib.parse import unquote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fishladder.functions.numbers import int_div
from fishladder.operators.blocks import running_frame
from fishladder.operators.skew import task_count
from fishladder.scratch import spool
from fishladder.sources.files import SharedPath, escape_wildcards, get_input_files

# Files up to this size are read whole; larger or compressed files are read line by line, with identical results.
WHOLE_FILE_BYTES = 8 * 1024 * 1024
LINES_PER_CHUNK = 10_000
# Arrow sends rows to Python in batches of 10,000, so this row length keeps a batch to about 10 MB.
CHARS_PER_CHUNK = 1024
LINE_END = "\r\n"

_BYTE_ORDER_MARK = "\ufeff".encode()
# Marker file created by ``write_logs``. File names are encoded only in folders that contain it.
_ENCODED_NAMES = "_ENCODED_NAMES"
_COMPRESSION_SUFFIX_PATTERN = "(?i:bz2|deflate|gz|gzip|lz4|snappy|zst|zstd)"
# Characters that would make Spark skip or fail to read a file, each with a regex for the positions in a
# name where that applies. They are percent-encoded on disk. The percent sign must come first.
_FILENAME_ESCAPE_PATTERNS = {
    "%": "%(?=25|2E|2F|3A|5F)",
    "/": "/",
    ":": ":",
    "_": "^_",
    ".": rf"^\.|\.(?=({_COMPRESSION_SUFFIX_PATTERN}|_COPYING_)$)",
}


def scan_logs(
    spark: SparkSession, folder: str, only: Sequence[str] | None = None
) -> DataFrame:
    """Read the downloads in ``folder`` as ``(source_file, line_no, line)``.

    Lines may end in CRLF or LF, and the final line ending is optional. A byte-order mark is skipped, and invalid
    UTF-8 bytes become the replacement character. As usual in Spark, files whose names begin
    with ``.`` or ``_`` are ignored. If ``only`` is set to paths from :func:`list_downloads`, the folder
    is not listed and no other files are opened.
    """
    files = _open_files(spark, [folder] if only is None else only)
    return _read_numbered_lines(files, _source_file(_has_encoded_names(spark, folder)))


def _open_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    files = spark.read.load(list(map(escape_wildcards, paths)), "binaryFile")
    return files.select("path", "content", "_metadata.file_name", "_metadata.file_size")


def _read_numbered_lines(files: DataFrame, source_file: Column) -> DataFrame:
    spark = files.sparkSession
    is_compressed = F.col("file_name").rlike(rf"\.{_COMPRESSION_SUFFIX_PATTERN}$")
    is_small = (F.col("file_size") <= WHOLE_FILE_BYTES) & ~is_compressed
    # Opening a file as binary costs a quarter as much as opening it as text, and most downloads are tiny.
    lines = _number_lines_in_whole_files(
        _coalesce_small_files(files.where(is_small)), source_file
    )
    if large_paths := [
        escape_wildcards(path)
        for (path,) in files.where(~is_small).select("path").collect()
    ]:
        lines = lines.unionByName(
            _number_lines_in_split_files(
                spark.read.text(large_paths, lineSep="\n"), source_file
            )
        )
    return lines.withColumn("line", _strip_trailing_char(F.col("line"), "\r"))


class DownloadListing(dict[str, str]):
    """Mapping of download names to paths, built from one folder listing and reused across scans."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        is_encoded = _has_encoded_names(spark, folder)
        self._folder = folder
        self._files = _open_files(spark, [folder])
        self._source_file = _source_file(is_encoded)
        super().__init__(_index_paths_by_name(self._files, is_encoded))
        self._names = sorted(self)

    def scan(self, batch: Mapping[str, str]) -> DataFrame:
        """Read ``batch`` like :func:`scan_logs`, reusing the cached listing if its names form a contiguous range."""
        names = sorted(batch)
        start = bisect_left(self._names, names[0]) if names else 0
        if not names or self._names[start : start + len(names)] != names:
            return scan_logs(
                self._files.sparkSession, self._folder, only=list(batch.values())
            )
        return _read_numbered_lines(
            self._files.where(self._source_file.between(names[0], names[-1])),
            self._source_file,
        )


def list_downloads(spark: SparkSession, folder: str) -> DownloadListing:
    """Map each ``source_file`` in ``folder`` to its path, including empty files."""
    return DownloadListing(spark, folder)


def _index_paths_by_name(files: DataFrame, is_encoded: bool) -> dict[str, str]:
    paths_by_name = {
        path.rpartition("/")[2]: path for path in map(unquote, get_input_files(files))
    }
    if not is_encoded:
        return paths_by_name
    escape_pattern = "|".join(
        f"%{ord(character):X}" for character in _FILENAME_ESCAPE_PATTERNS
    )
    return {
        re.sub(escape_pattern, lambda match: unquote(match[0]), name): path
        for name, path in paths_by_name.items()
    }


def list_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    """List the name, size and modification time of all files at or under ``paths``, without opening them."""
    files = spark.read.load(
        list(map(escape_wildcards, paths)), "binaryFile", recursiveFileLookup=True
    )
    return _coalesce_small_files(
        files.select("_metadata.file_name", "length", "modificationTime")
    )


def write_logs(lines: DataFrame, folder: str) -> None:
    """Write one text file per ``source_file`` into a new folder, in line order and with CRLF line endings.

    Lines are sorted and concatenated in chunks across the cluster. Each file is limited to a single writer,
    which only has to append the finished chunks. These are streamed to it in small slices, so its memory
    usage is independent of the number and size of the downloads. The ``_SUCCESS`` marker is written last.
    """
    target = SharedPath(lines.sparkSession, folder)
    if target.exists():
        raise FileExistsError(
            f"{folder} exists already; downloads are never overwritten"
        )
    target.make_folder()
    SharedPath(lines.sparkSession, f"{folder}/{_ENCODED_NAMES}").write_text("")
    uri = target.uri()

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(uri)
        chunks = (chunk for batch in batches for chunk in batch.to_pylist())
        for name, parts in groupby(chunks, itemgetter("source_file")):
            # Write to a hidden temporary file and rename it, so a failed task never leaves a partial download.
            temp_path = f"{root}/_{uuid.uuid4().hex}"
            with fs.open_output_stream(
                temp_path, compression=None, buffer_size=64 * CHARS_PER_CHUNK
            ) as stream:
                for part in parts:
                    stream.write(part["text"])
            fs.move(temp_path, f"{root}/{name}")
        yield from ()

    sorted_lines = F.sort_array(F.collect_list(F.struct("line_no", "line")))["line"]
    text = F.concat(F.array_join(sorted_lines, LINE_END), F.lit(LINE_END))
    (
        lines.groupBy("source_file", int_div("line_no", LINES_PER_CHUNK).alias("chunk"))
        .agg(text.alias("text"))
        .withColumn("source_file", _encode_file_name())
        .repartition("source_file")
        .sortWithinPartitions("source_file", "chunk")
        .transform(_in_pieces)
        .mapInArrow(write_files, "source_file string")
        .write.format("noop")
        .mode("append")
        .save()
    )
    SharedPath(lines.sparkSession, f"{folder}/_SUCCESS").write_text("")


def _in_pieces(chunks: DataFrame) -> DataFrame:
    slices = F.regexp_extract_all("text", F.lit(f"(?s).{{1,{CHARS_PER_CHUNK}}}"), 0)
    exploded = chunks.select("source_file", F.explode_outer(slices).alias("text"))
    return exploded.withColumn("text", F.col("text").cast("binary"))


def _coalesce_small_files(files: DataFrame) -> DataFrame:
    """Coalesce partitions, since by default Spark creates a task and an output file for every 32 tiny files."""
    spark = files.sparkSession
    return files.coalesce(max(task_count(spark), spark.sparkContext.defaultParallelism))


def _encode_file_name() -> Column:
    name = F.col("source_file")
    for character, pattern in _FILENAME_ESCAPE_PATTERNS.items():
        name = F.regexp_replace(name, pattern, f"%{ord(character):X}")
    return name


def _has_encoded_names(spark: SparkSession, folder: str) -> bool:
    return SharedPath(spark, f"{folder}/{_ENCODED_NAMES}").exists()


def _source_file(is_encoded: bool) -> Column:
    """Derive ``source_file`` by decoding ``file_name``, to which Spark applies its own URL encoding."""
    name = F.url_decode(F.replace("file_name", F.lit("+"), F.lit("%2B")))
    for character in reversed(_FILENAME_ESCAPE_PATTERNS) if is_encoded else ():
        name = F.replace(name, F.lit(f"%{ord(character):X}"), F.lit(character))
    return name.alias("source_file")


def _strip_trailing_char(text: Column, character: str) -> Column:
    stripped = F.substring(text.cast("binary"), 1, F.octet_length(text) - 1).cast(
        "string"
    )
    return F.when(text.endswith(character), stripped).otherwise(text)


def _number_lines_in_whole_files(files: DataFrame, source_file: Column) -> DataFrame:
    """Number lines by their position in the file content, without a shuffle."""
    content = F.col("content")
    bom = F.lit(_BYTE_ORDER_MARK)
    text = F.when(
        F.startswith(content, bom), F.substr(content, F.lit(len(_BYTE_ORDER_MARK) + 1))
    ).otherwise(content)
    # posexplode_outer stops Spark from adding an empty-array filter, which would evaluate the split twice per file.
    return (
        files.where(content != bom)
        .select(source_file, text.cast("string").alias("text"))
        .select(
            "source_file",
            F.split(_strip_trailing_char(F.col("text"), "\n"), "\n").alias("lines"),
        )
        .select("source_file", F.posexplode_outer("lines").alias("index", "line"))
        .select(
            "source_file", (F.col("index").cast("bigint") + 1).alias("line_no"), "line"
        )
    )


def _number_lines_in_split_files(lines: DataFrame, source_file: Column) -> DataFrame:
    """Number lines by their position in an input split plus the line counts of the file's preceding splits.

    Split boundaries can change between scans, so a single scan is materialised and reused.
    """
    indexed_lines = lines.select(
        "_metadata.file_name",
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("row_id"),
        F.make_valid_utf8("value").alias("line"),
    )
    scanned = spool(indexed_lines, "large-downloads")
    running_line_count = F.sum("n_lines").over(
        running_frame(Window.partitionBy("file_name").orderBy("split"))
    )
    splits = (
        scanned.groupBy("file_name", "split")
        .agg(F.count("*").alias("n_lines"), F.max("row_id").alias("last_id"))
        .withColumns(
            {"shift": running_line_count - F.col("last_id"), "source_file": source_file}
        )
    )
    line_no = (F.col("row_id") + F.col("shift")).alias("line_no")
    return scanned.join(spool(splits, "splits"), ["file_name", "split"]).select(
        "source_file", line_no, "line"
    )
