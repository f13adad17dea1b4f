"""Test helpers for building small study datasets and comparing results."""

from __future__ import annotations

import math
import os
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import date, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from fishladder.plans import sql
from fishladder.schemas import TABLE_SCHEMAS
from fishladder.streaming import LiveJob
from fishladder.study import Study

DAY = date(2022, 8, 3)

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
_SPARK_TYPE_NAMES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
}


def get_sample_study_dir(scale: str) -> str:
    """Return the directory of a shared sample study, or skip the test if ``TEST_DATA_DIR`` is not set."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name a folder of sample studies")
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def at_time(time_str: str, day: date = DAY) -> datetime:
    """Combine ``day`` with a time string such as ``09:10:05``."""
    return datetime.fromisoformat(f"{day} {time_str}")


def make_period(
    trial: int,
    flow: str | None,
    start: str,
    stop: str,
    day: date = DAY,
    **overrides: object,
) -> tuple:
    """Build a ``periods`` row, defaulting to the full calendar and no baffles."""
    row = {
        "calendar": "full",
        "trial": trial,
        "trial_date": day,
        "trial_start": at_time(start, day),
        "trial_stop": at_time(stop, day),
        "risk_origin": at_time(start, day),
        "flow": flow,
        "configuration": 0,
        "temp": 15.0,
    }
    return tuple((row | overrides).values())


def make_reads(
    tag: int, track: str, day: date = DAY, source_file: str = "R1_A.txt"
) -> list[tuple]:
    """Build reads for one tag from space-separated ``time@antenna`` entries."""
    reads = (read.split("@") for read in track.split())
    return [
        (tag, int(antenna), at_time(time_str, day), source_file)
        for time_str, antenna in reads
    ]


def make_detections(*read_groups: Iterable[tuple]) -> list[tuple]:
    """Build ``detections`` rows, assigning sequence numbers in input order."""
    return [
        (seq, *read)
        for seq, read in enumerate(
            (read for reads in read_groups for read in reads), start=1
        )
    ]


def to_serial_date(ts: datetime) -> str:
    """Format a timestamp as the serial date used in reader logs (days since 1899-12-30)."""
    ticks = (ts - datetime(1899, 12, 30)) // timedelta(microseconds=1) * 100 // 864
    return f"{ticks // 10**10}.{ticks % 10**10:010d}"


def make_log_lines(file_name: str, *lines: str) -> list[tuple]:
    """Build ``log_lines`` rows for one file."""
    return [(file_name, line_no, line) for line_no, line in enumerate(lines, start=1)]


def write_table(path: Path, table: str, rows: Iterable[tuple]) -> None:
    """Write rows as a Parquet file with the declared schema of ``table``."""
    schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in TABLE_SCHEMAS[table].items()}
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        ),
        path,
    )


def write_study(folder: Path, **tables: Iterable[tuple]) -> str:
    """Write a study directory and return its path. Omitted tables are written empty."""
    assert set(tables) <= set(TABLE_SCHEMAS)
    for table in TABLE_SCHEMAS:
        write_table(folder / f"{table}.parquet", table, tables.get(table, ()))
    return str(folder)


def run_incremental_batches(
    job_class: type[LiveJob], study: Study, folder: Path, *batches: list[tuple]
) -> list[list[tuple]]:
    """Process each batch of reads with a new job instance and return the result after each batch."""
    rows = iter(make_detections(*batches))
    results = []
    for batch_id, batch in enumerate(batches):
        write_table(
            folder / f"feed/{batch_id}.parquet",
            "detections",
            [next(rows) for _ in batch],
        )
        job = job_class(study, f"{folder}/out")
        job.catch_up(job.read_feed(f"{folder}/feed"))
        results.append(rows_of(job.result()))
    return results


def read_parquet_rows(folder: Path | str, *columns: str) -> list[tuple]:
    """Read the given columns of a Parquet directory as sorted rows, bypassing the library as an external tool would."""
    return sort_rows(
        row.values() for row in pq.read_table(folder, columns=list(columns)).to_pylist()
    )


def get_file_mtimes(folder: Path) -> dict[Path, int]:
    """Return the modification time of each data file under ``folder``, keyed by relative path."""
    return {
        path.relative_to(folder): path.stat().st_mtime_ns
        for path in folder.rglob("part-*")
    }


def get_modified_folders(mtimes_before: Mapping[Path, int], folder: Path) -> set[str]:
    """Return the subdirectories with data files written since the given :func:`get_file_mtimes` snapshot."""
    return {
        str(path.parent)
        for path, mtime in get_file_mtimes(folder).items()
        if mtimes_before.get(path) != mtime
    }


@contextmanager
def unreadable(files: Iterable[Path]) -> Iterator[None]:
    """Temporarily corrupt files so that any job that reads them fails."""
    originals = {path: (path.read_bytes(), path.stat()) for path in files}
    assert originals
    for path in originals:
        path.write_bytes(b"corruption made up for the test")
    yield
    for path, (content, file_stat) in originals.items():
        assert path.read_bytes().startswith(b"corruption")
        path.write_bytes(content)
        os.utime(path, ns=(file_stat.st_atime_ns, file_stat.st_mtime_ns))


def run_sql(
    study_dir: str, statement: str
) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run SQL against a study in DuckDB and return the schema (with Spark type names) and rows."""
    with duckdb.connect() as connection:
        for table in TABLE_SCHEMAS:
            connection.sql(
                f"CREATE VIEW {table} AS SELECT * FROM '{study_dir}/{table}.parquet'"
            )
        result = connection.sql(statement)
        dtypes = (
            _SPARK_TYPE_NAMES.get(str(dtype), str(dtype).lower())
            for dtype in result.types
        )
        return list(zip(result.columns, dtypes, strict=True)), result.fetchall()


def fetch_sql_records(study_dir: str, query_name: str) -> list[dict]:
    """Run one of the library's plain SQL queries and return its rows as dictionaries."""
    columns, rows = run_sql(study_dir, sql.build_statement(query_name))
    return [dict(zip(dict(columns), row, strict=True)) for row in rows]


def rows_of(result: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, optionally selecting only ``columns``."""
    table = (result.select(*columns) if columns else result).toArrow()
    return sort_rows(
        zip(*(column.to_pylist() for column in table.columns), strict=True)
    )


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Sort rows with nulls and NaNs last, ignoring floating-point noise."""

    def sort_key(row: tuple) -> list[tuple]:
        values = (
            float(f"{value:.7g}") if isinstance(value, float) else value
            for value in row
        )
        return [
            (1, str(value)) if value is None or value != value else (0, value)
            for value in values
        ]

    return sorted(map(tuple, rows), key=sort_key)


def assert_same_rows(
    actual: Iterable[Sequence], expected: Iterable[Sequence], tolerance: float = 1e-9
) -> None:
    """Assert that the rows match in any order, comparing floats within ``tolerance``."""

    def values_equal(left: object, right: object) -> bool:
        if isinstance(left, float) and isinstance(right, int | float):
            return math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance) or (
                left != left and right != right
            )
        return left == right

    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert len(actual_row) == len(expected_row) and all(
            map(values_equal, actual_row, expected_row)
        ), f"\nfound  {actual_row}\nwanted {expected_row}"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, wanted {len(expected)}"


def assert_matches_sql(result: DataFrame, study_dir: str, statement: str) -> None:
    """Assert that a DataFrame has the same schema and rows as a reference SQL query."""
    columns, rows = run_sql(study_dir, statement)
    assert result.dtypes == columns, f"\nfound  {result.dtypes}\nwanted {columns}"
    assert_same_rows(rows_of(result), rows)


def run_checks_concurrently(
    checks: Mapping[str, Callable[[], object]],
) -> dict[str, Future]:
    """Run independent checks in a thread pool, since a single small Spark job leaves most cores idle."""
    with ThreadPoolExecutor(max_workers=6) as pool:
        return {name: pool.submit(check) for name, check in checks.items()}
