"""Reader for a study's input directory.

Each table in :mod:`fishladder.schemas` is stored as ``<name>.parquet`` or ``<name>.csv``, either a file or
a directory of files. Raw downloads are stored in ``downloads/`` or preloaded as ``log_lines``.
A table only has to exist if a job uses it. An optional ``study.toml`` overrides the defaults
of :class:`fishladder.config.StudyConfig`.
"""

from __future__ import annotations

import tomllib
from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fishladder.operators.sheets import get_accepted_rows
from fishladder.schemas import TABLE_SCHEMAS, to_ddl
from fishladder.scratch import create_small_df
from fishladder.sources.downloads import scan_logs
from fishladder.sources.files import SharedPath

# These tables default to empty when missing, so nothing is excluded.
OPTIONAL_TABLES = ("excluded_tags", "excluded_pairs")
# Season-level reference tables are broadcast if they fit within the size limits below. Spark chooses
# the join strategy for larger ones, and for all tables that grow with the number of fish.
SEASON_SHEETS = ("periods", "cameras", "antennas", "excluded_tags")
SMALL_SHEET_BYTES = 2 * 1024 * 1024
MAX_SMALL_SHEET_ROWS = 50_000

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "enforceSchema": False,
    "mode": "FAILFAST",
}


class StudyFolder:
    """Reads a study's tables with their declared schemas."""

    def __init__(
        self, spark: SparkSession, path: str, downloads: str | None = None
    ) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._downloads = downloads
        self._opened: dict[str, DataFrame] = {}
        self._accepted: dict[str, DataFrame] = {}
        self._small: dict[str, bool] = {}

    def with_tables(self, overrides: Mapping[str, DataFrame]) -> StudyFolder:
        """Return a copy with the given tables overridden. Row counts determine their broadcast eligibility."""
        new_folder = StudyFolder(self.spark, self.path, self._downloads)
        new_folder._opened, new_folder._small = dict(self._opened), dict(self._small)
        for table, df in overrides.items():
            _check_required_columns(table, df.columns, TABLE_SCHEMAS[table])
            typed_df = df.select(
                *(
                    F.col(name).cast(dtype)
                    for name, dtype in TABLE_SCHEMAS[table].items()
                )
            )
            new_folder._small[table] = (
                table in SEASON_SHEETS and df.count() <= MAX_SMALL_SHEET_ROWS
            )
            new_folder._opened[table] = (
                typed_df.coalesce(1) if new_folder._small[table] else typed_df
            )
        return new_folder

    def settings(self) -> dict[str, object]:
        """Parse ``study.toml``, or return an empty dict if it does not exist."""
        config_file = SharedPath(self.spark, f"{self.path}/study.toml")
        return tomllib.loads(config_file.read_text()) if config_file.exists() else {}

    def locate(self, table: str) -> str | None:
        """Return the table's path, or None if it does not exist."""
        candidates = (
            f"{self.path}/{table}.{extension}" for extension in ("parquet", "csv")
        )
        return next(
            (path for path in candidates if SharedPath(self.spark, path).exists()), None
        )

    def locate_downloads(self) -> str | None:
        """Return the raw downloads directory, or None if the study has none."""
        default_path = f"{self.path}/downloads"
        return self._downloads or (
            default_path if SharedPath(self.spark, default_path).exists() else None
        )

    def is_small(self, table: str) -> bool:
        """Return whether the table is a season reference table that is small enough to broadcast."""
        if table not in self._small:
            path = self.locate(table) if table in SEASON_SHEETS else None
            self._small[table] = (
                path is not None
                and SharedPath(self.spark, path).size() <= SMALL_SHEET_BYTES
            )
        return self._small[table]

    def read(self, table: str) -> DataFrame:
        """Read a table's declared columns, resolved by name.

        Extra columns are ignored. A missing column raises immediately and a type mismatch
        fails the job at execution time; neither silently produces nulls.
        """
        if table not in self._opened:
            df = self._open(table)
            # Coalesce small tables to one partition so that validation needs no shuffle.
            self._opened[table] = df.coalesce(1) if self.is_small(table) else df
        return self._opened[table]

    def accepted(self, sheet: str) -> DataFrame:
        """Return the rows of a manually maintained sheet that pass validation."""
        if sheet not in self._accepted:
            self._accepted[sheet] = get_accepted_rows(sheet, self.read(sheet))
        return self._accepted[sheet]

    def require(self, *tables: str) -> None:
        """Fail fast if any of the tables or their required columns are missing."""
        for table in tables:
            self.read(table)

    def log_lines(self) -> DataFrame:
        """Read log lines from the raw downloads, falling back to the ``log_lines`` table."""
        downloads = self.locate_downloads()
        return scan_logs(self.spark, downloads) if downloads else self.read("log_lines")

    def _open(self, table: str) -> DataFrame:
        columns = TABLE_SCHEMAS[table]
        path = self.locate(table)
        if path is None:
            if table in OPTIONAL_TABLES:
                return create_small_df(self.spark, [], to_ddl(columns))
            raise FileNotFoundError(
                f"{self.path} has neither {table}.parquet nor {table}.csv"
            )
        if path.endswith(".csv"):
            header = self.spark.read.csv(path, **_CSV_OPTIONS).columns
            _check_required_columns(path, header, columns)
            csv_schema = to_ddl({name: columns.get(name, "string") for name in header})
            return (
                self.spark.read.schema(csv_schema)
                .csv(path, **_CSV_OPTIONS)
                .select(*columns)
            )
        _check_required_columns(
            path, SharedPath(self.spark, path).parquet_columns() or columns, columns
        )
        return self.spark.read.schema(to_ddl(columns)).parquet(path)


def _check_required_columns(
    path: str, actual_columns: Collection[str], required_columns: Collection[str]
) -> None:
    missing = [name for name in required_columns if name not in actual_columns]
    if missing:
        raise ValueError(f"{path} lacks the column(s) {', '.join(missing)}")
