"""Load manually maintained sheets into validated tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fishladder.operators.sheets import ACCEPTED, validate_sheets
from fishladder.parallel import run_concurrently
from fishladder.schemas import SHEET_KEYS
from fishladder.sources.tables import StoredTable
from fishladder.study import Study


def list_available_sheets(study: Study) -> list[str]:
    """Return the names of the manually maintained sheets found in the study folder."""
    sheets = [name for name in SHEET_KEYS if study.folder.locate(name)]
    if not sheets:
        raise FileNotFoundError(
            f"{study.folder.path} has none of the sheets {', '.join(SHEET_KEYS)}"
        )
    return sheets


def rejected_rows(study: Study) -> DataFrame:
    """Return the rows from all sheets that fail validation, with their verdicts."""
    validated_df = validate_sheets(
        {name: study.table(name) for name in list_available_sheets(study)}
    )
    return validated_df.where(F.col("verdict") != ACCEPTED)


def load_sheets(study: Study, output_dir: str) -> DataFrame:
    """Write each sheet's accepted rows to a table of the same name, and all rejected rows to ``quarantine``.

    Returns:
        The ``n_rows`` per ``sheet`` and ``verdict``, counted from the written tables.
    """
    output_dfs = {name: study.sheet(name) for name in list_available_sheets(study)} | {
        "quarantine": rejected_rows(study)
    }
    tables = {
        name: StoredTable(study.spark, f"{output_dir}/{name}") for name in output_dfs
    }
    run_concurrently(
        study.spark,
        *(partial(tables[name].replace, df) for name, df in output_dfs.items()),
    )

    counts_df = tables.pop("quarantine").read().select("sheet", "verdict", "n_rows")
    for name, table in tables.items():
        counts_df = counts_df.union(
            table.read().select(F.lit(name), F.lit(ACCEPTED), F.lit(1))
        )
    return counts_df.groupBy("sheet", "verdict").agg(F.sum("n_rows").alias("n_rows"))
