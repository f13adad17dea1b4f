"""Reference implementations of the queries in plain DuckDB SQL.

The statements process individual reads with standard window functions and ignore scalability, so they are an
independent check on the Spark plans. Each file holds one SELECT. A header line such as
``-- uses: reads, full_calendar`` declares its dependencies. A ``name=other`` entry in the header
overrides ``name`` with the file ``other`` in all of those dependencies.

NaN is detected by string comparison because DuckDB infers from Parquet statistics that no NaNs are present.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent
_USES_PREFIX = "-- uses: "


def build_statement(
    name: str, folder: Path = SQL_DIR, overrides: dict[str, str] | None = None
) -> str:
    """Build one statement over a study's tables from the file ``name``, with its dependencies as CTEs.

    Files in ``folder`` take precedence over those in ``SQL_DIR``.
    """
    sql, dependencies, file_overrides = _read_sql_file(name, folder)
    overrides = (overrides or {}) | file_overrides
    ctes: dict[str, str] = {}

    def add_cte(table: str) -> None:
        if table in ctes:
            return
        file = overrides.get(table, table)
        body, cte_dependencies, cte_overrides = _read_sql_file(file, folder)
        for dependency in () if cte_overrides else cte_dependencies:
            add_cte(dependency)
        ctes[table] = (
            build_statement(file, folder, overrides) if cte_overrides else body
        )

    for table in dependencies:
        add_cte(table)
    definitions = ",\n".join(
        f"{table} AS (\n{body})" for table, body in (ctes | {"result": sql}).items()
    )
    return f"WITH {definitions}\nSELECT * FROM result\n"


def _read_sql_file(name: str, folder: Path) -> tuple[str, list[str], dict[str, str]]:
    """Return a file's SQL text, dependencies and overrides."""
    path = folder / f"{name}.sql"
    sql = (path if path.exists() else SQL_DIR / path.name).read_text()
    entries = (
        sql.splitlines()[0].removeprefix(_USES_PREFIX).split(", ")
        if sql.startswith(_USES_PREFIX)
        else []
    )
    dependencies = [entry for entry in entries if "=" not in entry]
    return (
        sql,
        dependencies,
        dict(entry.split("=") for entry in entries if "=" in entry),
    )
