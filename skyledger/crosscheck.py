"""Reference SQL for cross-checking each job's output with DuckDB on small datasets.

The statements live in the ``sql`` directories next to the jobs, one file per result, and assume
the default window. They favour simplicity over scalability so that they serve as an independent
test oracle. A statement may reference the input tables and other statements by name.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_DIRS = [
    Path(__file__).parent / package / "sql" for package in ("plans", "streaming")
]


def list_statement_names() -> set[str]:
    """Return the names of all SQL statements. A statement that reproduces a job's output is named after the job."""
    return {path.stem for sql_dir in _SQL_DIRS for path in sql_dir.glob("*.sql")}


def build_crosscheck_sql(name: str, *extra_dirs: Path) -> str:
    """Build the query for the named statement, including its dependencies as common table expressions."""
    sql_files = {
        path.stem: path
        for sql_dir in (*_SQL_DIRS, *extra_dirs)
        for path in sql_dir.glob("*.sql")
    }
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = sql_files[cte_name].read_text(encoding="utf-8")
        for dependency in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql):
            if dependency in sql_files and dependency not in ctes:
                add_cte(dependency)
        ctes[cte_name] = sql

    add_cte(name)
    cte_definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM {name}"
