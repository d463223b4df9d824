"""Reference SQL queries for validating job results with DuckDB.

Each query is named after its job and stored in the ``sql`` folder next to it. It reads the input
tables as views, and can declare dependencies on other queries in a ``-- uses:`` line. Queries in
``sql/steps`` are shared steps that are not tied to a job.
"""

from __future__ import annotations

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def list_sql_jobs() -> list[str]:
    """Return the sorted names of the jobs that have a reference query."""
    return sorted(path.stem for path in _PACKAGE_DIR.glob("*/sql/*.sql"))


def build_sql_query(name: str) -> str:
    """Build the named query, including its transitive dependencies as CTEs."""
    paths = {path.stem: path for path in _PACKAGE_DIR.glob("*/sql/**/*.sql")}
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = paths[cte_name].read_text(encoding="utf-8")
        for line in _USES_PATTERN.findall(sql):
            for dependency in line.split(", "):
                add_cte(dependency)
        ctes.setdefault(cte_name, sql)

    add_cte(name)
    cte_definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM {name}"
