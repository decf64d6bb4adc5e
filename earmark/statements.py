"""Reference SQL queries that the tests compare job results against.

The queries live in the ``sql`` folders next to the jobs, run on DuckDB with the input tables as
views, and favour clarity over performance. A ``-- uses: a, b`` line declares a query's
dependencies on other queries.
"""

import re
from pathlib import Path


def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/**/*.sql")}


def names() -> set[str]:
    return set(_find_sql_files())


def build_statement(name: str) -> str:
    """Build the query ``name`` with its dependencies included as common table expressions."""
    sql_files, sql_by_name = _find_sql_files(), {}

    def add_cte(cte_name: str) -> None:
        if cte_name not in sql_by_name:
            sql = sql_files[cte_name].read_text(encoding="utf-8")
            for dependencies in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
                for dependency in dependencies.split(", "):
                    add_cte(dependency)
            sql_by_name[cte_name] = sql

    add_cte(name)
    ctes = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})" for cte_name, sql in sql_by_name.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
