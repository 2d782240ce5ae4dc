"""Reference SQL queries for validating job output against a second engine (DuckDB).

Each query is stored in the ``sql`` folder next to its job and reads the input tables by name. A query
declares its dependencies on other queries with a ``-- uses: first, second`` line.
"""

from __future__ import annotations

from pathlib import Path

_USES_DIRECTIVE = "-- uses:"


def find_sql_files(*extra_folders: Path) -> dict[str, Path]:
    return {
        file.stem: file
        for root in (Path(__file__).parent, *extra_folders)
        for file in root.rglob("*.sql")
    }


def load_sql(name: str, *extra_folders: Path) -> str:
    """Load the query ``name`` with its transitive dependencies prepended as common table expressions."""
    files = find_sql_files(*extra_folders)
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = files[cte_name].read_text(encoding="utf-8")
        for line in sql.splitlines():
            if line.startswith(_USES_DIRECTIVE):
                for dependency in line.removeprefix(_USES_DIRECTIVE).split(","):
                    add_cte(dependency.strip())
        ctes.setdefault(cte_name, sql)

    add_cte(name)
    return (
        "WITH "
        + ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items())
        + f"\nSELECT * FROM {name}"
    )
