"""Load the reference SQL implementations of the jobs, written for DuckDB.

Each ``<name>.sql`` next to a job defines its expected output without regard to
scale, and the tests compare the job against it. A first line ``-- uses: a, b``
declares other statements that it depends on and queries as tables.
"""

from __future__ import annotations

from pathlib import Path

_USES_DIRECTIVE = "-- uses:"


def list_sql_files() -> dict[str, Path]:
    """Return the paths of the library's SQL files, keyed by name."""
    return {path.stem: path for path in sorted(Path(__file__).parent.rglob("*.sql"))}


def inline_dependencies(statement: str) -> str:
    """Prepend the statement's dependencies as CTEs, so that it reads only the input tables."""
    sql_files, ctes = list_sql_files(), {}

    def collect_dependencies(sql: str) -> None:
        first_line = sql.partition("\n")[0]
        for name in (
            first_line.removeprefix(_USES_DIRECTIVE).replace(",", " ").split()
            if first_line.startswith(_USES_DIRECTIVE)
            else []
        ):
            if name not in ctes:
                dependency_sql = sql_files[name].read_text()
                collect_dependencies(dependency_sql)
                ctes[name] = f"{name} AS (\n{dependency_sql})"

    collect_dependencies(statement)
    return (
        "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM (\n{statement})"
        if ctes
        else statement
    )


def load_standalone_sql(name: str) -> str:
    """Load the named SQL statement with its dependencies inlined."""
    return inline_dependencies(list_sql_files()[name].read_text())
