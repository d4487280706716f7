"""Reference SQL for the query results, written independently of the Spark code in order to test it.

Each package has one ``sql/<name>.sql`` file per result, in DuckDB's dialect, over views named after the source tables.
A file may select from other definitions by name.
"""

import re
from functools import cache
from pathlib import Path

_RELATION_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


def definition(name: str) -> str:
    """Return the self-contained SQL statement for the result ``name``."""
    return add_dependency_ctes(_find_sql_files()[name].read_text(encoding="utf-8"))


def add_dependency_ctes(query: str) -> str:
    """Return ``query`` with the definitions it depends on, directly or transitively, prepended as CTEs."""
    dependencies: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        for name in _RELATION_PATTERN.findall(sql):
            if name in _find_sql_files() and name not in dependencies:
                body = _find_sql_files()[name].read_text(encoding="utf-8")
                collect_dependencies(body)
                dependencies[name] = body

    collect_dependencies(query)
    if not dependencies:
        return query
    ctes = ",\n".join(f"{name} AS (\n{body})" for name, body in dependencies.items())
    return f"WITH {ctes}\nSELECT * FROM (\n{query})"


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
