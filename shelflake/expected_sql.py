"""DuckDB reference queries that compute the expected job results from the raw tables.

Each query is a file in the `sql` folder next to the jobs, named after its result. A `-- uses: a, b` directive
declares dependencies on other query files, and `-- uses: c as a` substitutes `c` for `a` throughout the
statement. This SQL is run only by the tests, never by the jobs.
"""

import re
from collections.abc import Iterator
from functools import cache
from pathlib import Path

_USES_DIRECTIVE = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def names() -> set[str]:
    """Return the names of all queries, including those used only as dependencies."""
    return set(_load_sql_files())


def build_statement(name: str) -> str:
    """Build a self-contained SQL statement for the query, with its dependencies inlined as CTEs."""
    ctes: dict[str, str] = {}
    for alias, query_name in _resolve_dependencies(name, name):
        ctes.setdefault(alias, f"{alias} AS (\n{_load_sql_files()[query_name]})")
    return "WITH RECURSIVE " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"


def _resolve_dependencies(alias: str, query_name: str) -> Iterator[tuple[str, str]]:
    for directive in _USES_DIRECTIVE.findall(_load_sql_files()[query_name]):
        for dependency in directive.split(", "):
            dependency_name, _, dependency_alias = dependency.partition(" as ")
            yield from _resolve_dependencies(
                dependency_alias or dependency_name, dependency_name
            )
    yield alias, query_name


@cache
def _load_sql_files() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.glob("*/sql/*.sql")
    }
