"""Reference SQL queries for validating job output with DuckDB.

Each ``.sql`` file is stored next to the corresponding job and named after the query it defines. It
may reference input tables and other queries by name.
"""

from __future__ import annotations

import re
from functools import cache
from graphlib import TopologicalSorter
from pathlib import Path

_TABLE_REFERENCE_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


@cache
def _load_sql_statements() -> dict[str, str]:
    files = Path(__file__).parent.rglob("*.sql")
    return {file.stem: file.read_text(encoding="utf-8") for file in files}


def list_query_names() -> set[str]:
    """Return the names of all queries that have a SQL definition."""
    return set(_load_sql_statements())


def inline_dependencies(statement: str) -> str:
    """Prepend the statement's transitive dependencies as CTEs, in topological order."""
    sql_by_name = _load_sql_statements()
    graph: dict[str, list[str]] = {}

    def collect_dependencies(sql: str) -> list[str]:
        names = [
            name
            for name in _TABLE_REFERENCE_PATTERN.findall(sql)
            if name in sql_by_name
        ]
        for name in names:
            if name not in graph:
                graph[name] = collect_dependencies(sql_by_name[name])
        return names

    if not collect_dependencies(statement):
        return statement
    ctes = (
        f"{name} AS (\n{sql_by_name[name]})"
        for name in TopologicalSorter(graph).static_order()
    )
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM (\n{statement})"


def build_query_sql(query_name: str) -> str:
    """Build a standalone SQL statement for the query that depends only on the input tables."""
    return inline_dependencies(_load_sql_statements()[query_name])
