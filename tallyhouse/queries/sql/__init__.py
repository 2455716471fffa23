"""Reference implementations of the queries in plain DuckDB SQL.

Each file holds one SELECT over the archive tables and is named after its result. It can reference
other files by name, declaring them on a ``-- uses:`` line. Tests compare Spark's output with these.
"""

from __future__ import annotations

import re
from graphlib import TopologicalSorter
from importlib.resources import files


def names() -> list[str]:
    """Return the sorted names of the available SQL queries."""
    file_names = (entry.name for entry in files(__name__).iterdir())
    return sorted(
        name.removesuffix(".sql") for name in file_names if name.endswith(".sql")
    )


def statement(name: str) -> str:
    """Return the named query as a single statement with its dependencies inlined."""
    return inline_ctes(_read_sql_file(name))


def inline_ctes(query: str) -> str:
    """Return ``query`` as one statement, with its transitive dependencies inlined as CTEs."""
    dependencies = {}
    pending = _parse_dependencies(query)
    while pending:
        name = pending.pop()
        if name not in dependencies:
            dependencies[name] = _parse_dependencies(_read_sql_file(name))
            pending += dependencies[name]
    ctes = [
        f"{name} AS (\n{_read_sql_file(name)})"
        for name in TopologicalSorter(dependencies).static_order()
    ]
    return (
        "WITH "
        + ",\n".join([*ctes, f"result AS (\n{query})"])
        + "\nSELECT * FROM result"
    )


def _read_sql_file(name: str) -> str:
    return (files(__name__) / f"{name}.sql").read_text(encoding="utf-8")


def _parse_dependencies(query: str) -> list[str]:
    return re.findall(
        r"\w+", " ".join(re.findall(r"^-- uses:(.*)$", query, re.MULTILINE))
    )
