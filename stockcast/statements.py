"""Reference SQL statements for validating job results with DuckDB.

A job's statement is `sql/NAME.sql` next to its module. It reads the input tables by name, and may
reference the shared definitions in `plans/sql/shared` and other jobs' statements as tables.
The statements favour simplicity over scalability, so that they check the jobs independently.
"""

from __future__ import annotations

import re
from functools import cache
from importlib.resources import files

_JOB_FOLDERS = ("plans/sql", "streaming/sql")
_SHARED_FOLDER = "plans/sql/shared"


@cache
def _read(*folders: str) -> dict[str, str]:
    return {
        entry.name.removesuffix(".sql"): entry.read_text(encoding="utf-8")
        for folder in folders
        for entry in files("stockcast").joinpath(folder).iterdir()
        if entry.name.endswith(".sql")
    }


def _resolve_dependencies(name: str, queries: dict[str, str]) -> list[str]:
    refs = [
        ref
        for ref in re.findall(r"(?:FROM|JOIN)\s+(\w+)", queries[name])
        if ref in queries
    ]
    dependencies = [dep for ref in refs for dep in _resolve_dependencies(ref, queries)]
    return list(dict.fromkeys([*dependencies, name]))


def build_statement(name: str) -> str:
    """Build the SQL for a job or shared definition, with its dependencies included as CTEs."""
    queries = _read(_SHARED_FOLDER, *_JOB_FOLDERS)
    ctes = ",\n".join(
        f"{cte} AS (\n{queries[cte]})" for cte in _resolve_dependencies(name, queries)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def build_all_statements() -> dict[str, str]:
    """Build the full statement for every job that has one, keyed by job name."""
    return {name: build_statement(name) for name in sorted(_read(*_JOB_FOLDERS))}
