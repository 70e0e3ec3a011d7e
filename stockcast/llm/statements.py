"""Reference DuckDB queries for independently validating the output of some corpus jobs."""

from __future__ import annotations

from importlib.resources import files


def load_sql(name: str) -> str:
    """Load the query in `sql/NAME.sql`, which references the corpus tables by name."""
    return (
        files("stockcast.llm").joinpath(f"sql/{name}.sql").read_text(encoding="utf-8")
    )
