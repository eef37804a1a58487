"""Reference SQL queries for DuckDB, written for easily verified correctness rather than speed."""

from __future__ import annotations

from importlib.resources import files


def load_sql_definition(name: str) -> str:
    """Load the query in ``sql/<name>.sql``, which expects views named after the corpus tables."""
    return files(__package__).joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")
