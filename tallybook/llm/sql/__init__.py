"""DuckDB reference queries that independently check the SQL-expressible parts of corpus queries."""

from pathlib import Path


def get_query(name: str) -> str:
    """Load the named query, a single SELECT over views named after the corpus tables."""
    return (Path(__file__).parent / f"{name}.sql").read_text()
