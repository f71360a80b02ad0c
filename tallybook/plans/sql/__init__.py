"""DuckDB SQL reference implementations of the named queries, used as an independent check.

Each file is one SELECT over views named after the input tables, omitting columns with unspecified
values, such as messages. A `-- uses: a, b AS c` line declares its dependencies in `shared`.
The files in `exact` compute the ground truth used to evaluate sketches and models.
"""

import re
from pathlib import Path

_HERE = Path(__file__).parent


def list_sql_queries() -> list[str]:
    """Return the names of the queries that have a SQL implementation."""
    return sorted(path.stem for path in _HERE.glob("*.sql"))


def load_query(name: str) -> str:
    """Return a query's complete SQL, including shared CTEs."""
    return with_shared_ctes((_HERE / f"{name}.sql").read_text())


def with_shared_ctes(query: str) -> str:
    """Prepend the shared CTEs that a SELECT depends on, directly or transitively."""
    ctes: dict[str, str] = {}

    def resolve_dependencies(sql: str) -> None:
        for dependencies in re.findall(r"^-- uses: (.*)$", sql, re.MULTILINE):
            for file, alias in re.findall(r"(\w+)(?: AS (\w+))?", dependencies):
                if (alias or file) not in ctes:
                    body = (_HERE / "shared" / f"{file}.sql").read_text()
                    resolve_dependencies(body)
                    ctes[alias or file] = body

    resolve_dependencies(query)
    definitions = ",\n".join(
        f"{name} AS MATERIALIZED (\n{body})" for name, body in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM (\n{query})" if ctes else query
