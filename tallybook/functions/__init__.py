"""Spark SQL expression builders.

Builders take and return SQL strings, so they compose inside `selectExpr`, `where` and `agg`.
They use only built-in functions. Only the JSON strings selected by `oversized` leave the JVM.
"""

import json

from pyspark.sql import Column
from pyspark.sql.functions import expr


def exprs(*expressions: str) -> list[Column]:
    """Convert SQL expressions to Columns, for methods such as `agg` that do not accept strings."""
    return [expr(expression) for expression in expressions]


def let(name: str, value: str, body: str) -> str:
    """Evaluate `value` once and bind it to `name` in `body`.

    Spark does not eliminate common subexpressions between a condition and its branch, so an
    expensive value that is tested and then used would otherwise be computed twice.
    """
    return f"transform(array({value}), {name} -> {body})[0]"


def typed_literal(value: list | dict, sql_type: str) -> str:
    """Encode a nested Python value as one literal, which plans far faster than one per element."""
    json_str = json.dumps(value).replace("'", r"\u0027")
    return f"from_json(r'{json_str}', '{sql_type}')"


def matches(text: str, pattern: str) -> str:
    """Check whether `text` fully matches a regex. Unlike `$`, this rejects a trailing newline."""
    return rf"{text} RLIKE r'\A(?:{pattern})\z'"


def is_in(value: str, choices) -> str:
    """Check whether `value` is one of the given string literals."""
    literals = ", ".join(f"'{choice}'" for choice in choices)
    return f"{value} IN ({literals})"


def case(value: str, results: dict[str, str], otherwise: str = "NULL") -> str:
    """Build a CASE on `value`, where `results` maps string literals to result expressions."""
    branches = " ".join(
        f"WHEN '{literal}' THEN {result}" for literal, result in results.items()
    )
    return f"CASE {value} {branches} ELSE {otherwise} END" if results else otherwise
