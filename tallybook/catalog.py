"""Look up the queries in `tallybook.plans` by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallybook.errors import NotFound
from tallybook.plans import (
    drills,
    forecasts,
    intake,
    ledger,
    maintenance,
    operations,
    publication,
    reports,
    rules,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    intake,
    ledger,
    rules,
    reports,
    publication,
    drills,
    maintenance,
    operations,
    streams,
    forecasts,
)


def get_queries() -> dict[str, Query]:
    """Return the public functions of the query modules, keyed by name and in module order."""
    return {
        name: function
        for module in _MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def get_query(name: str) -> Query:
    """Return the query with the given name, or raise `NotFound`."""
    queries = get_queries()
    if name not in queries:
        raise NotFound(f"there is no query {name}")
    return queries[name]
