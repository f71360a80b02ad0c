"""Compare Spark results against DuckDB queries over the same tables."""

from collections import Counter
from datetime import datetime, timezone

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tallybook.sources.tables import SCHEMAS, table_path


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(table_path(data_dir, name)).create_view(name)
        return connection.sql(statement).to_arrow_table()


def assert_same_rows(actual: DataFrame, expected: pa.Table | DataFrame) -> None:
    """Assert that rows match on the columns of `expected`, ignoring order but not duplicates."""
    expected_rows = expected.toArrow() if isinstance(expected, DataFrame) else expected
    actual_rows = _row_counts(actual.toArrow().select(expected_rows.column_names))
    expected_rows = _row_counts(expected_rows)
    assert not (actual_rows - expected_rows or expected_rows - actual_rows), (
        f"{actual_rows.total()} rows for {expected_rows.total()};"
        f" unexpected {list(actual_rows - expected_rows)[:3]}; missing {list(expected_rows - actual_rows)[:3]}"
    )


def _row_counts(table: pa.Table) -> Counter:
    return Counter(_normalise_value(row) for row in table.to_pylist())


def _normalise_value(value):
    if isinstance(value, dict):
        return tuple(map(_normalise_value, value.values()))
    if isinstance(value, list):
        return tuple(map(_normalise_value, value))
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    return float(f"{value:.12g}") if isinstance(value, float) else value
