"""Helpers for combining DataFrames without a join."""

from functools import reduce

from pyspark.sql import DataFrame


def union_all(*tables: DataFrame) -> DataFrame:
    """Union tables by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)


def combine_single_rows(*tables: DataFrame) -> DataFrame:
    """Merge the columns of several tables, each with at most one row, into a single row."""
    combined = union_all(*tables)
    return combined.selectExpr(
        *(f"first({name}, true) AS {name}" for name in combined.columns)
    )
