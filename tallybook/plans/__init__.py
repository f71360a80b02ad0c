"""Named queries. Each takes a SparkSession and an input table directory and returns a DataFrame.

Queries compose operators and jobs; dates and other options are keyword arguments with defaults.
Queries that write data use scratch storage and read the result back. To persist that output, call
the underlying job with your own output path.

The `sql` directory contains equivalent DuckDB queries for independent verification.
"""
