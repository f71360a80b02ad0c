"""Scratch storage that is accessible to all executors and survives executor loss.

It is located in the shared directory configured by `spark.checkpoint.dir`.
"""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tallybook.errors import InvalidRequest
from tallybook.session import is_local
from tallybook.sources.files import Folder
from tallybook.sources.parquet import write_table


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique temporary path that is cleaned up when the application exits."""
    scratch_dir = Folder(spark, _get_shared_scratch_dir(spark))
    return scratch_dir.path(f"{scratch_dir.new_temporary()}/{label}")


def stage(table: DataFrame, label: str) -> DataFrame:
    """Materialize a wide DataFrame as Parquet so consumers can reuse it with column pruning."""
    return write_table(table, scratch_path(table.sparkSession, label))


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a unique temporary path that is cleaned up when the context exits."""
    scratch_dir = Folder(spark, _get_shared_scratch_dir(spark))
    with scratch_dir.draft() as name:
        yield scratch_dir.path(name)


@contextmanager
def staged(table: DataFrame, label: str) -> Iterator[DataFrame]:
    """Materialize a DataFrame like `stage`, deleting the copy when the context exits."""
    with scratch_folder(table.sparkSession) as folder:
        yield write_table(table, f"{folder}/{label}")


def checkpoint(table: DataFrame) -> DataFrame:
    """Eagerly checkpoint a narrow DataFrame, truncating lineage and preserving partitioning."""
    _get_shared_scratch_dir(table.sparkSession)
    return table.checkpoint()


def _get_shared_scratch_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not is_local(spark):
            raise InvalidRequest(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or _create_local_scratch_dir(spark))
    return configured_dir or sc.getCheckpointDir()


def _create_local_scratch_dir(spark: SparkSession) -> str:
    """Create a fallback scratch directory for local mode, cleaned up on exit."""
    system_temp_dir = Folder(spark, Path(tempfile.gettempdir()).resolve().as_uri())
    return system_temp_dir.path(system_temp_dir.new_temporary())
