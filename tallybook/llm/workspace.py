"""Materialize temporary intermediate tables in shared storage.

Writing a table truncates lineage, so losing an executor only reruns its active tasks. Upstream
shuffle files are no longer needed after the write and are cleaned up immediately.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tallybook.sources.scratch import scratch_path

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Rows can be megabytes in size, so use small row groups and check their size from the first row.
_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.enable.dictionary": False,
}


def save(
    df: DataFrame, prefix: str, folder: str | None = None, bucket_by: str | None = None
) -> DataFrame:
    """Write `df` under `folder` (default: application-scoped scratch space) and read it back.

    With `bucket_by`, downstream joins and aggregations on that column avoid shuffling this table.
    """
    spark = df.sparkSession
    table_name = f"{prefix}_{uuid4().hex}"
    path = f"{folder}/{table_name}" if folder else scratch_path(spark, prefix)
    writer = df.write.format("parquet").options(path=path, **_WRITE_OPTIONS)
    with releasing_shuffles(spark):
        if not bucket_by:
            writer.save()
            return spark.read.schema(df.schema).parquet(path)
        max_buckets = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
        writer.bucketBy(
            min(get_shuffle_partitions(spark), max_buckets), bucket_by
        ).saveAsTable(table_name)
    # Bucketing requires a catalog table. The entry can be dropped once the DataFrame is resolved.
    bucketed_df = spark.table(table_name)
    spark.sql(f"DROP TABLE {table_name}")
    return bucketed_df


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Have Spark clean up shuffle files as soon as each action in the block completes."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
