"""Spark session configuration and helpers for running concurrent jobs in a shared session."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_JOBS = 8

REQUIRED_SETTINGS = {
    # Business dates, weeks and months are UTC.
    "spark.sql.session.timeZone": "UTC",
    # Sums must fail on 64-bit overflow instead of wrapping around.
    "spark.sql.ansi.enabled": "true",
    # Unlike the INT96 default, this type has statistics, so timestamp filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Joins rely on adaptive query execution to split skewed partitions; see operators.skew.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

# Defaults, applied only if not already set on the session.
PREFERRED_SETTINGS = {
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    # Events compress well, so even a small shuffle holds enough work for several cores.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
}

# These take effect only if set before the session starts.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a Python call site costs several JVM round trips for every column operation.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # One rebuild generates more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the library's settings to an existing session and return it.

    Jobs and named queries call this automatically; call it once before using operators directly.
    """
    for key, value in REQUIRED_SETTINGS.items():
        spark.conf.set(key, value)
    apply_default_settings(spark, PREFERRED_SETTINGS)
    if is_local(spark):
        apply_default_settings(
            spark,
            {
                "spark.sql.shuffle.partitions": str(
                    spark.sparkContext.defaultParallelism
                )
            },
        )
    return spark


def apply_default_settings(spark: SparkSession, settings: dict[str, str]) -> None:
    """Apply each setting unless it is already set on the session."""
    for key, value in settings.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def get_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a configured session. `master` defaults to the spark-submit setting."""
    builder = SparkSession.builder.appName("tallybook")
    if master:
        builder = builder.master(master)
    return configure(
        builder.config(map=STARTUP_SETTINGS | (settings or {})).getOrCreate()
    )


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark runs in local mode, where all tasks share the local file system."""
    return spark.sparkContext.master.startswith("local")


def run_concurrently(spark: SparkSession, *actions: Callable) -> list:
    """Run independent Spark actions concurrently and return their results in order.

    Overlapping jobs keeps the cluster busy while one job waits on straggler tasks.
    All actions have finished by the time this returns or raises.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
