"""Base class for streaming jobs: storage location, checkpointing and query startup."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallybook.session import configure, apply_default_settings
from tallybook.sources.versioned import KeyedTable

# Event keys are never evicted, so state is stored on disk rather than on the executor heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the row count would require a read before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamJob(ABC):
    """A job with its tables and checkpoint under `location`. A new instance resumes from there."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = configure(spark)
        self.location = location

    def start(self, stream_df: DataFrame, **trigger) -> StreamingQuery:
        """Start the streaming query. The default trigger, `availableNow`, stops once caught up."""
        apply_default_settings(self.spark, STATE_SETTINGS)
        return (
            self.transform(stream_df)
            .writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.location}/checkpoint")
            .foreachBatch(self.apply)
            .trigger(**(trigger or {"availableNow": True}))
            .start()
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations. Returns the input unchanged by default."""
        return stream_df

    @abstractmethod
    def apply(self, batch_df: DataFrame, version: int) -> None:
        """Update the stored tables with one micro-batch of `transform` output."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's main table."""

    def keyed(
        self, name: str, lookup_key: Sequence[str], secondary_key: Sequence[str] = ()
    ) -> KeyedTable:
        """Return a table looked up by `lookup_key` and unique on `lookup_key` + `secondary_key`."""
        return KeyedTable(
            self.spark,
            f"{self.location}/{name}",
            [*lookup_key, *secondary_key],
            lookup_key,
        )


def commit_state(table: KeyedTable, version: int, updates_df: DataFrame) -> None:
    """Upsert the rows emitted by a stateful aggregation.

    Spark only saves its state as these rows are consumed. If a micro-batch is retried after its
    table commit succeeded, the rows are therefore written to a no-op sink to consume them fully.
    """
    if table.has(version):
        updates_df.write.format("noop").mode("append").save()
    else:
        table.commit(version, updates_df)
