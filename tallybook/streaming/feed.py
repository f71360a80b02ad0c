"""Streaming jobs that consume raw (line, raw) records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import window

from tallybook.event_format import EVENT_KEY
from tallybook.functions import exprs
from tallybook.jobs.incremental import CashLedger
from tallybook.operators import identity
from tallybook.operators.content import decode, filter_valid
from tallybook.operators.unions import union_all
from tallybook.operators.validation import validate
from tallybook.sources.versioned import AppendTable
from tallybook.streaming.job import StreamJob, commit_state

LATENESS_THRESHOLD = "INTERVAL 24 HOURS"


class Ingest(StreamJob):
    """Appends valid deliveries to a typed table and rejected rows to quarantine, exactly once."""

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        self.deliveries = AppendTable(spark, f"{location}/deliveries")
        self.quarantine = AppendTable(spark, f"{location}/quarantine")

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return decode(stream_df)

    def apply(self, batch_df: DataFrame, version: int) -> None:
        batch_df.persist()
        try:
            self.deliveries.commit(version, filter_valid(batch_df))
            self.quarantine.commit(version, identity.get_rejected_rows(batch_df))
        finally:
            batch_df.unpersist()

    def result(self) -> DataFrame:
        """Return the union of both tables, with each row tagged by its `destination`."""
        return union_all(
            self.deliveries.read().selectExpr("*", "'valid' AS destination"),
            self.quarantine.read().selectExpr(
                "line", "message", "'quarantine' AS destination"
            ),
        )


class Identities(StreamJob):
    """Deduplicates deliveries to one row per event key: the accepted event or a conflict flag."""

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        self.identities = self.keyed("identities", EVENT_KEY)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        # Payloads are not stored in state; an accepted event's payload can be looked up by line.
        state_columns = (
            "line",
            "ingested_at",
            "event_type",
            "occurred_at",
            "business_hash",
        )
        return identity.resolve(
            filter_valid(decode(stream_df)).selectExpr(*EVENT_KEY, *state_columns)
        )

    def apply(self, batch_df: DataFrame, version: int) -> None:
        commit_state(self.identities, version, batch_df)

    def result(self) -> DataFrame:
        return self.identities.read().selectExpr(
            *EVENT_KEY,
            "if(conflict, 'conflict', 'accepted') AS state",
            "deliveries",
            "if(conflict, NULL, line) AS input_line",
            "if(conflict, NULL, event_type) AS event_type",
            "if(conflict, NULL, occurred_at) AS occurred_at",
        )


class DailyCash(StreamJob):
    """Maintains the daily cash report by applying each micro-batch as an incremental ledger load."""

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        self.ledger = CashLedger(spark, location)

    def apply(self, batch_df: DataFrame, version: int) -> None:
        self.ledger.apply_load(version, batch_df)

    def result(self) -> DataFrame:
        return self.ledger.daily.read()


class ArrivalMonitor(StreamJob):
    """Tracks volume and lateness per source in hourly ingestion-time windows."""

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        self.windows = self.keyed("windows", ["source", "window_start"])

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return (
            validate(stream_df)
            .filter("valid")
            .groupBy("source", window("ingested_at", "1 hour"))
            .agg(
                *exprs(
                    "count(*) AS deliveries",
                    f"count_if(ingested_at > occurred_at + {LATENESS_THRESHOLD}) AS late",
                    "count_if(ingested_at < occurred_at) AS early",
                    "min(occurred_at) AS oldest_occurred_at",
                    "max(occurred_at) AS newest_occurred_at",
                )
            )
            .selectExpr(
                "source", "window.start AS window_start", "* EXCEPT (source, window)"
            )
        )

    def apply(self, batch_df: DataFrame, version: int) -> None:
        commit_state(self.windows, version, batch_df)

    def result(self) -> DataFrame:
        return self.windows.read()
