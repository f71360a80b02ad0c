"""Queries that replay stored tables through a streaming job and return its final table."""

from operator import itemgetter

from pyspark.sql import DataFrame, SparkSession

from tallybook.operators import typed
from tallybook.plans import inputs
from tallybook.plans.inputs import CAPTURES, ORDERS, REFUNDS, SHIPMENTS, STOCK
from tallybook.sources.scratch import scratch_path
from tallybook.sources.tables import read_table
from tallybook.streaming import feed, views
from tallybook.streaming.corrections import CorrectedLedger
from tallybook.streaming.job import StreamJob
from tallybook.streaming.replay import replay_stream


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each raw record exactly once and return its destination: typed table or quarantine."""
    return _replay_on_feed(feed.Ingest, spark, data_dir).selectExpr(
        "line",
        "destination",
        "source",
        "event_id",
        "event_type",
        "occurred_at",
        "ingested_at",
    )


def stream_accepted_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event key's status, accepted or conflicting, after all deliveries arrive."""
    return _replay_on_feed(feed.Identities, spark, data_dir)


def stream_daily_cash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily cash report, restated as late and conflicting deliveries arrive."""
    return _replay_on_feed(feed.DailyCash, spark, data_dir)


def stream_arrival_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return volume and lateness per source and arrival hour."""
    return _replay_on_feed(feed.ArrivalMonitor, spark, data_dir)


def stream_stock_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each SKU's stock balance, with negative stock alerts that late receipts can clear."""
    return _replay_on_tables(views.StockBalances, spark, data_dir, SHIPMENTS, STOCK)


def stream_pending_prerequisites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events that are still waiting for an order or payment from another stream."""
    table_names = (ORDERS, CAPTURES, REFUNDS, SHIPMENTS)
    return _replay_on_tables(views.PendingPrerequisites, spark, data_dir, *table_names)


def stream_order_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return totals per order, updated incrementally from the order, capture and refund streams."""
    return _replay_on_tables(
        views.OrderSummaries, spark, data_dir, ORDERS, CAPTURES, REFUNDS
    )


def stream_ledger_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily and inventory metrics before and after applying a stream of feed corrections."""
    job = CorrectedLedger(spark, scratch_path(spark, "stream"))
    job.seed(inputs.feed(spark, data_dir))
    tables = {"corrections": read_table(spark, data_dir, "feed_corrections")}
    return replay_stream(
        job, tables, itemgetter("corrections"), dealt_by="correction_id"
    )


def _replay_on_feed(
    job: type[StreamJob], spark: SparkSession, data_dir: str
) -> DataFrame:
    tables = {"feed": inputs.feed(spark, data_dir)}
    return replay_stream(
        job(spark, scratch_path(spark, "stream")), tables, itemgetter("feed")
    )


def _replay_on_tables(
    job: type[StreamJob], spark: SparkSession, data_dir: str, *table_names: str
) -> DataFrame:
    tables = inputs.typed_tables(spark, data_dir, *table_names)
    return replay_stream(
        job(spark, scratch_path(spark, "stream")), tables, typed.combine
    )
