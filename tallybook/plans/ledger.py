"""Queries that build the ledger tables and the report from the raw feed."""

from pyspark.sql import DataFrame, SparkSession

from tallybook.event_format import ADJUSTMENT, PRODUCT, RECEIPT, REFUND, SHIPMENT
from tallybook.functions import money
from tallybook.jobs.rebuild import build_findings, rebuild, store_events, write_orders
from tallybook.jobs.report import Report
from tallybook.operators import (
    cash,
    content,
    exceptions,
    identity,
    products,
    reconciliation,
    stock,
)
from tallybook.plans import inputs
from tallybook.session import run_concurrently
from tallybook.sources.parquet import create_local_dataframe
from tallybook.sources.scratch import checkpoint, scratch_path, stage, staged
from tallybook.sources.tables import read_table
from tallybook.store import Store, run_batches
from tallybook.store.archive import Archive

_TRACE_SCHEMA = (
    "order_id string, seq int, event_type string, source string, event_id string,"
    " occurred_at timestamp, input_line bigint, raw string"
)


def rebuild_batch_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full rebuild from the feed and return the summary of the written report."""
    summary = _build_candidate_report(spark, data_dir).summary()
    return summary.selectExpr(
        "input_count",
        "accepted_count",
        "duplicate_count",
        "exception_count",
        *money.METRICS,
        "event_time_min",
        "event_time_max",
        "arrival_time_max",
        "can_publish",
        "fingerprint",
    )


def exception_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a candidate report from the feed and return all its findings."""
    return _build_candidate_report(spark, data_dir).table("exceptions").drop("subject")


def publication_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a candidate report and return the five checks that gate publication."""
    return _build_candidate_report(spark, data_dir).checks()


def accepted_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the events table: one row per event key, with its input line number."""
    events = store_events(_new_report(spark), inputs.feed_events(spark, data_dir))
    return events.selectExpr(
        "source",
        "event_id",
        "event_type",
        "entity_id",
        "occurred_at",
        "ingested_at",
        "payload",
        "line AS input_line",
        "business_hash",
    )


def postings_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return one ledger posting per accepted event, with zero for non-monetary events."""
    return stage(cash.postings(inputs.feed_events(spark, data_dir)), "postings")


def stock_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return one signed stock movement per shipment line, receipt and adjustment."""
    movements = stock.movements(inputs.feed_events(spark, data_dir))
    return stage(movements, "movements").drop("event_type")


def daily_cash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return bookings, collections, refunds and net cash per business date."""
    return stage(
        cash.daily(cash.postings(inputs.feed_events(spark, data_dir))), "daily"
    )


def inventory_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the stock on hand and latest product name for each SKU with movements."""
    event_types = (SHIPMENT, RECEIPT, ADJUSTMENT, PRODUCT)
    events = checkpoint(
        identity.filter_by_type(
            inputs.feed_events(spark, data_dir), *event_types
        ).selectExpr(
            "line",
            "source",
            "event_id",
            "event_type",
            "occurred_at",
            "sku",
            "quantity",
            "lines",
            "name",
        )
    )
    on_hand = stock.on_hand(stock.movements(events))
    return stage(stock.inventory(on_hand, products.latest_names(events)), "inventory")


def source_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute control totals for ledger reconciliation directly from accepted payloads."""
    return reconciliation.source_totals(inputs.feed_events(spark, data_dir))


def order_detail_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the order store and read back every order with nested events and line items.

    The store supports lookup by order ID and holds each event's timestamps, payload and hash.
    """
    return _build_order_store(spark, data_dir).order_details()


def lookup_order(
    spark: SparkSession, data_dir: str, order_id: str | None = None
) -> DataFrame:
    """Trace an order's events to archived input lines. Defaults to the first refunded order."""
    archive = Archive(spark, scratch_path(spark, "raw"))
    store, archived_items = run_concurrently(
        spark,
        lambda: _build_order_store(spark, data_dir),
        lambda: archive.load(
            archive.retain(read_table(spark, data_dir, "event_feed")).raw_hash
        ),
    )
    target_order_id = _first_refunded_order(store) if order_id is None else order_id
    empty_trace = create_local_dataframe(spark, [], _TRACE_SCHEMA)
    if target_order_id is None:
        return empty_trace
    return store.trace_order(target_order_id, archived_items).to(empty_trace.schema)


def explore_run_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the feed in a store and return that run's order events, even if the run is blocked."""
    store = Store(spark, scratch_path(spark, "store"))
    items = read_table(spark, data_dir, "event_feed").select("line", "raw")
    (run,) = run_batches(store, {"feed": items})
    events = store.report(run.unless_failed().run_id).order_events()
    return events.select(
        "order_id",
        "seq",
        "customer_id",
        "event_type",
        "source",
        "event_id",
        "entity_id",
        "occurred_at",
        "ingested_at",
        "input_line",
        "payload",
        "business_hash",
    )


def exception_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the feed's findings by code, with the affected amount and the first raw example."""
    items = read_table(spark, data_dir, "event_feed")
    with staged(content.decode(inputs.feed(spark, data_dir)), "deliveries") as decoded:
        return exceptions.triage_findings(
            build_findings(decoded), content.filter_valid(decoded), items
        )


def _new_report(spark: SparkSession) -> Report:
    return Report(spark, scratch_path(spark, "candidate"))


def _build_candidate_report(spark: SparkSession, data_dir: str) -> Report:
    return rebuild(inputs.feed(spark, data_dir), scratch_path(spark, "candidate"))


def _build_order_store(spark: SparkSession, data_dir: str) -> Report:
    report = _new_report(spark)
    write_orders(report, store_events(report, inputs.feed_events(spark, data_dir)))
    return report


def _first_refunded_order(store: Report) -> str | None:
    refunded = (
        identity.filter_by_type(store.table("events"), REFUND)
        .select("order_id")
        .distinct()
    )
    return (
        store.table("orders")
        .join(refunded, "order_id")
        .selectExpr("min(order_id)")
        .first()[0]
    )
