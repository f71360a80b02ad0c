"""Queries that apply cross-event validation rules to the typed tables."""

from pyspark.sql import DataFrame, SparkSession

from tallybook.event_format import CAPTURE
from tallybook.operators import exceptions, graphs, products, relationships, stock
from tallybook.plans.inputs import (
    CAPTURES,
    ORDERS,
    PRODUCTS,
    REFUNDS,
    SHIPMENTS,
    STOCK,
    typed_events,
)
from tallybook.sources.scratch import staged


def entity_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find events that share an entity key and flag the one used for lookups."""
    events = typed_events(spark, data_dir, ORDERS, CAPTURES, REFUNDS, SHIPMENTS, STOCK)
    return relationships.entity_conflicts(events)


def current_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest capture for each payment, which its refunds are validated against."""
    columns = ["line", "source", "event_id", "occurred_at", "order_id", "amount_cents"]
    events = typed_events(spark, data_dir, CAPTURES)
    return relationships.get_latest_per_entity(events, CAPTURE, "payment_id", columns)


def product_version_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product versions with the same SKU and effective timestamp."""
    return relationships.version_conflicts(typed_events(spark, data_dir, PRODUCTS))


def missing_prerequisites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find captures and shipments with no matching order, and refunds with no matching payment."""
    events = typed_events(spark, data_dir, ORDERS, CAPTURES, REFUNDS, SHIPMENTS)
    return relationships.missing_prerequisites(events).selectExpr(
        "event_type", "line", "source", "event_id", "code", "missing_id", "amount_cents"
    )


def prerequisite_wait_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often events arrived before their order or payment, and how long they waited."""
    events = typed_events(spark, data_dir, ORDERS, CAPTURES, REFUNDS, SHIPMENTS)
    return relationships.prerequisite_waits(events)


def missing_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find SKUs ordered before their first version, or with stock movements but no version."""
    events = typed_events(spark, data_dir, ORDERS, PRODUCTS, SHIPMENTS, STOCK)
    return products.find_missing_products(events)


def refund_order_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find refunds whose order ID differs from that of the refunded payment."""
    return relationships.refund_order_mismatches(
        typed_events(spark, data_dir, CAPTURES, REFUNDS)
    )


def over_refund(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments whose refunds add up to more than was captured."""
    return relationships.over_refunds(typed_events(spark, data_dir, CAPTURES, REFUNDS))


def over_shipment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders where a SKU's shipped quantity exceeds its ordered quantity."""
    return relationships.over_shipments(
        typed_events(spark, data_dir, ORDERS, SHIPMENTS)
    )


def negative_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find SKUs with a current or historical negative stock balance."""
    return stock.negative_stock(
        stock.movements(typed_events(spark, data_dir, SHIPMENTS, STOCK))
    )


def negative_stock_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each SKU's periods of negative stock, to help locate late or missing receipts."""
    return stock.negative_balance_periods(
        stock.movements(typed_events(spark, data_dir, SHIPMENTS, STOCK))
    )


def linked_order_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group orders that are connected by shared payments or mismatched refunds."""
    return graphs.group_linked_orders(typed_events(spark, data_dir, CAPTURES, REFUNDS))


def quarantine_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events to quarantine, cascading from invalid events until all rules pass."""
    events = typed_events(
        spark, data_dir, ORDERS, CAPTURES, REFUNDS, SHIPMENTS, PRODUCTS
    )
    with staged(events, "events") as staged_events:
        return exceptions.cascade_exclusions(staged_events)
