"""Queries that report on orders, cash, products and stock from the typed tables."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallybook.operators import cash, orders, products, stock, typed
from tallybook.plans.inputs import (
    CAPTURES,
    ORDERS,
    PRODUCTS,
    REFUNDS,
    SHIPMENTS,
    STOCK,
    typed_events,
    typed_tables,
)
from tallybook.sources.scratch import stage

# The first day of each month from February 2024 through February 2025.
MONTH_CLOSES = tuple(
    date(2024 + month // 12, month % 12 + 1, 1) for month in range(1, 14)
)


def order_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return booked, captured, refunded and net amounts per order."""
    return orders.summaries(typed_events(spark, data_dir, ORDERS, CAPTURES, REFUNDS))


def search_orders(
    spark: SparkSession, data_dir: str, text: str = "7 aCCt-"
) -> DataFrame:
    """Filter order summaries by a case-insensitive substring match on order ID and customer ID."""
    return orders.search(order_summaries(spark, data_dir), text)


def page_orders(
    spark: SparkSession, data_dir: str, offset: int = 100, limit: int = 25
) -> DataFrame:
    """Return one page of order summaries sorted by order ID, with the total order count."""
    return orders.page(order_summaries(spark, data_dir), offset, limit)


def unsettled_order_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unpaid, underpaid and overpaid orders with their age and shipment status."""
    return orders.unsettled(typed_events(spark, data_dir, ORDERS, CAPTURES, SHIPMENTS))


def unshipped_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare ordered but unshipped units per SKU with the stock on hand."""
    return orders.backlog(typed_events(spark, data_dir, ORDERS, SHIPMENTS, STOCK))


def customer_running_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's statement, with running totals at each event timestamp."""
    return orders.customer_statements(
        typed_events(spark, data_dir, ORDERS, CAPTURES, REFUNDS)
    )


def cumulative_net_collections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return net collections per calendar day with cumulative, month-to-date and 7-day totals."""
    return cash.cumulative_collections(typed_events(spark, data_dir, CAPTURES, REFUNDS))


def late_arrival_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much late-arriving events restated each day's net cash after its close."""
    return cash.late_restatement(typed_events(spark, data_dir, CAPTURES, REFUNDS))


def totals_as_known(
    spark: SparkSession, data_dir: str, cutoffs: Sequence[date] = MONTH_CLOSES
) -> DataFrame:
    """Return point-in-time monthly totals at each cutoff, including events retracted later."""
    deliveries = typed.combine(typed_tables(spark, data_dir, ORDERS, CAPTURES, REFUNDS))
    return cash.point_in_time_totals(deliveries, cutoffs, ["origin"])


def order_lines_asof_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each order line to its product version as of order time, keeping the ordered price."""
    return products.order_lines(
        typed_events(spark, data_dir, ORDERS, PRODUCTS)
    ).selectExpr(
        "input_line",
        "line_pos",
        "input_event_id",
        "order_id",
        "customer_id",
        "occurred_at",
        "sku",
        "product",
        "product_event_id",
        "quantity",
        "unit_price_cents",
        "booked_cents",
    )


def category_bookings_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly bookings per category with list prices, using the catalog at order time."""
    lines = products.order_lines(typed_events(spark, data_dir, ORDERS, PRODUCTS))
    return products.category_bookings(lines)


def product_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the product version history with validity intervals (SCD Type 2)."""
    return stage(
        products.history(typed_events(spark, data_dir, PRODUCTS)), "product_history"
    )


def running_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each SKU's running balance at each stock movement timestamp."""
    movements = stock.movements(typed_events(spark, data_dir, SHIPMENTS, STOCK))
    return stock.balances(movements).drop("movements")


def stock_rollforward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly opening stock, receipts, adjustments, shipments and closing stock per SKU."""
    return stock.rollforward(
        stock.movements(typed_events(spark, data_dir, SHIPMENTS, STOCK))
    )
