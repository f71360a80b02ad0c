"""Reports per order and per customer. Inputs are accepted events unless stated otherwise."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tallybook.errors import InvalidRequest
from tallybook.event_format import CAPTURE, EVENT_SORT_COLUMNS, ORDER, REFUND, SHIPMENT
from tallybook.functions import exprs, money
from tallybook.operators import stock
from tallybook.operators.cash import cash_collections
from tallybook.operators.identity import filter_by_type
from tallybook.operators.relationships import (
    EVENT_SORT_KEY,
    get_latest_per_entity,
    fulfilment,
)
from tallybook.operators.skew import (
    lookup_join,
    ranked_lookup_join,
    with_running_sums,
    with_global_row_number,
)
from tallybook.operators.unions import union_all

MAX_PAGE_SIZE = 100
# Pages that end within this many rows use a top-k scan; deeper pages need a full ranking.
MAX_TOP_K = 10_000

SUMMARY_COLUMNS = ("order_id", "customer_id", "occurred_at", *money.METRICS)


def summaries(events: DataFrame) -> DataFrame:
    """Return each order's latest booked amount and its capture and refund totals."""
    return _aggregate_by_order(
        filter_by_type(events, ORDER, CAPTURE, REFUND)
    ).selectExpr(*SUMMARY_COLUMNS)


def search(order_summaries: DataFrame, text: str) -> DataFrame:
    """Filter summaries by a literal, case-insensitive substring of 'order_id customer_id'."""
    search_column = expr("lower(concat(order_id, ' ', customer_id))")
    return order_summaries.filter(search_column.contains(text.lower()))


def page(order_summaries: DataFrame, offset: int, limit: int) -> DataFrame:
    """Return a page of summaries by order ID, each with its `position` and the `total` count."""
    if offset < 0 or not 1 <= limit <= MAX_PAGE_SIZE:
        raise InvalidRequest(
            f"offset must not be negative, and limit must be 1 to {MAX_PAGE_SIZE}"
        )
    if offset + limit <= MAX_TOP_K:
        top_k = order_summaries.orderBy("order_id").limit(offset + limit)
        ranked = top_k.selectExpr(
            "*", "bigint(row_number() OVER (ORDER BY order_id)) AS position"
        )
    else:
        ranked = with_global_row_number(order_summaries, ["order_id"])
    return ranked.filter(
        f"position BETWEEN {offset + 1} AND {offset + limit}"
    ).withColumn("total", order_summaries.selectExpr("count(*)").scalar())


def with_related_order(events: DataFrame) -> DataFrame:
    """Populate `order_id` for orders and for events that reference one only in an extra field."""
    order_id_expr = (
        f"if(event_type = '{ORDER}', entity_id, nvl(order_id, further_order_id))"
    )
    return events.withColumn("order_id", expr(order_id_expr))


def build_timelines(order_summaries: DataFrame, related_events: DataFrame) -> DataFrame:
    """Return each order's `related_events` with its customer and a `seq` number in event order.

    Events with no matching order are dropped. An order may have any number of events.
    The keys of both tables are scanned several times, so pass materialised tables.
    """
    customers = order_summaries.select("order_id", "customer_id")
    keyed_events = related_events.filter("order_id IS NOT NULL").drop("customer_id")
    return ranked_lookup_join(
        keyed_events, customers, ["order_id"], EVENT_SORT_COLUMNS, "seq"
    )


def nest_order_details(
    order_summaries: DataFrame, related_events: DataFrame, lines: DataFrame
) -> DataFrame:
    """Add `related_events` and order lines to each summary as arrays, both in event order.

    Each order is collected into one row, so filter to the required orders first if some are very
    large.
    """
    event_detail = "struct(source, event_id, event_type, input_line) AS detail"
    line_detail = (
        "struct(sku, product, product_event_id, quantity, unit_price_cents) AS detail"
    )
    combined = union_all(
        order_summaries.selectExpr(
            "order_id", "struct(* EXCEPT (order_id)) AS summary"
        ),
        related_events.selectExpr(
            "order_id",
            f"struct(occurred_at, source, event_id, {event_detail}) AS event",
        ),
        lines.selectExpr(
            "order_id",
            f"struct(occurred_at, input_source, input_event_id, line_pos, {line_detail}) AS order_line",
        ),
    )
    return (
        lookup_join(
            combined, order_summaries.select("order_id"), ["order_id"], "left_semi"
        )
        .groupBy("order_id")
        .agg(
            *exprs(
                "first(summary, true) AS summary",
                "sort_array(collect_list(event)).detail AS events",
                "sort_array(collect_list(order_line)).detail AS lines",
            )
        )
        .selectExpr("order_id", "summary.*", "events", "lines")
    )


def unsettled(events: DataFrame) -> DataFrame:
    """Return orders whose captured and booked amounts differ, aged as of the latest order date."""
    latest_date = (
        filter_by_type(events, ORDER).selectExpr("to_date(max(occurred_at))").scalar()
    )
    state = """CASE WHEN captured_cents = 0 THEN 'unpaid'
        WHEN captured_cents > booked_cents THEN 'overpaid' ELSE 'underpaid' END"""
    return (
        _aggregate_by_order(filter_by_type(events, ORDER, CAPTURE, SHIPMENT))
        .filter("booked_cents <> captured_cents")
        .withColumn("latest_date", latest_date)
        .selectExpr(
            "order_id",
            "customer_id",
            "booked_cents",
            "captured_cents",
            "booked_cents - captured_cents AS open_cents",
            f"{state} AS state",
            "datediff(latest_date, occurred_at) AS age_days",
            "shipped",
        )
    )


def backlog(events: DataFrame) -> DataFrame:
    """Return each SKU's ordered but unshipped units and the shortfall against stock on hand."""
    open_by_sku = (
        fulfilment(events)
        .filter("ordered > shipped")
        .groupBy("sku")
        .agg(
            *exprs(
                "count(*) AS open_orders",
                "sum(ordered - shipped) AS open_units",
                "min(occurred_at) AS oldest_order_at",
            )
        )
    )
    return open_by_sku.join(
        stock.on_hand(stock.movements(events)), "sku", "left"
    ).selectExpr(
        *open_by_sku.columns,
        "nvl(on_hand, 0) AS on_hand",
        "greatest(open_units - greatest(on_hand, 0), 0) AS shortfall",
    )


def customer_statements(events: DataFrame) -> DataFrame:
    """Sum booked, captured and refunded amounts by customer and timestamp, with running totals."""
    orders = get_latest_per_entity(
        events,
        ORDER,
        "order_id",
        ["customer_id", "occurred_at", f"{money.ORDER_VALUE} AS order_value"],
    )
    cash = cash_collections(events).selectExpr(
        "order_id", "occurred_at", "captured_cents", "refunded_cents"
    )
    entries = union_all(
        orders.selectExpr(
            "customer_id", "occurred_at", "bigint(order_value) AS booked_cents"
        ),
        lookup_join(
            cash, orders.selectExpr("order_id", "customer_id"), ["order_id"], "inner"
        ),
    )
    return with_running_sums(
        entries.groupBy("customer_id", "occurred_at").agg(
            *exprs(*money.sums(*money.POSTED))
        ),
        ["customer_id"],
        ["occurred_at"],
        open_cents="booked_cents - captured_cents",
        net_to_date_cents="captured_cents - refunded_cents",
    )


def _aggregate_by_order(events: DataFrame) -> DataFrame:
    """Combine orders and the events that reference them in one aggregation to avoid a join."""
    is_order = f"event_type = '{ORDER}'"
    order_struct = (
        f"struct(customer_id, occurred_at, {money.ORDER_VALUE} AS order_value)"
    )
    return (
        events.selectExpr(
            f"if({is_order}, entity_id, order_id) AS order_id",
            f"if({is_order}, {order_struct}, NULL) AS claim",
            f"if({is_order}, {EVENT_SORT_KEY}, NULL) AS rank",
            f"event_type = '{SHIPMENT}' AS shipped",
            money.CAPTURED,
            money.REFUNDED,
        )
        .groupBy("order_id")
        .agg(
            *exprs(
                "max_by(claim, rank) AS claim",
                "bool_or(shipped) AS shipped",
                *money.sums("captured_cents", "refunded_cents"),
            )
        )
        .filter("claim IS NOT NULL")
        .selectExpr(
            "*", "claim.*", "bigint(claim.order_value) AS booked_cents", money.NET
        )
    )
