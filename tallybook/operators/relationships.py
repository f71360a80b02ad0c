"""Integrity checks on accepted events: conflicts, missing prerequisites and excess amounts.

Related events only need to exist; they may occur and arrive in any order. Every lookup table is
reduced to one row per join key, so a hot order or payment never causes join fan-out.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallybook.event_format import (
    CAPTURE,
    EVENT_SORT_COLUMNS,
    ORDER,
    PRODUCT,
    REFUND,
    SHIPMENT,
)
from tallybook.functions import exprs
from tallybook.functions.times import seconds_between
from tallybook.operators.identity import filter_by_type
from tallybook.operators.products import effective_versions
from tallybook.operators.skew import lookup_join, with_running_sums
from tallybook.sources.scratch import checkpoint

EVENT_SORT_KEY = f"struct({', '.join(EVENT_SORT_COLUMNS)})"
PREREQUISITE_COLUMNS = ("code", "missing_id")
# Product versions are keyed by SKU and timestamp. All other events are keyed by entity id.
ENTITY_KEY = f"if(event_type = '{PRODUCT}', concat(sku, '@', unix_micros(occurred_at)), entity_id)"


def get_latest_per_entity(
    events: DataFrame, event_type: str, key_alias: str, columns: Sequence[str]
) -> DataFrame:
    """Return `columns` from each entity's latest `event_type` event, keyed by `key_alias`."""
    return (
        filter_by_type(events, event_type)
        .groupBy(*exprs(f"entity_id AS {key_alias}"))
        .agg(*exprs(f"max_by(struct({', '.join(columns)}), {EVENT_SORT_KEY}) AS claim"))
        .selectExpr(key_alias, "claim.*")
    )


def contested(events: DataFrame) -> DataFrame:
    """Find events that share a type and entity key, adding a `claims` count and `is_current`."""
    keyed = events.selectExpr("*", f"{ENTITY_KEY} AS claim")
    join_keys = ["event_type", "claim"]
    duplicate_keys = (
        keyed.groupBy(*join_keys)
        .agg(*exprs("count(*) AS claims", f"max({EVENT_SORT_KEY}) AS last_claim"))
        .filter("claims > 1")
    )
    return lookup_join(keyed, duplicate_keys, join_keys, "inner").selectExpr(
        *events.columns, "claims", f"{EVENT_SORT_KEY} = last_claim AS is_current"
    )


def entity_conflicts(events: DataFrame) -> DataFrame:
    """Find events that share a type and entity id, excluding product versions."""
    return contested(events.filter(f"event_type <> '{PRODUCT}'")).selectExpr(
        "event_type",
        "line",
        "entity_id",
        "source",
        "event_id",
        "occurred_at",
        "claims",
        "is_current",
    )


def version_conflicts(events: DataFrame) -> DataFrame:
    """Find product versions that share a SKU and timestamp, flagging the effective one."""
    conflicts = checkpoint(contested(filter_by_type(events, PRODUCT)))
    effective = effective_versions(conflicts).selectExpr(
        "source", "event_id", "true AS won"
    )
    return conflicts.join(effective, ["source", "event_id"], "left").selectExpr(
        "line",
        "sku",
        "occurred_at",
        "source",
        "event_id",
        "name",
        "claims AS versions",
        "won IS NOT NULL AS is_effective",
    )


def dependents(events: DataFrame) -> DataFrame:
    """Return events with a prerequisite, and the `code` and `missing_id` to report its absence."""
    return filter_by_type(events, CAPTURE, SHIPMENT, REFUND).selectExpr(
        "*",
        f"if(event_type = '{REFUND}', 'missing_payment', 'missing_order') AS code",
        f"if(event_type = '{REFUND}', payment_id, order_id) AS missing_id",
    )


def providers(events: DataFrame) -> DataFrame:
    """Return orders and captures, with `code` and `missing_id` as join keys to `dependents`."""
    return filter_by_type(events, ORDER, CAPTURE).selectExpr(
        "*",
        f"if(event_type = '{CAPTURE}', 'missing_payment', 'missing_order') AS code",
        "entity_id AS missing_id",
    )


def missing_prerequisites(events: DataFrame) -> DataFrame:
    """Find captures and shipments with no matching order, and refunds with no matching payment."""
    prerequisite_keys = providers(events).selectExpr(*PREREQUISITE_COLUMNS).distinct()
    return lookup_join(
        dependents(events), prerequisite_keys, PREREQUISITE_COLUMNS, "left_anti"
    )


def prerequisite_waits(events: DataFrame) -> DataFrame:
    """Count events per type that arrived before their prerequisite, and summarize the wait times.

    Percentiles are exact. They are computed from a cumulative histogram of wait times, which avoids
    moving all values for an event type to a single partition.
    """
    arrivals = (
        providers(events)
        .groupBy(*PREREQUISITE_COLUMNS)
        .agg(*exprs("min(ingested_at) AS ready_at"))
    )
    wait_expr = f"if(ready_at > ingested_at, {seconds_between('ingested_at', 'ready_at')}, NULL) AS wait"
    histogram = checkpoint(
        lookup_join(dependents(events), arrivals, PREREQUISITE_COLUMNS, "left")
        .groupBy(*exprs("event_type", wait_expr))
        .agg(*exprs("count(*) AS size", "count_if(ready_at IS NULL) AS unresolved"))
    )
    counts = histogram.groupBy("event_type").agg(
        *exprs(
            "sum(size) AS events",
            "sum(unresolved) AS unresolved",
            "sum(if(wait IS NULL, 0, size)) AS waited",
            "max(wait) AS max_seconds",
        )
    )
    ranked = with_running_sums(
        histogram.drop("unresolved"),
        ["event_type"],
        ["wait"],
        rank="if(wait IS NULL, 0, size)",
    )
    percentile_exprs = (
        f"min(wait) FILTER (WHERE 100 * rank >= {p} * waited) AS p{p}_seconds"
        for p in (50, 95)
    )
    return (
        lookup_join(ranked, counts, ["event_type"], "inner")
        .groupBy("event_type", "events", "unresolved", "waited")
        .agg(*exprs(*percentile_exprs, "max(max_seconds) AS max_seconds"))
    )


def refund_order_mismatches(events: DataFrame) -> DataFrame:
    """Find refunds whose order id differs from the one on their payment's latest capture."""
    refunds = filter_by_type(events, REFUND).selectExpr(
        "line", "event_id", "payment_id", "amount_cents", "order_id AS refund_order_id"
    )
    captures = get_latest_per_entity(
        events,
        CAPTURE,
        "payment_id",
        ["order_id AS capture_order_id", "line AS capture_line"],
    )
    return (
        lookup_join(refunds, captures, ["payment_id"], "inner")
        .filter("refund_order_id <> capture_order_id")
        .selectExpr(*refunds.columns, "capture_order_id", "capture_line")
    )


def over_refunds(events: DataFrame) -> DataFrame:
    """Payments whose refunds exceed their current capture, on which the finding is raised.

    Captures and refunds meet in one aggregate per payment, so no join is needed.
    """
    is_refund = f"event_type = '{REFUND}'"
    capture_expr = "struct(line, event_id, amount_cents AS captured_cents)"
    return (
        filter_by_type(events, CAPTURE, REFUND)
        .groupBy(*exprs(f"if({is_refund}, payment_id, entity_id) AS payment_id"))
        .agg(
            *exprs(
                f"max_by({capture_expr}, {EVENT_SORT_KEY}) FILTER (WHERE NOT {is_refund}) AS capture",
                f"sum(amount_cents) FILTER (WHERE {is_refund}) AS refunded_cents",
                f"count_if({is_refund}) AS refunds",
            )
        )
        .filter("refunded_cents > capture.captured_cents")
        .selectExpr(
            "payment_id",
            "capture.*",
            "refunded_cents",
            "refunds",
            "refunded_cents - capture.captured_cents AS excess_cents",
        )
    )


def fulfilment(events: DataFrame) -> DataFrame:
    """Return `ordered` and `shipped` quantities per line of each order's latest version."""
    lines = get_latest_per_entity(
        events, ORDER, "order_id", ["occurred_at", "lines"]
    ).selectExpr("order_id", "occurred_at", "inline(lines)")
    return lines.join(
        _shipped_quantities(events), ["order_id", "sku"], "left"
    ).selectExpr(
        "order_id",
        "sku",
        "occurred_at",
        "quantity AS ordered",
        "nvl(shipped, 0) AS shipped",
    )


def over_shipments(events: DataFrame) -> DataFrame:
    """Find SKUs shipped above the ordered quantity, reported against the order's latest version."""
    orders = get_latest_per_entity(
        events, ORDER, "order_id", ["line", "event_id", "lines"]
    )
    ordered_expr = "nvl(get(lines.quantity, int(array_position(lines.sku, sku)) - 1), 0) AS ordered"
    return (
        lookup_join(_shipped_quantities(events), orders, ["order_id"], "inner")
        .selectExpr("order_id", "sku", "line", "event_id", "shipped", ordered_expr)
        .filter("shipped > ordered")
    )


def _shipped_quantities(events: DataFrame) -> DataFrame:
    lines = filter_by_type(events, SHIPMENT).selectExpr("order_id", "inline(lines)")
    return lines.groupBy("order_id", "sku").agg(*exprs("sum(quantity) AS shipped"))
