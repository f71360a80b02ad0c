"""Product version history and point-in-time enrichment of order lines.

A SKU's effective version at a timestamp is the latest one at or before that timestamp. Ties are
broken by event id descending, then source ascending. Inputs are accepted events.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallybook.event_format import ADJUSTMENT, ORDER, PRODUCT, RECEIPT, SHIPMENT
from tallybook.functions import exprs, is_in
from tallybook.functions.times import format_month
from tallybook.operators.identity import filter_by_type
from tallybook.operators.skew import forward_fill, lookup_join, with_running_sums
from tallybook.operators.unions import union_all

# The columns of an order line that come from the order itself.
ORDER_LINE_COLUMNS = (
    "input_line",
    "line_pos",
    "input_source",
    "input_event_id",
    "order_id",
    "customer_id",
    "occurred_at",
    "sku",
    "quantity",
    "unit_price_cents",
    "booked_cents",
)

_USAGE_AGGREGATES = (
    "count(*) AS uses",
    "min(occurred_at) AS first_used_at",
    "max(occurred_at) AS last_used_at",
)


def effective_versions(events: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Deduplicate product versions to one row per SKU and timestamp."""
    versions = filter_by_type(events, PRODUCT).selectExpr(
        *by,
        "sku",
        "occurred_at",
        "source",
        "event_id",
        "name",
        "category",
        "unit_price_cents",
    )
    return _first_row_per_group(
        versions, [*by, "sku", "occurred_at"], "event_id DESC, source"
    )


def latest_names(events: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return each SKU's latest name as `product`, breaking ties by lowest source, then event id."""
    latest = _first_row_per_group(
        filter_by_type(events, PRODUCT),
        [*by, "sku"],
        "occurred_at DESC, source, event_id",
    )
    return latest.selectExpr(*by, "sku", "name AS product")


def history(events: DataFrame) -> DataFrame:
    """Build the SCD Type 2 product history, with version numbers and validity ranges per SKU."""
    numbered = with_running_sums(
        effective_versions(events), ["sku"], ["occurred_at"], version_no="1L"
    )
    next_versions = numbered.selectExpr(
        "sku", "version_no - 1 AS version_no", "occurred_at AS valid_to"
    )
    return numbered.join(next_versions, ["sku", "version_no"], "left").selectExpr(
        "sku",
        "occurred_at AS valid_from",
        "valid_to",
        "version_no",
        "event_id",
        "name",
        "category",
        "unit_price_cents",
    )


def order_lines(events: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Explode orders into lines, each enriched with the product version effective at order time."""
    lines = (
        filter_by_type(events, ORDER)
        .selectExpr("*", "posexplode(lines) AS (index, element)")
        .selectExpr(
            *by,
            "line AS input_line",
            "index + 1 AS line_pos",
            "source AS input_source",
            "event_id AS input_event_id",
            "entity_id AS order_id",
            "customer_id",
            "occurred_at",
            "element.*",
            "element.quantity * element.unit_price_cents AS booked_cents",
        )
    )
    return with_product(lines, effective_versions(events, by), by)


def with_product(
    lines: DataFrame, versions: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Add `product`, `product_event_id`, `category` and `catalog_price_cents` with an as-of join.

    Lines and versions are unioned into one timeline per SKU, versions first at equal timestamps,
    and the versions are forward-filled. This stays linear even for a hot SKU, where a range join
    would compare every line with every version. Unmatched lines use the SKU as the product name.
    """
    timeline = union_all(
        lines.selectExpr("*", "true AS is_line"),
        versions.selectExpr(
            *by,
            "sku",
            "occurred_at",
            "false AS is_line",
            "struct(event_id, name, category, unit_price_cents) AS version",
        ),
    )
    # input_line is included only so that orders sharing a timestamp can be split across slices.
    sort_columns = ["occurred_at", "is_line", "input_line"]
    filled = forward_fill(timeline, [*by, "sku"], sort_columns, "version")
    return filled.filter("is_line").selectExpr(
        *lines.columns,
        "nvl(version.name, sku) AS product",
        "version.event_id AS product_event_id",
        "version.category AS category",
        "version.unit_price_cents AS catalog_price_cents",
    )


def category_bookings(lines: DataFrame) -> DataFrame:
    """Aggregate `order_lines` by month and category, at both booked and catalog prices."""
    month_expr = f"{format_month('occurred_at')} AS month"
    return lines.groupBy(*exprs(month_expr, "nvl(category, '') AS category")).agg(
        *exprs(
            "count(DISTINCT order_id) AS orders",
            "count(*) AS order_lines",
            "sum(quantity) AS units",
            "sum(booked_cents) AS booked_cents",
            "sum(quantity * catalog_price_cents) AS catalog_cents",
            "count_if(unit_price_cents <> catalog_price_cents) AS repriced_lines",
        )
    )


def sku_mentions(events: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return (event_type, occurred_at, sku) for each top-level or line-item SKU reference."""
    return filter_by_type(
        events, ORDER, SHIPMENT, RECEIPT, ADJUSTMENT, PRODUCT
    ).selectExpr(
        *by, "event_type", "occurred_at", "explode(nvl(lines.sku, array(sku))) AS sku"
    )


def find_undefined_skus(events: DataFrame) -> DataFrame:
    """Find SKUs with stock movements but no product version.

    Ordered SKUs are excluded because `unversioned_lines` covers them.
    """
    is_movement = is_in("event_type", (SHIPMENT, RECEIPT, ADJUSTMENT))
    only_moved_expr = f"bool_and({is_movement}) AS only_moved"
    usage = (
        sku_mentions(events)
        .groupBy("sku")
        .agg(*exprs(*_USAGE_AGGREGATES, only_moved_expr))
    )
    return usage.filter("only_moved").drop("only_moved")


def unversioned_lines(events: DataFrame) -> DataFrame:
    """Find order lines that predate their SKU's first version, or whose SKU has no version.

    Only the first version matters, so no as-of join is needed.
    """
    first_versions = (
        filter_by_type(events, PRODUCT)
        .groupBy("sku")
        .agg(*exprs("min(occurred_at) AS first_version_at"))
    )
    lines = filter_by_type(events, ORDER).selectExpr(
        "event_type", "line", "event_id", "occurred_at", "explode(lines.sku) AS sku"
    )
    joined = lookup_join(lines, first_versions, ["sku"], "left")
    return joined.filter("first_version_at IS NULL OR occurred_at < first_version_at")


def find_missing_products(events: DataFrame) -> DataFrame:
    """Summarize missing product definitions per SKU, from order lines or else stock movements."""
    order_usage = (
        unversioned_lines(events)
        .groupBy("sku", "first_version_at")
        .agg(*exprs(*_USAGE_AGGREGATES))
    )
    return union_all(
        order_usage.selectExpr("*", "'order' AS kind"),
        find_undefined_skus(events).selectExpr("*", "'stock' AS kind"),
    ).selectExpr(
        "sku", "kind", "uses", "first_used_at", "last_used_at", "first_version_at"
    )


def _first_row_per_group(
    rows: DataFrame, keys: Sequence[str], order_by: str
) -> DataFrame:
    """Return the first row of each group. Spark also applies the rank limit before the shuffle."""
    rank_expr = f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order_by}) AS rank"
    return rows.selectExpr("*", rank_expr).filter("rank = 1").drop("rank")
