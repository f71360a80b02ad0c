"""Backfill or restate part of a stored table without a full rebuild."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallybook.errors import InvalidRequest
from tallybook.event_format import EVENT_KEY
from tallybook.functions import exprs
from tallybook.operators import cash, identity, products
from tallybook.operators.skew import lookup_join
from tallybook.operators.unions import union_all
from tallybook.sources.scratch import checkpoint
from tallybook.sources.versioned import KeyedTable


def order_line_table(spark: SparkSession, location: str) -> KeyedTable:
    """Return a keyed table of order lines, clustered by SKU."""
    return KeyedTable(spark, location, ["sku", "input_line", "line_pos"], ["sku"])


def backfill_daily(
    daily_table: KeyedTable, deliveries: DataFrame, start_date: date, end_date: date
) -> None:
    """Recompute business dates `start_date` to `end_date`, inclusive, from valid `deliveries`.

    Rows outside the range are unchanged, and dates in the range with no remaining events are deleted.
    Only event keys with a delivery in the range are resolved, but using all of their deliveries: a
    conflicting variant dated outside the range still invalidates an event inside it.

    Intended for a standalone daily table. An incremental ledger's daily table is never stale.
    """
    if start_date > end_date:
        raise InvalidRequest(f"the range from {start_date} to {end_date} is empty")
    in_range = f"BETWEEN '{start_date}' AND '{end_date}'"
    affected_keys = (
        deliveries.filter(f"to_date(occurred_at) {in_range}")
        .select(*EVENT_KEY)
        .distinct()
    )
    events = identity.get_accepted_events(
        lookup_join(deliveries, affected_keys, EVENT_KEY, "left_semi")
    )
    stale_rows = (
        daily_table.read().filter(f"date {in_range}")
        if daily_table.next_version()
        else None
    )
    daily_table.commit(
        daily_table.next_version(),
        cash.daily(cash.postings(events)),
        replacing=stale_rows,
    )


def restate_order_lines(
    lines_table: KeyedTable, previous_events: DataFrame, current_events: DataFrame
) -> DataFrame:
    """Restate stored order lines given the previous and current sets of accepted product events.

    Only lines for SKUs whose effective versions differ are rejoined, and only changed lines are
    upserted. Returns those lines, with `old_product` and `old_product_event_id` alongside the new
    values.
    """
    versions = checkpoint(products.effective_versions(current_events))
    affected_skus = (
        union_all(products.effective_versions(previous_events), versions)
        .groupBy(*versions.columns)
        .agg(*exprs("count(*) AS sides"))
        .filter("sides = 1")
        .select("sku")
    )
    catalog_columns = ("product", "product_event_id", "category", "catalog_price_cents")
    stored_lines = lines_table.read(affected_skus).withColumnsRenamed(
        {name: f"old_{name}" for name in catalog_columns}
    )
    change_condition = " OR ".join(
        f"{name} IS DISTINCT FROM old_{name}" for name in catalog_columns
    )
    changed_lines = checkpoint(
        products.with_product(stored_lines, versions).filter(change_condition)
    )
    lines_table.commit(
        lines_table.next_version(),
        changed_lines.selectExpr(*products.ORDER_LINE_COLUMNS, *catalog_columns),
    )
    return changed_lines
