"""Queries that persist an earlier state of a table and then update, correct or audit it."""

from collections.abc import Callable, Iterator, Sequence
from datetime import date
from itertools import pairwise
from operator import attrgetter

from pyspark.sql import DataFrame, SparkSession

from tallybook.jobs import restatement
from tallybook.jobs.incremental import Ledger
from tallybook.jobs.lifecycle import AuditedLedger
from tallybook.jobs.rebuild import build_findings
from tallybook.operators import (
    cash,
    content,
    corrections,
    exceptions,
    identity,
    products,
    reconciliation,
    stock,
    typed,
)
from tallybook.operators.unions import union_all
from tallybook.plans import inputs
from tallybook.plans.inputs import ORDERS, PRODUCTS
from tallybook.session import run_concurrently
from tallybook.sources.scratch import scratch_path, stage, staged
from tallybook.sources.tables import read_table
from tallybook.sources.versioned import KeyedTable
from tallybook.store.archive import Archive

# The landing dates on which the second and third incremental loads start.
LOAD_STARTS = (date(2025, 4, 19), date(2025, 6, 1))


def incremental_rebuild(
    spark: SparkSession, data_dir: str, load_starts: Sequence[date] = LOAD_STARTS
) -> DataFrame:
    """Load the feed incrementally by landing date and snapshot the daily table after each load."""
    return _snapshot_after_each_load(spark, data_dir, load_starts, attrgetter("daily"))


def incremental_inventory(
    spark: SparkSession, data_dir: str, load_starts: Sequence[date] = LOAD_STARTS
) -> DataFrame:
    """Load the feed incrementally by landing date and snapshot the inventory after each load."""
    return _snapshot_after_each_load(
        spark, data_dir, load_starts, attrgetter("inventory")
    ).drop("movements")


def exception_lifecycle(
    spark: SparkSession, data_dir: str, load_starts: Sequence[date] = LOAD_STARTS
) -> DataFrame:
    """Load the feed incrementally by landing date and list findings raised or cleared per load.

    Each row is a finding with its occurrence count before and after a load that changed it.
    """
    ledger = AuditedLedger(spark, scratch_path(spark, "ledger"))
    for load_no, load_df in _iter_loads(spark, data_dir, load_starts):
        ledger.apply_load(load_no, load_df)
    return ledger.history.read().selectExpr(
        "int(load_no) AS load_no", "* EXCEPT (load_no)"
    )


def backfill_date_range(
    spark: SparkSession,
    data_dir: str,
    first: date = date(2025, 4, 10),
    last: date = date(2025, 4, 30),
    cutoff_date: date = date(2025, 4, 19),
) -> DataFrame:
    """Build the daily table from data landed before `cutoff_date`, then backfill a date range."""
    daily = KeyedTable(spark, scratch_path(spark, "daily"), ["date"])
    pruned_deliveries = inputs.feed_deliveries(spark, data_dir).drop(
        *content.TEXT_COLUMNS
    )
    with staged(pruned_deliveries, "deliveries") as deliveries:
        initial_events = identity.get_accepted_events(
            deliveries.filter(f"landed_on < '{cutoff_date}'")
        )
        daily.commit(0, cash.daily(cash.postings(initial_events)))
        restatement.backfill_daily(daily, deliveries, first, last)
    return daily.read().selectExpr(
        "*", f"date BETWEEN '{first}' AND '{last}' AS backfilled"
    )


def reconcile_snapshot_to_source(
    spark: SparkSession, data_dir: str, cutoff_date: date = date(2025, 6, 1)
) -> DataFrame:
    """Reconcile tables built from data landed before `cutoff_date` against the full feed."""
    deliveries = stage(inputs.feed_deliveries(spark, data_dir), "deliveries")
    initial_events = identity.get_accepted_events(
        deliveries.filter(f"landed_on < '{cutoff_date}'")
    )
    with staged(
        initial_events.drop(*content.TEXT_COLUMNS, "business_hash"), "events"
    ) as events:
        on_hand = stock.on_hand(stock.movements(events))
        daily, inventory = run_concurrently(
            spark,
            lambda: stage(cash.daily(cash.postings(events)), "daily"),
            lambda: stage(
                stock.inventory(on_hand, products.latest_names(events)), "inventory"
            ),
        )
    return reconciliation.reconcile(
        identity.get_accepted_events(deliveries), daily, inventory
    )


def merge_feed_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the corrected feed as new input and read it back; quarantine invalid corrections."""
    feed_corrections = read_table(spark, data_dir, "feed_corrections")
    batch = corrections.apply_corrections(
        read_table(spark, data_dir, "event_feed"), feed_corrections
    )
    archive = Archive(spark, scratch_path(spark, "raw"))
    archived, _ = run_concurrently(
        spark,
        lambda: archive.retain(batch),
        lambda: stage(corrections.unusable(feed_corrections), "unusable_corrections"),
    )
    return archive.unverified(archived.raw_hash, batch.schema)


def corrected_batch_exceptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the feed before and after corrections and count the changes per exception code.

    Only correction payloads need extra parsing; all other lines are decoded once for both versions.
    """
    latest_corrections = corrections.get_latest_corrections(
        read_table(spark, data_dir, "feed_corrections")
    )

    def decode_and_stage(raw_df: DataFrame) -> DataFrame:
        return stage(content.decode(raw_df).drop(*content.TEXT_COLUMNS), "deliveries")

    original, upserts = run_concurrently(
        spark,
        lambda: decode_and_stage(inputs.feed(spark, data_dir)),
        lambda: decode_and_stage(
            latest_corrections.filter("operation = 'put'").select("line", "raw")
        ),
    )
    corrected = original.join(latest_corrections, "line", "left_anti").unionByName(
        upserts
    )
    findings_before, findings_after = run_concurrently(
        spark, lambda: build_findings(original), lambda: build_findings(corrected)
    )
    return exceptions.changes(findings_before, findings_after)


def merge_late_product_versions(
    spark: SparkSession, data_dir: str, cutoff_date: date = date(2024, 10, 1)
) -> DataFrame:
    """Build order lines from a stale product feed, merge late versions and return changed lines."""
    tables = inputs.typed_tables(spark, data_dir, ORDERS, PRODUCTS)
    stale_products = tables[PRODUCTS].filter(f"ingested_at < '{cutoff_date}'")
    initial_events = typed.accepted({**tables, PRODUCTS: stale_products})
    order_lines = restatement.order_line_table(
        spark, scratch_path(spark, "order_lines")
    )
    order_lines.commit(0, products.order_lines(initial_events))
    return (
        restatement.restate_order_lines(
            order_lines, initial_events, typed.accepted(tables)
        )
        .filter(
            "product <> old_product OR product_event_id IS DISTINCT FROM old_product_event_id"
        )
        .selectExpr(
            "input_line",
            "line_pos",
            "order_id",
            "sku",
            "booked_cents",
            "old_product",
            "old_product_event_id",
            "product AS new_product",
            "product_event_id AS new_product_event_id",
        )
    )


def _snapshot_after_each_load(
    spark: SparkSession,
    data_dir: str,
    load_starts: Sequence[date],
    get_table: Callable[[Ledger], KeyedTable],
) -> DataFrame:
    ledger = Ledger(spark, scratch_path(spark, "ledger"))
    snapshots = []
    for load_no, load_df in _iter_loads(spark, data_dir, load_starts):
        ledger.apply_load(load_no, load_df)
        snapshots.append(
            get_table(ledger).read().selectExpr(f"{load_no} AS load_no", "*")
        )
    return union_all(*snapshots)


def _iter_loads(
    spark: SparkSession, data_dir: str, load_starts: Sequence[date]
) -> Iterator[tuple[int, DataFrame]]:
    feed = inputs.raw_table(spark, data_dir)
    for load_no, (start, end) in enumerate(
        pairwise([None, *load_starts, None]), start=1
    ):
        load_df = feed.filter(f"landed_on >= '{start}'") if start else feed
        yield load_no, load_df.filter(f"landed_on < '{end}'") if end else load_df
