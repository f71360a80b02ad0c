"""Incrementally maintained views over streams of decoded deliveries.

Each micro-batch produces signed changes to the accepted events. Only the affected SKUs, orders or
prerequisites are recomputed, using the same operators as the batch jobs. Deduplication state is
stored in a table because a streaming aggregation does not expose a changed row's previous value.
"""

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession

from tallybook.event_format import CAPTURE, EVENT_KEY, ORDER, REFUND
from tallybook.jobs.balances import StockTables
from tallybook.jobs.changes import EventDedupTable, adjusted, sync_accepted_events
from tallybook.operators import orders, relationships
from tallybook.operators.content import decode, filter_valid
from tallybook.operators.identity import filter_by_type
from tallybook.operators.relationships import PREREQUISITE_COLUMNS
from tallybook.operators.skew import lookup_join
from tallybook.operators.unions import union_all
from tallybook.session import run_concurrently
from tallybook.sources.scratch import checkpoint, staged
from tallybook.streaming.job import StreamJob

# Events are deduplicated within each stream, identified by the `origin` column.
_EVENT_KEY_COLUMNS = ("origin", *EVENT_KEY)
_DELIVERY_COLUMNS = (*_EVENT_KEY_COLUMNS, "line", "ingested_at", "business_hash")


def from_raw(raw_df: DataFrame) -> DataFrame:
    """Decode a (line, raw) stream for a view, dropping invalid rows (handled by `feed.Ingest`)."""
    return filter_valid(decode(raw_df)).selectExpr("*", "'feed' AS origin")


class EventView(StreamJob):
    """Base view over hashed deliveries with an `origin`, from `from_raw` or `typed.combine`."""

    # Event content columns required by the view. No other content is stored.
    columns: tuple[str, ...]

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        self.identities = EventDedupTable(spark, f"{location}/identities", ["origin"])

    def apply(self, batch_df: DataFrame, version: int) -> None:
        with staged(
            batch_df.selectExpr(*_DELIVERY_COLUMNS, *self.columns), "deliveries"
        ) as deliveries:
            self.identities.absorb(version, deliveries)
        self.restate(self.identities.changes(version), version)

    @abstractmethod
    def restate(self, changes: DataFrame, version: int) -> None:
        """Apply insertions (`sign` = 1) and retractions (`sign` = -1) of accepted events."""


class StockBalances(EventView):
    """Tracks each SKU's stock, minimum balance and first negative time from shipment and stock events."""

    columns = ("event_type", "occurred_at", "sku", "quantity", "lines")

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        self.stock = StockTables(spark, location)

    def restate(self, changes: DataFrame, version: int) -> None:
        self.stock.restate(changes, version)

    def result(self) -> DataFrame:
        return self.stock.balances.read()


class OrderSummaries(EventView):
    """Tracks booked, captured, refunded and net amounts per order from orders, captures and refunds.

    Payments are stored as running totals, so an order's earlier payments are never re-read.
    """

    columns = (
        "event_type",
        "entity_id",
        "occurred_at",
        "order_id",
        "customer_id",
        "lines",
        "amount_cents",
    )

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        self.claims = self.keyed("claims", ["order_id"], _EVENT_KEY_COLUMNS)
        self.payments = self.keyed("payments", ["order_id"], ["event_type"])
        self.summaries = self.keyed("summaries", ["order_id"])

    def restate(self, changes: DataFrame, version: int) -> None:
        keyed_changes = changes.selectExpr(
            "* EXCEPT (order_id)",
            f"if(event_type = '{ORDER}', entity_id, order_id) AS order_id",
        )
        value_columns = [name for name in self.columns if name != "order_id"]
        payment_totals = adjusted(
            self.payments,
            version,
            filter_by_type(keyed_changes, CAPTURE, REFUND),
            ["amount_cents"],
        )
        run_concurrently(
            self.spark,
            lambda: sync_accepted_events(
                self.claims,
                version,
                filter_by_type(keyed_changes, ORDER),
                value_columns,
            ),
            lambda: self.payments.commit(
                version, payment_totals, delete_when="amount_cents = 0"
            ),
        )
        affected_order_ids = keyed_changes.select("order_id").distinct()
        entries = union_all(
            self.claims.read(affected_order_ids), self.payments.read(affected_order_ids)
        )
        self.summaries.commit(version, orders.summaries(entries), affected_order_ids)

    def result(self) -> DataFrame:
        return self.summaries.read()


class PendingPrerequisites(EventView):
    """Tracks captures, shipments and refunds whose order or payment is not currently accepted.

    Existing dependents are only re-read when the order or payment they reference changes.
    """

    columns = ("event_type", "entity_id", "order_id", "payment_id")

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        self.providers = self.keyed(
            "providers", PREREQUISITE_COLUMNS, _EVENT_KEY_COLUMNS
        )
        self.dependents = self.keyed(
            "dependents", PREREQUISITE_COLUMNS, _EVENT_KEY_COLUMNS
        )
        self.pending = self.keyed("pending", PREREQUISITE_COLUMNS, _EVENT_KEY_COLUMNS)

    def restate(self, changes: DataFrame, version: int) -> None:
        providers = relationships.providers(changes)
        dependents = relationships.dependents(changes)
        run_concurrently(
            self.spark,
            lambda: sync_accepted_events(self.providers, version, providers, []),
            lambda: sync_accepted_events(
                self.dependents, version, dependents, ["event_type", "line"]
            ),
        )
        changed_keys = providers.select(*PREREQUISITE_COLUMNS).distinct()
        new_dependents = lookup_join(
            self.dependents.written_in(version),
            changed_keys,
            PREREQUISITE_COLUMNS,
            "left_anti",
        )
        candidates = checkpoint(
            union_all(self.dependents.read(changed_keys), new_dependents)
        )
        matched_keys = (
            self.providers.read(candidates.select(*PREREQUISITE_COLUMNS))
            .select(*PREREQUISITE_COLUMNS)
            .distinct()
        )
        unmatched_df = lookup_join(
            candidates, matched_keys, PREREQUISITE_COLUMNS, "left_anti"
        )
        self.pending.commit(
            version, unmatched_df, union_all(candidates, dependents.filter("sign < 0"))
        )

    def result(self) -> DataFrame:
        return self.pending.read().select(
            "event_type", "line", *EVENT_KEY, *PREREQUISITE_COLUMNS
        )
