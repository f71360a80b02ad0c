"""Update ledger tables incrementally, producing the same result as a full rebuild."""

from pyspark.sql import DataFrame, SparkSession

from tallybook.errors import InvalidRequest
from tallybook.event_format import EVENT_KEY, PRODUCT
from tallybook.functions import money
from tallybook.jobs.changes import EventDedupTable, adjusted, sync_accepted_events
from tallybook.operators import cash, identity, products, stock
from tallybook.operators.content import TEXT_COLUMNS, decode, filter_valid
from tallybook.operators.digests import multiset_digest_expr
from tallybook.operators.unions import union_all
from tallybook.session import run_concurrently, configure
from tallybook.sources.files import Folder
from tallybook.sources.scratch import staged
from tallybook.sources.versioned import AppendTable, KeyedTable


class CashLedger:
    """Maintains the events, quarantine and daily cash tables under one location."""

    # Columns hashed into the load digest. Different values here mean a different load.
    item_columns = ("line", "raw")

    def __init__(self, spark: SparkSession, location: str):
        self.spark = configure(spark)
        self.digests = Folder(spark, f"{location}/digests")
        self.quarantine = AppendTable(spark, f"{location}/quarantine")
        self.texts = AppendTable(spark, f"{location}/texts")
        self.identities = EventDedupTable(spark, f"{location}/events")
        self.daily = KeyedTable(spark, f"{location}/daily", ["date"])

    def events(self) -> DataFrame:
        """Return all accepted events, joined with their text columns (which loads never reread)."""
        accepted = self.identities.read().filter("NOT conflict").drop("conflict")
        return accepted.join(self.texts.read(), "line")

    def apply_load(self, load_no: int, items: DataFrame) -> None:
        """Apply raw items as load `load_no`.

        Load numbers must increase, and line numbers must be unique across loads. Each table tracks
        its committed loads, so this is idempotent and a retry resumes after a failure at any point.
        Reusing a load number with different items raises `InvalidRequest`.
        """
        (digest,) = items.selectExpr(multiset_digest_expr(*self.item_columns)).first()
        if not self.digests.exists(str(load_no)):
            self.digests.create_text(str(load_no), digest)
        if self.digests.read_text(str(load_no)) != digest:
            raise InvalidRequest(f"load {load_no} was applied with other items")
        if not self.identities.has(load_no):
            with staged(decode(items), "deliveries") as decoded:
                self._absorb(load_no, decoded)
        for version in self.identities.versions(after=self._last_finished()):
            self._restate(version, self.identities.changes(version))

    def _absorb(self, load_no: int, decoded: DataFrame) -> None:
        """Ingest a load's decoded items, committing the identities last."""
        valid = filter_valid(decoded)
        run_concurrently(
            self.spark,
            lambda: self.quarantine.commit(
                load_no, identity.get_rejected_rows(decoded)
            ),
            lambda: self.texts.commit(load_no, valid.select("line", *TEXT_COLUMNS)),
        )
        self.identities.absorb(load_no, valid.drop(*TEXT_COLUMNS))

    def _last_finished(self) -> int:
        return self.daily.last_version()

    def _restate(self, version: int, changes: DataFrame) -> None:
        daily_changes = cash.daily(cash.postings(changes, ["sign"]), ["sign"])
        totals = adjusted(
            self.daily, version, daily_changes, (*money.METRICS, "events")
        )
        self.daily.commit(version, totals, delete_when="events = 0")


class Ledger(CashLedger):
    """Extends `CashLedger` with inventory and the product versions that supply its product names."""

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        self.catalog = KeyedTable(
            spark, f"{location}/catalog", ["sku", *EVENT_KEY], ["sku"]
        )
        self.inventory = KeyedTable(spark, f"{location}/inventory", ["sku"])

    def _last_finished(self) -> int:
        return min(super()._last_finished(), self.inventory.last_version())

    def _restate(self, version: int, changes: DataFrame) -> None:
        restate_cash = super()._restate
        run_concurrently(
            self.spark,
            lambda: restate_cash(version, changes),
            lambda: self._restate_stock(version, changes),
        )

    def _restate_stock(self, version: int, changes: DataFrame) -> None:
        product_changes = identity.filter_by_type(changes, PRODUCT)
        sync_accepted_events(
            self.catalog,
            version,
            product_changes,
            ["event_type", "occurred_at", "name"],
        )
        sku_changes = union_all(
            stock.movements(changes, ["sign"]).selectExpr(
                "sku", "sign", "quantity AS on_hand", "1L AS movements"
            ),
            product_changes.select("sku", "sign"),
        )
        totals = adjusted(
            self.inventory, version, sku_changes, ("on_hand", "movements")
        )
        names = products.latest_names(self.catalog.read(sku_changes.select("sku")))
        self.inventory.commit(
            version, stock.inventory(totals, names), delete_when="movements = 0"
        )
