"""Layout and read API for a rebuild's output folder.

    events/ postings/ movements/ daily/ inventory/    ledger tables
    report/exceptions/ report/quarantine/             records that block publication
    report/orders/ report/order_lines/                order store (together with events/)
    report.json                                       counts, totals, checks, fingerprint

report.json is written last and serves as the completion marker.
"""

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from tallybook.errors import NotFound, InvalidRequest
from tallybook.operators import orders
from tallybook.session import configure
from tallybook.sources.files import Folder
from tallybook.sources.parquet import write_table
from tallybook.sources.scratch import checkpoint

LEDGER_TABLES = ("events", "postings", "movements", "daily", "inventory")
REPORT_TABLES = ("exceptions", "quarantine", "orders", "order_lines")
SUMMARY_FILE = "report.json"

# Maximum number of input lines to push down as an IN filter. Above this, join the full input.
MAX_LISTED_LINES = 1000

CHECKS_TYPE = """array<struct<id: string, unit: string, expected: bigint, observed: bigint,
    difference: bigint, passed: boolean>>"""
SUMMARY_SCHEMA = f"""
    run_id string, transform_version string, fingerprint string, can_publish boolean,
    input_count bigint, accepted_count bigint, duplicate_count bigint, invalid_count bigint,
    conflicting_count bigint, exception_count bigint,
    event_time_min timestamp, event_time_max timestamp, arrival_time_max timestamp,
    totals struct<booked_cents: bigint, captured_cents: bigint, refunded_cents: bigint,
        net_cents: bigint>,
    checks {CHECKS_TYPE}"""


class Report:
    """A rebuild's output folder, either a candidate or a published snapshot."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = configure(spark)
        self.folder = Folder(spark, location)
        self._tables: dict[str, DataFrame] = {}

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write a table, which must not exist yet, and return a DataFrame backed by its files."""
        self._tables[name] = write_table(
            df, self.table_path(name), lookup_by="order_id"
        )
        return self._tables[name]

    def adopt(self, name: str, partition_dir: str, schema_df: DataFrame) -> None:
        """Move a partition directory into place as a ledger table, or write an empty table if absent."""
        if not self.folder.exists(partition_dir):
            self.write(name, schema_df.limit(0))
            return
        self.folder.move(partition_dir, name)
        self._tables[name] = self.spark.read.schema(schema_df.schema).parquet(
            self.table_path(name)
        )

    def table(self, name: str) -> DataFrame:
        """Return a ledger or report table by name."""
        if name not in self._tables:
            self._tables[name] = self.spark.read.parquet(self.table_path(name))
        return self._tables[name]

    def table_path(self, name: str) -> str:
        if name not in LEDGER_TABLES + REPORT_TABLES:
            raise InvalidRequest(f"a report has no table {name}")
        return self.folder.path(name if name in LEDGER_TABLES else f"report/{name}")

    def is_complete(self) -> bool:
        return self.folder.exists(SUMMARY_FILE)

    def figures(self) -> dict:
        """Return the summary as a dictionary, without running a Spark job."""
        return json.loads(self.folder.read_text(SUMMARY_FILE))

    def summary(self) -> DataFrame:
        """Return the summary as one row, with totals flattened into columns and checks omitted."""
        return self._document().selectExpr("* EXCEPT (totals, checks)", "totals.*")

    def checks(self) -> DataFrame:
        """Return the five publication checks."""
        return self._document().selectExpr("inline(checks)", "can_publish")

    def order_page(
        self, search: str = "", offset: int = 0, limit: int = 25
    ) -> DataFrame:
        """Return one page of the order summaries matching `search`."""
        return orders.page(orders.search(self.table("orders"), search), offset, limit)

    def order_count(self, search: str = "") -> int:
        """Count the order summaries matching `search`."""
        return orders.search(self.table("orders"), search).count()

    def order_details(self, order_id: str | None = None) -> DataFrame:
        """Return one or all orders, with nested events and lines."""
        return orders.nest_order_details(
            *self._order_rows(order_id, "orders", "events", "order_lines")
        )

    def order_events(self, order_id: str | None = None) -> DataFrame:
        """Return events for one or all orders, with timestamps, payload and hash; see `build_timelines`."""
        return orders.build_timelines(*self._order_rows(order_id, "orders", "events"))

    def trace_order(self, order_id: str, items: DataFrame) -> DataFrame:
        """Join `order_events` to their `raw` input lines, all of which must exist in `items`."""
        events = self.order_events(order_id)
        line_numbers = [
            line for (line,) in events.select("input_line").take(MAX_LISTED_LINES + 1)
        ]
        if len(line_numbers) <= MAX_LISTED_LINES:
            items = items.filter(col("line").isin(line_numbers))
        joined = checkpoint(events.join(items, expr("input_line = line"), "left"))
        if unmatched := joined.filter("line IS NULL").first():
            raise NotFound(
                f"the input has no line {unmatched.input_line} for order {order_id}"
            )
        return joined.select(*events.columns, "raw")

    def _order_rows(self, order_id: str | None, *table_names: str) -> list[DataFrame]:
        """Return the named tables, filtered to `order_id` if given. The order must exist."""
        if order_id is None:
            return [self.table(name) for name in table_names]
        order_filter = col("order_id") == order_id
        if self.table("orders").filter(order_filter).isEmpty():
            raise NotFound(f"there is no order {order_id}")
        return [self.table(name).filter(order_filter) for name in table_names]

    def _document(self) -> DataFrame:
        reader = self.spark.read.schema(SUMMARY_SCHEMA).option("mode", "FAILFAST")
        return reader.json(self.folder.path(SUMMARY_FILE))
