"""Incrementally maintain each SKU's stock on hand, lowest balance and first negative timestamp.

A late-arriving movement shifts all later balances but leaves other days' intraday running totals
unchanged. Each (SKU, day) is therefore stored as its net change and minimum running total, and only
affected days are re-aggregated.
"""

from pyspark.sql import DataFrame, SparkSession

from tallybook.functions import exprs
from tallybook.jobs.changes import adjusted
from tallybook.operators import stock
from tallybook.operators.skew import lookup_join, with_running_sums
from tallybook.sources.scratch import checkpoint
from tallybook.sources.versioned import KeyedTable

_SKU_DAY = ("sku", "day")


class StockTables:
    """Stores `balances` for SKUs with movements, plus the underlying daily and per-timestamp totals."""

    def __init__(self, spark: SparkSession, location: str):
        timestamp_key = [*_SKU_DAY, "occurred_at"]
        self.instants = KeyedTable(
            spark, f"{location}/instants", timestamp_key, _SKU_DAY
        )
        self.days = KeyedTable(spark, f"{location}/days", _SKU_DAY, ["sku"])
        self.balances = KeyedTable(spark, f"{location}/balances", ["sku"])

    def restate(self, changes: DataFrame, version: int) -> None:
        """Apply insertions (`sign` 1) and retractions (`sign` -1) of accepted events."""
        movements = stock.movements(changes, ["sign"]).selectExpr(
            "*",
            "to_date(occurred_at) AS day",
            "quantity AS net_quantity",
            "1L AS movements",
        )
        totals = adjusted(
            self.instants, version, movements, ("net_quantity", "movements")
        )
        self.instants.commit(version, totals, delete_when="movements = 0")
        days = movements.select(*_SKU_DAY).distinct()
        skus = movements.select("sku").distinct()
        daily_aggs = (
            "sum(net_quantity) AS net",
            "sum(movements) AS movements",
            "min(so_far) AS dip",
        )
        self.days.commit(
            version,
            self._course(days).groupBy(*_SKU_DAY).agg(*exprs(*daily_aggs)),
            days,
        )
        self.balances.commit(version, self._summaries(skus), replacing=skus)

    def _course(self, days: DataFrame) -> DataFrame:
        """Return the per-timestamp rows for `days`, with the intraday running total as `so_far`."""
        timestamp_totals = self.instants.read(days.select(*_SKU_DAY))
        return with_running_sums(
            timestamp_totals, _SKU_DAY, ["occurred_at"], so_far="net_quantity"
        )

    def _summaries(self, skus: DataFrame) -> DataFrame:
        # Each window partition has one row per day, regardless of the SKU's movement count.
        summaries = checkpoint(
            self.days.read(skus)
            .selectExpr(
                "*", "sum(net) OVER (PARTITION BY sku ORDER BY day) - net AS opening"
            )
            .groupBy("sku")
            .agg(
                *exprs(
                    "sum(net) AS on_hand",
                    "sum(movements) AS movements",
                    "min(opening + dip) AS lowest_balance",
                    "min(struct(day, opening)) FILTER (WHERE opening + dip < 0) AS alert",
                )
            )
        )
        alerts = summaries.filter("alert IS NOT NULL").select("sku", "alert.*")
        first_negative = (
            lookup_join(self._course(alerts), alerts, _SKU_DAY, "inner")
            .filter("opening + so_far < 0")
            .groupBy("sku")
            .agg(*exprs("min(occurred_at) AS first_negative_at"))
        )
        return summaries.drop("alert").join(first_negative, "sku", "left")
