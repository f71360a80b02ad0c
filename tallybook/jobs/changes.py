"""Convert incoming deliveries into signed changes to accepted events and apply them to tables.

Each changed identity inserts its accepted event and retracts the previous one, so aggregates can be
updated without rereading their other events. This also handles a late-arriving delivery that turns
an accepted event into a conflict.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallybook.event_format import EVENT_KEY
from tallybook.functions import exprs, money
from tallybook.operators import identity
from tallybook.operators.unions import union_all
from tallybook.sources.versioned import AppendTable, KeyedTable


class EventDedupTable(KeyedTable):
    """All event identities seen so far, deduplicated within each group of `group_columns`."""

    def __init__(
        self, spark: SparkSession, location: str, group_columns: Sequence[str] = ()
    ):
        super().__init__(spark, location, [*group_columns, *EVENT_KEY])
        self._by = group_columns
        self._superseded = AppendTable(spark, f"{location}/superseded")

    def absorb(self, version: int, deliveries: DataFrame) -> None:
        """Merge valid, hashed deliveries into the table as `version`.

        Pass a materialized table so Spark has accurate size statistics. If the table is small,
        Spark can look up the existing identities without shuffling them.
        """
        incoming = identity.to_identity_records(deliveries)
        self._superseded.commit(version, self.superseded_by(version, incoming))
        existing = self._superseded.written_in(version)
        self.commit(
            version, identity.merge_stored(union_all(incoming, existing), self._by)
        )

    def replace(
        self, version: int, affected_keys: DataFrame, deliveries: DataFrame
    ) -> None:
        """Recompute the identities in `affected_keys` from a materialized table of all their `deliveries`."""
        self._superseded.commit(version, self.superseded_by(version, affected_keys))
        existing = self._superseded.written_in(version)
        self.commit(
            version, identity.resolve_stored(deliveries, self._by), replacing=existing
        )

    def changes(self, version: int) -> DataFrame:
        """Return the accepted events inserted (`sign` 1) and retracted (`sign` -1) by `version`."""
        return union_all(
            self.written_in(version).selectExpr("*", "1 AS sign"),
            self._superseded.written_in(version).selectExpr("*", "-1 AS sign"),
        ).filter("NOT conflict")


def adjusted(
    table: KeyedTable, version: int, changes: DataFrame, measures: Sequence[str]
) -> DataFrame:
    """For each key in `changes`, add the signed deltas to the table's `measures` before `version`."""
    deltas = changes.selectExpr(
        *table.key, *(f"sign * {name} AS {name}" for name in measures)
    )
    combined = union_all(deltas, table.superseded_by(version, deltas))
    return combined.groupBy(*table.key).agg(*exprs(*money.sums(*measures)))


def sync_accepted_events(
    table: KeyedTable, version: int, changes: DataFrame, columns: Sequence[str]
) -> None:
    """Sync `columns` of the accepted events to a table whose key ends with the event key."""
    inserts = changes.filter("sign > 0").selectExpr(*table.key, *columns)
    table.commit(version, inserts, replacing=changes.filter("sign < 0"))
