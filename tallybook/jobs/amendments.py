"""A ledger that supports replacing and withdrawing previously loaded lines.

A withdrawal can resolve a conflict or promote a duplicate delivery, and neither can be derived from
the deduplicated identity record. All valid deliveries are therefore retained, and each load
re-resolves the old and new identities of its lines. Daily and per-SKU totals are then updated from
the signed changes, as for any other load.
"""

from pyspark.sql import DataFrame, SparkSession

from tallybook.event_format import EVENT_KEY
from tallybook.jobs.incremental import Ledger
from tallybook.operators import identity
from tallybook.operators.content import TEXT_COLUMNS, filter_valid
from tallybook.operators.unions import union_all
from tallybook.session import run_concurrently
from tallybook.sources.scratch import checkpoint
from tallybook.sources.versioned import KeyedTable


class AmendableLedger(Ledger):
    """Applies loads of (line, raw, operation), with at most one 'put' or 'withdraw' per line per load.

    `quarantine` holds the currently invalid lines; `conflicting` returns the other rejected rows.
    """

    item_columns = ("line", "raw", "operation")

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        self.quarantine = KeyedTable(spark, f"{location}/quarantine", ["line"])
        self.texts = KeyedTable(spark, f"{location}/texts", ["line"])
        self.lines = KeyedTable(spark, f"{location}/lines", ["line"])
        self.deliveries = KeyedTable(
            spark, f"{location}/deliveries", [*EVENT_KEY, "line"], EVENT_KEY
        )

    def conflicting(self) -> DataFrame:
        """Return the deliveries whose identity currently has conflicting content."""
        conflicts = self.identities.read().filter("conflict")
        return identity.conflicting(self.deliveries.read(), conflicts)

    def _absorb(self, load_no: int, decoded: DataFrame) -> None:
        upserts = decoded.filter("operation = 'put'").drop("operation")
        valid = filter_valid(upserts)
        load_keys = decoded.select("line", *EVENT_KEY)
        deliveries = valid.drop(*TEXT_COLUMNS)
        superseded_valid = checkpoint(self.lines.superseded_by(load_no, load_keys))
        superseded_invalid = self.quarantine.superseded_by(load_no, load_keys)
        run_concurrently(
            self.spark,
            lambda: self.quarantine.commit(
                load_no, identity.get_rejected_rows(upserts), superseded_invalid
            ),
            lambda: self.texts.commit(
                load_no, valid.select("line", *TEXT_COLUMNS), superseded_valid
            ),
            lambda: self.lines.commit(
                load_no, valid.select("line", *EVENT_KEY), superseded_valid
            ),
            lambda: self.deliveries.commit(load_no, deliveries, superseded_valid),
        )
        affected_keys = union_all(superseded_valid, valid).select(*EVENT_KEY)
        # This load's deliveries are already available, so only read those from earlier loads.
        if self.deliveries.has_before(load_no):
            previous = checkpoint(self.deliveries.read(affected_keys, before=load_no))
            deliveries = union_all(
                deliveries,
                checkpoint(previous.join(superseded_valid, "line", "left_anti")),
            )
        self.identities.replace(load_no, affected_keys, deliveries)
