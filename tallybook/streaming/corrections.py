"""Incrementally apply an operator's corrections to a batch's ledger tables."""

from pyspark.sql import DataFrame, SparkSession

from tallybook.jobs.amendments import AmendableLedger
from tallybook.operators import corrections, reconciliation
from tallybook.session import run_concurrently
from tallybook.sources.scratch import staged
from tallybook.streaming.job import StreamJob

# The original batch is ledger load 0, so micro-batch 0 maps to this load number.
_FIRST_CORRECTION = 1


class CorrectedLedger(StreamJob):
    """Maintains a ledger that matches a rebuild of the corrected batch, regardless of arrival order.

    The effective correction for each line is stored, so duplicate or superseded corrections are
    no-ops. Corrections with no line or an unknown operation are quarantined in `unusable`.
    """

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        self.ledger = AmendableLedger(spark, location)
        self.decisions = self.keyed("decisions", ["line"])
        self.unusable = self.keyed("unusable", ["correction_id"])

    def seed(self, items: DataFrame) -> None:
        """Load the original batch into the ledger before the stream starts. Idempotent."""
        self.ledger.apply_load(0, items.selectExpr("line", "raw", "'put' AS operation"))

    def apply(self, batch_df: DataFrame, version: int) -> None:
        with staged(batch_df, "corrections") as incoming_df:
            existing_df = self.decisions.superseded_by(version, incoming_df)
            run_concurrently(
                self.spark,
                lambda: self.unusable.commit(
                    version, corrections.unusable(incoming_df)
                ),
                lambda: self.decisions.commit(
                    version,
                    corrections.get_superseding_corrections(incoming_df, existing_df),
                ),
            )
        load_df = self.decisions.written_in(version).select(*self.ledger.item_columns)
        self.ledger.apply_load(_FIRST_CORRECTION + version, load_df)

    def result(self) -> DataFrame:
        """Return each daily and inventory metric's original and current value, null if absent."""
        original_df = self._cells(_FIRST_CORRECTION).withColumnRenamed(
            "value", "before_value"
        )
        current_df = self._cells().withColumnRenamed("value", "after_value")
        return original_df.join(current_df, ["table_name", "row_key", "metric"], "full")

    def _cells(self, before: int | None = None) -> DataFrame:
        tables = (self.ledger.daily, self.ledger.inventory)
        return reconciliation.unpivot_metrics(
            *(table.read(before=before) for table in tables)
        )
