"""Test retractions and failure recovery in streaming jobs across micro-batches."""

import pytest
from pyspark.errors import StreamingQueryException

from tallybook.sources.tables import ITEM_SCHEMA
from tallybook.streaming import feed, views
from tests.samples import (
    at,
    make_raw_batch,
    capture,
    order,
    receipt,
    refund,
    rows,
    shipment,
)


@pytest.fixture
def deliver(spark, tmp_path):
    """Provide a function that appends events, runs a new job instance and returns its result."""
    input_path = str(tmp_path / "inbox")
    written_events = []

    def run_job(job_cls, *events):
        if events:
            make_raw_batch(spark, list(events), len(written_events) + 1).write.mode(
                "append"
            ).parquet(input_path)
            written_events.extend(events)
        stream_df = spark.readStream.schema(ITEM_SCHEMA).parquet(input_path)
        if issubclass(job_cls, views.EventView):
            stream_df = views.from_raw(stream_df)
        job = job_cls(spark, str(tmp_path / "job"))
        job.start(stream_df).awaitTermination()
        return job.result()

    return run_job


def with_failure_before_checkpoint(job_cls):
    """Subclass the job to fail after writing a micro-batch but before committing its checkpoint."""

    class FailingJob(job_cls):
        def apply(self, batch_df, version):
            super().apply(batch_df, version)
            raise OSError("the power went out")

    return FailingJob


def test_conflict_state_is_permanent(deliver):
    def update_state(*events):
        return rows(
            deliver(feed.Identities, *events), "state", "deliveries", "input_line"
        )

    assert update_state(capture()) == [("accepted", 1, 1)]
    assert update_state(capture(ingested_at=at(-9000))) == [("accepted", 2, 2)]
    assert update_state(capture(1, ingested_at=at(90_000))) == [("conflict", 3, None)]
    assert update_state(capture()) == [("conflict", 4, None)]


def test_date_is_removed_when_its_last_event_is_retracted(deliver):
    def update_daily_cash(*events):
        return rows(deliver(feed.DailyCash, *events), "date", "net_cents")

    assert update_daily_cash(capture(), refund()) == [
        ("2025-03-03", 2100),
        ("2025-03-04", -700),
    ]
    assert update_daily_cash(refund(1), capture()) == [("2025-03-03", 2100)]


def test_late_receipt_clears_stock_alert_and_conflict_restores_it(deliver):
    def update_stock(*events):
        balances_df = deliver(views.StockBalances, *events)
        return rows(balances_df, "on_hand", "lowest_balance", "hour(first_negative_at)")

    assert update_stock(shipment()) == [(-3, -3, 4)]
    assert update_stock(receipt()) == [(17, 17, None)]
    assert update_stock(receipt(21)) == [(-3, -3, 4)]
    assert update_stock(shipment(1)) == []


def test_event_returns_to_pending_when_prerequisite_is_retracted(deliver):
    def update_pending(*events):
        return rows(
            deliver(views.PendingPrerequisites, *events), "event_id", "missing_id"
        )

    assert update_pending(capture(), refund()) == [("PAY-A", "A")]
    assert update_pending(order()) == []
    assert update_pending(order(quantity=9)) == [("PAY-A", "A")]
    assert update_pending(capture(1)) == [("BACK-A", "PAY-A")]


def test_order_summary_uses_event_time_not_arrival_order(deliver):
    def update_summary(*events):
        return rows(deliver(views.OrderSummaries, *events), "booked_cents", "net_cents")

    assert update_summary(capture()) == []
    assert update_summary(order(hours=9, quantity=1, event_id="amended")) == [
        (700, 2100)
    ]
    assert update_summary(order(), refund()) == [(700, 1400)]
    assert update_summary(order(hours=9, quantity=2, event_id="amended")) == [
        (2100, 1400)
    ]
    assert update_summary(order(quantity=9)) == []


@pytest.mark.parametrize(
    "job_type, measure, expected",
    [
        (feed.Ingest, "count(*)", 6),
        (feed.Identities, "sum(deliveries)", 5),
        (feed.ArrivalMonitor, "sum(deliveries)", 5),
        (feed.DailyCash, "sum(events)", 2),
        (views.StockBalances, "sum(on_hand)", 17),
    ],
)
def test_micro_batch_replay_is_idempotent(deliver, job_type, measure, expected):
    deliver(job_type, receipt())
    with pytest.raises(StreamingQueryException):
        deliver(with_failure_before_checkpoint(job_type), receipt(), shipment(), None)
    assert rows(deliver(job_type, receipt(), shipment()), measure) == [(expected,)]
