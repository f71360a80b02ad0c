"""Test that streaming corrections produce the same ledger as rebuilding the corrected batch."""

import json
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from tallybook.sources.parquet import create_local_dataframe
from tallybook.sources.tables import SCHEMAS
from tallybook.streaming.corrections import CorrectedLedger
from tests.samples import START, at, make_raw_batch, capture, receipt, refund, rows

SCHEMA = SCHEMAS["feed_corrections"]
# A conflict, a duplicated receipt, a malformed record, and the only event for its date and SKU.
ORIGINAL = [
    capture(),
    capture(1),
    receipt(),
    receipt(ingested_at=at(9)),
    "{",
    receipt(5, hours=60, sku="CUP", entity="IN-2"),
]


def correction(
    correction_id: int, line: int | None, operation: str, record: dict | None = None
) -> tuple:
    return (
        correction_id,
        line,
        operation,
        record and json.dumps(record),
        START + timedelta(hours=correction_id),
    )


def test_corrections_apply_exactly_once_despite_reordering_and_failure(spark, tmp_path):
    corrections_dir = str(tmp_path / "inbox")
    job_dir = str(tmp_path / "job")

    def stream_corrections(job: CorrectedLedger, *corrections: tuple) -> None:
        if corrections:
            create_local_dataframe(spark, list(corrections), SCHEMA).write.mode(
                "append"
            ).parquet(corrections_dir)
        job.start(
            spark.readStream.schema(SCHEMA).parquet(corrections_dir)
        ).awaitTermination()

    def fail_commit(*_, **__):
        raise OSError("the disk went away")

    job = CorrectedLedger(spark, job_dir)
    job.seed(make_raw_batch(spark, ORIGINAL))
    assert rows(job.ledger.conflicting(), "line") == [(1,), (2,)]
    withdrawals = [correction(10 + line, line, "withdraw") for line in (2, 3, 6, 9)]
    invalid = correction(20, None, "put")
    job.ledger.inventory.commit = fail_commit
    with pytest.raises(StreamingQueryException):
        stream_corrections(
            job, *withdrawals, invalid, correction(21, 5, "put", refund())
        )

    job = CorrectedLedger(spark, job_dir)
    superseded = correction(1, 2, "put", capture(2))
    stream_corrections(
        job, superseded, withdrawals[1], invalid, correction(22, 7, "put")
    )
    ledger = job.ledger
    assert rows(ledger.events(), "event_id", "line") == [
        ("BACK-A", 5),
        ("IN-1", 4),
        ("PAY-A", 1),
    ]
    assert (
        rows(ledger.quarantine.read(), "line") == [(7,)]
        and ledger.conflicting().isEmpty()
    )
    assert rows(job.unusable.read(), "correction_id") == [(20,)]
    assert rows(job.decisions.written_in(1), "line") == [(7,)]
    metrics_df = job.result().filter("metric IN ('net_cents', 'on_hand')")
    assert rows(metrics_df, "row_key", "before_value", "after_value") == [
        ("2025-03-03", 0, 2100),
        ("2025-03-04", None, -700),
        ("2025-03-05", 0, None),
        ("CUP", 5, None),
        ("MUG", 20, 20),
    ]


def test_load_looks_up_only_previously_loaded_deliveries(spark, tmp_path):
    job = CorrectedLedger(spark, str(tmp_path))
    lines_read = []
    original_read = job.ledger.deliveries.read

    def read_spy(*args, **kwargs):
        df = original_read(*args, **kwargs)
        lines_read.extend(rows(df, "line"))
        return df

    job.ledger.deliveries.read = read_spy
    job.seed(make_raw_batch(spark, [capture(), receipt()]))
    assert lines_read == []
    job.apply(
        create_local_dataframe(spark, [correction(1, 9, "put", capture(1))], SCHEMA), 0
    )
    assert lines_read == [(1,)]
    assert rows(job.ledger.events(), "line") == [(2,)]
