"""Test that loads open and resolve audit exceptions, including on previously loaded events."""

import pytest

from tallybook.errors import InvalidRequest
from tallybook.jobs.incremental import Ledger
from tallybook.jobs.lifecycle import AuditedLedger
from tests.samples import (
    make_raw_batch,
    capture,
    order,
    product,
    receipt,
    refund,
    rows,
    shipment,
    sample_events,
)


def get_load_changes(ledger: AuditedLedger, load_no: int) -> list[tuple]:
    history_df = ledger.history.written_in(load_no)
    return rows(history_df, "code", "event_id", "line", "before_count", "after_count")


def test_late_events_resolve_exceptions_and_conflict_opens_new_ones(spark, tmp_path):
    def fail_commit(*_, **__):
        raise OSError("the disk went away")

    ledger = AuditedLedger(spark, str(tmp_path))
    unknown_sku_order = order("B", skus=("CUP", "JUG"))
    ledger.apply_load(
        1, make_raw_batch(spark, [capture(), shipment(), refund(), unknown_sku_order])
    )
    ledger.apply_load(
        2,
        make_raw_batch(
            spark,
            [order(), receipt(), *map(product, ("MUG", "CUP", "JUG"))],
            first_line=10,
        ),
    )
    assert get_load_changes(ledger, 2) == [
        ("missing_order", "OUT-A", 2, 1, 0),
        ("missing_order", "PAY-A", 1, 1, 0),
        ("missing_product", "B", 4, 2, 0),
        ("missing_product", "MUG", None, 1, 0),
        ("negative_stock", "MUG", None, 1, 0),
    ]

    conflicting_df = make_raw_batch(spark, [capture(1)], first_line=20)
    ledger.readiness.commit = fail_commit
    with pytest.raises(OSError):
        ledger.apply_load(3, conflicting_df)
    resumed = AuditedLedger(spark, str(tmp_path))
    resumed.apply_load(3, conflicting_df)
    assert rows(resumed.open_exceptions()) == [
        ("identity_conflict", "quarantined", "PAY-A", 1, 1),
        ("identity_conflict", "quarantined", "PAY-A", 20, 1),
        ("missing_payment", "pending", "BACK-A", 3, 1),
    ]
    assert rows(resumed.readiness.read()) == [
        (1, 6, False),
        (2, 0, True),
        (3, 3, False),
    ]

    files_before = sorted(tmp_path.rglob("*"))
    resumed.apply_load(3, conflicting_df)
    assert sorted(tmp_path.rglob("*")) == files_before


def test_audit_cannot_be_enabled_after_first_load(spark, tmp_path):
    initial_df = make_raw_batch(spark, sample_events())
    Ledger(spark, str(tmp_path)).apply_load(1, initial_df)
    for load_no, batch_df in {
        1: initial_df,
        2: make_raw_batch(spark, [capture(1)], first_line=20),
    }.items():
        with pytest.raises(InvalidRequest, match="first load"):
            AuditedLedger(spark, str(tmp_path)).apply_load(load_no, batch_df)
