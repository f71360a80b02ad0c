"""Test that small incremental loads scan a small fraction of history, even for a single hot SKU."""

from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from tallybook.jobs.incremental import Ledger
from tallybook.sources import versioned
from tallybook.streaming import views
from tests.samples import make_raw_batch, receipt, rows, shipment

HISTORY = [receipt(1, hours=n / 4, entity=f"IN-{n}") for n in range(20_000)]
# A late-arriving shipment, and a conflict that retracts one of the earliest receipts.
INCREMENT = [shipment(9000, hours=2000), receipt(2, entity="IN-7")]


@pytest.fixture
def scanned(monkeypatch) -> list[str]:
    """Record the input files of versioned table scans, using buckets small enough for test data."""
    files = []
    original_scan = versioned.AppendTable._scan

    def scan_spy(*args):
        df = original_scan(*args)
        files.extend(df.inputFiles())
        return df

    monkeypatch.setattr(versioned, "BUCKET_BYTES", 2000)
    monkeypatch.setattr(versioned, "MAX_BUCKETS", 64)
    monkeypatch.setattr(versioned.AppendTable, "_scan", scan_spy)
    return files


def history_row_fraction(files: list[str]) -> float:
    return sum(
        pq.read_metadata(urlparse(file).path).num_rows for file in set(files)
    ) / len(HISTORY)


def test_small_load_scans_few_identities(spark, tmp_path, scanned):
    ledger = Ledger(spark, str(tmp_path))
    ledger.apply_load(1, make_raw_batch(spark, HISTORY))
    scanned.clear()
    ledger.apply_load(2, make_raw_batch(spark, INCREMENT, first_line=30_000))
    assert history_row_fraction(scanned) < 0.05
    assert rows(ledger.inventory.read(), "on_hand") == [(10_999,)]
    assert "payload" not in ledger.identities.read().columns


def test_late_movement_for_hot_sku_avoids_full_history_scan(spark, tmp_path, scanned):
    view = views.StockBalances(spark, str(tmp_path))
    view.apply(views.from_raw(make_raw_batch(spark, HISTORY)), 0)
    scanned.clear()
    view.apply(views.from_raw(make_raw_batch(spark, INCREMENT, first_line=30_000)), 1)
    assert history_row_fraction(scanned) < 0.2
    assert rows(
        view.result(), "on_hand", "lowest_balance", "string(first_negative_at)"
    ) == [(10_999, -1000, "2025-05-25 08:00:00")]
