"""Test the rebuild job against hand-computed results and check its output invariants."""

import json
import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tallybook.errors import NotFound, InvalidRequest
from tallybook.jobs.rebuild import rebuild
from tallybook.jobs.report import LEDGER_TABLES, MAX_LISTED_LINES, Report
from tallybook.operators import cash, digests, stock
from tests.samples import (
    at,
    make_raw_batch,
    capture,
    refund,
    rows,
    sample_events,
    with_payload,
)


@pytest.fixture(scope="module")
def output(spark, tmp_path_factory) -> Path:
    output_dir = tmp_path_factory.mktemp("rebuild")
    rebuild(make_raw_batch(spark, sample_events()), str(output_dir))
    return output_dir


@pytest.fixture
def report(spark, output) -> Report:
    return Report(spark, str(output))


def failed_checks(report: Report) -> list[tuple]:
    return rows(report.checks().filter("NOT passed"), "id", "difference")


def test_tables_and_totals(report):
    assert rows(report.table("daily")) == [
        ("2025-03-03", 2100, 2100, 0, 2100, 5),
        ("2025-03-04", 0, 0, 700, -700, 1),
        ("2025-03-05", 0, 0, 0, 0, 1),
    ]
    assert rows(report.table("inventory")) == [("MUG", 16, "Mug")]
    assert rows(report.summary(), "input_count", "net_cents", "can_publish") == [
        (7, 1400, True)
    ]
    assert report.checks().count() == 5 and not failed_checks(report)


@pytest.mark.parametrize("table", LEDGER_TABLES)
def test_tables_are_zstd_parquet(output, table):
    footers = [pq.read_metadata(path) for path in (output / table).glob("*.parquet")]
    assert {f.row_group(0).column(0).compression for f in footers if f.num_rows} == {
        "ZSTD"
    }


@pytest.mark.parametrize("max_listed", [1, MAX_LISTED_LINES])
def test_order_lineage_traces_to_input_lines(spark, report, monkeypatch, max_listed):
    monkeypatch.setattr("tallybook.jobs.report.MAX_LISTED_LINES", max_listed)
    (detail,) = report.order_details("A").collect()
    assert [event.input_line for event in detail.events] == [3, 4, 5, 6]
    assert [tuple(line) for line in detail.lines] == [("MUG", "Mug", "MUG", 3, 700)]
    lineage_df = report.trace_order("A", make_raw_batch(spark, sample_events()))
    event_ids = rows(lineage_df, "seq", "get_json_object(raw, '$.event_id')")
    assert event_ids == [(1, "A"), (2, "PAY-A"), (3, "OUT-A"), (4, "BACK-A")]


def test_unknown_order_or_input_line_raises_not_found(spark, report):
    with pytest.raises(NotFound):
        report.order_details("a")
    with pytest.raises(NotFound, match="no line 4"):
        report.trace_order(
            "A", make_raw_batch(spark, sample_events()).filter("line <> 4")
        )


def test_existing_output_is_not_overwritten(spark, output):
    with pytest.raises(InvalidRequest):
        rebuild(make_raw_batch(spark, sample_events()), str(output))


def test_fingerprint_ignores_input_order_replays_and_partitioning(
    spark, like_a_cluster, report, tmp_path
):
    events_with_replays = sample_events() + [
        event | {"ingested_at": at(500)} for event in sample_events()
    ]
    random.Random(0).shuffle(events_with_replays)
    metrics = rebuild(
        make_raw_batch(spark, events_with_replays), str(tmp_path)
    ).figures()
    assert metrics["fingerprint"] == report.figures()["fingerprint"]
    assert (metrics["duplicate_count"], metrics["can_publish"]) == (7, True)


def test_fingerprint_detects_name_changes_and_duplicate_rows(report):
    daily, inventory, lines = map(report.table, ("daily", "inventory", "order_lines"))
    variants = [
        (inventory, lines),
        (inventory.replace("Mug", "mug"), lines),
        (inventory, lines.replace("Mug", "mug")),
        (inventory, lines.union(lines)),
        (inventory, lines.union(lines).union(lines)),
    ]
    fingerprints = [
        digests.fingerprint(daily, *tables).first().fingerprint for tables in variants
    ]
    assert fingerprints[0] == report.figures()["fingerprint"] and len(
        set(fingerprints)
    ) == len(fingerprints)


def test_blocked_batch_is_written_and_accounts_for_every_record(spark, tmp_path):
    blocked_report = rebuild(
        make_raw_batch(spark, [*sample_events(), sample_events()[0], capture(1), None]),
        str(tmp_path),
    )
    categories = ("input", "accepted", "duplicate", "conflicting", "invalid")
    assert [blocked_report.figures()[f"{name}_count"] for name in categories] == [
        10,
        6,
        1,
        2,
        1,
    ]
    assert failed_checks(blocked_report) == [("publication_gate", 4)]
    assert rows(blocked_report.table("quarantine"), "line") == [(4,), (9,), (10,)]


def test_reconciliation_checks_detect_incorrect_ledgers(spark, tmp_path, monkeypatch):
    original_postings = cash.postings
    original_movements = stock.movements
    monkeypatch.setattr(
        cash, "postings", lambda df: original_postings(df).filter("refunded_cents = 0")
    )
    monkeypatch.setattr(
        stock, "movements", lambda df: original_movements(df).replace("MUG", "CUP")
    )
    faulty_report = rebuild(make_raw_batch(spark, sample_events()), str(tmp_path))
    assert failed_checks(faulty_report) == [
        ("refunded_cents", -700),
        ("stock_ledger", 32),
    ]
    assert not faulty_report.figures()["can_publish"]


def test_events_exceeding_parser_limits_are_counted_and_reconciled(spark, tmp_path):
    notes = ["[" * 1100 + "]" * 1100, f'{{"{"k" * 60_000}": 1}}', "0." + "7" * 1200]
    refunds = [
        json.dumps(with_payload(refund(100, entity=f"BACK-{n}"), a="?")).replace(
            '"?"', note
        )
        for n, note in enumerate(notes)
    ]
    metrics = rebuild(
        make_raw_batch(spark, [*sample_events(), *refunds]), str(tmp_path)
    ).figures()
    assert (metrics["can_publish"], metrics["totals"]["net_cents"]) == (True, 1100)
