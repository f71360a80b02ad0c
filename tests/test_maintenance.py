"""Incrementally updated tables match the result of a full rebuild."""

from datetime import date

import pytest

from tallybook.errors import InvalidRequest
from tallybook.jobs import restatement
from tallybook.jobs.admission import enqueue_runs
from tallybook.jobs.incremental import Ledger
from tallybook.operators import cash, corrections, products, runs, typed
from tallybook.operators.content import decode, filter_valid
from tallybook.plans import inputs, operations, sql
from tallybook.sources.scratch import checkpoint
from tallybook.sources.tables import read_table
from tallybook.sources.versioned import AppendTable, KeyedTable
from tests.comparison import assert_same_rows, run_sql
from tests.samples import (
    make_accepted_events,
    adjustment,
    at,
    make_raw_batch,
    product,
    receipt,
    refund,
    rows,
    sample_events,
)

# Withdraws the refund and the adjustment, renames the product, and adds a replay and a reject.
SECOND_LOAD = [
    refund(701),
    adjustment(-2),
    product(hours=9, name="Big mug", event_id="v2"),
    receipt(ingested_at=at(-5)),
    "{",
]


def assert_after_second_load(ledger: Ledger) -> None:
    assert rows(ledger.daily.read()) == [("2025-03-03", 2100, 2100, 0, 2100, 6)]
    assert rows(ledger.inventory.read(), "sku", "on_hand", "product") == [
        ("MUG", 17, "Big mug")
    ]
    assert rows(ledger.quarantine.read(), "line") == [(104,)]
    assert rows(ledger.events().filter("event_id = 'IN-1'"), "line", "deliveries") == [
        (103, 2)
    ]


def test_incremental_loads_match_full_rebuild(spark, crowded_tables, tmp_path):
    ledger = Ledger(spark, str(tmp_path))
    feed = inputs.feed(spark, crowded_tables)
    for load_no in range(4):
        ledger.apply_load(load_no, feed.filter(f"pmod(hash(line), 4) = {load_no}"))
    for query_name, stored_df in {
        "daily_cash": ledger.daily.read(),
        "inventory_report": ledger.inventory.read(),
        "accepted_events": ledger.events().withColumnRenamed("line", "input_line"),
    }.items():
        assert_same_rows(stored_df, run_sql(sql.load_query(query_name), crowded_tables))


def test_load_writes_only_affected_rows_and_is_idempotent(spark, tmp_path):
    ledger = Ledger(spark, str(tmp_path))
    ledger.apply_load(
        1, make_raw_batch(spark, [*sample_events(), receipt(sku="CUP", entity="IN-2")])
    )
    late_batch = make_raw_batch(
        spark, [adjustment(hours=26, entity="COUNT-2")], first_line=100
    )
    ledger.apply_load(2, late_batch)
    assert rows(ledger.daily.written_in(2), "date", "events") == [("2025-03-04", 2)]
    assert rows(ledger.inventory.written_in(2), "sku", "on_hand") == [("MUG", 15)]
    files_before = sorted(tmp_path.rglob("*"))
    ledger.apply_load(2, late_batch)
    with pytest.raises(InvalidRequest, match="other items"):
        ledger.apply_load(
            2, make_raw_batch(spark, [adjustment(-5, entity="COUNT-2")], first_line=100)
        )
    assert sorted(tmp_path.rglob("*")) == files_before


@pytest.mark.parametrize("table", ["identities", "daily", "inventory"])
def test_load_can_be_retried_after_partial_failure(spark, tmp_path, table):
    def fail_commit(*_, **__):
        raise OSError("the disk went away")

    ledger = Ledger(spark, str(tmp_path))
    ledger.apply_load(1, make_raw_batch(spark, sample_events()))
    getattr(ledger, table).commit = fail_commit
    with pytest.raises(OSError):
        ledger.apply_load(2, make_raw_batch(spark, SECOND_LOAD, first_line=100))
    resumed_ledger = Ledger(spark, str(tmp_path))
    resumed_ledger.apply_load(2, make_raw_batch(spark, SECOND_LOAD, first_line=100))
    assert_after_second_load(resumed_ledger)


def test_backfill_updates_only_its_date_range_and_is_idempotent(spark, tmp_path):
    daily = KeyedTable(spark, str(tmp_path), ["date"])
    daily.commit(
        0, cash.daily(cash.postings(make_accepted_events(spark, sample_events())))
    )
    new_events = [
        refund(hours=900),
        adjustment(entity="COUNT-2"),
        receipt(entity="IN-2"),
    ]
    deliveries = checkpoint(
        filter_valid(decode(make_raw_batch(spark, sample_events() + new_events)))
    )
    for _ in range(2):
        restatement.backfill_daily(
            daily, deliveries, date(2025, 3, 4), date(2025, 3, 5)
        )
        assert rows(daily.read(), "date", "events") == [
            ("2025-03-03", 5),
            ("2025-03-05", 2),
        ]
    with pytest.raises(InvalidRequest):
        restatement.backfill_daily(
            daily, deliveries, date(2025, 3, 5), date(2025, 3, 4)
        )


def test_restated_order_lines_match_full_rebuild(spark, crowded_tables, tmp_path):
    tables = inputs.typed_tables(spark, crowded_tables, inputs.ORDERS, inputs.PRODUCTS)
    stale_tables = tables | {
        inputs.PRODUCTS: tables[inputs.PRODUCTS].filter("line < 480")
    }
    previous = typed.accepted(stale_tables)
    current = typed.accepted(tables)
    lines = restatement.order_line_table(spark, str(tmp_path))
    lines.commit(0, products.order_lines(previous))
    assert (
        0
        < restatement.restate_order_lines(lines, previous, current).count()
        < lines.read().count()
    )
    assert restatement.restate_order_lines(lines, previous, current).isEmpty()
    assert_same_rows(lines.read(), products.order_lines(current))


def test_corrections_are_idempotent_and_invalid_ones_are_reported(
    spark, crowded_tables
):
    corrections_df = read_table(spark, crowded_tables, "feed_corrections")
    merged_df = corrections.apply_corrections(
        read_table(spark, crowded_tables, "event_feed"), corrections_df
    )
    assert_same_rows(
        corrections.apply_corrections(merged_df, corrections_df),
        merged_df.select("line", "raw"),
    )
    invalid_sql = """SELECT DISTINCT correction_id FROM feed_corrections
        WHERE line IS NULL OR coalesce(operation, '') NOT IN ('put', 'withdraw')"""
    assert_same_rows(
        corrections.unusable(corrections_df), run_sql(invalid_sql, crowded_tables)
    )


def test_enqueue_runs_is_idempotent(spark, crowded_tables, tmp_path):
    history = read_table(spark, crowded_tables, "run_history")
    requests = read_table(spark, crowded_tables, "run_requests")
    table = AppendTable(spark, str(tmp_path))
    table.commit(0, history)
    created_count = enqueue_runs(table, requests).filter("outcome = 'created'").count()
    assert (
        created_count
        and enqueue_runs(table, requests).filter("outcome = 'created'").isEmpty()
    )
    assert_same_rows(table.read().join(history, "run_id", "left_semi"), history)
    new_runs = table.read().join(history, "run_id", "left_anti")
    assert rows(new_runs, "status") == [("queued",)] * created_count


def test_run_recovery_is_idempotent(spark, crowded_tables):
    recovered_df = runs.recover(
        read_table(spark, crowded_tables, "run_history"), operations.RESTARTED_AT
    )
    assert set(rows(recovered_df.filter("recovered"), "status", "error")) == {
        ("failed", runs.ABANDONED_RUN_MESSAGE)
    }
    second_restart_at = operations.RESTARTED_AT.replace(year=2026)
    assert_same_rows(
        runs.recover(recovered_df.drop("recovered"), second_restart_at),
        recovered_df.drop("recovered"),
    )
