"""End-to-end CLI tests, from raw input files to a verified snapshot."""

import json
import subprocess
import sys
from pathlib import Path

import pytest

from tallybook import cli
from tallybook.jobs.incremental import Ledger
from tallybook.sources.parquet import create_local_dataframe
from tallybook.sources.tables import SCHEMAS
from tallybook.sources.versioned import KeyedTable
from tests import dying_worker
from tests.samples import START, make_raw_batch, rows, sample_events


@pytest.fixture
def call(spark, capsys):
    """Return a helper that runs a command, asserts its exit status and parses its JSON output."""

    def run_cli(*args, status: int = 0) -> list:
        assert cli.main([str(arg) for arg in args]) == status
        return [json.loads(line) for line in capsys.readouterr().out.splitlines()]

    return run_cli


def test_json_file_produces_verified_snapshot(call, tmp_path):
    source = tmp_path / "trade.json"
    store = tmp_path / "store"
    source.write_text(json.dumps(sample_events()))
    (queued,) = call("submit", store, source, "request-1", "--format", "array")
    call("cancel", store, queued["run_id"])
    assert [run["status"] for run in call("work", store, "--recover", status=1)] == [
        "cancelled"
    ]
    call("retry", store, queued["run_id"], "request-2")
    run_id = call("work", store)[0]["run_id"]

    assert all(check["passed"] for check in call("verify", store, run_id))
    assert call("overview", store)[0]["summary"]["totals"]["net_cents"] == 1400
    assert [run["retries"] for run in call("runs", store)] == [0, 1]
    assert call("table", store, "inventory") == [
        {"sku": "MUG", "on_hand": 16, "product": "Mug"}
    ]
    header, matched_order = call("orders", store, "--search", "ada")
    assert (header["total"], matched_order["order_id"]) == (1, "A")
    assert call("orders", store, "--offset", 5) == [{"total": 1, "offset": 5}]
    summary, *events = call("order", store, "A", "--run", run_id)
    assert summary["net_cents"] == 1400 and [event["seq"] for event in events] == [
        1,
        2,
        3,
        4,
    ]
    assert {"occurred_at", "ingested_at", "payload", "business_hash"} <= events[
        0
    ].keys()
    assert [line["product"] for line in call("order", store, "A", "--lines")[1:]] == [
        "Mug"
    ]
    assert json.loads(call("input", store, run_id, 3)[0]["raw"]) == sample_events()[2]
    fingerprint = call("show", store, run_id)[0]["summary"]["fingerprint"]
    assert {
        (row["difference"], row["before_fingerprint"], row["after_fingerprint"])
        for row in call("compare", store, run_id, run_id)
    } == {(0, fingerprint, fingerprint)}
    assert call("show", store, queued["run_id"])[0]["summary"] is None
    assert {row["action"] for row in call("retention", store)} == {"keep"}
    assert call("history", store) == []
    call("order", store, "nobody", status=2)
    call("verify", store, queued["run_id"], status=2)


def test_unpublishable_batch_exits_with_status_1(spark, call, tmp_path):
    source = tmp_path / "items"
    make_raw_batch(spark, [*sample_events(), None]).write.parquet(str(source))
    assert (
        call("rebuild", source, tmp_path / "out", status=1)[0]["exception_count"] == 1
    )


def test_blocked_batch_is_published_after_correction(spark, call, tmp_path):
    source = tmp_path / "items"
    store = tmp_path / "store"
    make_raw_batch(spark, [*sample_events(), None]).write.parquet(str(source))
    (blocked,) = call("run", store, source, status=1)
    files_before = sorted(store.rglob("*"))
    report, finding = call("show", store, blocked["run_id"])
    assert (
        report["run"] == blocked and blocked["status"] == "blocked" and blocked["error"]
    )
    assert [
        step["name"] for step in blocked["steps"]
    ] == "retain validate model reconcile".split()
    assert (report["is_active"], finding["code"], finding["line"]) == (
        False,
        "invalid_schema",
        8,
    )
    call("show", store, "abc", status=2)
    header, *added = call("changes", store, blocked["run_id"], tmp_path / "first")
    assert (
        header["before_run_id"] is None
        and [row["change"] for row in added] == ["added"] * 7
    )
    assert sorted(store.rglob("*")) == files_before
    assert [check["passed"] for check in report["summary"]["checks"]] == [True] * 4 + [
        False
    ]
    for operation in ("erase", "withdraw"):
        corrections_df = create_local_dataframe(
            spark, [(1, 8, operation, None, START)], SCHEMAS["feed_corrections"]
        )
        corrections_df.write.parquet(str(tmp_path / operation))

    call("correct", store, blocked["run_id"], tmp_path / "erase", "request-2", status=2)
    call("correct", store, blocked["run_id"], tmp_path / "withdraw", "request-2")
    (corrected,) = call("work", store)
    assert (corrected["status"], corrected["input_count"]) == ("published", 7)
    assert call("input", store, blocked["run_id"], 8)[0]["raw"] is None
    call("changes", store, blocked["run_id"], tmp_path / "first", status=2)
    (header,) = call("changes", store, blocked["run_id"], tmp_path / "second")
    assert header["before_run_id"] == corrected["run_id"]
    assert header["before_fingerprint"] == header["after_fingerprint"] is not None


def test_recovers_from_worker_crash_during_staging(spark, call, caplog, tmp_path):
    source = tmp_path / "items"
    store = tmp_path / "store"
    make_raw_batch(spark, sample_events()).write.parquet(str(source))
    crashed_id, queued_id = (
        call("submit", store, source, f"request-{n}")[0]["run_id"] for n in (1, 2)
    )
    command = [
        sys.executable,
        "-m",
        dying_worker.__name__,
        store,
        crashed_id,
        tmp_path / "scratch",
    ]
    proc = subprocess.run(
        command, cwd=Path(__file__).parents[1], timeout=600, capture_output=True
    )
    assert proc.returncode == dying_worker.EXIT_STATUS, proc.stderr
    assert list(store.glob(f"staging/{crashed_id}/events/*.parquet"))

    assert call("work", store, "--wait", 0.5, status=2) == []
    assert f"run {crashed_id} has the turn" in caplog.text
    final_statuses = [
        (run["run_id"], run["status"]) for run in call("work", store, "--recover")
    ]
    assert final_statuses == [(crashed_id, "failed"), (queued_id, "published")]


def test_stream_builds_stock_view_from_raw_records(spark, call, tmp_path):
    make_raw_batch(spark, sample_events()).write.parquet(str(tmp_path / "items"))
    (stock_row,) = call(
        "stream", tmp_path / "items", tmp_path / "job", "--job", "stock"
    )
    assert (stock_row["sku"], stock_row["on_hand"]) == ("MUG", 16)


def test_audited_load_reports_blocking_exceptions(spark, call, tmp_path):
    source = tmp_path / "items"
    ledger_dir = tmp_path / "ledger"
    make_raw_batch(spark, [*sample_events(), None]).write.parquet(str(source))
    assert (
        call("load", source, ledger_dir, 1, "--audit", status=1)[0]["exception_count"]
        == 1
    )
    assert [row["line"] for row in call("exceptions", ledger_dir)] == [8]
    assert [
        row["after_count"] for row in call("exceptions", ledger_dir, "--load", 1)
    ] == [1]


def test_amend_applies_corrections_from_directory(spark, call, tmp_path):
    source = tmp_path / "items"
    corrections_dir = tmp_path / "inbox"
    make_raw_batch(spark, sample_events()).write.parquet(str(source))
    withdrawal_df = create_local_dataframe(
        spark, [(1, 7, "withdraw", None, START)], SCHEMAS["feed_corrections"]
    )
    withdrawal_df.write.parquet(str(corrections_dir))
    diffs = {
        row["row_key"]: row
        for row in call("amend", source, corrections_dir, tmp_path / "ledger")
    }
    assert (diffs["MUG"]["before_value"], diffs["MUG"]["after_value"]) == (16, 17)


def test_load_stream_and_backfill_produce_same_daily_table(spark, call, tmp_path):
    source = tmp_path / "items"
    make_raw_batch(spark, sample_events()).write.parquet(str(source))
    call("load", source, tmp_path / "loaded", 1)
    call("stream", source, tmp_path / "streamed")
    call("backfill", source, tmp_path / "filled", "2025-03-01", "2025-03-31")
    backfilled_rows = rows(KeyedTable(spark, str(tmp_path / "filled"), ["date"]).read())
    assert len(backfilled_rows) == 3
    for name in ("loaded", "streamed"):
        assert rows(Ledger(spark, str(tmp_path / name)).daily.read()) == backfilled_rows


def test_named_query_limits_printed_rows_but_saves_all(
    spark, call, sample_tables, tmp_path
):
    assert len(call("query", "recent_runs", sample_tables, "--rows", 3)) == 3
    call("query", "recent_runs", sample_tables, "--rows", 3, "--save", tmp_path / "all")
    assert spark.read.parquet(str(tmp_path / "all")).count() == 50
    call("query", "nothing", sample_tables, status=2)


def test_help_lists_named_queries(capsys):
    with pytest.raises(SystemExit):
        cli.main(["query", "--help"])
    assert "over_refund\n    Payments whose refunds" in capsys.readouterr().out
