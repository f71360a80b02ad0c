"""Test what store readers see after successful, failed, concurrent and corrupted runs."""

import hashlib
import json
import threading
from collections import Counter
from functools import partial
from pathlib import Path

import pytest

from tallybook.errors import ChecksumMismatch, NotFound, InvalidRequest, RunFailed
from tallybook.jobs.change_feed import write_change_feed
from tallybook.jobs.rebuild import rebuild
from tallybook.jobs.report import LEDGER_TABLES, SUMMARY_FILE
from tallybook.operators import runs, store_audit
from tallybook.operators.digests import compute_checksum
from tallybook.plans import drills
from tallybook.session import run_concurrently
from tallybook.sources.parquet import create_local_dataframe
from tallybook.sources.tables import SCHEMAS
from tallybook.store import Store, Worker, manifest, run_batches
from tallybook.store.run import FAIL_BEFORE_PUBLISH
from tests.samples import START, make_raw_batch, capture, refund, rows, sample_events

LATE_REFUND = [*sample_events(), refund(100, entity="BACK-2")]


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path))


@pytest.fixture(scope="module")
def used(spark, tmp_path_factory):
    """Return a store, its directory and its runs: two published, followed by one blocked."""
    store_dir = tmp_path_factory.mktemp("store")
    store = Store(spark, str(store_dir))
    batches = {
        "1": sample_events(),
        "2": LATE_REFUND,
        "3": [*sample_events(), capture(1)],
    }
    finished_runs = list(
        run_batches(
            store,
            {name: make_raw_batch(spark, events) for name, events in batches.items()},
        )
    )
    return store, store_dir, finished_runs


def failed_artifacts(store: Store, run_id: str) -> list[str]:
    verification = store.verify(run_id)
    failed = [result.artifact for result in verification.verdicts if not result.passed]
    assert bool(verification) == (not failed)
    return failed


def test_checksum_depends_only_on_content_and_order(spark, like_a_cluster):
    def hash_texts(texts: list, line_expr: str = "line") -> str:
        raw_df = make_raw_batch(spark, texts).selectExpr(f"{line_expr} AS line", "raw")
        return compute_checksum(raw_df, fan_out=2).raw_hash

    texts = ["a", None, "", "b", "a"]
    assert (
        hash_texts(texts)
        == hash_texts(texts, "line - 3")
        == hash_texts(texts, "line * line * 1000000000000")
    )
    distinct_batches = [
        texts,
        texts[::-1],
        texts[:4],
        ["a", "null", "", "b", "a"],
        [None],
        [""],
        [],
    ]
    assert len({hash_texts(batch) for batch in distinct_batches}) == len(
        distinct_batches
    )


def test_blocked_run_keeps_last_published_run_active(used):
    store, _, (_, second, blocked) = used
    assert (blocked.status, store.active_run()) == ("blocked", second)
    assert store.snapshot().figures()["totals"]["net_cents"] == 1300
    assert store.report(blocked.run_id).table("exceptions").count() == 3
    assert store.orphans() == []


def test_change_feed_lists_events_removed_by_candidate(used, tmp_path):
    store, _, (_, _, blocked) = used
    _, changes_df = write_change_feed(
        store.snapshot(), store.report(blocked.run_id), str(tmp_path)
    )
    assert rows(
        changes_df, "event_id", "change", "captured_change", "refunded_change"
    ) == [
        ("BACK-2", "removed", 0, -100),
        ("PAY-A", "removed", -2100, 0),
    ]


def test_only_published_runs_can_be_verified_or_compared(used):
    store, _, (first, second, blocked) = used
    changed_df = store.compare(first.run_id, second.run_id).filter("difference <> 0")
    assert rows(changed_df, "metric", "difference") == [
        ("net_cents", -100),
        ("refunded_cents", 100),
    ]
    with pytest.raises(InvalidRequest):
        store.compare(first.run_id, blocked.run_id)
    with pytest.raises(InvalidRequest):
        store.verify(blocked.run_id)
    with pytest.raises(NotFound):
        store.verify("../head")


def test_cannot_cancel_finished_run_or_retry_published_run(used):
    store, _, (first, _, blocked) = used
    with pytest.raises(InvalidRequest):
        store.cancel(blocked.run_id)
    with pytest.raises(InvalidRequest):
        store.retry(first.run_id, "retry-of-first")


def test_manifest_lists_hash_of_every_file(spark, used):
    store, store_dir, (first, _, _) = used
    snapshot_dir = store_dir / "snapshots" / first.run_id
    data_files = [
        p
        for p in snapshot_dir.rglob("*.parquet")
        if p.parent.name != manifest.FILE_TABLE
    ]
    expected = [
        (
            str(path.relative_to(snapshot_dir)),
            hashlib.sha256(path.read_bytes()).hexdigest(),
        )
        for path in [*data_files, snapshot_dir / "report.json"]
    ]
    manifest_df = spark.read.parquet(str(snapshot_dir / manifest.FILE_TABLE))
    assert rows(manifest_df, "path", "sha256") == sorted(expected)
    header = manifest.read_header(store.snapshot(first.run_id))
    assert (header["raw_hash"], header["files"]) == (first.raw_hash, len(expected))


@pytest.mark.parametrize(
    "pattern, artifact",
    [
        ("snapshots/{run.run_id}/daily/*.parquet", "daily"),
        ("snapshots/{run.run_id}/report.json", "report"),
        ("raw/{run.raw_hash}/*.parquet", "raw_input"),
    ],
)
def test_verify_detects_corruption_without_modifying_store(used, pattern, artifact):
    store, store_dir, (first, _, _) = used
    target_file: Path = max(
        store_dir.glob(pattern.format(run=first)), key=lambda p: p.stat().st_size
    )
    original_bytes = target_file.read_bytes()
    listing = sorted(store_dir.rglob("*"))
    target_file.write_bytes(
        original_bytes[:5] + bytes([original_bytes[5] ^ 1]) + original_bytes[6:]
    )
    try:
        assert failed_artifacts(store, first.run_id) == [artifact]
        assert sorted(store_dir.rglob("*")) == listing
    finally:
        target_file.write_bytes(original_bytes)
    assert failed_artifacts(store, first.run_id) == []


def test_verify_detects_unexpected_file(used):
    store, store_dir, (first, _, _) = used
    original_file = next(
        (store_dir / "snapshots" / first.run_id / "inventory").glob("*.parquet")
    )
    extra_file = original_file.with_name("extra.parquet")
    extra_file.write_bytes(original_file.read_bytes())
    try:
        assert failed_artifacts(store, first.run_id) == ["inventory"]
    finally:
        extra_file.unlink()


def test_input_lines_can_be_looked_up(used):
    store, _, (first, _, _) = used
    assert '"PAY-A"' in store.input_line(first.run_id, 4)
    with pytest.raises(NotFound):
        store.input_line(first.run_id, 8)


def test_audit_operators_work_on_live_store(used):
    store, _, (first, second, _) = used
    assert rows(
        runs.get_recent_runs(store.runs()), "position", "status", "last_step"
    ) == [
        (1, "blocked", "reconcile"),
        (2, "published", "publish"),
        (3, "published", "publish"),
    ]
    history_df = store_audit.publication_history(
        store.runs(), store.files("report.json")
    )
    assert set(rows(history_df, "previous_run_id", "run_id")) == {
        (first.run_id, second.run_id)
    }
    retention_df = store_audit.build_retention_plan(store.runs(), store.files(), days=0)
    assert set(
        rows(
            retention_df.filter("action <> 'keep'"),
            "action",
            "substring_index(path, '/', 2)",
        )
    ) == {
        ("expire", f"raw/{first.raw_hash}"),
        ("expire", f"snapshots/{first.run_id}"),
    }


def test_store_works_on_remote_filesystem(spark, remote_path):
    store = Store(spark, f"{remote_path}/store")
    (run,) = run_batches(store, {"trade": make_raw_batch(spark, sample_events())})
    assert run.unless_failed() == store.active_run() and store.verify(run.run_id)


def test_idempotency_key_identifies_single_request(spark, store):
    run = store.submit(make_raw_batch(spark, sample_events()), "request-1")
    assert (
        store.submit(make_raw_batch(spark, sample_events(), first_line=50), "request-1")
        == run
    )
    for events, idempotency_key, scenario in [
        (LATE_REFUND, "request-1", ""),
        (sample_events(), "request-1", "other"),
        (sample_events(), "short", ""),
    ]:
        with pytest.raises(InvalidRequest):
            store.submit(make_raw_batch(spark, events), idempotency_key, scenario)
    assert (
        store.submit(make_raw_batch(spark, sample_events()), "request-2").run_id
        != run.run_id
    )
    assert store.archive.folder.find("*") == [run.raw_hash]


def test_each_run_keeps_its_own_line_numbers(spark, store):
    first = store.submit(make_raw_batch(spark, sample_events()), "request-1")
    second = store.submit(
        make_raw_batch(spark, sample_events(), first_line=101), "request-2"
    )
    assert store.archive.folder.find("*") == [first.raw_hash]
    assert store.input_line(second.run_id, 104) == store.input_line(first.run_id, 4)
    with pytest.raises(NotFound):
        store.input_line(second.run_id, 4)

    corrections = [
        (1, 106, "put", json.dumps(refund(5)), START),
        (2, 107, "withdraw", None, START),
    ]
    corrections = create_local_dataframe(
        spark, corrections, SCHEMAS["feed_corrections"]
    )
    corrected_run = store.correct(second.run_id, corrections, "request-3")
    expected_df = make_raw_batch(
        spark, [*sample_events()[:5], refund(5)], first_line=101
    )
    assert rows(store.input(corrected_run.run_id)) == rows(expected_df)

    store.cancel(second.run_id)
    retry_run = store.retry(Worker(store).execute(second.run_id).run_id, "request-4")
    assert rows(store.input(retry_run.run_id), "min(line)") == [(101,)]


def test_retry_output_matches_uninterrupted_run(spark, store, used):
    worker = Worker(store)
    failing_run = store.submit(
        make_raw_batch(spark, LATE_REFUND), "request-1", fault=FAIL_BEFORE_PUBLISH
    )
    with pytest.raises(RunFailed):
        worker.execute(failing_run.run_id).unless_failed()
    with pytest.raises(NotFound):
        store.snapshot()
    retry_run = worker.execute(store.retry(failing_run.run_id, "request-2").run_id)
    assert (retry_run.status, retry_run.parent_id) == ("published", failing_run.run_id)
    assert store.orphans() == [failing_run.run_id]
    assert (
        store.snapshot().figures()["fingerprint"]
        == used[0].snapshot().figures()["fingerprint"]
    )


def test_tampered_input_is_rejected_and_left_unchanged(spark, store):
    run = store.submit(make_raw_batch(spark, sample_events()), "request-1")
    injected_df = make_raw_batch(spark, [refund(entity="FORGED")], first_line=8)
    injected_df.write.mode("append").parquet(store.archive.folder.path(run.raw_hash))
    failed_run = Worker(store).execute(run.run_id)
    assert failed_run.status == "failed" and "checksum" in failed_run.error
    with pytest.raises(ChecksumMismatch):
        store.retry(run.run_id, "request-2")
    with pytest.raises(ChecksumMismatch):
        store.submit(make_raw_batch(spark, sample_events()), "request-3")
    assert not store.folder.exists("staging") and store.runs().count() == 1
    assert store.archive.unverified(run.raw_hash).count() == 8


@pytest.mark.parametrize("step", ["validate", "model", "reconcile"])
def test_cancelling_during_rebuild_prevents_publication(spark, store, step):
    def rebuild_with_cancellation(raw_df, output, run_id, begin_step):
        def begin_and_cancel(step_name: str) -> None:
            begin_step(step_name)
            if step_name == step:
                store.cancel(run_id)

        return rebuild(raw_df, output, run_id, begin_and_cancel)

    run = store.submit(make_raw_batch(spark, sample_events()), "request-1")
    finished_run = Worker(store, rebuild_with_cancellation).execute(run.run_id)
    assert (finished_run.status, finished_run.last_step) == ("cancelled", step)
    assert store.active_run() is None and not store.folder.exists("snapshots")


def test_crashed_worker_holds_lock_until_recovery(spark, store):
    def crash(*_):
        raise SystemExit

    crashed_run, queued_run = (
        store.submit(make_raw_batch(spark, sample_events()), f"request-{n}")
        for n in (1, 2)
    )
    with pytest.raises(SystemExit):
        Worker(store, crash).execute(crashed_run.run_id)
    with pytest.raises(TimeoutError):
        Worker(store).execute(queued_run.run_id, patience=0)
    assert Worker(store).recover().status == "failed"
    assert Worker(store).recover() is None
    assert [(run.run_id, run.status) for run in Worker(store).drain()] == [
        (queued_run.run_id, "published")
    ]


def test_stalled_worker_cannot_publish_after_recovery(spark, store):
    class StalledWorker(Worker):
        def _begin(self, run, step):
            super()._begin(run, step)
            if step == "publish":
                Worker(store).recover()

    run = store.submit(make_raw_batch(spark, sample_events()), "request-1")
    assert StalledWorker(store).execute(run.run_id).status == "failed"
    assert store.active_run() is None and store.orphans() == [run.run_id]


def test_crash_after_pointer_swap_recovers_as_published(spark, store):
    class CrashingWorker(Worker):
        def _finish(self, run_id, **fields):
            raise SystemExit

    run = store.submit(make_raw_batch(spark, sample_events()), "request-1")
    with pytest.raises(SystemExit):
        CrashingWorker(store).execute(run.run_id)
    assert store.snapshot().is_complete()
    assert Worker(store).recover().status == "published"


def test_concurrent_clients_and_workers(spark, store):
    batches = {
        "1": sample_events(),
        "2": [*sample_events(), capture(1)],
        "3": LATE_REFUND,
    }
    writers_done = threading.Event()
    completeness_results = set()

    def run_each_three_times(*actions) -> list:
        return run_concurrently(
            spark, *(action for action in actions for _ in range(3))
        )

    def submit(name: str):
        return store.submit(
            make_raw_batch(spark, batches[name]), f"request-{name}", name
        )

    def run_writers() -> list:
        try:
            submitted_runs = run_each_three_times(
                *(partial(submit, name) for name in batches)
            )
            run_each_three_times(partial(store.cancel, submitted_runs[-1].run_id))
            run_each_three_times(Worker(store).drain)
            submitted_runs += run_each_three_times(
                partial(store.retry, submitted_runs[-1].run_id, "request-4")
            )
            run_each_three_times(Worker(store).drain)
            return submitted_runs
        finally:
            writers_done.set()

    def poll_active_snapshot() -> None:
        while not writers_done.wait(0.05):
            if active := store.active_run():
                artifacts = (*LEDGER_TABLES, SUMMARY_FILE, manifest.HEADER_FILE)
                completeness_results.add(
                    all(map(store.snapshot(active.run_id).folder.exists, artifacts))
                )

    submitted_runs, _ = run_concurrently(spark, run_writers, poll_active_snapshot)
    assert list(Counter(run.run_id for run in submitted_runs).values()) == [
        3
    ] * 4 and completeness_results == {True}
    assert rows(
        runs.with_execution_stats(store.runs()),
        "scenario",
        "status",
        "builds",
        "overlapped",
    ) == [
        ("1", "published", 1, False),
        ("2", "blocked", 1, False),
        ("3", "cancelled", 0, False),
        ("3", "published", 1, False),
    ]


def test_detects_overlapping_runs(spark):
    def make_steps(*minutes: int) -> list[dict]:
        return [
            {"name": "validate", "logged_at": START.replace(minute=n)} for n in minutes
        ]

    run_logs = [
        ("a", make_steps(0, 9)),
        ("b", make_steps(2)),
        ("c", make_steps(5)),
        ("d", make_steps(9)),
        ("e", []),
    ]
    schema = "run_id string, steps array<struct<name: string, logged_at: timestamp>>"
    stats_df = runs.with_execution_stats(
        create_local_dataframe(spark, run_logs, schema)
    )
    assert rows(stats_df.filter("overlapped OR builds > 1"), "run_id") == [
        ("a",),
        ("b",),
        ("c",),
    ]


def test_concurrent_submissions_audit(spark, crowded_tables):
    audit_df = drills.concurrent_submissions(spark, crowded_tables)
    assert rows(
        audit_df, "batch", "is_retry", "status", "builds", "overlapped", "is_whole"
    ) == [
        ("B 'x", False, "blocked", 1, False, None),
        ("b1", False, "published", 1, False, True),
        ("b2", False, "published", 1, False, True),
        ("b3", False, "blocked", 1, False, None),
        ("b4", False, "published", 1, False, True),
        ("b5", False, "cancelled", 0, False, None),
        ("b5", True, "published", 1, False, True),
    ]
