"""Publication failure and recovery drills, each run against an isolated store."""

from collections.abc import Callable
from contextlib import suppress
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallybook.jobs.rebuild import store_events
from tallybook.jobs.report import CHECKS_TYPE, SUMMARY_FILE, Report
from tallybook.operators import identity, runs, store_audit
from tallybook.operators.content import decode, filter_valid
from tallybook.plans import inputs
from tallybook.session import run_concurrently
from tallybook.sources.parquet import create_local_dataframe
from tallybook.sources.scratch import scratch_path
from tallybook.store import Run, Store, Worker, manifest
from tallybook.store.run import FAIL_BEFORE_PUBLISH, batch_key


def retry_interrupted_publication(
    spark: SparkSession, data_dir: str, first: str = "b1", interrupted: str = "b4"
) -> DataFrame:
    """Publish a batch, fail another just before the pointer switch, and retry it.

    Returns one row per attempt with the store's state immediately afterwards.
    """
    store = Store(spark, scratch_path(spark, "store"))
    attempts: dict[str, int] = {}
    rows = []

    def execute_attempt(queued: Run) -> Run:
        run = Worker(store).execute(queued.run_id)
        attempts[run.run_id] = len(attempts) + 1
        active = store.active_run()
        active_state = (
            (attempts[active.run_id], _net_cents(store, active))
            if active
            else (None, None)
        )
        outcome = (
            attempts[run.run_id],
            run.scenario,
            run.status,
            attempts.get(run.parent_id),
        )
        rows.append((*outcome, *active_state, len(store.orphans())))
        return run

    execute_attempt(_submit(store, data_dir, first)).unless_failed()
    failed_run = execute_attempt(
        _submit(store, data_dir, interrupted, FAIL_BEFORE_PUBLISH)
    )
    execute_attempt(_retry(store, failed_run)).unless_failed()
    return create_local_dataframe(
        spark,
        rows,
        "attempt int, batch string, status string, parent_attempt int, active_attempt int,"
        " active_net_cents bigint, orphans bigint",
    )


def restart_after_hard_stop(
    spark: SparkSession,
    data_dir: str,
    batches: tuple[str, str, str] = ("b1", "b4", "b5"),
) -> DataFrame:
    """Queue three batches, cancel the last, crash the worker during the first, and restart.

    The new worker recovers from persisted state alone, drains the queue and retries the crashed
    run. Returns one row per run with its final state.
    """
    store = Store(spark, scratch_path(spark, "store"))
    crashed, queued, cancelled = (_submit(store, data_dir, name) for name in batches)
    store.cancel(cancelled.run_id)
    with suppress(SystemExit):
        Worker(store, build=_exit_while_staging).execute(crashed.run_id)

    store = Store(spark, store.folder.location)
    worker = Worker(store)
    worker.recover()
    worker.drain()
    retried = worker.execute(_retry(store, crashed).run_id)

    run_numbers = {
        run.run_id: n
        for n, run in enumerate((crashed, queued, cancelled, retried), start=1)
    }
    active = store.active_run()
    rows = [
        (
            run_numbers[run.run_id],
            run.scenario,
            run.status,
            run_numbers.get(run.parent_id),
            run.input_count,
            _net_cents(store, run),
            run == active,
        )
        for run in map(store.run, run_numbers)
    ]
    return create_local_dataframe(
        spark,
        rows,
        "run_no int, batch string, status string, parent_run_no int, input_count bigint,"
        " net_cents bigint, is_active boolean",
    )


def inspect_runs(
    spark: SparkSession, data_dir: str, interrupted: str = "b4", waiting: str = "b5"
) -> DataFrame:
    """Return every run in a store with its stages, error, summary and checks, regardless of status.

    All batches are submitted and run in name order, but one fails just before the pointer switch
    and one stays queued. Metrics come from each run's own report and are null if it has none.
    """
    store = Store(spark, scratch_path(spark, "store"))
    names = inputs.submitted_batches(spark, data_dir)
    faults = {interrupted: FAIL_BEFORE_PUBLISH}
    submissions = (
        partial(_submit, store, data_dir, name, faults.get(name)) for name in names
    )
    queued = run_concurrently(spark, *submissions)
    for run in queued:
        if run.scenario != waiting:
            Worker(store).execute(run.run_id)

    def describe_run(run_id: str) -> tuple:
        run, is_active, report = store.inspect(run_id)
        summary = report.figures() if report else {"totals": {}}
        summary_fields = (
            "accepted_count",
            "duplicate_count",
            "net_cents",
            "can_publish",
            "checks",
        )
        stages = [step["name"] for step in run.steps]
        record = (
            run.scenario,
            run.status,
            stages,
            run.error,
            run.input_count,
            is_active,
        )
        return *record, *map((summary | summary["totals"]).get, summary_fields)

    return create_local_dataframe(
        spark,
        [describe_run(run.run_id) for run in queued],
        "batch string, status string, stages array<string>, error string, input_count bigint,"
        " is_active boolean, accepted_count bigint, duplicate_count bigint, net_cents bigint,"
        f" can_publish boolean, checks {CHECKS_TYPE}",
    )


def concurrent_submissions(
    spark: SparkSession, data_dir: str, clients: int = 2
) -> DataFrame:
    """Send identical requests from several clients to one store and audit the recorded runs.

    Each client submits every batch, cancels and retries the last, and drains the queue. Returns one
    row per run with the metrics from `runs.with_execution_stats`, its published total, and whether
    its snapshot contains every file in its manifest. A consistent store has one run per request,
    at most one build per run, no overlapping builds, and only complete snapshots.
    """
    location = scratch_path(spark, "store")
    stores = [Store(spark, location) for _ in range(clients)]
    names = inputs.submitted_batches(spark, data_dir)
    queued = run_concurrently(
        spark, *(partial(_submit, s, data_dir, n) for n in names for s in stores)
    )
    for last_run in queued[-1:]:
        for store in stores:
            store.cancel(last_run.run_id)
        for store in stores:
            Worker(store).drain()
            Worker(store).execute(_retry(store, last_run).run_id).unless_failed()

    store = stores[0]
    published = create_local_dataframe(
        spark, [], "run_id string, net_cents bigint, is_whole boolean"
    )
    if store.active_run():
        totals = store_audit.parse_reports(store.files(SUMMARY_FILE), "snapshots")
        published = manifest.check_completeness(store.files()).join(totals, "run_id")
    return (
        runs.with_execution_stats(store.runs())
        .join(published, "run_id", "left")
        .selectExpr(
            "scenario AS batch",
            "parent_id IS NOT NULL AS is_retry",
            "status",
            "input_count",
            "net_cents",
            "builds",
            "overlapped",
            "is_whole",
        )
    )


def _submit(store: Store, data_dir: str, name: str, fault: str | None = None) -> Run:
    items = inputs.submitted_batch(store.spark, data_dir, name)
    return store.submit(items, batch_key(name), name, fault)


def _retry(store: Store, run: Run) -> Run:
    return store.retry(run.run_id, batch_key(run.scenario, "retry"))


def _net_cents(store: Store, run: Run) -> int | None:
    if run.status != "published":
        return None
    return store.snapshot(run.run_id).figures()["totals"]["net_cents"]


def _exit_while_staging(
    items: DataFrame, output: str, run_id: str, begin_stage: Callable
) -> Report:
    """Simulate a crash: write a partial report, then exit, bypassing worker error handling."""
    begin_stage("validate")
    store_events(
        Report(items.sparkSession, output),
        identity.get_accepted_events(filter_valid(decode(items))),
    )
    raise SystemExit(f"the worker of run {run_id} is gone")
