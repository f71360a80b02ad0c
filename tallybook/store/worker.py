"""Execute queued runs in six steps: retain, validate, model, reconcile, seal and publish.

A writer lock serializes workers. The lock and the active snapshot pointer share one record, so a
worker that has lost the lock cannot publish, even if it was wrongly presumed dead.
"""

import logging
import time
from collections.abc import Callable, Iterator, Mapping
from functools import partial

from pyspark.sql import DataFrame

from tallybook.errors import LockTimeout, TallybookError
from tallybook.jobs.rebuild import rebuild
from tallybook.jobs.report import Report
from tallybook.operators.runs import ABANDONED_RUN_MESSAGE
from tallybook.store import manifest
from tallybook.store.client import Store
from tallybook.store.run import FAIL_BEFORE_PUBLISH, Run, batch_key, now

_POLL_SECONDS = 0.2
_MAX_ERROR_LENGTH = 2000

log = logging.getLogger(__name__)


class _RunStopped(TallybookError):
    """Raised to deliberately stop a run without publishing."""

    def __init__(self, status: str, reason: str):
        super().__init__(reason)
        self.status = status


class Worker:
    """Executes a store's runs. `build` takes the arguments of `rebuild` and creates a candidate."""

    def __init__(self, store: Store, build: Callable[..., Report] = rebuild):
        self.store = store
        self.build = build

    def execute(self, run_id: str, patience: float | None = None) -> Run:
        """Execute a queued run to completion, waiting up to `patience` seconds for the lock.

        Failures are recorded on the run rather than raised. Non-queued runs are returned unchanged.
        """
        run = self.store.run(run_id)
        if run.status != "queued":
            return run
        self._take_turn(run_id, patience)
        if self.store.run(run_id).status == "queued":
            start_time = time.monotonic()
            outcome = self._attempt(
                self.store.update_run(run_id, lambda _: {"status": "running"})
            )
            self._finish(
                run_id, **outcome, elapsed_ms=1000 * (time.monotonic() - start_time)
            )
        self._end_turn(run_id)
        return self.store.run(run_id)

    def drain(self, patience: float | None = None) -> list[Run]:
        """Execute queued runs in FIFO order until the queue is empty."""
        completed_runs = []
        while next_run_id := self._oldest_queued():
            completed_runs.append(self.execute(next_run_id, patience))
        return completed_runs

    def recover(self) -> Run | None:
        """Revoke a crashed worker's lock, then finalize and return the run that held it.

        Only the lock holder can be running. Its run is marked failed and can be retried, unless it
        had already updated the active snapshot pointer. Its staged output is never reused.
        """
        abandoned_id = self.store.head.read().get("writer")
        if abandoned_id is None:
            return None
        head = self.store.head.update(
            lambda head: (
                head | {"revoked": True} if head["writer"] == abandoned_id else head
            )
        )
        if head.get("active") == abandoned_id:
            self._finish(abandoned_id, status="published")
        else:
            self._finish(abandoned_id, status="failed", error=ABANDONED_RUN_MESSAGE)
        self._end_turn(abandoned_id)
        return self.store.run(abandoned_id)

    def _attempt(self, run: Run) -> dict:
        try:
            self._publish(run)
        except _RunStopped as error:
            return {"status": error.status, "error": str(error)}
        except Exception as error:
            reason = f"{type(error).__name__}: {error}"
            log.warning("run %s failed: %s", run.run_id, reason)
            return {"status": "failed", "error": reason[:_MAX_ERROR_LENGTH]}
        return {"status": "published"}

    def _publish(self, run: Run) -> None:
        folder = self.store.folder
        staging_dir = f"staging/{run.run_id}"
        self._begin(run, "retain")
        items_df = self.store.input(run.run_id)
        candidate = self.build(
            items_df, folder.path(staging_dir), run.run_id, partial(self._begin, run)
        )
        failed_ids = [
            check["id"]
            for check in candidate.figures()["checks"]
            if not check["passed"]
        ]
        if failed_ids:
            raise _RunStopped("blocked", f"Checks not passed: {', '.join(failed_ids)}.")
        self._begin(run, "seal")
        manifest.write_manifest(candidate, run)
        if not folder.move(staging_dir, f"snapshots/{run.run_id}"):
            raise _RunStopped("failed", "Another snapshot has this run's id.")
        if run.fault == FAIL_BEFORE_PUBLISH:
            raise _RunStopped(
                "failed", "Drill: stopped between sealing and switching the pointer."
            )
        self._begin(run, "publish")

        def activate_snapshot(head: dict) -> dict:
            if head["writer"] != run.run_id or head["revoked"]:
                raise _RunStopped("failed", ABANDONED_RUN_MESSAGE)
            return head | {"active": run.run_id}

        self.store.head.update(activate_snapshot)

    def _begin(self, run: Run, step: str) -> None:
        """Record the start of a step, or raise if the run has been cancelled or abandoned."""

        def append_step(latest: Run) -> dict:
            if latest.status != "running":
                raise _RunStopped(latest.status, ABANDONED_RUN_MESSAGE)
            if latest.cancel_requested:
                raise _RunStopped(
                    "cancelled", f"Cancelled on request before the step {step}."
                )
            return {"steps": [*latest.steps, {"name": step, "logged_at": now()}]}

        self.store.update_run(run.run_id, append_step)

    def _finish(self, run_id: str, **fields) -> None:
        self.store.update_run(
            run_id, lambda run: fields if run.status == "running" else {}
        )

    def _take_turn(self, run_id: str, patience: float | None) -> None:
        def acquire_lock(head: dict) -> dict:
            if head.get("writer"):
                raise LockTimeout(
                    f"run {head['writer']} has the turn; recover it if its worker has died"
                )
            return head | {"writer": run_id, "revoked": False}

        start_time, last_warning = time.monotonic(), None
        while True:
            try:
                self.store.head.update(acquire_lock)
                return
            except LockTimeout as error:
                if patience is not None and time.monotonic() - start_time >= patience:
                    raise
                if str(error) != last_warning:
                    log.warning(
                        "run %s is waiting: %s", run_id, last_warning := str(error)
                    )
                time.sleep(_POLL_SECONDS)

    def _end_turn(self, run_id: str) -> None:
        self.store.head.update(
            lambda head: head | {"writer": None} if head["writer"] == run_id else head
        )

    def _oldest_queued(self) -> str | None:
        queued_df = self.store.runs().filter("status = 'queued'")
        return queued_df.selectExpr(
            "min_by(run_id, struct(created_at, run_id))"
        ).first()[0]


def run_batches(
    store: Store, batches: Mapping[str, DataFrame], patience: float | None = None
) -> Iterator[Run]:
    """Submit and execute batches in name order, yielding each run as it finishes.

    Request keys are derived from batch names, so repeated calls are idempotent.
    """
    worker = Worker(store)
    for name in sorted(batches):
        yield worker.execute(
            store.submit(batches[name], batch_key(name), name).run_id, patience
        )
