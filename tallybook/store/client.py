"""Client API for the store. Safe for concurrent use by multiple clients and consumers."""

import re
from collections.abc import Callable
from dataclasses import asdict
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from tallybook.errors import NotFound, InvalidRequest, TallybookError
from tallybook.functions import exprs
from tallybook.jobs.report import Report
from tallybook.operators import corrections
from tallybook.operators.digests import compute_checksum
from tallybook.operators.runs import RETRYABLE_STATUSES
from tallybook.operators.store_audit import compare_totals
from tallybook.operators.unions import combine_single_rows
from tallybook.session import configure
from tallybook.sources.files import Folder, read_files
from tallybook.sources.parquet import create_local_dataframe
from tallybook.sources.record import VersionedRecord
from tallybook.sources.scratch import staged
from tallybook.sources.tables import SCHEMAS
from tallybook.store import manifest
from tallybook.store.archive import Archive
from tallybook.store.run import FAIL_BEFORE_PUBLISH, Run, now, run_id_for


class ArtifactCheck(NamedTuple):
    """File integrity check result for a table, the report or the archived input."""

    artifact: str
    passed: bool
    files: int


class VerificationResult(NamedTuple):
    """Snapshot verification result. Falsy if any check failed."""

    ok: bool
    verdicts: list[ArtifactCheck]

    def __bool__(self) -> bool:
        return self.ok


class RunDetails(NamedTuple):
    """A run's current state. `report` is set once the rebuild completes, regardless of status."""

    run: Run
    is_active: bool
    report: Report | None


class Store:
    """A store directory. All state is persisted in files, so any process can open it any time."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = configure(spark)
        self.folder = Folder(spark, location)
        self.archive = Archive(spark, self.folder.path("raw"))
        self.head = VersionedRecord(self.folder, "head")

    def submit(
        self,
        items_df: DataFrame,
        request_key: str,
        scenario: str = "",
        fault: str | None = None,
    ) -> Run:
        """Archive a batch of (line, raw) and queue a run for it; `scenario` is a free-form label.

        Idempotent: repeats return the original run. Reusing a key for another request is rejected.
        """
        if fault not in (None, FAIL_BEFORE_PUBLISH):
            raise InvalidRequest(f"there is no drill called {fault}")
        run_id = run_id_for(request_key)
        checksum = compute_checksum(items_df)
        new_run = Run(run_id, request_key, scenario, *checksum, fault=fault)
        return self._enqueue(new_run, lambda: self.archive.retain(items_df, checksum))

    def retry(self, run_id: str, request_key: str) -> Run:
        """Queue a child run that reuses the input of a failed, blocked or cancelled run."""
        parent = self.run(run_id)
        if parent.status not in RETRYABLE_STATUSES:
            raise InvalidRequest(
                f"run {run_id} is {parent.status} and cannot be retried"
            )
        inherited = (
            parent.scenario,
            parent.raw_hash,
            parent.input_count,
            parent.numbering,
        )
        child = Run(run_id_for(request_key), request_key, *inherited, parent_id=run_id)
        return self._enqueue(child, lambda: self.input(run_id))

    def correct(self, run_id: str, corrections_df: DataFrame, request_key: str) -> Run:
        """Apply manual corrections to a run's input and queue a new run on the result.

        The corrected batch is archived as new input; the original is not modified.
        """
        run = self.run(run_id)
        if invalid := corrections.unusable(corrections_df).first():
            raise InvalidRequest(
                f"correction {invalid.correction_id} is unusable: {invalid.reason}"
            )
        items_df = corrections.apply_corrections(self.input(run_id), corrections_df)
        with staged(items_df, "corrected") as corrected_df:
            return self.submit(corrected_df, request_key, run.scenario)

    def cancel(self, run_id: str) -> Run:
        """Request cancellation at the next step. Once this returns, the run cannot be published."""

        def request_cancellation(run: Run) -> dict:
            if run.status not in ("queued", "running") or run.last_step == "publish":
                raise InvalidRequest(f"it is too late to cancel run {run_id}")
            return {"cancel_requested": True}

        return self.update_run(self.run(run_id).run_id, request_cancellation)

    def update_run(self, run_id: str, update_fn: Callable[[Run], dict]) -> Run:
        """Atomically set the fields that `update_fn` returns for the run's latest state."""

        def apply_update(state: dict) -> dict:
            fields = update_fn(Run(**state))
            return {**state, **fields, "updated_at": now()} if fields else state

        return Run(**self._record(run_id).update(apply_update))

    def run(self, run_id: str) -> Run:
        """Return the latest state of a run."""
        state = re.fullmatch("[0-9a-f]+", run_id) and self._record(run_id).read()
        if not state:
            raise NotFound(f"there is no run {run_id}")
        return Run(**state)

    def runs(self) -> DataFrame:
        """Return the latest state of every run, using the `run_history` schema."""
        schema = SCHEMAS["run_history"]
        if not self.folder.exists("runs"):
            return create_local_dataframe(self.spark, [], schema)
        return (
            self.spark.read.json(
                self.folder.path("runs"), schema, recursiveFileLookup=True
            )
            .selectExpr(
                "run_id", "struct(*) AS state", "_metadata.file_name AS revision"
            )
            .groupBy("run_id")
            .agg(*exprs("max_by(state, revision) AS state"))
            .select("state.*")
        )

    def files(self, name_glob: str = "*") -> DataFrame:
        """Return input and output files matching `name_glob`, in the format `store_audit` uses."""
        files_df = read_files(self.folder, pathGlobFilter=name_glob)
        return files_df.filter("path RLIKE '^(raw|staging|snapshots)/'")

    def active_run(self) -> Run | None:
        """Return the run whose snapshot consumers should read, or None if nothing is published."""
        active_id = self.head.read().get("active")
        return self.run(active_id) if active_id else None

    def snapshot(self, run_id: str | None = None) -> Report:
        """Return a published run's snapshot, defaulting to the active run."""
        active_id = self.head.read().get("active")
        if run_id is None and active_id is None:
            raise NotFound("nothing has been published yet")
        if run_id not in (None, active_id) and self.run(run_id).status != "published":
            raise InvalidRequest(f"run {run_id} is not published")
        return Report(self.spark, self.folder.path(f"snapshots/{run_id or active_id}"))

    def inspect(self, run_id: str) -> RunDetails:
        """Return details for a run in any status, without scanning tables or modifying state."""
        run = self.run(run_id)
        paths = (
            self.folder.path(f"{area}/{run_id}") for area in ("staging", "snapshots")
        )
        reports = filter(
            Report.is_complete, (Report(self.spark, path) for path in paths)
        )
        return RunDetails(
            run, self.head.read().get("active") == run_id, next(reports, None)
        )

    def report(self, run_id: str) -> Report:
        """Return the completed report of any run, e.g. to investigate why it was blocked."""
        if report := self.inspect(run_id).report:
            return report
        raise NotFound(f"run {run_id} has no complete report")

    def input(self, run_id: str) -> DataFrame:
        """Load and verify a run's archived input, with its line numbers as submitted."""
        run = self.run(run_id)
        return self.archive.load(run.raw_hash, run.numbering)

    def input_line(self, run_id: str, line: int) -> str | None:
        """Return the raw text of one line of a run's archived input."""
        run = self.run(run_id)
        return self.archive.item(run.raw_hash, line, run.numbering)

    def orphans(self) -> list[str]:
        """List finalized snapshots with no published run. They are kept for manual review."""
        run_ids = [
            (path.removeprefix("snapshots/"),)
            for path in self.folder.find("snapshots/*")
        ]
        snapshots_df = create_local_dataframe(self.spark, run_ids, "run_id string")
        orphans_df = snapshots_df.join(
            self.runs().filter("status = 'published'"), "run_id", "left_anti"
        )
        return sorted(row.run_id for row in orphans_df.collect())

    def compare(self, before_run_id: str, after_run_id: str) -> DataFrame:
        """Compare the monetary totals and fingerprints of two published runs."""
        pair_df = combine_single_rows(
            self.snapshot(before_run_id).summary().selectExpr("struct(*) AS before"),
            self.snapshot(after_run_id).summary().selectExpr("struct(*) AS after"),
        )
        fingerprints = [
            f"{side}.fingerprint AS {side}_fingerprint" for side in pair_df.columns
        ]
        return compare_totals(pair_df, fingerprints)

    def verify(self, run_id: str) -> VerificationResult:
        """Verify the checksums of a published snapshot and its input without modifying either."""
        snapshot = self.snapshot(run_id)
        checks = sorted(
            ArtifactCheck(*row) for row in manifest.check_artifacts(snapshot).collect()
        )
        if (
            sum(check.files for check in checks)
            != manifest.read_header(snapshot)["files"]
        ):
            checks.append(ArtifactCheck("manifest", False, 1))
        checks.append(self._verify_input(self.run(run_id)))
        return VerificationResult(all(check.passed for check in checks), checks)

    def _verify_input(self, run: Run) -> ArtifactCheck:
        file_count = self.archive.folder.count(f"{run.raw_hash}/*.parquet")
        try:
            self.input(run.run_id)
        except (TallybookError, PySparkException, Py4JJavaError):
            # Corruption may also make the files unreadable as Parquet.
            return ArtifactCheck("raw_input", False, file_count)
        return ArtifactCheck("raw_input", True, file_count)

    def _enqueue(self, new_run: Run, ensure_input: Callable[[], object]) -> Run:
        record = self._record(new_run.run_id)
        if not record.read():
            ensure_input()
        run = Run(**record.update(lambda state: state or asdict(new_run)))
        if run.request != new_run.request:
            raise InvalidRequest(
                f"the key {new_run.request_key} belongs to a different request"
            )
        return run

    def _record(self, run_id: str) -> VersionedRecord:
        return VersionedRecord(self.folder, f"runs/{run_id}")
