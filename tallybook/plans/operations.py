"""Queries on a store's history, based on its run history and stored files tables."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from tallybook.jobs.admission import enqueue_runs
from tallybook.operators import runs, store_audit
from tallybook.operators.skew import lookup_join
from tallybook.sources.scratch import scratch_path, stage
from tallybook.sources.tables import read_table
from tallybook.sources.versioned import AppendTable

RESTARTED_AT = datetime(2025, 7, 2, tzinfo=timezone.utc)


def admit_run_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge submissions and retries into a copy of the run table and return their outcomes."""
    run_table = AppendTable(spark, scratch_path(spark, "runs"))
    run_table.commit(0, read_table(spark, data_dir, "run_history"))
    return enqueue_runs(run_table, read_table(spark, data_dir, "run_requests"))


def recover_interrupted_runs(
    spark: SparkSession, data_dir: str, restarted_at: datetime = RESTARTED_AT
) -> DataFrame:
    """Write the run table after restart recovery and return retry flags and queue positions."""
    updated = stage(
        runs.recover(read_table(spark, data_dir, "run_history"), restarted_at), "runs"
    )
    return runs.with_queue_position(updated).selectExpr(
        "run_id", "recovered", "status", "updated_at", "retryable", "queue_position"
    )


def recent_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 most recent runs with their status, progress and retries."""
    return runs.get_recent_runs(read_table(spark, data_dir, "run_history"))


def retry_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's first attempt and whether any run in its retry lineage was published."""
    return runs.build_retry_lineage(read_table(spark, data_dir, "run_history"))


def store_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the active publication and the state of the store."""
    return store_audit.build_overview(*_read_runs_and_files(spark, data_dir))


def orphan_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find snapshot directories that do not belong to a published run."""
    return store_audit.find_orphan_snapshots(*_read_runs_and_files(spark, data_dir))


def write_manifests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a JSON manifest for each staged run that is ready and return the file entries."""
    output_dir = scratch_path(spark, "manifests")
    written_dfs = []
    manifests = store_audit.build_manifests(*_read_runs_and_files(spark, data_dir))
    for name, df in zip(("headers", "entries"), manifests):
        df.write.json(f"{output_dir}/{name}")
        written_dfs.append(spark.read.json(f"{output_dir}/{name}", df.schema))
    headers, entries = written_dfs
    return lookup_join(entries, headers, ["run_id"], "inner").selectExpr(
        *entries.columns, "raw_hash", "business_fingerprint"
    )


def verify_stored_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verify every file of every published run against its recorded checksum."""
    return store_audit.verify_snapshots(*_read_runs_and_files(spark, data_dir))


def load_retained_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the numbered records of all archived JSON array files with a valid checksum."""
    return store_audit.parse_retained_items(*_read_runs_and_files(spark, data_dir))


def publication_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each publication's totals with those of the previous publication."""
    return store_audit.publication_history(*_read_runs_and_files(spark, data_dir))


def retention_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a plan of which files to keep, review or expire. Nothing is deleted."""
    return stage(
        store_audit.build_retention_plan(*_read_runs_and_files(spark, data_dir)),
        "retention_plan",
    )


def _read_runs_and_files(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "run_history"), read_table(
        spark, data_dir, "stored_files"
    )
