"""Enqueue a batch of run requests in the run table with a single commit."""

from pyspark.sql import DataFrame

from tallybook.operators import runs
from tallybook.sources.scratch import checkpoint
from tallybook.sources.versioned import AppendTable


def enqueue_runs(run_table: AppendTable, requests: DataFrame) -> DataFrame:
    """Queue a run for each new request and return the outcome of every request.

    Existing runs are unchanged. New runs claim their request keys, so retrying adds no duplicates.
    """
    existing_runs = run_table.read()
    evaluated = checkpoint(runs.evaluate_requests(requests, existing_runs))
    run_table.commit(
        run_table.next_version(), runs.build_queued_runs(evaluated, existing_runs)
    )
    return evaluated.select("request_no", "outcome", "owner_run_id", "owner_request_no")
