"""Operations on the runs table: request admission, restart recovery and retry lineage."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, when

from tallybook.functions import exprs, is_in
from tallybook.operators.graphs import roots
from tallybook.operators.skew import (
    lookup_join,
    with_running_sums,
    with_global_row_number,
)
from tallybook.operators.unions import union_all

# The statuses from which a run may be retried, and the length limits for a request key.
RETRYABLE_STATUSES = ("failed", "cancelled", "blocked")
MIN_KEY_LENGTH, MAX_KEY_LENGTH = 8, 150

# A run id is a prefix of the request key's SHA-256, so the same key always maps to the same run.
RUN_ID_LENGTH = 32
ABANDONED_RUN_MESSAGE = (
    "The worker stopped while this run was in progress; it can be retried."
)

_REQUEST_COLUMNS = ("raw_hash", "scenario", "fault", "parent_id")


def evaluate_requests(requests: DataFrame, runs: DataFrame) -> DataFrame:
    """Assign each request an `outcome` and identify the owner of its idempotency key.

    A key is owned by the existing run with that key, or else by the first valid request to use it,
    which is 'created'. Later requests are 'existing' if their parameters match the owner's and
    'refused' otherwise. Requests that fail validation are 'invalid' or 'not_retryable' and never
    own a key.
    """
    retryable_runs = runs.filter(is_in("status", RETRYABLE_STATUSES)).selectExpr(
        "run_id AS retry_of",
        "struct(raw_hash, scenario, string(NULL) AS fault, run_id AS parent_id) AS repeat",
    )
    error_expr = f"""CASE
        WHEN (length(request_key) BETWEEN {MIN_KEY_LENGTH} AND {MAX_KEY_LENGTH}) IS NOT TRUE
          OR retry_of IS NULL AND (raw_hash IS NULL OR scenario IS NULL) THEN 'invalid'
        WHEN retry_of IS NOT NULL AND repeat IS NULL THEN 'not_retryable' END"""
    validated = lookup_join(
        requests.dropDuplicates(["request_no"]), retryable_runs, ["retry_of"], "left"
    ).selectExpr(
        "request_no",
        "request_key",
        "received_at",
        f"{error_expr} AS flaw",
        "nvl(repeat, struct(raw_hash, scenario, fault, string(NULL) AS parent_id)) AS asked",
    )
    owner_candidates = union_all(
        runs.selectExpr(
            "request_key", "run_id", f"struct({', '.join(_REQUEST_COLUMNS)}) AS asked"
        ),
        validated.filter("flaw IS NULL"),
    )
    # Existing runs have a null received_at, which sorts first, so they take precedence.
    owner_expr = "min_by(struct(run_id, request_no, asked), struct(received_at, request_no)) AS owner"
    owners = owner_candidates.groupBy("request_key").agg(*exprs(owner_expr))
    outcome_expr = """CASE WHEN flaw IS NOT NULL THEN flaw
        WHEN owner.request_no = request_no THEN 'created'
        WHEN owner.asked = asked THEN 'existing' ELSE 'refused' END"""
    return lookup_join(validated, owners, ["request_key"], "left").selectExpr(
        "request_no",
        f"{outcome_expr} AS outcome",
        "if(flaw IS NULL, owner.run_id, NULL) AS owner_run_id",
        "if(flaw IS NULL, owner.request_no, NULL) AS owner_request_no",
        "request_key",
        "received_at",
        "asked.*",
    )


def build_queued_runs(evaluated_requests: DataFrame, runs: DataFrame) -> DataFrame:
    """Build a queued run for each 'created' request.

    `input_count` is copied from existing runs with the same input, and is otherwise null.
    """
    input_counts = runs.groupBy("raw_hash").agg(
        *exprs("max(input_count) AS input_count")
    )
    created = lookup_join(
        evaluated_requests.filter("outcome = 'created'"),
        input_counts,
        ["raw_hash"],
        "left",
    )
    return created.selectExpr(
        f"left(sha2(request_key, 256), {RUN_ID_LENGTH}) AS run_id",
        "request_key",
        *_REQUEST_COLUMNS,
        "input_count",
        "'queued' AS status",
        "received_at AS created_at",
        "received_at AS updated_at",
        "false AS cancel_requested",
        "double(NULL) AS elapsed_ms",
        "string(NULL) AS error",
        f"cast(array() AS {runs.schema['steps'].dataType.simpleString()}) AS steps",
    ).selectExpr(*runs.columns)


def recover(runs: DataFrame, restarted_at: datetime) -> DataFrame:
    """Mark runs still 'running' after a restart as failed, and flag them as `recovered`."""
    is_running = col("status") == "running"
    new_values = {
        "status": "failed",
        "updated_at": restarted_at,
        "error": ABANDONED_RUN_MESSAGE,
    }
    updates = {
        name: when(is_running, value).otherwise(col(name))
        for name, value in new_values.items()
    }
    return runs.withColumns({"recovered": is_running, **updates})


def with_queue_position(runs: DataFrame) -> DataFrame:
    """Add a `retryable` flag to every run and a FIFO `queue_position` to queued runs."""
    queued = runs.filter("status = 'queued'")
    ranked = with_global_row_number(queued, ["created_at", "run_id"], "queue_position")
    return union_all(ranked, runs.filter("status <> 'queued'")).selectExpr(
        "*", f"{is_in('status', RETRYABLE_STATUSES)} AS retryable"
    )


def get_recent_runs(runs: DataFrame, limit: int = 50) -> DataFrame:
    """Return the latest runs, each with its last step and number of direct retries."""
    latest = (
        runs.orderBy(desc("created_at"), desc("run_id"))
        .limit(limit)
        .selectExpr(
            "*", "row_number() OVER (ORDER BY created_at DESC, run_id DESC) AS position"
        )
    )
    retry_counts = runs.groupBy(*exprs("parent_id AS run_id")).agg(
        *exprs("count(*) AS retries")
    )
    return latest.join(retry_counts, "run_id", "left").selectExpr(
        "run_id",
        "position",
        "scenario",
        "status",
        "created_at",
        "input_count",
        "raw_hash",
        "parent_id",
        "try_element_at(steps, -1).name AS last_step",
        "nvl(retries, 0) AS retries",
    )


def with_execution_stats(runs: DataFrame) -> DataFrame:
    """Add each run's count of logged `builds` and whether its steps `overlapped` another run's.

    Overlaps are counted with a sweep line: the runs that started before this one ended, minus those
    that had ended by the time it started. Both are running counts over all start and end times.
    """
    start_expr = "array_min(steps.logged_at)"
    end_expr = "array_max(steps.logged_at)"
    endpoints = runs.filter("size(steps) > 0").selectExpr(
        "run_id",
        f"stack(2, {start_expr}, true, {end_expr}, false) AS (instant, begins)",
    )
    running_counts = with_running_sums(
        endpoints,
        [],
        ["instant", "begins", "run_id"],
        begun="int(begins)",
        ended="int(NOT begins)",
    )
    self_adjustment = "if(min(instant) < max(instant), 1, -1)"
    overlap_count = f"max(begun) FILTER (WHERE NOT begins) - max(ended) FILTER (WHERE begins) - {self_adjustment}"
    overlaps = running_counts.groupBy("run_id").agg(
        *exprs(f"{overlap_count} > 0 AS overlapped")
    )
    return runs.join(overlaps, "run_id", "left").selectExpr(
        *runs.columns,
        "size(filter(steps, step -> step.name = 'validate')) AS builds",
        "overlapped IS TRUE AS overlapped",
    )


def build_retry_lineage(runs: DataFrame) -> DataFrame:
    """Return each run's root and depth, with its retry tree's size and first published run."""
    node_roots = roots(runs.selectExpr("run_id AS node", "parent_id AS parent"))
    run_roots = node_roots.selectExpr("node AS run_id", "root AS root_id", "depth")
    lineage = runs.join(run_roots, "run_id", "left")
    tree_stats = lineage.groupBy("root_id").agg(
        *exprs(
            "count(*) AS family_runs",
            "min_by(run_id, struct(updated_at, run_id)) FILTER (WHERE status = 'published')"
            " AS published_run_id",
        )
    )
    return lookup_join(lineage, tree_stats, ["root_id"], "left").selectExpr(
        "run_id", "root_id", "depth", "family_runs", "published_run_id"
    )
