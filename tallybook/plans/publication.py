"""Queries that archive, publish and compare submitted batches. Each query uses its own store."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallybook.functions import exprs
from tallybook.jobs.change_feed import write_change_feed
from tallybook.operators import (
    cash,
    content,
    digests,
    identity,
    products,
    reconciliation,
    stock,
)
from tallybook.operators.unions import union_all
from tallybook.plans import inputs
from tallybook.session import run_concurrently
from tallybook.sources.parquet import create_local_dataframe
from tallybook.sources.scratch import checkpoint, scratch_path, stage
from tallybook.sources.tables import read_table
from tallybook.store import Run, Store, run_batches
from tallybook.store.run import batch_key

_COUNT_COLUMNS = ("input_count", "accepted_count", "duplicate_count", "exception_count")
_DAILY_SCHEMA = (
    "date string, booked_cents bigint, captured_cents bigint, refunded_cents bigint,"
    " net_cents bigint, events bigint"
)
_OUTCOME_SCHEMA = (
    "batch string, input_count bigint, accepted_count bigint, duplicate_count bigint,"
    " exception_count bigint, status string, active_batch string"
)
_COMPARISON_SCHEMA = (
    "after_batch string, metric string, before_cents bigint, after_cents bigint,"
    " difference bigint, same_business_result boolean"
)
_CHANGE_SCHEMA = (
    "batch string, source string, event_id string, base_batch string, change string,"
    " event_type string, before_line bigint, after_line bigint,"
    " booked_change bigint, captured_change bigint, refunded_change bigint"
)


def land_raw_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Submit each batch twice without running it and summarize its single archived copy."""
    store = Store(spark, scratch_path(spark, "store"))

    def land_batch(name: str, raw_df: DataFrame) -> tuple:
        store.submit(raw_df, batch_key(name), name)
        raw_hash = store.submit(raw_df, batch_key(name, "second"), name).raw_hash
        stats = store.archive.load(raw_hash).selectExpr(
            "count(*)", "count_if(raw IS NULL)", "nvl(sum(octet_length(raw)), 0)"
        )
        return (
            name,
            *stats.first(),
            raw_hash,
            store.archive.folder.count(f"{raw_hash}*"),
        )

    batches = inputs.submitted_batches(spark, data_dir)
    batch_stats = create_local_dataframe(
        spark,
        run_concurrently(
            spark, *(partial(land_batch, *batch) for batch in batches.items())
        ),
        "batch string, input_count bigint, null_count bigint, raw_bytes bigint, raw_hash string,"
        " copies bigint",
    )
    return digests.with_same_as(batch_stats, "raw_hash").select(
        "batch",
        "input_count",
        "null_count",
        "raw_bytes",
        "raw_hash",
        "same_as",
        "copies",
    )


def publish_snapshot(
    spark: SparkSession, data_dir: str, batch: str = "b1"
) -> DataFrame:
    """Publish a batch and return the active snapshot's daily table, or no rows if blocked."""
    store = Store(spark, scratch_path(spark, "store"))
    (run,) = run_batches(store, {batch: inputs.submitted_batch(spark, data_dir, batch)})
    if run.unless_failed().status != "published":
        return create_local_dataframe(spark, [], _DAILY_SCHEMA)
    return store.snapshot().table("daily")


def run_submitted_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all batches in order, then resubmit them. Resubmission must not start new runs."""
    store = Store(spark, scratch_path(spark, "store"))
    batches = inputs.submitted_batches(spark, data_dir)
    outcomes = []
    for run in map(Run.unless_failed, run_batches(store, batches)):
        metrics, active_run = store.report(run.run_id).figures(), store.active_run()
        counts = [metrics[name] for name in _COUNT_COLUMNS]
        outcomes.append(
            (run.scenario, *counts, run.status, active_run and active_run.scenario)
        )
    list(run_batches(store, batches))
    run_counts = (
        store.runs()
        .groupBy(*exprs("scenario AS batch"))
        .agg(*exprs("count(*) AS runs"))
    )
    return create_local_dataframe(spark, outcomes, _OUTCOME_SCHEMA).join(
        run_counts, "batch"
    )


def compare_snapshots(
    spark: SparkSession, data_dir: str, baseline: str = "b1"
) -> DataFrame:
    """Run all batches and compare each published snapshot with the baseline batch's snapshot."""
    store = Store(spark, scratch_path(spark, "store"))
    runs = map(
        Run.unless_failed, run_batches(store, inputs.submitted_batches(spark, data_dir))
    )
    published_run_ids = {
        run.scenario: run.run_id for run in runs if run.status == "published"
    }
    baseline_run_id = published_run_ids.pop(baseline, None)
    comparisons = [
        store.compare(baseline_run_id, run_id)
        .drop("before_fingerprint", "after_fingerprint")
        .withColumn("after_batch", lit(name))
        for name, run_id in (published_run_ids.items() if baseline_run_id else ())
    ]
    return union_all(
        create_local_dataframe(spark, [], _COMPARISON_SCHEMA), *comparisons
    )


def snapshot_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all batches and return each batch's event changes since the previous publication.

    Blocked batches are compared too, but are never used as the base of a comparison.
    """
    store = Store(spark, scratch_path(spark, "store"))

    def diff_runs(base: Run | None, run: Run) -> DataFrame:
        reports = (base and store.snapshot(base.run_id), store.report(run.run_id))
        labels = {"batch": lit(run.scenario), "base_batch": lit(base and base.scenario)}
        return write_change_feed(
            *reports, scratch_path(spark, "feed")
        ).changes.withColumns(labels)

    comparisons, active_run = [], None
    for run in run_batches(store, inputs.submitted_batches(spark, data_dir)):
        comparisons.append(partial(diff_runs, active_run, run.unless_failed()))
        active_run = store.active_run()
    return union_all(
        create_local_dataframe(spark, [], _CHANGE_SCHEMA),
        *run_concurrently(spark, *comparisons),
    )


def business_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint every batch's business result in one pass and find the first matching batch."""
    events = _batch_events(spark, data_dir)
    batch_names = (
        read_table(spark, data_dir, "submitted_batches").select("batch").distinct()
    )
    lines = products.order_lines(events, ["batch"])
    fingerprints = checkpoint(
        digests.fingerprint(*_daily_and_inventory(events), lines, batch_names)
    )
    return digests.with_same_as(fingerprints, "fingerprint").select(
        "batch", "fingerprint", "same_as", "days", "skus", "order_lines"
    )


def snapshot_row_diff(
    spark: SparkSession, data_dir: str, baseline: str = "b1"
) -> DataFrame:
    """Return the dates and SKUs for which each batch's result differs from the baseline."""
    other_batches = [
        name for name in inputs.submitted_batches(spark, data_dir) if name != baseline
    ]
    tables = _daily_and_inventory(_batch_events(spark, data_dir))
    return reconciliation.diff_metrics(*tables, baseline, other_batches)


def _batch_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accepted events of all batches, validated and deduplicated per batch."""
    decoded = content.decode(inputs.raw_table(spark, data_dir, "submitted_batches"))
    events = identity.get_accepted_events(content.filter_valid(decoded), ["batch"])
    return stage(events.drop(*content.TEXT_COLUMNS, "business_hash"), "events")


def _daily_and_inventory(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    group_cols = ["batch"]
    on_hand = stock.on_hand(stock.movements(events, group_cols), group_cols)
    inventory = stock.inventory(
        on_hand, products.latest_names(events, group_cols), group_cols
    )
    return cash.daily(cash.postings(events, group_cols), group_cols), inventory
