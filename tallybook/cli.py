"""Command-line interface. Results are printed as JSON, one value per line.

The exit status is 0 on success, 1 if a batch did not pass or a snapshot is corrupt, and 2 if the
request was rejected, refers to something that does not exist, or timed out waiting for a lock.
"""

import argparse
import json
import sys
from argparse import Namespace
from collections.abc import Sequence
from dataclasses import asdict
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallybook.catalog import get_queries, get_query
from tallybook.errors import TallybookError
from tallybook.functions import json_text
from tallybook.jobs.change_feed import write_change_feed
from tallybook.jobs.incremental import Ledger
from tallybook.jobs.lifecycle import AuditedLedger
from tallybook.jobs.rebuild import rebuild
from tallybook.jobs.report import LEDGER_TABLES, REPORT_TABLES, Report
from tallybook.jobs.restatement import backfill_daily
from tallybook.operators import runs, store_audit
from tallybook.operators.content import decode, filter_valid
from tallybook.session import get_session
from tallybook.sources.parquet import write_table
from tallybook.sources.scratch import staged
from tallybook.sources.tables import ITEM_SCHEMA, SCHEMAS, read_items
from tallybook.sources.text_batches import read_array_batch, read_text_batch
from tallybook.sources.versioned import KeyedTable
from tallybook.store import Run, Store, Worker, run_batches
from tallybook.store.run import FAIL_BEFORE_PUBLISH
from tallybook.streaming import feed, views
from tallybook.streaming.corrections import CorrectedLedger
from tallybook.streaming.job import StreamJob

READERS = {"parquet": read_items, "lines": read_text_batch, "array": read_array_batch}
STREAM_JOBS = {
    "ingest": feed.Ingest,
    "identities": feed.Identities,
    "daily": feed.DailyCash,
    "monitor": feed.ArrivalMonitor,
    "stock": views.StockBalances,
    "orders": views.OrderSummaries,
    "pending": views.PendingPrerequisites,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _parser().parse_args(argv)
    try:
        succeeded = args.action(get_session(args.master), args)
    except TallybookError as error:
        print(error, file=sys.stderr)
        return 2
    return 1 if succeeded is False else 0


def _rebuild(spark: SparkSession, args: Namespace) -> bool:
    """Rebuild all tables and the report from one raw batch."""
    summary = rebuild(_read_items(spark, args), args.output).figures()
    _print_json(summary)
    return summary["can_publish"]


def _load(spark: SparkSession, args: Namespace) -> bool:
    """Apply one numbered load to an incremental ledger."""
    ledger = (AuditedLedger if args.audit else Ledger)(spark, args.ledger)
    ledger.apply_load(args.load_no, _read_items(spark, args))
    if not args.audit:
        return True
    readiness = ledger.readiness.written_in(args.load_no).first()
    _print_json(readiness.asDict())
    return readiness.can_publish


def _exceptions(spark: SparkSession, args: Namespace) -> None:
    """Show an audited ledger's open exceptions, or those raised and cleared by one load."""
    ledger = AuditedLedger(spark, args.ledger)
    df = (
        ledger.open_exceptions()
        if args.load is None
        else ledger.history.written_in(args.load)
    )
    _write_or_show(df, args)


def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Replace a range of business dates in a stored daily table."""
    with staged(
        filter_valid(decode(_read_items(spark, args))), "deliveries"
    ) as deliveries:
        backfill_daily(
            KeyedTable(spark, args.daily, ["date"]), deliveries, args.first, args.last
        )


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job on a directory of (line, raw) Parquet files and show its result."""
    job = STREAM_JOBS[args.job](spark, args.location)
    stream_df = spark.readStream.schema(ITEM_SCHEMA).parquet(args.inbox)
    if isinstance(job, views.EventView):
        stream_df = views.from_raw(stream_df)
    _run_stream_job(job, stream_df, args)


def _amend(spark: SparkSession, args: Namespace) -> None:
    """Seed a ledger from a batch, then apply corrections streamed from a Parquet directory."""
    job = CorrectedLedger(spark, args.location)
    job.seed(_read_items(spark, args))
    _run_stream_job(
        job,
        spark.readStream.schema(SCHEMAS["feed_corrections"]).parquet(args.inbox),
        args,
    )


def _run_stream_job(job: StreamJob, stream_df: DataFrame, args: Namespace) -> None:
    trigger = {"processingTime": args.every} if args.every else {}
    job.start(stream_df, **trigger).awaitTermination()
    _write_or_show(job.result(), args)


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query, such as daily_cash, on a directory of input tables."""
    _write_or_show(get_query(args.name)(spark, args.data_dir), args)


def _run(spark: SparkSession, args: Namespace) -> bool:
    """Submit and run batches in path order. Idempotent: repeating it starts no new runs."""
    batches = {path: READERS[args.format](spark, path) for path in args.inputs}
    return _all_published(
        list(run_batches(Store(spark, args.store), batches, args.wait))
    )


def _submit(spark: SparkSession, args: Namespace) -> None:
    """Store a batch and queue a run for it."""
    run = Store(spark, args.store).submit(
        _read_items(spark, args), args.key, args.scenario, args.drill
    )
    _print_json(asdict(run))


def _work(spark: SparkSession, args: Namespace) -> bool:
    """Execute the queued runs, oldest first."""
    worker = Worker(Store(spark, args.store))
    if args.recover and (abandoned_run := worker.recover()):
        _print_json(asdict(abandoned_run))
    return _all_published(worker.drain(args.wait))


def _retry(spark: SparkSession, args: Namespace) -> None:
    """Requeue a failed, blocked or cancelled run from its stored input."""
    _print_json(asdict(Store(spark, args.store).retry(args.run, args.key)))


def _correct(spark: SparkSession, args: Namespace) -> None:
    """Requeue a run's input with a Parquet table of corrections applied to its lines."""
    corrections = spark.read.schema(SCHEMAS["feed_corrections"]).parquet(
        args.corrections
    )
    _print_json(
        asdict(Store(spark, args.store).correct(args.run, corrections, args.key))
    )


def _cancel(spark: SparkSession, args: Namespace) -> None:
    """Cancel a queued or in-progress run at its next step."""
    _print_json(asdict(Store(spark, args.store).cancel(args.run)))


def _verify(spark: SparkSession, args: Namespace) -> bool:
    """Check a published snapshot against its manifest, and its input against its checksum."""
    verification = Store(spark, args.store).verify(args.run)
    for result in verification.verdicts:
        _print_json(result._asdict())
    return verification.ok


def _compare(spark: SparkSession, args: Namespace) -> None:
    """Compare the totals and business results of two published runs."""
    _write_or_show(Store(spark, args.store).compare(args.before, args.after), args)


def _changes(spark: SparkSession, args: Namespace) -> None:
    """Write the events a run inserts, deletes or updates relative to a published snapshot."""
    store = Store(spark, args.store)
    base = store.snapshot(args.base) if args.base or store.active_run() else None
    header, changes = write_change_feed(base, store.report(args.run), args.output)
    _print_json(header)
    _write_or_show(changes, args)


def _overview(spark: SparkSession, args: Namespace) -> None:
    """Show the active run, its summary and the orphaned snapshots."""
    store = Store(spark, args.store)
    active = store.active_run()
    summary = active and store.snapshot(active.run_id).figures()
    _print_json(
        {
            "active_run": active and asdict(active),
            "summary": summary,
            "orphans": store.orphans(),
        }
    )


def _show(spark: SparkSession, args: Namespace) -> None:
    """Show a run's steps and error, plus its summary, checks and exceptions if available."""
    run, is_active, report = Store(spark, args.store).inspect(args.run)
    _print_json(
        {
            "run": asdict(run),
            "is_active": is_active,
            "summary": report and report.figures(),
        }
    )
    if report:
        _write_or_show(report.table("exceptions").drop("subject"), args)


def _runs(spark: SparkSession, args: Namespace) -> None:
    """List the latest runs."""
    _write_or_show(
        runs.get_recent_runs(Store(spark, args.store).runs(), args.rows).orderBy(
            "position"
        ),
        args,
    )


def _history(spark: SparkSession, args: Namespace) -> None:
    """Compare each published snapshot with the previous one."""
    store = Store(spark, args.store)
    _write_or_show(
        store_audit.publication_history(store.runs(), store.files("report.json")), args
    )


def _retention(spark: SparkSession, args: Namespace) -> None:
    """Plan which files to keep, review or expire. Nothing is deleted."""
    store = Store(spark, args.store)
    _write_or_show(
        store_audit.build_retention_plan(store.runs(), store.files(), args.days), args
    )


def _table(spark: SparkSession, args: Namespace) -> None:
    """Read a table from the active snapshot or a given run, such as a blocked run's exceptions."""
    _write_or_show(_get_report(spark, args).table(args.name), args)


def _orders(spark: SparkSession, args: Namespace) -> None:
    """Search the order summaries and show the match count, followed by one page of results."""
    report = _get_report(spark, args)
    page = report.order_page(args.search, args.offset, args.rows)
    _print_json({"total": report.order_count(args.search), "offset": args.offset})
    _write_or_show(page.drop("total").orderBy("position"), args)


def _order(spark: SparkSession, args: Namespace) -> None:
    """Show an order's summary, followed by its events or line items."""
    report = _get_report(spark, args)
    order_filter = col("order_id") == args.order_id
    detail = report.order_events(args.order_id).orderBy("seq")
    if args.lines:
        sort_columns = ("occurred_at", "input_source", "input_event_id", "line_pos")
        detail = report.table("order_lines").filter(order_filter).orderBy(*sort_columns)
    print(
        report.table("orders")
        .filter(order_filter)
        .selectExpr(json_text.to_lossless_json())
        .first()[0]
    )
    _write_or_show(detail, args)


def _input(spark: SparkSession, args: Namespace) -> None:
    """Show one line of a run's stored input."""
    store = Store(spark, args.store)
    raw = store.input_line(args.run, args.line)
    _print_json(
        {"line": args.line, "raw": raw, "raw_hash": store.run(args.run).raw_hash}
    )


def _read_items(spark: SparkSession, args: Namespace) -> DataFrame:
    return READERS[args.format](spark, args.input)


def _get_report(spark: SparkSession, args: Namespace) -> Report:
    store = Store(spark, args.store)
    return store.report(args.run) if args.run else store.snapshot()


def _all_published(finished_runs: list[Run]) -> bool:
    for run in finished_runs:
        _print_json(asdict(run))
    return all(run.status == "published" for run in finished_runs)


def _print_json(value: dict) -> None:
    print(json.dumps(value))


def _write_or_show(df: DataFrame, args: Namespace) -> None:
    """Write the full DataFrame if --save is set; otherwise print it and warn if truncated."""
    if args.save:
        write_table(df, args.save)
        return
    rows = df.limit(args.rows + 1).selectExpr(json_text.to_lossless_json()).collect()
    for (row_json,) in rows[: args.rows]:
        print(row_json)
    if len(rows) > args.rows:
        print(
            f"Only {args.rows} rows are shown; --save writes all of them.",
            file=sys.stderr,
        )


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallybook", description=__doc__)
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    subparsers = parser.add_subparsers(required=True, metavar="command")

    parent_parsers = (argparse.ArgumentParser(add_help=False) for _ in range(5))
    input_opts, output_opts, run_opts, worker_opts, stream_opts = parent_parsers
    stream_opts.add_argument(
        "--every", help="keep running with this interval, such as '1 minute'"
    )
    input_opts.add_argument(
        "--format", choices=READERS, default="parquet", help="of the raw input"
    )
    output_opts.add_argument("--rows", type=int, default=50, help="rows to print")
    output_opts.add_argument(
        "--save", metavar="FOLDER", help="write the result as Parquet instead"
    )
    run_opts.add_argument("--run", help="read this run instead of the active snapshot")
    worker_opts.add_argument(
        "--wait",
        type=float,
        default=3600,
        metavar="SECONDS",
        help="for another worker's turn",
    )

    def add_command(
        name: str, action, *positionals: str, parents=()
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, parents=list(parents)
        )
        subparser.set_defaults(action=action)
        for positional in positionals:
            subparser.add_argument(positional)
        return subparser

    add_command("rebuild", _rebuild, "input", "output", parents=[input_opts])
    load = add_command("load", _load, "input", "ledger", parents=[input_opts])
    load.add_argument("load_no", type=int)
    load.add_argument(
        "--audit", action="store_true", help="keep exceptions too; use on every load"
    )
    exceptions = add_command("exceptions", _exceptions, "ledger", parents=[output_opts])
    exceptions.add_argument("--load", type=int, help="show what this load changed")
    backfill = add_command(
        "backfill", _backfill, "input", "daily", parents=[input_opts]
    )
    backfill.add_argument("first", type=date.fromisoformat)
    backfill.add_argument("last", type=date.fromisoformat)
    stream = add_command(
        "stream", _stream, "inbox", "location", parents=[output_opts, stream_opts]
    )
    stream.add_argument("--job", choices=STREAM_JOBS, default="daily")
    add_command(
        "amend",
        _amend,
        "input",
        "inbox",
        "location",
        parents=[input_opts, output_opts, stream_opts],
    )
    query = add_command("query", _query, "name", "data_dir", parents=[output_opts])
    query.formatter_class = argparse.RawDescriptionHelpFormatter
    query.epilog = "\n".join(
        f"{name}\n    {func.__doc__.splitlines()[0]}"
        for name, func in get_queries().items()
    )

    add_command("run", _run, "store", parents=[input_opts, worker_opts]).add_argument(
        "inputs", nargs="+"
    )
    submit = add_command(
        "submit", _submit, "store", "input", "key", parents=[input_opts]
    )
    submit.add_argument("--scenario", default="", help="a free label")
    submit.add_argument(
        "--drill", choices=[FAIL_BEFORE_PUBLISH], help="fail there on purpose"
    )
    work = add_command("work", _work, "store", parents=[worker_opts])
    work.add_argument(
        "--recover", action="store_true", help="first take over from a dead worker"
    )
    add_command("retry", _retry, "store", "run", "key")
    add_command("correct", _correct, "store", "run", "corrections", "key")
    add_command("cancel", _cancel, "store", "run")

    add_command("verify", _verify, "store", "run")
    add_command("compare", _compare, "store", "before", "after", parents=[output_opts])
    changes = add_command(
        "changes", _changes, "store", "run", "output", parents=[output_opts]
    )
    changes.add_argument(
        "--base", help="compare with this published run, not the active one"
    )
    add_command("overview", _overview, "store")
    add_command("show", _show, "store", "run", parents=[output_opts])
    add_command("runs", _runs, "store", parents=[output_opts])
    add_command("history", _history, "store", parents=[output_opts])
    retention = add_command("retention", _retention, "store", parents=[output_opts])
    retention.add_argument("--days", type=int, default=30)
    table = add_command("table", _table, "store", parents=[output_opts, run_opts])
    table.add_argument("name", choices=LEDGER_TABLES + REPORT_TABLES)
    orders = add_command("orders", _orders, "store", parents=[output_opts, run_opts])
    orders.add_argument("--search", default="")
    orders.add_argument("--offset", type=int, default=0)
    order = add_command(
        "order", _order, "store", "order_id", parents=[output_opts, run_opts]
    )
    order.add_argument(
        "--lines", action="store_true", help="show its lines instead of its events"
    )
    add_command("input", _input, "store", "run").add_argument("line", type=int)
    return parser
