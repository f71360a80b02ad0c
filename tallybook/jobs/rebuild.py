"""The main job: rebuild all ledger tables and the report from one raw batch.

Raw text is parsed once, and the events table is the sole source for downstream steps. Each step
reads the previous step's stored output, so the checks audit the files that will be published.
"""

import json
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from tallybook.errors import InvalidRequest
from tallybook.functions import json_text
from tallybook.jobs.report import SUMMARY_FILE, Report
from tallybook.operators import (
    cash,
    digests,
    exceptions,
    identity,
    orders,
    products,
    reconciliation,
    stock,
)
from tallybook.operators.content import TEXT_COLUMNS, decode, filter_valid
from tallybook.operators.unions import union_all
from tallybook.session import run_concurrently
from tallybook.sources.parquet import rebalance_for_write, write_table
from tallybook.sources.scratch import scratch_path, staged

# Bump this whenever the same input would produce different output tables.
TRANSFORM_VERSION = "tallybook-2"


def rebuild(
    items: DataFrame,
    output: str,
    run_id: str | None = None,
    on_step_start: Callable[[str], None] = lambda step: None,
) -> Report:
    """Process a batch of (line, raw) rows and write the results to the new folder `output`.

    All outputs are written even if checks fail; the report indicates whether they can be published.
    `on_step_start` is called with each step's name and can abort the rebuild by raising.
    """
    report = Report(items.sparkSession, output)
    if report.folder.count("*"):
        raise InvalidRequest(f"the output folder {output} is not empty")
    on_step_start("validate")
    with staged(decode(items), "deliveries") as decoded, resolved(
        report, decoded
    ) as conflicts:
        on_step_start("model")
        events = report.table("events").withColumnRenamed("input_line", "line")
        (delivery_findings, profile), findings, _, ledger_checks = run_concurrently(
            report.spark,
            lambda: _write_quarantine(
                report, events, identity.get_quarantined_rows(decoded, conflicts)
            ),
            lambda: _write_rule_findings(events, report.table_path("exceptions")),
            lambda: write_orders(report, events),
            lambda: _collect_records(_write_and_check_ledgers(report, events)),
        )
    on_step_start("reconcile")
    summary = {"run_id": run_id, "transform_version": TRANSFORM_VERSION, **profile}
    summary |= _evaluate_publish_readiness(
        report, union_all(findings, delivery_findings), ledger_checks
    )
    report.folder.create_text(SUMMARY_FILE, json.dumps(summary))
    return report


def build_findings(decoded: DataFrame) -> DataFrame:
    """Write and return the findings for decoded items, without building the rest of the report."""
    identities = identity.resolve(filter_valid(decoded)).drop(
        *TEXT_COLUMNS, "business_hash"
    )
    with staged(identities, "identities") as stored:
        path = scratch_path(decoded.sparkSession, "exceptions")
        quarantine = identity.get_quarantined_rows(decoded, stored.filter("conflict"))
        partitions = run_concurrently(
            decoded.sparkSession,
            lambda: _write_rule_findings(
                stored.filter("NOT conflict").drop("conflict"), path
            ),
            lambda: _write_findings(
                exceptions.find_delivery_exceptions(quarantine), path, "delivery"
            ),
        )
    return union_all(*partitions)


@contextmanager
def resolved(report: Report, decoded: DataFrame) -> Iterator[DataFrame]:
    """Deduplicate by event identity once, write the events table and yield the conflicts."""
    identities = _prepare_events(
        identity.resolve_stored(filter_valid(decoded)), "conflict"
    )
    with report.folder.draft(hidden=True) as staging_dir:
        path = report.folder.path(f"{staging_dir}/identities")
        write_table(identities, path, lookup_by="order_id", partition_by="conflict")
        report.adopt(
            "events",
            f"{staging_dir}/identities/conflict=false",
            identities.drop("conflict"),
        )
        yield report.spark.read.schema(identities.schema).parquet(path)


def store_events(report: Report, events: DataFrame) -> DataFrame:
    """Write accepted events and return a DataFrame backed by the written files."""
    return report.write("events", _prepare_events(events)).withColumnRenamed(
        "input_line", "line"
    )


def write_orders(report: Report, events: DataFrame) -> None:
    """Write the order summaries and historical lines that, with the events, form the order store.

    The tables are flat because an order may have more events than fit in a single row.
    """
    run_concurrently(
        report.spark,
        lambda: report.write("order_lines", products.order_lines(events)),
        lambda: report.write("orders", orders.summaries(events)),
    )


def _prepare_events(identities: DataFrame, *sort_columns: str) -> DataFrame:
    """Add each event's related order and sort within partitions so rule scans skip other event types."""
    enriched = orders.with_related_order(identities).withColumnRenamed(
        "line", "input_line"
    )
    return enriched.drop("further_order_id").sortWithinPartitions(
        *sort_columns, "event_type"
    )


def _write_quarantine(
    report: Report, events: DataFrame, rejected: DataFrame
) -> tuple[DataFrame, dict]:
    """Write the quarantine and its findings, and return the findings and the batch profile."""
    quarantine = report.write("quarantine", rebalance_for_write(rejected))
    path = report.table_path("exceptions")
    findings, (profile,) = run_concurrently(
        report.spark,
        lambda: _write_findings(
            exceptions.find_delivery_exceptions(quarantine), path, "delivery"
        ),
        lambda: _collect_records(reconciliation.profile_batch(events, quarantine)),
    )
    return findings, profile


def _write_rule_findings(events: DataFrame, path: str) -> DataFrame:
    partitions = run_concurrently(
        events.sparkSession,
        lambda: _write_findings(exceptions.find_sku_exceptions(events), path, "sku"),
        lambda: _write_findings(
            exceptions.find_event_exceptions(events), path, "event"
        ),
    )
    return union_all(*partitions)


def _write_findings(findings: DataFrame, path: str, subject: str) -> DataFrame:
    """Write one partition of the exceptions table, which is partitioned by `subject`."""
    return write_table(
        rebalance_for_write(exceptions.with_severity(findings)),
        f"{path}/subject={subject}",
    )


def _write_and_check_ledgers(report: Report, events: DataFrame) -> DataFrame:
    """Write the cash and stock tables and return reconciliation checks against the source events."""

    def write_cash() -> DataFrame:
        return report.write(
            "daily", cash.daily(report.write("postings", cash.postings(events)))
        )

    def write_stock() -> DataFrame:
        on_hand = stock.on_hand(report.write("movements", stock.movements(events)))
        return report.write(
            "inventory", stock.inventory(on_hand, products.latest_names(events))
        )

    daily, inventory = run_concurrently(report.spark, write_cash, write_stock)
    return reconciliation.ledger_checks(
        reconciliation.reconcile(events, daily, inventory)
    )


def _evaluate_publish_readiness(
    report: Report, findings: DataFrame, ledger_checks: list[dict]
) -> dict:
    """Return the totals and fingerprint of the stored tables, and whether they can be published."""
    daily, inventory, lines = map(report.table, ("daily", "inventory", "order_lines"))
    (digest,), (totals,), (readiness,) = run_concurrently(
        report.spark,
        lambda: _collect_records(digests.fingerprint(daily, inventory, lines)),
        lambda: _collect_records(cash.totals(daily)),
        lambda: _collect_records(reconciliation.readiness_check(findings)),
    )
    checks = [*ledger_checks, readiness]
    return {
        "fingerprint": digest["fingerprint"],
        "totals": totals,
        "exception_count": readiness["observed"],
        "checks": checks,
        "can_publish": all(check["passed"] for check in checks),
    }


def _collect_records(metrics: DataFrame) -> list[dict]:
    """Collect a small metrics DataFrame to the driver as dicts in the report.json format."""
    return [
        json.loads(text)
        for (text,) in metrics.selectExpr(json_text.to_lossless_json()).collect()
    ]
