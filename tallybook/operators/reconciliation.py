"""Reconcile report tables against their source events.

Expected values are parsed from each event's raw payload. They share no columns or expressions with
the postings and movements, so a decoding or ledger bug cannot cancel itself out.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tallybook.event_format import (
    ADJUSTMENT,
    CAPTURE,
    EVENT_KEY,
    ORDER,
    RECEIPT,
    REFUND,
    SHIPMENT,
)
from tallybook.functions import case, exprs, money
from tallybook.functions.oversized import MAX_BYTES, with_parsed
from tallybook.operators import cash
from tallybook.operators.unions import combine_single_rows, union_all

_PAYLOAD_METRICS_SCHEMA = (
    "struct<amount_cents: bigint, sku: string, quantity: bigint,"
    " lines: array<struct<sku: string, quantity: bigint, unit_price_cents: bigint>>>"
)


def source_totals(events: DataFrame) -> DataFrame:
    """Compute money totals and per-SKU stock from raw payloads, as (kind, item, expected)."""

    def metric_struct(kind: str, item: str, amount: str) -> str:
        return f"struct('{kind}' AS kind, {item} AS item, {amount} AS amount)"

    def transform_lines(element_expr: str) -> str:
        return f"transform(given.lines, element -> {element_expr})"

    line_amount = "element.quantity * element.unit_price_cents"
    metrics_by_type = {
        ORDER: transform_lines(metric_struct("money", "'booked_cents'", line_amount)),
        CAPTURE: "array({})".format(
            metric_struct("money", "'captured_cents'", "given.amount_cents")
        ),
        REFUND: "array({})".format(
            metric_struct("money", "'refunded_cents'", "given.amount_cents")
        ),
        SHIPMENT: transform_lines(
            metric_struct("stock", "element.sku", "-element.quantity")
        ),
        RECEIPT: "array({})".format(
            metric_struct("stock", "given.sku", "given.quantity")
        ),
        ADJUSTMENT: "array({})".format(
            metric_struct("stock", "given.sku", "given.quantity")
        ),
    }
    from_json_expr = f"from_json(payload, '{_PAYLOAD_METRICS_SCHEMA}', map('maxNumLen', '{MAX_BYTES}'))"
    parse_branches = f"try_cast(parsed AS {_PAYLOAD_METRICS_SCHEMA}), {from_json_expr}"
    return (
        with_parsed(events.select("event_type", "payload"), "payload")
        .selectExpr("event_type", f"if(oversized, {parse_branches}) AS given")
        .selectExpr(f"inline({case('event_type', metrics_by_type)})")
        .groupBy("kind", "item")
        .agg(*exprs("sum(amount) AS expected"))
    )


def reconcile(events: DataFrame, daily: DataFrame, inventory: DataFrame) -> DataFrame:
    """Compare expected and observed values for each money total and every SKU on either side."""
    stack_args = ", ".join(f"'{name}', {name}" for name in money.POSTED)
    combined = union_all(
        source_totals(events),
        cash.totals(daily).selectExpr(
            "'money' AS kind",
            f"stack({len(money.POSTED)}, {stack_args}) AS (item, observed)",
        ),
        inventory.selectExpr("'stock' AS kind", "sku AS item", "on_hand AS observed"),
    )
    return _with_comparison(
        combined.groupBy("kind", "item").agg(
            *exprs(*money.sums("expected", "observed"))
        )
    )


def ledger_checks(reconciled: DataFrame) -> DataFrame:
    """Build four checks from `reconcile`: one per money total and one for stock across all SKUs."""

    def total_expr(column: str, metric: str) -> str:
        return f"sum({column}) FILTER (WHERE kind = 'money' AND item = '{metric}')"

    checks = [
        *(
            _check_struct_expr(
                m, "cents", total_expr("expected", m), total_expr("observed", m)
            )
            for m in money.POSTED
        ),
        _check_struct_expr(
            "stock_ledger", "units", "0L", "sum(if(kind = 'stock', abs(difference), 0))"
        ),
    ]
    return _with_comparison(
        reconciled.selectExpr(f"inline(array({', '.join(checks)}))")
    )


def readiness_check(findings: DataFrame) -> DataFrame:
    """Build the publication check, which passes only if there are no findings of any severity."""
    check = _check_struct_expr("publication_gate", "exceptions", "0L", "count(*)")
    return _with_comparison(findings.selectExpr(f"inline(array({check}))"))


def profile_batch(events: DataFrame, quarantine: DataFrame) -> DataFrame:
    """Return a one-row batch summary with record counts by outcome and the event time range."""
    event_stats = events.selectExpr(
        "count(*) AS accepted_count",
        "nvl(sum(deliveries - 1), 0) AS duplicate_count",
        "min(occurred_at) AS event_time_min",
        "max(occurred_at) AS event_time_max",
        "max(ingested_at) AS arrival_time_max",
    )
    quarantine_stats = quarantine.selectExpr(
        "count_if(code = 'invalid_schema') AS invalid_count",
        "count_if(code = 'identity_conflict') AS conflicting_count",
    )
    return combine_single_rows(event_stats, quarantine_stats).selectExpr(
        "accepted_count + duplicate_count + invalid_count + conflicting_count AS input_count",
        "*",
    )


def diff_events(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the event keys 'added', 'removed' or 'rewritten' between two stored events tables.

    Only business content is compared, so replays, formatting, arrival times and line numbers are
    ignored. The changes in cents sum to the difference between the two tables' totals.
    """

    def pack_columns(events: DataFrame, alias: str) -> DataFrame:
        fields = ", ".join(
            ("input_line", "event_type", "business_hash", *money.EVENT_AMOUNTS)
        )
        return events.selectExpr(*EVENT_KEY, f"struct({fields}) AS {alias}")

    return (
        pack_columns(before, "old")
        .join(pack_columns(after, "new"), list(EVENT_KEY), "full")
        .filter("old.business_hash IS DISTINCT FROM new.business_hash")
        .selectExpr(
            *EVENT_KEY,
            "if(old IS NULL, 'added', if(new IS NULL, 'removed', 'rewritten')) AS change",
            "nvl(new.event_type, old.event_type) AS event_type",
            "old.input_line AS before_line",
            "new.input_line AS after_line",
            *(
                f"nvl(new.{name}, 0) - nvl(old.{name}, 0) AS {name.removesuffix('_cents')}_change"
                for name in money.POSTED
            ),
        )
    )


def unpivot_metrics(
    daily: DataFrame, inventory: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Unpivot the daily and inventory tables to (table_name, row_key, metric, value)."""
    metrics = (*money.METRICS, "events")
    stack_args = ", ".join(f"'{name}', {name}" for name in metrics)
    return union_all(
        daily.selectExpr(
            *by,
            "'daily' AS table_name",
            "date AS row_key",
            f"stack({len(metrics)}, {stack_args}) AS (metric, value)",
        ),
        inventory.selectExpr(
            *by,
            "'inventory' AS table_name",
            "sku AS row_key",
            "'on_hand' AS metric",
            "on_hand AS value",
        ),
    )


def diff_metrics(
    daily: DataFrame, inventory: DataFrame, baseline: str, other_batches: Sequence[str]
) -> DataFrame:
    """Return the daily and inventory metrics in `other_batches` that differ from `baseline`.

    Both tables must have a `batch` column. A row present on only one side counts as a difference.
    """
    batch_array = lit(list(other_batches)).cast("array<string>")
    return (
        unpivot_metrics(daily, inventory, ["batch"])
        .withColumns({"is_before": col("batch") == baseline, "others": batch_array})
        .selectExpr(
            "* EXCEPT (batch)", "explode(if(is_before, others, array(batch))) AS batch"
        )
        .groupBy("batch", "table_name", "row_key", "metric")
        .agg(
            *exprs(
                "max(value) FILTER (WHERE is_before) AS before_value",
                "max(value) FILTER (WHERE NOT is_before) AS after_value",
            )
        )
        .filter("before_value IS DISTINCT FROM after_value")
        .selectExpr("*", "nvl(after_value, 0) - nvl(before_value, 0) AS difference")
    )


def _check_struct_expr(check_id: str, unit: str, expected: str, observed: str) -> str:
    value_fields = f"{expected} AS expected, {observed} AS observed"
    return f"struct('{check_id}' AS id, '{unit}' AS unit, {value_fields})"


def _with_comparison(totals: DataFrame) -> DataFrame:
    return totals.selectExpr(
        "*", "observed - expected AS difference", "difference = 0 AS passed"
    )
