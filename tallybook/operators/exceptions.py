"""Collect the data quality exceptions that block a batch's publication into one findings table."""

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from tallybook.event_format import CAPTURE, ORDER, PRODUCT, REFUND
from tallybook.functions import case, exprs, money
from tallybook.operators import products, relationships, stock
from tallybook.operators.unions import union_all
from tallybook.sources.scratch import checkpoint

# Severity by exception code. Quarantined deliveries are excluded from all results; pending events
# await late-arriving data; blocked events conflict with others. All three prevent publication.
SEVERITIES = {
    "invalid_schema": "quarantined",
    "identity_conflict": "quarantined",
    "missing_order": "pending",
    "missing_payment": "pending",
    "missing_product": "pending",
    "entity_conflict": "blocked",
    "product_version_conflict": "blocked",
    "refund_order_mismatch": "blocked",
    "over_refund": "blocked",
    "over_shipment": "blocked",
    "negative_stock": "blocked",
}
SEVERITY = case(
    "code", {code: f"'{severity}'" for code, severity in SEVERITIES.items()}
)

# Maps each rule on accepted events to SQL for the event type, code and message of its findings.
_EVENT_RULES = {
    relationships.contested: (
        "event_type",
        f"if(event_type = '{PRODUCT}', 'product_version_conflict', 'entity_conflict')",
        f"'%d events claim %s.', claims, if(event_type = '{PRODUCT}', sku, entity_id)",
    ),
    relationships.missing_prerequisites: (
        "event_type",
        "code",
        "'Waiting for %s.', missing_id",
    ),
    products.unversioned_lines: (
        "event_type",
        "'missing_product'",
        "'%s was not in the catalog when it was ordered.', sku",
    ),
    relationships.refund_order_mismatches: (
        f"'{REFUND}'",
        "'refund_order_mismatch'",
        "'Names %s, but %s paid for %s.', refund_order_id, payment_id, capture_order_id",
    ),
    relationships.over_refunds: (
        f"'{CAPTURE}'",
        "'over_refund'",
        "'%d cents refunded of %d captured.', refunded_cents, captured_cents",
    ),
    relationships.over_shipments: (
        f"'{ORDER}'",
        "'over_shipment'",
        "'%s: %d units shipped of %d ordered.', sku, shipped, ordered",
    ),
}


def with_severity(findings: DataFrame) -> DataFrame:
    """Project findings to code, severity, event_id, line and message, preserving duplicates."""
    return findings.selectExpr(
        "code", f"{SEVERITY} AS severity", "event_id", "line", "message"
    )


def find_delivery_exceptions(quarantine: DataFrame) -> DataFrame:
    """Return one finding per quarantined (invalid or conflicting) delivery."""
    message = (
        "nvl(message, 'Deliveries of this identity disagree, so none of them counts.')"
    )
    return quarantine.selectExpr("code", "event_id", "line", f"{message} AS message")


def find_event_exceptions(
    events: DataFrame, rules: Iterable[Callable] = tuple(_EVENT_RULES)
) -> DataFrame:
    """Run `rules` (all by default) on accepted events and return findings with their event type.

    Each rule scans its own columns of `events`, so pass a materialised table.
    """

    def to_findings(
        violations: DataFrame, event_type: str, code: str, message: str
    ) -> DataFrame:
        return violations.selectExpr(
            f"{event_type} AS event_type",
            f"{code} AS code",
            "event_id",
            "line",
            f"format_string({message}) AS message",
        )

    return union_all(
        *(to_findings(rule(events), *_EVENT_RULES[rule]) for rule in rules)
    )


def find_sku_exceptions(events: DataFrame) -> DataFrame:
    """Return SKU-level findings, with the SKU as event_id and a null line."""
    undefined_skus = products.find_undefined_skus(events).selectExpr(
        "'missing_product' AS code",
        "sku AS event_id",
        "format_string('%s moved but is not in the catalog.', sku) AS message",
    )
    negative_stock = stock.negative_stock(stock.movements(events)).selectExpr(
        "'negative_stock' AS code",
        "sku AS event_id",
        "format_string('%s fell to %d units at %s UTC and ends at %d.',"
        " sku, first_negative_balance, string(first_negative_at), on_hand) AS message",
    )
    return undefined_skus.unionByName(negative_stock).selectExpr(
        "*", "bigint(NULL) AS line"
    )


def triage_findings(
    findings: DataFrame, deliveries: DataFrame, items: DataFrame
) -> DataFrame:
    """Summarise findings by code: finding and line counts, affected amount and first raw example.

    `deliveries` holds the valid deliveries and `items` the raw batch.
    """
    per_line = findings.groupBy("code", "severity", "line").agg(
        *exprs("count(*) AS findings")
    )
    per_code = checkpoint(
        per_line.join(deliveries, "line", "left")
        .selectExpr("*", *money.EVENT_AMOUNTS)
        .groupBy("code", "severity")
        .agg(
            *exprs(
                "sum(findings) AS exceptions",
                "count(line) AS lines",
                f"sum({' + '.join(money.POSTED)}) AS cents",
                "min(line) AS first_line",
            )
        )
    )
    # Safe to broadcast: each of the eleven codes has at most one row, and so one example.
    examples = items.selectExpr("line AS first_line", "raw AS first_raw").join(
        broadcast(per_code), "first_line", "left_semi"
    )
    return per_code.join(broadcast(examples), "first_line", "left").selectExpr(
        *per_code.columns, "first_raw"
    )


def changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Count remaining, resolved and new findings per code. Duplicates are matched one to one."""
    combined = union_all(
        before.selectExpr("*", "true AS is_before"),
        after.selectExpr("*", "false AS is_before"),
    )
    return (
        combined.groupBy("code", "event_id", "line")
        .agg(
            *exprs("count_if(is_before) AS earlier", "count_if(NOT is_before) AS later")
        )
        .groupBy("code")
        .agg(
            *exprs(
                "sum(earlier) AS before_count",
                "sum(later) AS after_count",
                "sum(least(earlier, later)) AS remaining",
            )
        )
        .selectExpr(
            "*",
            "before_count - remaining AS resolved",
            "after_count - remaining AS introduced",
        )
    )


def cascade_exclusions(events: DataFrame) -> DataFrame:
    """Exclude events with findings, then iteratively exclude those left without a prerequisite.

    Returns each excluded event with its `codes` and the pass that excluded it, as `round_no`.
    Product versions are never excluded. The first pass removes all conflicting events for an entity
    together, so none of them becomes the current version, and totals can only decrease afterwards.
    Later passes can therefore only find missing prerequisites, and three passes cover the longest
    dependency chain: order, capture, refund.
    """
    join_keys = ["event_type", "line"]
    initial_codes = (
        find_event_exceptions(events)
        .groupBy(*join_keys)
        .agg(*exprs("array_join(sort_array(collect_set(code)), ',') AS codes"))
    )
    evaluated = checkpoint(
        events.filter(f"event_type <> '{PRODUCT}'")
        .selectExpr(*join_keys, "entity_id", "order_id", "payment_id")
        .join(initial_codes, join_keys, "left")
        .selectExpr("*", "if(codes IS NULL, NULL, 1) AS round_no")
    )
    for round_no in (2, 3):
        orphaned = relationships.missing_prerequisites(
            evaluated.filter("codes IS NULL")
        )
        evaluated = checkpoint(
            evaluated.join(
                orphaned.selectExpr(*join_keys, "code"), join_keys, "left"
            ).selectExpr(
                "* EXCEPT (code, codes, round_no)",
                "nvl(codes, code) AS codes",
                f"if(code IS NULL, round_no, {round_no}) AS round_no",
            )
        )
    return evaluated.filter("codes IS NOT NULL").selectExpr(
        *join_keys, "entity_id", "round_no", "codes"
    )
