"""Convert between typed delivery tables, one per kind of event, and a single combined table.

All operators expect one table containing every event type. These functions split decoded deliveries
into typed tables, and align externally decoded typed tables with the common schema.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from tallybook import event_format as fmt
from tallybook.functions import case, exprs, json_text
from tallybook.operators import identity
from tallybook.operators.unions import union_all

# The event types in each typed table.
TABLE_TYPES = {
    "order_events": (fmt.ORDER,),
    "capture_events": (fmt.CAPTURE,),
    "refund_events": (fmt.REFUND,),
    "shipment_events": (fmt.SHIPMENT,),
    "stock_events": (fmt.RECEIPT, fmt.ADJUSTMENT),
    "product_events": (fmt.PRODUCT,),
}

ENVELOPE_COLUMNS = (
    "line",
    *fmt.EVENT_KEY,
    "event_type",
    "entity_id",
    "occurred_at",
    "ingested_at",
)


def select_event_type(deliveries: DataFrame, event_type: str) -> DataFrame:
    """Filter valid deliveries to one type and select its columns, keeping extra fields as JSON."""
    fields = ", ".join(
        f"element.{name} AS {name}" for name in fmt.LINE.get(event_type, ())
    )
    return identity.filter_by_type(deliveries, event_type).selectExpr(
        *ENVELOPE_COLUMNS,
        *fmt.PAYLOAD[event_type],
        *(
            [f"transform(lines, element -> struct({fields})) AS lines"]
            if fields
            else []
        ),
        "payload",
        "envelope_extra",
        "business_hash",
    )


def combine(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union typed tables or streams, adding a content hash and the table name as `origin`."""
    return union_typed_tables(
        *(_with_hash_and_origin(table, name) for name, table in tables.items())
    )


def accepted(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Deduplicate each typed table independently and union the accepted events."""
    return union_typed_tables(
        *(
            _deduplicate_deliveries(table, TABLE_TYPES[name])
            for name, table in tables.items()
        )
    )


def union_typed_tables(*tables: DataFrame) -> DataFrame:
    """Union typed tables into the full payload schema, filling missing columns with null."""
    combined = union_all(*tables)
    missing_columns = [
        name for name in fmt.PAYLOAD_COLUMNS if name not in combined.columns
    ]
    return combined.selectExpr(
        "*",
        *(
            f"cast(NULL AS {fmt.PAYLOAD_COLUMNS[name]}) AS {name}"
            for name in missing_columns
        ),
    )


def _content_expr(deliveries: DataFrame) -> str:
    """All columns that deliveries of one identity must agree on, a null currency meaning USD."""
    columns = (
        "coalesce(currency, 'USD') AS currency" if name == "currency" else name
        for name in deliveries.columns
        if name not in ("line", "ingested_at", *fmt.EVENT_KEY)
    )
    return f"struct({', '.join(columns)})"


def _deduplicate_deliveries(
    deliveries: DataFrame, event_types: tuple[str, ...]
) -> DataFrame:
    """Keep the earliest delivery per event key, dropping keys with conflicting content.

    Comparing typed content directly costs half as much as hashing it. Neither aggregate can be
    pruned, even in part, so a plan that references the events twice reuses a single shuffle.
    """
    content_expr = _content_expr(deliveries)
    earliest_expr = f"min(struct({content_expr} AS content, ingested_at, line))"
    return (
        identity.group_by_identity(deliveries)
        .agg(*exprs(f"{earliest_expr} AS earliest", f"max({content_expr}) AS greatest"))
        .filter("earliest.content = greatest")
        .selectExpr(
            *fmt.EVENT_KEY,
            "earliest.* EXCEPT (content)",
            "greatest.* EXCEPT (event_type)",
            f"{_literal_type_expr('greatest.event_type', event_types)} AS event_type",
        )
    )


def _with_hash_and_origin(deliveries: DataFrame, origin: str) -> DataFrame:
    hash_expr = f"sha2({json_text.to_lossless_json(_content_expr(deliveries))}, 256)"
    return deliveries.selectExpr(
        "*", f"{hash_expr} AS business_hash", f"'{origin}' AS origin"
    )


def _literal_type_expr(column: str, event_types: tuple[str, ...]) -> str:
    """Express the event type as literals so filters on it can prune whole tables from the plan."""
    *other_types, default_type = event_types
    return case(
        column, {kind: f"'{kind}'" for kind in other_types}, f"'{default_type}'"
    )
