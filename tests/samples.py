"""Builders for small synthetic batches whose expected results can be calculated by hand."""

import json
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession

from tallybook import event_format as fmt
from tallybook.operators import content, identity
from tallybook.sources.parquet import create_local_dataframe
from tallybook.sources.scratch import checkpoint

START = datetime(2025, 3, 3, tzinfo=timezone.utc)


def at(hours: float) -> str:
    return (START + timedelta(hours=hours)).isoformat()


def event(kind: str, entity: str, hours: float, payload: dict, **envelope) -> dict:
    """Build an event that occurs `hours` after START. The event ID defaults to the entity ID."""
    return {
        "source": "shop",
        "event_id": entity,
        "event_type": kind,
        "schema_version": 1,
        "occurred_at": at(hours),
        "ingested_at": at(hours + 1),
        "entity_id": entity,
        "payload": payload,
    } | envelope


def product(sku="MUG", hours=0, name="Mug", **envelope) -> dict:
    payload = {"sku": sku, "name": name, "category": "Kitchen", "unit_price_cents": 700}
    return event(fmt.PRODUCT, sku, hours, payload, **envelope)


def receipt(quantity=20, hours=1, sku="MUG", entity="IN-1", **envelope) -> dict:
    return event(
        fmt.RECEIPT, entity, hours, {"sku": sku, "quantity": quantity}, **envelope
    )


def adjustment(quantity=-1, hours=50, sku="MUG", entity="COUNT-1", **envelope) -> dict:
    payload = {"sku": sku, "quantity": quantity, "reason": "broken"}
    return event(fmt.ADJUSTMENT, entity, hours, payload, **envelope)


def order(
    entity="A", hours=2, quantity=3, price=700, skus=("MUG",), **envelope
) -> dict:
    lines = [
        {"sku": sku, "quantity": quantity, "unit_price_cents": price} for sku in skus
    ]
    return event(
        fmt.ORDER, entity, hours, {"customer_id": "Ada", "lines": lines}, **envelope
    )


def capture(cents=2100, hours=3, order_id="A", entity="PAY-A", **envelope) -> dict:
    payload = {"order_id": order_id, "amount_cents": cents}
    return event(fmt.CAPTURE, entity, hours, payload, **envelope)


def shipment(
    *quantities, hours=4, order_id="A", sku="MUG", entity="OUT-A", **envelope
) -> dict:
    lines = [{"sku": sku, "quantity": quantity} for quantity in quantities or (3,)]
    return event(
        fmt.SHIPMENT, entity, hours, {"order_id": order_id, "lines": lines}, **envelope
    )


def refund(
    cents=700, hours=30, order_id="A", payment="PAY-A", entity="BACK-A", **envelope
) -> dict:
    payload = {"payment_id": payment, "order_id": order_id, "amount_cents": cents}
    return event(fmt.REFUND, entity, hours, payload, **envelope)


def sample_events() -> list[dict]:
    """Return events for 3 mugs sold for 21.00 (3 March), a 7.00 refund (4th), a breakage (5th)."""
    return [
        product(),
        receipt(),
        order(),
        capture(),
        shipment(),
        refund(),
        adjustment(),
    ]


def with_payload(record: dict, **fields) -> dict:
    return record | {"payload": record["payload"] | fields}


def make_raw_batch(
    spark: SparkSession, records: list, first_line: int = 1
) -> DataFrame:
    """Build a raw batch. Dicts are serialized to JSON; strings and None pass through unchanged."""
    raw_records = [
        json.dumps(record) if isinstance(record, dict) else record for record in records
    ]
    rows = list(enumerate(raw_records, start=first_line))
    # Checkpoint so the optimizer does not evaluate the query itself, as it does for literal data.
    return checkpoint(create_local_dataframe(spark, rows, "line bigint, raw string"))


def make_accepted_events(spark: SparkSession, records: list) -> DataFrame:
    return checkpoint(
        identity.get_accepted_events(
            content.filter_valid(content.decode(make_raw_batch(spark, records)))
        )
    )


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns or SQL expressions as sorted tuples, with nulls first."""
    collected = [tuple(row) for row in df.selectExpr(*(columns or "*")).collect()]
    return sorted(
        collected, key=lambda row: [(value is not None, value) for value in row]
    )
