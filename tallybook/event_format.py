"""Event schema: the required fields of an item and their allowed values.

This module is the single source of truth for the schema. Validation, decoding, hashing and
profiling of extra fields are all generated from the definitions below.
"""

import re
from dataclasses import dataclass

from tallybook.functions.times import TIMESTAMP_PATTERN

# The seven event types.
ORDER = "order.accepted"
CAPTURE = "payment.captured"
REFUND = "refund.issued"
SHIPMENT = "shipment.sent"
RECEIPT = "stock.received"
ADJUSTMENT = "stock.adjusted"
PRODUCT = "product.updated"
EVENT_TYPES = (ORDER, CAPTURE, REFUND, SHIPMENT, RECEIPT, ADJUSTMENT, PRODUCT)

# Maximum number of line items per order or shipment.
MAX_LINES = 100

# Amounts and quantities are limited to one billion.
_POSITIVE_INT_PATTERN = r"(?:1000000000|[1-9]\d{0,8})"
# One code point inside a canonical JSON string, literal or escaped.
_JSON_CHAR_PATTERN = r'(?:[^"\\\x00-\x1f]|\\[^u]|\\u....)'


@dataclass(frozen=True)
class FieldRule:
    """Validation rule requiring a field's canonical JSON text to match `pattern`.

    Matching the text also enforces the JSON type, so neither 25.0 nor "25" is a valid integer. The
    value is read as `sql_type`. A field with a `default` is optional.
    """

    name: str
    sql_type: str
    pattern: str
    default: str | None = None
    is_free_text: bool = False


def _text_rule(max_length: int) -> FieldRule:
    return FieldRule(
        "text_length",
        "STRING",
        f'"{_JSON_CHAR_PATTERN}{{1,{max_length}}}+"',
        is_free_text=True,
    )


def _enum_rule(values, default: str | None = None) -> FieldRule:
    return FieldRule(
        "enum", "STRING", "|".join(f'"{re.escape(value)}"' for value in values), default
    )


ID = FieldRule("identifier", "STRING", '"[A-Za-z0-9_.:-]{1,100}+"')
VERSION = FieldRule("schema_version", "BIGINT", "1")
TIMESTAMP = FieldRule("timestamp", "STRING", f'"{TIMESTAMP_PATTERN}"')
POSITIVE = FieldRule("integer", "BIGINT", _POSITIVE_INT_PATTERN)
PRICE = FieldRule("integer", "BIGINT", f"0|{_POSITIVE_INT_PATTERN}")
SIGNED = FieldRule("integer", "BIGINT", f"0|-?{_POSITIVE_INT_PATTERN}")
CURRENCY = _enum_rule(["USD"], default="USD")

# Fields common to all events, excluding the payload.
ENVELOPE = {
    "source": ID,
    "event_id": ID,
    "event_type": _enum_rule(EVENT_TYPES),
    "schema_version": VERSION,
    "occurred_at": TIMESTAMP,
    "ingested_at": TIMESTAMP,
    "entity_id": ID,
}

# Scalar payload fields by event type.
PAYLOAD = {
    ORDER: {"customer_id": ID, "currency": CURRENCY},
    CAPTURE: {"order_id": ID, "amount_cents": POSITIVE, "currency": CURRENCY},
    REFUND: {
        "payment_id": ID,
        "order_id": ID,
        "amount_cents": POSITIVE,
        "currency": CURRENCY,
    },
    SHIPMENT: {"order_id": ID},
    RECEIPT: {"sku": ID, "quantity": POSITIVE},
    ADJUSTMENT: {"sku": ID, "quantity": SIGNED, "reason": _text_rule(250)},
    PRODUCT: {
        "sku": ID,
        "name": _text_rule(120),
        "category": _text_rule(80),
        "unit_price_cents": PRICE,
    },
}

# Line item fields, for event types whose payload has a `lines` array.
LINE = {
    ORDER: {"sku": ID, "quantity": POSITIVE, "unit_price_cents": PRICE},
    SHIPMENT: {"sku": ID, "quantity": POSITIVE},
}

ENVELOPE_KEYS = (*ENVELOPE, "payload")
EVENT_KEY = ("source", "event_id")
EVENT_SORT_COLUMNS = ("occurred_at", "source", "event_id")


def payload_keys(event_type: str) -> list[str]:
    """Return all payload keys that the schema defines for an event type."""
    return [*PAYLOAD[event_type], *(["lines"] if event_type in LINE else [])]


def all_fields(rules_by_type: dict) -> dict[str, FieldRule]:
    """Map each field name to one of its rules. A field's rules differ only in allowed values."""
    return {
        name: rule for rules in rules_by_type.values() for name, rule in rules.items()
    }


def sql_types(rules: dict[str, FieldRule]) -> dict[str, str]:
    return {name: rule.sql_type for name, rule in rules.items()}


def struct_type(types: dict[str, str]) -> str:
    return "struct<{}>".format(
        ", ".join(f"{name}: {type_}" for name, type_ in types.items())
    )


# Names and SQL types of the decoded payload columns, across all event types.
PAYLOAD_COLUMNS = {
    **sql_types(all_fields(PAYLOAD)),
    "lines": f"array<{struct_type(sql_types(all_fields(LINE)))}>",
}
