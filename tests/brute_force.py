"""Reference implementation of event validation and content hashing, using the standard library."""

import hashlib
import json
import re
from datetime import datetime, timedelta, timezone
from decimal import MAX_EMAX, MAX_PREC, MIN_EMIN, Context, Decimal

from tallybook import event_format as fmt

TIMESTAMP_PATTERN = (
    r"\d{4}-\d\d-\d\d[Tt ]\d\d:\d\d(:\d\d(\.\d{1,6})?)?([Zz]|[+-]\d\d:?[0-5]\d)"
)


def is_valid(raw: str) -> bool:
    try:
        event = json.loads(
            raw, object_pairs_hook=_reject_duplicate_keys, parse_constant=int
        )
        return bool(
            _is_valid_envelope(event)
            and _is_valid_payload(event["event_type"], event["payload"])
        )
    except (ValueError, KeyError, TypeError):
        return False


def normalise_event(raw: str) -> dict:
    event = parse_exact_json(raw)
    del event["ingested_at"]
    occurred_at = datetime.fromisoformat(event["occurred_at"].upper()).astimezone(
        timezone.utc
    )
    event["occurred_at"] = occurred_at.isoformat().replace("+00:00", "Z")
    if event["event_type"] in (fmt.ORDER, fmt.CAPTURE, fmt.REFUND):
        event["payload"].setdefault("currency", "USD")
    return event


def parse_exact_json(raw: str):
    return json.loads(raw, parse_float=Decimal)


def compact(value) -> str:
    if isinstance(value, dict):
        return (
            "{"
            + ",".join(f"{compact(k)}:{compact(value[k])}" for k in sorted(value))
            + "}"
        )
    if isinstance(value, list):
        return "[" + ",".join(map(compact, value)) + "]"
    return (
        _format_number(value)
        if isinstance(value, Decimal)
        else json.dumps(value, ensure_ascii=False)
    )


def expected_hash(raw: str) -> str:
    return hashlib.sha256(
        compact(normalise_event(raw)).encode(errors="backslashreplace")
    ).hexdigest()


def _format_number(number: Decimal) -> str:
    if not number:
        return "0.0"
    number = number.normalize(Context(MAX_PREC, Emin=MIN_EMIN, Emax=MAX_EMAX))
    is_negative, digits, exponent = number.as_tuple()
    if exponent >= -18 and number.adjusted() < 20:
        return format(number, "f") + ".0" * (exponent >= 0)
    return f"{'-' * is_negative}{''.join(map(str, digits))}e{exponent}"


def _reject_duplicate_keys(pairs: list[tuple]) -> dict:
    if len(dict(pairs)) < len(pairs):
        raise ValueError("a key is repeated")
    return dict(pairs)


def _has_valid_ids(record: dict, *fields: str) -> bool:
    return all(
        re.fullmatch("[A-Za-z0-9_.:-]{1,100}", record[field]) for field in fields
    )


def _is_valid_integer(value, min_value: int = 1) -> bool:
    return type(value) is int and min_value <= value <= 10**9


def _is_valid_text(value, max_length: int) -> bool:
    return isinstance(value, str) and 1 <= len(value) <= max_length


def _is_valid_timestamp(value) -> bool:
    if not re.fullmatch(TIMESTAMP_PATTERN, value, re.ASCII) or value[11:13] == "24":
        return False
    return abs(datetime.fromisoformat(value.upper()).utcoffset()) <= timedelta(hours=18)


def _is_valid_envelope(event: dict) -> bool:
    return (
        _has_valid_ids(event, "source", "event_id", "entity_id")
        and repr(event["schema_version"]) == "1"
        and _is_valid_timestamp(event["occurred_at"])
        and _is_valid_timestamp(event["ingested_at"])
        and isinstance(event["payload"], dict)
    )


def _are_valid_lines(lines) -> bool:
    valid_length = isinstance(lines, list) and 1 <= len(lines) <= 100
    return valid_length and all(
        _has_valid_ids(line, "sku") and _is_valid_integer(line["quantity"])
        for line in lines
    )


def _is_valid_payload(event_type, payload: dict) -> bool:
    is_usd = payload.get("currency", "USD") == "USD"
    match event_type:
        case fmt.ORDER:
            lines = payload["lines"]
            valid_lines = _are_valid_lines(lines) and all(
                _is_valid_integer(x["unit_price_cents"], 0) for x in lines
            )
            has_unique_skus = valid_lines and len(
                {line["sku"] for line in lines}
            ) == len(lines)
            return has_unique_skus and is_usd and _has_valid_ids(payload, "customer_id")
        case fmt.CAPTURE:
            return (
                is_usd
                and _has_valid_ids(payload, "order_id")
                and _is_valid_integer(payload["amount_cents"])
            )
        case fmt.REFUND:
            return _is_valid_payload(fmt.CAPTURE, payload) and _has_valid_ids(
                payload, "payment_id"
            )
        case fmt.SHIPMENT:
            return _has_valid_ids(payload, "order_id") and _are_valid_lines(
                payload["lines"]
            )
        case fmt.RECEIPT:
            return _has_valid_ids(payload, "sku") and _is_valid_integer(
                payload["quantity"]
            )
        case fmt.ADJUSTMENT:
            valid_reason = _is_valid_text(payload["reason"], 250)
            return (
                valid_reason
                and _has_valid_ids(payload, "sku")
                and _is_valid_integer(payload["quantity"], -(10**9))
            )
        case fmt.PRODUCT:
            valid_labels = _is_valid_text(payload["name"], 120) and _is_valid_text(
                payload["category"], 80
            )
            return (
                valid_labels
                and _has_valid_ids(payload, "sku")
                and _is_valid_integer(payload["unit_price_cents"], 0)
            )
    return False
