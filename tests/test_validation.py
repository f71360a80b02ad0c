"""Test strict event schema validation. The invalid records are synthetic test data."""

import json
import random
import re
from datetime import date

import pytest

from tallybook.functions import matches
from tallybook.functions.times import TIMESTAMP_PATTERN
from tallybook.operators import identity
from tallybook.operators.content import decode
from tallybook.operators.validation import validate
from tests import samples
from tests.comparison import assert_same_rows
from tests.samples import make_raw_batch, capture, order, product, rows, with_payload

VALID_CAPTURE_JSON = json.dumps(capture())
NOT_AN_OBJECT_ERRORS = {("$", "invalid")}
MUG = {"sku": "MUG", "quantity": 1, "unit_price_cents": 0}


def capture_json_with_amount(amount_literal: str) -> str:
    return VALID_CAPTURE_JSON.replace("2100", amount_literal)


def without_field(event: dict, field_name: str) -> dict:
    return {key: value for key, value in event.items() if key != field_name}


def invalid_field_errors(*paths: str) -> set:
    return {(path, "invalid") for path in paths}


CASES = {
    **{
        f"plain {event['event_type']}": (event, set())
        for event in samples.sample_events()
    },
    "white space around": (f" \n{VALID_CAPTURE_JSON}\t\r\n", set()),
    "null": (None, NOT_AN_OBJECT_ERRORS),
    "blank": ("  ", NOT_AN_OBJECT_ERRORS),
    "cut off": (VALID_CAPTURE_JSON[:-1], NOT_AN_OBJECT_ERRORS),
    "in an array": (f"[{VALID_CAPTURE_JSON}]", NOT_AN_OBJECT_ERRORS),
    "in a string": (json.dumps(VALID_CAPTURE_JSON), NOT_AN_OBJECT_ERRORS),
    "trailing text": (VALID_CAPTURE_JSON + " x", NOT_AN_OBJECT_ERRORS),
    "two values": (f"{VALID_CAPTURE_JSON},{VALID_CAPTURE_JSON}", NOT_AN_OBJECT_ERRORS),
    "closing an array": (VALID_CAPTURE_JSON + ",1]", NOT_AN_OBJECT_ERRORS),
    "repeated key": (
        '{"source":"shop",' + VALID_CAPTURE_JSON[1:],
        NOT_AN_OBJECT_ERRORS,
    ),
    "repeated deep key": (
        '{"x":[{"a":1,"a":1}],' + VALID_CAPTURE_JSON[1:],
        NOT_AN_OBJECT_ERRORS,
    ),
    "key repeated in place of another": (
        VALID_CAPTURE_JSON.replace("entity_id", "event_id"),
        NOT_AN_OBJECT_ERRORS,
    ),
    "currency twice": (
        capture_json_with_amount('1, "currency": "USD", "currency": "USD"'),
        NOT_AN_OBJECT_ERRORS,
    ),
    "trailing comma": (VALID_CAPTURE_JSON[:-1] + ",}", NOT_AN_OBJECT_ERRORS),
    "colon for comma": (VALID_CAPTURE_JSON.replace(",", ":", 1), NOT_AN_OBJECT_ERRORS),
    "form feed as space": (
        VALID_CAPTURE_JSON.replace(" ", "\f", 1),
        NOT_AN_OBJECT_ERRORS,
    ),
    "long number as key": (
        capture_json_with_amount(f"1, {10**45}: 1"),
        NOT_AN_OBJECT_ERRORS,
    ),
    "long leading zero": (
        capture_json_with_amount(f'1, "note": 0{10**45}'),
        NOT_AN_OBJECT_ERRORS,
    ),
    "overflowing number as id": (
        VALID_CAPTURE_JSON.replace('"shop"', "1e999"),
        invalid_field_errors("source"),
    ),
    "further field named malformed": (capture(malformed="yes"), set()),
    "not a number": (capture_json_with_amount("NaN"), NOT_AN_OBJECT_ERRORS),
    "leading zero": (capture_json_with_amount("021"), NOT_AN_OBJECT_ERRORS),
    **{
        f"amount {text}": (
            capture_json_with_amount(text),
            invalid_field_errors("amount_cents"),
        )
        for text in (
            "25.0",
            "25e0",
            '"25"',
            "true",
            "null",
            "0",
            "-1",
            "1000000001",
            "9" * 45,
        )
    },
    "largest amount": (capture_json_with_amount("1000000000"), set()),
    **{
        f"version {value!r}": (
            capture(schema_version=value),
            invalid_field_errors("schema_version"),
        )
        for value in (True, 1.0, "1", 2, None)
    },
    **{
        f"id {value!r:.12}": (capture(event_id=value), invalid_field_errors("event_id"))
        for value in ("", "a b", "a\n", "é", "x" * 101, 12, None, ["a"])
    },
    "longest id": (capture(event_id="Az09_.:-" + "x" * 92), set()),
    **{
        f"time {value!r}": (
            capture(occurred_at=value),
            invalid_field_errors("occurred_at"),
        )
        for value in (
            "2025-03-03T00:00:00",
            "2025-03-03",
            "2025-02-29T00:00Z",
            "2025-03-03T24:00Z",
            "2025-03-03T23:59:60Z",
            "2025-03-03T00:00+01",
            "2025-03-03T00:00+18:01",
            "2025-03-03T00:00+01:60",
            "2025-03-03T00:00:00.1234567Z",
            "2025-03-03T00:00.5Z",
            "0000-03-03T00:00Z",
            "2025-03-03T00:00Z\n",
            " 2025-03-03T00:00Z",
            1740960000,
        )
    },
    "unknown type": (
        capture(event_type="Payment.captured"),
        invalid_field_errors("event_type"),
    ),
    "no source": (without_field(capture(), "source"), {("source", "missing")}),
    "key in other case": (
        without_field(capture(Source="shop"), "source"),
        {("source", "missing")},
    ),
    "payload as list": (capture() | {"payload": []}, invalid_field_errors("payload")),
    "faults in both parts": (
        capture(0, source=""),
        invalid_field_errors("source", "amount_cents"),
    ),
    "explicit currency": (with_payload(capture(), currency="USD"), set()),
    "null currency": (
        with_payload(capture(), currency=None),
        invalid_field_errors("currency"),
    ),
    "other currency": (
        with_payload(capture(), currency="usd"),
        invalid_field_errors("currency"),
    ),
    "field of another type": (with_payload(product(), quantity="many", lines=7), set()),
    "longest name in code points": (product(name="\U0001f33f" * 120), set()),
    "name too long": (product(name="x" * 121), invalid_field_errors("name")),
    "name as number": (product(name=7), invalid_field_errors("name")),
    "zero adjustment": (samples.adjustment(0), set()),
    "zero receipt": (samples.receipt(0), invalid_field_errors("quantity")),
    "no lines": (order(skus=()), invalid_field_errors("lines")),
    "most lines": (order(skus=[f"K{n}" for n in range(100)]), set()),
    "too many lines": (
        with_payload(order(), lines=[None] * 101),
        invalid_field_errors("lines"),
    ),
    "line as text": (
        with_payload(order(), lines=[MUG, "MUG"]),
        invalid_field_errors("lines[2]"),
    ),
    "null line": (
        with_payload(order(), lines=[None, MUG]),
        invalid_field_errors("lines[1]"),
    ),
    "line without price": (
        with_payload(order(), lines=[MUG, {"sku": "CUP", "quantity": 1}]),
        {("lines[2].unit_price_cents", "missing")},
    ),
    "fraction in one line": (
        with_payload(order(), lines=[MUG, MUG | {"sku": "CUP", "quantity": 1.0}]),
        invalid_field_errors("lines[2].quantity"),
    ),
    "ordered twice": (order(skus=("MUG", "MUG")), {("lines", "repeated_sku")}),
    "invalid sku twice": (
        order(skus=("", "")),
        invalid_field_errors("lines[1].sku", "lines[2].sku"),
    ),
    "sku as text and number": (
        order(skus=("1", 1)),
        invalid_field_errors("lines[2].sku"),
    ),
    "shipped twice": (samples.shipment(1, 2), set()),
}


@pytest.fixture(scope="module")
def verdicts(spark) -> dict:
    validated_df = validate(
        make_raw_batch(spark, [record for record, _ in CASES.values()])
    )
    return dict(
        zip(CASES, validated_df.orderBy("line").select("valid", "violations").collect())
    )


@pytest.mark.parametrize("name", CASES)
def test_reports_exactly_the_expected_violations(verdicts, name):
    expected = CASES[name][1]
    assert sorted((v.path, v.problem) for v in verdicts[name].violations) == sorted(
        expected
    )
    assert verdicts[name].valid == (not expected)


def test_fast_path_matches_full_validation(spark):
    """Escaping one character forces full validation without changing any parsed value."""
    rng, texts = random.Random(7), []
    for event in 600 * [
        *samples.sample_events(),
        with_payload(order(skus="AB"), currency="USD"),
    ]:
        tokens = re.findall(
            r'"[^"]*"|\d+|\S', json.dumps(event, sort_keys=rng.random() < 0.5)
        )
        source = rng.randrange(len(tokens))
        target = rng.randrange(len(tokens))
        size = rng.choice([1, 1, 4])
        copied_tokens = tokens[source : source + rng.choice([0, size, size])]
        tokens[target : target + rng.choice([0, size, size])] = copied_tokens
        texts.append("".join(tokens))
    escaped_texts = [text.replace("_", "\\u005f", 1) for text in texts]
    original_df, escaped_df = (
        decode(make_raw_batch(spark, batch)).drop("raw")
        for batch in (texts, escaped_texts)
    )
    assert 500 < original_df.filter("valid").count() < 2000
    assert_same_rows(original_df, escaped_df)


def test_timestamp_pattern_matches_only_valid_dates(spark):
    candidates_df = spark.range(2401 * 14 * 33).selectExpr(
        "format_string('%04d-%02d-%02d', id DIV 462, id DIV 33 % 14, id % 33) AS day"
    )
    matched_df = candidates_df.filter(
        matches("concat(day, 'T00:00Z')", TIMESTAMP_PATTERN)
    )
    expected_count = date(2400, 12, 31).toordinal()
    assert rows(matched_df, "count(*)", "count(try_cast(day AS date))") == [
        (expected_count, expected_count)
    ]


def test_timestamps_are_normalized_to_utc(spark):
    expected_by_input = {
        "2025-03-03t00:30z": "2025-03-03 00:30:00",
        "2025-03-03 00:30+0100": "2025-03-02 23:30:00",
        "2024-02-29T23:59:59.000001-18:00": "2024-03-01 17:59:59.000001",
        "1500-01-01T00:00:00.5-00:00": "1500-01-01 00:00:00.5",
    }
    validated_df = validate(
        make_raw_batch(spark, [capture(occurred_at=text) for text in expected_by_input])
    )
    assert rows(validated_df, "line", "string(occurred_at)") == list(
        enumerate(expected_by_input.values(), 1)
    )


def test_rejected_rows_preserve_raw_text_and_event_id(spark):
    event_ids = ["bad id", -7, 10**45, 7.0, None, {"a": 1}]
    texts = [json.dumps(capture(0, event_id=value)) for value in event_ids] + [
        "[]",
        None,
    ]
    rejected_rows = (
        identity.get_rejected_rows(decode(make_raw_batch(spark, texts)))
        .orderBy("line")
        .collect()
    )
    assert [row.event_id for row in rejected_rows] == [
        "bad id",
        "-7",
        str(10**45),
        *["unknown"] * 5,
    ]
    assert [row.raw for row in rejected_rows] == texts


def test_error_message_is_truncated_to_max_length(spark):
    invalid_order = with_payload(order(), lines=[{}] * 100)
    assert rows(decode(make_raw_batch(spark, [invalid_order])), "length(message)") == [
        (1200,)
    ]
