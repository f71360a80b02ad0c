"""Fuzz the decoder against a brute-force reference using corrupted synthetic records."""

import json
import random
import re

from tallybook.functions.oversized import MAX_BYTES
from tallybook.operators.content import decode
from tests import brute_force
from tests.samples import (
    make_raw_batch,
    capture,
    order,
    product,
    rows,
    sample_events,
    with_payload,
)

FUZZ_FRAGMENTS = [
    *'"\\{}[],: \t\n\x00\x1f0129-+.eEtzZ_é\ud7ff\ufeff\U0001f33f',
    *(
        r"\\",
        r"\"",
        r"\/",
        r"\n",
        r"\u0041",
        r"\u001F",
        r"\uE000",
        r"\ud83c\udf3f",
        r"\u00",
    ),
    *(
        "null",
        "true",
        "NaN",
        "1e5",
        "0.50",
        "9" * 40,
        ',"note":1',
        ',"currency":"USD"',
        "[]",
        "{}",
    ),
]
ORIGINALS = [
    *sample_events(),
    with_payload(order(skus="AB"), currency="USD"),
    product(name='Café "\\" \ue000'),
    capture(occurred_at="2024-02-29 23:59+1800", ingested_at="2025-12-31T00:00:00.25Z"),
    with_payload(
        capture(trace={"hops": [1, None, "a"], "é": {}}), rate=0.5, big=10**40
    ),
]


def make_corrupted_texts(count: int, seed: int) -> list[str]:
    rng, texts = random.Random(seed), []
    for _ in range(count):
        text = json.dumps(rng.choice(ORIGINALS), ensure_ascii=rng.random() < 0.5)
        for _ in range(rng.choice([1, 1, 2])):
            start = rng.randrange(len(text) + 1)
            fragment = rng.choice(FUZZ_FRAGMENTS) if rng.random() < 0.9 else ""
            text = text[:start] + fragment + text[start + rng.choice([0, 0, 1, 4]) :]
        texts.append(text)
    return texts


def test_validity_and_hashes_of_corrupted_records_match_reference(spark):
    texts = make_corrupted_texts(20_000, seed=1)
    texts += [text + " " * MAX_BYTES for text in texts[:600]]
    decoded = rows(
        decode(make_raw_batch(spark, texts)), "line", "valid", "business_hash"
    )
    assert sum(valid for _, valid, _ in decoded) > 1000
    for text, (_, valid, digest) in zip(texts, decoded, strict=True):
        assert valid == brute_force.is_valid(text), text
        # Skip the hash check for exponents too large for Decimal to represent.
        if valid and not re.search(r"\d[eE]\d{18}", text):
            assert digest == brute_force.expected_hash(text), text


def test_pathological_records_do_not_fail_job(spark):
    def with_payload_fields(fields_json: str) -> str:
        return json.dumps(capture()).replace("2100", f"2100, {fields_json}")

    valid = [
        with_payload_fields(r'"\ud800": 1, "\udc00": 2, "?": 3'),
        with_payload_fields('"deep": ' + "[" * 900 + "]" * 900),
        with_payload_fields('"deep": ' + '{"a":' * 900 + "1" + "}" * 900),
        with_payload_fields('"long": ' + "7" * 5000),
        with_payload_fields('"long": "' + r"\\\"x" * 300_000 + '"'),
        with_payload_fields('"vast": 1e999999'),
        with_payload_fields(", ".join(f'"k{n}": {n}.5' for n in range(5000))),
        json.dumps(capture(occurred_at="0001-01-01T00:00+18:00")),
        json.dumps(capture(occurred_at="9999-12-31T23:59-18:00")),
    ]
    invalid = [
        "[" * 100_000,
        '"' * 100_001,
        "\\" * 100_001,
        "1." * 100_000,
        " " * 100_000,
    ]
    nested_array = "[" * 1000 + "]" * 1000
    for bad_json in (
        "{[1]: 2}",
        '{"a": 1, "a": 1}',
        "[NaN]",
        "[1,]",
        "[}",
        "{1.5: 2}",
        "[01.5]",
    ):
        for depth in (96, 97, 98):
            invalid.append(
                with_payload_fields(
                    f'"a": {"[" * depth}{bad_json}{"]" * depth}, "b": {nested_array}'
                )
            )
    decoded = decode(make_raw_batch(spark, valid + invalid)).toArrow().sort_by("line")
    assert decoded["valid"].to_pylist() == [True] * len(valid) + [False] * len(invalid)
    assert (
        decoded["business_hash"].is_valid()
        == decoded["message"].is_null()
        == decoded["valid"]
    )
