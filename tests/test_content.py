"""Test content hashes against SHA-256 of canonical JSON computed with the standard library."""

import hashlib
import json

from hypothesis import given, settings
from hypothesis import strategies as st

from tallybook.functions.oversized import MAX_BYTES
from tallybook.operators import identity
from tallybook.operators.content import decode, filter_valid
from tallybook.plans import intake, ledger
from tallybook.sources.scratch import checkpoint
from tallybook.sources.tables import read_table
from tests import samples
from tests.brute_force import compact, parse_exact_json, expected_hash, normalise_event
from tests.samples import (
    at,
    make_raw_batch,
    capture,
    product,
    receipt,
    rows,
    with_payload,
)

# Characters that JSON writers escape differently, or whose UTF-16 and code point order differ.
EDGE_CASE_TEXT = st.text(
    'a1.e-"\\/u0\x00\x0b\x1f\x7f\né\u2028\ud7ff\ue000\uffff\U0001f33f', max_size=6
)
JSON_VALUES = st.recursive(
    st.none() | st.booleans() | st.integers(-(10**45), 10**45) | EDGE_CASE_TEXT,
    lambda inner: st.lists(inner, max_size=3)
    | st.dictionaries(EDGE_CASE_TEXT, inner, max_size=4),
    max_leaves=6,
)
EXTRA_FIELDS = st.dictionaries(EDGE_CASE_TEXT, JSON_VALUES, max_size=3)


def hashes(spark, records: list) -> list[str]:
    return [
        digest
        for _, digest in rows(
            decode(make_raw_batch(spark, records)), "line", "business_hash"
        )
    ]


def with_note(note_json: str) -> str:
    return json.dumps(with_payload(capture(), note="?")).replace('"?"', note_json)


@settings(max_examples=12, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.tuples(EDGE_CASE_TEXT, EXTRA_FIELDS, EXTRA_FIELDS, st.booleans()),
        min_size=8,
        max_size=25,
    )
)
def test_extra_fields_are_hashed_canonically(spark, cases):
    texts = [
        json.dumps(
            with_payload(product(name=f"x{name}"), **payload) | envelope,
            ensure_ascii=escape,
        )
        for name, payload, envelope, escape in cases
    ]
    decoded = decode(make_raw_batch(spark, texts)).orderBy("line").collect()
    assert [row.payload for row in decoded] == [
        compact(json.loads(t)["payload"]) for t in texts
    ]
    assert [row.business_hash for row in decoded] == [
        expected_hash(text) for text in texts
    ]


def test_sample_feed_hashes_match_reference(spark, sample_tables):
    feed_df = read_table(spark, sample_tables, "event_feed")
    hashes_df = intake.business_hashes(spark, sample_tables)
    actual = rows(hashes_df.join(feed_df, "line"), "raw", "business_hash")
    assert actual and actual == [(raw, expected_hash(raw)) for raw, _ in actual]


def test_payloads_are_stored_losslessly(spark, crowded_tables):
    feed_df = read_table(spark, crowded_tables, "event_feed").withColumnRenamed(
        "line", "input_line"
    )
    events_df = ledger.accepted_events(spark, crowded_tables)
    actual = rows(events_df.join(feed_df, "input_line"), "raw", "payload")
    assert actual
    for raw, payload in actual:
        assert payload == compact(normalise_event(raw)["payload"])


def test_hash_ignores_formatting_and_ingestion_time(spark):
    original = capture()
    equivalent_records = [
        original,
        dict(reversed(original.items())),
        json.dumps(original, indent=2).replace("shop", "\\u0073hop"),
        capture(occurred_at="2025-03-03 08:30+0530", ingested_at=at(999)),
        with_payload(original, currency="USD"),
    ]
    assert set(hashes(spark, equivalent_records)) == {
        expected_hash(json.dumps(original))
    }


def test_non_integers_are_hashed_by_value(spark):
    literals = ["2.0", "2.00", "2e0", "20E-1", "0.2e+1"]
    digests = hashes(spark, [with_note(f'["1.5", {literal}]') for literal in literals])
    assert None not in digests and len(set(digests)) == 1


def test_small_content_differences_change_hash(spark):
    notes = [
        "2",
        "2.0",
        '"2"',
        '"2.0"',
        "null",
        "[1,2]",
        "[2,1]",
        '"a"',
        '"A"',
        "{}",
        "[]",
    ]
    notes += [str(10**45), str(10**45 + 1), f'"{10**45}"', "1e45"]
    notes += [r'"\ud800"', r'"\udc00"', r'"\\ud800"', '"ud800"', '"?"']
    digests = hashes(spark, [capture(), capture(note=None), *map(with_note, notes)])
    assert None not in digests and len(set(digests)) == len(digests)


def test_numbers_keep_full_precision(spark):
    notes = [
        "0.0",
        "-0e5",
        "120.50",
        "-3E-3",
        "-99e18",
        "1e20",
        "12e-18",
        "0.12e-17",
        "100.0",
    ]
    notes += ["1e999", "-1e-999", "1234567890123456.71", "0." + "3" * 1200]
    notes += ["[1.0,2e0 ,\n3.50]", '"1.50 \\" 2e0"']
    notes += [note + " " * MAX_BYTES for note in notes]
    texts = [with_note(note) for note in notes]
    decoded = rows(
        decode(make_raw_batch(spark, texts)), "line", "payload", "business_hash"
    )
    for note, text, (_, payload, digest) in zip(notes, texts, decoded, strict=True):
        assert parse_exact_json(payload)["note"] == parse_exact_json(
            note
        ) and digest == expected_hash(text)


def test_huge_exponents_are_compared_by_value_with_text_fallback(spark):
    exponent = 10**35
    note_groups = [
        (f"10e{exponent - 1}", f"1e{exponent}", f"0.01e+00{exponent + 2}"),
        (f"0.1e{exponent}", f"1e{exponent - 1}"),
        (f"10e-{exponent}", f"1e-{exponent - 1}"),
        (f"1E+{exponent**2}", f"1E+{exponent**2}{' ' * MAX_BYTES}"),
        (f"1E+{exponent**2 + 1}",),
    ]
    digests = iter(
        hashes(spark, [with_note(note) for notes in note_groups for note in notes])
    )
    groups = [{next(digests) for _ in notes} for notes in note_groups]
    assert (
        all(len(group) == 1 for group in groups)
        and len(set.union(*groups) - {None}) == 5
    )


def test_distinct_values_that_round_to_same_double_conflict(spark):
    pairs = [
        ("1234567890123456.71", "1234567890123456.72"),
        ("1e999", "2e999"),
        ("1e-999", "0.0"),
        ("1e999", '"Infinity"'),
    ]
    texts = [
        with_note(x).replace("shop", f"shop{n}")
        for n, pair in enumerate(pairs)
        for x in pair
    ]
    quarantined_df = identity.get_quarantined_rows(decode(make_raw_batch(spark, texts)))
    assert rows(quarantined_df, "code") == [("identity_conflict",)] * 8


def test_records_exceeding_parser_limits_are_decoded(spark):
    def make_nested_json(depth: int, inner: str) -> str:
        return '{"b":0,"a":[' * depth + inner + "]}" * depth

    edge_case_json = json.dumps(
        {"\ue000": 'q"\\\x1f\ud7ff\ud800', "\U0001f33f": 10**40, "f": 2.5}
    )
    canonical_nested = (
        '{"a":[' * 550 + compact(parse_exact_json(edge_case_json)) + '],"b":0}' * 550
    )
    notes = {
        make_nested_json(550, edge_case_json): canonical_nested,
        "[" * 30_000 + "]" * 30_000: "[" * 30_000 + "]" * 30_000,
        f'{{"{"k" * 60_000}": {edge_case_json}, "a": {10**30}}}': None,
        f'["{"x" * MAX_BYTES}", {edge_case_json}]': None,
    }
    decoded = (
        decode(make_raw_batch(spark, list(map(with_note, notes))))
        .orderBy("line")
        .collect()
    )
    template = compact(normalise_event(with_note('"?"')))
    for (note, canonical_note), row in zip(notes.items(), decoded, strict=True):
        expected = template.replace(
            '"?"', canonical_note or compact(parse_exact_json(note))
        )
        expected = expected.encode(errors="backslashreplace")
        assert row.payload.encode() in expected
        assert row.business_hash == hashlib.sha256(expected).hexdigest()


def test_oversized_records_report_order_ids_and_conflicting_fields(spark):
    long_key_record = with_payload(receipt(), order_id="A", **{"k" * 60_000: 1})
    records = [
        long_key_record,
        *(with_note("[" * 1100 + digit + "]" * 1100) for digit in "12"),
    ]
    deliveries_df = checkpoint(filter_valid(decode(make_raw_batch(spark, records))))
    assert rows(deliveries_df, "line", "further_order_id") == [
        (1, "A"),
        (2, None),
        (3, None),
    ]
    explained_df = identity.explain_conflicts(identity.conflicting(deliveries_df))
    assert rows(explained_df, "differing_fields") == [("payload.note",)] * 2


def test_deduplication_keeps_earliest_ingested_record(spark):
    records = [capture(ingested_at=at(hours)) for hours in (9, 5, 5, 7)]
    assert rows(samples.make_accepted_events(spark, records), "line", "deliveries") == [
        (2, 4)
    ]


def test_all_conflicting_variants_are_rejected(spark):
    records = [
        capture(),
        capture(),
        capture(2101),
        capture(source="till"),
        capture(0, source="till"),
    ]
    assert rows(samples.make_accepted_events(spark, records), "source", "line") == [
        ("till", 4)
    ]


def test_conflict_lists_differing_fields(spark):
    records = [
        capture(),
        with_payload(capture(), currency="USD"),
        capture(5, hours=4, trace=None),
    ]
    conflicts_df = identity.conflicting(
        filter_valid(decode(make_raw_batch(spark, records)))
    )
    explained_df = identity.explain_conflicts(conflicts_df)
    assert rows(explained_df, "line", "variant_line") == [(1, 1), (2, 1), (3, 3)]
    assert set(rows(explained_df, "deliveries", "variants", "differing_fields")) == {
        (3, 2, "occurred_at,payload.amount_cents,trace")
    }
