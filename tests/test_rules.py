"""Test each business rule on batches small enough to verify by hand."""

import pytest
from pyspark.errors import ArithmeticException

from tallybook.errors import InvalidRequest
from tallybook.jobs.rebuild import build_findings
from tallybook.operators import cash, exceptions, orders, products
from tallybook.operators.content import decode
from tallybook.sources.scratch import checkpoint
from tests.samples import (
    make_accepted_events,
    adjustment,
    make_raw_batch,
    capture,
    order,
    product,
    receipt,
    refund,
    rows,
    shipment,
    sample_events,
    with_payload,
)

STOCK_SETUP_EVENTS = [product(), receipt()]

FINDINGS = {
    "related events need only exist": (
        [
            *STOCK_SETUP_EVENTS,
            refund(hours=2),
            shipment(hours=3),
            capture(hours=4),
            order(hours=5),
        ],
        [],
    ),
    "a conflict strands what depends on it": (
        [*sample_events(), capture(1)],
        [("identity_conflict", "PAY-A")] * 2 + [("missing_payment", "BACK-A")],
    ),
    "a lost order": (
        [*STOCK_SETUP_EVENTS, capture(), shipment(1, 1)],
        [("missing_order", "OUT-A"), ("missing_order", "PAY-A")],
    ),
    "refunds may reach the capture but not exceed it": (
        [
            *sample_events(),
            refund(1400, entity="BACK-2"),
            order("B"),
            capture(5, 3, "B", "PAY-B"),
        ]
        + [refund(3, 9, "B", "PAY-B", f"BACK-B{n}") for n in (1, 2)],
        [("over_refund", "PAY-B")],
    ),
    "a refund for another order": (
        [*STOCK_SETUP_EVENTS, order(), capture(), refund(order_id="a")],
        [("refund_order_mismatch", "BACK-A")],
    ),
    "shipment lines add up and unordered SKUs count": (
        [
            *STOCK_SETUP_EVENTS,
            product("CUP"),
            receipt(sku="CUP", entity="IN-2"),
            order(),
        ]
        + [shipment(2, 2), shipment(1, sku="CUP", entity="OUT-2")],
        [("over_shipment", "A")] * 2,
    ),
    "the last claim of an order is the one checked": (
        [*sample_events(), order(hours=9, quantity=2, event_id="again")],
        [
            ("entity_conflict", "A"),
            ("entity_conflict", "again"),
            ("over_shipment", "again"),
        ],
    ),
    "versions at one instant": (
        [
            product(),
            product(event_id="twin", entity_id="other"),
            product(hours=1, event_id="next"),
        ],
        [("product_version_conflict", "MUG"), ("product_version_conflict", "twin")],
    ),
    "a product listed after the order": (
        [product(hours=2), product("CUP", hours=2.001), order(skus=("MUG", "CUP"))],
        [("missing_product", "A")],
    ),
    "an unlisted SKU is reported once, on its order if it has one": (
        [receipt(), order(), receipt(sku="CUP", entity="IN-2"), adjustment(sku="CUP")],
        [("missing_product", "A"), ("missing_product", "CUP")],
    ),
    "stock that was negative for a while": (
        [product(), order(), shipment(), receipt(hours=5)],
        [("negative_stock", "MUG")],
    ),
    "movements at one instant are netted": (
        [product(), order(), shipment(), receipt(3, 4)],
        [],
    ),
}


@pytest.mark.parametrize("name", FINDINGS)
def test_findings(spark, name):
    events, expected = FINDINGS[name]
    findings_df = build_findings(checkpoint(decode(make_raw_batch(spark, events))))
    assert rows(findings_df, "code", "event_id") == expected


def test_order_line_uses_product_version_as_of_order_time(spark):
    versions = [product(name="old"), product(hours=5, name="new", event_id="v2")]
    events = make_accepted_events(
        spark, [*versions, order("A", 4.999), order("B", 5), order("C", -1)]
    )
    assert rows(
        products.order_lines(events), "order_id", "product", "product_event_id"
    ) == [
        ("A", "old", "MUG"),
        ("B", "new", "v2"),
        ("C", "MUG", None),
    ]


def test_orders_and_inventory_break_version_ties_differently(spark):
    tied_versions = [
        product(name=f"{s}{e}", source=s, event_id=e) for s in "ab" for e in "12"
    ]
    events = make_accepted_events(spark, [*tied_versions, order()])
    assert rows(products.order_lines(events), "product") == [("a2",)]
    assert rows(products.latest_names(events), "product") == [("a1",)]


def test_exclusions_cascade_from_order_to_capture_to_refund(spark):
    events = make_accepted_events(
        spark, [product(), order(), capture(), refund(), shipment(4)]
    )
    assert rows(
        exceptions.cascade_exclusions(events), "round_no", "entity_id", "codes"
    ) == [
        (1, "A", "over_shipment"),
        (2, "OUT-A", "missing_order"),
        (2, "PAY-A", "missing_order"),
        (3, "BACK-A", "missing_payment"),
    ]


def test_extra_order_id_field_links_event_only_if_string(spark):
    order_refs = [("IN-1", "A"), ("IN-2", 7), ("IN-3", {"order_id": "A"})]
    events = make_accepted_events(
        spark, [with_payload(receipt(entity=e), order_id=o) for e, o in order_refs]
    )
    actual = rows(orders.with_related_order(events), "event_id", "order_id")
    assert actual == [("IN-1", "A"), ("IN-2", None), ("IN-3", None)]


def test_bigint_overflow_raises_only_when_amount_is_reported(spark):
    overflow_order = order(
        quantity=10**9, price=10**9, skus=[f"K{n}" for n in range(10)]
    )
    events = make_accepted_events(
        spark, [overflow_order, order(hours=9, event_id="corrected")]
    )
    assert rows(orders.summaries(events), "booked_cents") == [(2100,)]
    with pytest.raises(ArithmeticException):
        cash.daily(cash.postings(events)).collect()


def test_search_is_literal_and_ignores_case(spark):
    summaries = checkpoint(
        orders.summaries(make_accepted_events(spark, [order("A_1"), order("AB1")]))
    )
    expected_counts = {
        "": 2,
        "a_1": 1,
        "1 aDA": 2,
        "%": 0,
        ".": 0,
        "' OR '": 0,
        "ada ": 0,
    }
    assert {
        text: orders.search(summaries, text).count() for text in expected_counts
    } == expected_counts


@pytest.mark.parametrize("max_top_k", [0, orders.MAX_TOP_K])
def test_pagination_has_no_overlaps_or_gaps(
    spark, like_a_cluster, monkeypatch, max_top_k
):
    monkeypatch.setattr(orders, "MAX_TOP_K", max_top_k)
    order_ids = ["b", "A", "10", "a", "9", "B", "_"]
    summaries = checkpoint(
        orders.summaries(
            make_accepted_events(spark, [order(order_id) for order_id in order_ids])
        )
    )
    pages = [orders.page(summaries, offset, 3) for offset in (0, 3, 6, 9)]
    actual = [
        row for page in pages for row in rows(page, "position", "order_id", "total")
    ]
    assert actual == [
        (n, order_id, 7) for n, order_id in enumerate(sorted(order_ids), start=1)
    ]


@pytest.mark.parametrize("offset, limit", [(-1, 10), (0, 0), (0, 101)])
def test_pagination_rejects_invalid_offset_or_limit(spark, offset, limit):
    with pytest.raises(InvalidRequest):
        orders.page(spark.range(1), offset, limit)
