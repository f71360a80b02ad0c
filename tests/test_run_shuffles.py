"""Payloads are shuffled at most once between batch submission and building order timelines."""

import pytest

from tallybook.jobs.rebuild import resolved
from tallybook.jobs.report import Report
from tallybook.operators import content, orders
from tallybook.operators.digests import compute_checksum
from tallybook.sources.parquet import create_local_dataframe
from tallybook.sources.scratch import stage
from tests.samples import START, make_raw_batch, capture, rows, with_payload
from tests.shuffles import (
    FILLER_BYTES,
    make_incompressible_text,
    total_shuffle_size,
    watched_shuffles,
)
from tests.test_checksum_cost import TEXTS, expected_hash

pytestmark = pytest.mark.usefixtures("like_a_cluster")


def test_checksum_shuffles_fewer_bytes_than_hex_digests(spark):
    batch_df = make_raw_batch(spark, TEXTS)
    with watched_shuffles() as shuffles:
        assert compute_checksum(batch_df).raw_hash == expected_hash()
    assert total_shuffle_size(shuffles) < 56 * len(TEXTS)


def test_rebuild_shuffles_payloads_only_for_duplicate_event_keys(spark, tmp_path):
    events = [
        with_payload(capture(entity=f"PAY-{n}"), note=make_incompressible_text(n))
        for n in range(100)
    ]
    decoded_df = stage(
        content.decode(make_raw_batch(spark, [*events, events[0]])), "deliveries"
    )
    report = Report(spark, str(tmp_path))
    with watched_shuffles() as shuffles, resolved(report, decoded_df):
        assert total_shuffle_size(shuffles) < 0.2 * len(events) * FILLER_BYTES
    assert rows(report.table("events"), "count(*)", "sum(deliveries)") == [(100, 101)]


def test_timelines_are_joined_and_numbered_in_one_shuffle(spark):
    order_ids = ["A", *["hot"] * 300, *["unknown"] * 150, "z", None]
    events = [
        (order_id, START, "shop", f"{n:04}", make_incompressible_text(n))
        for n, order_id in enumerate(order_ids)
    ]
    base_schema = (
        "order_id string, occurred_at timestamp, source string, event_id string"
    )
    events_df = stage(
        create_local_dataframe(spark, events, f"{base_schema}, payload string"),
        "events",
    )
    customer_by_order = {"A": None, "hot": "Ada", "idle": "Bo", "z": "Cy"}
    summaries = create_local_dataframe(
        spark, [*customer_by_order.items()], "order_id string, customer_id string"
    )
    with watched_shuffles() as shuffles:
        timelines = orders.build_timelines(summaries, events_df)
        actual = rows(timelines, "order_id", "seq", "customer_id", "payload")
    assert actual == [
        (
            order_id,
            1 + n - order_ids.index(order_id),
            customer_by_order[order_id],
            make_incompressible_text(n),
        )
        for n, order_id in enumerate(order_ids)
        if order_id in customer_by_order
    ]
    assert total_shuffle_size(shuffles) < 1.3 * len(events) * FILLER_BYTES
