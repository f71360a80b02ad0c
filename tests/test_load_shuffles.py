"""Test that loads and lookups shuffle only the rows that must be co-located."""

import pytest

from tallybook.jobs.changes import EventDedupTable
from tallybook.operators import content, identity, sieve
from tallybook.sources import versioned
from tallybook.sources.parquet import create_local_dataframe
from tallybook.sources.scratch import stage
from tests.samples import adjustment, at, make_raw_batch, rows, with_payload
from tests.shuffles import (
    FILLER_BYTES,
    make_incompressible_text,
    total_shuffle_size,
    watched_shuffles,
)

pytestmark = pytest.mark.usefixtures("like_a_cluster")


def test_large_version_is_shuffled_once_on_commit_and_not_on_lookup(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(versioned, "BUCKET_BYTES", 100_000)
    table = versioned.KeyedTable(spark, str(tmp_path), ["key"])
    records = [(n, make_incompressible_text(n)) for n in range(500)]
    with watched_shuffles() as shuffles:
        table.commit(
            0,
            create_local_dataframe(
                spark, [*records, records[0]], "key bigint, value string"
            ),
        )
    assert total_shuffle_size(shuffles) < 1.5 * len(records) * FILLER_BYTES
    with watched_shuffles() as shuffles:
        assert rows(table.read(spark.range(0, 600, 20).toDF("key"))) == records[::20]
    assert total_shuffle_size(shuffles) < 0.2 * len(records) * FILLER_BYTES


def test_only_duplicate_event_keys_are_shuffled(spark, tmp_path):
    records = [
        with_payload(
            adjustment(entity=f"C-{n}"), reason=make_incompressible_text(n)[:100]
        )
        for n in range(500)
    ]
    records += [
        records[0] | {"ingested_at": at(99)},
        with_payload(records[1], quantity=7),
    ]
    valid_df = content.filter_valid(content.decode(make_raw_batch(spark, records)))
    deliveries_df = stage(valid_df, "deliveries")
    table = EventDedupTable(spark, str(tmp_path))
    with watched_shuffles() as shuffles:
        table.absorb(0, deliveries_df)
    assert total_shuffle_size(shuffles) < 50 * len(records)
    assert rows(table.read()) == rows(identity.resolve(deliveries_df))
    assert rows(table.read().filter("deliveries > 1"), "event_id", "conflict") == [
        ("C-0", False),
        ("C-1", True),
    ]


@pytest.mark.parametrize("words", [1, 16, sieve.SIEVE_WORDS])
def test_duplicate_prefilter_preserves_all_rows_at_any_saturation(
    spark, monkeypatch, words
):
    monkeypatch.setattr(sieve, "SIEVE_WORDS", words)
    duplicates = [(None,), *((n,) for n in range(0, 900, 3))]
    df = create_local_dataframe(
        spark, [(None,), *((n,) for n in range(900)), *duplicates], "key bigint"
    )
    candidates_df, unique_df = sieve.split_duplicate_candidates(df, ["key"])
    assert rows(candidates_df.union(unique_df)) == rows(df)
    assert set(duplicates).isdisjoint(rows(unique_df))
