"""The skew helpers return exact results and split hot keys across partitions."""

import random
from itertools import accumulate

import pytest

from tallybook.operators import graphs, skew
from tallybook.sources.parquet import create_local_dataframe
from tests.samples import rows

pytestmark = pytest.mark.usefixtures("like_a_cluster")


@pytest.fixture
def timeline(spark, settings):
    """Return (key, step, value) rows with one hot key, as a sorted list and an unsorted DataFrame."""
    settings({"spark.sql.shuffle.partitions": "12"})
    rng = random.Random(3)
    keys = sorted(rng.choice(["hot"] * 12 + list("abxyz")) for _ in range(1500))
    sorted_rows = [
        (key, step, rng.randint(-9, 9) if rng.random() < 0.01 else None)
        for step, key in enumerate(keys)
    ]
    shuffled_rows = rng.sample(sorted_rows, len(sorted_rows))
    return sorted_rows, create_local_dataframe(
        spark, shuffled_rows, "key string, step int, value bigint"
    )


def accumulate_by_key(sorted_rows: list[tuple], combine) -> list[tuple]:
    def accumulate_row(acc: tuple, row: tuple) -> tuple:
        return (*row[:2], combine(acc[2] if acc[0] == row[0] else None, row[2]))

    return list(accumulate(sorted_rows, accumulate_row, initial=(None, None, None)))[1:]


def largest_partition_fraction(df) -> float:
    partition_ids = df.selectExpr(
        "spark_partition_id() AS task", "hash(*) AS used"
    ).toArrow()["task"]
    return max(partition_ids.value_counts().field("counts").to_pylist()) / len(
        partition_ids
    )


def test_running_sums(timeline):
    sorted_rows, df = timeline
    summed_df = skew.with_running_sums(df, ["key"], ["step"], total="nvl(value, 1)")
    expected = accumulate_by_key(
        sorted_rows, lambda total, value: (total or 0) + (1 if value is None else value)
    )
    assert rows(summed_df, "key", "step", "total") == expected
    assert largest_partition_fraction(summed_df) < 0.4


def test_forward_fill_crosses_all_null_partitions(timeline):
    sorted_rows, df = timeline
    filled_df = skew.forward_fill(df, ["key"], ["step"], "value")
    assert rows(filled_df) == accumulate_by_key(
        sorted_rows, lambda last, value: last if value is None else value
    )
    assert largest_partition_fraction(filled_df) < 0.4


def test_global_row_number(timeline):
    sorted_rows, df = timeline
    ranked_df = skew.with_global_row_number(df, ["key", "step"])
    assert rows(ranked_df, "step", "position") == [
        (step, step + 1) for _, step, _ in sorted_rows
    ]
    assert largest_partition_fraction(ranked_df) < 0.2


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_to_aggregate_splits_skewed_partition(spark, settings, how):
    settings(
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    skewed_df = spark.range(0, 30_000, numPartitions=10).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "sha2(string(id), 256) AS filler"
    )
    lookup_df = skewed_df.groupBy("key").count().filter("key % 2 = 0")
    joined_df = skew.lookup_join(skewed_df, lookup_df, ["key"], how)
    assert len(joined_df.collect()) == {"left": 30_000, "left_anti": 10_000}.get(
        how, 20_000
    )
    assert "skew=true" in joined_df._jdf.queryExecution().executedPlan().toString()


def test_connected_components_of_long_chain_star_and_ring(spark):
    node_ids = random.Random(5).sample(range(400), 400)
    chain = node_ids[:200]
    star = node_ids[200:380]
    ring = node_ids[380:]
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], leaf) for leaf in star),
        *zip(ring, ring[1:] + ring[:1]),
    ]
    components_df = graphs.connected_components(
        create_local_dataframe(spark, edges * 2, "node int, other int")
    )
    groups = (chain, star, ring)
    assert rows(components_df) == sorted(
        (n, min(g)) for g in groups for n in g if n != min(g)
    )


def test_roots_of_deep_chains_and_cycles(spark):
    chain = [(n, n - 1) for n in range(130)]
    cyclic_edges = [(200, 200), (201, 202), (202, 203), (203, 201), (204, 203)]
    roots_df = graphs.roots(
        create_local_dataframe(
            spark, [*chain, *cyclic_edges, (300, None)], "node int, parent int"
        )
    )
    assert rows(roots_df) == [(n, 0, n) for n in range(130)] + [(300, 300, 0)]
