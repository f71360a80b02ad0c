"""Joins, running totals and ranks that stay parallel on skewed data.

A hot key, such as the best-selling SKU, the marketplace customer or a heavily redelivered event,
can account for a third of all rows. Aggregations handle this through partial aggregation before the
shuffle. Joins and window functions need these helpers.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, from_json, get, lit
from pyspark.sql.types import ArrayType

from tallybook.functions import exprs, json_text
from tallybook.operators.unions import union_all
from tallybook.sources.scratch import checkpoint

_SAMPLED_ROWS_PER_SLICE = 50


def lookup_join(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Join `rows`, which may have skewed keys, to `lookup`, which has one row per key.

    Adaptive query execution (AQE) broadcasts the lookup if it is small at runtime, and otherwise
    splits skewed partitions of `rows`. Splitting requires both sides to come directly from a
    shuffle, which is not the case after an aggregation on the join key. Adding the key's hash to
    the join condition forces that shuffle and gives the sort a cheap, selective prefix.
    """
    hash_expr = f"xxhash64({', '.join(on)}) AS key_hash"
    left = rows.selectExpr("*", hash_expr)
    right = lookup.selectExpr("*", hash_expr)
    return left.join(right, ["key_hash", *on], how).drop("key_hash")


def ranked_lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    order: Sequence[str],
    rank_column: str,
) -> DataFrame:
    """Inner join `rows` to `lookup` and prepend each row's 1-based rank within its join key.

    Both inputs must be materialized, and `lookup` must have one row per key. That row sorts before
    the key's other rows, so a single shuffle both joins and ranks them.
    """
    lookup_struct = f"struct(* EXCEPT ({', '.join(on)})) AS found"
    combined = union_all(
        rows.selectExpr("*", "1L AS counted"),
        lookup.selectExpr(*on, lookup_struct, "0L AS counted"),
    )
    slices = _RangeSlices(combined.dropna(subset=list(on)), on, ["counted", *order])
    aggregates = {
        rank_column: ("sum(counted)", "sum({})"),
        "found": ("max(found)", "max({})"),
    }
    ranked = slices.carried_over(aggregates).selectExpr(
        *rows.columns,
        "counted",
        f"nvl({rank_column}_before, 0) + sum(counted) {slices.so_far} AS {rank_column}",
        f"nvl(found_before, max(found) {slices.so_far}) AS found",
    )
    return ranked.filter("counted = 1 AND found IS NOT NULL").select(
        rank_column, *on, *rows.drop(*on).columns, "found.*"
    )


def with_running_sums(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], **sums: str
) -> DataFrame:
    """Add a running sum per key, including the current row, for each `name=expression`.

    `order` must uniquely identify each row within a key.
    """
    slices = _RangeSlices(checkpoint(rows), keys, order)
    aggregates = {name: (f"sum({value})", "sum({})") for name, value in sums.items()}
    return slices.carried_over(aggregates).selectExpr(
        *rows.columns,
        *(
            f"nvl({name}_before, 0) + sum({value}) {slices.so_far} AS {name}"
            for name, value in sums.items()
        ),
    )


def forward_fill(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], column: str
) -> DataFrame:
    """Replace nulls in `column` with the last preceding non-null value for the same key."""
    slices = _RangeSlices(checkpoint(rows), keys, order)
    last_value_expr = f"max_by({column}, struct({', '.join(order)})) FILTER (WHERE {column} IS NOT NULL)"
    with_carryover = slices.carried_over({column: (last_value_expr, "last({}, true)")})
    return with_carryover.selectExpr(
        *(name for name in rows.columns if name != column),
        f"nvl(last({column}, true) {slices.so_far}, {column}_before) AS {column}",
    )


def with_global_row_number(
    rows: DataFrame, order: Sequence[str], rank_column: str = "position"
) -> DataFrame:
    """Add a global 1-based row number without moving all rows to a single partition."""
    ranked = checkpoint(
        rows.orderBy(*order).selectExpr(
            "*",
            "spark_partition_id() AS slice",
            "monotonically_increasing_id() AS rising_id",
        )
    )
    offsets = (
        ranked.groupBy("slice")
        .agg(*exprs("count(*) AS size", "max(rising_id) AS last_id"))
        .selectExpr("slice", "sum(size) OVER (ORDER BY slice) - last_id AS id_offset")
    )
    # Safe to broadcast: the offsets have one row per partition, regardless of data size.
    joined = ranked.join(broadcast(offsets), "slice")
    return joined.selectExpr(*rows.columns, f"rising_id + id_offset AS {rank_column}")


class _RangeSlices:
    """Range-partition rows by (keys, order) into evenly sized slices to spread out hot keys.

    Each window covers one key within one slice, and aggregates from earlier slices are joined in.
    Rows are assigned to slices by binary search over the range boundaries, so they are shuffled
    only once. The input is read several times and must be materialized.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str], order: Sequence[str]):
        self.keys = list(keys)
        sort_key = f"struct({', '.join([*keys, *order])})"
        boundaries = _compute_slice_boundaries(rows, sort_key)
        self.count = len(boundaries) + 1
        boundaries_type = ArrayType(rows.selectExpr(sort_key).schema[0].dataType)
        self.cuts = from_json(lit(f"[{','.join(boundaries)}]"), boundaries_type)
        assigned = rows.withColumns({"cuts": self.cuts, "passed": lit(0)})
        for step in (1 << bit for bit in reversed(range(len(boundaries).bit_length()))):
            increment = f"if(get(cuts, passed + {step - 1}) <= {sort_key}, {step}, 0)"
            assigned = assigned.withColumn("passed", expr(f"passed + {increment}"))
        # explode() blocks predicate pushdown, which would double the filter's size at every step.
        self.rows = assigned.selectExpr(
            *rows.columns, "explode(array(passed)) AS slice"
        )
        self.so_far = (
            f"OVER (PARTITION BY {', '.join([*keys, 'slice'])} ORDER BY {', '.join(order)}"
            " ROWS UNBOUNDED PRECEDING)"
        )

    def carried_over(self, aggregates: dict[str, tuple[str, str]]) -> DataFrame:
        """Add `<name>_before` columns that aggregate each key's rows from earlier slices.

        `aggregates` maps each name to a per-slice aggregate expression and a format template that
        merges those partial results.
        """
        slice_keys = [*self.keys, "slice"]
        partition_by = f"PARTITION BY {', '.join(self.keys)}" if self.keys else ""
        window = f"OVER ({partition_by} ORDER BY slice ROWS UNBOUNDED PRECEDING)"
        # Only a boundary key can continue into the next slice, so there is at most one carryover
        # row per partition.
        boundary_filters = [
            "cut IS NOT NULL",
            *(f"{key} <=> cut.{key}" for key in self.keys),
        ]
        merge_exprs = (
            f"{merge.format(n)} {window} AS {n}_before"
            for n, (_, merge) in aggregates.items()
        )
        carryover = (
            self.rows.withColumn("cut", get(self.cuts, "slice"))
            .filter(" AND ".join(boundary_filters))
            .groupBy(*slice_keys)
            .agg(
                *exprs(
                    *(
                        f"{partial} AS {name}"
                        for name, (partial, _) in aggregates.items()
                    )
                )
            )
            .coalesce(1)
            .selectExpr(*slice_keys, *merge_exprs)
            .withColumn("slice", expr("slice + 1"))
        )
        # Partition by slice id, as the window's hash partitioning would put several in one task.
        repartitioned = self.rows.repartitionById(self.count, "slice")
        return repartitioned.join(broadcast(carryover), slice_keys, "left")


def _compute_slice_boundaries(rows: DataFrame, sort_key: str) -> list[str]:
    """Sample `sort_key` to get the lower bound of each slice after the first, sorted, as JSON."""
    num_slices = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    fraction = min(1.0, _SAMPLED_ROWS_PER_SLICE * num_slices / max(1, rows.count()))
    sorted_keys_expr = f"transform(sort_array(collect_list({sort_key})), cut -> {json_text.to_lossless_json('cut')})"
    ((sample,),) = rows.sample(fraction, seed=0).selectExpr(sorted_keys_expr).collect()
    boundaries = [
        sample[n * len(sample) // num_slices] for n in range(1, num_slices) if sample
    ]
    return list(dict.fromkeys(boundaries))
