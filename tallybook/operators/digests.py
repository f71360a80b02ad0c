"""Table-level digests that are independent of partitioning and storage layout."""

import hashlib
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from tallybook.functions import exprs, money
from tallybook.operators.skew import lookup_join, with_running_sums
from tallybook.operators.unions import union_all

# Maximum children per Merkle tree node. Limits how many hashes a task concatenates at once.
FAN_OUT = 4096
# Non-contiguous line numbers are ranked in buckets that differ only in this many low-order bits.
_LINE_BUCKET_BITS = 12

# Columns that define the business result. Excludes input lines, sources and ingestion times.
_BUSINESS_COLUMNS = {
    "days": ("date", *money.METRICS, "events"),
    "skus": ("sku", "on_hand", "product"),
    "order_lines": (
        "order_id",
        "input_event_id",
        "line_pos",
        "customer_id",
        "unix_micros(occurred_at)",
        "sku",
        "product",
        "product_event_id",
        "quantity",
        "unit_price_cents",
        "booked_cents",
    ),
}


class Checksum(NamedTuple):
    """The SHA-256 that identifies a raw batch, its item count, and a digest of its line numbers."""

    raw_hash: str
    input_count: int
    numbering: str


def compute_checksum(items: DataFrame, fan_out: int = FAN_OUT) -> Checksum:
    """Hash the `raw` values in `line` order. Line numbers are unique but not part of the content.

    The hash is the root of a Merkle tree over the items' positions, built level by level. Only
    hashes are shuffled, and items are only ranked if their line numbers have gaps.
    """
    stats = items.selectExpr(
        "count(*)", "min(line)", "max(line)", multiset_digest_expr("line")
    )
    count, min_line, max_line, line_digest = stats.first()
    # Digests are hashed as hex strings but shuffled as binary, which halves their size.
    nodes = items.selectExpr("line", "unhex(sha2(raw, 256)) AS digest")
    if count == 0:
        return Checksum(_root_hash(0, ""), 0, line_digest)
    if max_line - min_line + 1 == count:
        nodes = nodes.selectExpr(f"line - ({min_line}L) AS place", "digest")
    else:
        nodes = _rank_digests(nodes)
    hex_expr = "nvl(lower(hex({})), 'null')".format
    child = f"concat(lpad(hex(node.place), 16, '0'), {hex_expr('node.digest')})"
    children = (
        f"sort_array(transform(collect_list(struct(place, digest)), node -> {child}))"
    )
    level_size = count
    while level_size > 1:
        nodes = (
            nodes.groupBy(*exprs(f"place DIV {fan_out} AS parent"))
            .agg(*exprs(f"unhex(sha2(array_join({children}, ','), 256)) AS digest"))
            .withColumnRenamed("parent", "place")
        )
        level_size = -(-level_size // fan_out)
    ((root,),) = nodes.selectExpr(hex_expr("digest")).collect()
    return Checksum(_root_hash(count, root), count, line_digest)


def multiset_digest_expr(*columns: str) -> str:
    """Build an order-independent digest aggregate. It detects accidental changes, not tampering."""
    hashes = (
        f"cast(xxhash64({seed}, {', '.join(columns)}) AS decimal(28, 0))"
        for seed in (0, 1)
    )
    return (
        f"md5(concat_ws(',', {', '.join(f'string(sum({value}))' for value in hashes)}))"
    )


def fingerprint(
    daily: DataFrame,
    inventory: DataFrame,
    order_lines: DataFrame,
    batches: DataFrame | None = None,
) -> DataFrame:
    """Compute a deterministic `fingerprint` of the business result and each table's row count.

    Each row's SHA-256 is split into integer chunks, which are summed over all rows and hashed
    again. Sums are order-independent, count duplicates and allow partial aggregation, so no input
    rows are shuffled.

    If `batches` is given, the tables must include its columns, and the result has a row per batch.
    """
    group_columns: Sequence[str] = batches.columns if batches is not None else ()
    tables = (daily, inventory, order_lines)
    hashed = [
        table.selectExpr(
            *group_columns,
            f"'{name}' AS part",
            f"sha2(concat('{name}', to_json(struct({', '.join(columns)}))), 256) AS digest",
        )
        for table, (name, columns) in zip(tables, _BUSINESS_COLUMNS.items())
    ]
    row_hashes = union_all(*hashed) if batches is None else union_all(*hashed, batches)
    chunks = (
        f"bigint(conv(substr(digest, {start}, 13), 16, 10))"
        for start in range(1, 65, 13)
    )
    sums = ", ".join(
        f"nvl(sum(cast({chunk} AS decimal(28, 0))), 0)" for chunk in chunks
    )
    return row_hashes.groupBy(*group_columns).agg(
        *exprs(
            f"sha2(concat_ws(',', cast(array({sums}) AS array<string>)), 256) AS fingerprint",
            *(f"count_if(part = '{name}') AS {name}" for name in _BUSINESS_COLUMNS),
        )
    )


def with_same_as(batches: DataFrame, digest_column: str) -> DataFrame:
    """Add `same_as`, the minimum batch name among rows with the same `digest_column` value."""
    min_batches = batches.groupBy(digest_column).agg(*exprs("min(batch) AS same_as"))
    return lookup_join(batches, min_batches, [digest_column], "inner")


def _rank_digests(nodes: DataFrame) -> DataFrame:
    """Return each digest with its 0-based position in line order, as `place`.

    A global sort would collect hundreds of sample rows per partition. Counting the lines in each
    bucket gives the same positions without sampling.
    """
    bucket_expr = f"nvl(shiftright(line, {_LINE_BUCKET_BITS}), {-1 << 63}L) AS stretch"
    nodes = nodes.selectExpr("*", bucket_expr)
    bucket_sizes = nodes.groupBy("stretch").agg(*exprs("count(*) AS size"))
    running_totals = with_running_sums(bucket_sizes, [], ["stretch"], total="size")
    rank = "row_number() OVER (PARTITION BY stretch ORDER BY line, digest NULLS LAST)"
    return nodes.join(running_totals.hint("merge"), "stretch").selectExpr(
        f"total - size + {rank} - 1 AS place", "digest"
    )


def _root_hash(count: int, digest: str) -> str:
    return hashlib.sha256(f"{count}:{digest}".encode()).hexdigest()
