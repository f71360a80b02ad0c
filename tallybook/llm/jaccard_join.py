"""Exact Jaccard similarity self-join on word n-gram sets, using blocked matrix multiplication.

Intersection sizes are the entries of A times A transposed, where A has one row per distinct set
and one column per shingle. Bounds derived from set sizes prune pairs that cannot match:

1. Drop columns that occur in only one document, as they add no overlap. Then drop rows left with
   fewer entries than the minimum overlap for their size.
2. Partition the remaining rows into blocks of bounded size, co-locating similar rows.
3. Apply prefix filtering. With columns ordered rarest first, a matching pair's first common column
   must come early enough in both rows for the rest to reach the threshold. Only blocks that share
   such a column form a tile (a candidate block pair).
4. Multiply each tile to count the overlap of all its pairs, and keep those that reach the
   threshold for their sizes. Emit one edge per row rather than every pair.

Two passes avoid computing every tile of a large near-duplicate group. The first multiplies each
block only with the largest block in each of its prefix columns. The second takes the blocks that
had any candidate, repartitions them by the groups found so far, and skips tiles within a group.
"""

from collections.abc import Generator, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, nvl, xxhash64

from tallybook.functions import exprs
from tallybook.llm import exchange
from tallybook.llm.arrays import (
    lengths_to_bounds,
    distinct,
    from_lists,
    segment_ids,
    run_bounds,
    segment_sums,
    unique_counts,
    to_lists,
)
from tallybook.llm.documents import wrap_documents
from tallybook.llm.exchange import Entries, DistributedLookup, WordBlock
from tallybook.llm.sparse_product import (
    IncidenceMatrix,
    label_connected_components,
    count_overlaps,
)
from tallybook.llm.tasks import Columns, map_partitions
from tallybook.llm.words import hash_ngrams
from tallybook.llm.workspace import save
from tallybook.operators.graphs import connected_components
from tallybook.operators.skew import lookup_join, with_running_sums
from tallybook.sources.scratch import scratch_folder

SHINGLE_WORDS = 5
MIN_PERCENT = 75
BLOCK_ENTRIES = 1 << 18

# Each row counts as at least this many entries, which also caps the number of rows per block.
_MIN_ROW_ENTRIES = 256
# Columns are counted by shortened hash key, with this many possible keys per word in the corpus.
# Collisions can only overestimate a column's frequency, which adds work but never loses a match.
_KEYS_PER_WORD = 32
_ROWS_SCHEMA = (
    "row bigint, row_key string, doc_id bigint, size bigint, fingerprint binary, anchor bigint,"
    " shingles array<bigint>"
)


def cluster_similar_documents(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_percent: int = MIN_PERCENT,
    count_links: bool = False,
    block_entries: int = BLOCK_ENTRIES,
) -> DataFrame:
    """Cluster near-duplicates, returning (row_key, doc_id, n_shingles, component_id, is_first).

    Each document is a set of `shingle_words`-word shingles, or a single shingle if it is shorter.
    Two documents are linked if their Jaccard similarity is at least `min_percent` percent.
    Documents with no words, such as null texts, are never linked. `component_id` is the minimum
    doc_id in the connected component, or null if all are null. `is_first` flags one row_key with
    that doc_id per component. Every input row is returned, and rows are compared by text only,
    even if they share a doc_id.

    `count_links` adds n_links, the number of other rows directly linked to each row. This computes
    every tile of a near-duplicate group, so the cost is quadratic in the largest group's size.
    """
    if not 0 < min_percent <= 100:
        raise ValueError("min_percent must be from 1 to 100")
    with scratch_folder(docs.sparkSession) as folder:
        rows = _matrix_rows(docs, shingle_words, min_percent, folder)
        sets = save(_distinct_sets(rows), "sets", folder)
        pending = sets.withColumn("group_id", col("set_id"))
        groups = pending.select("set_id", "group_id").limit(0)
        for select_tiles in [_all_tiles] if count_links else [_hub_tiles, _all_tiles]:
            blocks = save(
                _build_blocks(pending, block_entries),
                "blocks",
                folder,
                bucket_by="block",
            )
            prefix_index = save(
                _build_prefix_index(blocks, min_percent), "meetings", folder
            )
            candidates = blocks.join(prefix_index.select("block").distinct(), "block")
            candidates = save(candidates.select("block", "sets"), "meeting", folder)
            links = _compute_tile_links(
                blocks, candidates, select_tiles(prefix_index), min_percent
            )
            links = save(links, "edges", folder)
            edges = links.selectExpr("set_id AS node", "root AS other").union(groups)
            groups = connected_components(edges).toDF("set_id", "group_id")
            pending = _with_group(candidates.selectExpr("inline(sets)"), groups)
        result = _assign_row_components(
            rows, _with_group(sets, groups), links if count_links else None
        )
        return save(result, "components")


def drop_near_duplicates(docs: DataFrame, **options: int) -> DataFrame:
    """Keep the row with the minimum doc_id in each near-duplicate cluster, with all its columns.

    Rows with identical doc_id and text are also deduplicated, even if the text is empty.
    """
    keys_to_keep = (
        cluster_similar_documents(docs, **options).filter("is_first").select("row_key")
    )
    return (
        wrap_documents(docs)
        .withColumn("tie", xxhash64(col("doc").dropFields("text").cast("string")))
        .withColumn(
            "turn", expr("row_number() OVER (PARTITION BY row_key ORDER BY tie)")
        )
        .filter("turn = 1")
        .join(keys_to_keep.distinct(), "row_key")
        .select("doc.*")
    )


def _matrix_rows(
    docs: DataFrame, shingle_words: int, min_percent: int, folder: str
) -> DataFrame:
    with scratch_folder(docs.sparkSession) as block_folder:
        blocks, n_entries = exchange.write_word_blocks(docs, block_folder)
        hashes_per_key = 2**64 // (_KEYS_PER_WORD * max(1, n_entries))
        lookup = DistributedLookup(
            partial(_prune_rows, shingle_words, min_percent, hashes_per_key),
            ("count",),
            _column_counts,
            ("count",),
            exchange.bucket_count(blocks, n_entries),
        )
        return save(lookup.run(blocks, _ROWS_SCHEMA), "rows", folder)


def _column_counts(requests: Entries) -> Entries:
    _, ranks = distinct(requests["key"])
    return {"count": np.bincount(ranks, requests["count"]).astype(np.int64)[ranks]}


def _prune_rows(
    shingle_words: int,
    min_percent: int,
    hashes_per_key: int,
    address: int,
    block_table: pa.Table,
) -> Generator:
    """Compute each row's shingle set size, and fingerprint the sets that could have a match.

    The first row in the block with each fingerprint also holds its shared shingles, rarest first.
    """
    block = WordBlock.read(block_table)
    ngrams, ngram_bounds = hash_ngrams(
        block.hashes(), block.bounds, shingle_words, True
    )
    unique_indices, ranks = distinct(ngrams)
    shingles = ngrams[unique_indices]
    cells, _ = unique_counts(segment_ids(ngram_bounds) << 32 | ranks)
    bounds = np.searchsorted(cells, np.arange(len(block.bounds)) << 32)
    columns = cells & 0xFFFFFFFF
    keys = (shingles // hashes_per_key).view(np.int64)
    key_bounds = run_bounds(keys)
    key_indices = segment_ids(key_bounds)[columns]

    responses = yield {"key": keys[key_bounds[:-1]], "count": np.bincount(key_indices)}
    doc_freqs = responses["count"][key_indices]
    entries = shingles[columns].view(np.int64)
    sizes = np.diff(bounds)
    n_shared = segment_sums(doc_freqs > 1, bounds)

    fingerprints = [None] * len(sizes)
    anchors = [None] * len(sizes)
    seen = set()
    shared = [entries[:0]] * len(sizes)
    for row in np.flatnonzero((sizes > 0) & (100 * n_shared >= min_percent * sizes)):
        row_slice = slice(bounds[row], bounds[row + 1])
        fingerprints[row] = xxhash.xxh3_128_digest(entries[row_slice])
        if fingerprints[row] not in seen:
            seen.add(fingerprints[row])
            order = np.argsort(doc_freqs[row_slice], kind="stable")[-n_shared[row] :]
            shared[row] = entries[row_slice][order]
            anchors[row] = _select_anchor_shingle(
                shared[row], doc_freqs[row_slice][order]
            )
    yield {
        "row": exchange.row_numbers(address, np.arange(len(sizes))),
        "row_key": block.row_keys,
        "doc_id": block.doc_ids,
        "size": sizes,
        "fingerprint": fingerprints,
        "anchor": anchors,
        "shingles": to_lists(
            np.concatenate(shared), lengths_to_bounds([len(part) for part in shared])
        ),
    }


def _select_anchor_shingle(shingles: np.ndarray, doc_freqs: np.ndarray) -> int:
    """Select a blocking key: a shingle that the row's near-duplicates are likely to select too."""
    median_freq = doc_freqs[len(doc_freqs) // 2]
    return int(
        shingles[
            (3 * doc_freqs >= 2 * median_freq) & (doc_freqs <= 2 * median_freq)
        ].min()
    )


def _distinct_sets(rows: DataFrame) -> DataFrame:
    return (
        rows.filter("fingerprint IS NOT NULL")
        .groupBy("fingerprint")
        .agg(
            *exprs(
                "min(row) AS set_id",
                "count(*) AS copies",
                "min(struct(doc_id IS NULL AS unnamed, doc_id, row_key)) AS first",
                "max(size) AS size",
                "max(anchor) AS anchor",
                "any_value(shingles) FILTER (WHERE anchor IS NOT NULL) AS shingles",
            )
        )
    )


def _build_blocks(sets: DataFrame, block_entries: int) -> DataFrame:
    """Partition sets into blocks, returning (block, label, mixed, entries, sets) rows.

    A mixed block contains several groups. Other blocks share a label if they hold the same group.
    """
    order = ["group_id", "size", "set_id"]
    weight = f"greatest(size, {_MIN_ROW_ENTRIES})"
    offsets = with_running_sums(
        sets.select("anchor", *order), ["anchor"], order, filled=weight
    )
    return (
        offsets.selectExpr(
            "set_id", f"xxhash64(anchor, filled DIV {block_entries}) AS block"
        )
        .join(sets, "set_id")
        .groupBy("block")
        .agg(
            *exprs(
                "-1 - min(set_id) AS own_label",
                "min(group_id) AS group_id",
                "min(group_id) < max(group_id) AS mixed",
                "sum(size) AS entries",
                "collect_list(struct(set_id, size, copies, anchor, shingles)) AS sets",
            )
        )
        .selectExpr(
            "block",
            "if(mixed, own_label, group_id) AS label",
            "mixed",
            "entries",
            "sets",
        )
    )


def _build_prefix_index(blocks: DataFrame, min_percent: int) -> DataFrame:
    """Index the prefix shingles that each block shares with a block of a different label.

    `reach` is the size of the largest set that could still match using the entries from that
    shingle onward. `hub` is the largest block with that prefix shingle.
    """
    prefix = f"slice(shingles, 1, size(shingles) - int(({min_percent} * size + 99) DIV 100) + 1)"
    postings = (
        blocks.selectExpr("block", "label", "entries", "inline(sets)")
        .selectExpr("*", "size(shingles) AS n_shared", f"{prefix} AS early")
        .selectExpr(
            "block", "label", "entries", "size", "n_shared", "posexplode(early)"
        )
        .withColumnRenamed("col", "shingle")
    )
    shared_shingles = (
        postings.groupBy("shingle")
        .agg(
            *exprs(
                "min(label) < max(label) AS contested", "max_by(block, entries) AS hub"
            )
        )
        .filter("contested")
    )
    size_limit = f"max((n_shared - pos) * {100 + min_percent}L DIV {min_percent} - size) AS reach"
    return (
        lookup_join(postings, shared_shingles, ["shingle"], "inner")
        .groupBy("shingle", "hub", "block", "label", "entries")
        .agg(*exprs("min(size) AS smallest", size_limit))
    )


def _hub_tiles(meetings: DataFrame) -> DataFrame:
    return (
        meetings.filter("block <> hub").selectExpr("block", "hub AS partner").distinct()
    )


def _all_tiles(meetings: DataFrame) -> DataFrame:
    """Return all candidate block pairs, pairing labels first to avoid same-label join fan-out."""
    labels = meetings.selectExpr("shingle", "label AS other_label").distinct()
    other_blocks = meetings.selectExpr(
        "shingle",
        "label AS other_label",
        "struct(entries, block, smallest, reach) AS other",
    )
    return (
        lookup_join(meetings, labels, ["shingle"], "inner")
        .filter("label < other_label")
        .join(other_blocks, ["shingle", "other_label"])
        .filter("smallest <= other.reach AND other.smallest <= reach")
        .selectExpr("struct(entries, block, smallest, reach) AS one", "other")
        .selectExpr(
            "least(one, other).block AS block", "greatest(one, other).block AS partner"
        )
        .distinct()
    )


def _compute_tile_links(
    blocks: DataFrame, candidates: DataFrame, tiles: DataFrame, min_percent: int
) -> DataFrame:
    """Return (set_id, root, n_links) for each set with links within its block or in a tile.

    The larger block of each tile is joined last to avoid shuffling its copies.
    """
    smaller = lookup_join(tiles, candidates, ["block"], "inner")
    larger = candidates.selectExpr("block AS partner", "sets AS others")
    cross_block = lookup_join(smaller, larger, ["partner"], "inner").select(
        "sets", "others"
    )
    in_block = blocks.filter("mixed").selectExpr("sets", "NULL")
    schema = "set_id bigint, root bigint, n_links bigint"
    return map_partitions(
        cross_block.union(in_block), partial(_multiply_all, min_percent), schema
    )


def _multiply_all(
    min_percent: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for batch in batches:
        tiles = zip(batch["sets"], batch["others"])
        links = [
            _multiply(min_percent, left.values, right.values) for left, right in tiles
        ]
        yield dict(zip(("set_id", "root", "n_links"), np.concatenate(links, axis=1)))


class _Block(IncidenceMatrix):
    def __init__(self, sets: pa.StructArray):
        super().__init__(*from_lists(sets.field("shingles")))
        names = ("set_id", "size", "copies")
        self.ids, self.sizes, self.copies = (
            sets.field(name).to_numpy() for name in names
        )


def _multiply(
    min_percent: int, sets: pa.StructArray, other_sets: pa.StructArray | None
) -> np.ndarray:
    left = _Block(sets)
    right = left if other_sets is None else _Block(other_sets)
    overlaps = count_overlaps(left, right)
    linked = (100 + min_percent) * overlaps >= min_percent * np.add.outer(
        left.sizes, right.sizes
    )
    if right is left:
        np.fill_diagonal(linked, False)
        ids, n_links = left.ids, linked @ left.copies
    else:
        ids = np.concatenate([left.ids, right.ids])
        n_links = np.concatenate([linked @ right.copies, left.copies @ linked])
    rows, columns = np.nonzero(linked)
    # Number nodes in ID order so that all tiles of a group tend to select the same root.
    order, ranks = distinct(ids)
    roots = label_connected_components(
        len(ids), ranks[rows], ranks[columns + len(ids) - right.height]
    )
    return np.stack([ids, ids[order[roots[ranks]]], n_links])[:, n_links > 0]


def _with_group(sets: DataFrame, groups: DataFrame) -> DataFrame:
    return sets.join(groups, "set_id", "left").withColumn(
        "group_id", nvl("group_id", "set_id")
    )


def _assign_row_components(
    rows: DataFrame, sets: DataFrame, links: DataFrame | None
) -> DataFrame:
    rows = rows.select("row_key", "doc_id", "size", "fingerprint")
    sets = sets.select("set_id", "group_id", "fingerprint", "copies", "first")
    representatives = sets.groupBy("group_id").agg(F.min("first").alias("first"))
    sets = lookup_join(sets.drop("first"), representatives, ["group_id"], "inner")
    link_count_exprs = []
    if links is not None:
        sets = sets.join(
            links.groupBy("set_id").agg(F.sum("n_links").alias("n")), "set_id", "left"
        )
        link_count_exprs = ["nvl(copies - 1, 0) + nvl(n, 0) AS n_links"]
    candidates = lookup_join(
        rows.filter("fingerprint IS NOT NULL"), sets, ["fingerprint"], "inner"
    )
    return candidates.unionByName(rows.filter("fingerprint IS NULL"), True).selectExpr(
        "row_key",
        "doc_id",
        "size AS n_shingles",
        "nvl(first.doc_id, doc_id) AS component_id",
        "nvl(first.row_key, row_key) = row_key AS is_first",
        *link_count_exprs,
    )
