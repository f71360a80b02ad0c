"""Detect benchmark text in training documents and drop contaminated documents.

Each task splits its documents into shards, builds a suffix array per shard, and binary-searches
it for every suffix of every benchmark item. Documents are never shuffled. The benchmark is
broadcast in parts of bounded size, and each part requires one pass over the corpus.

Words are runs of digits, letters and non-ASCII characters, with A-Z lowercased.
"""

from collections.abc import Callable, Iterator
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tallybook.functions import exprs
from tallybook.llm.arrays import (
    segment_ids,
    batch_slices,
    concat_ranges,
    run_bounds,
    to_lists,
)
from tallybook.llm.documents import ROW_KEY, texts, wrap_documents
from tallybook.llm.suffix_array import GAP, STOP, SuffixArray
from tallybook.llm.tasks import Columns, map_chunks
from tallybook.llm.words import ALPHANUMERIC, Words
from tallybook.llm.workspace import save
from tallybook.operators.skew import lookup_join, with_running_sums

WINDOW_WORDS = 13
CONTAMINATED_PERCENT = 5
PART_BYTES = 4 << 20

_LOCATION_BATCH_SIZE = 1 << 20
_MATCHES_SCHEMA = (
    "row_key string, doc_id bigint, n_words bigint,"
    " matches array<struct<start: bigint, length: bigint, item_id: string, item_start: bigint>>"
)


def detect_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    percent: int = CONTAMINATED_PERCENT,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Return row_key, doc_id, n_words, matches, item_ids, n_hit and contaminated for each row.

    `benchmark` has columns (item_id, text). `matches` lists every maximal exact match that spans
    at least `window` words or an entire shorter item, sorted by start, with its word offsets in
    the document and the item. `n_hit` counts the words covered by any match. A document is
    contaminated if `n_hit` is nonzero and at least `percent` percent of its word count.

    Null text has no words, and duplicate items count once. An item with a null id still produces
    matches but is omitted from `item_ids`, which are sorted as strings.
    """
    search = partial(_find_shard_matches, window)
    doc_matches, *other_parts = _search_benchmark_parts(
        docs, benchmark, part_bytes, search, _MATCHES_SCHEMA
    )
    if other_parts:
        other_matches = (
            reduce(DataFrame.union, other_parts)
            .selectExpr("row_key", "explode(matches) AS match")
            .groupBy("row_key")
            .agg(*exprs("collect_set(match) AS further"))
        )
        doc_matches = lookup_join(
            doc_matches, other_matches, ["row_key"], "left"
        ).withColumn("matches", expr("concat(matches, nvl(further, array()))"))
    covered_words_expr = """aggregate(
        matches, named_struct('words', 0L, 'reach', 0L),
        (seen, m) -> named_struct(
            'words', seen.words + greatest(0, m.start + m.length - greatest(seen.reach, m.start)),
            'reach', greatest(seen.reach, m.start + m.length))).words"""
    return (
        doc_matches.selectExpr(
            "row_key", "doc_id", "n_words", "sort_array(matches) AS matches"
        )
        .selectExpr(
            "*",
            "sort_array(array_distinct(array_compact(matches.item_id))) AS item_ids",
            f"{covered_words_expr} AS n_hit",
        )
        .selectExpr(
            "*", f"n_hit > 0 AND 100 * n_hit >= {percent} * n_words AS contaminated"
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Drop the rows of `docs` flagged by `detect_contamination`, preserving all columns."""
    contaminated_keys = (
        detect_contamination(docs, benchmark, **options)
        .where("contaminated")
        .select("row_key")
    )
    contaminated_keys = save(contaminated_keys.distinct(), "contaminated")
    return (
        wrap_documents(docs)
        .join(contaminated_keys, "row_key", "left_anti")
        .select("doc.*")
    )


def find_longest_matches(
    docs: DataFrame, benchmark: DataFrame, part_bytes: int = PART_BYTES
) -> DataFrame:
    """Return the longest exact match for each item_id that shares at least one word with the corpus.

    The columns are item_id, length, item_start, doc_id and start. Ties are broken by the lowest
    item_start. If that match occurs more than once, an arbitrary occurrence is returned.
    """
    schema = (
        "item_id string, length bigint, item_start bigint, doc_id bigint, start bigint"
    )
    best_match_expr = "min_by(struct(length, item_start, doc_id, start), struct(-length, item_start)) AS best"
    shard_matches = reduce(
        DataFrame.union,
        _search_benchmark_parts(
            docs, benchmark, part_bytes, _find_longest_shard_matches, schema
        ),
    )
    return (
        shard_matches.groupBy("item_id")
        .agg(*exprs(best_match_expr))
        .select("item_id", "best.*")
    )


class _BenchmarkItems:
    """Benchmark items encoded as one array of 1-based word ids, with a STOP after each item."""

    def __init__(self, items: pa.Table):
        words = Words.of(items["text"].combine_chunks(), ALPHANUMERIC)
        word_ids, vocabulary = pd.factorize(words.hashes())
        self.ids = items["item_id"].combine_chunks()
        self.vocabulary = pd.Index(vocabulary)
        self.patterns = np.insert(word_ids + 1, words.bounds[1:], STOP)
        # One entry for each suffix of each item.
        self.item = segment_ids(words.bounds)
        self.starts = np.arange(len(word_ids)) + self.item
        self.item_start = np.arange(len(word_ids)) - words.bounds[self.item]
        self.item_words = words.counts[self.item]


class _Shard:
    """Documents encoded as benchmark word ids. GAP marks out-of-vocabulary words and document ends."""

    def __init__(self, chunk: pa.RecordBatch, items: _BenchmarkItems):
        words = Words.of(chunk["text"], ALPHANUMERIC)
        word_ids = items.vocabulary.get_indexer(words.hashes()) + 1
        self.chunk, self.n_words = chunk, words.counts
        self.bounds = words.bounds + np.arange(len(words.bounds))
        self.index = SuffixArray(np.insert(word_ids, words.bounds[1:], GAP))

    def place(self, locations: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Map each shard location to its row index and the word offset within that row."""
        rows = np.searchsorted(self.bounds, locations, "right") - 1
        return rows, locations - self.bounds[rows]


def _search_benchmark_parts(
    docs: DataFrame,
    benchmark: DataFrame,
    part_bytes: int,
    search: Callable[[_Shard, _BenchmarkItems], Columns],
    schema: str,
) -> Iterator[DataFrame]:
    """Run `search` over all shards, yielding one DataFrame per benchmark part."""
    items = benchmark.selectExpr(
        "string(item_id) AS item_id", "nvl(text, '') AS text"
    ).distinct()
    size_expr = "octet_length(text) + nvl(octet_length(item_id), 0) + 8"
    total_bytes = items.selectExpr(f"nvl(sum({size_expr}), 0)").first()[0]
    parts = [items]
    if total_bytes > part_bytes:
        items = items.selectExpr("*", "xxhash64(item_id, text) AS lot")
        items = save(with_running_sums(items, [], ["lot"], filled=size_expr), "items")
        part_ids = range(1 + total_bytes // part_bytes)
        parts = [
            items.where(f"filled DIV {part_bytes} = {part_id}") for part_id in part_ids
        ]
    for part in parts:
        broadcast_items = docs.sparkSession.sparkContext.broadcast(
            _BenchmarkItems(part.toArrow())
        )
        process_chunk = partial(_search_chunk, search, broadcast_items)
        matches = map_chunks(texts(docs, ROW_KEY), process_chunk, schema)
        if len(parts) > 1:
            matches = save(matches, "matches")
            broadcast_items.destroy()
        yield matches


def _search_chunk(search: Callable, broadcast_items, chunk: pa.RecordBatch) -> Columns:
    return search(_Shard(chunk, broadcast_items.value), broadcast_items.value)


def _find_shard_matches(window: int, shard: _Shard, items: _BenchmarkItems) -> Columns:
    index, patterns = shard.index, items.patterns
    min_lengths = np.minimum(window, items.item_words)
    max_lengths, _ = index.longest(patterns, items.starts)
    hits = np.flatnonzero(max_lengths >= min_lengths)
    first_ranks, counts = index.occurrences(
        patterns, items.starts[hits], min_lengths[hits]
    )

    match_pairs = [np.zeros((2, 0), np.int64)]
    for batch in batch_slices(counts, _LOCATION_BATCH_SIZE):
        suffix = np.repeat(hits[batch], counts[batch])
        location = index.suffixes[concat_ranges(first_ranks[batch], counts[batch])]
        # A match that extends to the left is already covered by the previous suffix's match.
        is_left_maximal = index.text[location - 1] != patterns[items.starts[suffix] - 1]
        match_pairs.append(
            np.stack([location[is_left_maximal], suffix[is_left_maximal]])
        )
    match_pairs = np.concatenate(match_pairs, axis=1)
    location, suffix = match_pairs[:, np.argsort(match_pairs[0])]

    starts = items.starts[suffix]
    length = index.agreement(
        location, patterns, starts, min_lengths[suffix], max_lengths[suffix]
    )
    _, start = shard.place(location)
    matches = pa.StructArray.from_arrays(
        [start, length, items.ids.take(items.item[suffix]), items.item_start[suffix]],
        ["start", "length", "item_id", "item_start"],
    )
    return {
        "row_key": shard.chunk["row_key"],
        "doc_id": shard.chunk["doc_id"],
        "n_words": shard.n_words,
        "matches": to_lists(matches, np.searchsorted(location, shard.bounds)),
    }


def _find_longest_shard_matches(shard: _Shard, items: _BenchmarkItems) -> Columns:
    length, location = shard.index.longest(items.patterns, items.starts)
    best_suffixes = np.lexsort((-length, items.item))[run_bounds(items.item)[:-1]]
    best_suffixes = best_suffixes[length[best_suffixes] > 0]
    row, start = shard.place(location[best_suffixes])
    return {
        "item_id": items.ids.take(items.item[best_suffixes]),
        "length": length[best_suffixes],
        "item_start": items.item_start[best_suffixes],
        "doc_id": shard.chunk["doc_id"].take(row),
        "start": start,
    }
