"""Remove long passages that are exact or near duplicates of text in an earlier document.

1. Every word k-mer is a seed. A distributed lookup on short keys filters out unique seeds.
2. Each seed is joined to its first occurrence in the corpus, so the number of matches is linear
   rather than quadratic in the number of documents that share a passage.
3. The first occurrence of a fragment can mask that of the full passage, so a second join follows.
   It joins passage-length windows, which finds every exact copy, and the seeds of spans made up
   of several fragments, which finds edited copies of those spans.
4. A document's matches against each source are chained in order, with gap penalties.
5. Spurious chains become more common as the corpus grows. Each chain is therefore joined to its
   source with a sketch of the surrounding words (one byte each), and dropped if they share too
   few bigrams to contain a passage.
6. The remaining chains are shuffled back to their own block with the source's words, which avoids
   skew on popular sources. Alignment then verifies each chain and finds its exact boundaries.
"""

from collections.abc import Callable, Generator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallybook.functions import exprs
from tallybook.llm import chaining, exchange
from tallybook.llm.arrays import (
    lengths_to_bounds,
    segment_argmax,
    from_binary,
    segment_ids,
    concat_ranges,
    run_bounds,
    stable_argsort,
    segment_sums,
    to_binary,
)
from tallybook.llm.documents import ROW_KEY, texts
from tallybook.llm.exchange import Entries, DistributedLookup, WordBlock
from tallybook.llm.tasks import (
    MAX_CHUNK_ROWS,
    Columns,
    iter_chunks,
    map_chunks,
    map_groups,
)
from tallybook.llm.words import Words, hash_ngrams
from tallybook.llm.workspace import save
from tallybook.operators.skew import lookup_join
from tallybook.sources.scratch import scratch_folder

# Join keys use this many bits beyond those needed to represent the seed count.
_EXTRA_KEY_BITS = 20
# The prefilter needs fewer, since a collision only lets a unique seed through to the join.
_EXTRA_PREFILTER_BITS = 6
_POSITION_COLUMNS = ("doc_id", "row", "start")
# Anchor fields: row, source_row, source_id, start, source_start and length.
_ANCHOR_FIELDS = 6
# Hash slots for each chain's word bigrams. A collision only costs an extra alignment.
_PAIR_SLOTS = 1 << 12
_WORD_DTYPE = np.dtype(np.uint32)
_POSITION_DTYPE = np.dtype(np.int32)
# Approximate number of words per batch when filtering or aligning chains.
_WORD_BATCH_SIZE = 1 << 18
_CHAIN_FIELDS = (
    "row bigint, source_id bigint, start int, source_start int, anchors binary"
)
_CHAINS_SCHEMA = f"{_CHAIN_FIELDS}, source_row bigint, source_length int, sketch binary"
_MATCH_FIELDS = (
    "start: int, length: int, source_id: bigint, source_start: int, similarity: double"
)
_RESULT_SCHEMA = (
    f"doc_id bigint, n_words bigint, n_removed bigint, passages array<struct<{_MATCH_FIELDS}>>,"
    " text string"
)


@dataclass(frozen=True)
class SearchConfig:
    """Match thresholds and search sensitivity for duplicate passages.

    A seed is a run of `seed_words` consecutive words shared by two documents; duplicates without
    one are missed. An alignment may extend `flank_words` beyond its chain's outermost seeds.
    """

    min_words: int = 50
    min_similarity: float = 0.75
    seed_words: int = 5
    flank_words: int = 48


def dedup_passages(docs: DataFrame, search: SearchConfig = SearchConfig()) -> DataFrame:
    """Return each row's doc_id, n_words, n_removed, removed `passages` and remaining `text`.

    Words are split on ASCII whitespace and compared with A-Z lowercased. A passage is a span of at
    least `min_words` words that aligns with a single document with a smaller doc_id, so the first
    occurrence is preserved. Overlapping passages are merged. Each reports its start and length in
    words, plus the source ID, source start and similarity of its longest alignment.

    Null text stays null. Rows sharing a doc_id are not compared with each other, and rows with a
    null doc_id are excluded from matching.
    """
    with scratch_folder(docs.sparkSession) as folder:
        blocks, n_entries = exchange.write_word_blocks(docs, folder)
        prefiltered, n_seeds = _prefilter_seeds(blocks, n_entries, search, folder)
        anchored = _with_anchors(prefiltered, n_seeds, search, folder)
        chains = save(_build_chains(anchored, n_seeds, search), "chains", folder)
        candidates = _candidates(chains, _select_source_words(blocks, chains), search)
        matches = save(_find_matches(blocks, candidates, search), "matches")
    rows = lookup_join(texts(docs, ROW_KEY), matches, ["row_key"], "left").drop(
        "row_key"
    )
    return map_chunks(rows, partial(_remove_passages, search), _RESULT_SCHEMA)


def _prefilter_seeds(
    blocks: DataFrame, n_entries: int, search: SearchConfig, folder: str
) -> tuple[DataFrame, int]:
    """Return the blocks with a `repeated` bitmap (one bit per seed) and the number of set bits."""
    request_fn = partial(
        _prefilter_block,
        search,
        min(63, n_entries.bit_length() + _EXTRA_PREFILTER_BITS),
    )
    n_buckets = exchange.bucket_count(blocks, n_entries)
    lookup = DistributedLookup(
        request_fn, (), _flag_cross_block_seeds, ("elsewhere",), n_buckets
    )
    bitmaps = lookup.run(blocks, "address bigint, n_repeated bigint, repeated binary")
    bitmaps = save(bitmaps, "marks", folder, bucket_by="address")
    n_seeds = bitmaps.selectExpr("nvl(sum(n_repeated), 0)").first()[0]
    return blocks.join(bitmaps.hint("merge"), "address"), n_seeds


def _flag_cross_block_seeds(seeds: Entries) -> Entries:
    order = stable_argsort(seeds["key"])
    counts = np.diff(run_bounds(seeds["key"][order]))
    in_other_block = np.empty_like(order)
    in_other_block[order] = np.repeat(counts > 1, counts)
    return {"elsewhere": in_other_block}


def _prefilter_block(
    search: SearchConfig, key_bits: int, address: int, block_table: pa.Table
) -> Generator:
    block = WordBlock.read(block_table)
    keys = _hashes_to_keys(
        hash_ngrams(block.hashes(), block.bounds, search.seed_words)[0], key_bits
    )
    order = stable_argsort(keys)
    bounds = run_bounds(keys := keys[order])
    responses = yield {"key": keys[bounds[:-1]]}

    counts = np.diff(bounds)
    repeated = np.empty(len(order), bool)
    repeated[order] = np.repeat(responses["elsewhere"] + counts > 1, counts)
    bitmap = np.packbits(repeated).tobytes()
    yield {"address": [address], "n_repeated": [repeated.sum()], "repeated": [bitmap]}


def _hashes_to_keys(hashes: np.ndarray, bits: int) -> np.ndarray:
    return (hashes & ((1 << bits) - 1)).view(np.int64)


def _with_anchors(
    blocks: DataFrame, n_seeds: int, search: SearchConfig, folder: str
) -> DataFrame:
    """Add an `anchors` column linking each block's seeds to their first occurrences."""
    anchors = _join_seeds(
        blocks, _find_block_anchors, n_seeds, search, "address bigint, anchors binary"
    )
    anchors = save(anchors, "anchors", folder, bucket_by="address")
    return blocks.join(anchors.hint("merge"), "address")


def _build_chains(blocks: DataFrame, n_seeds: int, search: SearchConfig) -> DataFrame:
    # Each repeated seed is looked up at most twice: on its own and as the start of a window.
    return _join_seeds(blocks, _build_block_chains, 2 * n_seeds, search, _CHAINS_SCHEMA)


def _join_seeds(
    blocks: DataFrame,
    block_fn: Callable,
    n_seeds: int,
    search: SearchConfig,
    schema: str,
) -> DataFrame:
    request_fn = partial(
        block_fn, search, min(63, n_seeds.bit_length() + _EXTRA_KEY_BITS)
    )
    request_cols = (*_POSITION_COLUMNS, "only_asks")
    response_cols = (*_POSITION_COLUMNS, "elsewhere")
    n_buckets = exchange.bucket_count(blocks, n_seeds)
    return DistributedLookup(
        request_fn, request_cols, _find_first_occurrences, response_cols, n_buckets
    ).run(blocks, schema)


def _find_first_occurrences(seeds: Entries) -> Entries:
    """Return each seed's first occurrence, or zeros (for compactness) if it is the requester's."""
    doc_id = seeds["doc_id"]
    can_be_source = seeds["only_asks"] == 0
    order = stable_argsort(seeds["key"])
    bounds = run_bounds(seeds["key"][order])
    precedence = np.where(can_be_source, ~doc_id, np.iinfo(np.int64).min)
    first = np.empty_like(order)
    first[order] = np.repeat(
        order[segment_argmax(precedence[order], bounds)], np.diff(bounds)
    )
    has_other_source = (
        can_be_source[first] & (~can_be_source | (doc_id[first] < doc_id))
    ).astype(np.int64)
    return {
        "doc_id": doc_id[first] * has_other_source,
        "row": exchange.row_numbers(seeds["sender"], seeds["row"])[first]
        * has_other_source,
        "start": seeds["start"][first] * has_other_source,
        "elsewhere": has_other_source,
    }


def _find_block_anchors(
    search: SearchConfig, key_bits: int, address: int, block_table: pa.Table
) -> Generator:
    block = WordBlock.read(block_table)
    positions = _repeated_seed_positions(block, block_table, search)
    keys = _hashes_to_keys(_hash_windows(block, positions, search.seed_words), key_bits)
    seeds = _build_seeds(block, keys, positions, False, search.seed_words, search)
    matches, _ = yield from _match_seeds(address, seeds)
    yield {
        "address": [address],
        "anchors": [_merge_seeds_into_anchors(matches, search.seed_words).tobytes()],
    }


def _build_block_chains(
    search: SearchConfig, key_bits: int, address: int, block_table: pa.Table
) -> Generator:
    block = WordBlock.read(block_table)
    sizes = (search.min_words, search.seed_words)
    anchors = (
        from_binary(block_table["anchors"])[0]
        .view(np.int64)
        .reshape(_ANCHOR_FIELDS, -1)
    )
    *positions, only_asks = _find_unresolved_seeds(
        block, _repeated_seed_positions(block, block_table, search), anchors, search
    )
    hashes = [
        _hash_windows(block, starts, size) for starts, size in zip(positions, sizes)
    ]
    keys = _hashes_to_keys(np.concatenate(hashes), key_bits)
    lengths = np.repeat(sizes, [len(starts) for starts in positions])
    seeds = _build_seeds(
        block, keys, np.concatenate(positions), only_asks, lengths, search
    )
    matches, lengths = yield from _match_seeds(address, seeds)
    new_anchors = [
        _merge_seeds_into_anchors(matches[:, lengths == size], size) for size in sizes
    ]
    anchors = np.hstack([anchors, *new_anchors])
    anchors = anchors[:, np.lexsort(anchors[::-1])]
    yield _build_chain_rows(
        address, block, anchors[:, run_bounds(*anchors)[:-1]], search.flank_words
    )


def _find_unresolved_seeds(
    block: WordBlock, repeated: np.ndarray, anchors: np.ndarray, search: SearchConfig
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return window and seed positions for the second join, and a lookup-only mask over both.

    A window contained in one anchor is a known duplicate, so it cannot be a first occurrence. Any
    other window is joined if all its seeds are repeated. Seeds of short anchors look up their first
    occurrence among windows that are covered only by a combination of anchors.
    """
    row, _, _, start, _, length = anchors
    start = block.bounds[row] + start
    coverage = partial(_coverage_mask, len(block.words))
    seeds_per_window = search.min_words - search.seed_words + 1
    windows = _window_starts(block, search.min_words)
    windows = windows[
        ~coverage(start, (length - search.min_words + 1).clip(0))[windows]
    ]

    def find_covered_windows(mask: np.ndarray, width: int) -> np.ndarray:
        prefix_sums = lengths_to_bounds(mask)
        return windows[prefix_sums[windows + width] - prefix_sums[windows] == width]

    can_be_source = coverage(
        find_covered_windows(coverage(start, length), search.min_words),
        seeds_per_window,
    )
    needs_lookup = coverage(
        start, (length - search.seed_words + 1) * (length < search.min_words)
    )
    exact_windows = find_covered_windows(coverage(repeated, 1), seeds_per_window)
    seeds = repeated[(can_be_source | needs_lookup)[repeated]]
    return (
        exact_windows,
        seeds,
        np.append(np.zeros(len(exact_windows), bool), ~can_be_source[seeds]),
    )


def _coverage_mask(
    size: int, starts: np.ndarray, lengths: np.ndarray | int
) -> np.ndarray:
    """Return a boolean mask of length `size` marking positions covered by any of the ranges."""
    count = partial(np.bincount, minlength=size + 1)
    return np.cumsum(count(starts) - count(starts + lengths))[:-1] > 0


def _window_starts(block: WordBlock, length: int) -> np.ndarray:
    """Return the block offset of every window of `length` words that fits within one row."""
    return concat_ranges(
        block.bounds[:-1], (np.diff(block.bounds) - length + 1).clip(0)
    )


def _repeated_seed_positions(
    block: WordBlock, block_table: pa.Table, search: SearchConfig
) -> np.ndarray:
    starts = _window_starts(block, search.seed_words)
    return starts[
        np.unpackbits(from_binary(block_table["repeated"])[0])[: len(starts)].view(bool)
    ]


def _hash_windows(block: WordBlock, positions: np.ndarray, length: int) -> np.ndarray:
    """Hash the window of `length` words at each position, skipping words outside the windows."""
    covered = np.flatnonzero(_coverage_mask(len(block.words), positions, length))
    hashes, _ = hash_ngrams(
        block.vocabulary[block.words[covered]],
        lengths_to_bounds([len(covered)]),
        length,
    )
    return hashes[np.searchsorted(covered, positions)]


def _build_seeds(
    block: WordBlock,
    keys: np.ndarray,
    positions: np.ndarray,
    only_asks: np.ndarray | bool,
    lengths: np.ndarray | int,
    search: SearchConfig,
) -> np.ndarray:
    """Return each seed's key, only_asks, doc_id, row, start and length, sorted in that order."""
    row = segment_ids(block.bounds)[positions]
    doc_id = block.doc_ids.fill_null(0).to_numpy()[row]
    start = positions - block.bounds[row]
    order = np.lexsort(np.broadcast_arrays(doc_id, only_asks))
    order = order[stable_argsort(keys[order])]
    order = order[block.doc_ids.is_valid().to_numpy(zero_copy_only=False)[row[order]]]
    # In repetitive text, keep only the first and last nearby occurrences; they cover the rest.
    bounds = run_bounds(
        keys[order], row[order], start[order] // max(1, search.flank_words // 2)
    )
    is_endpoint = np.zeros(len(order), bool)
    is_endpoint[bounds[:-1]] = is_endpoint[bounds[1:] - 1] = True
    seeds = np.stack(np.broadcast_arrays(keys, only_asks, doc_id, row, start, lengths))
    return seeds.take(order[is_endpoint], axis=1)


def _match_seeds(address: int, seeds: np.ndarray) -> Generator:
    """Look up first occurrences, returning matches with a smaller doc_id and their lengths."""
    key, only_asks, doc_id, row, start, length = seeds
    bounds = run_bounds(key)
    first, counts = bounds[:-1], np.diff(bounds)
    local_first = {"doc_id": doc_id[first], "row": row[first], "start": start[first]}
    responses = (
        yield {"key": key[first]} | local_first | {"only_asks": only_asks[first]}
    )

    local_first["row"] = exchange.row_numbers(address, local_first["row"])
    source_id, source_row, source_start = (
        np.repeat(
            np.where(responses["elsewhere"], responses[name], local_first[name]), counts
        )
        for name in _POSITION_COLUMNS
    )
    has_source = np.repeat(
        (responses["elsewhere"] == 1) | (only_asks[first] == 0), counts
    )
    is_match = has_source & (source_id < doc_id)
    return (
        np.stack([row, source_row, source_id, start, source_start])[:, is_match],
        length[is_match],
    )


def _merge_seeds_into_anchors(matches: np.ndarray, seed_words: int) -> np.ndarray:
    """Merge contiguous seeds on each diagonal, append lengths, and sort by row pair and start."""
    row, source_row, _, start, source_start = matches
    matches = matches[:, np.lexsort((start, start - source_start, source_row, row))]
    row, source_row, _, start, source_start = matches
    run_id = np.cumsum(np.diff(start, prepend=0) > seed_words)
    bounds = run_bounds(row, source_row, start - source_start, run_id)
    length = start[bounds[1:] - 1] - start[bounds[:-1]] + seed_words
    anchors = np.vstack([matches[:, bounds[:-1]], length])
    return anchors[:, np.lexsort(anchors[3::-1])]


def _build_chain_rows(
    address: int, block: WordBlock, anchors: np.ndarray, flank_words: int
) -> Columns | None:
    """Build one row per chain, with a sketch of its context window and window-relative anchors."""
    if not anchors.size:
        return None
    pair_bounds = run_bounds(anchors[0], anchors[1])
    chain_anchors, bounds, pair_idx = chaining.chain_all(anchors[3:].T, pair_bounds)
    row, source_row, source_id = anchors[:3, pair_bounds[pair_idx]]
    first = chain_anchors[bounds[:-1]]
    last = chain_anchors[bounds[1:] - 1]
    starts = (first[:, :2] - flank_words).clip(0)
    (start, source_start), (stop, source_stop) = (
        starts.T,
        (last[:, :2] + last[:, 2:] + flank_words).T,
    )
    chain_anchors[:, :2] -= starts[segment_ids(bounds)]
    words = _slice_words(
        block, row, start, np.minimum(stop, np.diff(block.bounds)[row]) - start
    )
    return {
        "row": exchange.row_numbers(address, row),
        "source_id": source_id,
        "start": start,
        "source_start": source_start,
        "anchors": to_binary(chain_anchors.astype(_POSITION_DTYPE).ravel(), 3 * bounds),
        "source_row": source_row,
        "source_length": source_stop - source_start,
        "sketch": to_binary(words.values.astype(np.uint8), words.bounds),
    }


def _slice_words(
    block: WordBlock, rows: np.ndarray, starts: np.ndarray | int, lengths: np.ndarray
) -> chaining.Sequences:
    words = block.vocabulary[
        block.words[concat_ranges(block.bounds[rows] + starts, lengths)]
    ]
    return chaining.Sequences(words.astype(_WORD_DTYPE), lengths_to_bounds(lengths))


def _decode_sequences(column: pa.Array, dtype: np.dtype) -> chaining.Sequences:
    data, bounds = from_binary(column)
    return chaining.Sequences(data.view(dtype), bounds // dtype.itemsize)


def _select_source_words(blocks: DataFrame, chains: DataFrame) -> DataFrame:
    """Return the words of only the source rows referenced by a chain."""

    def fetch_words(_: int, block_table: pa.Table, source_rows: pa.Table) -> Columns:
        block = WordBlock.read(block_table)
        source_row = source_rows["source_row"].to_numpy()
        row = source_row % MAX_CHUNK_ROWS
        words = _slice_words(block, row, 0, np.diff(block.bounds)[row])
        return {"source_row": source_row, "source": to_binary(*words)}

    address = f"source_row DIV {MAX_CHUNK_ROWS} AS address"
    source_rows = chains.selectExpr(address, "source_row").distinct()
    return map_groups(
        [blocks, source_rows],
        "address",
        fetch_words,
        "source_row bigint, source binary",
    )


def _candidates(
    chains: DataFrame, sources: DataFrame, search: SearchConfig
) -> DataFrame:
    """Return the chains that may contain a passage, with their surrounding `source` words."""
    word_bytes = _WORD_DTYPE.itemsize
    joined = lookup_join(
        chains, sources.hint("merge"), ["source_row"], "inner"
    ).selectExpr(
        *chains.columns,
        f"substring(source, {word_bytes} * source_start + 1, {word_bytes} * source_length) AS source",
    )
    schema = f"{_CHAIN_FIELDS}, length int, source binary"
    return map_chunks(
        joined,
        partial(_filter_candidate_chains, search),
        schema,
        "sketch",
        _WORD_BATCH_SIZE,
    )


def _filter_candidate_chains(search: SearchConfig, chunk: pa.RecordBatch) -> Columns:
    # An edit breaks at most two bigrams, so any passage shares at least this many with its source.
    min_shared_bigrams = int(search.min_words * (2 * search.min_similarity - 1)) - 1
    chunk = chunk.filter(_shared_pairs_upper_bound(chunk) >= min_shared_bigrams)
    lengths = np.diff(from_binary(chunk["sketch"])[1])
    return dict(zip(chunk.column_names, chunk.columns), length=lengths)


def _shared_pairs_upper_bound(chunk: pa.RecordBatch) -> np.ndarray:
    """Return an upper bound on the number of bigrams each chain shares with its source."""

    def hash_bigrams(words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        sketch = words.astype(np.uint8).astype(np.uint16)
        return (
            segment_ids(bounds) * _PAIR_SLOTS
            + (31 * sketch + np.roll(sketch, 1)) % _PAIR_SLOTS
        )

    in_source = np.zeros(len(chunk) * _PAIR_SLOTS, bool)
    in_source[hash_bigrams(*_decode_sequences(chunk["source"], _WORD_DTYPE))] = True
    sketch, bounds = from_binary(chunk["sketch"])
    return segment_sums(in_source[hash_bigrams(sketch, bounds)], bounds)


def _find_matches(
    blocks: DataFrame, candidates: DataFrame, search: SearchConfig
) -> DataFrame:
    """Align the candidates and collect the qualifying `matches` per row_key, sorted by start."""
    keyed_candidates = candidates.selectExpr(
        f"row DIV {MAX_CHUNK_ROWS} AS address", "*"
    )
    schema = f"row_key string, {_MATCH_FIELDS.replace(':', '')}"
    return (
        map_groups(
            [blocks, keyed_candidates], "address", partial(_align_block, search), schema
        )
        .selectExpr("row_key", "struct(* EXCEPT (row_key)) AS match")
        .groupBy("row_key")
        .agg(*exprs("sort_array(collect_set(match)) AS matches"))
    )


def _align_block(
    search: SearchConfig, _: int, block_table: pa.Table, chains: pa.Table
) -> Columns | None:
    if not len(chains):
        return None
    block = WordBlock.read(block_table)
    budget = _WORD_BATCH_SIZE * _WORD_DTYPE.itemsize
    results = [
        _align_chains(search, block, chunk)
        for chunk in iter_chunks(chains.to_batches(), "source", budget)
    ]
    matches = {
        name: np.concatenate([result[name] for result in results])
        for name in results[0]
    }
    return matches | {"row_key": block.row_keys.take(matches["row"])}


def _align_chains(
    search: SearchConfig, block: WordBlock, chains: pa.RecordBatch
) -> Columns:
    numeric_fields = chains.select(
        ["row", "start", "length", "source_id", "source_start"]
    )
    row, offset, length, source_id, source_offset = map(
        np.asarray, numeric_fields.columns
    )
    row = row % MAX_CHUNK_ROWS
    anchors = _decode_sequences(chains["anchors"], _POSITION_DTYPE)
    chain_idx, (start, end, source_start, source_end, edits) = chaining.align_all(
        _slice_words(block, row, offset, length),
        _decode_sequences(chains["source"], _WORD_DTYPE),
        anchors.values.reshape(-1, 3),
        anchors.bounds // 3,
        search.min_words,
        search.min_similarity,
    )
    return {
        "row": row[chain_idx],
        "start": offset[chain_idx] + start,
        "length": end - start,
        "source_id": source_id[chain_idx],
        "source_start": source_offset[chain_idx] + source_start,
        "similarity": chaining.similarities(
            end - start, source_end - source_start, edits
        ),
    }


def _remove_passages(search: SearchConfig, chunk: pa.RecordBatch) -> Columns:
    words = Words.of(chunk["text"], lower=False)
    remaining_text = chunk["text"].cast(pa.binary()).to_pylist()
    passages = [
        _merge_overlapping_matches(matches or [])
        for matches in chunk["matches"].to_pylist()
    ]
    for row in np.flatnonzero([bool(row_passages) for row_passages in passages]):
        # Remove each passage along with its trailing whitespace.
        byte_offsets = np.append(
            words.starts[words.bounds[row] : words.bounds[row + 1]]
            - words.byte_bounds[row],
            len(remaining_text[row]),
        )
        cuts = [
            0,
            *(
                byte_offsets[p["start"] + n]
                for p in passages[row]
                for n in (0, p["length"])
            ),
            None,
        ]
        remaining_text[row] = b"".join(
            remaining_text[row][start:end] for start, end in zip(cuts[::2], cuts[1::2])
        )
    return {
        "doc_id": chunk["doc_id"],
        "n_words": words.counts,
        "n_removed": [
            sum(passage["length"] for passage in row_passages)
            for row_passages in passages
        ],
        "passages": passages,
        "text": pa.array(remaining_text, pa.binary()).view(pa.string()),
    }


def _merge_overlapping_matches(matches: list[dict]) -> list[dict]:
    """Merge overlapping matches. The input must be sorted by start."""
    groups: list[list[dict]] = []
    ends: list[int] = []
    for match in matches:
        if not ends or match["start"] >= ends[-1]:
            groups.append([])
            ends.append(0)
        groups[-1].append(match)
        ends[-1] = max(ends[-1], match["start"] + match["length"])
    return [
        max(group, key=lambda match: match["length"])
        | {"start": group[0]["start"], "length": end - group[0]["start"]}
        for group, end in zip(groups, ends)
    ]
