"""Shuffle per-word entries in a compact binary encoding instead of one Spark row per entry.

Each Spark row costs tens of bytes and about a microsecond at every step. To avoid that overhead,
all entries from one document block to one key bucket are packed into a single row, a message,
with varint-encoded columns. Each block pre-aggregates its entries by key, so even a key that
occurs in every document is sent to its bucket only once per block.
"""

from collections.abc import Callable, Generator, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from tallybook.llm.arrays import (
    lengths_to_bounds,
    from_binary,
    run_bounds,
    to_binary,
    to_lists,
)
from tallybook.llm.documents import ROW_KEY, texts
from tallybook.llm.tasks import (
    MAX_CHUNK_ROWS,
    Columns,
    iter_chunks,
    map_groups,
    map_partitions,
)
from tallybook.llm.words import Words
from tallybook.llm.workspace import save, get_shuffle_partitions

ENTRIES_PER_BUCKET = 1 << 20

# Equal-length 64-bit arrays by column name. A `key` column must be ascending and non-negative.
Entries = dict[str, np.ndarray]

_MAX_BLOCKS_PER_TASK = 1 << 20
_SIZE_LIMITS = [1 << bits for bits in range(0, 64, 7)]
_BLOCK_SCHEMA = (
    "address bigint, n_entries bigint, doc_ids array<bigint>, row_keys array<string>,"
    " counts array<bigint>, vocabulary binary, words binary"
)


@dataclass(frozen=True)
class WordBlock:
    """A few megabytes of documents, dictionary-encoded against a `vocabulary` of word hashes.

    Text is tokenized on ASCII whitespace, with A-Z lowercased. Each block has its own vocabulary.
    """

    doc_ids: pa.Array
    row_keys: pa.Array
    bounds: np.ndarray
    vocabulary: np.ndarray
    words: np.ndarray

    @classmethod
    def read(cls, block_table: pa.Table) -> "WordBlock":
        byte_planes = from_binary(block_table["words"])[0].reshape(4, -1)
        return cls(
            block_table["doc_ids"][0].values,
            block_table["row_keys"][0].values,
            lengths_to_bounds(block_table["counts"][0].values.to_numpy()),
            from_binary(block_table["vocabulary"])[0].view(np.uint64),
            np.ascontiguousarray(byte_planes.T).view("<i4").ravel(),
        )

    def hashes(self) -> np.ndarray:
        return self.vocabulary[self.words]


def row_numbers(address, row_indices: np.ndarray) -> np.ndarray:
    """Convert a block's row indices to row numbers that are unique across blocks."""
    return address * MAX_CHUNK_ROWS + row_indices


def write_word_blocks(docs: DataFrame, folder: str) -> tuple[DataFrame, int]:
    """Write one row per `WordBlock`. Return the blocks and the combined word and document count."""
    blocks = map_partitions(texts(docs, ROW_KEY), _build_blocks, _BLOCK_SCHEMA)
    blocks = save(blocks, "blocks", folder, bucket_by="address")
    return blocks, blocks.selectExpr("nvl(sum(n_entries), 0)").first()[0]


def bucket_count(blocks: DataFrame, n_entries: int) -> int:
    """Return a bucket count large enough to keep all tasks busy and fit each bucket in memory."""
    return max(
        get_shuffle_partitions(blocks.sparkSession), -(-n_entries // ENTRIES_PER_BUCKET)
    )


def message_schema(*names: str) -> str:
    return ", ".join(
        ["address bigint", "sender bigint", *(f"{name} binary" for name in names)]
    )


def pack(
    addresses: np.ndarray, sender: int, entries: Entries, n_buckets: int = 1
) -> Columns:
    """Encode entries as one message per address, preserving their order within each message."""
    order = _argsort_addresses(addresses)
    bounds = run_bounds(addresses[order])
    starts = bounds[:-1]
    messages = {
        "address": addresses[order[starts]],
        "sender": np.full(len(starts), sender),
    }
    for name, values in entries.items():
        values = values[order]
        if name == "key":
            quotients = values // n_buckets
            values = np.diff(quotients, prepend=0)
            values[starts] = quotients[starts]
        data, byte_bounds = _encode_leb128(values)
        messages[name] = to_binary(data, byte_bounds[bounds])
    return messages


def pack_by_key(n_buckets: int, sender: int, entries: Entries) -> Columns:
    """Encode entries as one message per key bucket. Keys are delta-encoded to save space."""
    return pack(entries["key"] % n_buckets, sender, entries, n_buckets)


def unpack(messages: pa.Table, n_buckets: int = 1) -> Entries:
    """Decode messages into signed integer entries with a `sender` column, sorted by sender."""
    messages, entries = messages.sort_by("sender"), {}
    for name in (field.name for field in messages.schema if field.type == pa.binary()):
        data, byte_bounds = from_binary(messages[name])
        entries[name], last_offsets = _decode_leb128(data)
        bounds = np.searchsorted(last_offsets, byte_bounds)
    sizes = np.diff(bounds)
    if "key" in entries:
        prefix_sums = lengths_to_bounds(entries["key"])
        quotients = prefix_sums[1:] - np.repeat(prefix_sums[bounds[:-1]], sizes)
        entries["key"] = quotients * n_buckets + np.repeat(
            messages["address"].to_numpy(), sizes
        )
    return entries | {"sender": np.repeat(messages["sender"].to_numpy(), sizes)}


@dataclass(frozen=True)
class DistributedLookup:
    """A request/response shuffle in which each block looks up corpus-wide values for its keys.

    `inquire(address, rows)` is a generator. It yields a block's requests (distinct keys plus the
    `asked` columns), receives the `answered` columns in the same order, then yields the block's
    result. It runs twice up to the first yield, so its requests must be deterministic.
    `answer(requests)` handles one bucket. It also gets that bucket's lookup table rows if a lookup
    table is provided.
    """

    inquire: Callable[[int, pa.Table], Generator]
    asked: tuple[str, ...]
    answer: Callable[..., Entries]
    answered: tuple[str, ...]
    buckets: int

    def run(
        self, blocks: DataFrame, schema: str, table: DataFrame | None = None
    ) -> DataFrame:
        """Run the lookup. `blocks` and `table` are not shuffled if they are bucketed by address."""
        requests = map_groups(
            [blocks], "address", self._ask, message_schema("key", *self.asked)
        )
        sources = [requests] if table is None else [requests, table]
        responses = map_groups(
            sources, "address", self._reply, message_schema(*self.answered)
        )
        return map_groups([blocks, responses], "address", self._conclude, schema)

    def _ask(self, address: int, rows: pa.Table) -> Columns:
        return pack_by_key(self.buckets, address, next(self.inquire(address, rows)))

    def _reply(self, bucket: int, messages: pa.Table, *tables: pa.Table) -> Columns:
        requests, *lookup_entries = (
            unpack(rows, self.buckets) for rows in (messages, *tables)
        )
        return pack(requests["sender"], bucket, self.answer(requests, *lookup_entries))

    def _conclude(self, address: int, rows: pa.Table, messages: pa.Table) -> Columns:
        generator = self.inquire(address, rows)
        order = _argsort_addresses(next(generator)["key"] % self.buckets)
        received = unpack(messages)
        responses = {name: np.empty(len(order), np.int64) for name in self.answered}
        for name, values in responses.items():
            values[order] = received.pop(name)
        return generator.send(responses)


def _build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    base_address = TaskContext.get().partitionId() * _MAX_BLOCKS_PER_TASK
    for address, chunk in enumerate(iter_chunks(batches), base_address):
        words = Words.of(chunk["text"])
        # IDs are assigned in order of first appearance, so frequent words get small IDs. These
        # compress well when split into byte planes (all lowest bytes, then all second bytes, etc.).
        word_ids, vocabulary = pd.factorize(words.hashes())
        byte_planes = word_ids.astype("<i4").view(np.uint8).reshape(-1, 4).T
        chunk_bounds = np.array([0, len(chunk)])
        yield {
            "address": [address],
            "n_entries": [len(word_ids) + len(chunk)],
            "doc_ids": to_lists(chunk["doc_id"], chunk_bounds),
            "row_keys": to_lists(chunk["row_key"], chunk_bounds),
            "counts": to_lists(words.counts, chunk_bounds),
            "vocabulary": [vocabulary.tobytes()],
            "words": [byte_planes.tobytes()],
        }


def _argsort_addresses(addresses: np.ndarray) -> np.ndarray:
    """Return a stable argsort, downcasting first since NumPy sorts narrow types in linear time."""
    return np.argsort(
        addresses.astype(np.min_scalar_type(addresses.max(initial=0))), kind="stable"
    )


def _encode_leb128(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode 64-bit values as unsigned LEB128. Return the bytes and each value's byte bounds."""
    values = values.view(np.uint64)
    pending = np.flatnonzero(values > 0x7F)
    sizes = np.ones(len(values), np.uint8)
    remaining = values[pending]
    sizes[pending] = sum((remaining >= limit).view(np.uint8) for limit in _SIZE_LIMITS)
    bounds = lengths_to_bounds(sizes)
    data = np.repeat(values.astype(np.uint8), sizes)
    offsets = bounds[pending]
    while len(offsets):
        data[offsets] |= 0x80
        offsets, remaining = offsets + 1, remaining >> 7
        data[offsets] = remaining
        pending = np.flatnonzero(remaining > 0x7F)
        offsets, remaining = offsets[pending], remaining[pending]
    return data, bounds


def _decode_leb128(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Decode `_encode_leb128` output. Return the values and the offset of each one's last byte."""
    last_offsets = np.flatnonzero(data < 0x80)
    values = data[last_offsets].astype(np.int64)
    pending = np.flatnonzero(np.roll(data, 1)[last_offsets] > 0x7F)
    offsets = last_offsets[pending] - 1
    while len(pending):
        values[pending] = values[pending] << 7 | data[offsets] & 0x7F
        offsets -= 1
        continuing = np.flatnonzero(data[offsets] > 0x7F)
        pending = pending[continuing]
        offsets = offsets[continuing]
    return values, last_offsets
