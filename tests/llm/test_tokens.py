"""Test that token stores and sequence packing exactly round-trip the token IDs of each full text."""

import bisect
import os
import random
import struct
import zlib
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate

import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallybook.errors import ChecksumMismatch, NotFound, InvalidRequest
from tallybook.llm import packing
from tallybook.llm.token_store import COMPRESSION_LEVEL, TokenStore, write_tokens
from tallybook.llm.tokens import Vocabulary
from tallybook.sources.parquet import create_local_dataframe
from tests.llm import corpus
from tests.llm.corpus import prose

ROWS = corpus.edge_case_rows() + [(n * 7 % 300, prose(n, n % 60)) for n in range(300)]
ROWS += [(None, f"nameless {n}") for n in range(150)]
TEXT_FRAGMENTS = [
    " ",
    "\n",
    "\v",
    "\x1c",
    "\x85",
    "'s",
    "ΟΔΟΣ",
    "́",
    "12",
    "<|endoftext|>",
    "word",
]


@cache
def tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def encode_text(text: str | None, name: str = Vocabulary.path) -> list[int]:
    return [*tokenizer(name).encode(text or "", add_special_tokens=False).ids, 1]


def crc(ids: list[int]) -> int:
    return zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))


def best_fit_decreasing(lengths: list[int], capacity: int) -> int:
    free_space: list[int] = []
    for length in sorted(lengths, reverse=True):
        index = bisect.bisect_left(free_space, length)
        bisect.insort(
            free_space,
            (free_space.pop(index) if index < len(free_space) else capacity) - length,
        )
    return len(free_space)


def count_gapless_sequences(placements: list, capacity: int) -> int:
    sequences = defaultdict(list)
    for row in placements:
        sequences[row.sequence_id].append((row.offset, row.length))
    for spans in map(sorted, sequences.values()):
        *starts, end = accumulate((length for _, length in spans), initial=0)
        assert starts == [offset for offset, _ in spans] and end <= capacity
    return len(sequences)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", Vocabulary.path])
@settings(deadline=None, max_examples=150)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=3)).map("".join),
        min_size=1,
    )
)
def test_encode_matches_full_text_tokenization(name, texts):
    ids, bounds = Vocabulary(name).encode(pa.array(texts))
    actual = [ids[start:end].tolist() for start, end in zip(bounds, bounds[1:])]
    assert actual == [encode_text(text, name) for text in texts]


def test_store_round_trips_token_ids_in_order(spark, tmp_path):
    store_dir = tmp_path / "a store"
    store = write_tokens(corpus.make_documents(spark, ROWS), str(store_dir), shards=9)
    encoded = [(doc_id, encode_text(text)) for doc_id, text in ROWS]
    encoded.sort(key=lambda row: (row[0] is None, row[0] or 0, crc(row[1])))
    starts = accumulate((len(ids) for _, ids in encoded), initial=0)
    expected = [
        (n, start, len(ids), crc(ids), ids) for (n, ids), start in zip(encoded, starts)
    ]
    assert (
        list(map(tuple, sorted(store.read().collect(), key=lambda row: row.start)))
        == expected
    )
    assert sorted(map(tuple, store.read([5, 250]).collect())) == [
        expected[6],
        expected[251],
    ]

    # A single document can be decoded directly from the shard and dictionary files.
    entry = store.index().filter("doc_id = 250").first()
    frame = (store_dir / "shards" / entry.file).read_bytes()[entry.offset :][
        : entry.size
    ]
    dictionary = zstandard.ZstdCompressionDict(
        (store_dir / "dictionary.zstd").read_bytes()
    )
    serialized = zstandard.ZstdDecompressor(dictionary).decompress(frame)
    assert list(memoryview(serialized).cast("H")) == expected[251][-1]

    compressor = zstandard.ZstdCompressor(COMPRESSION_LEVEL, write_checksum=True)
    size_without_dict = sum(
        len(compressor.compress(struct.pack(f"<{len(ids)}H", *ids)))
        for _, ids in encoded
    )
    assert (
        sum(file.stat().st_size for file in store_dir.glob("shards/*"))
        < 0.9 * size_without_dict
    )


def test_store_rejects_overwrite_and_dictionary_mismatch(spark, tmp_path):
    docs = corpus.make_documents(spark, [(1, "only one")])
    store_dir = tmp_path / "store"
    with pytest.raises(NotFound):
        TokenStore(spark, str(store_dir))
    assert write_tokens(docs, str(store_dir)).read().first().ids == encode_text(
        "only one"
    )
    with pytest.raises(InvalidRequest):
        write_tokens(docs, str(store_dir))
    (store_dir / "dictionary.zstd").write_bytes(b"another")
    with pytest.raises(ChecksumMismatch):
        TokenStore(spark, str(store_dir))


def test_packed_sequences_contain_every_token_exactly_once(spark, like_a_cluster):
    packed_df = packing.pack(
        corpus.make_documents(spark, ROWS), capacity=128, with_ids=True
    )
    placements = packed_df.collect()
    expected = Counter()
    for doc_id, ids in ((doc_id, encode_text(text)) for doc_id, text in ROWS):
        for chunk_index, start in enumerate(range(0, len(ids), 128)):
            chunk = ids[start : start + 128]
            expected[doc_id, chunk_index, start, len(chunk), crc(chunk)] += 1
    assert Counter(tuple(row)[:5] for row in placements) == expected
    baseline_count = best_fit_decreasing([row.length for row in placements], 128)
    assert count_gapless_sequences(placements, 128) <= 1.01 * baseline_count

    sequences = {
        row.sequence_id: row.ids
        for row in packing.assemble_sequences(packed_df).collect()
    }
    assert all(
        crc(sequences[r.sequence_id][r.offset :][: r.length]) == r.ids_crc32
        for r in placements
    )


@pytest.mark.parametrize("sizes", [[1500], range(1, 30), range(900, 1700)])
def test_best_fit_packs_efficiently_across_size_distributions(spark, sizes):
    lengths = random.Random(0).choices(sizes, k=3000)
    chunks_df = create_local_dataframe(
        spark, list(enumerate(lengths)), "piece_id bigint, length bigint"
    )
    placements = packing.best_fit(chunks_df, 4096).join(chunks_df, "piece_id").collect()
    assert sorted(row.piece_id for row in placements) == list(range(3000))
    assert count_gapless_sequences(placements, 4096) <= 1.02 * best_fit_decreasing(
        lengths, 4096
    )
