"""Compressed storage for token ids, with random access to individual documents.

Short documents compress poorly in isolation, so all documents share one Zstandard dictionary,
trained on serialized id arrays. A store is a directory containing:

    dictionary.zstd   the shared dictionary; empty if there was too little training data
    shards/*.bin      one Zstandard frame of little-endian ids per document, sorted by doc_id
    index/            Parquet: each document's shard, byte offset, byte size and token count
    manifest.json     the id dtype, the dictionary's SHA-256 and each shard's starting token offset

The manifest is written last and acts as the commit marker. Each task attempt writes a uniquely
named file and the index references only the successful one, so executor loss cannot corrupt data.
"""

import hashlib
import json
from collections.abc import Iterable, Iterator
from contextlib import suppress
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, groupby, pairwise
from uuid import uuid4

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, lit, nvl, octet_length

from tallybook.errors import ChecksumMismatch, NotFound, InvalidRequest
from tallybook.llm.arrays import (
    lengths_to_bounds,
    from_binary,
    batch_slices,
    run_bounds,
    to_lists,
)
from tallybook.llm.documents import bounded_sample, texts
from tallybook.llm.tasks import Columns, map_chunks, map_partitions
from tallybook.llm.tokens import Vocabulary, compute_checksums
from tallybook.llm.workspace import releasing_shuffles, get_shuffle_partitions
from tallybook.sources.files import Folder

DICTIONARY_BYTES = 110 << 10
DICTIONARY_SAMPLE_ROWS = 2000
# Lower levels miss matches as short as two ids, which provide most of the dictionary's benefit.
COMPRESSION_LEVEL = 6

# Longer documents compress well on their own, so they are excluded from dictionary training.
_SHORT_TEXT_BYTES = 16 << 10
_TOKENS_PER_READ = 1 << 20
_INDEX_SCHEMA = (
    "doc_id bigint, shard int, file string, offset bigint, size bigint,"
    " start_in_shard bigint, n_tokens bigint"
)


@dataclass(frozen=True)
class Codec:
    """Compresses and decompresses token ids, using one Zstandard frame per document."""

    id_type: str
    dictionary: bytes

    def compress(self, ids: np.ndarray, bounds: np.ndarray) -> list[bytes]:
        compressor = zstandard.ZstdCompressor(
            COMPRESSION_LEVEL, self._shared(), write_checksum=True, write_dict_id=False
        )
        return [
            compressor.compress(array)
            for array in _serialize_ids(ids, bounds, self.id_type)
        ]

    def decompress(self, frames: Iterable[bytes]) -> tuple[np.ndarray, np.ndarray]:
        arrays = list(
            map(zstandard.ZstdDecompressor(self._shared()).decompress, frames)
        )
        ids = np.frombuffer(b"".join(arrays), self.id_type)
        return ids, lengths_to_bounds([len(array) for array in arrays]) // ids.itemsize

    def _shared(self) -> zstandard.ZstdCompressionDict | None:
        return (
            zstandard.ZstdCompressionDict(self.dictionary) if self.dictionary else None
        )


class TokenStore:
    """Reader for a committed token store. Verifies the dictionary checksum on open."""

    def __init__(self, spark: SparkSession, path: str):
        self.folder = Folder(spark, path)
        if not self.folder.exists("manifest.json"):
            raise NotFound(f"{path} is no finished token store")
        self.manifest = json.loads(self.folder.read_text("manifest.json"))
        self.codec = Codec(
            self.manifest["id_type"], self.folder.read_bytes("dictionary.zstd")
        )
        if (
            hashlib.sha256(self.codec.dictionary).hexdigest()
            != self.manifest["dictionary_sha256"]
        ):
            raise ChecksumMismatch(
                f"the dictionary of {path} is not the one it was written with"
            )

    def index(self) -> DataFrame:
        return _read_index(self.folder)

    def read(
        self, doc_ids: list[int] | None = None, with_ids: bool = True
    ) -> DataFrame:
        """Decode all documents, or only `doc_ids`, to doc_id, start, n_tokens, ids_crc32 and ids.

        `start` is the document's global token offset. A corrupt frame fails the read.
        """
        index_df = self.index()
        if doc_ids is not None:
            index_df = index_df.filter(col("doc_id").isin(doc_ids))
        starts = self.manifest["shard_starts"]
        sharded_df = index_df.repartitionById(
            len(starts), "shard"
        ).sortWithinPartitions("offset")
        schema = "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"
        read_fn = partial(_read_shards, self.folder.arrow_uri(), self.codec, starts)
        return map_partitions(
            sharded_df, read_fn, f"{schema}, ids array<int>" if with_ids else schema
        )


def write_tokens(
    docs: DataFrame,
    path: str,
    vocabulary: Vocabulary = Vocabulary(),
    shards: int | None = None,
    sample_rows: int = DICTIONARY_SAMPLE_ROWS,
) -> TokenStore:
    """Tokenize all documents into a new store. `path` must be accessible to both Spark and Arrow.

    Null or empty text encodes to just the end-of-document id. Null doc_ids sort last, and duplicate
    doc_ids are ordered by the CRC-32 of their token ids. Writes at most `shards` files, by default
    one per shuffle partition. The dictionary is trained on at most `sample_rows` texts.
    """
    spark, text_df = docs.sparkSession, texts(docs)
    folder, shards = Folder(spark, path), shards or get_shuffle_partitions(spark)
    if folder.exists():
        raise InvalidRequest(f"{path} exists already")
    codec = _train_codec(text_df, vocabulary, sample_rows)
    folder.create_bytes("dictionary.zstd", codec.dictionary)

    # Shard boundaries depend only on doc_id, so each text is tokenized once, before the shuffle.
    text_df = text_df.withColumn(
        "rank", nvl(col("doc_id").cast("double"), lit(float("inf")))
    )
    cuts = text_df.approxQuantile(
        "rank", [k / shards for k in range(shards)], 0.1 / shards
    )[1:]
    frames_df = map_chunks(
        text_df,
        partial(_encode_frames, vocabulary, codec, np.array(cuts)),
        "shard int, doc_id bigint, ids_crc32 bigint, n_tokens bigint, frame binary",
    )
    sorted_df = frames_df.repartitionById(shards, "shard").sortWithinPartitions(
        asc_nulls_last("doc_id"), "ids_crc32", "frame"
    )
    with releasing_shuffles(spark):
        write_fn = partial(_write_shards, folder.arrow_uri())
        map_partitions(sorted_df, write_fn, _INDEX_SCHEMA).write.parquet(
            folder.path("index")
        )

    token_counts = dict(_read_index(folder).groupBy("shard").sum("n_tokens").collect())
    *starts, total = accumulate(
        (token_counts.get(shard, 0) for shard in range(shards)), initial=0
    )
    manifest = {
        "tokenizer": vocabulary.path,
        "end_id": vocabulary.end_id,
        "id_type": codec.id_type,
        "dictionary_sha256": hashlib.sha256(codec.dictionary).hexdigest(),
        "n_tokens": total,
        "shard_starts": starts,
    }
    folder.create_text("manifest.json", json.dumps(manifest))
    return TokenStore(spark, path)


def _train_codec(text_df: DataFrame, vocabulary: Vocabulary, sample_rows: int) -> Codec:
    id_type = "<u2" if vocabulary.largest_id() < 1 << 16 else "<u4"
    sample_df = bounded_sample(text_df.select("text"), sample_rows).filter(
        octet_length("text") <= _SHORT_TEXT_BYTES
    )
    arrays = _serialize_ids(
        *vocabulary.encode(sample_df.toArrow()["text"].combine_chunks()), id_type
    )
    with suppress(zstandard.ZstdError):
        dictionary = zstandard.train_dictionary(
            DICTIONARY_BYTES, arrays, k=256, d=6, level=COMPRESSION_LEVEL
        )
        return Codec(id_type, dictionary.as_bytes())
    return Codec(id_type, b"")


def _serialize_ids(ids: np.ndarray, bounds: np.ndarray, id_type: str) -> list[bytes]:
    ids = ids.astype(id_type)
    return [ids[start:end].tobytes() for start, end in pairwise(bounds.tolist())]


def _encode_frames(
    vocabulary: Vocabulary, codec: Codec, cuts: np.ndarray, batch: pa.RecordBatch
) -> Columns:
    ids, bounds = vocabulary.encode(batch["text"])
    crc = np.array(compute_checksums(ids, bounds))
    rank = batch["rank"].to_numpy()
    # A skewed doc_id that spans several shards is split across them by CRC, the next sort key.
    first_shard = np.searchsorted(cuts, rank, "left")
    last_shard = np.searchsorted(cuts, rank, "right")
    is_exact = np.isinf(rank) | (np.abs(rank) < 2**53)
    return {
        "shard": first_shard + ((last_shard - first_shard + 1) * crc >> 32) * is_exact,
        "doc_id": batch["doc_id"],
        "ids_crc32": crc,
        "n_tokens": np.diff(bounds),
        "frame": codec.compress(ids, bounds),
    }


def _write_shards(uri: str, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    fs, root = FileSystem.from_uri(f"{uri}/shards")
    for shard, shard_batches in groupby(
        batches, lambda batch: batch["shard"][0].as_py()
    ):
        filename = f"{shard:06}-{uuid4().hex}.bin"
        token_offset = 0
        fs.create_dir(root)
        with fs.open_output_stream(f"{root}/{filename}") as file:
            for batch in shard_batches:
                data, offsets = from_binary(batch["frame"])
                starts = token_offset + lengths_to_bounds(batch["n_tokens"].to_numpy())
                offsets, token_offset = offsets + file.tell(), starts[-1]
                file.write(data)
                yield {
                    "doc_id": batch["doc_id"],
                    "shard": batch["shard"],
                    "file": [filename] * len(batch),
                    "offset": offsets[:-1],
                    "size": np.diff(offsets),
                    "start_in_shard": starts[:-1],
                    "n_tokens": batch["n_tokens"],
                }


def _read_shards(
    uri: str, codec: Codec, shard_starts: list[int], batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    fs, root = FileSystem.from_uri(f"{uri}/shards")
    for batch in batches:
        with fs.open_input_file(f"{root}/{batch['file'][0]}") as file:
            for row_slice in batch_slices(
                batch["n_tokens"].to_numpy(), _TOKENS_PER_READ
            ):
                entries = batch[row_slice]
                ids, bounds = codec.decompress(_read_frames(file, entries))
                shard_start = shard_starts[entries["shard"][0].as_py()]
                yield {
                    "doc_id": entries["doc_id"],
                    "start": shard_start + entries["start_in_shard"].to_numpy(),
                    "n_tokens": np.diff(bounds),
                    "ids_crc32": compute_checksums(ids, bounds),
                    "ids": to_lists(ids.astype(np.int32), bounds),
                }


def _read_frames(file: pa.NativeFile, entries: pa.RecordBatch) -> Iterator[bytes]:
    """Yield the frame for each index entry, coalescing contiguous frames into a single read."""
    offsets = entries["offset"].to_numpy()
    bounds = lengths_to_bounds(entries["size"].to_numpy())
    for run_start, run_end in pairwise(run_bounds(offsets - bounds[:-1])):
        frame_bounds = (bounds[run_start : run_end + 1] - bounds[run_start]).tolist()
        data = file.read_at(frame_bounds[-1], offsets[run_start])
        yield from (data[start:stop] for start, stop in pairwise(frame_bounds))


def _read_index(folder: Folder) -> DataFrame:
    return folder.spark.read.schema(_INDEX_SCHEMA).parquet(folder.path("index"))
