"""Tokenize batches of text using any tokenizer file from the `tokenizers` library."""

import json
import os
import zlib
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tallybook.llm.arrays import (
    lengths_to_bounds,
    distinct,
    find,
    batch_slices,
    concat_ranges,
)
from tallybook.llm.words import Words

# A worker clears its word cache once it holds more than this many token ids.
MAX_CACHED_IDS = 12_000_000
_BYTES_PER_CALL = 128 << 10

# Tokenizer steps that never cross whitespace boundaries. The pre-tokenizers also drop whitespace.
_WHITESPACE_DROPPING_STEPS = [
    {"type": "Whitespace"},
    {"type": "WhitespaceSplit"},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
]
_WORDWISE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]


@dataclass(frozen=True)
class Vocabulary:
    """The path of a tokenizer file readable by all executors, and the end-of-document token id.

    A relative path is resolved against the TOKENIZER_DIR environment variable.
    """

    path: str = "word_bpe_49k.json"
    end_id: int = 1

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return token ids and bounds. Appends `end_id` to each text, but no other special tokens."""
        ids, bounds = _get_encoder(self.path).encode(texts)
        return np.insert(ids, bounds[1:], self.end_id), bounds + np.arange(len(bounds))

    def largest_id(self) -> int:
        return max(self.end_id, *_get_encoder(self.path).tokenizer.get_vocab().values())


def compute_checksums(ids: np.ndarray, bounds: np.ndarray) -> list[int]:
    """Return the CRC-32 of each sequence's ids, serialized as little-endian uint32."""
    ids = ids.astype("<u4", copy=False)
    return [zlib.crc32(ids[start:end]) for start, end in pairwise(bounds.tolist())]


class _Encoder:
    """Tokenizer wrapper that caches ids per word when doing so cannot change the output."""

    def __init__(self, path: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.wordwise = _is_wordwise(json.loads(self.tokenizer.to_str()))
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if not self.wordwise:
            return self._encode_each(texts.fill_null("").cast(pa.binary()).to_pylist())
        if len(self.ids) > MAX_CACHED_IDS:
            self._forget()
        words = Words.of(texts, lower=False)
        hashes = words.hashes()
        unique_indices, inverse = distinct(hashes)
        cache_misses = unique_indices[find(self.known, hashes[unique_indices]) < 0]
        self._remember(hashes[cache_misses], words.spelled(cache_misses))
        cache_indices = find(self.known, hashes[unique_indices])
        starts = self.starts[cache_indices][inverse]
        lengths = self.lengths[cache_indices][inverse]
        return (
            self.ids[concat_ranges(starts, lengths)],
            lengths_to_bounds(lengths)[words.bounds],
        )

    def _forget(self) -> None:
        self.known, self.ids = np.zeros(0, np.uint64), np.zeros(0, np.uint32)
        self.starts = self.lengths = np.zeros(0, np.int32)

    def _remember(self, hashes: np.ndarray, words: list[bytes]) -> None:
        ids, bounds = self._encode_each(words)
        insert_positions = np.searchsorted(self.known, hashes)
        self.known, self.starts, self.lengths, self.ids = (
            np.insert(self.known, insert_positions, hashes),
            np.insert(self.starts, insert_positions, bounds[:-1] + len(self.ids)),
            np.insert(self.lengths, insert_positions, np.diff(bounds)),
            np.concatenate([self.ids, ids]),
        )

    def _encode_each(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        ids, lengths = [np.zeros(0, np.uint32)], []
        for row_slice in batch_slices(
            np.fromiter(map(len, texts), np.int64) + 16, _BYTES_PER_CALL
        ):
            decoded = [text.decode(errors="replace") for text in texts[row_slice]]
            encodings = self.tokenizer.encode_batch_fast(
                decoded, add_special_tokens=False
            )
            id_lists = [encoding.ids for encoding in encodings]
            ids.append(np.fromiter(chain.from_iterable(id_lists), np.uint32))
            lengths.extend(map(len, id_lists))
        return np.concatenate(ids), lengths_to_bounds(lengths)


@lru_cache(maxsize=1)
def _get_encoder(path: str) -> _Encoder:
    return _Encoder(os.path.join(os.environ.get("TOKENIZER_DIR", ""), path))


def _is_wordwise(config: dict) -> bool:
    """Return whether whitespace-delimited words can be encoded separately with identical ids."""

    def get_steps(stage: dict | None, key: str) -> list[dict]:
        return stage.get(key, [stage]) if stage else []

    first_step, *remaining_steps = get_steps(
        config["pre_tokenizer"], "pretokenizers"
    ) or [None]
    return (
        all(
            step in _WORDWISE_NORMALIZERS
            for step in get_steps(config["normalizer"], "normalizers")
        )
        and first_step in _WHITESPACE_DROPPING_STEPS
        and all(step["type"] == "ByteLevel" for step in remaining_steps)
        and all(
            token["content"].split() == [token["content"]]
            for token in config["added_tokens"]
        )
        and not config["model"].get("dropout")
    )
