"""Vectorized word splitting, word hashing and n-gram hashing for batches of text."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tallybook.llm.arrays import lengths_to_bounds, from_binary, mix64, concat_ranges

WHITE_SPACE = " \t\n\v\f\r"

# Lookup tables for two definitions of a word. An entry is 1 if that UTF-8 byte can be in a word.
NON_SPACE = bytes(chr(byte) not in WHITE_SPACE for byte in range(256))
ALPHANUMERIC = bytes(
    byte > 127 or chr(byte) in string.ascii_letters + string.digits
    for byte in range(256)
)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_ODD_MULTIPLIER = 0x9E3779B97F4A7C15
# Hashing is vectorized in 8-byte blocks up to this length. Rare longer words are hashed one by one.
_LONG_WORD_BYTES = 48


@dataclass(frozen=True)
class Words:
    """Word i is `data[starts[i]:ends[i]]`; `bounds` and `byte_bounds` hold per-text offsets."""

    data: bytes
    byte_bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, alphabet: bytes = NON_SPACE, lower: bool = True
    ) -> "Words":
        """Split texts into maximal runs of `alphabet` bytes. `lower` lowercases ASCII only."""
        terminated = pc.binary_join_element_wise(
            texts.cast(pa.string()).fill_null(""), "", "\n"
        )
        raw, byte_bounds = from_binary(terminated)
        data = raw.tobytes() + b" " * 8
        is_word_byte = np.frombuffer(b"\0" + data.translate(alphabet), bool)
        transitions = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
        starts = transitions[::2].copy()
        ends = transitions[1::2].copy()
        bounds = np.searchsorted(starts, byte_bounds)
        return cls(data.lower() if lower else data, byte_bounds, starts, ends, bounds)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def spelled(self, indices: np.ndarray) -> list[bytes]:
        spans = zip(self.starts[indices].tolist(), self.ends[indices].tolist())
        return [self.data[start:end] for start, end in spans]

    def hashes(self) -> np.ndarray:
        lengths = self.ends - self.starts
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        first_block = uint64_view[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        hashes = mix64(first_block ^ (lengths.view(np.uint64) * _ODD_MULTIPLIER))
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            remaining = lengths[pending] - offset
            block = (
                uint64_view[self.starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            )
            hashes[pending] = mix64(hashes[pending] ^ block)
            pending = pending[remaining > 8]
        hashes[pending] = np.fromiter(
            map(xxhash.xxh3_64_intdigest, self.spelled(pending)), np.uint64
        )
        return hashes


def hash_ngrams(
    hashes: np.ndarray, bounds: np.ndarray, n: int, whole_if_short: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes and bounds of each sequence's n-grams, in order.

    With `whole_if_short`, a non-empty sequence shorter than `n` is treated as a single n-gram.
    """
    lengths = np.diff(bounds)
    short_seqs = np.flatnonzero((lengths > 0) & (lengths < n) & whole_if_short)
    rolling_hashes = hashes.copy()
    short_hashes = hashes[bounds[short_seqs]]
    for offset in range(1, n):
        rolling_hashes *= _ODD_MULTIPLIER
        rolling_hashes[:-offset] += hashes[offset:]
        short_hashes = np.where(
            lengths[short_seqs] > offset,
            rolling_hashes[bounds[short_seqs]],
            short_hashes,
        )
    counts = np.maximum(lengths - n + 1, 0)
    rolling_hashes[bounds[short_seqs]], counts[short_seqs] = short_hashes, 1
    return mix64(rolling_hashes[concat_ranges(bounds[:-1], counts)]), lengths_to_bounds(
        counts
    )
