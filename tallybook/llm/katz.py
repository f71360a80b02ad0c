"""An n-gram language model with Katz backoff, with distributed training and scoring.

    P(word | context) = discounted count(context, word) / total(context)    if that n-gram was seen
                      = weight(context) * P(word | shorter context)         otherwise

Counts use Good-Turing discounting. Each backoff weight redistributes exactly the discounted
probability mass to the words not seen in that context. The mass discounted from unigrams goes to a
single out-of-vocabulary token. A text is tokenized into its words followed by one end-of-sequence
(EOS) token. N-grams are not pruned.

The model is a table partitioned by n-gram. Counts and per-context sums are pre-aggregated before
every shuffle, so frequent n-grams and contexts do not cause skew.
"""

import json
from collections.abc import Generator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession

from tallybook.llm import exchange
from tallybook.llm.arrays import lengths_to_bounds, distinct, find, mix64, segment_sums
from tallybook.llm.exchange import Entries, DistributedLookup, WordBlock, message_schema
from tallybook.llm.tasks import Columns, map_groups
from tallybook.llm.workspace import save
from tallybook.sources.files import Folder
from tallybook.sources.parquet import create_local_dataframe
from tallybook.sources.scratch import scratch_folder

ORDER = 2
MAX_ORDER = 7
# Katz's k: higher counts are considered reliable and are not discounted.
MAX_DISCOUNTED = 5
# Maximum number of frequent words given compact IDs to reduce table size. Does not affect scores.
MAX_SHORT_WORDS = 1 << 20

_END = 1
# A key stores the n-gram ID in this many low bits and the order n in the bits above.
_NUMBER_BITS = 60
_TABLE_SCHEMA = message_schema("key", "count", "total", "weight")
_COUNTS_SCHEMA = message_schema("context", "suffix", "middle", "count")
_SUMS_SCHEMA = message_schema("key", "count", "followers", "spared", "lower")
_SCORES_SCHEMA = (
    "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double"
)


@dataclass(frozen=True)
class KatzModel:
    """A trained Katz backoff model.

    `table` holds each n-gram's count and, for contexts, the total and backoff weight.
    `discounts[n - 1][c]` is the discount ratio (the fraction retained) for an n-gram seen c times.
    The last ratio applies to all higher counts.
    """

    table: DataFrame
    short_words: np.ndarray
    buckets: int
    discounts: list[list[float]]
    n_tokens: int
    n_distinct: int

    def score(self, docs: DataFrame) -> DataFrame:
        """Score each row, returning doc_id, n_tokens, n_known, base_score and score.

        `score` is the log10 probability of the text, `n_known` counts its in-vocabulary tokens,
        and `base_score` is the log10 probability under an add-one smoothed unigram baseline. A null
        or empty text is a single EOS token. A model trained on no documents scores every row as 0.
        """
        spark = docs.sparkSession
        broadcast_vocab = spark.sparkContext.broadcast(pd.Index(self.short_words))
        query_fn = partial(
            _score, broadcast_vocab, self.discounts, self.n_tokens + self.n_distinct + 1
        )
        with scratch_folder(spark) as folder:
            blocks, _ = exchange.write_word_blocks(docs, folder)
            lookup = _lookup(query_fn, ("count", "total", "weight"), self.buckets)
            return save(lookup.run(blocks, _SCORES_SCHEMA, self.table), "scores")

    def write(self, path: str) -> None:
        """Save the model to a new directory so that it outlives the Spark application."""
        folder = Folder(self.table.sparkSession, path)
        self.table.write.parquet(folder.path("table"), compression="zstd")
        folder.create_bytes("short_words.bin", self.short_words.astype("<i8").tobytes())
        metadata_fields = ("buckets", "discounts", "n_tokens", "n_distinct")
        folder.create_text(
            "model.json",
            json.dumps({name: getattr(self, name) for name in metadata_fields}),
        )

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> "KatzModel":
        folder = Folder(spark, path)
        return cls(
            spark.read.schema(_TABLE_SCHEMA).parquet(folder.path("table")),
            np.frombuffer(folder.read_bytes("short_words.bin"), "<i8"),
            **json.loads(folder.read_text("model.json")),
        )


def train_katz(docs: DataFrame, order: int = ORDER) -> KatzModel:
    """Train a model on the n-grams up to `order` in `docs`. Duplicate rows count each time."""
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"the order must be from 1 to {MAX_ORDER}")
    spark = docs.sparkSession
    with scratch_folder(spark) as folder:
        with scratch_folder(spark) as block_folder:
            blocks, n_tokens = exchange.write_word_blocks(docs, block_folder)
            buckets = exchange.bucket_count(blocks, n_tokens * max(1, order - 1))
            frequent_words = _frequent_words(blocks, buckets)
            broadcast_vocab = spark.sparkContext.broadcast(pd.Index(frequent_words))
            counts = [
                save(
                    _count_ngrams(blocks, broadcast_vocab, n, buckets),
                    "counts",
                    folder,
                    bucket_by="address",
                )
                for n in range(1, order + 1)
            ]

        spectra = [_count_of_counts(table) for table in counts]
        discounts = [good_turing(spectrum) for spectrum in spectra]
        table = create_local_dataframe(spark, [], _TABLE_SCHEMA)
        for n, ngrams in enumerate(counts, 1):
            query_fn = partial(_context_sums, n, discounts, buckets)
            updates = _lookup(query_fn, ("count", "total"), buckets).run(
                ngrams, _SUMS_SCHEMA, table
            )
            table = map_groups(
                [updates, table],
                "address",
                partial(_extend_bucket, buckets),
                _TABLE_SCHEMA,
            )
            table = save(
                table, "model", folder if n < order else None, bucket_by="address"
            )
    return KatzModel(
        table, frequent_words, buckets, discounts, n_tokens, sum(spectra[0])
    )


def good_turing(spectrum: list[int]) -> list[float]:
    """Return the Katz discount ratio for each count, where `spectrum[c]` n-grams were seen c times.

    Sparse or duplicated text can put a ratio outside (0, 1). In that case, fall back to the plain
    Good-Turing ratio. If that is also out of range, the count is not discounted.
    """
    ratios = [1.0] * (MAX_DISCOUNTED + 2)
    correction = (
        (MAX_DISCOUNTED + 1) * spectrum[MAX_DISCOUNTED + 1] / max(1, spectrum[1])
    )
    for count in range(1, MAX_DISCOUNTED + 1):
        turing_ratio = (
            (count + 1) * spectrum[count + 1] / max(1, count * spectrum[count])
        )
        katz_ratio = (
            (turing_ratio - correction) / (1 - correction) if correction < 1 else 0
        )
        ratios[count] = next(
            (ratio for ratio in (katz_ratio, turing_ratio) if 0 < ratio < 1), 1.0
        )
    return ratios


class _Grams(NamedTuple):
    """Dictionary-encoded n-grams of one order: sorted distinct IDs and indices into them."""

    numbers: np.ndarray
    places: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray) -> "_Grams":
        unique_indices, inverse = distinct(ids)
        return cls(ids[unique_indices], inverse)

    def at(self, positions: np.ndarray | slice) -> np.ndarray:
        return self.numbers[self.places[positions]]


def _ngrams(
    block: WordBlock, frequent_words: pd.Index, order: int
) -> tuple[list[_Grams], np.ndarray]:
    """Return the n-grams ending at each token, for n = 0..order, and each previous token's index.

    An extra final entry holds the all-EOS n-gram that pads the start of every text. Frequent words
    and n-grams get compact IDs; the rest are hashed.
    """
    hashed_ids = _hashed_ids(block.vocabulary)
    ranks = frequent_words.get_indexer(hashed_ids)
    words = _Grams.of(
        np.append(np.where(ranks < 0, hashed_ids, _END + 1 + ranks), _END)
    )
    eos_positions = np.append(block.bounds[1:], len(block.words))
    tokens = words.places[np.insert(block.words, eos_positions, -1)]
    prev_indices = np.arange(-1, len(tokens) - 1)
    prev_indices[_token_bounds(block)] = -1
    ngrams = [
        _Grams(np.zeros(1, np.int64), np.zeros_like(tokens)),
        _Grams(words.numbers, tokens),
    ]
    while len(ngrams) <= order:
        lower_order_ids = ngrams[-1].at(slice(None))
        ngrams.append(
            _Grams.of(_combine_ids(lower_order_ids[prev_indices], lower_order_ids))
        )
    return ngrams, prev_indices[:-1]


def _token_bounds(block: WordBlock) -> np.ndarray:
    return block.bounds + np.arange(len(block.bounds))


def _hashed_ids(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> (65 - _NUMBER_BITS)).view(np.int64) | (1 << (_NUMBER_BITS - 1))


def _combine_ids(context: np.ndarray, suffix: np.ndarray) -> np.ndarray:
    """Compute an n-gram's ID from the IDs of its first n - 1 words and its last n - 1 words.

    Small IDs are combined with the Cantor pairing function; the rest are hashed.
    """
    diagonal = context + suffix
    ids = (diagonal * (diagonal + 1) >> 1) + suffix
    large_indices = np.flatnonzero(diagonal >= 1 << (_NUMBER_BITS // 2 - 1))
    context = context[large_indices].view(np.uint64)
    suffix = suffix[large_indices].view(np.uint64)
    ids[large_indices] = _hashed_ids(mix64(mix64(context) + suffix))
    return ids


def _apply_discounts(counts: np.ndarray, ratios: list[float]) -> np.ndarray:
    return counts * np.take(ratios, counts, mode="clip")


def _sum_counts(group_ids: np.ndarray, counts: np.ndarray) -> np.ndarray:
    return np.bincount(group_ids, counts).astype(np.int64)


def _frequent_words(blocks: DataFrame, buckets: int) -> np.ndarray:
    """Return up to MAX_SHORT_WORDS words, most frequent first, with an equal quota per bucket."""

    def count_block(address: int, rows: pa.Table) -> Columns:
        block = WordBlock.read(rows)
        order = np.argsort(block.vocabulary)
        counts = {
            "key": _hashed_ids(block.vocabulary[order]),
            "count": np.bincount(block.words)[order],
        }
        return exchange.pack_by_key(buckets, address, counts)

    def select_top_words(_: int, messages: pa.Table) -> Columns:
        entries = exchange.unpack(messages, buckets)
        unique_indices, inverse = distinct(entries["key"])
        counts = _sum_counts(inverse, entries["count"])
        top_indices = np.argsort(-counts, kind="stable")[: MAX_SHORT_WORDS // buckets]
        return {
            "word": entries["key"][unique_indices[top_indices]],
            "count": counts[top_indices],
        }

    messages = map_groups(
        [blocks], "address", count_block, message_schema("key", "count")
    )
    top_words = map_groups(
        [messages], "address", select_top_words, "word bigint, count bigint"
    ).toArrow()
    return top_words.sort_by([("count", "descending"), ("word", "ascending")])[
        "word"
    ].to_numpy()


def _count_ngrams(
    blocks: DataFrame, broadcast_vocab: Broadcast, n: int, buckets: int
) -> DataFrame:
    """Return one row per bucket, with its distinct n-grams and their count of counts (`spectrum`).

    An n-gram is identified by its context and suffix; `middle` is the context of the suffix. A
    unigram has an empty context and stores its own ID as the suffix.
    """

    def count_block(address: int, rows: pa.Table) -> Columns:
        ngrams, prev_indices = _ngrams(WordBlock.read(rows), broadcast_vocab.value, n)
        counts = np.bincount(ngrams[n].places[:-1])
        occurrence_indices = np.empty_like(counts)
        occurrence_indices[ngrams[n].places[:-1]] = np.arange(len(prev_indices))
        occurrence_indices = occurrence_indices[counts > 0]
        entries = {
            "context": ngrams[n - 1].at(prev_indices[occurrence_indices]),
            "suffix": ngrams[max(1, n - 1)].at(occurrence_indices),
            "middle": ngrams[max(0, n - 2)].at(prev_indices[occurrence_indices]),
            "count": counts[counts > 0],
        }
        return exchange.pack(
            ngrams[n].numbers[np.flatnonzero(counts)] % buckets, address, entries
        )

    def merge_counts(bucket: int, messages: pa.Table) -> Columns:
        partial_counts = exchange.unpack(messages)
        unique_indices, inverse = distinct(_ngram_ids(n, partial_counts))
        counts = _sum_counts(inverse, partial_counts["count"])
        entries = {
            name: partial_counts[name][unique_indices]
            for name in ("context", "suffix", "middle")
        }
        spectrum = np.bincount(
            counts.clip(max=MAX_DISCOUNTED + 2), minlength=MAX_DISCOUNTED + 3
        )
        row = exchange.pack(
            np.full(len(unique_indices), bucket), bucket, entries | {"count": counts}
        )
        return row | {"spectrum": [spectrum]}

    messages = map_groups([blocks], "address", count_block, _COUNTS_SCHEMA)
    return map_groups(
        [messages], "address", merge_counts, f"{_COUNTS_SCHEMA}, spectrum array<bigint>"
    )


def _ngram_ids(n: int, ngrams: Entries) -> np.ndarray:
    return (
        _combine_ids(ngrams["context"], ngrams["suffix"]) if n > 1 else ngrams["suffix"]
    )


def _count_of_counts(counts: DataFrame) -> list[int]:
    sum_exprs = (
        f"nvl(sum(spectrum[{count}]), 0)" for count in range(MAX_DISCOUNTED + 3)
    )
    return list(counts.selectExpr(*sum_exprs).first())


def _lookup(
    query_fn: partial, columns: tuple[str, ...], buckets: int
) -> DistributedLookup:
    """Build a distributed lookup against the model table that returns 0 for missing keys."""

    def lookup_keys(requests: Entries, table: Entries) -> Entries:
        indices = find(table["key"], requests["key"])
        return {name: np.append(table[name], 0)[indices] for name in columns}

    return DistributedLookup(query_fn, (), lookup_keys, columns, buckets)


def _keys(ngrams: dict[int, _Grams]) -> tuple[np.ndarray, dict[int, np.ndarray]]:
    """Return the distinct keys and each n-gram's index into them. `ngrams` must be sorted by n."""
    keys = [level.numbers | (n << _NUMBER_BITS) for n, level in ngrams.items()]
    offsets = lengths_to_bounds([len(part) for part in keys])
    key_indices = {n: ngrams[n].places + offset for n, offset in zip(ngrams, offsets)}
    return np.concatenate(keys), key_indices


def _context_sums(
    n: int, discounts: list[list[float]], buckets: int, address: int, rows: pa.Table
) -> Generator:
    """Compute the model table updates for one bucket of n-grams: counts and per-context sums."""
    ngrams = exchange.unpack(rows)
    counts = ngrams["count"]
    if n == 1:
        yield {"key": np.zeros(0, np.int64)}
        lower_order_probs = np.zeros(len(counts))
    else:
        keys, key_indices = _keys(
            {n - 2: _Grams.of(ngrams["middle"]), n - 1: _Grams.of(ngrams["suffix"])}
        )
        model_entries = yield {"key": keys}
        lower_order_probs = _apply_discounts(
            model_entries["count"][key_indices[n - 1]], discounts[n - 2]
        )
        lower_order_probs /= model_entries["total"][key_indices[n - 2]]

    keys, key_indices = _keys(
        {n - 1: _Grams.of(ngrams["context"]), n: _Grams.of(_ngram_ids(n, ngrams))}
    )
    sum_by_context = partial(np.bincount, key_indices[n - 1], minlength=len(keys))
    entries = {
        "key": keys,
        "count": _sum_counts(key_indices[n], counts),
        "followers": sum_by_context(counts).astype(np.int64),
        "spared": sum_by_context(counts - _apply_discounts(counts, discounts[n - 1])),
        "lower": sum_by_context(lower_order_probs),
    }
    yield exchange.pack_by_key(buckets, address, entries)


def _extend_bucket(
    buckets: int, bucket: int, messages: pa.Table, existing_rows: pa.Table
) -> Columns:
    """Merge the next order's counts and backoff weights into one bucket of the model table."""
    updates = exchange.unpack(messages, buckets)
    existing = exchange.unpack(existing_rows, buckets)
    keys = np.concatenate([updates["key"], existing["key"]])
    unique_indices, inverse = distinct(keys)
    update_indices, existing_indices = np.split(inverse, [len(updates["key"])])
    sum_by_key = partial(np.bincount, update_indices, minlength=len(unique_indices))
    context_counts = sum_by_key(updates["followers"]).astype(np.int64)
    reserved_counts, lower_order_mass = (
        sum_by_key(updates[name].view(np.float64)) for name in ("spared", "lower")
    )
    # A context with no discounted counts gets a pseudocount of 1 to reserve mass for unseen words.
    pseudocount = (context_counts > 0) & (reserved_counts == 0)
    total = context_counts + pseudocount
    table = {
        "count": sum_by_key(updates["count"]).astype(np.int64),
        "total": total,
        "weight": (
            (reserved_counts + pseudocount) / total.clip(1) / (1 - lower_order_mass)
        ).view(np.int64),
    }
    for name, values in table.items():
        values[existing_indices] += existing[name]
    return exchange.pack_by_key(buckets, bucket, {"key": keys[unique_indices]} | table)


@dataclass(frozen=True)
class _Tokens:
    """A block's tokens, where `known[...][places[n]]` is the model entry for each token's n-gram."""

    known: Entries
    places: dict[int, np.ndarray]
    before: np.ndarray
    discounts: list[list[float]]

    def probability(self, n: int, positions: np.ndarray) -> np.ndarray:
        if n == 0:
            return np.ones(len(positions))
        context = self.places[n - 1][self.before[positions]]
        counts = self.known["count"][self.places[n][positions]]
        totals = self.known["total"][context]
        probs = _apply_discounts(counts, self.discounts[n - 1]) / totals.clip(1)
        unseen = counts == 0
        backoff_weights = np.where(
            totals[unseen], self.known["weight"][context[unseen]].view(float), 1.0
        )
        probs[unseen] = backoff_weights * self.probability(n - 1, positions[unseen])
        return probs


def _score(
    broadcast_vocab: Broadcast,
    discounts: list[list[float]],
    add_one_total: int,
    _: int,
    rows: pa.Table,
) -> Generator:
    block = WordBlock.read(rows)
    order = len(discounts)
    ngrams, prev_indices = _ngrams(block, broadcast_vocab.value, order)
    keys, key_indices = _keys(dict(enumerate(ngrams)))
    model_entries = yield {"key": keys}
    bounds = _token_bounds(block)
    counts = model_entries["count"][key_indices[1][:-1]]
    tokens = _Tokens(model_entries, key_indices, prev_indices, discounts)
    yield {
        "doc_id": block.doc_ids,
        "n_tokens": np.diff(bounds),
        "n_known": segment_sums(counts > 0, bounds),
        "base_score": segment_sums(np.log10((counts + 1) / add_one_total), bounds),
        "score": segment_sums(
            np.log10(tokens.probability(order, np.arange(len(counts)))), bounds
        ),
    }
