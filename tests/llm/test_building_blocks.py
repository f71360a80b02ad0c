"""Test tokenisation, n-gram hashing and shuffle packing against plain Python references."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tallybook.llm import exchange
from tallybook.llm.documents import bounded_sample
from tallybook.llm.tasks import iter_chunks
from tallybook.llm.words import ALPHANUMERIC, Words, hash_ngrams
from tests.llm import corpus

TEXT_FRAGMENTS = [
    "a",
    "A",
    "é",
    "É",
    "🙂",
    "\0",
    " ",
    "\n",
    "\v",
    "-",
    " ",
    "x" * 7,
    "y" * 45,
]
TEXTS = st.lists(
    st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join), min_size=1
)
VALUES_BY_KEY = st.dictionaries(
    st.integers(0, 2**63 - 1), st.integers(-(2**63), 2**63 - 1)
)


def assert_hashes_one_to_one(hashes: np.ndarray, values: list) -> None:
    pairs = set(zip(hashes.tolist(), values, strict=True))
    assert len(pairs) == len(set(values)) == len(set(hashes.tolist()))


@settings(deadline=None)
@given(TEXTS)
def test_words_are_tokenised_and_hashed_by_content(texts):
    column = pa.array([None, *texts], pa.string())[1:]
    tokens = Words.of(column)
    expected = [corpus.words(corpus.lower(text)) for text in texts]
    assert tokens.counts.tolist() == [len(words) for words in expected]
    assert_hashes_one_to_one(tokens.hashes(), sum(expected, []))

    tokens = Words.of(column, ALPHANUMERIC)
    expected_alphanumeric = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", " ".join(map(corpus.lower, texts))
    )
    assert tokens.spelled(np.arange(len(tokens.starts))) == [
        word.encode() for word in expected_alphanumeric
    ]


@settings(deadline=None)
@given(TEXTS, st.integers(1, 5))
def test_ngrams_do_not_cross_document_boundaries(texts, n):
    tokens = Words.of(pa.array(texts, pa.string()), lower=False)
    hashes, bounds = hash_ngrams(tokens.hashes(), tokens.bounds, n, whole_if_short=True)
    expected = [
        [tuple(words[i : i + n]) for i in range(max(len(words) - n + 1, bool(words)))]
        for words in map(corpus.words, texts)
    ]
    assert np.diff(bounds).tolist() == [len(ngrams) for ngrams in expected]
    assert_hashes_one_to_one(hashes, sum(expected, []))


@settings(deadline=None)
@given(VALUES_BY_KEY, st.integers(1, 9))
def test_pack_unpack_round_trip(values, num_buckets):
    entries = dict(
        zip(("key", "value"), np.array(sorted(values.items()), int).reshape(-1, 2).T)
    )
    unpacked = exchange.unpack(
        pa.table(exchange.pack_by_key(num_buckets, 7, entries)), num_buckets
    )
    assert sorted(zip(unpacked["key"].tolist(), unpacked["value"].tolist())) == sorted(
        values.items()
    )


def test_chunks_are_bounded_without_splitting_documents():
    texts = ["a" * 40, None, "b" * 40, "c" * 500, "d" * 40, "e" * 70]
    chunks = list(iter_chunks([pa.record_batch({"text": texts})], budget=100))
    assert [chunk["text"].to_pylist() for chunk in chunks] == [
        texts[:3],
        *([t] for t in texts[3:]),
    ]


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    df = spark.range(5000)
    sample = corpus.row_counts(bounded_sample(df, 100), "id")
    assert sample.total() == 100
    assert sample == corpus.row_counts(bounded_sample(df.repartition(7), 100), "id")
