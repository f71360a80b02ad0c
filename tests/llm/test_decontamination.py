"""Test decontamination against a brute-force n-gram search, using synthetic benchmark items."""

import re
from collections import Counter
from itertools import takewhile

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallybook.llm.decontamination import (
    PART_BYTES,
    detect_contamination,
    drop_contaminated,
    find_longest_matches,
)
from tallybook.llm.suffix_array import GAP, STOP, SuffixArray
from tallybook.sources.parquet import create_local_dataframe
from tests.llm import corpus
from tests.llm.corpus import prose

QUESTION = [f"q{n}" for n in range(30)]
BENCHMARK_ITEMS = [
    (2, " ".join(QUESTION)),
    (2, " ".join(QUESTION)),
    (10, " ".join(QUESTION[10:]) + " and then?"),
    (3, "Short Item, this!"),
    (4, "ho " * 20),
    (5, None),
    (6, "?!"),
    (None, "nameless riddle"),
]
ROWS = corpus.edge_case_rows() + [
    (1, "-".join(QUESTION).upper()),
    (2, " ".join(QUESTION[:12])),
    (3, " ".join(QUESTION[12:17])),
    (4, f"{prose(4, 247)} {' '.join(QUESTION[:13])}"),
    (5, f"{prose(5, 248)} {' '.join(QUESTION[:13])}"),
    (6, "a short item this is; short item; SHORT ITEM THIS"),
    (7, "ho " * 500),
    (None, "a nameless riddle"),
]


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", corpus.lower(text))


def brute_force(doc_id: int | None, text: str | None) -> tuple:
    doc_words = words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_words in (
        (item_id, words(item)) for item_id, item in BENCHMARK_ITEMS if words(item)
    ):
        width = min(13, len(item_words))
        ngrams = {
            tuple(item_words[i : i + width]) for i in range(len(item_words) - width + 1)
        }
        for start in (
            i
            for i in range(len(doc_words))
            if tuple(doc_words[i : i + width]) in ngrams
        ):
            hit_positions.update(range(start, start + width))
            matched_ids.add(item_id)
    ids_csv = ",".join(sorted(map(str, matched_ids - {None})))
    return (
        doc_id,
        len(doc_words),
        len(hit_positions),
        ids_csv,
        bool(hit_positions) and 20 * len(hit_positions) >= len(doc_words),
    )


@pytest.fixture
def benchmark(spark):
    return create_local_dataframe(spark, BENCHMARK_ITEMS, "item_id bigint, text string")


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 3), max_size=60), st.lists(st.integers(1, 3), min_size=1)
)
def test_suffix_array_finds_all_occurrences_of_longest_match(text, pattern):
    index = SuffixArray(np.array([*text, GAP]))
    patterns = np.array([*pattern, STOP])
    match_lengths = [
        len(list(takewhile(lambda pair: pair[0] == pair[1], zip(text[i:], pattern))))
        for i in range(len(text))
    ]
    length, (position,) = index.longest(patterns, np.array([0]))
    assert length == max(match_lengths, default=0)
    if length:
        (first,), (count,) = index.occurrences(patterns, np.array([0]), length)
        positions = sorted(index.suffixes[first : first + count])
        assert position in positions and positions == [
            i for i, n in enumerate(match_lengths) if n == length
        ]


@pytest.mark.parametrize("part_bytes", [PART_BYTES, 150])
def test_contamination_matches_brute_force_across_partition_sizes(
    spark, benchmark, part_bytes
):
    result_df = detect_contamination(
        corpus.make_documents(spark, ROWS), benchmark, part_bytes=part_bytes
    )
    result_df = result_df.selectExpr("*", "array_join(item_ids, ',') AS names")
    columns = ("doc_id", "n_words", "n_hit", "names", "contaminated")
    assert corpus.row_counts(result_df, *columns) == Counter(
        brute_force(*row) for row in ROWS
    )
    matches = result_df.filter("doc_id = 1").first().matches
    assert [tuple(match) for match in matches] == [(0, 30, "2", 0), (10, 20, "10", 0)]


def test_only_contaminated_rows_are_dropped(spark, benchmark):
    docs = corpus.make_documents(spark, ROWS)
    clean_df = drop_contaminated(docs, benchmark)
    assert clean_df.dtypes == docs.dtypes
    assert corpus.row_counts(clean_df, "doc_id", "text") == Counter(
        r for r in ROWS if not brute_force(*r)[-1]
    )
    assert drop_contaminated(docs, benchmark.limit(0)).count() == len(ROWS)


def test_longest_match_can_be_shorter_than_ngram_size(spark, benchmark):
    rows = [(1, "so q3 q4 q5 q6"), (2, "q11 q12 x q14"), (3, None)]
    matches_df = find_longest_matches(corpus.make_documents(spark, rows), benchmark)
    assert set(map(tuple, matches_df.collect())) == {
        ("2", 4, 3, 1, 1),
        ("10", 2, 1, 2, 0),
    }
