"""Test chaining and alignment against quadratic references, and passage dedup on synthetic text."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallybook.llm import chaining, substring_dedup
from tallybook.llm.arrays import lengths_to_bounds, stable_argsort
from tallybook.llm.substring_dedup import dedup_passages
from tests.llm import corpus
from tests.llm.corpus import apply_random_edits, prose

POSITIONS = st.integers(0, 60)
ANCHORS = st.lists(
    st.tuples(POSITIONS, POSITIONS, st.integers(1, 12)), min_size=1, max_size=20
)
SEQUENCES = st.lists(st.integers(0, 3), max_size=25)

PASSAGE = prose(1, 120)
SHORT = prose(2, 45)
SPLIT = prose(3, 60).split()


def gap(before: chaining.Anchor, after: chaining.Anchor) -> float:
    gap_lengths = [after[side] - before[side] - before[2] for side in (0, 1)]
    return (
        chaining.GAP_COST * sum(gap_lengths) if min(gap_lengths) >= 0 else float("inf")
    )


def edit_distance(a: list, b: list) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (x != y)))
    return row[-1]


@settings(deadline=None)
@given(ANCHORS.map(sorted))
def test_first_chain_has_optimal_score(anchors):
    best_scores = []
    for anchor in anchors:
        gains = (
            score - gap(prev_anchor, anchor)
            for score, prev_anchor in zip(best_scores, anchors)
        )
        best_scores.append(anchor[2] + max([0, *gains]))
    first, *others = chaining.find_chains(anchors)
    assert sum(a[2] for a in first) - sum(map(gap, first, first[1:])) == max(
        best_scores
    )
    assert sorted(sum(others, first)) == anchors


@settings(deadline=None)
@given(SEQUENCES, SEQUENCES)
def test_extend_returns_valid_alignment(a, b):
    length, source_length, edits = chaining.extend(a, b)
    assert length <= len(a) and source_length <= len(b)
    assert edit_distance(a[:length], b[:source_length]) <= edits
    assert chaining.extend(a + [7], a + [8]) == (len(a), len(a), 0)


@settings(deadline=None)
@given(st.lists(st.lists(st.integers(1, 9), max_size=12)), st.integers(1, 5))
def test_minimizers_match_sliding_window_minima(sequences, window_size):
    bounds = np.cumsum([0, *map(len, sequences)])
    expected = set()
    for start, values in zip(bounds, sequences):
        for i in range(len(values) - window_size + 1):
            window = values[i : i + window_size]
            expected |= {
                start + i + k for k, value in enumerate(window) if value == min(window)
            }
    hashes = np.array(sum(sequences, []), np.uint64)
    assert set(chaining.minimizers(hashes, bounds, window_size)) == expected


@pytest.fixture(scope="module")
def rows() -> corpus.Rows:
    return corpus.edge_case_rows() + [
        (1, f"{prose(11, 80)} {PASSAGE} {prose(12, 30)} {SHORT}"),
        (2, f"Before it.\n{PASSAGE.upper().replace('É', 'é')}\n\nAfter it."),
        (3, f"{prose(13, 100)} {apply_random_edits(PASSAGE, 15, 3)} {prose(14, 100)}"),
        (4, f"{prose(15, 70)} and {SHORT} and {prose(16, 70)}"),
        (5, f"{PASSAGE} but {prose(17, 200)} again {PASSAGE}"),
        (6, " ".join(SPLIT[:40])),
        (7, " ".join(SPLIT[20:])),
        (8, f"first {' '.join(SPLIT)}"),
        (9, f"second {' '.join(SPLIT)}"),
        (10, "la " * 900),
        (11, "la " * 700),
        (None, PASSAGE),
        *((100 + n, f"copy{n} {PASSAGE}") for n in range(150)),
        *((300 + n, prose(300 + n, 150)) for n in range(50)),
    ]


@pytest.fixture(scope="module")
def found(spark, rows) -> list:
    return dedup_passages(corpus.make_documents(spark, rows)).collect()


def test_removes_exact_and_fuzzy_duplicates_after_first_occurrence(found):
    by_id = {row.doc_id: row for row in found}
    assert by_id[2].text == "Before it.\nAfter it."
    assert [tuple(passage) for passage in by_id[2].passages] == [(2, 120, 1, 80, 1.0)]
    (fuzzy,) = by_id[3].passages
    assert (
        abs(fuzzy.start - 100) <= 4
        and fuzzy.length > 105
        and 0.75 < fuzzy.similarity < 1
    )
    assert by_id[5].text == f"but {prose(17, 200)} again "
    assert by_id[9].text == "second " and by_id[11].text == ""
    assert all(by_id[100 + n].text == f"copy{n} " for n in range(150))


def test_other_rows_are_unchanged(found, rows):
    changed_ids = {2, 3, 5, 9, 11, *range(100, 250)}
    unchanged = [
        (row.doc_id, row.text) for row in found if row.doc_id not in changed_ids
    ]
    assert sorted(unchanged, key=repr) == sorted(
        (r for r in rows if r[0] not in changed_ids), key=repr
    )
    assert all(
        row.n_words - row.n_removed == len(corpus.words(row.text)) for row in found
    )


def make_near_duplicate_pairs(
    length: int, similarity: float, count: int
) -> list[tuple[str, str]]:
    """Generate text pairs sharing a passage at word 60, with as many edits as `similarity` allows."""
    rng = random.Random(f"{length} {similarity}")
    pairs = []
    while len(pairs) < count:
        passage = prose(rng.getrandbits(40), length).split()
        parts = [[word] for word in passage]
        for position in rng.sample(
            range(1, length - 1), int(round(length * (1 - similarity), 6))
        ):
            parts[position] = rng.choice([["other"], [], [passage[position], "more"]])
        source = sum(parts, [])
        assert (
            1 - edit_distance(passage, source) / max(length, len(source)) >= similarity
        )
        padding = [prose(rng.getrandbits(40), 60) for _ in range(4)]
        texts = [padding[0], *source, padding[1]], [padding[2], *passage, padding[3]]
        pairs.append(tuple(map(" ".join, texts)))
    return pairs


def test_detects_near_duplicates_down_to_min_length_and_similarity(spark):
    cases = [
        (length, similarity)
        for length in (50, 60, 100)
        for similarity in (0.75, 0.8, 0.85)
    ]
    pairs = [
        (case[0], pair)
        for case in cases
        for pair in make_near_duplicate_pairs(*case, count=40)
    ]
    rows = list(enumerate(text for _, pair in pairs for text in pair))
    results = (
        dedup_passages(corpus.make_documents(spark, rows)).orderBy("doc_id").collect()
    )
    assert not any(row.passages for row in results[::2])
    assert sum(bool(row.passages) for row in results[1::2]) >= 0.98 * len(pairs)
    n_removed = sum(
        len(range(max(60, span.start), min(60 + length, span.start + span.length)))
        for (length, _), row in zip(pairs, results[1::2])
        for span in row.passages
    )
    assert n_removed >= 0.95 * sum(length for length, _ in pairs)


def test_align_finds_passage_despite_low_similarity_suffix():
    source = list(range(600))
    words = [-1 if n >= 50 and n % 10 in (0, 3, 6) else n for n in source]
    (alignment,) = chaining.align(words, source, [(0, 0, 50)], 50, 0.75)
    assert alignment.start == 0 and alignment.end > 250 and alignment.similarity >= 0.75


def test_dedups_against_first_full_occurrence_despite_earlier_fragments(spark):
    # Synthetic passages, their fragments, and one copy with every tenth word replaced.
    words_a = [f"a{n}" for n in range(51)]
    words_b = [f"b{n}" for n in range(70)]
    edited_b = ["other" if n % 10 == 5 else word for n, word in enumerate(words_b)]
    texts = [
        words_a[:49],
        words_a[45:],
        words_a,
        words_a,
        words_b[:45],
        words_b[25:],
        words_b,
        edited_b,
    ]
    rows = list(enumerate(map(" ".join, texts)))
    results = (
        dedup_passages(corpus.make_documents(spark, rows))
        .filter("n_removed > 0")
        .collect()
    )
    assert {row.doc_id: [tuple(span) for span in row.passages] for row in results} == {
        3: [(0, 51, 2, 0, 1.0)],
        7: [(0, 70, 6, 0, 0.9)],
    }


def test_removes_every_window_seen_in_earlier_documents(spark, like_a_cluster):
    rng = random.Random(1)
    lines = [prose(700 + n, 9 + 4 * n) for n in range(6)] + ["la " * 30]
    rows = [(n, " ".join(rng.choices(lines, k=6))) for n in range(120)]
    results = (
        dedup_passages(corpus.make_documents(spark, rows)).orderBy("doc_id").collect()
    )
    seen = set()
    for (_, text), row in zip(rows, results, strict=True):
        words = text.split()
        windows = [tuple(words[n : n + 50]) for n in range(len(words) - 49)]
        duplicate_positions = {
            n + k
            for n, window in enumerate(windows)
            if window in seen
            for k in range(50)
        }
        assert duplicate_positions <= {
            span.start + k for span in row.passages for k in range(span.length)
        }
        seen.update(windows)


@settings(deadline=None)
@given(st.lists(st.integers(0, 3) | st.integers(0, 2**63 - 1)))
def test_stable_argsort_handles_int64_keys(keys):
    expected = sorted(range(len(keys)), key=keys.__getitem__)
    assert stable_argsort(np.array(keys, np.int64)).tolist() == expected


@settings(deadline=None)
@given(st.lists(ANCHORS.map(sorted), min_size=1, max_size=4))
def test_batch_chaining_matches_per_group_chaining(groups):
    anchors, bounds, group_ids = chaining.chain_all(
        np.vstack(groups), lengths_to_bounds([*map(len, groups)])
    )
    chains = [
        [*map(tuple, chain.tolist())] for chain in np.split(anchors, bounds[1:-1])
    ]
    expected = [
        (n, chain)
        for n, group in enumerate(groups)
        for chain in chaining.find_chains(group)
    ]
    assert sorted(zip(group_ids.tolist(), chains)) == sorted(expected)


@settings(deadline=None, max_examples=40)
@given(st.lists(st.tuples(*[SEQUENCES] * 4), min_size=1, max_size=5))
def test_batch_alignment_matches_per_chain_alignment(flanks):
    cases = [([*a, 7, *b], [*c, 7, *d], [(len(a), len(c), 1)]) for a, b, c, d in flanks]
    *sequences, anchors = (
        chaining.Sequences(
            np.concatenate(column), lengths_to_bounds([*map(len, column)])
        )
        for column in zip(*cases)
    )
    actual = np.vstack(chaining.align_all(*sequences, *anchors, 4, 0.6))
    expected = [
        [n, *alignment]
        for n, case in enumerate(cases)
        for alignment in chaining.align(*case, 4, 0.6)
    ]
    assert actual.T.tolist() == expected


def test_common_phrase_chains_are_small_and_pruned_before_alignment(spark, monkeypatch):
    metrics = []
    original_candidates = substring_dedup._candidates

    def spy_candidates(chains_df, *args):
        candidates_df = original_candidates(chains_df, *args)
        metrics.extend(
            [chains_df.count(), chains_df.toArrow().nbytes, candidates_df.count()]
        )
        return candidates_df

    monkeypatch.setattr(substring_dedup, "_candidates", spy_candidates)
    # Synthetic texts that share only a five-word phrase.
    halves = [" ".join(f"w{n}-{k}" for k in range(60)) for n in range(400)]
    rows = [(n, f"{halves[n]} at the end of the {halves[200 + n]}") for n in range(200)]
    assert (
        dedup_passages(corpus.make_documents(spark, rows))
        .filter("n_removed > 0")
        .isEmpty()
    )
    n_chains, n_bytes, n_candidates = metrics
    assert (n_chains, n_candidates) == (199, 0) and n_bytes < 200 * n_chains
