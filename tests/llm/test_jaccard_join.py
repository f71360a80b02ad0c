"""Test the Jaccard similarity join against a brute-force pairwise comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tallybook.llm.arrays import lengths_to_bounds
from tallybook.llm.jaccard_join import drop_near_duplicates, cluster_similar_documents
from tallybook.llm.sparse_product import IncidenceMatrix, count_overlaps
from tests.llm import corpus
from tests.llm.corpus import apply_random_edits, prose


def brute_force(rows: corpus.Rows) -> list[tuple]:
    """Return (doc_id, n_shingles, component_id, n_links) for each row."""
    shingle_sets = []
    for _, text in rows:
        words = corpus.words(corpus.lower(text))
        shingle_sets.append(
            {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}
        )
    components = [{i} for i in range(len(rows))]
    link_counts = Counter()
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        if a and 100 * (overlap := len(a & b)) >= 75 * (len(a) + len(b) - overlap):
            link_counts.update((i, j))
            for member in (merged := components[i] | components[j]):
                components[member] = merged
    component_ids = [
        min({rows[j][0] for j in component} - {None}, default=None)
        for component in components
    ]
    return [
        (row[0], len(shingle_sets[i]), component_ids[i], link_counts[i])
        for i, row in enumerate(rows)
    ]


@pytest.fixture(scope="module")
def rows() -> corpus.Rows:
    unique_words = [f"w{n}" for n in range(400)]
    prefix = prose(5, 80)
    return corpus.edge_case_rows() + [
        # Sharing 3 of 4 shingles meets the threshold exactly; 74 of 100 falls just below it.
        (1, "a b c d e f g h"),
        (2, "A B\tC\nD E F G"),
        (3, " ".join(f"v{n}" for n in range(104))),
        (4, " ".join(f"v{n}" for n in range(78))),
        (5, "few words"),
        (6, "Few  Words"),
        (None, "few words"),
        (7, "few words more"),
        (8, apply_random_edits(prose(9008, 40_000), 100, 8)),
        # Transitively connected documents: the first and last share no shingles.
        *((60 - n, " ".join(unique_words[n * 10 : n * 10 + 100])) for n in range(30)),
        *(
            (100 + n, apply_random_edits(prose(1 + n % 2, 120), 45, n))
            for n in range(120)
        ),
        *((300 + n, prose(3, 90)) for n in range(80)),
        *((400 + n, f"{prefix} {prose(400 + n, 4 + n)}") for n in range(25)),
    ]


def test_components_are_exact_when_groups_span_many_blocks(spark, like_a_cluster, rows):
    clusters_df = cluster_similar_documents(
        corpus.make_documents(spark, rows), block_entries=2000
    )
    expected = Counter(result[:3] for result in brute_force(rows))
    assert (
        corpus.row_counts(clusters_df, "doc_id", "n_shingles", "component_id")
        == expected
    )


def test_link_counts_match_brute_force(spark, rows):
    clusters_df = cluster_similar_documents(
        corpus.make_documents(spark, rows), count_links=True, block_entries=2000
    )
    columns = ("doc_id", "n_shingles", "component_id", "n_links")
    assert corpus.row_counts(clusters_df, *columns) == Counter(brute_force(rows))


def test_drop_near_duplicates_keeps_one_row_per_component(spark):
    text, other_text = prose(1, 200), prose(2, 200)
    expected = [(1, text), (1, other_text), (5, None), (6, ""), (None, prose(3, 50))]
    duplicates = [
        (1, text),
        (2, apply_random_edits(text, 90, 1)),
        (None, other_text),
        (5, None),
    ]
    docs = corpus.make_documents(spark, expected + duplicates)
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert corpus.row_counts(deduped_df, "doc_id", "text") == Counter(expected)


def test_count_overlaps_sums_sparse_and_dense_columns():
    rng = random.Random(0)
    left, right = (
        [
            {*rng.sample(range(20), 12), *rng.sample(range(9000), 60)}
            for _ in range(n_rows)
        ]
        for n_rows in (70, 50)
    )

    def build_matrix(sets: list[set]) -> IncidenceMatrix:
        keys = np.array([key for row in sets for key in row])
        return IncidenceMatrix(keys, lengths_to_bounds([len(row) for row in sets]))

    expected = [[len(a & b) for b in right] for a in left]
    assert count_overlaps(build_matrix(left), build_matrix(right)).tolist() == expected
