"""Test quality metrics against a Python reference, and both classifiers on held-out data."""

from collections import Counter

import numpy as np
import pytest

from tallybook.llm import quality, toxicity
from tallybook.llm.documents import read_corpus_table
from tallybook.llm.features import labelled_sample
from tallybook.llm.linear import Logistic, SparseRows, calibrate, sigmoid
from tallybook.sources.parquet import create_local_dataframe
from tests.llm import corpus
from tests.llm.corpus import prose

LABEL_SCHEMA = "doc_id bigint, quality int, toxic int"
ROWS = corpus.edge_case_rows() + [
    (1, "a b c a b c d\n \n \n#x | <y>\na b c a b c d\nA b c"),
    (2, "same " * 60),
    (3, " ".join([f"w{n}" for n in range(30)] + ["p", "q", "r"] * 10)),
    (4, " ".join([f"w{n}" for n in range(29)] + ["p", "q", "r"] * 10)),
]


def counts(doc_id: int | None, text: str | None) -> tuple:
    words = corpus.words(text)
    lines = [line for line in (text or "").split("\n") if corpus.words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    freqs = Counter(trigrams)
    n_repeated = len(
        {
            i + k
            for i, trigram in enumerate(trigrams)
            if freqs[trigram] > 1
            for k in range(3)
        }
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    failed = len(words) < 50 or 2 * n_repeated > len(words)
    n_chars = len("".join(words))
    n_duplicate_lines = len(lines) - len(set(lines))
    return (
        doc_id,
        len(words),
        n_chars,
        n_symbols,
        n_duplicate_lines,
        n_repeated,
        failed,
        not failed,
    )


@pytest.fixture(scope="module")
def split(spark, large_tables):
    """Return documents, training labels and a labelled holdout, split by text hash to avoid leakage."""
    docs = read_corpus_table(spark, large_tables, "documents")
    labels = read_corpus_table(spark, large_tables, "labels")
    labelled_df = docs.join(labels, "doc_id").selectExpr(
        "*", "crc32(text) % 4 = 0 AS spared"
    )
    return (
        docs,
        labelled_df.where("NOT spared").select(labels.columns),
        labelled_df.where("spared"),
    )


def test_quality_falls_back_to_heuristics_without_labels(spark):
    docs = corpus.make_documents(spark, ROWS)
    model = quality.train_quality_model(
        docs, create_local_dataframe(spark, [], LABEL_SCHEMA)
    )
    scored_df = quality.score_quality(docs, model)
    assert corpus.row_counts(scored_df, *scored_df.columns[:-1]) == Counter(
        counts(*row) for row in ROWS
    )
    filtered_df = quality.filter_by_quality(docs, model)
    assert filtered_df.dtypes == docs.dtypes
    assert corpus.row_counts(filtered_df, "doc_id", "text") == Counter(
        row for row in ROWS if counts(*row)[-1]
    )


def test_quality_is_accurate_and_calibrated_on_held_out_rows(split):
    docs, labels, holdout_df = split
    scored_df = quality.score_quality(
        holdout_df, quality.train_quality_model(docs, labels)
    )
    predictions = (
        scored_df.join(holdout_df, "doc_id").select("probability", "quality").toPandas()
    )
    assert ((predictions.probability >= 0.5) == predictions.quality).mean() > 0.99
    assert abs(predictions.probability.mean() - predictions.quality.mean()) < 0.01
    assert ((predictions.probability - predictions.quality) ** 2).mean() < 0.01


def test_calibration_corrects_overconfidence():
    rng = np.random.default_rng(0)
    margins = rng.normal(0, 2, 20_000)
    features = SparseRows(np.arange(20_001), np.zeros(20_000, int), margins, 1)
    targets = rng.random(20_000) < sigmoid(margins)
    model = calibrate(Logistic(np.array([5.0]), 3.0), features, targets)
    assert (model.weights[0], model.bias) == pytest.approx((1, 0), abs=0.06)


def test_toxicity_recall_and_false_positive_rate_on_held_out_rows(split):
    docs, labels, holdout_df = split
    scored_df = toxicity.score_toxicity(
        holdout_df, toxicity.train_chain_from_flags(docs, labels)
    )
    confusion = corpus.row_counts(
        scored_df.join(holdout_df, "doc_id"), "toxic", "is_toxic"
    )
    assert confusion[1, True] > 0.93 * (confusion[1, True] + confusion[1, False])
    assert confusion[0, True] < 0.01 * confusion[0, False]


def test_classifier_chain_uses_earlier_categories_as_features(spark):
    # Synthetic insults and threats. A document is severe only if it contains both.
    flags = [(n, n % 3 == 0, n % 5 == 0) for n in range(900)]
    rows = [
        (n, f"{prose(n, 40)} {'grumble' * insult} {'menace' * threat}")
        for n, insult, threat in flags
    ]
    labels = [
        (n, int(insult), int(threat), int(insult and threat))
        for n, insult, threat in flags[:600]
    ]
    docs = corpus.make_documents(spark, rows + corpus.edge_case_rows())
    labels = create_local_dataframe(
        spark, labels, "doc_id bigint, rude int, grim int, severe int"
    )
    chain = toxicity.train_chain(docs, labels, ["rude", "grim", "severe"])
    assert (chain.models[-1].weights[-2:] > 0.5).all()

    scored_rows = toxicity.score_toxicity(docs, chain).collect()
    by_id = {row.doc_id: row for row in scored_rows}
    assert len(scored_rows) == docs.count() and by_id[9000].p_rude == 0
    assert all(
        (by_id[n].p_severe > 0.5) == (insult and threat)
        for n, insult, threat in flags[600:]
    )
    assert {row.doc_id for row in scored_rows if row.is_toxic} == {
        n for n, *values in flags if any(values)
    }


def test_labelled_sample_excludes_invalid_labels(spark):
    rows = [(n, f"text {n}") for n in range(5)] + [(4, "other"), (None, "nameless")]
    docs = corpus.make_documents(spark, rows)
    flags = [(0, 1), (0, 1), (1, 0), (1, 1), (2, None), (4, 0), (None, 1), (77, 1)]
    labels = create_local_dataframe(
        spark, [(doc_id, flag, None) for doc_id, flag in flags], LABEL_SCHEMA
    )
    sample_df = labelled_sample(docs, labels, ["quality"], 10)
    assert sorted(map(tuple, sample_df.collect())) == [
        (0, True, "text 0"),
        (4, False, "other"),
    ]
