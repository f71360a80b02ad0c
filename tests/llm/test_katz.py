"""Test the Katz backoff model against a recursive, dictionary-based reference implementation."""

from collections import Counter, defaultdict
from functools import cache
from math import log10

import pytest

from tallybook.llm import katz
from tests.llm import corpus
from tests.llm.corpus import prose

START, END = "<s> ", "</s> "
TRAINING = corpus.edge_case_rows()[:-1] + [
    (n, prose(n, 10 + n % 90, 400)) for n in range(150)
]
# "always" has a single continuation, whose count is too high to be discounted.
TRAINING += [(200 + n, "always together") for n in range(8)]
UNSEEN = [(300 + n, prose(300 + n, 50, 900)) for n in range(20)]
UNSEEN += [
    (400, "always apart"),
    (401, "Unknown words only"),
    corpus.edge_case_rows()[-1],
]


class ReferenceKatzModel:
    def __init__(self, texts: list[str | None], order: int):
        self.order = order
        self.followers = defaultdict(Counter)
        for text in texts:
            for context, word in self.events(text):
                for start in range(order):
                    self.followers[context[start:]][word] += 1
        counts_of_counts = [Counter() for _ in range(order)]
        for context, counts in self.followers.items():
            counts_of_counts[len(context)].update(counts.values())
        self.shares = [
            katz.good_turing([freqs[c] for c in range(8)]) for freqs in counts_of_counts
        ]
        self.seen_and_weight = cache(self.seen_and_weight)

    def events(self, text: str | None):
        tokens = [START] * (self.order - 1) + corpus.words(corpus.lower(text)) + [END]
        for i in range(self.order - 1, len(tokens)):
            yield tuple(tokens[i - self.order + 1 : i]), tokens[i]

    def seen_and_weight(self, context: tuple) -> tuple[dict, float]:
        counts = self.followers[context]
        discounts = self.shares[len(context)]
        discounted_counts = {
            word: count * discounts[min(count, 6)] for word, count in counts.items()
        }
        total = counts.total() + (discounted_counts == counts)
        seen_probs = {word: count / total for word, count in discounted_counts.items()}
        lower_order_mass = (
            sum(self.probability(context[1:], word) for word in seen_probs)
            if context
            else 0
        )
        return seen_probs, (1 - sum(seen_probs.values())) / (1 - lower_order_mass)

    def probability(self, context: tuple, word: str) -> float:
        seen_probs, backoff = self.seen_and_weight(context)
        return seen_probs.get(word) or backoff * (
            self.probability(context[1:], word) if context else 1
        )

    def score(self, text: str | None) -> float:
        return sum(log10(self.probability(*ngram)) for ngram in self.events(text))


def test_good_turing_discounts_reserve_singleton_mass():
    counts_of_counts = [0, 10_000, 3000, 1500, 900, 600, 400, 5000]
    discounts = katz.good_turing(counts_of_counts)
    assert (
        discounts[1] == pytest.approx((2 * 0.3 - 0.24) / (1 - 0.24))
        and discounts[6] == 1
    )
    assert sum(
        c * counts_of_counts[c] * (1 - discounts[c]) for c in range(6)
    ) == pytest.approx(counts_of_counts[1])


def test_conditional_probabilities_sum_to_one():
    model = ReferenceKatzModel([text for _, text in TRAINING], 3)
    vocabulary = [*model.followers[()], "unknown"]
    for context in [*list(model.followers)[:40], (START, "always"), ("never", "seen")]:
        assert sum(
            model.probability(context, word) for word in vocabulary
        ) == pytest.approx(1)


@pytest.mark.parametrize(("order", "short_words"), [(2, katz.MAX_SHORT_WORDS), (4, 40)])
def test_scores_match_reference_model(spark, monkeypatch, tmp_path, order, short_words):
    monkeypatch.setattr(katz, "MAX_SHORT_WORDS", short_words)
    katz.train_katz(corpus.make_documents(spark, TRAINING), order).write(
        tmp_path / "model"
    )
    model = katz.KatzModel.read(spark, tmp_path / "model")
    actual = model.score(corpus.make_documents(spark, TRAINING + UNSEEN)).collect()
    actual = sorted((repr(row.doc_id), row.score) for row in actual)
    reference = ReferenceKatzModel([text for _, text in TRAINING], order)
    expected = sorted(
        (repr(doc_id), reference.score(text)) for doc_id, text in TRAINING + UNSEEN
    )
    assert actual == [
        (doc_id, pytest.approx(score, rel=1e-9)) for doc_id, score in expected
    ]


def test_model_trained_on_empty_corpus_scores_zero(spark):
    model = katz.train_katz(corpus.make_documents(spark, []))
    scored_df = model.score(corpus.make_documents(spark, [(1, "two words"), (2, None)]))
    assert sorted(map(tuple, scored_df.collect())) == [(1, 3, 0, 0, 0), (2, 1, 0, 0, 0)]
