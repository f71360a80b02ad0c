"""Score documents by toxicity category with a chain of linear classifiers.

Categories are predicted sequentially. Each model uses the text features and the probabilities of
all preceding categories. Training uses out-of-fold probabilities to avoid leakage, so later models
weight them according to how well they generalize to unseen text.
"""

import re
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, nvl

from tallybook.llm import features
from tallybook.llm.arrays import mix64, unique_counts
from tallybook.llm.documents import texts
from tallybook.llm.linear import Logistic, SparseRows, fit_logistic
from tallybook.llm.tasks import Columns, map_chunks
from tallybook.llm.words import ALPHANUMERIC, Words

MAX_TRAINING_ROWS = 12_000
FOLDS = 5
THRESHOLD = 0.5
FEATURE_BITS = 22

# English keywords used to assign categories to texts that are already labelled toxic.
CATEGORY_KEYWORDS = {
    "insult": ("clown", "dumb", "fool", "idiot", "imbecile", "moron", "stupid"),
    "contempt": ("failure", "loser", "pathetic", "useless", "worthless"),
    "dehumanising": ("disgusting", "filth", "garbage", "scum", "trash", "vermin"),
}

_STEM_BYTES = 6
_PENALTY = 0.03
# Minimum G-test statistic for selecting a word as a feature of a category (p is about 0.0005).
_MIN_EVIDENCE = 12.0


@dataclass(frozen=True)
class ClassifierChain:
    """One model per category, using the selected features (`telling`) and earlier predictions."""

    categories: list[str]
    telling: np.ndarray
    models: list[Logistic]

    def probabilities(self, rows: SparseRows) -> dict[str, np.ndarray]:
        feature_mask = np.zeros(rows.width, bool)
        feature_mask[self.telling] = True
        rows, scores = rows.narrowed(feature_mask), {}
        for category, model in zip(self.categories, self.models):
            scores[category] = model.probabilities(rows)
            rows = rows.widened(scores[category])
        return scores


def train_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: list[str],
    max_rows: int = MAX_TRAINING_ROWS,
) -> ClassifierChain:
    """Fit a chain in `categories` order on at most `max_rows` documents with 0/1 category labels.

    See `features.labelled_sample` for label edge cases. With no labels, every probability is 0.5.
    """
    sample_df = features.labelled_sample(docs, labels, categories, max_rows)
    return features.fit_to_sample(
        sample_df, _extract_features, categories, partial(_fit, categories)
    )


def train_chain_from_flags(
    docs: DataFrame,
    labels: DataFrame,
    category_keywords: dict[str, tuple[str, ...]] = CATEGORY_KEYWORDS,
    max_rows: int = MAX_TRAINING_ROWS,
) -> ClassifierChain:
    """Fit a chain from a single 0/1 label column, `toxic`, which becomes the final category.

    For training, a toxic document is labelled with every category whose keywords it matches.
    Scoring uses only the fitted models, so the final model also detects abuse the keywords miss.
    """
    sample_df = features.labelled_sample(docs, labels, ["toxic"], max_rows)
    for category, keywords in category_keywords.items():
        has_keyword = col("text").rlike(
            rf"(?iU)\b(?:{'|'.join(map(re.escape, keywords))})\b"
        )
        sample_df = sample_df.withColumn(
            category, col("toxic") & nvl(has_keyword, lit(False))
        )
    categories = [*category_keywords, "toxic"]
    return features.fit_to_sample(
        sample_df, _extract_features, categories, partial(_fit, categories)
    )


def score_toxicity(
    docs: DataFrame, chain: ClassifierChain, threshold: float = THRESHOLD
) -> DataFrame:
    """Return doc_id, is_toxic and one `p_<category>` probability per category for each document.

    A document is toxic if any probability exceeds `threshold`. Documents with no words, including
    null texts, score 0 in every category.
    """

    def score_batch(batch: pa.RecordBatch) -> Columns:
        rows = _extract_features(batch["text"])
        has_words = np.diff(rows.bounds) > 1
        scores = {
            f"p_{name}": p * has_words for name, p in chain.probabilities(rows).items()
        }
        is_toxic = np.max(list(scores.values()), axis=0) > threshold
        return {"doc_id": batch["doc_id"], "is_toxic": is_toxic, **scores}

    score_schema = ", ".join(f"`p_{category}` double" for category in chain.categories)
    return map_chunks(
        texts(docs), score_batch, f"doc_id bigint, is_toxic boolean, {score_schema}"
    )


def _extract_features(text_column: pa.Array) -> SparseRows:
    """Return log-scaled word and stem counts, with log-scaled text length as the last feature.

    The length feature lets a model compensate for incidental matches accumulating in long texts.
    """
    words = Words.of(text_column, ALPHANUMERIC)
    stems = replace(words, ends=np.minimum(words.ends, words.starts + _STEM_BYTES))
    feature_groups = [
        (words.hashes(), words.bounds),
        (mix64(stems.hashes()), words.bounds),
    ]
    counts = features.hashed_counts(feature_groups, FEATURE_BITS)
    return replace(counts, values=np.log2(1 + counts.values)).widened(
        np.log1p(words.counts / 100)
    )


def _fit(
    categories: list[str], rows: SparseRows, targets: np.ndarray, fold_keys: np.ndarray
) -> ClassifierChain:
    # One training mask per fold, followed by an all-rows mask for the final model.
    train_masks = [fold_keys % FOLDS != fold for fold in range(FOLDS + 1)]
    fold_features = [
        _select_features(rows.take(mask), targets[mask]) for mask in train_masks
    ]
    selected = np.zeros(rows.width, bool)
    selected[
        np.concatenate(
            [columns for per_category in fold_features for columns in per_category]
        )
    ] = True
    rows, selected, models = rows.narrowed(selected), np.flatnonzero(selected), []

    for category_idx, target in enumerate(targets.T):
        out_of_fold = np.zeros(len(rows))
        for mask, columns in zip(train_masks, fold_features):
            feature_mask = np.append(
                np.isin(selected, columns[category_idx]), np.ones(category_idx, bool)
            )
            model = fit_logistic(rows.take(mask), target[mask], _PENALTY, feature_mask)
            out_of_fold[~mask] = model.probabilities(rows.take(~mask))
        models.append(model)
        rows = rows.widened(out_of_fold)
    return ClassifierChain(categories, selected, models)


def _select_features(rows: SparseRows, targets: np.ndarray) -> list[np.ndarray]:
    """Select each category's overrepresented features by G-test, plus the length feature."""
    doc_freq = np.bincount(rows.columns, minlength=rows.width)
    selected = []
    for target in targets.T:
        columns, pos_counts = unique_counts(rows.take(target).columns)
        expected = doc_freq[columns] * pos_counts.sum() / max(1, len(rows.columns))
        columns, pos_counts, expected = [
            x[pos_counts > expected] for x in (columns, pos_counts, expected)
        ]
        neg_counts = doc_freq[columns] - pos_counts
        g_stat = 2 * pos_counts * np.log(pos_counts / expected)
        g_stat += (
            2 * neg_counts * np.log(neg_counts.clip(1) / (doc_freq[columns] - expected))
        )
        selected.append(
            np.append(
                columns[(g_stat >= _MIN_EVIDENCE) & (pos_counts > 2)], rows.width - 1
            )
        )
    return selected
