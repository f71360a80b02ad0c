"""Filter low-quality text using two heuristic rules and a calibrated classifier.

The classifier is a logistic regression on hashed word and character n-grams (preserving case and
punctuation) and the fraction of words in repeated n-grams. It is trained on a bounded sample of
labelled documents, then scores each full document in Arrow batches without a shuffle.
"""

from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallybook.llm import features
from tallybook.llm.arrays import distinct, segment_ids, concat_ranges, segment_sums
from tallybook.llm.documents import texts
from tallybook.llm.linear import Logistic, SparseRows, calibrate, fit_logistic
from tallybook.llm.tasks import Columns, filter_chunks, map_chunks
from tallybook.llm.words import NON_SPACE, Words, hash_ngrams

MAX_TRAINING_ROWS = 4000
WORD_ORDERS = (1, 2)
CHARACTER_ORDERS = (3,)
FEATURE_BITS = 18

_PENALTY = 0.02
# One in this many labelled rows is held out from training for calibration.
_CALIBRATION_FOLDS = 4
_REPEAT_WORDS = 3
_SYMBOL = bytes(byte in b"#*$%&|<>" for byte in range(256))
_WORD_CHAR_MASK = bytes(NON_SPACE[byte] and byte & 0xC0 != 0x80 for byte in range(256))
_SCHEMA = (
    "doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint,"
    " n_repeat_words bigint, base_failed boolean, kept boolean, probability double"
)


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds a document must meet to pass the quality filter."""

    min_words: int = 50
    max_repeat_percent: int = 50
    min_probability: float = 0.5


def train_quality_model(
    docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS
) -> Logistic:
    """Train on at most `max_rows` documents labelled 1 or 0 in `labels` (doc_id, quality).

    See `features.labelled_sample` for how irregular labels are handled. With no labels, the model
    always predicts 0.5.
    """
    sample = features.labelled_sample(docs, labels, ["quality"], max_rows)
    return features.fit_to_sample(sample, _extract_text_features, ["quality"], _fit)


def score_quality(
    docs: DataFrame,
    model: Logistic,
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return each row's doc_id, five text statistics, filter flags and quality probability.

    Words are split on ASCII whitespace; null text has no words. The statistics are n_words,
    word_chars (code points in words), n_symbols (characters in `#*$%&|<>`), n_dup_lines (non-blank
    lines that duplicate an earlier line) and n_repeat_words (words in any trigram that occurs more
    than once in the text). `base_failed` is true if there are too few words or too many repeated
    words. `kept` is true if both rules pass and the probability meets the threshold.
    """
    score_fn = partial(_score_chunk, model, thresholds)
    return map_chunks(
        texts(docs), score_fn, _SCHEMA, budget=features.FEATURE_CHUNK_BYTES
    )


def filter_by_quality(
    docs: DataFrame,
    model: Logistic,
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return the rows of `docs` that `score_quality` would keep, preserving all columns."""
    return filter_chunks(
        docs,
        partial(_passes_quality_filter, model, thresholds),
        features.FEATURE_CHUNK_BYTES,
    )


def _fit(rows: SparseRows, targets: np.ndarray, split_keys: np.ndarray) -> Logistic:
    labels = targets[:, 0]
    is_holdout = split_keys % _CALIBRATION_FOLDS == 0
    train_rows = rows.take(~is_holdout)
    feature_mask = np.bincount(train_rows.columns, minlength=rows.width) > 1
    model = fit_logistic(train_rows, labels[~is_holdout], _PENALTY, feature_mask)
    return calibrate(model, rows.take(is_holdout), labels[is_holdout])


def _score_chunk(
    model: Logistic, thresholds: QualityThresholds, chunk: pa.RecordBatch
) -> Columns:
    words = Words.of(chunk["text"], lower=False)
    return {
        "doc_id": chunk["doc_id"],
        "word_chars": features.count_bytes(words, _WORD_CHAR_MASK),
        "n_symbols": features.count_bytes(words, _SYMBOL),
        "n_dup_lines": _count_duplicate_lines(words),
        **_evaluate_quality(model, thresholds, words),
    }


def _passes_quality_filter(
    model: Logistic, thresholds: QualityThresholds, chunk: pa.RecordBatch
) -> np.ndarray:
    return _evaluate_quality(model, thresholds, Words.of(chunk["text"], lower=False))[
        "kept"
    ]


def _evaluate_quality(
    model: Logistic, thresholds: QualityThresholds, words: Words
) -> Columns:
    hashes, n_words = words.hashes(), words.counts
    n_repeated = _count_repeated_words(hashes, words.bounds)
    probability = model.probabilities(_build_features(words, hashes, n_repeated))
    too_repetitive = 100 * n_repeated > thresholds.max_repeat_percent * n_words
    failed = (n_words < thresholds.min_words) | too_repetitive
    return {
        "n_words": n_words,
        "n_repeat_words": n_repeated,
        "base_failed": failed,
        "kept": ~failed & (probability >= thresholds.min_probability),
        "probability": probability,
    }


def _extract_text_features(column: pa.Array) -> SparseRows:
    words = Words.of(column, lower=False)
    hashes = words.hashes()
    return _build_features(words, hashes, _count_repeated_words(hashes, words.bounds))


def _build_features(
    words: Words, hashes: np.ndarray, n_repeated: np.ndarray
) -> SparseRows:
    """Return square roots of relative n-gram frequencies (unit norm) and the repeated-word ratio."""
    characters = features.code_points(words)
    ngram_groups = [
        *(hash_ngrams(hashes, words.bounds, order) for order in WORD_ORDERS),
        *(hash_ngrams(*characters, order) for order in CHARACTER_ORDERS),
    ]
    counts = features.hashed_counts(ngram_groups, FEATURE_BITS)
    totals = (
        segment_sums(counts.values, counts.bounds)
        .astype(np.float32)
        .repeat(np.diff(counts.bounds))
    )
    normalized = replace(counts, values=np.sqrt(counts.values / totals))
    return normalized.widened(n_repeated / words.counts.clip(1))


def _count_repeated_words(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    ngrams, ngram_bounds = hash_ngrams(hashes, bounds, _REPEAT_WORDS)
    _, ngram_ids = distinct(ngrams + segment_ids(ngram_bounds).view(np.uint64))
    starts = concat_ranges(bounds[:-1], np.diff(ngram_bounds))[
        np.bincount(ngram_ids)[ngram_ids] > 1
    ]
    covered = np.zeros(len(hashes), bool)
    for offset in range(_REPEAT_WORDS):
        covered[starts + offset] = True
    return segment_sums(covered, bounds)


def _count_duplicate_lines(words: Words) -> list[int]:
    counts = []
    for start, end in pairwise(words.byte_bounds.tolist()):
        lines = [line for line in words.data[start:end].split(b"\n") if line.strip()]
        counts.append(len(lines) - len(set(lines)))
    return counts
