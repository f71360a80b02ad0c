"""Hashed n-gram features and size-limited labelled samples for training classifiers."""

import pickle
from collections.abc import Callable, Iterator
from functools import partial
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, when, xxhash64

from tallybook.llm.arrays import (
    from_lists,
    mix64,
    segment_ids,
    segment_sums,
    unique_counts,
    to_lists,
)
from tallybook.llm.documents import bounded_sample, texts
from tallybook.llm.linear import SparseRows
from tallybook.llm.tasks import Columns, map_chunks, map_partitions
from tallybook.llm.words import Words

# There are several features per word, so feature extraction uses smaller chunks of text.
FEATURE_CHUNK_BYTES = 1 << 20

Model = TypeVar("Model")

_SAMPLE_SCHEMA = "doc_id bigint, lot bigint, targets array<boolean>, columns array<int>, values array<float>"


def hashed_counts(
    feature_groups: list[tuple[np.ndarray, np.ndarray]], bits: int
) -> SparseRows:
    """Count each text's features in 2 ** `bits` columns. Each group is a (hashes, bounds) pair."""
    cells = [
        segment_ids(bounds) << bits | (hashes >> (64 - bits)).view(np.int64)
        for hashes, bounds in feature_groups
    ]
    nonzero_cells, counts = unique_counts(np.concatenate(cells))
    bounds = np.searchsorted(
        nonzero_cells, np.arange(len(feature_groups[0][1])) << bits
    )
    columns = (nonzero_cells & ((1 << bits) - 1)).astype(np.int32)
    return SparseRows(bounds, columns, counts.astype(np.float32), 1 << bits)


def code_points(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return character hashes, including each text's trailing newline, and per-text bounds."""
    data = np.frombuffer(words.data, np.uint8, words.byte_bounds[-1])
    starts = np.flatnonzero(data & 0xC0 != 0x80)
    widths = np.diff(starts, append=len(data))
    characters = data[starts].astype(np.uint64)
    for offset in range(1, 4):
        multibyte = np.flatnonzero(widths > offset)
        characters[multibyte] = (
            characters[multibyte] << 8 | data[starts[multibyte] + offset]
        )
    return mix64(characters + 1), np.searchsorted(starts, words.byte_bounds)


def count_bytes(words: Words, table: bytes) -> np.ndarray:
    """Count the bytes in each text that the translation table maps to 1."""
    return segment_sums(
        np.frombuffer(words.data.translate(table), np.uint8), words.byte_bounds
    )


def labelled_sample(
    docs: DataFrame, labels: DataFrame, targets: list[str], max_rows: int
) -> DataFrame:
    """Sample up to `max_rows` documents that have a 0/1 label for every column in `targets`.

    Returns (doc_id, *targets, text). Null labels, labels with no matching document and conflicting
    labels for a doc_id are ignored. If a doc_id has several texts, the minimum is used.
    """
    rows = texts(docs)
    agreed = [
        when(F.min(name) == F.max(name), F.min(name).cast("int") > 0)
        for name in targets
    ]
    valid_labels = (
        labels.groupBy("doc_id")
        .agg(*(label.alias(name) for label, name in zip(agreed, targets)))
        .dropna()
        .join(rows.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    # Safe to broadcast: at most `max_rows` IDs and their labels.
    sample = rows.join(broadcast(bounded_sample(valid_labels, max_rows)), "doc_id")
    return sample.groupBy("doc_id", *targets).agg(F.min("text").alias("text"))


def fit_to_sample(
    sample: DataFrame,
    featurise: Callable[[pa.Array], SparseRows],
    targets: list[str],
    fit: Callable[[SparseRows, np.ndarray, np.ndarray], Model],
) -> Model:
    """Featurise a bounded sample in parallel, train in a single task, and collect only the model.

    `fit` receives the feature matrix, a label matrix with one column per target, and a hash of
    each text. Assigning folds by that hash keeps duplicate texts in the same fold.
    """

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        table = pa.Table.from_batches(batches).sort_by("doc_id")[:-1]
        columns, bounds = from_lists(table["columns"].combine_chunks())
        values, _ = from_lists(table["values"].combine_chunks())
        labels = (
            table["targets"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
        )
        features = SparseRows(bounds, columns, values, featurise(pa.array([""])).width)
        model = fit(features, labels.reshape(-1, len(targets)), table["lot"].to_numpy())
        yield {"model": [pickle.dumps(model)]}

    projected = sample.select(
        "doc_id",
        "text",
        xxhash64("text").alias("lot"),
        array(*targets).alias("targets"),
    )
    chunk_fn = partial(_featurise_chunk, featurise)
    featurised = map_chunks(
        projected, chunk_fn, _SAMPLE_SCHEMA, budget=FEATURE_CHUNK_BYTES
    )
    # An all-null sentinel row, which sorts last, ensures the task runs even for an empty sample.
    sentinel = sample.sparkSession.range(1).select()
    train_df = (
        featurised.repartition(1)
        .unionByName(sentinel, allowMissingColumns=True)
        .coalesce(1)
    )
    ((model,),) = map_partitions(train_df, fit_partition, "model binary").collect()
    return pickle.loads(model)


def _featurise_chunk(
    featurise: Callable[[pa.Array], SparseRows], chunk: pa.RecordBatch
) -> Columns:
    features = featurise(chunk["text"])
    return {
        **{name: chunk[name] for name in ("doc_id", "lot", "targets")},
        "columns": to_lists(features.columns, features.bounds),
        "values": to_lists(features.values, features.bounds),
    }
