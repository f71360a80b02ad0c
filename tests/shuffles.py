"""Watch what jobs shuffle, by the metrics of their executed plans."""

import random
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.classic.dataframe import DataFrame

FILLER_BYTES = 2000


class Shuffle(NamedTuple):
    partitioning: str
    size: int


def make_incompressible_text(seed: int) -> str:
    """Made-up text that a shuffle cannot compress."""
    return random.Random(seed).randbytes(FILLER_BYTES // 2).hex()


def total_shuffle_size(shuffles: list[Shuffle]) -> int:
    return sum(shuffle.size for shuffle in shuffles)


@contextmanager
def watched_shuffles() -> Iterator[list[Shuffle]]:
    """The shuffles of everything that the block writes, checkpoints or collects."""
    shuffles, collect = [], DataFrame.collect

    def watched(action):
        def run(subject, *arguments, **options):
            table = (
                subject._df if isinstance(subject, DataFrameWriter) else subject
            ).select("*")
            collect(table)
            shuffles.extend(_iter_shuffles(table._jdf.queryExecution().executedPlan()))
            return action(subject, *arguments, **options)

        return run

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", watched(DataFrameWriter.parquet))
        for name in ("checkpoint", "collect"):
            patch.setattr(DataFrame, name, watched(getattr(DataFrame, name)))
        yield shuffles


def _iter_shuffles(node) -> Iterator[Shuffle]:
    kind = node.getClass().getSimpleName()
    children = node.children()
    if kind == "ShuffleExchangeExec":
        size = node.metrics().apply("shuffleBytesWritten").value()
        yield Shuffle(node.outputPartitioning().getClass().getSimpleName(), size)
    elif kind == "AdaptiveSparkPlanExec":
        yield from _iter_shuffles(node.executedPlan())
    elif kind.endswith("QueryStageExec"):
        yield from _iter_shuffles(node.plan())
    for n in range(children.size()):
        yield from _iter_shuffles(children.apply(n))
