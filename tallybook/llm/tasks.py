"""Run NumPy code in Spark tasks, on Arrow batches of bounded size."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import tallybook
from tallybook.llm.arrays import batch_slices
from tallybook.session import apply_default_settings
from tallybook.sources.files import Folder
from tallybook.sources.scratch import scratch_path

# Intermediate arrays use tens of times as much memory as the text chunk they are built from.
CHUNK_BYTES = 4 << 20
MAX_CHUNK_ROWS = 1 << 16
# Slightly under four chunks, to avoid leaving a tiny fifth chunk in each batch.
_BATCH_BYTES = 15 << 20

# Maps column names to arrays or lists of equal length.
Columns = dict[str, object]

_initialized_contexts: WeakSet = WeakSet()


def iter_chunks(
    batches: Iterable[pa.RecordBatch], column: str = "text", budget: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks with at most `budget` bytes in `column`, or one oversized value."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        for row_slice in batch_slices(sizes + 1 + budget // MAX_CHUNK_ROWS, budget):
            yield batch[row_slice]


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply `func` to the Arrow batches of each partition."""
    spark_schema, arrow_schema = _prepare_execution(df.sparkSession, schema)

    def process_partition(batches):
        for columns in func(batches):
            yield pa.RecordBatch.from_pydict(columns, arrow_schema)

    return df.mapInArrow(process_partition, spark_schema)


def map_chunks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    column: str = "text",
    budget: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply `func` to each chunk of `df`, as produced by `iter_chunks`."""
    return map_partitions(
        df, lambda batches: map(func, iter_chunks(batches, column, budget)), schema
    )


def map_groups(
    dfs: list[DataFrame], key: str, func: Callable[..., Columns | None], schema: str
) -> DataFrame:
    """Call `func` with each key and its rows from one or two DataFrames.

    Each group must fit in memory.
    """
    spark_schema, arrow_schema = _prepare_execution(dfs[0].sparkSession, schema)

    def process_group(group_key, *tables):
        columns = func(group_key[0].as_py(), *tables)
        return (
            pa.Table.from_pydict(columns, arrow_schema)
            if columns
            else arrow_schema.empty_table()
        )

    first, *rest = (df.groupBy(key) for df in dfs)
    if rest:
        return first.cogroup(*rest).applyInArrow(
            lambda group_key, left, right: process_group(group_key, left, right),
            spark_schema,
        )
    return first.applyInArrow(
        lambda group_key, table: process_group(group_key, table), spark_schema
    )


def filter_chunks(
    docs: DataFrame,
    predicate: Callable[[pa.RecordBatch], np.ndarray],
    budget: int = CHUNK_BYTES,
) -> DataFrame:
    """Filter rows by `predicate`, which receives chunks containing only the text column."""
    _ensure_package_shipped(docs.sparkSession)

    @arrow_udf("boolean")
    def passes_filter(text: pa.Array) -> pa.Array:
        masks = map(
            predicate, iter_chunks([pa.record_batch({"text": text})], budget=budget)
        )
        return pa.array(np.concatenate([np.zeros(0, bool), *masks]))

    return docs.where(passes_filter(col("text").cast("string")))


def _prepare_execution(
    spark: SparkSession, schema: str
) -> tuple[StructType, pa.Schema]:
    _ensure_package_shipped(spark)
    spark_schema = StructType.fromDDL(schema)
    return spark_schema, to_arrow_schema(spark_schema)


def _ensure_package_shipped(spark: SparkSession) -> None:
    apply_default_settings(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": str(_BATCH_BYTES)}
    )
    if spark.sparkContext not in _initialized_contexts:
        _ship_package(spark)
        _initialized_contexts.add(spark.sparkContext)


def _ship_package(spark: SparkSession) -> None:
    """Distribute this package as a zip so executors can import it without installing it."""
    package_dir = Path(tallybook.__file__).parent
    buffer = io.BytesIO()
    if not package_dir.is_dir():
        return
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    folder = Folder(spark, scratch_path(spark, "library"))
    folder.create_bytes("tallybook-modules.zip", buffer.getvalue())
    spark.sparkContext.addPyFile(folder.path("tallybook-modules.zip"))
