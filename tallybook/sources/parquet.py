"""Write immutable Parquet tables and read them back."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Keep typical files small so that manifest hashing is parallelized across many tasks.
MAX_ROWS_PER_FILE = 2_000_000

# Skip dictionary encoding for these columns: Parquet would build a dictionary only to discard it.
_HIGH_CARDINALITY_COLUMNS = (
    "line",
    "input_line",
    "raw",
    "event_id",
    "input_event_id",
    "entity_id",
    "order_id",
    "payment_id",
    "occurred_at",
    "ingested_at",
    "payload",
    "business_hash",
)

_WRITE_OPTIONS = {
    "compression": "zstd",
    "maxRecordsPerFile": MAX_ROWS_PER_FILE,
    **{
        f"parquet.enable.dictionary#{name}": False for name in _HIGH_CARDINALITY_COLUMNS
    },
}


def write_table(
    df: DataFrame,
    path: str,
    lookup_by: str | None = None,
    partition_by: str | None = None,
) -> DataFrame:
    """Write ZSTD Parquet to a path that must not exist yet, and return the stored table.

    The result reads from the written files, so downstream queries avoid recomputation and survive
    executor loss. The `lookup_by` column gets Bloom filters, which let point lookups skip row
    groups that do not contain the value.
    """
    writer = df.write.options(**_WRITE_OPTIONS)
    if lookup_by in df.columns:
        writer = writer.options(**_bloom_filter_options(lookup_by))
    writer.parquet(path, partitionBy=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def rebalance_for_write(df: DataFrame) -> DataFrame:
    """Rebalance sparse partitions to avoid writing one small file per task."""
    return df.hint("rebalance")


def create_local_dataframe(
    spark: SparkSession, rows: list[tuple], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame of control data via Arrow, without starting Python workers."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def _bloom_filter_options(column: str) -> dict:
    """Return Bloom filter options that pick the smallest sufficient of 12 sizes (2 KB to 4 MB)."""
    return {
        f"parquet.bloom.filter.enabled#{column}": True,
        f"parquet.bloom.filter.candidates.number#{column}": 12,
        "parquet.bloom.filter.adaptive.enabled": True,
        "parquet.bloom.filter.max.bytes": 4 << 20,
    }
