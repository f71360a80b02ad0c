"""Schemas and readers for input tables, each a `<data_dir>/<name>.parquet` file or directory."""

from pyspark.sql import DataFrame, SparkSession

from tallybook.session import configure
from tallybook.sources.files import Folder

# Below this on-disk size per core, a scan has too few splits to parse on all cores.
_REPARTITION_THRESHOLD_BYTES_PER_CORE = 32 << 20
# Below this on-disk size, task startup overhead exceeds the parsing cost.
_MIN_BYTES_PER_TASK = 96 << 10


def _decoded_event_schema(payload_ddl: str) -> str:
    return (
        "line bigint, source string, event_id string, event_type string, occurred_at timestamp,"
        f" ingested_at timestamp, entity_id string, {payload_ddl}, extra string"
    )


ITEM_SCHEMA = "line bigint, raw string"

SCHEMAS = {
    "event_feed": "line bigint, landed_on date, raw string",
    "feed_corrections": (
        "correction_id bigint, line bigint, operation string, raw string, corrected_at timestamp"
    ),
    "submitted_batches": "line bigint, batch string, raw string",
    "order_events": _decoded_event_schema(
        "customer_id string, currency string,"
        " lines array<struct<sku: string, quantity: bigint, unit_price_cents: bigint>>"
    ),
    "capture_events": _decoded_event_schema(
        "order_id string, amount_cents bigint, currency string"
    ),
    "refund_events": _decoded_event_schema(
        "payment_id string, order_id string, amount_cents bigint, currency string"
    ),
    "shipment_events": _decoded_event_schema(
        "order_id string, lines array<struct<sku: string, quantity: bigint>>"
    ),
    "stock_events": _decoded_event_schema("sku string, quantity bigint, reason string"),
    "product_events": _decoded_event_schema(
        "sku string, name string, category string, unit_price_cents bigint"
    ),
    "run_history": (
        "run_id string, request_key string, scenario string, status string, created_at timestamp,"
        " updated_at timestamp, raw_hash string, input_count bigint, fault string,"
        " parent_id string, cancel_requested boolean, elapsed_ms double, error string,"
        " steps array<struct<name: string, logged_at: timestamp>>"
    ),
    "run_requests": (
        "request_no bigint, request_key string, received_at timestamp, raw_hash string,"
        " scenario string, fault string, retry_of string"
    ),
    "stored_files": "path string, modified_at timestamp, content binary",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return (
        configure(spark).read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
    )


def read_items(spark: SparkSession, path: str, schema: str = ITEM_SCHEMA) -> DataFrame:
    """Read raw items from Parquet, partitioned for parallel parsing.

    Parsing is much more expensive than reading, so small inputs are repartitioned first. Large
    inputs already have enough splits and are not shuffled.
    """
    items_df = configure(spark).read.schema(schema).parquet(path)
    cores = spark.sparkContext.defaultParallelism
    size_bytes = Folder(spark, path).size()
    if size_bytes < cores * _REPARTITION_THRESHOLD_BYTES_PER_CORE:
        return items_df.repartition(
            min(cores, 1 + size_bytes // _MIN_BYTES_PER_TASK), "line"
        )
    return items_df
