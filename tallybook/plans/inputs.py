"""Input readers shared by the named queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallybook.operators import identity, typed
from tallybook.operators.content import decode, filter_valid
from tallybook.sources.tables import SCHEMAS, read_items, read_table, table_path

ORDERS, CAPTURES, REFUNDS, SHIPMENTS, STOCK, PRODUCTS = typed.TABLE_TYPES


def raw_table(
    spark: SparkSession, data_dir: str, name: str = "event_feed"
) -> DataFrame:
    """Read a table of raw items with all its columns, ready for parsing."""
    return read_items(spark, table_path(data_dir, name), SCHEMAS[name])


def feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw feed as (line, raw), ready for parsing."""
    return read_items(spark, table_path(data_dir, "event_feed"))


def feed_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid deliveries from the raw feed with their landing dates."""
    return filter_valid(decode(raw_table(spark, data_dir)))


def feed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accepted events from the raw feed."""
    return identity.get_accepted_events(feed_deliveries(spark, data_dir))


def typed_tables(
    spark: SparkSession, data_dir: str, *names: str
) -> dict[str, DataFrame]:
    """Read the given tables of decoded deliveries, keyed by table name."""
    return {name: read_table(spark, data_dir, name) for name in names}


def typed_events(spark: SparkSession, data_dir: str, *names: str) -> DataFrame:
    """Return the accepted events from the given tables of decoded deliveries."""
    return typed.accepted(typed_tables(spark, data_dir, *names))


def submitted_batches(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read each submitted batch as (line, raw), keyed and sorted by batch name."""
    names = (
        read_table(spark, data_dir, "submitted_batches")
        .select("batch")
        .distinct()
        .collect()
    )
    return {name: submitted_batch(spark, data_dir, name) for (name,) in sorted(names)}


def submitted_batch(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one submitted batch as (line, raw). The result is empty if the batch does not exist."""
    table = read_table(spark, data_dir, "submitted_batches")
    return table.filter(col("batch") == name).drop("batch")
