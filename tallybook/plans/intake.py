"""Ingestion queries: read and validate deliveries, and detect duplicates and conflicts."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallybook.event_format import EVENT_TYPES
from tallybook.functions import json_text
from tallybook.functions.oversized import with_parsed
from tallybook.operators import content, identity, products, sketches, typed, validation
from tallybook.plans import inputs
from tallybook.session import run_concurrently
from tallybook.sources import text_batches
from tallybook.sources.parquet import rebalance_for_write
from tallybook.sources.scratch import checkpoint, scratch_path, stage, staged
from tallybook.sources.tables import read_table


def read_event_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the feed as date-partitioned JSON Lines, then number its items from the files only."""
    path = scratch_path(spark, "text_batch")
    text_batches.write_text_batch(read_table(spark, data_dir, "event_feed"), path)
    is_object = json_text.is_object(
        f"if(oversized, parsed, {json_text.parse_exact('raw')})"
    )
    return with_parsed(text_batches.read_text_batch(spark, path), "raw").selectExpr(
        "line AS position", "landed_on", "raw", f"{is_object} AS is_object"
    )


def quarantine_invalid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid items with their raw text and return the rejection reasons."""
    decoded = content.decode(inputs.feed(spark, data_dir))
    rejects = stage(
        rebalance_for_write(identity.get_rejected_rows(decoded)), "quarantine"
    )
    return rejects.selectExpr(
        "line", "event_id", "code", "'quarantined' AS severity", "message"
    )


def envelope_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return missing or invalid envelope fields; '$' marks an item that is not a JSON object."""
    violations = validation.violations(
        validation.validate(inputs.feed(spark, data_dir))
    )
    return violations.filter("part = 'envelope'").selectExpr(
        "line", "path AS field", "problem"
    )


def payload_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payload fields and line items that violate their event type's rules."""
    violations = validation.violations(
        validation.validate(inputs.feed(spark, data_dir))
    )
    return violations.filter("part = 'payload'").selectExpr("line", "path", "problem")


def rule_violation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations by rule and field, with the first offending line as an example."""
    return validation.count_violations_by_rule(
        validation.validate(inputs.feed(spark, data_dir))
    )


def route_typed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one table per event type plus a quarantine table, then read the typed tables back."""
    with staged(content.decode(inputs.feed(spark, data_dir)), "deliveries") as decoded:
        valid = content.filter_valid(decoded)
        _, *tables = run_concurrently(
            spark,
            partial(
                stage,
                rebalance_for_write(identity.get_rejected_rows(decoded)),
                "quarantine",
            ),
            *(
                partial(stage, typed.select_event_type(valid, kind), kind)
                for kind in EVENT_TYPES
            ),
        )
    return typed.union_typed_tables(*tables).selectExpr(
        *typed.ENVELOPE_COLUMNS,
        "customer_id",
        "order_id",
        "payment_id",
        "amount_cents",
        "currency",
        "sku",
        "quantity",
        "reason",
        "name",
        "category",
        "unit_price_cents",
        "lines",
    )


def business_hashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid delivery's content hash and the first line with the same content."""
    deliveries = inputs.feed_deliveries(spark, data_dir)
    hashes = checkpoint(
        deliveries.selectExpr("line", "source", "event_id", "business_hash")
    )
    return identity.with_first_line(hashes)


def identity_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine conflicting deliveries of the same event key and report which fields differ."""
    with staged(inputs.feed_deliveries(spark, data_dir), "deliveries") as deliveries:
        quarantine = stage(identity.conflicting(deliveries), "quarantine")
    return identity.explain_conflicts(quarantine)


def source_delivery_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid, conflicting, accepted and replayed deliveries per source."""
    return identity.summarize_delivery_quality(
        content.decode(inputs.feed(spark, data_dir))
    )


def additional_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile extra fields outside the event format. These are included in the content hash."""
    return content.profile_extra_fields(
        validation.validate(inputs.feed(spark, data_dir))
    )


def approx_feed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct event keys, customers and SKUs per landing month from stored sketches."""
    valid = validation.validate(inputs.raw_table(spark, data_dir)).filter("valid")
    return sketches.feed_profile(
        stage(sketches.monthly_sketches(valid), "monthly_sketches")
    )


def approx_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate arrival lag percentiles per source, showing how long a business date can change."""
    tables = inputs.typed_tables(spark, data_dir, *typed.TABLE_TYPES)
    return sketches.arrival_lag(typed.union_typed_tables(*tables.values()))


def approx_heavy_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter SKUs in shipment and stock deliveries using a frequent-items sketch."""
    tables = inputs.typed_tables(spark, data_dir, inputs.SHIPMENTS, inputs.STOCK)
    return sketches.heavy_hitter_skus(
        products.sku_mentions(typed.union_typed_tables(*tables.values()))
    )
