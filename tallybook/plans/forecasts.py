"""Forecasting and prediction queries based on historical events."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from tallybook.models import late_cash, refund_risk, shipments
from tallybook.operators import stock, typed
from tallybook.plans import inputs
from tallybook.plans.inputs import CAPTURES, ORDERS, PRODUCTS, REFUNDS, SHIPMENTS, STOCK
from tallybook.sources.scratch import checkpoint, scratch_path


def late_cash_nowcast(
    spark: SparkSession,
    data_dir: str,
    today: date = date(2024, 12, 1),
    settled_before: date = date(2024, 10, 1),
) -> DataFrame:
    """Estimate final captures and refunds for the last 30 days from the events ingested so far."""
    tables = inputs.typed_tables(spark, data_dir, CAPTURES, REFUNDS)
    ingested = {
        name: table.filter(f"ingested_at < '{today}'") for name, table in tables.items()
    }
    return late_cash.nowcast(
        typed.accepted(ingested), settled_before, today - timedelta(30), today
    )


def refund_risk_model(
    spark: SparkSession,
    data_dir: str,
    train_before: date = date(2024, 8, 1),
    score_from: date = date(2024, 9, 1),
) -> DataFrame:
    """Train and save a refund risk model on earlier orders, then reload it to score later ones."""
    events = inputs.typed_events(spark, data_dir, ORDERS, REFUNDS, PRODUCTS)
    examples = checkpoint(refund_risk.build_examples(events))
    model_path = scratch_path(spark, "refund_risk")
    refund_risk.train(examples.filter(f"occurred_at < '{train_before}'"), model_path)
    scored = refund_risk.score(
        examples.filter(f"occurred_at >= '{score_from}'"), model_path
    )
    return scored.select("order_id", "refunded", "probability")


def shipment_forecast(
    spark: SparkSession, data_dir: str, origin: date = date(2024, 12, 2)
) -> DataFrame:
    """Forecast four weeks of shipments per SKU to give early warning of negative stock."""
    events = inputs.typed_events(spark, data_dir, SHIPMENTS, STOCK)
    return shipments.forecast(stock.movements(events), origin)
