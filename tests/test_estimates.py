"""Check sketch estimates against exact results and evaluate models on holdout data."""

import math
from datetime import date

import numpy as np
import pytest

from tallybook.models import shipments
from tallybook.operators import sketches, stock
from tallybook.plans import forecasts, inputs, intake, sql
from tests.comparison import assert_same_rows, run_sql
from tests.samples import rows

ALL_TABLES = ["large_tables", "crowded_tables", "empty_tables"]


def run_exact_query(name: str, data_dir: str):
    return run_sql(sql.load_query(f"exact/{name}"), data_dir)


@pytest.fixture(params=ALL_TABLES)
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir):
    exact = {
        row["period"]: row
        for row in run_exact_query("distinct_counts", data_dir).to_pylist()
    }
    estimated = intake.approx_feed_profile(spark, data_dir).collect()
    assert sorted(row.period for row in estimated) == sorted(exact)
    for row in estimated:
        assert row.deliveries == exact[row.period]["deliveries"]
        for column in ("identities", "customers", "skus"):
            assert row[column] == pytest.approx(exact[row.period][column], rel=0.03)


def test_duplicate_deliveries_do_not_change_estimates(spark):
    def estimate_distinct_counts(ids_df) -> list[tuple]:
        deliveries_df = ids_df.selectExpr(
            "date_add('2025-01-30', int(id % 3)) AS landed_on",
            "'shop' AS source",
            "string(id) AS event_id",
            "string(id % 5000) AS customer_id",
            "array(struct(string(id % 70) AS sku)) AS lines",
            "string(NULL) AS sku",
        )
        profile_df = sketches.feed_profile(sketches.monthly_sketches(deliveries_df))
        return rows(profile_df.drop("deliveries"))

    unique_df = spark.range(0, 12_000, numPartitions=8)
    assert estimate_distinct_counts(unique_df) == estimate_distinct_counts(
        spark.range(9_000, 11_000).union(unique_df)
    )


def test_approx_lag_percentiles_are_within_tolerance(spark, data_dir):
    groups = run_exact_query("sorted_lags", data_dir).to_pylist()
    exact = {(group["event_type"], group["source"]): group["lags"] for group in groups}
    estimated = intake.approx_arrival_lag(spark, data_dir).collect()
    assert len(estimated) == len(exact)
    for row in estimated:
        lags = exact[row.event_type, row.source]
        assert (row.deliveries, row.max_seconds) == (len(lags), lags[-1])
        for percentile in (50, 95, 99):
            min_rank = max(math.floor((percentile - 0.5) * len(lags) / 100), 1)
            max_rank = min(math.ceil((percentile + 0.5) * len(lags) / 100), len(lags))
            assert (
                lags[min_rank - 1]
                <= row[f"p{percentile}_seconds"]
                <= lags[max_rank - 1]
            )


def test_heavy_hitter_skus_are_within_tolerance(spark, data_dir):
    exact = {
        row["sku"]: row["mentions"]
        for row in run_exact_query("sku_mentions", data_dir).to_pylist()
    }
    total = sum(exact.values())
    reported = {
        row.sku: row for row in intake.approx_heavy_skus(spark, data_dir).collect()
    }
    assert {sku for sku, mentions in exact.items() if mentions >= total / 100} <= set(
        reported
    )
    for sku, row in reported.items():
        assert row.total == total and exact[sku] >= total / 200
        assert abs(row.mentions - exact[sku]) <= total / 500


def test_every_holdout_order_has_label_and_probability(spark, data_dir):
    scored_df = forecasts.refund_risk_model(spark, data_dir)
    assert_same_rows(scored_df, run_exact_query("refund_labels", data_dir))
    assert scored_df.where("(probability BETWEEN 0 AND 1) IS NOT TRUE").isEmpty()


def test_refund_risk_auc_and_calibration_on_holdout_orders(spark, large_tables):
    scored_pdf = forecasts.refund_risk_model(spark, large_tables).toArrow().to_pandas()
    positives = scored_pdf.refunded.sum()
    negatives = (~scored_pdf.refunded).sum()
    rank_sum = scored_pdf.probability.rank()[scored_pdf.refunded].sum()
    assert (rank_sum - positives * (positives + 1) / 2) / (
        positives * negatives
    ) >= 0.68
    assert scored_pdf.probability.mean() == pytest.approx(
        scored_pdf.refunded.mean(), rel=0.25
    )


def test_forecasts_include_actual_stock_and_shipments(spark, data_dir):
    forecast_df = forecasts.shipment_forecast(spark, data_dir)
    assert_same_rows(
        forecast_df,
        run_exact_query("weekly_shipments", data_dir).drop_columns("recent_mean"),
    )
    weekly_pdf = forecast_df.orderBy("sku", "week_start").toArrow().to_pandas()
    assert (weekly_pdf.forecast_units >= 0).all()
    cumulative_units = weekly_pdf.groupby("sku").forecast_units.cumsum()
    assert np.allclose(
        weekly_pdf.projected_stock, weekly_pdf.opening_stock - cumulative_units
    )


def test_holdout_forecast_error_is_comparable_to_moving_average(spark, large_tables):
    forecast_pdf = (
        forecasts.shipment_forecast(spark, large_tables).toArrow().to_pandas()
    )
    weekly_pdf = forecast_pdf.merge(
        run_exact_query("weekly_shipments", large_tables).to_pandas()
    )
    total_abs_error = (weekly_pdf.forecast_units - weekly_pdf.actual_units).abs().sum()
    assert (
        total_abs_error
        <= 1.05 * (weekly_pdf.recent_mean - weekly_pdf.actual_units).abs().sum()
    )
    assert weekly_pdf.forecast_units.sum() == pytest.approx(
        weekly_pdf.actual_units.sum(), rel=0.2
    )


def test_forecasts_do_not_leak_future_data(spark, sample_tables):
    events_df = inputs.typed_events(
        spark, sample_tables, inputs.SHIPMENTS, inputs.STOCK
    )
    movements_df = stock.movements(events_df)
    origin = date(2024, 10, 7)
    history_only_df = shipments.forecast(
        movements_df.where(f"occurred_at < '{origin}'"), origin
    )
    exprs = ("sku", "week_start", "round(forecast_units, 6) AS units", "opening_stock")
    assert_same_rows(
        shipments.forecast(movements_df, origin).selectExpr(*exprs),
        history_only_df.selectExpr(*exprs),
    )
