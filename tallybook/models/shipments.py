"""Forecast weekly shipments per SKU and project the remaining stock.

Most SKUs ship too rarely to model individually, so the forecast is top-down. Total weekly volume
is the mean over recent weeks, and is allocated to SKUs by their exponentially weighted shares. The
decay half-life is selected by backtesting on the weeks just before the forecast origin.
"""

from datetime import date

from pyspark.sql import DataFrame

from tallybook.event_format import SHIPMENT
from tallybook.functions import exprs
from tallybook.sources.scratch import checkpoint

HALF_LIVES_IN_WEEKS = (4, 8, 16, 32)
VOLUME_WEEKS = 8


def forecast(movements: DataFrame, origin: date, weeks: int = 4) -> DataFrame:
    """Return weekly forecasts, actuals and stock from `origin` for each SKU shipped before it.

    Movements on or after `origin` only populate `actual_units` and are not used for fitting.
    """
    history_df = checkpoint(_aggregate_history(movements, origin, weeks))
    sum_cols = [
        name for name in history_df.columns if name.startswith(("weight_", "volume_"))
    ]
    totals = history_df.selectExpr(
        *(f"sum({name}) AS {name}" for name in sum_cols)
    ).first()

    def forecast_expr(split: str, half_life: int) -> str:
        weight_col = f"weight_{split}_{half_life}"
        scale = (
            totals[f"volume_{split}"] / totals[weight_col]
            if totals[weight_col]
            else 0.0
        )
        return f"{weight_col} * {scale!r}D"

    squared_errors = history_df.selectExpr(
        *(
            f"nvl(sum(pow({forecast_expr('test', h)} - held_out, 2)), 0)"
            for h in HALF_LIVES_IN_WEEKS
        )
    ).first()
    _, best_half_life = min(zip(squared_errors, HALF_LIVES_IN_WEEKS))
    return history_df.selectExpr(
        "sku",
        "opening_stock",
        f"{forecast_expr('final', best_half_life)} AS forecast_units",
        "posexplode(actual) AS (week, actual_units)",
    ).selectExpr(
        "sku",
        f"date_add('{origin}', 7 * week) AS week_start",
        "forecast_units",
        "actual_units",
        "opening_stock",
        "opening_stock - (week + 1) * forecast_units AS projected_stock",
    )


def _aggregate_history(movements: DataFrame, origin: date, weeks: int) -> DataFrame:
    """Compute all per-SKU forecast inputs in a single aggregation over stock movements.

    Week 0 starts at `origin`. The 'final' split covers all earlier weeks. The 'test' split ends
    `weeks` weeks sooner, and `held_out` is the weekly mean over the holdout period in between.
    """

    def sum_units(condition: str, weight: str = "1") -> str:
        return f"nvl(sum(units * {weight}) FILTER (WHERE {condition}), 0)"

    split_exprs = []
    for split, end_week in (("final", 0), ("test", -weeks)):
        recent_units = sum_units(
            f"week BETWEEN {end_week - VOLUME_WEEKS} AND {end_week - 1}"
        )
        split_exprs.append(f"{recent_units} / {VOLUME_WEEKS} AS volume_{split}")
        for half_life in HALF_LIVES_IN_WEEKS:
            weighted_units = sum_units(
                f"week < {end_week}", f"pow(2, week / {half_life})"
            )
            split_exprs.append(f"{weighted_units} AS weight_{split}_{half_life}")
    actual_units = ", ".join(sum_units(f"week = {week}") for week in range(weeks))
    return (
        movements.selectExpr(
            "*",
            f"floor(datediff(occurred_at, '{origin}') / 7) AS week",
            f"if(event_type = '{SHIPMENT}', -quantity, 0) AS units",
        )
        .groupBy("sku")
        .agg(
            *exprs(
                *split_exprs,
                f"{sum_units(f'week BETWEEN {-weeks} AND -1')} / {weeks} AS held_out",
                f"{sum_units('week < 0')} AS shipped_before",
                f"array({actual_units}) AS actual",
                "sum(quantity) FILTER (WHERE week < 0) AS opening_stock",
            )
        )
        .filter("shipped_before > 0")
    )
