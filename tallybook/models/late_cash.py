"""Estimate final cash totals for recent days from historical ingestion delays."""

from datetime import date, timedelta

from pyspark.sql import DataFrame

from tallybook.event_format import CAPTURE, REFUND
from tallybook.functions import exprs
from tallybook.operators.identity import filter_by_type
from tallybook.operators.unions import union_all


def nowcast(
    events: DataFrame, settled_before: date, start_date: date, today: date
) -> DataFrame:
    """Estimate final daily captures and refunds from `start_date` up to, but excluding, `today`.

    `events` holds the accepted events from deliveries ingested before `today`. Business dates
    before `settled_before` are used to estimate the `share` of a day's total known at each lag.
    """
    end_date = today - timedelta(days=1)
    horizon = (end_date - start_date).days
    cash_df = filter_by_type(events, CAPTURE, REFUND)
    # Historical delays and the ages of recent dates share the `days` column. Delays beyond the
    # horizon go into one bucket, limiting the window to a few dozen rows per event type.
    delay_expr = (
        f"least(greatest(datediff(ingested_at, occurred_at), 0), {horizon + 1})"
    )
    amounts_df = union_all(
        events.sparkSession.range(0, horizon + 1, numPartitions=1).selectExpr(
            f"explode(array('{CAPTURE}', '{REFUND}')) AS event_type", "id AS days"
        ),
        cash_df.filter(f"occurred_at < '{settled_before}'").selectExpr(
            "event_type", f"{delay_expr} AS days", "amount_cents AS learned"
        ),
        cash_df.filter(
            f"to_date(occurred_at) BETWEEN '{start_date}' AND '{end_date}'"
        ).selectExpr(
            "event_type",
            f"datediff('{end_date}', occurred_at) AS days",
            "amount_cents AS known",
        ),
    )
    return (
        amounts_df.groupBy("event_type", "days")
        .agg(
            *exprs(
                "nvl(sum(learned), 0) AS learned", "nvl(sum(known), 0) AS known_cents"
            )
        )
        .selectExpr(
            "*",
            "try_divide(sum(learned) OVER (PARTITION BY event_type ORDER BY days),"
            " sum(learned) OVER (PARTITION BY event_type)) AS share",
        )
        .filter(f"days <= {horizon}")
        .selectExpr(
            "event_type",
            f"date_sub('{end_date}', int(days)) AS business_date",
            "known_cents",
            "share",
            "try_divide(known_cents, share) AS estimated_cents",
        )
    )
