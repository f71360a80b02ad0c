"""Ledger postings and time-series cash reports, computed from accepted events."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from tallybook.event_format import CAPTURE, EVENT_KEY, ORDER, REFUND
from tallybook.functions import exprs, money
from tallybook.functions.times import format_date, format_month
from tallybook.operators.identity import filter_by_type


def postings(events: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return one row per event of any type, with its booked, captured and refunded amounts."""
    return events.selectExpr(
        *by, "line AS input_line", "event_id", "occurred_at", *money.EVENT_AMOUNTS
    )


def daily(postings_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sum postings by business date. Late-arriving events count towards the date they occurred."""
    return (
        postings_df.groupBy(*exprs(*by, "to_date(occurred_at) AS day"))
        .agg(*exprs(*money.sums(*money.POSTED), "count(*) AS events"))
        .selectExpr(
            *by, f"{format_date('day')} AS date", *money.POSTED, money.NET, "events"
        )
    )


def totals(daily_df: DataFrame) -> DataFrame:
    """Sum the four monetary metrics of a daily table into one row, with zeros for empty input."""
    return daily_df.selectExpr(*money.sums(*money.METRICS))


def cash_collections(events: DataFrame) -> DataFrame:
    """Return capture and refund events with `captured_cents` and `refunded_cents` added."""
    return filter_by_type(events, CAPTURE, REFUND).selectExpr(
        "*", money.CAPTURED, money.REFUNDED
    )


def cumulative_collections(events: DataFrame) -> DataFrame:
    """Return net cash per calendar day, with cumulative, month-to-date and rolling 7-day totals.

    The windows run over one row per day, so their size depends on the date range, not data volume.
    """
    next_day_expr = "lead(day, 1, day + 1) OVER (ORDER BY day) AS next_day"
    order_by_date = "ORDER BY business_date"
    return (
        cash_collections(events)
        .groupBy(*exprs("to_date(occurred_at) AS day"))
        .agg(
            *exprs("sum(captured_cents) AS captured", "sum(refunded_cents) AS refunded")
        )
        .selectExpr("*", next_day_expr)
        .selectExpr("*", "explode(sequence(day, next_day - 1)) AS business_date")
        .selectExpr(
            "business_date",
            "if(business_date = day, captured, 0) AS captured_cents",
            "if(business_date = day, refunded, 0) AS refunded_cents",
        )
        .selectExpr("*", money.NET)
        .selectExpr(
            "*",
            f"sum(net_cents) OVER ({order_by_date}) AS cumulative_cents",
            f"sum(net_cents) OVER (PARTITION BY trunc(business_date, 'month') {order_by_date})"
            " AS month_to_date_cents",
            f"sum(net_cents) OVER ({order_by_date} ROWS 6 PRECEDING) AS week_cents",
        )
    )


def late_restatement(events: DataFrame) -> DataFrame:
    """Split daily net cash into on-time and late amounts (ingested after the business date)."""
    return (
        cash_collections(events)
        .selectExpr(
            "*", money.NET, "to_date(ingested_at) > to_date(occurred_at) AS late"
        )
        .groupBy(*exprs("to_date(occurred_at) AS business_date"))
        .agg(
            *exprs(
                "count(*) AS events",
                "count_if(late) AS late_events",
                "sum(if(late, 0, net_cents)) AS on_time_net_cents",
                "sum(if(late, net_cents, 0)) AS late_net_cents",
                "sum(net_cents) AS net_cents",
                "max(ingested_at) AS complete_at",
            )
        )
    )


def point_in_time_totals(
    deliveries: DataFrame, cutoffs: Sequence[date], by: Sequence[str] = ()
) -> DataFrame:
    """Return monthly totals as of the start of each cutoff date, matching a rebuild at that time.

    Takes hashed deliveries, not accepted events: an event counts from its first arrival until a
    conflicting payload arrives for the same key. To avoid one rebuild per cutoff, deliveries are
    aggregated by event key and the first cutoff after ingestion. Each window partition then has at
    most one row per cutoff, and each row is valid for all cutoffs until the key's next row.
    """
    cutoff_array = "array({})".format(
        ", ".join(f"timestamp'{day}'" for day in sorted(cutoffs))
    )
    key_cols = [*by, *EVENT_KEY]
    window = f"OVER (PARTITION BY {', '.join(key_cols)} ORDER BY known_from)"
    intervals_df = (
        deliveries.selectExpr(
            "*",
            f"size(filter({cutoff_array}, cutoff -> cutoff <= ingested_at)) AS known_from",
            f"{format_month('occurred_at')} AS month",
            f"if(event_type = '{ORDER}', {money.ORDER_VALUE}, 0) AS booked_cents",
            money.CAPTURED,
            money.REFUNDED,
        )
        .groupBy(*key_cols, "known_from")
        .agg(
            *exprs(
                "min(business_hash) AS least_hash",
                "max(business_hash) AS greatest_hash",
                *(f"any_value({name}) AS {name}" for name in ("month", *money.POSTED)),
            )
        )
        .selectExpr(
            "*",
            f"min(least_hash) {window} = max(greatest_hash) {window} AS accepted",
            f"lead(known_from, 1, {len(cutoffs)}) {window} AS known_until",
        )
        .filter("accepted")
        .groupBy("known_from", "known_until", "month")
        .agg(*exprs(*money.sums(*money.POSTED), "count(*) AS events"))
    )
    return (
        intervals_df.selectExpr(
            "*",
            f"explode(slice({cutoff_array}, known_from + 1, known_until - known_from)) AS cutoff",
        )
        .groupBy("cutoff", "month")
        .agg(
            *exprs(
                *(
                    f"bigint(sum({name})) AS {name}"
                    for name in (*money.POSTED, "events")
                )
            )
        )
        .selectExpr("cutoff", "month", *money.POSTED, money.NET, "events")
    )
