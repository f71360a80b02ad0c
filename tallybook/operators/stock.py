"""Stock ledger and inventory reports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallybook.event_format import ADJUSTMENT, RECEIPT, SHIPMENT
from tallybook.functions import exprs
from tallybook.functions.times import format_month
from tallybook.operators.identity import filter_by_type
from tallybook.operators.skew import with_running_sums
from tallybook.sources.scratch import checkpoint


def movements(events: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return one signed stock movement per accepted receipt, adjustment and shipment line."""
    movements_expr = f"""if(event_type = '{SHIPMENT}',
        transform(lines, element -> struct(element.sku AS sku, -element.quantity AS quantity)),
        array(struct(sku, quantity)))"""
    return (
        filter_by_type(events, SHIPMENT, RECEIPT, ADJUSTMENT)
        .selectExpr("*", f"posexplode({movements_expr}) AS (index, moved)")
        .selectExpr(
            *by,
            "line AS input_line",
            "index + 1 AS line_pos",
            "event_id",
            "moved.*",
            "occurred_at",
            "event_type",
        )
    )


def on_hand(stock_movements: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the final balance of each SKU that has stock movements."""
    return stock_movements.groupBy(*by, "sku").agg(*exprs("sum(quantity) AS on_hand"))


def inventory(
    stock: DataFrame, product_names: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Add product names to `on_hand` rows, falling back to the SKU when there is no name."""
    joined = stock.join(product_names, [*by, "sku"], "left")
    return joined.selectExpr(*stock.columns, "nvl(product, sku) AS product")


def balances(stock_movements: DataFrame) -> DataFrame:
    """Compute each SKU's running balance at every timestamp with a movement.

    Movements that share a timestamp have no defined order, so they are netted first.
    """
    net_movements = stock_movements.groupBy("sku", "occurred_at").agg(
        *exprs("sum(quantity) AS net_quantity", "count(*) AS movements")
    )
    return with_running_balance(net_movements)


def with_running_balance(net_movements: DataFrame) -> DataFrame:
    """Add the running `balance` to rows of (sku, occurred_at, net_quantity)."""
    return with_running_sums(
        net_movements, ["sku"], ["occurred_at"], balance="net_quantity"
    )


def balance_summary(running_balances: DataFrame) -> DataFrame:
    """Summarize `balances` per SKU: final balance, lowest balance and first negative balance."""
    negative_filter = "FILTER (WHERE balance < 0)"
    return running_balances.groupBy("sku").agg(
        *exprs(
            "sum(net_quantity) AS on_hand",
            "sum(movements) AS movements",
            "min(balance) AS lowest_balance",
            f"min(occurred_at) {negative_filter} AS first_negative_at",
            f"min_by(balance, occurred_at) {negative_filter} AS first_negative_balance",
        )
    )


def negative_stock(stock_movements: DataFrame) -> DataFrame:
    """Find SKUs with a negative balance now ('final') or only in the past ('historical')."""
    return (
        balance_summary(balances(stock_movements))
        .filter("lowest_balance < 0")
        .selectExpr(
            "sku",
            "if(on_hand < 0, 'final', 'historical') AS kind",
            "on_hand",
            "first_negative_at",
            "first_negative_balance",
            "lowest_balance",
        )
    )


def negative_balance_periods(stock_movements: DataFrame) -> DataFrame:
    """Find each continuous period in which a SKU's balance was negative (gaps and islands).

    The previous balance can be derived from each row, so starts and ends need no lag or lead.
    A running count of starts numbers the periods, and the row that ends one shares its number.
    """
    period_rows = (
        balances(stock_movements)
        .selectExpr(
            "*", "balance < 0 AS below", "balance - net_quantity < 0 AS was_below"
        )
        .filter("below OR was_below")
    )
    numbered = with_running_sums(
        period_rows, ["sku"], ["occurred_at"], episode="int(NOT was_below)"
    )
    return (
        numbered.groupBy("sku", "episode")
        .agg(
            *exprs(
                "min(occurred_at) AS started_at",
                "max(occurred_at) FILTER (WHERE NOT below) AS ended_at",
                "count_if(below) AS instants",
                "min(balance) AS lowest_balance",
                "min(struct(balance, occurred_at)).occurred_at AS lowest_at",
            )
        )
        .drop("episode")
    )


def rollforward(stock_movements: DataFrame) -> DataFrame:
    """Compute opening stock, movements and closing stock per SKU and month.

    Inactive months are gap-filled through the last month in which any SKU moved. Each window
    partition has at most one row per month, regardless of how many movements the SKU has.
    """
    monthly = checkpoint(
        stock_movements.groupBy(
            *exprs("sku", "trunc(occurred_at, 'month') AS active_month")
        ).agg(
            *exprs(
                "sum(quantity) AS net",
                f"sum(if(event_type = '{RECEIPT}', quantity, 0)) AS received",
                f"sum(if(event_type = '{ADJUSTMENT}', quantity, 0)) AS adjusted",
                f"sum(if(event_type = '{SHIPMENT}', -quantity, 0)) AS shipped",
            )
        )
    )
    window = "OVER (PARTITION BY sku ORDER BY active_month)"
    return (
        monthly.withColumn(
            "last_month", monthly.selectExpr("max(active_month)").scalar()
        )
        .selectExpr(
            "*",
            f"sum(net) {window} AS closing",
            f"nvl(add_months(lead(active_month) {window}, -1), last_month) AS quiet_until",
        )
        .selectExpr(
            "*",
            "explode(sequence(active_month, quiet_until, INTERVAL 1 MONTH)) AS start",
        )
        .selectExpr(
            "sku",
            f"{format_month('start')} AS month",
            "closing - if(start = active_month, net, 0) AS opening",
            "if(start = active_month, received, 0) AS received",
            "if(start = active_month, adjusted, 0) AS adjusted",
            "if(start = active_month, shipped, 0) AS shipped",
            "closing",
        )
    )
