"""Monetary expressions in integer cents. A result that overflows 64 bits raises an error."""

from tallybook.event_format import CAPTURE, ORDER, REFUND

POSTED = ("booked_cents", "captured_cents", "refunded_cents")
METRICS = (*POSTED, "net_cents")
NET = "captured_cents - refunded_cents AS net_cents"

_ADD_LINE = "(total, element) -> total + element.quantity * element.unit_price_cents"

# Sum of quantity * unit price over an order's lines. A valid order can overflow 64 bits, so use a
# decimal: it fails only when cast for output, and not if the order is superseded first.
ORDER_VALUE = f"aggregate(lines, cast(0 AS decimal(38, 0)), {_ADD_LINE})"

# Amounts posted per event, or zero where the event type does not apply.
BOOKED = (
    f"if(event_type = '{ORDER}', aggregate(lines, 0L, {_ADD_LINE}), 0L) AS booked_cents"
)
CAPTURED = f"if(event_type = '{CAPTURE}', amount_cents, 0L) AS captured_cents"
REFUNDED = f"if(event_type = '{REFUND}', amount_cents, 0L) AS refunded_cents"
EVENT_AMOUNTS = (BOOKED, CAPTURED, REFUNDED)


def sums(*columns: str) -> list[str]:
    """Build a sum for each column, aliased to the column name and defaulting to 0 if null."""
    return [f"nvl(sum({column}), 0L) AS {column}" for column in columns]
