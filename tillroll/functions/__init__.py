"""Column expressions: built-in Spark functions only, so they stay JVM-side."""

from tillroll.functions.invoice import (
    event_time_text,
    is_order,
    is_return,
    item_prices,
    item_quantities,
    total_cost,
    total_items,
)
from tillroll.functions.codec import decode_value, encode_invoice, value_text

__all__ = [
    "decode_value",
    "encode_invoice",
    "event_time_text",
    "is_order",
    "is_return",
    "item_prices",
    "item_quantities",
    "total_cost",
    "total_items",
    "value_text",
]
