"""Per-invoice derived values, written as Spark column expressions.

All of them fold over the nested ``items`` array inside one row, so they need
no explode, no shuffle and no Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.schema import INVOICE_COST


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def total_cost(items: str | Column = "items", type_: str | Column = "type") -> Column:
    """Signed money value of an invoice.

    The exact sum over items of quantity x unit price, kept as
    ``decimal(28,4)``; it is negated unless the type is exactly ``ORDER`` (so
    returns, exchanges, other spellings and NULL types are negative).  Empty
    items give 0; NULL items, a NULL item, quantity or price give NULL, and so
    does a sum that the type cannot hold.  Quantities keep their sign, so a return with negative quantities ends up
    positive.
    """
    zero = F.lit(0).cast(INVOICE_COST)
    gross = F.aggregate(
        _col(items),
        zero,
        lambda acc, it: (acc + it["quantity"] * it["unit_price"]).try_cast(INVOICE_COST),
    )
    return F.when(_col(type_).eqNullSafe("ORDER"), gross).otherwise(-gross)


def total_items(items: str | Column = "items") -> Column:
    """Units in an invoice: the signed sum of item quantities, never negated.

    Empty items give 0; NULL items, a NULL item or a NULL quantity give NULL.
    """
    return F.aggregate(
        _col(items),
        F.lit(0).cast("bigint"),
        lambda acc, it: acc + it["quantity"].cast("bigint"),
    )


def is_order(type_: str | Column = "type") -> Column:
    """1 when the type is exactly ``ORDER``, else 0 (NULL included)."""
    return _col(type_).eqNullSafe("ORDER").cast("tinyint")


def is_return(type_: str | Column = "type") -> Column:
    """1 when the type is exactly ``RETURN``, else 0; not the complement of is_order."""
    return _col(type_).eqNullSafe("RETURN").cast("tinyint")


def item_quantities(items: str | Column = "items") -> Column:
    """Item quantities in item order; a NULL item gives a NULL element."""
    return F.transform(_col(items), lambda it: it["quantity"])


def item_prices(items: str | Column = "items") -> Column:
    """Item unit prices in item order; a NULL item gives a NULL element."""
    return F.transform(_col(items), lambda it: it["unit_price"])


def event_time_text(ts: str | Column = "timestamp") -> Column:
    """Zoneless UTC text of an event time, as the message format carries it.

    ``yyyy-MM-dd HH:mm:ss``, plus a dot and six fraction digits when the
    microseconds are not zero.  The session zone must be UTC.
    """
    t = _col(ts)
    whole = F.pmod(F.unix_micros(t), F.lit(1_000_000)) == 0
    return F.when(whole, F.date_format(t, "yyyy-MM-dd HH:mm:ss")).otherwise(
        F.date_format(t, "yyyy-MM-dd HH:mm:ss.SSSSSS")
    )
