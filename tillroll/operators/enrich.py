"""Per-invoice enrichment and the console summary."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillroll import functions as fn

SUMMARY_COLUMNS = [
    "invoice_no",
    "country",
    "timestamp",
    "total_cost",
    "total_items",
    "is_order",
    "is_return",
]


def enrich(invoices: DataFrame) -> DataFrame:
    """Add ``total_cost``, ``total_items``, ``is_order`` and ``is_return``.

    Row count and every input column are kept; works on batch and streaming
    frames alike.
    """
    return invoices.withColumns(
        {
            "total_cost": fn.total_cost("items", "type"),
            "total_items": fn.total_items("items"),
            "is_order": fn.is_order("type"),
            "is_return": fn.is_return("type"),
        }
    )


def summarize(enriched: DataFrame) -> DataFrame:
    """The per-invoice summary: enriched invoices without ``type`` and ``items``."""
    return enriched.select(*SUMMARY_COLUMNS)


def item_vectors(invoices: DataFrame) -> DataFrame:
    """Item quantities and unit prices as two parallel arrays per invoice."""
    return invoices.select(
        "invoice_no",
        fn.item_quantities("items").alias("quantities"),
        fn.item_prices("items").alias("unit_prices"),
    )


def order_flags(invoices: DataFrame) -> DataFrame:
    """Order and return flags from the type text."""
    return invoices.select(
        "invoice_no", "type", fn.is_order("type").alias("is_order"), fn.is_return("type").alias("is_return")
    )


def event_times(invoices: DataFrame) -> DataFrame:
    """Each invoice's event time rendered as the message format's text."""
    return invoices.select("invoice_no", fn.event_time_text("timestamp").alias("event_time"))


def costs(invoices: DataFrame) -> DataFrame:
    """Invoice number, type and signed money value."""
    return invoices.select("invoice_no", "type", fn.total_cost("items", "type").alias("total_cost"))


def unit_counts(invoices: DataFrame) -> DataFrame:
    """Invoice number and total units."""
    return invoices.select("invoice_no", fn.total_items("items").alias("total_items"))
