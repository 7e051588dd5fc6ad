"""From flat sales lines to nested invoices and keyed messages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.codec import encode_invoice
from tillroll.schema import INVOICE_COST

LINE_NAMES = {
    "InvoiceNo": "invoice_no",
    "StockCode": "SKU",
    "Description": "title",
    "Quantity": "quantity",
    "UnitPrice": "unit_price",
    "Country": "country",
}
"""Sales-export column names and their message-vocabulary names."""

HEADER = ["invoice_no", "country", "InvoiceDate", "type"]


def normalize_lines(lines: DataFrame) -> DataFrame:
    """Rename the export columns to the message vocabulary; values unchanged."""
    return lines.withColumnsRenamed(LINE_NAMES)


def line_type(quantity: str | Column = "quantity") -> Column:
    """``RETURN`` for a negative quantity, else ``ORDER`` (zero is an order)."""
    q = F.col(quantity) if isinstance(quantity, str) else quantity
    return F.when(q < 0, "RETURN").otherwise("ORDER")


def classify_lines(lines: DataFrame) -> DataFrame:
    """Normalized lines plus ``type`` from the sign of the quantity."""
    return normalize_lines(lines).withColumn("type", line_type("quantity"))


def invoice_headers(lines: DataFrame) -> DataFrame:
    """Distinct (invoice_no, country, timestamp, type) over classified lines."""
    return (
        classify_lines(lines)
        .select("invoice_no", "country", F.col("InvoiceDate").alias("timestamp"), "type")
        .distinct()
    )


def invoice_dates(lines: DataFrame) -> DataFrame:
    """Distinct pairs of invoice number and invoice time."""
    return lines.select(F.col("InvoiceNo").alias("invoice_no"), "InvoiceDate").distinct()


def _item(quantity: Column) -> Column:
    return F.struct(
        F.col("SKU"), F.col("title"), F.col("unit_price"), quantity.alias("quantity")
    )


def nest_items(lines: DataFrame) -> DataFrame:
    """Every line of an invoice number in one item array, signs kept.

    Items are sorted by SKU, title, unit price and quantity, NULLs first,
    so the result does not depend on how lines were partitioned.
    """
    n = normalize_lines(lines)
    return n.groupBy("invoice_no").agg(F.sort_array(F.collect_list(_item(F.col("quantity")))).alias("items"))


def build_invoices(lines: DataFrame) -> DataFrame:
    """One invoice per invoice number, country, time and type; unsigned quantities.

    Each line lands in exactly one invoice, so a number whose lines mix signs
    or times yields one invoice per part, and enrichment gives returns a
    negative cost.
    """
    c = classify_lines(lines)
    return c.groupBy(*HEADER).agg(
        F.sort_array(F.collect_list(_item(F.abs("quantity")))).alias("items")
    ).select("invoice_no", "country", F.col("InvoiceDate").alias("timestamp"), "type", "items")


def build_invoices_literal(lines: DataFrame) -> DataFrame:
    """Invoices as a line-by-line message feed assembles them.

    Each distinct header gets every line sharing its invoice number, signs
    kept, so a number with two headers carries its items twice.  One
    aggregation by invoice number collects both the items and the distinct
    headers, then the headers are exploded: a single shuffle instead of a
    self-join of two aggregates.
    """
    c = classify_lines(lines)
    per_no = c.groupBy("invoice_no").agg(
        F.sort_array(F.collect_list(_item(F.col("quantity")))).alias("items"),
        F.collect_set(F.struct("country", F.col("InvoiceDate").alias("timestamp"), "type")).alias("heads"),
    )
    return per_no.select("invoice_no", F.explode("heads").alias("h"), "items").select(
        "invoice_no", "h.country", "h.timestamp", "h.type", "items"
    )


def invoice_costs_from_lines(lines: DataFrame) -> DataFrame:
    """Enriched invoice headers of ``build_invoices`` without materialising items.

    ``total_cost`` of a built invoice is +/- the sum of |quantity| x price
    over its lines and ``total_items`` the sum of |quantity|; both are plain
    sums, so Spark computes them with a map-side partial aggregate and no
    item array is ever collected, however large an invoice is.
    """
    c = classify_lines(lines)
    q = F.abs("quantity")
    sums = c.groupBy(*HEADER).agg(
        F.sum((q * F.col("unit_price")).cast(INVOICE_COST)).alias("gross"),
        F.sum(q.cast("bigint")).alias("total_items"),
    )
    return sums.select(
        "invoice_no",
        "country",
        F.col("InvoiceDate").alias("timestamp"),
        "type",
        F.when(F.col("type") == "ORDER", F.col("gross")).otherwise(-F.col("gross")).cast(INVOICE_COST).alias("total_cost"),
        "total_items",
        (F.col("type") == "ORDER").cast("tinyint").alias("is_order"),
        (F.col("type") == "RETURN").cast("tinyint").alias("is_return"),
    )


def invoice_records(invoices: DataFrame) -> DataFrame:
    """Keyed JSON messages: key = invoice number text, value = the invoice as JSON."""
    key = F.when(F.col("invoice_no").isNull(), F.lit(None).cast("binary")).otherwise(
        F.col("invoice_no").cast("string").cast("binary")
    )
    return invoices.select(key.alias("key"), encode_invoice().alias("value"))
