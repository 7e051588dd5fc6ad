"""Returns matched to the sales that they undo."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def match_returns(lines: DataFrame) -> DataFrame:
    """Every returned line of a known customer, with their latest earlier sale of the product.

    An as-of join: lines are first reduced to one row per customer, product
    and minute, and one pass over these in order of time carries the last
    sale along.  No return meets all sales of its customer, and what a task
    orders is bounded by the minutes in which one customer dealt in one
    product.  Returns without an earlier sale stay, with NULL in ``sale_invoice``
    and ``sale_time``; of several invoices of that minute the smallest number
    is given.
    """
    keys = ["CustomerID", "StockCode", "InvoiceDate"]
    known = lines.where("CustomerID is not null")
    minutes = known.groupBy(*keys).agg(
        F.min(F.when(F.col("Quantity") > 0, F.col("InvoiceNo"))).alias("invoice"), F.bool_or(F.col("Quantity") < 0).alias("returned")
    )
    sale = F.when(F.col("invoice").isNotNull(), F.struct(F.col("InvoiceDate").alias("time"), "invoice"))
    earlier = Window.partitionBy("CustomerID", "StockCode").orderBy("InvoiceDate").rowsBetween(Window.unboundedPreceding, -1)
    found = minutes.withColumn("sale", F.last(sale, ignorenulls=True).over(earlier)).where("returned").select(*keys, "sale")
    return known.where("Quantity < 0").join(found, keys).select(
        "InvoiceNo", "StockCode", "CustomerID", "InvoiceDate", "Quantity", F.col("sale.invoice").alias("sale_invoice"), F.col("sale.time").alias("sale_time")
    )
