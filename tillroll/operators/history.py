"""One current invoice table from several sources of invoice versions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.invoices import normalize_lines
from tillroll.operators.messages import INVOICE_FIELDS


def merge_versions(*sources: DataFrame) -> DataFrame:
    """The latest version of every invoice number, and how many different versions there are.

    The version with the latest event time wins, and one without a time loses
    to any other; of different versions with the same time the greatest in
    column order wins, so the result doesn't depend on the order of rows.  All
    columns come from that one version.  Invoices without a number are left
    out.  Equal versions are merged before they are shuffled, so giving rows
    twice changes nothing and a much-resent invoice is no single task's work.
    """
    every = reduce(DataFrame.unionByName, (s.select(*INVOICE_FIELDS) for s in sources)).where("invoice_no is not null")
    rest = ["timestamp", "country", "type", "items"]
    latest = every.distinct().groupBy("invoice_no").agg(F.max(F.struct(*rest)).alias("latest"), F.count("*").alias("versions"))
    return latest.select("invoice_no", *(F.col(f"latest.{c}").alias(c) for c in INVOICE_FIELDS[1:]), "versions")


SALES_LINE = ("invoice_no", "timestamp", "country", "SKU", "title", "quantity", "unit_price")


def combine_lines(lines: DataFrame, invoices: DataFrame) -> DataFrame:
    """Exported sales lines and the items of nested invoices as one table of lines, told apart by ``source``.

    Items of returns count as a loss, so their quantity is made negative.
    Every exported line is kept, repeated ones too; NULL items are left out.
    """
    exported = normalize_lines(lines).withColumnRenamed("InvoiceDate", "timestamp")
    items = invoices.select(F.col("invoice_no").cast("string").alias("invoice_no"), "timestamp", "country", "type", F.explode("items").alias("item"))
    items = items.where("item is not null").select("*", "item.*")
    loss = (F.col("type") == "RETURN") & (F.col("quantity") > 0)
    nested = items.withColumn("quantity", F.when(loss, -F.col("quantity")).otherwise(F.col("quantity")))
    return exported.select(F.lit("lines").alias("source"), *SALES_LINE).unionByName(nested.select(F.lit("invoices").alias("source"), *SALES_LINE))
