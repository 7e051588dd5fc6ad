"""Batch scans with declared schemas (never inferred)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.schema import ARCHIVE, RECORD, SALES_LINE


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` in a folder of Parquet tables."""
    return f"{root.rstrip('/')}/{name}.parquet"


def scan_sales_lines(spark: SparkSession, path: str, fmt: str = "parquet", **options: str) -> DataFrame:
    """Read the flat sales-line export with its declared column types.

    ``fmt`` is any Spark file format (``parquet``, ``csv``, ``json``, ``orc``);
    for CSV pass ``header="true"`` and the like as options.  Rows are kept
    exactly as stored: nothing is dropped, trimmed or repaired.
    """
    return spark.read.format(fmt).options(**options).schema(SALES_LINE).load(path)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read invoices landed earlier in nested form."""
    return spark.read.schema(ARCHIVE).parquet(path)


def read_message_log(spark: SparkSession, path: str, partitions: int | None = None) -> DataFrame:
    """Read a landed copy of the message log as a batch of raw records.

    ``partitions`` deals the records into so many tasks.  It shuffles every
    message, which pays only for a small log stored in fewer pieces than the
    cluster has cores.
    """
    records = spark.read.schema(RECORD).parquet(path)
    return records.repartition(partitions) if partitions else records
