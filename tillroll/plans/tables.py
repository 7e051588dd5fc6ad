"""Loading the three invoice tables from a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.session import use_utc
from tillroll.sources.tables import read_archive, read_message_log, scan_sales_lines, table_path

LINES = "invoice_lines"
MESSAGES = "invoice_messages"
ARCHIVE = "invoice_archive"
COUNTRY_NAMES = "country_names"


def lines(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return scan_sales_lines(spark, table_path(root, LINES))


def messages(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return read_message_log(spark, table_path(root, MESSAGES))


def archive(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return read_archive(spark, table_path(root, ARCHIVE))


def country_names(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(table_path(root, COUNTRY_NAMES))
