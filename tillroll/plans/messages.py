"""Batch jobs over the landed message log (``invoice_messages``).

These recompute, as a check on and a backfill for the streams, what the
streaming jobs compute incrementally; every record counts and nothing is
dropped for lateness.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import audit
from tillroll.operators import enrich as en
from tillroll.operators import history
from tillroll.operators import kpis
from tillroll.operators import lateness
from tillroll.operators import messages as msg
from tillroll.operators import sketches
from tillroll.plans.tables import archive, lines, messages
from tillroll.session import run_dir


def enriched_messages(spark: SparkSession, root: str) -> DataFrame:
    """Decoded, enriched records, without the invoice numbers KPIs do not read."""
    fields = ("country", "timestamp", "type", "items")
    return en.enrich(msg.decode_invoices(messages(spark, root), fields=fields))


def messages_time_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Per-minute global KPIs over the whole log."""
    return kpis.time_kpis(enriched_messages(spark, root))


def messages_country_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Per-minute, per-country KPIs over the whole log."""
    return kpis.country_kpis(enriched_messages(spark, root))


def time_kpis_ten_minutes(spark: SparkSession, root: str) -> DataFrame:
    """Global KPIs over tumbling ten-minute windows of the whole log."""
    return kpis.time_kpis(enriched_messages(spark, root), "10 minutes")


def decode_invoices(spark: SparkSession, root: str) -> DataFrame:
    """Each record's value parsed into the nested invoice."""
    return msg.decode_invoices(messages(spark, root))


def decode_invoices_string_ids(spark: SparkSession, root: str) -> DataFrame:
    """As decode_invoices, with invoice numbers kept as text."""
    return msg.decode_invoices(messages(spark, root), id_type="string")


def quarantine_corrupt_messages(
    spark: SparkSession, root: str, quarantine: str | None = None, clean: str | None = None
) -> DataFrame:
    """Records whose value cannot be read whole as an invoice, as written to their own folder.

    They go to the folder ``quarantine`` and all others, decoded, to
    ``clean``; by default both are new folders below the shared one.
    """
    run = run_dir(spark, "quarantine_corrupt_messages")
    quarantine, clean = quarantine or f"{run}/quarantine", clean or f"{run}/clean"
    flagged = msg.with_corrupt_flag(messages(spark, root))  # parsed once, and divided by the flag as it is written
    flagged = flagged.withColumn("raw", F.when(F.col("corrupt"), F.col("raw")))  # decoded records need no text
    flagged.write.partitionBy("corrupt").parquet(f"{run}/flagged")
    good, bad = msg.split_flagged(spark.read.schema(flagged.schema).parquet(f"{run}/flagged"))
    bad.write.parquet(quarantine)
    good.write.parquet(clean)
    return spark.read.schema(bad.schema).parquet(quarantine)


def duplicate_invoice_messages(spark: SparkSession, root: str) -> DataFrame:
    """Invoice numbers carried by more than one record."""
    return msg.duplicate_invoices(messages(spark, root))


def dedupe_invoice_messages(spark: SparkSession, root: str) -> DataFrame:
    """One record per invoice number: the first to arrive."""
    return msg.first_arrivals(messages(spark, root))


def late_messages(spark: SparkSession, root: str) -> DataFrame:
    """Records that arrived more than a minute after their event time."""
    return msg.late_records(messages(spark, root)).select(
        "partition", "offset", "invoice_no", "event_time", "arrival", "delay_seconds"
    )


def approx_distinct_skus_per_minute(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct products per minute of the log."""
    return sketches.distinct_skus_per_minute(messages(spark, root))


def sample_invoices_by_country(spark: SparkSession, root: str) -> DataFrame:
    """A reproducible one-percent sample of records within each country."""
    return sketches.sample_records_by_country(messages(spark, root), 0.01, seed=42)


def merge_invoice_history(spark: SparkSession, root: str, table: str | None = None, unreadable: str | None = None) -> DataFrame:
    """One current row per invoice number from the archive, its corrections and the message log.

    The merged table is written to the folder ``table``, and message records
    without a readable invoice number, as they were landed, to ``unreadable``;
    by default both are new folders below the shared one.
    """
    run = run_dir(spark, "merge_invoice_history")
    table, unreadable = table or f"{run}/table", unreadable or f"{run}/unreadable"
    position = ("key", "value", "topic", "partition", "offset", "timestamp", "timestampType")
    decoded = msg.decode_invoices(messages(spark, root), keep=position)
    numbered = F.col("invoice_no").isNotNull()
    raw = [F.when(~numbered, F.col(c)).alias(c) for c in ("key", "value")]
    staged = decoded.select(*raw, *(c for c in decoded.columns if c not in ("key", "value")), numbered.alias("numbered"))
    staged.write.partitionBy("numbered").parquet(f"{run}/decoded")
    decoded = spark.read.schema(staged.schema).parquet(f"{run}/decoded")
    record = [F.col("record_timestamp").alias(c) if c == "timestamp" else F.col(c) for c in position]
    decoded.where("not numbered").select(*record).write.parquet(unreadable)
    merged = history.merge_versions(archive(spark, root), decoded.where("numbered"))
    merged.write.parquet(table)
    return spark.read.schema(merged.schema).parquet(table)


def audit_message_log(spark: SparkSession, root: str, gaps: str | None = None) -> DataFrame:
    """Lost records, replays and the longest silence of each log partition.

    Ranges of missing offsets are written to the folder ``gaps``, by default a
    new one below the shared folder.
    """
    run = run_dir(spark, "audit_message_log")
    audit.distinct_records(messages(spark, root)).write.parquet(f"{run}/records")
    distinct = spark.read.parquet(f"{run}/records")
    audit.missing_offsets(distinct).write.parquet(gaps or f"{run}/gaps")
    return audit.audit(distinct)


#: Seconds that the live job may wait for late records: its own minute, and shorter and longer times.
WATERMARK_DELAYS = (5, 10, 30, 60, 600, 3_600, 7_200, 14_400)


def choose_watermark(spark: SparkSession, root: str, delays: Sequence[int] = WATERMARK_DELAYS) -> DataFrame:
    """What each watermark delay would put at risk: late records and orders, damaged and lost KPI minutes."""
    path = run_dir(spark, "choose_watermark")
    decoded = msg.decode_invoices(messages(spark, root), keep=("timestamp",), fields=("timestamp", "type"))
    timed = decoded.where("timestamp is not null")
    timed.select(F.col("record_timestamp").alias("arrival"), F.col("timestamp").alias("event_time"), "type").write.parquet(path)
    return lateness.risk_by_delay(spark.read.parquet(path), delays)


def combine_sales_sources(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Sales lines of all sources in one table: the export, and the current version of every other invoice.

    It is written to the folder ``table``, by default a new one below the
    shared folder.
    """
    table = table or run_dir(spark, "combine_sales_sources")
    combined = history.combine_lines(lines(spark, root), merge_invoice_history(spark, root))
    combined.write.parquet(table)
    return spark.read.schema(combined.schema).parquet(table)
