"""Operators over the raw message log: decoding, quarantine, resends, lateness."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.codec import CORRUPT, decode_full, value_text

INVOICE_FIELDS = ["invoice_no", "country", "timestamp", "type", "items"]


def decode_records(
    records: DataFrame, id_type: str = "long", keep: tuple[str, ...] = (), fields: tuple[str, ...] | None = None
) -> DataFrame:
    """Decode every record once: kept columns, invoice fields and parse status.

    The parse runs in one projection, where Spark computes the shared JSON
    expression once per row; its fields are then unpacked by a generator.
    Filters on decoded fields cannot be pushed below a generator, so they
    never re-run the parse (or run it before a repartition).  Adds
    ``raw`` (the value text), ``_corrupt_record`` and ``_unreadable``
    (text that is not one whole JSON object).  ``fields`` limits the
    invoice fields decoded to those a job reads.
    """
    names = [f"record_{c}" if c in INVOICE_FIELDS else c for c in keep]
    carried = [F.col(c).alias(n) for c, n in zip(keep, names)]
    wanted = [f for f in INVOICE_FIELDS if fields is None or f in fields]
    parsed = records.select(*carried, value_text("value").alias("raw")).select(
        *names, "raw", decode_full(F.col("raw"), id_type, wanted).alias("_inv")
    )
    cols = [F.col(f"_inv.{f}").alias(f) for f in wanted + [CORRUPT]]
    row = F.struct(*cols, F.col("_inv").isNull().alias("_unreadable"))
    return parsed.select(*names, "raw", F.inline(F.array(row)))


def decode_invoices(
    records: DataFrame, id_type: str = "long", keep: tuple[str, ...] = (), fields: tuple[str, ...] | None = None
) -> DataFrame:
    """Parse each record's value into the typed nested invoice.

    One row per record.  ``keep`` names record columns (such as
    ``partition`` and ``offset``) to carry along; they are renamed with a
    ``record_`` prefix when they clash with invoice fields (``timestamp``).
    ``fields`` limits the decoded invoice fields to those a job reads.
    """
    names = [f"record_{c}" if c in INVOICE_FIELDS else c for c in keep]
    wanted = [f for f in INVOICE_FIELDS if fields is None or f in fields]
    return decode_records(records, id_type, keep, fields).select(*names, *wanted)


def with_corrupt_flag(records: DataFrame, id_type: str = "long", keep: tuple[str, ...] = ("topic", "partition", "offset")) -> DataFrame:
    """Decoded records with their value text and a ``corrupt`` flag.

    A value is corrupt when its text is not empty and either is not a JSON
    object or holds a present, non-null field that does not fit its type.
    NULL, empty and ``{}`` values, missing or null fields and unknown keys
    are not corrupt.
    """
    d = decode_records(records, id_type, keep)
    unreadable = F.col("_unreadable") | F.col(CORRUPT).isNotNull()
    return d.withColumn("corrupt", F.coalesce((F.length("raw") > 0) & unreadable, F.lit(False)))


def quarantine_corrupt(records: DataFrame) -> DataFrame:
    """Records whose value cannot be read whole as an invoice, with their text."""
    flagged = with_corrupt_flag(records)
    return flagged.where("corrupt").select("topic", "partition", "offset", "raw")


def split_corrupt(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(decoded good records, quarantined raw records)."""
    return split_flagged(with_corrupt_flag(records))


def split_flagged(flagged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """As :func:`split_corrupt`, for records that are decoded and flagged already."""
    good = flagged.where(~F.col("corrupt")).select("topic", "partition", "offset", *INVOICE_FIELDS)
    bad = flagged.where("corrupt").select("topic", "partition", "offset", "raw")
    return good, bad


def duplicate_invoices(records: DataFrame) -> DataFrame:
    """Invoice numbers held by two or more records, with copies and distinct values.

    Values are compared by their SHA-256 digest, so the distinct count
    shuffles 32 bytes per record instead of whole message bodies.
    """
    ids = decode_invoices(records, keep=("value",), fields=("invoice_no",)).where(F.col("invoice_no").isNotNull())
    digests = ids.select("invoice_no", F.sha2(F.col("value"), 256).alias("digest"))
    return (
        digests.groupBy("invoice_no")
        .agg(F.count("*").alias("copies"), F.count_distinct("digest").alias("distinct_values"))
        .where(F.col("copies") >= 2)
    )


def first_arrivals(records: DataFrame) -> DataFrame:
    """One record per invoice number: the earliest to arrive.

    Ties on arrival time go to the lower partition, then the lower offset.
    Implemented as a ``min`` over a struct led by the ordering key, which
    Spark combines map-side, so a much-resent invoice never gathers all its
    copies in one place.
    """
    decoded = (
        decode_invoices(records, keep=("partition", "offset", "timestamp"))
        .where(F.col("invoice_no").isNotNull())
        .select(
            "partition",
            "offset",
            F.col("record_timestamp").alias("arrival"),
            "invoice_no",
            F.struct(*INVOICE_FIELDS).alias("inv"),
        )
    )
    best = decoded.groupBy("invoice_no").agg(
        F.min(F.struct("arrival", "partition", "offset", "inv")).alias("m")
    )
    return best.select(
        "invoice_no",
        "m.partition",
        "m.offset",
        "m.arrival",
        F.col("m.inv.country").alias("country"),
        F.col("m.inv.timestamp").alias("event_time"),
        F.col("m.inv.type").alias("type"),
        F.col("m.inv.items").alias("items"),
    )


def late_records(records: DataFrame, allowed: str = "1 minute") -> DataFrame:
    """Records that reached the log more than ``allowed`` after their event time."""
    decoded = decode_invoices(
        records, keep=("partition", "offset", "timestamp"), fields=("invoice_no", "timestamp")
    )
    return late_invoices(decoded.withColumnRenamed("record_timestamp", "arrival"), allowed)


def late_invoices(invoices: DataFrame, allowed: str = "1 minute") -> DataFrame:
    """As :func:`late_records`, for decoded invoices with their log position and ``arrival``."""
    decoded = invoices.select("partition", "offset", "invoice_no", F.col("timestamp").alias("event_time"), "arrival")
    delay = (F.unix_micros("arrival") - F.unix_micros("event_time")) / F.lit(1_000_000.0)
    return decoded.where(
        F.col("event_time").isNotNull() & (F.col("arrival") > F.col("event_time") + F.expr(f"INTERVAL {allowed}"))
    ).withColumn("delay_seconds", delay)
