"""Late records: what a watermarked KPI stream would drop or has dropped, and the repair of its windows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.messages import late_invoices

KPIS = ("OPM", "total_sale_volume", "average_transaction_size", "rate_of_return")


def windows_missing_records(streamed: DataFrame, recomputed: DataFrame) -> DataFrame:
    """Windows that the stream closed with other KPIs than a recomputation over every record gives.

    Windows later than the last one written are still open and not compared.
    One row per window: the orders and the net sales that the stream missed.
    """
    closed = recomputed.where(F.col("window_end") <= streamed.select(F.max("window_end")).scalar())
    pairs = closed.alias("all").join(streamed.alias("seen"), "window_start", "left")
    equal = F.lit(True)
    for kpi in KPIS:
        equal = equal & F.col(f"all.{kpi}").eqNullSafe(F.col(f"seen.{kpi}"))
    missed = lambda kpi: F.coalesce(F.col(f"all.{kpi}"), F.lit(0)) - F.coalesce(F.col(f"seen.{kpi}"), F.lit(0))
    return pairs.where(~equal).select(
        "window_start",
        F.col("all.window_end").alias("window_end"),
        missed("OPM").alias("missed_orders"),
        missed("total_sale_volume").alias("missed_volume"),
    )


def late_records_of(invoices: DataFrame, windows: DataFrame) -> DataFrame:
    """Decoded records of the given one-minute windows that arrived over a minute after their event time."""
    late = late_invoices(invoices).withColumn("window_start", F.date_trunc("minute", "event_time"))
    return late.join(windows.select("window_start", "window_end"), "window_start")


def latest_events(events: DataFrame) -> DataFrame:
    """(arrival, latest): the latest event time among all records that arrived up to each arrival time.

    Running maxima are taken within each hour of arrivals; what came before an
    hour is one row per hour of the log.
    """
    seen = events.groupBy(F.date_trunc("hour", "arrival").alias("hour"), "arrival").agg(F.max("event_time").alias("latest"))
    before = F.max("latest").over(Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1))
    hours = seen.groupBy("hour").agg(F.max("latest").alias("latest")).select("hour", before.alias("before"))
    within = Window.partitionBy("hour").orderBy("arrival").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return seen.join(hours, "hour").select("arrival", F.greatest("before", F.max("latest").over(within)).alias("latest"))


def risk_by_delay(events: DataFrame, delays: Sequence[int]) -> DataFrame:
    """Per watermark delay in seconds: late records and orders, and the minutes that they damage or lose.

    ``events`` has ``arrival``, ``event_time`` and ``type`` and is read twice.
    A record is late for a delay when another that arrived no later has an
    event time at least that much after its own, as a stream may then have
    closed its minute.  A minute is lost when all of its records are late.
    Delays are above 0.
    """
    behind = F.unix_micros("latest") - F.unix_micros("event_time")
    counts = []
    for i, delay in enumerate(delays):
        late = behind >= delay * 1_000_000
        counts += [F.count_if(late).alias(f"late{i}"), F.count_if(late & (F.col("type") == "ORDER")).alias(f"orders{i}")]
    minute = F.date_trunc("minute", "event_time").alias("minute")
    minutes = events.join(latest_events(events), "arrival").groupBy(minute).agg(F.count("*").alias("n"), *counts)
    total = lambda c: F.coalesce(F.sum(c), F.lit(0))
    rows = [
        F.struct(
            F.lit(delay).alias("delay_seconds"),
            total(f"late{i}").alias("late_records"),
            total(f"orders{i}").alias("late_orders"),
            F.count_if(F.col(f"late{i}") > 0).alias("damaged_minutes"),
            F.count_if(F.col(f"late{i}") == F.col("n")).alias("lost_minutes"),
        )
        for i, delay in enumerate(delays)
    ]
    return minutes.agg(F.array(*rows).alias("rows")).select(F.inline("rows"))


def repair_windows(written: DataFrame, complete: DataFrame, keys: Sequence[str] = ("window_start",)) -> DataFrame:
    """The KPI windows of ``complete``, with ``repaired`` telling which ``written`` lacks or has otherwise.

    ``written`` is what a stream put out and ``complete`` a recomputation over
    every record, with the same columns.  A window that was written twice with
    different values counts as wrong.  NULL keys match each other.
    """
    row = F.struct(*(c for c in complete.columns if c not in keys))
    held = written.select(*complete.columns).groupBy(*(F.col(k).alias(f"held_{k}") for k in keys)).agg(F.min(row).alias("low"), F.max(row).alias("high"))
    same = F.lit(True)
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"held_{k}"))
    right = F.col("low").eqNullSafe(row) & F.col("high").eqNullSafe(row)
    return complete.join(held, same, "left").select(*complete.columns, (~right).alias("repaired"))
