"""Event-time KPIs over enriched invoices.

Every KPI is built from three additive sums per window (orders, returns and
exact net money) and finished with two ratios.  Keeping the sums additive is
what lets Spark aggregate map-side before the shuffle, lets streams keep a
three-number state per window, and lets KPI tables be merged incrementally.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MINUTE = "1 minute"


def kpi_sums() -> list[Column]:
    """The additive state of a KPI window."""
    return [
        F.sum("is_order").alias("orders"),
        F.sum("is_return").alias("returns"),
        F.sum("total_cost").alias("net"),
    ]


def finish(sums: DataFrame, keys: Sequence[str], average: bool = True) -> DataFrame:
    """Turn additive sums into the published KPI columns.

    ``n = orders + returns``; the ratios are NULL when n is 0 or the
    numerator is NULL.  Money is summed exactly and cast to double once.
    """
    n = F.col("orders") + F.col("returns")
    volume = F.col("net").cast("double")
    cols = [*keys, F.col("orders").cast("bigint").alias("OPM"), volume.alias("total_sale_volume")]
    if average:
        cols.append(F.try_divide(volume, n).alias("average_transaction_size"))
    cols.append(F.try_divide(F.col("returns").cast("double"), n).alias("rate_of_return"))
    return sums.select(*cols)


def windowed(
    enriched: DataFrame,
    duration: str = MINUTE,
    slide: str | None = None,
    by: Sequence[str] = (),
    time_col: str = "timestamp",
) -> DataFrame:
    """Additive KPI sums per event-time window (and optional extra keys).

    Windows are ``[start, end)``, aligned to the epoch; rows with a NULL time
    fall in no window.  Works on streams too (add a watermark first).
    """
    win = F.window(time_col, duration, slide) if slide else F.window(time_col, duration)
    return (
        enriched.groupBy(win.alias("w"), *by)
        .agg(*kpi_sums())
        .select(
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            *by,
            "orders",
            "returns",
            "net",
        )
    )


def time_kpis(enriched: DataFrame, duration: str = MINUTE, slide: str | None = None) -> DataFrame:
    """Global KPIs per window: OPM, net sales, average transaction size, return rate."""
    return finish(windowed(enriched, duration, slide), ["window_start", "window_end"])


def country_kpis(enriched: DataFrame, duration: str = MINUTE) -> DataFrame:
    """Per-country KPIs per window: OPM, net sales and return rate (no average)."""
    sums = windowed(enriched, duration, by=["country"])
    return finish(sums, ["window_start", "window_end", "country"], average=False)


def sliding_time_kpis(enriched: DataFrame, length_minutes: int = 10) -> DataFrame:
    """Global KPIs over windows of ``length_minutes`` starting every minute.

    Batch plan: sums are first taken per minute (one small row per minute
    after a map-side combine), and each minute's sums are then added to the
    ``length_minutes`` windows that contain it.  Input rows are thus never
    replicated, only per-minute partial sums are.
    """
    per_minute = windowed(enriched, MINUTE)
    offsets = F.sequence(F.lit(0), F.lit(length_minutes - 1))
    spread = per_minute.select(
        F.explode(offsets).alias("k"), "window_start", "orders", "returns", "net"
    ).select(
        (F.col("window_start") - F.make_interval(mins=F.col("k"))).alias("window_start"),
        "orders",
        "returns",
        "net",
    )
    sums = spread.groupBy("window_start").agg(
        F.sum("orders").alias("orders"), F.sum("returns").alias("returns"), F.sum("net").alias("net")
    )
    sums = sums.withColumn("window_end", F.col("window_start") + F.make_interval(mins=F.lit(length_minutes)))
    return finish(sums, ["window_start", "window_end"])
