"""Approximate, exact-where-cheap and sampled summaries.

Quantile summaries merge partial states, so they combine map-side like
sums and never gather a group.  Distinct counts over small groups are
computed exactly from map-side deduplicated pairs, which there is cheaper
than a sketch per group and never misjudges small groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.messages import decode_invoices


def distinct_customers_per_country(lines: DataFrame) -> DataFrame:
    """Distinct known customers per country text (0 when none).

    Countries are few and a customer buys from few of them, so distinct
    (country, customer) pairs, deduplicated map-side, number about the
    customer base: no larger to shuffle than a high-precision sketch per
    country and task, and the count is exact.  (A low-precision sketch
    would misjudge small countries, where one register collision is more
    than a tenth of the count.)
    """
    return lines.groupBy(F.col("Country").alias("country")).agg(F.count_distinct("CustomerID").alias("customers"))


def distinct_skus_per_minute(records: DataFrame) -> DataFrame:
    """Distinct product codes per minute of event time in the message log.

    A minute holds tens of codes, so distinct (minute, code) pairs, deduplicated
    map-side, are smaller than a fixed-size sketch per minute and give the
    exact count; minutes with invoices but no codes count 0.
    """
    inv = decode_invoices(records, fields=("timestamp", "items")).where(F.col("timestamp").isNotNull())
    skus = inv.select(F.window("timestamp", "1 minute").alias("w"), F.explode_outer("items.SKU").alias("sku"))
    return skus.groupBy("w").agg(F.count_distinct("sku").alias("skus")).select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "skus"
    )


def value_quantiles(enriched: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of invoice value per country.

    Quantiles are actual values of ``total_cost``; their rank error is at
    most ``1 / accuracy`` of the group size.
    """
    costs = enriched.where(F.col("total_cost").isNotNull()).select("country", F.col("total_cost").cast("double").alias("v"))
    q = F.percentile_approx("v", [0.5, 0.9, 0.99], accuracy)
    return costs.groupBy("country").agg(F.count("*").alias("invoices"), q.alias("q")).select(
        "country", "invoices", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")
    )


def heavy_hitters(lines: DataFrame, share: float = 0.01) -> DataFrame:
    """Product codes holding at least ``share`` of all lines, with their line counts.

    Counting per code is a map-side combined aggregate whose state is one
    number per code, so the counts are exact at no extra cost; the total is
    a scalar subquery.
    """
    total = lines.select(F.count("*")).scalar()
    counts = lines.groupBy("StockCode").agg(F.count("*").alias("lines"))
    return counts.where(F.col("lines") >= F.lit(share) * total)


def sample_records_by_country(records: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A Bernoulli sample of distinct records, the same rate in every country.

    Whether a record is kept is a hash of the seed and its position (topic,
    partition, offset), so the sample is reproducible, independent of how
    the log is partitioned, and repeated copies of a record are kept or
    dropped together; copies are then removed from the (small) sample.
    """
    buckets = 1_000_000
    draw = F.pmod(F.xxhash64(F.lit(seed), "topic", "partition", "offset"), F.lit(buckets))
    drawn = records.where(draw < F.lit(int(round(fraction * buckets))))
    kept = decode_invoices(drawn, keep=("topic", "partition", "offset"), fields=("invoice_no", "country")).where(
        F.col("country").isNotNull()
    )
    return kept.dropDuplicates(["topic", "partition", "offset"]).select("partition", "offset", "invoice_no", "country")
