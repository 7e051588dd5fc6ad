"""Completeness of a landed message log: lost records, replays and silences."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LOG = ["topic", "partition"]

#: Offsets, and seconds of arrivals, that one task puts in order.
OFFSETS, SECONDS = 1_000_000, 3_600


def neighbours(rows: DataFrame, value: str, stretch: Column) -> DataFrame:
    """(topic, partition, before, value) of all values and their predecessor in the same log partition.

    Each stretch of a partition is ordered by itself, and then one row per
    stretch, so that a busy partition is split over many tasks.  ``stretch``
    must not fall as the value grows.
    """
    dealt = rows.select(*LOG, value, stretch.alias("stretch"))
    within = Window.partitionBy(*LOG, "stretch").orderBy(value)
    inner = dealt.select(*LOG, F.lag(value).over(within).alias("before"), value)
    edges = dealt.groupBy(*LOG, "stretch").agg(F.min(value).alias("first"), F.max(value).alias("last"))
    across = edges.select(*LOG, F.lag("last").over(Window.partitionBy(*LOG).orderBy("stretch")).alias("before"), F.col("first").alias(value))
    return inner.unionByName(across).where("before is not null")


def distinct_records(records: DataFrame) -> DataFrame:
    """One row per offset, with its number of copies."""
    return records.groupBy(*LOG, "offset").agg(F.min("timestamp").alias("timestamp"), F.count("*").alias("copies"))


def missing_offsets(distinct: DataFrame) -> DataFrame:
    """Ranges of offsets (first and last) that lie between known ones and have no record."""
    pairs = neighbours(distinct, "offset", F.floor(F.col("offset") / OFFSETS))
    return pairs.where("offset > before + 1").select(*LOG, (F.col("before") + 1).alias("first_offset"), (F.col("offset") - 1).alias("last_offset"))


def audit(distinct: DataFrame) -> DataFrame:
    """Per log partition: its offsets, records, replays, missing offsets and longest silence in seconds.

    A silence is the time between two neighbours in order of arrival; it is
    NULL for a partition with a single record.
    """
    totals = distinct.groupBy(*LOG).agg(
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        F.count("*").alias("records"),
        F.sum(F.col("copies") - 1).alias("replays"),
    )
    arrivals = distinct.select(*LOG, F.unix_micros("timestamp").alias("micros"))
    silences = neighbours(arrivals, "micros", F.floor(F.col("micros") / (SECONDS * 1_000_000))).groupBy(*LOG).agg(
        (F.max(F.col("micros") - F.col("before")) / 1_000_000).alias("longest_silence_seconds")
    )
    missing = (F.col("last_offset") - F.col("first_offset") + 1 - F.col("records")).alias("missing")
    return totals.join(silences, LOG, "left").select(*LOG, "first_offset", "last_offset", "records", "replays", missing, "longest_silence_seconds")
