"""Ranks and running totals over a whole table, without one task that holds all rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.session import run_dir


def rank_all(rows: DataFrame, order: list[Column], total: str | None = None) -> DataFrame:
    """``rows`` with ``rank`` from 1 in the given total order, and ``running``, the sum of ``total`` up to each row.

    Tasks take ranges of the order and rank their own rows; what comes before
    a range is one sum per task.  The ranges are written to the shared folder
    first, as Spark may cut them differently when it computes them again.
    """
    spark, path = rows.sparkSession, run_dir(rows.sparkSession, "ranked")
    rows.repartitionByRange(*order).withColumn("range", F.spark_partition_id()).write.parquet(path)
    dealt = spark.read.parquet(path)
    value = F.col(total) if total else F.lit(0)
    sums = dealt.groupBy("range").agg(F.count("*").alias("n"), F.sum(value).alias("total")).orderBy("range").collect()
    before, ranks, running = [], 0, sums[0].total * 0 if sums else 0
    for r in sums:
        before.append((r.range, ranks, running))
        ranks, running = ranks + r.n, running + r.total
    kind = dealt.select(F.sum(value)).schema[0].dataType.simpleString()
    starts = spark.createDataFrame(before, f"range int, ranks_before bigint, total_before {kind}")
    within = Window.partitionBy("range").orderBy(*order)
    so_far = F.sum(value).over(within.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ranked = dealt.withColumn("rank", F.row_number().over(within)).withColumn("running", so_far).join(F.broadcast(starts), "range")
    found = ranked.select(*rows.columns, (F.col("rank") + F.col("ranks_before")).alias("rank"), (F.col("running") + F.col("total_before")).alias("running"))
    return found if total else found.drop("running")
