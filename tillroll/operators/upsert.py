"""Keyed upserts into Parquet KPI tables, without a table format.

A KPI table is a Parquet folder partitioned by the UTC ``day`` of
``window_start``.  An upsert rewrites only the day partitions its rows
touch, using dynamic partition overwrite, so untouched windows keep their
files.  Because Spark cannot overwrite a folder it is reading, the new
contents of the touched days are staged first and then swapped in.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import kpis
from tillroll.session import has_match, matches, path_exists, remove_own

DAY = "day"


def _with_day(rows: DataFrame) -> DataFrame:
    return rows.withColumn(DAY, F.to_date("window_start"))


def _without_keys(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``old`` whose keys do not appear in ``new``; NULL keys match NULL.

    Both sides are aliased so the key columns resolve unambiguously even
    though ``new`` also feeds the day filter applied to ``old``.
    """
    cond = None
    for k in keys:
        c = F.col(f"o.{k}").eqNullSafe(F.col(f"n.{k}"))
        cond = c if cond is None else cond & c
    return old.alias("o").join(new.alias("n"), cond, "left_anti")


def _swap_in(staged: DataFrame, table: str) -> None:
    (
        staged.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(DAY)
        .parquet(table)
    )


def replace_rows(rows: DataFrame, table: str, keys: Sequence[str]) -> None:
    """Replace the table rows whose ``keys`` appear in ``rows`` (NULL keys match NULL).

    Rows of the touched days that ``rows`` does not mention are kept; other
    days are not read or written.  ``rows`` is evaluated once: it is written
    to a staging folder of its own below the table and read back from there,
    so a micro-batch's stateful plan never runs twice.  Re-running with the
    same rows leaves the table as it was.  If a call died while the new days
    were swapped in, the next one, from whatever stream, swaps in the same
    staged days before it reads the table.  One call at a time may run on a
    table.
    """
    spark = rows.sparkSession
    for done in matches(spark, f"{table}/_staging/*/merged/_SUCCESS"):
        left = done.removesuffix("/merged/_SUCCESS")
        if not path_exists(spark, f"{left}/applied"):
            _swap_in(spark.read.parquet(f"{left}/merged"), table)
            _mark(spark, left.rsplit("/", 1)[-1], f"{left}/applied")
    staging = f"{table}/_staging/{uuid.uuid4().hex}"
    _with_day(rows).write.parquet(f"{staging}/rows")
    merged = new = spark.read.parquet(f"{staging}/rows")
    if has_match(spark, f"{table}/{DAY}=*"):
        old = spark.read.parquet(table).join(new.select(DAY).distinct(), DAY, "left_semi")
        merged = _without_keys(old, new, keys).unionByName(new)
    merged.write.parquet(f"{staging}/merged")
    _swap_in(spark.read.parquet(f"{staging}/merged"), table)
    remove_own(spark, staging)


def _mark(spark: SparkSession, batch_id: int | str, path: str) -> None:
    spark.createDataFrame([(str(batch_id),)], "batch string").write.mode("overwrite").parquet(path)


SUM_COLUMNS = ["orders", "returns", "net"]


def create_kpi_table(enriched: DataFrame, table: str, duration: str = kpis.MINUTE) -> None:
    """Start a KPI table from enriched invoices: additive sums per window."""
    _with_day(kpis.windowed(enriched, duration)).write.mode("errorifexists").partitionBy(DAY).parquet(table)


def merge_kpis(enriched: DataFrame, table: str, batch_id: str, duration: str = kpis.MINUTE) -> bool:
    """Add new enriched invoices into a KPI table, once per ``batch_id``.

    The new invoices' window sums are added to the stored sums of the
    windows they touch; other windows are left alone.  The merged rows of
    the touched days are staged under the batch id before they are swapped
    in, and a marker is written after.  A repeated call with an applied batch
    id does nothing.  A merge that was interrupted after staging is finished
    by the next call, whatever its batch id, before that adds its own rows.
    Data is known only by its batch id: the same invoices under another id
    are added again.  One merge at a time may run on a table.  Returns
    whether the batch had still to be applied.
    """
    spark = enriched.sparkSession
    applied = lambda batch: f"{table}/_applied/batch={batch}"
    staged = lambda batch: f"{table}/_staging/batch={batch}"
    if path_exists(spark, applied(batch_id)):
        return False

    def finish(batch: str) -> None:
        _swap_in(spark.read.parquet(staged(batch)), table)
        _mark(spark, batch, applied(batch))

    waiting = [p.split("/batch=")[-1].removesuffix("/_SUCCESS") for p in matches(spark, f"{staged('*')}/_SUCCESS")]
    for batch in waiting:
        if not path_exists(spark, applied(batch)):
            finish(batch)
    if str(batch_id) not in waiting:
        delta = _with_day(kpis.windowed(enriched, duration))
        old = spark.read.parquet(table).join(delta.select(DAY).distinct(), DAY, "left_semi")
        merged = old.unionByName(delta).groupBy("window_start", "window_end", DAY).agg(*[F.sum(c).alias(c) for c in SUM_COLUMNS])
        merged.write.mode("overwrite").parquet(staged(batch_id))
        finish(str(batch_id))
    return True


def read_kpi_table(spark, table: str) -> DataFrame:
    """The published KPI columns of a KPI table."""
    return kpis.finish(spark.read.parquet(table), ["window_start", "window_end"])
