"""Streaming queries: decode, enrich and aggregate the message log.

Every job takes a streaming DataFrame of raw records (from
:func:`tillroll.sources.records.stream_kafka` or a file stream) and the
folders it owns.  Each query has its own checkpoint, apart from its output,
so offsets, window state and committed output files recover together after
a restart or a lost executor.  KPI queries keep three running sums per
window and bound that state with an event-time watermark.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll.operators import enrich as en
from tillroll.operators import kpis
from tillroll.operators.messages import decode_invoices, split_corrupt
from tillroll.operators.upsert import replace_rows

KPI_TRIGGER = {"processingTime": "10 minutes"}
"""KPI files are written every ten minutes by default."""

SUMMARY_TRIGGER = {"processingTime": "1 minute"}
"""Invoice summaries are appended every minute by default."""

WATERMARK = "1 minute"

@contextmanager
def _shuffle_partitions(spark, n: int | None) -> Iterator[None]:
    """Set the shuffle partition count while a query starts.

    A query copies the session settings when it starts, and a stateful one
    records the count in its checkpoint, so the session is restored right
    after without affecting the query.
    """
    if n is None:
        yield
        return
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, str(n))
    try:
        yield
    finally:
        spark.conf.set(key, before)


def _start(
    writer, trigger: dict | None, name: str | None, state_partitions: int | None = None, spark=None
) -> StreamingQuery:
    writer = writer.trigger(**(trigger or KPI_TRIGGER))
    if name:
        writer = writer.queryName(name)
    with _shuffle_partitions(spark, state_partitions if spark is not None else None):
        return writer.start()


KPI_FIELDS = ("country", "timestamp", "type", "items")
"""Invoice fields the KPIs read; the invoice number is not decoded for them."""


def enriched_stream(
    records: DataFrame, watermark: str | None = WATERMARK, fields: tuple[str, ...] | None = None
) -> DataFrame:
    """Decoded, enriched invoices, watermarked on event time when asked."""
    e = en.enrich(decode_invoices(records, fields=fields))
    return e.withWatermark("timestamp", watermark) if watermark else e


def time_kpi_stream(records: DataFrame, duration: str = "1 minute", slide: str | None = None, watermark: str = WATERMARK) -> DataFrame:
    """Global KPIs per closed window (append mode emits each window once)."""
    return kpis.time_kpis(enriched_stream(records, watermark, KPI_FIELDS), duration, slide)


def country_kpi_stream(records: DataFrame, watermark: str = WATERMARK) -> DataFrame:
    """Per-country KPIs per closed one-minute window."""
    return kpis.country_kpis(enriched_stream(records, watermark, KPI_FIELDS))


def start_json_sink(
    frame: DataFrame,
    output: str,
    checkpoint: str,
    trigger: dict | None = None,
    name: str | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Append rows as JSON files; the sink's commit log lists only committed files.

    A stateful query keeps the session's shuffle partition count in its
    checkpoint for good; ``state_partitions`` gives it another one.
    """
    w = (
        frame.writeStream.format("json")
        .outputMode("append")
        .option("path", output)
        .option("checkpointLocation", checkpoint)
    )
    return _start(w, trigger, name, state_partitions, frame.sparkSession)


def start_time_kpis(records: DataFrame, output: str, checkpoint: str, trigger: dict | None = None, name: str | None = "time_kpis") -> StreamingQuery:
    """Write each closed minute's global KPIs once to a JSON folder."""
    return start_json_sink(time_kpi_stream(records), output, checkpoint, trigger, name)


def start_country_kpis(records: DataFrame, output: str, checkpoint: str, trigger: dict | None = None, name: str | None = "country_kpis") -> StreamingQuery:
    """Write each closed minute's per-country KPIs once to a JSON folder."""
    return start_json_sink(country_kpi_stream(records), output, checkpoint, trigger, name)


def start_sliding_kpis(
    records: DataFrame, output: str, checkpoint: str, length: str = "10 minutes", every: str = "1 minute", trigger: dict | None = None
) -> StreamingQuery:
    """Write each closed sliding window's global KPIs once to a JSON folder."""
    return start_json_sink(time_kpi_stream(records, length, every), output, checkpoint, trigger, "sliding_kpis")


def start_invoice_summary(
    records: DataFrame, output: str | None = None, checkpoint: str | None = None, trigger: dict | None = None
) -> StreamingQuery:
    """Append one summary row per record, untruncated, to the console or a Parquet folder.

    Stateless: nothing is dropped for lateness and repeated records give
    repeated rows.  With ``output`` (and its ``checkpoint``) the rows go to
    a folder that a table can be defined over; otherwise to the console.
    """
    summary = en.summarize(enriched_stream(records, watermark=None))
    if output:
        w = summary.writeStream.format("parquet").option("path", output).option("checkpointLocation", checkpoint)
    else:
        w = summary.writeStream.format("console").option("truncate", "false")
        if checkpoint:
            w = w.option("checkpointLocation", checkpoint)
    return _start(w.outputMode("append"), trigger or SUMMARY_TRIGGER, "invoice_summary")


def start_land_invoices(records: DataFrame, output: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Land every record decoded, with its position, in a Parquet folder, exactly once."""
    landed = decode_invoices(records, keep=("topic", "partition", "offset"))
    w = landed.writeStream.format("parquet").outputMode("append").option("path", output).option(
        "checkpointLocation", checkpoint
    )
    return _start(w, trigger, "land_invoices")


def start_quarantine(
    records: DataFrame, quarantine: str, checkpoint: str, clean: str | None = None, clean_checkpoint: str | None = None, trigger: dict | None = None
) -> list[StreamingQuery]:
    """Divert corrupt records to a quarantine folder; optionally land the rest.

    Quarantine and clean landing are separate file-sink queries with their
    own checkpoints, so each is exactly-once and neither holds the other up.
    """
    good, bad = split_corrupt(records)
    qs = [
        _start(
            bad.writeStream.format("parquet").outputMode("append").option("path", quarantine).option(
                "checkpointLocation", checkpoint
            ),
            trigger,
            "quarantine",
        )
    ]
    if clean:
        qs.append(
            _start(
                good.writeStream.format("parquet").outputMode("append").option("path", clean).option(
                    "checkpointLocation", clean_checkpoint
                ),
                trigger,
                "clean_invoices",
            )
        )
    return qs


def dedupe_stream(records: DataFrame, watermark: str = WATERMARK) -> DataFrame:
    """Records with resent invoices removed: one per invoice number within the watermark.

    Records without an invoice number or event time are left out.  The
    state holds one key per invoice number and is purged once the watermark
    passes its event time, so it stays bounded on an endless stream.
    """
    d = decode_invoices(records, keep=("partition", "offset"))
    d = d.where(F.col("invoice_no").isNotNull() & F.col("timestamp").isNotNull())
    return (
        d.withWatermark("timestamp", watermark)
        .dropDuplicatesWithinWatermark(["invoice_no"])
        .select("invoice_no", "partition", "offset", "country", "timestamp", "type", "items")
    )


def start_dedupe(records: DataFrame, output: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append deduplicated records to a Parquet folder."""
    w = dedupe_stream(records).writeStream.format("parquet").outputMode("append").option("path", output).option(
        "checkpointLocation", checkpoint
    )
    return _start(w, trigger, "dedupe")


def hourly_units_stream(records: DataFrame, watermark: str = WATERMARK) -> DataFrame:
    """Units ordered per event-time hour and product, emitted once the hour closes."""
    d = decode_invoices(records, fields=("timestamp", "items")).withWatermark("timestamp", watermark)
    items = d.select("timestamp", F.explode("items").alias("it")).where(
        F.col("it.SKU").isNotNull() & (F.col("it.quantity") > 0)
    )
    return items.groupBy(F.window("timestamp", "1 hour").alias("h"), F.col("it.SKU").alias("SKU")).agg(
        F.sum(F.col("it.quantity").cast("bigint")).alias("units")
    ).select(F.col("h.start").alias("hour_start"), "SKU", "units")


def rank_top(units: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` products per hour by units, ties by code."""
    w = Window.partitionBy("hour_start").orderBy(F.col("units").desc(), F.col("SKU").asc())
    return units.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k).select(
        "hour_start", "rank", "SKU", "units"
    )


def _idempotent_batches(output: str, fn: Callable[[DataFrame], DataFrame]):
    """A foreachBatch writer that rewrites one folder per batch id.

    A batch replayed after a failure overwrites its own folder, so each
    batch's rows are stored exactly once.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        fn(batch).write.mode("overwrite").parquet(f"{output}/batch={batch_id}")

    return write


def start_top_skus(
    records: DataFrame,
    output: str,
    checkpoint: str,
    k: int = 10,
    trigger: dict | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Rank the ``k`` products with most units in each closed hour.

    All products of an hour leave the aggregation state in the same
    micro-batch (when the watermark passes the hour's end), so ranking
    within each batch ranks whole hours.  The state holds one sum per open
    hour and product, bounded by the catalogue, hence a fixed partition count.
    """
    w = (
        hourly_units_stream(records)
        .writeStream.outputMode("append")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_idempotent_batches(output, lambda b: rank_top(b, k)))
    )
    return _start(w, trigger, "top_skus", state_partitions, records.sparkSession)


def start_country_kpis_upsert(records: DataFrame, table: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep a per-minute, per-country KPI table current, open windows included.

    Update mode emits, each micro-batch, the full current values of the
    (window, country) rows that changed; they replace their old rows in the
    table (see :mod:`tillroll.operators.upsert`).  A replayed batch writes
    the same values again, so the table is unaffected by restarts.
    """
    current = country_kpi_stream(records)

    def merge(batch: DataFrame, batch_id: int) -> None:
        replace_rows(batch, table, ["window_start", "country"])

    w = current.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(merge)
    return _start(w, trigger, "country_kpis_upsert")


def start_invoice_stream_job(
    records: DataFrame,
    output_root: str,
    checkpoint_root: str,
    summary_output: str | None = None,
    kpi_trigger: dict | None = None,
    summary_trigger: dict | None = None,
) -> dict[str, StreamingQuery]:
    """The whole streaming job: summaries plus global and per-country KPI files.

    Three independent queries over one record stream, each with its own
    checkpoint below ``checkpoint_root`` and its own output below
    ``output_root``; summaries go to the console unless ``summary_output``
    names a folder.
    """
    summary = start_invoice_summary(
        records, summary_output, f"{checkpoint_root}/invoice_summary", summary_trigger
    )
    return {
        "invoice_summary": summary,
        "time_kpis": start_time_kpis(records, f"{output_root}/time_kpi", f"{checkpoint_root}/time_kpi", kpi_trigger),
        "country_kpis": start_country_kpis(
            records, f"{output_root}/country_kpi", f"{checkpoint_root}/country_kpi", kpi_trigger
        ),
    }


def wait_for_all(queries: dict[str, StreamingQuery], stop_asked: Callable[[], bool] = lambda: False, poll_s: float = 0.5) -> dict[str, dict[int, int]]:
    """Wait until every query has ended, and report how many records each read in each micro-batch.

    If one fails, the others are stopped and its error is raised.  Once
    ``stop_asked`` is true, all are stopped between micro-batches.
    """
    running, read = dict(queries), {name: {} for name in queries}
    try:
        while running:
            asked = stop_asked()
            for name, q in list(running.items()):
                ended = q.awaitTermination(poll_s / len(running))
                if asked and not ended:
                    ended = stop_when_idle(q)
                read[name] |= {p["batchId"]: p["numInputRows"] for p in q.recentProgress if p["numInputRows"]}
                if ended:
                    if error := q.exception():
                        raise error
                    del running[name]
    finally:
        for q in running.values():
            q.stop()
    return read


def stop_when_idle(query: StreamingQuery) -> bool:
    """Stop a query if no micro-batch runs right now; whether it did."""
    if query.status.get("isTriggerActive"):
        return False
    query.stop()
    return True


def request_stop(query: StreamingQuery, timeout_s: float | None = None, poll_s: float = 0.2) -> None:
    """Stop a query between micro-batches.

    Waits until no trigger is running, then stops, so the last batch is
    committed whole and a restart resumes from its offsets and state.  If
    a trigger starts in between, Spark interrupts it and a restart re-runs
    that batch from its logged offsets, so results stay exactly-once.  Waits
    as long as the batch takes; with ``timeout_s`` it raises ``TimeoutError``
    after so many seconds and leaves the query running.
    """
    deadline = None if timeout_s is None else time.monotonic() + timeout_s
    while query.isActive and query.status.get("isTriggerActive"):
        if deadline is not None and time.monotonic() > deadline:
            raise TimeoutError(f"a micro-batch still runs after {timeout_s} seconds")
        time.sleep(poll_s)
    query.stop()


def run_in_stints(start: Callable[[], StreamingQuery], batches_per_stint: int = 2) -> int:
    """Run a query in stints: stop it between micro-batches, restart it, until it drains.

    ``start`` must start the query on the same checkpoint each time (with an
    ``availableNow`` trigger, so a stint that reaches the end of the input
    ends by itself).  Each stint runs at least ``batches_per_stint`` more
    micro-batches before a graceful stop; offsets and open windows carry
    over through the checkpoint.  Returns the number of stints run.
    """
    stints = 0
    last_batch = -1
    while True:
        q = start()
        stints += 1
        target = last_batch + batches_per_stint
        while q.isActive and (q.lastProgress is None or q.lastProgress["batchId"] < target):
            q.awaitTermination(0.2)
        drained = not q.isActive
        request_stop(q)
        err = q.exception()
        if err:
            raise err
        if q.lastProgress is not None:
            last_batch = q.lastProgress["batchId"]
        if drained:
            break
    return stints
