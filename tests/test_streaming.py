"""Streaming jobs: late data, restarts, exactly-once sinks and agreement with batch."""

import datetime as dt
import json
from collections import Counter

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from compare import norm
from tillroll import live
from tillroll.operators import kpis
from tillroll.operators import messages as msg
from tillroll.schema import RECORD, TIME_KPIS
from tillroll.sources.records import stream_log_files
from tillroll.streaming import jobs

DRAIN = {"availableNow": True}
_offset = iter(range(10**6))


def _record(event: str, invoice_no: int, arrival: dt.datetime, value: bytes | None = None):
    # Made-up invoice messages, one order of one unit each.
    doc = {"invoice_no": invoice_no, "country": "UK", "timestamp": event, "type": "ORDER",
           "items": [{"SKU": "A", "title": "mug", "unit_price": 2.5, "quantity": 1}]}
    body = value if value is not None else json.dumps(doc).encode()
    return (str(invoice_no).encode(), body, "invoices", 0, next(_offset), arrival, 0)


def _add_file(spark, folder, rows):
    spark.createDataFrame(rows, RECORD).coalesce(1).write.mode("append").parquet(folder)


def _kpis(spark, folder):
    return {r.window_start.strftime("%H:%M"): r.OPM for r in spark.read.schema(TIME_KPIS).json(folder).collect()}


# Event times of each step; one file per step, one run per file.
STEPS = [
    ["10:00:10", "10:00:50"],
    ["10:01:30", "10:00:20"],
    ["10:03:00"],
    ["10:00:30"],
    ["10:00:40", "10:02:05"],
    ["10:10:00"],
]
WRITTEN_AFTER = [{}, {}, {"10:00": 3, "10:01": 1}, {"10:00": 3, "10:01": 1}, {"10:00": 3, "10:01": 1},
                 {"10:00": 3, "10:01": 1, "10:02": 1, "10:03": 1}]


def test_late_rows_dropped_and_windows_written_once(spark, scratch):
    src, out, ck = f"{scratch}/log", f"{scratch}/out", f"{scratch}/ck"
    n = 0
    for step, events in enumerate(STEPS):
        rows = []
        for e in events:
            n += 1
            rows.append(_record(f"2024-01-01 {e}", n, dt.datetime(2024, 1, 1, 12, step)))
        _add_file(spark, src, rows)
        q = jobs.start_time_kpis(stream_log_files(spark, src), out, ck, DRAIN)
        q.awaitTermination()
        assert _kpis(spark, out) == WRITTEN_AFTER[step], step
    assert spark.read.schema(TIME_KPIS).json(out).count() == 4


def test_resume_between_batches_loses_and_repeats_nothing(spark, scratch):
    src, out, ck = f"{scratch}/log", f"{scratch}/out", f"{scratch}/ck"
    n = 0
    for minute in range(8):
        rows = []
        for s in (5, 25, 45):
            n += 1
            rows.append(_record(f"2024-01-01 10:{minute:02d}:{s:02d}", n, dt.datetime(2024, 1, 1, 12, minute)))
        rows.append(rows[-1])
        _add_file(spark, src, rows)
    runs = 0
    while True:
        q = jobs.start_time_kpis(stream_log_files(spark, src, files_per_trigger=1), out, ck, DRAIN)
        runs += 1
        while q.isActive and (q.lastProgress is None or q.lastProgress["batchId"] < 2 * runs):
            q.awaitTermination(0.2)
        finished = not q.isActive
        jobs.request_stop(q)
        if finished or runs > 20:
            break
    final = spark.read.schema(TIME_KPIS).json(out)
    assert runs > 1
    # events run to 10:07:45, so the watermark closes windows 10:00 to 10:05
    assert final.count() == final.select("window_start").distinct().count() == 6
    assert _kpis(spark, out) == {f"10:{m:02d}": 4 for m in range(6)}


@pytest.fixture(scope="module")
def log(spark, data_dir):
    return f"{data_dir}/sf0.01"


def test_live_job_writes_all_outputs_and_reports_failure(spark, scratch):
    rows = [_record(f"2024-01-01 10:0{i}:00", i, dt.datetime(2024, 1, 1, 10, i, 1)) for i in range(5)]
    _add_file(spark, f"{scratch}/log", rows)
    records = stream_log_files(spark, f"{scratch}/log")
    read = live.run(records, f"{scratch}/out", f"{scratch}/checkpoints", f"{scratch}/summaries", DRAIN)
    assert {name: sum(done.values()) for name, done in read.items()} == {"invoice_summary": 5, "time_kpis": 5, "country_kpis": 5}
    assert spark.read.parquet(f"{scratch}/summaries").count() == 5
    assert set(_kpis(spark, f"{scratch}/out/time_kpi").values()) == {1}
    broken = records.withColumn("value", F.raise_error(F.lit("made-up failure")).cast("binary"))
    with pytest.raises(StreamingQueryException):
        live.run(broken, f"{scratch}/out2", f"{scratch}/checkpoints2", f"{scratch}/summaries2", DRAIN)


def test_console_summary_sink_runs(spark, scratch):
    src = f"{scratch}/log"
    _add_file(spark, src, [_record("2024-01-01 10:00:00", 1, dt.datetime(2024, 1, 1, 10, 0, 5))])
    q = jobs.start_invoice_summary(stream_log_files(spark, src), trigger=DRAIN)
    q.awaitTermination()
    assert q.exception() is None
    assert sum(p["numInputRows"] for p in q.recentProgress) == 1


def test_kafka_backfill_options():
    from tillroll.sources.records import kafka_options

    opts = kafka_options("b:9092", "invoices", "earliest", min_partitions=64, max_offsets_per_trigger=100000)
    assert opts["minPartitions"] == "64" and opts["maxOffsetsPerTrigger"] == "100000"


def test_upsert_stream_updates_open_windows_across_batches(spark, scratch):
    src, table, ck = f"{scratch}/log", f"{scratch}/table", f"{scratch}/ck"

    def rec(event, n, country, arrival_min):
        doc = {"invoice_no": n, "country": country, "timestamp": f"2024-01-01 {event}", "type": "ORDER",
               "items": [{"SKU": "A", "title": "mug", "unit_price": 1.0, "quantity": 1}]}
        return _record("", n, dt.datetime(2024, 1, 1, 12, arrival_min), json.dumps(doc).encode())

    # Made-up records in two arrival batches; the second adds to an open window.
    batches = [[rec("10:00:10", 1, "UK", 0), rec("10:00:20", 2, "FR", 0)],
               [rec("10:00:30", 3, "UK", 1), rec("10:01:00", 4, "UK", 1)]]
    for rows in batches:
        _add_file(spark, src, rows)
        jobs.start_country_kpis_upsert(stream_log_files(spark, src), table, ck, DRAIN).awaitTermination()
    got = {(r.window_start.strftime("%H:%M"), r.country): r.OPM for r in spark.read.parquet(table).collect()}
    assert got == {("10:00", "UK"): 2, ("10:00", "FR"): 1, ("10:01", "UK"): 1}


def test_kpi_streams_follow_the_session(spark, scratch):
    src, out, ck = f"{scratch}/log", f"{scratch}/out", f"{scratch}/ck"
    _add_file(spark, src, [_record("2024-01-01 10:00:00", 1, dt.datetime(2024, 1, 1, 10, 0, 5))])
    before = spark.conf.get("spark.sql.shuffle.partitions")
    jobs.start_time_kpis(stream_log_files(spark, src), out, ck, DRAIN).awaitTermination()
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
    assert f'"spark.sql.shuffle.partitions":"{before}"' in open(f"{ck}/offsets/0").read()


def test_one_run_over_all_steps_filters_against_the_previous_watermark(spark, scratch):
    src, out, ck = f"{scratch}/log", f"{scratch}/out", f"{scratch}/ck"
    n = 0
    for step, events in enumerate(STEPS):
        rows = []
        for e in events:
            n += 1
            rows.append(_record(f"2024-01-01 {e}", n, dt.datetime(2024, 1, 1, 12, step)))
        _add_file(spark, src, rows)
    q = jobs.start_time_kpis(stream_log_files(spark, src, files_per_trigger=1), out, ck, DRAIN)
    q.awaitTermination()
    # within one run the watermark reaches a batch one batch later than across
    # runs, so step 3's 10:00:30 still counts while step 4's 10:00:40 is dropped:
    # which late rows count depends on micro-batch boundaries
    assert _kpis(spark, out)["10:00"] == 4


def test_landing_and_quarantine_exactly_once_across_restarts(spark, scratch):
    src = f"{scratch}/log"
    n = 0
    for minute in range(6):
        rows = []
        for s in (5, 35):
            n += 1
            rows.append(_record(f"2024-01-01 10:{minute:02d}:{s:02d}", n, dt.datetime(2024, 1, 1, 12, minute)))
        # made-up broken message in every file, and a repeated record
        rows.append(_record("", 1000 + minute, dt.datetime(2024, 1, 1, 12, minute), b'{"invoice_no": 7, "items": ['))
        rows.append(rows[0])
        _add_file(spark, src, rows)

    def land():
        return jobs.start_land_invoices(stream_log_files(spark, src, files_per_trigger=1), f"{scratch}/landed", f"{scratch}/ck1", DRAIN)

    def quarantine():
        return jobs.start_quarantine(stream_log_files(spark, src, files_per_trigger=1), f"{scratch}/bad", f"{scratch}/ck2", trigger=DRAIN)[0]

    assert jobs.run_in_stints(land, batches_per_stint=2) > 1
    assert jobs.run_in_stints(quarantine, batches_per_stint=2) > 1
    records = spark.read.schema(RECORD).parquet(src)
    want = Counter(norm(tuple(r)) for r in msg.decode_invoices(records, keep=("topic", "partition", "offset")).collect())
    got = Counter(norm(tuple(r)) for r in spark.read.parquet(f"{scratch}/landed").collect())
    assert got == want and sum(got.values()) == 24
    bad = Counter(tuple(r) for r in spark.read.parquet(f"{scratch}/bad").collect())
    assert bad == Counter(tuple(r) for r in msg.quarantine_corrupt(records).collect())
    assert sum(bad.values()) == 6


def test_dedupe_state_survives_restarts(spark, scratch):
    src = f"{scratch}/log"
    # Made-up records: each invoice is sent again a few seconds later, in the
    # next file, so copies meet only across micro-batches and restarts.
    for minute in range(6):
        rows = [_record(f"2024-01-01 10:{minute:02d}:10", 100 + minute, dt.datetime(2024, 1, 1, 12, minute))]
        if minute:
            rows.append(_record(f"2024-01-01 10:{minute - 1:02d}:10", 100 + minute - 1, dt.datetime(2024, 1, 1, 12, minute, 5)))
        _add_file(spark, src, rows)

    def start():
        return jobs.start_dedupe(stream_log_files(spark, src, files_per_trigger=1), f"{scratch}/out", f"{scratch}/ck", DRAIN)

    assert jobs.run_in_stints(start, batches_per_stint=2) > 1
    ids = [r.invoice_no for r in spark.read.parquet(f"{scratch}/out").collect()]
    assert sorted(ids) == list(range(100, 106))


def test_backlog_is_worked_off_in_steps_of_bounded_size(spark, scratch):
    src, out, ck = f"{scratch}/log", f"{scratch}/out", f"{scratch}/ck"
    for i in range(4):
        _add_file(spark, src, [_record(f"2024-01-01 10:0{i}:00", i, dt.datetime(2024, 1, 1, 10, i, 5))])
    q = jobs.start_time_kpis(stream_log_files(spark, src, bytes_per_trigger=1), out, ck, DRAIN)
    q.awaitTermination()
    steps = [p for p in q.recentProgress if p["numInputRows"]]
    assert len(steps) == 4
    assert spark.read.json(out).count() == 2
