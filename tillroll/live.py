"""Run the live invoice stream: read a Kafka topic, write summaries and KPI files, and wait.

    PYTHONPATH=. spark-submit --packages org.apache.spark:spark-sql-kafka-0-10_2.13:4.1.2 tillroll/live.py \\
        --servers broker:9092 --topic invoices --output /data/kpi --checkpoints /data/checkpoints/kpi

To stop it from anywhere, between micro-batches, so that it can be started again:

    PYTHONPATH=. spark-submit tillroll/live.py --stop --checkpoints /data/checkpoints/kpi
"""

from __future__ import annotations

import argparse
import uuid

from pyspark.sql import DataFrame, SparkSession

from tillroll.session import make_folder, matches, path_exists, remove_own, use_utc
from tillroll.sources.records import stream_kafka
from tillroll.streaming import jobs

RUNS = "_runs"
"""Folder below the checkpoints where each running job has one of its own, in which it looks for requests."""


def run(records: DataFrame, output: str, checkpoints: str, summaries: str | None = None, trigger: dict | None = None) -> dict[str, dict[int, int]]:
    """Start the three queries over a record stream and wait until they end or :func:`stop` is called.

    Returns how many records each query read in each of its micro-batches.  A
    query that fails stops the others, and its error is raised.
    """
    spark, own = records.sparkSession, f"{checkpoints}/{RUNS}/{uuid.uuid4().hex}"
    make_folder(spark, own)
    try:
        started = jobs.start_invoice_stream_job(records, output, checkpoints, summaries, trigger, trigger)
        return jobs.wait_for_all(started, lambda: path_exists(spark, f"{own}/stop"))
    finally:
        remove_own(spark, own)


def stop(spark: SparkSession, checkpoints: str) -> int:
    """Ask the jobs that run on these checkpoints to stop; returns how many there are.

    Every query finishes its micro-batch first.  The next start on the same
    folders goes on from there, with the minutes that were still open.
    """
    running = matches(spark, f"{checkpoints}/{RUNS}/*")
    for own in running:
        make_folder(spark, f"{own}/stop")
    return len(running)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tillroll.live", description=__doc__.splitlines()[0])
    parser.add_argument("--servers", help="Kafka bootstrap servers")
    parser.add_argument("--topic", help="topic that carries the invoice messages")
    parser.add_argument("--output", help="folder for the KPI files")
    parser.add_argument("--checkpoints", required=True, help="folder from which a restart resumes; keep it between runs")
    parser.add_argument("--summaries", help="folder for invoice summaries (default: the console)")
    parser.add_argument("--from", dest="start", default="latest", choices=("latest", "earliest"), help="where the first run starts")
    parser.add_argument("--max-offsets", type=int, help="most records of one micro-batch")
    parser.add_argument("--stop", action="store_true", help="stop the job that runs on these checkpoints, and nothing else")
    args = parser.parse_args(argv)
    if args.stop:
        running = stop(SparkSession.builder.appName("tillroll live stop").getOrCreate(), args.checkpoints)
        print(f"asked {running} running job(s) to stop")
        return
    if not (args.servers and args.topic and args.output):
        parser.error("--servers, --topic and --output are required")
    spark = SparkSession.builder.appName(f"tillroll live {args.topic}").getOrCreate()
    use_utc(spark)
    records = stream_kafka(spark, args.servers, args.topic, args.start, max_offsets_per_trigger=args.max_offsets)
    run(records, args.output, args.checkpoints, args.summaries)


if __name__ == "__main__":
    main()
