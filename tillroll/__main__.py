"""Run one job over a folder of tables and write its result.

    python -m tillroll lines.country_daily_sales /data/tables /data/out/daily
    python -m tillroll messages.messages_time_kpis /data/tables /data/out/kpis --format json

The job is named ``module.function`` within :mod:`tillroll.plans`.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tillroll", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="module.function in tillroll.plans, e.g. lines.country_daily_sales")
    parser.add_argument("tables", help="folder holding invoice_lines/invoice_messages/invoice_archive .parquet")
    parser.add_argument("output", help="folder to write the result to")
    parser.add_argument("--format", default="parquet", help="output file format (default parquet)")
    args = parser.parse_args(argv)
    module, _, name = args.job.rpartition(".")
    job = getattr(importlib.import_module(f"tillroll.plans.{module}"), name)
    spark = SparkSession.builder.appName(f"tillroll {args.job}").getOrCreate()
    job(spark, args.tables).write.mode("errorifexists").format(args.format).save(args.output)


if __name__ == "__main__":
    main()
