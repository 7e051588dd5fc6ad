"""Invariants of the segment, score, forecast and anomaly jobs."""

import datetime as dt

from tillroll.__main__ import main
from tillroll.plans import lines as L


def test_command_line_runs_a_job(spark, sf001, scratch):
    main(["lines.country_daily_sales", sf001, f"{scratch}/daily"])
    assert spark.read.parquet(f"{scratch}/daily").count() == L.country_daily_sales(spark, sf001).count()
