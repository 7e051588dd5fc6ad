"""Keyed replacement into a day-partitioned KPI table."""

import shutil
from decimal import Decimal
import pytest
from tillroll.operators import upsert
from tillroll.operators.enrich import enrich
from tillroll.schema import ARCHIVE
import datetime as dt
import os
from collections import Counter

from tillroll.operators.upsert import replace_rows

SCHEMA = "window_start timestamp, window_end timestamp, country string, OPM bigint"


def _rows(spark, table):
    return Counter(tuple(r) for r in spark.read.parquet(table).select("window_start", "country", "OPM").collect())


def test_replace_rows_touches_only_named_keys_and_days(spark, scratch):
    d1, d2 = dt.datetime(2024, 1, 1, 10, 0), dt.datetime(2024, 1, 2, 10, 0)
    m = dt.timedelta(minutes=1)
    table = f"{scratch}/table"
    first = [(d1, d1 + m, "UK", 1), (d1, d1 + m, None, 2), (d1 + m, d1 + 2 * m, "FR", 3), (d2, d2 + m, "UK", 4)]
    replace_rows(spark.createDataFrame(first, SCHEMA), table, ["window_start", "country"])
    assert _rows(spark, table) == Counter({(d1, "UK", 1): 1, (d1, None, 2): 1, (d1 + m, "FR", 3): 1, (d2, "UK", 4): 1})
    day2 = [f for f in os.listdir(f"{table}/day=2024-01-02") if f.endswith(".parquet")]
    second = [(d1, d1 + m, None, 20), (d1, d1 + m, "DE", 5)]
    for _ in range(2):
        replace_rows(spark.createDataFrame(second, SCHEMA), table, ["window_start", "country"])
        assert _rows(spark, table) == Counter(
            {(d1, "UK", 1): 1, (d1, None, 20): 1, (d1, "DE", 5): 1, (d1 + m, "FR", 3): 1, (d2, "UK", 4): 1}
        )
    assert [f for f in os.listdir(f"{table}/day=2024-01-02") if f.endswith(".parquet")] == day2


def _sales(spark, hour, number=1):
    # A made-up order of 2.00 at the given hour.
    row = (number, "UK", dt.datetime(2024, 1, 1, hour), "ORDER", [("A", "x", Decimal("2.00"), 1)])
    return enrich(spark.createDataFrame([row], ARCHIVE))


def test_interrupted_merge_is_finished_before_the_next(spark, scratch, monkeypatch):
    table = f"{scratch}/kpis"
    upsert.create_kpi_table(_sales(spark, 8), table)
    swap = upsert._swap_in

    def die(staged, path):
        raise RuntimeError("stopped before the swap")

    monkeypatch.setattr(upsert, "_swap_in", die)
    with pytest.raises(RuntimeError):
        upsert.merge_kpis(_sales(spark, 9), table, "a")
    monkeypatch.setattr(upsert, "_swap_in", swap)
    assert upsert.merge_kpis(_sales(spark, 10), table, "b")
    assert not upsert.merge_kpis(_sales(spark, 9), table, "a")
    assert sorted(r.window_start.hour for r in upsert.read_kpi_table(spark, table).collect()) == [8, 9, 10]


def test_replace_survives_a_lost_day_folder(spark, scratch, monkeypatch):
    table, keys = f"{scratch}/rows", ["window_start"]
    rows = lambda *hours: spark.createDataFrame([(dt.datetime(2024, 1, 1, h), h) for h in hours], "window_start timestamp, n int")
    upsert.replace_rows(rows(8, 9), table, keys)
    swap = upsert._swap_in

    def die(staged, path):
        shutil.rmtree(f"{path}/day=2024-01-01")  # as if the old day was gone and the new one not yet there
        raise RuntimeError("stopped during the swap")

    monkeypatch.setattr(upsert, "_swap_in", die)
    with pytest.raises(RuntimeError):
        upsert.replace_rows(rows(9), table, keys)
    monkeypatch.setattr(upsert, "_swap_in", swap)
    upsert.replace_rows(rows(10), table, keys)  # from another stream, which knows nothing of the rows that were lost
    assert sorted(r.n for r in spark.read.parquet(table).collect()) == [8, 9, 10]
    upsert.replace_rows(rows(9), table, keys)
    assert sorted(r.n for r in spark.read.parquet(table).collect()) == [8, 9, 10]
