"""Merged invoice versions, log audits, recommendations and spend projections against plain computations."""

import datetime as dt
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

import bruteforce as bf
from compare import norm
from tillroll.operators import audit, history, ranking, recommend
from tillroll.plans import messages as M
from tillroll.plans.tables import archive, lines, messages


def plain(r):
    items = None if r["items"] is None else [None if i is None else tuple(i) for i in r["items"]]
    return norm((r.country, r.timestamp, r.type, items))


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_merged_history_matches_plain_versions(spark, data_dir, scratch, tables):
    root = f"{data_dir}/{tables}"
    versions, unread = defaultdict(set), 0
    for r in archive(spark, root).collect():
        versions[r.invoice_no].add(plain(r))
    for r in messages(spark, root).collect():
        row = norm(bf.decode(r.value).row())
        unread += row[0] is None
        if row[0] is not None:
            versions[row[0]].add(row[1:])
    found = M.merge_invoice_history(spark, root, f"{scratch}/table", f"{scratch}/unreadable").collect()
    assert sorted(r.invoice_no for r in found) == sorted(versions)
    for r in found:
        held, row = versions[r.invoice_no], plain(r)
        times = [v[1] for v in held if v[1] is not None]
        assert row in held and r.versions == len(held) and row[1] == max(times, default=None)
    assert spark.read.parquet(f"{scratch}/unreadable").count() == unread > 0
    assert spark.read.parquet(f"{scratch}/table").count() == len(found)


def test_merging_rows_twice_changes_nothing(spark, tiny):
    once = archive(spark, tiny)
    count = lambda df: Counter(map(str, df.collect()))
    assert count(history.merge_versions(once)) == count(history.merge_versions(once, once.orderBy("country")))


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_audit_matches_plain_offsets(spark, data_dir, scratch, monkeypatch, tables):
    monkeypatch.setattr(audit, "OFFSETS", 50)
    root = f"{data_dir}/{tables}"
    rows = messages(spark, root).where("partition <> 1 or offset % 17 > 2")
    rows.write.parquet(f"{scratch}/tables/invoice_messages.parquet")
    held, copies = defaultdict(dict), Counter()
    for r in rows.collect():
        held[r.topic, r.partition][r.offset] = r.timestamp
        copies[r.topic, r.partition] += 1
    found = {(r.topic, r.partition): tuple(r)[2:] for r in M.audit_message_log(spark, f"{scratch}/tables", f"{scratch}/gaps").collect()}
    lost = defaultdict(set)
    for r in spark.read.parquet(f"{scratch}/gaps").collect():
        assert r.first_offset <= r.last_offset
        lost[r.topic, r.partition].update(range(r.first_offset, r.last_offset + 1))
    assert set(found) == set(held)
    for key, offsets in held.items():
        first, last, times = min(offsets), max(offsets), sorted(offsets.values())
        silence = max((b - a).total_seconds() for a, b in zip(times, times[1:]))
        assert lost[key] == set(range(first, last + 1)) - set(offsets)
        assert found[key] == (first, last, len(offsets), copies[key] - len(offsets), len(lost[key]), pytest.approx(silence))


def test_ranks_and_running_totals_over_all_tasks(spark):
    rows = [(i, (i * 37) % 11) for i in range(500)]
    found = ranking.rank_all(spark.createDataFrame(rows, "i int, v bigint").repartition(7), [F.desc("v"), F.asc("i")], "v").orderBy("rank").collect()
    total = 0
    for rank, (r, (i, v)) in enumerate(zip(found, sorted(rows, key=lambda x: (-x[1], x[0])), strict=True), 1):
        total += v
        assert tuple(r) == (i, v, rank, total)
    empty = spark.createDataFrame([], "i int, v bigint")
    assert ranking.rank_all(empty, [F.asc("i")], "v").collect() == []


def test_every_open_product_is_recommended_when_few_are_left(spark):
    # Made-up purchases: customer 1 has all products but one, customer 2 only one.
    bought = [(1, s) for s in "abcdefg"] + [(2, "h"), (3, "a"), (3, "h")]
    found = recommend.recommend_products(spark.createDataFrame(bought, "CustomerID bigint, StockCode string")).collect()
    given = defaultdict(set)
    for r in found:
        given[r.CustomerID].add(r.StockCode)
    assert given == {1: {"h"}, 2: set("abcdefg"), 3: set("bcdefg")}
    assert recommend.recommend_products(spark.createDataFrame([], "CustomerID bigint, StockCode string")).collect() == []
