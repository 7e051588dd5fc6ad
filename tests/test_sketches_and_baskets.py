"""Approximate jobs against exact counts, and basket mining against brute force."""

import itertools
import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from compare import duck
from tillroll.operators import baskets as bk
from tillroll.operators import sales
from tillroll.plans import archive as A
from tillroll.plans import lines as L
from tillroll.plans import messages as M
from tillroll.plans.tables import lines as read_lines


@pytest.fixture(params=["sf0.01", "odd"])
def root(request, data_dir):
    return f"{data_dir}/{request.param}"


def test_distinct_customers_within_ten_percent(spark, root):
    got = {r.country: r.customers for r in L.approx_distinct_customers_per_country(spark, root).collect()}
    _, exact = duck(root, "SELECT Country, count(DISTINCT CustomerID) FROM invoice_lines GROUP BY Country")
    assert set(got) == {c for c, _ in exact}
    for country, n in exact:
        assert abs(got[country] - n) <= 0.1 * n, country


def test_distinct_skus_per_minute_within_ten_percent(spark, root):
    got = {r.window_start: r.skus for r in M.approx_distinct_skus_per_minute(spark, root).collect()}
    d = M.decode_invoices(spark, root).where("timestamp IS NOT NULL")
    exact = (
        d.select(F.date_trunc("minute", "timestamp").alias("w"), F.explode_outer("items.SKU").alias("s"))
        .groupBy("w")
        .agg(F.count_distinct("s").alias("n"))
        .collect()
    )
    assert set(got) == {r.w for r in exact}
    for r in exact:
        assert abs(got[r.w] - r.n) <= 0.1 * r.n


def test_value_quantiles_rank_error(spark, root):
    got = {r.country: r for r in A.invoice_value_quantiles(spark, root).collect()}
    costs = {}
    for r in A.enrich_invoices(spark, root).where("total_cost IS NOT NULL").select("country", "total_cost").collect():
        costs.setdefault(r.country, []).append(float(r.total_cost))
    assert set(got) == set(costs)
    for country, values in costs.items():
        values.sort()
        n = len(values)
        assert got[country].invoices == n
        for q, v in ((0.5, got[country].p50), (0.9, got[country].p90), (0.99, got[country].p99)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, (country, q)
            assert min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1, (country, q)


def test_heavy_hitters(spark, root):
    got = {r.StockCode: r.lines for r in L.heavy_hitter_skus(spark, root).collect()}
    _, exact = duck(root, "SELECT StockCode, count(*) FROM invoice_lines GROUP BY StockCode")
    n = sum(c for _, c in exact)
    for code, c in exact:
        if c >= 0.01 * n:
            assert code in got
        if c < 0.009 * n:
            assert code not in got
        if code in got:
            assert abs(got[code] - c) <= 0.001 * n


def test_sample_rate_and_reproducibility(spark, root):
    a = M.sample_invoices_by_country(spark, root)
    rows = a.collect()
    assert len(rows) == len({(r.partition, r.offset) for r in rows})
    assert Counter(map(tuple, rows)) == Counter(map(tuple, M.sample_invoices_by_country(spark, root).collect()))
    per = Counter(r.country for r in rows)
    from tillroll.operators.messages import decode_invoices
    from tillroll.plans.tables import messages

    distinct = decode_invoices(messages(spark, root), keep=("partition", "offset")).where("country IS NOT NULL")
    sizes = {r.country: r["count"] for r in distinct.dropDuplicates(["partition", "offset"]).groupBy("country").count().collect()}
    for country, n in sizes.items():
        assert abs(per.get(country, 0) - 0.01 * n) <= 3 * math.sqrt(0.01 * n) + 1, country


def _all_itemsets(baskets, min_count, universe):
    counts = {}
    for size in range(1, len(universe) + 1):
        for combo in itertools.combinations(sorted(universe), size):
            c = sum(1 for b in baskets if b.issuperset(combo))
            if c >= min_count:
                counts[frozenset(combo)] = c
    return counts


def _made_up_lines(spark):
    import datetime as dt
    import random
    from decimal import Decimal

    from tillroll.schema import SALES_LINE

    # Made-up sales lines: 60 invoices over 7 products, with repeated lines,
    # a cancellation and non-positive quantities that must not enter baskets.
    rng = random.Random(5)
    products = [f"P{i}" for i in range(7)]
    rows = []
    t = dt.datetime(2024, 1, 1)
    for n in range(60):
        picked = rng.sample(products, rng.randint(1, 5))
        for p in picked + picked[:1]:
            rows.append((str(1000 + n), p, "x", rng.randint(1, 3), t, Decimal("1.0"), None, "UK"))
    rows.append(("C999", "P0", "x", -1, t, Decimal("1.0"), None, "UK"))
    rows.append(("2000", "P6", "x", 0, t, Decimal("1.0"), None, "UK"))
    rows.append(("2000", "P5", "x", -2, t, Decimal("1.0"), None, "UK"))
    return spark.createDataFrame(rows, SALES_LINE), products


def test_frequent_itemsets_and_rules_exhaustive(spark):
    lines, products = _made_up_lines(spark)
    baskets = [set(r["items"]) for r in sales.baskets(lines).collect()]
    b = len(baskets)
    assert b == 60
    want = _all_itemsets(baskets, math.ceil(0.01 * b), products)
    got = {tuple(r["items"]): r["freq"] for r in bk.frequent_itemsets(sales.baskets(lines)).collect()}
    assert got == {tuple(sorted(s)): c for s, c in want.items()}
    rules = {(tuple(r.antecedent), r.consequent): r for r in bk.association_rules(sales.baskets(lines)).collect()}
    expected = 0
    for s, c in want.items():
        if len(s) < 2:
            continue
        for y in s:
            ante = s - {y}
            conf = c / want[ante]
            if conf >= 0.2:
                expected += 1
                r = rules[(tuple(sorted(ante)), y)]
                assert r.confidence == pytest.approx(conf)
                assert r.support == pytest.approx(c / b)
                assert r.lift == pytest.approx(conf / (want[frozenset([y])] / b))
    assert len(rules) == expected


def test_itemsets_and_rules_do_not_depend_on_blocks(spark, monkeypatch):
    lines, products = _made_up_lines(spark)
    baskets = [set(r["items"]) for r in sales.baskets(lines).collect()]
    want = _all_itemsets(baskets, math.ceil(0.1 * len(baskets)), products)
    monkeypatch.setattr(bk, "BLOCK", 8)  # seven blocks instead of one
    got = {tuple(r["items"]): r["freq"] for r in bk.frequent_itemsets(sales.baskets(lines), 0.1).collect()}
    assert got == {tuple(sorted(s)): c for s, c in want.items()}
    rules = {(tuple(r.antecedent), r.consequent): r.confidence for r in bk.association_rules(sales.baskets(lines), 0.1, 0.3).collect()}
    expected = {(tuple(sorted(s - {y})), y): c / want[s - {y}] for s, c in want.items() if len(s) > 1 for y in s}
    assert rules == {k: c for k, c in expected.items() if c >= 0.3}


def test_frequent_itemsets_on_real_baskets(spark, tiny):
    import random

    lines = read_lines(spark, tiny)
    baskets = [frozenset(r["items"]) for r in sales.baskets(lines).collect()]
    min_count = math.ceil(0.01 * len(baskets))
    got = {tuple(r["items"]): r["freq"] for r in bk.frequent_itemsets(sales.baskets(lines)).collect()}
    singles = Counter(i for b in baskets for i in b)
    pairs = Counter(p for b in baskets for p in itertools.combinations(sorted(b), 2))
    assert {k: v for k, v in got.items() if len(k) == 1} == {(i,): c for i, c in singles.items() if c >= min_count}
    assert {k: v for k, v in got.items() if len(k) == 2} == {p: c for p, c in pairs.items() if c >= min_count}
    sample = random.Random(3).sample(sorted(got), min(300, len(got)))
    for items in sample:
        assert list(items) == sorted(items)
        assert got[items] == sum(1 for b in baskets if b.issuperset(items))
