"""Watermark choice, KPI repair, combined sources and product categories against plain computations."""

import datetime as dt
from collections import Counter, defaultdict

import pytest

import bruteforce as bf
from compare import norm
from tillroll.operators import categories, lateness
from tillroll.plans import lines as L
from tillroll.plans import messages as M
from tillroll.plans.tables import lines, messages

DELAYS = (1, 5, 60, 3_600, 14_400)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_watermark_risks_match_a_walk_through_the_log(spark, data_dir, tables):
    root = f"{data_dir}/{tables}"
    arrivals = defaultdict(list)
    for r in messages(spark, root).collect():
        invoice = bf.decode(r.value)
        if invoice.timestamp is not None:
            arrivals[r.timestamp].append((invoice.timestamp, invoice.type))
    late, minutes, latest = defaultdict(list), Counter(), dt.datetime.min
    for arrival in sorted(arrivals):
        latest = max([latest, *(t for t, _ in arrivals[arrival])])
        for t, kind in arrivals[arrival]:
            minute = t.replace(second=0, microsecond=0)
            minutes[minute] += 1
            for delay in DELAYS:
                if latest - t >= dt.timedelta(seconds=delay):
                    late[delay].append((minute, kind))
    expected = []
    for delay in DELAYS:
        damaged = Counter(minute for minute, _ in late[delay])
        lost = sum(n == minutes[minute] for minute, n in damaged.items())
        expected.append((delay, len(late[delay]), sum(kind == "ORDER" for _, kind in late[delay]), len(damaged), lost))
    assert [tuple(r) for r in M.choose_watermark(spark, root, DELAYS).orderBy("delay_seconds").collect()] == expected
    assert expected[0][1] > 0


def test_every_delay_has_a_row_when_nothing_arrived(spark):
    none = spark.createDataFrame([], "arrival timestamp, event_time timestamp, type string")
    assert [tuple(r) for r in lateness.risk_by_delay(none, (5, 60)).collect()] == [(5, 0, 0, 0, 0), (60, 0, 0, 0, 0)]


def test_repair_tells_right_windows_from_wrong_missing_and_doubled_ones(spark):
    schema = "window_start int, country string, OPM int, rate double"
    complete = spark.createDataFrame([(1, "FR", 3, None), (1, None, 2, 0.5), (2, "FR", 1, 0.0), (3, "FR", 4, 0.0), (4, "FR", 1, 0.0)], schema)
    written = spark.createDataFrame([(1, "FR", 3, None), (1, None, 2, 0.5), (2, "FR", 1, None), (4, "FR", 1, 0.0), (4, "FR", 2, 0.0)], schema)
    keys = ("window_start", "country")
    fixed = lateness.repair_windows(written, complete, keys)
    assert {tuple(r)[:2]: r.repaired for r in fixed.collect()} == {(1, "FR"): False, (1, None): False, (2, "FR"): True, (3, "FR"): True, (4, "FR"): True}
    assert sorted(map(str, fixed.drop("repaired").collect())) == sorted(map(str, complete.collect()))
    assert lateness.repair_windows(fixed, complete, keys).where("repaired").isEmpty()


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_combined_sources_hold_every_line_and_each_invoice_once(spark, data_dir, scratch, tables):
    root = f"{data_dir}/{tables}"
    expected = Counter()
    for r in lines(spark, root).collect():
        expected[norm(("lines", r.InvoiceNo, r.InvoiceDate, r.Country, r.StockCode, r.Description, r.Quantity, r.UnitPrice))] += 1
    for r in M.merge_invoice_history(spark, root).collect():
        for item in r["items"] or ():
            if item is not None:
                quantity = -abs(item.quantity) if r.type == "RETURN" and item.quantity is not None else item.quantity
                expected[norm(("invoices", str(r.invoice_no), r.timestamp, r.country, item.SKU, item.title, quantity, item.unit_price))] += 1
    found = M.combine_sales_sources(spark, root, f"{scratch}/table")
    assert Counter(norm(tuple(r)) for r in found.collect()) == expected
    assert spark.read.parquet(f"{scratch}/table").count() == expected.total()


def test_categories_are_what_titles_end_with(spark):
    # Made-up catalogue: patterns and colours vary freely, lunch boxes and trinket boxes are kinds of boxes.
    patterns = [f"{colour} {animal}" for colour in ("RED", "BLUE", "PINK", "TEAL") for animal in ("OWL", "FOX", "BEE", "CAT", "HEN", "DOE", "EMU", "YAK", "APE", "ELK", "COD", "GNU")]
    rows = [(f"{thing}{i}", f"{pattern} {thing}") for thing in ("LUNCH BOX", "TRINKET BOX", "PURSE") for i, pattern in enumerate(patterns)]
    odd = [("a", "red owl purses "), ("b", "BLUE FOX PURSE WITH RED STRAP"), ("c", "POSTAGE"), ("d", None), ("e", " "), ("f", "PURSE"), ("g", "GLASS")]
    found = {r.StockCode: r for r in categories.categorize(spark.createDataFrame(rows + odd, "StockCode string, title string")).collect()}
    assert len(found) == len(rows) + len(odd)
    assert {sku: found[sku].category for sku, _ in odd} == {"a": "PURSE", "b": "PURSE", "c": "OTHER", "d": "OTHER", "e": "OTHER", "f": "PURSE", "g": "OTHER"}
    assert all(found[sku].category == sku.rstrip("0123456789") for sku, _ in rows)
    assert found["a"].products == len(patterns) + 3 and found["d"].products == 4


def test_categories_cover_the_catalogue(spark, sf001):
    found = L.product_categories(spark, sf001).collect()
    sizes = Counter(r.category for r in found)
    assert len(found) == lines(spark, sf001).select("StockCode").distinct().count()
    assert all(r.products == sizes[r.category] for r in found)
    assert sizes["OTHER"] < 0.05 * len(found) and 5 < len(sizes) < 100
