"""Hand-computed expectations on small invoices built by the tests."""

import datetime as dt
from decimal import Decimal as D

import pytest

from tillroll.operators import enrich as en
from tillroll.operators import invoices as inv
from tillroll.operators import kpis
from tillroll.schema import ARCHIVE, SALES_LINE


def t(hms: str) -> dt.datetime:
    h, m, s = hms.split(":")
    sec = float(s)
    return dt.datetime(2024, 1, 1, int(h), int(m), int(sec), round((sec % 1) * 1e6))


# Made-up invoices: orders, returns, an exchange and an empty order around
# minute edges.
INVOICES = [
    (1, "UK", t("10:00:05"), "ORDER", [("70011", "KITE", D("7.25"), 4), ("70012", "STRING", D("0.30"), 5)]),
    (2, "UK", t("10:00:30"), "RETURN", [("70011", "KITE", D("7.25"), 1)]),
    (3, "FR", t("10:00:59.999999"), "ORDER", [("A", "x", D("10.00"), 3)]),
    (4, "FR", t("10:01:00"), "RETURN", [("A", "x", D("10.00"), 2)]),
    (5, "UK", t("10:02:10"), "EXCHANGE", [("B", "y", D("5.00"), 1)]),
    (6, "UK", t("10:03:00"), "ORDER", []),
]

ENRICHED = {
    1: (D("30.50"), 9, 1, 0),
    2: (D("-7.25"), 1, 0, 1),
    3: (D("30.00"), 3, 1, 0),
    4: (D("-20.00"), 2, 0, 1),
    5: (D("-5.00"), 1, 0, 0),
    6: (D("0"), 0, 1, 0),
}


@pytest.fixture()
def invoices(spark):
    return spark.createDataFrame(INVOICES, ARCHIVE)


def test_enrich_values(invoices):
    got = {r.invoice_no: (r.total_cost, r.total_items, r.is_order, r.is_return) for r in en.enrich(invoices).collect()}
    assert got == ENRICHED


def test_enrich_keeps_columns_and_types(invoices):
    e = en.enrich(invoices)
    assert e.columns == ["invoice_no", "country", "timestamp", "type", "items", "total_cost", "total_items", "is_order", "is_return"]
    types = dict(e.dtypes)
    assert types["total_cost"] == "decimal(28,4)"
    assert types["total_items"] == "bigint"
    assert types["is_order"] == types["is_return"] == "tinyint"
    assert en.summarize(e).columns == en.SUMMARY_COLUMNS


def test_time_kpis(invoices):
    rows = {r.window_start.strftime("%H:%M"): r for r in kpis.time_kpis(en.enrich(invoices)).collect()}
    assert sorted(rows) == ["10:00", "10:01", "10:02", "10:03"]
    r = rows["10:00"]
    assert (r.OPM, r.window_end.strftime("%H:%M")) == (2, "10:01")
    assert r.total_sale_volume == pytest.approx(53.25)
    assert r.average_transaction_size == pytest.approx(17.75)
    assert r.rate_of_return == pytest.approx(1 / 3)
    assert (rows["10:01"].OPM, rows["10:01"].rate_of_return) == (0, 1.0)
    assert rows["10:01"].average_transaction_size == pytest.approx(-20.0)
    assert rows["10:02"].total_sale_volume == pytest.approx(-5.0)
    assert rows["10:02"].average_transaction_size is None and rows["10:02"].rate_of_return is None
    assert (rows["10:03"].OPM, rows["10:03"].total_sale_volume, rows["10:03"].rate_of_return) == (1, 0.0, 0.0)


def test_country_kpis(invoices):
    got = {
        (r.window_start.strftime("%H:%M"), r.country): (r.OPM, round(r.total_sale_volume, 6), r.rate_of_return)
        for r in kpis.country_kpis(en.enrich(invoices)).collect()
    }
    assert got == {
        ("10:00", "FR"): (1, 30.0, 0.0),
        ("10:00", "UK"): (1, 23.25, 0.5),
        ("10:01", "FR"): (0, -20.0, 1.0),
        ("10:02", "UK"): (0, -5.0, None),
        ("10:03", "UK"): (1, 0.0, 0.0),
    }


def test_null_parts_give_null_totals(spark):
    rows = [
        (1, "UK", t("10:00:00"), "ORDER", None),
        (2, "UK", t("10:00:00"), "ORDER", [None]),
        (3, "UK", t("10:00:00"), "ORDER", [("A", "x", None, 2)]),
        (4, "UK", t("10:00:00"), "RETURN", [("A", "x", D("1.5"), None)]),
        (5, "UK", None, None, [("A", "x", D("1.5"), -2)]),
    ]
    got = {r.invoice_no: (r.total_cost, r.total_items, r.is_order, r.is_return)
           for r in en.enrich(spark.createDataFrame(rows, ARCHIVE)).collect()}
    assert got == {
        1: (None, None, 1, 0),
        2: (None, None, 1, 0),
        3: (None, 2, 1, 0),
        4: (None, None, 0, 1),
        5: (D("3.0000"), -2, 0, 0),
    }
    k = kpis.time_kpis(en.enrich(spark.createDataFrame(rows, ARCHIVE))).collect()
    assert len(k) == 1 and k[0].OPM == 3 and k[0].total_sale_volume is None and k[0].average_transaction_size is None
    assert k[0].rate_of_return == pytest.approx(0.25)


# Made-up sales lines: a repeated line, a cancellation with a NULL title,
# an invoice mixing signs, and one entered at two times.
LINES = [
    ("100", "A", "mug", 2, t("09:00:00"), D("1.50"), 1, "UK"),
    ("100", "A", "mug", 2, t("09:00:00"), D("1.50"), 1, "UK"),
    ("C101", "B", None, -3, t("09:01:00"), D("2.00"), 2, "FR"),
    ("102", "A", "mug", 1, t("09:02:00"), D("1.50"), 3, "UK"),
    ("102", "B", "bowl", -1, t("09:02:00"), D("2.00"), 3, "UK"),
    ("103", "A", "mug", 0, t("09:03:00"), D("1.50"), None, "UK"),
    ("103", "B", "bowl", 1, t("09:04:00"), D("2.00"), None, "UK"),
]


def _totals(invoices):
    return {
        (r.invoice_no, r.timestamp.strftime("%H:%M"), r.type): (r.total_cost, r.total_items)
        for r in en.enrich(invoices).collect()
    }


def test_build_invoices_default_and_literal(spark):
    lines = spark.createDataFrame(LINES, SALES_LINE)
    assert _totals(inv.build_invoices(lines)) == {
        ("100", "09:00", "ORDER"): (D("6.00"), 4),
        ("C101", "09:01", "RETURN"): (D("-6.00"), 3),
        ("102", "09:02", "ORDER"): (D("1.50"), 1),
        ("102", "09:02", "RETURN"): (D("-2.00"), 1),
        ("103", "09:03", "ORDER"): (D("0.00"), 0),
        ("103", "09:04", "ORDER"): (D("2.00"), 1),
    }
    assert _totals(inv.build_invoices_literal(lines)) == {
        ("100", "09:00", "ORDER"): (D("6.00"), 4),
        ("C101", "09:01", "RETURN"): (D("6.00"), -3),
        ("102", "09:02", "ORDER"): (D("-0.50"), 0),
        ("102", "09:02", "RETURN"): (D("0.50"), 0),
        ("103", "09:03", "ORDER"): (D("2.00"), 1),
        ("103", "09:04", "ORDER"): (D("2.00"), 1),
    }
    assert inv.invoice_dates(lines).count() == 5
    assert inv.invoice_headers(lines).count() == 6


def test_line_costs_equal_built_and_enriched(spark):
    lines = spark.createDataFrame(LINES, SALES_LINE)
    built = en.enrich(inv.build_invoices(lines)).drop("items")
    fast = inv.invoice_costs_from_lines(lines)
    assert sorted(built.collect()) == sorted(fast.select(*built.columns).collect())


def test_items_sorted_nulls_first(spark):
    lines = spark.createDataFrame(
        [("1", "B", "z", 1, t("09:00:00"), D("1"), None, "UK"),
         ("1", "A", None, 2, t("09:00:00"), D("1"), None, "UK"),
         ("1", "A", "a", 2, t("09:00:00"), D("1"), None, "UK")],
        SALES_LINE,
    )
    items = inv.nest_items(lines).collect()[0]["items"]
    assert [(i.SKU, i.title) for i in items] == [("A", None), ("A", "a"), ("B", "z")]


def test_event_time_text(spark):
    rows = [(1, None, t("10:00:05"), None, None), (2, None, t("10:00:59.000001"), None, None), (3, None, None, None, None)]
    got = {r.invoice_no: r.event_time for r in en.event_times(spark.createDataFrame(rows, ARCHIVE)).collect()}
    assert got == {1: "2024-01-01 10:00:05", 2: "2024-01-01 10:00:59.000001", 3: None}


def test_sliding_windows(invoices):
    got = {r.window_start.strftime("%H:%M"): r.OPM for r in kpis.sliding_time_kpis(en.enrich(invoices), 10).collect()}
    # every minute from 09:51 to 10:03 starts a window holding some invoice
    assert len(got) == 13
    assert got["09:54"] == 3 and got["09:51"] == 2 and got["10:03"] == 1


def test_sessions_across_midnight_and_at_the_gap(spark):
    from tillroll.operators.sales import customer_sessions

    def at(day, hms):
        h, m, s = map(int, hms.split(":"))
        return dt.datetime(2024, 1, day, h, m, s)

    # Made-up lines of one customer: a session spanning midnight, then a gap
    # of exactly 30 minutes (a new session) and one just under (same session).
    rows = [
        ("1", "A", "x", 1, at(1, "23:50:00"), D("1"), 7, "UK"),
        ("2", "A", "x", 1, at(2, "00:10:00"), D("1"), 7, "UK"),
        ("2", "B", "x", 1, at(2, "00:10:00"), D("1"), 7, "UK"),
        ("3", "A", "x", 1, at(2, "00:40:00"), D("1"), 7, "UK"),
        ("3", "A", "x", 1, at(2, "01:09:59"), D("1"), 7, "UK"),
        ("4", "A", "x", 1, at(2, "05:00:00"), D("1"), None, "UK"),
    ]
    got = sorted(
        (r.session_start, r.session_end, r.invoices, r.lines)
        for r in customer_sessions(spark.createDataFrame(rows, SALES_LINE)).collect()
    )
    assert got == [
        (at(1, "23:50:00"), at(2, "00:40:00"), 2, 3),
        (at(2, "00:40:00"), at(2, "01:39:59"), 1, 2),
    ]


def test_sample_message_end_to_end(spark):
    import json

    from tillroll.operators import messages as msg
    from tillroll.schema import RECORD

    # Made up for this test, in the feed's format: a 64-bit id and a zoneless time.
    doc = {
        "invoice_no": 9_007_199_254_740_993,
        "country": "Portugal",
        "timestamp": "2024-05-06 07:08:09",
        "type": "ORDER",
        "items": [
            {"SKU": "K7", "title": "PAPER KITE", "unit_price": 12.5, "quantity": 3},
            {"SKU": "K8", "title": "KITE STRING", "unit_price": 0.75, "quantity": 4},
        ],
    }
    rec = spark.createDataFrame([(b"k", json.dumps(doc).encode(), "t", 0, 0, dt.datetime(2024, 5, 6, 7, 8, 10), 0)], RECORD)
    row = en.summarize(en.enrich(msg.decode_invoices(rec))).collect()[0]
    assert tuple(row) == (9_007_199_254_740_993, "Portugal", dt.datetime(2024, 5, 6, 7, 8, 9), D("40.5000"), 7, 1, 0)
    k = kpis.time_kpis(en.enrich(msg.decode_invoices(rec))).collect()[0]
    assert (k.window_start, k.OPM, k.total_sale_volume, k.average_transaction_size, k.rate_of_return) == (
        dt.datetime(2024, 5, 6, 7, 8), 1, 40.5, 40.5, 0.0
    )


def test_cost_beyond_its_type_is_null(spark):
    # Made up for this test: more money than the type can hold.
    row = (1, "UK", t("10:00:00"), "ORDER", [("A", "x", D("99999999999999.9999"), 2_000_000_000)] * 9_000)
    assert en.enrich(spark.createDataFrame([row], ARCHIVE)).collect()[0].total_cost is None
