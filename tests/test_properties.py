"""Properties over generated invoices: round trips, additivity, partition independence."""

import datetime as dt
from collections import Counter
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from compare import norm
from tillroll.operators import enrich as en
from tillroll.operators import invoices as inv
from tillroll.operators import kpis
from tillroll.operators import messages as msg
from tillroll.schema import ARCHIVE, SALES_LINE

BASE = dt.datetime(2024, 1, 1, 10, 0)
texts = st.one_of(st.none(), st.text(alphabet="ABCabc é'\"\\", max_size=6))
prices = st.one_of(st.none(), st.decimals(min_value=-1000, max_value=1000, places=4, allow_nan=False))
quantities = st.one_of(st.none(), st.integers(min_value=-50, max_value=50))
items = st.one_of(st.none(), st.lists(st.one_of(st.none(), st.tuples(texts, texts, prices, quantities)), max_size=4))
times = st.one_of(st.none(), st.integers(min_value=0, max_value=10 * 60 * 1_000_000).map(lambda us: BASE + dt.timedelta(microseconds=us)))
# Generated invoices, made up for the test.
invoices = st.lists(
    st.tuples(
        st.one_of(st.none(), st.integers(min_value=-(2**63), max_value=2**63 - 1)),
        st.one_of(st.none(), st.sampled_from(["UK", "FR", "uk", " UK"])),
        times,
        st.one_of(st.none(), st.sampled_from(["ORDER", "RETURN", "EXCHANGE", "Order"])),
        items,
    ),
    min_size=1,
    max_size=40,
)
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


def _bag(df):
    return Counter(norm(tuple(r)) for r in df.collect())


@SETTINGS
@given(rows=invoices)
def test_decode_inverts_encode(spark, rows):
    archive = spark.createDataFrame(rows, ARCHIVE)
    records = inv.invoice_records(archive).select(
        "key", "value", F.lit("t").alias("topic"), F.lit(0).alias("partition"), F.lit(0).cast("bigint").alias("offset"),
        F.lit(BASE).alias("timestamp"), F.lit(0).alias("timestampType"),
    )
    assert _bag(msg.decode_invoices(records)) == _bag(archive)
    assert msg.quarantine_corrupt(records).count() == 0


@SETTINGS
@given(rows=invoices)
def test_country_kpis_add_up_and_ignore_partitioning(spark, rows):
    e = en.enrich(spark.createDataFrame(rows, ARCHIVE))
    total = {r.window_start: (r.OPM, r.total_sale_volume) for r in kpis.time_kpis(e).collect()}
    per = {}
    for r in kpis.country_kpis(e).collect():
        o, v = per.get(r.window_start, (0, None))
        per[r.window_start] = (o + r.OPM, v if r.total_sale_volume is None else (v or 0.0) + r.total_sale_volume)
    assert set(per) == set(total)
    for k, (o, v) in total.items():
        assert per[k][0] == o
        assert (v is None) == (per[k][1] is None)
        if v is not None:
            assert abs(per[k][1] - v) <= 1e-6 * max(1.0, abs(v))
    assert _bag(kpis.time_kpis(e.repartition(7))) == _bag(kpis.time_kpis(e.coalesce(1)))
    assert _bag(kpis.sliding_time_kpis(e.repartition(5), 10)) == _bag(kpis.sliding_time_kpis(e, 10))


lines = st.lists(
    st.tuples(
        st.sampled_from(["1", "2", "C3", "A4"]),
        st.sampled_from(["P1", "P2", "POST"]),
        texts,
        st.integers(min_value=-5, max_value=5),
        st.sampled_from([BASE, BASE + dt.timedelta(minutes=1)]),
        st.sampled_from([Decimal("0"), Decimal("1.25"), Decimal("3.5")]),
        st.one_of(st.none(), st.integers(min_value=1, max_value=3)),
        st.sampled_from(["UK", "FR", "uk"]),
    ),
    min_size=1,
    max_size=40,
)


@SETTINGS
@given(rows=lines)
def test_every_line_lands_in_exactly_one_built_invoice(spark, rows):
    df = spark.createDataFrame(rows, SALES_LINE)
    built = inv.build_invoices(df)
    assert built.select(F.sum(F.size("items"))).collect()[0][0] == len(rows)
    enriched = en.enrich(built).collect()
    assert all(r.total_cost <= 0 for r in enriched if r.type == "RETURN")
    assert all(r.total_cost >= 0 for r in enriched if r.type == "ORDER")
    fast = inv.invoice_costs_from_lines(df)
    assert _bag(en.enrich(built).drop("items")) == _bag(fast.select(*en.enrich(built).drop("items").columns))
    literal = inv.build_invoices_literal(df)
    headers = inv.invoice_headers(df)
    assert literal.count() == headers.count()


def _python_sessions(rows, gap=dt.timedelta(minutes=30)):
    by_customer = {}
    for inv_no, t, cust in rows:
        by_customer.setdefault(cust, []).append((t, inv_no))
    out = Counter()
    for cust, acts in by_customer.items():
        acts.sort()
        start = last = None
        invoices, lines_n = set(), 0
        for t, inv_no in acts:
            if last is not None and t - last >= gap:
                out[(cust, start, last + gap, len(invoices), lines_n)] += 1
                start, invoices, lines_n = None, set(), 0
            start = t if start is None else start
            last = t
            invoices.add(inv_no)
            lines_n += 1
        out[(cust, start, last + gap, len(invoices), lines_n)] += 1
    return out


MIDNIGHT = dt.datetime(2024, 1, 1, 23, 0)
# Generated customer timelines, made up for the test: gaps near the 30-minute
# edge, many crossing midnight.
timelines = st.lists(
    st.tuples(
        st.sampled_from(["1", "2", "3"]),
        st.integers(min_value=0, max_value=3),
        st.lists(st.sampled_from([0, 60, 29 * 60 + 59, 30 * 60, 30 * 60 + 1, 45 * 60, 3 * 3600]), min_size=1, max_size=12),
    ),
    min_size=1,
    max_size=4,
)


@SETTINGS
@given(spec=timelines)
def test_sessions_match_a_plain_sessionizer(spark, spec):
    from tillroll.operators.sales import customer_sessions

    rows = []
    for inv_no, cust, gaps in spec:
        t = MIDNIGHT
        for g in gaps:
            t = t + dt.timedelta(seconds=g)
            rows.append((inv_no, t, cust))
    lines_df = spark.createDataFrame(
        [(n, "A", "x", 1, t, Decimal("1"), c, "UK") for n, t, c in rows], SALES_LINE
    )
    got = Counter(tuple(r) for r in customer_sessions(lines_df).collect())
    assert got == _python_sessions(rows)
