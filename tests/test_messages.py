"""Message-log jobs against plain-Python versions of the same rules."""

import datetime as dt
from collections import Counter, defaultdict

import pytest

import bruteforce as bf
from compare import norm
from tillroll.functions.codec import decode_value, value_text
from tillroll.operators import enrich as en
from tillroll.operators import kpis
from tillroll.operators import messages as msg
from tillroll.plans import messages as plans
from tillroll.schema import RECORD
from tillroll.sources.tables import read_message_log, table_path


def _records(spark, root):
    return read_message_log(spark, table_path(root, "invoice_messages"))


def _local(spark, root):
    return [r.asDict() for r in _records(spark, root).collect()]


def _as_tuple(row):
    items = row["items"]
    if items is not None:
        items = [None if i is None else (i["SKU"], i["title"], i["unit_price"], i["quantity"]) for i in items]
    return (row["invoice_no"], row["country"], row["timestamp"], row["type"], items)


@pytest.fixture(params=["sf0.01", "odd"])
def root(request, data_dir):
    return f"{data_dir}/{request.param}"


@pytest.mark.parametrize("id_type", ["long", "string"])
def test_decode_matches_python_rules(spark, root, id_type):
    recs = _local(spark, root)
    want = Counter(norm(bf.decode(r["value"], id_type).row()) for r in recs)
    got = Counter(norm(_as_tuple(r.asDict())) for r in msg.decode_invoices(_records(spark, root), id_type).collect())
    assert got == want


def test_string_ids_agree_with_long_ids(spark, root):
    recs = _records(spark, root)
    both = recs.select(
        decode_value(value_text("value")).getField("invoice_no").alias("n"),
        decode_value(value_text("value"), "string").getField("invoice_no").alias("s"),
    ).where("n IS NOT NULL")
    assert both.where("CAST(n AS STRING) <> s").count() == 0


def test_quarantine_matches_python_rules(spark, root):
    recs = _local(spark, root)
    want = Counter(
        (r["topic"], r["partition"], r["offset"], bytes(r["value"]).decode("utf-8", "replace"))
        for r in recs
        if r["value"] is not None and bf.decode(r["value"]).corrupt
    )
    got = Counter(tuple(r) for r in msg.quarantine_corrupt(_records(spark, root)).collect())
    assert got == want


# Made-up irregular messages, one change each from a valid invoice.
IRREGULAR = {
    "quoted id": (b'{"invoice_no": "77", "timestamp": "2024-01-01 10:00:00"}', True),
    "prefixed id": (b'{"invoice_no": "C77"}', True),
    "numeric SKU": (b'{"invoice_no": 1, "items": [{"SKU": 123, "title": "a", "unit_price": 1.5, "quantity": 1}]}', False),
    "lower-case key": (b'{"invoice_no": 1, "items": [{"sku": "A"}]}', False),
    "extra key": (b'{"invoice_no": 1, "colour": "red"}', False),
    "NaN title": (b'{"invoice_no": 1, "items": [{"title": NaN}]}', False),
    "NaN price": (b'{"invoice_no": 1, "items": [{"unit_price": NaN, "quantity": 1}]}', True),
    "float quantity": (b'{"invoice_no": 1, "items": [{"unit_price": 1, "quantity": 2.0}]}', True),
    "null items": (b'{"invoice_no": 1, "items": null}', False),
    "null item": (b'{"invoice_no": 1, "items": [null]}', False),
    "zone offset": (b'{"invoice_no": 1, "timestamp": "2024-01-01T10:00:00.123456+01:00"}', False),
    "bad time": (b'{"invoice_no": 1, "timestamp": "soon"}', True),
    "truncated": (b'{"invoice_no": 1, "items": [{"SKU"', True),
    "empty object": (b"{}", False),
    "empty": (b"", False),
    "not an object": (b"[1, 2]", True),
    "items not a list": (b'{"invoice_no": 1, "items": "many"}', True),
    "text after it": (b'{"invoice_no": 1}}', True),
    "another object after it": (b'{"invoice_no": 1} {"invoice_no": 2}', True),
    "a list of two": (b'{"invoice_no": 1},{"invoice_no": 2}', True),
    "a key after it": (b'{"invoice_no": 1},"x":1', True),
    "an invoice key after it": (b'{"invoice_no": 1},"invoice":{"invoice_no": 2}', True),
    "a bracket after it": (b'{"invoice_no": 1}]', True),
    "a closed list after it": (b'{"invoice_no": 1}],"invoice":[{"invoice_no": 2}', True),
    "a comma after it": (b'{"invoice_no": 1},', True),
    "blanks around it": (b' {"invoice_no": 1}\n ', False),
    "invalid utf-8": (b'{"invoice_no": 1, "country": "F\xffR"}', False),
}


def test_irregular_messages(spark):
    rows = [(None, v, "t", 0, i, dt.datetime(2024, 1, 1), 0) for i, (v, _) in enumerate(IRREGULAR.values())]
    recs = spark.createDataFrame(rows, RECORD)
    flagged = {r.offset: r.corrupt for r in msg.with_corrupt_flag(recs).collect()}
    decoded = dict(enumerate(msg.decode_invoices(recs.orderBy("offset")).collect()))
    for i, (name, (value, corrupt)) in enumerate(IRREGULAR.items()):
        assert flagged[i] == corrupt, name
        assert norm(_as_tuple(decoded[i].asDict())) == norm(bf.decode(value).row()), name
    by_name = dict(zip(IRREGULAR, (decoded[i] for i in range(len(IRREGULAR)))))
    assert by_name["numeric SKU"]["items"][0]["SKU"] == "123"
    assert by_name["NaN title"]["items"][0]["title"] == '"NaN"'
    assert by_name["zone offset"]["timestamp"] == dt.datetime(2024, 1, 1, 9, 0, 0, 123456)
    assert by_name["quoted id"]["invoice_no"] is None and by_name["quoted id"]["timestamp"] is not None
    assert by_name["invalid utf-8"]["country"] == "F�R"


def _python_invoices(spark, root):
    out = []
    for r in _local(spark, root):
        d = bf.decode(r["value"])
        cost, _, o, ret = bf.enrich(d.type, d.items)
        out.append((d.timestamp, d.country, cost, o, ret))
    return out


def _same_rows(df, rows):
    assert Counter(norm(tuple(r)) for r in df.collect()) == Counter(norm(r) for r in rows)


def test_messages_time_kpis(spark, root):
    _same_rows(plans.messages_time_kpis(spark, root), bf.kpis(_python_invoices(spark, root)))


def test_messages_country_kpis(spark, root):
    _same_rows(plans.messages_country_kpis(spark, root), bf.kpis(_python_invoices(spark, root), by_country=True))


def test_ten_minute_kpis(spark, root):
    got = plans.time_kpis_ten_minutes(spark, root)
    _same_rows(got, bf.kpis(_python_invoices(spark, root), minutes=10))
    minute = {r.window_start: r.OPM for r in plans.messages_time_kpis(spark, root).collect()}
    for r in got.collect():
        assert r.OPM == sum(v for k, v in minute.items() if r.window_start <= k < r.window_end)


def test_duplicates_and_dedupe(spark, root):
    recs = _local(spark, root)
    groups = defaultdict(list)
    for r in recs:
        n = bf.decode(r["value"]).invoice_no
        if n is not None:
            groups[n].append(r)
    want = {n: (len(g), len({bytes(x["value"]) for x in g})) for n, g in groups.items() if len(g) >= 2}
    got = {r.invoice_no: (r.copies, r.distinct_values) for r in plans.duplicate_invoice_messages(spark, root).collect()}
    assert got == want
    first = {n: min(g, key=lambda x: (x["timestamp"], x["partition"], x["offset"])) for n, g in groups.items()}
    got = {r.invoice_no: (r.partition, r.offset, r.arrival) for r in plans.dedupe_invoice_messages(spark, root).collect()}
    assert got == {n: (x["partition"], x["offset"], x["timestamp"]) for n, x in first.items()}


def test_late_messages(spark, root):
    want = Counter()
    for r in _local(spark, root):
        d = bf.decode(r["value"])
        if d.timestamp is not None and r["timestamp"] > d.timestamp + dt.timedelta(minutes=1):
            delay = (r["timestamp"] - d.timestamp) / dt.timedelta(microseconds=1) / 1e6
            want[norm((r["partition"], r["offset"], d.invoice_no, d.timestamp, r["timestamp"], delay))] += 1
    got = Counter(norm(tuple(r)) for r in plans.late_messages(spark, root).collect())
    assert got == want


def test_batch_and_stream_operators_agree_on_kpi_sums(spark, root):
    e = en.enrich(msg.decode_invoices(_records(spark, root)))
    total = kpis.time_kpis(e).agg({"OPM": "sum"}).collect()[0][0]
    per_country = kpis.country_kpis(e).agg({"OPM": "sum"}).collect()[0][0]
    assert total == per_country


def test_values_that_only_look_like_an_invoice(spark):
    # Made-up message values, each with one fault.
    import datetime as dt

    from tillroll.operators import messages as msg
    from tillroll.schema import RECORD

    good = '{"invoice_no": 1, "timestamp": "2024-01-01 10:00:00", "items": [{"SKU": "A", "unit_price": 2.5, "quantity": 1}]}'
    faults = {
        "seconds": good.replace('"2024-01-01 10:00:00"', "1704103200000"),
        "time only": good.replace("2024-01-01 10", "10"),
        "year only": good.replace("2024-01-01 10:00:00", "2024"),
        "quoted price": good.replace("2.5", '"2.5"'),
        "text after": good + " xyz",
        "two objects": good + good,
        "single quotes": good.replace('"', "'"),
    }
    rows = [(None, v.encode(), k, 0, i, dt.datetime(2024, 1, 1), 0) for i, (k, v) in enumerate({"good": good, **faults}.items())]
    records = spark.createDataFrame(rows, RECORD)
    assert {r.topic for r in msg.quarantine_corrupt(records).collect()} == set(faults)
    found = {r.topic: r for r in msg.decode_invoices(records, keep=("topic",)).collect()}
    assert all(found[k].invoice_no is None for k in ("text after", "two objects", "single quotes"))
    assert all(found[k].timestamp is None and found[k].invoice_no == 1 for k in ("seconds", "time only", "year only"))
    assert found["quoted price"]["items"][0].unit_price is None and found["quoted price"]["items"][0].quantity == 1


def test_quarantine_and_clean_folders_share_out_the_log(spark, sf001, scratch):
    bad = plans.quarantine_corrupt_messages(spark, sf001, f"{scratch}/bad", f"{scratch}/good")
    position = ("topic", "partition", "offset")
    landed = spark.read.parquet(f"{scratch}/good").select(*position).union(spark.read.parquet(f"{scratch}/bad").select(*position))
    log = spark.read.parquet(f"{sf001}/invoice_messages.parquet").select(*position)
    assert Counter(landed.collect()) == Counter(log.collect())
    assert Counter(bad.collect()) == Counter(msg.quarantine_corrupt(spark.read.parquet(f"{sf001}/invoice_messages.parquet")).collect())


def test_quarantine_stages_no_text_of_decoded_records(spark, scratch, monkeypatch):
    from pyspark.sql import functions as F

    from tillroll.plans import messages as plans

    # Made-up records: one whole invoice and one that is cut off.
    values = spark.createDataFrame([(0, '{"invoice_no": 7, "country": "France"}'), (1, '{"invoice_no": 8, "cou')], "offset bigint, text string")
    records = values.select(
        F.lit(None).cast("binary").alias("key"), F.col("text").cast("binary").alias("value"), F.lit("t").alias("topic"),
        F.lit(0).alias("partition"), "offset", F.current_timestamp().alias("timestamp"), F.lit(0).alias("timestampType"),
    )
    records.write.parquet(f"{scratch}/tables/invoice_messages.parquet")
    monkeypatch.setattr(plans, "run_dir", lambda spark, name: f"{scratch}/run")
    found = plans.quarantine_corrupt_messages(spark, f"{scratch}/tables").collect()
    assert [(r.offset, r.raw) for r in found] == [(1, '{"invoice_no": 8, "cou')]
    assert [r.invoice_no for r in spark.read.parquet(f"{scratch}/run/clean").collect()] == [7]
    assert {(r.offset, r.raw is None) for r in spark.read.parquet(f"{scratch}/run/flagged").collect()} == {(0, True), (1, False)}
