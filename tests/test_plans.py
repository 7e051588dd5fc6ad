"""Physical-plan checks: no Python evaluation, pruned scans, pushed filters, one parse."""

import pytest

from tillroll.operators.messages import split_corrupt
from tillroll.plans import lines as L
from tillroll.plans import messages as M
from tillroll.plans.tables import messages


def corrupt_records(spark, root):
    """What the quarantine job writes; the job itself returns the written folder."""
    return split_corrupt(messages(spark, root))[1]


def clean_records(spark, root):
    return split_corrupt(messages(spark, root))[0]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_scans_read_only_needed_columns(spark, tiny):
    plan = _plan(L.top_skus_per_hour(spark, tiny))
    assert "ReadSchema: struct<StockCode:string,Quantity:int,InvoiceDate:timestamp>" in plan
    assert "PushedFilters: [IsNotNull(Quantity), GreaterThan(Quantity,0)]" in plan
    plan = _plan(M.messages_time_kpis(spark, tiny))
    assert "ReadSchema: struct<value:binary>" in plan


def test_message_json_parsed_once(spark, tiny):
    for job in (M.messages_time_kpis, M.late_messages, M.dedupe_invoice_messages, corrupt_records, clean_records):
        plan = _plan(job(spark, tiny))
        # a single operator parses, once per row (its condition and result
        # share the parse as one common subexpression)
        parsing = [line for line in plan.split("\n") if "from_json(StructField(" in line]
        assert len(parsing) == 1, job.__name__
        assert parsing[0].lstrip(" +-:").startswith("Project"), job.__name__
