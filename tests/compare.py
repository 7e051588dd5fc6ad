"""Helpers that compare a Spark result with DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

TABLES = ("invoice_lines", "invoice_messages", "invoice_archive", "country_names")


def duck(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def norm(v, digits: int = 6):
    """A hashable, tolerance-friendly form of a value from Spark or DuckDB."""
    if v is None:
        return None
    if hasattr(v, "asDict"):
        v = v.asDict(recursive=True)
    if isinstance(v, dict):
        return tuple((k, norm(x, digits)) for k, x in v.items())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, digits) for x in v)
    if isinstance(v, bytearray):
        return bytes(v)
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.{digits}g}")
    if isinstance(v, decimal.Decimal):
        return decimal.Decimal(v).normalize()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def diff(df, root: str, sql: str, digits: int = 6) -> str:
    """Empty when the Spark frame and the SQL give the same multiset of rows."""
    s_names, s_rows = spark_rows(df)
    d_names, d_rows = duck(root, sql)
    if [n.lower() for n in s_names] != [n.lower() for n in d_names]:
        return f"columns differ: {s_names} vs {d_names}"
    a = Counter(tuple(norm(v, digits) for v in r) for r in s_rows)
    b = Counter(tuple(norm(v, digits) for v in r) for r in d_rows)
    if a == b:
        return ""
    only_a = list((a - b).elements())[:3]
    only_b = list((b - a).elements())[:3]
    return f"{len(s_rows)} vs {len(d_rows)} rows; spark only {only_a}; sql only {only_b}"
