"""Plain-Python versions of decoding, enrichment and KPIs, for cross-checks.

They follow the message rules directly (Python's json module reads bare
NaN and Infinity as the feed writes them) and share no code with the
Spark operators.
"""

from __future__ import annotations

import datetime as dt
import decimal
import json
import math
import re
from collections import defaultdict

UTC = dt.timezone.utc
_TS = re.compile(
    r"^\s*(\d{4})-(\d{1,2})-(\d{1,2})"
    r"(?:[ T](\d{1,2}):(\d{1,2})(?::(\d{1,2})(?:\.(\d{1,9}))?)?)?"
    r"\s*(Z|[+-]\d{2}(?::?\d{2})?)?\s*$"
)


class Decoded:
    __slots__ = ("invoice_no", "country", "timestamp", "type", "items", "corrupt")

    def __init__(self):
        self.invoice_no = self.country = self.timestamp = self.type = self.items = None
        self.corrupt = False

    def row(self):
        return (self.invoice_no, self.country, self.timestamp, self.type, self.items)


def _text(v, bad):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, float) and (math.isnan(v) or math.isinf(v)):
        return '"' + ("NaN" if math.isnan(v) else ("Infinity" if v > 0 else "-Infinity")) + '"'
    if isinstance(v, (int, float)):
        return str(v)
    return json.dumps(v, separators=(",", ":"))


def _ts(v, bad):
    if v is None:
        return None
    if not isinstance(v, str):
        bad.append(1)
        return None
    m = _TS.match(v)
    if not m or m[4] is None:
        bad.append(1)
        return None
    y, mo, d, h, mi, s, frac, zone = m.groups()
    micros = int((frac or "0")[:6].ljust(6, "0"))
    t = dt.datetime(int(y), int(mo), int(d), int(h or 0), int(mi or 0), int(s or 0), micros)
    if zone and zone != "Z":
        sign = 1 if zone[0] == "+" else -1
        digits = zone[1:].replace(":", "")
        off = dt.timedelta(hours=int(digits[:2]), minutes=int(digits[2:4] or 0))
        t = t - sign * off
    return t


def _int(v, bits, bad):
    if v is None:
        return None
    if isinstance(v, int) and not isinstance(v, bool) and -(2 ** (bits - 1)) <= v < 2 ** (bits - 1):
        return v
    bad.append(1)
    return None


def _price(v, bad):
    if v is None:
        return None
    try:
        if isinstance(v, bool):
            raise ValueError
        d = decimal.Decimal(str(v)) if isinstance(v, (int, float)) else None
        if d is None or not d.is_finite():
            raise ValueError
        d = d.quantize(decimal.Decimal("0.0001"), rounding=decimal.ROUND_HALF_UP)
        if abs(d) >= decimal.Decimal(10) ** 14:
            raise ValueError
        return d
    except (ValueError, decimal.InvalidOperation):
        bad.append(1)
        return None


def decode(value: bytes | None, id_type: str = "long") -> Decoded:
    out = Decoded()
    if value is None:
        return out
    text = bytes(value).decode("utf-8", errors="replace")
    if text.strip() == "":
        out.corrupt = text != ""
        return out
    try:
        obj = json.loads(text)
    except ValueError:
        out.corrupt = True
        return out
    if not isinstance(obj, dict):
        out.corrupt = True
        return out
    bad: list = []
    if id_type == "long":
        out.invoice_no = _int(obj.get("invoice_no"), 64, bad)
    else:
        out.invoice_no = _text(obj.get("invoice_no"), bad)
    out.country = _text(obj.get("country"), bad)
    out.timestamp = _ts(obj.get("timestamp"), bad)
    out.type = _text(obj.get("type"), bad)
    items = obj.get("items")
    if items is None:
        out.items = None
    elif not isinstance(items, list):
        bad.append(1)
    else:
        parsed = []
        for it in items:
            if it is None:
                parsed.append(None)
            elif not isinstance(it, dict):
                bad.append(1)
                parsed.append(None)
            else:
                parsed.append(
                    (
                        _text(it.get("SKU"), bad),
                        _text(it.get("title"), bad),
                        _price(it.get("unit_price"), bad),
                        _int(it.get("quantity"), 32, bad),
                    )
                )
        out.items = parsed
    out.corrupt = bool(bad)
    return out


def enrich(inv_type, items):
    """(total_cost, total_items, is_order, is_return) of one invoice."""
    if items is None or any(it is None or it[3] is None or it[2] is None for it in items):
        cost = None
    else:
        cost = sum((decimal.Decimal(it[3]) * it[2] for it in items), decimal.Decimal(0))
        cost = cost if inv_type == "ORDER" else -cost
    if items is None or any(it is None or it[3] is None for it in items):
        units = None
    else:
        units = sum(it[3] for it in items)
    return cost, units, int(inv_type == "ORDER"), int(inv_type == "RETURN")


def window_start(t: dt.datetime, minutes: int) -> dt.datetime:
    epoch = dt.datetime(1970, 1, 1)
    secs = int((t - epoch).total_seconds() // (minutes * 60)) * minutes * 60
    return epoch + dt.timedelta(seconds=secs)


def kpis(invoices, minutes=1, by_country=False, slide_windows=1):
    """KPI rows from (timestamp, country, cost, is_order, is_return) tuples."""
    acc = defaultdict(lambda: [0, 0, None])
    for ts, country, cost, o, r in invoices:
        if ts is None:
            continue
        first = window_start(ts, 1 if slide_windows > 1 else minutes)
        for k in range(slide_windows):
            start = first - dt.timedelta(minutes=k)
            key = (start, country) if by_country else (start,)
            a = acc[key]
            a[0] += o
            a[1] += r
            if cost is not None:
                a[2] = cost if a[2] is None else a[2] + cost
    rows = []
    for key, (o, r, net) in acc.items():
        n = o + r
        vol = None if net is None else float(net)
        end = key[0] + dt.timedelta(minutes=minutes)
        ats = None if (n == 0 or vol is None) else vol / n
        rate = None if n == 0 else r / n
        if by_country:
            rows.append((key[0], end, key[1], o, vol, rate))
        else:
            rows.append((key[0], end, o, vol, ats, rate))
    return rows
