"""JSON message codec for invoices."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions.invoice import event_time_text
from tillroll.schema import invoice_schema

CORRUPT = "_corrupt_record"
"""Name of the field that receives text Spark could not read whole."""

TIME_FORM = r"^\s*\d{4}-\d{1,2}-\d{1,2}[ T]\d{1,2}:\d{1,2}(:\d{1,2}(\.\d+)?)?\s*\S*\s*$"
"""A date and a time of day; numbers, bare times and bare years are no event times."""

DOCUMENT = "tillroll document 5f0c1e9b"
"""Key under which a text is parsed; no message holds it, so text after an invoice can't take its place."""

QUOTED_PRICE = r'("unit_price"\s*:\s*)"(?:[^"\\]|\\.)*"'
"""A price given as text.  Quotes inside JSON texts are escaped, so only keys match."""


def value_text(value: str | Column = "value") -> Column:
    """Message bytes as UTF-8 text; invalid byte sequences become U+FFFD."""
    v = F.col(value) if isinstance(value, str) else value
    return F.make_valid_utf8(v.cast("string"))


def decode_full(text: Column, id_type: str = "long", fields: Sequence[str] | None = None) -> Column:
    """Parse message text into the invoice struct plus ``_corrupt_record``.

    Permissive: a field that is missing, null or does not fit its type is
    NULL while the others stay, and ``_corrupt_record`` then holds the
    text.  Event times must be date-time text and prices bare numbers.  Text
    that is not exactly one JSON object (truncated, empty, an array, followed
    by anything) gives a NULL struct.  Spark's parser keeps the fields it read
    before a truncation, so text it flags is parsed a second time, as a
    plain map, to tell a whole object with an ill-typed field from a broken
    document; only flagged rows pay for that second parse.

    ``fields`` restricts the struct to the invoice fields a job reads, so
    the parser skips the rest (item arrays are the bulk of a message).
    Each kept field has the same value as in a full decode; the corrupt
    text then reflects only the kept fields.
    """
    kept = [f for f in invoice_schema(id_type).fields if fields is None or f.name in fields]
    read = [T.StructField(f.name, T.StringType()) if f.name == "timestamp" else f for f in kept]
    options = {"mode": "PERMISSIVE", "allowSingleQuotes": "false"}
    # in a list that ends with an empty object, text after the invoice is a syntax error or one element too many;
    # true is no price, so it stands for quoted ones
    document = F.concat(F.lit(f'{{"{DOCUMENT}":['), F.regexp_replace(text, F.lit(QUOTED_PRICE), F.lit("$1true")), F.lit(",{}]}"))
    outer = T.StructType([T.StructField(DOCUMENT, T.ArrayType(T.StructType(read))), T.StructField(CORRUPT, T.StringType())])
    parsed = F.from_json(document, outer, options | {"columnNameOfCorruptRecord": CORRUPT})
    whole = F.from_json(document, T.MapType(T.StringType(), T.StringType()), options)
    invoice, misfit = parsed[DOCUMENT][0], parsed[CORRUPT].isNotNull()
    values = {f.name: invoice[f.name] for f in kept}
    if "timestamp" in values:
        given = values["timestamp"]
        values["timestamp"] = F.when(given.rlike(TIME_FORM), given.try_cast("timestamp"))
        misfit = misfit | (given.isNotNull() & values["timestamp"].isNull())
    found = F.struct(*(v.alias(k) for k, v in values.items()), F.when(misfit, text).alias(CORRUPT))
    broken = invoice.isNull() | (F.size(parsed[DOCUMENT]) != 2) | (parsed[CORRUPT].isNotNull() & whole.isNull())
    return F.when(~broken, found)


def decode_value(text: Column, id_type: str = "long", keep_corrupt: bool = False) -> Column:
    """:func:`decode_full` as a single column, optionally without ``_corrupt_record``.

    For whole frames prefer :func:`tillroll.operators.messages.decode_invoices`,
    which guarantees one parse per record however many fields are used.
    """
    decoded = decode_full(text, id_type)
    return decoded if keep_corrupt else decoded.dropFields(CORRUPT)


def encode_invoice(
    invoice_no: str | Column = "invoice_no",
    country: str | Column = "country",
    timestamp: str | Column = "timestamp",
    type_: str | Column = "type",
    items: str | Column = "items",
) -> Column:
    """One UTF-8 JSON document per invoice, as message bytes.

    Event time is written as zoneless UTC text (six fraction digits when
    the microseconds are not zero, so nothing is cut to milliseconds), and
    NULL fields or items as JSON ``null`` rather than being left out.
    """

    def c(x):
        return F.col(x) if isinstance(x, str) else x

    doc = F.struct(
        c(invoice_no).alias("invoice_no"),
        c(country).alias("country"),
        event_time_text(c(timestamp)).alias("timestamp"),
        c(type_).alias("type"),
        c(items).alias("items"),
    )
    return F.to_json(doc, {"ignoreNullFields": "false"}).cast("binary")
