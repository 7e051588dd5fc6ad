"""Schemas of the three raw forms of invoice data and of the KPI outputs."""

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 4)
"""Unit prices: exact decimals, never binary floats."""

INVOICE_COST = T.DecimalType(28, 4)
"""Per-invoice money value: the exact sum of quantity x unit price."""

ITEM = T.StructType(
    [
        T.StructField("SKU", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("unit_price", MONEY),
        T.StructField("quantity", T.IntegerType()),
    ]
)
ITEMS = T.ArrayType(ITEM, containsNull=True)


def invoice_schema(id_type: str = "long") -> T.StructType:
    """The nested invoice carried in each message value.

    ``id_type="long"`` reads invoice numbers as 64-bit integers (quoted
    numbers do not fit and become NULL); ``id_type="string"`` keeps any JSON
    scalar as text so prefixed numbers such as ``C123`` survive.
    """
    id_field = {"long": T.LongType(), "string": T.StringType()}[id_type]
    return T.StructType(
        [
            T.StructField("invoice_no", id_field),
            T.StructField("country", T.StringType()),
            T.StructField("timestamp", T.TimestampType()),
            T.StructField("type", T.StringType()),
            T.StructField("items", ITEMS),
        ]
    )


RECORD = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)
"""A message-log record, with the columns a Kafka source yields."""

SALES_LINE = T.StructType(
    [
        T.StructField("InvoiceNo", T.StringType()),
        T.StructField("StockCode", T.StringType()),
        T.StructField("Description", T.StringType()),
        T.StructField("Quantity", T.IntegerType()),
        T.StructField("InvoiceDate", T.TimestampType()),
        T.StructField("UnitPrice", MONEY),
        T.StructField("CustomerID", T.LongType()),
        T.StructField("Country", T.StringType()),
    ]
)
"""One row per line of the flat sales export."""

ARCHIVE = invoice_schema("long")
"""Invoices landed earlier in nested form."""

TIME_KPIS = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("OPM", T.LongType()),
        T.StructField("total_sale_volume", T.DoubleType()),
        T.StructField("average_transaction_size", T.DoubleType()),
        T.StructField("rate_of_return", T.DoubleType()),
    ]
)

COUNTRY_KPIS = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("country", T.StringType()),
        T.StructField("OPM", T.LongType()),
        T.StructField("total_sale_volume", T.DoubleType()),
        T.StructField("rate_of_return", T.DoubleType()),
    ]
)
