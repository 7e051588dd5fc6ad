"""What a change in sales from one day to the next is made of."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.sales import line_value


def change_drivers(lines: DataFrame) -> DataFrame:
    """Each country's change in sales against the day before, split into range, volume and price.

    Products sold on one of both days only make up the range effect.  For the
    others, the change in units at the old average price is the volume effect,
    and the rest of their change is the price effect.  Lines with a quantity or
    price of 0 or less don't count.  Days without sales get a row if the day
    before had some.  Each line is counted for its own day and for the next, in
    sums that Spark combines before the one shuffle by product.
    """
    sold = lines.where("Quantity > 0 and UnitPrice > 0").withColumn("day", F.to_date("InvoiceDate"))
    first, last = (sold.select(f("day")).scalar() for f in (F.min, F.max))
    dealt = sold.select(
        F.col("Country").alias("country"), "StockCode", F.col("Quantity").cast("bigint").alias("units"), line_value().alias("revenue"),
        "day", F.explode(F.array(F.lit(0), F.lit(1))).alias("later"),
    )
    sums = [F.sum(F.when(F.col("later") == later, F.col(c))).alias(f"{c}{1 - later}") for later in (0, 1) for c in ("units", "revenue")]
    products = dealt.groupBy("country", F.date_add("day", F.col("later")).alias("day"), "StockCode").agg(*sums)

    now, before = (F.coalesce(c, F.lit(0).cast("decimal(38,4)")) for c in ("revenue1", "revenue0"))
    stayed = F.col("units1").isNotNull() & F.col("units0").isNotNull()
    volume = (F.col("units1") - F.col("units0")) * F.col("revenue0").cast("double") / F.col("units0")
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("decimal(38,4)")
    days = products.where((F.col("day") > first) & (F.col("day") <= last)).groupBy("country", "day").agg(
        total(now).alias("sales"),
        total(now - before).alias("change"),
        total(F.when(~stayed, now - before)).alias("range_effect"),
        F.coalesce(F.round(F.sum(F.when(stayed, volume)), 4), F.lit(0.0)).alias("volume_effect"),
    )
    price = (F.col("change") - F.col("range_effect")).cast("double") - F.col("volume_effect")
    return days.withColumn("price_effect", F.round(price, 4))
