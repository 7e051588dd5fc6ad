"""Analytics over flat sales lines.

All of these are aggregations that Spark combines map-side before the
shuffle; none gathers a customer's or product's lines in one place except
where the result itself is per-entity and ordered (sessions, running totals),
and then only pre-aggregated rows are gathered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.ranking import rank_all

MICROS_PER_DAY = 86_400_000_000


def line_value() -> F.Column:
    """Exact money of one line: quantity x unit price."""
    return F.col("Quantity") * F.col("UnitPrice")


def is_cancellation() -> F.Column:
    """Cancellation invoices carry an upper-case ``C`` prefix."""
    return F.col("InvoiceNo").startswith("C")


def country_daily_sales(lines: DataFrame) -> DataFrame:
    """Lines, invoices, signed units and exact net sales per UTC day and country."""
    return lines.groupBy(F.to_date("InvoiceDate").alias("day"), F.col("Country").alias("country")).agg(
        F.count("*").alias("lines"),
        F.count_distinct("InvoiceNo").alias("invoices"),
        F.sum(F.col("Quantity").cast("bigint")).alias("units"),
        F.sum(line_value()).cast("decimal(38,4)").alias("net_sales"),
    )


def country_cumulative_sales(daily: DataFrame) -> DataFrame:
    """Running total of each country's net sales, day by day.

    The window gathers one pre-aggregated row per country and day, so its
    size is bounded by the calendar, not by the number of lines.
    """
    w = Window.partitionBy("country").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.select(
        "country", "day", "net_sales", F.sum("net_sales").over(w).cast("decimal(38,4)").alias("cumulative_sales")
    )


def cancelled_invoices(lines: DataFrame) -> DataFrame:
    """Lines, units, exact value and first time of every cancellation invoice."""
    return (
        lines.where(is_cancellation())
        .groupBy(F.col("InvoiceNo").alias("invoice_no"))
        .agg(
            F.count("*").alias("lines"),
            F.sum(F.col("Quantity").cast("bigint")).alias("units"),
            F.sum(line_value()).cast("decimal(38,4)").alias("value"),
            F.min("InvoiceDate").alias("first_time"),
        )
    )


def customer_rfm(lines: DataFrame) -> DataFrame:
    """Recency (days before the table's last invoice), frequency and monetary value.

    The table-wide latest time is a scalar subquery, evaluated once and
    inlined, rather than a join.
    """
    latest = lines.select(F.max("InvoiceDate")).scalar()
    known = lines.where(F.col("CustomerID").isNotNull())
    per = known.groupBy("CustomerID").agg(
        F.max("InvoiceDate").alias("last_time"),
        F.count_distinct(F.when(~is_cancellation(), F.col("InvoiceNo"))).alias("frequency"),
        F.sum(line_value()).cast("decimal(38,4)").alias("monetary"),
    )
    recency = F.floor((F.unix_micros(latest) - F.unix_micros("last_time")) / F.lit(MICROS_PER_DAY)).cast("int")
    return per.select("CustomerID", recency.alias("recency_days"), "frequency", "monetary")


def customer_cohorts(lines: DataFrame) -> DataFrame:
    """Daily retention by cohort (the UTC day of a customer's first purchase).

    Each customer's set of active days is bounded by the calendar span, so
    one aggregation per customer yields both the cohort day and the
    activity; a second aggregation counts customers per cohort and offset.
    """
    days = (
        lines.where(F.col("CustomerID").isNotNull())
        .groupBy("CustomerID")
        .agg(F.collect_set(F.to_date("InvoiceDate")).alias("days"))
    )
    spread = days.select(F.array_min("days").alias("cohort_day"), F.explode("days").alias("day"))
    active = spread.groupBy(
        "cohort_day", F.datediff("day", "cohort_day").cast("int").alias("day_offset")
    ).agg(F.count("*").alias("active"))
    size = F.max(F.when(F.col("day_offset") == 0, F.col("active"))).over(Window.partitionBy("cohort_day"))
    return active.select("cohort_day", "day_offset", size.alias("cohort_size"), "active")


def customer_sessions(lines: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Shopping sessions per customer, split by at least ``gap_minutes`` of inactivity.

    A session is a maximal run of a customer's distinct invoice times, each
    less than the gap after the previous one; it ends ``gap`` after its last
    time.  To keep a customer with a large share of all invoices from landing
    in one task, the timeline is cut into UTC days:

    1. lines are reduced to distinct (customer, invoice, time) rows, and
       partial sessions are found within each (customer, day);
    2. partial sessions, one row each, are merged across day edges when the
       next starts less than the gap after the previous ends; partials of a
       day are at least the gap apart, so a customer has at most
       ``1440 / gap_minutes`` of them per day, a bound set by the calendar;
    3. rows are mapped to their merged session and counted per session, a
       key that spreads a heavy customer's rows over many tasks.
    """
    gap = F.make_interval(mins=F.lit(gap_minutes))
    acts = (
        lines.where(F.col("CustomerID").isNotNull())
        .groupBy("CustomerID", "InvoiceNo", "InvoiceDate")
        .agg(F.count("*").alias("n"))
        .withColumn("day", F.to_date("InvoiceDate"))
    )
    in_day = Window.partitionBy("CustomerID", "day").orderBy("InvoiceDate")
    previous = F.lag("InvoiceDate").over(in_day)
    starts = previous.isNull() | (F.col("InvoiceDate") >= previous + gap)
    acts = acts.withColumn("part", F.sum(starts.cast("int")).over(in_day.rowsBetween(Window.unboundedPreceding, 0)))
    parts = acts.groupBy("CustomerID", "day", "part").agg(
        F.min("InvoiceDate").alias("first"), F.max("InvoiceDate").alias("last")
    )
    by_customer = Window.partitionBy("CustomerID").orderBy("first")
    opens = F.lag("last").over(by_customer).isNull() | (F.col("first") >= F.lag("last").over(by_customer) + gap)
    parts = parts.withColumn(
        "session", F.sum(opens.cast("int")).over(by_customer.rowsBetween(Window.unboundedPreceding, 0))
    )
    rows = acts.join(parts.select("CustomerID", "day", "part", "session", "first", "last"), ["CustomerID", "day", "part"])
    return rows.groupBy("CustomerID", "session").agg(
        F.min("first").alias("session_start"),
        (F.max("last") + gap).alias("session_end"),
        F.count_distinct("InvoiceNo").alias("invoices"),
        F.sum("n").alias("lines"),
    ).select("CustomerID", "session_start", "session_end", "invoices", "lines")


def sku_catalog(lines: DataFrame) -> DataFrame:
    """One title per product: its most frequent description, ties to the smallest text."""
    by_text = lines.groupBy("StockCode", "Description").agg(F.count("*").alias("n"))
    pick = F.min(F.when(F.col("Description").isNotNull(), F.struct((-F.col("n")).alias("neg"), "Description")))
    return by_text.groupBy("StockCode").agg(
        pick.getField("Description").alias("title"),
        F.count("Description").alias("titles"),
        F.sum("n").alias("lines"),
    )


def invoice_line_conflicts(lines: DataFrame) -> DataFrame:
    """Invoice numbers whose lines disagree on time, country or customer, or mix signs."""
    per = lines.groupBy(F.col("InvoiceNo").alias("invoice_no")).agg(
        F.count_distinct("InvoiceDate").alias("dates"),
        F.count_distinct("Country").alias("countries"),
        (F.count_distinct("CustomerID") + F.max(F.col("CustomerID").isNull().cast("int"))).alias("customers"),
        (F.max((F.col("Quantity") > 0).cast("int")) + F.max((F.col("Quantity") < 0).cast("int")) == 2).alias(
            "mixed_signs"
        ),
    )
    return per.where((F.col("dates") > 1) | (F.col("countries") > 1) | (F.col("customers") > 1) | F.col("mixed_signs"))


def sku_price_range(lines: DataFrame) -> DataFrame:
    """Lowest, highest and number of distinct positive unit prices per product."""
    return (
        lines.where(F.col("UnitPrice") > 0)
        .groupBy("StockCode")
        .agg(
            F.min("UnitPrice").alias("min_price"),
            F.max("UnitPrice").alias("max_price"),
            F.count_distinct("UnitPrice").alias("prices"),
        )
    )


def basket_size_by_country(lines: DataFrame) -> DataFrame:
    """Invoices, lines per invoice and money per invoice by country, cancellations excluded."""
    per = (
        lines.where(~is_cancellation())
        .groupBy(F.col("Country").alias("country"))
        .agg(
            F.count_distinct("InvoiceNo").alias("invoices"),
            F.count("*").alias("lines"),
            F.sum(line_value()).alias("value"),
        )
    )
    return per.select(
        "country",
        "invoices",
        (F.col("lines") / F.col("invoices")).alias("avg_lines"),
        (F.col("value").cast("double") / F.col("invoices")).alias("avg_value"),
    )


def return_rate_by_sku(lines: DataFrame) -> DataFrame:
    """Units sold, units returned and their ratio per product."""
    q = F.col("Quantity").cast("bigint")
    per = lines.groupBy("StockCode").agg(
        F.sum(F.when(q > 0, q).otherwise(0)).alias("units_sold"),
        (-F.sum(F.when(q < 0, q).otherwise(0))).alias("units_returned"),
    )
    return per.withColumn("return_rate", F.try_divide(F.col("units_returned").cast("double"), F.col("units_sold")))


def top_skus_per_hour(lines: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` products with most units sold per UTC hour; ties by code.

    Units are summed per hour and product first; the rank filter lets Spark
    keep only a per-partition top-k before the window's shuffle.
    """
    units = (
        lines.where(F.col("Quantity") > 0)
        .groupBy(F.date_trunc("hour", "InvoiceDate").alias("hour_start"), "StockCode")
        .agg(F.sum(F.col("Quantity").cast("bigint")).alias("units"))
    )
    w = Window.partitionBy("hour_start").orderBy(F.col("units").desc(), F.col("StockCode").asc())
    return (
        units.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("hour_start", "rank", "StockCode", "units")
    )


def baskets(lines: DataFrame) -> DataFrame:
    """Sales baskets: the distinct product codes on positive lines of each non-cancelled invoice."""
    return (
        lines.where((F.col("Quantity") > 0) & ~is_cancellation())
        .groupBy("InvoiceNo")
        .agg(F.collect_set("StockCode").alias("items"))
    )


__all__ = [
    "baskets",
    "basket_size_by_country",
    "cancelled_invoices",
    "country_cumulative_sales",
    "country_daily_sales",
    "customer_cohorts",
    "customer_rfm",
    "customer_sessions",
    "invoice_line_conflicts",
    "return_rate_by_sku",
    "sku_catalog",
    "sku_price_range",
    "top_skus_per_hour",
]


def country_key(country: str | F.Column = "Country") -> F.Column:
    """Country text with outer blanks trimmed, inner blanks collapsed and case folded."""
    c = F.col(country) if isinstance(country, str) else country
    return F.lower(F.regexp_replace(F.trim(c), r"\s+", " "))


def country_name_variants(lines: DataFrame) -> DataFrame:
    """Every country text with the canonical spelling of its group.

    Texts that differ only in case or blanks form one group; the group's
    canonical spelling is the text with most lines (ties to the smallest
    text).  One row per distinct text: canonical, variant, its lines and the
    number of variants in the group.  Both sides of the join are per-text
    aggregates, as small as the set of distinct country texts.
    """
    counts = lines.groupBy("Country").agg(F.count("*").alias("lines")).withColumn("key", country_key())
    best = counts.groupBy("key").agg(
        F.min(F.struct((-F.col("lines")).alias("neg"), "Country")).getField("Country").alias("canonical"),
        F.count("*").alias("variants"),
    )
    return counts.join(best, "key").select("canonical", F.col("Country").alias("variant"), "lines", "variants")


def sku_revenue(lines: DataFrame) -> DataFrame:
    """Exact revenue of every product, from lines that sold something for a price; returns are not subtracted."""
    sold = lines.where((F.col("Quantity") > 0) & (F.col("UnitPrice") > 0))
    return sold.groupBy("StockCode").agg(F.sum(line_value()).cast("decimal(38,4)").alias("revenue"))


def revenue_share(revenue: DataFrame) -> DataFrame:
    """Products by falling revenue, each with the share of all revenue that it and those before it earn."""
    ranked = rank_all(revenue, [F.desc("revenue"), F.asc("StockCode")], "revenue")
    whole = revenue.select(F.sum("revenue").cast("double")).scalar()
    return ranked.select("StockCode", "revenue", F.col("rank").cast("bigint"), (F.col("running").cast("double") / whole).alias("cumulative_share"))


def standard_countries(lines: DataFrame, names: DataFrame) -> DataFrame:
    """Every country text of the lines with the standard country that most entries of ``names`` give for it.

    Case and outer spaces don't matter; ties go to the smallest country.
    Texts that no entry names stay, with NULL.  ``names`` has the columns
    ``name`` and ``country``; entries that lack either don't count.
    """
    plain = lambda c: F.lower(F.trim(c))
    votes = names.where("name is not null and country is not null").groupBy(plain("name").alias("plain"), "country").agg(F.count("*").alias("n"))
    chosen = votes.groupBy("plain").agg(F.min(F.struct(-F.col("n"), "country")).alias("best")).select("plain", F.col("best.country").alias("standard_country"))
    texts = lines.groupBy(F.col("Country").alias("country")).agg(F.count("*").alias("lines"))
    return texts.withColumn("plain", plain("country")).join(chosen, "plain", "left").select("country", "standard_country", "lines")
