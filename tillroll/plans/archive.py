"""Jobs over nested invoices (``invoice_archive``): enrichment and KPIs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import enrich as en
from tillroll.operators import kpis
from tillroll.operators.invoices import invoice_records
from tillroll.operators.sketches import value_quantiles
from tillroll.plans.tables import archive

# DuckDB expressions shared by the reference SQL below: an invoice's exact
# signed cost (NULL when any item, quantity or price is missing) and flags.
_ENRICHED_SQL = """
SELECT invoice_no, country, timezone('UTC', "timestamp") AS ts, type, items,
       CASE WHEN items IS NULL
              OR len(list_filter(items, lambda x: x IS NULL OR x.quantity IS NULL OR x.unit_price IS NULL)) > 0
            THEN NULL
            ELSE coalesce(list_sum(list_transform(items, lambda x: x.quantity * x.unit_price)), 0)
       END * CASE WHEN type = 'ORDER' THEN 1 ELSE -1 END AS total_cost,
       CASE WHEN items IS NULL OR len(list_filter(items, lambda x: x IS NULL OR x.quantity IS NULL)) > 0
            THEN NULL
            ELSE coalesce(list_sum(list_transform(items, lambda x: CAST(x.quantity AS BIGINT))), 0)
       END AS total_items,
       CAST(CASE WHEN type = 'ORDER' THEN 1 ELSE 0 END AS TINYINT) AS is_order,
       CAST(CASE WHEN type = 'RETURN' THEN 1 ELSE 0 END AS TINYINT) AS is_return
FROM invoice_archive
"""

TIME_KPIS_SQL = f"""
WITH e AS ({_ENRICHED_SQL})
SELECT date_trunc('minute', ts) AS window_start,
       date_trunc('minute', ts) + INTERVAL 1 MINUTE AS window_end,
       CAST(sum(is_order) AS BIGINT) AS OPM,
       CAST(sum(total_cost) AS DOUBLE) AS total_sale_volume,
       CAST(sum(total_cost) AS DOUBLE) / nullif(sum(is_order) + sum(is_return), 0) AS average_transaction_size,
       CAST(sum(is_return) AS DOUBLE) / nullif(sum(is_order) + sum(is_return), 0) AS rate_of_return
FROM e WHERE ts IS NOT NULL
GROUP BY 1, 2
"""

COUNTRY_KPIS_SQL = f"""
WITH e AS ({_ENRICHED_SQL})
SELECT date_trunc('minute', ts) AS window_start,
       date_trunc('minute', ts) + INTERVAL 1 MINUTE AS window_end,
       country,
       CAST(sum(is_order) AS BIGINT) AS OPM,
       CAST(sum(total_cost) AS DOUBLE) AS total_sale_volume,
       CAST(sum(is_return) AS DOUBLE) / nullif(sum(is_order) + sum(is_return), 0) AS rate_of_return
FROM e WHERE ts IS NOT NULL
GROUP BY 1, 2, 3
"""

SLIDING_WINDOW_KPIS_SQL = f"""
WITH e AS ({_ENRICHED_SQL}),
w AS (SELECT date_trunc('minute', ts) - k * INTERVAL 1 MINUTE AS window_start, *
      FROM e, range(0, 10) r(k) WHERE ts IS NOT NULL)
SELECT window_start, window_start + INTERVAL 10 MINUTE AS window_end,
       CAST(sum(is_order) AS BIGINT) AS OPM,
       CAST(sum(total_cost) AS DOUBLE) AS total_sale_volume,
       CAST(sum(total_cost) AS DOUBLE) / nullif(sum(is_order) + sum(is_return), 0) AS average_transaction_size,
       CAST(sum(is_return) AS DOUBLE) / nullif(sum(is_order) + sum(is_return), 0) AS rate_of_return
FROM w GROUP BY 1, 2
"""

ENRICH_INVOICES_SQL = f"""
SELECT invoice_no, country, ts AS "timestamp", type, items,
       CAST(total_cost AS DECIMAL(28,4)) AS total_cost, total_items, is_order, is_return
FROM ({_ENRICHED_SQL})
"""

INVOICE_SUMMARY_SQL = f"""
SELECT invoice_no, country, ts AS "timestamp", CAST(total_cost AS DECIMAL(28,4)) AS total_cost,
       total_items, is_order, is_return
FROM ({_ENRICHED_SQL})
"""

TOTAL_COST_SQL = f"SELECT invoice_no, type, CAST(total_cost AS DECIMAL(28,4)) AS total_cost FROM ({_ENRICHED_SQL})"

TOTAL_ITEMS_SQL = f"SELECT invoice_no, total_items FROM ({_ENRICHED_SQL})"

ORDER_FLAGS_SQL = f"SELECT invoice_no, type, is_order, is_return FROM ({_ENRICHED_SQL})"

ITEM_VECTORS_SQL = """
SELECT invoice_no,
       list_transform(items, lambda x: x.quantity) AS quantities,
       list_transform(items, lambda x: x.unit_price) AS unit_prices
FROM invoice_archive
"""

FORMAT_EVENT_TIME_SQL = """
SELECT invoice_no,
       CASE WHEN microsecond(timezone('UTC', "timestamp")) % 1000000 = 0
            THEN strftime(timezone('UTC', "timestamp"), '%Y-%m-%d %H:%M:%S')
            ELSE strftime(timezone('UTC', "timestamp"), '%Y-%m-%d %H:%M:%S.%f') END AS event_time
FROM invoice_archive
"""


def enriched_archive(spark: SparkSession, root: str) -> DataFrame:
    return en.enrich(archive(spark, root))


def time_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Per-minute global KPIs over the archived invoices."""
    return kpis.time_kpis(enriched_archive(spark, root))


def country_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Per-minute, per-country KPIs over the archived invoices."""
    return kpis.country_kpis(enriched_archive(spark, root))


def sliding_window_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Global KPIs over ten-minute windows starting every minute."""
    return kpis.sliding_time_kpis(enriched_archive(spark, root), 10)


def enrich_invoices(spark: SparkSession, root: str) -> DataFrame:
    """Archived invoices with cost, units and order/return flags added."""
    return enriched_archive(spark, root)


def invoice_summary(spark: SparkSession, root: str) -> DataFrame:
    """The per-invoice console summary of the archive."""
    return en.summarize(enriched_archive(spark, root))


def total_cost(spark: SparkSession, root: str) -> DataFrame:
    """Signed money value of each archived invoice."""
    return en.costs(archive(spark, root))


def total_items(spark: SparkSession, root: str) -> DataFrame:
    """Units of each archived invoice."""
    return en.unit_counts(archive(spark, root))


def order_flags(spark: SparkSession, root: str) -> DataFrame:
    """Order and return flags of each archived invoice."""
    return en.order_flags(archive(spark, root))


def item_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Parallel quantity and price arrays of each archived invoice."""
    return en.item_vectors(archive(spark, root))


def format_event_time(spark: SparkSession, root: str) -> DataFrame:
    """Event time of each archived invoice as message-format text."""
    return en.event_times(archive(spark, root))


def encode_invoices(spark: SparkSession, root: str) -> DataFrame:
    """Archived invoices encoded as keyed JSON messages."""
    return invoice_records(archive(spark, root))


def invoice_value_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate quantiles of invoice value per country."""
    return value_quantiles(enriched_archive(spark, root))
