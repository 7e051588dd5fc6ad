"""Jobs over the flat sales export (``invoice_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import baskets as bk
from tillroll.operators import categories
from tillroll.operators import changes
from tillroll.operators import enrich as en
from tillroll.operators import invoices as inv
from tillroll.operators import kpis
from tillroll.operators import returns
from tillroll.operators import sales
from tillroll.operators import sketches
from tillroll.plans.tables import country_names, lines

SCAN_SALES_LINES_SQL = "SELECT InvoiceNo, StockCode, Description, Quantity, timezone('UTC', InvoiceDate) AS InvoiceDate, UnitPrice, CustomerID, Country FROM invoice_lines"

NORMALIZE_LINES_SQL = """
SELECT InvoiceNo AS invoice_no, StockCode AS SKU, Description AS title, Quantity AS quantity,
       timezone('UTC', InvoiceDate) AS InvoiceDate, UnitPrice AS unit_price, CustomerID, Country AS country
FROM invoice_lines
"""

CLASSIFY_LINES_SQL = f"""
SELECT *, CASE WHEN quantity < 0 THEN 'RETURN' ELSE 'ORDER' END AS type FROM ({NORMALIZE_LINES_SQL})
"""

INVOICE_HEADERS_SQL = f"""
SELECT DISTINCT invoice_no, country, InvoiceDate AS "timestamp", type FROM ({CLASSIFY_LINES_SQL})
"""

INVOICE_DATES_SQL = "SELECT DISTINCT InvoiceNo AS invoice_no, timezone('UTC', InvoiceDate) AS InvoiceDate FROM invoice_lines"

_ITEM_ORDER = "ORDER BY SKU NULLS FIRST, title NULLS FIRST, unit_price NULLS FIRST, quantity NULLS FIRST"

NEST_ITEMS_SQL = f"""
SELECT invoice_no,
       list({{'SKU': SKU, 'title': title, 'unit_price': unit_price, 'quantity': quantity}} {_ITEM_ORDER}) AS items
FROM (SELECT InvoiceNo AS invoice_no, StockCode AS SKU, Description AS title, UnitPrice AS unit_price, Quantity AS quantity
      FROM invoice_lines)
GROUP BY invoice_no
"""

BUILD_INVOICES_SQL = f"""
SELECT invoice_no, country, InvoiceDate AS "timestamp", type,
       list({{'SKU': SKU, 'title': title, 'unit_price': unit_price, 'quantity': quantity}} {_ITEM_ORDER}) AS items
FROM (SELECT invoice_no, country, InvoiceDate, type, SKU, title, unit_price, abs(quantity) AS quantity
      FROM ({CLASSIFY_LINES_SQL}))
GROUP BY invoice_no, country, InvoiceDate, type
"""

BUILD_INVOICES_LITERAL_SQL = f"""
SELECT h.invoice_no, h.country, h."timestamp", h.type, n.items
FROM ({INVOICE_HEADERS_SQL}) h JOIN ({NEST_ITEMS_SQL}) n ON h.invoice_no = n.invoice_no
"""

_LINE_INVOICES_SQL = f"""
SELECT invoice_no, country, InvoiceDate AS ts, type,
       sum(abs(quantity) * unit_price) * CASE WHEN type = 'ORDER' THEN 1 ELSE -1 END AS total_cost,
       CASE WHEN type = 'ORDER' THEN 1 ELSE 0 END AS is_order,
       CASE WHEN type = 'RETURN' THEN 1 ELSE 0 END AS is_return
FROM ({CLASSIFY_LINES_SQL})
GROUP BY invoice_no, country, InvoiceDate, type
"""

LINES_TO_TIME_KPIS_SQL = f"""
SELECT date_trunc('minute', ts) AS window_start, date_trunc('minute', ts) + INTERVAL 1 MINUTE AS window_end,
       CAST(sum(is_order) AS BIGINT) AS OPM, CAST(sum(total_cost) AS DOUBLE) AS total_sale_volume,
       CAST(sum(total_cost) AS DOUBLE) / nullif(sum(is_order) + sum(is_return), 0) AS average_transaction_size,
       CAST(sum(is_return) AS DOUBLE) / nullif(sum(is_order) + sum(is_return), 0) AS rate_of_return
FROM ({_LINE_INVOICES_SQL}) GROUP BY 1, 2
"""

LINES_TO_COUNTRY_KPIS_SQL = f"""
SELECT date_trunc('minute', ts) AS window_start, date_trunc('minute', ts) + INTERVAL 1 MINUTE AS window_end, country,
       CAST(sum(is_order) AS BIGINT) AS OPM, CAST(sum(total_cost) AS DOUBLE) AS total_sale_volume,
       CAST(sum(is_return) AS DOUBLE) / nullif(sum(is_order) + sum(is_return), 0) AS rate_of_return
FROM ({_LINE_INVOICES_SQL}) GROUP BY 1, 2, 3
"""

COUNTRY_DAILY_SALES_SQL = """
SELECT CAST(timezone('UTC', InvoiceDate) AS DATE) AS day, Country AS country,
       count(*) AS lines, count(DISTINCT InvoiceNo) AS invoices,
       CAST(sum(Quantity) AS BIGINT) AS units, CAST(sum(Quantity * UnitPrice) AS DECIMAL(38,4)) AS net_sales
FROM invoice_lines GROUP BY 1, 2
"""

COUNTRY_CUMULATIVE_SALES_SQL = f"""
SELECT country, day, net_sales,
       CAST(sum(net_sales) OVER (PARTITION BY country ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
            AS DECIMAL(38,4)) AS cumulative_sales
FROM ({COUNTRY_DAILY_SALES_SQL})
"""

CANCELLED_INVOICES_SQL = """
SELECT InvoiceNo AS invoice_no, count(*) AS lines, CAST(sum(Quantity) AS BIGINT) AS units,
       CAST(sum(Quantity * UnitPrice) AS DECIMAL(38,4)) AS value, timezone('UTC', min(InvoiceDate)) AS first_time
FROM invoice_lines WHERE starts_with(InvoiceNo, 'C') GROUP BY InvoiceNo
"""

CUSTOMER_RFM_SQL = """
SELECT CustomerID,
       CAST(floor((epoch_us((SELECT max(InvoiceDate) FROM invoice_lines)) - epoch_us(max(InvoiceDate))) / 86400000000.0) AS INTEGER)
         AS recency_days,
       count(DISTINCT CASE WHEN NOT starts_with(InvoiceNo, 'C') THEN InvoiceNo END) AS frequency,
       CAST(sum(Quantity * UnitPrice) AS DECIMAL(38,4)) AS monetary
FROM invoice_lines WHERE CustomerID IS NOT NULL GROUP BY CustomerID
"""

CUSTOMER_COHORTS_SQL = """
WITH act AS (SELECT DISTINCT CustomerID, CAST(timezone('UTC', InvoiceDate) AS DATE) AS day
             FROM invoice_lines WHERE CustomerID IS NOT NULL),
coh AS (SELECT CustomerID, min(day) AS cohort_day FROM act GROUP BY CustomerID),
size AS (SELECT cohort_day, count(*) AS cohort_size FROM coh GROUP BY cohort_day)
SELECT c.cohort_day, CAST(a.day - c.cohort_day AS INTEGER) AS day_offset, s.cohort_size, count(*) AS active
FROM act a JOIN coh c USING (CustomerID) JOIN size s USING (cohort_day)
GROUP BY c.cohort_day, day_offset, s.cohort_size
"""

CUSTOMER_SESSIONS_SQL = """
WITH t AS (SELECT DISTINCT CustomerID, timezone('UTC', InvoiceDate) AS ts FROM invoice_lines WHERE CustomerID IS NOT NULL),
m AS (SELECT CustomerID, ts,
             CASE WHEN lag(ts) OVER (PARTITION BY CustomerID ORDER BY ts) > ts - INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS new_s
      FROM t),
s AS (SELECT CustomerID, ts, sum(new_s) OVER (PARTITION BY CustomerID ORDER BY ts) AS sid FROM m),
b AS (SELECT CustomerID, sid, min(ts) AS session_start, max(ts) + INTERVAL 30 MINUTE AS session_end FROM s GROUP BY 1, 2)
SELECT b.CustomerID, b.session_start, b.session_end,
       count(DISTINCT l.InvoiceNo) AS invoices, count(*) AS lines
FROM invoice_lines l JOIN s ON l.CustomerID = s.CustomerID AND timezone('UTC', l.InvoiceDate) = s.ts
JOIN b ON b.CustomerID = s.CustomerID AND b.sid = s.sid
GROUP BY 1, 2, 3
"""

SKU_CATALOG_SQL = """
WITH c AS (SELECT StockCode, Description, count(*) AS n FROM invoice_lines GROUP BY 1, 2),
r AS (SELECT StockCode, Description,
             row_number() OVER (PARTITION BY StockCode ORDER BY n DESC, Description COLLATE "binary" ASC) AS rk
      FROM c WHERE Description IS NOT NULL)
SELECT c.StockCode, max(CASE WHEN r.rk = 1 THEN r.Description END) AS title,
       count(DISTINCT c.Description) AS titles, sum(c.n) AS lines
FROM c LEFT JOIN r ON c.StockCode = r.StockCode AND c.Description = r.Description
GROUP BY c.StockCode
"""

INVOICE_LINE_CONFLICTS_SQL = """
SELECT * FROM (
  SELECT InvoiceNo AS invoice_no, count(DISTINCT InvoiceDate) AS dates, count(DISTINCT Country) AS countries,
         count(DISTINCT CustomerID) + max(CASE WHEN CustomerID IS NULL THEN 1 ELSE 0 END) AS customers,
         bool_or(Quantity > 0) AND bool_or(Quantity < 0) AS mixed_signs
  FROM invoice_lines GROUP BY InvoiceNo)
WHERE dates > 1 OR countries > 1 OR customers > 1 OR mixed_signs
"""

SKU_PRICE_RANGE_SQL = """
SELECT StockCode, min(UnitPrice) AS min_price, max(UnitPrice) AS max_price, count(DISTINCT UnitPrice) AS prices
FROM invoice_lines WHERE UnitPrice > 0 GROUP BY StockCode
"""

BASKET_SIZE_BY_COUNTRY_SQL = """
SELECT Country AS country, count(DISTINCT InvoiceNo) AS invoices,
       count(*) / count(DISTINCT InvoiceNo) AS avg_lines,
       CAST(sum(Quantity * UnitPrice) AS DOUBLE) / count(DISTINCT InvoiceNo) AS avg_value
FROM invoice_lines WHERE NOT starts_with(InvoiceNo, 'C') GROUP BY Country
"""

RETURN_RATE_BY_SKU_SQL = """
SELECT StockCode,
       CAST(sum(CASE WHEN Quantity > 0 THEN Quantity ELSE 0 END) AS BIGINT) AS units_sold,
       CAST(-sum(CASE WHEN Quantity < 0 THEN Quantity ELSE 0 END) AS BIGINT) AS units_returned,
       CAST(-sum(CASE WHEN Quantity < 0 THEN Quantity ELSE 0 END) AS DOUBLE)
         / nullif(sum(CASE WHEN Quantity > 0 THEN Quantity ELSE 0 END), 0) AS return_rate
FROM invoice_lines GROUP BY StockCode
"""

TOP_SKUS_PER_HOUR_SQL = """
SELECT hour_start, CAST(rk AS INTEGER) AS rank, StockCode, units FROM (
  SELECT hour_start, StockCode, units,
         row_number() OVER (PARTITION BY hour_start ORDER BY units DESC, StockCode COLLATE "binary" ASC) AS rk
  FROM (SELECT date_trunc('hour', timezone('UTC', InvoiceDate)) AS hour_start, StockCode,
               CAST(sum(Quantity) AS BIGINT) AS units
        FROM invoice_lines WHERE Quantity > 0 GROUP BY 1, 2))
WHERE rk <= 10
"""

COUNTRY_NAME_VARIANTS_SQL = r"""
WITH c AS (SELECT Country, count(*) AS lines, lower(regexp_replace(trim(Country), '\s+', ' ', 'g')) AS key
           FROM invoice_lines GROUP BY Country),
b AS (SELECT key, Country AS canonical,
             row_number() OVER (PARTITION BY key ORDER BY lines DESC, Country COLLATE "binary") AS rk,
             count(*) OVER (PARTITION BY key) AS variants
      FROM c)
SELECT b.canonical, c.Country AS variant, c.lines, b.variants FROM c JOIN b ON c.key = b.key AND b.rk = 1
"""


HEAVY_HITTER_SKUS_SQL = """
SELECT StockCode, count(*) AS lines FROM invoice_lines GROUP BY StockCode
HAVING count(*) >= 0.01 * (SELECT count(*) FROM invoice_lines)
"""


MATCH_RETURNS_SQL = """
WITH sales AS (
  SELECT CustomerID, StockCode, InvoiceDate, min(InvoiceNo) AS sale_invoice
  FROM invoice_lines WHERE Quantity > 0 AND CustomerID IS NOT NULL GROUP BY ALL
), returned AS (SELECT * FROM invoice_lines WHERE Quantity < 0 AND CustomerID IS NOT NULL)
SELECT r.InvoiceNo, r.StockCode, r.CustomerID, timezone('UTC', r.InvoiceDate) AS InvoiceDate, r.Quantity,
       s.sale_invoice, timezone('UTC', s.InvoiceDate) AS sale_time
FROM returned r ASOF LEFT JOIN sales s
  ON r.CustomerID = s.CustomerID AND r.StockCode = s.StockCode AND r.InvoiceDate > s.InvoiceDate
"""

REVENUE_SHARE_SQL = """
SELECT StockCode, revenue, row_number() OVER ranked AS rank,
       CAST(sum(revenue) OVER ranked AS DOUBLE) / CAST(sum(revenue) OVER () AS DOUBLE) AS cumulative_share
FROM (SELECT StockCode, sum(Quantity * UnitPrice) AS revenue FROM invoice_lines WHERE Quantity > 0 AND UnitPrice > 0 GROUP BY 1)
WINDOW ranked AS (ORDER BY revenue DESC, StockCode ROWS UNBOUNDED PRECEDING)
"""

STANDARD_COUNTRIES_SQL = """
WITH votes AS (
  SELECT lower(trim(name, ' ')) AS plain, country, count(*) AS n
  FROM country_names WHERE name IS NOT NULL AND country IS NOT NULL GROUP BY ALL
), chosen AS (
  SELECT plain, country FROM votes QUALIFY row_number() OVER (PARTITION BY plain ORDER BY n DESC, country) = 1
)
SELECT l.country, c.country AS standard_country, l.lines
FROM (SELECT Country AS country, count(*) AS lines FROM invoice_lines GROUP BY 1) l
LEFT JOIN chosen c ON lower(trim(l.country, ' ')) = c.plain
"""

CHANGE_DRIVERS_SQL = """
WITH sold AS (
    SELECT Country AS country, CAST(timezone('UTC', InvoiceDate) AS DATE) AS day, StockCode AS sku,
           sum(Quantity) AS u, sum(Quantity * UnitPrice) AS r
    FROM invoice_lines WHERE Quantity > 0 AND UnitPrice > 0 GROUP BY ALL),
pairs AS (
    SELECT coalesce(n.country, o.country) AS country, coalesce(n.day, o.day + 1) AS day, n.u AS u1, n.r AS r1, o.u AS u0, o.r AS r0
    FROM sold n FULL JOIN sold o ON n.country = o.country AND n.sku = o.sku AND n.day = o.day + 1)
SELECT country, CAST(day AS DATE) AS day,
       CAST(coalesce(sum(r1), 0) AS DECIMAL(38, 4)) AS sales,
       CAST(coalesce(sum(r1), 0) - coalesce(sum(r0), 0) AS DECIMAL(38, 4)) AS change,
       CAST(coalesce(sum(coalesce(r1, 0) - coalesce(r0, 0)) FILTER (u1 IS NULL OR u0 IS NULL), 0) AS DECIMAL(38, 4)) AS range_effect,
       round(coalesce(sum(CAST((u1 - u0) AS DOUBLE) * r0 / u0), 0), 4) AS volume_effect,
       round(coalesce(sum(r1 - CAST(u1 AS DOUBLE) * r0 / u0), 0), 4) AS price_effect
FROM pairs
WHERE day > (SELECT min(day) FROM sold) AND day <= (SELECT max(day) FROM sold)
GROUP BY ALL
"""


def scan(spark: SparkSession, root: str) -> DataFrame:
    """Every sales line as stored, with the declared column types."""
    return lines(spark, root)


def normalize_lines(spark: SparkSession, root: str) -> DataFrame:
    """Sales lines renamed to the message vocabulary."""
    return inv.normalize_lines(lines(spark, root))


def classify_lines(spark: SparkSession, root: str) -> DataFrame:
    """Sales lines labelled ORDER or RETURN by the sign of their quantity."""
    return inv.classify_lines(lines(spark, root))


def invoice_headers(spark: SparkSession, root: str) -> DataFrame:
    """Distinct invoice headers of the sales lines."""
    return inv.invoice_headers(lines(spark, root))


def invoice_dates(spark: SparkSession, root: str) -> DataFrame:
    """Distinct invoice number and time pairs."""
    return inv.invoice_dates(lines(spark, root))


def nest_items(spark: SparkSession, root: str) -> DataFrame:
    """All lines of each invoice number in one item array."""
    return inv.nest_items(lines(spark, root))


def build_invoices(spark: SparkSession, root: str) -> DataFrame:
    """Nested invoices, one per number, country, time and type."""
    return inv.build_invoices(lines(spark, root))


def build_invoices_literal(spark: SparkSession, root: str) -> DataFrame:
    """Nested invoices as a line-by-line feed assembles them: every header of a number gets all its lines."""
    return inv.build_invoices_literal(lines(spark, root))


def lines_to_time_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Per-minute global KPIs backfilled straight from the sales lines."""
    return kpis.time_kpis(inv.invoice_costs_from_lines(lines(spark, root)))


def lines_to_country_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Per-minute, per-country KPIs backfilled straight from the sales lines."""
    return kpis.country_kpis(inv.invoice_costs_from_lines(lines(spark, root)))


def country_daily_sales(spark: SparkSession, root: str) -> DataFrame:
    """Lines, invoices, units and exact net sales per UTC day and country text."""
    return sales.country_daily_sales(lines(spark, root))


def country_cumulative_sales(spark: SparkSession, root: str) -> DataFrame:
    """Each country's running net sales, day by day."""
    return sales.country_cumulative_sales(sales.country_daily_sales(lines(spark, root)))


def cancelled_invoices(spark: SparkSession, root: str) -> DataFrame:
    """Lines, units, value and first time of every cancellation invoice."""
    return sales.cancelled_invoices(lines(spark, root))


def customer_rfm(spark: SparkSession, root: str) -> DataFrame:
    """Recency, frequency and monetary value of every known customer."""
    return sales.customer_rfm(lines(spark, root))


def customer_cohorts(spark: SparkSession, root: str) -> DataFrame:
    """Daily activity of customers grouped by the day of their first purchase."""
    return sales.customer_cohorts(lines(spark, root))


def customer_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Each customer's shopping sessions, split by 30 minutes without an invoice."""
    return sales.customer_sessions(lines(spark, root))


def sku_catalog(spark: SparkSession, root: str) -> DataFrame:
    """One title per product code: the description most of its lines carry."""
    return sales.sku_catalog(lines(spark, root))


def invoice_line_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Invoice numbers whose lines disagree on time, country or customer, or mix signs."""
    return sales.invoice_line_conflicts(lines(spark, root))


def sku_price_range(spark: SparkSession, root: str) -> DataFrame:
    """Lowest, highest and number of distinct positive prices per product."""
    return sales.sku_price_range(lines(spark, root))


def basket_size_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Invoices, lines per invoice and money per invoice by country, cancellations excluded."""
    return sales.basket_size_by_country(lines(spark, root))


def return_rate_by_sku(spark: SparkSession, root: str) -> DataFrame:
    """Units sold, units returned and their ratio per product."""
    return sales.return_rate_by_sku(lines(spark, root))


def top_skus_per_hour(spark: SparkSession, root: str) -> DataFrame:
    """The ten products with most units sold in each UTC hour."""
    return sales.top_skus_per_hour(lines(spark, root))


def country_name_variants(spark: SparkSession, root: str) -> DataFrame:
    """Country texts grouped with the case and blank variants of the same name."""
    return sales.country_name_variants(lines(spark, root))


def approx_distinct_customers_per_country(spark: SparkSession, root: str) -> DataFrame:
    """Approximate number of distinct known customers per country text."""
    return sketches.distinct_customers_per_country(lines(spark, root))


def heavy_hitter_skus(spark: SparkSession, root: str) -> DataFrame:
    """Products that make up at least one percent of all sales lines, with their line counts."""
    return sketches.heavy_hitters(lines(spark, root), 0.01)


def frequent_itemsets(spark: SparkSession, root: str) -> DataFrame:
    """Product sets bought together in at least one percent of baskets."""
    return bk.frequent_itemsets(sales.baskets(lines(spark, root)), 0.01)


def association_rules(spark: SparkSession, root: str) -> DataFrame:
    """Rules with confidence of at least 0.2 from the frequent itemsets."""
    return bk.association_rules(sales.baskets(lines(spark, root)), 0.01, 0.2)


def enriched_line_invoices(spark: SparkSession, root: str) -> DataFrame:
    """Built invoices with their enrichment, items included."""
    return en.enrich(inv.build_invoices(lines(spark, root)))


def match_returns_to_sales(spark: SparkSession, root: str) -> DataFrame:
    """Every returned line of a known customer with the sale that it most likely undoes."""
    return returns.match_returns(lines(spark, root))


def sku_revenue_share(spark: SparkSession, root: str) -> DataFrame:
    """Products ranked by revenue, with their running share of the total."""
    return sales.revenue_share(sales.sku_revenue(lines(spark, root)))


def country_synonyms(spark: SparkSession, root: str) -> DataFrame:
    """The standard name of every country text in the sales lines, by vote of the partners' lists."""
    return sales.standard_countries(lines(spark, root), country_names(spark, root))


def sales_change_drivers(spark: SparkSession, root: str) -> DataFrame:
    """Each country's day-to-day change in sales, split into price, volume and product range."""
    return changes.change_drivers(lines(spark, root))


def product_categories(spark: SparkSession, root: str) -> DataFrame:
    """Every product with its category, from the title it is sold under."""
    return categories.categorize(sales.sku_catalog(lines(spark, root)))
