"""Each job against its DuckDB reference SQL, on regular and irregular tables."""

import pytest

from compare import diff
from tillroll.plans import archive as A
from tillroll.plans import lines as L

CASES = {
    "time_kpis": (A.time_kpis, A.TIME_KPIS_SQL),
    "country_kpis": (A.country_kpis, A.COUNTRY_KPIS_SQL),
    "sliding_window_kpis": (A.sliding_window_kpis, A.SLIDING_WINDOW_KPIS_SQL),
    "enrich_invoices": (A.enrich_invoices, A.ENRICH_INVOICES_SQL),
    "invoice_summary": (A.invoice_summary, A.INVOICE_SUMMARY_SQL),
    "total_cost": (A.total_cost, A.TOTAL_COST_SQL),
    "total_items": (A.total_items, A.TOTAL_ITEMS_SQL),
    "order_flags": (A.order_flags, A.ORDER_FLAGS_SQL),
    "item_vectors": (A.item_vectors, A.ITEM_VECTORS_SQL),
    "format_event_time": (A.format_event_time, A.FORMAT_EVENT_TIME_SQL),
    "scan_sales_lines": (L.scan, L.SCAN_SALES_LINES_SQL),
    "normalize_lines": (L.normalize_lines, L.NORMALIZE_LINES_SQL),
    "classify_lines": (L.classify_lines, L.CLASSIFY_LINES_SQL),
    "invoice_headers": (L.invoice_headers, L.INVOICE_HEADERS_SQL),
    "invoice_dates": (L.invoice_dates, L.INVOICE_DATES_SQL),
    "nest_items": (L.nest_items, L.NEST_ITEMS_SQL),
    "build_invoices": (L.build_invoices, L.BUILD_INVOICES_SQL),
    "build_invoices_literal": (L.build_invoices_literal, L.BUILD_INVOICES_LITERAL_SQL),
    "lines_to_time_kpis": (L.lines_to_time_kpis, L.LINES_TO_TIME_KPIS_SQL),
    "lines_to_country_kpis": (L.lines_to_country_kpis, L.LINES_TO_COUNTRY_KPIS_SQL),
    "country_daily_sales": (L.country_daily_sales, L.COUNTRY_DAILY_SALES_SQL),
    "country_cumulative_sales": (L.country_cumulative_sales, L.COUNTRY_CUMULATIVE_SALES_SQL),
    "cancelled_invoices": (L.cancelled_invoices, L.CANCELLED_INVOICES_SQL),
    "customer_rfm": (L.customer_rfm, L.CUSTOMER_RFM_SQL),
    "customer_cohorts": (L.customer_cohorts, L.CUSTOMER_COHORTS_SQL),
    "customer_sessions": (L.customer_sessions, L.CUSTOMER_SESSIONS_SQL),
    "sku_catalog": (L.sku_catalog, L.SKU_CATALOG_SQL),
    "invoice_line_conflicts": (L.invoice_line_conflicts, L.INVOICE_LINE_CONFLICTS_SQL),
    "sku_price_range": (L.sku_price_range, L.SKU_PRICE_RANGE_SQL),
    "basket_size_by_country": (L.basket_size_by_country, L.BASKET_SIZE_BY_COUNTRY_SQL),
    "return_rate_by_sku": (L.return_rate_by_sku, L.RETURN_RATE_BY_SKU_SQL),
    "top_skus_per_hour": (L.top_skus_per_hour, L.TOP_SKUS_PER_HOUR_SQL),
    "country_name_variants": (L.country_name_variants, L.COUNTRY_NAME_VARIANTS_SQL),
    "heavy_hitter_skus": (L.heavy_hitter_skus, L.HEAVY_HITTER_SKUS_SQL),
    "match_returns_to_sales": (L.match_returns_to_sales, L.MATCH_RETURNS_SQL),
    "sku_revenue_share": (L.sku_revenue_share, L.REVENUE_SHARE_SQL),
    "sales_change_drivers": (L.sales_change_drivers, L.CHANGE_DRIVERS_SQL),
    "country_synonyms": (L.country_synonyms, L.STANDARD_COUNTRIES_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_dir, name, tables):
    job, sql = CASES[name]
    root = f"{data_dir}/{tables}"
    assert diff(job(spark, root), root, sql) == ""
