"""Each aggregate query against its DuckDB statement, on a clean-ish and an odd data set."""

from __future__ import annotations

import os

import pytest

from salesmart.operators import analytics, dashboard, reports
from salesmart.sources.tables import read_order_lines
from tests.conftest import assert_same_rows, duck_for, rows_of_duck, rows_of_spark

CASES = {
    "kpi_summary": (analytics.kpi_summary, analytics.KPI_SUMMARY_SQL),
    "monthly_trend": (analytics.monthly_trend, analytics.MONTHLY_TREND_SQL),
    "quarterly_rollup": (analytics.quarterly_rollup, analytics.QUARTERLY_ROLLUP_SQL),
    "monthly_trend_by_region": (
        analytics.monthly_trend_by_region,
        analytics.MONTHLY_TREND_BY_REGION_SQL,
    ),
    "year_to_date_revenue": (analytics.year_to_date_revenue, analytics.YEAR_TO_DATE_REVENUE_SQL),
    "monthly_revenue_growth": (
        analytics.monthly_revenue_growth,
        analytics.MONTHLY_REVENUE_GROWTH_SQL,
    ),
    "top_products_by_profit": (
        analytics.top_products_by_profit,
        analytics.TOP_PRODUCTS_BY_PROFIT_SQL,
    ),
    "subcategory_profitability": (
        analytics.subcategory_profitability,
        analytics.SUBCATEGORY_PROFITABILITY_SQL,
    ),
    "subcategory_rank_within_category": (
        analytics.subcategory_rank_within_category,
        analytics.SUBCATEGORY_RANK_WITHIN_CATEGORY_SQL,
    ),
    "region_performance": (analytics.region_performance, analytics.REGION_PERFORMANCE_SQL),
    "region_category_revenue": (
        analytics.region_category_revenue,
        analytics.REGION_CATEGORY_REVENUE_SQL,
    ),
    "region_segment_rollup": (
        analytics.region_segment_rollup,
        analytics.REGION_SEGMENT_ROLLUP_SQL,
    ),
    "segment_analysis": (analytics.segment_analysis, analytics.SEGMENT_ANALYSIS_SQL),
    "top_customers_by_revenue": (
        analytics.top_customers_by_revenue,
        analytics.TOP_CUSTOMERS_BY_REVENUE_SQL,
    ),
    "customer_orders_summary": (
        analytics.customer_orders_summary,
        analytics.CUSTOMER_ORDERS_SUMMARY_SQL,
    ),
    "ship_mode_performance": (
        analytics.ship_mode_performance,
        analytics.SHIP_MODE_PERFORMANCE_SQL,
    ),
    "discount_profit_curve": (
        analytics.discount_profit_curve,
        analytics.DISCOUNT_PROFIT_CURVE_SQL,
    ),
    "lines_per_order_histogram": (
        analytics.lines_per_order_histogram,
        analytics.LINES_PER_ORDER_HISTOGRAM_SQL,
    ),
    "heavy_customers_approx": (
        analytics.heavy_customers_approx,
        analytics.HEAVY_CUSTOMERS_APPROX_SQL,
    ),
    "segment_monthly_trend": (analytics.segment_monthly_trend, analytics.SEGMENT_MONTHLY_TREND_SQL),
    "state_profitability_rank": (
        analytics.state_profitability_rank,
        analytics.STATE_PROFITABILITY_RANK_SQL,
    ),
    "discount_band_summary": (analytics.discount_band_summary, analytics.DISCOUNT_BAND_SUMMARY_SQL),
    "category_year_over_year": (analytics.category_year_over_year, analytics.CATEGORY_YEAR_OVER_YEAR_SQL),
    "customer_repeat_rate": (analytics.customer_repeat_rate, analytics.CUSTOMER_REPEAT_RATE_SQL),
    "dashboard_kpis": (dashboard.dashboard_kpis, dashboard.DASHBOARD_KPIS_SQL),
    "dashboard_monthly_sales": (
        dashboard.dashboard_monthly_sales,
        dashboard.DASHBOARD_MONTHLY_SALES_SQL,
    ),
    "dashboard_subcategory_profit": (
        dashboard.dashboard_subcategory_profit,
        dashboard.DASHBOARD_SUBCATEGORY_PROFIT_SQL,
    ),
    "dashboard_segment_sales": (
        dashboard.dashboard_segment_sales,
        dashboard.DASHBOARD_SEGMENT_SALES_SQL,
    ),
    "report_kpi_cards": (reports.report_kpi_cards, reports.REPORT_KPI_CARDS_SQL),
    "report_monthly_trend": (reports.report_monthly_trend, reports.REPORT_MONTHLY_TREND_SQL),
    "report_subcategory_profit": (
        reports.report_subcategory_profit,
        reports.REPORT_SUBCATEGORY_PROFIT_SQL,
    ),
    "report_geography_region": (
        lambda df: reports.report_geography(df, "region"),
        reports.REPORT_GEOGRAPHY_REGION_SQL,
    ),
    "report_geography_state": (
        lambda df: reports.report_geography(df, "state"),
        reports.REPORT_GEOGRAPHY_STATE_SQL,
    ),
    "report_segment_share": (reports.report_segment_share, reports.REPORT_SEGMENT_SHARE_SQL),
    "report_year_slicer": (reports.report_year_slicer, reports.REPORT_YEAR_SLICER_SQL),
}

# Queries whose row order is part of their result.
ORDERED = {
    "monthly_trend",
    "top_products_by_profit",
    "discount_profit_curve",
    "dashboard_monthly_sales",
    "dashboard_subcategory_profit",
    "dashboard_segment_sales",
    "report_monthly_trend",
    "report_subcategory_profit",
    "report_geography_region",
    "report_geography_state",
    "report_segment_share",
}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def dataset(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{request.param} not present")
    return path


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_duckdb(spark, dataset, name):
    fn, sql = CASES[name]
    actual = rows_of_spark(fn(read_order_lines(spark, dataset)))
    con = duck_for(dataset)
    expected = rows_of_duck(con, sql)
    assert_same_rows(actual, expected, ordered=name in ORDERED)
