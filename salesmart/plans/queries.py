"""Named jobs: each reads the tables of a data directory and runs one operator.

Every function here takes ``(spark, data_dir)`` and returns a lazy DataFrame (jobs that
write tables run their writes first and return the table as read back from storage).
``data_dir`` is a folder holding one ``<table>.parquet`` per input table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from salesmart.operators import (
    analytics,
    baskets,
    cleaning,
    conformance,
    consistency,
    customers,
    dashboard,
    features,
    forecast,
    generate,
    margins,
    monitoring,
    repair,
    reports,
)
from salesmart.plans import incremental, refresh, scripts, star_schema
from salesmart.sources.serving import full_refresh, read_stored_columns
from salesmart.sources.storage import new_job_dir
from salesmart.sources.tables import ORDER_LINE_COLUMNS, SALES_SCHEMA, read_order_lines, read_raw_order_lines, read_table


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_order_lines(spark, data_dir)


# Analysis queries -------------------------------------------------------------------


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.kpi_summary(_lines(spark, data_dir))


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.monthly_trend(_lines(spark, data_dir))


def top_products_by_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.top_products_by_profit(_lines(spark, data_dir))


def region_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.region_performance(_lines(spark, data_dir))


def segment_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.segment_analysis(_lines(spark, data_dir))


def subcategory_profitability(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.subcategory_profitability(_lines(spark, data_dir))


def quarterly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.quarterly_rollup(_lines(spark, data_dir))


def subcategory_rank_within_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.subcategory_rank_within_category(_lines(spark, data_dir))


def region_category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.region_category_revenue(_lines(spark, data_dir))


def region_segment_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.region_segment_rollup(_lines(spark, data_dir))


def top_customers_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.top_customers_by_revenue(_lines(spark, data_dir))


def ship_mode_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.ship_mode_performance(_lines(spark, data_dir))


def discount_profit_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.discount_profit_curve(_lines(spark, data_dir))


def lines_per_order_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.lines_per_order_histogram(_lines(spark, data_dir))


def year_to_date_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.year_to_date_revenue(_lines(spark, data_dir))


def monthly_trend_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.monthly_trend_by_region(_lines(spark, data_dir))


def monthly_revenue_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.monthly_revenue_growth(_lines(spark, data_dir))


def customer_orders_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.customer_orders_summary(_lines(spark, data_dir))


def approx_distinct_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.approx_distinct_by_month(_lines(spark, data_dir))


def heavy_customers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.heavy_customers_approx(_lines(spark, data_dir))


def segment_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.segment_monthly_trend(_lines(spark, data_dir))


def state_profitability_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.state_profitability_rank(_lines(spark, data_dir))


def discount_band_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.discount_band_summary(_lines(spark, data_dir))


def category_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.category_year_over_year(_lines(spark, data_dir))


def customer_repeat_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.customer_repeat_rate(_lines(spark, data_dir))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    return baskets.products_bought_together(_lines(spark, data_dir))


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.customer_rfm_scores(_lines(spark, data_dir))


def region_margin_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    return margins.region_margin_drivers(_lines(spark, data_dir))


def forecast_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.forecast_monthly_revenue(_lines(spark, data_dir))


# Dashboard datasets -----------------------------------------------------------------


def dashboard_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.dashboard_kpis(_lines(spark, data_dir))


def dashboard_monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.dashboard_monthly_sales(_lines(spark, data_dir))


def dashboard_subcategory_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.dashboard_subcategory_profit(_lines(spark, data_dir))


def dashboard_segment_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.dashboard_segment_sales(_lines(spark, data_dir))


# BI report datasets -----------------------------------------------------------------


def report_kpi_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.report_kpi_cards(_lines(spark, data_dir))


def report_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.report_monthly_trend(_lines(spark, data_dir))


def report_subcategory_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.report_subcategory_profit(_lines(spark, data_dir))


def report_geography_region(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.report_geography(_lines(spark, data_dir), "region")


def report_geography_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.report_geography(_lines(spark, data_dir), "state")


def report_segment_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.report_segment_share(_lines(spark, data_dir))


def report_year_slicer(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.report_year_slicer(_lines(spark, data_dir))


# Raw export: reading and cleaning steps ---------------------------------------------


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw_order_lines(spark, data_dir)


def read_raw_export(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.read_raw_export(_raw(spark, data_dir))


def _stored(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table with the columns its files hold, whatever the declared schema says."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def parse_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.parse_dates(_raw(spark, data_dir))


def drop_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.drop_duplicate_rows(_raw(spark, data_dir))


def drop_missing_critical(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.drop_missing_critical(_raw(spark, data_dir))


def normalize_postal_code(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.normalize_postal_code(_raw(spark, data_dir))


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.coerce_numeric(_raw(spark, data_dir))


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.cleaning_audit(_raw(spark, data_dir))


def null_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.null_audit(_raw(spark, data_dir))


def quarantine_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.quarantine_rejected_lines(_raw(spark, data_dir))


def export_file_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitoring.export_file_summary(_raw(spark, data_dir))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitoring.late_arrival_report(_raw(spark, data_dir))


def customer_attribute_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    return consistency.customer_attribute_consistency(_raw(spark, data_dir))


# Raw export: whole jobs -------------------------------------------------------------


def upsert_restated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    job = new_job_dir(spark, "upsert_restated_lines")
    cleaned = cleaning.clean_raw_export(_raw(spark, data_dir))
    paths = refresh.upsert_job(cleaned, job)
    return spark.read.parquet(paths["table"])


def line_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of every order line with the period in which it was valid."""
    cleaned = cleaning.clean_raw_export(_raw(spark, data_dir))
    return incremental.history_job(cleaned, new_job_dir(spark, "line_version_history"))


# Order lines: derived columns, checks and profiles ----------------------------------


def derive_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.derive_columns(_lines(spark, data_dir))


def _loaded(spark: SparkSession, data_dir: str, job: str):
    """derive_columns over order_lines, loaded as the serving table and read back."""
    source = features.derive_columns(_lines(spark, data_dir))
    path = new_job_dir(spark, job)
    full_refresh(source, path)
    return source, read_stored_columns(spark, path, SALES_SCHEMA)


def order_header_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    return consistency.order_header_consistency(_lines(spark, data_dir))


def lead_time_conformance(spark: SparkSession, data_dir: str) -> DataFrame:
    return conformance.lead_time_conformance(_lines(spark, data_dir), read_table(spark, data_dir, "ship_modes"))


def catalog_conformance(spark: SparkSession, data_dir: str) -> DataFrame:
    return conformance.catalog_conformance(_lines(spark, data_dir), read_table(spark, data_dir, "product_catalog"))


def geography_conformance(spark: SparkSession, data_dir: str) -> DataFrame:
    return conformance.geography_conformance(_lines(spark, data_dir), read_table(spark, data_dir, "geography"))


def lead_time_breach_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return conformance.lead_time_breach_rate(_lines(spark, data_dir), read_table(spark, data_dir, "ship_modes"))


def line_price_conformance(spark: SparkSession, data_dir: str) -> DataFrame:
    return conformance.line_price_conformance(
        _lines(spark, data_dir), read_table(spark, data_dir, "product_catalog")
    )


# Order lines: SQL access and refresh jobs -------------------------------------------

# Revenue, profit and margin per region and year, as an analyst would ask it in SQL.
DEFAULT_SALES_SQL = """
SELECT region, year(order_date) AS order_year,
       round(sum(CAST(sales AS DECIMAL(18,4))), 2) AS revenue,
       round(sum(CAST(profit AS DECIMAL(18,4))), 2) AS profit,
       round(try_divide(sum(CAST(profit AS DECIMAL(18,4))) * 100, sum(CAST(sales AS DECIMAL(18,4)))), 2)
           AS margin_pct
FROM sales
GROUP BY region, year(order_date)
ORDER BY region, order_year
"""


# The default statement's result in DuckDB's dialect.
DEFAULT_SALES_DUCKDB_SQL = """
SELECT region, year(order_date)::INTEGER AS order_year,
       round(sum(sales::DECIMAL(18,4)), 2) AS revenue,
       round(sum(profit::DECIMAL(18,4)), 2) AS profit,
       round(sum(profit::DECIMAL(18,4)) * 100 / nullif(sum(sales::DECIMAL(18,4)), 0), 2) AS margin_pct
FROM order_lines
GROUP BY 1, 2
"""


def sql_over_sales(spark: SparkSession, data_dir: str, statement: str = DEFAULT_SALES_SQL) -> DataFrame:
    return refresh.run_sql(features.derive_columns(_lines(spark, data_dir)), statement)


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    return refresh.dashboard_refresh(_lines(spark, data_dir), new_job_dir(spark, "dashboard_refresh"))


def bi_report_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    return refresh.bi_report_refresh(_lines(spark, data_dir), new_job_dir(spark, "bi_report_refresh"))


def run_analysis_script(spark: SparkSession, data_dir: str) -> DataFrame:
    """The standing questions about sales, each answer stored as a table."""
    return scripts.run_script(_lines(spark, data_dir), scripts.SALES_QUESTIONS.read_text(encoding="utf-8"),
                              new_job_dir(spark, "run_analysis_script"))


def build_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    return star_schema.build_star_schema(_lines(spark, data_dir), new_job_dir(spark, "build_star_schema"))


def repair_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order lines with repaired labels, as written by the repair job."""
    tables = [read_table(spark, data_dir, name) for name in ("geography", "customers", "product_catalog")]
    return refresh.repair_job(_lines(spark, data_dir), *tables, new_job_dir(spark, "repair_order_lines"))


# Synthetic data ---------------------------------------------------------------------


def generate_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """A synthetic customer pool as large as the data's customer master."""
    n = read_table(spark, data_dir, "customers").count()
    return generate.generate_customers(read_table(spark, data_dir, "segments"), n=n)


def generate_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return generate.generate_orders(
        read_table(spark, data_dir, "ship_modes"),
        read_table(spark, data_dir, "geography"),
        read_table(spark, data_dir, "customers"),
    ).drop("id")


def generate_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    orders = generate.generate_orders(
        read_table(spark, data_dir, "ship_modes"),
        read_table(spark, data_dir, "geography"),
        read_table(spark, data_dir, "customers"),
    )
    return generate.generate_order_lines(orders, read_table(spark, data_dir, "product_catalog"))


ORDERS_PER_CUSTOMER = 6
