"""The four datasets behind the sales dashboard: KPI cards, monthly line chart,
sub-category bar chart and segment donut chart.

``dashboard_datasets`` builds all four from one DataFrame; a caller refreshing the
dashboard from a large serving table can persist that DataFrame's relevant columns once
so the four aggregations share one scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.measures import exact_sum, margin_pct, mean_days, money, ship_days
from salesmart.operators.analytics import month_label


def dashboard_kpis(lines: DataFrame) -> DataFrame:
    """Revenue, profit, margin and average ship days; one row even on empty input."""
    return lines.agg(
        money(exact_sum("sales")).alias("total_revenue"),
        money(exact_sum("profit")).alias("total_profit"),
        margin_pct().alias("profit_margin_pct"),
        mean_days(ship_days()).alias("avg_ship_days"),
    )


DASHBOARD_KPIS_SQL = """
SELECT round(sum(sales::DECIMAL(18,4)), 2)::DOUBLE AS total_revenue,
       round(sum(profit::DECIMAL(18,4)), 2)::DOUBLE AS total_profit,
       round(sum(profit::DECIMAL(18,4)) * 100 / nullif(sum(sales::DECIMAL(18,4)), 0), 2)::DOUBLE
           AS profit_margin_pct,
       round(avg((ship_date - order_date)::DECIMAL(18,4)), 1)::DOUBLE AS avg_ship_days
FROM order_lines
"""


def dashboard_monthly_sales(lines: DataFrame) -> DataFrame:
    """Revenue per month with a sortable 'YYYY-MM' key and the dashboard's label.

    The label repeats the year after the month label ('Mar 2021 2021'), as the
    dashboard shows it. A null order date gives null key and label.
    """
    year = F.year("order_date")
    month = F.month("order_date")
    month_key = F.concat(year.cast("string"), F.lit("-"), F.lpad(month.cast("string"), 2, "0"))
    display = F.concat(month_label(), F.lit(" "), year.cast("string"))
    return (
        lines.groupBy(month_key.alias("month_key"), display.alias("display_month"))
        .agg(money(exact_sum("sales")).alias("monthly_revenue"))
        .orderBy(F.col("month_key").asc_nulls_first())
    )


DASHBOARD_MONTHLY_SALES_SQL = """
SELECT strftime(order_date, '%Y-%m') AS month_key,
       strftime(order_date, '%b %Y') || ' ' || year(order_date)::VARCHAR AS display_month,
       round(sum(sales::DECIMAL(18,4)), 2)::DOUBLE AS monthly_revenue
FROM order_lines
GROUP BY 1, 2
ORDER BY 1 NULLS FIRST
"""


def dashboard_subcategory_profit(lines: DataFrame) -> DataFrame:
    """Profit per sub-category alone (ignoring category), highest first."""
    return (
        lines.groupBy("sub_category")
        .agg(money(exact_sum("profit")).alias("total_profit"))
        .orderBy(F.col("total_profit").desc(), "sub_category")
    )


DASHBOARD_SUBCATEGORY_PROFIT_SQL = """
SELECT sub_category, round(sum(profit::DECIMAL(18,4)), 2)::DOUBLE AS total_profit
FROM order_lines GROUP BY 1
ORDER BY total_profit DESC NULLS LAST, sub_category NULLS FIRST
"""


def dashboard_segment_sales(lines: DataFrame) -> DataFrame:
    """Revenue per exact segment text, highest first."""
    return (
        lines.groupBy("segment")
        .agg(money(exact_sum("sales")).alias("total_revenue"))
        .orderBy(F.col("total_revenue").desc(), "segment")
    )


DASHBOARD_SEGMENT_SALES_SQL = """
SELECT segment, round(sum(sales::DECIMAL(18,4)), 2)::DOUBLE AS total_revenue
FROM order_lines GROUP BY 1
ORDER BY total_revenue DESC NULLS LAST, segment NULLS FIRST
"""


def dashboard_datasets(lines: DataFrame) -> dict[str, DataFrame]:
    """All four dashboard datasets over the same lines, keyed by dataset name."""
    return {
        "kpis": dashboard_kpis(lines),
        "monthly_sales": dashboard_monthly_sales(lines),
        "subcategory_profit": dashboard_subcategory_profit(lines),
        "segment_sales": dashboard_segment_sales(lines),
    }
