"""Datasets for the BI report: KPI cards, monthly trend, sub-category bars, geography
map, segment donut, and the year slicer that restricts all of them.

The year slicer is a filter on the order year applied before aggregation. On a serving
table stored by ``order_year`` the filter becomes a partition filter, so only the chosen
years' files are read.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions.measures import (
    exact_sum,
    margin_pct,
    mean_days,
    mean_pct,
    money,
    ratio_pct,
    round_away,
    ship_days,
)

DEFAULT_SLICER_YEARS = (2023, 2024)


def report_kpi_cards(lines: DataFrame) -> DataFrame:
    """Card precision: money to whole units, margin and days to one decimal."""
    return lines.agg(
        round_away(exact_sum("sales"), 0).alias("total_revenue"),
        round_away(exact_sum("profit"), 0).alias("total_profit"),
        margin_pct(places=1).alias("profit_margin_pct"),
        mean_days(ship_days()).alias("avg_ship_days"),
    )


REPORT_KPI_CARDS_SQL = """
SELECT round(sum(sales::DECIMAL(18,4)), 0)::DOUBLE AS total_revenue,
       round(sum(profit::DECIMAL(18,4)), 0)::DOUBLE AS total_profit,
       round(sum(profit::DECIMAL(18,4)) * 100 / nullif(sum(sales::DECIMAL(18,4)), 0), 1)::DOUBLE
           AS profit_margin_pct,
       round(avg((ship_date - order_date)::DECIMAL(18,4)), 1)::DOUBLE AS avg_ship_days
FROM order_lines
"""


def report_monthly_trend(lines: DataFrame) -> DataFrame:
    """Monthly revenue and profit, marking months whose unrounded profit is below 0."""
    return (
        lines.groupBy(
            F.year("order_date").cast("int").alias("order_year"),
            F.month("order_date").cast("int").alias("order_month"),
        )
        .agg(exact_sum("sales").alias("_revenue"), exact_sum("profit").alias("_profit"))
        .select(
            "order_year",
            "order_month",
            money(F.col("_revenue")).alias("total_revenue"),
            money(F.col("_profit")).alias("total_profit"),
            F.coalesce(F.col("_profit") < 0, F.lit(False)).alias("is_loss_month"),
        )
        .orderBy("order_year", "order_month")
    )


REPORT_MONTHLY_TREND_SQL = """
SELECT year(order_date)::INTEGER AS order_year, month(order_date)::INTEGER AS order_month,
       round(sum(sales::DECIMAL(18,4)), 2)::DOUBLE AS total_revenue,
       round(sum(profit::DECIMAL(18,4)), 2)::DOUBLE AS total_profit,
       coalesce(sum(profit::DECIMAL(18,4)) < 0, false) AS is_loss_month
FROM order_lines GROUP BY 1, 2
ORDER BY 1 NULLS FIRST, 2 NULLS FIRST
"""


def report_subcategory_profit(lines: DataFrame) -> DataFrame:
    """Profit per (category, sub-category), highest first, for bars coloured by category."""
    return (
        lines.groupBy("category", "sub_category")
        .agg(money(exact_sum("profit")).alias("total_profit"))
        .orderBy(F.col("total_profit").desc(), "category", "sub_category")
    )


REPORT_SUBCATEGORY_PROFIT_SQL = """
SELECT category, sub_category, round(sum(profit::DECIMAL(18,4)), 2)::DOUBLE AS total_profit
FROM order_lines GROUP BY 1, 2
ORDER BY total_profit DESC NULLS LAST, category NULLS FIRST, sub_category NULLS FIRST
"""


def report_geography(lines: DataFrame, level: str = "region") -> DataFrame:
    """Revenue, profit, margin (ratio of sums) and discount per ``region`` or ``state``."""
    if level not in ("region", "state"):
        raise ValueError(f"level must be 'region' or 'state', not {level!r}")
    return (
        lines.groupBy(F.col(level).alias("location"))
        .agg(
            money(exact_sum("sales")).alias("total_revenue"),
            money(exact_sum("profit")).alias("total_profit"),
            margin_pct().alias("profit_margin_pct"),
            mean_pct("discount").alias("avg_discount_pct"),
        )
        .orderBy(F.col("total_revenue").desc(), "location")
    )


def _report_geography_sql(level: str) -> str:
    return f"""
SELECT {level} AS location,
       round(sum(sales::DECIMAL(18,4)), 2)::DOUBLE AS total_revenue,
       round(sum(profit::DECIMAL(18,4)), 2)::DOUBLE AS total_profit,
       round(sum(profit::DECIMAL(18,4)) * 100 / nullif(sum(sales::DECIMAL(18,4)), 0), 2)::DOUBLE
           AS profit_margin_pct,
       round(avg(discount::DECIMAL(18,4)) * 100, 2)::DOUBLE AS avg_discount_pct
FROM order_lines GROUP BY 1
ORDER BY total_revenue DESC NULLS LAST, location NULLS FIRST
"""


REPORT_GEOGRAPHY_REGION_SQL = _report_geography_sql("region")
REPORT_GEOGRAPHY_STATE_SQL = _report_geography_sql("state")


def report_segment_share(lines: DataFrame) -> DataFrame:
    """Revenue per segment and its percentage of all revenue.

    The total is a scalar subquery over the per-segment aggregate (a handful of rows),
    so shares of the filtered rows add up to 100 and no row crosses to the driver.
    """
    grouped = lines.groupBy("segment").agg(exact_sum("sales").alias("_revenue"))
    total = grouped.agg(F.sum("_revenue")).scalar()
    return grouped.select(
        "segment",
        money(F.col("_revenue")).alias("total_revenue"),
        ratio_pct(F.col("_revenue"), total).alias("revenue_share_pct"),
    ).orderBy(F.col("total_revenue").desc(), "segment")


REPORT_SEGMENT_SHARE_SQL = """
WITH g AS (SELECT segment, sum(sales::DECIMAL(18,4)) AS r FROM order_lines GROUP BY 1)
SELECT segment, round(r, 2)::DOUBLE AS total_revenue,
       round(r * 100 / nullif((SELECT sum(r) FROM g), 0), 2)::DOUBLE AS revenue_share_pct
FROM g
ORDER BY total_revenue DESC NULLS LAST, segment NULLS FIRST
"""


def year_filter(years: Iterable[int], year_col: Column | None = None) -> Column:
    """Predicate keeping rows whose order year is one of ``years`` (null years dropped)."""
    chosen = sorted({int(y) for y in years})
    if year_col is not None and chosen:
        return year_col.isin(chosen)
    # Ranges of dates, unlike the year of a date, are filtered inside the Parquet scan.
    spans = [F.col("order_date").between(dt.date(y, 1, 1), dt.date(y, 12, 31)) for y in chosen]
    return reduce(Column.__or__, spans, F.lit(False))


def slice_years(lines: DataFrame, years: Iterable[int] = DEFAULT_SLICER_YEARS) -> DataFrame:
    """Restrict lines to order dates in ``years``, before any aggregation.

    When the table carries a stored ``order_year`` column (the serving table is
    partitioned by it), the filter is placed on that column so Spark prunes partitions.
    """
    year_col = F.col("order_year") if "order_year" in lines.columns else None
    return lines.where(year_filter(years, year_col))


def report_year_slicer(
    lines: DataFrame, years: Iterable[int] = DEFAULT_SLICER_YEARS
) -> DataFrame:
    """Segment revenue shares over the lines of the chosen years only."""
    return report_datasets(lines, years)["segment_share"]


REPORT_YEAR_SLICER_SQL = """
WITH k AS (SELECT * FROM order_lines WHERE year(order_date) IN (2023, 2024)),
g AS (SELECT segment, sum(sales::DECIMAL(18,4)) AS r FROM k GROUP BY 1)
SELECT segment, round(r, 2)::DOUBLE AS total_revenue,
       round(r * 100 / nullif((SELECT sum(r) FROM g), 0), 2)::DOUBLE AS revenue_share_pct
FROM g
"""


def report_datasets(
    lines: DataFrame, years: Iterable[int] | None = None
) -> dict[str, DataFrame]:
    """The five report datasets, all restricted by the year slicer when ``years`` is given."""
    if years is not None:
        lines = slice_years(lines, years)
    return {
        "kpi_cards": report_kpi_cards(lines),
        "monthly_trend": report_monthly_trend(lines),
        "subcategory_profit": report_subcategory_profit(lines),
        "geography_region": report_geography(lines, "region"),
        "geography_state": report_geography(lines, "state"),
        "segment_share": report_segment_share(lines),
    }
