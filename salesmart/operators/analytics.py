"""Analysis queries over order lines: headline figures, trends, rankings and rollups.

Each function takes the order-line table (the 21 export columns, or the 28-column table
with derived columns; only the export columns are used) and returns a small aggregated
DataFrame. All of them are single-pass grouped aggregations: Spark computes partial
aggregates per input partition (map-side), shuffles only the partial rows keyed by the
group, and merges them. Hot keys (one customer may hold a large share of lines) are
therefore harmless for sums and counts. Distinct counts are planned by Spark as a
two-level aggregation keyed by (group, distinct value), which spreads a hot group over
many tasks.

Grand totals needed beside grouped rows (shares of a total) are attached with a scalar
subquery (a global aggregate Spark computes once and inlines), never by collecting to
the driver and never through an unpartitioned window over fact rows.

Each query has a DuckDB statement of the same result beside it, ``<NAME>_SQL``, over the
tables registered as views under their own names; the test suite compares the two.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.measures import (
    distinct_count,
    exact_sum,
    margin_pct,
    mean_days,
    mean_pct,
    money,
    ratio_pct,
    ship_days,
)


def _year(date_col: str = "order_date") -> Column:
    return F.year(F.col(date_col)).cast("int")


def _month(date_col: str = "order_date") -> Column:
    return F.month(F.col(date_col)).cast("int")


def _quarter(date_col: str = "order_date") -> Column:
    return F.quarter(F.col(date_col)).cast("int")


def month_label(date_col: str = "order_date") -> Column:
    """English three-letter month, a space and the four-digit year, e.g. 'Mar 2021'."""
    return F.date_format(F.col(date_col), "MMM yyyy")


# --------------------------------------------------------------------------- headline


def kpi_summary(lines: DataFrame) -> DataFrame:
    """One row of headline figures over every line (repeats counted).

    On empty input this is one row with zero counts and null measures.
    """
    return lines.agg(
        distinct_count("order_id").alias("total_orders"),
        F.count(F.lit(1)).alias("total_line_items"),
        money(exact_sum("sales")).alias("total_revenue"),
        money(exact_sum("profit")).alias("total_profit"),
        margin_pct().alias("overall_profit_margin_pct"),
        mean_pct("discount").alias("avg_discount_pct"),
        mean_days(ship_days()).alias("avg_ship_days"),
    )


KPI_SUMMARY_SQL = """
SELECT count(DISTINCT order_id)::BIGINT AS total_orders,
       count(*)::BIGINT AS total_line_items,
       round(sum(sales::DECIMAL(18,4)), 2)::DOUBLE AS total_revenue,
       round(sum(profit::DECIMAL(18,4)), 2)::DOUBLE AS total_profit,
       round(sum(profit::DECIMAL(18,4)) * 100 / nullif(sum(sales::DECIMAL(18,4)), 0), 2)::DOUBLE
           AS overall_profit_margin_pct,
       round(avg(discount::DECIMAL(18,4)) * 100, 2)::DOUBLE AS avg_discount_pct,
       round(avg((ship_date - order_date)::DECIMAL(18,4)), 1)::DOUBLE AS avg_ship_days
FROM order_lines
"""


# --------------------------------------------------------------------------- by month


def monthly_trend(lines: DataFrame) -> DataFrame:
    """Orders, revenue, profit and margin per calendar month, chronological.

    Rows with a null order date form one group with null year, month and label.
    """
    return (
        lines.groupBy(
            _year().alias("order_year"),
            _month().alias("order_month"),
            month_label().alias("order_month_name"),
        )
        .agg(
            distinct_count("order_id").alias("orders"),
            money(exact_sum("sales")).alias("monthly_revenue"),
            money(exact_sum("profit")).alias("monthly_profit"),
            margin_pct().alias("profit_margin_pct"),
        )
        .orderBy("order_year", "order_month")
    )


MONTHLY_TREND_SQL = """
SELECT year(order_date)::INTEGER AS order_year,
       month(order_date)::INTEGER AS order_month,
       strftime(order_date, '%b %Y') AS order_month_name,
       count(DISTINCT order_id)::BIGINT AS orders,
       round(sum(sales::DECIMAL(18,4)), 2)::DOUBLE AS monthly_revenue,
       round(sum(profit::DECIMAL(18,4)), 2)::DOUBLE AS monthly_profit,
       round(sum(profit::DECIMAL(18,4)) * 100 / nullif(sum(sales::DECIMAL(18,4)), 0), 2)::DOUBLE
           AS profit_margin_pct
FROM order_lines
GROUP BY 1, 2, 3
ORDER BY 1 NULLS FIRST, 2 NULLS FIRST
"""


def quarterly_rollup(lines: DataFrame) -> DataFrame:
    """Orders, revenue, profit and margin per calendar year and quarter."""
    return (
        lines.groupBy(_year().alias("order_year"), _quarter().alias("order_quarter"))
        .agg(
            distinct_count("order_id").alias("orders"),
            money(exact_sum("sales")).alias("total_revenue"),
            money(exact_sum("profit")).alias("total_profit"),
            margin_pct().alias("profit_margin_pct"),
        )
        .orderBy("order_year", "order_quarter")
    )


QUARTERLY_ROLLUP_SQL = """
SELECT year(order_date)::INTEGER AS order_year,
       quarter(order_date)::INTEGER AS order_quarter,
       count(DISTINCT order_id)::BIGINT AS orders,
       round(sum(sales::DECIMAL(18,4)), 2)::DOUBLE AS total_revenue,
       round(sum(profit::DECIMAL(18,4)), 2)::DOUBLE AS total_profit,
       round(sum(profit::DECIMAL(18,4)) * 100 / nullif(sum(sales::DECIMAL(18,4)), 0), 2)::DOUBLE
           AS profit_margin_pct
FROM order_lines
GROUP BY 1, 2
"""


def monthly_trend_by_region(lines: DataFrame) -> DataFrame:
    """Monthly orders, revenue and profit per region (region text compared exactly)."""
    return (
        lines.groupBy("region", _year().alias("order_year"), _month().alias("order_month"))
        .agg(
            distinct_count("order_id").alias("orders"),
            money(exact_sum("sales")).alias("total_revenue"),
            money(exact_sum("profit")).alias("total_profit"),
        )
        .orderBy("region", "order_year", "order_month")
    )


MONTHLY_TREND_BY_REGION_SQL = """
SELECT region,
       year(order_date)::INTEGER AS order_year,
       month(order_date)::INTEGER AS order_month,
       count(DISTINCT order_id)::BIGINT AS orders,
       round(sum(sales::DECIMAL(18,4)), 2)::DOUBLE AS total_revenue,
       round(sum(profit::DECIMAL(18,4)), 2)::DOUBLE AS total_profit
FROM order_lines
GROUP BY 1, 2, 3
"""


def _monthly_revenue_exact(lines: DataFrame) -> DataFrame:
    """Exact revenue per (year, month) of non-null order dates, plus a month index."""
    return (
        lines.where(F.col("order_date").isNotNull())
        .groupBy(_year().alias("order_year"), _month().alias("order_month"))
        .agg(exact_sum("sales").alias("_revenue"))
        .withColumn("_month_index", F.col("order_year") * 12 + F.col("order_month") - 1)
    )


def year_to_date_revenue(lines: DataFrame) -> DataFrame:
    """Monthly revenue with its running year-to-date total.

    The running total is a window over the monthly aggregates partitioned by year (at
    most twelve rows per window partition), summed exactly and rounded once.
    """
    monthly = _monthly_revenue_exact(lines)
    ytd = Window.partitionBy("order_year").orderBy("order_month").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return monthly.select(
        "order_year",
        "order_month",
        money(F.col("_revenue")).alias("monthly_revenue"),
        money(F.sum("_revenue").over(ytd)).alias("ytd_revenue"),
    ).orderBy("order_year", "order_month")


YEAR_TO_DATE_REVENUE_SQL = """
WITH m AS (
  SELECT year(order_date)::INTEGER AS order_year, month(order_date)::INTEGER AS order_month,
         sum(sales::DECIMAL(18,4)) AS rev
  FROM order_lines WHERE order_date IS NOT NULL GROUP BY 1, 2)
SELECT order_year, order_month, round(rev, 2)::DOUBLE AS monthly_revenue,
       round(sum(rev) OVER (PARTITION BY order_year ORDER BY order_month
                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 2)::DOUBLE
           AS ytd_revenue
FROM m
"""


def monthly_revenue_growth(lines: DataFrame) -> DataFrame:
    """Month-over-month revenue growth against the calendar month just before.

    The previous month is found by an equi-join of the monthly aggregates on the month
    index shifted by one, so a gap month gives a null previous revenue.
    """
    monthly = _monthly_revenue_exact(lines)
    previous = monthly.select(
        (F.col("_month_index") + 1).alias("_month_index"), F.col("_revenue").alias("_previous")
    )
    joined = monthly.join(previous, on="_month_index", how="left")
    return joined.select(
        "order_year",
        "order_month",
        money(F.col("_revenue")).alias("monthly_revenue"),
        money(F.col("_previous")).alias("previous_revenue"),
        ratio_pct(F.col("_revenue") - F.col("_previous"), F.col("_previous")).alias("growth_pct"),
    ).orderBy("order_year", "order_month")


MONTHLY_REVENUE_GROWTH_SQL = """
WITH m AS (
  SELECT year(order_date)::INTEGER AS order_year, month(order_date)::INTEGER AS order_month,
         year(order_date) * 12 + month(order_date) - 1 AS idx,
         sum(sales::DECIMAL(18,4)) AS rev
  FROM order_lines WHERE order_date IS NOT NULL GROUP BY 1, 2, 3)
SELECT m.order_year, m.order_month, round(m.rev, 2)::DOUBLE AS monthly_revenue,
       round(p.rev, 2)::DOUBLE AS previous_revenue,
       round((m.rev - p.rev) * 100 / nullif(p.rev, 0), 2)::DOUBLE AS growth_pct
FROM m LEFT JOIN m AS p ON p.idx = m.idx - 1
"""


# --------------------------------------------------------------------------- products


def top_products_by_profit(lines: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most profitable products, grouped by name, sub-category and category.

    Sorted by the rounded profit, ties by the three keys ascending with nulls first.
    Spark plans the sort plus limit as a per-partition top-k (TakeOrderedAndProject).
    """
    keys = ["product_name", "sub_category", "category"]
    return (
        lines.groupBy(*keys)
        .agg(
            money(exact_sum("sales")).alias("total_revenue"),
            money(exact_sum("profit")).alias("total_profit"),
            margin_pct().alias("profit_margin_pct"),
            F.sum("quantity").cast("bigint").alias("units_sold"),
        )
        .orderBy(F.col("total_profit").desc(), *[F.col(c).asc_nulls_first() for c in keys])
        .limit(k)
    )


TOP_PRODUCTS_BY_PROFIT_SQL = """
SELECT product_name, sub_category, category,
       round(sum(sales::DECIMAL(18,4)), 2)::DOUBLE AS total_revenue,
       round(sum(profit::DECIMAL(18,4)), 2)::DOUBLE AS total_profit,
       round(sum(profit::DECIMAL(18,4)) * 100 / nullif(sum(sales::DECIMAL(18,4)), 0), 2)::DOUBLE
           AS profit_margin_pct,
       sum(quantity)::BIGINT AS units_sold
FROM order_lines
GROUP BY 1, 2, 3
ORDER BY total_profit DESC NULLS LAST, product_name NULLS FIRST, sub_category NULLS FIRST,
         category NULLS FIRST
LIMIT 10
"""


def subcategory_profitability(lines: DataFrame) -> DataFrame:
    """Revenue, profit, margin, units, discount and a status per category/sub-category.

    The status compares the unrounded profit sum with zero; zero and null are
    'Loss-Making'.
    """
    return (
        lines.groupBy("category", "sub_category")
        .agg(
            money(exact_sum("sales")).alias("total_revenue"),
            exact_sum("profit").alias("_profit"),
            margin_pct().alias("profit_margin_pct"),
            F.sum("quantity").cast("bigint").alias("units_sold"),
            mean_pct("discount").alias("avg_discount_pct"),
        )
        .select(
            "category",
            "sub_category",
            "total_revenue",
            money(F.col("_profit")).alias("total_profit"),
            "profit_margin_pct",
            "units_sold",
            "avg_discount_pct",
            F.when(F.col("_profit") > 0, F.lit("Profitable"))
            .otherwise(F.lit("Loss-Making"))
            .alias("profit_status"),
        )
        .orderBy(F.col("total_profit").desc(), "category", "sub_category")
    )


SUBCATEGORY_PROFITABILITY_SQL = """
SELECT category, sub_category,
       round(sum(sales::DECIMAL(18,4)), 2)::DOUBLE AS total_revenue,
       round(sum(profit::DECIMAL(18,4)), 2)::DOUBLE AS total_profit,
       round(sum(profit::DECIMAL(18,4)) * 100 / nullif(sum(sales::DECIMAL(18,4)), 0), 2)::DOUBLE
           AS profit_margin_pct,
       sum(quantity)::BIGINT AS units_sold,
       round(avg(discount::DECIMAL(18,4)) * 100, 2)::DOUBLE AS avg_discount_pct,
       CASE WHEN sum(profit::DECIMAL(18,4)) > 0 THEN 'Profitable' ELSE 'Loss-Making' END
           AS profit_status
FROM order_lines
GROUP BY 1, 2
"""


def subcategory_rank_within_category(lines: DataFrame) -> DataFrame:
    """Rank sub-categories by exact profit inside their own category.

    Ranks share ties and leave gaps. The window runs over the aggregated rows,
    partitioned by category, so each window partition holds one category's
    sub-categories only.
    """
    grouped = lines.groupBy("category", "sub_category").agg(exact_sum("profit").alias("_profit"))
    by_category = Window.partitionBy("category")
    ranked = Window.partitionBy("category").orderBy(F.col("_profit").desc_nulls_last())
    return grouped.select(
        "category",
        "sub_category",
        money(F.col("_profit")).alias("total_profit"),
        F.rank().over(ranked).cast("int").alias("profit_rank"),
        ratio_pct(F.col("_profit"), F.sum("_profit").over(by_category)).alias(
            "share_of_category_pct"
        ),
    ).orderBy("category", "profit_rank", "sub_category")


SUBCATEGORY_RANK_WITHIN_CATEGORY_SQL = """
WITH g AS (
  SELECT category, sub_category, sum(profit::DECIMAL(18,4)) AS p
  FROM order_lines GROUP BY 1, 2)
SELECT category, sub_category, round(p, 2)::DOUBLE AS total_profit,
       (rank() OVER (PARTITION BY category ORDER BY p DESC NULLS LAST))::INTEGER AS profit_rank,
       round(p * 100 / nullif(sum(p) OVER (PARTITION BY category), 0), 2)::DOUBLE
           AS share_of_category_pct
FROM g
"""


# --------------------------------------------------------------------------- places


def region_performance(lines: DataFrame) -> DataFrame:
    """Orders, revenue, profit, margin and discount per exact region text."""
    return (
        lines.groupBy("region")
        .agg(
            distinct_count("order_id").alias("total_orders"),
            money(exact_sum("sales")).alias("total_revenue"),
            money(exact_sum("profit")).alias("total_profit"),
            margin_pct().alias("profit_margin_pct"),
            mean_pct("discount").alias("avg_discount_pct"),
        )
        .orderBy(F.col("total_profit").desc(), "region")
    )


REGION_PERFORMANCE_SQL = """
SELECT region,
       count(DISTINCT order_id)::BIGINT AS total_orders,
       round(sum(sales::DECIMAL(18,4)), 2)::DOUBLE AS total_revenue,
       round(sum(profit::DECIMAL(18,4)), 2)::DOUBLE AS total_profit,
       round(sum(profit::DECIMAL(18,4)) * 100 / nullif(sum(sales::DECIMAL(18,4)), 0), 2)::DOUBLE
           AS profit_margin_pct,
       round(avg(discount::DECIMAL(18,4)) * 100, 2)::DOUBLE AS avg_discount_pct
FROM order_lines
GROUP BY 1
"""


def region_category_revenue(lines: DataFrame) -> DataFrame:
    """Revenue of each category within each region and its share of the region."""
    grouped = lines.groupBy("region", "category").agg(exact_sum("sales").alias("_revenue"))
    by_region = Window.partitionBy("region")
    return grouped.select(
        "region",
        "category",
        money(F.col("_revenue")).alias("total_revenue"),
        ratio_pct(F.col("_revenue"), F.sum("_revenue").over(by_region)).alias("region_share_pct"),
    ).orderBy("region", "category")


REGION_CATEGORY_REVENUE_SQL = """
WITH g AS (
  SELECT region, category, sum(sales::DECIMAL(18,4)) AS r FROM order_lines GROUP BY 1, 2)
SELECT region, category, round(r, 2)::DOUBLE AS total_revenue,
       round(r * 100 / nullif(sum(r) OVER (PARTITION BY region), 0), 2)::DOUBLE
           AS region_share_pct
FROM g
"""


def region_segment_rollup(lines: DataFrame) -> DataFrame:
    """Revenue and profit by (region, segment), region subtotals and a grand total.

    ``level`` is 0 for a (region, segment) group, 1 for a region subtotal and 2 for the
    grand total, telling subtotals apart from groups whose keys are null.
    """
    rolled = lines.rollup("region", "segment").agg(
        F.grouping_id().alias("_gid"),
        money(exact_sum("sales")).alias("total_revenue"),
        money(exact_sum("profit")).alias("total_profit"),
    )
    level = F.when(F.col("_gid") == 0, 0).when(F.col("_gid") == 1, 1).otherwise(2)
    return rolled.select(
        "region", "segment", level.cast("int").alias("level"), "total_revenue", "total_profit"
    ).orderBy("level", "region", "segment")


REGION_SEGMENT_ROLLUP_SQL = """
SELECT region, segment,
       (CASE grouping(region, segment) WHEN 0 THEN 0 WHEN 1 THEN 1 ELSE 2 END)::INTEGER AS level,
       round(sum(sales::DECIMAL(18,4)), 2)::DOUBLE AS total_revenue,
       round(sum(profit::DECIMAL(18,4)), 2)::DOUBLE AS total_profit
FROM order_lines
GROUP BY ROLLUP (region, segment)
"""


# --------------------------------------------------------------------------- customers


def segment_analysis(lines: DataFrame) -> DataFrame:
    """Customers, orders, revenue, profit, margin and order value per segment."""
    return (
        lines.groupBy("segment")
        .agg(
            distinct_count("customer_id").alias("unique_customers"),
            distinct_count("order_id").alias("total_orders"),
            exact_sum("sales").alias("_revenue"),
            money(exact_sum("profit")).alias("total_profit"),
            margin_pct().alias("profit_margin_pct"),
        )
        .select(
            "segment",
            "unique_customers",
            "total_orders",
            money(F.col("_revenue")).alias("total_revenue"),
            "total_profit",
            "profit_margin_pct",
            money(F.try_divide(F.col("_revenue"), F.col("total_orders"))).alias("avg_order_value"),
        )
        .orderBy(F.col("total_profit").desc(), "segment")
    )


SEGMENT_ANALYSIS_SQL = """
SELECT segment,
       count(DISTINCT customer_id)::BIGINT AS unique_customers,
       count(DISTINCT order_id)::BIGINT AS total_orders,
       round(sum(sales::DECIMAL(18,4)), 2)::DOUBLE AS total_revenue,
       round(sum(profit::DECIMAL(18,4)), 2)::DOUBLE AS total_profit,
       round(sum(profit::DECIMAL(18,4)) * 100 / nullif(sum(sales::DECIMAL(18,4)), 0), 2)::DOUBLE
           AS profit_margin_pct,
       round(sum(sales::DECIMAL(18,4)) / nullif(count(DISTINCT order_id), 0), 2)::DOUBLE
           AS avg_order_value
FROM order_lines
GROUP BY 1
"""


def top_customers_by_revenue(lines: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` customers with the highest exact revenue, with their share of all revenue.

    The share's denominator is the revenue of every line, null customers included: a
    scalar subquery that reads only the sales column and aggregates map-side to one row
    per task before its single-row merge.
    """
    per_customer = lines.groupBy("customer_id").agg(
        distinct_count("order_id").alias("orders"),
        exact_sum("sales").alias("_revenue"),
        exact_sum("profit").alias("_profit"),
    )
    total = lines.agg(exact_sum("sales")).scalar()
    return (
        per_customer.where(F.col("customer_id").isNotNull())
        .orderBy(F.col("_revenue").desc_nulls_last(), F.col("customer_id").asc())
        .limit(k)
        .select(
            "customer_id",
            "orders",
            money(F.col("_revenue")).alias("total_revenue"),
            money(F.col("_profit")).alias("total_profit"),
            ratio_pct(F.col("_revenue"), total).alias("revenue_share_pct"),
        )
    )


TOP_CUSTOMERS_BY_REVENUE_SQL = """
WITH c AS (
  SELECT customer_id, count(DISTINCT order_id)::BIGINT AS orders,
         sum(sales::DECIMAL(18,4)) AS r, sum(profit::DECIMAL(18,4)) AS p
  FROM order_lines GROUP BY 1),
t AS (SELECT sum(sales::DECIMAL(18,4)) AS total FROM order_lines)
SELECT customer_id, orders, round(r, 2)::DOUBLE AS total_revenue,
       round(p, 2)::DOUBLE AS total_profit,
       round(r * 100 / nullif(t.total, 0), 2)::DOUBLE AS revenue_share_pct
FROM c, t
WHERE customer_id IS NOT NULL
ORDER BY r DESC NULLS LAST, customer_id
LIMIT 10
"""


def customer_orders_summary(lines: DataFrame) -> DataFrame:
    """Per customer: orders, lines, revenue, profit, first and last order dates."""
    return lines.groupBy("customer_id").agg(
        distinct_count("order_id").alias("orders"),
        F.count(F.lit(1)).alias("lines"),
        money(exact_sum("sales")).alias("total_revenue"),
        money(exact_sum("profit")).alias("total_profit"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )


CUSTOMER_ORDERS_SUMMARY_SQL = """
SELECT customer_id, count(DISTINCT order_id)::BIGINT AS orders, count(*)::BIGINT AS lines,
       round(sum(sales::DECIMAL(18,4)), 2)::DOUBLE AS total_revenue,
       round(sum(profit::DECIMAL(18,4)), 2)::DOUBLE AS total_profit,
       min(order_date) AS first_order_date, max(order_date) AS last_order_date
FROM order_lines
GROUP BY 1
"""


# --------------------------------------------------------------------------- operations


def ship_mode_performance(lines: DataFrame) -> DataFrame:
    """Lines, orders, revenue and lead-time figures per shipping mode."""
    days = ship_days()
    return (
        lines.groupBy("ship_mode")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            distinct_count("order_id").alias("orders"),
            money(exact_sum("sales")).alias("total_revenue"),
            mean_days(days).alias("avg_ship_days"),
            F.min(days).cast("int").alias("min_ship_days"),
            F.max(days).cast("int").alias("max_ship_days"),
        )
        .orderBy("ship_mode")
    )


SHIP_MODE_PERFORMANCE_SQL = """
SELECT ship_mode, count(*)::BIGINT AS lines, count(DISTINCT order_id)::BIGINT AS orders,
       round(sum(sales::DECIMAL(18,4)), 2)::DOUBLE AS total_revenue,
       round(avg((ship_date - order_date)::DECIMAL(18,4)), 1)::DOUBLE AS avg_ship_days,
       min(ship_date - order_date)::INTEGER AS min_ship_days,
       max(ship_date - order_date)::INTEGER AS max_ship_days
FROM order_lines
GROUP BY 1
"""


def discount_profit_curve(lines: DataFrame) -> DataFrame:
    """Lines, revenue, profit and margin at each discount level, by discount."""
    return (
        lines.groupBy("discount")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            money(exact_sum("sales")).alias("total_revenue"),
            money(exact_sum("profit")).alias("total_profit"),
            margin_pct().alias("profit_margin_pct"),
        )
        .orderBy(F.col("discount").asc_nulls_first())
    )


DISCOUNT_PROFIT_CURVE_SQL = """
SELECT discount, count(*)::BIGINT AS lines,
       round(sum(sales::DECIMAL(18,4)), 2)::DOUBLE AS total_revenue,
       round(sum(profit::DECIMAL(18,4)), 2)::DOUBLE AS total_profit,
       round(sum(profit::DECIMAL(18,4)) * 100 / nullif(sum(sales::DECIMAL(18,4)), 0), 2)::DOUBLE
           AS profit_margin_pct
FROM order_lines
GROUP BY 1
ORDER BY 1 NULLS FIRST
"""


def lines_per_order_histogram(lines: DataFrame) -> DataFrame:
    """How many orders have one, two, three or more lines.

    Two aggregations: lines per order (keyed by order id, so no hot key) and orders per
    line count (a handful of groups). The share's denominator is a scalar subquery over
    the histogram rows.
    """
    per_order = (
        lines.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.count(F.lit(1)).alias("lines_per_order"))
    )
    histogram = per_order.groupBy("lines_per_order").agg(F.count(F.lit(1)).alias("orders"))
    total = histogram.agg(F.sum("orders")).scalar()
    return histogram.select(
        F.col("lines_per_order").cast("bigint"),
        F.col("orders").cast("bigint"),
        ratio_pct(F.col("orders"), total).alias("share_pct"),
    ).orderBy("lines_per_order")


LINES_PER_ORDER_HISTOGRAM_SQL = """
WITH o AS (SELECT order_id, count(*) AS n FROM order_lines WHERE order_id IS NOT NULL GROUP BY 1),
h AS (SELECT n AS lines_per_order, count(*) AS orders FROM o GROUP BY 1)
SELECT lines_per_order::BIGINT AS lines_per_order, orders::BIGINT AS orders,
       round(orders::DECIMAL(38,4) * 100 / (SELECT sum(orders) FROM h), 2)::DOUBLE AS share_pct
FROM h
"""


# --------------------------------------------------------------------------- approximate


def approx_distinct_by_month(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct orders and customers per month (HyperLogLog++).

    Sketches merge map-side, so the shuffle carries one small sketch per month and
    partition regardless of how many distinct ids there are. ``rsd`` is the relative
    standard deviation of each estimate.
    """
    return (
        lines.groupBy(_year().alias("order_year"), _month().alias("order_month"))
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.approx_count_distinct("order_id", rsd).alias("approx_orders"),
            F.approx_count_distinct("customer_id", rsd).alias("approx_customers"),
        )
        .orderBy("order_year", "order_month")
    )


def heavy_customers_approx(lines: DataFrame, share: float = 0.01) -> DataFrame:
    """Customers holding at least ``share`` of all order lines: the skewed keys.

    Line counts per customer are aggregated map-side before the shuffle, so even a
    customer holding a third of all lines costs one partial row per input partition.
    The counts are exact (an exact count is within any estimate's tolerance); the total
    is a scalar subquery counting every line, null customers included.
    """
    per_customer = lines.groupBy("customer_id").agg(F.count(F.lit(1)).alias("_lines"))
    total = lines.agg(F.count(F.lit(1))).scalar()
    return (
        per_customer.where(F.col("customer_id").isNotNull())
        .where(F.col("_lines") >= F.lit(share) * total)
        .select(
            "customer_id",
            F.col("_lines").cast("bigint").alias("approx_lines"),
            ratio_pct(F.col("_lines"), total).alias("line_share_pct"),
        )
        .orderBy(F.col("approx_lines").desc(), "customer_id")
    )


HEAVY_CUSTOMERS_APPROX_SQL = """
WITH c AS (SELECT customer_id, count(*) AS n FROM order_lines GROUP BY 1),
t AS (SELECT count(*) AS total FROM order_lines)
SELECT customer_id, n::BIGINT AS approx_lines,
       round(n::DECIMAL(38,4) * 100 / t.total, 2)::DOUBLE AS line_share_pct
FROM c, t
WHERE customer_id IS NOT NULL AND n >= 0.01 * t.total
"""


# --------------------------------------------------------------------------- further views


def segment_monthly_trend(lines: DataFrame) -> DataFrame:
    """Monthly orders, revenue, profit and margin per customer segment (exact text; null
    segment and null dates form their own groups): the trend chart split by segment."""
    return (
        lines.groupBy("segment", _year().alias("order_year"), _month().alias("order_month"))
        .agg(
            distinct_count("order_id").alias("orders"),
            money(exact_sum("sales")).alias("total_revenue"),
            money(exact_sum("profit")).alias("total_profit"),
            margin_pct().alias("profit_margin_pct"),
        )
        .orderBy("segment", "order_year", "order_month")
    )


SEGMENT_MONTHLY_TREND_SQL = """
SELECT segment, year(order_date)::INTEGER AS order_year, month(order_date)::INTEGER AS order_month,
       count(DISTINCT order_id)::BIGINT AS orders,
       round(sum(sales::DECIMAL(18,4)), 2)::DOUBLE AS total_revenue,
       round(sum(profit::DECIMAL(18,4)), 2)::DOUBLE AS total_profit,
       round(sum(profit::DECIMAL(18,4)) * 100 / nullif(sum(sales::DECIMAL(18,4)), 0), 2)::DOUBLE
           AS profit_margin_pct
FROM order_lines
GROUP BY 1, 2, 3
"""


def state_profitability_rank(lines: DataFrame) -> DataFrame:
    """States ranked by exact profit within their region, with margin and a loss flag.

    The map's drill-down: which states carry a region and which lose money. Ranks share
    ties and leave gaps; the window runs over the aggregated (region, state) rows,
    partitioned by region.
    """
    grouped = lines.groupBy("region", "state").agg(
        exact_sum("sales").alias("_revenue"), exact_sum("profit").alias("_profit")
    )
    ranked = Window.partitionBy("region").orderBy(F.col("_profit").desc_nulls_last())
    return grouped.select(
        "region",
        "state",
        money(F.col("_revenue")).alias("total_revenue"),
        money(F.col("_profit")).alias("total_profit"),
        ratio_pct(F.col("_profit"), F.col("_revenue")).alias("profit_margin_pct"),
        F.rank().over(ranked).cast("int").alias("profit_rank"),
        F.coalesce(F.col("_profit") < 0, F.lit(False)).alias("is_loss_making"),
    ).orderBy("region", "profit_rank", "state")


STATE_PROFITABILITY_RANK_SQL = """
WITH g AS (SELECT region, state, sum(sales::DECIMAL(18,4)) AS r, sum(profit::DECIMAL(18,4)) AS p
           FROM order_lines GROUP BY 1, 2)
SELECT region, state, round(r, 2)::DOUBLE AS total_revenue, round(p, 2)::DOUBLE AS total_profit,
       round(p * 100 / nullif(r, 0), 2)::DOUBLE AS profit_margin_pct,
       (rank() OVER (PARTITION BY region ORDER BY p DESC NULLS LAST))::INTEGER AS profit_rank,
       coalesce(p < 0, false) AS is_loss_making
FROM g
"""

# Discount bands: (label, lower bound inclusive, upper bound exclusive) as fractions.
DISCOUNT_BANDS = (
    ("none", 0.0, 0.005),
    ("up to 10%", 0.005, 0.105),
    ("10-20%", 0.105, 0.205),
    ("20-40%", 0.205, 0.405),
    ("above 40%", 0.405, float("inf")),
)


def discount_band(discount: Column) -> Column:
    """The discount band of a fraction; null discount gives a null band."""
    band = F.lit(None).cast("string")
    for label, low, high in reversed(DISCOUNT_BANDS):
        band = F.when((discount >= F.lit(low)) & (discount < F.lit(high)), F.lit(label)).otherwise(band)
    return band


def discount_band_summary(lines: DataFrame) -> DataFrame:
    """Lines, revenue, profit and margin per discount band, in band order (unbanded
    lines, such as null or negative discounts, form a null band listed first)."""
    order = F.lit(None).cast("int")
    for i, (label, _, _) in enumerate(DISCOUNT_BANDS):
        order = F.when(F.col("discount_band") == label, F.lit(i)).otherwise(order)
    return (
        lines.groupBy(discount_band(F.col("discount")).alias("discount_band"))
        .agg(
            F.count(F.lit(1)).alias("lines"),
            money(exact_sum("sales")).alias("total_revenue"),
            money(exact_sum("profit")).alias("total_profit"),
            margin_pct().alias("profit_margin_pct"),
        )
        .orderBy(order.asc_nulls_first())
    )


DISCOUNT_BAND_SUMMARY_SQL = """
SELECT CASE WHEN discount >= 0 AND discount < 0.005 THEN 'none'
            WHEN discount >= 0.005 AND discount < 0.105 THEN 'up to 10%'
            WHEN discount >= 0.105 AND discount < 0.205 THEN '10-20%'
            WHEN discount >= 0.205 AND discount < 0.405 THEN '20-40%'
            WHEN discount >= 0.405 THEN 'above 40%' END AS discount_band,
       count(*)::BIGINT AS lines,
       round(sum(sales::DECIMAL(18,4)), 2)::DOUBLE AS total_revenue,
       round(sum(profit::DECIMAL(18,4)), 2)::DOUBLE AS total_profit,
       round(sum(profit::DECIMAL(18,4)) * 100 / nullif(sum(sales::DECIMAL(18,4)), 0), 2)::DOUBLE
           AS profit_margin_pct
FROM order_lines
GROUP BY 1
"""


def category_year_over_year(lines: DataFrame) -> DataFrame:
    """Revenue and profit per category and order year, with revenue growth against the
    category's previous calendar year (null when that year has no rows or no revenue).

    The previous year is found by an equi-join of the yearly aggregates on the year
    shifted by one; rows with a null order date are excluded.
    """
    yearly = (
        lines.where(F.col("order_date").isNotNull())
        .groupBy("category", _year().alias("order_year"))
        .agg(exact_sum("sales").alias("_revenue"), exact_sum("profit").alias("_profit"))
    )
    previous = yearly.select(
        F.col("category").alias("_prev_category"),
        (F.col("order_year") + 1).alias("_prev_year"),
        F.col("_revenue").alias("_previous"),
    )
    # Null-safe on the category, so rows without a category form a series of their own.
    joined = yearly.join(
        previous,
        F.col("category").eqNullSafe(F.col("_prev_category")) & (F.col("order_year") == F.col("_prev_year")),
        "left",
    )
    return joined.select(
        "category",
        "order_year",
        money(F.col("_revenue")).alias("total_revenue"),
        money(F.col("_profit")).alias("total_profit"),
        money(F.col("_previous")).alias("previous_revenue"),
        ratio_pct(F.col("_revenue") - F.col("_previous"), F.col("_previous")).alias("revenue_growth_pct"),
    ).orderBy("category", "order_year")


CATEGORY_YEAR_OVER_YEAR_SQL = """
WITH y AS (
  SELECT category, year(order_date)::INTEGER AS order_year,
         sum(sales::DECIMAL(18,4)) AS r, sum(profit::DECIMAL(18,4)) AS p
  FROM order_lines WHERE order_date IS NOT NULL GROUP BY 1, 2)
SELECT y.category, y.order_year, round(y.r, 2)::DOUBLE AS total_revenue,
       round(y.p, 2)::DOUBLE AS total_profit, round(prev.r, 2)::DOUBLE AS previous_revenue,
       round((y.r - prev.r) * 100 / nullif(prev.r, 0), 2)::DOUBLE AS revenue_growth_pct
FROM y LEFT JOIN y AS prev
  ON prev.category IS NOT DISTINCT FROM y.category AND prev.order_year = y.order_year - 1
"""


def customer_repeat_rate(lines: DataFrame) -> DataFrame:
    """Per segment and order year: customers, customers ordering in more than one
    calendar month of that year, and their share.

    Months per customer come from a distinct (segment, year, customer, month)
    aggregation, so a customer with a large share of lines adds one row per month, not
    one per line. Null customers and null dates are excluded.
    """
    months = (
        lines.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
        .groupBy("segment", _year().alias("order_year"), "customer_id")
        .agg(F.count_distinct(_month()).alias("_months"))
    )
    return (
        months.groupBy("segment", "order_year")
        .agg(
            F.count(F.lit(1)).alias("customers"),
            F.count_if(F.col("_months") > 1).alias("repeat_customers"),
        )
        .select(
            "segment",
            "order_year",
            "customers",
            "repeat_customers",
            ratio_pct(F.col("repeat_customers"), F.col("customers")).alias("repeat_rate_pct"),
        )
        .orderBy("segment", "order_year")
    )


CUSTOMER_REPEAT_RATE_SQL = """
WITH m AS (
  SELECT segment, year(order_date)::INTEGER AS order_year, customer_id,
         count(DISTINCT month(order_date)) AS months
  FROM order_lines WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
  GROUP BY 1, 2, 3)
SELECT segment, order_year, count(*)::BIGINT AS customers,
       count(*) FILTER (WHERE months > 1)::BIGINT AS repeat_customers,
       round(count(*) FILTER (WHERE months > 1) * 100.0 / count(*), 2)::DOUBLE AS repeat_rate_pct
FROM m GROUP BY 1, 2
"""
