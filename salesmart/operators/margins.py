"""Why margins differ: what is sold, or what is earned on it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from salesmart.functions.measures import exact_sum, round_away


def _rate(profit: Column, sales: Column) -> Column:
    """profit / sales of exact sums; null when there are no sales."""
    return F.try_divide(profit.cast("double"), sales.cast("double"))


def _pct(rate: Column) -> Column:
    # Rounded as a decimal of ten places, so that a value exactly between two figures is not
    # pushed to the wrong one by the last bit of a double.
    return round_away((rate * 100).cast(DecimalType(28, 10)), 2)


def region_margin_drivers(lines: DataFrame) -> DataFrame:
    """Each region's margin and its gap to the margin of all lines, split in two.

    ``mix_effect_pct`` is the gap the region would have if every sub-category earned there
    what it earns everywhere; ``rate_effect_pct`` is the rest, which comes from earning more
    or less on the same goods. Null regions and sub-categories are groups. All figures are
    null for a region without sales. A sub-category without sales anywhere has no mix effect.
    """
    groups = lines.groupBy("region", "sub_category").agg(
        exact_sum("sales").alias("sales"), exact_sum("profit").alias("profit"))
    everywhere = Window.partitionBy("sub_category")
    usual = _rate(F.sum("profit").over(everywhere), F.sum("sales").over(everywhere))
    totals = lines.agg(exact_sum("sales").alias("sales"), exact_sum("profit").alias("profit"))
    overall = totals.select(_rate(F.col("profit"), F.col("sales"))).scalar()
    expected = F.col("sales").cast("double") * F.coalesce("usual", F.lit(0.0))
    regions = groups.withColumn("usual", usual).groupBy("region").agg(
        _rate(F.sum("profit"), F.sum("sales")).alias("margin"),
        _rate(F.sum(expected), F.sum("sales")).alias("expected"),
    ).withColumn("overall", overall)
    # Without sales anywhere, or in the region, one of these is null, and so is every figure.
    known = F.col("margin").isNotNull() & F.col("overall").isNotNull()
    figures = {
        "profit_margin_pct": F.col("margin"),
        "margin_gap_pct": F.col("margin") - F.col("overall"),
        "mix_effect_pct": F.col("expected") - F.col("overall"),
        "rate_effect_pct": F.col("margin") - F.col("expected"),
    }
    return regions.select("region", *[_pct(F.when(known, rate)).alias(name) for name, rate in figures.items()])


REGION_MARGIN_DRIVERS_SQL = """
WITH g AS (SELECT region, sub_category, sum(sales::DECIMAL(18,4))::DOUBLE AS s, sum(profit::DECIMAL(18,4))::DOUBLE AS p
           FROM order_lines GROUP BY ALL),
     usual AS (SELECT *, sum(p) OVER (PARTITION BY sub_category) / nullif(sum(s) OVER (PARTITION BY sub_category), 0) AS u
               FROM g),
     r AS (SELECT region, sum(p) / nullif(sum(s), 0) AS m, sum(s * coalesce(u, 0)) / nullif(sum(s), 0) AS e,
                  (SELECT sum(p) / nullif(sum(s), 0) FROM g) AS o
           FROM usual GROUP BY region)
SELECT region, round(100 * m + 0 * o, 2) AS profit_margin_pct, round(100 * (m - o), 2) AS margin_gap_pct,
       round(100 * (e - o), 2) AS mix_effect_pct, round(100 * (m - e) + 0 * o, 2) AS rate_effect_pct
FROM r
"""
