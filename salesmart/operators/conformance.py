"""Conformance of order lines to the master dimensions: ship-mode lead times,
the product catalogue and the geography of delivery places.

Each check is one join of the fact table with a small dimension. Spark broadcasts the
dimension as long as its bytes are below ``spark.sql.autoBroadcastJoinThreshold``, so the
fact table is streamed once and never shuffled; a larger dimension gets a shuffled join.
Only failing lines are returned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.measures import ratio_pct, ship_days

CATALOG_FIELDS = ("product_name", "category", "sub_category")


def lead_time_conformance(lines: DataFrame, ship_modes: DataFrame) -> DataFrame:
    """Lines whose ship mode is unknown, a date is missing, or whose lead time lies
    outside the mode's [min_days, max_days] (ends allowed)."""
    modes = ship_modes.select(
        F.col("ship_mode").alias("_mode"),
        F.col("min_days").alias("_min_days"),
        F.col("max_days").alias("_max_days"),
    )
    days = ship_days().cast("int")
    joined = lines.select("row_id", "order_id", "ship_mode", days.alias("order_to_ship_days")).join(
        modes, F.col("ship_mode") == F.col("_mode"), "left"
    )
    d = F.col("order_to_ship_days")
    reason = (
        F.when(F.col("_mode").isNull(), F.lit("unknown_mode"))
        .when(d.isNull(), F.lit("missing_date"))
        .when(d < F.col("_min_days"), F.lit("too_fast"))
        .when(d > F.col("_max_days"), F.lit("too_slow"))
    )
    return joined.select(
        "row_id", "order_id", "ship_mode", "order_to_ship_days", reason.alias("reason")
    ).where(F.col("reason").isNotNull())


def catalog_conformance(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Lines whose product id is unknown, or whose name, category or sub-category
    differ from the catalogue (null differs from any value; text compared exactly)."""
    cat = catalog.select(
        F.col("product_id").alias("_pid"), *[F.col(c).alias(f"_cat_{c}") for c in CATALOG_FIELDS]
    )
    joined = lines.select("row_id", "product_id", *CATALOG_FIELDS).join(
        cat, F.col("product_id") == F.col("_pid"), "left"
    )
    differing = F.filter(
        F.array(
            *[F.when(~F.col(c).eqNullSafe(F.col(f"_cat_{c}")), F.lit(c)) for c in CATALOG_FIELDS]
        ),
        lambda x: x.isNotNull(),
    )
    mismatched = F.when(F.col("_pid").isNull(), F.array(F.lit("product_id"))).otherwise(differing)
    return joined.select("row_id", "product_id", mismatched.alias("mismatched_columns")).where(
        F.size("mismatched_columns") > 0
    )


def geography_conformance(lines: DataFrame, geography: DataFrame) -> DataFrame:
    """Lines whose (region, state, city) equals no known place; any null fails."""
    places = geography.select("region", "state", "city").distinct()
    return lines.select("row_id", "region", "state", "city").join(
        places, ["region", "state", "city"], "left_anti"
    ).select("row_id", "region", "state", "city")


LEAD_TIME_CONFORMANCE_SQL = """
WITH j AS (
  SELECT l.row_id, l.order_id, l.ship_mode, (l.ship_date - l.order_date)::INTEGER AS order_to_ship_days,
         m.ship_mode AS known, m.min_days, m.max_days
  FROM order_lines l LEFT JOIN ship_modes m ON l.ship_mode = m.ship_mode)
SELECT row_id, order_id, ship_mode, order_to_ship_days,
       CASE WHEN known IS NULL THEN 'unknown_mode'
            WHEN order_to_ship_days IS NULL THEN 'missing_date'
            WHEN order_to_ship_days < min_days THEN 'too_fast'
            WHEN order_to_ship_days > max_days THEN 'too_slow' END AS reason
FROM j
WHERE known IS NULL OR order_to_ship_days IS NULL
   OR order_to_ship_days < min_days OR order_to_ship_days > max_days
"""

CATALOG_CONFORMANCE_SQL = """
SELECT l.row_id, l.product_id,
       CASE WHEN c.product_id IS NULL THEN ['product_id']
            ELSE list_filter([
              CASE WHEN l.product_name IS DISTINCT FROM c.product_name THEN 'product_name' END,
              CASE WHEN l.category IS DISTINCT FROM c.category THEN 'category' END,
              CASE WHEN l.sub_category IS DISTINCT FROM c.sub_category THEN 'sub_category' END],
              lambda x: x IS NOT NULL) END AS mismatched_columns
FROM order_lines l LEFT JOIN product_catalog c ON l.product_id = c.product_id
WHERE c.product_id IS NULL
   OR l.product_name IS DISTINCT FROM c.product_name
   OR l.category IS DISTINCT FROM c.category
   OR l.sub_category IS DISTINCT FROM c.sub_category
"""

GEOGRAPHY_CONFORMANCE_SQL = """
SELECT row_id, region, state, city FROM order_lines l
WHERE NOT EXISTS (SELECT 1 FROM geography g
                  WHERE g.region = l.region AND g.state = l.state AND g.city = l.city)
"""


# Sales are rounded to cents, so a unit price read back as sales / quantity may sit up
# to half a cent outside the range it was drawn from.
PRICE_TOLERANCE = 0.005


def line_price_conformance(lines: DataFrame, catalog: DataFrame,
                           tolerance: float = PRICE_TOLERANCE) -> DataFrame:
    """Lines whose unit price (sales / quantity; discounts lower profit, not sales) lies
    outside the catalogue's price range for their product, beyond ``tolerance``.

    Lines with an unknown product, no sales or no positive quantity are not judged here
    (``catalog_conformance`` reports unknown products).
    """
    cat = catalog.select(F.col("product_id").alias("_pid"), "min_price", "max_price")
    priced = lines.where((F.col("quantity") > 0) & F.col("sales").isNotNull()).select(
        "row_id", "product_id", (F.col("sales") / F.col("quantity")).alias("_unit")
    ).join(cat, F.col("product_id") == F.col("_pid"))
    reason = (
        F.when(F.col("_unit") < F.col("min_price") - tolerance, F.lit("below_range"))
        .when(F.col("_unit") > F.col("max_price") + tolerance, F.lit("above_range"))
    )
    return priced.select(
        "row_id",
        "product_id",
        F.round(F.col("_unit"), 2).alias("unit_price"),
        "min_price",
        "max_price",
        reason.alias("reason"),
    ).where(F.col("reason").isNotNull())


LINE_PRICE_CONFORMANCE_SQL = """
WITH p AS (
  SELECT l.row_id, l.product_id, l.sales / l.quantity AS unit, c.min_price, c.max_price
  FROM order_lines l JOIN product_catalog c ON l.product_id = c.product_id
  WHERE l.quantity > 0 AND l.sales IS NOT NULL)
SELECT row_id, product_id, round(unit, 2) AS unit_price, min_price, max_price,
       CASE WHEN unit < min_price - 0.005 THEN 'below_range' ELSE 'above_range' END AS reason
FROM p
WHERE unit < min_price - 0.005 OR unit > max_price + 0.005
"""


def lead_time_breach_rate(lines: DataFrame, ship_modes: DataFrame) -> DataFrame:
    """Per ship mode and order month: lines with both dates and a known mode, those
    shipped faster or slower than the mode promises, and their share.

    Lines with an unknown mode or a missing date are data problems rather than breaches
    and are left to ``lead_time_conformance``. One broadcast join (size-checked) and one
    grouped aggregation.
    """
    modes = ship_modes.select(F.col("ship_mode").alias("_mode"), "min_days", "max_days")
    days = ship_days()
    judged = lines.where(F.col("order_date").isNotNull() & F.col("ship_date").isNotNull()).select(
        "ship_mode",
        F.year("order_date").cast("int").alias("order_year"),
        F.month("order_date").cast("int").alias("order_month"),
        days.alias("_days"),
    ).join(modes, F.col("ship_mode") == F.col("_mode"))
    breach = (F.col("_days") < F.col("min_days")) | (F.col("_days") > F.col("max_days"))
    return judged.groupBy("ship_mode", "order_year", "order_month").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(breach).alias("breaches")
    ).select(
        "ship_mode",
        "order_year",
        "order_month",
        "lines",
        "breaches",
        ratio_pct(F.col("breaches"), F.col("lines")).alias("breach_rate_pct"),
    ).orderBy("ship_mode", "order_year", "order_month")


LEAD_TIME_BREACH_RATE_SQL = """
WITH j AS (
  SELECT l.ship_mode, year(l.order_date)::INTEGER AS order_year,
         month(l.order_date)::INTEGER AS order_month, l.ship_date - l.order_date AS d,
         m.min_days, m.max_days
  FROM order_lines l JOIN ship_modes m ON l.ship_mode = m.ship_mode
  WHERE l.order_date IS NOT NULL AND l.ship_date IS NOT NULL)
SELECT ship_mode, order_year, order_month, count(*)::BIGINT AS lines,
       count(*) FILTER (WHERE d < min_days OR d > max_days)::BIGINT AS breaches,
       round(count(*) FILTER (WHERE d < min_days OR d > max_days)::DECIMAL(38,6) * 100 / count(*), 2)::DOUBLE
           AS breach_rate_pct
FROM j GROUP BY 1, 2, 3
"""
