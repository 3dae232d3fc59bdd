"""The seven derived columns the reports use, appended in one projection."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.measures import round_even, ship_days
from salesmart.sources.tables import DERIVED_COLUMNS


def derived_columns() -> dict:
    """Column expressions, in the order they are appended.

    ``profit_margin`` is a fraction (profit / sales) to 4 places and ``revenue_per_unit``
    is sales / quantity to 2 places, both rounded half to even and null when the divisor
    is 0 or null. Calendar parts and the month label come from the order date.
    """
    return {
        "profit_margin": round_even(
            F.try_divide(F.col("profit").cast("double"), F.col("sales").cast("double")), 4
        ),
        "order_to_ship_days": ship_days().cast("int"),
        "order_year": F.year("order_date").cast("int"),
        "order_month": F.month("order_date").cast("int"),
        "order_quarter": F.quarter("order_date").cast("int"),
        "order_month_name": F.date_format("order_date", "MMM yyyy"),
        "revenue_per_unit": round_even(
            F.try_divide(F.col("sales").cast("double"), F.col("quantity").cast("double")), 2
        ),
    }


def derive_columns(lines: DataFrame) -> DataFrame:
    """Append the derived columns to the order-line columns, replacing any that exist."""
    base = [c for c in lines.columns if c not in DERIVED_COLUMNS]
    exprs = derived_columns()
    return lines.select(*base, *[exprs[name].alias(name) for name in DERIVED_COLUMNS])


def profit_margin_expr():
    """The per-line margin exactly as ``derive_columns`` computes it."""
    return derived_columns()["profit_margin"]


# The seven derived columns as DuckDB expressions over the typed export columns.
DERIVED_SQL = """
       CASE WHEN sales = 0 OR sales IS NULL THEN NULL
            ELSE round_even(profit / sales * 10000, 0) / 10000 + 0.0 END AS profit_margin,
       (ship_date - order_date)::INTEGER AS order_to_ship_days,
       year(order_date)::INTEGER AS order_year, month(order_date)::INTEGER AS order_month,
       quarter(order_date)::INTEGER AS order_quarter,
       strftime(order_date, '%b %Y') AS order_month_name,
       CASE WHEN quantity = 0 OR quantity IS NULL THEN NULL
            ELSE round_even(sales / quantity * 100, 0) / 100 + 0.0 END AS revenue_per_unit
"""

# The same columns stated in DuckDB SQL over the fact table.
DERIVE_COLUMNS_SQL = f"""
SELECT row_id, order_id, order_date, ship_date, ship_mode, customer_id, customer_name, segment,
       country, city, state, postal_code, region, product_id, category, sub_category,
       product_name, sales, quantity, discount, profit, {DERIVED_SQL}
FROM order_lines
"""
