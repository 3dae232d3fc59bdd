"""Shared business measures and rounding rules.

Money columns arrive as doubles, nearly all of them with at most four decimal places.
Summing doubles across a cluster gives results that depend on the order of addition, so
every sum here is exact: each value is split into whole units and ten-thousandths, both
parts are summed as 64-bit integers, and the two sums are combined once as a decimal. The
partial sums computed before a shuffle and the final merge are then exact and independent
of partitioning, without arbitrary-precision arithmetic per row. Only the few values with
more decimal places are summed as decimals of twelve places.

Two rounding rules are used:

* aggregates (sums, ratios, means) are rounded half away from zero on the exact decimal
  value (``round`` on a decimal);
* per-line derived columns are rounded half to even, as a column-wise rounding of
  doubles does (``rint(x * 10^d) / 10^d``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Money and fraction columns are summed in ten-thousandths (four decimal places).
_PARTS = 10_000
_SUM = DecimalType(38, 12)


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact_sum(c: str | Column) -> Column:
    """Exact sum of a money column as a decimal; null when it has no non-null values.

    Values are taken to twelve decimal places. Whole units sum without overflow up to
    9.2e18; the ten-thousandths (0..10000 per row) up to 9.2e14 rows. A sum beyond that
    is an error, never a wrong figure.
    """
    x = col_of(c).cast("double")
    short = F.rint(x * float(_PARTS)) / float(_PARTS) == x
    whole = F.floor(x)
    parts = F.rint((x - whole) * F.lit(float(_PARTS))).cast("bigint")
    zero = F.lit(0).cast(_SUM)
    shorts = F.sum(F.when(short, whole)).cast(_SUM) + (
        F.sum(F.when(short, parts)).cast(DecimalType(30, 0)) * F.lit("0.0001").cast(DecimalType(5, 4))).cast(_SUM)
    longs = F.sum(F.when(~short, x.cast(DecimalType(28, 12)))).cast(_SUM)
    return F.when(shorts.isNotNull() | longs.isNotNull(),
                  (F.coalesce(shorts, zero) + F.coalesce(longs, zero)).cast(_SUM))


def round_away(x: Column, places: int) -> Column:
    """Round a decimal half away from zero and return a double."""
    return F.round(x, places).cast("double")


def money(sum_expr: Column, places: int = 2) -> Column:
    """An exact sum rounded half away from zero, as double."""
    return round_away(sum_expr, places)


def ratio_pct(numerator: Column, denominator: Column, places: int = 2) -> Column:
    """numerator / denominator x 100, rounded half away from zero; null when the
    denominator is 0 or null."""
    # Of these widths Spark keeps 12 places of the quotient, so it is rounded only once.
    wide = DecimalType(26, 8)
    return round_away(F.try_divide((numerator * F.lit(100)).cast(wide), denominator.cast(wide)), places)


def margin_pct(profit_col: str = "profit", sales_col: str = "sales", places: int = 2) -> Column:
    """Ratio of exact sums: sum(profit) / sum(sales) x 100 (never a mean of line margins)."""
    return ratio_pct(exact_sum(profit_col), exact_sum(sales_col), places)


def mean_pct(c: str | Column, places: int = 2) -> Column:
    """Mean of the non-null values of a fraction column x 100."""
    return ratio_pct(exact_sum(c), F.count(col_of(c)), places)


def ship_days(order_date: str = "order_date", ship_date: str = "ship_date") -> Column:
    """Whole days from order to shipment; negatives kept; null if either date is null."""
    return F.datediff(F.col(ship_date), F.col(order_date))


def mean_days(days: Column, places: int = 1) -> Column:
    """Exact mean of an integer day column, rounded half away from zero."""
    return round_away(
        F.try_divide(F.sum(days).cast(DecimalType(28, 0)), F.count(days)), places
    )


def distinct_count(c: str) -> Column:
    """Exact distinct count of non-null values."""
    return F.count_distinct(F.col(c))


def round_even(x: Column, places: int) -> Column:
    """Round a double half to even at ``places`` decimals; -0.0 becomes 0.0."""
    scale = float(10**places)
    return F.rint(x * F.lit(scale)) / F.lit(scale) + F.lit(0.0)
