"""Monthly revenue forecast for each category, with a back-test over the last year."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions.measures import exact_sum, money

# A year counts this much of the one after it when the level of the next year is set.
YEAR_DECAY = 0.5
# The seasonal shape is averaged with this many years in which all months are alike, so that
# one odd month in a short history is not taken for a season.
EVEN_YEARS = 1.0


def _forecast(revenue: Column, oldest: Column, cut: Column, ahead: Column) -> Column:
    """Revenue ``ahead`` months (1 to 12) after the month that lies ``cut`` months back, from
    that month and earlier ones only.

    ``revenue`` maps how many months ago a month was to its revenue. The past is cut into whole
    years that end at the cut. The level is their decaying mean; the month's share of it is
    its mean share of those years.
    """
    years = F.greatest(F.lit(1), F.floor((oldest - cut + 1) / 12)).cast("int")

    def amount(year: Column, month: Column) -> Column:
        return F.coalesce(F.try_element_at(revenue, cut + year * 12 + month), F.lit(0.0))

    def total(year: Column) -> Column:
        return F.aggregate(F.sequence(F.lit(0), F.lit(11)), F.lit(0.0), lambda t, month: t + amount(year, month))

    def add_year(sums: Column, year: Column) -> Column:
        weight = F.pow(F.lit(YEAR_DECAY), year)
        share = F.coalesce(F.try_divide(amount(year, 12 - ahead), total(year)), F.lit(1 / 12))
        return F.struct((sums["level"] + weight * total(year)).alias("level"),
                        (sums["weight"] + weight).alias("weight"), (sums["share"] + share).alias("share"))

    start = F.struct(F.lit(0.0).alias("level"), F.lit(0.0).alias("weight"), F.lit(EVEN_YEARS / 12).alias("share"))
    return F.aggregate(F.sequence(F.lit(0), years - 1), start, add_year,
                       lambda s: s["level"] / s["weight"] * s["share"] / (years + EVEN_YEARS))


def forecast_monthly_revenue(lines: DataFrame) -> DataFrame:
    """24 months for every category: the last 12 with their revenue and what would have been
    forecast for them a year earlier, and the next 12 with their forecast.

    The last month is that of the latest order of any category. Months without lines have
    revenue 0. A category that is younger than the forecast's start is forecast at 0, and no
    forecast is negative. Lines without category or order date are left out.

    The lines are only added up by category and month; a category's months then form one row.
    """
    month = F.trunc("order_date", "month")
    monthly = lines.where(F.col("category").isNotNull() & F.col("order_date").isNotNull()).groupBy(
        "category", month.alias("month")).agg(exact_sum("sales").alias("revenue"))
    last = monthly.agg(F.max("month")).scalar()
    ago = F.months_between("last", "month").cast("int")
    series = monthly.withColumn("last", last).groupBy("category", "last").agg(
        F.map_from_entries(F.collect_list(F.struct(ago, F.coalesce("revenue", F.lit(0))))).alias("exact"),
        F.max(ago).alias("oldest"))
    months = series.withColumn("revenue", F.transform_values("exact", lambda _, v: v.cast("double"))).select(
        "*", F.explode(F.sequence(F.lit(-11), F.lit(12))).alias("offset"))
    known = F.col("offset") <= 0
    cut = F.when(known, 12).otherwise(0)
    forecast = _forecast(F.col("revenue"), F.col("oldest"), cut, F.col("offset") + cut)
    actual = F.coalesce(F.try_element_at("exact", -F.col("offset")), F.lit(0))
    return months.select(
        "category",
        F.add_months("last", "offset").alias("month"),
        F.when(known, money(actual)).alias("actual_revenue"),
        F.greatest(F.lit(0.0), F.when(F.col("oldest") < cut, 0.0).otherwise(F.round(forecast, 2))).alias("forecast_revenue"),
    )
