"""Checks and reports look at what a table really holds, and large numbers stay exact."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from salesmart.functions.measures import ratio_pct
from salesmart.operators import cleaning, reports
from salesmart.plans import queries
from salesmart.sources.tables import read_order_lines, read_raw_order_lines

LARGE_IDS = ["9007199254740992", "9007199254740993", "9223372036854775807", "99999999999999999998", "99999999999999999999"]


def test_large_row_ids_stay_apart(spark, sf0001):
    given = {"order_id": F.lit("SO-1"), **{c: F.lit("1") for c in ("sales", "quantity", "profit")}}
    row = read_raw_order_lines(spark, sf0001).limit(1).withColumns(given)
    ids = spark.createDataFrame([(i,) for i in LARGE_IDS], "row_id string")
    raw = row.drop("row_id").crossJoin(ids).select(*row.columns)
    ids = sorted((r[0] for r in cleaning.clean_raw_export(raw).select("row_id").collect()), key=lambda i: (i is None, i))
    assert ids == [9007199254740992, 9007199254740993, 9223372036854775807, None, None]
    assert cleaning.cleaning_audit(raw).first()["duplicates_removed"] == 0


def _stored(spark, tmp_path, name, df) -> str:
    df.write.parquet(os.path.join(tmp_path, f"{name}.parquet"))
    return str(tmp_path)


def test_sales_view_has_derived_columns(spark, sf0001):
    statement = "select order_year, order_month_name, avg(order_to_ship_days) days from sales group by 1, 2"
    assert queries.sql_over_sales(spark, sf0001, statement).count() > 12


def test_chosen_years_reach_the_scan(spark, sf0001):
    plan = reports.report_year_slicer(read_order_lines(spark, sf0001))._jdf.queryExecution().executedPlan().toString()
    pushed = plan[plan.index("PushedFilters"):]
    assert "GreaterThanOrEqual(order_date,2023-01-01)" in pushed


def test_refreshed_report_covers_all_years(spark, sf0001):
    listing = {r["dataset"]: r["path"] for r in queries.bi_report_refresh(spark, sf0001).collect()}
    months = spark.read.parquet(listing["monthly_trend"])
    years = read_order_lines(spark, sf0001).select(F.year("order_date").alias("y")).dropna().distinct().count()
    assert months.count() > 12 * (years - 1)


def test_percentages_are_rounded_once(spark):
    row = spark.range(1).select(ratio_pct(F.lit("1234.49996").cast("decimal(34,5)"), F.lit(10_000).cast("decimal(34,4)")))
    assert row.first()[0] == 12.34
