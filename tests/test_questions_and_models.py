"""Baskets, customer scores, margin drivers, forecasts, repairs, the star schema and scripts."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from salesmart.operators import analytics, baskets, customers, forecast, margins, repair
from salesmart.plans import queries, refresh, scripts, star_schema
from salesmart.sources.tables import ORDER_LINES_SCHEMA, read_order_lines, read_table
from tests.conftest import assert_same_rows, duck_for, rows_of_duck, rows_of_spark

STATED = {
    "products_bought_together": baskets.PRODUCTS_BOUGHT_TOGETHER_SQL,
    "customer_rfm_scores": customers.CUSTOMER_RFM_SCORES_SQL,
    "region_margin_drivers": margins.REGION_MARGIN_DRIVERS_SQL,
    "repair_order_lines": repair.REPAIR_ORDER_LINES_SQL,
    "build_star_schema": star_schema.STAR_SCHEMA_SQL,
}
QUESTIONS = [analytics.kpi_summary, analytics.monthly_trend, analytics.top_products_by_profit,
             analytics.region_performance, analytics.segment_analysis, analytics.subcategory_profitability]


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{request.param} not present")
    return path


def _order_lines(spark, rows):
    """Order lines with the given columns, the rest null."""
    names = ORDER_LINES_SCHEMA.fieldNames()
    return spark.createDataFrame([tuple(row.get(c) for c in names) for row in rows], ORDER_LINES_SCHEMA)


@pytest.mark.parametrize("name", sorted(STATED))
def test_query_matches_its_statement(spark, folder, name):
    actual = rows_of_spark(getattr(queries, name)(spark, folder))
    assert_same_rows(actual, rows_of_duck(duck_for(folder), STATED[name]))


@pytest.mark.parametrize("name", sorted([*STATED, "forecast_monthly_revenue", "run_analysis_script"]))
def test_query_on_no_lines(spark, sf0001, tmp_path, name):
    for table in ("geography", "customers", "product_catalog"):
        read_table(spark, sf0001, table).write.parquet(f"{tmp_path}/{table}.parquet")
    _order_lines(spark, []).write.parquet(f"{tmp_path}/order_lines.parquet")
    assert getattr(queries, name)(spark, str(tmp_path)).count() == (6 if name == "run_analysis_script" else 0)


def test_large_baskets_are_paired_in_blocks(spark):
    draw = random.Random(3)
    orders = {f"o{i}": {f"p{draw.randrange(60)}" for _ in range(size)} for i, size in enumerate([1, 2, 5, 40, 50])}
    lines = _order_lines(spark, [{"order_id": o, "product_id": p} for o, ps in orders.items() for p in [*ps, *ps]]
                         + [{"order_id": "o9"}])
    expected = Counter(pair for ps in orders.values() for pair in combinations(sorted(ps), 2))
    for size in (7, 500):
        found = baskets.products_bought_together(lines, block_products=size).collect()
        assert {(r["product_a"], r["product_b"]): r["orders_together"] for r in found} == expected
        assert len(found) == len(expected)
        for r in found:
            held = [sum(r[p] in ps for ps in orders.values()) for p in ("product_a", "product_b")]
            assert [r["orders_a"], r["orders_b"]] == held
            assert r["lift"] == pytest.approx(r["orders_together"] * len(orders) / (held[0] * held[1]))


@pytest.mark.parametrize("n", [1, 4, 5, 13])
def test_scores_of_few_customers_and_ties(spark, n):
    sales = [float(i // 3) for i in range(n)]
    lines = _order_lines(spark, [{"customer_id": f"c{i}", "order_id": f"o{i}", "order_date": dt.date(2024, 1, 1), "sales": s}
                                 for i, s in enumerate(sales)])
    for r in customers.customer_rfm_scores(lines).collect():
        no_better = sum(s <= r["total_revenue"] for s in sales)
        assert r["revenue_score"] == -(-5 * no_better // n)
        assert (r["recency_days"], r["recency_score"], r["frequency_score"]) == (0, 5, 5)


def test_margin_gaps_of_regions(spark):
    rows = [("north", "pens", 100.0, 10.0), ("north", "desks", 300.0, 90.0), ("south", "pens", 100.0, 20.0),
            ("south", "free", 0.0, -5.0), (None, "free", 0.0, -1.0)]
    lines = _order_lines(spark, [dict(zip(("region", "sub_category", "sales", "profit"), r)) for r in rows])
    found = {r[0]: tuple(r)[1:] for r in margins.region_margin_drivers(lines).collect()}
    # All lines: 114 of 500. Pens earn 15% everywhere, desks 30%.
    assert found == {"north": (25.0, 2.2, 3.45, -1.25), "south": (15.0, -7.8, -7.8, 0.0), None: (None,) * 4}


def _errors(rows):
    """Summed errors of the forecasts, and of repeating the year before, over the known months."""
    actual = {(r["category"], r["month"]): r["actual_revenue"] for r in rows}
    return sum(abs(r["forecast_revenue"] - r["actual_revenue"]) for r in rows if r["actual_revenue"] is not None), actual


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01", "sf0.1"])
def test_forecast_beats_last_year(spark, data_root, size):
    lines = read_order_lines(spark, os.path.join(data_root, size))
    rows = forecast.forecast_monthly_revenue(lines).collect()
    error, actual = _errors(rows)
    year_ago = lines.groupBy("category", F.add_months(F.trunc("order_date", "month"), 12).alias("month")).agg(F.sum("sales"))
    before = {(r[0], r[1]): r[2] for r in year_ago.collect()}
    assert len(rows) == 24 * len({r["category"] for r in rows}) and all(r["forecast_revenue"] >= 0 for r in rows)
    assert error <= sum(abs(before.get(k, 0.0) - v) for k, v in actual.items() if v is not None)


def test_forecast_ignores_the_months_it_forecasts(spark, sf0001):
    lines = read_order_lines(spark, sf0001)
    last_year = F.col("order_date") >= F.add_months(F.trunc(F.lit(lines.agg(F.max("order_date")).first()[0]), "month"), -11)
    changed = lines.withColumn("sales", F.when(last_year, F.col("sales") * 3 + 1).otherwise(F.col("sales")))
    one, other = ({(r[0], r[1]): r[3] for r in forecast.forecast_monthly_revenue(x).collect() if r[2] is not None}
                  for x in (lines, changed))
    assert one == other


def test_forecast_of_seasons_and_new_categories(spark):
    def sold(category, year, month, sales):
        return {"category": category, "order_date": dt.date(year, month, 9), "sales": float(sales)}

    lines = _order_lines(spark, [sold("trees", y, m, 1200 if m == 12 else 0) for y in range(2015, 2025) for m in range(1, 13)]
                         + [sold("new", 2024, 12, 50)])
    found = {(r["category"], r["month"]): r for r in forecast.forecast_monthly_revenue(lines).collect()}
    assert len(found) == 48
    assert found["trees", dt.date(2025, 12, 1)]["forecast_revenue"] > 1000
    assert found["trees", dt.date(2025, 6, 1)]["forecast_revenue"] < 20
    assert found["new", dt.date(2024, 12, 1)]["forecast_revenue"] == 0
    assert found["new", dt.date(2024, 11, 1)]["actual_revenue"] == 0


def test_repair_twice_changes_nothing_and_counts(spark, sf001, tmp_path):
    tables = [read_table(spark, sf001, t) for t in ("geography", "customers", "product_catalog")]
    once = refresh.repair_job(read_order_lines(spark, sf001), *tables, str(tmp_path))
    counts = {r[0]: r[1] for r in spark.read.parquet(f"{tmp_path}/repair_counts").collect()}
    assert list(counts) == list(repair.REPAIRED) and counts["region"] > 0
    assert sum(counts.values()) == once.agg(F.sum(F.size("repaired_columns"))).first()[0]
    again = repair.repair_order_lines(once.drop("repaired_columns"), *tables)
    assert again.where(F.size("repaired_columns") > 0).isEmpty()


def test_star_schema_tables(spark, sf001, tmp_path):
    lines = read_order_lines(spark, sf001)
    for _ in range(2):  # the second run replaces the tables
        star_schema.build_star_schema(lines, str(tmp_path))
    for name, columns in star_schema.DIMENSIONS.items():
        rows = spark.read.parquet(f"{tmp_path}/dim_{name}")
        assert rows.count() == lines.select(*columns).distinct().count() == rows.select(f"{name}_key").distinct().count()
    days = spark.read.parquet(f"{tmp_path}/dim_date").agg(F.count("*"), F.min("date"), F.max("date")).first()
    assert days[0] == (days[2] - days[1]).days + 1
    assert spark.read.parquet(f"{tmp_path}/fact_sales").count() == lines.count()


def test_star_schema_notices_missing_keys(spark, sf0001, tmp_path):
    star_schema.build_star_schema(read_order_lines(spark, sf0001), str(tmp_path))
    kept = spark.read.parquet(f"{tmp_path}/dim_product").collect()[1:]
    schema = spark.read.parquet(f"{tmp_path}/dim_product").schema
    spark.createDataFrame(kept, schema).write.mode("overwrite").parquet(f"{tmp_path}/dim_product")
    assert list(star_schema.missing_keys(spark, str(tmp_path))) == ["product_key"]


def test_keys_tell_nulls_apart(spark):
    rows = spark.createDataFrame([("a", None), (None, "a"), ("a", ""), ("", "a"), (None, None)], "x string, y string")
    assert rows.select(star_schema.surrogate_key(["x", "y"], 0)).distinct().count() == 5


def test_standing_questions_equal_their_queries(spark, sf001, tmp_path):
    lines = read_order_lines(spark, sf001)
    report = scripts.run_script(lines, scripts.SALES_QUESTIONS.read_text(encoding="utf-8"), str(tmp_path)).collect()
    assert [r["statement_no"] for r in report] == [1, 2, 3, 4, 5, 6]
    for r, query in zip(report, QUESTIONS):
        expected = query(lines)
        stored = spark.read.parquet(scripts.answer_path(str(tmp_path), r["statement_no"]))
        assert r["column_names"] == stored.columns == expected.columns and r["row_count"] == stored.count()
        assert_same_rows(rows_of_spark(stored), rows_of_spark(expected), tol=0.0101)


def test_statements_are_split_outside_quotes_and_comments():
    script = r"""
        -- first; not a statement
        select ';' as a, "it''s;" as b; /* two; /* nested; */ still; */
        select 'it\'s;' as `x;y` -- last; one
        ; ;
        select r'\' as c; select /*+ BROADCAST(t) */ 1"""
    assert scripts.split_statements(script) == [
        "select ';' as a, \"it''s;\" as b", r"select 'it\'s;' as `x;y`", r"select r'\' as c", "select /*+ BROADCAST(t) */ 1"]
    assert scripts.split_statements(" ; -- nothing;\n/* ; */") == []


def test_failing_statement_names_its_position(spark, sf0001, tmp_path):
    lines = read_order_lines(spark, sf0001)
    script = "create or replace temp view top as select 1 as x; select * from top; select nothing from sales"
    with pytest.raises(scripts.StatementFailed, match="statement 3"):
        scripts.run_script(lines, script, str(tmp_path))
    assert spark.read.parquet(scripts.answer_path(str(tmp_path), 2)).collect()[0]["x"] == 1
