"""Synthetic data laws, streaming restarts, and the shape of the physical plans."""

from __future__ import annotations

import math
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from salesmart.operators import analytics, cleaning, generate, reports
from salesmart.operators.features import derive_columns
from salesmart.plans import refresh
from salesmart.sources.serving import full_refresh, read_serving_table
from salesmart.sources.tables import SALES_SCHEMA, read_order_lines, read_raw_order_lines, read_table
from salesmart.streaming import ingest


@pytest.fixture(scope="module")
def sf(data_root):
    return os.path.join(data_root, "sf0.01")


def _within(count, n, p, sds=4.0):
    return abs(count - n * p) <= sds * math.sqrt(n * p * (1 - p)) + 1


# --------------------------------------------------------------------------- generator


def test_generate_customers_laws(spark, sf):
    segments = read_table(spark, sf, "segments")
    weights = {r["segment"]: r["weight"] for r in segments.collect()}
    n = 20000
    customers = generate.generate_customers(segments, n=n, seed=7)
    rows = customers.collect()
    assert len(rows) == n and len({r["customer_id"] for r in rows}) == n
    assert all(r["customer_id"].startswith("CG-") and len(r["customer_id"]) == 8 for r in rows)
    assert all(len(r["customer_name"].split(" ")) == 2 for r in rows)
    total = sum(weights.values())
    for seg, w in weights.items():
        assert _within(sum(1 for r in rows if r["segment"] == seg), n, w / total), seg


def test_generation_ignores_partitioning(spark, sf):
    def lines():
        orders = generate.generate_orders(
            read_table(spark, sf, "ship_modes"), read_table(spark, sf, "geography"),
            read_table(spark, sf, "customers"), n_orders=600, seed=3)
        return sorted(map(tuple, generate.generate_order_lines(
            orders, read_table(spark, sf, "product_catalog"), seed=3).collect()))

    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        a = lines()
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        b = lines()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert a == b


def test_generate_orders_and_lines_laws(spark, sf):
    modes = {r["ship_mode"]: r for r in read_table(spark, sf, "ship_modes").collect()}
    geo = {(r["region"], r["state"], r["city"]) for r in read_table(spark, sf, "geography").collect()}
    customers = {r["customer_id"]: r for r in read_table(spark, sf, "customers").collect()}
    n = 5009
    orders_df = generate.generate_orders(
        read_table(spark, sf, "ship_modes"), read_table(spark, sf, "geography"),
        read_table(spark, sf, "customers"), n_orders=n)
    orders = orders_df.collect()
    assert len(orders) == n and len({o["order_id"] for o in orders}) == n
    total_w = sum(m["weight"] for m in modes.values())
    for mode, m in modes.items():
        assert _within(sum(1 for o in orders if o["ship_mode"] == mode), n, m["weight"] / total_w), mode
    for o in orders:
        m = modes[o["ship_mode"]]
        assert m["min_days"] <= (o["ship_date"] - o["order_date"]).days <= m["max_days"]
        assert (o["region"], o["state"], o["city"]) in geo
        assert customers[o["customer_id"]]["customer_name"] == o["customer_name"]
        assert 10000 <= int(o["postal_code"]) <= 99999
        assert "2019-01-01" <= o["order_date"].isoformat() <= "2022-12-31"
    regions = {g[0] for g in geo}
    for region in regions:
        assert _within(sum(1 for o in orders if o["region"] == region), n, 1 / len(regions)), region
    lines = generate.generate_order_lines(orders_df, read_table(spark, sf, "product_catalog")).collect()
    sizes: dict = {}
    for r in lines:
        sizes[r["order_id"]] = sizes.get(r["order_id"], 0) + 1
    for k, w in enumerate(generate.LINES_PER_ORDER_WEIGHTS, start=1):
        assert _within(sum(1 for v in sizes.values() if v == k), n, w), k
    weights = generate.LINES_PER_ORDER_WEIGHTS
    mean = sum((k + 1) * w for k, w in enumerate(weights))
    var = sum((k + 1) ** 2 * w for k, w in enumerate(weights)) - mean**2
    assert abs(len(lines) - n * mean) <= 4 * math.sqrt(n * var)
    assert len({r["row_id"] for r in lines}) == len(lines)
    per_order: dict = {}
    for r in lines:
        per_order.setdefault(r["order_id"], []).append(r)
        assert 1 <= r["quantity"] <= 14 and 0.0 <= r["discount"] <= 0.8
        assert r["sales"] >= 0
    for rows in per_order.values():
        assert len({r["product_id"] for r in rows}) == len(rows)
        ids = [r["row_id"] for r in sorted(rows, key=lambda r: r["row_id"])]
        assert ids == sorted(set(ids))
    # Revenue: unit price uniform in the product's range, quantity uniform 1-14, products
    # uniform over the catalogue; within four deviations given the number of lines.
    catalog = read_table(spark, sf, "product_catalog").collect()
    mean_p = sum((c["min_price"] + c["max_price"]) / 2 for c in catalog) / len(catalog)
    mean_p2 = sum((c["min_price"] ** 2 + c["min_price"] * c["max_price"] + c["max_price"] ** 2) / 3
                  for c in catalog) / len(catalog)
    mean_q, mean_q2 = 7.5, sum(q * q for q in range(1, 15)) / 14
    mean_sales = mean_p * mean_q
    var_sales = mean_p2 * mean_q2 - mean_sales**2
    revenue = sum(r["sales"] for r in lines)
    assert abs(revenue - len(lines) * mean_sales) <= 4 * math.sqrt(len(lines) * var_sales)


# --------------------------------------------------------------------------- streaming


def _land(spark, raw, landing, chunks, which):
    lo = raw.agg(F.min(F.unix_micros("loaded_at"))).collect()[0][0]
    hi = raw.agg(F.max(F.unix_micros("loaded_at"))).collect()[0][0]
    chunk = F.floor((F.unix_micros("loaded_at") - lo) * chunks / (hi - lo + 1))
    for i in which:
        raw.where(chunk == i).repartition(2).write.mode("append").parquet(landing)


def test_stream_ingest_survives_restart(spark, data_root):
    ddir = os.path.join(data_root, "odd")
    raw = read_raw_order_lines(spark, ddir)
    work = tempfile.mkdtemp(prefix="salesmart-stream-")
    landing, table, ckpt = f"{work}/landing", f"{work}/table", f"{work}/ckpt"
    _land(spark, raw, landing, 4, [3, 0])  # late files count, whatever came before them
    q1 = ingest.start_ingest(spark, landing, table, ckpt, files_per_trigger=3)
    q1.awaitTermination()
    _land(spark, raw, landing, 4, [2, 1])
    q2 = ingest.start_ingest(spark, landing, table, ckpt, files_per_trigger=3)
    q2.awaitTermination()
    got = ingest.read_ingested(spark, table)
    want = cleaning.clean_raw_export(raw)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    audits = ingest.batch_audit(spark, table)
    assert audits.count() > 2
    totals, whole = audits.drop("batch").groupBy().sum().first(), cleaning.cleaning_audit(raw).first()
    assert tuple(totals) == tuple(whole)


def test_stream_monthly_revenue_matches_batch(spark, data_root):
    ddir = os.path.join(data_root, "odd")
    raw = read_raw_order_lines(spark, ddir)
    work = tempfile.mkdtemp(prefix="salesmart-monthly-")
    landing, result, ckpt = f"{work}/landing", f"{work}/monthly", f"{work}/ckpt"
    _land(spark, raw, landing, 3, [0])
    ingest.start_monthly_revenue(spark, landing, result, ckpt, files_per_trigger=3).awaitTermination()
    _land(spark, raw, landing, 3, [1, 2])
    ingest.start_monthly_revenue(spark, landing, result, ckpt, files_per_trigger=3).awaitTermination()
    got = sorted(map(tuple, ingest.read_monthly_revenue(spark, result).collect()), key=repr)
    want = sorted(map(tuple, ingest.monthly_revenue(cleaning.clean_raw_export(raw)).collect()), key=repr)
    assert got == want


def test_a_batch_stores_its_rows_once(spark, sf, tmp_path):
    cleaned = ingest.ingest_batch(read_raw_order_lines(spark, sf), str(tmp_path), 0)
    holding = [part for part in sorted(os.listdir(tmp_path))
               if any("customer_name" in c for c in spark.read.parquet(f"{tmp_path}/{part}").columns)]
    assert holding == ["rows"] and cleaned.count() == ingest.read_ingested(spark, str(tmp_path)).count() > 0


# --------------------------------------------------------------------------- plans


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_aggregates_stay_in_the_jvm_and_prune_columns(spark, sf):
    lines = read_order_lines(spark, sf)
    for df in (analytics.kpi_summary(lines), analytics.region_performance(lines),
               analytics.top_customers_by_revenue(lines)):
        plan = _plan(df)
        assert "PythonUDF" not in plan and "EvalPython" not in plan
        assert "ReadSchema" in plan and "customer_name" not in plan


def test_top_k_is_a_bounded_sort(spark, sf):
    plan = _plan(analytics.top_products_by_profit(read_order_lines(spark, sf)))
    assert "TakeOrderedAndProject" in plan


def test_year_slicer_prunes_serving_partitions(spark, sf):
    path = tempfile.mkdtemp(prefix="salesmart-plan-") + "/serving"
    full_refresh(derive_columns(read_order_lines(spark, sf)), path)
    served = read_serving_table(spark, path, SALES_SCHEMA)
    df = reports.report_year_slicer(served, [2023])
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(order_year" in plan and "order_year#" in plan
    assert {r["segment"] for r in df.collect()}


def test_dashboard_datasets_agree_with_single_queries(spark, sf):
    from salesmart.operators import dashboard

    lines = read_order_lines(spark, sf)
    one_scan = refresh.dashboard_datasets_one_scan(lines)
    singles = dashboard.dashboard_datasets(lines)
    for name in singles:
        assert sorted(map(repr, one_scan[name].collect())) == sorted(map(repr, singles[name].collect())), name


def test_report_datasets_agree_with_single_queries(spark, sf):
    lines = read_order_lines(spark, sf)
    for years in (None, [2023, 2024], [1900]):
        one_scan = refresh.report_datasets_one_scan(lines, years)
        singles = reports.report_datasets(lines, years)
        assert set(one_scan) == set(singles)
        for name in singles:
            assert sorted(map(repr, one_scan[name].collect())) == sorted(map(repr, singles[name].collect())), name
