"""Quality checks, profiles, conformance, consistency and monitoring against
independent statements: DuckDB SQL written here, or plain Python over collected rows."""

from __future__ import annotations

import datetime as dt
import math
import os
import unicodedata

import numpy as np
import pytest

from salesmart.operators import conformance, consistency, monitoring
from salesmart.operators.features import derive_columns
from salesmart.sources.tables import read_order_lines, read_raw_order_lines, read_table
from tests import cleaning_brute_force as bf
from tests.conftest import assert_same_rows, duck_for, rows_of_duck


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def ddir(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def derived_rows(spark, ddir):
    return [r.asDict() for r in derive_columns(read_order_lines(spark, ddir)).collect()]


def _describe(values):
    v = np.array(sorted(values), dtype=float)
    if len(v) == 0:
        return [0.0] + [None] * 7
    std = float(np.std(v, ddof=1)) if len(v) > 1 else None
    q = [float(np.percentile(v, p, method="linear")) for p in (25, 50, 75)]
    return [float(len(v)), float(v.mean()), std, float(v.min()), *q, float(v.max())]


# --------------------------------------------------------------------------- conformance

LEAD_TIME_SQL = """
SELECT l.row_id, l.order_id, l.ship_mode, (l.ship_date - l.order_date)::INTEGER AS d,
  CASE WHEN m.ship_mode IS NULL THEN 'unknown_mode'
       WHEN l.order_date IS NULL OR l.ship_date IS NULL THEN 'missing_date'
       WHEN l.ship_date - l.order_date < m.min_days THEN 'too_fast'
       WHEN l.ship_date - l.order_date > m.max_days THEN 'too_slow' END AS reason
FROM order_lines l LEFT JOIN ship_modes m ON l.ship_mode = m.ship_mode
"""

GEOGRAPHY_SQL = """
SELECT row_id, region, state, city FROM order_lines l
WHERE NOT EXISTS (SELECT 1 FROM geography g
                  WHERE g.region = l.region AND g.state = l.state AND g.city = l.city)
"""


def test_lead_time_conformance(spark, ddir):
    actual = conformance.lead_time_conformance(read_order_lines(spark, ddir), read_table(spark, ddir, "ship_modes"))
    expected = [r for r in rows_of_duck(duck_for(ddir), LEAD_TIME_SQL) if r[4] is not None]
    assert_same_rows([tuple(r) for r in actual.collect()], expected)


def test_geography_conformance(spark, ddir):
    actual = conformance.geography_conformance(read_order_lines(spark, ddir), read_table(spark, ddir, "geography"))
    expected = rows_of_duck(duck_for(ddir), GEOGRAPHY_SQL)
    assert_same_rows([tuple(r) for r in actual.collect()], expected)


def test_catalog_conformance(spark, ddir):
    lines = read_order_lines(spark, ddir)
    catalog = {r["product_id"]: r.asDict() for r in read_table(spark, ddir, "product_catalog").collect()}
    expected = []
    for r in lines.select("row_id", "product_id", *conformance.CATALOG_FIELDS).collect():
        cat = catalog.get(r["product_id"])
        if cat is None:
            expected.append((r["row_id"], r["product_id"], ("product_id",)))
            continue
        diff = tuple(c for c in conformance.CATALOG_FIELDS if r[c] != cat[c])
        if diff:
            expected.append((r["row_id"], r["product_id"], diff))
    actual = conformance.catalog_conformance(lines, read_table(spark, ddir, "product_catalog"))
    got = sorted((r[0], r[1], tuple(r[2])) for r in actual.collect())
    assert got == sorted(expected, key=lambda t: (t[0], t[1] or "", t[2]))


# --------------------------------------------------------------------------- consistency


def test_order_header_consistency(spark, ddir):
    lines = read_order_lines(spark, ddir)
    groups: dict = {}
    for r in lines.select("order_id", *consistency.HEADER_FIELDS).collect():
        if r["order_id"] is None:
            continue
        g = groups.setdefault(r["order_id"], {"n": 0, "vals": {c: set() for c in consistency.HEADER_FIELDS}})
        g["n"] += 1
        for c in consistency.HEADER_FIELDS:
            g["vals"][c].add(r[c])
    expected = []
    for oid, g in groups.items():
        bad = tuple(c for c in consistency.HEADER_FIELDS if len(g["vals"][c]) > 1)
        if bad:
            expected.append((oid, g["n"], bad))
    got = sorted((r[0], r[1], tuple(r[2])) for r in consistency.order_header_consistency(lines).collect())
    assert got == sorted(expected)


def test_customer_attribute_consistency(spark, ddir):
    raw = read_raw_order_lines(spark, ddir)
    names: dict = {}
    segments: dict = {}
    for r in raw.select("customer_id", "customer_name", "segment").collect():
        cid = bf.token_null(r["customer_id"])
        if cid is None:
            continue
        name, seg = bf.token_null(r["customer_name"]), bf.token_null(r["segment"])
        names.setdefault(cid, set())
        segments.setdefault(cid, set())
        if name is not None:
            names[cid].add(unicodedata.normalize("NFC", name))
        if seg is not None:
            segments[cid].add(seg)
    expected = sorted(
        (cid, sorted(names[cid]), sorted(segments[cid]))
        for cid in names if len(names[cid]) > 1 or len(segments[cid]) > 1
    )
    got = sorted((r[0], list(r[1]), list(r[2])) for r in consistency.customer_attribute_consistency(raw).collect())
    assert got == expected


# --------------------------------------------------------------------------- monitoring


def test_export_file_summary(spark, ddir):
    raw = read_raw_order_lines(spark, ddir)
    rows = [r.asDict() for r in raw.collect()]
    per: dict = {}
    for r in rows:
        p = per.setdefault(r["export_file"], {"rows": 0, "times": [], "bad": 0, "missing": 0, "ids": set()})
        p["rows"] += 1
        p["times"].append(r["loaded_at"])
        p["bad"] += bf.parse_date(bf.token_null(r["order_date"])) is None
        p["missing"] += bf.token_null(r["order_id"]) is None
        if bf.token_null(r["row_id"]) is not None:
            p["ids"].add(r["row_id"])
    expected = sorted(
        (f, p["rows"], min(p["times"]), max(p["times"]), p["bad"], p["missing"], len(p["ids"]))
        for f, p in per.items()
    )
    got = sorted(tuple(r) for r in monitoring.export_file_summary(raw).collect())
    assert got == expected


def test_late_arrival_report(spark, ddir):
    raw = read_raw_order_lines(spark, ddir)
    per: dict = {}
    for r in raw.select("order_date", "loaded_at").collect():
        od = bf.parse_date(bf.token_null(r["order_date"]))
        key = (od.year, od.month) if od else (None, None)
        arrival = r["loaded_at"].date()
        delay = (arrival - od).days if od else None
        p = per.setdefault(key, [0, 0, None])
        p[0] += 1
        if delay is not None:
            p[1] += delay > 30
            p[2] = delay if p[2] is None else max(p[2], delay)
    expected = sorted(((k[0], k[1], *v) for k, v in per.items()), key=lambda t: (t[0] or 0, t[1] or 0))
    got = sorted((tuple(r) for r in monitoring.late_arrival_report(raw).collect()), key=lambda t: (t[0] or 0, t[1] or 0))
    assert got == expected


def test_arrival_day_ignores_session_zone(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 1, 23, 30),)], "loaded_at timestamp")
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    day = df.select(monitoring.arrival_day()).collect()[0][0]
    assert day == dt.date(2024, 1, 1)


def test_approx_distinct_within_five_percent(spark, ddir):
    from salesmart.operators import analytics

    got = {(r["order_year"], r["order_month"]): r for r in
           analytics.approx_distinct_by_month(read_order_lines(spark, ddir)).collect()}
    exact = rows_of_duck(duck_for(ddir), """
        SELECT year(order_date)::INTEGER, month(order_date)::INTEGER, count(*),
               count(DISTINCT order_id), count(DISTINCT customer_id)
        FROM order_lines GROUP BY 1, 2""")
    assert len(got) == len(exact)
    for y, m, lines, orders, customers in exact:
        r = got[(y, m)]
        assert r["lines"] == lines
        for est, true in ((r["approx_orders"], orders), (r["approx_customers"], customers)):
            assert (est == 0) if true == 0 else abs(est - true) <= 0.05 * true


def test_line_price_tolerance(spark):
    # Made-up lines against a made-up product priced 10.00 to 20.00.
    catalog = spark.createDataFrame([("P", 10.0, 20.0)], "product_id string, min_price double, max_price double")
    lines = spark.createDataFrame(
        [(1, "P", 30.0, 3), (2, "P", 29.99, 3), (3, "P", 60.03, 3), (4, "P", 60.01, 3),
         (5, "P", 0.0, 2), (6, "P", 5.0, 0), (7, "X", 1.0, 1), (8, "P", None, 1)],
        "row_id long, product_id string, sales double, quantity long",
    )
    got = {r["row_id"]: r["reason"] for r in conformance.line_price_conformance(lines, catalog).collect()}
    assert got == {3: "above_range", 5: "below_range"}


def test_header_check_keeps_two_numbers_a_field(spark, sf0001):
    plan = consistency.order_header_consistency(read_order_lines(spark, sf0001))._jdf.queryExecution().executedPlan()
    partial = next(line for line in plan.toString().splitlines() if "partial_min" in line or "partial_count" in line)
    assert partial.count("partial_") <= 1 + 2 * len(consistency.HEADER_FIELDS)
