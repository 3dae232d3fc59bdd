"""Jobs that start from files or deliveries: the mart from a folder of CSV exports, generated
exports, the mart kept current delivery by delivery, and the history of every line."""

from __future__ import annotations

import csv
import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F
from salesmart.functions.measures import exact_sum, money
from salesmart.operators import upsert
from salesmart.plans import incremental, queries
from salesmart.sources.tables import CLEANED_SCHEMA, read_raw_order_lines
from tests.conftest import assert_same_rows, duck_for, rows_of_duck, rows_of_spark


@pytest.fixture(scope="module")
def odd(data_root):
    return os.path.join(data_root, "odd")


# Made-up export rows with characters that a CSV reader can mangle.
LINES = [
    {"Row ID": "1", "Order ID": "A", "Order Date": "01/31/2021", "Sales": "10.50", "Profit": "1", "Quantity": "2",
     "Product Name": 'Desk, "large"\nwhite', "City": " Málaga ", "Category": "x", "Region": "r", "Segment": "s"},
    {"Row ID": "2", "Order ID": "B", "Order Date": "2021-02-30", "Sales": "abc", "Profit": "2", "Quantity": "1",
     "Product Name": "Pen", "City": "Köln", "Category": "x", "Region": "r", "Segment": "s"},
    {"Row ID": "3", "Order ID": "C", "Sales": "NA", "Profit": "2", "Quantity": "1"},
]


def write_csv(path, headers, rows, encoding):
    with open(path, "w", newline="", encoding=encoding) as out:
        writer = csv.DictWriter(out, headers, extrasaction="ignore", restval="")
        writer.writeheader()
        writer.writerows(rows)


@pytest.mark.parametrize("seed", [1, 2])
def test_deliveries_split_anywhere_give_the_same_figures(spark, odd, tmp_path, seed):
    pick = random.Random(seed)
    raw = read_raw_order_lines(spark, odd)
    times = sorted({r[0] for r in raw.select("loaded_at").collect()})
    cuts = sorted(pick.sample(times, 2))
    # Rows of one moment may fall into different deliveries.
    number = sum(((F.col("loaded_at") > c) | ((F.col("loaded_at") == c) & (F.crc32(F.col("row_id").cast("binary")) % 2 == 0))
                  ).cast("int") for c in cuts) + 1
    for delivery in (1, 2, 2, 3):  # the second one comes twice
        incremental.apply_delivery(raw.where(F.coalesce(number, F.lit(1)) == delivery), str(tmp_path), delivery)
    incremental.apply_delivery(raw.where(F.coalesce(number, F.lit(1)) == 2), str(tmp_path), 4)  # and again as a new one
    con = duck_for(odd)
    assert_same_rows(rows_of_spark(incremental.read_current(spark, str(tmp_path), "monthly")),
                     rows_of_duck(con, incremental.INCREMENTAL_MART_SQL))
    table = incremental.read_current(spark, str(tmp_path), "table")
    assert_same_rows(rows_of_spark(table), rows_of_duck(con, upsert.MERGE_CLEANED_SQL))
    audit = {r.delivery: r for r in incremental.load_audit(spark, str(tmp_path)).collect()}
    assert sorted(audit) == [1, 2, 3, 4] and (audit[4].rows_inserted, audit[4].rows_updated) == (0, 0)


def made_up_rows(spark, *rows):
    """Cleaned rows of (row id, hour of arrival, file, order date, sales)."""
    full = [dict.fromkeys(CLEANED_SCHEMA.fieldNames()) | {
        "row_id": i, "loaded_at": hour and dt.datetime(2024, 1, 1, hour), "export_file": file, "order_date": date, "sales": sales}
        for i, hour, file, date, sales in rows]
    return spark.createDataFrame([tuple(r.values()) for r in full], CLEANED_SCHEMA)


def test_history_of_made_up_lines(spark, tmp_path):
    rows = made_up_rows(spark, (1, 1, "a", None, 5.0), (1, 2, "b", None, 5.0), (1, 3, "a", None, 6.0), (1, 3, "a", None, 7.0),
                        (1, 4, "a", None, 5.0), (2, 1, "a", None, 1.0), (2, 1, "b", None, 2.0), (None, 1, "a", None, 1.0))
    history = incremental.history_job(rows, str(tmp_path))
    got = sorted((r.row_id, r.valid_from.hour, r.valid_to and r.valid_to.hour, r.export_file, r.sales) for r in history.collect())
    assert got == [(1, 1, 3, "a", 5.0), (1, 4, None, "a", 5.0), (2, 1, None, "b", 2.0)]
    assert spark.read.parquet(f"{tmp_path}/unknown_states").count() == spark.read.parquet(f"{tmp_path}/rejected").count() == 1


def test_history_equals_its_statement(spark, odd):
    assert_same_rows(rows_of_spark(queries.line_version_history(spark, odd)),
                     rows_of_duck(duck_for(odd), incremental.LINE_VERSION_HISTORY_SQL))


def test_conflicting_versions_without_arrival_time_are_set_aside(spark):
    rows = made_up_rows(spark, (1, None, None, None, 5.0), (1, None, None, None, 6.0), (2, None, None, None, 1.0))
    merged = upsert.merge(None, rows)
    assert [r.row_id for r in merged.table.collect()] == [2]
    assert sorted(r.sales for r in merged.conflicts.collect()) == [5.0, 6.0]


def test_sums_keep_every_decimal(spark):
    values = [0.00004] * 1000 + [0.1] * 3 + [12.34, -7.005, 1e12, None]
    table = spark.createDataFrame([(v,) for v in values], "v double")
    assert str(table.agg(exact_sum("v")).first()[0]) == "1000000000005.675000000000"
    assert table.where("v < 0.001 and v > 0").agg(money(exact_sum("v"))).first()[0] == 0.04
    assert table.where("v is null").agg(exact_sum("v")).first()[0] is None
