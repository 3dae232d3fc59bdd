"""File operators round-trip through fresh folders; the upsert merge against a
brute-force statement of its rule; the full pipeline end to end."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from salesmart.operators import cleaning, upsert
from salesmart.operators.features import derive_columns
from salesmart.plans import refresh
from salesmart.sources.serving import full_refresh, read_serving_table
from salesmart.sources.tables import (
    CLEANED_SCHEMA,
    SALES_SCHEMA,
    read_order_lines,
    read_raw_order_lines,
)


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="salesmart-io-")


@pytest.fixture(scope="module")
def sf(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="module")
def odd(data_root):
    return os.path.join(data_root, "odd")


def test_full_refresh_leaves_no_stale_year(spark, sf, scratch):
    derived = derive_columns(read_order_lines(spark, sf))
    path = os.path.join(scratch, "serving")
    full_refresh(derived.where(F.col("order_year").isin(2020, 2021)), path)
    full_refresh(derived.where(F.col("order_year").isin(2020, 2021)), path)
    once = read_serving_table(spark, path, SALES_SCHEMA)
    assert once.exceptAll(derived.where(F.col("order_year").isin(2020, 2021))).count() == 0
    full_refresh(derived.where(F.col("order_year") == 2021), path)
    years = {r[0] for r in read_serving_table(spark, path, SALES_SCHEMA).select("order_year").distinct().collect()}
    assert years == {2021}


def test_full_refresh_refuses_to_read_its_own_target(spark, sf, scratch):
    path = os.path.join(scratch, "self")
    full_refresh(derive_columns(read_order_lines(spark, sf)), path)
    with pytest.raises(ValueError, match="refusing"):
        full_refresh(read_serving_table(spark, path, SALES_SCHEMA), path)


def test_null_year_rows_form_their_own_partition(spark, scratch):
    rows = [(1, None), (2, dt.date(2021, 5, 1))]
    df = derive_columns(spark.createDataFrame(rows, "row_id bigint, order_date date").select(
        *[F.lit(None).cast(f.dataType).alias(f.name) if f.name not in ("row_id", "order_date") else F.col(f.name)
          for f in SALES_SCHEMA.fields[:21]]))
    path = os.path.join(scratch, "nullyear")
    full_refresh(df, path)
    back = read_serving_table(spark, path, SALES_SCHEMA)
    assert sorted((r["row_id"], r["order_year"]) for r in back.collect()) == [(1, None), (2, 2021)]


# --------------------------------------------------------------------------- upsert


def _brute_merge(rows):
    """Winner per row id by (loaded_at, export_file); ties that differ are conflicts."""
    by_id: dict = {}
    for r in rows:
        if r["row_id"] is not None:
            by_id.setdefault(r["row_id"], []).append(r)
    out = {}
    for rid, versions in by_id.items():
        top = max((v["loaded_at"], v["export_file"]) for v in versions)
        tied = {tuple(sorted(v.items())) for v in versions if (v["loaded_at"], v["export_file"]) == top}
        if len(tied) == 1:
            out[rid] = dict(next(iter(tied)))
    return out


def test_upsert_matches_brute_force_and_batches(spark, sf):
    cleaned = cleaning.clean_raw_export(read_raw_order_lines(spark, sf)).select(*upsert.UPSERT_COLUMNS)
    rows = [r.asDict() for r in cleaned.collect()]
    expected = _brute_merge(rows)
    whole = upsert.merge(None, cleaned)
    got = {r["row_id"]: r.asDict() for r in whole.table.collect()}
    assert got == expected
    # Three batches in loaded_at order, each merged into the previous table.
    times = sorted({r["loaded_at"] for r in rows})
    a, b = times[len(times) // 3], times[2 * len(times) // 3]
    batches = [
        cleaned.where(F.col("loaded_at") < F.lit(a)),
        cleaned.where((F.col("loaded_at") >= F.lit(a)) & (F.col("loaded_at") < F.lit(b))),
        cleaned.where(F.col("loaded_at") >= F.lit(b)),
    ]
    table, conflicts = None, None
    for batch in batches:
        result = upsert.merge(table, batch, conflicts)
        table, conflicts = result.table.cache(), result.conflicts.cache()
    assert {r["row_id"]: r.asDict() for r in table.collect()} == expected
    # Applying the same input again changes nothing.
    again = upsert.merge(whole.table, cleaned, whole.conflicts)
    assert {r["row_id"]: r.asDict() for r in again.table.collect()} == expected


def test_upsert_conflicts_and_rejects(spark):
    t1, t2 = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)
    base = {c: None for c in upsert.UPSERT_COLUMNS}

    def row(rid, when, file, sales):
        return {**base, "row_id": rid, "loaded_at": when, "export_file": file, "sales": sales}

    rows = [row(1, t1, "a", 1.0), row(1, t2, "a", 2.0),          # restated later
            row(2, t1, "a", 1.0), row(2, t1, "b", 3.0),          # same time, later file wins
            row(3, t1, "a", 1.0), row(3, t1, "a", 9.0),          # tie that differs: conflict
            row(4, t1, "a", 5.0), row(4, t1, "a", 5.0),          # re-sent copy
            row(None, t1, "a", 7.0)]                             # no row id: rejected
    df = spark.createDataFrame(rows, CLEANED_SCHEMA).select(*upsert.UPSERT_COLUMNS)
    result = upsert.merge(None, df)
    got = {r["row_id"]: r["sales"] for r in result.table.collect()}
    assert got == {1: 2.0, 2: 3.0, 4: 5.0}
    assert sorted(r["sales"] for r in result.conflicts.collect()) == [1.0, 9.0]
    assert result.rejected.count() == 1
    audit = upsert.merge_audit(None, result.table).collect()[0]
    assert audit["rows_inserted"] == 3 and audit["rows_updated"] == 0


def test_upsert_job_writes_table_and_audit(spark, sf, scratch):
    cleaned = cleaning.clean_raw_export(read_raw_order_lines(spark, sf))
    first = refresh.upsert_job(cleaned, scratch, merge_id=1)
    second = refresh.upsert_job(cleaned, scratch, current_path=first["table"],
                                conflicts_path=first["conflicts"], merge_id=2)
    # A rerun of the same merge replaces its audit row.
    refresh.upsert_job(cleaned, scratch, current_path=first["table"],
                       conflicts_path=first["conflicts"], merge_id=2)
    audit = sorted(tuple(r) for r in spark.read.parquet(second["audit"]).select(
        "merge_id", "rows_inserted", "rows_updated", "rows_removed").collect())
    n = spark.read.parquet(first["table"]).count()
    assert audit == [(1, n, 0, 0), (2, 0, 0, 0)]


# --------------------------------------------------------------------------- pipeline


# --------------------------------------------------------------------------- dirty CSV

# A made-up ten-column export with the faults cleaning must handle: an exact copy, a
# junk date, a missing order id, missing and junk sales, a zero sale and quantity, a
# missing discount and a shipment before its order.
DIRTY_CSV = """Row ID,Order ID,Order Date,Ship Date,Postal Code,Sub-Category,Sales,Quantity,Discount,Profit
1,A-1,01/05/2021,01/08/2021,02134,Chairs,100.00,4,0.10,25.00
1,A-1,01/05/2021,01/08/2021,02134,Chairs,100.00,4,0.10,25.00
2,A-1,01/05/2021,01/08/2021,02134,Chairs,100.00,4,0.10,25.00
3,A-2,junk,02/03/2021,,Paper,32.00,2,0.00,1.00
4,,03/01/2021,03/02/2021,10001,Art,5.00,1,0.00,1.00
5,A-3,03/01/2021,03/02/2021,10001,Art,NA,1,0.00,1.00
6,A-4,12/30/2021,01/02/2022,10001,Art,abc,1,0.00,1.00
7,A-5,02/28/2020,03/01/2020,10001,Tables,0.00,0,0.20,-5.00
8,A-6,07/10/2022,07/08/2022,10001,Tables,0.25,2,,-0.50
"""


def test_full_refresh_writes_years_side_by_side(spark, sf001, scratch, monkeypatch):
    setting, seen, write = "spark.sql.maxConcurrentOutputFileWriters", [], DataFrameWriter.parquet
    monkeypatch.setattr(DataFrameWriter, "parquet",
                        lambda self, *args, **kw: (seen.append(int(spark.conf.get(setting))), write(self, *args, **kw))[1])
    before = spark.conf.get(setting)
    full_refresh(derive_columns(read_order_lines(spark, sf001)), f"{scratch}/years")
    assert seen[0] > 0 and spark.conf.get(setting) == before


def _shuffles(df) -> list[str]:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]


def test_merge_shuffles_each_row_once(spark, sf001, scratch):
    cleaning.clean_raw_export(read_raw_order_lines(spark, sf001)).write.parquet(f"{scratch}/cleaned_rows")
    merged = upsert.merge(None, spark.read.parquet(f"{scratch}/cleaned_rows"))
    assert len(_shuffles(merged.table)) == 1 and not _shuffles(merged.conflicts)


def test_merge_shuffles_rows_without_fingerprints(spark, sf001, scratch):
    cleaning.clean_raw_export(read_raw_order_lines(spark, sf001)).write.parquet(f"{scratch}/rows_to_merge")
    merged = upsert.merge(None, spark.read.parquet(f"{scratch}/rows_to_merge"))
    assert "xxhash64" not in merged.table._jdf.queryExecution().executedPlan().toString()


def test_quarantine_shuffles_rows_without_their_comparison_form(spark, sf001):
    shuffles = _shuffles(cleaning.quarantine_rejected_lines(read_raw_order_lines(spark, sf001)))
    assert shuffles and not any("_k_" in line for line in shuffles)
