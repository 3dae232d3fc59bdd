"""Cleaning operators against a brute-force Python statement of the rules, plus small
hand-built rows for the edge cases."""

from __future__ import annotations

import datetime as dt
import os

import duckdb
import pytest
from salesmart.operators import cleaning
from salesmart.sources.tables import CLEANED_COLUMNS, RAW_EXPORT_SCHEMA, read_raw_order_lines
from tests import cleaning_brute_force as bf
from tests.conftest import assert_same_rows


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def raw_dir(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def raw_rows(spark, raw_dir):
    return [r.asDict() for r in read_raw_order_lines(spark, raw_dir).collect()]


def test_clean_matches_brute_force(spark, raw_dir, raw_rows):
    expected, audit = bf.clean(raw_rows)
    actual = cleaning.clean_raw_export(read_raw_order_lines(spark, raw_dir))
    assert actual.columns == CLEANED_COLUMNS
    exp_rows = [tuple(r[c] for c in CLEANED_COLUMNS) for r in expected]
    assert_same_rows([tuple(r) for r in actual.collect()], exp_rows, tol=1e-9)
    got = cleaning.cleaning_audit(read_raw_order_lines(spark, raw_dir)).collect()[0].asDict()
    assert got == audit
    assert got["rows_in"] == got["duplicates_removed"] + got["rows_dropped"] + got["rows_out"]


def test_quarantine_accounts_for_every_row(spark, raw_dir, raw_rows):
    _, audit = bf.clean(raw_rows)
    q = cleaning.quarantine_rejected_lines(read_raw_order_lines(spark, raw_dir))
    counts = {r["reason"]: r["count"] for r in q.groupBy("reason").count().collect()}
    assert counts.get("duplicate", 0) == audit["duplicates_removed"]
    assert counts.get("missing_critical", 0) == audit["rows_dropped"]
    # Every quarantined row is a delivered row.
    delivered = {tuple(r[c] for c in bf.RAW) for r in raw_rows}
    for r in q.drop("reason").collect():
        assert tuple(r) in delivered


def test_null_audit_matches_brute_force(spark, raw_dir, raw_rows):
    keys = list(dict.fromkeys(bf.key_of(r) for r in raw_rows))
    expected = []
    for i, c in enumerate(bf.RAW):
        if c in bf.NUMERIC:
            n = sum(1 for k in keys if k[i][0] is None and k[i][1] is None)
        else:
            n = sum(1 for k in keys if k[i] is None)
        if n:
            expected.append((c, n))
    actual = [tuple(r) for r in cleaning.null_audit(read_raw_order_lines(spark, raw_dir)).collect()]
    assert sorted(actual) == sorted(expected)


def _raw(spark, rows):
    """Build raw export rows from dicts of the columns that matter (rows made up for
    the tests)."""
    full = []
    for r in rows:
        base = {c: None for c in RAW_EXPORT_SCHEMA.fieldNames()}
        base.update({"export_file": "f.csv", "loaded_at": dt.datetime(2024, 1, 2, 3, 4)})
        base.update(r)
        full.append(base)
    return spark.createDataFrame(full, RAW_EXPORT_SCHEMA)


def test_parse_dates_edge_cases(spark):
    texts = ["03/07/2021", "3/7/2021", "2021-03-07", "2021-02-30", "13/45/2021", " 03/07/2021",
             "junk", "NA", None, "03/07/21", "2020-02-29"]
    df = _raw(spark, [{"row_id": str(i), "order_date": t} for i, t in enumerate(texts)])
    got = {r["raw_order_date"]: r["order_date"] for r in cleaning.parse_dates(df).collect()}
    want = dt.date(2021, 3, 7)
    assert got["03/07/2021"] == want and got["3/7/2021"] == want and got["2021-03-07"] == want
    assert got["2020-02-29"] == dt.date(2020, 2, 29)
    for bad in ["2021-02-30", "13/45/2021", " 03/07/2021", "junk", "NA", None, "03/07/21"]:
        assert got[bad] is None


def test_coerce_numeric_edge_cases(spark):
    texts = ["12.5", " 71.28 ", "abc", "12d", "1,204.50", "inf", "(12.50)", "10%", ".5", "-3",
             "1e1", "2.5", "3.0", "NA", "+4."]
    df = _raw(spark, [{"row_id": str(i), "sales": t, "quantity": t} for i, t in enumerate(texts)])
    got = {r["raw_sales"]: (r["sales"], r["quantity"]) for r in cleaning.coerce_numeric(df).collect()}
    assert got["12.5"] == (12.5, None)
    assert got[" 71.28 "] == (71.28, None)
    for junk in ["abc", "12d", "1,204.50", "inf", "(12.50)", "10%", "NA"]:
        assert got[junk] == (None, None)
    assert got[".5"] == (0.5, None)
    assert got["-3"] == (-3.0, -3)
    assert got["1e1"] == (10.0, 10)
    assert got["3.0"] == (3.0, 3)
    assert got["+4."] == (4.0, 4)


def test_postal_codes(spark):
    texts = ["02134", "2134", "10001.0", "N5K-552", "", "NA", None, "00000", " 123"]
    df = _raw(spark, [{"row_id": str(i), "postal_code": t} for i, t in enumerate(texts)])
    got = {r["raw_postal_code"]: r["postal_code"] for r in cleaning.normalize_postal_code(df).collect()}
    assert got == {"02134": "2134", "2134": "2134", "10001.0": "10001", "N5K-552": "N5K-552",
                   "": "0", "NA": "0", None: "0", "00000": "0", " 123": " 123"}


def test_dedup_compares_numbers_by_value(spark):
    same = {"order_id": "A-1", "order_date": "01/05/2021", "sales": "100.00", "profit": "25",
            "quantity": "4", "row_id": "1"}
    rows = [same, dict(same, sales=" 100.0 ", quantity="4.0", order_date="1/5/2021"),
            dict(same, sales="100.01"), dict(same, order_id="NA"), dict(same, sales="abc")]
    df = _raw(spark, rows)
    audit = cleaning.cleaning_audit(df).collect()[0].asDict()
    assert audit == {"rows_in": 5, "null_order_dates": 0, "null_ship_dates": 5,
                     "duplicates_removed": 1, "rows_dropped": 1, "rows_out": 3}
    cleaned = cleaning.clean_raw_export(df)
    sales = sorted((r["sales"] is None, r["sales"] or 0) for r in cleaned.collect())
    assert sales == [(False, 100.0), (False, 100.01), (True, 0)]


def test_empty_input_audit_is_zero(spark):
    df = _raw(spark, [])
    audit = cleaning.cleaning_audit(df).collect()
    assert len(audit) == 1 and all(v == 0 for v in audit[0].asDict().values())


def test_drop_missing_and_duplicates(spark):
    rows = [{"row_id": "1", "order_id": "A", "sales": "1", "profit": "1", "quantity": "1"},
            {"row_id": "1", "order_id": "A", "sales": "1", "profit": "1", "quantity": "1"},
            {"row_id": "2", "order_id": "", "sales": "1", "profit": "1", "quantity": "1"},
            {"row_id": "3", "order_id": "B", "sales": "abc", "profit": "NaN", "quantity": "1"},
            {"row_id": "4", "order_id": "C", "sales": "abc", "profit": "1", "quantity": "1"}]
    df = _raw(spark, rows)
    assert cleaning.drop_duplicate_rows(df).count() == 4
    kept = sorted(r["row_id"] for r in cleaning.drop_missing_critical(df).collect())
    assert kept == ["1", "1", "4"]
