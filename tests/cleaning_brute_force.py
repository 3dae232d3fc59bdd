"""A row-by-row Python statement of the cleaning rules, used only as a test oracle.

It is deliberately naive: it reads every raw row into memory and applies each rule
with plain Python, so it shares no code with the Spark implementation.
"""

from __future__ import annotations

import datetime as dt
import math
import re

TOKENS = {
    "", "NA", "N/A", "n/a", "<NA>", "#NA", "#N/A", "#N/A N/A", "NULL", "null", "None",
    "NaN", "nan", "-NaN", "-nan", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
}
RAW = [
    "export_file", "loaded_at", "row_id", "order_id", "order_date", "ship_date", "ship_mode",
    "customer_id", "customer_name", "segment", "country", "city", "state", "postal_code",
    "region", "product_id", "category", "sub_category", "product_name", "sales", "quantity",
    "discount", "profit",
]
NUMERIC = {"row_id", "sales", "quantity", "discount", "profit"}
DATES = {"order_date", "ship_date"}
CRITICAL = ["order_id", "sales", "profit", "quantity"]
_NUM = re.compile(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?")
_SPACE = " \t\n\x0b\x0c\r"


def token_null(v):
    return None if v is None or v in TOKENS else v


def parse_date(v):
    if v is None:
        return None
    m = re.fullmatch(r"(\d{1,2})/(\d{1,2})/(\d{4})", v)
    if m:
        mo, d, y = (int(x) for x in m.groups())
    else:
        m = re.fullmatch(r"(\d{4})-(\d{1,2})-(\d{1,2})", v)
        if not m:
            return None
        y, mo, d = (int(x) for x in m.groups())
    try:
        return dt.date(y, mo, d)
    except ValueError:
        return None


def parse_num(v):
    if v is None:
        return None
    t = v.strip(_SPACE)
    if not _NUM.fullmatch(t):
        return None
    x = float(t)
    return x if math.isfinite(x) else None


def whole(v):
    """Exact integer of a text: digits as they stand, exponents through a float."""
    t = (v or "").strip(_SPACE)
    if re.fullmatch(r"[+-]?[0-9]+(\.0*)?", t):
        n = int(t.split(".")[0])
        return n if -(2**63) <= n < 2**63 else None
    x = parse_num(v)
    if x is None or not x.is_integer() or abs(x) >= 9.2e18:
        return None
    return int(x)


def postal(v):
    if v is None or v in TOKENS:
        return "0"
    if re.fullmatch(r"\d+(\.0*)?", v):
        digits = re.match(r"\d+", v).group(0)
        return str(int(digits))
    return v


def round_even(x, places):
    if x is None:
        return None
    s = 10.0**places
    return float(round(x * s)) / s + 0.0  # Python's round is half to even


def div(a, b):
    if a is None or b is None or b == 0:
        return None
    return a / b


def key_of(row):
    out = []
    for c in RAW:
        v = row[c]
        if c == "loaded_at":
            out.append(v)
            continue
        v = token_null(v)
        if c in DATES:
            out.append(parse_date(v))
        elif c in NUMERIC:
            x = parse_num(v)
            exact, text = None, None if x is not None else v
            if c in ("row_id", "quantity"):
                exact = whole(v)
                if exact is None and re.fullmatch(r"[+-]?[0-9]+(\.0*)?", (v or "").strip(_SPACE)):
                    text = v.strip(_SPACE)
            out.append((x, text, exact))
        else:
            out.append(v)
    return tuple(out)


def missing_critical(key):
    k = dict(zip(RAW, key))
    for c in CRITICAL:
        v = k[c]
        if c in NUMERIC:
            if v[0] is None and v[1] is None:
                return True
        elif v is None:
            return True
    return False


def clean(rows):
    """Returns (cleaned rows as dicts, audit dict)."""
    keys = [key_of(r) for r in rows]
    audit = {
        "rows_in": len(rows),
        "null_order_dates": sum(1 for k in keys if k[RAW.index("order_date")] is None),
        "null_ship_dates": sum(1 for k in keys if k[RAW.index("ship_date")] is None),
    }
    distinct = list(dict.fromkeys(keys))
    audit["duplicates_removed"] = len(keys) - len(distinct)
    kept = [k for k in distinct if not missing_critical(k)]
    audit["rows_dropped"] = len(distinct) - len(kept)
    audit["rows_out"] = len(kept)
    out = []
    for k in kept:
        d = dict(zip(RAW, k))
        rec = {}
        for c in RAW:
            v = d[c]
            if c in ("row_id", "quantity"):
                rec[c] = v[2]
            elif c in NUMERIC:
                rec[c] = v[0]
            elif c == "postal_code":
                rec[c] = postal(v)
            else:
                rec[c] = v
        od, sd = rec["order_date"], rec["ship_date"]
        rec["profit_margin"] = round_even(div(rec["profit"], rec["sales"]), 4)
        rec["order_to_ship_days"] = (sd - od).days if od and sd else None
        rec["order_year"] = od.year if od else None
        rec["order_month"] = od.month if od else None
        rec["order_quarter"] = (od.month - 1) // 3 + 1 if od else None
        rec["order_month_name"] = od.strftime("%b %Y") if od else None
        q = rec["quantity"]
        rec["revenue_per_unit"] = round_even(div(rec["sales"], float(q) if q is not None else None), 2)
        out.append(rec)
    return out, audit
