"""Cleaning raw export rows into the typed, enriched order-line table.

Rules, in the order they apply:

1. Header names become snake_case (``functions.names``).
2. A field exactly equal to a missing token is null.
3. Order and ship dates are parsed; bad dates become null and the row stays.
4. Rows equal in every column are kept once. Dates compare as parsed dates and the
   numeric columns (row id, sales, quantity, discount, profit) compare by value where
   they parse and as text where they do not, so '1.0' equals ' 1.00 '.
5. Rows missing order id, sales, profit or quantity are dropped. Junk text such as
   'abc' is not missing yet, so such a row stays and its value becomes null in step 7.
6. Postal codes are normalised.
7. Numbers are coerced; junk becomes null. Row ids and quantities must be whole.
8. The seven derived columns are appended.

Duplicate removal is the one shuffle: rows are keyed by their comparison form and
Spark aggregates map-side first, so many copies of one row collapse before the shuffle.
A job that stores its rows first finds the hashes that occur more than once and groups
only the rows that have one of them.
The audit counters and null counts are one further aggregation over the distinct rows
(``distinct_keyed``, which a job can materialise once and feed to both the cleaned
table and the audit); the quarantine groups delivered spellings by comparison key and
re-emits removed copies in chunks.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from salesmart.functions.names import clean_names
from salesmart.functions.parsing import (
    finite,
    is_missing,
    normalize_postal,
    null_tokens,
    number_from_stripped,
    parse_export_date,
    parse_number,
    parse_whole,
    WHOLE,
    sql_is_missing,
    sql_normalize_postal,
    sql_parse_date,
    sql_parse_number,
    sql_token_null,
    sql_is_whole,
    sql_parse_whole,
    strip_space,
    whole_from_stripped,
)
from salesmart.functions.rows import fingerprints, replicate, spread_if_underpartitioned
from salesmart.operators.features import DERIVED_SQL, derive_columns
from salesmart.sources.tables import CLEANED_COLUMNS, RAW_EXPORT_COLUMNS

DATE_COLUMNS = ("order_date", "ship_date")
NUMERIC_COLUMNS = ("row_id", "sales", "quantity", "discount", "profit")
WHOLE_COLUMNS = ("row_id", "quantity")
CRITICAL_COLUMNS = ("order_id", "sales", "profit", "quantity")


# --------------------------------------------------------------------------- steps


def normalize_columns(raw: DataFrame) -> DataFrame:
    """Rename columns to snake_case; fails on colliding or empty names."""
    return raw.toDF(*clean_names(raw.columns))


def read_raw_export(raw: DataFrame) -> DataFrame:
    """Missing tokens become null in every text column; all else stays untouched."""
    exprs = []
    for field in raw.schema.fields:
        if field.dataType.simpleString() == "string":
            exprs.append(null_tokens(field.name).alias(field.name))
        else:
            exprs.append(F.col(field.name))
    return raw.select(*exprs)


READ_RAW_EXPORT_SQL = "SELECT " + ", ".join(
    "loaded_at" if c == "loaded_at" else f"{sql_token_null(c)} AS {c}" for c in RAW_EXPORT_COLUMNS
) + " FROM raw_order_lines"


def parse_dates(raw: DataFrame) -> DataFrame:
    """Parsed order and ship dates beside the texts they came from."""
    return raw.select(
        "export_file",
        "row_id",
        F.col("order_date").alias("raw_order_date"),
        F.col("ship_date").alias("raw_ship_date"),
        parse_export_date("order_date").alias("order_date"),
        parse_export_date("ship_date").alias("ship_date"),
    )


PARSE_DATES_SQL = f"""
SELECT export_file, row_id, order_date AS raw_order_date, ship_date AS raw_ship_date,
       {sql_parse_date("order_date")} AS order_date, {sql_parse_date("ship_date")} AS ship_date
FROM raw_order_lines
"""


def drop_duplicate_rows(raw: DataFrame) -> DataFrame:
    """One row per distinct row over every column, compared as exact text."""
    return raw.dropDuplicates()


DROP_DUPLICATE_ROWS_SQL = "SELECT DISTINCT * FROM raw_order_lines"


def drop_missing_critical(raw: DataFrame) -> DataFrame:
    """Rows whose order id, sales, profit and quantity are all present (not null and not
    a missing token); values unchanged."""
    present = F.lit(True)
    for c in CRITICAL_COLUMNS:
        present = present & ~is_missing(c)
    return raw.where(present)


DROP_MISSING_CRITICAL_SQL = "SELECT * FROM raw_order_lines WHERE " + " AND ".join(
    f"NOT {sql_is_missing(c)}" for c in CRITICAL_COLUMNS
)


def normalize_postal_code(raw: DataFrame) -> DataFrame:
    """Normalised postal code beside the delivered text."""
    return raw.select(
        "export_file",
        "row_id",
        F.col("postal_code").alias("raw_postal_code"),
        normalize_postal("postal_code").alias("postal_code"),
    )


NORMALIZE_POSTAL_CODE_SQL = f"""
SELECT export_file, row_id, postal_code AS raw_postal_code,
       {sql_normalize_postal("postal_code")} AS postal_code
FROM raw_order_lines
"""


def coerce_numeric(raw: DataFrame) -> DataFrame:
    """Numbers from the sales, quantity, discount and profit texts; junk becomes null."""
    return raw.select(
        "export_file",
        "row_id",
        F.col("sales").alias("raw_sales"),
        F.col("quantity").alias("raw_quantity"),
        F.col("discount").alias("raw_discount"),
        F.col("profit").alias("raw_profit"),
        parse_number("sales").alias("sales"),
        parse_whole("quantity").alias("quantity"),
        parse_number("discount").alias("discount"),
        parse_number("profit").alias("profit"),
    )


COERCE_NUMERIC_SQL = f"""
SELECT export_file, row_id, sales AS raw_sales, quantity AS raw_quantity,
       discount AS raw_discount, profit AS raw_profit,
       {sql_parse_number("sales")} AS sales,
       {sql_parse_whole("quantity")} AS quantity,
       {sql_parse_number("discount")} AS discount,
       {sql_parse_number("profit")} AS profit
FROM raw_order_lines
"""


# --------------------------------------------------------------------------- keyed form


def _key_name(c: str) -> str:
    return f"_k_{c}"


KEY_COLUMNS = [_key_name(c) for c in RAW_EXPORT_COLUMNS]


def keyed_rows(raw: DataFrame, keep_raw: bool = False) -> DataFrame:
    """Each raw row in comparison form (``_k_<column>``), optionally beside the texts
    as delivered (``_r_<column>``).

    Built in stages (token nulling, then stripping, then number reading, then the
    comparison structs) so that each text is trimmed, matched and cast once per row:
    Spark does not collapse a projection whose costly results are used several times.
    """
    kept = [F.col(f"_r_{c}") for c in RAW_EXPORT_COLUMNS] if keep_raw else []
    delivered = [F.col(c).alias(f"_r_{c}") for c in RAW_EXPORT_COLUMNS] if keep_raw else []
    # Parsing is the CPU-heavy part of cleaning; spread a small single-file export first.
    raw = spread_if_underpartitioned(raw.select(*RAW_EXPORT_COLUMNS))
    stage1 = raw.select(
        *[
            (F.col(c) if c == "loaded_at" else null_tokens(c)).alias(_key_name(c))
            for c in RAW_EXPORT_COLUMNS
        ],
        *delivered,
    )
    stage2 = stage1.select(
        "*", *[strip_space(_key_name(c)).alias(f"_s_{c}") for c in NUMERIC_COLUMNS]
    )
    stage3 = stage2.select(
        "*", *[number_from_stripped(F.col(f"_s_{c}")).alias(f"_n_{c}") for c in NUMERIC_COLUMNS]
    ).select("*", *[finite(F.col(f"_n_{c}")).alias(f"_v_{c}") for c in NUMERIC_COLUMNS])
    keys = []
    for c in RAW_EXPORT_COLUMNS:
        k = F.col(_key_name(c))
        if c in DATE_COLUMNS:
            keys.append(parse_export_date(k).alias(_key_name(c)))
        elif c in NUMERIC_COLUMNS:
            v = F.col(f"_v_{c}")
            text = F.when(v.isNull(), k)
            exact = []
            if c in WHOLE_COLUMNS:  # compared digit by digit, also beyond the range of a bigint
                stripped = F.col(f"_s_{c}")
                whole = whole_from_stripped(stripped, v)
                text = text.when(whole.isNull() & stripped.rlike(WHOLE), stripped)
                exact = [whole.alias("whole")]
            keys.append(F.struct(v.alias("value"), text.alias("text"), *exact).alias(_key_name(c)))
        else:
            keys.append(k)
    return stage3.select(*keys, *kept)


def _key_missing(c: str) -> Column:
    """True when a keyed column holds no value at all (null or missing token)."""
    k = F.col(_key_name(c))
    if c in NUMERIC_COLUMNS:
        return k.getField("value").isNull() & k.getField("text").isNull()
    return k.isNull()


def key_fingerprints() -> list[Column]:
    """Fingerprints of a row in comparison form, equal where all its columns are."""
    values = []
    for c in RAW_EXPORT_COLUMNS:
        k = F.col(_key_name(c))
        parts = ("value", "text", "whole") if c in WHOLE_COLUMNS else ("value", "text") if c in NUMERIC_COLUMNS else ()
        values += [k.getField(p) for p in parts] or [k]
    return fingerprints(*values)


def critical_missing() -> Column:
    missing = F.lit(False)
    for c in CRITICAL_COLUMNS:
        missing = missing | _key_missing(c)
    return missing


def typed_from_keys() -> list[Column]:
    """The 23 cleaned columns (before derived ones) from the comparison form."""
    out = []
    for c in RAW_EXPORT_COLUMNS:
        k = F.col(_key_name(c))
        if c in WHOLE_COLUMNS:
            out.append(k.getField("whole").alias(c))
        elif c in NUMERIC_COLUMNS:
            out.append(k.getField("value").alias(c))
        elif c == "postal_code":
            out.append(normalize_postal(k).alias(c))
        else:
            out.append(k.alias(c))
    return out


# --------------------------------------------------------------------------- whole job


def clean_raw_export(raw: DataFrame) -> DataFrame:
    """Raw export rows to the cleaned, enriched 30-column order-line table."""
    return clean_with_observations(raw)[0]


def distinct_keyed(raw: DataFrame) -> DataFrame:
    """One row per distinct raw row in comparison form, with its number of copies
    (``_copies``). Copies are counted map-side, so many copies of one row cost one
    partial row per input partition."""
    return keyed_rows(normalize_columns(raw)).groupBy(*KEY_COLUMNS).agg(
        F.count(F.lit(1)).alias("_copies")
    )


def cleaned_from_distinct(distinct: DataFrame) -> DataFrame:
    """The cleaned table from ``distinct_keyed`` rows: critical rows dropped, values
    typed, derived columns appended."""
    kept = distinct.where(~critical_missing())
    return derive_columns(kept.select(*typed_from_keys())).select(*CLEANED_COLUMNS)


def clean_with_observations(raw: DataFrame, observe: bool = False):
    """The cleaning plan, optionally instrumented with ``Observation`` metrics.

    Returns ``(cleaned, observations)``. When ``observe`` is true, ``observations``
    maps ``"input"``, ``"distinct"`` and ``"output"`` to Observations whose metrics are
    filled by the first action on ``cleaned`` (for example its write): input rows and
    null dates before duplicate removal, distinct rows, rows missing a critical value
    and per-column null counts after it, and rows out. The counters cost no extra pass,
    but like all accumulator-based metrics they can count a re-executed map stage twice;
    jobs that must report exact counters use ``cleaning_report`` instead.
    """
    keyed = keyed_rows(normalize_columns(raw))
    observations = {}
    if observe:
        run = uuid.uuid4().hex[:12]
        observations = {k: Observation(f"clean_{k}_{run}") for k in ("input", "distinct", "output")}
        keyed = keyed.observe(
            observations["input"],
            F.count(F.lit(1)).alias("rows_in"),
            F.count_if(F.col("_k_order_date").isNull()).alias("null_order_dates"),
            F.count_if(F.col("_k_ship_date").isNull()).alias("null_ship_dates"),
        )
    distinct = keyed.dropDuplicates()
    if observe:
        distinct = distinct.observe(
            observations["distinct"],
            F.count(F.lit(1)).alias("distinct_rows"),
            F.count_if(critical_missing()).alias("rows_dropped"),
            *[F.count_if(_key_missing(c)).alias(f"null_{c}") for c in RAW_EXPORT_COLUMNS],
        )
    kept = distinct.where(~critical_missing())
    cleaned = derive_columns(kept.select(*typed_from_keys())).select(*CLEANED_COLUMNS)
    if observe:
        cleaned = cleaned.observe(observations["output"], F.count(F.lit(1)).alias("rows_out"))
    return cleaned, observations


def audit_from_observations(observations) -> dict:
    """The cleaning_audit counters and null counts from a finished observed run."""
    first = observations["input"].get
    mid = observations["distinct"].get
    last = observations["output"].get
    audit = {
        "rows_in": first["rows_in"],
        "null_order_dates": first["null_order_dates"],
        "null_ship_dates": first["null_ship_dates"],
        "duplicates_removed": first["rows_in"] - mid["distinct_rows"],
        "rows_dropped": mid["rows_dropped"],
        "rows_out": last["rows_out"],
    }
    nulls = {c: mid[f"null_{c}"] for c in RAW_EXPORT_COLUMNS if mid[f"null_{c}"] > 0}
    return {"audit": audit, "null_counts": nulls}


AUDIT_COUNTERS = (
    "rows_in", "null_order_dates", "null_ship_dates", "duplicates_removed", "rows_dropped", "rows_out",
)


def cleaning_report(raw: DataFrame) -> DataFrame:
    """One row: the cleaning counters and, per column, the nulls after duplicate removal.

    One aggregation by comparison key (copies counted map-side), then one global
    aggregation over the distinct rows. Null dates are counted before duplicates are
    removed, so they count every copy. Plain aggregation results are exact even when a
    stage is re-executed after a lost executor (unlike accumulator-based metrics).
    """
    return report_from_distinct(distinct_keyed(raw))


def report_from_distinct(groups: DataFrame) -> DataFrame:
    """``cleaning_report`` from ``distinct_keyed`` rows."""
    copies = F.col("_copies")
    zero = F.lit(0).cast("bigint")
    return groups.agg(
        F.coalesce(F.sum(copies), zero).cast("bigint").alias("rows_in"),
        F.coalesce(F.sum(F.when(F.col("_k_order_date").isNull(), copies)), zero).cast("bigint").alias(
            "null_order_dates"
        ),
        F.coalesce(F.sum(F.when(F.col("_k_ship_date").isNull(), copies)), zero).cast("bigint").alias(
            "null_ship_dates"
        ),
        F.coalesce(F.sum(copies - 1), zero).cast("bigint").alias("duplicates_removed"),
        F.count_if(critical_missing()).cast("bigint").alias("rows_dropped"),
        F.count_if(~critical_missing()).cast("bigint").alias("rows_out"),
        *[F.count_if(_key_missing(c)).cast("bigint").alias(f"null_{c}") for c in RAW_EXPORT_COLUMNS],
    )


def cleaning_audit(raw: DataFrame) -> DataFrame:
    """Counters of the cleaning step in one row (see ``cleaning_report``)."""
    return cleaning_report(raw).select(*AUDIT_COUNTERS)


def null_audit(raw: DataFrame) -> DataFrame:
    """Null count per column after missing tokens, date parsing and duplicate removal
    (before critical rows are dropped and before numbers are converted); only columns
    that have nulls are listed."""
    counts = cleaning_report(raw).select(*[F.col(f"null_{c}").alias(c) for c in RAW_EXPORT_COLUMNS])
    long = counts.unpivot([], list(RAW_EXPORT_COLUMNS), "column_name", "null_count")
    return long.where(F.col("null_count") > 0).select(
        "column_name", F.col("null_count").cast("bigint")
    )


def report_from_row(row) -> dict:
    """The audit counters and the non-zero null counts of a collected report row."""
    values = row.asDict()
    audit = {c: values[c] for c in AUDIT_COUNTERS}
    nulls = {c: values[f"null_{c}"] for c in RAW_EXPORT_COLUMNS if values[f"null_{c}"] > 0}
    return {"audit": audit, "null_counts": nulls}


def _key_hash() -> Column:
    return key_fingerprints()[0].alias("_key_hash")


def rejected_keys(raw: DataFrame) -> DataFrame:
    """Hashes (``_key_hash``) of the rows of which the cleaning removes a copy: those
    delivered more than once or missing a critical value. Only hashes are shuffled."""
    rows = keyed_rows(normalize_columns(raw)).select(_key_hash(), critical_missing().alias("_missing"))
    groups = rows.groupBy("_key_hash").agg(F.count(F.lit(1)).alias("_copies"), F.bool_or("_missing").alias("_missing"))
    return groups.where((F.col("_copies") > 1) | F.col("_missing")).select("_key_hash")


def rows_with_keys(raw: DataFrame, keys: DataFrame) -> DataFrame:
    """Every raw row with ``_rejected``, whether its hash is one of the distinct ``keys``.

    Such a row is kept as delivered (``_r_<column>``) and any other in comparison form
    (``_k_<column>``); the columns of the other form are null and take no space when stored.
    """
    rows = keyed_rows(normalize_columns(raw), keep_raw=True).withColumn("_key_hash", _key_hash())
    marked = rows.join(keys.select("_key_hash", F.lit(True).alias("_found")), "_key_hash", "left")
    rejected = F.col("_found").isNotNull()
    return marked.select(
        rejected.alias("_rejected"),
        *[F.when(~rejected, F.col(c)).alias(c) for c in KEY_COLUMNS],
        *[F.when(rejected, F.col(f"_r_{c}")).alias(f"_r_{c}") for c in RAW_EXPORT_COLUMNS],
    )


def rejected_copies(rows: DataFrame) -> DataFrame:
    """The rejected ones of ``rows_with_keys`` as delivered. With ``rejected_keys`` these are
    all copies of the rows that ``quarantine_rejected_lines`` looks for, so it gives the same
    result for them as for all rows."""
    return rows.where("_rejected").select(*[F.col(f"_r_{c}").alias(c) for c in RAW_EXPORT_COLUMNS])


def delivered_once(rows: DataFrame) -> DataFrame:
    """The other ones of ``rows_with_keys``, in the form of ``distinct_keyed``: no other row
    equals them, so they need no grouping."""
    return rows.where("NOT _rejected").select(*KEY_COLUMNS, F.lit(1).cast("bigint").alias("_copies"))


def quarantine_rejected_lines(raw: DataFrame) -> DataFrame:
    """Every raw row the cleaning removes, as delivered, with the reason.

    Identical deliveries are first counted map-side. Their comparison keys travel as
    fingerprints, so a row is shuffled at its delivered width. For each comparison key the
    smallest delivered spelling is the kept copy; every other copy is a 'duplicate'.
    A kept copy missing a critical value is 'missing_critical'. Copies are re-emitted
    in chunks, so a row delivered millions of times does not make one task emit all.
    """
    raw = normalize_columns(raw)
    raw_cols = [f"_r_{c}" for c in RAW_EXPORT_COLUMNS]
    one, other = key_fingerprints()
    spellings = keyed_rows(raw, keep_raw=True).select(
        one.alias("_key"), other.alias("_key_2"), critical_missing().alias("_missing"), *raw_cols
    ).groupBy("_key", "_key_2", "_missing", *raw_cols).agg(F.count(F.lit(1)).alias("_n"))
    first = Window.partitionBy("_key", "_key_2").orderBy(*[F.col(c).asc_nulls_first() for c in raw_cols])
    ranked = spellings.withColumn("_is_kept", F.row_number().over(first) == 1)
    # Copies to emit per delivered spelling, by reason: every copy but the kept one is a
    # duplicate; the kept copy of a row missing a critical value is dropped for that.
    extra = F.col("_n") - F.when(F.col("_is_kept"), 1).otherwise(0)
    reasons = F.array(
        F.struct(F.lit("duplicate").alias("reason"), extra.alias("_copies")),
        F.struct(
            F.lit("missing_critical").alias("reason"),
            F.when(F.col("_is_kept") & F.col("_missing"), 1).otherwise(0).cast("bigint").alias("_copies"),
        ),
    )
    per_reason = ranked.select(*raw_cols, F.inline(reasons))
    # Only rows with copies to emit are redistributed, so the extra shuffle carries the
    # quarantine itself (in chunks), not the whole export.
    partitions = int(raw.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    out = replicate(per_reason, "_copies", partitions=partitions)
    return out.select(*[F.col(f"_r_{c}").alias(c) for c in RAW_EXPORT_COLUMNS], "reason")


# --------------------------------------------------------------------------- statements
# The whole cleaning stated in DuckDB SQL: each raw row in comparison form (numbers as
# their value plus their text when they do not parse), kept once, filtered, typed.


def _keyed_sql() -> str:
    cols = []
    for c in RAW_EXPORT_COLUMNS:
        if c == "loaded_at":
            cols.append("loaded_at")
        elif c in DATE_COLUMNS:
            cols.append(f"{sql_parse_date(sql_token_null(c))} AS {c}")
        elif c in NUMERIC_COLUMNS:
            value = sql_parse_number(sql_token_null(c))
            cols.append(f"{value} AS {c}__v")
            exact = ""
            if c in WHOLE_COLUMNS:
                whole = sql_parse_whole(sql_token_null(c))
                cols.append(f"{whole} AS {c}__w")
                exact = f"WHEN ({whole}) IS NULL AND {sql_is_whole(c)} THEN trim({c}) "
            cols.append(f"CASE WHEN ({value}) IS NULL THEN {sql_token_null(c)} {exact}END AS {c}__t")
        else:
            cols.append(f"{sql_token_null(c)} AS {c}")
    return "SELECT " + ",\n       ".join(cols) + "\nFROM raw_order_lines"


def _sql_missing(c: str) -> str:
    if c in NUMERIC_COLUMNS:
        return f"({c}__v IS NULL AND {c}__t IS NULL)"
    return f"({c} IS NULL)"


_SQL_CRITICAL_MISSING = "(" + " OR ".join(_sql_missing(c) for c in CRITICAL_COLUMNS) + ")"
KEYED_ROWS_SQL = _keyed_sql()

CLEAN_RAW_EXPORT_SQL = f"""
WITH keyed AS ({KEYED_ROWS_SQL}),
kept AS (SELECT DISTINCT * FROM keyed WHERE NOT {_SQL_CRITICAL_MISSING}),
typed AS (
  SELECT export_file, loaded_at, row_id__w AS row_id, order_id, order_date, ship_date,
         ship_mode, customer_id, customer_name, segment, country, city, state,
         {sql_normalize_postal("postal_code")} AS postal_code, region, product_id, category,
         sub_category, product_name, sales__v AS sales, quantity__w AS quantity,
         discount__v AS discount, profit__v AS profit
  FROM kept)
SELECT *, {DERIVED_SQL} FROM typed
"""

CLEANING_AUDIT_SQL = f"""
WITH keyed AS ({KEYED_ROWS_SQL}),
g AS (SELECT *, count(*) AS copies FROM keyed GROUP BY ALL)
SELECT coalesce(sum(copies), 0)::BIGINT AS rows_in,
       coalesce(sum(copies) FILTER (WHERE order_date IS NULL), 0)::BIGINT AS null_order_dates,
       coalesce(sum(copies) FILTER (WHERE ship_date IS NULL), 0)::BIGINT AS null_ship_dates,
       coalesce(sum(copies - 1), 0)::BIGINT AS duplicates_removed,
       count(*) FILTER (WHERE {_SQL_CRITICAL_MISSING})::BIGINT AS rows_dropped,
       count(*) FILTER (WHERE NOT {_SQL_CRITICAL_MISSING})::BIGINT AS rows_out
FROM g
"""

_NULL_COUNTS_SQL = ", ".join(
    f"count(*) FILTER (WHERE {_sql_missing(c)}) AS {c}" for c in RAW_EXPORT_COLUMNS
)

NULL_AUDIT_SQL = f"""
WITH keyed AS ({KEYED_ROWS_SQL}),
d AS (SELECT DISTINCT * FROM keyed),
counts AS (SELECT {_NULL_COUNTS_SQL} FROM d)
SELECT column_name, null_count::BIGINT AS null_count
FROM (UNPIVOT counts ON {", ".join(RAW_EXPORT_COLUMNS)} INTO NAME column_name VALUE null_count)
WHERE null_count > 0
"""


def _quarantine_sql() -> str:
    keyed = KEYED_ROWS_SQL.replace(
        "\nFROM raw_order_lines",
        ",\n       " + ", ".join(f"{c} AS r__{c}" for c in RAW_EXPORT_COLUMNS) + "\nFROM raw_order_lines",
    )
    key_cols = []
    for c in RAW_EXPORT_COLUMNS:
        key_cols += [f"{c}__v", f"{c}__t"] if c in NUMERIC_COLUMNS else [c]
        key_cols += [f"{c}__w"] if c in WHOLE_COLUMNS else []
    raw_cols = [f"r__{c}" for c in RAW_EXPORT_COLUMNS]
    out_cols = ", ".join(f"r__{c} AS {c}" for c in RAW_EXPORT_COLUMNS)
    return f"""
WITH keyed AS ({keyed}),
spellings AS (SELECT *, count(*) AS n FROM keyed GROUP BY ALL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY {", ".join(key_cols)}
                               ORDER BY {", ".join(c + " NULLS FIRST" for c in raw_cols)}) = 1 AS is_kept
  FROM spellings),
emitted AS (
  SELECT {", ".join(raw_cols)}, 'duplicate' AS reason, n - CASE WHEN is_kept THEN 1 ELSE 0 END AS copies
  FROM ranked
  UNION ALL
  SELECT {", ".join(raw_cols)}, 'missing_critical' AS reason,
         CASE WHEN is_kept AND {_SQL_CRITICAL_MISSING} THEN 1 ELSE 0 END AS copies
  FROM ranked)
SELECT {out_cols}, reason FROM (SELECT *, unnest(range(copies)) AS copy FROM emitted WHERE copies > 0)
"""


# Removed rows with their reason, in DuckDB SQL; the kept copy of a group of equal rows
# is its smallest delivered spelling.
QUARANTINE_REJECTED_LINES_SQL = _quarantine_sql()
