"""Ingestion monitoring over raw export rows: per-file summaries and late arrivals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions.parsing import (
    is_missing,
    null_tokens,
    parse_export_date,
    sql_is_missing,
    sql_parse_date,
    sql_token_null,
)


def arrival_day(loaded_at: str = "loaded_at") -> Column:
    """Calendar day (UTC) of an arrival timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(F.col(loaded_at)) / 86400).cast("int"))


def export_file_summary(raw: DataFrame) -> DataFrame:
    """Per export file: rows, arrival window, unreadable order dates, rows without an
    order id and distinct non-missing row ids."""
    order_date = parse_export_date(null_tokens("order_date"))
    return raw.groupBy("export_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
        F.count_if(order_date.isNull()).alias("bad_order_dates"),
        F.count_if(is_missing("order_id")).alias("missing_order_ids"),
        F.count_distinct(null_tokens("row_id")).alias("distinct_row_ids"),
    )


def late_arrival_report(raw: DataFrame, late_days: int = 30) -> DataFrame:
    """Per order month: lines, lines arriving more than ``late_days`` after the order
    date, and the longest delay in days (null for unparseable dates)."""
    order_date = parse_export_date(null_tokens("order_date"))
    dated = raw.select(
        order_date.alias("_od"), F.datediff(arrival_day(), order_date).alias("_delay")
    )
    return dated.groupBy(
        F.year("_od").cast("int").alias("order_year"), F.month("_od").cast("int").alias("order_month")
    ).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("_delay") > late_days).alias("late_lines"),
        F.max("_delay").cast("int").alias("max_delay_days"),
    ).orderBy("order_year", "order_month")


EXPORT_FILE_SUMMARY_SQL = f"""
SELECT export_file, count(*)::BIGINT AS rows,
       min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at,
       count(*) FILTER (WHERE ({sql_parse_date(sql_token_null("order_date"))}) IS NULL)::BIGINT
           AS bad_order_dates,
       count(*) FILTER (WHERE {sql_is_missing("order_id")})::BIGINT AS missing_order_ids,
       count(DISTINCT ({sql_token_null("row_id")}))::BIGINT AS distinct_row_ids
FROM raw_order_lines
GROUP BY 1
"""

LATE_ARRIVAL_REPORT_SQL = f"""
WITH d AS (
  SELECT {sql_parse_date(sql_token_null("order_date"))} AS od,
         (loaded_at AT TIME ZONE 'UTC')::DATE AS arrival
  FROM raw_order_lines)
SELECT year(od)::INTEGER AS order_year, month(od)::INTEGER AS order_month,
       count(*)::BIGINT AS lines,
       count(*) FILTER (WHERE arrival - od > 30)::BIGINT AS late_lines,
       max(arrival - od)::INTEGER AS max_delay_days
FROM d
GROUP BY 1, 2
"""
