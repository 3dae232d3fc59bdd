"""Consistency checks across lines that should agree: the header fields of one order
and the attributes of one customer."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from salesmart.functions.parsing import null_tokens, sql_token_null

HEADER_FIELDS = (
    "order_date",
    "ship_date",
    "ship_mode",
    "customer_id",
    "customer_name",
    "segment",
    "country",
    "city",
    "state",
    "postal_code",
    "region",
)


# Dates are compared as day numbers, null as one that no date has; text fields are compared
# through 64-bit hashes, null hashed as a value, so the aggregation keeps two numbers a field
# and runs as a hash aggregation (min/max of text would force a sort-based one). Two different
# texts of an order have equal hashes with probability 2^-64.
_DATES = ("order_date", "ship_date")
_NO_DAY = 1 << 40


def _conflicts(c: str) -> Column:
    """Within a group, more than one distinct value, null counting as a value.

    Expressed with min and max (which merge map-side) rather than a distinct count, which would make Spark expand every row once per field.
    """
    v = F.col(c)
    if c in _DATES:
        number = F.coalesce(F.unix_date(v).cast("bigint"), F.lit(_NO_DAY))
    else:
        number = F.xxhash64(v, v.isNull())
    return F.min(number) != F.max(number)


def order_header_consistency(lines: DataFrame) -> DataFrame:
    """Orders whose lines disagree on order-level fields, with the conflicting fields."""
    grouped = (
        lines.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.count(F.lit(1)).alias("lines"), *[_conflicts(c).alias(f"_c_{c}") for c in HEADER_FIELDS])
    )
    names = F.filter(
        F.array(*[F.when(F.col(f"_c_{c}"), F.lit(c)) for c in HEADER_FIELDS]), lambda x: x.isNotNull()
    )
    return grouped.select(
        "order_id", F.col("lines").cast("bigint"), names.alias("conflicting_columns")
    ).where(F.size("conflicting_columns") > 0)


@pandas_udf(StringType())
def nfc(names: pd.Series) -> pd.Series:
    """Unicode NFC form of each text (composed and decomposed spellings become equal)."""
    return names.map(lambda s: unicodedata.normalize("NFC", s) if isinstance(s, str) else s)


def customer_attribute_consistency(raw: DataFrame) -> DataFrame:
    """Customer ids delivered with more than one name (after NFC) or segment.

    Distinct (customer, name) and (customer, segment) pairs are formed first, so the
    Unicode normalisation (a vectorised pandas UDF, the one thing Spark has no built-in
    for) runs once per distinct spelling rather than once per line.
    """
    base = raw.select(
        null_tokens("customer_id").alias("customer_id"),
        null_tokens("customer_name").alias("customer_name"),
        null_tokens("segment").alias("segment"),
    ).where(F.col("customer_id").isNotNull())
    names = (
        base.where(F.col("customer_name").isNotNull())
        .select("customer_id", "customer_name")
        .distinct()
        .select("customer_id", nfc("customer_name").alias("value"))
        .distinct()
        .withColumn("kind", F.lit("name"))
    )
    segments = (
        base.where(F.col("segment").isNotNull())
        .select("customer_id", F.col("segment").alias("value"))
        .distinct()
        .withColumn("kind", F.lit("segment"))
    )
    both = names.unionByName(segments)
    per_customer = both.groupBy("customer_id").agg(
        F.count_if(F.col("kind") == "name").alias("_names"),
        F.count_if(F.col("kind") == "segment").alias("_segments"),
    ).where((F.col("_names") > 1) | (F.col("_segments") > 1))
    # Only inconsistent customers' values are gathered; each holds a few spellings.
    flagged = both.join(per_customer.select("customer_id"), "customer_id", "left_semi")
    return flagged.groupBy("customer_id").agg(
        F.array_sort(F.collect_list(F.when(F.col("kind") == "name", F.col("value")))).alias("names"),
        F.array_sort(F.collect_list(F.when(F.col("kind") == "segment", F.col("value")))).alias("segments"),
    )


ORDER_HEADER_CONSISTENCY_SQL = """
SELECT order_id, count(*)::BIGINT AS lines,
       list_filter([
         CASE WHEN count(DISTINCT order_date) + max(CASE WHEN order_date IS NULL THEN 1 ELSE 0 END) > 1 THEN 'order_date' END,
         CASE WHEN count(DISTINCT ship_date) + max(CASE WHEN ship_date IS NULL THEN 1 ELSE 0 END) > 1 THEN 'ship_date' END,
         CASE WHEN count(DISTINCT ship_mode) + max(CASE WHEN ship_mode IS NULL THEN 1 ELSE 0 END) > 1 THEN 'ship_mode' END,
         CASE WHEN count(DISTINCT customer_id) + max(CASE WHEN customer_id IS NULL THEN 1 ELSE 0 END) > 1 THEN 'customer_id' END,
         CASE WHEN count(DISTINCT customer_name) + max(CASE WHEN customer_name IS NULL THEN 1 ELSE 0 END) > 1 THEN 'customer_name' END,
         CASE WHEN count(DISTINCT segment) + max(CASE WHEN segment IS NULL THEN 1 ELSE 0 END) > 1 THEN 'segment' END,
         CASE WHEN count(DISTINCT country) + max(CASE WHEN country IS NULL THEN 1 ELSE 0 END) > 1 THEN 'country' END,
         CASE WHEN count(DISTINCT city) + max(CASE WHEN city IS NULL THEN 1 ELSE 0 END) > 1 THEN 'city' END,
         CASE WHEN count(DISTINCT state) + max(CASE WHEN state IS NULL THEN 1 ELSE 0 END) > 1 THEN 'state' END,
         CASE WHEN count(DISTINCT postal_code) + max(CASE WHEN postal_code IS NULL THEN 1 ELSE 0 END) > 1 THEN 'postal_code' END,
         CASE WHEN count(DISTINCT region) + max(CASE WHEN region IS NULL THEN 1 ELSE 0 END) > 1 THEN 'region' END],
         lambda x: x IS NOT NULL) AS conflicting_columns
FROM order_lines
WHERE order_id IS NOT NULL
GROUP BY order_id
HAVING len(conflicting_columns) > 0
"""


CUSTOMER_ATTRIBUTE_CONSISTENCY_SQL = f"""
WITH b AS (
  SELECT {sql_token_null("customer_id")} AS customer_id,
         nfc_normalize({sql_token_null("customer_name")}) AS name,
         {sql_token_null("segment")} AS segment
  FROM raw_order_lines),
f AS (
  SELECT customer_id,
         coalesce(list_sort(list(DISTINCT name) FILTER (WHERE name IS NOT NULL)), []) AS names,
         coalesce(list_sort(list(DISTINCT segment) FILTER (WHERE segment IS NOT NULL)), []) AS segments
  FROM b WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT customer_id, names, segments FROM f WHERE len(names) > 1 OR len(segments) > 1
"""
