"""Reading the input tables of a data directory.

A data directory holds one Parquet file (or directory) per table, named ``<table>.parquet``.
Readers return lazy DataFrames; Catalyst prunes the columns a query does not use and
pushes filters into the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The 21 export columns in export order, with the types a load gives them.
ORDER_LINE_FIELDS = [
    ("row_id", LongType()),
    ("order_id", StringType()),
    ("order_date", DateType()),
    ("ship_date", DateType()),
    ("ship_mode", StringType()),
    ("customer_id", StringType()),
    ("customer_name", StringType()),
    ("segment", StringType()),
    ("country", StringType()),
    ("city", StringType()),
    ("state", StringType()),
    ("postal_code", StringType()),
    ("region", StringType()),
    ("product_id", StringType()),
    ("category", StringType()),
    ("sub_category", StringType()),
    ("product_name", StringType()),
    ("sales", DoubleType()),
    ("quantity", LongType()),
    ("discount", DoubleType()),
    ("profit", DoubleType()),
]
ORDER_LINE_COLUMNS = [name for name, _ in ORDER_LINE_FIELDS]
ORDER_LINES_SCHEMA = StructType([StructField(n, t, True) for n, t in ORDER_LINE_FIELDS])

# The seven derived columns, in the order they are appended.
DERIVED_FIELDS = [
    ("profit_margin", DoubleType()),
    ("order_to_ship_days", IntegerType()),
    ("order_year", IntegerType()),
    ("order_month", IntegerType()),
    ("order_quarter", IntegerType()),
    ("order_month_name", StringType()),
    ("revenue_per_unit", DoubleType()),
]
DERIVED_COLUMNS = [name for name, _ in DERIVED_FIELDS]
SALES_SCHEMA = StructType(
    [StructField(n, t, True) for n, t in ORDER_LINE_FIELDS + DERIVED_FIELDS]
)

# Raw export rows: file and arrival time, then the 21 export columns, all text.
RAW_EXPORT_SCHEMA = StructType(
    [StructField("export_file", StringType(), True), StructField("loaded_at", TimestampType(), True)]
    + [StructField(n, StringType(), True) for n in ORDER_LINE_COLUMNS]
)
RAW_EXPORT_COLUMNS = RAW_EXPORT_SCHEMA.fieldNames()

# The cleaned table: file and arrival time, then the 28 typed columns.
CLEANED_SCHEMA = StructType(
    [StructField("export_file", StringType(), True), StructField("loaded_at", TimestampType(), True)]
    + list(SALES_SCHEMA.fields)
)
CLEANED_COLUMNS = CLEANED_SCHEMA.fieldNames()

PRODUCT_CATALOG_SCHEMA = StructType(
    [
        StructField("product_id", StringType(), True),
        StructField("product_name", StringType(), True),
        StructField("category", StringType(), True),
        StructField("sub_category", StringType(), True),
        StructField("min_price", DoubleType(), True),
        StructField("max_price", DoubleType(), True),
        StructField("discount_sd", DoubleType(), True),
        StructField("base_margin", DoubleType(), True),
    ]
)
GEOGRAPHY_SCHEMA = StructType(
    [StructField(n, StringType(), True) for n in ("country", "region", "state", "city")]
)
SHIP_MODES_SCHEMA = StructType(
    [
        StructField("ship_mode", StringType(), True),
        StructField("weight", DoubleType(), True),
        StructField("min_days", IntegerType(), True),
        StructField("max_days", IntegerType(), True),
    ]
)
SEGMENTS_SCHEMA = StructType(
    [StructField("segment", StringType(), True), StructField("weight", DoubleType(), True)]
)
CUSTOMERS_SCHEMA = StructType(
    [StructField(n, StringType(), True) for n in ("customer_id", "customer_name", "segment")]
)

TABLE_SCHEMAS = {
    "order_lines": ORDER_LINES_SCHEMA,
    "raw_order_lines": RAW_EXPORT_SCHEMA,
    "customers": CUSTOMERS_SCHEMA,
    "product_catalog": PRODUCT_CATALOG_SCHEMA,
    "geography": GEOGRAPHY_SCHEMA,
    "ship_modes": SHIP_MODES_SCHEMA,
    "segments": SEGMENTS_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` under its declared schema when it has one."""
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def read_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The loaded fact table: one row per order line, 21 typed columns."""
    return read_table(spark, data_dir, "order_lines")


def read_raw_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw export rows exactly as stored: 23 text columns plus arrival time."""
    return read_table(spark, data_dir, "raw_order_lines")
