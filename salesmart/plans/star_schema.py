"""The wide order-line table split into a fact table and four dimensions.

A dimension row's key is a 64-bit hash of its values, so the fact table is written from one
scan, without looking anything up and without a shuffle, however many customers there are.
Keys are proven unique when a dimension is stored; should two rows ever share one, all keys of
that dimension are drawn again with the next seed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.operators.features import derived_columns
from salesmart.sources.tables import ORDER_LINE_COLUMNS

DIMENSIONS = {
    "customer": ["customer_id", "customer_name", "segment"],
    "product": ["product_id", "product_name", "category", "sub_category"],
    "place": ["country", "region", "state", "city", "postal_code"],
}
FACT_COLUMNS = ["row_id", "order_id", "ship_mode", "order_date", "ship_date", "sales", "quantity", "discount", "profit"]
# Two of a billion rows share a hash about once in 40 seeds.
MAX_SEEDS = 20


class KeysNotUnique(RuntimeError):
    """A dimension so large that no seed gave every row a key of its own."""


class KeysWithoutRow(RuntimeError):
    """Keys or dates of the fact table that their dimension lacks."""


def surrogate_key(columns: list[str], seed: int) -> Column:
    """A 64-bit key of the columns' values. Which of them are null counts too, as the hash
    itself passes over nulls."""
    nulls = F.concat(*[F.when(F.col(c).isNull(), "1").otherwise("0") for c in columns])
    return F.xxhash64(F.lit(seed), nulls, *columns)


def _write(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _write_dimension(lines: DataFrame, name: str, out_dir: str) -> int:
    """Store the distinct combinations with their keys; returns the seed of the keys."""
    columns = DIMENSIONS[name]
    path = f"{out_dir}/dim_{name}"
    for seed in range(MAX_SEEDS):
        rows = lines.select(*columns).distinct().select(surrogate_key(columns, seed).alias(f"{name}_key"), *columns)
        if _write(rows, path).groupBy(f"{name}_key").count().where("count > 1").isEmpty():
            return seed
    raise KeysNotUnique(f"no unique 64-bit keys for dim_{name} with {MAX_SEEDS} seeds")


def calendar(lines: DataFrame) -> DataFrame:
    """Every day from the earliest to the latest order or ship date, with year, quarter,
    month and month label; no rows when there are no dates."""
    ends = lines.agg(F.least(F.min("order_date"), F.min("ship_date")).alias("first"),
                     F.greatest(F.max("order_date"), F.max("ship_date")).alias("last"))
    days = ends.select(F.explode(F.sequence("first", "last")).alias("order_date"))
    parts = derived_columns()
    return days.select(F.col("order_date").alias("date"), parts["order_year"].alias("year"),
                       parts["order_quarter"].alias("quarter"), parts["order_month"].alias("month"),
                       parts["order_month_name"].alias("month_name"))


def missing_keys(spark: SparkSession, out_dir: str) -> dict[str, int]:
    """How many fact rows hold a key or date that its dimension lacks, for each column that
    has such rows. Null dates refer to no day and are not missing."""
    fact = spark.read.parquet(f"{out_dir}/fact_sales")
    refers = {f"{name}_key": (name, f"{name}_key") for name in DIMENSIONS}
    refers |= {"order_date": ("date", "date"), "ship_date": ("date", "date")}
    missing = {}
    for column, (dimension, key) in refers.items():
        known = spark.read.parquet(f"{out_dir}/dim_{dimension}").select(F.col(key).alias(column))
        # Counted per key first: a customer with a tenth of all lines is one row of the join.
        used = fact.groupBy(column).count()
        if not column.endswith("_key"):
            used = used.where(F.col(column).isNotNull())
        missing[column] = used.join(known, column, "left_anti").agg(F.sum("count")).first()[0] or 0
    return {column: rows for column, rows in missing.items() if rows}


def build_star_schema(lines: DataFrame, out_dir: str) -> DataFrame:
    """Write ``dim_customer``, ``dim_product``, ``dim_place``, ``dim_date`` and
    ``fact_sales`` under ``out_dir``, replacing earlier ones, check every key of the fact
    table, and return the order lines as joined from the stored tables.

    Null is a value like any other in a dimension, and text is compared exactly, so every
    line, repeats included, comes back as it was.
    """
    spark = lines.sparkSession
    seeds = {name: _write_dimension(lines, name, out_dir) for name in DIMENSIONS}
    _write(calendar(lines), f"{out_dir}/dim_date")
    keys = [surrogate_key(columns, seeds[name]).alias(f"{name}_key") for name, columns in DIMENSIONS.items()]
    _write(lines.select(*FACT_COLUMNS[:5], *keys, *FACT_COLUMNS[5:]), f"{out_dir}/fact_sales")
    if missing := missing_keys(spark, out_dir):
        raise KeysWithoutRow(f"fact rows without a dimension row: {missing}")
    return read_star_schema(spark, out_dir)


def read_star_schema(spark: SparkSession, out_dir: str) -> DataFrame:
    """The order lines, joined from the fact table and its dimensions."""
    joined = spark.read.parquet(f"{out_dir}/fact_sales")
    for name in DIMENSIONS:
        joined = joined.join(spark.read.parquet(f"{out_dir}/dim_{name}"), f"{name}_key", "left")
    return joined.select(*ORDER_LINE_COLUMNS)


# The joined tables hold what was split.
STAR_SCHEMA_SQL = f"SELECT {', '.join(ORDER_LINE_COLUMNS)} FROM order_lines"
