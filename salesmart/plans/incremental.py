"""The sales mart kept current delivery by delivery, and the history of every line.

``apply_delivery`` merges one delivery of raw export rows into the table of a mart folder and
brings the monthly figures up to date. Only months that a merged line is in, or was in before,
are counted anew, so a correction takes its old value back and no line is ever too late.

Each delivery writes folders of its own and reads those of the delivery before. Its row in the
load audit comes last: a delivery that was stopped has none and is applied again from the
start, and one that has a row is not applied twice.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.functions.measures import exact_sum, money
from salesmart.operators import cleaning, upsert
from salesmart.sources.tables import SALES_SCHEMA

AUDIT_SCHEMA = "rows_inserted bigint, rows_updated bigint, rows_removed bigint, delivery int"
MONTH = ["order_year", "order_month"]


def monthly_figures(lines: DataFrame) -> DataFrame:
    """Orders, lines, revenue and profit per order month; lines without an order date form a
    group of their own."""
    return lines.groupBy(*MONTH).agg(
        F.count_distinct("order_id").alias("orders"), F.count(F.lit(1)).alias("lines"),
        money(exact_sum("sales")).alias("total_revenue"), money(exact_sum("profit")).alias("total_profit"))


# The figures after all deliveries, in DuckDB SQL: those of one merge of all rows.
INCREMENTAL_MART_SQL = f"""
SELECT order_year, order_month, count(DISTINCT order_id) AS orders, count(*) AS lines,
       round(sum(sales::DECIMAL(18,4)), 2)::DOUBLE AS total_revenue,
       round(sum(profit::DECIMAL(18,4)), 2)::DOUBLE AS total_profit
FROM ({upsert.MERGE_CLEANED_SQL}) GROUP BY ALL
"""


def load_audit(spark: SparkSession, mart_dir: str) -> DataFrame:
    """One row per delivery that was applied to the end; none where there is no mart yet."""
    try:
        return spark.read.schema(AUDIT_SCHEMA).parquet(f"{mart_dir}/load_audit")
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err):
            return spark.createDataFrame([], AUDIT_SCHEMA)
        raise


def _stored(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _in_months(lines: DataFrame, months: DataFrame, how: str) -> DataFrame:
    months = months.toDF("_year", "_month")
    same = F.col("order_year").eqNullSafe(F.col("_year")) & F.col("order_month").eqNullSafe(F.col("_month"))
    return lines.join(months, same, how)


def apply_delivery(raw: DataFrame, mart_dir: str, delivery: int) -> None:
    """Apply the raw export rows of delivery number ``delivery`` (1, 2, 3, ...) to the mart.

    Deliveries come one after another, but their rows may be of any age, and may have been
    delivered before. Rows without a row id and conflicting versions are set aside beside the
    table; a later version of a line ends its conflict.
    """
    spark = raw.sparkSession
    last = load_audit(spark, mart_dir).agg(F.coalesce(F.max("delivery"), F.lit(0))).first()[0]
    if delivery <= last:
        return
    if delivery != last + 1:
        raise ValueError(f"delivery {delivery} cannot follow delivery {last}")
    before, folder = f"{mart_dir}/delivery_{last}", f"{mart_dir}/delivery_{delivery}"
    rows = _stored(cleaning.clean_raw_export(raw), f"{folder}/cleaned")
    table = conflicts = None
    if last:
        table, conflicts = (spark.read.schema(rows.select(*upsert.UPSERT_COLUMNS).schema).parquet(f"{before}/{part}")
                            for part in ("table", "conflicts"))
    merged = upsert.merge(table, rows, conflicts)
    merged_table = _stored(merged.table, f"{folder}/table")
    _stored(merged.conflicts, f"{folder}/conflicts")
    _stored(merged.rejected, f"{folder}/rejected")

    keys = rows.select(upsert.KEY).dropna().distinct()
    lines = [t.select(upsert.KEY, *MONTH) for t in (table, merged_table) if t is not None]
    touched = [t.join(keys, upsert.KEY, "left_semi").select(*MONTH) for t in lines]
    months = _stored((touched[0].union(touched[1]) if last else touched[0]).distinct(), f"{folder}/months")
    figures = monthly_figures(_in_months(merged_table, months, "left_semi"))
    if last:
        earlier = spark.read.schema(figures.schema).parquet(f"{before}/monthly")
        figures = figures.unionByName(_in_months(earlier, months, "left_anti"))
    _stored(figures, f"{folder}/monthly")
    upsert.merge_audit(table, merged_table).coalesce(1).write.mode("overwrite").parquet(
        f"{mart_dir}/load_audit/delivery={delivery}")


def read_current(spark: SparkSession, mart_dir: str, part: str) -> DataFrame:
    """The ``table``, ``monthly`` figures, ``conflicts`` or ``rejected`` rows after the last
    delivery that was applied to the end."""
    last = load_audit(spark, mart_dir).agg(F.max("delivery")).first()[0]
    if last is None:
        raise ValueError(f"no delivery was applied to {mart_dir}")
    return spark.read.parquet(f"{mart_dir}/delivery_{last}/{part}")


# --------------------------------------------------------------------------- history

_VALUES = [c for c in SALES_SCHEMA.fieldNames() if c != "row_id"]
HISTORY_COLUMNS = ["row_id", "valid_from", "valid_to", "export_file", *_VALUES]


def line_states(cleaned: DataFrame) -> DataFrame:
    """One state per row id and time of arrival: the row of the file that sorts last, in
    ``values``. ``known`` is false where several rows of that file differ."""
    per_file = cleaned.where(F.col("row_id").isNotNull()).groupBy("row_id", "loaded_at", "export_file").agg(
        F.min(F.struct(*_VALUES)).alias("low"), F.max(F.struct(*_VALUES)).alias("high"))
    states = per_file.groupBy("row_id", "loaded_at").agg(F.max(F.struct("export_file", "low", "high")).alias("last"))
    return states.select("row_id", "loaded_at", "last.export_file", F.col("last.low").alias("values"),
                         F.col("last.low").eqNullSafe(F.col("last.high")).alias("known"))


def line_version_history(states: DataFrame) -> DataFrame:
    """The periods in which each line kept its values, from ``line_states``.

    Neighbouring known states of equal values are one period, from the arrival of the first
    to that of the next state after it; an unknown state ends a period and begins none.
    """
    in_order = Window.partitionBy("row_id").orderBy("loaded_at")
    same = F.lag("known").over(in_order) & F.col("known") & F.lag("values").over(in_order).eqNullSafe(F.col("values"))
    changes = states.withColumn("same", F.coalesce(same, F.lit(False))).where("not same")
    periods = changes.withColumn("valid_to", F.lead("loaded_at").over(in_order)).where("known")
    return periods.select("row_id", F.col("loaded_at").alias("valid_from"), "valid_to", "export_file", "values.*")


def history_job(cleaned: DataFrame, out_dir: str) -> DataFrame:
    """Write the history of the cleaned rows to ``history`` under ``out_dir``, the unknown
    states to ``unknown_states`` and the rows without a row id to ``rejected``, and return
    the history as stored."""
    rows = _stored(cleaned, f"{out_dir}/cleaned")
    states = _stored(line_states(rows), f"{out_dir}/states")
    _stored(rows.where(F.col("row_id").isNull()), f"{out_dir}/rejected")
    _stored(states.where("not known").select("row_id", "loaded_at", "export_file"), f"{out_dir}/unknown_states")
    return _stored(line_version_history(states), f"{out_dir}/history")


# The history in DuckDB SQL.
LINE_VERSION_HISTORY_SQL = f"""
WITH c AS ({cleaning.CLEAN_RAW_EXPORT_SQL}),
latest AS (SELECT DISTINCT * FROM (
  SELECT * FROM c WHERE row_id IS NOT NULL
  QUALIFY rank() OVER (PARTITION BY row_id, loaded_at ORDER BY export_file DESC) = 1)),
states AS (
  SELECT row_id, loaded_at, any_value(export_file) AS export_file, count(*) = 1 AS known,
         any_value({{{", ".join(f"'{c}': {c}" for c in _VALUES)}}}) AS v
  FROM latest GROUP BY row_id, loaded_at),
changes AS (
  SELECT * FROM states
  WINDOW w AS (PARTITION BY row_id ORDER BY loaded_at)
  QUALIFY NOT coalesce(known AND lag(known) OVER w AND v IS NOT DISTINCT FROM lag(v) OVER w, false)),
periods AS (
  SELECT *, lead(loaded_at) OVER (PARTITION BY row_id ORDER BY loaded_at) AS valid_to FROM changes)
SELECT row_id, loaded_at AS valid_from, valid_to, export_file, {", ".join(f"v.{c} AS {c}" for c in _VALUES)}
FROM periods WHERE known
"""
