"""Incremental ingestion of export rows with Structured Streaming.

Export rows arrive as files in a landing folder, in any order and however late. Each
micro-batch is cleaned with the batch rules and stored in folders of its own:

* ``rows``: the batch's distinct rows with their cleaned values, each marked if an earlier
  batch stored it (``known``) or if it misses a critical value (``dropped``). The rest are the
  cleaned table.
* ``keys``: two hashes of each new row, by arrival month. Copies of a row share their arrival
  time, so a later batch looks for copies only among the hashes of its own months; nothing
  expires, and no streaming state grows with the table.
* ``audit``: one row of cleaning counters.

A batch that is replayed after a failure replaces its own folders, so every row lands once.
``start_monthly_revenue`` also stores each batch's sums per order month; the running figures
are the sums of these.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from salesmart.functions.joins import broadcast_if_small
from salesmart.functions.measures import exact_sum, money
from salesmart.operators import cleaning
from salesmart.operators.cleaning import CLEAN_RAW_EXPORT_SQL
from salesmart.operators.features import derive_columns
from salesmart.sources.tables import CLEANED_COLUMNS, RAW_EXPORT_SCHEMA

KEYS_SCHEMA = "one bigint, other bigint, batch int, arrival_month date"


def read_export_stream(spark: SparkSession, landing_dir: str, files_per_trigger: int | None = None,
                       file_format: str = "parquet") -> DataFrame:
    """Export rows as a stream from the files of ``landing_dir``.

    A stream binds the columns of CSV files by position, so their headers must be the raw
    export's column names in its order; a file with other headers stops the stream."""
    reader = spark.readStream.schema(RAW_EXPORT_SCHEMA).option("latestFirst", "false")
    if file_format == "csv":
        reader = reader.options(header=True, enforceSchema=False, quote='"', escape='"', multiLine=True,
                                ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(files_per_trigger))
    return reader.format(file_format).load(landing_dir)


def _write_batch(rows: DataFrame, table_dir: str, part: str, batch_id: int, *by: str) -> str:
    path = f"{table_dir}/{part}/batch={batch_id}"
    rows.write.mode("overwrite").partitionBy(*by).parquet(path)
    return path


def ingest_batch(raw: DataFrame, table_dir: str, batch_id: int) -> DataFrame:
    """Clean one batch of export rows and store what is new in it; returns its cleaned rows
    as stored. The rows are parsed, shuffled and written once; hashes and counters come from a
    few columns of the stored ones."""
    spark = raw.sparkSession
    one, other = cleaning.key_fingerprints()
    rows = cleaning.distinct_keyed(raw).select(
        *cleaning.typed_from_keys(), "_copies", cleaning.critical_missing().alias("dropped"),
        one.alias("one"), other.alias("other"))
    known = F.lit(False)
    if batch_id > 0:
        months = [r[0] for r in raw.select(F.trunc("loaded_at", "month")).distinct().collect()]
        same_months = F.col("arrival_month").isin([m for m in months if m]) | F.col("arrival_month").isNull()
        seen = spark.read.schema(KEYS_SCHEMA).parquet(f"{table_dir}/keys").where(
            same_months & (F.col("batch") != batch_id)).select(F.col("one").alias("seen"), F.col("other").alias("seen_2"))
        same = (F.col("one") == F.col("seen")) & (F.col("other") == F.col("seen_2"))
        rows, known = rows.join(broadcast_if_small(seen), same, "left"), F.col("seen").isNotNull()
    rows = derive_columns(rows.withColumn("known", known)).select(
        *CLEANED_COLUMNS, "_copies", "known", "dropped", "one", "other")
    rows = spark.read.schema(rows.schema).parquet(_write_batch(rows, table_dir, "rows", batch_id))
    new, dropped, copies = ~F.col("known"), F.col("dropped"), F.col("_copies")
    keys = rows.where(new).select("one", "other", F.trunc("loaded_at", "month").alias("arrival_month"))
    _write_batch(keys.hint("rebalance", "arrival_month"), table_dir, "keys", batch_id, "arrival_month")  # few files a month

    counters = rows.agg(
        F.sum(copies).alias("rows_in"), F.sum(F.when(F.col("order_date").isNull(), copies)).alias("null_order_dates"),
        F.sum(F.when(F.col("ship_date").isNull(), copies)).alias("null_ship_dates"),
        F.sum(copies - F.when(new, 1).otherwise(0)).alias("duplicates_removed"),
        F.count_if(new & dropped).alias("rows_dropped"), F.count_if(new & ~dropped).alias("rows_out"))
    _write_batch(counters.na.fill(0), table_dir, "audit", batch_id)
    return _cleaned(rows)


def _cleaned(rows: DataFrame) -> DataFrame:
    return rows.where("not known and not dropped").select(*CLEANED_COLUMNS)


def _start(raw: DataFrame, checkpoint_dir: str, available_now: bool,
           store: Callable[[DataFrame, int], object]) -> StreamingQuery:
    writer = raw.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(
        lambda batch, batch_id: store(batch, batch_id) and None)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")).start()


def start_ingest(spark: SparkSession, landing_dir: str, table_dir: str, checkpoint_dir: str,
                 files_per_trigger: int | None = None, available_now: bool = True,
                 file_format: str = "parquet") -> StreamingQuery:
    """Start adding the cleaned rows of ``landing_dir`` to the table in ``table_dir``.

    ``available_now`` processes everything that has landed and stops; otherwise the
    query keeps running. Restarting with the same ``checkpoint_dir`` resumes where the
    last run stopped.
    """
    raw = read_export_stream(spark, landing_dir, files_per_trigger, file_format)
    return _start(raw, checkpoint_dir, available_now, lambda batch, i: ingest_batch(batch, table_dir, i))


def batch_audit(spark: SparkSession, table_dir: str) -> DataFrame:
    """The cleaning counters of every batch so far, with its number."""
    return spark.read.parquet(f"{table_dir}/audit").select("batch", *cleaning.AUDIT_COUNTERS)


def read_ingested(spark: SparkSession, table_dir: str) -> DataFrame:
    """The cleaned rows of all batches."""
    return _cleaned(spark.read.parquet(f"{table_dir}/rows"))


# --------------------------------------------------------------------------- monthly


def _monthly_sums(cleaned: DataFrame) -> DataFrame:
    return cleaned.groupBy("order_year", "order_month").agg(
        F.count(F.lit(1)).alias("lines"), exact_sum("sales").alias("revenue"), exact_sum("profit").alias("profit"))


def _monthly_figures(sums: DataFrame) -> DataFrame:
    return sums.select("order_year", "order_month", "lines", money(F.col("revenue")).alias("total_revenue"),
                       money(F.col("profit")).alias("total_profit"))


def monthly_revenue(cleaned: DataFrame) -> DataFrame:
    """Lines, revenue and profit per order month of cleaned rows (nulls one group)."""
    return _monthly_figures(_monthly_sums(cleaned))


def start_monthly_revenue(spark: SparkSession, landing_dir: str, table_dir: str, checkpoint_dir: str,
                          files_per_trigger: int | None = None, available_now: bool = True,
                          file_format: str = "parquet") -> StreamingQuery:
    """Like ``start_ingest``, and keep the monthly figures current for
    ``read_monthly_revenue``."""

    def store(batch: DataFrame, batch_id: int) -> None:
        cleaned = ingest_batch(batch, table_dir, batch_id)
        _write_batch(_monthly_sums(cleaned), table_dir, "monthly", batch_id)

    raw = read_export_stream(spark, landing_dir, files_per_trigger, file_format)
    return _start(raw, checkpoint_dir, available_now, store)


def read_monthly_revenue(spark: SparkSession, table_dir: str) -> DataFrame:
    """Lines, revenue and profit per order month over all batches so far."""
    return _monthly_figures(spark.read.parquet(f"{table_dir}/monthly").groupBy("order_year", "order_month").agg(
        F.sum("lines").alias("lines"), F.sum("revenue").alias("revenue"), F.sum("profit").alias("profit")))


# Monthly lines, revenue and profit of the cleaned rows, stated in DuckDB SQL.
MONTHLY_REVENUE_SQL = f"""
SELECT order_year, order_month, count(*)::BIGINT AS lines,
       round(sum(sales::DECIMAL(18,4)), 2)::DOUBLE AS total_revenue,
       round(sum(profit::DECIMAL(18,4)), 2)::DOUBLE AS total_profit
FROM ({CLEAN_RAW_EXPORT_SQL}) GROUP BY 1, 2
"""
