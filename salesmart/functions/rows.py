"""Row helpers for aggregated data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.sources.storage import cut_lineage

# Copies emitted by one chunk row. Larger counts are first cut into chunks, and the
# chunks can be spread over tasks, so one group with a huge count never makes one task
# emit all of its copies.
CHUNK_ROWS = 100_000


def fingerprints(*values: Column) -> list[Column]:
    """Two independent 64-bit hashes of the values, null counting as a value of its own.

    They stand for wide values where only equality matters: different values agree on both
    with probability about 2^-128."""
    nulls = [v.isNull() for v in values]
    return [F.xxhash64(*values, *nulls), F.xxhash64(F.lit("salesmart"), *values, *nulls)]


def replicate(df: DataFrame, count_col: str, partitions: int | None = None,
              chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Emit each row ``count_col`` times (0 or null: not at all), dropping the count.

    The inverse of ``groupBy(...).count()``. Each row is cut into chunks of at most
    ``chunk_rows`` copies; with ``partitions`` the chunk rows are redistributed
    round-robin over that many tasks before they are expanded.
    """
    n = F.coalesce(F.col(count_col).cast("bigint"), F.lit(0))
    chunk = F.lit(chunk_rows).cast("bigint")
    chunks = df.where(n > 0).withColumn(
        "_chunk", F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor((n - 1) / chunk)))
    )
    if partitions:
        chunks = chunks.repartition(partitions)
    sized = chunks.withColumn("_copies", F.least(chunk, n - F.col("_chunk") * chunk))
    expanded = sized.withColumn(
        "_copy", F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("_copies")))
    )
    return expanded.drop(count_col, "_chunk", "_copies", "_copy")


def with_row_index(df: DataFrame, order_cols: list[str], name: str = "row_index",
                   partitions: int | None = None) -> DataFrame:
    """Add a dense 0-based index in ``order_cols`` order, without a global window.

    Rows are range-partitioned by the order columns; each range counts its rows, the
    (few) range counts give each range its offset, and rows are numbered inside their
    range. No task ever holds more than one range.

    The range-partitioned rows are checkpointed once (in the shared checkpoint folder)
    so the counts and the numbering see the very same ranges: two evaluations of a
    range shuffle need not draw the same boundaries.
    """
    spark = df.sparkSession
    if partitions is None:
        partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = cut_lineage(
        df.repartitionByRange(partitions, *order_cols).withColumn("_range", F.spark_partition_id())
    )
    counts = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_rows"))
    offsets = counts.select(
        "_range",
        F.coalesce(
            F.sum("_rows").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    inside = Window.partitionBy("_range").orderBy(*order_cols)
    numbered = ranged.withColumn("_n", F.row_number().over(inside))
    return numbered.join(F.broadcast(offsets), "_range").withColumn(
        name, (F.col("_offset") + F.col("_n") - 1).cast("bigint")
    ).drop("_range", "_n", "_offset")


def spread_if_underpartitioned(df: DataFrame) -> DataFrame:
    """Redistribute ``df`` round-robin over the cluster's cores when it arrives in fewer
    partitions than there are cores (a small input in one file or row group), so the
    CPU-heavy steps that follow run in parallel. A large input already has more splits
    than cores and is returned unchanged; streaming inputs are never touched.
    """
    if df.isStreaming:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores)
