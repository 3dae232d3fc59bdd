"""The serving table: order lines stored as Parquet, partitioned by ``order_year``.

A load is a full refresh: every partition is replaced, so no year of an earlier load
survives a reload (Spark's dynamic partition overwrite would keep untouched years, so
the overwrite mode is pinned to static for the write). Rows with a null year form their
own partition. The table is read back under a declared schema with the columns in
table order (partition columns would otherwise come last) so an empty table still
reads.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from urllib.parse import unquote, urlparse

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

PARTITION_COLUMN = "order_year"

# Partitions that a task writes side by side. Beyond that it sorts the rest of its rows.
OPEN_PARTITIONS = 32
_OPEN_PARTITIONS_CONF = "spark.sql.maxConcurrentOutputFileWriters"


class RowCountMismatch(RuntimeError):
    """A load whose read-back row count differs from its source."""

    def __init__(self, source_rows: int, loaded_rows: int):
        super().__init__(
            f"loaded row count {loaded_rows} does not match source row count {source_rows}"
        )
        self.source_rows = source_rows
        self.loaded_rows = loaded_rows


def _norm(path: str) -> str:
    """A comparable form of a path: local 'file:' URIs become plain absolute paths."""
    parsed = urlparse(path)
    if parsed.scheme in ("", "file"):
        return os.path.abspath(unquote(parsed.path)).rstrip("/")
    return path.rstrip("/")


def _reads_from(df: DataFrame, path: str) -> bool:
    target = _norm(path)
    for f in df.inputFiles():
        if _norm(f).startswith(target + "/") or _norm(f) == target:
            return True
    return False


@contextmanager
def partitions_side_by_side(spark: SparkSession) -> Iterator[None]:
    """Inside the block, a task that writes a partitioned table keeps a file open for each
    partition. By default it first sorts all its rows by partition, which takes memory and
    disk for the whole width of the table."""
    before = spark.conf.get(_OPEN_PARTITIONS_CONF)
    spark.conf.set(_OPEN_PARTITIONS_CONF, str(OPEN_PARTITIONS))
    try:
        yield
    finally:
        spark.conf.set(_OPEN_PARTITIONS_CONF, before)


def full_refresh(df: DataFrame, path: str, partition_by: str = PARTITION_COLUMN) -> int:
    """Replace the table at ``path`` with ``df``, stored by ``partition_by``; returns the
    number of rows written, observed during the write (no extra pass).

    Refuses to load from the path being replaced: overwriting deletes the files the
    plan would still read. Each task writes its rows of every year it holds, so a large
    year is spread over many files rather than funnelled into one task.
    """
    if _reads_from(df, path):
        raise ValueError(f"refusing to overwrite {path}: the input reads from it")
    written = Observation(f"load_{uuid.uuid4().hex[:12]}")
    with partitions_side_by_side(df.sparkSession):
        (
            df.observe(written, F.count(F.lit(1)).alias("rows"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "static")
            .partitionBy(partition_by)
            .parquet(path)
        )
    rows = int(written.get["rows"])
    if not rows:  # no year, no file: keep the columns of the empty table
        df.sparkSession.createDataFrame([], df.schema).coalesce(1).write.mode("append").parquet(path)
    return rows


def read_serving_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The stored table, columns in ``schema`` order; filters on ``order_year`` prune
    partitions."""
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def read_stored_columns(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The stored table with only the columns that its files really hold, those of
    ``schema`` first and in its order: what a check of the table must look at."""
    stored = spark.read.parquet(path)
    declared = [c for c in schema.fieldNames() if c in stored.columns]
    return stored.select(*declared, *[c for c in stored.columns if c not in declared])


@dataclass
class VerifiedLoad:
    table: DataFrame
    rows: int


def load_and_verify(df: DataFrame, path: str, schema: StructType,
                    partition_by: str = PARTITION_COLUMN, expected_rows: int | None = None) -> VerifiedLoad:
    """Full refresh, then count the table as read back from storage against
    ``expected_rows``, by default the rows that the write observed.

    Raises ``RowCountMismatch`` naming both counts when they differ.
    """
    spark = df.sparkSession
    written = full_refresh(df, path, partition_by)
    source_rows = written if expected_rows is None else expected_rows
    loaded = read_serving_table(spark, path, schema)
    loaded_rows = loaded.count()
    if source_rows != loaded_rows:
        raise RowCountMismatch(source_rows, loaded_rows)
    return VerifiedLoad(table=loaded, rows=loaded_rows)
