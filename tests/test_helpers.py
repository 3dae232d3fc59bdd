"""The row, join and parsing helpers the operators rely on for scale."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from salesmart.functions import joins, parsing, rows
from salesmart.sources.storage import new_job_dir, shared_dir
from salesmart.functions.measures import exact_sum, money, ratio_pct, round_even


def test_replicate_with_small_chunks(spark):
    df = spark.createDataFrame([("a", 7), ("b", 0), ("c", None), ("d", 1)], "k string, n bigint")
    for partitions in (None, 3):
        out = rows.replicate(df, "n", partitions=partitions, chunk_rows=3)
        counts = {r["k"]: r["count"] for r in out.groupBy("k").count().collect()}
        assert counts == {"a": 7, "d": 1}
        assert out.columns == ["k"]


def test_row_index_is_dense_and_ordered(spark):
    # Made-up keys, some of them far apart, so ranges differ in size.
    keys = [f"k{i:05d}" for i in range(0, 3000, 7)] + ["a", "zz"]
    df = spark.createDataFrame([(k,) for k in keys], "key string")
    for partitions in (1, 5):
        got = sorted((r["row_index"], r["key"]) for r in rows.with_row_index(df, ["key"], partitions=partitions).collect())
        assert got == list(enumerate(sorted(keys)))


def test_broadcast_only_below_the_limit(spark):
    fact = spark.range(100).select(F.col("id"), (F.col("id") % 5).alias("k"))
    dim = spark.range(5).select(F.col("id").alias("k"), (F.col("id") * 10).alias("v"))
    small = fact.join(joins.broadcast_if_small(dim, max_rows=10), "k")
    large = fact.join(joins.broadcast_if_small(dim, max_rows=2), "k")
    assert sorted(small.collect()) == sorted(large.collect())
    assert "BroadcastHashJoin" in small._jdf.queryExecution().executedPlan().toString()


def test_money_is_exact_and_rounds_half_away(spark):
    df = spark.createDataFrame([(0.1,), (0.2,), (0.005,), (-0.0,)], "x double")
    got = df.agg(money(exact_sum("x")).alias("s"), money(exact_sum("x"), 3).alias("s3")).collect()[0]
    assert got["s"] == 0.31 and got["s3"] == 0.305
    ties = spark.createDataFrame([(2.675,), (-2.665,)], "x double")
    assert sorted(r[0] for r in ties.select(money(F.col("x").cast("decimal(18,4)"))).collect()) == [-2.67, 2.68]


def test_ratio_of_zero_is_null(spark):
    df = spark.createDataFrame([(1.0, 0.0)], "p double, s double")
    assert df.agg(ratio_pct(exact_sum("p"), exact_sum("s"))).collect()[0][0] is None


def test_round_even_and_negative_zero(spark):
    df = spark.createDataFrame([(0.03125,), (0.125,), (-0.00001,)], "x double")
    got = [r[0] for r in df.select(round_even(F.col("x"), 2)).collect()]
    assert got[1] == 0.12 and str(got[2]) == "0.0"


def test_missing_tokens_match_exactly(spark):
    df = spark.createDataFrame([("NA",), (" NA",), ("na",), ("",), (None,), ("#N/A N/A",)], "v string")
    got = [r[0] for r in df.select(parsing.null_tokens("v")).collect()]
    assert got == [None, " NA", "na", None, None, None]


def test_session_tuning_scales_with_input():
    from salesmart import session

    assert session.shuffle_partitions_for(10) == session.MIN_SHUFFLE_PARTITIONS
    assert session.shuffle_partitions_for(10 * 1024**4) == 10 * 1024**4 // session.TARGET_PARTITION_BYTES
    assert session.shuffle_partitions_for(100 * 1024**4) == session.MAX_SHUFFLE_PARTITIONS
    settings = session.tuning_for_input(10 * 1024**3)
    assert settings["spark.sql.shuffle.partitions"] == "80"
    assert settings["spark.sql.adaptive.skewJoin.enabled"] == "true"


class _FakeContext:
    def __init__(self, master):
        self.master = master
        self.dir = None

    def getCheckpointDir(self):
        return self.dir

    def setCheckpointDir(self, path):
        self.dir = "file:" + path + "/run"


class _FakeConf:
    def get(self, key, default=None):
        return default


class _FakeSession:
    def __init__(self, master):
        self.conf = _FakeConf()
        self.sparkContext = _FakeContext(master)


def test_shared_folder_without_a_setting():
    local = _FakeSession("local[2]")
    base = shared_dir(local)
    assert base.startswith("file:") and local.sparkContext.dir == base
    assert new_job_dir(local, "job").startswith(base + "/salesmart/job/")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_dir(_FakeSession("yarn"))
