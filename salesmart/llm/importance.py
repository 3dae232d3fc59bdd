"""Drawing the documents of a corpus that resemble a target, by importance resampling.

A text's features are its words and runs of two and three words, each hashed into a bucket.
How much more frequent a bucket is in the target than in the corpus is its gain, and the
gains of a document's features add up to its weight. Documents are drawn without replacement
with a probability that grows with their weight: random noise, fixed for each document, is
added to the weight, and the highest sums are drawn.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions.rows import with_row_index
from salesmart.sources.storage import new_job_dir

BUCKETS = 10_000
WINDOW_WORDS = 3
# What stands between words in a text whose ASCII letters are lower case.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
MIN_WORDS = 20
DRAWN_PERCENT = 5
SEED = 42

FEATURES = "doc_id long, n_words long, n_features long, buckets binary"


@cache
def _splitter():
    from tokenizers import Regex, pre_tokenizers

    return pre_tokenizers.Split(Regex(SEPARATORS), behavior="removed")


def feature_buckets(text: str | None) -> tuple[int, np.ndarray]:
    """The number of words of a text, and the bucket of each of its features, in order of
    size. A feature is one to three consecutive words joined by one space.

    The splitter reads the UTF-8 bytes as characters, so its offsets count bytes.
    """
    data = (text or "").encode("utf-8", "surrogatepass").lower()  # of bytes: A to Z only
    found = _splitter().pre_tokenize_str(data.decode("latin-1"))
    joined = " ".join([word for word, _ in found]).encode("latin-1")
    lengths = np.array([end - start for _, (start, end) in found], np.int64)
    ends = (lengths + 1).cumsum() - 1
    starts, ends = (ends - lengths).tolist(), ends.tolist()
    crc, hashes = zlib.crc32, []
    for more in range(WINDOW_WORDS):
        hashes += [crc(joined[start:end]) for start, end in zip(starts, ends[more:])]
    return len(found), np.sort((np.array(hashes, np.int64) % BUCKETS).astype("<u2"))


def text_features(docs: DataFrame) -> DataFrame:
    """The features of every row of ``docs`` (``doc_id`` and ``text``), with the buckets as
    unsigned 16-bit numbers. Null and empty texts have none."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            words, buckets = zip(*map(feature_buckets, batch["text"])) if len(batch) else ((), ())
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "n_words": words,
                                "n_features": list(map(len, buckets)), "buckets": [b.tobytes() for b in buckets]})

    return docs.select("doc_id", "text").mapInPandas(read, FEATURES)


def bucket_histogram(features: DataFrame) -> np.ndarray:
    """How many features of all rows lie in each bucket. One row for each bucket comes to
    the driver, however many documents there are."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for buckets in batch["buckets"]:
                total += np.bincount(np.frombuffer(buckets, "<u2"), minlength=BUCKETS)
        yield pd.DataFrame({"bucket": np.arange(BUCKETS), "n": total})

    counted = features.select("buckets").mapInPandas(count, "bucket long, n long")
    rows = counted.groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    histogram = np.zeros(BUCKETS, np.int64)
    histogram[rows["bucket"]] = rows["n"]
    return histogram


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the logarithm of how much more frequent each bucket is in the target,
    with one feature added to every bucket, rounded down."""
    s_all, t_all = int(corpus.sum()) + BUCKETS, int(target.sum()) + BUCKETS
    return np.array([math.floor(1000 * math.log(float((t + 1) * s_all) / float((s + 1) * t_all)))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def noise(doc_id: Column, seed: int = SEED) -> Column:
    """A thousand times a draw from the standard Gumbel distribution, rounded down, fixed by
    the seed and the id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))).cast("binary"), 256)
    uniform = (F.conv(F.left(digest, F.lit(8)), 16, 10).cast("double") + 0.5) / float(1 << 32)
    return F.floor(-1000 * F.log(-F.log(uniform)))


def draw_like_target(docs: DataFrame, target: DataFrame, percent: int = DRAWN_PERCENT,
                     min_words: int = MIN_WORDS, seed: int = SEED) -> DataFrame:
    """``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank``, one row per row of
    ``docs``. ``rank`` numbers the drawn documents from 1, highest score first and equal
    scores by id; it is null for all others. So many are drawn: ``percent`` in a hundred of
    the documents of at least ``min_words`` words, rounded down.

    ``docs`` has ``doc_id`` and ``text``, ``target`` has ``text``; other columns are ignored.
    Null and empty texts have no features and the weight 0; an empty target makes common
    features cost more than rare ones; repeated rows are drawn each on their own. The
    features are stored in the shared job folder, so texts are split once.
    """
    spark = docs.sparkSession
    folder = new_job_dir(spark, "importance")
    text_features(docs).write.option("compression", "zstd").parquet(folder)
    features = spark.read.schema(FEATURES).parquet(folder)
    wanted = text_features(target.select(F.lit(None).cast("long").alias("doc_id"), "text"))
    gains = spark.sparkContext.broadcast(bucket_gains(bucket_histogram(features), bucket_histogram(wanted)))

    @F.pandas_udf("long")
    def weigh(buckets: pd.Series) -> pd.Series:
        return pd.Series([int(gains.value[np.frombuffer(b, "<u2")].sum()) for b in buckets], dtype="int64")

    scored = features.select("doc_id", "n_features", weigh("buckets").alias("weight"),
                             (F.col("n_words") >= min_words).alias("enough"))
    scored = scored.withColumn("score", F.col("weight") + noise(F.col("doc_id"), seed)).select(
        "*", (~F.col("enough")).alias("late"), (-F.col("score")).alias("low"))
    drawn = F.floor(F.lit(percent) * F.lit(features.where(F.col("n_words") >= min_words).count()) / 100)
    ranked = with_row_index(scored, ["late", "low", "doc_id"], "place")
    return ranked.select("doc_id", "n_features", "weight", "score",
                         F.when(F.col("enough") & (F.col("place") < drawn), F.col("place") + 1).alias("rank"))
