"""Near-duplicate documents: consistent weighted sampling over TF-IDF shingles.

A document is a set of five-word shingles, each weighted by how often it occurs in the
document and how rare it is in the corpus. Improved consistent weighted sampling turns the
set into a signature whose entries agree with a probability equal to the weighted Jaccard
similarity. Documents that agree on a whole band of entries are candidates, which are then
compared exactly. Equal texts are one document throughout.

A large group of near copies makes its own shingles common. So common shingles keep most of
their weight, and documents also count as similar if they are without regard to rarity.

A band's documents are first compared with one of them, a different one in every band,
which links most groups of copies at once. Where documents of a band are then still in
different classes, all of them are compared with each other, in blocks of bounded size.
Components of the links found are the classes.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.components import connected_components, spanning_links
from salesmart.llm.frames import shuffles_freed
from salesmart.sources.storage import new_job_dir

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
# 16 bands of 5 entries find 998 of 1000 pairs of similarity 0.8, and 5 of 1000 of 0.2.
BANDS, BAND_ENTRIES = 16, 5
# Shingles in fewer than one document of so many all count as fully rare.
RARE_ONE_IN = 100
# Of a common shingle. Two documents of unweighted similarity 0.8 keep at least 0.76 then,
# at which the bands still find 99 of 100 pairs.
MIN_WEIGHT = 0.8
BLOCK_DOCUMENTS = 512  # of a band, compared with as many others in one group
_CHUNK_SHINGLES = 4_000_000
_BLOCK = 512  # shingles at a time, so that the numbers stay in the processor's cache
_COLUMNS = 2_048  # shingles at a time where many documents are compared

_MIX = np.uint64(0x9E3779B97F4A7C15)
_TABLE_BITS = 16
_ROUNDING = 1e-12


def shingles(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of a text as 64-bit hashes, in order, and their counts. A
    text of one to four words is one shingle; one without words has none."""
    words = (text or "").split()
    if not words:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    hashes = pd.util.hash_array(np.array(words, object), categorize=False)
    size = min(SHINGLE_WORDS, len(words))
    joined = np.zeros(len(words) - size + 1, np.uint64)
    for i in range(size):
        joined = (joined ^ hashes[i:len(words) - size + 1 + i]) * _MIX
        joined ^= joined >> np.uint64(32)
    return np.unique(joined, return_counts=True)


@dataclass(frozen=True)
class Rarity:
    """Weights of the shingles that are not rare, from their document frequencies."""

    common: np.ndarray  # sorted hashes
    weights: np.ndarray  # between MIN_WEIGHT and 1; every other shingle has 1

    def weigh(self, hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
        weights = counts.astype(np.float64)
        if len(self.common):
            at = np.searchsorted(self.common, hashes).clip(max=len(self.common) - 1)
            weights *= np.where(self.common[at] == hashes, self.weights[at], 1.0)
        return weights


def learn_rarity(texts: DataFrame) -> Rarity:
    """Count, over all ``texts``, in how many each common shingle occurs.

    A shingle that one document in 100 holds must be about as frequent in some chunk of
    the corpus. The first pass names the shingles at least half as frequent in a chunk,
    the second counts those exactly. At most 200 shingles per shingle of a mean document
    can qualify, whatever the size of the corpus, so both lists fit in memory.
    """
    spark, documents = texts.sparkSession, texts.count()
    least = max(10.0, documents / RARE_ONE_IN)
    share = least / max(documents, 1)

    def name(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size, rows = [], 0, 0

        def frequent() -> pd.DataFrame:
            found, n = np.unique(np.concatenate(held or [np.empty(0, np.uint64)]), return_counts=True)
            enough = 2 * n >= share * rows
            return pd.DataFrame({"shingle": found[enough].view(np.int64), "n": n[enough]})

        for batch in batches:
            for text in batch["text"]:
                held.append(shingles(text)[0])
                size, rows = size + len(held[-1]), rows + 1
                if size >= _CHUNK_SHINGLES:
                    yield frequent()
                    held, size, rows = [], 0, 0
        yield frequent()

    def collect(counts: DataFrame, at_least: float) -> pd.DataFrame:
        return counts.groupBy("shingle").agg(F.sum("n").alias("n")).where(F.col("n") >= at_least).toPandas()

    named = collect(texts.mapInPandas(name, "shingle long, n long"), least / 2)
    candidates = spark.sparkContext.broadcast(np.sort(named["shingle"].to_numpy(np.int64).view(np.uint64)))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sought = candidates.value
        n = np.zeros(len(sought), np.int64)
        for batch in batches if len(sought) else ():
            for text in batch["text"]:
                found = shingles(text)[0]
                at = np.searchsorted(sought, found).clip(max=len(sought) - 1)
                n[at[sought[at] == found]] += 1
        seen = n.nonzero()[0]
        yield pd.DataFrame({"shingle": sought[seen].view(np.int64), "n": n[seen]})

    exact = collect(texts.mapInPandas(count, "shingle long, n long"), least)
    common = exact["shingle"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(common)
    weights = np.log(documents / exact["n"].to_numpy(float)) / np.log(1 / share)
    return Rarity(common[order], weights[order].clip(MIN_WEIGHT, 1.0))


@lru_cache(1)
def _variates() -> tuple[np.ndarray, ...]:
    """Multipliers that give each entry a hash of its own, and tables of the random
    numbers of consistent weighted sampling, looked up by that hash. The last table has
    the sampled values of weight 1, which most shingles have."""
    draw, size = np.random.default_rng(20_240_229), 1 << _TABLE_BITS
    multipliers = draw.integers(1 << 62, size=BANDS * BAND_ENTRIES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    gamma, log_gamma, uniform = draw.gamma(2, size=size), np.log(draw.gamma(2, size=size)), draw.random(size)
    return multipliers, gamma, log_gamma, uniform, log_gamma - gamma * (1 - uniform)


def bands(hashes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The keys of the document's bands, one 64-bit number each."""
    multipliers, gamma, log_gamma, uniform, of_one = _variates()
    lowest = np.full(len(multipliers), np.inf)
    entries, entry = np.zeros(len(multipliers), np.uint64), np.arange(len(multipliers))
    plain = weights == 1
    blocks = [(part[i:i + _BLOCK], logs[i:i + _BLOCK, None] if logs is not None else None)
              for part, logs in ((hashes[plain], None), (hashes[~plain], np.log(weights[~plain])))
              for i in range(0, len(part), _BLOCK)]
    for block, log_weight in blocks:
        at = ((block[:, None] * multipliers) >> np.uint64(64 - _TABLE_BITS)).view(np.int64)
        if log_weight is None:
            values = of_one.take(at)
            best = values.argmin(axis=0)
            level = np.zeros(len(entry), np.int64)
        else:
            r, beta = gamma.take(at), uniform.take(at)
            levels = np.floor(log_weight / r + beta)
            values = log_gamma.take(at) - r * (levels - beta + 1)
            best = values.argmin(axis=0)
            level = levels[best, entry].astype(np.int64)
        value = values[best, entry]
        better = value < lowest
        chosen = (block[best] ^ level.view(np.uint64)) * _MIX
        entries[better], lowest[better] = chosen[better], value[better]
    keys = np.zeros(BANDS, np.uint64)
    for row in entries.reshape(BANDS, BAND_ENTRIES).T:
        keys = (keys ^ row) * _MIX
        keys ^= keys >> np.uint64(32)
    return keys.view(np.int64)


def similarity(one: tuple[np.ndarray, ...], other: tuple[np.ndarray, ...]) -> float:
    """Jaccard similarity of two sets given as (sorted hashes, counts, weights): by weight
    or by count, whichever is higher."""
    _, at, there = np.intersect1d(one[0], other[0], assume_unique=True, return_indices=True)
    shares = []
    for mine, others in zip(one[1:], other[1:]):
        shared = np.minimum(mine[at], others[there]).sum()
        shares.append(shared / (mine.sum() + others.sum() - shared))
    return float(max(shares))


def similarities(texts: list[str], others: list[str], rarity: Rarity) -> np.ndarray:
    """The similarity of every text with every one of the others, none of them blank."""
    units, weights = [], []
    for text in texts + others:  # a shingle that occurs n times is n units
        hashes, counts = shingles(text)
        nth = np.arange(counts.sum()) - np.repeat(counts.cumsum() - counts, counts)
        units.append(np.repeat(hashes, counts) + nth.astype(np.uint64) * _MIX)
        weights.append(np.repeat(rarity.weigh(hashes, np.ones_like(counts)), counts))
    sizes = np.array([(len(w), w.sum()) for w in weights]).T
    row, weight = np.repeat(np.arange(len(units)), [len(u) for u in units]), np.concatenate(weights)
    _, column, n = np.unique(np.concatenate(units), return_inverse=True, return_counts=True)
    order = np.argsort(column, kind="stable")
    order = order[n[column[order]] > 1]  # the others are shared by no two texts
    row, weight, column = row[order], weight[order], (np.cumsum(n > 1) - 1)[column[order]]
    shared = np.zeros((2, len(texts), len(others)))  # by count and by weight
    for start in range(0, int((n > 1).sum()), _COLUMNS):
        part = slice(*np.searchsorted(column, [start, start + _COLUMNS]))
        held = np.zeros((len(units), column[part][-1] - start + 1))
        held[row[part], column[part] - start] = 1
        theirs = held[len(texts):].T.copy()
        shared[0] += held[:len(texts)] @ theirs
        held[row[part], column[part] - start] = weight[part]
        shared[1] += held[:len(texts)] @ theirs
    return (shared / (sizes[:, :len(texts), None] + sizes[:, None, len(texts):] - shared)).max(axis=0)


def near_duplicate_classes(docs: DataFrame, min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """``doc_id``, ``class_id`` (the smallest ``doc_id`` among its near-duplicates) and
    ``kept`` (whether that is the document itself), one row per row of ``docs``.

    Null, empty and blank texts are alone in their class, as are rows without an id, whose
    class is null. Rows that share an id are one document if their texts agree; otherwise
    they join the classes of both texts. Other columns are ignored.
    """
    spark = docs.sparkSession
    texts = docs.select("doc_id", "text", F.sha2("text", 256).alias("digest"))
    worded = texts.where(F.col("doc_id").isNotNull() & F.col("text").rlike(r"\S"))
    rarity = spark.sparkContext.broadcast(learn_rarity(worded.select("text")))

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keys = []
            for text in batch.pop("text"):
                hashes, counts = shingles(text)
                keys.append(bands(hashes, rarity.value.weigh(hashes, counts)))
            yield batch.assign(bands=keys)

    folder = new_job_dir(spark, "near_duplicates")
    schema = "doc_id long, digest string, bands array<long>"
    worded.mapInPandas(sign, schema).write.parquet(f"{folder}/signatures")
    signed = spark.read.schema(schema).parquet(f"{folder}/signatures")
    copies = signed.groupBy("digest").agg(F.min("doc_id").alias("first"))
    firsts = signed.join(copies, "digest").where("doc_id = first").select("doc_id", "bands")

    keyed = firsts.select("doc_id", F.posexplode("bands").alias("band", "key"))
    centres = keyed.groupBy("band", "key").agg(
        F.min_by("doc_id", F.xxhash64("doc_id", "band")).alias("centre"), F.count("*").alias("n")).where("n > 1")
    met = _stored(keyed.join(centres, ["band", "key"]), f"{folder}/met")
    pairs = (met.where("doc_id <> centre")
             .select(F.greatest("doc_id", "centre").alias("a"), F.least("doc_id", "centre").alias("b")).distinct())

    @F.pandas_udf("double")
    def compare(one: pd.Series, other: pd.Series) -> pd.Series:
        @lru_cache(64)  # a band's centre comes up again and again
        def features(packed: bytes) -> tuple[np.ndarray, ...]:
            hashes, counts = shingles(_unpack(packed))
            return hashes, counts, rarity.value.weigh(hashes, counts)

        return pd.Series([similarity(features(x), features(y)) for x, y in zip(one, other)], dtype=float)

    # Texts travel compressed, as those of a large group go to many tasks.
    body = worded.select("doc_id", F.pandas_udf(_pack, "binary")("text").alias("text"))
    links = (pairs.join(body.toDF("a", "text_a"), "a").join(body.toDF("b", "text_b"), "b")
             .where(compare("text_a", "text_b") >= min_similarity).select("a", "b"))
    same_text = signed.join(copies, "digest").select(F.col("doc_id").alias("a"), F.col("first").alias("b"))
    # Stored, as finding the components reads the links several times.
    classes = connected_components(_stored(links.union(same_text), f"{folder}/links"))

    def compare_all(group: pd.DataFrame) -> pd.DataFrame:
        group = group.drop_duplicates(["doc_id", "text"])
        one, other = (group[group["block"] == group[side].iat[0]] for side in ("low", "high"))
        if not len(one) or not len(other):
            return pd.DataFrame({"a": [], "b": []}, dtype=np.int64)
        both = (list(map(_unpack, side["text"])) for side in (one, other))
        linked = similarities(*both, rarity.value) >= min_similarity - _ROUNDING
        linked &= one["class"].to_numpy()[:, None] != other["class"].to_numpy()
        if not linked.any():
            return pd.DataFrame({"a": [], "b": []}, dtype=np.int64)
        a, b = spanning_links(linked, one["doc_id"].to_numpy(), other["doc_id"].to_numpy())
        return pd.DataFrame({"a": a, "b": b})

    apart = _stored(_still_apart(met, classes), f"{folder}/apart")
    more = apart.join(body, "doc_id").groupBy("band", "key", "low", "high").applyInPandas(compare_all, "a long, b long")
    classes = connected_components(_stored(classes.union(more), f"{folder}/all_links"))
    found = F.coalesce("component", "doc_id")
    return docs.select("doc_id").join(classes.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "doc_id", found.alias("class_id"), F.coalesce(found == F.col("doc_id"), F.lit(True)).alias("kept"))


def _pack(texts: pd.Series) -> pd.Series:
    return texts.map(lambda text: zlib.compress(text.encode("utf-8", "surrogatepass"), 1))


def _unpack(packed: bytes) -> str:
    return zlib.decompress(packed).decode("utf-8", "surrogatepass")


def _stored(table: DataFrame, path: str) -> DataFrame:
    with shuffles_freed(table.sparkSession):
        table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def _still_apart(met: DataFrame, classes: DataFrame) -> DataFrame:
    """The documents of the bands that hold several classes and a pair not yet compared,
    each once for every pair of blocks (``low``, ``high``) that its own ``block`` is in."""
    known = met.join(classes.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "doc_id", "band", "key", F.coalesce("component", "doc_id").alias("class")).distinct()
    bands = known.groupBy("band", "key").agg(
        F.count("*").alias("n"), F.min("class").alias("first"), F.max("class").alias("last"),
        F.bit_xor(F.xxhash64("doc_id")).alias("members")).where("n > 2 and first <> last")
    # Bands of the same documents need comparing once.
    bands = bands.groupBy("members", "n").agg(F.min(F.struct("band", "key")).alias("of")).select("of.*", "n")
    blocks = F.ceil(F.col("n") / BLOCK_DOCUMENTS)
    apart = known.join(bands, ["band", "key"]).withColumn("block", F.pmod(F.xxhash64("doc_id"), blocks)).withColumn(
        "with", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
    return apart.select("doc_id", "class", "band", "key", "block", F.least("block", "with").alias("low"),
                        F.greatest("block", "with").alias("high"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each class, the one with the smallest id."""
    gone = near_duplicate_classes(docs).where(~F.col("kept")).select("doc_id").distinct()
    return docs.join(gone, "doc_id", "left_anti").select(*docs.columns)
