"""Spelling variants: words of a corpus that one edit turns into a more frequent word.

The vocabulary is searched with an index of suffix-rank intervals in both directions. If two
words are one edit apart, the first half of one of them begins the other, or its second half
ends it. So every word is searched twice: read forwards, its first half must match exactly
and the rest may hold one error; read backwards, its second half must match and the rest may
hold the error. Words are dealt out by those halves, so each task indexes only a share of the
vocabulary, and the words that one search can find all lie in one share.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.sources.storage import new_job_dir

MIN_LENGTH = 5
MIN_OCCURRENCES = 3
# A more common spelling occurs at least so many times as often as its variant.
MORE_COMMON = 2
RUN = "[A-Za-z\\u00C0-\\u00FF]+"
INDEXED_WORDS = 20_000  # in one share of the vocabulary, about
SEARCHED_WORDS = 5_000  # at a time


def runs_of_letters(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``run``: every maximal run of letters in the ``text`` of ``docs``, its
    A to Z lower-cased. Null and empty texts have none."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    runs = docs.select("doc_id", F.explode(F.regexp_extract_all("text", F.lit(RUN), F.lit(0))).alias("run"))
    return runs.select("doc_id", F.translate("run", upper, upper.lower()).alias("run"))


def count_words(words: DataFrame, min_length: int = MIN_LENGTH, min_occurrences: int = MIN_OCCURRENCES) -> DataFrame:
    """``word`` and ``n`` for the words (the one column of ``words``) that are long and
    frequent enough. Null words do not count."""
    word = words.toDF("word").where(F.length("word") >= min_length)
    return word.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_occurrences)


@dataclass(frozen=True)
class WordIndex:
    """An index of distinct words, read from their first character on.

    Every beginning of every word is a row; rows are ordered by their last character, then
    the one before it, and so on. The words that begin with a pattern are then one interval
    of rows, and a table of the characters that follow each row leads from the interval of a
    pattern to that of a longer one.
    """

    codes: np.ndarray  # the words' characters, each word ended by a 0
    starts: np.ndarray  # of the words in ``codes``
    follows: np.ndarray  # the character after each row
    places: np.ndarray  # character and row as one number, in order
    ended: np.ndarray  # the word that each row followed by a 0 is

    @classmethod
    def of(cls, words: list[str]) -> WordIndex:
        codes = np.frombuffer(("\0".join(words) + "\0").encode("latin-1"), np.uint8).astype(np.int64)
        lengths = np.fromiter(map(len, words), np.int64, len(words)) + 1
        starts = lengths.cumsum() - lengths
        word = np.repeat(np.arange(len(words)), lengths)
        read, size = np.arange(len(codes)) - starts[word], len(codes)
        rank, compared, classes = np.roll(codes, 1), 1, 0
        while True:  # the rank by the last 1, 2, 4, ... characters
            distinct, rank = np.unique(rank, return_inverse=True)
            if len(distinct) == classes or compared >= lengths.max():
                break
            classes = len(distinct)
            before = np.where(read >= compared, np.roll(rank, compared), 0)
            rank, compared = rank * size + before, 2 * compared
        rows = np.argsort(rank, kind="stable")
        follows = codes[rows]
        order = np.argsort(follows, kind="stable")
        return cls(codes, starts, follows, follows[order] * size + order, word[rows[order[:len(words)]]])

    def extend(self, low: np.ndarray, high: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The intervals of patterns that are one character longer; empty if no word has it."""
        codes = codes * len(self.codes)
        return np.searchsorted(self.places, codes + low), np.searchsorted(self.places, codes + high)

    def following(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, ...]:
        """The distinct characters that follow each interval, as the interval's number and
        the interval of the longer pattern with its last character."""
        distinct, which = np.unique(low * (len(self.codes) + 1) + high, return_inverse=True)
        lows, highs = np.divmod(distinct, len(self.codes) + 1)
        sizes = highs - lows
        interval = np.repeat(np.arange(len(distinct)), sizes)
        rows = np.arange(len(interval)) - np.repeat(sizes.cumsum() - sizes, sizes) + lows[interval]
        interval, code = np.divmod(np.unique(interval * 256 + self.follows[rows]), 256)
        interval, code = interval[code > 0], code[code > 0]
        lows, highs = self.extend(lows[interval], highs[interval], code)
        first, after = np.searchsorted(interval, [which, which + 1])
        n = after - first
        state = np.repeat(np.arange(len(which)), n)
        at = np.arange(len(state)) - np.repeat(n.cumsum() - n, n) + first[state]
        return state, code[at], lows[at], highs[at]

    def one_error_away(self, words: np.ndarray, exact: np.ndarray, owns_border: np.ndarray) -> tuple[np.ndarray, ...]:
        """Pairs of words: one of ``words`` and another, one edit away from it, that begins
        with the same ``exact`` characters. Edits that may as well be made right at the end of
        those characters or before it count only where the search ``owns_border``, so that
        searches in both directions find each pair once."""
        q, p = words, np.zeros(len(words), np.int64)
        low, high = p, np.full(len(words), len(self.starts))
        exact_of, owner = np.zeros((2, len(self.starts)), np.int64)
        exact_of[words], owner[words] = exact, owns_border
        changed = tuple(np.empty(0, np.int64) for _ in range(4))  # the same four once the error is made
        found: list[np.ndarray] = []
        while len(q) or len(changed[0]):
            new = []
            several = high - low > 1  # else only the word itself is left
            q, p, low, high = q[several], p[several], low[several], high[several]
            at = p >= exact_of[q]
            if at.any():
                s = q[at], p[at], low[at], high[at]
                code, last = self.codes[self.starts[s[0]] + s[1]], self.codes[self.starts[s[0]] + s[1] - 1]
                border, own = s[1] == exact_of[s[0]], owner[s[0]] == 1
                left_out = (code > 0) & ((code != last) | (border & own))
                new.append((s[0][left_out], s[1][left_out] + 1, s[2][left_out], s[3][left_out]))
                state, other, lows, highs = self.following(s[2], s[3])
                put_in = np.where(border[state], own[state], other != last[state])
                replaced = (code[state] > 0) & (code[state] != other)
                for kept, step in ((put_in, 0), (replaced, 1)):
                    new.append((s[0][state[kept]], s[1][state[kept]] + step, lows[kept], highs[kept]))
            q, p, low, high = self._read_on(q, p, low, high)
            if len(changed[0]):
                end = self.codes[self.starts[changed[0]] + changed[1]] == 0
                pattern, low_end, high_end = changed[0][end], *self.extend(changed[2][end], changed[3][end], np.int64(0))
                whole = high_end > low_end
                found.append(np.stack([pattern[whole], self.ended[low_end[whole]]]))
                changed = self._read_on(*changed)
            changed = tuple(map(np.concatenate, zip(changed, *new)))
        return tuple(np.concatenate([np.empty((2, 0), np.int64), *found], axis=1))

    def _read_on(self, q, p, low, high) -> tuple[np.ndarray, ...]:
        code = self.codes[self.starts[q] + p]
        low, high = self.extend(low, high, code)
        alive = (code > 0) & (high > low)
        return q[alive], p[alive] + 1, low[alive], high[alive]


def near_words(share: pd.DataFrame) -> pd.DataFrame:
    """For the words of a share that ``asks``: how many words lie one edit away, and the most
    frequent of them, as far as this direction of reading finds them."""
    share = share.groupby("word", as_index=False, sort=True).agg({"n": "first", "asks": "max", "backwards": "first"})
    words, n, backwards = share["word"].to_numpy(object), share["n"].to_numpy(), bool(share["backwards"].iat[0])
    read = [w[::-1] for w in words] if backwards else list(words)
    index, asking = WordIndex.of(read), share["asks"].to_numpy().nonzero()[0]
    lengths = np.fromiter(map(len, read), np.int64, len(read))
    exact = lengths - lengths // 2 if backwards else lengths // 2
    near, best = np.zeros(len(words), np.int64), np.full(len(words), -1)
    for i in range(0, len(asking), SEARCHED_WORDS):
        part = asking[i:i + SEARCHED_WORDS]
        word, other = index.one_error_away(part, exact[part], np.full(len(part), not backwards))
        near += np.bincount(word, minlength=len(near))
        order = np.lexsort((other, -n[other], word))
        word, first = np.unique(word[order], return_index=True)
        best[word] = other[order][first]
    best = best[asking]
    return pd.DataFrame({
        "word": words[asking], "n": n[asking], "n_near": near[asking],
        "near": np.where(best < 0, None, words[best]), "near_n": pd.Series(n[best]).where(best >= 0).astype("Int64")})


def _shares(counted: DataFrame, shares: int) -> DataFrame:
    """Every word once for each half that a word of about its length may share with it."""
    size, word = F.length("word"), F.col("word")
    parts = []
    for backwards in (False, True):
        for longer in (0, 1):
            # Halves are rounded down reading forwards and up reading backwards; a word one
            # character shorter or longer has a half of this length or of one next to it.
            half = F.floor(size / 2) if not backwards else F.ceil(size / 2)
            other = half + F.when(size % 2 == 0, -1 if not backwards else 1).otherwise(1 if not backwards else -1)
            length = (other if longer else half).cast("int")
            key = F.right(word, length) if backwards else F.left(word, length)
            parts.append(F.struct(F.lit(backwards).alias("backwards"), F.lit(not longer).alias("asks"),
                                  F.pmod(F.xxhash64(key), F.lit(shares)).alias("share")))
    return counted.select("word", "n", F.inline(F.array(*parts)))


def variant_forms(counted: DataFrame, more_common: int = MORE_COMMON) -> DataFrame:
    """``word``, ``n``, ``n_near``, ``form`` and ``form_n`` for the distinct words of
    ``counted`` (``word`` of code points up to U+00FF, and ``n``).

    ``n_near`` counts the words that one inserted, deleted or replaced character away;
    ``form`` is the most frequent of them (of equals the first in code-point order) if it
    occurs at least ``more_common`` times as often as the word, else null. An empty table
    gives no rows.
    """
    spark = counted.sparkSession
    folder = new_job_dir(spark, "spelling_variants")
    counted.select("word", F.col("n").cast("long")).write.parquet(f"{folder}/words")
    words = spark.read.schema("word string, n long").parquet(f"{folder}/words")
    shares = -(-2 * words.count() // INDEXED_WORDS) or 1
    found = _shares(words, shares).groupBy("backwards", "share").applyInPandas(
        near_words, "word string, n long, n_near long, near string, near_n long")
    near = found.groupBy("word", "n").agg(
        F.sum("n_near").alias("n_near"),
        F.min(F.when(F.col("near").isNotNull(), F.struct(-F.col("near_n"), "near"))).alias("best"))
    form_n = -F.col("best").getField("col1")
    known = near.select("word", "n", "n_near", F.col("best.near").alias("near"), form_n.alias("near_n"))
    common = F.col("near_n") >= more_common * F.col("n")
    return known.select("word", "n", "n_near", F.when(common, F.col("near")).alias("form"),
                        F.when(common, F.col("near_n")).alias("form_n"))


def with_roots(variants: DataFrame) -> DataFrame:
    """``variants`` with ``root``: the end of the chain of forms that begins at the word, the
    word itself if it has no form.

    Every form is more frequent than its word, so chains end. Each round doubles how far a
    word looks ahead, and only words whose chain goes on take part in it.
    """
    spark = variants.sparkSession
    folder = new_job_dir(spark, "spelling_roots")
    variants.write.parquet(f"{folder}/variants")
    variants = spark.read.schema(variants.schema).parquet(f"{folder}/variants")
    links, rounds = variants.where(F.col("form").isNotNull()).select("word", F.col("form").alias("root")), 0
    while True:
        ahead = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        step = links.join(ahead, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved"))
        step.write.parquet(f"{folder}/round={rounds}")
        step = spark.read.schema(step.schema).parquet(f"{folder}/round={rounds}")
        links, rounds = step.select("word", "root"), rounds + 1
        if step.where("moved").isEmpty():
            break
    return variants.join(links, "word", "left").withColumn("root", F.coalesce("root", "word"))

