"""Language identification: multinomial naive Bayes over hashed character n-grams.

Training counts n-grams per language with a Spark aggregation; the model is one small
matrix (buckets x languages) that is broadcast. A text is scored by summing the matrix
rows of its n-grams in numpy.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKET_BITS = 16
ORDERS = 3  # n-grams of one to three characters
UNKNOWN = "und"
# Labelled documents per language that a model learns from. A language's character
# statistics settle after a few hundred documents, so more would only cost time.
TRAINING_ROWS = 3_000
# How far the mean log-probability of a text's n-grams may lie below that of the labelled
# documents. Texts in a learnt language stay within 1.1, others lie 2 or more below. Means
# over few n-grams vary more: n of them may lie lower by the second number over sqrt(n).
MAX_SHORTFALL, SHORT_TEXT_SHORTFALL = 1.5, 8.0

_MIX = np.uint64(0x9E3779B97F4A7C15)  # odd, bits well spread: multiplicative hashing


@cache
def _letters() -> np.ndarray:
    """For every code point, whether it is a letter."""
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def ngram_buckets(text: str | None) -> np.ndarray:
    """The hash buckets of the text's n-grams, in lower case, runs of other characters
    taken as one space. Empty without letters."""
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    letter = _letters()[codes]
    if not letter.any():
        return np.empty(0, np.int64)
    kept = letter.copy()
    kept[1:] |= letter[:-1]
    codes = np.where(letter, codes, 32)[kept].astype(np.uint64)
    codes = np.concatenate([[np.uint64(32)], codes, [np.uint64(32)]])
    buckets, gram = [], np.zeros(len(codes) + 1, np.uint64)
    for order in range(1, ORDERS + 1):
        gram = (gram[:-1] + codes[order - 1:] + np.uint64(order)) * _MIX
        buckets.append(gram >> np.uint64(64 - BUCKET_BITS))
    return np.concatenate(buckets).astype(np.int64)


@dataclass(frozen=True)
class LanguageModel:
    """``log_probs[bucket, language]``, and of each language the log prior and the mean
    log-probability of an n-gram in its labelled documents."""

    languages: list[str]
    log_probs: np.ndarray
    log_priors: np.ndarray
    mean_log_probs: np.ndarray

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """The most probable language, its posterior probability among the model's
        languages, and whether the text looks like that language at all; ``und``, 0 and
        false for a text without letters, and for any text if no language was learnt."""
        buckets = ngram_buckets(text)
        if not len(buckets) or not self.languages:
            return UNKNOWN, 0.0, False
        counts = np.bincount(buckets)  # sparse: only the buckets that occur are scored
        seen = counts.nonzero()[0]
        scores = counts[seen] @ self.log_probs[seen] + self.log_priors
        best = int(scores.argmax())
        shortfall = self.mean_log_probs[best] - (scores[best] - self.log_priors[best]) / len(buckets)
        familiar = shortfall <= MAX_SHORTFALL + SHORT_TEXT_SHORTFALL / np.sqrt(len(buckets))
        return self.languages[best], float(1 / np.exp(scores - scores[best]).sum()), bool(familiar)


def train(labelled: DataFrame, text: str = "text", lang: str = "lang", rows: int = TRAINING_ROWS) -> LanguageModel:
    """Learn from about ``rows`` documents of each language, chosen evenly by a hash of id
    and text. Rows with a null language or text teach nothing. The driver receives one count
    per bucket and language."""
    known = labelled.select(F.xxhash64("doc_id", text).alias("pick"), F.col(text).alias("text"),
                            F.col(lang).alias("lang")).dropna()
    sizes = {r["lang"]: r["n"] for r in known.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], np.zeros((1 << BUCKET_BITS, 0)), np.zeros(0), np.zeros(0))
    parts = 1_000_000
    share = F.create_map(*[F.lit(x) for k in languages for x in (k, min(parts, -(-parts * rows // sizes[k])))])
    chosen = known.where(F.pmod("pick", F.lit(parts)) < share[F.col("lang")]).select("text", "lang")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for one, name in zip(batch["text"], batch["lang"]):
                total = totals.setdefault(name, np.zeros(1 << BUCKET_BITS, np.int64))
                total += np.bincount(ngram_buckets(one), minlength=len(total))
        for name, total in totals.items():
            seen = total.nonzero()[0]
            yield pd.DataFrame({"lang": name, "bucket": seen, "n": total[seen]})

    counts = (chosen.mapInPandas(count, "lang string, bucket long, n long")
              .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    table = np.ones((1 << BUCKET_BITS, len(languages)))  # add-one smoothing
    table[counts["bucket"], counts["lang"].map(languages.index).astype(int)] += counts["n"]
    priors = np.array([sizes[name] for name in languages], float)
    # Each n-gram judged by the others, without itself, as those of a new text are.
    means = ((table - 1) * np.log(np.maximum(table - 1, 1) / table.sum(axis=0))).sum(axis=0) / np.maximum(
        (table - 1).sum(axis=0), 1)
    return LanguageModel(languages, np.log(table / table.sum(axis=0)), np.log(priors / priors.sum()), means)


def language_of(docs: DataFrame, model: LanguageModel, text: str = "text") -> Column:
    """A column of (``lang``, ``score``, ``familiar``) for the texts of ``docs``; the model is broadcast."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double, familiar boolean")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([shared.value.predict(t) for t in texts], columns=["lang", "score", "familiar"])

    return predict(F.col(text))


def identify_languages(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``docs`` reduced to ``doc_id``, ``lang_pred`` and ``score``, one row per input row.

    Null, empty and letterless texts are ``und`` with score 0; repeated rows are scored
    each; other columns, whatever their names, play no part."""
    scored = docs.select("doc_id", language_of(docs, model, text).alias("_language"))
    return scored.select("doc_id", F.col("_language.lang").alias("lang_pred"), "_language.score")


def drop_unidentified(docs: DataFrame, model: LanguageModel, min_score: float = 0.5) -> DataFrame:
    """The documents whose language is clear: those with letters that look like one of the
    model's languages, and in which it is at least as probable as ``min_score``. A model
    that knows no language drops nothing."""
    if not model.languages:
        return docs
    language = language_of(docs, model)
    return docs.where(language["familiar"] & (language["score"] >= min_score))
