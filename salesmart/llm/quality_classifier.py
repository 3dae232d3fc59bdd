"""A quality classifier: gradient-boosted trees over statistics of a document's text.

The trees are grown from histograms: each statistic is cut into bins once, and a split is
chosen from the sums of gradients in the bins. The grown trees are complete binary trees in a
few arrays, so a batch of documents goes down all of them in numpy at once.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Labelled documents that the trees are grown from at most, chosen by a hash of their id.
TRAINING_DOCUMENTS = 20_000
TREES, DEPTH, BINS = 120, 4, 64
LEARNING_RATE, SMOOTHING, MIN_HESSIAN = 0.1, 1.0, 1.0

STATISTICS = (
    "words", "word_length", "distinct_words", "commonest_word", "repeated_words", "distinct_pairs",
    "upper_case", "digits", "symbols", "exclamations", "sentence_ends", "commas", "spaces",
    "lines", "distinct_lines", "line_words", "unended_lines", "shouted_words", "marked_words", "short_words",
)
_LOWER, _UPPER, _DIGIT, _SYMBOL, _EXCLAMATION, _END, _COMMA, _SPACE, _OTHER = range(9)


@cache
def _kinds() -> np.ndarray:
    """The kind of every character up to U+FFFF."""
    kinds = np.full(1 << 16, _OTHER, np.uint8)
    for code in range(1 << 16):
        char = chr(code)
        if char.isupper():
            kinds[code] = _UPPER
        elif char.isalpha():
            kinds[code] = _LOWER
        elif char.isdigit():
            kinds[code] = _DIGIT
        elif char.isspace():
            kinds[code] = _SPACE
    for chars, kind in (("#*$%&|<>{}[]\\/_=+~^@", _SYMBOL), ("!", _EXCLAMATION), (".?:;", _END), (",", _COMMA)):
        kinds[[ord(c) for c in chars]] = kind
    return kinds


def text_statistics(text: str | None) -> list[float]:
    """The numbers named in ``STATISTICS``, over the whole text: shares but for the first
    two and the numbers of lines and of words in a line. A text without words has zeros."""
    words = (text or "").split()
    if not words:
        return [0.0] * len(STATISTICS)
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    kinds = np.bincount(_kinds()[np.minimum(codes, 0xFFFF)], minlength=_OTHER + 1).tolist()
    n, chars, letters = len(words), len(codes), max(kinds[_LOWER] + kinds[_UPPER], 1)
    counts = Counter(words)
    pairs = len(set(zip(words, words[1:])))
    lines = [line.strip() for line in text.split("\n") if line.strip()]
    return [
        float(np.log1p(n)), sum(map(len, words)) / n, len(counts) / n, max(counts.values()) / n,
        sum(map(str.__eq__, words, words[1:])) / n, pairs / n,
        kinds[_UPPER] / letters, kinds[_DIGIT] / chars, kinds[_SYMBOL] / chars, kinds[_EXCLAMATION] / chars,
        kinds[_END] / n, kinds[_COMMA] / n, kinds[_SPACE] / chars,
        float(np.log1p(len(lines))), len(set(lines)) / len(lines), float(np.log1p(n / len(lines))),
        sum(line[-1] not in ".!?:;\"'" for line in lines) / len(lines),
        sum(c for w, c in counts.items() if len(w) > 1 and w.isupper()) / n,
        sum(c for w, c in counts.items() if w[-1] in "#*$%&|<>!") / n,
        sum(c for w, c in counts.items() if len(w) < 3) / n,
    ]


@dataclass(frozen=True)
class Forest:
    """Complete binary trees. Node ``i`` of a tree has the children ``2i + 1`` and ``2i + 2``;
    a value above the node's threshold goes to the second. Leaves follow the inner nodes."""

    statistic: np.ndarray  # of each inner node, by tree
    threshold: np.ndarray
    leaves: np.ndarray  # what each leaf adds to the log-odds, by tree
    base: float  # log-odds before any tree

    def score(self, values: np.ndarray) -> np.ndarray:
        """The probability of label 1 for every row of statistics."""
        tree = np.arange(len(self.leaves))
        node, row = np.zeros((len(values), len(tree)), np.int64), np.arange(len(values))[:, None]
        inner = self.statistic.shape[1]
        for _ in range(inner.bit_length()):
            above = values[row, self.statistic[tree, node]] > self.threshold[tree, node]
            node = 2 * node + 1 + above
        return 1 / (1 + np.exp(-self.base - self.leaves[tree, node - inner].sum(axis=1)))


def grow_forest(values: np.ndarray, labels: np.ndarray, trees: int = TREES, depth: int = DEPTH) -> Forest:
    """Boosted trees for the probability of label 1. Without rows of both labels there are no
    trees, only the (smoothed) share of label 1."""
    base = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    inner, columns = (1 << depth) - 1, values.shape[1]
    if len(np.unique(labels)) < 2:
        trees = 0
    statistic = np.zeros((trees, inner), np.int64)
    threshold, leaves = np.full((trees, inner), np.inf), np.zeros((trees, inner + 1))
    edges = np.quantile(values, np.linspace(0, 1, BINS + 1)[1:-1], axis=0).T if trees else np.empty((columns, 0))
    bins = np.stack([np.searchsorted(edge, column) for edge, column in zip(edges, values.T)], axis=1) if trees else None
    log_odds = np.full(len(labels), base)
    for tree in range(trees):
        chance = 1 / (1 + np.exp(-log_odds))
        gradient, hessian = labels - chance, chance * (1 - chance)
        node = np.zeros(len(labels), np.int64)
        for level in range(depth):
            first, width = (1 << level) - 1, 1 << level
            cell = ((node - first)[:, None] * columns + np.arange(columns)) * BINS + bins
            g, h = (np.bincount(cell.ravel(), np.repeat(w, columns), width * columns * BINS)
                    .reshape(width, columns, BINS).cumsum(axis=2) for w in (gradient, hessian))
            g_all, h_all = g[..., -1:], h[..., -1:]
            gain = (g ** 2 / (h + SMOOTHING) + (g_all - g) ** 2 / (h_all - h + SMOOTHING)
                    - g_all ** 2 / (h_all + SMOOTHING))
            gain[(h < MIN_HESSIAN) | (h_all - h < MIN_HESSIAN)] = 0
            best = gain[..., :-1].reshape(width, -1)
            chosen = best.argmax(axis=1)
            column, cut = np.divmod(chosen, BINS - 1)
            useful = best[np.arange(width), chosen] > 1e-9
            at = slice(first, first + width)
            statistic[tree, at] = column
            threshold[tree, at] = np.where(useful, edges[column, cut], np.inf)
            mine = node - first
            above = useful[mine] & (bins[np.arange(len(node)), column[mine]] > cut[mine])
            node = 2 * node + 1 + above
        leaf = node - inner
        g, h = (np.bincount(leaf, w, inner + 1) for w in (gradient, hessian))
        leaves[tree] = LEARNING_RATE * g / (h + SMOOTHING)
        log_odds += leaves[tree, leaf]
    return Forest(statistic, threshold, leaves, base)


def train(docs: DataFrame, labels: DataFrame, max_documents: int = TRAINING_DOCUMENTS) -> Forest:
    """A classifier for ``labels`` (``doc_id`` and ``label``, 0 or 1) learned from the texts
    of ``docs``.

    At most ``max_documents`` labelled documents teach it, so only their statistics reach the
    driver. Labels that are null or neither 0 nor 1, without a document, or given twice in the
    same way teach nothing more.
    """
    usable = labels.select("doc_id", F.col("label").cast("int").alias("label")).where(
        F.col("doc_id").isNotNull() & F.col("label").isin(0, 1)).distinct()
    chosen = usable.orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(max_documents)

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"label": batch["label"], "values": [text_statistics(t) for t in batch["text"]]})

    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("label", "text").mapInPandas(
        read, "label int, values array<double>").toPandas()
    values = np.array(rows["values"].tolist(), np.float64).reshape(len(rows), len(STATISTICS))
    return grow_forest(values, rows["label"].to_numpy(np.float64))


def score_quality(docs: DataFrame, forest: Forest) -> DataFrame:
    """``docs`` with ``score``, the probability (0 to 1) of label 1 by the ``text`` alone, one
    row per row. Null and empty texts are scored too, as texts of which every statistic is 0.
    A column of ``docs`` named ``score`` is replaced."""
    known = docs.sparkSession.sparkContext.broadcast(forest)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        values = np.array([text_statistics(t) for t in texts], np.float64).reshape(len(texts), len(STATISTICS))
        return pd.Series(known.value.score(values))

    return docs.withColumn("score", score("text"))
