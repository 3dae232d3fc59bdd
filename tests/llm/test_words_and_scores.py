"""Spelling variants, drawing documents like a target, and the quality classifier, each
against a plain version or on documents held out. All texts are made up."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from salesmart.llm import importance, quality_classifier, spelling_variants

ODD_DOCS = "doc_id long, text string, score string, word string"  # columns that results use too


def one_edit_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


@pytest.mark.parametrize("letters, indexed", [("ab", 20_000), ("abé", 40), ("abcdefgh", 40)])
def test_spelling_variants(spark, letters, indexed, monkeypatch):
    monkeypatch.setattr(spelling_variants, "INDEXED_WORDS", indexed)
    monkeypatch.setattr(spelling_variants, "SEARCHED_WORDS", 7)
    pick = random.Random(4)
    words = {"".join(pick.choices(letters, k=pick.randint(5, 8))) for _ in range(150)} | {"ab" * 2000, "ab" * 2000 + "b"}
    counts = {w: pick.choice([3, 3, 6, 7, 20]) for w in words}
    near = {w: [x for x in words if x != w and one_edit_apart(w, x)] for w in words}
    form = {}
    for w in words:
        best = min(near[w], key=lambda x: (-counts[x], x), default=None)
        form[w] = best if best and counts[best] >= 2 * counts[w] else None
    table = spark.createDataFrame(list(counts.items()), "word string, n long")
    found = spelling_variants.with_roots(spelling_variants.variant_forms(table)).collect()
    assert len(found) == len(words)
    for row in found:
        root = row.word
        while form[root]:
            root = form[root]
        assert (row.n, row.n_near, row.form, row.form_n, row.root) == (
            counts[row.word], len(near[row.word]), form[row.word], counts.get(form[row.word]), root)


def test_words_are_counted(spark):
    rows = [(1, "Straße, STRASSE strasse\nstrasse-é", "x", "x"), (1, "ÄPFEL äpfel", "x", "x"), (2, None, None, None),
            (3, "", "x", "x"), (None, "strasse strasse1", "x", "x")]
    runs = spelling_variants.runs_of_letters(spark.createDataFrame(rows, ODD_DOCS))
    counted = {r.word: r.n for r in spelling_variants.count_words(runs.select("run"), 5, 1).collect()}
    assert counted == {"straße": 1, "strasse": 5, "Äpfel": 1, "äpfel": 1}
    empty = spelling_variants.count_words(runs.select("run").limit(0))
    assert spelling_variants.with_roots(spelling_variants.variant_forms(empty)).count() == 0


def features(text: str | None) -> tuple[int, list[int]]:
    words = re.findall("[0-9a-z\x80-\U0010ffff]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    windows = [" ".join(words[i:i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(w.encode()) % importance.BUCKETS for w in windows]


def test_documents_like_a_target(spark):
    pick = random.Random(5)
    texts = [" ".join(pick.choices(["the", "Cat", "É", "sat,", "on\n", "x1"] if i % 3 else ["Zwölf", "b", "c-d"], k=i))
             for i in range(60)]
    texts += [None, "", "...", "a " * 50_000, texts[50]]
    target = ["zwölf b c d", None, "c d b"]
    rows = [(i, t, "x", "x") for i, t in enumerate(texts)]
    rows.append(rows[50])
    corpus, wanted = Counter(), Counter()
    for _, text, *_ in rows:
        corpus.update(features(text)[1])
    for text in target:
        wanted.update(features(text)[1])

    def gain(bucket):
        return math.floor(1000 * math.log((wanted[bucket] + 1) * (corpus.total() + 10_000)
                                          / ((corpus[bucket] + 1) * (wanted.total() + 10_000))))

    scored = []
    for i, text, *_ in rows:
        n, found = features(text)
        draw = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(map(gain, found))
        scored.append((n >= 20, i, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((draw + 0.5) / 2**32)))))
    drawn = sorted((s for s in scored if s[0]), key=lambda s: (-s[4], s[1]))
    drawn = drawn[:30 * len(drawn) // 100]
    got = importance.draw_like_target(spark.createDataFrame(rows, ODD_DOCS),
                                      spark.createDataFrame([(t,) for t in target], "text string"), percent=30).collect()
    assert sorted((r.doc_id, r.n_features, r.weight, r.score) for r in got) == sorted(s[1:] for s in scored)
    ranked = sorted((r for r in got if r["rank"] is not None), key=lambda r: r["rank"])
    assert [r["rank"] for r in ranked] == list(range(1, len(drawn) + 1))
    assert [(r.doc_id, r.score) for r in ranked] == [(s[1], s[4]) for s in drawn]


def test_drawing_from_nothing(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert importance.draw_like_target(docs.limit(0), docs).count() == 0
    alone = importance.draw_like_target(docs, docs.limit(0)).first()
    assert (alone.n_features, alone["rank"]) == (3, None)


def prose(seed: int, noisy: bool) -> str:
    pick = random.Random(seed)
    words = ["".join(pick.choices("abcdefgh", k=pick.randint(2, 7))) for _ in range(80)]
    return " ".join(w.upper() + "!!" if noisy and i > 30 else w for i, w in enumerate(words)) + "."


def test_quality_scores(spark):
    texts = [(i, prose(i, i % 4 == 0), "x", "x") for i in range(300)]
    odd = [(900, None, None, None), (901, "", "", ""), (902, "a " * 100_000, "x", "x"), (299, texts[299][1], "x", "x"),
           (None, "no id", "x", "x")]
    docs = spark.createDataFrame(texts + odd, ODD_DOCS)
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(200)] + [(3, None), (None, 1), (5, 7), (1, 1)],
                                   "doc_id long, label int")
    scored = quality_classifier.score_quality(docs, quality_classifier.train(docs, labels)).collect()
    assert len(scored) == len(texts + odd) and all(0 <= r.score <= 1 for r in scored)
    assert all((r.score > 0.5) == (r.doc_id % 4 > 0) for r in scored if r.doc_id is not None and 200 <= r.doc_id < 300)
    untaught = quality_classifier.train(docs, labels.limit(0))
    assert {r.score for r in quality_classifier.score_quality(docs, untaught).collect()} == {0.5}
    assert quality_classifier.score_quality(docs.limit(0), untaught).count() == 0


def test_trees_in_arrays_equal_trees_walked():
    draw = np.random.default_rng(1)
    values = draw.normal(size=(400, 5)).round(1)
    labels = (values[:, 0] * values[:, 1] > 0).astype(float)
    forest = quality_classifier.grow_forest(values, labels, trees=12, depth=3)

    def walk(row):
        total = forest.base
        for statistic, threshold, leaves in zip(forest.statistic, forest.threshold, forest.leaves):
            node = 0
            while node < len(statistic):
                node = 2 * node + (2 if row[statistic[node]] > threshold[node] else 1)
            total += leaves[node - len(statistic)]
        return 1 / (1 + math.exp(-total))

    scores = forest.score(values)
    assert np.allclose(scores, [walk(row) for row in values])
    assert ((scores > 0.5) == (labels == 1)).mean() > 0.9
