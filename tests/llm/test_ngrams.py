"""The n-gram model against a plain-Python count, and as a distribution."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from clickguard.llm import ngrams


def words(text):
    return [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")), None]


def plain_scores(train, texts, order, discounts):
    """``discounts`` by length. An n-gram at the start of a text keeps its count if it is shorter than ``order``."""
    grams = {n: Counter() for n in range(1, order + 1)}
    for text in train:
        own = [None, *words(text)]
        for n, found in grams.items():
            found.update(tuple(own[i - n : i]) for i in range(max(n, 2), len(own) + 1))
    known = {w for (w,) in grams[1]}
    for n in range(1, order):
        before = Counter(g[1:] for g in grams[n + 1])
        grams[n] = {g: before[g] or count for g, count in grams[n].items()}
    cut = lambda count, n: max(0, count - discounts[n][min(count, 3)])
    sums = {}
    for n, found in grams.items():
        for g, count in found.items():
            total, left = sums.get((n, g[:-1]), (0, 0))
            sums[n, g[:-1]] = total + count, left + count - cut(count, n)

    def chance(context, word):
        n = len(context) + 1
        lower = chance(context[1:], word) if context else 1 / (len(known) + 1)
        total, left = sums.get((n, context), (0, 0))
        return (cut(grams[n].get((*context, word), 0), n) + left * lower) / total if total else lower

    def score(text):
        own = [None, *words(text)]
        return sum(math.log10(chance(tuple(own[max(0, i - order + 1) : i]), own[i])) for i in range(1, len(own)))

    return [score(t) for t in texts], chance, known


@pytest.mark.parametrize(("order", "part_bytes"), [(2, 64 << 20), (2, 2_000), (3, 64 << 20), (3, 2_000), (4, 2_000)])
def test_matches_plain_counts(spark, monkeypatch, order, part_bytes):
    monkeypatch.setattr(ngrams, "PART_BYTES", part_bytes)
    rnd = random.Random(6)
    vocabulary = [f"w{i}" for i in range(60)] + ["Été", "The", "the"]
    make = lambda: " ".join(rnd.choices(vocabulary, [1 / (k + 1) for k in range(len(vocabulary))], k=rnd.randrange(40)))
    train = [None, "", *[make() for _ in range(150)]]
    texts = [None, "", "unseen words", "the unseen the", *train[:20], *[make() for _ in range(30)]]
    model = ngrams.train(spark.createDataFrame([(t,) for t in train], "text string"), order)
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, score int")
    got = {r.doc_id: r for r in ngrams.scored(docs, model).collect()}
    expected, chance, known = plain_scores(train, texts, order, {n: level.discounts for n, level in model.levels.items()})
    counts = Counter(w for t in train for w in words(t))
    for i, text in enumerate(texts):
        assert got[i].score == pytest.approx(expected[i], rel=1e-9)
        assert (got[i].n_tokens, got[i].n_known) == (len(words(text)), sum(counts[w] > 0 for w in words(text)))
        base = sum(math.log10((counts[w] + 1) / (sum(counts.values()) + len(counts) + 1)) for w in words(text))
        assert got[i].base_score == pytest.approx(base)
    for context in (("the",), ("w0",), (None,), ("unseen",), ("w0", "w1")[: order - 1], (None, "w0")[: order - 1]):
        assert sum(chance(context, w) for w in [*known, "unseen"]) == pytest.approx(1)


def test_words_further_back_count_by_default(spark):
    texts = ["a x b", "c x d"] * 20
    model = ngrams.train(spark.createDataFrame([(t,) for t in texts], "text string"))
    rows = spark.createDataFrame([(1, "a x b"), (2, "a x d")], "doc_id long, text string")
    likely, unlikely = (r.score for r in ngrams.scored(rows, model).orderBy("doc_id").collect())
    assert likely > unlikely + 0.5


def test_runs_of_one_part_are_summed_as_they_come(monkeypatch):
    monkeypatch.setattr(ngrams, "RUN_ENTRIES", 50)
    random_keys, want, runs = np.random.default_rng(2), Counter(), []
    for _ in range(30):
        keys, counts = np.unique(random_keys.integers(0, 400, 60).astype(np.uint64), return_counts=True)
        want.update(dict(zip(keys.tolist(), counts.tolist(), strict=True)))
        runs.append(ngrams._run_rows(keys, counts, np.array([200], np.uint64)))
    parts = pa.Table.from_batches(runs).sort_by("part").to_batches(max_chunksize=7)
    got = {part: dict(zip(keys.tolist(), counts.tolist(), strict=True)) for part, keys, counts in ngrams._merged(iter(parts))}
    assert got == {0: {k: n for k, n in want.items() if k < 200}, 1: {k: n for k, n in want.items() if k >= 200}}


def test_empty_corpus(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    model = ngrams.train(none)
    assert ngrams.scored(none, model).count() == 0
    row = ngrams.scored(spark.createDataFrame([(None, "a b")], "doc_id long, text string"), model).first()
    assert (row.n_tokens, row.n_known) == (3, 0) and row.score == pytest.approx(0)
