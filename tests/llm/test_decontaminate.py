"""Benchmark passages against a scan of every position."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest

from clickguard.llm.decontaminate import benchmark_hits, contamination
from clickguard.llm.phrase_index import PhraseIndex

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(text, items, width):
    own, hit, found = words(text), set(), set()
    for item, body in items:
        body = words(body)
        for at in range(max(1, len(body) - width + 1)) if body else ():
            window = body[at : at + width]
            for i in range(len(own) - len(window) + 1):
                if own[i : i + len(window)] == window:
                    hit.update(range(i, i + len(window)))
                    found.add(str(item))
    return len(own), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit)


def tables():
    """Made-up items, and texts that quote, cut, repeat and overlap them."""
    rnd = random.Random(5)
    vocabulary = [f"w{i}" for i in range(30)] + ["été", "naïve", "x1"]
    items = [(i, " ".join(rnd.choices(vocabulary, k=rnd.randrange(8, 30)))) for i in range(12)]
    items += [(20, "w1 w2 w3"), (21, ""), (22, None), (23, items[0][1]), (24, "Only!")]
    texts = [None, "", "...", "W1, w2 - W3; w1 w2 w3 w2 w3", "w1 w2", "only"]
    for _ in range(60):
        parts = [" ".join(rnd.choices(vocabulary, k=rnd.randrange(30)))]
        body = (rnd.choice(items)[1] or "").upper().replace("É", "é").replace("Ï", "ï").split()
        start = rnd.randrange(6)
        parts += [", ".join(body[start : start + rnd.randrange(5, 25)]), "other words"]
        texts.append("\n".join(parts * rnd.randrange(1, 3)))
    return items, list(enumerate(texts))


@pytest.mark.parametrize(("block", "shard"), [(1 << 25, 1_000_000), (300, 50)])
def test_matches_full_scan(spark, block, shard):
    items, docs = tables()
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    df = spark.createDataFrame([(d, t, 0) for d, t in docs], "doc_id long, text string, n_words int")
    expected = {d: brute_force(t, items, 10) for d, t in docs}
    got = {r.doc_id: (r.n_words, r.n_hit, r.n_items, r.items_sha256, r.contaminated) for r in contamination(df, benchmark).collect()}
    assert got == expected
    text = dict(docs)
    for r in benchmark_hits(df, benchmark, block_bytes=block, shard_words=shard).collect():
        assert sum(len(words(text[r.doc_id][a:b])) for a, b in r.char_spans) == expected[r.doc_id][1]


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c"), (None, None)], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert [r.contaminated for r in contamination(docs, none).collect()] == [False, False]
    assert contamination(docs.limit(0), none).count() == 0


def test_phrase_index_counts_and_locates():
    rnd = np.random.default_rng(1)
    text = np.concatenate([np.append(0, rnd.integers(1, 4, rnd.integers(1, 30))) for _ in range(40)] + [[0]])
    index = PhraseIndex(text)
    phrases = np.array([[0, 0, a] for a in (1, 2, 3)] + [[0, a, b] for a in (1, 2, 3) for b in (1, 2, 3)] + [[3, 1, 2]])
    lengths = (phrases > 0).sum(axis=1)
    low, high = index.search(phrases, lengths)
    for phrase, n, a, b in zip(phrases, lengths, low, high, strict=True):
        expected = [i for i in range(len(text) - n + 1) if (text[i : i + n] == phrase[3 - n :]).all()]
        assert sorted(index.locate(np.arange(a, b)).tolist()) == expected
