"""Near-copies against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import pytest

from clickguard.llm.components import components
from clickguard.llm.near_copies import near_copies

WORDS = [f"w{i}" for i in range(400)]


def shingles(text: str | None, width: int) -> frozenset:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if len(words) < width:
        return frozenset([tuple(words)]) if words else frozenset()
    return frozenset(tuple(words[i : i + width]) for i in range(len(words) - width + 1))


def brute_force(docs: list[tuple], width: int) -> dict[int, tuple]:
    sets = {d: shingles(t, width) for d, t in docs}
    root = {d: d for d in sets}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    ids = sorted(sets)
    for i, a in enumerate(ids):
        for b in ids[i + 1 :]:
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {d: (len(sets[d]), find(d), find(d) == d) for d in ids}


def texts() -> list[tuple]:
    """Made-up texts: a family of near-copies with a varying share of changed words, exact copies and odd ones."""
    rnd = random.Random(3)
    base = [rnd.choice(WORDS) for _ in range(150)]
    out: list[str | None] = []
    for k in range(70):
        words = list(base)
        for _ in range(k // 5):
            words[rnd.randrange(len(words))] = f"x{rnd.random()}"
        out.append(" ".join(words))
    out += [" ".join(rnd.choice(WORDS) for _ in range(rnd.randrange(1, 60))) for _ in range(80)]
    out += [None, "", " \n\t", "One", "one", "one two", "ONE\vtwo", "Été été", "été été", "a b a b a b", "a b a b"]
    out += out[70:90] + [out[75].upper()]
    return list(enumerate(out))


@pytest.mark.parametrize("block", [4096, 16])
def test_matches_all_pairs(spark, block):
    docs = texts()
    df = spark.createDataFrame([(d, t, "clash", 1) for d, t in docs], "doc_id long, text string, component string, rep int")
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_copies(df, shingle=2, block=block).collect()}
    assert got == brute_force(docs, 2)


def test_nulls_repeats_and_empty_tables(spark):
    rows = [(None, "a b c d e f"), (1, "a b c d e f"), (1, "a b c d e f"), (2, None), (None, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(near_copies(df).collect(), key=str)
    assert [(r.doc_id, r.component_id, r.kept) for r in got] == [(1, 1, True), (1, 1, True), (2, 2, True), (None, None, True), (None, None, True)]
    assert near_copies(df.limit(0)).count() == 0


def test_components_of_long_paths(spark):
    edges = [(i, i + 1) for i in range(0, 60)] + [(100, 103), (103, 101), (None, 5), (7, 7)]
    got = {r.node: r.component for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(61)} | {100: 100, 101: 100, 103: 100} or got == {i: 0 for i in range(1, 61)} | {101: 100, 103: 100}
