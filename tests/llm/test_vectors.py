"""Vector codes and best matches against plain versions."""

from __future__ import annotations

import math

import numpy as np
import pytest

from clickguard.llm.part_codes import part_codes
from clickguard.llm.top_matches import top_matches

SCHEMA = "vec_id long, embedding array<double>, query string, label int"


def random_rows(count: int, width: int, seed: int) -> list[tuple]:
    random = np.random.default_rng(seed)
    rows = [(i, (random.normal(size=width) / 4).tolist(), "x", i % 3) for i in range(count)]
    common = rows[1][1]
    rows += [(count + i, common, "x", 0) for i in range(count // 3)]
    rows += [(-1, None, "x", 0), (-2, [0.1, None], "x", 0), (-3, [math.nan] * width, "x", 0), (-4, [math.inf] * width, "x", 0)]
    return rows


def whole(vector: list[float], scale: int) -> list[int]:
    return [math.floor(scale * x) for x in vector]


def usable(rows: list[tuple]) -> list[tuple]:
    return [r for r in rows if r[1] is not None and all(x is not None and math.isfinite(x) for x in r[1])]


def plain_matches(rows: list[tuple], queries: list[tuple], k: int) -> list[tuple]:
    held = [(r[0], whole(r[1], 1024)) for r in usable(rows) if r[0] is not None]
    out = []
    for query, vector in [(r[0], whole(r[1], 1024)) for r in usable(queries) if r[0] is not None]:
        scores = sorted((-sum(a * b for a, b in zip(vector, other)), i) for i, other in held if i != query)
        out += [(query, rank + 1, i, -score) for rank, (score, i) in enumerate(scores[:k])]
    return sorted(out)


def plain_codes(rows: list[tuple], places: int, entries: int, rounds: int) -> dict[int, tuple[list[int], int]]:
    vectors = {r[0]: whole(r[1], 256) for r in usable(rows)}
    width = len(next(iter(vectors.values()))) // places
    cut = {i: [v[p * width : (p + 1) * width] for p in range(places)] for i, v in vectors.items()}
    books = [[cut[i][p] for i in sorted(cut)[:entries]] for p in range(places)]

    def nearest(part: list[int], book: list[list[int]]) -> tuple[int, int]:
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), j) for j, entry in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            members: dict[int, list] = {}
            for parts in cut.values():
                members.setdefault(nearest(parts[p], book)[1], []).append(parts[p])
            books[p] = [[sum(x) // len(x) for x in zip(*members[j])] if j in members else entry for j, entry in enumerate(book)]
    found = {i: [nearest(parts[p], books[p]) for p in range(places)] for i, parts in cut.items()}
    return {i: ([j for _, j in best], sum(d for d, _ in best)) for i, best in found.items()}


def test_matches_equal_a_plain_search(spark):
    rows = random_rows(150, 8, 3)
    df = spark.createDataFrame(rows, SCHEMA).repartition(5)
    queries = [r for r in rows if r[0] % 7 == 0]
    found = top_matches(df, spark.createDataFrame(queries, SCHEMA), k=4)
    assert sorted(map(tuple, found.collect())) == plain_matches(rows, queries, 4)


def test_sparse_and_large_components(spark):
    random = np.random.default_rng(5)
    rows = [(i, (random.integers(-9000, 9000, 12) * (random.random(12) < 0.1)).astype(float).tolist(), None, None) for i in range(80)]
    df = spark.createDataFrame(rows, SCHEMA)
    assert sorted(map(tuple, top_matches(df, df, k=3).collect())) == plain_matches(rows, rows, 3)


def test_odd_rows_of_a_search(spark):
    rows = [(1, [1.0, 2.0], None, None), (1, [1.0, 2.0], None, None), (2, [], None, None), (3, [0.5], None, None), (None, [9.0], None, None)]
    df = spark.createDataFrame(rows, SCHEMA)
    assert sorted(map(tuple, top_matches(df, df).collect())) == plain_matches(rows, rows, 10)
    empty = df.where("false")
    assert top_matches(empty, df).count() == 0 and top_matches(df, empty).count() == 0


@pytest.mark.parametrize("rounds", [0, 2, 6])
def test_codes_equal_plain_k_means(spark, rounds):
    rows = random_rows(400, 8, 11)
    codes, books = part_codes(spark.createDataFrame(rows, SCHEMA).repartition(3), keep=("query", "label"), places=4, entries=16, rounds=rounds)
    found = {r.vec_id: (r.code, r.error) for r in codes.collect()}
    assert found == plain_codes(rows, 4, 16, rounds)
    assert books.shape == (4, 16, 2)


def test_odd_rows_of_codes(spark):
    rows = [(1, [1.0, 2.0, 3.0], "a", 1), (1, [1.0, 2.0, 3.0], "a", 1), (2, [], "a", 1), (None, [0.5], None, None)]
    df = spark.createDataFrame(rows, SCHEMA)
    codes, books = part_codes(df, keep=("label",), places=2)
    assert sorted((r.vec_id or 0, r.kept.label, r.error) for r in codes.collect()) == [(0, None, 0), (1, 1, 0), (1, 1, 0), (2, 1, 0)]
    assert books.shape == (2, 4, 2)
    assert part_codes(df.where("false"))[0].count() == 0
