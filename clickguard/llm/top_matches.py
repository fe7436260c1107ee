"""The exact best matches of query vectors among all rows, by inner product.

A component number is a term, and its value a weight. Tasks invert each batch of rows into
postings: for every term, the rows that hold it and their weights. A query is then answered
term at a time. Each of its terms adds its weighted postings to one dense array with a score
for every row of the batch. A partition step selects the best of them, and the selections of
all batches and tasks are merged. Every row is scored, so no match is missed.

Queries go to the tasks in blocks of limited size, and rows are read where they are stored.
Only selections are shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickguard.llm.rows import with_place
from clickguard.llm.vectors import components, whole_vectors
from clickguard.session import fresh_dir, materialize

#: Components of the queries that are sent to the tasks at a time.
BLOCK = 1 << 22
#: Postings that hold at least this share of the rows are kept as a column of all rows.
DENSE = 0.25
_NONE = np.iinfo(np.int64).min


@dataclass
class Queries:
    """A block of queries: ids, components and where each query begins."""

    ids: np.ndarray
    weights: np.ndarray
    first: np.ndarray


def postings(weights: np.ndarray, first: np.ndarray, kind: type) -> list[tuple[np.ndarray | slice, np.ndarray]]:
    """For each term, which rows hold it and with what weight."""
    lengths = np.diff(first)
    count = len(lengths)
    term = np.arange(len(weights)) - np.repeat(first[:-1], lengths)
    row = np.repeat(np.arange(count), lengths)
    held = np.flatnonzero(weights)
    held = held[np.argsort(term[held], kind="stable")]
    out = []
    for part in np.split(held, np.cumsum(np.bincount(term[held]))[:-1]):
        rows, values = row[part], weights[part].astype(kind)
        if len(part) >= DENSE * count:
            column = np.zeros(count, kind)
            column[rows] = values
            rows, values = slice(None), column
        out.append((rows, values))
    return out


def _longest(weights: np.ndarray, first: np.ndarray) -> float:
    """The greatest Euclidean length of the vectors."""
    squares = np.concatenate(([0.0], np.cumsum(weights.astype(float) ** 2)))
    return float(np.sqrt(np.diff(squares[first]).max(initial=0)))


def _best_of(scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores, the earlier place first among equal ones."""
    if len(scores) <= k:
        return np.arange(len(scores))
    least = np.partition(scores, len(scores) - k)[len(scores) - k]
    above = np.flatnonzero(scores > least)
    return np.concatenate((above, np.flatnonzero(scores == least)[: k - len(above)]))


def _matches(sent: Broadcast, k: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries: Queries = sent.value
        count, reach = len(queries.ids), _longest(queries.weights, queries.first)
        best = np.full((count, k), _NONE)
        whose = np.full((count, k), np.iinfo(np.int64).max)
        for batch in batches:
            ids = batch.column(0).to_numpy()
            order = np.argsort(ids, kind="stable")
            ids = ids[order]
            weights, first = components(batch.column(1).take(pa.array(order)))
            # The product of two lengths bounds every partial sum.
            kind = np.int32 if reach * _longest(weights, first) < 2**31 - 1 else np.int64
            lists = postings(weights, first, kind)
            own = np.searchsorted(ids, queries.ids, "left"), np.searchsorted(ids, queries.ids, "right")
            found, at = np.full((count, k), _NONE), np.full((count, k), np.iinfo(np.int64).max)
            scores, product = np.empty(len(ids), kind), np.empty(len(ids), kind)
            for i in range(count):
                scores[:] = 0
                for (rows, values), weight in zip(lists, queries.weights[queries.first[i] : queries.first[i + 1]].astype(kind)):
                    if weight and isinstance(rows, slice):
                        np.multiply(values, weight, out=product)
                        np.add(scores, product, out=scores)
                    elif weight:
                        scores[rows] += values * weight
                others = scores
                if own[0][i] < own[1][i]:
                    others = np.delete(scores, slice(own[0][i], own[1][i]))
                places = _best_of(others, k)
                found[i, : len(places)] = others[places]
                at[i, : len(places)] = ids[places + np.where(places >= own[0][i], own[1][i] - own[0][i], 0)]
            best, whose = np.hstack((best, found)), np.hstack((whose, at))
            ranked = np.lexsort((whose, ~best))[:, :k]
            best, whose = np.take_along_axis(best, ranked, 1), np.take_along_axis(whose, ranked, 1)
        query, rank = np.nonzero(best != _NONE)
        yield pa.RecordBatch.from_arrays(
            [pa.array(query), pa.array(queries.ids[query]), pa.array(whose[query, rank]), pa.array(best[query, rank])],
            ["query", "query_id", "vec_id", "score"],
        )

    return run


def top_matches(rows: DataFrame, queries: DataFrame, vector: str = "embedding", k: int = 10, scale: int = 1024) -> DataFrame:
    """For each row of ``queries``, its ``k`` best matches in ``rows`` as ``query_id, rank, vec_id, score``.

    Both tables hold ``vec_id`` and the vector; other columns are ignored. Components count as
    ``floor(scale * x)``, a score is the inner product of these, and equal scores rank by the
    smaller ``vec_id``. A row with the id of the query is not a match of it. Vectors of different
    lengths are compared as if the shorter one went on with zeros; an empty one scores 0.

    Rows without an id, without a vector, or with a null or non-finite component take no part.
    A repeated row is a match each time, and a repeated query gets its matches each time. With
    fewer than ``k`` other rows, all of them are returned.
    """
    spark = rows.sparkSession
    known = F.col("vec_id").isNotNull()
    stored = whole_vectors(rows.select(F.col("vec_id").cast("long"), vector).where(known), vector, scale)
    _, asked = with_place(queries)
    asked = asked.select(F.col("vec_id").cast("long"), vector, F.xxhash64("_file", "_row").alias("_place")).where(known)
    asked = materialize(whole_vectors(asked, vector, scale), "queries")
    blocks = 1 + (asked.agg(F.sum(F.size(vector))).first()[0] or 0) // BLOCK
    found = fresh_dir(spark, "matches")
    for block in range(blocks):
        table = asked.where(F.pmod("_place", F.lit(blocks)) == block).select("vec_id", vector).toArrow()
        weights, first = components(table.column(1).combine_chunks())
        sent = spark.sparkContext.broadcast(Queries(table.column(0).to_numpy(), weights, first))
        best = stored.mapInArrow(_matches(sent, k), "query long, query_id long, vec_id long, score long")
        _ranked(best, k).write.parquet(f"{found}/block={block}")
        sent.destroy()
    return spark.read.parquet(found).select("query_id", "rank", "vec_id", "score")


def _ranked(matches: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    return matches.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
