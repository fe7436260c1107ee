"""Connected components of an edge table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickguard.session import materialize


def _towards_minimum(edges: DataFrame) -> DataFrame:
    """Link every neighbour of a node, and the node, to the least of them. Minimums are
    partial aggregates, so a node with very many neighbours is not gathered in one task."""
    least = edges.groupBy("u").agg(F.min("v").alias("least"))
    least = least.select("u", F.least("u", "least").alias("least"))
    return edges.join(least, "u").select("u", "v", "least")


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.hash("u", "v").cast("long"))).first())


def components(edges: DataFrame) -> DataFrame:
    """Node and component, the least node that is reachable, for an edge table ``(a, b)``.

    Each round first links larger neighbours to the least neighbour, then smaller ones,
    until the edges no longer change; the count of rounds grows with the logarithm of the
    longest path. Edges are written once a round, which cuts the lineage. Edges with a null
    end and loops are ignored; nodes without an edge are not returned.
    """
    links = edges.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    links = materialize(links, "links")
    before = _state(links)
    while True:
        both = links.unionAll(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        up = _towards_minimum(both).where("v > u").select(F.col("v").alias("u"), F.col("least").alias("v"))
        down = _towards_minimum(up.where("u <> v").distinct())
        down = down.select(F.col("v").alias("u"), F.col("least").alias("v")).unionAll(down.select("u", F.col("least").alias("v")))
        links = materialize(down.where("u <> v").distinct(), "links")
        state = _state(links)
        if state == before:
            return links.select(F.col("u").alias("node"), F.col("v").alias("component"))
        before = state
