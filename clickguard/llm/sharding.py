"""Shards by a consistent-hash ring with virtual nodes and bounded loads.

A row belongs to the first virtual node clockwise from its key's place on the ring. Rows
that overflow a full shard continue clockwise to the next virtual node whose shard has
room. Only counts for each arc of the ring, a table bounded by its nodes, are looked at
together; the rows are placed by joins.
"""

from __future__ import annotations

import hashlib
import json
from bisect import bisect_left
from collections import deque

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickguard.llm.rows import numbered, settings_table

NODES_PER_SHARD = 32


def ring_nodes(shards: int, nodes: int, places: int) -> list[tuple[int, int]]:
    """Sorted ``(place, shard)`` of all virtual nodes. A taken place moves a node one on."""
    ring: dict[int, int] = {}
    for shard in range(shards):
        for node in range(nodes):
            place = int.from_bytes(hashlib.blake2b(f"{shard}/{node}".encode(), digest_size=8).digest()) % places
            while place in ring:
                place = (place + 1) % places
            ring[place] = shard
    return sorted(ring.items())


def fill(owners: list[int], counts: list[int], room: list[int]) -> list[dict]:
    """Deal the rows of each arc to shards: to its own while there is room, the rest clockwise."""
    dealt, room = [], list(room)

    def give(arc: int, start: int, stop: int, shard: int) -> int:
        taken = min(stop - start, room[shard])
        if taken:
            dealt.append({"arc": arc, "first": start, "until": start + taken, "shard": shard})
            room[shard] -= taken
        return start + taken

    over = [give(arc, 0, counts[arc], owner) for arc, owner in enumerate(owners)]
    moving: deque[tuple[int, int]] = deque()
    for lap in range(2):
        for arc, owner in enumerate(owners):
            while moving and room[owner]:
                at, start = moving.popleft()
                start = give(at, start, counts[at], owner)
                if start < counts[at]:
                    moving.appendleft((at, start))
            if lap == 0 and over[arc] < counts[arc]:
                moving.append((arc, over[arc]))
    return dealt


def capacities(rows: int, shards: int, slack: float) -> list[int]:
    """The most rows of each shard: without slack, their counts differ by one at most."""
    if slack > 0:
        return [-int(-rows * (1 + slack) // shards)] * shards
    return [rows // shards + (shard < rows % shards) for shard in range(shards)]


def shards_of(rows: DataFrame, key: list[Column | str], shards: int = 40, slack: float = 0.0, nodes: int = NODES_PER_SHARD, order: tuple[str, str] | None = None) -> DataFrame:
    """``rows`` with ``shard`` (from 0) and ``slot``, gapless from 0 in each shard.

    ``key`` should tell rows apart: rows of one key share a place on the ring. ``slack`` is
    the share by which a shard may exceed the mean; more slack moves fewer rows when shards
    are added. Slots follow ``order``, a non-null column that splits the rows into many parts
    and one that orders each part; without it, the ring. Keys may be null. Columns named
    ``shard`` and ``slot`` are replaced. Pass narrow rows: they are shuffled several times.
    """
    spark = rows.sparkSession
    places = 1 << (4 * shards * nodes).bit_length()
    ring = ring_nodes(shards, nodes, places)
    starts = [place for place, _ in ring]
    arcs = json.dumps([bisect_left(starts, place) % len(ring) for place in range(places)])
    rows = rows.drop("shard", "slot")
    ordering = [F.col(name).alias(own) for name, own in zip(order or (), ("_part", "_within"))]
    placed = rows.select(F.struct("*").alias("_doc"), F.xxhash64(*key).alias("_at"), *ordering)
    placed = placed.withColumn("_place", F.pmod("_at", F.lit(places)).cast("int"))
    placed = placed.withColumn("_arc", F.element_at(F.from_json(F.lit(arcs), "array<int>"), F.col("_place") + 1))
    counts = [0] * len(ring)
    for arc, count in placed.groupBy("_arc").count().collect():
        counts[arc] = count
    dealt = fill([shard for _, shard in ring], counts, capacities(sum(counts), shards, slack))
    table = settings_table(spark, dealt, "arc: int, first: long, until: long, shard: int")
    ranked = numbered(placed, "_arc", "_place", ["_at"], "_rank")
    found = ranked.join(F.broadcast(table), (F.col("_arc") == F.col("arc")) & (F.col("_rank") >= F.col("first")) & (F.col("_rank") < F.col("until")))
    part, within = ("_part", "_within") if order else ("_place", "_at")
    return numbered(found, "shard", part, [within, "_at"], "slot").select("_doc.*", "shard", "slot")
