"""Mixing sources to target weights by proportionate-fair scheduling.

Each source is cut into blocks. From its weight, block ``k`` of a source gets a release time
``floor(k / weight)`` and a deadline ``ceil((k + 1) / weight)``; among released blocks, the
earliest deadline goes first. At any point, a source then deviates from its target by less
than one block. When a source runs out, the others go on by their renewed shares.

The schedule repeats after as many slots as the weights have parts, so one cycle for each
set of remaining sources is worked out ahead, and blocks find their slots by a join. Where
there are very many sources, the smallest share a lane, in which their blocks are sorted by
the middles of their own release times and deadlines.
"""

from __future__ import annotations

import heapq
import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickguard.llm.rows import numbered, settings_table, with_place
from clickguard.session import materialize

BLOCK_ROWS = 16
#: Most slots of a cycle: weights that need more parts are rounded to this many.
PARTS = 20_000
LANES = 256
CELLS = 1_024
SPANS = "_lane: int, first: long, until: long, base: long, length: long, quota: long, slots: array<int>"


def whole_parts(weights: dict[int, float]) -> dict[int, int]:
    """The weights as whole numbers: exactly, or rounded if their sum would exceed ``PARTS``."""
    exact = {lane: Fraction(w).limit_denominator(1_000_000) for lane, w in weights.items()}
    unit = math.lcm(*(w.denominator for w in exact.values()))
    parts = {lane: int(w * unit) for lane, w in exact.items()}
    common, total = math.gcd(*parts.values()), sum(weights.values())
    if all(parts.values()) and sum(parts.values()) <= PARTS * common:
        return {lane: n // common for lane, n in parts.items()}
    return {lane: max(1, round(PARTS * w / total)) for lane, w in weights.items()}


def cycle(quotas: dict[int, int]) -> dict[int, list[int]]:
    """The slots of each source in one cycle, by earliest deadline among released blocks."""
    length, slots = sum(quotas.values()), {lane: [] for lane in quotas}
    waiting = [(0, -(-length // quota), lane) for lane, quota in quotas.items()]
    heapq.heapify(waiting)
    ready: list[tuple[int, int]] = []
    for now in range(length):
        while waiting and waiting[0][0] <= now:
            _, deadline, lane = heapq.heappop(waiting)
            heapq.heappush(ready, (deadline, lane))
        _, lane = heapq.heappop(ready)
        slots[lane].append(now)
        k, quota = len(slots[lane]), quotas[lane]
        if k < quota:
            heapq.heappush(waiting, (k * length // quota, -(-(k + 1) * length // quota), lane))
    return slots


def schedule(blocks: dict[int, int], quotas: dict[int, int]) -> list[dict]:
    """For each lane and span of its blocks: where their slots begin, and the cycle they follow."""
    done, base, out = dict.fromkeys(blocks, 0), 0, []
    while left := {lane: n - done[lane] for lane, n in blocks.items() if n > done[lane]}:
        slots = cycle({lane: quotas[lane] for lane in left})
        length = sum(quotas[lane] for lane in left)
        end = min((n - 1) // quotas[lane] * length + slots[lane][(n - 1) % quotas[lane]] + 1 for lane, n in left.items())
        for lane in left:
            taken = end // length * quotas[lane] + sum(slot < end % length for slot in slots[lane])
            if taken:
                out.append({"lane": lane, "first": done[lane], "until": done[lane] + taken, "base": base, "length": length, "quota": quotas[lane], "slots": slots[lane][:taken]})
            done[lane] += taken
        base += end
    return out


def by_own_times(rows: DataFrame, block_rows: int) -> DataFrame:
    """Number the rows of many small sources together. Each source is cut into blocks, and a
    block's place follows from the middle of its release time and deadline by ``_weight``."""
    ranked = numbered(rows.withColumn("_source", F.xxhash64("source", F.col("source").isNull())), "_source", "_cell", ["_at"], "_own")
    due = (F.floor(F.col("_own") / block_rows) + 0.5) / F.col("_weight")
    _, placed = with_place(materialize(ranked.withColumn("_due", due).orderBy("_due", "_source", "_own"), "small-sources"))
    return numbered(placed, "lane", "_file", ["_row"], "_rank")


def mixed(rows: DataFrame, weights: dict[str | None, float] | None = None, evenness: float = 0.5, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``rows`` in an order in which every stretch holds the sources by their target weights.

    Adds ``lane``, ``target`` (its weight), ``block`` (its number in the lane), ``release`` and
    ``deadline``, ``slot`` (when the block is due) and ``place`` (within the block); order by
    slot and place. Every row stays and comes once. Columns of these names are replaced.

    ``weights`` gives the targets, which are positive; a source without one has the least of
    them. By default a source's weight is its count of rows to the power 1 - ``evenness``. Null is
    a source of its own. Targets are exact if they have at most ``PARTS`` parts together, or else
    rounded to that. Sources have lanes of their own, those with given weights and the largest
    first; from the ``LANES``-th on they share the last one, sorted by their own weights.
    Rows are dealt to blocks by a hash, so pass narrow rows with a column that tells them apart.
    """
    if weights and min(weights.values()) <= 0:
        raise ValueError("target weights must be positive")
    spark = rows.sparkSession
    rows = rows.drop("lane", "target", "block", "release", "deadline", "slot", "place")
    docs = rows.select(F.struct("*").alias("_doc"), F.col("source").cast("string").alias("source"), F.xxhash64(*rows.columns).alias("_at"))
    docs = materialize(docs.withColumn("_cell", F.pmod("_at", F.lit(CELLS))), "sources")

    same = F.col("source").eqNullSafe(F.col("_name"))
    given = settings_table(spark, [{"_name": name, "_given": w} for name, w in (weights or {}).items()], "_name: string, _given: double")
    sizes = docs.groupBy("source").agg(F.count(F.lit(1)).alias("n")).join(F.broadcast(given), same, "left").drop("_name")
    other = F.lit(float(min(weights.values()))) if weights else F.pow("n", F.lit(1 - evenness))
    sizes = materialize(sizes.withColumn("_weight", F.coalesce("_given", other)), "source-sizes")
    first = sizes.orderBy(F.col("_given").isNull(), F.desc("n"), F.asc_nulls_first("source")).limit(LANES - 1).collect()
    lanes = F.broadcast(settings_table(spark, [{"_name": r["source"], "lane": i} for i, r in enumerate(first)], "_name: string, lane: int"))
    small = sizes.join(lanes, same, "left_anti").select(F.col("source").alias("_name"), "n", "_weight")
    counts, weight = ({i: r[c] for i, r in enumerate(first)} for c in ("n", "_weight"))

    ranked = numbered(docs.join(lanes, same), "lane", "_cell", ["_at"], "_rank").select("_doc", "lane", "_rank")
    total = small.agg(F.sum("n").alias("n"), F.sum("_weight").alias("weight")).first()
    if total["n"]:
        counts[LANES - 1], weight[LANES - 1] = total
        shared = by_own_times(docs.join(small.drop("n"), same).withColumn("lane", F.lit(LANES - 1)), block_rows)
        ranked = ranked.unionByName(shared.select("_doc", "lane", "_rank"))

    spans = schedule({lane: -(-n // block_rows) for lane, n in counts.items()}, whole_parts(weight))
    table = settings_table(spark, [{"_lane": span.pop("lane"), **span} for span in spans], SPANS)
    ranked = ranked.withColumn("block", F.floor(F.col("_rank") / block_rows)).withColumn("place", (F.col("_rank") % block_rows).cast("int"))
    due = ranked.join(F.broadcast(table), (F.col("lane") == F.col("_lane")) & (F.col("block") >= F.col("first")) & (F.col("block") < F.col("until")))
    k = F.col("block") - F.col("first")
    return due.select(
        "_doc.*",
        "lane",
        (F.col("quota") / F.col("length")).alias("target"),
        "block",
        (F.col("base") + F.floor(k * F.col("length") / F.col("quota"))).alias("release"),
        (F.col("base") + F.ceil((k + 1) * F.col("length") / F.col("quota"))).alias("deadline"),
        (F.col("base") + F.floor(k / F.col("quota")) * F.col("length") + F.element_at("slots", (k % F.col("quota") + 1).cast("int"))).alias("slot"),
        "place",
    )
