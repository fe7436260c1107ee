"""Laws of the shards and of the mixed order."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from clickguard.llm.mixing import LANES, cycle, mixed, schedule, whole_parts
from clickguard.llm.sharding import capacities, fill, ring_nodes, shards_of


@pytest.mark.parametrize("slack", [0.0, 0.1])
def test_shards_are_gapless_and_bounded(spark, slack):
    rows = [(i % 900 if i % 3 else None, f"s{i}", 5) for i in range(1_003)] + [(1, "same", 5)] * 200
    df = spark.createDataFrame(rows, "doc_id long, source string, shard int")
    got = shards_of(df, ["doc_id", "source"], shards=7, slack=slack).collect()
    slots = defaultdict(list)
    for r in got:
        slots[r.shard].append(r.slot)
    assert Counter((r.doc_id, r.source) for r in got) == Counter((d, s) for d, s, _ in rows)
    assert all(sorted(x) == list(range(len(x))) for x in slots.values())
    sizes = [len(slots[s]) for s in range(7)]
    assert max(sizes) - min(sizes) <= 1 if not slack else max(sizes) <= -(-1_203 * 1.1 // 7)
    assert shards_of(df.limit(0), ["doc_id"], shards=7).count() == 0


def test_overflow_goes_clockwise_and_few_rows_move():
    ring = ring_nodes(5, 8, 1024)
    counts = [10 + 40 * (i % 9 == 0) for i in range(len(ring))]
    total = sum(counts)
    home = [shard for _, shard in ring]
    dealt = fill(home, counts, capacities(total, 5, 0.0))
    assert sum(x["until"] - x["first"] for x in dealt) == total
    loose = fill(home, counts, capacities(total, 5, 9.0))
    assert all(x["shard"] == home[x["arc"]] for x in loose)


def test_cycle_keeps_every_source_within_one_block():
    quotas = {0: 500, 1: 333, 2: 100, 3: 66, 4: 1}
    slots = cycle(quotas)
    owner = {slot: lane for lane, x in slots.items() for slot in x}
    assert sorted(owner) == list(range(1_000))
    seen = Counter()
    for now in range(1_000):
        seen[owner[now]] += 1
        assert all(abs(seen[lane] - quota * (now + 1) / 1_000) < 1 for lane, quota in quotas.items())


def test_schedule_uses_every_slot_once():
    blocks, quotas = {0: 90, 1: 7, 2: 33, 3: 1}, {0: 5, 1: 3, 2: 2, 3: 9}
    slots = []
    for x in schedule(blocks, quotas):
        quota = quotas[x["lane"]]
        slots += [x["base"] + k // quota * x["length"] + x["slots"][k % quota] for k in range(x["until"] - x["first"])]
    assert sorted(slots) == list(range(sum(blocks.values())))


def test_mixed_keeps_all_rows_and_follows_targets(spark):
    rows = [(i, "big" if i % 2 else f"s{i % 7}" if i % 5 else None, "clash") for i in range(2_000)] + [(7, "big", "clash")] * 3
    df = spark.createDataFrame(rows, "doc_id long, source string, lane string")
    got = sorted(mixed(df, block_rows=4).collect(), key=lambda r: (r.slot, r.place))
    assert Counter((r.doc_id, r.source) for r in got) == Counter((d, s) for d, s, _ in rows)
    assert all(r.release <= r.slot < r.deadline for r in got)
    assert len({(r.slot, r.place) for r in got}) == len(got)
    first = [r for r in got if r.slot < 40]
    for lane, target in {(r.lane, r.target) for r in first}:
        assert abs(len({r.slot for r in first if r.lane == lane}) - 40 * target) < 1
    given = mixed(df, weights={"big": 3.0, "s1": 1.0}, block_rows=4)
    assert given.count() == len(rows)
    assert mixed(df.limit(0)).count() == 0


def worst_deviation(got, targets, block_rows):
    """The most that a source's rows in the first slots differ from its target, in blocks, while no source has run out."""
    left = Counter(r.source for r in got)
    seen, slots, worst = Counter(), 0, 0.0
    for r in sorted(got, key=lambda r: (r.slot, r.place)):
        seen[r.source] += 1
        if sum(seen.values()) % block_rows == 0:
            slots += 1
            worst = max(worst, *(abs(seen[s] / block_rows - slots * t) for s, t in targets.items()))
        if seen[r.source] == left[r.source]:
            return worst, slots
    return worst, slots


def test_two_hundred_sources_stay_within_one_block_of_given_targets(spark):
    targets = {f"s{i}": 0.0004 if i < 50 else 0.0062 if i < 150 else 0.0072 for i in range(200)}
    assert sum(targets.values()) == pytest.approx(1)
    rows = [(i, s) for s, t in targets.items() for i in range(round(t * 20_000) + 2)]
    got = mixed(spark.createDataFrame(rows, "doc_id long, source string"), weights=targets, block_rows=1).collect()
    worst, slots = worst_deviation(got, targets, 1)
    assert worst < 1 and slots > 19_000


def test_parts_are_exact_where_they_can_be():
    assert whole_parts({0: 0.6004, 1: 0.3992, 2: 0.0004}) == {0: 1501, 1: 998, 2: 1}
    assert whole_parts({0: 3.0, 1: 1 / 3}) == {0: 9, 1: 1}
    rounded = whole_parts({0: 2**0.5, 1: 1e-9})
    assert rounded == {0: 20_000, 1: 1}


def test_more_sources_than_lanes_all_keep_their_weights(spark):
    sources = [f"s{i}" for i in range(LANES + 300)]
    weights = {s: 3.0 if i >= LANES + 200 else 1.0 for i, s in enumerate(sources)}
    rows = [(k, s) for i, s in enumerate(sources) for k in range(12)] + [(k, None) for k in range(3)]
    got = mixed(spark.createDataFrame(rows, "doc_id long, source string"), weights=weights, block_rows=1).collect()
    assert Counter((r.doc_id, r.source) for r in got) == Counter(rows)
    assert len({r.slot for r in got}) == len(rows)
    half = Counter(r.source for r in got if r.slot < sum(weights.values()) * 2)
    assert all(abs(half[s] - 2 * w) <= 2 for s, w in weights.items())
    with pytest.raises(ValueError, match="positive"):
        mixed(spark.createDataFrame(rows, "doc_id long, source string"), weights={"s1": 0.0})


def test_rows_may_have_any_other_columns(spark):
    names = ["name", "first", "until", "base", "length", "quota", "slots", "arc", "n", "_weight", "_cell", "_rank"]
    df = spark.createDataFrame([(i, f"s{i % 3}", *names) for i in range(50)], ["doc_id", "source", *names])
    for got in (mixed(df, block_rows=2), shards_of(df, ["doc_id"], 4)):
        assert got.columns[: len(df.columns)] == df.columns
        assert {tuple(r) for r in got.select(*df.columns).collect()} == {tuple(r) for r in df.collect()}


def test_one_more_shard_moves_few_rows(spark):
    df = spark.range(20_000).withColumnRenamed("id", "doc_id")
    before, after = ({r.doc_id: r.shard for r in shards_of(df, ["doc_id"], n, slack=0.2).collect()} for n in (10, 11))
    moved = sum(before[i] != after[i] for i in before)
    assert moved < 20_000 * 0.25
