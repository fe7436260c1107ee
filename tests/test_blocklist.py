"""The expiring blocklist against a plain-Python replay, and the lookups against SQL."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from clickguard.config import BlockPolicy
from clickguard.operators.blocklist import expiring_entries, merge_entries, within_entries
from clickguard.plans import blocklist as B
from tests import bruteforce
from tests.compare import assert_same


def _entries(spark, rows, ttl, batch_rows=None):
    df = spark.createDataFrame(rows, "ip string, s long").select("ip", F.timestamp_seconds("s").alias("t"))
    if batch_rows:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(batch_rows))
    try:
        out = expiring_entries(df, BlockPolicy(ttl))
        return sorted((r[0], r[1], r[2], r[3]) for r in out.select(
            "ip", F.unix_seconds("blocked_at"), F.unix_seconds("expires_at"), "hits").collect())
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_documented_example(spark):
    rows = [("a", s) for s in (0, 300, 599, 600, 900, 1300)]
    assert _entries(spark, rows, 600) == [("a", 0, 600, 3), ("a", 600, 1200, 2), ("a", 1300, 1900, 1)]


@pytest.mark.parametrize("batch_rows", [None, 7, 64])
def test_random_histories_match_replay(spark, batch_rows):
    # Made-up flag histories for the test.
    rng = random.Random(7)
    rows = []
    for ip in ("a", "b", "c", "d"):
        t = rng.randint(0, 500)
        for _ in range(400):
            t += rng.choice([0, 1, 5, 30, 200, 599, 600, 601, 1500])
            rows.append((ip, t))
    want = []
    by_ip = defaultdict(list)
    for ip, t in rows:
        by_ip[ip].append(t)
    for ip, times in by_ip.items():
        want += [(ip, s, s + 600, h) for s, h in bruteforce.expiring_entries(times, 600)]
    assert _entries(spark, rows, 600, batch_rows) == sorted(want)


@pytest.mark.parametrize("stretch", [1, 2, 5])
def test_an_ip_that_is_always_flagged_is_replayed_in_stretches(spark, monkeypatch, stretch):
    monkeypatch.setattr("clickguard.operators.blocklist.STRETCH", stretch)
    rng = random.Random(stretch)
    times = {ip: sorted(rng.sample(range(9_000), count)) for ip, count in (("all", 4_000), ("some", 90), ("few", 9))}
    want = [(ip, s, s + 60, h) for ip, seconds in times.items() for s, h in bruteforce.expiring_entries(seconds, 60)]
    assert _entries(spark, [(ip, t) for ip, seconds in times.items() for t in seconds], 60, 100) == sorted(want)


def test_intervals_cover_all_flagged_times(spark, odd_dir):
    flagged = B.flagged_times(spark, odd_dir)
    entries = B.replayed_entries(spark, odd_dir)
    assert within_entries(flagged, entries, "t", "left_anti").count() == 0
    hits = entries.agg(F.sum("hits")).first()[0]
    assert hits == flagged.count()


def test_merge_keeps_existing_and_covers_the_rest(spark, odd_dir):
    flagged = B.flagged_times(spark, odd_dir)
    existing = B.snapshot(spark, odd_dir)
    merged = merge_entries(flagged, existing)
    kept = merged.where("NOT is_new")
    assert kept.count() == existing.select("ip", "blocked_at", "expires_at").distinct().count()
    assert within_entries(flagged, merged, "t", "left_anti").count() == 0


def test_newly_blocked_are_replayed_entries_outside_the_snapshot(spark, odd_dir):
    new = B.newly_blocked(spark, odd_dir)
    replayed = B.replayed_entries(spark, odd_dir).select("ip", "blocked_at", "expires_at")
    assert new.join(replayed, ["ip", "blocked_at", "expires_at"], "left_anti").count() == 0
    starts = new.select("ip", "blocked_at")
    assert within_entries(starts, B.snapshot(spark, odd_dir), "blocked_at", "left_semi").count() == 0


def test_first_seen(spark, odd_dir):
    first = B.blocklist_first_seen(spark, odd_dir)
    per_ip = B.flagged_times(spark, odd_dir).groupBy("ip").agg(F.min("t").alias("first_flagged"))
    assert first.join(per_ip, ["ip", "first_flagged"], "left_anti").count() == 0


def test_coverage_counts(spark, odd_dir):
    cov = B.blocklist_coverage(spark, odd_dir)
    assert cov.where("covered > bot_events OR entries < 1").count() == 0


def test_active_at_matches_sql(spark, odd_dir):
    assert_same(B.blocklist_active_at(spark, odd_dir), odd_dir, B.BLOCKLIST_ACTIVE_AT_SQL)


def test_events_while_blocked_matches_sql(spark, odd_dir):
    assert_same(B.events_while_blocked(spark, odd_dir), odd_dir, B.EVENTS_WHILE_BLOCKED_SQL)
