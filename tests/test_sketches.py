"""Bounded-memory estimates against exact counts, within their stated error."""

import math

from pyspark.sql import functions as F

from clickguard.plans import archive, raw, sketches


def test_heavy_ips(spark, mid_dir):
    events = raw.parse_events(spark, mid_dir)
    n = events.count()
    exact = {r[0]: r[1] for r in events.groupBy("ip").count().collect()}
    got = {r[0]: r[1] for r in sketches.approx_heavy_ips(spark, mid_dir).collect()}
    assert {ip for ip, c in exact.items() if c >= 0.01 * n} <= set(got)
    assert all(exact[ip] >= 0.005 * n for ip in got)
    assert all(abs(got[ip] - exact[ip]) <= 0.001 * n for ip in got)


def test_hourly_ips(spark, odd_dir):
    exact = {r["hour"]: r for r in archive.hourly_bot_traffic(spark, odd_dir).collect()}
    est = sketches.approx_hourly_ips(spark, odd_dir).collect()
    assert len(est) == len(exact)
    ok = 0
    for r in est:
        e = exact[r["hour"]]
        assert r["events"] == e["events"]
        assert (r["flagged_ips_est"] == 0) == (e["flagged_ips"] == 0)
        good = all(abs(r[a] - e[b]) <= math.ceil(0.05 * e[b]) for a, b in (("ips_est", "ips"), ("flagged_ips_est", "flagged_ips")))
        ok += good
    assert ok >= 0.99 * len(est)


def test_window_categories(spark, odd_dir):
    exact = archive.window_metrics(spark, odd_dir).select("ip", "window_start", "categories", "amount")
    est = sketches.approx_window_categories(spark, odd_dir)
    j = est.join(exact, ["ip", "window_start"])
    assert j.count() == exact.count() == est.count()
    close = j.where(F.abs(F.col("categories_est") - F.col("categories")) <= F.ceil(0.1 * F.col("categories"))).count()
    assert close >= 0.99 * j.count()
    assert j.where("categories_est < 1").count() == 0
