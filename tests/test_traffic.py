"""Panes, visits, cube and reach against plain SQL over the same tables."""

from __future__ import annotations

import random

import pytest

from clickguard.config import WindowSpec
from clickguard.operators.metrics import window_metrics
from clickguard.operators.panes import merged_windows, pane_counts, peaks
from clickguard.operators.visits import visits
from clickguard.plans import traffic
from tests.compare import assert_same, duck, spark_rows


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("query", ["daily_peaks", "ip_visits", "traffic_cube"])
def test_queries_equal_sql(spark, request, folder, query):
    data_dir = request.getfixturevalue(folder)
    assert_same(getattr(traffic, query)(spark, data_dir), data_dir, getattr(traffic, f"{query.upper()}_SQL"))


def made_events(spark, count: int = 400, span: int = 9_000):
    random.seed(count)
    rows = [(random.choice("ab"), random.randrange(span), random.randrange(4), random.choice(["click", "view", "x"])) for _ in range(count)]
    events = spark.createDataFrame(rows, "ip string, t long, category_id int, event_type string")
    return rows, events.selectExpr("timestamp_seconds(t) AS event_time", "category_id", "ip", "event_type")


@pytest.mark.parametrize("size,slide", [(600, 300), (900, 300), (700, 300), (3600, 60), (60, 60)])
def test_windows_from_panes_equal_windows_from_events(spark, size, slide):
    _, events = made_events(spark)
    spec = WindowSpec(size, slide)
    assert spark_rows(merged_windows(pane_counts(events, spec), spec)) == spark_rows(window_metrics(events, spec))


@pytest.mark.parametrize("size,slide", [(600, 300), (3600, 60)])
def test_peaks_equal_the_best_of_all_windows(spark, size, slide):
    _, events = made_events(spark, 60, 20_000)
    spec = WindowSpec(size, slide)
    best: dict[str, list] = {}
    for row in window_metrics(events, spec).collect():
        best.setdefault(row.ip, []).append((-row.amount, row.window_start, row.categories))
    want = sorted((ip, -min(rows)[0], min(rows)[1], max(r[2] for r in rows)) for ip, rows in best.items())
    assert sorted(map(tuple, peaks(pane_counts(events, spec), spec).collect())) == want


def test_visits_cross_stretches_of_time(spark, monkeypatch):
    monkeypatch.setattr("clickguard.operators.visits.STRETCH", 50)
    rows, events = made_events(spark, 120, 9_000)
    want = []
    for ip in "ab":
        times = sorted(t for who, t, _, _ in rows if who == ip)
        cuts = [0, *[i for i in range(1, len(times)) if times[i] - times[i - 1] >= 100], len(times)]
        want += [(ip, times[i], times[j - 1], j - i) for i, j in zip(cuts, cuts[1:])]
    found = visits(events, 100).selectExpr("ip", "unix_seconds(visit_start)", "unix_seconds(visit_end)", "amount")
    assert sorted(map(tuple, found.collect())) == want


def test_reach_is_close_to_exact_counts(spark, mid_dir):
    exact = {(r.category_id, r.day.date()): r for r in duck(mid_dir, traffic.CATEGORY_REACH_EXACT_SQL).itertuples()}
    found = traffic.category_reach(spark, mid_dir).collect()
    assert {(r.category_id, r.day) for r in found} == set(exact)
    off = 0
    for row in found:
        want = exact[row.category_id, row.day]
        assert row.events == want.events and min(row.ips_est, row.ips_to_date_est) >= 1
        off += abs(row.ips_est - want.ips) > -(-want.ips // 20) or abs(row.ips_to_date_est - want.ips_to_date) > -(-want.ips_to_date // 20)
    assert off <= len(found) / 100
