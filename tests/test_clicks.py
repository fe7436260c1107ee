"""Clicks and their views against SQL over the parsed events."""

from __future__ import annotations

import duckdb
import pytest

from clickguard.operators.tables import current_table
from clickguard.plans import clicks, raw
from clickguard.session import fresh_dir
from tests.compare import rows_of, spark_rows

MATCHED = """
SELECT c.record_id, c.ip, c.category_id, c.event_time, count(v.record_id) AS views, max(v.event_time) AS last_view
FROM e c LEFT JOIN e v ON v.event_type = 'view' AND v.ip = c.ip AND v.category_id = c.category_id
  AND v.event_time BETWEEN c.event_time - INTERVAL 10 MINUTE AND c.event_time
WHERE c.event_type = 'click' GROUP BY ALL
"""
SETTLED = f"""
WITH n AS (SELECT m.*, l.is_bot, row_number() OVER (PARTITION BY m.ip, m.category_id, m.event_time ORDER BY m.record_id) AS n
           FROM ({MATCHED}) m JOIN l ON l.ip = m.ip AND l.category_id = m.category_id AND l.event_time = m.event_time AND l.event_type = 'click')
SELECT CAST(event_time AS DATE) AS day, category_id, count(*) AS clicks, count(*) FILTER (WHERE n > 1) AS repeated,
       count(*) FILTER (WHERE n = 1 AND is_bot) AS bot, count(*) FILTER (WHERE n = 1 AND NOT is_bot AND views = 0) AS unviewed,
       count(*) FILTER (WHERE n = 1 AND NOT is_bot AND views > 0) AS billable
FROM n GROUP BY ALL
"""


@pytest.fixture(scope="module")
def tables(spark, odd_dir):
    con = duckdb.connect()
    con.register("e", raw.raw_events(spark, odd_dir).toPandas())
    con.register("l", raw.rules_labels(raw.raw_events(spark, odd_dir)).toPandas())
    return con


def test_views_of_each_click(spark, odd_dir, tables):
    found = clicks.viewed_clicks(spark, odd_dir)
    want = rows_of(tables.execute(MATCHED).fetchdf(), found.columns)
    assert want and spark_rows(found) == want


def test_settled_clicks_add_up(spark, odd_dir, tables):
    folder = fresh_dir(spark, "billable")
    events = raw.raw_events(spark, odd_dir)
    for _ in range(2):
        found = clicks.settle(events, folder)
    want = {(str(r.day)[:10], *map(int, r[2:])) for r in tables.execute(SETTLED).fetchdf().itertuples()}
    rows = found.collect()
    assert {(str(r.day), *r[1:]) for r in rows} == want
    assert current_table(spark, folder).count() == sum(r.billable for r in rows) > 0
    assert all(r.clicks == r.repeated + r.bot + r.unviewed + r.billable for r in rows)
