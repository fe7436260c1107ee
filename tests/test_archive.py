"""Archive detector queries against DuckDB statements of their results."""

import pytest
from pyspark.sql import functions as F

from clickguard.plans import archive as A
from tests.compare import assert_same

CASES = [
    (A.window_metrics, A.WINDOW_METRICS_SQL),
    (A.bot_verdicts, A.BOT_VERDICTS_SQL),
    (A.rule_attribution, A.RULE_ATTRIBUTION_SQL),
    (A.labelled_events, A.LABELLED_EVENTS_SQL),
    (A.bot_events, A.BOT_EVENTS_SQL),
    (A.archive_labels, A.BACKFILL_LABELS_SQL),
    (A.window_disagreements, A.WINDOW_DISAGREEMENTS_SQL),
    (A.identical_event_keys, A.IDENTICAL_EVENT_KEYS_SQL),
    (A.label_text_export, A.LABEL_TEXT_EXPORT_SQL),
    (A.event_time_styles, A.EVENT_TIME_STYLES_SQL),
    (A.hourly_bot_traffic, A.HOURLY_BOT_TRAFFIC_SQL),
    (A.category_bot_share, A.CATEGORY_BOT_SHARE_SQL),
    (A.ip_flag_summary, A.IP_FLAG_SUMMARY_SQL),
    (A.top_bot_ips, A.TOP_BOT_IPS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, query, sql):
    assert_same(query(spark, odd_dir), odd_dir, sql)


@pytest.mark.parametrize("query,sql", CASES[:6], ids=[q.__name__ for q, _ in CASES[:6]])
def test_matches_sql_small(spark, small_dir, query, sql):
    assert_same(query(spark, small_dir), small_dir, sql)


def test_window_members_sizes_equal_amounts(spark, odd_dir):
    members = A.window_members(spark, odd_dir)
    metrics = A.window_metrics(spark, odd_dir)
    joined = members.join(metrics, ["ip", "window_start"])
    assert joined.count() == metrics.count() == members.count()
    assert joined.where("size(members) != amount").count() == 0


def test_window_members_are_the_labelled_events(spark, odd_dir):
    columns = ["ip", "window_end", "is_bot", "event_time", "category_id", "event_type"]
    members = A.window_members(spark, odd_dir).select("ip", "window_end", "is_bot", F.inline("members")).select(*columns)
    labelled = A.labelled_events(spark, odd_dir).select(*columns)
    assert members.exceptAll(labelled).isEmpty() and labelled.exceptAll(members).isEmpty()


def test_labelled_events_twice_the_input(spark, odd_dir):
    assert A.labelled_events(spark, odd_dir).count() == 2 * A.archive_events(spark, odd_dir).count()
