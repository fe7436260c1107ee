"""A table the test builds, where one IP holds a third of all rows, many of them
identical, plus nulls and padded IPs: the archive queries still match SQL."""

import os
import random
import tempfile
from datetime import datetime, timedelta, timezone

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from clickguard.plans import archive as A
from clickguard.plans import reviews as V
from tests.compare import assert_same


@pytest.fixture(scope="module")
def skewed_dir():
    # Made-up traffic for the test.
    rng = random.Random(3)
    t0 = datetime(2026, 5, 4, tzinfo=timezone.utc)
    rows = []
    for i in range(6000):
        if i % 3 == 0:
            ip = "203.0.113.77"
            second = rng.randint(0, 3600)
            category = 3100 + rng.randint(0, 2)
            kind = rng.choice(["click", "click", "view"])
            repeats = rng.choice([1, 1, 5])
        else:
            ip = f"10.0.{rng.randint(0, 3)}.{rng.randint(0, 40)}" + (" " if rng.random() < 0.02 else "")
            second = rng.randint(0, 7200)
            category = 3100 + rng.randint(0, 79)
            kind = rng.choice(["view", "view", "click", "purchase", "View", " view"])
            repeats = 1
        for _ in range(repeats):
            rows.append({
                "event_time": t0 + timedelta(seconds=second),
                "category_id": None if rng.random() < 0.01 else category,
                "ip": None if rng.random() < 0.005 else ip,
                "event_type": None if rng.random() < 0.005 else kind,
                "arrival_time": t0 + timedelta(seconds=second + rng.randint(0, 90)),
            })
    schema = pa.schema([
        ("event_time", pa.timestamp("us", tz="UTC")), ("category_id", pa.int32()), ("ip", pa.string()),
        ("event_type", pa.string()), ("arrival_time", pa.timestamp("us", tz="UTC")),
    ])
    folder = tempfile.mkdtemp(prefix="skewed-")
    pq.write_table(pa.Table.from_pylist(rows, schema), os.path.join(folder, "event_archive.parquet"))
    rule_sets = os.path.join(os.environ["TEST_DATA_DIR"], "odd", "rule_sets.parquet")
    pq.write_table(pq.read_table(rule_sets), os.path.join(folder, "rule_sets.parquet"))
    return folder


CASES = [
    (A.window_metrics, A.WINDOW_METRICS_SQL),
    (A.bot_verdicts, A.BOT_VERDICTS_SQL),
    (A.labelled_events, A.LABELLED_EVENTS_SQL),
    (A.archive_labels, A.BACKFILL_LABELS_SQL),
    (A.window_disagreements, A.WINDOW_DISAGREEMENTS_SQL),
    (A.hourly_bot_traffic, A.HOURLY_BOT_TRAFFIC_SQL),
    (A.category_bot_share, A.CATEGORY_BOT_SHARE_SQL),
    (A.ip_flag_summary, A.IP_FLAG_SUMMARY_SQL),
    (V.threshold_sweep, V.THRESHOLD_SWEEP_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_hot_ip_results_match_sql(spark, skewed_dir, query, sql):
    assert_same(query(spark, skewed_dir), skewed_dir, sql)
