"""Blocklist, label-store and review queries against DuckDB statements of their results."""

import pytest

from clickguard.plans import blocklist as B
from clickguard.plans import raw as R
from clickguard.plans import reviews as V
from clickguard.plans import store as S
from tests.compare import assert_same

CASES = [
    (B.blocklist_intervals, B.BLOCKLIST_INTERVALS_SQL),
    (B.blocklist_churn, B.BLOCKLIST_CHURN_SQL),
    (R.kafka_arrival_order, R.KAFKA_ARRIVAL_ORDER_SQL),
    (S.daily_label_update, S.DAILY_LABEL_UPDATE_SQL),
    (B.blocklist_first_seen, B.BLOCKLIST_FIRST_SEEN_SQL),
    (B.newly_blocked, B.NEWLY_BLOCKED_SQL),
    (B.blocklist_update, B.BLOCKLIST_UPDATE_SQL),
    (B.blocklist_coverage, B.BLOCKLIST_COVERAGE_SQL),
    (S.read_label_store, S.READ_LABEL_STORE_SQL),
    (S.upsert_labels, S.UPSERT_LABELS_SQL),
    (S.label_changes, S.LABEL_CHANGES_SQL),
    (V.review_agreement, V.REVIEW_AGREEMENT_SQL),
    (V.threshold_sweep, V.THRESHOLD_SWEEP_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, query, sql):
    assert_same(query(spark, odd_dir), odd_dir, sql)
