"""Review agreement, the rule-set sweep and fitted limits."""

import random

import pytest
from pyspark.sql import functions as F

from clickguard.plans import reviews
from tests.compare import assert_same


def test_review_agreement_counts_each_decided_ip_once(spark, odd_dir):
    agree = reviews.review_agreement(spark, odd_dir)
    decided = reviews.latest_reviews(reviews.read_table(spark, odd_dir, "ip_reviews"))
    assert agree.agg(F.sum("ips")).first()[0] == decided.count()
    assert decided.groupBy("ip").count().where("count > 1").count() == 0


def test_sweep_has_one_row_per_rule_set(spark, odd_dir):
    sweep = reviews.threshold_sweep(spark, odd_dir)
    assert sweep.count() == 5
    assert sweep.where("bot_windows > windows OR bot_event_share > 1 OR bot_event_share < 0").count() == 0


def test_default_row_matches_the_bot_verdicts(spark, odd_dir):
    from clickguard.plans import archive

    v = archive.bot_verdicts(spark, odd_dir)
    row = reviews.threshold_sweep(spark, odd_dir).where("rule_set_id = 1").first()
    assert row["windows"] == v.count()
    assert row["bot_windows"] == v.where("is_bot").count()


def test_learned_limits_do_not_lose_to_stored_sets_with_the_same_windows(spark, mid_dir):
    out = reviews.learn_rule_thresholds(spark, mid_dir).where("split = 'train'").collect()
    f1 = {r["candidate"]: r["f1"] for r in out}
    same = [r.name for r in reviews.archive.rule_set_rows(spark, mid_dir) if r.windows == reviews.DEFAULT.windows]
    assert len(same) > 1 and f1["learned"] >= max(f1[name] for name in same) - 1e-12


def test_line_search_matches_every_cut(spark):
    """Made-up peaks and reviews, some without a rate."""
    rnd = random.Random(4)
    rows = [(float(rnd.randrange(40)), rnd.choice([None, rnd.random() * 6]), float(rnd.randrange(9))) for _ in range(900)]
    rows = [(*r, "bot" if r[0] + 5 * (r[1] or 0) + rnd.random() * 20 > 35 else "human") for r in rows]
    data = spark.createDataFrame(rows, "peak_events double, peak_rate double, peak_categories double, review string")
    limits = {"peak_events": 38.0, "peak_rate": 5.5, "peak_categories": 8.0}

    def f1(limits):
        flagged = [any(v is not None and v > x for v, x in zip(r, limits.values(), strict=False)) for r in rows]
        hits = sum(f and r[3] == "bot" for f, r in zip(flagged, rows, strict=True))
        return 2 * hits / (sum(flagged) + sum(r[3] == "bot" for r in rows))

    for at, feature in enumerate(reviews.FEATURES):
        cut = reviews._best_cut(data, feature, limits)
        best = max(f1(limits | {feature: r[at]}) for r in rows if r[at] is not None)
        assert f1(limits | {feature: cut}) == pytest.approx(best)
    assert reviews._best_cut(data.limit(0), "peak_rate", limits) == 5.5


def test_windows_that_are_no_multiple_of_the_slide(spark):
    """Made-up events: one IP, at seconds 0, 40 and 70, in windows of 50 s sliding by 30 s."""
    from clickguard.config import Limits, RuleSet, WindowSpec
    from clickguard.operators.metrics import window_metrics

    events = spark.createDataFrame([(t, 1, "a", "view") for t in (0, 40, 70)], "t long, category_id int, ip string, event_type string")
    events = events.select(F.timestamp_seconds("t").alias("event_time"), "category_id", "ip", "event_type")
    rules = RuleSet(7, "uneven", WindowSpec(50, 30), Limits(1, 3.0, 5))
    want = {-30: 1, 0: 2, 30: 2, 60: 1}
    got = window_metrics(events, rules.windows).select(F.unix_seconds("window_start"), "amount").collect()
    assert {r[0]: r[1] for r in got} == want
    row = reviews.sweep(events, [rules]).first()
    assert (row["windows"], row["bot_windows"], row["flagged_ips"], row["bot_event_share"]) == (4, 2, 1, 1.0)


def test_sweep_of_no_events_still_names_every_rule_set(spark, odd_dir):
    from clickguard.plans import archive

    out = reviews.sweep(archive.archive_events(spark, odd_dir).limit(0), archive.rule_set_rows(spark, odd_dir)).collect()
    assert len(out) == 5 and all(r["windows"] == 0 and r["bot_event_share"] is None for r in out)


def test_stored_sets_are_scored_on_their_own_windows(spark, odd_dir):
    out = reviews.learn_rule_thresholds(spark, odd_dir).where("candidate != 'learned'")
    flagged = {r[0]: r[1] for r in out.groupBy("candidate").agg(F.sum(F.col("true_pos") + F.col("false_pos"))).collect()}
    events = reviews.archive.archive_events(spark, odd_dir)
    reviewed = reviews.latest_reviews(reviews.read_table(spark, odd_dir, "ip_reviews"))
    for rules in reviews.archive.rule_set_rows(spark, odd_dir):
        bots = reviews.archive.flag_summary(events, rules.windows, rules.limits).where("bot_windows > 0")
        assert bots.join(reviewed, "ip").count() == flagged[rules.name]


def test_reviews_in_force_match_sql(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        assert_same(reviews.reviewed_events(spark, folder), folder, reviews.REVIEWED_EVENTS_SQL)
