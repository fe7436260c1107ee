"""Detectors over the raw feed, checked against plain-Python versions of their rules."""

import os
from collections import Counter, defaultdict
from datetime import UTC, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from clickguard.plans import jobs, raw
from tests import bruteforce

US = 1_000_000


@pytest.fixture(scope="module")
def events():
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    rows = pq.read_table(
        os.path.join(data_dir, "ad_records.parquet"), columns=["record_id", "broker_time", "value"]
    ).to_pylist()
    out = []
    for r in rows:
        reason, t, cat, ip, typ = bruteforce.parse(r["value"])
        if reason is None:
            arrival_us = int(r["broker_time"].timestamp() * US)
            out.append({"record_id": r["record_id"], "t": t, "cat": cat, "ip": ip, "type": typ, "arrival_us": arrival_us})
    return out


def _sec(col):
    return F.unix_seconds(F.col(col))


def _batch_s(arrival_us, batch=10):
    return (arrival_us // (batch * US)) * batch + batch


def test_band_filter(spark, odd_dir, events):
    want = {e["record_id"]: _batch_s(e["arrival_us"]) for e in events
            if _batch_s(e["arrival_us"]) <= e["t"] <= _batch_s(e["arrival_us"]) + 10}
    got = {r[0]: r[1] for r in raw.band_filter(spark, odd_dir).select("record_id", _sec("batch_time")).collect()}
    assert got == want


@pytest.mark.parametrize("lower,query", [(0, raw.band_verdicts), (10, raw.band_verdicts_lookback)])
def test_band_verdicts(spark, odd_dir, events, lower, query):
    counts = defaultdict(int)
    for e in events:
        b = _batch_s(e["arrival_us"])
        if b - lower <= e["t"] <= b + 10:
            counts[(b, e["ip"])] += 1
    got = {(r[0], r[1]): (r[2], r[3]) for r in query(spark, odd_dir).select(_sec("batch_time"), "ip", "events", "is_bot").collect()}
    assert got == {k: (n, n > 10) for k, n in counts.items()}


def test_band_doubled(spark, odd_dir):
    d = raw.band_verdicts_doubled(spark, odd_dir)
    assert d.where("counted != 2 * events OR is_bot != (counted > 10)").count() == 0
    assert d.count() == raw.band_verdicts(spark, odd_dir).count()


def test_arrival_verdicts(spark, odd_dir, events):
    counts = defaultdict(int)
    for e in events:
        last = (e["arrival_us"] // (5 * US)) * 5
        for s in (last, last - 5):
            counts[(e["ip"], s)] += 1
    got = {(r[0], r[1]): (r[2], r[3]) for r in raw.arrival_verdicts(spark, odd_dir)
           .select("ip", _sec("window_start"), "events", "is_bot").collect()}
    assert got == {k: (n, n > 10) for k, n in counts.items()}


def _rules_windows(events):
    groups = defaultdict(list)
    for e in events:
        last = (e["t"] // 300) * 300
        for s in (last, last - 300):
            groups[(e["ip"], s)].append(e)
    return groups


def _metrics(rows):
    """(events, clicks, views, rate, categories) of a window's events."""
    clicks = sum(1 for e in rows if e["type"] == "click")
    views = sum(1 for e in rows if e["type"] == "view")
    return len(rows), clicks, views, clicks / views if views else None, len({e["cat"] for e in rows})


def _verdict(rows):
    amount, _, _, rate, categories = _metrics(rows)
    return amount > 10 or (rate is not None and rate > 3.0) or categories > 5


def test_raw_window_verdicts(spark, odd_dir, events):
    want = {(ip, s, s + 600): (*_metrics(rows), _verdict(rows)) for (ip, s), rows in _rules_windows(events).items()}
    got = {tuple(r[:3]): tuple(r[3:]) for r in raw.raw_window_verdicts(spark, odd_dir).select(
        "ip", _sec("window_start"), _sec("window_end"), "amount", "clicks", "views", "rate", "categories", "is_bot").collect()}
    assert got == want


def test_raw_labelled_events_carry_their_windows_verdicts(spark, odd_dir, events):
    verdict = {k: _verdict(v) for k, v in _rules_windows(events).items()}
    want = {(e["record_id"], s + 600): verdict[e["ip"], s] for e in events for s in (e["t"] // 300 * 300, e["t"] // 300 * 300 - 300)}
    got = {(r[0], r[1]): r[2] for r in raw.raw_labelled_events(spark, odd_dir).select("record_id", _sec("window_end"), "is_bot").collect()}
    assert got == want


def test_detect_by_rules(spark, odd_dir, events):
    verdict = {k: _verdict(v) for k, v in _rules_windows(events).items()}
    want = defaultdict(bool)
    for e in events:
        last = (e["t"] // 300) * 300
        key = (e["ip"], e["cat"], e["t"], e["type"])
        want[key] |= verdict[(e["ip"], last)] or verdict[(e["ip"], last - 300)]
    got = {(r[0], r[1], r[2], r[3]): r[4] for r in jobs.detect_by_rules(spark, odd_dir)
           .select("ip", "category_id", _sec("event_time"), "event_type", "is_bot").collect()}
    assert got == dict(want)


def test_raw_labelled_events_law(spark, odd_dir):
    rows = raw.raw_labelled_events(spark, odd_dir)
    per_record = rows.groupBy("record_id").agg(F.count(F.lit(1)).alias("n"), F.count_distinct("window_end").alias("w"))
    assert per_record.where("n != 2 OR w != 2").count() == 0
    assert per_record.count() == raw.parse_events(spark, odd_dir).count()


def _count_labels(groups):
    """Each event key of the groups, a bot if any group that holds it has more than ten events."""
    labels = defaultdict(bool)
    for rows in groups.values():
        for e in rows:
            labels[(e["ip"], e["cat"], e["t"], e["type"])] |= len(rows) > 10
    return dict(labels)


def _band_labels(events):
    band = defaultdict(list)
    for e in events:
        b = _batch_s(e["arrival_us"])
        if b <= e["t"] <= b + 10:
            band[(b, e["ip"])].append(e)
    return _count_labels(band)


def _arrival_labels(events):
    arrival = defaultdict(list)
    for e in events:
        last = (e["arrival_us"] // (5 * US)) * 5
        for s in (last, last - 5):
            arrival[(e["ip"], s)].append(e)
    return _count_labels(arrival)


@pytest.mark.parametrize("job,expected", [(jobs.detect_in_band, _band_labels), (jobs.detect_by_arrival, _arrival_labels)])
def test_detect_in_band_and_by_arrival(spark, odd_dir, events, job, expected):
    got = {tuple(r[:4]): r[4] for r in job(spark, odd_dir)
           .select("ip", "category_id", _sec("event_time"), "event_type", "is_bot").collect()}
    assert got == expected(events)


def _iso(seconds):
    text = datetime.fromtimestamp(seconds, UTC).strftime("%Y-%m-%dT%H:%M:%S")
    return text.removesuffix(":00") if seconds % 60 == 0 else text


@pytest.mark.parametrize("export,expected,style", [
    (raw.band_label_text_export, _band_labels, str), (raw.arrival_label_text_export, _arrival_labels, _iso)])
def test_label_text_exports(spark, odd_dir, events, export, expected, style):
    want = sorted((ip, str(cat), style(t), typ, str(bot).lower()) for (ip, cat, t, typ), bot in expected(events).items())
    out = export(spark, odd_dir)
    assert out.columns == ["ip_address", "category_id", "unix_time", "event_type", "is_bot"]
    assert sorted(tuple(r) for r in out.collect()) == want


def test_reject_summary_and_spool_file_quality(spark, odd_dir):
    columns = ["topic", "spool_file", "line_no", "broker_time", "value"]
    rows = pq.read_table(os.path.join(odd_dir, "ad_records.parquet"), columns=columns).to_pylist()
    topics, reasons, files = Counter(r["topic"] for r in rows), Counter(), defaultdict(list)
    for r in rows:
        reason = bruteforce.parse(r["value"])[0]
        if reason:
            reasons[r["topic"], reason] += 1
        if r["spool_file"] is not None:
            files[r["spool_file"]].append((reason, r["line_no"], int(r["broker_time"].timestamp() * US)))
    want = {k: (n, topics[k[0]], n / topics[k[0]]) for k, n in reasons.items()}
    assert {tuple(r[:2]): tuple(r[2:]) for r in raw.reject_summary(spark, odd_dir).collect()} == want

    want = {}
    for name, found in files.items():
        bad, lines, times = sum(x[0] is not None for x in found), [x[1] for x in found if x[1] is not None], [x[2] for x in found]
        want[name] = (len(found), len(found) - bad, bad, min(lines, default=None), max(lines, default=None), min(times), max(times))
    arrivals = [F.unix_micros("first_arrival"), F.unix_micros("last_arrival")]
    got = raw.spool_file_quality(spark, odd_dir).select("spool_file", "lines", "valid", "rejected", "first_line", "last_line", *arrivals)
    assert {r[0]: tuple(r[1:]) for r in got.collect()} == want


def test_late_arrivals(spark, odd_dir, events):
    want = {}
    seen = None
    for e in sorted(events, key=lambda e: e["record_id"]):
        if seen is not None:
            wm = seen - 60
            if e["t"] < wm:
                last = (e["t"] // 300) * 300
                closed = sum(1 for s in (last, last - 300) if s + 600 <= wm)
                want[e["record_id"]] = (wm, closed)
        seen = e["t"] if seen is None else max(seen, e["t"])
    got = {r[0]: (r[1], r[2]) for r in raw.late_arrivals(spark, odd_dir)
           .select("record_id", _sec("watermark"), "closed_windows").collect()}
    assert got == want


def test_revised_verdicts(spark, odd_dir, events):
    groups = _rules_windows(events)
    want = {}
    for key, rows in groups.items():
        rows = sorted(rows, key=lambda e: e["record_id"])
        if _verdict(rows):
            continue
        for i in range(1, len(rows) + 1):
            if _verdict(rows[:i]):
                amount, _, _, rate, _ = _metrics(rows)
                want[key] = (rows[i - 1]["record_id"], amount, rate)
                break
    got = {(r[0], r[1]): tuple(r[2:]) for r in raw.revised_verdicts(spark, odd_dir)
           .select("ip", _sec("window_start"), "first_true_record", "amount", "rate").collect()}
    assert got == want


def test_rule_sets_are_parameters(spark, odd_dir):
    from clickguard.config import Limits, RuleSet

    events = raw.raw_events(spark, odd_dir)
    lenient = RuleSet(limits=Limits(50, 5.0, 12))
    default_bots = {tuple(r) for r in raw.rules_labels(events).where("is_bot").drop("is_bot").collect()}
    lenient_bots = {tuple(r) for r in raw.rules_labels(events, lenient).where("is_bot").drop("is_bot").collect()}
    assert lenient_bots < default_bots
    only_count = RuleSet(limits=Limits().count_only())
    count_bots = {tuple(r) for r in raw.rules_labels(events, only_count).where("is_bot").drop("is_bot").collect()}
    assert count_bots <= default_bots


def test_batch_united_with_itself_counts_twice(spark, odd_dir):
    from clickguard.config import BandSpec
    from clickguard.operators.windows import with_carry_over

    kept = raw.band_events(raw.raw_events(spark, odd_dir))
    doubled = with_carry_over(kept, kept).groupBy("batch_time", "ip").count()
    want = raw.band_counts(kept, BandSpec(double_count=True)).select("batch_time", "ip", F.col("counted").alias("count"))
    assert {tuple(r) for r in doubled.collect()} == {tuple(r) for r in want.collect()}
