"""Feed-quality reports against plain-Python counts."""

import os
from collections import Counter, defaultdict

import pyarrow.parquet as pq

from clickguard.plans import quality
from tests import bruteforce


def _valid(data_dir):
    rows = pq.read_table(os.path.join(data_dir, "ad_records.parquet"), columns=["record_id", "value"]).to_pylist()
    return [(r, bruteforce.parse(r["value"])) for r in rows if bruteforce.parse(r["value"])[0] is None]


def test_redelivered_events(spark, odd_dir):
    counts = Counter(r["value"] for r, _ in _valid(odd_dir))
    want = {v: n for v, n in counts.items() if n > 1}
    got = {r["value"]: r["copies"] for r in quality.redelivered_events(spark, odd_dir).collect()}
    assert got == want


def test_ip_text_variants(spark, odd_dir):
    texts = defaultdict(set)
    for _, parsed in _valid(odd_dir):
        ip = parsed[3]
        folded = ip.translate(str.maketrans(quality.FULL_WIDTH, quality.ASCII_FORMS)).strip().lower()
        texts[folded].add(ip)
    want = {a: sorted(t) for a, t in texts.items() if len(t) > 1}
    got = {r["address"]: list(r["texts"]) for r in quality.ip_text_variants(spark, odd_dir).collect()}
    assert got == want


def test_ip_variant_verdicts(spark, odd_dir):
    from collections import defaultdict as dd

    events = [p for _, p in _valid(odd_dir)]

    def verdict(rows):
        clicks = sum(1 for e in rows if e[4] == "click")
        views = sum(1 for e in rows if e[4] == "view")
        return len(rows) > 10 or (views > 0 and clicks / views > 3.0) or len({e[2] for e in rows}) > 5

    def fold(ip):
        return ip.translate(str.maketrans(quality.FULL_WIDTH, quality.ASCII_FORMS)).strip(" ").lower()

    exact, folded = dd(list), dd(list)
    for e in events:
        last = (e[1] // 300) * 300
        for s in (last, last - 300):
            exact[(e[3], s)].append(e)
            folded[(fold(e[3]), s)].append(e)
    texts, exact_bot = dd(set), dd(bool)
    for (ip, s), rows in exact.items():
        texts[(fold(ip), s)].add(ip)
        exact_bot[(fold(ip), s)] |= verdict(rows)
    want = {k for k, rows in folded.items() if verdict(rows) and not exact_bot[k] and len(texts[k]) > 1}
    got = {(r["address"], r["s"]) for r in quality.ip_variant_verdicts(spark, odd_dir).selectExpr(
        "address", "unix_seconds(window_start) AS s").collect()}
    assert got == want
