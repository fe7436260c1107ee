"""Round trips of archives, whole and damaged."""

from __future__ import annotations

import random

from clickguard.llm.warc import _member, _reader, digest, read_archives, record, salvage, write_archives


def expected(pages):
    last = {}
    for page, _, html in pages:
        last[html or ""] = max(page, last.get(html or "", page))
    return {p: (len((h or "").encode()), digest((h or "").encode()), "revisit" if last[h or ""] != p else "response", None if last[h or ""] == p else last[h or ""]) for p, _, h in pages}


def test_round_trip(spark, tmp_path):
    rnd = random.Random(1)
    bodies = [None, "", "<p>é\r\n\r\nWARC/1.1\r\n</p>", "x" * 200_000, "\x1f"] + [f"<p>{i}</p>" for i in range(20)]
    pages = [(i, rnd.choice([None, f"http://a.example/{i} \n"]), rnd.choice(bodies)) for i in range(300)]
    df = spark.createDataFrame([(*p, "clash") for p in pages], "page_id long, url string, html string, sha string")
    names = write_archives(df, f"file://{tmp_path}/archives", limit=20_000)
    rows = read_archives(names).collect()
    assert {r.page_id: (r.payload_bytes, r.payload_digest, r.type, r.refers_to) for r in rows} == expected(pages)
    html = {p: (h or "").encode() for p, _, h in pages}
    assert all(r.payload == html[r.page_id] for r in rows if r.type == "response") and not any(r.gap for r in rows)
    odd = spark.createDataFrame([(None, None, "a"), (None, None, "a"), (None, None, "b"), (3, None, "b")], df.schema.simpleString()[7:-1].rsplit(",", 1)[0].replace(":", " "))
    got = sorted((r.type, r.refers_to or 0) for r in read_archives(write_archives(odd)).collect())
    assert got == [("response", 0)] * 3 + [("revisit", 3)]
    assert read_archives(write_archives(df.limit(0))).count() == 0


def test_damage_costs_only_the_records_it_hits():
    """Archives deliberately damaged for the test: changed, missing and foreign bytes."""
    plain = [record(i, f"http://a.example/{i}", "2026-01-01T00:00:00Z", 50 * i, digest(b"%d" % i * (50 * i // len(str(i)))), b"%d" % i * (50 * i // len(str(i)))) for i in range(1, 9)]
    for parts in (plain, [_member(x) for x in plain]):
        good = list(salvage(_reader(b"".join(parts))))
        assert [x.headers["warc-record-id"].split(":")[2] for x in good] == [str(i) for i in range(1, 9)]
        bad = list(parts)
        bad[2] = bad[2][: len(bad[2]) // 2]
        bad[4] = bad[4][:-40] + b"\x00" * 30 + bad[4][-10:]
        bad.insert(6, b"foreign bytes\r\n")
        data = b"".join(bad)
        found = list(salvage(_reader(data)))
        kept = {x.headers["warc-record-id"].split(":")[2] for x in found if x.gap is None}
        assert kept == {"1", "2", "4", "6", "7", "8"}
        gaps = [x for x in found if x.gap]
        assert len(gaps) == 3 and sum(x.length for x in found) == len(data)
        assert [x.offset for x in found] == [sum(x.length for x in found[:i]) for i in range(len(found))]
