"""Streams: multi-batch and restarted runs equal the bounded jobs; replays add nothing;
update-mode verdicts and watermark drops follow the batch boundaries."""

import os
import tempfile
from datetime import datetime, timezone

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import  strategies as st
from pyspark.sql import functions as F

from clickguard.plans import jobs
from clickguard.streaming import jobs as S

T0 = 1704067200


def _split_feed(data_dir: str, parts: int) -> list[pa.Table]:
    table = pq.read_table(os.path.join(data_dir, "ad_records.parquet")).sort_by("record_id")
    size = -(-table.num_rows // parts)
    return [table.slice(i * size, size) for i in range(parts)]


def _drop_files(folder: str, tables, first_index: int = 0) -> None:
    for i, t in enumerate(tables, start=first_index):
        path = os.path.join(folder, f"ad_records-{i:04d}.parquet")
        pq.write_table(t, path)
        os.utime(path, (1_000_000 + i, 1_000_000 + i))


def _keys(df):
    return {tuple(r) for r in df.select("ip", "category_id", F.unix_seconds("event_time"), "event_type", "is_bot").collect()}


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="stream-test-")


# Made-up feed for the test: four micro-batches of view events, times in seconds after T0.
LATE_FEED = [
    [("a", 10)],
    [("a", 20), ("b", 700)],
    [("b", 710)],
    [("a", 30), ("c", 400)],
]


def _feed_files(folder, batches):
    rid = 0
    tables = []
    for batch in batches:
        rows = []
        for ip, s in batch:
            rid += 1
            value = f'{{"unix_time": {T0 + s}, "category_id": 1, "ip": "{ip}", "type": "view"}}'
            rows.append({
                "record_id": rid, "topic": "t", "kafka_partition": 0, "kafka_offset": rid,
                "broker_time": datetime.fromtimestamp(T0 + 1000 + rid, tz=timezone.utc),
                "spool_file": None, "line_no": None, "value": value,
            })
        schema = pa.schema([
            ("record_id", pa.int64()), ("topic", pa.string()), ("kafka_partition", pa.int32()),
            ("kafka_offset", pa.int64()), ("broker_time", pa.timestamp("us", tz="UTC")),
            ("spool_file", pa.string()), ("line_no", pa.int32()), ("value", pa.string()),
        ])
        tables.append(pa.Table.from_pylist(rows, schema))
    _drop_files(folder, tables)


# Made-up in-order feed: one IP turns bot in its second window.
ORDERED_FEED = [
    [("x", s) for s in range(0, 60, 10)],
    [("x", s) for s in range(300, 360, 5)] + [("y", 310)],
    [("y", s) for s in range(320, 330)],
]


# Made-up feed: c is behind the watermark of batch 1 only when batch 1's own
# events count, d is behind the watermark set at batch 2.
LAG_FEED = [[("a", 0)], [("b", 2000)], [("c", 1000)], [("d", 1300)]]


def test_fan_out_feeds_every_sink_once(spark, scratch):
    seen = []
    sink = S.fan_out(lambda df, b: seen.append(("a", b, df.count())), lambda df, b: seen.append(("b", b, df.count())))
    sink(spark.range(3), 7)
    assert seen == [("a", 7, 3), ("b", 7, 3)]


def test_tables_reset_opens_a_new_version(spark, scratch):
    from clickguard.operators.tables import init_table
    from clickguard.schema import LABEL

    root = os.path.join(scratch, "labels")
    first = init_table(spark, root, LABEL)
    assert init_table(spark, root, LABEL) == first
    second = init_table(spark, root, LABEL, reset=True)
    assert second != first and os.path.isdir(first)
    assert spark.read.schema(LABEL).parquet(second + "/base").count() == 0



@st.composite
def ordered_feeds(draw):
    """In-order event times (so no row is ever late) split into 2-4 batches."""
    n = draw(st.integers(min_value=5, max_value=60))
    gaps = draw(st.lists(st.sampled_from([0, 1, 7, 30, 200, 400]), min_size=n, max_size=n))
    ips = draw(st.lists(st.sampled_from(["p", "q", "r"]), min_size=n, max_size=n))
    times = []
    t = 0
    for g in gaps:
        t += g
        times.append(t)
    events = list(zip(ips, times))
    cuts = sorted(draw(st.sets(st.integers(min_value=1, max_value=n - 1), min_size=1, max_size=3)))
    bounds = [0] + cuts + [n]
    return [events[a:b] for a, b in zip(bounds[:-1], bounds[1:])]


def _timed_feed(folder, batches):
    """Made-up feed: each batch is (arrival second, [(ip, event second), ...])."""
    schema = pa.schema([
        ("record_id", pa.int64()), ("topic", pa.string()), ("kafka_partition", pa.int32()),
        ("kafka_offset", pa.int64()), ("broker_time", pa.timestamp("us", tz="UTC")),
        ("spool_file", pa.string()), ("line_no", pa.int32()), ("value", pa.string()),
    ])
    rid = 0
    tables = []
    for arrival, events in batches:
        rows = []
        for ip, s in events:
            rid += 1
            rows.append({
                "record_id": rid, "topic": "t", "kafka_partition": 0, "kafka_offset": rid,
                "broker_time": datetime.fromtimestamp(T0 + arrival, tz=timezone.utc),
                "spool_file": None, "line_no": None,
                "value": f'{{"unix_time": {T0 + s}, "category_id": 1, "ip": "{ip}", "type": "view"}}',
            })
        tables.append(pa.Table.from_pylist(rows, schema))
    _drop_files(folder, tables)


def test_a_table_stored_as_a_folder_is_streamed(spark, odd_dir, scratch):
    records = spark.read.parquet(os.path.join(odd_dir, "ad_records.parquet"))
    records.repartition(3).write.parquet(os.path.join(scratch, "ad_records.parquet"))
    streamed = S.ingest_raw_records(spark, scratch)
    assert streamed.count() == S.ingest_raw_records(spark, odd_dir).count() > 0
