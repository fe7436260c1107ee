"""Parsing of raw records, checked record by record against a plain-Python parser."""

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from clickguard.functions.text import clean_payload
from clickguard.operators.parse import parse_events, parse_records, parse_to_store, strict_events
from clickguard.plans import raw
from tests import bruteforce


def _records(data_dir):
    return pq.read_table(os.path.join(data_dir, "ad_records.parquet"), columns=["record_id", "value"]).to_pylist()


@pytest.mark.parametrize("which", ["odd", "sf0.01"])
def test_every_record_matches_plain_python_parser(spark, which):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], which)
    want = {r["record_id"]: bruteforce.parse(r["value"]) for r in _records(data_dir)}
    parsed = parse_records(raw.raw_records(spark, data_dir)).select(
        "record_id", "reason", F.unix_seconds("event_time").alias("t"), "category_id", "ip", "event_type"
    )
    got = {
        r["record_id"]: (r["reason"], r["t"], r["category_id"], r["ip"], r["event_type"])
        if r["reason"] is None else (r["reason"], None, None, None, None)
        for r in parsed.collect()
    }
    assert got.keys() == want.keys()
    diffs = [(k, got[k], want[k]) for k in want if got[k] != want[k]]
    assert not diffs, diffs[:5]


def test_events_and_rejects_partition_the_feed(spark, odd_dir):
    records = raw.raw_records(spark, odd_dir)
    ids = {r[0] for r in records.select("record_id").collect()}
    ok = {r[0] for r in raw.parse_events(spark, odd_dir).select("record_id").collect()}
    bad = {r[0] for r in raw.parse_rejects(spark, odd_dir).select("record_id").collect()}
    assert ok | bad == ids and not ok & bad


# Made-up raw lines for the test, one per parse outcome.
LINES = [
    ('{"unix_time": 1704067200, "category_id": 1003, "ip": "172.10.0.7", "type": "view"}', None),
    ('{"unix_time": 1704067200, "category_id": 1003, "ip": "172.10.0.7", "type": "view"},', None),
    ('[{"unix_time": 1704067200, "category_id": 1003, "ip": "172.10.0.7", "type": "view"},', None),
    ('"{\\"unix_time\\": 1704067200, \\"category_id\\": 1003, \\"ip\\": \\"a\\", \\"type\\": \\"view\\"}",', None),
    ('{"unix_time": 1704067200.9, "category_id": 1, "ip": 7, "type": "v"}{"unix_time": "x"}', None),
    ("[]", "no_object"),
    ("hello", "no_object"),
    (None, "no_object"),
    ('{"unix_time": oops}', "malformed"),
    ('{"unix_time": "1704067200", "category_id": 1, "ip": "a", "type": "v"}', "malformed"),
    ('{"unix_time": 1, "category_id": "1003", "ip": "a", "type": "v"}', "malformed"),
    ('{"unix_time": 1, "category_id": 3101.5, "ip": "a", "type": "v"}', "malformed"),
    ('{"unix_time": 1, "category_id": 9999999999, "ip": "a", "type": "v"}', "malformed"),
    ('{"schema":null,"payload":"{\\"unix_time\\": 1}"}', "malformed"),
    ("{}", "missing_field"),
    ('{"unix_time": 1, "category_id": 1, "ip": null, "type": "v"}', "missing_field"),
    ('{"unix_time": 1778205847000, "category_id": 1, "ip": "a", "type": "v"}', "bad_time"),
    ('{"unix_time": -5, "category_id": 1, "ip": "a", "type": "v"}', "bad_time"),
]


def _line_frame(spark, lines):
    rows = [(i, "t", 0, i, None, None, None, v) for i, (v, _) in enumerate(lines)]
    schema = (
        "record_id long, topic string, kafka_partition int, kafka_offset long, "
        "broker_time timestamp, spool_file string, line_no int, value string"
    )
    return spark.createDataFrame(rows, schema).withColumn("broker_time", F.current_timestamp())


def test_reasons_of_each_kind(spark):
    got = {r["record_id"]: r["reason"] for r in parse_records(_line_frame(spark, LINES)).collect()}
    assert [got[i] for i in range(len(LINES))] == [reason for _, reason in LINES]
    assert all(bruteforce.parse(v)[0] == reason for v, reason in LINES)


def test_cleaning_laws(spark, odd_dir):
    cleaned = raw.clean_payloads(spark, odd_dir)
    assert cleaned.where(F.col("json").contains("\\")).count() == 0
    bad_shape = cleaned.where((F.col("json") != "") & ~(F.col("json").startswith("{") & F.col("json").endswith("}")))
    assert bad_shape.count() == 0
    df = spark.createDataFrame([("a\\b{x}y}z",), (None,), ("no braces",)], "v string")
    assert [r[0] for r in df.select(clean_payload(F.col("v"))).collect()] == ["{x}y}", None, ""]


def test_strict_parse_fails_and_names_a_record(spark):
    """The call fails, so that no limited or filtered read can get events of a bad feed."""
    with pytest.raises(ValueError, match="record_id="):
        strict_events(_line_frame(spark, LINES))
    good = _line_frame(spark, LINES[:3])
    assert strict_events(good).count() == 3


def test_a_final_newline_is_part_of_the_text(spark):
    from clickguard.functions.times import parse_time_text, time_style
    from clickguard.sources.spool import spool_name_ok

    df = spark.createDataFrame([("123\n", "data1.json\n"), ("123", "data1.json")], "t string, f string")
    got = df.select(time_style(F.col("t")), spool_name_ok(F.col("f"))).collect()
    assert [tuple(r) for r in got] == [(None, False), ("epoch", True)]
    assert df.select(parse_time_text(F.col("t"))).first()[0] is None


@pytest.mark.parametrize("written,text", [
    ("7", "7"), ("-0", "-0"), ("123456789012345678901234567890", "123456789012345678901234567890"), ("7.0", "7.0"), ("7.50", "7.5"),
    ("1e3", "1000.0"), ("-0.0", "-0.0"), ("1.123456789012345678", "1.1234567890123457"), ("100.0", "100.0"),
])
def test_numbers_as_text(spark, written, text):
    line = f'{{"unix_time": 1, "category_id": 1, "ip": {written}, "type": {written}}}'
    records = spark.createDataFrame([(1, line)], "record_id long, value string").withColumn("broker_time", F.current_timestamp())
    assert [(r.ip, r.event_type) for r in parse_events(records).collect()] == [(text, text)]


def test_stored_batches_keep_only_the_text_of_rejects(spark):
    """Made-up lines: one event and one that is cut off."""
    good = '{"unix_time": 1704067200, "category_id": 1, "ip": "a", "type": "view"}'
    records = spark.createDataFrame([(1, good), (2, good[:20])], "record_id long, value string").withColumn("broker_time", F.current_timestamp())
    got = {r["record_id"]: r["value"] for r in parse_to_store(records).collect()}
    assert got == {1: None, 2: good[:20]}
