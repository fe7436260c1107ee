"""Randomly built raw lines: the Spark parse agrees with the plain-Python parser on every one."""

import json
import random

from pyspark.sql import functions as F

from clickguard.operators.parse import parse_records
from tests import bruteforce

FIELD_VALUES = [
    1704067200, 1704067200.5, -3, 0, 1778205847000, 2**40, 253402300799, 253402300800, "1704067200",
    1003, 3101.0, 2**31, -(2**31), "abc", None, True, [1], {"a": 1}, "x y", "１０.０.０.１", " view",
]
NAMES = ["unix_time", "category_id", "ip", "type", "ua", "Type"]


def _line(rng: random.Random) -> str:
    obj = {}
    for name in NAMES:
        if rng.random() < 0.85 if name in NAMES[:4] else rng.random() < 0.2:
            obj[name] = rng.choice(FIELD_VALUES)
    text = json.dumps(obj, ensure_ascii=rng.random() < 0.5)
    roll = rng.random()
    if roll < 0.1:
        text = json.dumps(text)  # quoted transport form
    elif roll < 0.15:
        text = text + text
    elif roll < 0.2:
        text = text[: rng.randint(0, len(text))]
    elif roll < 0.25:
        text = "[" + text + ","
    elif roll < 0.3:
        text = text.replace('"', "'", 2)
    return text


def test_random_lines(spark):
    rng = random.Random(11)
    lines = [_line(rng) for _ in range(3000)]
    rows = [(i, "t", 0, i, None, None, None, v) for i, v in enumerate(lines)]
    schema = (
        "record_id long, topic string, kafka_partition int, kafka_offset long, "
        "broker_time timestamp, spool_file string, line_no int, value string"
    )
    df = spark.createDataFrame(rows, schema).withColumn("broker_time", F.current_timestamp())
    got = {
        r["record_id"]: (r["reason"], r["t"], r["category_id"], r["ip"], r["event_type"])
        if r["reason"] is None else (r["reason"], None, None, None, None)
        for r in parse_records(df).select(
            "record_id", "reason", F.unix_seconds("event_time").alias("t"), "category_id", "ip", "event_type"
        ).collect()
    }
    diffs = [
        (lines[i], got[i], want)
        for i, want in ((i, bruteforce.parse(lines[i])) for i in range(len(lines)))
        if got[i] != want
    ]
    assert not diffs, diffs[:5]
