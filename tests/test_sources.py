"""Sources: Kafka-shaped frames, spool folders and the payload view."""

import os
import tempfile
from datetime import datetime, timezone

from pyspark.sql import functions as F

from clickguard.operators.parse import parse_events
from clickguard.plans import raw
from clickguard.schema import RAW_RECORD
from clickguard.sources.kafka import kafka_options, kafka_records, payloads
from clickguard.sources.spool import read_log, read_spool


def test_kafka_options_read_from_the_earliest_offset():
    opts = kafka_options("broker:9092")
    assert opts["startingOffsets"] == "earliest" and opts["failOnDataLoss"] == "false"
    assert opts["subscribe"] == "ad-events"


def test_kafka_shaped_frame_parses(spark):
    # Made-up Kafka rows for the test: binary values as a Kafka source delivers them.
    when = datetime(2024, 1, 1, tzinfo=timezone.utc)
    rows = [
        (None, b'{"unix_time": 1704067200, "category_id": 3, "ip": "1.2.3.4", "type": "view"},', "ad-events", 0, 5, when),
        (None, b"[]", "ad-events", 1, 9, when),
    ]
    kafka = spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset long, timestamp timestamp")
    records = kafka_records(kafka, ["other", "ad-events"])
    assert records.select("record_id").distinct().count() == 2
    events = parse_events(records).collect()
    assert [(e["ip"], e["category_id"], e["event_type"]) for e in events] == [("1.2.3.4", 3, "view")]
    assert payloads(records).where("payload = '[]'").count() == 1


def test_payloads_keep_every_record(spark, odd_dir):
    p = raw.kafka_payloads(spark, odd_dir)
    r = raw.raw_records(spark, odd_dir)
    assert p.count() == r.count()
    assert p.join(r, "record_id").where("NOT (payload <=> value) OR arrival_time != broker_time").count() == 0


def _spool_folder():
    """A spool folder of made-up files, some named like spool files and some not."""
    folder = tempfile.mkdtemp(prefix="spool-")
    line = '{"unix_time": 1704067200, "category_id": 3, "ip": "1.2.3.4", "type": "view"}'
    for name in ("data1.json", "data22.json", "data3.json.tmp", "data4.JSON", "notes-3.txt", "datax.json"):
        with open(os.path.join(folder, name), "w") as fh:
            fh.write(f"[{line},\n{line}\n]\n" if name == "data1.json" else f"{line},\n")
    return folder


def test_spool_names_are_matched_exactly(spark):
    folder = _spool_folder()
    lines = read_spool(spark, folder, streaming=False)
    assert sorted({r[0] for r in lines.select("spool_file").collect()}) == ["data1.json", "data22.json"]
    assert lines.count() == 4


def test_spool_stream_reads_the_same_lines(spark):
    folder = _spool_folder()
    stream = read_spool(spark, folder, streaming=True, max_files_per_trigger=1)
    name = "spool_lines_test"
    q = stream.writeStream.format("memory").queryName(name).trigger(availableNow=True).option(
        "checkpointLocation", tempfile.mkdtemp(prefix="spool-cp-")
    ).start()
    q.awaitTermination()
    got = spark.table(name).select("spool_file", "value").collect()
    want = read_spool(spark, folder, streaming=False).select("spool_file", "value").collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, want))


def test_spool_file_ingest_filters_names(spark, odd_dir):
    kept = raw.spool_file_ingest(spark, odd_dir)
    assert kept.where(~F.col("spool_file").rlike(r"^data[0-9]+\.json$")).count() == 0
    all_named = raw.raw_records(spark, odd_dir).where(F.col("spool_file").rlike(r"^data[0-9]+\.json$"))
    assert kept.count() == all_named.count()


def test_read_log_gives_one_record_per_line(spark):
    folder = _spool_folder()
    lines = read_log(spark, os.path.join(folder, "data1.json"))
    assert lines.columns == RAW_RECORD.names and lines.count() == 3
    assert parse_events(lines).count() == 2


def test_kafka_ids_tell_topics_and_partitions_apart(spark):
    rows = [(t, p, o) for t in ("a", "b") for p in (0, 1, 65_535) for o in (0, 1, 1 << 39)]
    kafka = spark.createDataFrame(rows, "topic string, partition int, offset long").selectExpr("*", "null as timestamp", "null as value")
    ids = {(r[0], r[1], r[2]): r[3] for r in kafka_records(kafka, ["a", "b"]).select("topic", "kafka_partition", "kafka_offset", "record_id").collect()}
    assert len(set(ids.values())) == len(rows) and min(ids.values()) > 0
    assert all(ids[(t, p, 0)] < ids[(t, p, 1)] < ids[(t, p, 1 << 39)] for t, p, _ in rows)


def test_spool_job_labels_events_and_sets_lines_aside(spark):
    from clickguard.plans import jobs

    folder = _spool_folder()
    out = jobs.run_spool_job(spark, folder, tempfile.mkdtemp(prefix="spool-job-") + "/out")
    labels = spark.read.parquet(out.labels).collect()
    assert [(r["ip"], r["is_bot"]) for r in labels] == [("1.2.3.4", False)]
    aside = spark.read.parquet(out.quarantine).select("spool_file", "reason", "value").collect()
    assert [tuple(r) for r in aside] == [("data1.json", "no_object", "]")]
    assert len(os.listdir(folder)) == 6
