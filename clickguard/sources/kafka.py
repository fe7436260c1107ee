"""Kafka topics as raw records.

``read_kafka`` subscribes from the earliest offset and tolerates lost offsets;
``kafka_records`` maps Kafka's columns onto the raw-record shape used
everywhere else (``record_id, topic, kafka_partition, kafka_offset,
broker_time, spool_file, line_no, value``). The Kafka connector must be on the
classpath; a table of stored records in the same shape (as written by an
archiving consumer) needs no mapping.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DEFAULT_TOPIC = "ad-events"


def kafka_options(servers: str, topics: str = DEFAULT_TOPIC, **extra: str) -> dict[str, str]:
    """Source options: subscribe from the earliest offset; do not fail on lost offsets."""
    opts = {
        "kafka.bootstrap.servers": servers,
        "subscribe": topics,
        "startingOffsets": "earliest",
        "failOnDataLoss": "false",
    }
    opts.update(extra)
    return opts


def read_kafka(
    spark: SparkSession, servers: str, topics: str = DEFAULT_TOPIC, streaming: bool = True, **extra: str
) -> DataFrame:
    """Raw records of the topics, as a stream (default) or a bounded read."""
    reader = spark.readStream if streaming else spark.read
    src = reader.format("kafka").options(**kafka_options(servers, topics, **extra)).load()
    return kafka_records(src, topics.split(","))


def kafka_records(kafka: DataFrame, topics: list[str]) -> DataFrame:
    """Kafka's (topic, partition, offset, timestamp, value) as raw records.

    ``record_id`` packs the offset (40 bits), the topic's place in ``topics`` (7 bits) and the
    partition (16 bits). It is unique and rises within a partition; to keep ids stable, append
    new topics at the end. ``ordering.arrival_numbers`` gives one order over all
    partitions. The value is decoded as UTF-8 text.
    """
    place = F.array_position(F.array(*[F.lit(name.strip()) for name in topics]), F.col("topic"))
    return kafka.select(
        (F.col("offset") * F.lit(1 << 23) + place * F.lit(1 << 16) + F.col("partition")).alias("record_id"),
        F.col("topic"),
        F.col("partition").cast("int").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        F.col("timestamp").alias("broker_time"),
        F.lit(None).cast("string").alias("spool_file"),
        F.lit(None).cast("int").alias("line_no"),
        F.col("value").cast("string").alias("value"),
    )


def payloads(records: DataFrame) -> DataFrame:
    """Each record's payload as text with its position and arrival time; nothing dropped."""
    return records.select(
        "record_id",
        "topic",
        "kafka_partition",
        "kafka_offset",
        F.col("broker_time").alias("arrival_time"),
        F.col("value").alias("payload"),
    )
