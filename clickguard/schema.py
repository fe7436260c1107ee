"""Schemas shared by batch and streaming code."""

from pyspark.sql import types as T

# A raw record as the ingest sees it: the message value plus its position.
RAW_RECORD = T.StructType(
    [
        T.StructField("record_id", T.LongType()),
        T.StructField("topic", T.StringType()),
        T.StructField("kafka_partition", T.IntegerType()),
        T.StructField("kafka_offset", T.LongType()),
        T.StructField("broker_time", T.TimestampType()),
        T.StructField("spool_file", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("value", T.StringType()),
    ]
)

# A typed event; arrival_time is optional for event-time detectors.
EVENT = T.StructType(
    [
        T.StructField("event_time", T.TimestampType()),
        T.StructField("category_id", T.IntegerType()),
        T.StructField("ip", T.StringType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("arrival_time", T.TimestampType()),
    ]
)

PARSED_EVENT = T.StructType(
    [
        T.StructField("record_id", T.LongType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("category_id", T.IntegerType()),
        T.StructField("ip", T.StringType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("arrival_time", T.TimestampType()),
    ]
)

REJECT = T.StructType(
    [
        T.StructField("record_id", T.LongType()),
        T.StructField("reason", T.StringType()),
        T.StructField("value", T.StringType()),
    ]
)

# The stored label table in its typed form, keyed by the first four columns.
LABEL = T.StructType(
    [
        T.StructField("ip", T.StringType()),
        T.StructField("category_id", T.IntegerType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("is_bot", T.BooleanType()),
    ]
)

# The stored label table in its five-text-column form.
LABEL_TEXT = T.StructType(
    [
        T.StructField("ip_address", T.StringType()),
        T.StructField("category_id", T.StringType()),
        T.StructField("unix_time", T.StringType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("is_bot", T.StringType()),
    ]
)

BLOCK_ENTRY = T.StructType(
    [
        T.StructField("ip", T.StringType()),
        T.StructField("blocked_at", T.TimestampType()),
        T.StructField("expires_at", T.TimestampType()),
        T.StructField("hits", T.LongType()),
    ]
)

EVENT_KEY = ["ip", "category_id", "event_time", "event_type"]
