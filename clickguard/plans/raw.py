"""Queries over the raw record feed (``ad_records``): ingest checks, parsing,
and the three detectors on parsed events.

The rules detector groups by event time (10-minute windows sliding by 5); the
band detector cuts 10-second arrival batches and keeps events dated from the
batch time to 10 s after; the arrival detector groups by arrival time
(10-second windows sliding by 5). Redelivered records count as separate events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickguard.config import DEFAULT, BandSpec, RuleSet
from clickguard.operators.labels import count_labels, key_labels, label_events, to_text_rows
from clickguard.operators.metrics import classify, count_verdicts
from clickguard.operators.metrics import window_metrics as metrics_of
from clickguard.operators.ordering import arrival_numbers, block_size, late_events, revised_windows
from clickguard.operators.parse import (
    cleaned_payloads,
    parse_records,
    rejected_records,
    strict_events,
    valid_events,
)
from clickguard.operators.windows import band_filter as band_rows, with_windows
from clickguard.session import materialize, read_table
from clickguard.sources.kafka import payloads
from clickguard.sources.spool import spool_lines

RECORD_COLUMNS = ["record_id", "topic", "kafka_partition", "kafka_offset", "broker_time", "spool_file", "line_no", "value"]


def raw_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw records: payload text with topic, partition, offset, arrival and spool position."""
    return read_table(spark, data_dir, "ad_records")


def raw_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed events of the valid records (``parse_events``)."""
    return valid_events(parse_records(raw_records(spark, data_dir)))


# ---------------------------------------------------------------- ingest and parsing


def kafka_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record of the ad topics with its payload text, position and arrival time."""
    return payloads(raw_records(spark, data_dir))


def kafka_arrival_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record of all topics with its number in one common order of arrival."""
    return arrival_numbers(raw_records(spark, data_dir))


KAFKA_ARRIVAL_ORDER_SQL = """
SELECT topic, kafka_partition, kafka_offset, min(broker_time) AS arrival_time,
       row_number() OVER (ORDER BY min(broker_time), encode(topic), kafka_partition, kafka_offset) AS arrival_no
FROM ad_records GROUP BY topic, kafka_partition, kafka_offset
"""


def clean_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record's value with backslashes removed, cut to its outermost braces."""
    return cleaned_payloads(raw_records(spark, data_dir))


def parse_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lenient parse: typed events of the valid records."""
    return raw_events(spark, data_dir)


def parse_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine: every record the parse does not accept, with the first reason, as written."""
    return materialize(rejected_records(parse_records(raw_records(spark, data_dir))), "quarantine")


def parse_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strict parse: the typed events, or a failed run naming a rejected record."""
    return strict_events(raw_records(spark, data_dir))


def reject_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected records by topic and reason, against all records of the topic.

    One pass: per (topic, reason) counts, with the topic totals from a window
    over those few rows; valid records (null reason) only feed the totals.
    """
    parsed = parse_records(raw_records(spark, data_dir), keep=["topic"])
    per_reason = parsed.groupBy("topic", "reason").agg(F.count(F.lit(1)).alias("rejects"))
    totals = F.sum("rejects").over(Window.partitionBy("topic"))
    out = per_reason.withColumn("records", totals).where(F.col("reason").isNotNull())
    return out.select(
        "topic", "reason", "rejects", "records", (F.col("rejects") / F.col("records")).alias("share")
    )


def spool_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records from files named ``data<digits>.json`` only, one per line."""
    return spool_lines(raw_records(spark, data_dir))


def spool_file_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per spool file: lines, valid, rejected, line range and arrival range."""
    parsed = parse_records(raw_records(spark, data_dir), keep=["spool_file", "line_no"]).where(
        F.col("spool_file").isNotNull()
    )
    return parsed.groupBy("spool_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("reason").isNull()).alias("valid"),
        F.count_if(F.col("reason").isNotNull()).alias("rejected"),
        F.min("line_no").alias("first_line"),
        F.max("line_no").alias("last_line"),
        F.min("arrival_time").alias("first_arrival"),
        F.max("arrival_time").alias("last_arrival"),
    )


# ---------------------------------------------------------------- rules detector on raw events


def rules_verdicts(events: DataFrame, rules: RuleSet = DEFAULT) -> DataFrame:
    """Window verdicts of the rules detector."""
    return classify(metrics_of(events, rules.windows), rules.limits, with_flags=False)


def raw_window_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per IP and 10-minute event-time window of the parsed feed: metrics and verdict."""
    v = rules_verdicts(raw_events(spark, data_dir))
    return v.select("ip", "window_start", "window_end", "amount", "clicks", "views", "rate", "categories", "is_bot")


def raw_labelled_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each parsed event once per window holding it, with that window's end and verdict."""
    events = materialize(raw_events(spark, data_dir).drop("arrival_time"), "parsed-events")
    return label_events(events, rules_verdicts(events), DEFAULT.windows, keep=["record_id"])


def rules_labels(events: DataFrame, rules: RuleSet = DEFAULT) -> DataFrame:
    """The rules detector's stored labels: one row per event key."""
    return key_labels(events, rules.windows, rules.limits).drop("copies")


# ---------------------------------------------------------------- band detector


def band_events(events: DataFrame, band: BandSpec = DEFAULT.band) -> DataFrame:
    return band_rows(events, band)


def band_counts(kept: DataFrame, band: BandSpec = DEFAULT.band) -> DataFrame:
    """Per (batch_time, ip): ``events`` counted once, and ``counted`` as judged
    (twice each when ``band.double_count``, as when a batch is united with itself)."""
    groups = kept.groupBy("batch_time", "ip").agg(F.count(F.lit(1)).alias("events"))
    factor = 2 if band.double_count else 1
    return groups.withColumn("counted", F.col("events") * F.lit(factor))


def band_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed events with their 10-second arrival batch, kept when dated in the band."""
    kept = band_events(raw_events(spark, data_dir))
    return kept.select("record_id", "batch_time", "event_time", "ip")


def band_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch and IP: events in the band, flagged above ten."""
    groups = band_counts(band_events(raw_events(spark, data_dir)))
    return count_verdicts(groups, DEFAULT.limits.max_events).select("batch_time", "ip", "events", "is_bot")


def band_verdicts_doubled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Band verdicts with each event counted twice (every batch united with itself)."""
    band = BandSpec(DEFAULT.band.batch_s, DEFAULT.band.lower_s, DEFAULT.band.upper_s, double_count=True)
    groups = band_counts(band_events(raw_events(spark, data_dir), band), band)
    return count_verdicts(groups, DEFAULT.limits.max_events, "counted").select(
        "batch_time", "ip", "events", "counted", "is_bot"
    )


def band_verdicts_lookback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Band verdicts with a band reaching 10 s back before the batch time as well."""
    band = BandSpec(DEFAULT.band.batch_s, 10, DEFAULT.band.upper_s)
    groups = band_counts(band_events(raw_events(spark, data_dir), band), band)
    return count_verdicts(groups, DEFAULT.limits.max_events).select("batch_time", "ip", "events", "is_bot")


def band_labels(events: DataFrame, rules: RuleSet = DEFAULT) -> DataFrame:
    """The band detector's stored labels: kept events, one row per key."""
    weight = 2 if rules.band.double_count else 1
    return count_labels(band_events(events, rules.band), ["batch_time", "ip"], rules.limits.max_events, weight)


# ---------------------------------------------------------------- arrival detector


def arrival_groups(events: DataFrame, rules: RuleSet = DEFAULT) -> DataFrame:
    """Per (ip, arrival window): events, and the count verdict."""
    windowed = with_windows(events, rules.arrival.as_window(), "arrival_time")
    groups = windowed.groupBy("ip", "window_start", "window_end").agg(F.count(F.lit(1)).alias("events"))
    return count_verdicts(groups, rules.limits.max_events)


def arrival_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per IP and 10-second arrival window (sliding by 5): events, flagged above ten."""
    return arrival_groups(raw_events(spark, data_dir)).select("ip", "window_start", "window_end", "events", "is_bot")


def arrival_labels(events: DataFrame, rules: RuleSet = DEFAULT) -> DataFrame:
    """The arrival detector's stored labels: one row per event key."""
    windowed = with_windows(events, rules.arrival.as_window(), "arrival_time")
    return count_labels(windowed, ["window_start", "ip"], rules.limits.max_events)


# ---------------------------------------------------------------- arrival order


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events arriving behind a one-minute watermark, and how many of their windows were closed."""
    # Block widths come from the raw id range: one cheap column, no parse.
    block = block_size(raw_records(spark, data_dir).select("record_id"), "record_id")
    events = materialize(raw_events(spark, data_dir).select("record_id", "ip", "event_time", "arrival_time"), "parsed-events")
    return late_events(events, DEFAULT.windows, block)


def revised_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """IP windows flagged at some point during arrival but not once all events are in."""
    events = materialize(
        raw_events(spark, data_dir).select("record_id", "event_time", "category_id", "ip", "event_type"),
        "revised-events",
    )
    return revised_windows(events, DEFAULT.windows, DEFAULT.limits)


def band_label_text_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The band detector's labels as five text columns, times as epoch seconds."""
    return to_text_rows(band_labels(raw_events(spark, data_dir)), "epoch")


def arrival_label_text_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The arrival detector's labels as five text columns, ISO-style times."""
    return to_text_rows(arrival_labels(raw_events(spark, data_dir)), "iso")
