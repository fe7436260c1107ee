"""The three detectors side by side on one feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickguard.config import DEFAULT, RuleSet
from clickguard.operators.labels import key_labels
from clickguard.plans import raw
from clickguard.schema import EVENT_KEY
from clickguard.session import materialize


def verdict_counts(events: DataFrame, rules: RuleSet = DEFAULT) -> DataFrame:
    """Distinct events, their records and their IPs by what each detector says of them.

    ``band`` is ``none`` for events outside the band of their batch.
    """

    def said(name: str):
        return F.when(F.col(name), "bot").when(~F.col(name), "human").otherwise("none").alias(name)

    by_rules = key_labels(events, rules.windows, rules.limits).withColumnRenamed("is_bot", "rules")
    by_band = raw.band_labels(events, rules).withColumnRenamed("is_bot", "band")
    by_arrival = raw.arrival_labels(events, rules).withColumnRenamed("is_bot", "arrival")
    both = by_rules.join(by_band, EVENT_KEY, "left").join(by_arrival, EVENT_KEY, "left")
    verdicts = ["rules", "band", "arrival"]
    per_ip = both.select("ip", "copies", *map(said, verdicts)).groupBy(*verdicts, "ip").agg(
        F.count(F.lit(1)).alias("events"), F.sum("copies").alias("records")
    )
    return per_ip.groupBy(*verdicts).agg(
        F.sum("events").alias("events"), F.sum("records").alias("records"), F.count(F.lit(1)).alias("ips")
    )


def compare_detectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often the rules, band and arrival detectors agree on the raw feed, and where they differ."""
    events = raw.raw_events(spark, data_dir).select(*EVENT_KEY, "arrival_time")
    return verdict_counts(materialize(events, "parsed-events"))
