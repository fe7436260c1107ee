"""Bounded-memory variants of the detector's measurements.

Heavy hitters use Spark's frequent-items sketch (``approx_top_k``) and distinct
counts use HyperLogLog++ (``approx_count_distinct``); both are aggregates with
map-side partial sketches, so a hot key never needs its values in one place.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickguard.config import DEFAULT
from clickguard.operators.metrics import classify
from clickguard.operators.windows import with_windows
from clickguard.plans import archive, raw

# Reporting rule for heavy hitters: every IP with at least REPORT_SHARE of the
# events, none below half of it; estimates are within TRACKED_ERROR x N.
REPORT_SHARE = 0.01
TRACK_ITEMS = 100_000
# Relative standard deviation of the distinct-count sketches: one for counts per hour,
# and one for the few categories of a window, whose sketch is a thirtieth of the size.
DISTINCT_RSD = 0.01
CATEGORY_RSD = 0.05


def heavy_hitters(values: DataFrame, col: str, share: float = REPORT_SHARE) -> DataFrame:
    """Values holding at least ``share`` of all rows, with estimated counts, in one pass.

    The sketch tracks ``TRACK_ITEMS`` items (error about 3.5 / TRACK_ITEMS of
    all rows); a value is reported when its estimate reaches ``0.75 * share``,
    which keeps every value at ``share`` and none below ``share / 2``. At most
    ``2 / share`` values can reach half the share, so that many are asked for.
    """
    most = math.ceil(2 / share)
    tracked = max(TRACK_ITEMS, 20 * most)
    sketched = values.agg(
        F.expr(f"approx_top_k({col}, {most}, {tracked})").alias("_top"),
        F.count(F.lit(1)).alias("_n"),
    )
    items = sketched.select("_n", F.explode("_top").alias("_t"))
    return items.where(F.col("_t.count") >= F.lit(0.75 * share) * F.col("_n")).select(
        F.col("_t.item").alias(col), F.col("_t.count").cast("long").alias("events_est")
    )


def approx_heavy_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """IPs above 1% of the parsed raw events, with estimated counts, found in one pass."""
    return heavy_hitters(raw.raw_events(spark, data_dir).select("ip"), "ip")


def approx_hourly_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hour: exact events, estimated distinct IPs and distinct flagged IPs."""
    labels = archive.key_labels(archive.archive_events(spark, data_dir))
    return labels.groupBy(F.date_trunc("hour", "event_time").alias("hour")).agg(
        F.sum("copies").cast("long").alias("events"),
        F.approx_count_distinct("ip", DISTINCT_RSD).alias("ips_est"),
        F.approx_count_distinct(F.when(F.col("is_bot"), F.col("ip")), DISTINCT_RSD).alias("flagged_ips_est"),
    )


def approx_window_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Window verdicts with the distinct-category count estimated by a sketch."""
    events = archive.archive_events(spark, data_dir)
    windowed = with_windows(events, DEFAULT.windows)
    agg = windowed.groupBy("ip", "window_start", "window_end").agg(
        F.count(F.lit(1)).alias("amount"),
        F.count_if(F.col("event_type") == "click").alias("clicks"),
        F.count_if(F.col("event_type") == "view").alias("views"),
        F.approx_count_distinct("category_id", CATEGORY_RSD).alias("categories_est"),
    ).withColumn("rate", F.try_divide(F.col("clicks"), F.col("views")))
    judged = classify(agg.withColumn("categories", F.col("categories_est")), DEFAULT.limits, with_flags=False)
    return judged.select("ip", "window_start", "window_end", "amount", "rate", "categories_est", "is_bot")
