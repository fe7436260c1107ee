"""Feed-quality reports that explain detector counts.

``redelivered_events``: a record delivered again under a new record id counts
as a separate event in every detector; this lists the values that arrived more
than once, with how far apart.

``ip_text_variants``: IPs are compared as text, so one address written with
padding spaces, full-width digits or upper-case hex splits its traffic over
several groups and can stay under the limits; this lists addresses seen under
more than one text, and ``ip_variant_verdicts`` the windows that only reach the
limits once the variants are folded together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickguard.config import DEFAULT
from clickguard.operators.metrics import classify, window_metrics
from clickguard.operators.parse import parse_records
from clickguard.plans.raw import raw_records
from clickguard.session import materialize

# Full-width digits, full stop and colon, and their ASCII forms, position by position.
FULL_WIDTH = "０１２３４５６７８９．："
ASCII_FORMS = "0123456789.:"


def canonical_ip(ip: Column) -> Column:
    """Trimmed, full-width characters folded to ASCII, lower case (for IPv6 hex)."""
    return F.lower(F.trim(F.translate(ip, FULL_WIDTH, ASCII_FORMS)))


def redelivered_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid event values that arrived in more than one record, with the spread of their arrivals."""
    parsed = parse_records(raw_records(spark, data_dir)).where(F.col("reason").isNull())
    per_value = parsed.groupBy("value").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("record_id").alias("first_record"),
        F.max("record_id").alias("last_record"),
        F.min("arrival_time").alias("first_arrival"),
        F.max("arrival_time").alias("last_arrival"),
        F.first("ip", ignorenulls=True).alias("ip"),
        F.first("event_time", ignorenulls=True).alias("event_time"),
    )
    return per_value.where(F.col("copies") > 1).select(
        "ip", "event_time", "copies", "first_record", "last_record", "first_arrival", "last_arrival",
        (F.unix_micros("last_arrival") - F.unix_micros("first_arrival")).alias("spread_us"),
        "value",
    )


def ip_text_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Addresses seen under more than one text among the parsed events, with events per address."""
    events = parse_records(raw_records(spark, data_dir)).where(F.col("reason").isNull())
    per_text = events.groupBy(canonical_ip(F.col("ip")).alias("address"), F.col("ip")).agg(
        F.count(F.lit(1)).alias("events")
    )
    per_address = per_text.groupBy("address").agg(
        F.count(F.lit(1)).alias("variants"),
        F.sum("events").alias("events"),
        F.sort_array(F.collect_list("ip")).alias("texts"),
    )
    return per_address.where(F.col("variants") > 1)


def ip_variant_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rules-detector windows (default settings, parsed feed) that are bots once an
    address's text variants are folded together but where no single text is: the
    traffic that escapes the limits by writing one address several ways."""
    valid = parse_records(raw_records(spark, data_dir)).where(F.col("reason").isNull())
    events = materialize(valid.select("ip", "event_time", "category_id", "event_type"), "parsed-events")
    exact = classify(window_metrics(events, DEFAULT.windows), DEFAULT.limits, with_flags=False)
    exact_per_address = exact.groupBy(canonical_ip(F.col("ip")).alias("address"), "window_start").agg(
        F.bool_or("is_bot").alias("exact_bot"),
        F.count(F.lit(1)).alias("texts"),
    )
    folded_events = events.withColumn("ip", canonical_ip(F.col("ip")))
    folded = classify(window_metrics(folded_events, DEFAULT.windows), DEFAULT.limits, with_flags=True)
    joined = folded.withColumnRenamed("ip", "address").join(exact_per_address, ["address", "window_start"], "inner")
    return joined.where(F.col("is_bot") & ~F.col("exact_bot") & (F.col("texts") > 1)).select(
        "address", "window_start", "window_end", "texts", "amount", "rate", "categories",
        "by_count", "by_rate", "by_categories",
    )
