"""Visits: the events of an IP for as long as the pause between two of them stays short.

A visit has no greatest length, and a hot IP may never pause, so no task may need a whole visit.
Events are counted per (ip, second, category) first. Where a visit starts is told by the pauses
between the seconds of an IP, which are ordered in stretches of time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickguard.operators.history import latest
from clickguard.operators.metrics import with_rate

#: Seconds of a stretch, which is what one task orders at a time.
STRETCH = 86_400


def visits(events: DataFrame, pause_s: int = 600) -> DataFrame:
    """One row per visit with the metrics of its events. A visit ends when the next event of the
    IP comes ``pause_s`` seconds or more after the one before."""
    t = F.unix_seconds("event_time")
    counts = events.groupBy("ip", t.alias("t"), "category_id").agg(
        F.count(F.lit(1)).alias("amount"),
        F.count_if(F.col("event_type") == "click").alias("clicks"),
        F.count_if(F.col("event_type") == "view").alias("views"),
    )
    last = latest(counts.select("ip", "t").distinct(), F.col("t"), "last", STRETCH, including=False)
    starts = F.when(F.coalesce(F.col("t") - F.col("last") >= pause_s, F.lit(True)), F.col("t"))
    placed = latest(last, starts, "start", STRETCH).select("ip", "t", "start")
    found = counts.join(placed, ["ip", "t"]).groupBy("ip", "start").agg(
        F.max("t").alias("end"),
        *[F.sum(name).alias(name) for name in ("amount", "clicks", "views")],
        F.count_distinct("category_id").cast("int").alias("categories"),
    )
    return with_rate(found).select(
        "ip", F.timestamp_seconds("start").alias("visit_start"), F.timestamp_seconds("end").alias("visit_end"),
        "amount", "clicks", "views", "rate", "categories",
    )
