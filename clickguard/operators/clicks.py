"""Which views led to a click.

A view belongs to a click of the same IP and category that comes within ten minutes after it.
Both are first counted per second, so one ordered pass over the seconds of an (ip, category) adds
up the views of the minutes before each click, however many events share a second.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: How long before a click its views may lie, in seconds; both ends count.
REACH_S = 600
_KEY = ["ip", "category_id", "event_time"]


def views_before(events: DataFrame, reach_s: int = REACH_S) -> DataFrame:
    """For each (ip, category, time) with a click: ``views`` in the time before it, and the ``last_view``."""
    kinds = events.where(F.col("event_type").isin("click", "view"))
    view = F.col("event_type") == "view"
    seconds = kinds.groupBy(*_KEY).agg(F.count_if(view).alias("seen"), F.bool_or(~view).alias("clicked"))
    near = Window.partitionBy("ip", "category_id").orderBy(F.unix_micros("event_time")).rangeBetween(-reach_s * 1_000_000, 0)
    last = F.max(F.when(F.col("seen") > 0, F.col("event_time"))).over(near)
    return seconds.select(*_KEY, "clicked", F.sum("seen").over(near).alias("views"), last.alias("last_view")).where("clicked").drop("clicked")


def matched_clicks(events: DataFrame, reach_s: int = REACH_S) -> DataFrame:
    """Every click with the views that led to it: their number and the time of the last."""
    clicks = events.where("event_type = 'click'").select("record_id", *_KEY)
    return clicks.join(views_before(events, reach_s), _KEY).select("record_id", *_KEY, "views", "last_view")


def settled_clicks(events: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per different click with its number of ``copies`` and its ``status``: bot, unviewed or billable.

    ``labels`` holds a verdict and the number of copies for each event key.
    """
    clicks = labels.where("event_type = 'click'").select(*_KEY, "copies", "is_bot")
    status = F.when(F.col("is_bot"), "bot").when(F.col("views") == 0, "unviewed").otherwise("billable")
    return clicks.join(views_before(events), _KEY).select(*_KEY, "copies", status.alias("status"))
