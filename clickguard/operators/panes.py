"""Sliding windows put together from panes.

A pane is a stretch of time that lies wholly inside or outside any window, as long as the
greatest common divisor of window size and slide. Events are counted once per (ip, pane,
category), and windows are merged from these counts, so no event is copied for each window
that holds it. That pays where windows overlap much: a day that slides by 5 minutes has 288
windows for each event.
"""

from __future__ import annotations

from math import gcd

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickguard.config import WindowSpec
from clickguard.operators.metrics import METRIC_COLUMNS, with_rate
from clickguard.operators.windows import with_windows


def pane_counts(events: DataFrame, *specs: WindowSpec) -> DataFrame:
    """Events, clicks and views per ``ip``, ``pane_start`` and ``category_id``, in panes that fit all ``specs``."""
    pane = gcd(*[part for spec in specs for part in (spec.size_s, spec.slide_s)])
    start = F.window("event_time", f"{pane} seconds")["start"].alias("pane_start")
    return events.groupBy("ip", start, "category_id").agg(
        F.count(F.lit(1)).alias("amount"),
        F.count_if(F.col("event_type") == "click").alias("clicks"),
        F.count_if(F.col("event_type") == "view").alias("views"),
    )


def merged_windows(panes: DataFrame, spec: WindowSpec) -> DataFrame:
    """``metrics.window_metrics`` from the counts of panes."""
    merged = with_windows(panes, spec, "pane_start").groupBy("ip", "window_start", "window_end").agg(
        *[F.sum(name).alias(name) for name in ("amount", "clicks", "views")],
        F.count_distinct("category_id").cast("int").alias("categories"),
    )
    return with_rate(merged).select(*METRIC_COLUMNS)


def peaks(panes: DataFrame, spec: WindowSpec) -> DataFrame:
    """For each IP, over all windows: the most events and the earliest window that has them, and
    the most distinct categories.

    No window is written out. The sum over a window grows only where a pane enters it, so the
    windows that end with a pane of the IP are enough. A category counts in the windows from the
    first that reaches one of its panes to the last that starts with it; these stretches are
    added up in order.
    """
    if spec.size_s % spec.slide_s:
        raise ValueError("the slide must divide the window size")
    slide, reach = spec.slide_s, spec.size_s - spec.slide_s
    at = F.unix_seconds("pane_start")
    start = (at - F.pmod(at, F.lit(slide))).alias("at")
    held = panes.groupBy("ip", start, "category_id").agg(F.sum("amount").alias("amount"))

    window = Window.partitionBy("ip").orderBy("at").rangeBetween(-reach, 0)
    sums = held.groupBy("ip", "at").agg(F.sum("amount").alias("amount")).select(
        "ip", F.struct(F.sum("amount").over(window).alias("events"), (reach - F.col("at")).alias("before")).alias("sum")
    )
    busiest = sums.groupBy("ip").agg(F.max("sum").alias("sum"))

    order = Window.partitionBy("ip", "category_id").orderBy("at")
    apart = [F.coalesce(gap > spec.size_s, F.lit(True)).cast("int") for gap in (F.col("at") - F.lag("at").over(order), F.lead("at").over(order) - F.col("at"))]
    steps = held.select("ip", "at", apart[0].alias("enters"), apart[1].alias("leaves")).select("ip", F.inline(F.array(
        F.struct((F.col("at") - reach).alias("at"), F.col("enters").alias("step")),
        F.struct((F.col("at") + slide).alias("at"), (-F.col("leaves")).alias("step")),
    )))
    changes = steps.where("step <> 0").groupBy("ip", "at").agg(F.sum("step").alias("step"))
    running = changes.select("ip", F.sum("step").over(Window.partitionBy("ip").orderBy("at")).alias("categories"))
    widest = running.groupBy("ip").agg(F.max("categories").cast("int").alias("peak_categories"))
    return busiest.join(widest, "ip").select(
        "ip", F.col("sum.events").alias("peak_events"), F.timestamp_seconds(-F.col("sum.before")).alias("peak_start"), "peak_categories"
    )
