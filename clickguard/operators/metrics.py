"""Per-IP window metrics, rule verdicts and member lists.

``window_metrics`` groups events by (ip, window) and measures each group:
``amount`` counts events (repeats included), ``clicks`` and ``views`` count
exact, case-sensitive ``click`` and ``view`` types, ``rate`` is clicks per view
(null without views) and ``categories`` counts distinct categories.

Plan: the count and conditional counts are map-side partial aggregates. On a
bounded frame the distinct count is planned by Catalyst as a two-level
aggregate keyed first by (ip, window, category), so a hot IP's rows are
pre-aggregated and spread over categories before the final group; streaming
frames, which reject ``count(DISTINCT)``, use the size of a collected set,
bounded by the number of categories.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickguard.config import Limits, WindowSpec
from clickguard.operators.windows import window_column, with_windows

METRIC_COLUMNS = [
    "ip", "window_start", "window_end", "amount", "clicks", "views", "rate", "categories",
]


def usable_events(events: DataFrame) -> DataFrame:
    """Rows with ip, category and type all present; the others cannot be judged."""
    return events.where(
        F.col("ip").isNotNull() & F.col("category_id").isNotNull() & F.col("event_type").isNotNull()
    )


def metric_aggregates(streaming: bool = False) -> list[Column]:
    """amount, clicks, views and categories as aggregate expressions over a group."""
    categories = (
        F.size(F.collect_set("category_id")) if streaming else F.count_distinct("category_id")
    )
    return [
        F.count(F.lit(1)).alias("amount"),
        F.count_if(F.col("event_type") == "click").alias("clicks"),
        F.count_if(F.col("event_type") == "view").alias("views"),
        categories.cast("int").alias("categories"),
    ]


def with_rate(agg: DataFrame) -> DataFrame:
    """Clicks per view; null without views."""
    return agg.withColumn("rate", F.try_divide(F.col("clicks"), F.col("views")))


def window_metrics(
    events: DataFrame, spec: WindowSpec = WindowSpec(), time_col: str = "event_time",
    extra: dict[str, Column] | None = None,
) -> DataFrame:
    """One row per (ip, window) holding at least one event, with its metrics; ``extra`` adds aggregates."""
    extra = extra or {}
    windowed = with_windows(events, spec, time_col)
    agg = windowed.groupBy("ip", "window_start", "window_end").agg(
        *metric_aggregates(), *[column.alias(name) for name, column in extra.items()]
    )
    return with_rate(agg).select(*METRIC_COLUMNS, *extra)


def streaming_window_metrics(
    events: DataFrame, spec: WindowSpec = WindowSpec(), time_col: str = "event_time",
    extra: list[Column] | None = None,
) -> DataFrame:
    """``window_metrics`` for a watermarked stream, grouping on the window
    expression itself as the state store requires; ``extra`` adds aggregates."""
    aggs = metric_aggregates(streaming=True) + list(extra or [])
    agg = events.groupBy(window_column(time_col, spec).alias("_w"), "ip").agg(*aggs)
    shaped = agg.withColumn("window_start", F.col("_w.start")).withColumn("window_end", F.col("_w.end")).drop("_w")
    return with_rate(shaped)


def rule_flags(limits: Limits = Limits()) -> dict[str, Column]:
    """The three strict rules over metric columns; a null rate never fires."""
    by_count = F.col("amount") > F.lit(limits.max_events)
    by_rate = (
        F.coalesce(F.col("rate") > F.lit(float(limits.max_rate)), F.lit(False))
        if limits.use_rate else F.lit(False)
    )
    by_categories = (
        F.col("categories") > F.lit(limits.max_categories) if limits.use_categories else F.lit(False)
    )
    return {"by_count": by_count, "by_rate": by_rate, "by_categories": by_categories}


def classify(metrics: DataFrame, limits: Limits = Limits(), with_flags: bool = True) -> DataFrame:
    """Add ``is_bot`` (never null) and, optionally, which rule fired."""
    flags = rule_flags(limits)
    is_bot = flags["by_count"] | flags["by_rate"] | flags["by_categories"]
    out = metrics
    if with_flags:
        for name, expr in flags.items():
            out = out.withColumn(name, expr)
    return out.withColumn("is_bot", F.coalesce(is_bot, F.lit(False)))


def count_verdicts(groups: DataFrame, max_events: int, count_col: str = "events") -> DataFrame:
    """The count rule alone: a group is a bot with more than ``max_events`` events."""
    return groups.withColumn("is_bot", F.col(count_col) > F.lit(max_events))


def window_members(events: DataFrame, spec: WindowSpec = WindowSpec(), limits: Limits = Limits()) -> DataFrame:
    """Each (ip, window) with its verdict and the full, unordered list of its events.

    The list of a hot window grows with its traffic; labelling should use
    ``labels.label_events`` (a join) instead of exploding these lists.
    """
    windowed = with_windows(events, spec)
    agg = windowed.groupBy("ip", "window_start", "window_end").agg(
        *metric_aggregates(),
        F.collect_list(F.struct("event_time", "category_id", "event_type")).alias("members"),
    )
    judged = classify(with_rate(agg), limits, with_flags=False)
    return judged.select("ip", "window_start", "window_end", "is_bot", "members")
