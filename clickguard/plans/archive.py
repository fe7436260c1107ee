"""Rules detector over the typed event archive, and the reports built on it.

Events are the archive rows with ip, category_id and event_type present;
repeated rows count separately. Windows are 10 minutes sliding by 5, and the
three default rules apply (``config.DEFAULT``).

Each query has, where SQL can state its result, a DuckDB statement over the
same tables as a constant beside it (``*_SQL``), used by the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from clickguard.config import DEFAULT, Limits, RuleSet, WindowSpec
from clickguard.functions.times import format_time
from clickguard.operators.labels import bots_only, event_keys, judged_keys, key_labels, to_text_rows
from clickguard.operators.metrics import classify, usable_events, window_members as members_of
from clickguard.operators.metrics import window_metrics as metrics_of
from clickguard.schema import EVENT_KEY
from clickguard.session import read_table

# Copies of one event that are written out at a time.
COPY_BLOCK = 10_000

# ---------------------------------------------------------------- building blocks


def archive_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judgeable archive events: the four event columns, rows with a null field skipped."""
    raw = read_table(spark, data_dir, "event_archive").select(
        "event_time", "category_id", "ip", "event_type"
    )
    return usable_events(raw)


def verdicts(events: DataFrame, spec: WindowSpec = DEFAULT.windows, limits: Limits = DEFAULT.limits) -> DataFrame:
    """``window_metrics`` with the rule flags and ``is_bot``."""
    return classify(metrics_of(events, spec), limits, with_flags=True)


# ---------------------------------------------------------------- oracle SQL

ARCHIVE_EVENTS_SQL = """
SELECT ip, category_id, event_type, event_time, CAST(epoch(event_time) AS BIGINT) AS t
FROM event_archive
WHERE ip IS NOT NULL AND category_id IS NOT NULL AND event_type IS NOT NULL
"""

WINDOW_METRICS_SQL = f"""
WITH ev AS ({ARCHIVE_EVENTS_SQL}),
w AS (SELECT ev.*, (t // 300) * 300 - k * 300 AS ws FROM ev, (VALUES (0), (1)) AS s(k))
SELECT ip, to_timestamp(ws) AS window_start, to_timestamp(ws + 600) AS window_end,
       CAST(count(*) AS BIGINT) AS amount,
       CAST(count(*) FILTER (WHERE event_type = 'click') AS BIGINT) AS clicks,
       CAST(count(*) FILTER (WHERE event_type = 'view') AS BIGINT) AS views,
       CAST(count(*) FILTER (WHERE event_type = 'click') AS DOUBLE)
         / nullif(count(*) FILTER (WHERE event_type = 'view'), 0) AS rate,
       CAST(count(DISTINCT category_id) AS INTEGER) AS categories
FROM w GROUP BY ip, ws
"""

BOT_VERDICTS_SQL = f"""
WITH m AS ({WINDOW_METRICS_SQL})
SELECT ip, window_start, window_end, amount, rate, categories,
       amount > 10 AS by_count, coalesce(rate > 3.0, false) AS by_rate, categories > 5 AS by_categories,
       amount > 10 OR coalesce(rate > 3.0, false) OR categories > 5 AS is_bot
FROM m
"""

RULE_ATTRIBUTION_SQL = f"""
WITH v AS ({BOT_VERDICTS_SQL})
SELECT by_count, by_rate, by_categories, CAST(count(*) AS BIGINT) AS windows,
       CAST(count(DISTINCT ip) AS BIGINT) AS ips
FROM v WHERE is_bot GROUP BY by_count, by_rate, by_categories
"""

LABELLED_EVENTS_SQL = f"""
WITH ev AS ({ARCHIVE_EVENTS_SQL}),
v AS ({BOT_VERDICTS_SQL}),
w AS (SELECT ev.*, (t // 300) * 300 - k * 300 AS ws FROM ev, (VALUES (0), (1)) AS s(k))
SELECT w.event_time, w.category_id, w.ip, w.event_type, v.window_end, v.is_bot
FROM w JOIN v ON w.ip = v.ip AND to_timestamp(w.ws) = v.window_start
"""

BOT_EVENTS_SQL = f"""
SELECT event_time, category_id, ip, event_type, window_end FROM ({LABELLED_EVENTS_SQL}) WHERE is_bot
"""

BACKFILL_LABELS_SQL = f"""
SELECT ip, category_id, event_time, event_type, bool_or(is_bot) AS is_bot
FROM ({LABELLED_EVENTS_SQL}) GROUP BY ip, category_id, event_time, event_type
"""

WINDOW_DISAGREEMENTS_SQL = f"""
WITH l AS (SELECT DISTINCT ip, category_id, event_time, event_type, window_end, is_bot FROM ({LABELLED_EVENTS_SQL}))
SELECT ip, category_id, event_time, event_type,
       min(window_end) AS early_window_end, arg_min(is_bot, window_end) AS early_is_bot,
       max(window_end) AS late_window_end, arg_max(is_bot, window_end) AS late_is_bot
FROM l GROUP BY ip, category_id, event_time, event_type
HAVING bool_or(is_bot) AND NOT bool_and(is_bot)
"""

IDENTICAL_EVENT_KEYS_SQL = f"""
SELECT ip, category_id, event_time, event_type, CAST(count(*) AS BIGINT) AS copies
FROM ({ARCHIVE_EVENTS_SQL}) GROUP BY ip, category_id, event_time, event_type HAVING count(*) > 1
"""

LABEL_TEXT_EXPORT_SQL = f"""
SELECT ip AS ip_address, CAST(category_id AS VARCHAR) AS category_id,
       strftime(event_time AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') AS unix_time,
       event_type, CASE WHEN is_bot THEN 'true' ELSE 'false' END AS is_bot
FROM ({BACKFILL_LABELS_SQL})
"""

EVENT_TIME_STYLES_SQL = """
SELECT DISTINCT event_time,
       strftime(event_time AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') AS sql_text,
       CAST(CAST(epoch(event_time) AS BIGINT) AS VARCHAR) AS epoch_text,
       CASE WHEN second(event_time AT TIME ZONE 'UTC') = 0
            THEN strftime(event_time AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M')
            ELSE strftime(event_time AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S') END AS iso_text
FROM event_archive
"""

_BOT_ROWS_SQL = f"""
SELECT e.*, coalesce(b.is_bot, false) AS bot
FROM ({ARCHIVE_EVENTS_SQL}) e
JOIN ({BACKFILL_LABELS_SQL}) b USING (ip, category_id, event_time, event_type)
"""

HOURLY_BOT_TRAFFIC_SQL = f"""
SELECT to_timestamp((t // 3600) * 3600) AS hour, CAST(count(*) AS BIGINT) AS events,
       CAST(count(*) FILTER (WHERE bot) AS BIGINT) AS bot_events,
       CAST(count(DISTINCT ip) AS BIGINT) AS ips,
       CAST(count(DISTINCT ip) FILTER (WHERE bot) AS BIGINT) AS flagged_ips
FROM ({_BOT_ROWS_SQL}) GROUP BY t // 3600
"""

CATEGORY_BOT_SHARE_SQL = f"""
SELECT category_id, CAST(count(*) AS BIGINT) AS events,
       CAST(count(*) FILTER (WHERE bot) AS BIGINT) AS bot_events,
       CAST(count(*) FILTER (WHERE bot) AS DOUBLE) / count(*) AS bot_share,
       CAST(count(*) FILTER (WHERE event_type = 'click') AS BIGINT) AS clicks,
       CAST(count(*) FILTER (WHERE event_type = 'click' AND bot) AS BIGINT) AS bot_clicks
FROM ({_BOT_ROWS_SQL}) GROUP BY category_id
"""

IP_FLAG_SUMMARY_SQL = f"""
WITH v AS ({BOT_VERDICTS_SQL}),
per_ip AS (
  SELECT ip, CAST(count(*) AS BIGINT) AS windows, CAST(count(*) FILTER (WHERE is_bot) AS BIGINT) AS bot_windows,
         min(window_end) FILTER (WHERE is_bot) AS first_flagged, max(window_end) FILTER (WHERE is_bot) AS last_flagged
  FROM v GROUP BY ip),
ev AS (SELECT ip, CAST(count(*) AS BIGINT) AS events FROM ({ARCHIVE_EVENTS_SQL}) GROUP BY ip)
SELECT per_ip.ip, windows, bot_windows, events, first_flagged, last_flagged
FROM per_ip JOIN ev USING (ip)
"""

TOP_BOT_IPS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY bot_windows DESC, events DESC, encode(ip) ASC) AS INTEGER) AS rank,
       ip, bot_windows, events
FROM ({IP_FLAG_SUMMARY_SQL}) WHERE bot_windows > 0
ORDER BY rank LIMIT 20
"""

# ---------------------------------------------------------------- queries


def window_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per IP and 10-minute window (sliding by 5): events, clicks, views, click-to-view ratio, categories."""
    return metrics_of(archive_events(spark, data_dir), DEFAULT.windows)


def bot_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each IP window's verdict under the three default rules, with the rules that fired."""
    v = verdicts(archive_events(spark, data_dir))
    return v.select(
        "ip", "window_start", "window_end", "amount", "rate", "categories",
        "by_count", "by_rate", "by_categories", "is_bot",
    )


def rule_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bot windows counted by the combination of rules that flagged them."""
    v = verdicts(archive_events(spark, data_dir)).where("is_bot")
    return v.groupBy("by_count", "by_rate", "by_categories").agg(
        F.count(F.lit(1)).alias("windows"), F.count_distinct("ip").alias("ips")
    )


def window_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each IP window with its verdict and the full list of its member events."""
    return members_of(archive_events(spark, data_dir), DEFAULT.windows, DEFAULT.limits)


def labelled(events: DataFrame, spec: WindowSpec = DEFAULT.windows, limits: Limits = DEFAULT.limits) -> DataFrame:
    """Every event once per window holding it, with that window's end and verdict.

    Keys are judged once and repeated by their copy count afterwards, in two steps so that
    no list grows with the copies of one key.
    """
    blocks = F.sequence(F.lit(0).cast("long"), F.col("copies") - 1, F.lit(COPY_BLOCK).cast("long"))
    in_blocks = judged_keys(events, spec, limits).withColumn("_from", F.explode(blocks))
    left = F.least(F.col("copies") - F.col("_from"), F.lit(COPY_BLOCK)).cast("int")
    return in_blocks.withColumn("_copy", F.explode(F.array_repeat(F.lit(True), left))).select(
        "event_time", "category_id", "ip", "event_type", "window_end", "is_bot"
    )


def labelled_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every archive event with the verdict of each of its two windows."""
    return labelled(archive_events(spark, data_dir))


def bot_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled event rows whose window was flagged, as fed to the blocklist."""
    return bots_only(labelled(archive_events(spark, data_dir))).drop("is_bot")


def window_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events whose two overlapping windows give different verdicts."""
    rows = judged_keys(archive_events(spark, data_dir), DEFAULT.windows, DEFAULT.limits)
    per_key = rows.groupBy(*EVENT_KEY).agg(
        F.min_by(F.struct("window_end", "is_bot"), "window_end").alias("early"),
        F.max_by(F.struct("window_end", "is_bot"), "window_end").alias("late"),
        F.bool_or("is_bot").alias("_any"),
        F.bool_and("is_bot").alias("_all"),
    )
    return per_key.where(F.col("_any") & ~F.col("_all")).select(
        *EVENT_KEY,
        F.col("early.window_end").alias("early_window_end"),
        F.col("early.is_bot").alias("early_is_bot"),
        F.col("late.window_end").alias("late_window_end"),
        F.col("late.is_bot").alias("late_is_bot"),
    )


def identical_event_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event keys occurring more than once: separate in metrics, one stored label."""
    keys = event_keys(archive_events(spark, data_dir))
    return keys.where(F.col("copies") > 1).select(*EVENT_KEY, "copies")


def archive_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored label table for the archive, one row per event key (not written)."""
    return key_labels(archive_events(spark, data_dir)).select(*EVENT_KEY, "is_bot")


def label_text_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The archive labels as the stored table's five text columns, SQL-style times."""
    return to_text_rows(archive_labels(spark, data_dir), "sql")


def event_time_styles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct archive event time in the three stored text styles."""
    times = read_table(spark, data_dir, "event_archive").select("event_time").distinct()
    return times.select(
        "event_time",
        format_time(F.col("event_time"), "sql").alias("sql_text"),
        format_time(F.col("event_time"), "epoch").alias("epoch_text"),
        format_time(F.col("event_time"), "iso").alias("iso_text"),
    )


def _hour(ts: str) -> F.Column:
    return F.date_trunc("hour", F.col(ts))


def hourly_bot_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC hour: events, bot events, distinct IPs and flagged IPs.

    Two plain aggregations: per (hour, ip) first, which collapses a hot IP to one
    row per hour, then per hour, where distinct IPs are simply rows.
    """
    labels = key_labels(archive_events(spark, data_dir))
    bot_copies = F.when(F.col("is_bot"), F.col("copies")).otherwise(0)
    per_ip = labels.groupBy(_hour("event_time").alias("hour"), "ip").agg(
        F.sum("copies").alias("events"),
        F.sum(bot_copies).alias("bot_events"),
    )
    return per_ip.groupBy("hour").agg(
        F.sum("events").cast("long").alias("events"),
        F.sum("bot_events").cast("long").alias("bot_events"),
        F.count(F.lit(1)).alias("ips"),
        F.count_if(F.col("bot_events") > 0).alias("flagged_ips"),
    )


def category_bot_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ad category, the share of its traffic labelled bot, overall and for clicks."""
    labels = key_labels(archive_events(spark, data_dir))
    bot = F.col("is_bot")
    click = F.col("event_type") == "click"
    agg = labels.groupBy("category_id").agg(
        F.sum("copies").cast("long").alias("events"),
        F.sum(F.when(bot, F.col("copies")).otherwise(0)).cast("long").alias("bot_events"),
        F.sum(F.when(click, F.col("copies")).otherwise(0)).cast("long").alias("clicks"),
        F.sum(F.when(click & bot, F.col("copies")).otherwise(0)).cast("long").alias("bot_clicks"),
    )
    return agg.select(
        "category_id", "events", "bot_events",
        (F.col("bot_events") / F.col("events")).alias("bot_share"), "clicks", "bot_clicks",
    )


def flag_summary(events: DataFrame, spec: WindowSpec = DEFAULT.windows, limits: Limits = DEFAULT.limits) -> DataFrame:
    """Per IP: windows, bot windows, events, first and last flagged window end."""
    # Of the windows that hold an event, exactly one starts within a slide before it.
    started = F.unix_seconds("event_time") < F.unix_seconds("window_start") + F.lit(spec.slide_s)
    v = classify(metrics_of(events, spec, extra={"started": F.count_if(started)}), limits, with_flags=False)
    ends = F.when(F.col("is_bot"), F.col("window_end"))
    return v.groupBy("ip").agg(
        F.count(F.lit(1)).alias("windows"),
        F.count_if("is_bot").alias("bot_windows"),
        F.sum("started").alias("events"),
        F.min(ends).alias("first_flagged"),
        F.max(ends).alias("last_flagged"),
    )


def ip_flag_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each IP's detector history: windows, bot windows, events, first and last flagged."""
    return flag_summary(archive_events(spark, data_dir))


def top_bot_ips(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The IPs with the most bot windows (then most events, then by IP bytes), ranked."""
    s = flag_summary(archive_events(spark, data_dir)).where(F.col("bot_windows") > 0)
    # A global top-n: each partition keeps its n best before one small final sort.
    order = [F.col("bot_windows").desc(), F.col("events").desc(), F.col("ip").cast("binary").asc()]
    top = s.orderBy(*order).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", "ip", "bot_windows", "events")


def rule_set_rows(spark: SparkSession, data_dir: str) -> list[RuleSet]:
    """The stored detector settings (a small, fixed table)."""
    rows = read_table(spark, data_dir, "rule_sets").orderBy("rule_set_id").collect()
    return [RuleSet.from_row(r.asDict()) for r in rows]
