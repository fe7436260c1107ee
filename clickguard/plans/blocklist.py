"""Blocklist queries: replay, proposals, merge, lookups and coverage.

Flagged times of an IP are the distinct event times of its archive labels with
``is_bot`` true (rules detector, default settings). The kept blocklist is
``blocklist_snapshot``; its entries may overlap or repeat.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickguard.config import DEFAULT
from clickguard.operators.blocklist import (
    active_at,
    expiring_entries,
    first_flagged,
    merge_entries,
    within_entries,
)
from clickguard.plans import archive
from clickguard.session import fresh_dir, materialize, read_table

ACTIVE_AT = "2026-05-06 12:00:00"


def flagged_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """(ip, t): distinct event times of flagged archive labels."""
    labels = archive.key_labels(archive.archive_events(spark, data_dir))
    return labels.where("is_bot").select("ip", F.col("event_time").alias("t")).distinct()


def snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The kept blocklist: entries with their flagged event, start and exclusive end."""
    return read_table(spark, data_dir, "blocklist_snapshot")


def replayed_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The blocklist replayed over the archive's flagged times (not written)."""
    return expiring_entries(flagged_times(spark, data_dir), DEFAULT.block)


def blocklist_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay of the expiring blocklist over the archive, written as the blocklist table."""
    path = fresh_dir(spark, "blocklist") + "/entries"
    replayed_entries(spark, data_dir).write.parquet(path)
    return spark.read.parquet(path)


def blocklist_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC hour: entries started and expired, and IPs listed again after an earlier entry."""
    first = F.min("blocked_at").over(Window.partitionBy("ip"))
    entries = replayed_entries(spark, data_dir).withColumn("again", F.col("blocked_at") > first)
    ends = F.array(
        F.struct(F.date_trunc("hour", "blocked_at").alias("hour"), F.lit(1).alias("start"), F.col("again")),
        F.struct(F.date_trunc("hour", "expires_at").alias("hour"), F.lit(0).alias("start"), F.lit(False).alias("again")),
    )
    per_ip = entries.select("ip", F.inline(ends)).groupBy("hour", "ip").agg(
        F.sum("start").alias("started"), F.sum(1 - F.col("start")).alias("expired"), F.bool_or("again").alias("again")
    )
    return per_ip.groupBy("hour").agg(
        F.sum("started").alias("started"), F.sum("expired").alias("expired"), F.count_if("again").alias("relisted_ips")
    )


def blocklist_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each flagged IP with its earliest flagged time, unless the kept list already holds it then."""
    first = first_flagged(flagged_times(spark, data_dir))
    kept = snapshot(spark, data_dir).select("ip", "blocked_at", "expires_at")
    return within_entries(first, kept, "first_flagged", "left_anti").select("ip", "first_flagged")


def newly_blocked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replayed entries that would add an IP the kept list does not hold at that moment."""
    entries = replayed_entries(spark, data_dir).select("ip", "blocked_at", "expires_at")
    kept = snapshot(spark, data_dir).select("ip", "blocked_at", "expires_at")
    starts = entries.select("ip", F.col("blocked_at").alias("start"), F.col("expires_at").alias("end"))
    fresh = within_entries(starts, kept, "start", "left_anti")
    return fresh.select("ip", F.col("start").alias("blocked_at"), F.col("end").alias("expires_at"))


def blocklist_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """The kept list merged with new entries for flagged times it does not cover, written in its place."""
    merged = merge_entries(flagged_times(spark, data_dir), snapshot(spark, data_dir), DEFAULT.block)
    path = fresh_dir(spark, "blocklist-update") + "/entries"
    merged.write.parquet(path)
    return spark.read.parquet(path)


def blocklist_active_at(spark: SparkSession, data_dir: str, at: str = ACTIVE_AT) -> DataFrame:
    """IPs the kept list holds at one moment, with the span of their live entries."""
    return active_at(snapshot(spark, data_dir), at)


def events_while_blocked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traffic from IPs while the kept list held them."""
    events = archive.archive_events(spark, data_dir)
    kept = snapshot(spark, data_dir).select("ip", "blocked_at", "expires_at")
    blocked = within_entries(events, kept, "event_time", "left_semi")
    return blocked.groupBy("ip").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("event_type") == "click").alias("clicks"),
        F.min("event_time").alias("first_event"),
        F.max("event_time").alias("last_event"),
    )


def blocklist_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per IP: bot events, those inside a replayed entry, and the number of entries."""
    labels = archive.key_labels(archive.archive_events(spark, data_dir))
    bots = materialize(labels.where("is_bot").select("ip", "event_time", "copies"), "coverage-bots")
    flagged = bots.select("ip", F.col("event_time").alias("t")).distinct()
    entries = expiring_entries(flagged, DEFAULT.block)
    covered = within_entries(bots, entries, "event_time", "left_semi")
    per_ip = bots.groupBy("ip").agg(F.sum("copies").cast("long").alias("bot_events"))
    per_ip_cov = covered.groupBy("ip").agg(F.sum("copies").cast("long").alias("covered"))
    n_entries = entries.groupBy("ip").agg(F.count(F.lit(1)).alias("entries"))
    return (
        per_ip.join(per_ip_cov, "ip", "left")
        .join(n_entries, "ip", "left")
        .select(
            "ip",
            "bot_events",
            F.coalesce("covered", F.lit(0)).cast("long").alias("covered"),
            F.coalesce("entries", F.lit(0)).cast("long").alias("entries"),
        )
    )


BLOCKLIST_ACTIVE_AT_SQL = f"""
SELECT ip, min(blocked_at) AS since, max(expires_at) AS until
FROM blocklist_snapshot
WHERE blocked_at <= TIMESTAMPTZ '{ACTIVE_AT}+00' AND TIMESTAMPTZ '{ACTIVE_AT}+00' < expires_at
GROUP BY ip
"""

EVENTS_WHILE_BLOCKED_SQL = f"""
WITH ev AS ({archive.ARCHIVE_EVENTS_SQL})
SELECT ip, CAST(count(*) AS BIGINT) AS events,
       CAST(count(*) FILTER (WHERE event_type = 'click') AS BIGINT) AS clicks,
       min(event_time) AS first_event, max(event_time) AS last_event
FROM ev
WHERE EXISTS (SELECT 1 FROM blocklist_snapshot b
              WHERE b.ip = ev.ip AND b.blocked_at <= ev.event_time AND ev.event_time < b.expires_at)
GROUP BY ip
"""

_FLAGGED_SQL = f"""
SELECT DISTINCT ip, CAST(epoch(event_time) AS BIGINT) AS t
FROM ({archive.BACKFILL_LABELS_SQL}) WHERE is_bot
"""


def _chain_sql(times: str) -> str:
    """Entries replayed over ``times(ip, t)`` with a recursive CTE: each start is
    the first time at or after the previous start plus 600 s."""
    return f"""
chain(ip, s) AS (
  SELECT ip, min(t) FROM {times} GROUP BY ip
  UNION ALL
  SELECT c.ip, n.s FROM chain c,
    LATERAL (SELECT min(x.t) AS s FROM {times} x WHERE x.ip = c.ip AND x.t >= c.s + 600) n
  WHERE n.s IS NOT NULL
)"""


BLOCKLIST_INTERVALS_SQL = f"""
WITH RECURSIVE flagged AS ({_FLAGGED_SQL}),
{_chain_sql("flagged")}
SELECT c.ip, to_timestamp(c.s) AS blocked_at, to_timestamp(c.s + 600) AS expires_at,
       CAST(count(*) AS BIGINT) AS hits
FROM chain c JOIN flagged f ON f.ip = c.ip AND f.t >= c.s AND f.t < c.s + 600
GROUP BY c.ip, c.s
"""

BLOCKLIST_FIRST_SEEN_SQL = f"""
WITH flagged AS ({_FLAGGED_SQL}),
firsts AS (SELECT ip, to_timestamp(min(t)) AS first_flagged FROM flagged GROUP BY ip)
SELECT ip, first_flagged FROM firsts
WHERE NOT EXISTS (SELECT 1 FROM blocklist_snapshot b
                  WHERE b.ip = firsts.ip AND b.blocked_at <= firsts.first_flagged AND firsts.first_flagged < b.expires_at)
"""

NEWLY_BLOCKED_SQL = f"""
WITH entries AS ({BLOCKLIST_INTERVALS_SQL})
SELECT ip, blocked_at, expires_at FROM entries
WHERE NOT EXISTS (SELECT 1 FROM blocklist_snapshot b
                  WHERE b.ip = entries.ip AND b.blocked_at <= entries.blocked_at AND entries.blocked_at < b.expires_at)
"""

BLOCKLIST_UPDATE_SQL = f"""
WITH RECURSIVE flagged AS ({_FLAGGED_SQL}),
existing AS (SELECT DISTINCT ip, blocked_at, expires_at FROM blocklist_snapshot),
candidates AS (
  SELECT ip, t FROM flagged
  WHERE NOT EXISTS (SELECT 1 FROM existing e WHERE e.ip = flagged.ip
                    AND e.blocked_at <= to_timestamp(flagged.t) AND to_timestamp(flagged.t) < e.expires_at)
),
{_chain_sql("candidates")}
SELECT ip, blocked_at, expires_at, false AS is_new FROM existing
UNION ALL
SELECT ip, to_timestamp(s), to_timestamp(s + 600), true FROM chain
"""

BLOCKLIST_COVERAGE_SQL = f"""
WITH RECURSIVE flagged AS ({_FLAGGED_SQL}),
{_chain_sql("flagged")},
bot_rows AS (
  SELECT e.ip, e.t FROM ({archive.ARCHIVE_EVENTS_SQL}) e
  JOIN ({archive.BACKFILL_LABELS_SQL}) b USING (ip, category_id, event_time, event_type)
  WHERE b.is_bot
)
SELECT ip, CAST(count(*) AS BIGINT) AS bot_events,
       CAST(count(*) FILTER (WHERE EXISTS (SELECT 1 FROM chain c WHERE c.ip = bot_rows.ip
                                          AND c.s <= bot_rows.t AND bot_rows.t < c.s + 600)) AS BIGINT) AS covered,
       CAST((SELECT count(*) FROM chain c WHERE c.ip = bot_rows.ip) AS BIGINT) AS entries
FROM bot_rows GROUP BY ip
"""

BLOCKLIST_CHURN_SQL = f"""
WITH e AS (SELECT ip, blocked_at, expires_at, blocked_at > min(blocked_at) OVER (PARTITION BY ip) AS again
           FROM ({BLOCKLIST_INTERVALS_SQL})),
m AS (SELECT date_trunc('hour', blocked_at) AS hour, ip, 1 AS s, 0 AS x, again FROM e
      UNION ALL SELECT date_trunc('hour', expires_at), ip, 0, 1, false FROM e)
SELECT hour, CAST(sum(s) AS BIGINT) AS started, CAST(sum(x) AS BIGINT) AS expired,
       CAST(count(DISTINCT ip) FILTER (WHERE again) AS BIGINT) AS relisted_ips
FROM m GROUP BY hour
"""
